"""Test that top-k ranking limits scans of the pair counts without missing rare pairs."""

import pytest

from pairstats.operators.counts import BY_LANG
from pairstats.operators.top_lists import rank_counts
from pairstats.session import ROWS_PER_SLICE_KEY
from pairstats.sources.scratch import materialize
from pairstats.sources.tables import create_literal_df
from tests.brute_force import get_top_pairs
from tests.support import assert_same_rows, measure_input_rows, session_settings

COUNTS_SCHEMA = "lang string, w1 string, w2 string, c12 bigint"


def build_uniform_counts(vocab_size, count, prefix="w"):
    """Return the same count for every pair of ``vocab_size`` words, so no pair is associated."""
    return {
        (f"{prefix}{a}", f"{prefix}{b}"): count
        for a in range(vocab_size)
        for b in range(vocab_size)
    }


def stored(spark, **counts_by_lang):
    rows = [
        (lang, *pair, c12)
        for lang in counts_by_lang
        for pair, c12 in counts_by_lang[lang].items()
    ]
    return materialize(create_literal_df(spark, rows, COUNTS_SCHEMA).coalesce(1))


def lists(pairs_df, k):
    return (
        rank_counts(pairs_df, BY_LANG, k)
        .select("lang", "rank", "w1", "w2", "llr")
        .collect()
    )


def reference_top_lists(k, **counts_by_lang):
    return [
        (lang, *entry)
        for lang in counts_by_lang
        for entry in get_top_pairs(counts_by_lang[lang], k)
    ]


def test_small_groups_are_scanned_once_for_totals_and_once_for_scoring(spark):
    pairs_df = stored(spark, en=build_uniform_counts(50, 1))
    assert measure_input_rows(spark, lambda: lists(pairs_df, 5)) < 2.1 * 2500


def test_rare_pair_scan_skips_groups_with_final_top_k(spark):
    large_counts = build_uniform_counts(100, 1) | {
        (f"a{n}", f"b{n}"): 64 + n for n in range(110)
    }
    small_counts = build_uniform_counts(4, 8) | {("ad", "hoc"): 3}
    pairs_df = materialize(
        stored(spark, en=large_counts).union(stored(spark, la=small_counts))
    )
    ranked = []
    with session_settings(spark, {ROWS_PER_SLICE_KEY: 100}):
        assert measure_input_rows(
            spark, lambda: ranked.extend(lists(pairs_df, 5))
        ) < 3.5 * len(large_counts)
    assert_same_rows(ranked, reference_top_lists(5, en=large_counts, la=small_counts))


@pytest.mark.parametrize(
    "counts",
    [
        build_uniform_counts(10, 64) | {("ad", "hoc"): 3},
        {("the", f"b{n}"): 50 for n in range(40)}
        | {(f"a{n}", "of"): 50 for n in range(40)}
        | build_uniform_counts(10, 50)
        | {("the", "of"): 1},
        {("x", "y"): 1, ("x", "z"): 9000, ("z", "y"): 9000}
        | build_uniform_counts(4, 1),
    ],
    ids=["attracted", "repelled", "two words fill the group"],
)
def test_high_scoring_pair_below_count_threshold_is_ranked(spark, counts):
    with session_settings(spark, {ROWS_PER_SLICE_KEY: 1}):
        ranked = lists(stored(spark, en=counts), 3)
    assert min(counts, key=counts.get) in [(row.w1, row.w2) for row in ranked]
    assert_same_rows(ranked, reference_top_lists(3, en=counts))


def test_null_language_and_empty_input_produce_no_rows(spark, any_size):
    counts = build_uniform_counts(10, 1) | {("ad", "hoc"): 9}
    rows = [(lang, *pair, c12) for lang in ("en", None) for pair, c12 in counts.items()]
    pairs_df = materialize(create_literal_df(spark, rows, COUNTS_SCHEMA))
    assert_same_rows(lists(pairs_df, 1), reference_top_lists(1, en=counts))
    assert lists(pairs_df.filter("c12 > 9"), 1) == []
