"""Tests that token co-occurrences are counted exactly without shuffling one row per pair."""

import random
from collections import defaultdict

from pairstats.analysis.documents import rank_cooccurring_pairs
from pairstats.operators.nearby_counts import count_cooccurrences
from pairstats.session import ROWS_PER_SLICE_KEY
from pairstats.sources.scratch import materialize
from pairstats.sources.tables import create_literal_df
from tests.support import (
    assert_same_rows,
    measure_input_rows,
    session_settings,
    measure_shuffle_rows,
)

TOKENIZED_SCHEMA = "doc_id bigint, lang string, tokens array<string>"


def test_cooccurrence_counts_match_brute_force(spark):
    rng = random.Random(1)
    words = ["the", "é", "של", *(f"w{n}" for n in range(600))]
    texts = [
        rng.choices(words[: rng.choice([3, 603])], k=rng.randrange(90))
        for _ in range(60)
    ]
    docs = [(n, "en" if n % 3 else "he", tokens) for n, tokens in enumerate(texts)]
    docs += [(60, "en", ["é"] * 700), (61, "xx", []), (62, "yy", ["alone"])]
    occurrences_by_pair = defaultdict(list)
    for doc_id, lang, tokens in docs:
        for gap in (1, 2, 3):
            for pair in zip(tokens, tokens[gap:]):
                if lang != "en" or "the" not in pair:
                    occurrences_by_pair[lang, *pair].append((doc_id, gap))
    expected = [
        (*pair, len(entries), len(dict(entries)), sum(gap for _, gap in entries))
        for pair, entries in occurrences_by_pair.items()
    ]
    docs_df = create_literal_df(spark, docs, TOKENIZED_SCHEMA)
    token_counts = {"en": 2500, "he": 900, "yy": 1}
    with session_settings(spark, {ROWS_PER_SLICE_KEY: 100}):
        assert_same_rows(
            count_cooccurrences(docs_df, 3, {"en": ["the"]}, token_counts), expected
        )


def test_cooccurrence_ranking_shuffles_fewer_rows_than_token_count(spark):
    rng = random.Random(2)
    words = [f"w{n}" for n in range(300)]
    rows = [(n, "en", rng.choices(words, k=200)) for n in range(100)]
    docs_df = create_literal_df(spark, rows, TOKENIZED_SCHEMA)
    with session_settings(spark, {ROWS_PER_SLICE_KEY: 2000}):
        assert (
            measure_shuffle_rows(
                spark, lambda: rank_cooccurring_pairs(docs_df, 4, k=5).collect()
            )
            < 100 * 200
        )


def test_scan_for_frequent_pairs_skips_rare_pairs(spark):
    rng = random.Random(4)
    words = [f"w{n}" for n in range(600)]
    texts = [rng.choices(words, k=1000) for _ in range(100)]
    texts += [[word, word] for word in words] * 20
    docs_df = create_literal_df(
        spark, [(n, "en", tokens) for n, tokens in enumerate(texts)], TOKENIZED_SCHEMA
    )
    pairs_df = materialize(count_cooccurrences(docs_df, 4, {}, {"en": 1}))
    frequent_df = pairs_df.filter("c12 >= 20")
    assert frequent_df.count() == len(words)
    assert measure_input_rows(spark, frequent_df.collect) < pairs_df.count() / 5


def test_pairs_below_min_count_are_aggregated_per_word(spark):
    texts = [["a", "b"]] * 3 + [["a", "c"], ["a", "c"], ["a", "d"], ["d", "c"]]
    rows = [(n, "en", tokens) for n, tokens in enumerate(texts)] + [
        (7, "he", ["x", "y"])
    ]
    docs_df = create_literal_df(spark, rows, TOKENIZED_SCHEMA)
    counts_df = count_cooccurrences(docs_df, 1, {}, {"en": 14, "he": 2}, min_count=3)
    assert set(counts_df.select("lang", "w1", "w2", "c12").collect()) == {
        ("en", "a", "b", 3),
        ("en", "a", None, 3),
        ("en", "d", None, 1),
        ("en", None, "c", 3),
        ("en", None, "d", 1),
        ("he", "x", None, 1),
        ("he", None, "y", 1),
    }
