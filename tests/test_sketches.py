"""Tests that sketch estimates stay within their documented error bounds."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pairstats.operators.counts import BY_DECADE, count_pairs
from pairstats.operators.scoring import score_pairs
from pairstats.sketches.frequent import frequent_pairs
from pairstats.sketches.lookup import DEPTH, WIDTH, build_sketch, estimate_counts
from pairstats.sketches.previews import preview_top_pairs, score_quantiles
from pairstats.sketches.vocabulary import estimate_sizes, sketch_decades
from pairstats.sources.scratch import materialize
from pairstats.sources.tables import create_literal_df
from tests.brute_force import decade_counts, score_all_pairs, top_lists
from tests.odd_data import generate_random_rows
from tests.support import (
    assert_same_rows,
    create_filtered_df,
    get_physical_plan,
    session_settings,
)

ROWS = [
    *generate_random_rows(6, 6000, vocabulary=300),
    ("he", "big", "pair", 1985, 5 * 10**9),
]
DECADE_COUNTS = decade_counts(ROWS)


@pytest.fixture(scope="module")
def kept(spark):
    return materialize(create_filtered_df(spark, ROWS))


def test_distinct_counts_roll_up_from_decade_sketches(kept):
    pairs_by_period = defaultdict(list)
    for lang, w1, w2, year, _ in ROWS:
        for period in (
            ("decade", year // 10 * 10),
            ("century", year // 100 * 100),
            ("all", 0),
        ):
            pairs_by_period[lang, *period].append((w1, w2))
    estimates = {
        row[:3]: row[3:] for row in estimate_sizes(sketch_decades(kept)).collect()
    }
    assert estimates == {
        period: (
            len(pairs),
            pytest.approx(len(set(pairs)), rel=0.05),
            pytest.approx(len({word for pair in pairs for word in pair}), rel=0.05),
        )
        for period, pairs in pairs_by_period.items()
    }


def test_frequent_pairs_meets_error_bound_with_few_counters(spark, kept):
    min_support, epsilon = 0.02, 0.01
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        actual = {
            row[:4]: row[4:]
            for row in frequent_pairs(kept, min_support, epsilon).collect()
        }
    underestimates = 0
    for group, counts in DECADE_COUNTS.items():
        for pair, count in counts.items():
            if (*group, *pair) not in actual:
                assert count < min_support * counts.total()
                continue
            estimate, n = actual.pop((*group, *pair))
            assert n == counts.total()
            assert (
                max(count - epsilon * n, (min_support - epsilon) * n)
                <= estimate
                <= count
            )
            underestimates += estimate < count
    assert underestimates and not actual


def test_pair_lookup_never_underestimates_and_rarely_exceeds_error_bound(spark, kept):
    counts, totals = Counter(), Counter()
    for lang, w1, w2, _, count in ROWS:
        counts[lang, w1, w2] += count
        totals[lang] += count
    lookup_keys = [*counts, *counts, ("en", "never", "seen"), ("xx", "no", "corpus")]
    lookup_keys_df = create_literal_df(
        spark, lookup_keys, "lang string, w1 string, w2 string"
    )
    estimates = estimate_counts(build_sketch(kept), lookup_keys_df).collect()
    assert sorted(row[:3] for row in estimates) == sorted(set(lookup_keys))
    assert all(
        row.n == totals[row.lang] and row[3] >= counts[row[:3]] for row in estimates
    )
    assert (
        np.mean([row[3] - counts[row[:3]] <= 1e-5 * row.n for row in estimates]) >= 0.99
    )


def test_sketch_size_is_independent_of_corpus_size(spark, kept):
    for df in (kept, create_filtered_df(spark, ROWS[:1])):
        sizes_df = (
            build_sketch(df)
            .selectExpr("lang", "size(weights) AS n")
            .groupBy("lang")
            .sum("n")
        )
        assert {size for _, size in sizes_df.collect()} == {DEPTH * WIDTH}


def test_score_quantiles_are_within_rank_error_bounds(kept):
    rows = score_quantiles(
        score_pairs(count_pairs(kept, BY_DECADE), BY_DECADE)
    ).collect()
    assert len(rows) == 4 * len(DECADE_COUNTS)
    for lang, decade, per_mille, num_pairs, estimate in rows:
        scores = sorted(score_all_pairs(DECADE_COUNTS[lang, decade]).values())
        min_rank = max(1, math.floor(num_pairs * (per_mille - 0.5) / 1000))
        max_rank = min(num_pairs, math.ceil(num_pairs * (per_mille + 0.5) / 1000) + 1)
        assert num_pairs == len(scores)
        assert scores[min_rank - 1] - 1e-5 <= estimate <= scores[max_rank - 1] + 1e-5


def test_preview_is_exact_and_shuffles_only_top_pairs(kept):
    preview_df = preview_top_pairs(kept, k=10)
    assert len(re.findall(r"\) Exchange", get_physical_plan(preview_df))) == 1
    assert_same_rows(
        preview_df, [(*entry[:2], *entry[3:]) for entry in top_lists(ROWS, 10)]
    )
