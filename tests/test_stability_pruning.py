"""Tests that top-k candidate pruning reduces shuffle size without changing probabilities."""

import random

from pairstats.analysis.stability import estimate_top_k_stability
from pairstats.sources.scratch import materialize
from pairstats.sources.tables import PAIR_COUNTS_SCHEMA, create_literal_df
from tests.support import measure_shuffle_bytes


def test_candidate_pruning_reduces_shuffle_and_preserves_results(spark, monkeypatch):
    rng, results = random.Random(6), []
    counts = {(f"a{n}", f"b{n % 4000}"): rng.randint(1, 3) for n in range(5000)}
    counts |= {(f"a{n}", f"close{n}"): 300 + n for n in range(8)}
    # A negatively associated pair of frequent words also ranks in the top k,
    # unless its resampled count is 0.
    counts |= {("x", "y"): 1} | {
        pair: 20 for n in range(400) for pair in [("x", n), (n, "y")]
    }
    rows = [("en", 1990, str(w1), str(w2), count) for (w1, w2), count in counts.items()]
    pairs_df = materialize(create_literal_df(spark, rows, PAIR_COUNTS_SCHEMA))

    def collect_estimates():
        results.append(sorted(estimate_top_k_stability(pairs_df, k=4).collect()))

    pruned_shuffle_bytes = measure_shuffle_bytes(spark, collect_estimates)
    monkeypatch.setattr("pairstats.analysis.stability._contenders", lambda df, *_: df)
    assert pruned_shuffle_bytes < measure_shuffle_bytes(spark, collect_estimates) / 3
    assert results[0] == results[1]
    assert (
        results[0][0][3:5] == ("x", "y") and 0.5 < results[0][0].stay_probability < 0.8
    )
