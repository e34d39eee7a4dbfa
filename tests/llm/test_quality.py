"""Tests for document statistics against reference counts and boosted trees on held-out rows."""

import random
import re
from collections import Counter

import numpy as np

from pairstats.llm.boosting import fit_forest
from pairstats.llm.quality import (
    BASE_RULES_SQL,
    predict_quality,
    quality_verdicts,
    train_quality_model,
    with_statistics,
)
from pairstats.sources.scratch import materialize
from pairstats.sources.tables import create_literal_df
from tests.llm.support import documents, collect_by_doc_id, generate_text, words
from tests.support import assert_matches_sql

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_counts(text):
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_counts(spark):
    rng = random.Random(1)
    fragments = [*"    \n\n\t\r\x0b\x1c\xa0aab#<é\U0001f600", "a b a "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    texts += [None, generate_text(rng, 300_000), "one", "one two"]
    counts_expr = (
        "struct(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) AS counts"
    )
    counts_df = with_statistics(documents(spark, texts)).selectExpr(
        "doc_id", counts_expr
    )
    assert collect_by_doc_id(counts_df, "counts") == [
        reference_counts(text or "") for text in texts
    ]


def test_forest_learns_feature_interaction():
    features = np.random.default_rng(1).random((4000, 3))
    labels = (features[:, 0] > 0.3) & (np.abs(features[:, 1] - 0.5) < 0.3)
    forest = fit_forest(features[:3000], labels[:3000].astype(float), [1, 0, 0])
    assert np.mean((forest.predict(features[3000:]) > 0.5) == labels[3000:]) > 0.97


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(2)
    features = rng.random((3000, 3))
    wave = np.sin(12 * features[:, 0]) + np.sin(9 * features[:, 1] * features[:, 2])
    labels = (wave + features[:, 0] - features[:, 1] > 0).astype(float)

    def compute_prediction_deltas(forest, feature):
        grid = np.repeat(rng.random((50, 3)), 40, axis=0)
        grid[:, feature] = np.tile(np.linspace(0, 1, 40), 50)
        return np.diff(forest.predict(grid).reshape(50, 40))

    constrained = fit_forest(features, labels, [1, -1, 0])
    assert (
        compute_prediction_deltas(constrained, 0).min() > -1e-12
        and compute_prediction_deltas(constrained, 0).max() > 0
    )
    assert compute_prediction_deltas(constrained, 1).max() < 1e-12
    assert (
        compute_prediction_deltas(fit_forest(features, labels, [0, 0, 0]), 0).min()
        < -0.1
    )


def test_model_drops_low_quality_and_keeps_clean_unlabeled_documents(spark):
    rng = random.Random(3)
    # Include synthetic low-quality texts: navigation menus and all-caps text.
    styles = [" ".join, " ".join, " | ".join, lambda tokens: "!! ".join(tokens).upper()]
    texts = [
        styles[doc_id % 4](words(rng, rng.randint(60, 200))) for doc_id in range(400)
    ]
    labels = [
        (doc_id, int((doc_id % 4 < 2) != (doc_id % 37 == 0))) for doc_id in range(300)
    ]
    labels += [(0, 1), (1, None), (None, 0), (-5, 0)]
    stats_df = materialize(with_statistics(documents(spark, texts)))
    model = train_quality_model(
        stats_df, create_literal_df(spark, labels, LABELS_SCHEMA), max_rows=250
    )
    kept_flags = collect_by_doc_id(predict_quality(stats_df, model), "kept")
    assert kept_flags[300:] == [True, True, False, False] * 25


def test_falls_back_to_base_rules_without_labels(spark):
    distinct_words = [f"w{i}" for i in range(50)]
    texts = [
        distinct_words,
        distinct_words[:49],
        ["x"] * 25 + distinct_words[:25],
        ["x"] * 26 + distinct_words[:24],
        [],
    ]
    stats_df = with_statistics(documents(spark, map(" ".join, texts)))
    model = train_quality_model(stats_df, create_literal_df(spark, [], LABELS_SCHEMA))
    assert collect_by_doc_id(predict_quality(stats_df, model), "kept") == [
        True,
        False,
        True,
        False,
        False,
    ]


def test_query_matches_base_rules_sql(spark, sample_dir):
    result_df = quality_verdicts(spark, sample_dir)
    assert_matches_sql(
        result_df.drop("kept", "quality_score"), sample_dir, BASE_RULES_SQL
    )
    outcome_counts = Counter(result_df.select("base_failed", "kept").collect())
    assert (
        outcome_counts[True, True]
        == 0
        < outcome_counts[False, False]
        < outcome_counts[False, True]
    )


def test_flattened_forest_predictions_match_recursive_traversal():
    rng = np.random.default_rng(7)
    features = rng.integers(0, 9, (600, 3)).astype(float)
    labels = (features[:, 0] + rng.normal(size=600) > features[:, 1]) ^ (
        features[:, 2] == 4
    )
    forest = fit_forest(features, labels.astype(float), [1, -1, 0], max_trees=20)

    def get_leaf_value(node, row):
        if forest.child[node] == node:
            return forest.value[node]
        goes_right = row[forest.feature[node]] > forest.threshold[node]
        return get_leaf_value(
            forest.child[node] + 1 if goes_right else forest.child[node], row
        )

    # Half-integer values fall exactly on the split thresholds.
    eval_features = rng.integers(-2, 20, (200, 3)) / 2
    margins = [
        forest.bias + sum(get_leaf_value(root, row) for root in forest.roots)
        for row in eval_features
    ]
    assert len(set(margins)) > 20
    assert np.allclose(
        forest.predict(eval_features), 1 / (1 + np.exp(-np.array(margins)))
    )
