"""Tests for language model scores against textbook definitions computed with exact fractions."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from zlib import crc32

import numpy as np
import pytest

from pairstats.llm import context_trees
from pairstats.llm.context_trees import ContextTreeModel
from pairstats.llm.likelihood import (
    UnigramModel,
    language_model_scores,
    score_documents,
)
from pairstats.session import BROADCAST_BYTES_KEY
from pairstats.sources.manifests import IncompleteOutputError
from tests.llm.support import (
    documents,
    collect_by_doc_id,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, get_physical_plan, session_settings

TRAINING_TEXTS = ["abab abab", "Abab abba", "abab abab", "é\x00a", "", None, "ba" * 9]
EVAL_TEXTS = [*TRAINING_TEXTS, "ABAB", "bbbb", "zq\U0001f600", "abab abab abab"]


def get_binary_decisions(text, depth):
    """Yield (tree, context, bit) for each binary decision, most recent context byte first."""
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:n], data[pos - depth : pos][::-1], bits[n]) for n in range(8)
        )


def compute_weighted_probability(events, depth):
    """Return the weighted probability of a node, given its (remaining context, bit) events."""
    kt_estimate = Fraction(1)
    bit_counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        children[context[:1]].append((context[1:], bit))
    if not depth:
        return kt_estimate
    return (
        kt_estimate
        + math.prod(
            compute_weighted_probability(child, depth - 1)
            for child in children.values()
        )
    ) / 2


def reference_tree_scores(training_texts, eval_texts, depth):
    """Return each text's log10 likelihood, scoring a bit as P(training + bit) / P(training)."""
    trees = defaultdict(list)
    for text in training_texts:
        for tree, *event in get_binary_decisions(text, depth):
            trees[tree].append(event)
    return [
        sum(
            math.log10(
                compute_weighted_probability([*trees[tree], event], depth)
                / compute_weighted_probability(trees[tree], depth)
            )
            for tree, *event in get_binary_decisions(text, depth)
        )
        for text in eval_texts
    ]


def reference_baseline_scores(training_texts, eval_texts):
    """Yield (token count, in-vocabulary count, training token count, unigram score) per text."""

    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total()
    for tokens in map(tokenize, eval_texts):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), total, score


def compute_tree_scores(spark, training_texts, eval_texts, column="score", **options):
    model = ContextTreeModel.train(documents(spark, training_texts), **options)
    return collect_by_doc_id(
        score_documents(documents(spark, eval_texts), model), column
    )


@pytest.mark.parametrize("depth", [0, 3, 4, 6])
def test_context_tree_scores_match_reference(spark, depth):
    expected = reference_tree_scores(TRAINING_TEXTS, EVAL_TEXTS, depth)
    assert compute_tree_scores(
        spark, TRAINING_TEXTS, EVAL_TEXTS, depth=depth
    ) == pytest.approx(expected, rel=1e-10)


@pytest.mark.parametrize("limit", [0, 2000])
def test_scores_are_independent_of_broadcast_threshold(
    spark, tight_limits, monkeypatch, limit
):
    monkeypatch.setattr("pairstats.llm.features._HELD_COUNTS", 1)
    eval_texts = EVAL_TEXTS + ["abab zq"] * 40
    training_df = documents(spark, TRAINING_TEXTS)
    with session_settings(spark, {BROADCAST_BYTES_KEY: limit}):
        models = UnigramModel.train(training_df), ContextTreeModel.train(
            training_df, depth=2
        )
        scored_df = score_documents(
            documents(spark, eval_texts).select("doc_id", "text"), *models
        )
    expected = zip(
        reference_baseline_scores(TRAINING_TEXTS, eval_texts),
        reference_tree_scores(TRAINING_TEXTS, eval_texts, 2),
    )
    rows = [
        (doc_id, *baseline, score) for doc_id, (baseline, score) in enumerate(expected)
    ]
    assert_same_rows(scored_df.drop("text", "bits_per_byte"), rows)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    assert compute_tree_scores(
        spark, [], [None, "abc"], "bits_per_byte"
    ) == pytest.approx([8, 8])


def test_model_favors_training_language_and_scores_long_texts_in_full(spark):
    rng = random.Random(1)
    native_text = generate_text(rng, 200_000)
    foreign_text = generate_text(rng, 2000, "bb")
    eval_texts = [native_text, foreign_text, f"{native_text} {foreign_text}"]
    bits = compute_tree_scores(
        spark, [generate_text(rng, 300) for _ in range(50)], eval_texts, "bits_per_byte"
    )
    assert bits[0] < 2 and bits[1] > 5
    sizes = [len(text.encode()) for text in eval_texts]
    assert bits[2] == pytest.approx(np.average(bits[:2], weights=sizes[:2]), rel=1e-4)


def test_models_round_trip_and_load_rejects_invalid_models(spark, tmp_path):
    tree_path = str(tmp_path / "trees")
    unigram_path = str(tmp_path / "counts")
    ContextTreeModel.train(documents(spark, TRAINING_TEXTS), depth=5).save(tree_path)
    UnigramModel.train(documents(spark, TRAINING_TEXTS)).save(unigram_path)
    models = UnigramModel.load(spark, unigram_path), ContextTreeModel.load(
        spark, tree_path
    )
    scored_df = score_documents(documents(spark, EVAL_TEXTS), *models)
    expected = zip(
        reference_baseline_scores(TRAINING_TEXTS, EVAL_TEXTS),
        reference_tree_scores(TRAINING_TEXTS, EVAL_TEXTS, 5),
    )
    rows = [
        (doc_id, baseline[-1], score)
        for doc_id, (baseline, score) in enumerate(expected)
    ]
    assert_same_rows(scored_df.select("doc_id", "base_score", "score"), rows)

    for path in (unigram_path, str(tmp_path / "absent")):
        with pytest.raises(ValueError, match="no saved context trees"):
            ContextTreeModel.load(spark, path)
    next(tmp_path.glob("trees/part-*")).unlink()
    with pytest.raises(IncompleteOutputError, match="is missing"):
        ContextTreeModel.load(spark, tree_path)


def test_scoring_weights_only_subtrees_of_unseen_ngrams(spark, monkeypatch):
    rng = random.Random(3)
    original_weighed = context_trees._weighed
    sizes = []
    texts = [generate_text(rng, 500, lang) for lang in ("aa", "bb", "cc")]
    model = ContextTreeModel.train(documents(spark, texts))

    def spy_weighed(subtrees, depth):
        sizes.append(subtrees.count())
        return original_weighed(subtrees, depth)

    monkeypatch.setattr(context_trees, "_weighed", spy_weighed)
    model.text_scores(documents(spark, [f"{texts[0]}?"]))
    assert len(sizes) == 3 and 0 < sum(sizes) < model.tiers.count() / 10


def test_rejects_depth_exceeding_machine_word(spark):
    with pytest.raises(ValueError, match="depth"):
        ContextTreeModel.train(documents(spark, []), depth=7)


def test_query_trains_only_on_training_split(spark, sample_dir):
    rows = read_table_rows(sample_dir)
    held_out = [crc32(str(row["doc_id"]).encode()) % 7 == 2 for row in rows]
    texts = [row["text"] for row in rows]
    baselines = reference_baseline_scores(
        [text for text, is_held_out in zip(texts, held_out) if not is_held_out], texts
    )
    result_df = language_model_scores(spark, sample_dir)
    actual = result_df.collect()
    expected = [
        (row["doc_id"], is_held_out, *baseline)
        for row, is_held_out, baseline in zip(rows, held_out, baselines)
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    training_median, held_out_median = (
        np.median([row.bits_per_byte for row in actual if row.held_out == is_held_out])
        for is_held_out in (0, 1)
    )
    assert training_median < held_out_median < 3
    shuffles = [
        node
        for node in get_physical_plan(result_df).split("\n\n")
        if ") Exchange" in node
    ]
    assert shuffles and not any("text#" in node or "row#" in node for node in shuffles)
