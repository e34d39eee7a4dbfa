"""Distributional word clustering with the exchange algorithm (Kneser and Ney 1993).

The objective is to maximize the mutual information between the classes of first and second words.
Each sweep reassigns a subset of the words in parallel, each to the class that would be best if no
other word moved. Reassigning all words at once would oscillate (Uszkoreit and Brants 2008).
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, expr, pandas_udf

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.functions.vectors import elementwise_sql, sum_terms_sql
from pairstats.lexicon.spelling import compute_word_frequencies
from pairstats.operators.columns import aggregate
from pairstats.operators.convergence import Convergence
from pairstats.operators.counts import BY_LANG
from pairstats.operators.ranking import with_position
from pairstats.operators.tiles import FIRST, SECOND, SIDES, Sums, Tile, Tiles
from pairstats.sources.scratch import LoopCheckpoint, new_output_path


def mutual_information_convergence() -> Convergence:
    """Return a criterion that stops once three sweeps add less than 1% mutual information."""
    return Convergence("mutual_information", 0.01, relative=True, patience=3)


def learn_word_classes(
    pooled_counts: DataFrame, classes: int = 16, progress: Convergence | None = None
) -> DataFrame:
    """Return each word's ``frequency`` and ``word_class`` from the best sweep for its language."""
    words = compute_word_frequencies(
        pooled_counts.withColumnRenamed("c12", "occurrences")
    )
    assignment = with_position(words, BY_LANG, [desc("frequency"), "word"]).selectExpr(
        "lang", "word", f"int((position - 1) % {classes}) AS word_class"
    )
    with Tiles.of(pooled_counts, "bigint(c12)") as tiles:
        return _run_exchange_sweeps(
            tiles, assignment, classes, progress or mutual_information_convergence()
        )


def _run_exchange_sweeps(
    tiles: Tiles, assignment: DataFrame, classes: int, progress: Convergence
) -> DataFrame:
    score_history = progress.history
    context_checkpoint = LoopCheckpoint()
    best_checkpoint = LoopCheckpoint()
    best = None
    for sweep in count():
        contexts = context_checkpoint.update(
            _compute_class_contexts(tiles, assignment, classes)
        )
        bigram_counts = _count_class_bigrams(contexts, classes)
        converged = progress.has_settled(
            {lang: mutual_information(bigram_counts[lang]) for lang in bigram_counts}
        )
        is_below_best = col("lang").isin(
            [lang for lang, scores in score_history.items() if scores[-1] < max(scores)]
        )
        improved = contexts.drop("context", "tiles").where(~is_below_best)
        best = best_checkpoint.update(
            improved.union(best.where(is_below_best)) if best else improved
        )
        if converged:
            return best
        # Reassign one bucket of words per sweep. Start with two; double them on every score drop.
        num_buckets = {
            lang: 2 << sum(np.diff(scores) < 0)
            for lang, scores in score_history.items()
        }
        assignment = _reassign_classes(contexts, bigram_counts, num_buckets, sweep)


def mutual_information(counts: np.ndarray) -> float:
    """Return the mutual information between a contingency table's rows and columns, in nats."""
    joint = counts / counts.sum()
    independent = np.outer(joint.sum(axis=1), joint.sum(axis=0))
    nonzero = joint > 0
    return float((joint[nonzero] * np.log(joint[nonzero] / independent[nonzero])).sum())


def _compute_tile_contexts(classes: int, tile: Tile, given: pa.Table) -> Iterator[Sums]:
    """Yield one tile's partial context counts, labelled with each word's current class."""
    class_ids = [tile.vectors(side, given, 1)[:, 0].astype(np.int64) for side in SIDES]
    same_word_index = pc.index_in(*tile.words).fill_null(-1).to_numpy()
    width = 2 * classes + 1
    for side in SIDES:
        counts = np.zeros(len(class_ids[side]) * width, np.int64)
        for pairs in tile.portions():
            offsets = class_ids[1 - side][pairs.places[1 - side]] + side * classes
            offsets[same_word_index[pairs.places[FIRST]] == pairs.places[SECOND]] = (
                width - 1
            )
            np.add.at(
                counts, pairs.places[side] * np.int64(width) + offsets, pairs.values
            )
        yield Sums(tile.words[side], counts.reshape(-1, width), class_ids[side])


def _compute_class_contexts(
    tiles: Tiles, assignment: DataFrame, classes: int
) -> DataFrame:
    """Return each word's class and ``context`` vector.

    The vector counts the word's occurrences before each class, after each class and next to itself.
    """
    class_vectors = assignment.withColumn("vector", array("word_class"))
    width = 2 * classes + 1
    return tiles.sums(
        partial(_compute_tile_contexts, classes), class_vectors, width, "bigint"
    ).selectExpr(
        "lang",
        "word",
        f"{sum_terms_sql('vector[{i}]', width)} AS frequency",
        "label AS word_class",
        "vector AS context",
        "tiles",
    )


def _count_class_bigrams(contexts: DataFrame, classes: int) -> dict[str, np.ndarray]:
    """Return a count matrix per language, indexed by first-word class and second-word class."""
    counts_expr = elementwise_sql("sum(context[{i}])", classes)
    bigram_counts: dict[str, np.ndarray] = {}
    for lang, word_class, counts in aggregate(
        contexts, ["lang", "word_class"], counts_expr
    ).collect():
        bigram_counts.setdefault(lang, np.zeros((classes, classes)))[
            word_class
        ] = counts
    return bigram_counts


def _reassign_classes(
    contexts: DataFrame,
    bigram_counts: dict[str, np.ndarray],
    num_buckets: dict[str, int],
    sweep: int,
) -> DataFrame:
    """Move the words in this sweep's hash bucket to their best class and return the assignment."""

    def xlogx_delta(base: np.ndarray, added: np.ndarray) -> np.ndarray:
        total = base + added
        return total * np.log(total.clip(1)) - base * np.log(base.clip(1))

    def find_best_classes(
        counts: np.ndarray, current_classes: np.ndarray, context: np.ndarray
    ) -> np.ndarray:
        successors, predecessors = np.split(context[:, :-1], 2, axis=1)
        self_pairs = context[:, -1:] / 2
        word_indices = np.arange(len(current_classes))
        leave_one_out = np.repeat(counts[None], len(current_classes), axis=0)
        leave_one_out[word_indices, current_classes, :] -= successors
        leave_one_out[word_indices, :, current_classes] -= predecessors
        leave_one_out[word_indices, current_classes, current_classes] -= self_pairs[
            :, 0
        ]
        diagonal = leave_one_out.diagonal(axis1=1, axis2=2)
        cell_delta = (
            xlogx_delta(leave_one_out, successors[:, None, :]).sum(axis=2)
            + xlogx_delta(leave_one_out, predecessors[:, :, None]).sum(axis=1)
            + xlogx_delta(diagonal + successors, predecessors + self_pairs)
            - xlogx_delta(diagonal, predecessors)
        )
        row_delta = xlogx_delta(
            leave_one_out.sum(axis=2),
            successors.sum(axis=1, keepdims=True) + self_pairs,
        )
        column_delta = xlogx_delta(
            leave_one_out.sum(axis=1),
            predecessors.sum(axis=1, keepdims=True) + self_pairs,
        )
        return (cell_delta - row_delta - column_delta).argmax(axis=1)

    @pandas_udf("int")
    def reassign_udf(
        langs: pd.Series,
        hashes: pd.Series,
        current_classes: pd.Series,
        context: pd.Series,
    ) -> pd.Series:
        result = current_classes.to_numpy(copy=True)
        for lang, counts in bigram_counts.items():
            in_bucket = (
                (langs == lang)
                & (hashes % num_buckets[lang] == sweep % num_buckets[lang])
            ).to_numpy()
            if in_bucket.any():
                result[in_bucket] = find_best_classes(
                    counts,
                    result[in_bucket],
                    np.stack(context[in_bucket]).astype(float),
                )
        return pd.Series(result)

    word_hash = expr(f"xxhash64(word, {sweep // 2})")
    word_class = reassign_udf("lang", word_hash, "word_class", "context").alias(
        "word_class"
    )
    return contexts.select("lang", "word", word_class, "tiles")


@query
def word_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster words into 16 classes with similar contexts, to generalize beyond single pairs."""
    progress = mutual_information_convergence()
    assignment = learn_word_classes(
        Corpus(spark, data_dir).pooled_counts(), progress=progress
    )
    progress.report(spark, new_output_path(spark, "word-classes"))
    return assignment
