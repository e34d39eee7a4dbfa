"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens 1995).

Each byte is modeled as eight binary decisions. Each decision has a context tree over the preceding
bytes, whose nodes count the zeros and ones that followed their context. A node's weighted
probability is the mean of its own Krichevsky-Trofimov (KT) estimate and the product of its
children's probabilities. This mixes all prunings of the tree, each weighted by how well it fits
the corpus.

The estimates do not depend on bit order, so training reduces to counting n-grams: a byte and its
context, packed into one integer with the most recent byte lowest. The trees are then weighted
bottom-up, one *tier* of two depths per shuffle. Each tier splits into subtrees of at most 65,536
n-grams regardless of corpus size or skew, and no single machine ever holds the whole model.

The model stores each tier's input from the tier below, so scoring an unseen n-gram only requires
reweighting the one subtree per tier that contains it.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from pairstats.functions.vectors import elementwise_sql
from pairstats.llm.arrays import factorize, concat_ranges, to_list, rebatch_by_group
from pairstats.llm.features import (
    FeatureExtractor,
    count_features,
    load_model,
    save_model,
    sum_feature_values,
)
from pairstats.operators.columns import aggregate
from pairstats.operators.skew import fits_broadcast, lookup_join
from pairstats.sources.scratch import materialize_and_clean_up, materialize

DEFAULT_DEPTH = 4

# A packed n-gram must fit in a signed 64-bit integer.
MAX_DEPTH = 6

# Never occurs in valid UTF-8, so it serves as both start-of-text padding and end-of-text symbol.
_BOUNDARY_BYTE = b"\xff"
_BITS_PER_BYTE = 8
_CONTENT_TYPE = "context trees"
_TIER_SCHEMA = "feature bigint, count bigint, mixed array<double>, rest array<double>, part array<double>"


def _context_mask(depth: int) -> int:
    """Return the bit mask selecting an n-gram's last byte and ``depth`` bytes of context."""
    return (1 << _BITS_PER_BYTE * (depth + 1)) - 1


def _grams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    byte_strings = to_list(pc.ascii_lower(texts).cast(pa.large_binary()))
    buffer = (
        _BOUNDARY_BYTE * 7
        + (_BOUNDARY_BYTE * (depth + 1)).join(byte_strings)
        + _BOUNDARY_BYTE
    )
    lengths = np.array([len(string) + 1 for string in byte_strings])
    windows = np.ndarray(len(buffer) - 7, ">i8", buffer, strides=(1,))
    padding_indices = concat_ranges(
        np.cumsum(lengths + depth)[:-1] - depth, np.full(len(lengths) - 1, depth)
    )
    ngrams = np.delete(windows & _context_mask(depth), padding_indices)
    return pa.array(ngrams), np.repeat(np.arange(len(lengths)), lengths)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    encoded = pc.dictionary_encode(values)
    return np.array([*map(math.lgamma, encoded.dictionary.to_numpy())])[
        encoded.indices.to_numpy()
    ]


def _kt_log_probability(ones: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a bit sequence with the given counts."""
    log_numerator = _log_gamma(ones + 0.5) + _log_gamma(total - ones + 0.5)
    return log_numerator - _log_gamma(total + 1) - math.log(math.pi)


def _weight_subtrees(batch: pa.RecordBatch, depths: range) -> pa.RecordBatch:
    """Apply context-tree weighting to complete subtrees over the given depths, deepest first.

    The probability of each of an n-gram's eight bits is ``mixed`` plus ``rest`` times its
    probability from deeper tiers. A node's log probability is split evenly across its n-grams and
    passed to the parent tier as ``part``.
    """
    ngrams = batch["feature"].to_numpy()
    counts = batch["count"].to_numpy()
    mixed_probs, residual_weights, log_prob_shares = (
        np.full((len(ngrams), _BITS_PER_BYTE), initial) for initial in (0.0, 1.0, 0.0)
    )
    is_leaf_tier = "part" not in batch.schema.names
    if not is_leaf_tier:
        log_prob_shares[:] = (
            batch["part"].flatten().to_numpy().reshape(log_prob_shares.shape)
        )
    for depth in depths:
        for bit in range(_BITS_PER_BYTE):
            node_ids = factorize(
                (ngrams & _context_mask(depth)) >> (_BITS_PER_BYTE - bit)
            )
            is_one = (ngrams >> (_BITS_PER_BYTE - 1 - bit)) & 1
            total = np.bincount(node_ids, counts)
            ones = np.bincount(node_ids, counts * is_one)
            weighted_log_prob = kt_log_prob = _kt_log_probability(ones, total)
            kt_weight = 1.0
            if depth != depths[0] or not is_leaf_tier:
                log_sum = np.logaddexp(
                    kt_log_prob, np.bincount(node_ids, log_prob_shares[:, bit])
                )
                weighted_log_prob = log_sum - math.log(2)
                kt_weight = np.exp(kt_log_prob - log_sum)[node_ids]
            same_bit_counts = np.where(is_one, ones[node_ids], (total - ones)[node_ids])
            kt_estimate = (same_bit_counts + 0.5) / (total[node_ids] + 1)
            mixed_probs[:, bit] = (
                kt_weight * kt_estimate + (1 - kt_weight) * mixed_probs[:, bit]
            )
            residual_weights[:, bit] *= 1 - kt_weight
            log_prob_shares[:, bit] = (weighted_log_prob / np.bincount(node_ids))[
                node_ids
            ]
    offsets = _BITS_PER_BYTE * np.arange(len(ngrams) + 1)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, matrix.ravel())
        for matrix in (mixed_probs, residual_weights, log_prob_shares)
    )
    return pa.record_batch(
        [ngrams, counts, *list_arrays], ["feature", "count", "mixed", "rest", "part"]
    )


def _tier_depths(depth: int) -> range:
    """Return the maximum depth of each tier, from the leaves to the root."""
    return range(depth, -1, -2)


def _with_subtree_key(ngrams: DataFrame, depth: int) -> DataFrame:
    mask = _context_mask(max(depth - 1, 0))
    return ngrams.selectExpr(
        "*", f"shiftright(feature & {mask}L, {_BITS_PER_BYTE}) AS subtree"
    )


def _weighed(subtrees: DataFrame, depth: int) -> DataFrame:
    """Apply :func:`_weight_subtrees` to one tier, adding the parent-tier n-gram as ``shorter``."""
    min_depth = max(depth - 1, 0)

    def weight_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "subtree"):
            yield _weight_subtrees(batch, range(depth, min_depth - 1, -1))

    # Tiers near the root have too few subtrees to fill many partitions.
    num_partitions = min(
        int(subtrees.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        16**min_depth,
    )
    return (
        subtrees.repartition(num_partitions, "subtree")
        .sortWithinPartitions("subtree")
        .mapInArrow(weight_partition, _TIER_SCHEMA)
        .selectExpr("*", f"feature & {_context_mask(min_depth - 1)}L AS shorter")
    )


def _roll_up_tier(tier: DataFrame) -> DataFrame:
    """Aggregate a tier into its parent tier's n-grams, summing ``count`` and ``part`` by suffix."""
    part_sum_expr = f"{elementwise_sql('sum(part[{i}])', _BITS_PER_BYTE)} AS part"
    sums = aggregate(tier, ["shorter"], "sum(count) AS count", part_sum_expr)
    return sums.withColumnRenamed("shorter", "feature")


def _mix_with_parent_tier(above: DataFrame, tier: DataFrame) -> DataFrame:
    above = above.selectExpr(
        "feature AS shorter", "mixed AS mixed_above", "rest AS rest_above"
    )
    return tier.join(above, "shorter").selectExpr(
        "feature",
        "count",
        f"{elementwise_sql('mixed_above[{i}] + rest_above[{i}] * mixed[{i}]', _BITS_PER_BYTE)} AS mixed",
        f"{elementwise_sql('rest_above[{i}] * rest[{i}]', _BITS_PER_BYTE)} AS rest",
    )


def _compute_code_lengths(tiers: Sequence[DataFrame]) -> DataFrame:
    """Return the first (deepest) tier's n-grams with their last byte's code length as ``bits``."""
    probability_expr = " * ".join(f"mixed[{bit}]" for bit in range(_BITS_PER_BYTE))
    mixtures = reduce(_mix_with_parent_tier, reversed(tiers))
    return mixtures.selectExpr("feature", "count", f"-log2({probability_expr}) AS bits")


def _fit(ngram_counts: DataFrame, depth: int) -> DataFrame:
    tiers = [_weighed(_with_subtree_key(ngram_counts, depth), depth)]
    inner_tiers = []
    for parent_depth in _tier_depths(depth)[1:]:
        tiers[-1] = materialize(tiers[-1])
        inner_tiers.append(
            _roll_up_tier(tiers[-1]).selectExpr("*", f"{parent_depth} AS depth")
        )
        tiers.append(
            _weighed(_with_subtree_key(inner_tiers[-1], parent_depth), parent_depth)
        )
    leaf_tier = _compute_code_lengths(tiers).selectExpr("*", f"{depth} AS depth")
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), inner_tiers, leaf_tier
    )


def _make_ngram_features(depth: int) -> FeatureExtractor:
    return FeatureExtractor("bigint", partial(_grams, depth=depth))


@dataclass(frozen=True)
class ContextTreeModel:
    """A context-tree weighting model backed by ``tiers``, a materialized table of n-grams.

    Every row has ``depth``, ``feature`` and ``count``. Rows of the deepest tier also have their
    code length in ``bits``; the others have the ``part`` aggregated from the tier below.
    """

    tiers: DataFrame
    depth: int = DEFAULT_DEPTH

    @classmethod
    def train(cls, docs: DataFrame, depth: int = DEFAULT_DEPTH) -> Self:
        """Train on the UTF-8 bytes of each text, ASCII-lowercased, plus an end-of-text symbol.

        ``depth`` is the maximum context length in bytes. Null texts are treated as empty, and
        duplicate rows are all counted. With no documents, every byte costs eight bits.
        """
        if not 0 <= depth <= MAX_DEPTH:
            raise ValueError(f"depth must be from 0 to {MAX_DEPTH}, not {depth}")
        ngram_counts = count_features(docs, _make_ngram_features(depth))
        return cls(
            materialize_and_clean_up(
                docs.sparkSession, lambda: _fit(ngram_counts, depth)
            ),
            depth,
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory so that it persists beyond the session."""
        save_model(self.tiers, path, _CONTENT_TYPE, depth=self.depth)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`, rejecting incomplete or unrelated output."""
        tiers, metadata = load_model(spark, path, _CONTENT_TYPE)
        return cls(tiers, metadata["depth"])

    def text_scores(self, docs: DataFrame) -> DataFrame:
        """Return each distinct text's log10 probability as ``score``, and its ``bits_per_byte``.

        The end-of-text symbol counts as one extra byte. Scoring does not update the model.
        """
        ngrams = self._grams(self.depth, "bits")
        sums = sum_feature_values(
            docs, _make_ngram_features(self.depth), ngrams, self._with_unseen
        )
        return sums.selectExpr(
            "key",
            "copies",
            "-bits * log10(2) AS score",
            "bits / n_features AS bits_per_byte",
        )

    def _grams(self, depth: int, *values: str) -> DataFrame:
        return self.tiers.filter(f"depth = {depth}").select("feature", "count", *values)

    def _with_unseen(self, requested: DataFrame) -> DataFrame:
        known = self._grams(self.depth, "bits")
        unseen = materialize(requested.distinct().join(known, "feature", "left_anti"))
        is_small = fits_broadcast(unseen)
        tiers = [
            _weighed(self._around(unseen, depth, is_small), depth).filter("count = 0")
            for depth in _tier_depths(self.depth)
        ]
        return known.union(materialize(_compute_code_lengths(tiers)))

    def _around(self, unseen: DataFrame, depth: int, is_small: bool) -> DataFrame:
        """Return the unseen n-grams together with the subtrees they belong to in one tier.

        Unseen n-grams get a count of 0, so they do not affect any estimate.
        """
        ngrams = unseen.selectExpr(
            f"feature & {_context_mask(depth)}L AS feature", "0L AS count"
        ).distinct()
        if depth < self.depth:
            ngrams = ngrams.selectExpr(
                "*", f"array_repeat(0D, {_BITS_PER_BYTE}) AS part"
            )
        known = _with_subtree_key(self._grams(depth, *ngrams.columns[2:]), depth)
        ngrams = _with_subtree_key(ngrams, depth)
        affected_subtrees = ngrams.select("subtree").distinct()
        return ngrams.unionByName(
            lookup_join(known, affected_subtrees, ["subtree"], "left_semi", is_small)
        )
