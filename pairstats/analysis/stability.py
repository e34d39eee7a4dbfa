"""Estimate the stability of top-k rankings under sampling noise with a Poisson bootstrap.

Each resample replaces every pair's count with a Poisson sample of that mean and re-ranks all pairs.
Samples are seeded by the pair's key, so they are regenerated on demand and never stored. Only the
totals are shuffled, as one compact row per word covering all resamples. The minimum and maximum
samples bound every score, so those rows are needed only for words in top-k candidate pairs.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from pairstats.analysis.poisson import pack_counts, sample_poisson, unpack_counts
from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_DECADE, PAIR
from pairstats.operators.ranking import DEFAULT_TOP_K, top_k, top_pairs
from pairstats.operators.skew import (
    join_summary,
    lookup_join,
    salted_join,
    with_key_sums,
)
from pairstats.operators.top_lists import rank_counts
from pairstats.session import rows_per_slice
from pairstats.sources.scratch import materialize
from pairstats.sources.tables import PAIR_COUNTS_SCHEMA

_KEYS = [*BY_DECADE, *PAIR]
_TOTAL_KEYS = [*BY_DECADE, "side", "word"]
_TOTALS_SCHEMA = "lang string, decade bigint, side string, word string, totals binary"
_RANGES_SCHEMA = f"{PAIR_COUNTS_SCHEMA}, low bigint, high bigint"
_BOUNDS_SCHEMA = f"{PAIR_COUNTS_SCHEMA}, sure double, most double"
_TOP_K_SCHEMA = (
    "lang string, decade bigint, w1 string, w2 string, resample bigint, llr double"
)
_ROWS_AT_A_TIME = 2000

# Cost of one pair with all its resamples, relative to an ordinary row.
_ROW_COST = 10

Batches = Iterator[pa.RecordBatch]


def estimate_top_k_stability(
    pairs: DataFrame, k: int = DEFAULT_TOP_K, resamples: int = 200
) -> DataFrame:
    """Estimate each top-k pair's ``stay_probability``, with standard error <= 0.5/sqrt(resamples).

    The result depends only on the materialized counts, not on how they are partitioned.
    """
    joined = candidates = _add_seed(_contenders(pairs, k, resamples))
    totals = materialize(
        _compute_resampled_totals(_add_seed(pairs), candidates, resamples)
    )
    for word_col, total_col in (("w1", "c1"), ("w2", "c2")):
        side_totals = (
            totals.filter(f"side = '{word_col}'")
            .drop("side")
            .toDF(*BY_DECADE, word_col, total_col)
        )
        joined = salted_join(joined, side_totals, [*BY_DECADE, word_col])

    num_buckets_expr = (
        f"ceil({_ROW_COST} * count(*) / {rows_per_slice(pairs.sparkSession)}) AS parts"
    )
    decade_totals = totals.filter("side = 'all'").selectExpr(*BY_DECADE, "totals AS n")
    decade_totals = decade_totals.join(
        aggregate(candidates, BY_DECADE, num_buckets_expr), list(BY_DECADE)
    )
    joined = join_summary(joined, decade_totals, BY_DECADE).selectExpr(
        "*", "pmod(seed, parts) AS part"
    )
    sorted_rows = _repartition_by_keys(
        joined, [*BY_DECADE, "part"]
    ).sortWithinPartitions(*_KEYS)
    partial_top_k = sorted_rows.mapInArrow(
        partial(_select_top_k_candidates, k=k, resamples=resamples), _TOP_K_SCHEMA
    )
    top_k_counts = aggregate(
        top_pairs(partial_top_k, [*BY_DECADE, "resample"], k),
        _KEYS,
        "count(*) AS stays",
    )
    probability_expr = f"ifnull(stays, 0) / {resamples} AS stay_probability"
    ranked = rank_counts(pairs, BY_DECADE, k).join(top_k_counts, _KEYS, "left")
    return ranked.selectExpr(*BY_DECADE, "rank", *PAIR, probability_expr)


def _add_seed(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(*_KEYS, "c12", f"xxhash64({', '.join(_KEYS)}) AS seed")


def _compute_score_bounds(batches: Batches) -> Batches:
    """Compute lower (``sure``) and upper (``most``) bounds on each pair's resampled score.

    The lower bound is null if any of the pair's samples is 0. When negated for pairs that are
    rarer than expected, the score increases with the counts of the pair and of unrelated pairs,
    and decreases with those of other pairs that share a word with it. It is therefore bounded by
    two contingency tables built from the minimum and maximum samples.
    """

    def compute_signed_llr(
        batch: pa.RecordBatch, bound: str, opposite: str
    ) -> np.ndarray:
        n11, *marginals, n = (
            batch[f"{prefix}{bound}"].to_numpy()
            for prefix in ("", "w1_", "w2_", "all_")
        )
        n12, n21 = (
            np.subtract(batch[f"{word_col}_{opposite}"], batch[opposite])
            for word_col in PAIR
        )
        n22 = n - marginals[0] - (marginals[1] - n11)
        sign = np.sign(n11.astype(float) * n22 - n12.astype(float) * n21)
        return sign * _compute_llr(n11, n11 + n12, n11 + n21, n11 + n12 + n21 + n22)

    for batch in batches:
        low = compute_signed_llr(batch, "low", "high")
        high = compute_signed_llr(batch, "high", "low")
        # Subtract a safety margin that exceeds any rounding error.
        lower_bound = (
            np.maximum(low, -high).clip(0)
            - 0.001
            - 1e-12 * batch["all_high"].to_numpy()
        )
        result = batch.select([*_KEYS, "c12"])
        result = result.append_column(
            "sure", pa.array(lower_bound, mask=batch["low"].to_numpy() == 0)
        )
        yield result.append_column("most", pa.array(np.maximum(high, -low)))


def _contenders(pairs: DataFrame, k: int, resamples: int) -> DataFrame:
    """Materialize the top-k candidates, pruning pairs that ``k`` others outscore in all resamples."""

    def add_sample_range(batches: Batches) -> Batches:
        for batch, _ in _iter_sub_batches(batches, BY_DECADE):
            samples = _resample_counts(batch, resamples)
            batch = batch.drop_columns("seed").append_column(
                "low", pa.array(samples.min(axis=1))
            )
            yield batch.append_column("high", pa.array(samples.max(axis=1)))

    joined = ranges = materialize(
        _add_seed(pairs).mapInArrow(add_sample_range, _RANGES_SCHEMA)
    )
    for word_col in PAIR:
        sum_cols = {f"{word_col}_{bound}": bound for bound in ("low", "high")}
        joined = with_key_sums(joined, [*BY_DECADE, word_col], sum_cols, ranges)
    decade_totals = aggregate(
        ranges, BY_DECADE, "sum(low) AS all_low", "sum(high) AS all_high"
    )
    joined = join_summary(joined, decade_totals, BY_DECADE)
    bounds = materialize(joined.mapInArrow(_compute_score_bounds, _BOUNDS_SCHEMA))
    top_lower_bounds = top_k(
        bounds.filter("sure IS NOT NULL"), BY_DECADE, [desc("sure")], k
    )
    thresholds = top_lower_bounds.filter(f"rank = {k}").selectExpr(
        *BY_DECADE, "sure AS bar"
    )
    candidates = join_summary(bounds, thresholds, BY_DECADE, "left").filter(
        "bar IS NULL OR most >= bar"
    )
    return materialize(candidates.select(*_KEYS, "c12"))


def _repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition to a fixed partition count, since the data is small but CPU-intensive."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys)


def _iter_sub_batches(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield small batches of sorted rows, each with the start offsets of its key groups."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_A_TIME):
            sub_batch = batch.slice(start, _ROWS_AT_A_TIME)
            key_changes = [
                np.asarray(pc.not_equal(sub_batch[key][1:], sub_batch[key][:-1]))
                for key in keys
            ]
            yield sub_batch, np.flatnonzero(
                np.append(True, np.any(key_changes, axis=0))
            )


def _resample_counts(batch: pa.RecordBatch, resamples: int) -> np.ndarray:
    return sample_poisson(batch["seed"].to_numpy(), batch["c12"].to_numpy(), resamples)


def _compute_resampled_totals(
    pairs: DataFrame, candidates: DataFrame, resamples: int
) -> DataFrame:
    """Compute per-resample ``totals`` over all pairs, for the candidates' words and decades."""

    def sum_by_key(batches: Batches) -> Batches:
        pending_key = pending_sums = None
        for batch, group_starts in _iter_sub_batches(batches, _TOTAL_KEYS):
            if "totals" in batch.schema.names:
                counts = unpack_counts(batch["totals"], resamples)
            else:
                counts = _resample_counts(batch, resamples)
            keys = batch.select(_TOTAL_KEYS).take(group_starts)
            sums = np.add.reduceat(counts, group_starts)
            if pending_key is not None and pending_key.equals(keys[:1]):
                sums[:1] += pending_sums
            elif pending_key is not None:
                keys = pa.concat_batches([pending_key, keys])
                sums = np.vstack([pending_sums, sums])
            pending_key, pending_sums = keys[-1:], sums[-1:]
            yield keys.append_column("totals", pack_counts(sums))[:-1]
        if pending_key is not None:
            yield pending_key.append_column("totals", pack_counts(pending_sums))

    # Pre-aggregate within each partition, so a frequent word shuffles only one row per task.
    unpivot_expr = "stack(3, 'w1', w1, 'w2', w2, 'all', '') AS (side, word)"
    candidate_keys = materialize(
        candidates.selectExpr(*BY_DECADE, unpivot_expr).distinct()
    )
    unpivoted = pairs.selectExpr(*BY_DECADE, unpivot_expr, "seed", "c12")
    unpivoted = _repartition_by_keys(
        lookup_join(unpivoted, candidate_keys, _TOTAL_KEYS, "left_semi"), ["seed"]
    )
    partial_sums = unpivoted.sortWithinPartitions(*_TOTAL_KEYS).mapInArrow(
        sum_by_key, _TOTALS_SCHEMA
    )
    shuffled = _repartition_by_keys(partial_sums, _TOTAL_KEYS)
    return shuffled.sortWithinPartitions(*_TOTAL_KEYS).mapInArrow(
        sum_by_key, _TOTALS_SCHEMA
    )


def _compute_llr(
    c12: np.ndarray, c1: np.ndarray, c2: np.ndarray, n: np.ndarray
) -> np.ndarray:
    half_llr = np.zeros(c12.shape)
    for row_total, w2_count in ((c1, c12), (n - c1, c2 - c12)):
        for observed, column_total in ((w2_count, c2), (row_total - w2_count, n - c2)):
            expected = row_total / np.maximum(n, 1) * column_total
            ratio = np.divide(
                observed, expected, out=np.ones(c12.shape), where=observed > 0
            )
            half_llr += observed * np.log(ratio)
    return 2 * half_llr


def _score_resamples(
    c12: np.ndarray, c1: np.ndarray, c2: np.ndarray, n: np.ndarray
) -> np.ndarray:
    """Return each sample's log-likelihood ratio to six decimals, or -inf where ``c12`` is 0."""
    return np.where(c12 > 0, np.round(_compute_llr(c12, c1, c2, n), 6), -np.inf)


def _select_top_k_candidates(batches: Batches, k: int, resamples: int) -> Batches:
    """Yield the samples that enter the running top ``k`` of their resample; earlier rows win ties."""
    current_decade = top_scores = None
    for batch, group_starts in _iter_sub_batches(batches, BY_DECADE):
        for start, end in pairwise([*group_starts, len(batch)]):
            rows = batch[start:end]
            if (decade := [rows[key][0] for key in BY_DECADE]) != current_decade:
                current_decade = decade
                top_scores = np.full((k, resamples), -np.inf)
            packed_totals = rows["c1"], rows["c2"], rows["n"][:1]
            totals = (unpack_counts(column, resamples) for column in packed_totals)
            scores = np.vstack(
                [
                    top_scores,
                    _score_resamples(_resample_counts(rows, resamples), *totals),
                ]
            )
            top_scores = np.partition(scores, -k, axis=0)[-k:]
            is_above = scores > top_scores[0]
            is_tied = scores == top_scores[0]
            in_top_k = is_above | is_tied & (
                np.cumsum(is_tied, axis=0) + is_above.sum(axis=0) <= k
            )
            row_idx, resample_idx = np.nonzero((in_top_k & np.isfinite(scores))[k:])
            result = (
                rows.select(_KEYS)
                .take(row_idx)
                .append_column("resample", pa.array(resample_idx))
            )
            yield result.append_column(
                "llr", pa.array(scores[row_idx + k, resample_idx])
            )


@query
def top_pair_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how likely each top pair is to stay in the top k under sampling noise."""
    return estimate_top_k_stability(Corpus(spark, data_dir).decade_counts())
