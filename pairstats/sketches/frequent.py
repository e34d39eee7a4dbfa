"""Find frequent pairs in one pass with mergeable Misra-Gries summaries (Agarwal et al. 2012).

Each task keeps a fixed number of counters per decade, so the shuffle size does not grow with the
number of distinct pairs.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_DECADE, PAIR
from pairstats.operators.skew import join_summary
from pairstats.sources.scratch import materialize

_BATCHES_PER_MERGE = 50


def build_frequency_summaries(records_df: DataFrame, num_counters: int) -> DataFrame:
    """Build per-task summaries with columns ``lang``, ``decade``, ``w1``, ``w2`` and ``weight``.

    When a decade exceeds ``num_counters`` pairs, all are decremented by the weight of the first pair
    past the limit, leaving at most that many. The decrements accumulate in a row with null words, so
    weights still sum to the decade's total, and a pair is undercounted by at most
    1 / (``num_counters`` + 1) of that row's weight.
    """
    group_keys = list(BY_DECADE)
    pair_keys = [*BY_DECADE, *PAIR]

    def sum_weights(table: pa.Table, keys: list[str]) -> pa.Table:
        sums = table.group_by(keys, use_threads=False).aggregate([("weight", "sum")])
        return sums.rename_columns({"weight_sum": "weight"})

    def prune_counters(table: pa.Table) -> tuple[pa.Table, pa.Table]:
        order_by = [
            *((name, "ascending") for name in group_keys),
            ("weight", "descending"),
        ]
        pairs = sum_weights(table, pair_keys).sort_by(order_by)
        decade_counts = (
            pairs.group_by(group_keys)
            .aggregate([([], "count_all")])
            .sort_by(order_by[:-1])
        )
        group_sizes = decade_counts["count_all"].to_numpy()
        weights = pairs["weight"].to_numpy()
        cutoff_indices = np.minimum(
            group_sizes.cumsum() - group_sizes + num_counters, len(weights) - 1
        )
        cutoff_weights = np.where(
            group_sizes > num_counters, weights[cutoff_indices], 0
        )
        decrements = np.minimum(weights, cutoff_weights.repeat(group_sizes))
        remaining = (
            pairs.select(pair_keys)
            .append_column("weight", [weights - decrements])
            .filter(weights > decrements)
        )
        return remaining, pairs.select(group_keys).append_column("weight", [decrements])

    def union_tables(*tables: pa.Table) -> pa.Table:
        return pa.concat_tables(tables, promote_options="default")

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters, decrement_totals = [], []
        while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
            remaining, decrements = prune_counters(
                union_tables(*counters, pa.Table.from_batches(chunk))
            )
            counters = [remaining]
            decrement_totals = [
                sum_weights(union_tables(*decrement_totals, decrements), group_keys)
            ]
        if counters:
            yield from union_tables(*counters, *decrement_totals).to_batches()

    weighted_df = records_df.selectExpr(*pair_keys, "occurrences AS weight")
    schema = "lang string, decade bigint, w1 string, w2 string, weight bigint"
    return weighted_df.mapInArrow(summarize_partition, schema)


def frequent_pairs(
    records_df: DataFrame, share: float = 0.001, error: float = 0.0005
) -> DataFrame:
    """Return all pairs with at least ``share`` of their decade, and none below ``share - error``.

    ``count_estimate`` never overcounts, and undercounts by less than ``error`` * the decade's ``n``.
    """
    if not 0 < error < share:
        raise ValueError("the error must be positive and smaller than the share")
    num_counters = math.ceil(1 / error)
    pair_keys = [*BY_DECADE, *PAIR]
    # Summaries depend on row order, so materialize them before a retry can recompute them.
    summaries_df = materialize(build_frequency_summaries(records_df, num_counters))
    decade_totals_df = aggregate(
        summaries_df,
        BY_DECADE,
        "sum(weight) AS n",
        f"sum(if(w1 IS NULL, weight, 0)) DIV {num_counters + 1} AS most_lost",
    )
    return (
        aggregate(summaries_df, pair_keys, "sum(weight) AS weight")
        .transform(join_summary, decade_totals_df, BY_DECADE)
        .filter(f"w1 IS NOT NULL AND weight + most_lost >= {share:.12f} * n")
        .selectExpr(*pair_keys, "weight AS count_estimate", "n")
    )


@query
def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with at least 0.1% of their decade's total, using a cheap bounded-error sketch."""
    return frequent_pairs(Corpus(spark, data_dir).kept_rows())
