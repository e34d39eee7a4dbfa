"""Top-k rankings, row numbers and running totals that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, expr, lit, pmod, row_number, xxhash64

from pairstats.functions.association import round_score
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import PAIR
from pairstats.sources.scratch import materialize

DEFAULT_TOP_K = 100

SortOrder = Sequence[Column | str]


def ranking_order() -> list[Column | str]:
    """Return the sort order of all published rankings: score descending, ties broken by word."""
    return [round_score("llr").desc(), *PAIR, "llr"]


def top_k(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Each task keeps only its local top ``k`` rows per group before the shuffle. Spark applies this
    optimization for small ``k``; for larger ``k``, groups are first limited within hash buckets.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    def limit_per_group(candidates: DataFrame, *keys: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*reversed(keys)).orderBy(*order))
        return candidates.withColumn("rank", rank).filter(f"rank <= {k}")

    conf = df.sparkSession.conf
    if k >= int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_buckets = int(conf.get("spark.sql.shuffle.partitions"))
        df = limit_per_group(
            df, *group_cols, pmod(xxhash64(*df.columns), lit(num_buckets))
        ).drop("rank")
    return limit_per_group(df, *group_cols)


def top_pairs(
    scored: DataFrame, group_cols: Sequence[str], k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` highest-scoring pairs of each group, with their ``rank``."""
    return top_k(scored, group_cols, ranking_order(), k)


def _slice_offsets(
    partitioned: DataFrame, group_cols: Sequence[str], weight: str
) -> DataFrame:
    """Return the total weight in preceding partitions, at most one row per group and partition."""
    partition_sums = aggregate(
        partitioned, [*group_cols, "_slice"], f"sum({weight}) AS _weight"
    )
    group_window = f"PARTITION BY {', '.join(group_cols)}"
    return partition_sums.selectExpr(
        *group_cols,
        "_slice",
        f"sum(_weight) OVER ({group_window} ORDER BY _slice) - _weight AS _offset",
        f"sum(_weight) OVER ({group_window}) AS group_total",
    )


def with_position(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Append each row's 1-based ``position`` in its group. Intended for a few groups of any size.

    Rows are range-partitioned and sorted, so a large group spans many tasks. A row's position is
    its row number within the partition plus the group's row count in preceding partitions.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order).sortWithinPartitions(
        *group_cols, *order
    )
    partitioned = materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _place",
        )
    )
    keys = [*group_cols, "_slice"]
    start_ids = aggregate(partitioned, keys, "min(_place) AS _start")
    offsets = _slice_offsets(partitioned, group_cols, "1").join(start_ids, keys)
    return partitioned.join(broadcast(offsets), keys).selectExpr(
        *df.columns, "_offset + (_place - _start) + 1 AS position"
    )


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, weight: str
) -> DataFrame:
    """Append ``ahead``, the summed ``weight`` of the group's preceding rows, and ``group_total``.

    Intended for a few groups of any size; ``order`` must have no ties within a group. The work is
    distributed in the same way as in :func:`with_position`.
    """
    range_partitioned = df.repartitionByRange(*group_cols, *order)
    partitioned = materialize(
        range_partitioned.selectExpr("*", "spark_partition_id() AS _slice")
    )
    keys = [*group_cols, "_slice"]
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn("_through", expr(f"sum({weight})").over(window))
        .join(broadcast(_slice_offsets(partitioned, group_cols, weight)), keys)
        .selectExpr(
            *df.columns, f"_offset + _through - {weight} AS ahead", "group_total"
        )
    )
