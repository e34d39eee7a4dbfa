"""Add marginal totals and log-likelihood ratios to pair counts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pairstats.functions.association import is_strong, log_likelihood
from pairstats.operators.counts import group_totals
from pairstats.operators.skew import (
    BYTES_PER_FIELD,
    estimate_key_sizes,
    lookup_join,
    with_key_sums,
    with_window_sums,
)
from pairstats.session import broadcast_bytes, rows_per_slice
from pairstats.sources.scratch import materialize

_TOTAL_COLUMN_BY_WORD = {"w1": "c1", "w2": "c2"}


@dataclass(frozen=True)
class GroupSizes:
    """Per-group ``totals``, whether they can be broadcast, and the largest group's pair count."""

    totals: DataFrame
    are_few: bool
    largest: int

    @classmethod
    def measure(cls, totals: DataFrame) -> "GroupSizes":
        """Materialize and measure a table with each group's ``n`` and number of ``pairs``."""
        materialized = materialize(totals)
        num_groups, max_pairs = materialized.selectExpr(
            "count(*)", "ifnull(max(pairs), 0)"
        ).first()
        row_bytes = BYTES_PER_FIELD * len(materialized.columns)
        return cls(
            materialized,
            num_groups * row_bytes <= broadcast_bytes(materialized.sparkSession),
            max_pairs,
        )


def with_totals(
    pairs: DataFrame, group_cols: Sequence[str], sizes: GroupSizes | None = None
) -> DataFrame:
    """Append ``c1``, ``c2`` and ``n`` to pair counts that have one row per group and pair.

    ``pairs`` is scanned several times, so it should be materialized; it is shuffled twice.
    """
    sizes = sizes or GroupSizes.measure(group_totals(pairs, group_cols))
    df = pairs
    if sizes.largest <= rows_per_slice(pairs.sparkSession):
        for word_col, total_col in _TOTAL_COLUMN_BY_WORD.items():
            df = with_window_sums(df, [*group_cols, word_col], {total_col: "c12"})
    else:
        unpivoted = pairs.selectExpr(
            *group_cols,
            *_TOTAL_COLUMN_BY_WORD,
            "stack(2, 'w1', w1, 'w2', w2) AS (_side, _word)",
        )
        keys = [*group_cols, "_side", "_word"]
        key_sizes = estimate_key_sizes(unpivoted, keys, row_id="concat(w1, ' ', w2)")
        for word_col, total_col in _TOTAL_COLUMN_BY_WORD.items():
            word_key_sizes = key_sizes.filter(
                f"_side = '{word_col}'"
            ).withColumnRenamed("_word", word_col)
            df = with_key_sums(
                df, [*group_cols, word_col], {total_col: "c12"}, pairs, word_key_sizes
            )
    totals = sizes.totals.select(*group_cols, "n")
    joined = lookup_join(df, totals, group_cols, is_small=sizes.are_few, stored=pairs)
    return joined.selectExpr(*df.columns, "n")


def score_pairs(
    pairs: DataFrame, group_cols: Sequence[str], sizes: GroupSizes | None = None
) -> DataFrame:
    """Apply :func:`with_totals` and append the log-likelihood ratio ``llr``."""
    return with_totals(pairs, group_cols, sizes).withColumn("llr", log_likelihood())


def filter_significant_pairs(scored: DataFrame) -> DataFrame:
    """Keep the scored pairs that occur significantly more often than expected by chance."""
    return scored.filter(is_strong())
