"""Small helpers for computing columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates."""
    return df.groupBy(*keys).agg(*map(expr, agg_exprs))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of a struct as columns, evaluating it once per row.

    Predicate pushdown would inline a plain projection into every downstream filter on its columns.
    Those filters cannot be pushed below a generator, so the fields are expanded with ``inline``.
    """
    return df.withColumn("_fields", struct).selectExpr(
        *df.columns, "inline(array(_fields))"
    )
