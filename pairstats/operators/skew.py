"""Joins and per-key sums that handle data skew by salting.

The rows of a skewed key are spread over as many salt buckets (*slices*) as needed; other keys incur
no extra cost. The salt is a hash of the row's values, so it is deterministic across task retries.
The choice of keys to salt affects only load balancing, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pairstats.operators.columns import aggregate
from pairstats.session import broadcast_bytes, rows_per_slice
from pairstats.sources.scratch import materialize

# Minimum slice size as a fraction of all rows with skewed keys. Only keys larger than a slice are
# broadcast, so their number is bounded by the inverse of this fraction.
_LEAST_SLICE_SHARE = 1e-5

BYTES_PER_FIELD = 16

# Expected sample count for a key that exactly fills one slice when estimating key sizes.
_SAMPLES_PER_SLICE = 1000


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast limit."""
    size_exprs = [f"{BYTES_PER_FIELD * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype == "string":
            size_exprs.append(f"ifnull(octet_length({name}), 0)")
        elif dtype == "array<double>":
            size_exprs.append(f"8 * size({name})")
    size_bytes = df.selectExpr(f"ifnull(sum({' + '.join(size_exprs)}), 0)").first()[0]
    return size_bytes <= broadcast_bytes(df.sparkSession)


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would process in too few tasks."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def _row_hash_sql(rows: DataFrame) -> str:
    """Return SQL hashing only string and integer columns, as recomputed doubles may differ."""
    hash_cols = [
        name for name, dtype in rows.dtypes if dtype in ("string", "bigint", "int")
    ]
    return f"xxhash64({', '.join(hash_cols)})"


def estimate_key_sizes(
    rows: DataFrame, keys: Sequence[str], row_id: str | None = None
) -> DataFrame:
    """Estimate ``key_rows`` for each skewed key by sampling in one scan; materialize the result.

    Given a ``row_id`` SQL expression, the other columns are computed only for the sampled rows.
    """
    slice_size = rows_per_slice(rows.sparkSession)
    stride = max(1, slice_size // _SAMPLES_PER_SLICE)
    row_hash = f"xxhash64({row_id})" if row_id else _row_hash_sql(rows)
    sample = rows.filter(f"pmod({row_hash}, {stride}) = 0")
    key_sizes = aggregate(sample, keys, f"{stride} * count(*) AS key_rows")
    return materialize(key_sizes.filter(f"key_rows > {slice_size}"))


def find_skewed_keys(key_sizes: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the keys that need salting with their number of ``_slices``, or None if none do."""
    slice_size = rows_per_slice(key_sizes.sparkSession)
    skewed_row_count = (
        key_sizes.filter(f"key_rows > {slice_size}")
        .selectExpr("sum(double(key_rows))")
        .first()[0]
    )
    if skewed_row_count is None:
        return None
    slice_size = max(slice_size, int(skewed_row_count * _LEAST_SLICE_SHARE))
    skewed_keys = key_sizes.filter(f"key_rows > {slice_size}")
    return broadcast(
        skewed_keys.selectExpr(*keys, f"ceil(key_rows / {slice_size}) AS _slices")
    )


def _salt_rows(rows: DataFrame, frequent: DataFrame, keys: list[str]) -> DataFrame:
    salt_expr = (
        f"if(_slices IS NULL, 0, pmod({_row_hash_sql(rows)}, _slices)) AS _slice"
    )
    return rows.join(frequent, keys, "left").selectExpr("*", salt_expr).drop("_slices")


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup_df`` of any size, replicating skewed keys' lookup rows per salt.

    ``keys`` are ordered from coarsest to finest. ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``. Passing ``key_sizes`` (the keys and ``key_rows``) saves a scan of ``rows``.
    """
    keys = list(keys)
    salted, join_keys = rows, keys[::-1]
    if skewed_keys := find_skewed_keys(
        key_sizes or estimate_key_sizes(rows, keys), keys
    ):
        salted = _salt_rows(rows, skewed_keys, keys)
        join_keys = [*join_keys, "_slice"]
        lookup_df = lookup_df.join(skewed_keys, keys, "left").selectExpr(
            *lookup_df.columns,
            "explode(sequence(0L, ifnull(_slices, 1) - 1)) AS _slice",
        )
    # Force a sort-merge join: compressed file sizes could lead Spark to broadcast millions of rows.
    # Sorting is fastest when the highest-cardinality key comes first.
    joined = salted.join(lookup_df.hint("merge"), join_keys, how)
    added_cols = [
        name for name in joined.columns if name not in (*rows.columns, "_slice")
    ]
    return joined.selectExpr(*rows.columns, *added_cols)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    is_small: bool | None = None,
    stored: DataFrame | None = None,
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small enough, otherwise :func:`salted_join`.

    The size of ``lookup_df`` is measured unless ``is_small`` supplies an earlier result. Without
    ``key_sizes``, skew is estimated from ``stored`` (a cheaper source) if given, else ``rows``.
    """
    if is_small is None:
        is_small = fits_broadcast(lookup_df)
    if is_small:
        return rows.join(broadcast(lookup_df), list(keys), how)
    key_sizes = key_sizes or estimate_key_sizes(stored or rows, keys)
    return salted_join(rows, lookup_df, keys, how, key_sizes)


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a ``summary`` that has one row per language, or per language and year or decade.

    It has at most 700 rows per language for any corpus, so it is broadcast without a size check.
    """
    if not set(keys) <= {"lang", "decade", "pub_year"}:
        raise ValueError(f"the calendar does not bound a table with the keys {keys}")
    return rows.join(broadcast(summary), list(keys), how)


def with_key_sums(
    rows: DataFrame,
    keys: Sequence[str],
    sum_exprs: dict[str, str],
    stored: DataFrame | None = None,
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """Append per-key sums; ``sum_exprs`` maps each output column to the SQL expression to sum.

    A window computes the sums in one shuffle. A skewed key would overload its window partition, so
    its sums are pre-aggregated and broadcast, and its rows are salted. The pre-aggregation reads
    ``stored``, a cheaper source of the same keys and values, if provided.
    """
    keys, stored = list(keys), stored or rows
    skewed_keys = find_skewed_keys(key_sizes or estimate_key_sizes(stored, keys), keys)
    if skewed_keys is None:
        return with_window_sums(rows, keys, sum_exprs)
    skewed_sums = aggregate(
        stored.join(skewed_keys, keys),
        [*keys, "_slices"],
        *(f"sum({expr}) AS _{name}" for name, expr in sum_exprs.items()),
    )
    salted = _salt_rows(rows, broadcast(skewed_sums), keys)
    return with_window_sums(salted, ["_slice", *keys], sum_exprs).selectExpr(
        *rows.columns, *(f"ifnull(_{name}, {name}) AS {name}" for name in sum_exprs)
    )


def with_window_sums(
    rows: DataFrame, keys: Sequence[str], sum_exprs: dict[str, str]
) -> DataFrame:
    """Append per-key sums like :func:`with_key_sums`, for keys known to fit in one slice."""
    window = f"OVER (PARTITION BY {', '.join(reversed(keys))})"
    return rows.selectExpr(
        "*", *(f"sum({expr}) {window} AS {name}" for name, expr in sum_exprs.items())
    )
