"""Bucketed count tables and the two joins that attach word totals to pairs.

Pairs are bucketed by their first word, and the totals of both words are bucketed by the same hash.
First-word totals and the first join therefore need no shuffle, and the second join shuffles only
the pairs. Each task hash-joins its pairs to the totals of one bucket, so neither join sorts.

A frequent word would skew its bucket, so its pairs are salted. Its total records the number of
``slices``, and each pair's ``slice`` is part of the hash. These few totals are joined separately.
"""

import math
from collections import Counter
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from pairstats.operators.columns import aggregate
from pairstats.operators.skew import estimate_key_sizes, find_skewed_keys, lookup_join
from pairstats.operators.stored_counts import BY_RUN
from pairstats.session import rows_per_slice
from pairstats.sources.scratch import materialize
from pairstats.sources.stage_tables import BucketSpec, plan_spans
from pairstats.sources.tables import create_literal_df

_OTHER_KEYS = ("slice", "decade", "lang", "run_id")

# Each bucket is one task: about this many slices, or a fraction of a slice if cores would be idle.
_SLICES_PER_BUCKET = 16
_BUCKETS_PER_SLICE = 8


def make_count_buckets(num_buckets: int) -> BucketSpec:
    """Build the bucket spec for a table of tagged counts."""
    schema = (
        "run_id string, lang string, decade bigint, p1 string, p2 string, count bigint"
    )
    return BucketSpec(
        num_buckets, ("p1", *_OTHER_KEYS), f"{schema}, slice int, slices int"
    )


def _slice_sql(other_word_col: str) -> str:
    return f"int(pmod(xxhash64({other_word_col}), ifnull(slices, 1))) AS slice"


def _to_tagged_totals(totals: DataFrame, tag: str) -> DataFrame:
    columns = (
        "p1",
        "string(NULL) AS p2",
        "count",
        "0 AS slice",
        "int(slices) AS slices",
    )
    return totals.selectExpr(*BY_RUN, *columns, f"'{tag}' AS tag")


@dataclass(frozen=True)
class BucketedCounts:
    """A stored table of ``c12`` per run, language, decade and pair, with its bucket layout."""

    pairs: DataFrame
    decade_totals: DataFrame
    buckets: BucketSpec
    spans: list[int]
    has_slices: bool

    @classmethod
    def of(cls, pairs: DataFrame) -> Self:
        """Size buckets and spans from per-decade counts, which are few enough to collect."""
        spark = pairs.sparkSession
        decade_sizes = Counter()
        decade_stats = aggregate(
            pairs, BY_RUN, "sum(c12) AS n", "count(*) AS pairs"
        ).collect()
        for row in decade_stats:
            decade_sizes[row.decade] += row.pairs
        slice_size = rows_per_slice(spark)
        num_slices = decade_sizes.total() / slice_size
        parallelism = min(
            spark.sparkContext.defaultParallelism, num_slices * _BUCKETS_PER_SLICE
        )
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        buckets = make_count_buckets(
            min(
                math.ceil(max(num_slices / _SLICES_PER_BUCKET, parallelism, 1)),
                max_buckets,
            )
        )
        totals = [(*row[:3], None, None, row.n, 0, None, "N") for row in decade_stats]
        return cls(
            pairs,
            create_literal_df(spark, totals, f"{buckets.schema}, tag string"),
            buckets,
            plan_spans(decade_sizes, buckets.count * slice_size),
            has_slices=max(decade_sizes.values(), default=0) > slice_size,
        )

    def pair_rows(self) -> DataFrame:
        """Return the C12 rows, with one partition per bucket."""
        word_keys = [*BY_RUN, "w1"]
        df = self.pairs.selectExpr("*", "int(NULL) AS slices")
        key_sizes = self.has_slices and estimate_key_sizes(self.pairs, word_keys)
        if skewed_keys := key_sizes and find_skewed_keys(key_sizes, word_keys):
            df = self.pairs.join(skewed_keys, word_keys, "left").selectExpr(
                "*", "int(_slices) AS slices"
            )
        columns = ("w1 AS p1", "w2 AS p2", "c12 AS count", _slice_sql("w2"), "slices")
        bucketed = self.buckets.dealt(df.selectExpr(*BY_RUN, *columns))
        return bucketed.selectExpr("*", "'C12' AS tag")

    def total_rows(self, stored_pairs: DataFrame) -> DataFrame:
        """Return the C1 and C2 rows. Unsalted first words are aggregated without a shuffle."""
        word_keys = [*BY_RUN, "p1"]
        total_expr = "sum(count) AS count"
        unsalted = aggregate(
            stored_pairs.filter("slices IS NULL"), self.buckets.keys, total_expr
        )
        salted = aggregate(
            stored_pairs.filter("slices IS NOT NULL"),
            [*word_keys, "slices"],
            total_expr,
        )
        slices_expr = f"nullif(ceil(count(*) / {rows_per_slice(self.pairs.sparkSession)}), 1) AS slices"
        second_words = self.pairs.selectExpr(*BY_RUN, "w2 AS p1", "c12 AS count")
        shuffled_totals = _to_tagged_totals(salted, "C1").union(
            _to_tagged_totals(
                aggregate(second_words, word_keys, total_expr, slices_expr), "C2"
            )
        )
        colocated_totals = _to_tagged_totals(
            unsalted.selectExpr("*", "NULL AS slices"), "C1"
        )
        return colocated_totals.union(self.buckets.dealt(shuffled_totals))


def _with_sliced_totals(
    pairs: DataFrame, totals: DataFrame, word_col: str
) -> DataFrame:
    salted = totals.filter("slices > 1").selectExpr(
        *BY_RUN, f"p1 AS {word_col}", "count", "slices"
    )
    lookup = materialize(salted.withColumnRenamed("count", "sliced_total"))
    return lookup_join(pairs, lookup, [*BY_RUN, word_col], "left")


def _with_bucket_totals(
    pairs: DataFrame, totals: DataFrame, word_col: str
) -> DataFrame:
    lookup = totals.selectExpr(*BY_RUN, f"p1 AS {word_col}", "slice", "count AS total")
    return pairs.join(lookup.hint("shuffle_hash"), [word_col, *_OTHER_KEYS], "left")


def attach_first_totals(
    pairs: DataFrame, totals: DataFrame, has_slices: bool
) -> DataFrame:
    """Convert the bucketed C12 rows to pairs and join ``c1`` from the bucketed C1 rows."""
    renamed = pairs.selectExpr(*BY_RUN, "p1 AS w1", "p2 AS w2", "count AS c12", "slice")
    df = _with_bucket_totals(renamed, totals, "w1")
    total_expr = "total"
    if has_slices:
        df = _with_sliced_totals(df, totals, "w1")
        total_expr = "ifnull(total, sliced_total)"
    return df.selectExpr(*BY_RUN, "w1", "w2", "c12", f"{total_expr} AS c1").filter(
        "c1 >= 0"
    )


def attach_second_totals(
    pairs: DataFrame, totals: DataFrame, num_buckets: int, has_slices: bool
) -> DataFrame:
    """Join ``c2`` from the bucketed C2 rows. ``pairs`` need not be bucketed and is scanned once."""
    df = pairs.selectExpr("*", "int(NULL) AS slices")
    total_expr = "total"
    if has_slices:
        df = _with_sliced_totals(pairs, totals, "w2")
        total_expr = "ifnull(total, sliced_total)"
    df = df.selectExpr("*", _slice_sql("w1"))
    df = make_count_buckets(num_buckets).dealt(df, ["w2", *_OTHER_KEYS])
    df = _with_bucket_totals(df, totals, "w2")
    return df.selectExpr(*pairs.columns, f"{total_expr} AS c2").filter("c2 >= 0")
