"""Partitioning and bucketing of a run's Parquet stages, so that readers scan only what they need.

A stage is partitioned by *spans* of decades, each identified by its start decade in ``since``. A
large decade gets its own span, while sparse decades share one to avoid small files. Counts are
partitioned by ``tag`` first, and are bucketed. Their few N rows are stored in a single file.
"""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from pairstats.session import MAX_OPEN_FILES_KEY
from pairstats.sources.manifests import PublishedOutput
from pairstats.sources.scratch import new_working_path

SPAN_COLUMN = "since"

# The first span has no lower bound: it also holds any decades before this value.
FIRST_SPAN = 0

# The first and last decade to read, inclusive.
DecadeRange = tuple[int, int]


def plan_spans(row_counts_by_decade: Mapping[int, int], min_rows: int) -> list[int]:
    """Group decades, latest first, into as many spans of at least ``min_rows`` as possible."""
    span_starts, row_count = [], 0
    for decade in sorted(row_counts_by_decade, reverse=True):
        row_count += row_counts_by_decade[decade]
        if row_count >= min_rows:
            span_starts.append(decade)
            row_count = 0
    return [FIRST_SPAN, *reversed(span_starts[:-1])]


def span_for_decade(spans: Sequence[int]) -> Column:
    """Return a column expression that maps ``decade`` to its span."""
    span = lit(FIRST_SPAN)
    for start in spans[1:]:
        span = when(col("decade") >= start, start).otherwise(span)
    return span


def list_stored_spans(outputs: Iterable[PublishedOutput]) -> list[int]:
    """Return the sorted spans in the outputs' partition paths, always including ``FIRST_SPAN``."""
    matches = (
        re.search(rf"\b{SPAN_COLUMN}=(\d+)/", name)
        for output in outputs
        for name in output.parts
    )
    return sorted({FIRST_SPAN, *(int(match[1]) for match in matches if match)})


def filter_decades(
    df: DataFrame, output: PublishedOutput | None, decades: DecadeRange | None
) -> DataFrame:
    """Filter to the decade range, if given, pruning span partitions where possible."""
    if decades:
        first, last = decades
        df = df.filter(col("decade").between(first, last))
        if output and SPAN_COLUMN in df.columns:
            spans = list_stored_spans([output])
            span_bounds = zip(spans, pairwise([-inf, *spans[1:], inf]))
            matching_spans = [
                span
                for span, (start, end) in span_bounds
                if start <= last and first < end
            ]
            is_decade_total = col("tag") == "N" if "tag" in df.columns else lit(False)
            df = df.filter(col(SPAN_COLUMN).isin(matching_spans) | is_decade_total)
    return df


class BucketSpec(NamedTuple):
    """The layout of files with the given ``schema``, hashed by ``keys`` into ``count`` buckets.

    Spark joins and aggregates bucketed files without a shuffle, but only through a catalog table.
    The manifest records the bucket count, so the table only has to exist while in use and no
    persistent metastore is needed.
    """

    count: int
    keys: Sequence[str]
    schema: str

    def dealt(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Repartition to one partition per bucket, by the bucket keys or equivalent ``keys``."""
        return df.repartition(self.count, *(keys or self.keys))

    @contextmanager
    def declared(
        self, spark: SparkSession, path: str, partition_ddl: str
    ) -> Iterator[str]:
        """Create an external table at ``path`` and yield its name. Drop it on exit; files remain."""
        table_name = f"spark_catalog.default.pairstats_{uuid.uuid4().hex}"
        # Without concurrent writers, Spark sorts on write, which would undo the caller's ordering.
        sort_clause = (
            ""
            if int(spark.conf.get(MAX_OPEN_FILES_KEY))
            else f"SORTED BY ({self.keys[0]})"
        )
        spark.sql(
            f"""CREATE TABLE {table_name} ({self.schema}) USING parquet PARTITIONED BY ({partition_ddl})
            CLUSTERED BY ({", ".join(self.keys)}) {sort_clause} INTO {self.count} BUCKETS
            LOCATION {_quote_sql_string(path)}"""
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    @contextmanager
    def table(self, spark: SparkSession, files: Iterable[str]) -> Iterator[DataFrame]:
        """Yield the files' parent directories as a single bucketed table, dropped on exit."""
        indexed_dirs = enumerate(sorted(set(map(posixpath.dirname, files))))
        partition_specs = [
            f"PARTITION (folder = {i}) LOCATION {_quote_sql_string(path)}"
            for i, path in indexed_dirs
        ]
        with self.declared(spark, new_working_path(spark), "folder int") as table_name:
            if partition_specs:
                spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
            yield spark.table(table_name).drop("folder")


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
