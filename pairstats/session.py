"""Spark session setup for the CLI, and the broadcast and skew thresholds used to plan joins."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.pairstats.broadcastBytes"
ROWS_PER_SLICE_KEY = "spark.pairstats.rowsPerSlice"

# Concurrent file writers let a task skip sorting its rows by the partition columns.
MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def get_session(app_name: str = "pairstats") -> SparkSession:
    """Return a session with the settings that results depend on.

    ANSI mode raises on 64-bit overflow instead of returning a wrong total. Cluster size,
    memory and shuffle partitions are left to ``spark-submit``.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    spark.conf.set(MAX_OPEN_FILES_KEY, spark.conf.get(MAX_OPEN_FILES_KEY, "32"))
    return spark


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured table size, in bytes, to broadcast instead of shuffle."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 << 20)))


def rows_per_slice(spark: SparkSession) -> int:
    """Return the per-key row limit above which a skewed key is split across tasks."""
    return int(spark.conf.get(ROWS_PER_SLICE_KEY, "250000"))
