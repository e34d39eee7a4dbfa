"""Working tables in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from pairstats.sources.filesystem import FileSystem

_working_folders: dict[str, str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the local-mode fallback for the shared directory, deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="pairstats-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{_local_temp_folder().name}"


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, persistent path in the shared directory for a job with no output path."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _working_folder(spark: SparkSession) -> str:
    root = shared_folder(spark)
    if root not in _working_folders:
        _working_folders[root] = FileSystem(spark, root).session_folder(root, "working")
    return _working_folders[root]


def new_working_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, deleted when the application or scope exits."""
    return f"{_scoped_folder.get() or _working_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def working_scope(spark: SparkSession) -> Iterator[None]:
    """Delete temporary tables created in the block on exit. Required for long-running jobs."""
    parent = _working_folder(spark)
    with FileSystem(spark, parent).staging_folder(parent) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a temporary Parquet table and read it back.

    Unlike caching, this survives executor loss, truncates the lineage, allows downstream column
    pruning, and gives the optimizer accurate size statistics.
    """
    return _write_and_reload(df, new_working_path(df.sparkSession))


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``compute`` and delete its intermediate tables."""
    path = new_working_path(spark)
    with working_scope(spark):
        return _write_and_reload(compute(), path)


class LoopCheckpoint:
    """A checkpoint for a DataFrame updated in a loop. Only the latest version is retained."""

    def __init__(self) -> None:
        self._remove_latest: Callable[[], object] = lambda: None

    def update(self, df: DataFrame) -> DataFrame:
        """:func:`materialize` the next version. The previous version can no longer be read."""
        spark = df.sparkSession
        parent = _scoped_folder.get() or _working_folder(spark)
        folder, cleanup = FileSystem(spark, parent).removable_folder(parent)
        checkpoint_df = _write_and_reload(df, f"{folder}/rows")
        self._remove_latest()
        self._remove_latest = cleanup
        return checkpoint_df
