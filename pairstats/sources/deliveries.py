"""Split a table of historical deliveries for jobs that process one batch at a time."""

import uuid

from pyspark.sql import DataFrame

from pairstats.session import MAX_OPEN_FILES_KEY
from pairstats.sources.filesystem import FileSystem


def _write_unsorted(df: DataFrame, partition_by: str, folder: str) -> None:
    """Write with one open file per partition, so tasks need not buffer and sort their whole split.

    This requires a session-level config. Other jobs may share the session, so use a separate one.
    """
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    write_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - write_session.conf.getAll.items():
        write_session.conf.set(key, value)
    write_session.conf.set(MAX_OPEN_FILES_KEY, spark.conf.get(MAX_OPEN_FILES_KEY, "32"))
    df.createGlobalTempView(view_name)
    try:
        view_df = write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        view_df.write.partitionBy(partition_by).parquet(folder)
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def split_deliveries(history_df: DataFrame, folder: str) -> dict[int, str]:
    """Write one partition per ``batch_no`` in a single pass and return the paths in batch order."""
    _write_unsorted(
        history_df.selectExpr("*", "batch_no AS delivery"), "delivery", folder
    )
    paths = FileSystem(history_df.sparkSession, folder).glob(f"{folder}/delivery=*")
    return dict(sorted((int(path.rsplit("=", 1)[1]), path) for path in paths))
