"""Input table schemas, and helpers for reading and writing typed tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pairstats.sources.manifests import publishing, whole

_STOPWORD_LINES_SCHEMA = "line_id bigint, lang string, line_text string"
_STAGE_LINES_SCHEMA = "line_id bigint, run_id string, line_text string"

PAIR_COUNTS_SCHEMA = "lang string, decade bigint, w1 string, w2 string, c12 bigint"

SCHEMAS = {
    "ngram_records": "record_id bigint, lang string, rec_key string, rec_value string",
    "pair_years": (
        "row_id bigint, lang string, w1 string, w2 string, pub_year int, occurrences bigint, "
        "page_count bigint, volume_count bigint, batch_no int, counted_at timestamp_ntz"
    ),
    "periodical_pairs": (
        "row_id bigint, lang string, w1 string, w2 string, pub_year int, occurrences bigint"
    ),
    "stopword_lines": _STOPWORD_LINES_SCHEMA,
    "custom_stopword_lines": _STOPWORD_LINES_SCHEMA,
    "count_lines": _STAGE_LINES_SCHEMA,
    "join1_lines": _STAGE_LINES_SCHEMA,
    "join2_lines": _STAGE_LINES_SCHEMA,
    "score_lines": _STAGE_LINES_SCHEMA,
    "pair_labels": (
        "label_id bigint, lang string, w1 string, w2 string, is_phrase boolean, held_out boolean"
    ),
    "documents": "doc_id bigint, text string, lang string",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet table with its declared schema, failing if any files are missing."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(whole(spark, path))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that reading it launches no tasks."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [[] for _ in struct_type]
    return spark.createDataFrame(
        pa.table(dict(zip(struct_type.names, map(list, columns)))), struct_type
    )


def write_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Publish the rows as a new Parquet table.

    Rebalancing writes each small partition as a single file and splits large ones across tasks.
    """
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    with publishing(rows.sparkSession, path) as staging_path:
        rows.write.partitionBy(*partition_by).parquet(staging_path)


def write_and_read_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the rows with :func:`write_table` and read them back."""
    write_table(rows, path, partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*rows.columns)
    )
