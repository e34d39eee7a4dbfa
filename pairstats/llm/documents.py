"""Helpers to read documents, run Arrow UDFs on their texts and add the results as columns."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from pairstats.llm.arrays import lengths_to_offsets, portions
from pairstats.llm.spans import redacted
from pairstats.sources.tables import get_table_path

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHUNK_BYTES = 1 << 20


def read_input(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory, with all its columns."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def text_key(text: Column | None = None) -> Column:
    """Return a 128-bit hash of ``text`` (default: the document text) as a deduplication key."""
    digest = sha2(sanitized_text() if text is None else text, 256)
    return unhex(substring(digest, 1, 32)).alias("key")


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct(df["*"]).alias("row")


def _unused_column_name(df: DataFrame) -> str:
    return "_" * max(map(len, df.columns)) + "result"


def _flatten_struct(df: DataFrame, struct_name: str) -> DataFrame:
    fields = df.schema[struct_name].dataType.names
    return df.withColumns({field: col(struct_name)[field] for field in fields}).drop(
        struct_name
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_name = _unused_column_name(df)
    return _flatten_struct(df.withColumn(temp_name, struct_col), temp_name)


def unpack_rows(df: DataFrame, *result_columns: str) -> DataFrame:
    """Reverse :func:`pack_row`, also keeping the intermediate columns named in ``result_columns``."""
    temp_name = _unused_column_name(df.select("row.*"))
    return _flatten_struct(
        df.select("row.*", struct(*result_columns).alias(temp_name)), temp_name
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MiB, unless the session sets its own limit."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, str(4 << 20))


def iter_text_chunks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split batches of texts into chunks of about 1 MiB, without splitting any single text."""
    for texts in batches:
        offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        yield from (texts[start:end] for start, end in portions(offsets, _CHUNK_BYTES))


def map_texts(
    docs: DataFrame,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to each task's texts in ~1 MiB chunks.

    ``func`` must yield one struct array per chunk. There is no shuffle, and only the texts are sent
    to the Python workers.
    """

    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(iter_text_chunks(batches))

    limit_arrow_batch_size(docs.sparkSession)
    # Mark the UDF nondeterministic, or Spark would re-evaluate it for every filter on its result.
    return with_struct_fields(
        docs, arrow_udf(apply_to_chunks, schema).asNondeterministic()(sanitized_text())
    )


def redact_spans(annotated: DataFrame) -> DataFrame:
    """Replace the ``spans`` in each packed ``row`` with labels, and update ``n_chars`` if present.

    Rows with null or empty spans are left unchanged.
    """
    redacted_df = annotated.withColumn("text", redacted(col("row.text"), col("spans")))
    row = col("row").withField("text", col("text"))
    if "n_chars" in annotated.schema["row"].dataType.names:
        row = row.withField("n_chars", length("text"))
    return redacted_df.select(
        when(size("spans") > 0, row).otherwise(col("row")).alias("row")
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def build_span_report(annotated: DataFrame, base_kinds: list[str]) -> DataFrame:
    """Report each document's span count per base kind, a hash of those spans, and all ``spans``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return annotated.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
