"""Read directories of Hadoop SequenceFiles whose key and value types may vary by file.

Corpora collected over many years mix text with raw bytes and use different compression types.
Each file's header is therefore read first, and files with the same decoding are scanned together.
"""

import posixpath
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from pairstats.sources.filesystem import FileSystem, literally
from pairstats.sources.tables import create_literal_df

# Header reads are I/O-bound, so many can run concurrently.
_MAX_OPEN_FILES = 32

# SQL templates for types whose string form needs decoding. Raw bytes are rendered as hex pairs.
_DECODINGS = {
    "org.apache.hadoop.io.BytesWritable": "make_valid_utf8(string(unhex(replace({}, ' ', ''))))",
    "org.apache.hadoop.io.NullWritable": "string(NULL)",
}
_IDENTITY_DECODING = "{}"


class SequenceFileHeader(NamedTuple):
    """A file's key class, value class and compression type (NONE, RECORD or BLOCK)."""

    key_class: str
    value_class: str
    compression: str


def read_headers(spark: SparkSession, pattern: str) -> dict[str, SequenceFileHeader]:
    """Read the header of every file at or under a path or glob.

    Empty files, hidden files and MapFile indexes are skipped. Raise ``ValueError`` with the path if
    any other file is not a SequenceFile or requires a class or codec that Spark cannot load.
    """
    entries = FileSystem(spark, pattern).find(pattern)
    paths = {entry.path for entry in entries if entry.size and not entry.is_folder}
    paths -= {
        f"{posixpath.dirname(path)}/index" for path in paths if path.endswith("/data")
    }
    hadoop = spark._jvm.org.apache.hadoop
    conf = spark._jsc.hadoopConfiguration()
    path_class = hadoop.fs.Path
    reader_class = hadoop.io.SequenceFile.Reader

    def read_header(path: str) -> tuple[str, SequenceFileHeader]:
        jvm_path = path_class(path)
        try:
            with closing(
                reader_class(jvm_path.getFileSystem(conf), jvm_path, conf)
            ) as reader:
                classes = (
                    reader.getKeyClass().getName(),
                    reader.getValueClass().getName(),
                )
                return path, SequenceFileHeader(
                    *classes, reader.getCompressionType().name()
                )
        except (Py4JJavaError, PySparkException) as error:
            raise ValueError(f"cannot read {path} as a SequenceFile") from error

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        return dict(pool.map(read_header, sorted(paths)))


def _read_records_as_text(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each record's ``key`` and ``value`` in their Hadoop string representation.

    Using Spark's Java API avoids serializing rows through Python and is many times faster.
    """
    apache = spark._jvm.org.apache
    job_conf = apache.hadoop.mapred.JobConf(spark._jsc.hadoopConfiguration())
    escaped_paths = (
        literally(path).replace("\\", "\\\\").replace(",", "\\,") for path in paths
    )
    job_conf.set("mapreduce.input.fileinputformat.inputdir", ",".join(escaped_paths))
    text_class = apache.hadoop.io.Text().getClass()
    input_format = apache.hadoop.mapred.SequenceFileAsTextInputFormat().getClass()
    java_rdd = spark._jsc.hadoopRDD(
        job_conf,
        input_format,
        text_class,
        text_class,
        spark.sparkContext.defaultParallelism,
    )
    encoders = apache.spark.sql.Encoders
    encoder = encoders.tuple(encoders.bean(text_class), encoders.bean(text_class))
    df = DataFrame(
        spark._jsparkSession.createDataset(java_rdd.rdd(), encoder).toDF(), spark
    )
    # Hadoop Text wraps a UTF-8 buffer in which only the first ``length`` bytes are valid.
    text_exprs = (
        f"string(substring({name}.bytes, 1, {name}.length))" for name in df.columns
    )
    return df.selectExpr(*text_exprs).toDF("key", "value")


def read_sequence_records(
    spark: SparkSession, pattern: str, with_keys: bool = True
) -> DataFrame:
    """Read the files found by :func:`read_headers` as ``rec_key`` and ``rec_value`` strings.

    Raw bytes are decoded as UTF-8; other types use their string representation. Any mix of file
    types needs at most nine scans, and large files are splittable regardless of compression.
    """
    paths_by_decoding = defaultdict(list)
    for path, (key_class, value_class, _) in read_headers(spark, pattern).items():
        key_sql = (
            _DECODINGS.get(key_class, _IDENTITY_DECODING)
            if with_keys
            else "string(NULL)"
        )
        paths_by_decoding[
            key_sql, _DECODINGS.get(value_class, _IDENTITY_DECODING)
        ].append(path)
    dfs = (
        _read_records_as_text(spark, paths).selectExpr(
            key_sql.format("key"), value_sql.format("value")
        )
        for (key_sql, value_sql), paths in paths_by_decoding.items()
    )
    empty_df = create_literal_df(spark, [], "rec_key string, rec_value string")
    return reduce(DataFrame.union, dfs, empty_df)
