"""Shared test helpers for building small tables and comparing results."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pairstats.operators.records import valid_rows
from pairstats.operators.stopwords import Stopwords
from pairstats.session import BROADCAST_BYTES_KEY, ROWS_PER_SLICE_KEY
from pairstats.sources.scratch import materialize
from pairstats.sources.tables import SCHEMAS, create_literal_df, get_table_path

LOW_THRESHOLD_CONF = {
    BROADCAST_BYTES_KEY: 0,
    ROWS_PER_SLICE_KEY: 10,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
NO_BROADCAST_CONF = {BROADCAST_BYTES_KEY: 0, "spark.sql.autoBroadcastJoinThreshold": -1}

_DUCKDB_TO_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(get_table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection.sql(sql)


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    types = [
        _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, types)), (actual.dtypes, types)
    assert_same_rows(actual, expected.fetchall())


def create_filtered_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of valid rows from (lang, w1, w2, pub_year, occurrences) tuples."""
    schema = "lang string, w1 string, w2 string, pub_year int, occurrences bigint"
    return valid_rows(create_literal_df(spark, rows, schema))


def create_stopwords(spark: SparkSession, **words_by_lang: Sequence[str]) -> Stopwords:
    """Create stopword lists from keyword arguments of the form ``lang=[words]``."""
    rows = [(lang, word) for lang in words_by_lang for word in words_by_lang[lang]]
    return Stopwords(create_literal_df(spark, rows, "lang string, word string"))


def write_parquet(path: Path, table_name: str, rows: Iterable[Sequence]) -> str:
    """Write one Parquet file with the schema of the named input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )
    return str(path)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write a UTF-8 text file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_lines(directory: Path) -> list[str]:
    """Read the lines of a directory's part files in filename order."""
    texts = (
        part.read_text(encoding="utf-8") for part in sorted(directory.glob("part-*"))
    )
    return [line for text in texts for line in text.split("\n")[:-1]]


def read_report(path: Path) -> dict[str, float]:
    """Read the counters from a report file."""
    return {
        name: float(value)
        for name, value in map(str.split, path.read_text().splitlines())
    }


def snapshot_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under the directory."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def measure_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of shuffle records written."""
    return sum_task_metric(spark, action, "Shuffle Records Written")


def measure_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of records read from files."""
    return sum_task_metric(spark, action, "Records Read")


def sum_task_metric(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> int:
    """Run the action and sum a metric across its tasks, using a dedicated event log."""
    sc, jvm = spark._jsc.sc(), spark._jvm
    settings = sc.getConf().set("spark.eventLog.compress", "false")
    settings.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            settings,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        event_log = Path(log_dir, "events").read_text(encoding="utf-8")
    return sum(map(int, re.findall(rf'"{metric}":(\d+)', event_log)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of shuffle bytes written."""
    return sum_task_metric(spark, action, "Shuffle Bytes Written")


def create_dense_counts_df(spark: SparkSession, vocab_size: int) -> DataFrame:
    """Materialize counts for all pairs of ``vocab_size`` words, each in one of two decades."""
    pairs_df = spark.range(vocab_size * vocab_size).selectExpr(
        "'en' AS lang",
        "1980 + 10 * pmod(xxhash64(id), 2) AS decade",
        f"concat('w', id DIV {vocab_size}) AS w1",
        f"concat('w', id % {vocab_size}) AS w2",
        "1 + pmod(xxhash64(id, 1), 9) AS c12",
    )
    return materialize(pairs_df)
