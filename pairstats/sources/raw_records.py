"""Read the raw corpus and its stopword lists from tables or per-language files."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from pairstats.sources.filesystem import FileSystem
from pairstats.sources.sequence_files import read_sequence_records
from pairstats.sources.tables import SCHEMAS, create_literal_df, read_table

# The path of a table with a ``lang`` column, or a mapping from language to input path.
Source = str | Mapping[str, str]

FILE_FORMATS = ("sequence", "text")

# This prefix selects a built-in Spark stopword list instead of a file, e.g. "spark:english".
SPARK_STOPWORDS_PREFIX = "spark:"


def read_text_records(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with one record per line as ``rec_key`` (null) and ``rec_value``."""
    return spark.read.text(path).selectExpr(
        "string(NULL) AS rec_key", "value AS rec_value"
    )


def read_records(
    spark: SparkSession,
    source: Source,
    languages: Sequence[str],
    file_format: str = "sequence",
    with_keys: bool = False,
) -> DataFrame:
    """Read raw records for ``languages``. For files, ``record_id`` is null and keys are opt-in."""
    if isinstance(source, str):
        return read_table(spark, source, "ngram_records").filter(
            col("lang").isin(*languages)
        )
    if file_format == "sequence":
        read = partial(read_sequence_records, with_keys=with_keys)
    elif file_format == "text":
        read = read_text_records
    else:
        raise ValueError(
            f"unknown record format {file_format!r}; use one of {FILE_FORMATS}"
        )
    dfs = [
        read(spark, _require_path_exists(spark, path, "input")).select(
            expr("bigint(NULL) AS record_id"), lit(lang).alias("lang"), "*"
        )
        for lang, path in _select_language_paths(source, languages, "input").items()
    ]
    return reduce(
        DataFrame.union, dfs, create_literal_df(spark, [], SCHEMAS["ngram_records"])
    )


def read_stopword_lines(
    spark: SparkSession, source: Source, languages: Sequence[str] = ()
) -> DataFrame:
    """Read ``lang`` and ``line_text`` from a table or UTF-8 files, for all languages by default."""
    if isinstance(source, str):
        table_df = read_table(
            spark,
            _require_path_exists(spark, source, "stopword table"),
            "stopword_lines",
        )
        lines_df = table_df.select("lang", "line_text")
        return lines_df.filter(col("lang").isin(*languages)) if languages else lines_df
    dfs = [
        _read_stopword_file(spark, path).select(
            lit(lang).alias("lang"), expr("value AS line_text")
        )
        for lang, path in _select_language_paths(
            source, languages or list(source), "stopword file"
        ).items()
    ]
    return reduce(DataFrame.union, dfs)


def _read_stopword_file(spark: SparkSession, path: str) -> DataFrame:
    if path.startswith(SPARK_STOPWORDS_PREFIX):
        words = StopWordsRemover.loadDefaultStopWords(
            path.removeprefix(SPARK_STOPWORDS_PREFIX)
        )
        return create_literal_df(spark, zip(words), "value string")
    return spark.read.text(_require_path_exists(spark, path, "stopword file"))


def _select_language_paths(
    paths: Mapping[str, str], languages: Sequence[str], kind: str
) -> dict[str, str]:
    for lang in languages:
        if not paths.get(lang):
            raise ValueError(f"no {kind} is set for language {lang!r}")
    return {lang: paths[lang] for lang in languages}


def _require_path_exists(spark: SparkSession, path: str, kind: str) -> str:
    if not FileSystem(spark, path).glob(path):
        raise FileNotFoundError(f"{kind} not found: {path}")
    return path
