"""Find malformed and duplicate raw records."""

from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.functions.text import CONTROL_CHAR_PATTERN
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import PAIR
from pairstats.operators.records import parse


def find_control_characters(records: DataFrame) -> DataFrame:
    """Find fields with control characters; report the first match, match count and cleaned text."""
    pattern_sql = f"r'{CONTROL_CHAR_PATTERN}'"
    unpivot_sql = (
        "stack(2, 'rec_key', rec_key, 'rec_value', rec_value) AS (field, text)"
    )
    return (
        records.filter(f"rec_key RLIKE {pattern_sql} OR rec_value RLIKE {pattern_sql}")
        .selectExpr("record_id", unpivot_sql)
        .filter(f"text RLIKE {pattern_sql}")
        .selectExpr(
            "*",
            f"regexp_extract(text, {pattern_sql}, 0) AS first_found",
            f"regexp_replace(text, {pattern_sql}, '') AS cleaned",
        )
        .selectExpr(
            "record_id",
            "field",
            "instr(text, first_found) - 1 AS first_index",
            "ascii(first_found) AS first_code",
            "length(text) - length(cleaned) AS removed",
            "cleaned",
        )
    )


def find_duplicate_records(parsed: DataFrame) -> DataFrame:
    """Find duplicate (lang, pair, year) keys and how much their sum exceeds the latest count."""
    keys = ["lang", *PAIR, "pub_year"]
    versions = aggregate(
        parsed,
        [*keys, "occurrences"],
        "count(*) AS copies",
        "max(record_id) AS last_id",
    )
    key_stats = aggregate(
        versions,
        keys,
        "sum(copies) AS records",
        "count(*) AS distinct_counts",
        "sum(copies * occurrences) AS occurrences",
        "max_by(occurrences, last_id) AS latest",
    )
    return key_stats.filter("records > 1").selectExpr(
        "*", "occurrences - latest AS excess"
    )


@query
def control_character_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw keys and values that contain control characters, with their cleaned text."""
    return find_control_characters(Corpus(spark, data_dir).table("ngram_records"))


@query
def repeated_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate raw records per pair and year, and how much they inflate the counts."""
    return find_duplicate_records(parse(Corpus(spark, data_dir).table("ngram_records")))
