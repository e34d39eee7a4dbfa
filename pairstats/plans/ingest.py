"""Ingest raw input into typed tables: parse, quarantine malformed records and filter stopwords."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_DECADE, PAIR
from pairstats.operators.records import (
    IS_PARSED,
    KEY_IS_IGNORABLE,
    PARSED_COLUMNS,
    parse,
    parse_record_fields,
    get_rejected_records,
    with_record_fields,
)
from pairstats.operators.stopwords import parse_stopword_lines
from pairstats.sources.raw_records import Source, read_stopword_lines
from pairstats.sources.reports import REPORT_NAME, write_report
from pairstats.sources.scratch import materialize, new_output_path
from pairstats.sources.tables import write_and_read_table

EXCERPT_LENGTH = 500


def ingest_records(
    records: DataFrame, output: str, include_key: bool = False
) -> DataFrame:
    """Write raw records as yearly pair counts, partitioned by language and decade.

    Stopwords are not removed. The input is scanned once; unparseable records are aggregated into
    one null-keyed row per language, which supplies their count for the report.
    """
    fields = ("decade", *PAIR, "pub_year", "occurrences")
    rows = with_record_fields(records, include_key).selectExpr(
        "lang", *(f"if({IS_PARSED}, {name}, NULL) AS {name}" for name in fields)
    )
    group_cols = [*BY_DECADE, *PAIR, "pub_year"]
    yearly_counts = materialize(
        aggregate(
            rows, group_cols, "sum(occurrences) AS occurrences", "count(*) AS records"
        )
    )
    table = write_and_read_table(
        yearly_counts.filter("w1 IS NOT NULL"), output, BY_DECADE
    )
    counters = yearly_counts.selectExpr(
        "ifnull(sum(records), 0) AS rows_read",
        "ifnull(sum(records) FILTER (WHERE pub_year IS NULL), 0) AS rows_unparsed",
    )
    write_report(
        records.sparkSession, f"{output}/{REPORT_NAME}", counters.first().asDict()
    )
    return table


def quarantine_records(records: DataFrame, output: str) -> DataFrame:
    """Write unparseable records in full and return each rejection reason with an excerpt."""
    return write_and_read_table(get_rejected_records(records), output).selectExpr(
        "record_id",
        "lang",
        "reason",
        f"left(rec_value, {EXCERPT_LENGTH}) AS excerpt",
        "length(rec_value) AS value_length",
    )


def compare_key_parsing(records: DataFrame) -> DataFrame:
    """Parse records with their keys; ``changed`` flags results that differ without the key."""
    parsed_with_key = with_record_fields(records, include_key=True).filter(IS_PARSED)
    fields_match = parse_record_fields("rec_value").eqNullSafe(
        expr("struct(w1, w2, pub_year, occurrences)")
    )
    return parsed_with_key.select(
        *PARSED_COLUMNS, (~(expr(KEY_IS_IGNORABLE) | fields_match)).alias("changed")
    )


def load_stopword_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Load stopwords from a table or per-language files, counting the entries for each word."""
    entries = parse_stopword_lines(read_stopword_lines(spark, source))
    return aggregate(entries, ["lang", "word"], "count(*) AS entries")


@query
def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word pair, year and count of every parseable raw record."""
    return parse(Corpus(spark, data_dir).table("ngram_records"))


@query
def parse_records_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse corpora that store fields in the record key, flagging the records this affects."""
    return compare_key_parsing(Corpus(spark, data_dir).table("ngram_records"))


@query
def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw records that cannot be parsed, with the reason for each."""
    records = Corpus(spark, data_dir).table("ngram_records")
    return quarantine_records(records, new_output_path(spark, "quarantine"))


@query
def stopword_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct words in each language's stopword file."""
    return load_stopword_sets(spark, Corpus(spark, data_dir).path("stopword_lines"))


@query
def stopword_pair_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, stopword-free yearly counts with their decade, for downstream analyses."""
    filtered_rows = Corpus(spark, data_dir).kept_rows()
    return filtered_rows.selectExpr(
        "row_id", *BY_DECADE, *PAIR, "pub_year", "occurrences"
    )
