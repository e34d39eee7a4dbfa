"""Parse the word pair, year and count from raw corpus records.

The standard layout is ``w1 w2<TAB>year<TAB>count<TAB>...``, but scanned corpora are noisy, so
parsing is token-based. A token is a number if it is a signed 64-bit integer, and a word otherwise.
The pair is the first two words, the year is the first number in the valid year range, and the count
is the first positive number after the year.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from pairstats.functions.periods import FIRST_YEAR, LAST_YEAR, decade_of
from pairstats.functions.text import integer_sql, trim_sql, tab_field_sql
from pairstats.operators.columns import with_struct_fields

IS_PARSED = "w2 IS NOT NULL AND occurrences IS NOT NULL"
IS_VALID = (
    f"w1 != '' AND w2 != '' AND pub_year >= {FIRST_YEAR} AND pub_year <= {LAST_YEAR} "
    "AND occurrences > 0"
)
PARSED_COLUMNS = ("record_id", "lang", "w1", "w2", "pub_year", "decade", "occurrences")

_STRICT_WORD_PATTERN = r"[0-9+-]*+[^\x00-\x20]++"
_STRICT_COUNT_PATTERN = r"[1-9]\d{0,17}"
_YEAR_PATTERN = r"(?:1[4-9]|20)\d\d"
_STANDARD_LAYOUT_PATTERN = rf"\A{_STRICT_WORD_PATTERN} {_STRICT_WORD_PATTERN}\t{_YEAR_PATTERN}\t{_STRICT_COUNT_PATTERN}(?:\t|\z)"

# Prepending a row number to the value does not affect parsing unless it is also a valid year.
KEY_IS_IGNORABLE = rf"(rec_key IS NULL OR rec_key RLIKE r'\A(?!{_YEAR_PATTERN}\z){_STRICT_COUNT_PATTERN}\z')"


def _parse_by_position_sql(text: str) -> str:
    return f"""struct(
        substring_index({text}, ' ', 1) AS w1,
        substring_index({tab_field_sql(text, 1)}, ' ', -1) AS w2,
        int({tab_field_sql(text, 2)}) AS pub_year,
        bigint({tab_field_sql(text, 3)}) AS occurrences)"""


def _parse_by_tokens_sql(text: str) -> str:
    tokens = rf"regexp_extract_all({trim_sql(text)}, r'\S+', 0)"
    typed_tokens = (
        f"transform({tokens}, text -> struct(text, {integer_sql('text')} AS number))"
    )
    word = "if(token.number IS NULL, token.text, NULL)"
    is_year = f"token.number >= {FIRST_YEAR} AND token.number <= {LAST_YEAR}"
    is_count = "found.pub_year IS NOT NULL AND token.number > 0"
    return f"""aggregate(
        {typed_tokens},
        struct(string(NULL) AS w1, string(NULL) AS w2,
               int(NULL) AS pub_year, bigint(NULL) AS occurrences),
        (found, token) -> struct(
            coalesce(found.w1, {word}) AS w1,
            coalesce(found.w2, if(found.w1 IS NULL, NULL, {word})) AS w2,
            coalesce(found.pub_year, if({is_year}, int(token.number), NULL)) AS pub_year,
            coalesce(found.occurrences, if({is_count}, token.number, NULL)) AS occurrences))"""


def parse_record_fields(text: str) -> Column:
    """Return a struct of ``w1``, ``w2``, ``pub_year`` and ``occurrences``, null where missing.

    Records in the standard layout are parsed by position, which gives the same fields several
    times faster than token-based parsing.
    """
    return expr(
        f"if({text} RLIKE r'{_STANDARD_LAYOUT_PATTERN}', {_parse_by_position_sql(text)}, {_parse_by_tokens_sql(text)})"
    )


def with_record_fields(records: DataFrame, include_key: bool = False) -> DataFrame:
    """Append the parsed fields and ``decade`` to every record, including incomplete ones.

    With ``include_key``, the tokens of ``rec_key`` are parsed first. It is off by default because
    keys are usually row numbers, and one in the valid year range would be mistaken for the year.
    """
    text = "rec_value"
    if include_key:
        key_and_value = (
            f"concat_ws(' ', {trim_sql('rec_key')}, {trim_sql('rec_value')})"
        )
        text = f"if({KEY_IS_IGNORABLE}, rec_value, {key_and_value})"
    parsed = with_struct_fields(
        records.selectExpr("*", f"{text} AS _text"), parse_record_fields("_text")
    )
    return parsed.drop("_text").withColumn("decade", decade_of("pub_year"))


def parse(records: DataFrame, include_key: bool = False) -> DataFrame:
    """Return one typed row for each record that has a pair, a year and a count."""
    return (
        with_record_fields(records, include_key)
        .filter(IS_PARSED)
        .selectExpr(*PARSED_COLUMNS)
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw records that :func:`parse` drops, with the first ``reason`` that applies."""
    reason = f"""CASE
        WHEN ifnull({trim_sql("rec_value")}, '') = '' THEN 'empty'
        WHEN w2 IS NULL THEN 'few_words'
        WHEN pub_year IS NULL THEN 'no_year'
        ELSE 'no_count' END AS reason"""
    rejected = with_record_fields(records).filter(f"NOT ({IS_PARSED})")
    return rejected.selectExpr(*records.columns, reason)


def valid_rows(yearly_counts: DataFrame) -> DataFrame:
    """Keep typed rows with two words, a valid year and a positive count, and append ``decade``."""
    return yearly_counts.filter(IS_VALID).withColumn("decade", decade_of("pub_year"))
