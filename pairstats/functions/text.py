"""Strict number parsing, trimming and word normalization."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, pandas_udf

# ASCII control characters other than tab, line feed and carriage return.
CONTROL_CHAR_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]"

_TRIM_CHARS_HEX = bytes(range(0x21)).hex()
_HEBREW_LETTERS = r"\x{05D0}-\x{05EA}"
_PLAIN_WORD_PATTERN = rf"\A[a-z0-9{_HEBREW_LETTERS}]++\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def trim_sql(text: str) -> str:
    """Return SQL that trims spaces and control characters (up to U+0020) from both ends."""
    return f"btrim({text}, string(X'{_TRIM_CHARS_HEX}'))"


def tab_field_sql(text: str, position: int) -> str:
    """Return SQL for the tab-separated field at a 1-based position, or the last if out of range."""
    return rf"substring_index(substring_index({text}, '\t', {position}), '\t', -1)"


def integer_sql(text: str) -> str:
    """Return SQL that parses an optional sign and ASCII digits as a bigint, or null if invalid.

    A plain cast would also accept padding, which indicates a malformed field.
    """
    return f"if({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS bigint), NULL)"


def finite_number_sql(text: str) -> str:
    """Return SQL that parses a finite decimal such as ``+3`` or ``1.5E7``, or null if invalid."""
    value = f"try_cast({text} AS double)"
    return f"if({text} RLIKE r'{_DECIMAL_PATTERN}' AND abs({value}) < double('inf'), {value}, NULL)"


def tokenize_letters(text: str) -> Column:
    """Tokenize text into an array of lowercased maximal runs of Unicode letters.

    Lowercasing the whole text first is faster and gives the same tokens, unless it contains a dotted
    capital I (lowercases with a combining mark) or a capital sigma (lowercase depends on context).
    """
    extract_tokens = r"regexp_extract_all({}, r'\p{{L}}++', 0)".format
    lowercase_per_token = f"split(lower(array_join({extract_tokens(text)}, ' ')), ' ')"
    has_special_casing = f"contains({text}, 'İ') OR contains({text}, 'Σ')"
    return expr(
        f"if({has_special_casing}, {lowercase_per_token}, {extract_tokens(f'lower({text})')})"
    )


def detect_script(text: str) -> Column:
    """Classify the script of the text as ``hebrew``, ``latin``, ``mixed`` or ``none``."""
    has_hebrew = f"{text} RLIKE r'[{_HEBREW_LETTERS}]'"
    has_latin = f"{text} RLIKE '[A-Za-z]'"
    return expr(
        f"if({has_hebrew}, if({has_latin}, 'mixed', 'hebrew'), if({has_latin}, 'latin', 'none'))"
    )


def normalize_word(word: str) -> Column:
    """Lowercase a word and strip accents, vowel points, format characters and outer punctuation.

    Spark has no Unicode decomposition, so words that may need normalizing go through a pandas UDF.
    """

    def normalize(raw_word: str) -> str:
        decomposed = unicodedata.normalize("NFKD", raw_word)
        folded = "".join(
            c for c in decomposed if unicodedata.category(c) not in ("Mn", "Cf")
        ).lower()
        return folded.strip(
            "".join(c for c in set(folded) if unicodedata.category(c)[0] not in "LN")
        )

    @pandas_udf("string")
    def normalize_words(words: pd.Series) -> pd.Series:
        return words.map(normalize, na_action="ignore")

    udf_input = expr(f"if({word} RLIKE r'{_PLAIN_WORD_PATTERN}', NULL, {word})")
    return coalesce(normalize_words(udf_input), expr(word))
