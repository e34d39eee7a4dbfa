"""Stopword lists and a filter that drops pairs in which either word is a stopword."""

from functools import cached_property

from pyspark.sql import DataFrame

from pairstats.functions.text import trim_sql
from pairstats.operators.columns import aggregate
from pairstats.operators.skew import fits_broadcast, lookup_join

HAS_STOPWORD = "(w1_listed OR w2_listed)"


def parse_stopword_lines(lines: DataFrame) -> DataFrame:
    """Parse stopword file lines into ``lang`` and ``word``, skipping blanks and comments."""
    words = lines.selectExpr("lang", f"{trim_sql('line_text')} AS word")
    return words.filter("word != '' AND NOT startswith(word, '#')")


def apply_stopword_overrides(standard: DataFrame, custom: DataFrame) -> DataFrame:
    """Return the custom lines, falling back to the standard lines for languages with none."""
    fallback = standard.join(custom.select("lang").distinct(), "lang", "left_anti")
    return custom.select("lang", "line_text").union(
        fallback.select("lang", "line_text")
    )


class Stopwords:
    """Per-language stopword lists. Matching is exact, with no case folding or trimming.

    Small lists are broadcast to avoid a shuffle. Larger lists use a skew-aware join that spreads
    frequent words over several tasks.
    """

    def __init__(self, words: DataFrame):
        self.words = words.select("lang", "word")

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "Stopwords":
        """Build the lists from the ``lang`` and ``line_text`` of stopword files."""
        return cls(parse_stopword_lines(lines))

    @cached_property
    def is_small(self) -> bool:
        """Whether the lists are small enough to broadcast."""
        return fits_broadcast(self.words)

    def digests(self) -> dict[str, int]:
        """Return a hash of each language's stopword set for change detection."""
        return dict(
            aggregate(
                self.words.distinct(), ["lang"], "bit_xor(xxhash64(word))"
            ).collect()
        )

    def drop(self, pairs: DataFrame) -> DataFrame:
        """Drop rows where ``w1`` or ``w2`` is a stopword for the row's ``lang``."""
        words = self.words if self.is_small else self.words.distinct()
        filtered = pairs
        for column in ("w1", "w2"):
            lookup = words.withColumnRenamed("word", column)
            filtered = lookup_join(
                filtered, lookup, ["lang", column], "left_anti", self.is_small, pairs
            )
        return filtered.selectExpr(*pairs.columns)

    def flag(self, pairs: DataFrame) -> DataFrame:
        """Add the boolean stopword flags ``w1_listed`` and ``w2_listed`` to every row."""
        flagged = pairs
        for column in ("w1", "w2"):
            lookup = self.words.distinct().selectExpr(
                "lang", f"word AS {column}", f"1 AS {column}_hit"
            )
            flagged = lookup_join(
                flagged, lookup, ["lang", column], "left", self.is_small, pairs
            )
        return flagged.selectExpr(
            *pairs.columns,
            "w1_hit IS NOT NULL AS w1_listed",
            "w2_hit IS NOT NULL AS w2_listed",
        )
