"""Year and decade helpers. The fixed year range bounds every per-year and per-decade table."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

FIRST_YEAR = 1400
LAST_YEAR = 2099
DECADES = range(FIRST_YEAR, LAST_YEAR + 1, 10)


def decade_of(year: str) -> Column:
    """Truncate a year to the start of its decade."""
    return expr(f"bigint({year} - {year} % 10)")


def count_distinct_years_sql(
    year: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> str:
    """Return SQL that counts distinct years with bitmasks, avoiding a COUNT DISTINCT shuffle."""
    masks = (
        f"bit_or(if({year} >= {start} AND {year} < {start + 64}, shiftleft(1L, {year} % 64), 0))"
        for start in range(first_year, last_year + 1, 64)
    )
    return " + ".join(f"bit_count({mask})" for mask in masks)


def in_decades(lang_decades: Iterable[tuple[str, int]]) -> Column:
    """Build a filter on the given ``(lang, decade)`` keys that supports predicate pushdown."""
    decades_by_lang = defaultdict(list)
    for lang, decade in lang_decades:
        decades_by_lang[lang].append(str(decade))
    predicate = lit(False)
    for lang, decades in decades_by_lang.items():
        predicate |= (col("lang") == lang) & expr(f"decade IN ({', '.join(decades)})")
    return predicate
