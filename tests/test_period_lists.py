"""Tests for the results and scan cost of yearly, per-century and all-time rankings."""

from collections import Counter, defaultdict

from pairstats.analysis.rankings import rank_by_period
from pairstats.session import ROWS_PER_SLICE_KEY
from pairstats.sources.scratch import materialize
from pairstats.sources.tables import create_literal_df
from tests.brute_force import get_top_pairs
from tests.support import assert_same_rows, measure_input_rows, session_settings

YEARLY_COUNTS_SCHEMA = "lang string, pub_year int, w1 string, w2 string, c12 bigint"


def stored(spark, rows):
    return materialize(create_literal_df(spark, rows, YEARLY_COUNTS_SCHEMA).coalesce(1))


def lists(yearly_df, k):
    return rank_by_period(yearly_df, k).drop("c12").collect()


def reference_top_lists(rows, k):
    groups = defaultdict(Counter)
    for lang, year, w1, w2, c12 in rows:
        groups[lang, "all", 0][w1, w2] += c12
        if year is not None:
            groups[lang, "year", year][w1, w2] += c12
            groups[lang, "century", year // 100 * 100][w1, w2] += c12
    return [
        (*group, *entry)
        for group in groups
        for entry in get_top_pairs(groups[group], k)
    ]


def test_large_century_does_not_trigger_extra_scan_of_small_years(spark):
    rows = [
        ("en", year, f"a{a + year % 2 * 10}", f"b{b}", 1 + (a * b + year) % 7)
        for year in range(1900, 1940)
        for a in range(10)
        for b in range(10)
    ]
    yearly_df, ranked_rows = stored(spark, rows), []
    with session_settings(spark, {ROWS_PER_SLICE_KEY: 150}):
        assert measure_input_rows(
            spark, lambda: ranked_rows.extend(lists(yearly_df, 3))
        ) < 3.6 * len(rows)
    assert_same_rows(ranked_rows, reference_top_lists(rows, 3))


def test_null_year_counts_only_toward_all_time_and_null_language_is_dropped(spark):
    rows = [
        ("en", 1899, "ad", "hoc", 4),
        ("en", 1900, "ad", "hoc", 2),
        ("en", 1900, "per", "se", 5),
        ("en", None, "per", "cent", 3),
    ]
    yearly_df = stored(spark, [*rows, (None, 1900, "ad", "hoc", 9)])
    assert_same_rows(lists(yearly_df, 2), reference_top_lists(rows, 2))


def test_empty_input_returns_no_rankings(spark):
    assert lists(stored(spark, []), 2) == []
