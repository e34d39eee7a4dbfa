"""Test that the stopword list comparison is correct regardless of the row count per decade."""

import pytest

from pairstats.audits.stopword_lists import compare_stopword_lists
from pairstats.session import ROWS_PER_SLICE_KEY
from pairstats.sources.tables import SCHEMAS, create_literal_df
from tests.brute_force import top_lists
from tests.support import assert_same_rows, session_settings, create_stopwords

ROWS = [("en", f"a{n % 17}", f"b{n % 23}", 1995, 1 + n * n % 31) for n in range(200)]


@pytest.mark.parametrize("slice_rows", [100, 10], ids=["sliced", "pruned"])
def test_compares_stopword_lists_when_decade_spans_multiple_slices(spark, slice_rows):
    lines = [
        (0, lang, None, f"{w1} {w2}\t{year}\t{count}")
        for lang, w1, w2, year, count in ROWS
    ]
    records_df = create_literal_df(spark, lines, SCHEMAS["ngram_records"])
    stopword_by_list = {"standard": "a1", "custom": "b2"}
    stopword_lists = [
        create_stopwords(spark, en=[word]) for word in stopword_by_list.values()
    ]
    with session_settings(spark, {ROWS_PER_SLICE_KEY: slice_rows}):
        comparison = compare_stopword_lists(records_df, *stopword_lists, k=5).collect()
    for list_name, word in stopword_by_list.items():
        actual = [
            (row[f"{list_name}_rank"], row.w1, row.w2, row[f"{list_name}_llr"])
            for row in comparison
        ]
        expected = top_lists([row for row in ROWS if word not in row], 5)
        assert_same_rows(
            (row for row in actual if row[0]), ((*e[2:5], e[-1]) for e in expected)
        )
