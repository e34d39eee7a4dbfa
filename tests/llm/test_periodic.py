"""Tests for periodic run detection against a brute-force search of all periods and positions."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairstats.llm.periodic import (
    collapse_runs,
    remove_periodic_runs,
    periodic_runs,
    summarize_runs,
    find_periodic_runs,
)
from pairstats.llm.suffix_trees import (
    LongestCommonExtensions,
    euler_tour,
    build_suffix_tree,
)
from tests.llm.support import (
    documents,
    collect_by_doc_id,
    generate_text,
    read_table_rows,
    words,
)
from tests.support import get_physical_plan

SYMBOL_LIST_STRATEGY = st.lists(st.integers(0, 2), max_size=50)


def reference_runs(items, min_length=24, min_periods=3):
    """Return (start, length, period) for each run, using its smallest matching period."""
    period_by_run = {}
    symbols = np.unique(np.array(items, object), return_inverse=True)[1]
    for period in range(1, len(items) // min_periods + 1):
        match_boundaries = np.diff(
            symbols[period:] == symbols[:-period], prepend=False, append=False
        )
        for start, end in np.flatnonzero(match_boundaries).reshape(-1, 2).tolist():
            if end - start + period >= max(min_length, min_periods * period):
                period_by_run.setdefault((start, end - start + period), period)
    return sorted(
        ((*run, period) for run, period in period_by_run.items()),
        key=lambda run: run[::2],
    )


def plain_collapse(text, *limits):
    """Return the expected word count, runs and collapsed text."""
    tokens = [word.decode() for word in (text or "").encode().split()]
    runs = reference_runs(tokens, *limits)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return (
        len(tokens),
        runs,
        " ".join(
            word for pos, word in enumerate(tokens) if pos not in dropped_positions
        ),
    )


def collect_periodic_results(spark, texts, *limits):
    collapsed_df = collapse_runs(documents(spark, texts), *limits)
    return collect_by_doc_id(
        collapsed_df.selectExpr("doc_id", "struct(n_words, runs, collapsed) AS r"), "r"
    )


@settings(max_examples=300, deadline=None)
@given(SYMBOL_LIST_STRATEGY)
def test_longest_common_extensions_and_suffix_order_match_reference(symbols):
    extensions = LongestCommonExtensions(symbols)
    positions = range(len(symbols) + 1)
    assert np.argsort(extensions.ranks).tolist() == sorted(
        positions, key=lambda pos: symbols[pos:]
    )
    left, right = np.nonzero(~np.eye(len(positions), dtype=bool))
    expected = [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(left, right)
    ]
    assert extensions.lengths(left, right).tolist() == expected


@given(SYMBOL_LIST_STRATEGY)
def test_euler_tour_visits_every_edge_twice(symbols):
    children, _ = build_suffix_tree(symbols)
    assert all(len(node_children) > 1 for node_children in children[1:])
    assert len(euler_tour(children)) == 2 * sum(map(len, children)) + 1


@settings(max_examples=500, deadline=None)
@given(SYMBOL_LIST_STRATEGY, st.integers(2, 8), st.integers(2, 3))
def test_lyndon_root_search_finds_all_runs(symbols, min_length, min_periods):
    actual = find_periodic_runs(symbols, min_length, min_periods).tolist()
    assert list(map(tuple, actual)) == reference_runs(symbols, min_length, min_periods)


def test_length_and_period_boundaries_and_edge_cases(spark):
    nine_words = "a b c d e f g h i "
    texts = [
        None,
        "",
        " \t\n",
        "x " * 23,
        "x " * 24,
        nine_words[2:] * 3,
        (nine_words * 3)[:-2],
        nine_words * 3,
    ]
    texts += [
        "x " * 30,
        "x X " * 12,
        "é\x0b\U0001f600\r\n" * 13,
        ("x " * 30 + "y ") * 4 + "z",
    ]
    actual = collect_periodic_results(spark, texts)
    assert actual == list(map(plain_collapse, texts))
    assert [len(runs) for _, runs, _ in actual] == [0, 0, 0, 0, 1, 1, 0, 1, 0, 1, 1, 5]
    assert actual[-1].collapsed == "x y z"


@pytest.mark.parametrize("limits", [(24, 3), (7, 3), (5, 2), (2, 2)])
def test_run_detection_has_no_false_negatives(spark, limits):
    rng = random.Random(1)
    texts = []
    for _ in range(300):
        repeated_words = (words(rng, rng.randint(1, 12)) * 40)[: rng.randint(0, 40)]
        texts.append(
            " ".join(words(rng, rng.randint(0, 5)) + repeated_words + words(rng, 3))
        )
    assert collect_periodic_results(spark, texts, *limits) == [
        plain_collapse(text, *limits) for text in texts
    ]


def test_long_texts_and_long_periods_are_not_truncated(spark):
    rng = random.Random(2)
    prefix = generate_text(rng, 100_000)
    period = f"<{generate_text(rng, 30_000, 'bb')}>"
    actual = collect_periodic_results(
        spark, [f"{prefix} {period} {period} {period}", "x " * 200_000]
    )
    assert actual[0] == (190_000, [(100_000, 90_000, 30_000)], f"{prefix} {period}")
    assert actual[1] == (200_000, [(0, 200_000, 1)], "x")


def test_summary_reports_first_run_with_most_periods(spark):
    texts = [None, "a b c " * 9 + "a " + "d e " * 14 + "f g " * 14]
    report_df = summarize_runs(collapse_runs(documents(spark, texts)))
    empty_hash, runs_hash, collapsed_hash = (
        hashlib.sha256(data).hexdigest()
        for data in (b"", b"0,28,3\n28,28,2\n56,28,2\n", b"a b c d e f g")
    )
    assert sorted(report_df.collect()) == [
        (0, 0, None, None, None, None, empty_hash, empty_hash, 0),
        (1, 3, 28, 28, 2, 14_000, runs_hash, collapsed_hash, 84),
    ]


def test_run_removal_preserves_whitespace_and_texts_without_runs(spark):
    expected_by_text = {
        " Title\n\n"
        + "buy\tnow\x1c " * 20
        + "\n\n  é\n": " Title\n\nbuy\tnow\x1c \n\n  é\n",
        ("x " * 30 + "y\n") * 4 + "z": "x y\nz",
        "x " * 100_000 + " " * 500_000: "x" + " " * 500_001,
    }
    texts = [
        *expected_by_text,
        *expected_by_text,
        None,
        "",
        " \t\n",
        "a  clean\r\n\ttext ",
        "x " * 23,
    ]
    docs = documents(spark, texts).selectExpr(
        "*", "7 AS row", "8 AS cut", "9 AS n_dropped"
    )
    rows = sorted(remove_periodic_runs(docs).collect())
    assert [row.text for row in rows] == [
        expected_by_text.get(text, text) for text in texts
    ]
    assert [row.n_dropped for row in rows] == [38, 122, 99_999] * 2 + [0] * 5
    assert all(
        (row.n_chars, row.row, row.cut) == (len(row.text or ""), 7, 8) for row in rows
    )
    assert (
        remove_periodic_runs(docs).columns == docs.columns
        and remove_periodic_runs(docs.limit(0)).collect() == []
    )


def test_run_removal_matches_reference(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices(["a ", "b\n", "a\t ", " "], k=40)) for _ in range(200)]
    actual = collect_by_doc_id(
        remove_periodic_runs(documents(spark, texts), 5, 2), "text"
    )
    assert [" ".join(text.split()) for text in actual] == [
        plain_collapse(t, 5, 2)[2] for t in texts
    ]


def test_rejects_min_periods_below_two(spark):
    with pytest.raises(ValueError, match="two periods"):
        collapse_runs(documents(spark, []), min_periods=1)


def test_query_processes_all_documents_without_shuffle(spark, sample_dir):
    report_df = periodic_runs(spark, sample_dir)
    rows = sorted(read_table_rows(sample_dir), key=lambda row: row["doc_id"])
    assert collect_by_doc_id(report_df, "n_runs") == [
        len(plain_collapse(row["text"])[1]) for row in rows
    ]
    assert "Exchange" not in get_physical_plan(report_df)
