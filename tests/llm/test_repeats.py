"""Tests for repeated passage removal against a brute-force sliding window count."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairstats.llm.minimizers import Minimizers
from pairstats.llm.repeats import remove_repeats, repeated_passages
from pairstats.llm.run_length_index import RunLengthIndex, suffix_array
from tests.llm.support import (
    documents,
    collect_by_doc_id,
    generate_text,
    read_table_rows,
)


def small_alphabet_strategy(min_size):
    symbols = st.lists(st.sampled_from(b"\0a\xff"), min_size=min_size, max_size=40)
    return st.lists(symbols.map(bytes), min_size=1, max_size=5)


def reference_repeat_removal(texts, min_length):
    """Yield the removed spans and remaining bytes for each text."""
    strings = [(text or "").encode() for text in texts]
    windows = [
        [data[pos : pos + min_length] for pos in range(len(data) - min_length + 1)]
        for data in strings
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for data, doc_windows in zip(strings, windows):
        removed_mask = np.zeros(len(data) + 1, bool)
        for pos, window in enumerate(doc_windows):
            if counts[window] > 1:
                removed_mask[pos : pos + min_length] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False)).reshape(-1, 2).tolist()
        )
        yield list(map(tuple, spans)), np.frombuffer(data, np.uint8)[
            ~removed_mask[:-1]
        ].tobytes()


def reference_repeated_word_counts(texts, window_size):
    """Count each text's words covered by a window that occurs at least twice in the corpus."""
    tokenized_texts = [tuple((text or "").encode().split()) for text in texts]
    windows = [
        [
            tokens[pos : pos + window_size]
            for pos in range(len(tokens) - window_size + 1)
        ]
        for tokens in tokenized_texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    starts = (
        [pos for pos, window in enumerate(doc_windows) if counts[window] > 1]
        for doc_windows in windows
    )
    return [
        len({pos + n for pos in doc_starts for n in range(window_size)})
        for doc_starts in starts
    ]


def assert_matches_reference(spark, texts, min_length, **options):
    result_df = remove_repeats(documents(spark, texts), min_length, **options)
    actual = collect_by_doc_id(
        result_df.selectExpr("doc_id", "struct(spans, kept) AS result"), "result"
    )
    assert actual == list(reference_repeat_removal(texts, min_length))


@given(st.lists(st.sampled_from([0, 1, 256]), min_size=1, max_size=60))
def test_suffix_array_is_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols)).tolist() == expected


@settings(max_examples=300, deadline=None)
@given(small_alphabet_strategy(0), st.integers(1, 14))
def test_matching_statistics_return_longest_repeat_lengths(strings, limit):
    counts = Counter(
        s[i:j] for s in strings for j in range(len(s) + 1) for i in range(j)
    )
    expected = [
        sum(
            counts[s[pos : pos + n]] > 1 for n in range(1, min(limit, len(s) - pos) + 1)
        )
        for s in strings
        for pos in range(len(s) + 1)
    ]
    assert RunLengthIndex(strings).matching_statistics(limit).tolist() == expected


def test_duplicate_texts_add_at_most_two_index_runs():
    text = generate_text(random.Random(1), 300).encode()
    single_index = RunLengthIndex([text])
    duplicated_index = RunLengthIndex([text] * 50)
    assert duplicated_index.lengths.sum() == 50 * single_index.lengths.sum()
    assert len(duplicated_index.lengths) <= len(single_index.lengths) + 2


@settings(max_examples=300, deadline=None)
@given(small_alphabet_strategy(8), st.integers(1, 8))
def test_every_repeated_window_has_a_shared_or_recurring_anchor(strings, anchor_length):
    minimizer_runs = Minimizers(8, anchor_length).runs(strings)
    occurrences = []
    for run_id, (string_index, start, end, *rest) in enumerate(zip(*minimizer_runs)):
        occurrences += [
            (strings[string_index][pos : pos + 8], run_id, *rest)
            for pos in range(start, end)
        ]
    assert len(occurrences) == sum(len(string) - 7 for string in strings)
    for _, group in groupby(sorted(occurrences), key=lambda occurrence: occurrence[0]):
        _, run_ids, anchors, recurring_flags = zip(*group)
        assert len(set(anchors)) == 1
        assert len(run_ids) == 1 or len(set(run_ids)) > 1 or recurring_flags[0]


def test_min_length_boundary_and_edge_cases(spark):
    rng = random.Random(2)
    at_min, below_min, intra_doc, split_text, duplicate = (
        generate_text(rng, 200)[:size] for size in (400, 399, 450, 400, 500)
    )
    texts = [
        None,
        "",
        "x" * 400,
        "y" * 401,
        duplicate,
        duplicate,
        f"<{intra_doc}|{intra_doc}>",
        "abc" * 5000,
    ]
    texts += [f"1{at_min}2", f"3{at_min}4", f"5{below_min}6", f"7{below_min}8"]
    texts += [split_text, split_text[:200], split_text[200:]]
    texts += [
        f"é{duplicate[:430]}é",
        f"ũ{duplicate[:430]}è",
        generate_text(rng, 30_000, "cc") + at_min,
    ]
    assert_matches_reference(spark, texts, 400)


@pytest.mark.parametrize("crowd", [3, 1024])
def test_frequent_passages_and_near_duplicates_match_reference(spark, crowd):
    rng = random.Random(3)
    passage = generate_text(rng, 20)
    original = generate_text(rng, 80)
    excerpts = [passage[: rng.randint(15, 120)] for _ in range(200)]
    texts = [
        f"{generate_text(rng, 9)} {excerpt} {generate_text(rng, 9)}"
        for excerpt in excerpts
    ]
    texts += [f"{original[:pos]}!{original[pos:]}" for pos in range(0, 400, 7)]
    texts += ["".join(rng.choices("ab", [30, 1], k=150)) for _ in range(20)]
    assert_matches_reference(spark, texts, 40, crowd=crowd)


def test_repeated_word_counts_ignore_byte_length_and_line_breaks(spark):
    rng = random.Random(4)
    at_min, below_min = (
        [f"{rng.randrange(999):03}" for _ in range(size)] for size in (51, 50)
    )
    passages = [
        " ".join(at_min),
        "\n".join(at_min),
        " ".join(below_min),
        " ".join(below_min),
    ]
    texts = [f"start{n} {passage} end{n}" for n, passage in enumerate(passages)]
    texts += [None, "", "x " * 52, "y" * 401, *[generate_text(rng, 200)] * 2]
    result_df = remove_repeats(documents(spark, texts), min_words=51)
    word_counts = collect_by_doc_id(result_df, "n_passage_words")
    assert (
        word_counts
        == reference_repeated_word_counts(texts, 51)
        == [51, 51, 0, 0, 0, 0, 52, 0, 200, 200]
    )
    assert collect_by_doc_id(result_df, "spans") == [
        spans for spans, _ in reference_repeat_removal(texts, 400)
    ]


def test_query_matches_sliding_window_reference(spark, sample_dir):
    ids, texts = zip(
        *((row["doc_id"], row["text"]) for row in read_table_rows(sample_dir))
    )
    reference_rows = zip(
        ids,
        texts,
        reference_repeat_removal(texts, 400),
        reference_repeated_word_counts(texts, 51),
    )
    expected = []
    for doc_id, text, (spans, kept_bytes), n_passage_words in reference_rows:
        size = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        extra_fields = (
            bool(spans or n_passage_words),
            n_passage_words,
            spans,
            kept_bytes.decode(errors="replace"),
        )
        expected.append(
            (doc_id, size, size - len(kept_bytes), len(spans), digest, *extra_fields)
        )
    assert sorted(repeated_passages(spark, sample_dir).collect()) == sorted(expected)
