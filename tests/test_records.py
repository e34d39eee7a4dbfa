"""Tests for lenient, token-based parsing of raw records. Malformed records are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairstats.operators.records import parse, get_rejected_records
from pairstats.sources.tables import SCHEMAS, create_literal_df

VALID_CASES = [
    ("strong tea\t1995\t10\t3\t2", ("strong", "tea", 1995, 10)),
    ("a b\t1399\t1500\t20\t1", ("a", "b", 1500, 20)),
    ("a b\t1999\t0\t-2\t6", ("a", "b", 1999, 6)),
    ("a b c\t1999\t4", ("a", "b", 1999, 4)),
    ("a b\t1400\t4", ("a", "b", 1400, 4)),
    ("a b\t2099\t4", ("a", "b", 2099, 4)),
    ("  a   b \t 1999 4 ", ("a", "b", 1999, 4)),
    ("a 12.5\t1999\t4", ("a", "12.5", 1999, 4)),
    ("a 9223372036854775808\t1999\t4", ("a", "9223372036854775808", 1999, 4)),
    ("a b\t1999\t9223372036854775807", ("a", "b", 1999, 2**63 - 1)),
    ("A b.\t1999\t+4", ("A", "b.", 1999, 4)),
    ("- +\t1999\t4", ("-", "+", 1999, 4)),
    ("a b\t5\t1999\t8", ("a", "b", 1999, 8)),
    ("a b\t1950\t1960\t3", ("a", "b", 1950, 1960)),
    ("a ١٢\t1999\t4", ("a", "١٢", 1999, 4)),
]

INVALID_CASES = [
    (None, "empty"),
    (" \x01\t", "empty"),
    ("in 1984\t2000\t5\t1\t1", "few_words"),
    ("a\xa0b\t1999\t4", "few_words"),
    ("a b\t2100\t4", "no_year"),
    ("a b\t1999", "no_count"),
    ("a b\t4\t1999\t0", "no_count"),
    ("a b\t1999\t4\x85", "no_count"),
]


def create_records_df(spark, values, key=None):
    rows = [(record_id, "en", key, value) for record_id, value in enumerate(values)]
    return create_literal_df(spark, rows, SCHEMAS["ngram_records"])


def collect_fields_by_id(parsed_df):
    return {
        r.record_id: (r.w1, r.w2, r.pub_year, r.occurrences)
        for r in parsed_df.collect()
    }


def reference_parse(text):
    tokens = re.findall(r"[^ \t\n\v\f\r]+", text.strip("".join(map(chr, range(33)))))
    is_number = [
        re.fullmatch(r"[+-]?[0-9]+", t) and -(2**63) <= int(t) < 2**63 for t in tokens
    ]
    words = [token for token, numeric in zip(tokens, is_number) if not numeric]
    numbers = iter(int(token) for token, numeric in zip(tokens, is_number) if numeric)
    year = next((number for number in numbers if 1400 <= number <= 2099), None)
    count = next((number for number in numbers if number > 0), None)
    return (*words[:2], year, count) if len(words) > 1 and count else None


def test_each_record_is_either_parsed_or_rejected_with_reason(spark):
    cases = VALID_CASES + INVALID_CASES
    records_df = create_records_df(spark, [value for value, _ in cases])
    parsed = collect_fields_by_id(parse(records_df))
    reasons = {
        row.record_id: row.reason for row in get_rejected_records(records_df).collect()
    }
    assert not parsed.keys() & reasons.keys()
    assert parsed | reasons == {i: expected for i, (_, expected) in enumerate(cases)}


@pytest.mark.parametrize(
    "key, expected",
    [
        ("1500", ("a", "b", 1500, 1999)),
        ("1", ("a", "b", 1999, 7)),
        ("x\x01", ("x", "a", 1999, 7)),
        (None, ("a", "b", 1999, 7)),
    ],
)
def test_key_tokens_are_prepended_only_with_include_key(spark, key, expected):
    records_df = create_records_df(spark, ["a b 1999 7"], key)
    assert collect_fields_by_id(parse(records_df, include_key=True)) == {0: expected}
    assert collect_fields_by_id(parse(records_df)) == {0: ("a", "b", 1999, 7)}


_token_strategy = st.one_of(
    st.text("ab19+-.\x01\x7f\x85 א", max_size=3),
    st.sampled_from(
        [0, 1, 1399, 1400, 2099, 2100, 10**18, 2**63 - 1, 2**63, -(2**63)]
    ).map(str),
)
_separator_strategy = st.text(" \t\n\v\f\r\x1c", max_size=2)
_near_valid_record_strategy = st.tuples(
    *(
        st.one_of(st.just(valid), st.just(valid), fuzzed)
        for valid, fuzzed in zip(
            ["w", " ", "x", "\t", "1999", "\t", "5", "\t"],
            [_token_strategy, _separator_strategy] * 4,
        )
    ),
    _token_strategy,
).map("".join)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(_near_valid_record_strategy, min_size=30, max_size=60))
def test_parse_matches_reference_on_near_valid_records(spark, values):
    expected = {
        record_id: reference_parse(value) for record_id, value in enumerate(values)
    }
    actual = collect_fields_by_id(parse(create_records_df(spark, values)))
    assert actual == {
        record_id: fields for record_id, fields in expected.items() if fields
    }
