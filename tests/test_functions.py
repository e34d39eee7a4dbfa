"""Tests for column expressions against hand-computed or standard library reference values."""

import math
import random
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import product

import pytest

from pairstats.functions.association import (
    association_sign,
    round_score,
    log_likelihood,
)
from pairstats.functions.statistics import chi_square_tail, is_significant
from pairstats.functions.text import tokenize_letters, normalize_word
from pairstats.sources.tables import create_literal_df

COUNTS_SCHEMA = "c12 bigint, c1 bigint, c2 bigint, n bigint"


def evaluate_column(spark, rows, schema, column):
    return [
        row[0]
        for row in create_literal_df(spark, rows, schema).select(column).collect()
    ]


def test_log_likelihood_of_known_contingency_tables(spark):
    expected = {
        (1, 10, 10, 100): 0.0,
        (5, 10, 10, 100): 12.533003,
        (10, 10, 10, 100): 65.016595,
        (0, 10, 10, 100): 2.226817,
        (1, 1, 1, 2): 4 * math.log(2),
        (5, 5, 5, 5): 0.0,
        (5, 10, 10, 12): 16.863990,
        (110, 2552, 221, 31777): 270.721877,
        (1, 1, 1, 0): 0.0,
    }
    scores = evaluate_column(spark, expected, COUNTS_SCHEMA, log_likelihood())
    assert scores == pytest.approx(list(expected.values()), abs=1e-6)


def test_association_sign_is_exact_beyond_double_precision(spark):
    big, huge = 2**40, 2**62
    rows = [
        (big - 1, big, big, big + 1),
        (big, big, big, big),
        (huge + 1, huge + 2, huge, huge + 1),
        (5, 10, 10, 100),
    ]
    assert evaluate_column(spark, rows, COUNTS_SCHEMA, association_sign()) == [
        -1,
        0,
        1,
        1,
    ]


def test_round_score_rounds_decimal_repr_half_up_to_six_places(spark):
    rng = random.Random(0)
    scores = [
        1.0000004,
        1.0000006,
        -1.0000006,
        -4e-7,
        3999999999.1234567,
        4e9 + 0.1234567,
        1.5e308,
    ]
    for digits, suffix in product(range(1, 12), ("5", "49999", "50001", "2") * 10):
        integer_part = rng.randint(-(10**digits), 10**digits)
        scores.append(float(f"{integer_part}.{rng.randrange(10**6):06}{suffix}"))
    decimal_context = Context(prec=400, rounding=ROUND_HALF_UP)
    expected = [
        float(decimal_context.quantize(Decimal(repr(score)), Decimal("1e-6")))
        for score in scores
    ]
    assert (
        evaluate_column(spark, zip(scores), "llr double", round_score("llr"))
        == expected
    )


def test_chi_square_tail_and_significance_check(spark):
    values = [
        -1.0,
        0.0,
        1e-9,
        0.5,
        3.84,
        3.9999,
        4.0,
        6.63,
        6.64,
        10.83,
        80.0,
        1400.0,
        1e12,
    ]
    expected_p_values = [math.erfc(math.sqrt(max(value, 0) / 2)) for value in values]
    rows = [[value] for value in values]
    actual_p_values = evaluate_column(spark, rows, "x double", chi_square_tail("x"))
    assert actual_p_values == pytest.approx(expected_p_values, rel=1e-12, abs=0)
    significance_flags = evaluate_column(
        spark, rows, "x double", is_significant("x", "0.01D")
    )
    assert significance_flags == [p_value <= 0.01 for p_value in expected_p_values]


def test_normalize_word(spark):
    expected = {
        "tea": "tea",
        '"Café,': "cafe",
        "café": "cafe",
        "\ufb01n\u00ade": "fine",
        "İz": "iz",
        "don't": "don't",
        "ב\u05b8ית\u200f׳": "בית",
        "a\x00B": "a\x00b",
        "...": "",
        None: None,
    }
    words = [[word] for word in expected]
    assert evaluate_column(spark, words, "w string", normalize_word("w")) == list(
        expected.values()
    )


def test_tokenize_letters_splits_before_lowercasing(spark):
    texts = [[" One,two  3three\n"], ["İz ΟΣ.Α"], ["42"]]
    tokens = evaluate_column(spark, texts, "text string", tokenize_letters("text"))
    assert tokens == [["one", "two", "three"], ["i\u0307z", "ος", "α"], []]
