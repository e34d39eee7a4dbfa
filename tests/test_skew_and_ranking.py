"""Tests for correctness and partition balance of the skew-handling and ranking operators."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from pairstats.operators.counts import BY_DECADE, count_pairs
from pairstats.operators.ranking import (
    top_k,
    top_pairs,
    with_position,
    with_running_total,
)
from pairstats.operators.screening import split_by_membership_filter
from pairstats.operators.skew import (
    estimate_key_sizes,
    fits_broadcast,
    salted_join,
    with_key_sums,
)
from pairstats.operators.top_lists import rank_counts
from pairstats.plans.full_run import TOP_LIST_COLUMNS
from pairstats.session import BROADCAST_BYTES_KEY, ROWS_PER_SLICE_KEY
from pairstats.sources.scratch import materialize
from pairstats.sources.tables import create_literal_df
from tests.brute_force import top_lists
from tests.odd_data import generate_random_rows
from tests.support import (
    assert_same_rows,
    create_filtered_df,
    get_physical_plan,
    session_settings,
)

ROWS = [("hot" if i % 3 == 0 else f"key{i % 200}", i) for i in range(1500)]
LOOKUP_ROWS = [
    ("hot", "x"),
    ("hot", "y"),
    *((f"key{i}", "z") for i in range(0, 400, 2)),
]


@pytest.fixture
def rows(spark):
    return create_literal_df(
        spark, [*ROWS, (None, 0)], "key string, value bigint"
    ).repartition(3)


@pytest.fixture
def many_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 20}):
        yield


def measure_max_task_share(df):
    row_counts = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(row_counts.values()) / row_counts.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, tight_limits, how):
    lookup_df = create_literal_df(spark, LOOKUP_ROWS, "key string, label string")
    assert_same_rows(
        salted_join(rows, lookup_df, ["key"], how),
        rows.join(lookup_df, "key", how).collect(),
    )


def test_hot_key_is_distributed_across_partitions(
    spark, rows, tight_limits, many_partitions
):
    lookup_df = create_literal_df(spark, LOOKUP_ROWS[1:], "key string, label string")
    assert measure_max_task_share(rows.join(lookup_df, "key", "left")) > 0.33
    assert measure_max_task_share(salted_join(rows, lookup_df, ["key"], "left")) < 0.12
    assert (
        measure_max_task_share(with_key_sums(rows, ["key"], {"total": "value"})) < 0.12
    )


@pytest.mark.parametrize("slice_share", [1e-5, 0.3, 1.0])
def test_key_sums_are_exact_for_any_salt_bucket_size(
    rows, tight_limits, monkeypatch, slice_share
):
    monkeypatch.setattr("pairstats.operators.skew._LEAST_SLICE_SHARE", slice_share)
    actual_df = with_key_sums(rows, ["key"], {"total": "value", "size": "1"})
    window = "OVER (PARTITION BY key)"
    expected_df = rows.selectExpr("*", f"sum(value) {window}", f"count(*) {window}")
    assert_same_rows(actual_df, expected_df.collect())


def test_key_size_estimates_are_within_tolerance(spark):
    skewed_df = spark.range(3_000_000).selectExpr(
        "if(id % 3 = 0, -1, id DIV 7) AS key", "id"
    )
    hot_keys = (
        estimate_key_sizes(skewed_df, ["key"]).filter("key_rows > 10000").collect()
    )
    assert hot_keys == [(-1, pytest.approx(1_000_000, rel=0.1))]


def test_fits_broadcast_accounts_for_string_length(spark):
    assert fits_broadcast(spark.range(1000).selectExpr("repeat('x', 10) AS word"))
    assert not fits_broadcast(
        spark.range(1000).selectExpr("repeat('x', 100000) AS word")
    )


@pytest.mark.parametrize("k", [1, 2, 1200])
def test_top_k_for_small_and_large_k(rows, k):
    ranked_df = top_k(
        rows.filter("key IS NOT NULL").selectExpr("*", "0 AS g"), ["g"], ["value"], k
    )
    assert_same_rows(ranked_df.select("rank", "value"), [(n + 1, n) for n in range(k)])


def test_score_ties_are_broken_by_code_point(spark):
    rows = [
        ("x", "x", 3.0),
        ("\U0001f600", "a", 2.0000001),
        ("\uff21", "a", 2.0),
        ("c", "c", 1.0),
    ]
    scores_df = create_literal_df(spark, rows, "w1 string, w2 string, llr double")
    ranked_df = top_pairs(scores_df.selectExpr("*", "'en' AS lang"), ["lang"], k=2)
    assert_same_rows(ranked_df.select("rank", "w1"), [(1, "x"), (2, "\uff21")])


@pytest.mark.parametrize("k", [3, 100])
def test_pruned_top_k_is_exact_with_ties_and_negatively_associated_pairs(spark, k):
    tied_rows = [("en", f"a{i}", f"b{i}", 1995, 40) for i in range(150)]
    negative_association_rows = [
        ("he", *pair, 1985, n) for pair, n in (("xy", 1), ("xz", 9000), ("zy", 9000))
    ]
    rows = (
        generate_random_rows(k, 3000, vocabulary=300)
        + tied_rows
        + negative_association_rows
    )
    pairs_df = materialize(count_pairs(create_filtered_df(spark, rows), BY_DECADE))
    with session_settings(spark, {ROWS_PER_SLICE_KEY: 10}):
        ranked_df = rank_counts(pairs_df, BY_DECADE, k)
    assert len(re.findall(r"\) Exchange", get_physical_plan(ranked_df))) == 1
    assert_same_rows(ranked_df.select(*TOP_LIST_COLUMNS), top_lists(rows, k))


def test_positions_and_running_totals_are_correct_across_partitions(rows):
    df = rows.filter("key IS NOT NULL").selectExpr("key = 'hot' AS g", "value")
    window = "OVER (PARTITION BY g ORDER BY value DESC)"
    assert_same_rows(
        with_position(df, ["g"], [desc("value")]),
        df.selectExpr("*", f"row_number() {window}").collect(),
    )
    total_exprs = (f"sum(value) {window} - value", "sum(value) OVER (PARTITION BY g)")
    assert_same_rows(
        with_running_total(df, ["g"], [desc("value")], "value"),
        df.selectExpr("*", *total_exprs).collect(),
    )


def test_higher_broadcast_threshold_reduces_membership_filter_false_positives(spark):
    def count_false_positives(broadcast_bytes):
        with session_settings(spark, {BROADCAST_BYTES_KEY: broadcast_bytes}):
            _, candidates_df = split_by_membership_filter(
                spark.range(400_000), spark.range(200_000), ["id"]
            )
            true_positives, false_positives = candidates_df.selectExpr(
                "count_if(id < 2e5)", "count_if(id >= 2e5)"
            ).first()
        assert true_positives == 200_000
        return false_positives

    assert 10 * count_false_positives(1 << 30) < count_false_positives(64 << 20) < 1500
