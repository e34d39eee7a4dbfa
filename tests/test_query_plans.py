"""Tests for the query plan properties that determine performance at scale."""

import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from pairstats.corpus import Corpus
from pairstats.operators.counts import BY_DECADE, count_pairs, tally_records
from pairstats.operators.ranking import top_pairs
from pairstats.plans.full_run import standard_settings
from pairstats.sources.scratch import (
    LoopCheckpoint,
    materialize,
    shared_folder,
    working_scope,
)
from tests.support import get_physical_plan


def count_plan_nodes(df):
    return Counter(re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE))


def test_count_pairs_prunes_columns_pushes_down_filters_and_shuffles_once(
    spark, sample_dir
):
    counts_df = count_pairs(Corpus(spark, sample_dir).kept_rows(), BY_DECADE)
    plan = get_physical_plan(counts_df)
    assert (
        "struct<lang:string,w1:string,w2:string,pub_year:int,occurrences:bigint>"
        in plan
    )
    assert "GreaterThanOrEqual(pub_year,1400)" in plan
    assert "partial_sum" in plan
    assert count_plan_nodes(counts_df)["Exchange"] == 1


def test_raw_records_are_parsed_once_in_jvm(spark, sample_dir):
    settings = standard_settings(Corpus(spark, sample_dir), languages=("he",))
    aggregated_df = tally_records(
        settings.read_records(spark), settings.read_stopwords(spark)
    )
    plan = get_physical_plan(aggregated_df)
    assert plan.count("regexp_extract_all") == 1
    assert "EqualTo(lang,he)" in plan
    assert "struct<lang:string,rec_value:string>" in plan
    assert "Python" not in plan


def test_top_pairs_applies_partial_limit_before_shuffle(spark, sample_dir):
    ranked_df = top_pairs(Corpus(spark, sample_dir).decade_scores(), BY_DECADE)
    assert re.search(r"row_number\(\), 100, Partial", get_physical_plan(ranked_df))
    assert not count_plan_nodes(ranked_df).keys() & {
        "SortMergeJoin",
        "CartesianProduct",
    }


def test_stopwords_above_threshold_are_not_broadcast(spark, sample_dir, tight_limits):
    assert (
        get_physical_plan(Corpus(spark, sample_dir).kept_rows()).count(
            "SortMergeJoin LeftAnti"
        )
        == 2
    )


def test_materialize_writes_to_shared_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in file for file in files
    )


def get_input_file(df):
    return Path(df.inputFiles()[0].removeprefix("file:"))


def test_working_scope_deletes_only_its_own_temp_tables(spark):
    outer_file = get_input_file(materialize(spark.range(3)))
    with working_scope(spark):
        inner_file = get_input_file(materialize(spark.range(3)))
        assert inner_file.exists()
    assert outer_file.exists() and not inner_file.exists()


def test_loop_checkpoint_retains_only_latest_table(spark):
    checkpoint = LoopCheckpoint()
    first_df = checkpoint.update(spark.range(3))
    second_df = checkpoint.update(first_df.selectExpr("id + 1 AS id"))
    assert not get_input_file(first_df).exists()
    assert sorted(second_df.collect()) == [(1,), (2,), (3,)]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
