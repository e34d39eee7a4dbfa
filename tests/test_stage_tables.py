"""Tests for partition pruning and join shuffles on the stage tables of a full run."""

import re
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pairstats.audits.outputs import reconcile_stages
from pairstats.cli import main
from pairstats.operators.bucketed_counts import (
    BucketedCounts,
    attach_first_totals,
    attach_second_totals,
)
from pairstats.operators.stored_counts import join_first_word, join_second_word
from pairstats.plans.full_run import TOP_LIST_COLUMNS, run_all_stages
from pairstats.plans.resume import resume_runs
from pairstats.plans.run_store import LAYOUTS, Run, RunStore
from pairstats.plans.settings import RunSettings
from pairstats.session import ROWS_PER_SLICE_KEY
from pairstats.sources.manifests import IncompleteOutputError
from pairstats.sources.stage_files import SCORE_LINES, read_decade_totals, read_stage
from pairstats.sources.stage_tables import plan_spans
from tests.brute_force import decade_counts, top_lists
from tests.small_corpus import FILTERED_ROWS, write_corpus
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    measure_input_rows,
    session_settings,
    measure_shuffle_rows,
    write_lines,
)

RUNS = [Run("it's", "en"), Run("it's", "he")]
DECADE_COUNTS = decade_counts(FILTERED_ROWS)
NUM_PAIRS = sum(map(len, DECADE_COUNTS.values()))


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Build a run store whose low row limit forces salting and multiple buckets and partitions."""
    tmp_dir = tmp_path_factory.mktemp("run")
    settings = RunSettings(
        write_corpus(tmp_dir), str(tmp_dir / "a user's base"), RUNS[0].run_id
    )
    with session_settings(spark, {ROWS_PER_SLICE_KEY: 10}):
        assert_same_rows(run_all_stages(spark, settings), top_lists(FILTERED_ROWS))
    return RunStore(spark, settings.output_base)


@given(st.dictionaries(st.sampled_from(range(1400, 2100, 10)), st.integers(1, 200)))
def test_range_partitions_meet_min_size_unless_only_one(decade_sizes):
    lower_bounds = plan_spans(decade_sizes, 100)
    row_counts = Counter()
    for decade, size in decade_sizes.items():
        row_counts[max(start for start in lower_bounds if start <= decade)] += size
    assert lower_bounds == [0] or (
        sorted(row_counts) == lower_bounds and min(row_counts.values()) >= 100
    )


def test_large_decades_get_separate_partitions():
    decade_sizes = {1500: 1, 1900: 60, 1950: 50, 1990: 100, 2000: 900}
    assert plan_spans(decade_sizes, 100) == [0, 1990, 2000]


def test_tag_filter_prunes_partitions(spark, store):
    totals_df = store.read(RUNS, "counts").filter("tag = 'N'")
    assert (
        len(
            re.findall(
                r"PartitionFilters: .*\(tag#\d+ = N\)", get_physical_plan(totals_df)
            )
        )
        == 2
    )
    glob_totals_df = read_decade_totals(spark, f"{store.base}/*/*/counts")
    for df in (totals_df, glob_totals_df):
        assert measure_input_rows(spark, df.collect) == df.count() == len(DECADE_COUNTS)
    assert all(len(store.output(run, "counts").files("tag=N")) == 1 for run in RUNS)


@pytest.mark.parametrize("stage", ["counts", "join1", "join2", "scores", "top"])
@pytest.mark.parametrize("decades", [(1990, 1990), (-5, 1980), (2000, 3000)])
def test_decade_range_filter_prunes_partitions(store, stage, decades):
    filtered_df = store.read(RUNS, stage, decades=decades)
    all_rows = store.read(RUNS, stage).collect()
    assert_same_rows(
        filtered_df, [row for row in all_rows if decades[0] <= row.decade <= decades[1]]
    )
    if stage != "top":
        assert store.spans(RUNS, stage) == [0, 1990, 2000]
        assert re.search(
            r"PartitionFilters: .*since#\d+ = \d+\)", get_physical_plan(filtered_df)
        )


def test_top_pairs_can_be_recomputed_for_decade_range(spark, store, tmp_path):
    scores_glob = f"{store.base}/*/*/scores"
    main(
        [
            "top",
            "--pairs",
            scores_glob,
            "--decades",
            "1990",
            "1990",
            "--output",
            f"{tmp_path}/top",
        ]
    )
    top_pairs_df = read_stage(spark, f"{tmp_path}/top", SCORE_LINES).select(
        SCORE_LINES.columns
    )
    assert_same_rows(
        top_pairs_df, [e[:2] + e[3:] for e in top_lists(FILTERED_ROWS) if e[1] == 1990]
    )
    plan = get_physical_plan(
        read_stage(spark, scores_glob, SCORE_LINES, decades=(1990, 1990))
    )
    assert re.search(r"PartitionFilters: .*since#\d+ = 1990", plan)


def test_joins_avoid_sorts_and_do_not_shuffle_bucketed_inputs(spark, store):
    assert store.facts(RUNS[0], "counts") == {
        "content": "counts",
        "buckets": 4,
        "has_slices": True,
    }
    counts_df = store.read(RUNS, "counts")
    join1_df = store.read(RUNS, "join1")
    with (
        session_settings(spark, {"spark.sql.shuffle.partitions": 9}),
        store.buckets(RUNS, "C12") as pairs_df,
        store.buckets(RUNS, "C1") as w1_totals_df,
        store.buckets(RUNS, "C2") as w2_totals_df,
    ):
        w1_joined_df = attach_first_totals(pairs_df, w1_totals_df, has_slices=True)
        w2_joined_df = attach_second_totals(join1_df, w2_totals_df, 4, has_slices=True)
        assert measure_shuffle_rows(spark, w1_joined_df.collect) == 0
        assert measure_shuffle_rows(spark, w2_joined_df.collect) == NUM_PAIRS
        unsalted_df = attach_second_totals(join1_df, w2_totals_df, 4, has_slices=False)
        assert measure_shuffle_rows(spark, unsalted_df.collect) == NUM_PAIRS
        assert "Sort" not in get_physical_plan(w1_joined_df) + get_physical_plan(
            w2_joined_df
        )
        assert_same_rows(
            w1_joined_df,
            join_first_word(counts_df).select(w1_joined_df.columns).collect(),
        )
        assert_same_rows(
            w2_joined_df,
            join_second_word(join1_df, counts_df)
            .select(w2_joined_df.columns)
            .collect(),
        )
    assert not spark.catalog.listTables(pattern="pairstats_*")
    assert RunStore(spark, store.base).read(RUNS, "counts").count() == counts_df.count()


def test_hot_key_is_distributed_across_buckets(spark):
    pairs_df = spark.range(30_000).selectExpr(
        "'r' AS run_id",
        "'en' AS lang",
        "1990L AS decade",
        "if(id % 3 = 0, ',', string(id % 5000)) AS w1",
        "string(id) AS w2",
        "1L AS c12",
    )
    with session_settings(spark, {ROWS_PER_SLICE_KEY: 100}):
        bucketed_counts = BucketedCounts.of(pairs_df)
        salted_pairs_df = bucketed_counts.pair_rows()
    num_buckets, bucket_keys, _ = bucketed_counts.buckets
    bucket_expr = f"pmod(hash({', '.join(bucket_keys)}), {num_buckets})"
    sizes = Counter(salted_pairs_df.selectExpr(bucket_expr).collect())
    assert (
        len(sizes) == num_buckets == 19
        and max(sizes.values()) < 1.6 * 30_000 / num_buckets
    )


@pytest.mark.parametrize("empty", [["he"], ["he", "en"]])
def test_language_without_pairs_produces_empty_stages(spark, counting, tmp_path, empty):
    for lang in empty:
        write_lines(Path(counting.inputs[lang]), ["not a record"])
    top_pairs_df = run_all_stages(spark, RunSettings(counting, str(tmp_path / "base")))
    assert_same_rows(
        top_pairs_df,
        [entry for entry in top_lists(FILTERED_ROWS) if entry[0] not in empty],
    )
    totals_df = read_decade_totals(spark, f"{tmp_path}/base/*/*/counts")
    assert totals_df.count() == sum(lang not in empty for lang, _ in DECADE_COUNTS)


def copy_stages(store, base_dir, stage_transforms):
    """Copy the given stages to a new store, applying each stage's transform, and return it."""
    store_copy = RunStore(store.spark, str(base_dir))
    for stage, transform in stage_transforms.items():
        store_copy.write(RUNS, stage, transform(store.read(RUNS, stage)))
    return store_copy


def test_resumes_from_unbucketed_counts_unless_part_file_is_missing(
    spark, store, tmp_path
):
    store_copy = copy_stages(store, tmp_path / "whole", {"counts": lambda df: df})
    assert_same_rows(
        resume_runs(spark, store_copy.base).select(*TOP_LIST_COLUMNS),
        top_lists(FILTERED_ROWS),
    )
    store_copy = copy_stages(store, tmp_path / "damaged", {"counts": lambda df: df})
    next(Path(store_copy.folder(RUNS[0], "counts")).glob("part-*")).unlink()
    with pytest.raises(IncompleteOutputError, match="is missing"):
        resume_runs(spark, store_copy.base)
    assert store_copy.finished_stages() == dict.fromkeys(RUNS, {"counts"})


def test_run_resumed_from_text_is_partitioned_by_decade_range(spark, store, tmp_path):
    def format_stage_lines(stage):
        stage_df = store.read(RUNS, stage).replace(1400, -(2**62), "decade")
        return LAYOUTS[stage].format(stage_df, "0L AS line_id", "run_id")

    with session_settings(spark, {ROWS_PER_SLICE_KEY: 5}):
        existing_stages = {
            stage: format_stage_lines(stage) for stage in ("counts", "join1")
        }
        top_pairs_df = resume_runs(spark, str(tmp_path), existing_stages).replace(
            -(2**62), 1400, "decade"
        )
    assert_same_rows(top_pairs_df.select(*TOP_LIST_COLUMNS), top_lists(FILTERED_ROWS))
    resumed_store = RunStore(spark, str(tmp_path))
    for stage in ("join2", "scores"):
        assert resumed_store.spans(RUNS, stage) == [0, 1990, 2000]
        filtered_df = resumed_store.read(RUNS, stage, decades=(1990, 1990))
        assert (
            measure_input_rows(spark, filtered_df.collect)
            == filtered_df.count()
            < NUM_PAIRS
        )
        assert resumed_store.read(RUNS, stage, decades=(-(2**62), 0)).count() == 1


def test_reconcile_stages_flags_inconsistent_decades(store, tmp_path):
    transforms = dict.fromkeys(["counts", "join2", "top"], lambda df: df)
    transforms["join1"] = lambda df: df.filter("decade != 1400")
    transforms["scores"] = lambda df: df.selectExpr(
        "* EXCEPT (w2)", "if(lang = 'he' AND decade = 1990, w2 || '!', w2) AS w2"
    )
    store_copy = copy_stages(store, tmp_path, transforms)
    store_copy.write_results(RUNS, store_copy.read(RUNS, "top"))
    actual_df = reconcile_stages(store_copy).select(
        "lang", "decade", "n", "pairs", "agrees"
    )
    mismatched_keys = [("en", 1400), ("he", 1990)]
    expected = [
        (*key, counts.total(), len(counts), key not in mismatched_keys)
        for key, counts in DECADE_COUNTS.items()
    ]
    assert_same_rows(actual_df, expected)
