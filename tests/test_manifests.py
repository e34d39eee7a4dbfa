"""Tests that only complete outputs are accepted. All failures and corruption are simulated."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from pairstats.audits.outputs import audit_outputs
from pairstats.cli import main
from pairstats.plans.resume import resume_from_paths
from pairstats.plans.settings import RunSettings
from pairstats.plans.stage_jobs import run_counts, run_join_first_word, run_scores
from pairstats.plans.text_chain import run_text_stages
from pairstats.sources.batch_tables import BatchTable
from pairstats.sources.filesystem import FileSystem
from pairstats.sources.manifests import (
    MANIFEST_FILE,
    IncompleteOutputError,
    publishing,
    find_verified_inputs,
)
from pairstats.sources.stage_files import COUNT_LINES, read_decade_totals, read_stage
from pairstats.sources.tables import SCHEMAS, create_literal_df, read_table, write_table
from tests.brute_force import g_squared, top_lists
from tests.small_corpus import FILTERED_ROWS, fail
from tests.support import (
    assert_same_rows,
    measure_input_rows,
    snapshot_mtimes,
    write_lines,
)

PART_FILES = {
    "part-0": ["en\t1990\tC12\ta\tb\t2"],
    "part-1": ["en\t1990\tC1\ta\t2", "en\t1990\tN\t9"],
    "_side/decade_totals/part-0": ["en\t1990\tN\t9"],
}


def publish_counts(spark, output_dir, parts=PART_FILES):
    with publishing(spark, str(output_dir), content="counts") as staging_dir:
        for name, lines in (parts | {MANIFEST_FILE: []}).items():
            write_lines(Path(staging_dir.removeprefix("file:"), name), lines)
    return str(output_dir)


@pytest.fixture
def stop_moving(monkeypatch):
    """Return a function that makes the next move to a named directory fail after N files.

    This simulates a non-atomic rename on an object store.
    """
    original_move = FileSystem.move
    pending_failures = {}

    def move_or_fail(fs, source, target):
        if Path(target).name not in pending_failures:
            return original_move(fs, source, target)
        source, target = (Path(path.removeprefix("file:")) for path in (source, target))
        source_files = sorted(path for path in source.rglob("[!.]*") if path.is_file())
        for path in source_files[: pending_failures.pop(target.name)]:
            (target / path.relative_to(source)).parent.mkdir(
                parents=True, exist_ok=True
            )
            shutil.copy(path, target / path.relative_to(source))
        fail()

    monkeypatch.setattr(FileSystem, "move", move_or_fail)
    return pending_failures.__setitem__


def test_manifest_lists_all_part_files_and_staging_is_removed(spark, tmp_path):
    output_dir = publish_counts(spark, tmp_path / "counts")
    total_bytes = sum(Path(output_dir, name).stat().st_size for name in PART_FILES)
    expected = [(f"file:{output_dir}", "counts", "finished", 3, total_bytes, [])]
    assert audit_outputs(spark, str(tmp_path)).collect() == expected
    assert [path.name for path in tmp_path.iterdir()] == ["counts"]
    main(["verify", "--output", str(tmp_path)])


@pytest.mark.parametrize("moved", [1, 2, 3])
def test_failure_during_move_leaves_output_uncommitted(
    spark, tmp_path, stop_moving, moved
):
    stop_moving("counts", moved)
    with pytest.raises(RuntimeError):
        publish_counts(spark, tmp_path / "counts")
    assert not list(tmp_path.rglob(MANIFEST_FILE))
    for pattern in ["", "*", "counts", "c*s/"] + ["counts/part-*", "*/part-0"] * (
        moved > 1
    ):
        with pytest.raises(IncompleteOutputError, match="counts is unfinished"):
            run_join_first_word(spark, f"{tmp_path}/{pattern}", f"{tmp_path}/join1")
    assert not (tmp_path / "join1").exists()
    with pytest.raises(FileExistsError):
        publish_counts(spark, tmp_path / "counts")


def test_failure_before_first_file_leaves_no_output(spark, tmp_path, stop_moving):
    stop_moving("counts", 0)
    with pytest.raises(RuntimeError):
        publish_counts(spark, tmp_path / "counts")
    assert not list(tmp_path.iterdir())


def overwrite_file(path, text):
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    path.write_text(text)


@pytest.mark.parametrize(
    ("name", "damage", "fault"),
    [
        ("part-1", Path.unlink, "part-1 is missing"),
        ("_side/decade_totals/part-0", Path.unlink, "decade_totals/part-0 is missing"),
        (
            "part-1",
            lambda path: overwrite_file(path, "en"),
            "part-1 has 2 bytes instead of 27",
        ),
        ("part-7", Path.touch, "part-7 is not in the manifest"),
        (
            MANIFEST_FILE,
            lambda path: overwrite_file(path, path.read_text()[:40]),
            "cut short",
        ),
    ],
)
def test_corruption_after_commit_raises_for_any_input_pattern(
    spark, tmp_path, name, damage, fault
):
    output_dir = publish_counts(spark, tmp_path / "day=1")
    damage(Path(output_dir, name))
    for pattern in (output_dir, f"{output_dir}/part-0", str(tmp_path)):
        with pytest.raises(IncompleteOutputError, match=fault):
            read_stage(spark, pattern, COUNT_LINES)
    with pytest.raises(IncompleteOutputError, match="1 of 1"):
        main(["verify", "--output", str(tmp_path)])


def test_reading_one_partition_verifies_entire_output(spark, tmp_path):
    parts = {f"run_id={run_id}/part-0": PART_FILES["part-0"] for run_id in "ab"}
    output_dir = publish_counts(spark, tmp_path / "counts", parts)
    assert (
        read_stage(spark, f"{output_dir}/run_id=a", COUNT_LINES).first().run_id == "a"
    )
    for name in reversed(parts):
        Path(output_dir, name).unlink()
        with pytest.raises(IncompleteOutputError, match="missing"):
            read_stage(spark, f"{output_dir}/run_id=a", COUNT_LINES)


def test_reads_external_directories_and_skips_staging_and_reports(spark, tmp_path):
    write_lines(
        Path(publish_counts(spark, tmp_path / "ours"), "_counters.tsv"), ["rows\t3"]
    )
    write_lines(tmp_path / "plain [1]" / "part-r-00000", ["he\t1990\tN\t5"])
    write_lines(tmp_path / "marked" / "part-r-00000", ["he\t1980\tN\t4"])
    write_lines(tmp_path / "marked" / MANIFEST_FILE, ['{"committer": "another"}'])
    write_lines(tmp_path / "_staging-1" / "output" / "part-0", ["he\t1970\tN\t3"])
    totals_df = read_decade_totals(spark, f"{tmp_path}/*").select(
        "lang", "decade", "count"
    )
    assert_same_rows(totals_df, [("en", 1990, 9), ("he", 1990, 5), ("he", 1980, 4)])
    with pytest.raises(FileNotFoundError):
        find_verified_inputs(spark, f"{tmp_path}/nothing*")


def test_external_table_keeps_partitions_and_published_table_is_verified(
    spark, tmp_path
):
    rows = [(1, run_id, "en\t1990\tN\t9") for run_id in "ab"]
    lines_df = create_literal_df(spark, rows, SCHEMAS["count_lines"])
    lines_df.write.partitionBy("run_id").parquet(f"{tmp_path}/foreign")
    write_table(lines_df, f"{tmp_path}/ours", ["run_id"])
    run_ids_df = read_stage(spark, str(tmp_path), COUNT_LINES).select("run_id")
    assert_same_rows(run_ids_df, ["a", "a", "b", "b"])
    next(tmp_path.glob("ours/run_id=a/part-*")).unlink()
    with pytest.raises(IncompleteOutputError, match="is missing"):
        read_table(spark, f"{tmp_path}/ours", "count_lines")


def test_job_rejects_input_from_wrong_stage(spark, tmp_path):
    counts_dir = publish_counts(spark, tmp_path / "counts")
    with pytest.raises(ValueError, match="holds counts, not join2"):
        run_scores(spark, counts_dir, counts_dir, f"{tmp_path}/scores")


def test_scoring_reads_side_table_without_scanning_pair_counts(
    spark, counting, tmp_path
):
    counts_df = run_counts(spark, counting, f"{tmp_path}/counts")
    joined_path = write_lines(tmp_path / "joined.txt", ["en\t1990\ta\tb\t1\t1\t1"])
    line_count = counts_df.count()
    for index, pattern in enumerate(["counts", "counts/part-*"]):
        paths = joined_path, f"{tmp_path}/{pattern}", f"{tmp_path}/scores{index}"
        input_files = read_decade_totals(spark, paths[1]).inputFiles()
        text_files = [name for name in input_files if name.endswith(".txt")]
        assert text_files and all(
            "/_side/decade_totals/" in name for name in text_files
        )
        assert (
            measure_input_rows(spark, lambda: run_scores(spark, *paths))
            < line_count / 5
        )


def test_resumed_run_is_scored_from_side_table(spark, tmp_path):
    # Give the side table a different total so the score shows which source was read.
    parts = PART_FILES | {"_side/decade_totals/part-0": ["en\t1990\tN\t50"]}
    stage_paths = {
        "counts": publish_counts(spark, tmp_path / "counts", parts),
        "join2": write_lines(tmp_path / "joined.txt", ["en\t1990\ta\tb\t2\t2\t2"]),
    }
    (row,) = resume_from_paths(spark, str(tmp_path / "base"), stage_paths).collect()
    assert row.llr == pytest.approx(g_squared(2, 2, 2, 50))


def test_pattern_reads_totals_only_from_matching_part_files(spark, tmp_path):
    output_dir = publish_counts(spark, tmp_path / "counts")
    assert read_decade_totals(spark, f"{output_dir}/part-0").isEmpty()


def test_text_pipeline_resumes_after_failure_but_rejects_corrupt_output(
    spark, counting, tmp_path, stop_moving
):
    settings = RunSettings(counting, str(tmp_path / "base"), "r", k=5)
    run_dir = tmp_path / "base" / "r"
    stop_moving("join2", 1)
    with pytest.raises(RuntimeError):
        run_text_stages(spark, settings)
    assert {path.parent.name for path in run_dir.glob(f"*/{MANIFEST_FILE}")} == {
        "counts",
        "join1",
    }

    committed_mtimes = snapshot_mtimes(run_dir / "counts") | snapshot_mtimes(
        run_dir / "join1"
    )
    assert_same_rows(run_text_stages(spark, settings), top_lists(FILTERED_ROWS, 5))
    assert committed_mtimes.items() <= snapshot_mtimes(run_dir).items()
    assert [row.state for row in audit_outputs(spark, str(run_dir)).collect()] == [
        "finished"
    ] * 5
    with pytest.raises(ValueError, match="other settings"):
        run_text_stages(spark, replace(settings, k=6))
    next(run_dir.glob("join1/*/part-*")).unlink()
    with pytest.raises(IncompleteOutputError, match="join1 is damaged"):
        run_text_stages(spark, settings)


def test_partially_moved_batch_is_not_applied_until_retried(
    spark, tmp_path, stop_moving
):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.append(1, spark.range(2))
    stop_moving("000000001-batch2", 1)
    with pytest.raises(RuntimeError):
        table.append(2, spark.range(2, 8))
    assert not table.has(2) and table.read().count() == 2
    table.append(2, spark.range(2, 8))
    assert_same_rows(table.read(), spark.range(8).collect())
