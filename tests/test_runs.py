"""Tests for output files, failure handling and restarts of full runs and individual stages."""

import re
import shutil
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from pairstats.plans.full_run import run_all_stages
from pairstats.plans.ingest import ingest_records
from pairstats.plans.resume import resume_runs
from pairstats.plans.reuse_counts import import_counts, merge_runs
from pairstats.plans.run_store import RESULT_FILE, STAGES
from pairstats.plans.settings import CountSettings, RunSettings, select_languages
from pairstats.plans.stage_jobs import (
    run_counts,
    run_join_first_word,
    run_join_second_word,
    run_scores,
    run_top_pairs,
)
from pairstats.sources.filesystem import FileSystem
from pairstats.sources.raw_records import read_records, read_stopword_lines
from pairstats.sources.reports import REPORT_NAME, write_report
from pairstats.sources.sequence_files import read_sequence_records
from pairstats.sources.stage_files import DECADE_TOTALS_FOLDER, DEFAULT_RUN_ID
from pairstats.sources.tables import SCHEMAS, create_literal_df
from tests.brute_force import decade_counts, g_squared, top_lists
from tests.small_corpus import FILTERED_ROWS, ROWS, STOPWORDS, fail, build_record_lines
from tests.support import (
    assert_same_rows,
    read_lines,
    read_report,
    session_settings,
    snapshot_mtimes,
    write_lines,
)


def assert_result_file(lines, lang, k):
    expected = sorted(
        entry for entry in top_lists(FILTERED_ROWS, k) if entry[0] == lang
    )
    fields = [line.split("\t") for line in lines]
    assert [f[:4] for f in fields] == [
        [lang, str(d), w1, w2] for _, d, _, w1, w2, _ in expected
    ]
    assert [float(f[4]) for f in fields] == pytest.approx(
        [entry[5] for entry in expected]
    )


@pytest.mark.parametrize(
    "setting, languages",
    [
        (" HE ,xx,he", ("he",)),
        ("en,he", ("he", "en")),
        ("xx", ("he", "en")),
        ("e\x01n", ("en",)),
    ],
)
def test_select_languages_parses_setting(setting, languages):
    assert select_languages(setting) == languages


def test_settings_sanitize_values_and_validate_required_fields():
    settings = RunSettings(CountSettings("in\x00put", {"en": "li\x7fst"}), "ba\x1bse")
    assert (settings.counting.inputs, settings.output_base) == ("input", "base")
    assert settings.counting.stopwords == {"en": "list"}
    assert re.fullmatch(r"\d{14}", settings.run_id)
    with pytest.raises(ValueError, match="stopwords"):
        CountSettings("input", "\x01")
    with pytest.raises(ValueError, match="output_base"):
        RunSettings(settings.counting, None)


def test_missing_stopword_file_fails_before_writing_output(spark, counting, tmp_path):
    invalid_settings = replace(
        counting, custom_stopwords={"he": str(tmp_path / "absent.txt")}
    )
    with pytest.raises(FileNotFoundError, match="absent.txt"):
        run_all_stages(spark, RunSettings(invalid_settings, str(tmp_path / "base")))
    assert not (tmp_path / "base").exists()


def test_failed_run_resumes_from_completed_stages(
    spark, counting, tmp_path, monkeypatch
):
    base_dir = tmp_path / "base"
    settings = RunSettings(counting, str(base_dir), "run1", k=7)
    with monkeypatch.context() as patch:
        error_expr = raise_error("stopped by the test").cast("double")
        patch.setattr(
            "pairstats.operators.stored_counts.log_likelihood", lambda: error_expr
        )
        with pytest.raises(PySparkException, match="stopped by the test"):
            run_all_stages(spark, settings)
    assert {path.name for path in base_dir.glob("*/*/*")} == {
        "counts",
        "join1",
        "join2",
    }
    assert {path.name for path in base_dir.iterdir()} == {"en", "he"}

    mtimes_before = snapshot_mtimes(base_dir)
    monkeypatch.setattr("pairstats.plans.full_run.tally", fail)
    assert_same_rows(run_all_stages(spark, settings), top_lists(FILTERED_ROWS, 7))
    assert mtimes_before.items() <= snapshot_mtimes(base_dir).items()
    for lang in STOPWORDS:
        run_dir = base_dir / lang / "run1"
        assert {path.name for path in run_dir.iterdir()} == set(STAGES)
        text = (run_dir / "result" / RESULT_FILE).read_text(encoding="utf-8")
        assert_result_file(text.split("\n")[:-1], lang, 7)
        report = read_report(run_dir / "counts" / REPORT_NAME)
        assert report["rows_read"] == len(build_record_lines(lang))
        assert report["rows_unparsed"] == 1
        assert report["rows_kept"] == sum(row[0] == lang for row in FILTERED_ROWS)


def test_run_recovers_from_failure_before_report_or_during_move(
    spark, counting, tmp_path, monkeypatch
):
    base_dir = tmp_path / "base"
    settings = RunSettings(replace(counting, languages=("en",)), str(base_dir), "run1")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr("pairstats.plans.full_run.run_counters", fail)
        run_all_stages(spark, settings)
    assert not list(base_dir.rglob("_SUCCESS"))

    def fail_during_move(fs, source, target):
        source, target = (path.removeprefix("file:") for path in (source, target))
        shutil.copytree(source, target, ignore=shutil.ignore_patterns("*.parquet"))
        fail()

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(FileSystem, "move", fail_during_move)
        run_all_stages(spark, settings)
    assert not list(base_dir.rglob("_SUCCESS"))

    expected = [entry for entry in top_lists(FILTERED_ROWS) if entry[0] == "en"]
    assert_same_rows(run_all_stages(spark, settings), expected)
    assert (
        read_report(base_dir / "en" / "run1" / "counts" / REPORT_NAME)["rows_unparsed"]
        == 1
    )
    assert len(list(base_dir.glob("en/run1/_unfinished-counts-*"))) == 1


def test_restart_rejects_changed_settings(spark, counting, tmp_path, monkeypatch):
    settings = RunSettings(counting, str(tmp_path / "base"), "run1")
    monkeypatch.setattr("pairstats.plans.resume.attach_first_totals", fail)
    for _ in range(2):
        with pytest.raises(RuntimeError, match="stopped by the test"):
            run_all_stages(spark, settings)
    with pytest.raises(ValueError, match="other settings: k"):
        run_all_stages(spark, replace(settings, k=5))
    with pytest.raises(ValueError, match="other settings: k"):
        resume_runs(spark, settings.output_base, k=5)
    with pytest.raises(ValueError, match="other settings: include_key"):
        run_all_stages(
            spark, replace(settings, counting=replace(counting, include_key=True))
        )
    write_lines(Path(counting.stopwords["en"]), ["coffee"])
    with pytest.raises(ValueError, match="other settings: stopwords"):
        run_all_stages(spark, settings)


def test_single_language_run_resumes_without_modifying_other_languages(
    spark, counting, tmp_path, monkeypatch
):
    base_dir = tmp_path / "base"
    write_lines(base_dir / "en" / "run1" / "notes.txt", ["an earlier output"])
    english_mtimes = snapshot_mtimes(base_dir)
    with monkeypatch.context() as patch:
        patch.setattr("pairstats.plans.resume.attach_second_totals", fail)
        with pytest.raises(RuntimeError):
            hebrew_settings = replace(counting, languages=("he",))
            run_all_stages(spark, RunSettings(hebrew_settings, str(base_dir), "run1"))

    expected = [
        ("run1", "join1", *entry)
        for entry in top_lists(FILTERED_ROWS)
        if entry[0] == "he"
    ]
    assert_same_rows(resume_runs(spark, str(base_dir)), expected)
    assert snapshot_mtimes(base_dir / "en") == english_mtimes


def test_resume_writes_only_missing_stages_and_is_idempotent(spark, tmp_path):
    def create_lines_df(*rows):
        numbered_rows = [(line_id, *row) for line_id, row in enumerate(rows)]
        return create_literal_df(spark, numbered_rows, SCHEMAS["count_lines"])

    existing_stages = {
        "counts": create_lines_df(
            ("a", "en\t1990\tN\t100"), ("../b", "en\t1990\tC12\tx\ty\t1")
        ),
        "join2": create_lines_df(
            ("a", "en\t1990\tx\ty\t5\t10\t10"), ("a", "en\t1980\tx\ty\t1\t1\t1")
        ),
        "scores": create_lines_df(("../b", "\t1990\tx\ty\t2.5"), ("c", "cut short")),
    }
    expected = [
        ("a", "join2", "en", 1990, 1, "x", "y", g_squared(5, 10, 10, 100)),
        ("../b", "scores", "", 1990, 1, "x", "y", 2.5),
    ]
    base_dir = tmp_path / "base"
    assert_same_rows(resume_runs(spark, str(base_dir), existing_stages), expected)
    assert {path.name for path in (base_dir / "en" / "a").iterdir()} == {
        "scores",
        "top",
        "result",
    }
    assert list(tmp_path.iterdir()) == [base_dir]
    report = read_report(base_dir / "en" / "a" / "scores" / REPORT_NAME)
    assert report == {"n_loaded": 1, "pairs_with_n": 1, "pairs_missing_n": 1}
    mtimes_before = snapshot_mtimes(base_dir)
    assert_same_rows(resume_runs(spark, str(base_dir), existing_stages), expected)
    assert snapshot_mtimes(base_dir) == mtimes_before


def test_corrupt_run_does_not_block_other_runs(spark, tmp_path):
    # Simulate a corrupt stage: it has a _SUCCESS marker but no valid Parquet data.
    write_lines(tmp_path / "en" / "bad" / "scores" / "part-0.parquet", ["damaged"])
    write_lines(tmp_path / "en" / "bad" / "scores" / "_SUCCESS", [])
    scores_df = create_literal_df(
        spark, [(1, "good", "en\t1990\tx\ty\t2.5")], SCHEMAS["score_lines"]
    )
    with pytest.raises(Exception, match="part-0.parquet"):
        resume_runs(spark, str(tmp_path), {"scores": scores_df})
    assert [path.name for path in (tmp_path / "en" / "bad").iterdir()] == ["scores"]
    assert (
        (tmp_path / "en" / "good" / "result" / RESULT_FILE)
        .read_text()
        .endswith("y\t2.5\n")
    )


def test_join_without_matches_returns_empty_output(spark, tmp_path):
    counts_path = write_lines(tmp_path / "counts.txt", ["en\t1990\tC12\ta\tb\t1"])
    assert run_join_first_word(spark, counts_path, str(tmp_path / "join1")).isEmpty()
    assert run_join_second_word(
        spark, f"{tmp_path}/join1", counts_path, f"{tmp_path}/join2"
    ).isEmpty()


def test_chained_text_stages_match_full_run_results(spark, counting, tmp_path):
    counts_dir, join1_dir, join2_dir, scores_dir, top_dir = (
        str(tmp_path / stage) for stage in STAGES[:5]
    )
    run_counts(spark, counting, counts_dir)
    run_join_first_word(spark, counts_dir, join1_dir)
    run_join_second_word(spark, join1_dir, counts_dir, join2_dir)
    scored_df = run_scores(spark, join2_dir, f"{counts_dir}/part-*", scores_dir)
    run_top_pairs(spark, scores_dir, top_dir, k=5)

    counts_by_decade = decade_counts(FILTERED_ROWS)
    assert sorted(read_lines(Path(counts_dir, DECADE_TOTALS_FOLDER))) == sorted(
        f"{lang}\t{decade}\tN\t{pairs.total()}"
        for (lang, decade), pairs in counts_by_decade.items()
    )
    assert {
        f"{lang}\t{decade}\tC12\t{w1}\t{w2}\t{count}"
        for (lang, decade), pairs in counts_by_decade.items()
        for (w1, w2), count in pairs.items()
    } <= set(read_lines(Path(counts_dir)))
    assert read_report(Path(counts_dir, f"_he{REPORT_NAME}"))["n_groups"] == 3
    assert read_report(Path(scores_dir, REPORT_NAME)) == {
        "n_loaded": len(counts_by_decade),
        "pairs_with_n": sum(map(len, counts_by_decade.values())),
        "pairs_missing_n": 0,
    }
    score_lines = read_lines(Path(scores_dir, f"run_id={DEFAULT_RUN_ID}"))
    expected_scores = sorted(row.llr for row in scored_df.collect())
    assert (
        sorted(float(line.rsplit("\t", 1)[1]) for line in score_lines)
        == expected_scores
    )
    for lang in STOPWORDS:
        partition_dir = Path(top_dir, f"run_id={DEFAULT_RUN_ID}", f"lang={lang}")
        assert len(list(partition_dir.glob("part-*"))) == 1
        assert_result_file(read_lines(partition_dir), lang, 5)


def test_stages_do_not_overwrite_existing_output(spark, counting, tmp_path):
    input_path = write_lines(tmp_path / "taken" / "part-0", ["en\t1990\tN\t1"])
    existing_dir = str(tmp_path / "taken")
    mtimes_before = snapshot_mtimes(tmp_path)
    for job, inputs in [
        (run_counts, [counting]),
        (run_join_first_word, [input_path]),
        (run_join_second_word, [input_path, input_path]),
        (run_scores, [input_path, input_path]),
        (run_top_pairs, [input_path]),
        (merge_runs, [input_path]),
    ]:
        with pytest.raises(FileExistsError):
            job(spark, *inputs, existing_dir)
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_int64_sum_overflow_fails_unless_pair_is_filtered_out(
    spark, counting, tmp_path, any_size
):
    def count_pair(pair):
        inputs = {
            "en": write_lines(tmp_path / "huge.txt", [f"{pair}\t1999\t{2**62}"] * 2)
        }
        settings = replace(counting, inputs=inputs, languages=("en",))
        return run_counts(spark, settings, str(tmp_path / "out" / "counts"))

    with pytest.raises(PySparkException, match="OVERFLOW"):
        count_pair("strong coffee")
    assert list((tmp_path / "out").iterdir()) == []
    assert count_pair("strong tea").isEmpty()


def test_report_write_failure_is_logged_without_raising(spark, tmp_path, caplog):
    file_path = write_lines(tmp_path / "file", [])
    write_report(spark, f"{file_path}/{REPORT_NAME}", {"rows_read": 1})
    assert "could not write the report" in caplog.text


def test_import_counts_keeps_last_total_across_files_and_splits(spark, tmp_path):
    write_lines(
        tmp_path / "in" / "b c%.txt", [f"en\t1990\tN\t{n}" for n in range(3000, 0, -1)]
    )
    write_lines(
        tmp_path / "in" / "a.txt", ["en\t1990\tN\t7", "en\t1990\tC1\tx\t7", "rows\t2"]
    )
    write_lines(tmp_path / "in" / "run_id=r%2F2" / "a.txt", ["en\t1990\tN\t9"])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 9000}):
        imported_df = import_counts(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    expected = [(DEFAULT_RUN_ID, "N", 1), (DEFAULT_RUN_ID, "C1", 7), ("r/2", "N", 9)]
    assert_same_rows(imported_df.select("run_id", "tag", "count"), expected)
    report = read_report(tmp_path / "out" / REPORT_NAME)
    assert report == {"lines_read": 3004, "lines_skipped": 1, "totals_overridden": 3000}


@pytest.mark.parametrize("with_keys", [False, True])
def test_sequence_files_with_numeric_and_text_keys_are_ingested(
    spark, tmp_path, with_keys
):
    input_dirs = {lang: str(tmp_path / lang) for lang in STOPWORDS}
    for lang, key in (("en", 2**40), ("he", "7")):
        records = spark.sparkContext.parallelize(
            [(key, line) for line in build_record_lines(lang)], 2
        )
        records.saveAsSequenceFile(
            input_dirs[lang], "org.apache.hadoop.io.compress.DefaultCodec"
        )
    totals, row_counts = Counter(), Counter()
    for lang, w1, w2, year, count in ROWS:
        totals[lang, year // 10 * 10, w1, w2, year] += count
        row_counts[lang, year // 10 * 10, w1, w2, year] += 1

    records = read_records(spark, input_dirs, ["en", "he"], with_keys=with_keys)
    keys = {row.rec_key for row in records.collect()}
    assert keys == ({str(2**40), "7"} if with_keys else {None})
    ingested_df = ingest_records(records, str(tmp_path / "table"), with_keys)
    assert_same_rows(
        ingested_df, [(*key, totals[key], row_counts[key]) for key in totals]
    )
    assert (tmp_path / "table" / "lang=he" / "decade=1990").is_dir()
    assert read_report(tmp_path / "table" / REPORT_NAME)["rows_unparsed"] == 2


@pytest.mark.parametrize(
    ("record", "expected"),
    [
        ((None, "é b\t1999".encode()), (None, "é b\t1999")),
        ((b"a b", 1999), ("a b", "1999")),
    ],
)
def test_sequence_files_of_bytes_and_numbers_are_read_as_text(
    spark, tmp_path, record, expected
):
    spark.sparkContext.parallelize([record], 1).saveAsSequenceFile(str(tmp_path / "in"))
    records_df = read_sequence_records(spark, str(tmp_path / "in"))
    assert records_df.collect() == [expected]


def test_reads_spark_builtin_stopwords_by_name(spark):
    assert ("en", "the") in read_stopword_lines(
        spark, {"en": "spark:english"}
    ).collect()
