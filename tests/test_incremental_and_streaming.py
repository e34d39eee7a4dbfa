"""Tests for exactly-once batch tables and restart recovery of incremental and streaming jobs."""

import os
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pairstats.plans.incremental import PublishedLists
from pairstats.sources.batch_tables import BatchTable, CountTable
from pairstats.sources.filesystem import FileSystem
from pairstats.streaming.counting import (
    DeduplicatedCountsJob,
    StreamingTopListsJob,
    RecordIngestionJob,
)
from pairstats.streaming.monitoring import (
    DailyIngestionMetricsJob,
    NewPairDetectionJob,
    SupportAlertJob,
)
from tests.brute_force import decade_counts, top_lists
from tests.odd_data import generate_random_rows
from tests.support import (
    assert_same_rows,
    create_filtered_df,
    measure_input_rows,
    measure_shuffle_rows,
    snapshot_mtimes,
    create_stopwords,
    write_parquet,
)

ROWS = generate_random_rows(2, 240, vocabulary=5)


@pytest.fixture
def stop_before(monkeypatch):
    """Return a function that makes the next commit to the named directory fail once."""
    original_move = FileSystem.move
    pending_failures = []

    def move_or_fail(fs, source, target):
        if pending_failures and Path(target).parent.name == pending_failures[0]:
            raise OSError(f"stopped by the test before {pending_failures.pop()}")
        original_move(fs, source, target)

    monkeypatch.setattr(FileSystem, "move", move_or_fail)
    return pending_failures.append


def flatten_counts(rows):
    groups = decade_counts(rows).items()
    return [
        (*group, *pair, count)
        for group, pairs in groups
        for pair, count in pairs.items()
    ]


def test_count_table_merges_each_batch_once_and_compacts(spark, tmp_path, stop_before):
    def open_table():
        return CountTable(
            spark, str(tmp_path / "t"), "key bigint, n bigint", {"n": "sum"}
        )

    batch_df = spark.range(3).selectExpr("id % 2 AS key", "1L AS n")
    assert open_table().read().isEmpty()
    for batch_id in (5, -1, 5, 2, 7, 2):
        open_table().merge(batch_id, batch_df)
    stop_before("t")
    with pytest.raises(OSError):
        open_table().merge(9, batch_df)
    assert_same_rows(open_table().read(), [(0, 8), (1, 4)])

    open_table().merge(9, batch_df)
    assert_same_rows(open_table().read(), [(0, 10), (1, 5)])
    assert [commit.batch for commit in open_table().commits()] == [5, -1, 2, 7, 9]
    assert any(commit.is_complete for commit in open_table().commits())


def test_writer_vacuums_own_superseded_commits_but_retains_batch_ids(spark, tmp_path):
    BatchTable(spark, str(tmp_path), "id bigint").append(0, spark.range(1))
    table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_id in (1, 2, 3, 4, 1):
        table.replace(batch_id, spark.range(batch_id))
    has_data = [any(folder.glob("*.parquet")) for folder in sorted(tmp_path.iterdir())]
    assert has_data == [True, False, False, True, True]
    assert table.read().count() == 4


def test_commits_are_relisted_only_after_another_writer_commits(
    spark, tmp_path, monkeypatch
):
    original_glob, glob_calls = FileSystem.glob, []

    def spy_glob(fs, pattern):
        glob_calls.append(pattern)
        return original_glob(fs, pattern)

    monkeypatch.setattr(FileSystem, "glob", spy_glob)
    open_table = partial(
        CountTable, spark, str(tmp_path), "key bigint, n bigint", {"n": "sum"}
    )
    writer_a = open_table()
    writer_b = open_table()
    batch_df = spark.sql("SELECT 0L AS key, 1L AS n")
    writer_a.merge(0, batch_df)
    glob_calls.clear()
    for batch_id in (1, 2, 1, 3):
        writer_a.merge(batch_id, batch_df)
    assert writer_a.has(2) and writer_a.read().collect() == [(0, 4)] and not glob_calls

    for batch_id, writer in [
        (4, writer_b),
        (4, writer_a),
        (5, writer_a),
        (6, writer_b),
        (7, writer_b),
    ]:
        writer.merge(batch_id, batch_df)
    assert writer_a.read().collect() == [(0, 8)] and glob_calls
    assert writer_a.commits() == writer_b.commits() == open_table().commits()


def test_refresh_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, tmp_path, stop_before
):
    published = PublishedLists(spark, str(tmp_path), k=5)
    published.refresh(1, create_filtered_df(spark, ROWS))
    mtimes_before = snapshot_mtimes(tmp_path)
    new_rows = [("en", "new", "pair", 2001, 500), ("he", "new", "decade", 2011, 1)]
    stop_before("lists")
    with pytest.raises(OSError):
        published.refresh(2, create_filtered_df(spark, new_rows))
    assert_same_rows(published.lists.read(), top_lists(ROWS, 5))

    for _ in range(2):
        published.refresh(2, create_filtered_df(spark, new_rows))
    assert_same_rows(published.lists.read(), top_lists(ROWS + new_rows, 5))
    assert_same_rows(published.counts.read(), flatten_counts(ROWS + new_rows))
    mtimes_after = snapshot_mtimes(tmp_path)
    assert mtimes_before.items() <= mtimes_after.items()
    rewritten = {
        path.parts[-3:-1]
        for path in mtimes_after.keys() - mtimes_before
        if path.suffix == ".parquet"
    }
    assert rewritten == {("lang=en", "decade=2000"), ("lang=he", "decade=2010")}


def run_with_restart(make_job, batches, input_dir, stop_before, failing_table):
    """Process one file per batch, giving each file an older mtime than the previous one.

    The second batch fails before it is committed to ``failing_table``, and the job is restarted.
    """
    for index, rows in enumerate(batches):
        path = write_parquet(
            input_dir / f"{index}.parquet", make_job().input_table, rows
        )
        mtime = datetime(2024 - index, 1, 1).timestamp()
        os.utime(path, (mtime, mtime))
        if index == 1:
            stop_before(failing_table)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                make_job().catch_up(str(input_dir))
        make_job().catch_up(str(input_dir))
    return make_job()


def make_feed_row(row_id, batch_id, w1="a", count=1, time=None):
    return (row_id, "en", w1, "b", 1995, count, 1, 1, batch_id, time)


@pytest.fixture
def stream(spark, tmp_path, stop_before):
    def run(job_class, batches, failing_table, **options):
        stopwords = create_stopwords(spark, en=["the"])
        make_job = partial(
            job_class, spark, str(tmp_path / "job"), stopwords, **options
        )
        return run_with_restart(
            make_job, batches, tmp_path / "in", stop_before, failing_table
        )

    return run


def test_record_ingestion_counts_valid_and_quarantines_malformed_records(stream):
    values = [["a b\t1995\t2", "junk"], ["a b\t1991\t3", "the b\t1995\t9", None]]
    batches = [[(1, "en", None, value) for value in batch] for batch in values]
    job = stream(RecordIngestionJob, batches, "counts")
    assert_same_rows(job.result(), [("en", 1990, "a", "b", 5, 2)])
    quarantined_df = job.quarantine.read().select("rec_value", "reason")
    assert_same_rows(quarantined_df, [("junk", "few_words"), (None, "empty")])


def test_streaming_top_lists_reflect_final_totals(stream):
    row_groups = [ROWS, [("en", "new", "pair", 2001, 500)]]
    batches = [[(0, *row, 1, 1, 1, None) for row in rows] for rows in row_groups]
    job = stream(StreamingTopListsJob, batches, "lists", k=5)
    assert_same_rows(
        job.result().drop("c12"), top_lists(row_groups[0] + row_groups[1], 5)
    )


def test_deduplication_state_persists_across_restarts(stream):
    batches = [
        [
            make_feed_row(63, 1),
            make_feed_row(63, 1),
            make_feed_row(-1, 1, count=10),
            make_feed_row(5, 1, w1=None),
        ],
        [
            make_feed_row(63, 2, count=7),
            make_feed_row(127, 3, count=7),
            make_feed_row(127, 2, count=100),
        ],
        [
            make_feed_row(5, 4),
            make_feed_row(127, 4),
            make_feed_row(-1, 4),
            make_feed_row(-65, 4, count=1000),
        ],
    ]
    job = stream(DeduplicatedCountsJob, batches, "seen")
    assert_same_rows(job.result(), [("en", 1990, "a", "b", 1111, 4)])


def test_daily_metrics_quarantine_late_rows_and_null_timestamps(stream):
    max_event_time = datetime(2024, 5, 10, 23, 30)
    watermark = max_event_time - timedelta(hours=48)
    batches = [
        [
            make_feed_row(1, 1, w1="", time=max_event_time),
            make_feed_row(2, 1, count=4, time=datetime(2024, 5, 8)),
        ],
        [
            make_feed_row(3, 2, w1="the", time=watermark),
            make_feed_row(4, 2, time=watermark - timedelta(microseconds=1)),
            make_feed_row(5, 2),
        ],
    ]
    job = stream(DailyIngestionMetricsJob, batches, "days")
    expected = [
        ("en", date(2024, 5, 10), 0, 1, 0, 0, 0),
        ("en", date(2024, 5, 8), 1, 0, 1, 1, 4),
    ]
    assert_same_rows(job.result(), expected)
    assert_same_rows(
        job.set_aside.read().select("row_id", "reason"), [(4, "late"), (5, "no_time")]
    )


def test_new_pairs_are_upserted(spark, stream):
    known_df = create_filtered_df(
        spark, [("en", "old", "b", 1900, 1), ("he", "a", "b", 1900, 1)]
    )
    batches = [
        [make_feed_row(1, 4), make_feed_row(2, 4, w1="old")],
        [make_feed_row(3, 2, count=5)],
    ]
    job = stream(NewPairDetectionJob, batches, "new_pairs", known=known_df)
    assert_same_rows(job.result(), [("en", "a", "b", 2, 1995, 6)])


@pytest.mark.parametrize(
    "job_class",
    [SupportAlertJob, DeduplicatedCountsJob, NewPairDetectionJob, StreamingTopListsJob],
)
def test_small_batch_does_not_shuffle_history(spark, tmp_path, job_class):
    history = [
        (64 * n, "en", f"w{n}", "b", 1985, 1, 1, 1, 1, None) for n in range(5000)
    ]
    extra_args = (
        [create_filtered_df(spark, [row[1:6] for row in history])]
        if job_class is NewPairDetectionJob
        else []
    )
    year = 1995 if job_class is StreamingTopListsJob else 1985

    def measure_batch_shuffle(batch_id, rows):
        write_parquet(tmp_path / "in" / f"{batch_id}.parquet", "pair_years", rows)
        make_job = partial(
            job_class,
            spark,
            str(tmp_path / "job"),
            create_stopwords(spark),
            *extra_args,
        )
        return measure_shuffle_rows(
            spark, lambda: make_job().catch_up(str(tmp_path / "in"))
        )

    assert measure_batch_shuffle(1, history) >= len(history)
    for batch_id in (2, 3):
        assert (
            measure_batch_shuffle(
                batch_id, [(batch_id, "en", "w7", "b", year, 1, 1, 1, batch_id, None)]
            )
            < 100
        )


@pytest.mark.parametrize("job_class", [SupportAlertJob, NewPairDetectionJob])
def test_small_batch_does_not_scan_history(spark, tmp_path, job_class):
    history = [(n, "en", f"w{n}", "b", 1985, 99, 1, 1, 1, None) for n in range(5000)]
    known_rows = [row[1:6] for row in history[::2]]
    extra_args = (
        [create_filtered_df(spark, known_rows)]
        if job_class is NewPairDetectionJob
        else []
    )
    job = job_class(spark, str(tmp_path / "job"), create_stopwords(spark), *extra_args)

    def measure_batch_input(batch_id, rows):
        write_parquet(tmp_path / "in" / f"{batch_id}.parquet", "pair_years", rows)
        return measure_input_rows(spark, lambda: job.catch_up(str(tmp_path / "in")))

    assert measure_batch_input(1, history) >= len(history)
    assert (
        measure_batch_input(
            2, [(-n, "en", f"w{n}", "b", 1984, 2, 1, 1, 2, None) for n in (7, 8)]
        )
        < 20
    )
    alerts = [("en", 1980, word, "b", 2, 101) for word in ("w7", "w8")]
    expected = [("en", "w7", "b", 1, 1984, 101)] if extra_args else alerts
    assert_same_rows(job.result().filter("w1 IN ('w7', 'w8')"), expected)
    assert list(tmp_path.glob("job/checkpoint/state/0/*/*.zip")), "no files of RocksDB"


@pytest.mark.parametrize("is_stored", [False, True])
def test_each_alert_is_stored_exactly_once(stream, monkeypatch, is_stored, request):
    def apply_and_write_marker(job, batch_df, batch_id):
        original_apply(job, batch_df, batch_id)
        BatchTable(job.spark, f"{job.folder}/notes", "id long").append(
            batch_id, job.spark.range(1)
        )

    # Fail either before the alerts are stored, or afterwards but before Spark commits the batch.
    original_apply = SupportAlertJob.apply
    if is_stored:
        monkeypatch.setattr(SupportAlertJob, "apply", apply_and_write_marker)
        request.getfixturevalue("tight_limits")
    batches = [
        [
            make_feed_row(1, 1, count=99),
            make_feed_row(2, 1, "c", 100),
            make_feed_row(3, 1, "the", 500),
        ],
        [
            make_feed_row(4, 2),
            make_feed_row(5, 2, count=5),
            make_feed_row(6, 3),
            make_feed_row(7, 3, "c"),
        ],
    ]
    job = stream(SupportAlertJob, batches, "notes" if is_stored else "alerts")
    assert_same_rows(
        job.result(), [("en", 1990, "a", "b", 2, 105), ("en", 1990, "c", "b", 1, 100)]
    )


def test_only_candidate_duplicate_ids_are_shuffled(spark, tmp_path):
    job = DeduplicatedCountsJob(spark, str(tmp_path / "job"), create_stopwords(spark))
    ids = [*range(-2500, 2500), -(2**63), 2**63 - 1]
    duplicate_counts = {
        -(2**63): 1,
        2**63 - 1: 1,
        -1: 1,
        7: 1,
        100: 2,
        200: 3,
        300: 1,
        301: 2,
    }
    duplicates = [
        make_feed_row(row_id, 2, count=1000)
        for row_id in duplicate_counts
        for _ in range(duplicate_counts[row_id])
    ]
    rows = duplicates + [make_feed_row(row_id, 1) for row_id in ids]
    write_parquet(tmp_path / "in" / "1.parquet", "pair_years", rows)
    assert (
        measure_shuffle_rows(spark, lambda: job.catch_up(str(tmp_path / "in")))
        < len(ids) / 4
    )
    assert_same_rows(job.result(), [("en", 1990, "a", "b", len(ids), len(ids))])
