"""Tests that historical data is split into delivery batches without buffering it in memory."""

from pairstats.session import MAX_OPEN_FILES_KEY
from pairstats.sources.deliveries import split_deliveries
from tests.support import assert_same_rows, session_settings, sum_task_metric


def test_split_deliveries_avoids_sort_and_respects_session_config(spark, tmp_path):
    history_df = spark.range(1200).selectExpr("id", "int(id % 12) AS batch_no")
    paths = {}

    def run_split():
        paths.update(split_deliveries(history_df, str(tmp_path / "split")))

    with session_settings(spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        original_max_open_files = spark.conf.get(MAX_OPEN_FILES_KEY, None)
        assert sum_task_metric(spark, run_split, "Peak Execution Memory") == 0
        assert spark.conf.get(MAX_OPEN_FILES_KEY, None) == original_max_open_files
    assert list(paths) == list(range(12)) and list(tmp_path.rglob("*.gz.parquet"))
    assert_same_rows(
        spark.read.parquet(paths[11]), [(n, 11) for n in range(11, 1200, 12)]
    )
