"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_data import write_edge_case_tables
from tests.small_corpus import write_corpus
from tests.support import LOW_THRESHOLD_CONF, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pairstats tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Keep small inputs in multiple partitions to expose bugs at partition boundaries.
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def tight_limits(spark):
    """Force small inputs through the large-data code paths: no broadcasts, and salted keys."""
    with session_settings(spark, LOW_THRESHOLD_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    """Run a test with the default thresholds, and again with ``tight_limits``."""
    if request.param == "huge":
        request.getfixturevalue("tight_limits")


@pytest.fixture
def counting(tmp_path):
    """Write a small corpus of text files and return the settings for counting it."""
    return write_corpus(tmp_path)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest provided dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory):
    """Return the path to a copy of the sample data with edge-case rows added."""
    return write_edge_case_tables(sample_dir, tmp_path_factory.mktemp("odd"))
