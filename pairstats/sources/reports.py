"""Write counter reports as small TSV files of name-value pairs."""

import logging
from collections.abc import Mapping

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from pairstats.sources.filesystem import FileSystem

# The leading underscore makes Spark readers ignore the report in a data directory.
REPORT_NAME = "_counters.tsv"

log = logging.getLogger(__name__)


def write_report(
    spark: SparkSession, path: str, counters: Mapping[str, object]
) -> None:
    """Log the counters and write them to ``path``. Write errors never fail the job."""
    log.info("%s: %s", path, dict(counters))
    lines = "".join(f"{name}\t{value}\n" for name, value in counters.items())
    try:
        FileSystem(spark, path).write_text(path, lines)
    except (OSError, Py4JError, PySparkException):
        log.exception("could not write the report %s", path)
