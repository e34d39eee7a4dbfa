"""Base class for all streaming jobs.

Additive aggregates are stored in the batch tables that the jobs already publish. A job that must
look up the history of each incoming pair uses Spark's state store instead, so that a micro-batch
reads only its own keys.

After a restart, Spark retries a micro-batch with the same ID, files and state. Writes are
idempotent: each table skips batch IDs it has already committed. A job that depends on a table's
pre-batch contents writes that table last, so that a retry completes any missing writes.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pairstats.operators.stopwords import Stopwords
from pairstats.session import default_setting
from pairstats.sources.deliveries import split_deliveries
from pairstats.sources.filesystem import FileSystem
from pairstats.sources.scratch import new_working_path, working_scope
from pairstats.sources.tables import SCHEMAS

# State never expires and grows with the vocabulary, so default to RocksDB to keep it off-heap.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER_CLASS = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``output_dir``."""

    input_table = "pair_years"

    # Jobs that depend on delivery order process all available files in one micro-batch.
    # The producer must publish each delivery atomically, for example by renaming its directory.
    needs_whole_deliveries = False

    def __init__(self, spark: SparkSession, output_dir: str, stopwords: Stopwords):
        self.spark = spark
        self.folder = output_dir
        self.stopwords = stopwords

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream. Aggregations emit only changed rows (update mode)."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one prepared micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self,
        input_path: str,
        trigger_interval: str | None = None,
        max_files: int = 10_000,
    ) -> StreamingQuery:
        """Start the query. Without a ``trigger_interval``, process the available files and stop."""
        # The default maxFileAge would skip a file that arrives a week after it was written.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        reader = reader.schema(SCHEMAS[self.input_table])
        if not self.needs_whole_deliveries:
            reader = reader.option("maxFilesPerTrigger", max_files)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(reader.parquet(input_path, recursiveFileLookup=True))
            .writeStream.foreachBatch(self._apply_and_tidy)
            .outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with default_setting(
            self.spark, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER_CLASS
        ):
            return writer.start()

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with working_scope(self.spark):
            self.apply(batch_df, batch_id)

    def catch_up(self, input_path: str) -> DataFrame:
        """Process the files that have arrived since the last run and return the result."""
        self.start(input_path).awaitTermination()
        return self.result()

    def replay(self, history_df: DataFrame, deliveries_per_batch: int = 4) -> DataFrame:
        """Backfill a new job from a table of past deliveries, in ``batch_no`` order."""
        working_dir = new_working_path(self.spark)
        fs = FileSystem(self.spark, working_dir)
        pending_deliveries = list(
            split_deliveries(history_df, f"{working_dir}/waiting").items()
        )
        for start in range(0, len(pending_deliveries), deliveries_per_batch):
            for batch_no, path in pending_deliveries[
                start : start + deliveries_per_batch
            ]:
                fs.move(path, f"{working_dir}/inbox/{batch_no}")
            self.start(f"{working_dir}/inbox").awaitTermination()
        return self.result()
