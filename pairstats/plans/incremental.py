"""Incrementally update stored counts and top-k lists from batches of yearly counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.functions.periods import in_decades
from pairstats.operators.counts import BY_DECADE, PAIR, count_pairs
from pairstats.operators.ranking import DEFAULT_TOP_K
from pairstats.operators.top_lists import rank_counts
from pairstats.sources.batch_tables import CountTable, DecadeTable
from pairstats.sources.deliveries import split_deliveries
from pairstats.sources.scratch import materialize, new_output_path, new_working_path
from pairstats.sources.tables import PAIR_COUNTS_SCHEMA

_TOP_LISTS_SCHEMA = (
    "lang string, decade bigint, rank int, w1 string, w2 string, llr double"
)


class DeliveredCounts:
    """Pair counts per decade, with the first and last batch that contributed to each."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{PAIR_COUNTS_SCHEMA}, first_batch int, last_batch int"
        aggregations = {"c12": "sum", "first_batch": "min", "last_batch": "max"}
        self.table = CountTable(spark, path, schema, aggregations)

    def merge(self, batch_no: int, filtered_rows: DataFrame) -> None:
        """Upsert one batch of filtered rows. Replaying a batch is a no-op."""
        batch_exprs = (
            f"int({batch_no}) AS {name}" for name in ("first_batch", "last_batch")
        )
        self.table.merge(
            batch_no, filtered_rows.selectExpr("*", "occurrences AS c12", *batch_exprs)
        )


class PublishedLists:
    """Pair counts and their top-k lists, both partitioned by language and decade.

    A score depends only on its own decade, so only the decades affected by a batch are recomputed.
    """

    def __init__(self, spark: SparkSession, path: str, k: int = DEFAULT_TOP_K):
        self.counts = DecadeTable(spark, f"{path}/counts", PAIR_COUNTS_SCHEMA)
        self.lists = DecadeTable(spark, f"{path}/lists", _TOP_LISTS_SCHEMA)
        self.k = k

    def refresh(self, batch_no: int, filtered_rows: DataFrame) -> None:
        """Apply one batch of filtered rows. Idempotent and safe to retry after a failure."""
        if self.lists.has(batch_no):
            return
        if self.counts.has(batch_no):
            updated_counts = self.counts.read_batch(batch_no)
        else:
            updated_counts = materialize(
                count_pairs(self._with_stored(filtered_rows), BY_DECADE)
            )
            self.counts.append(batch_no, updated_counts)
        self.lists.append(batch_no, rank_counts(updated_counts, BY_DECADE, self.k))

    def changes(self, batch_no: int) -> DataFrame:
        """Return all list entries with a ``refreshed`` flag and ``old_rank`` for the batch."""
        join_keys = [*BY_DECADE, *PAIR]
        previous_ranks = self.lists.read(before=batch_no).selectExpr(
            *join_keys, "rank AS old_rank"
        )
        affected_decades = (
            self.lists.read_batch(batch_no).select(*BY_DECADE).distinct().collect()
        )
        return (
            self.lists.read()
            .withColumn("refreshed", in_decades(affected_decades))
            .join(previous_ranks, join_keys, "left")
            .selectExpr(*self.lists.columns, "refreshed", "old_rank")
        )

    def _with_stored(self, filtered_rows: DataFrame) -> DataFrame:
        """Union the new rows with the stored counts of the affected decades."""
        new_rows = filtered_rows.select(*BY_DECADE, *PAIR, "occurrences")
        if not self.counts.commits():
            return new_rows
        affected_decades = new_rows.select(*BY_DECADE).distinct().collect()
        return new_rows.union(self.counts.read().filter(in_decades(affected_decades)))


@query
def incremental_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of pair counts per decade by upserting batches in order.

    The last batch is replayed to simulate a duplicate delivery and is applied only once.
    """
    filtered_rows = (
        Corpus(spark, data_dir)
        .kept_rows()
        .select(*BY_DECADE, *PAIR, "occurrences", "batch_no")
    )
    batches = list(split_deliveries(filtered_rows, new_working_path(spark)).items())
    counts = DeliveredCounts(spark, new_output_path(spark, "delivered-counts"))
    for batch_no, path in batches + batches[-1:]:
        counts.merge(batch_no, spark.read.schema(filtered_rows.schema).parquet(path))
    return counts.table.read()


@query
def refresh_changed_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published lists after the latest batch, recomputing only affected decades."""
    corpus = Corpus(spark, data_dir)
    latest_batch = corpus.table("pair_years").agg(F.max("batch_no")).first()[0] or 0
    filtered_rows = corpus.kept_rows()
    published = PublishedLists(spark, new_output_path(spark, "published-lists"))
    published.refresh(
        latest_batch - 1, filtered_rows.filter(f"batch_no < {latest_batch}")
    )
    published.refresh(latest_batch, filtered_rows.filter(f"batch_no = {latest_batch}"))
    return published.changes(latest_batch)
