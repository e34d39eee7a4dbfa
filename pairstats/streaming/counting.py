"""Streaming jobs that incrementally update pair counts and top lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.functions.periods import in_decades
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_DECADE, PAIR, tally_records
from pairstats.operators.ranking import DEFAULT_TOP_K
from pairstats.operators.records import get_rejected_records, valid_rows
from pairstats.operators.screening import split_by_membership_filter
from pairstats.operators.stopwords import Stopwords
from pairstats.operators.top_lists import rank_counts
from pairstats.plans.settings import LANGUAGES
from pairstats.sources.batch_tables import BatchTable, CountTable
from pairstats.sources.scratch import materialize, new_output_path
from pairstats.sources.tables import PAIR_COUNTS_SCHEMA, SCHEMAS
from pairstats.streaming.feed import StreamingJob


class RecordIngestionJob(StreamingJob):
    """Parses and counts raw records, quarantining those that fail to parse."""

    input_table = "ngram_records"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        stopwords: Stopwords,
        languages: tuple[str, ...] = LANGUAGES,
    ):
        super().__init__(spark, output_dir, stopwords)
        self.languages = languages
        self.counts = CountTable(
            spark,
            f"{output_dir}/counts",
            f"{PAIR_COUNTS_SCHEMA}, records bigint",
            {"c12": "sum", "records": "sum"},
        )
        self.quarantine = BatchTable(
            spark,
            f"{output_dir}/quarantine",
            f"{SCHEMAS[self.input_table]}, reason string",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col("lang").isin(*self.languages))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(batch_id, get_rejected_records(batch_df))
        self.counts.merge(
            batch_id, tally_records(batch_df, self.stopwords).filter("outcome = 'kept'")
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class StreamingTopListsJob(StreamingJob):
    """Rescores the affected decades after each micro-batch and publishes all lists atomically."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        stopwords: Stopwords,
        k: int = DEFAULT_TOP_K,
    ):
        super().__init__(spark, output_dir, stopwords)
        self.k = k
        self.counts = CountTable(
            spark, f"{output_dir}/counts", PAIR_COUNTS_SCHEMA, {"c12": "sum"}, BY_DECADE
        )
        self.lists = BatchTable(
            spark,
            f"{output_dir}/lists",
            "lang string, decade bigint, rank int, w1 string, w2 string, c12 bigint, llr double",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return valid_rows(stream_df).selectExpr(*BY_DECADE, *PAIR, "occurrences AS c12")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        filtered_df = self.stopwords.drop(batch_df)
        self.counts.merge(batch_id, filtered_df)
        if self.lists.has(batch_id):
            return
        is_affected = in_decades(filtered_df.select(*BY_DECADE).distinct().collect())
        pairs_df = materialize(self.counts.read(is_affected))
        reranked_df = rank_counts(pairs_df, BY_DECADE, self.k).selectExpr(
            *self.lists.columns
        )
        self.lists.replace(
            batch_id, reranked_df.union(self.lists.read().filter(~is_affected))
        )

    def result(self) -> DataFrame:
        return self.lists.read()


class DeduplicatedCountsJob(StreamingJob):
    """Counts only the first occurrence of each ``row_id``, however late its duplicates arrive.

    Seen IDs are stored in a bitmap of 64-bit blocks, which is compact for consecutive IDs. Ranges
    of 67 million IDs are assigned round-robin to 256 partitions, and a batch reads only the
    partitions it affects. Only candidate duplicates are shuffled to find the first occurrence.
    """

    needs_whole_deliveries = True

    def __init__(self, spark: SparkSession, output_dir: str, stopwords: Stopwords):
        super().__init__(spark, output_dir, stopwords)
        self.counts = CountTable(
            spark,
            f"{output_dir}/counts",
            f"{PAIR_COUNTS_SCHEMA}, rows_counted bigint",
            {"c12": "sum", "rows_counted": "sum"},
        )
        seen_schema = "part int, block bigint, bits bigint"
        self.seen = CountTable(
            spark, f"{output_dir}/seen", seen_schema, {"bits": "bit_or"}, ["part"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        content_sql = "struct(lang, w1, w2, pub_year, occurrences) AS content"
        partition_sql = "int(shiftright(row_id, 26) & 255) AS part"
        block_sql = "shiftright(row_id, 6) AS block"
        return stream_df.selectExpr(
            partition_sql, block_sql, "row_id", "batch_no", content_sql
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.filter("row_id IS NOT NULL")
        blocks_df = self._blocks(batch_df)
        offsets_sql = (
            "explode(filter(sequence(0, 63), i -> getbit(doubtful, i) = 1)) AS i"
        )
        candidate_bits_df = blocks_df.filter("doubtful != 0").selectExpr(
            "*", offsets_sql
        )
        candidate_ids_df = candidate_bits_df.selectExpr(
            "shiftleft(block, 6) + i AS row_id", "getbit(seen, i) AS seen"
        )
        unique_df, candidates_df = split_by_membership_filter(
            batch_df, candidate_ids_df, ["row_id"]
        )
        unseen_df = candidates_df.join(
            candidate_ids_df.filter("seen = 1").hint("merge"), "row_id", "left_anti"
        )
        deduplicated_df = aggregate(
            unseen_df, ["row_id"], "min_by(content, batch_no) AS content"
        )
        delivered_df = unique_df.filter("batch_no IS NOT NULL")
        new_rows_df = delivered_df.select("content.*").union(
            deduplicated_df.select("content.*")
        )
        filtered_df = self.stopwords.drop(valid_rows(new_rows_df))
        increments_df = filtered_df.selectExpr(
            "*", "occurrences AS c12", "1L AS rows_counted"
        )
        self.counts.merge(batch_id, increments_df)
        self.seen.merge(batch_id, blocks_df.filter("bits != seen"))

    def _blocks(self, batch_df: DataFrame) -> DataFrame:
        """Materialize per-block bitmaps of the batch's row IDs.

        ``bits`` marks all incoming IDs, ``seen`` those from earlier batches, and ``doubtful`` the
        candidate duplicates. IDs that occur twice cancel out under XOR. If that does not account
        for a block's row count, some ID occurs more than twice, so all its IDs become candidates.
        """
        keys = self.seen.keys
        mask_sql = "shiftleft(1L, int(row_id & 63))"
        agg_exprs = (
            f"bit_or({mask_sql}) AS bits",
            f"bit_or({mask_sql}) ^ bit_xor({mask_sql}) AS twice",
        )
        blocks_df = materialize(
            aggregate(batch_df, keys, *agg_exprs, "count(*) AS copies")
        )
        partition_ids = [
            row.part for row in blocks_df.select("part").distinct().collect()
        ]
        previous_df = self.seen.read(col("part").isin(partition_ids), near=blocks_df)
        joined_df = blocks_df.join(
            previous_df.withColumnRenamed("bits", "earlier"), keys, "left"
        )
        duplicates_sql = "if(copies = bit_count(bits) + bit_count(twice), twice, bits)"
        seen_sql = "(bits & ifnull(earlier, 0))"
        return materialize(
            joined_df.selectExpr(
                *keys,
                "bits",
                f"{seen_sql} AS seen",
                f"{seen_sql} | {duplicates_sql} AS doubtful",
            )
        )

    def result(self) -> DataFrame:
        return self.counts.read()


@query
def stream_record_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and count raw records as their files arrive."""
    corpus = Corpus(spark, data_dir)
    job = RecordIngestionJob(
        spark, new_output_path(spark, "record-intake"), corpus.stopwords
    )
    return job.catch_up(corpus.path("ngram_records"))


@query
def stream_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the published top lists as yearly counts stream in."""
    corpus = Corpus(spark, data_dir)
    job = StreamingTopListsJob(
        spark, new_output_path(spark, "live-lists"), corpus.stopwords
    )
    return job.catch_up(corpus.path("pair_years"))


@query
def stream_deduplicated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs in the feed, deduplicating redelivered rows by row ID."""
    corpus = Corpus(spark, data_dir)
    job = DeduplicatedCountsJob(
        spark, new_output_path(spark, "deduplicated"), corpus.stopwords
    )
    return job.replay(corpus.table("pair_years"))
