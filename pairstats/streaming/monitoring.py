"""Streaming jobs that monitor the feed: daily ingestion metrics, new pairs and support alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_DECADE, PAIR
from pairstats.operators.records import IS_VALID, parse, valid_rows
from pairstats.operators.skew import lookup_join
from pairstats.operators.stopwords import HAS_STOPWORD, Stopwords
from pairstats.sources.batch_tables import BatchTable, CountTable
from pairstats.sources.scratch import materialize, new_output_path
from pairstats.sources.tables import SCHEMAS
from pairstats.streaming.feed import StreamingJob


class DailyIngestionMetricsJob(StreamingJob):
    """Counts late, invalid, stopword and kept rows per language and event date.

    A row is late if its event time (``counted_at``) is more than ``late_hours`` before the latest
    event time of earlier deliveries. A watermark would silently drop such rows; this job counts
    them and stores them in ``set_aside``, along with rows that have no timestamp.
    """

    needs_whole_deliveries = True
    CLASSES = ("late", "invalid", "stopword", "kept")

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        stopwords: Stopwords,
        late_hours: int = 48,
    ):
        super().__init__(spark, output_dir, stopwords)
        self.late_hours = late_hours
        metric_cols = [*(f"{name}_rows" for name in self.CLASSES), "kept_occurrences"]
        self.days = CountTable(
            spark,
            f"{output_dir}/days",
            ", ".join(
                [
                    "lang string",
                    "counted_day date",
                    *(f"{name} bigint" for name in metric_cols),
                ]
            ),
            dict.fromkeys(metric_cols, "sum"),
        )
        self.set_aside = BatchTable(
            spark,
            f"{output_dir}/set_aside",
            f"{SCHEMAS[self.input_table]}, reason string",
        )
        self.deliveries = CountTable(
            spark,
            f"{output_dir}/deliveries",
            "batch_no int, newest timestamp_ntz",
            {"newest": "max"},
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.deliveries.merge(
            batch_id, batch_df.selectExpr("batch_no", "counted_at AS newest")
        )
        min_batch_no, max_batch_no = (
            batch_df.selectExpr("min(batch_no) AS a", "max(batch_no) AS b")
            .fillna(0)
            .first()
        )
        # Collapse all deliveries before this micro-batch into one to keep the window small.
        deliveries_df = self.deliveries.read(
            col("batch_no") <= max_batch_no
        ).selectExpr(
            f"int(greatest(batch_no, {min_batch_no - 1})) AS batch_no", "newest"
        )
        window_sql = (
            "ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        cutoffs_df = aggregate(
            deliveries_df, ["batch_no"], "max(newest) AS newest"
        ).selectExpr(
            "batch_no",
            f"max(newest) OVER ({window_sql}) - INTERVAL {self.late_hours} HOURS AS cutoff",
        )
        reason_sql = (
            "if(counted_at IS NULL, 'no_time', if(counted_at < cutoff, 'late', NULL))"
        )
        flagged_df = lookup_join(batch_df, materialize(cutoffs_df), ["batch_no"])
        flagged_df = flagged_df.withColumn("reason", expr(reason_sql))
        self.set_aside.append(batch_id, flagged_df.filter("reason IS NOT NULL"))

        row_class_sql = f"""CASE
            WHEN reason = 'late' THEN 'late'
            WHEN ({IS_VALID}) IS NOT TRUE THEN 'invalid'
            WHEN {HAS_STOPWORD} THEN 'stopword'
            ELSE 'kept' END AS class"""
        classified_df = self.stopwords.flag(
            flagged_df.filter("counted_at IS NOT NULL")
        ).selectExpr(
            "lang", "date(counted_at) AS counted_day", "occurrences", row_class_sql
        )
        indicator_exprs = [
            f"if(class = '{name}', 1L, 0L) AS {name}_rows" for name in self.CLASSES
        ]
        kept_occurrences_sql = "if(class = 'kept', occurrences, 0L) AS kept_occurrences"
        self.days.merge(
            batch_id,
            classified_df.selectExpr("*", *indicator_exprs, kept_occurrences_sql),
        )

    def result(self) -> DataFrame:
        return self.days.read()


def _filter_short_stopword_lists(
    stopwords: Stopwords, stream_df: DataFrame
) -> DataFrame:
    """Drop stopwords before they reach the state store, if the list is small enough to be cheap.

    Large lists are applied per micro-batch instead.
    """
    return stopwords.drop(stream_df) if stopwords.is_small else stream_df


def _filter_long_stopword_lists(stopwords: Stopwords, batch_df: DataFrame) -> DataFrame:
    """Materialize the micro-batch, then drop stopwords if the list is large.

    The batch must be evaluated only once, since evaluating it updates the state store.
    """
    materialized_df = materialize(batch_df)
    return materialized_df if stopwords.is_small else stopwords.drop(materialized_df)


class NewPairDetectionJob(StreamingJob):
    """Detects pairs in the feed that are absent from the ``known`` rows of an existing corpus.

    Known pairs are loaded into the state store with the first micro-batch and never rescanned.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        stopwords: Stopwords,
        known: DataFrame,
    ):
        super().__init__(spark, output_dir, stopwords)
        pair_schema = "lang string, w1 string, w2 string"
        self.known = BatchTable(spark, f"{output_dir}/known", pair_schema)
        self.known.append(0, known.select(self.known.columns).distinct())
        self.pairs = CountTable(
            spark,
            f"{output_dir}/new_pairs",
            f"{pair_schema}, first_batch int, first_year int, occurrences bigint",
            {"first_batch": "min", "first_year": "min", "occurrences": "max"},
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        (commit,) = self.known.commits()
        known_df = self.spark.readStream.schema(self.known.schema).parquet(
            commit.folder
        )
        filtered_df = _filter_short_stopword_lists(
            self.stopwords, valid_rows(stream_df)
        )
        running_totals_df = aggregate(
            filtered_df.unionByName(known_df, allowMissingColumns=True),
            self.known.columns,
            "any(occurrences IS NULL) AS is_known",
            "min(batch_no) AS first_batch",
            "min(pub_year) AS first_year",
            "sum(occurrences) AS occurrences",
        )
        return running_totals_df.filter("NOT is_known")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.pairs.merge(
            batch_id, _filter_long_stopword_lists(self.stopwords, batch_df)
        )

    def result(self) -> DataFrame:
        return self.pairs.read()


class SupportAlertJob(StreamingJob):
    """Emits one alert per pair and decade, when a delivery brings its count to ``min_support``."""

    needs_whole_deliveries = True
    _KEYS = (*PAIR, *BY_DECADE)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        stopwords: Stopwords,
        min_support: int = 100,
    ):
        super().__init__(spark, output_dir, stopwords)
        self.support = min_support
        self.alerts = BatchTable(
            spark,
            f"{output_dir}/alerts",
            "lang string, decade bigint, w1 string, w2 string, "
            "alert_batch int, c12_at_alert bigint",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Union the incoming rows with the updated running ``total`` of each of their pairs."""
        filtered_df = _filter_short_stopword_lists(
            self.stopwords, valid_rows(stream_df)
        )
        filtered_df = filtered_df.select(*self._KEYS, "batch_no", "occurrences")
        totals_df = aggregate(filtered_df, self._KEYS, "sum(occurrences) AS total")
        return filtered_df.unionByName(totals_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        increments_df = aggregate(
            _filter_long_stopword_lists(self.stopwords, batch_df),
            [*self._KEYS, "batch_no"],
            "sum(occurrences) AS c12",
            "max(total) AS total",
        )
        # A micro-batch may hold several deliveries, so derive the running total after each one
        # by subtracting later deliveries from the final total.
        partition_clause = f"PARTITION BY {', '.join(self._KEYS)}"
        later_count_sql = (
            f"sum(c12) OVER ({partition_clause} ORDER BY batch_no DESC) - c12"
        )
        running_totals_df = increments_df.selectExpr(
            "*",
            "batch_no AS alert_batch",
            f"max(total) OVER ({partition_clause}) - ({later_count_sql}) AS c12_at_alert",
        )
        crosses_threshold_sql = (
            f"c12_at_alert >= {self.support} AND c12_at_alert - c12 < {self.support}"
        )
        self.alerts.append(batch_id, running_totals_df.filter(crosses_threshold_sql))

    def result(self) -> DataFrame:
        return self.alerts.read()


@query
def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's late, invalid, stopword and kept rows per event date."""
    corpus = Corpus(spark, data_dir)
    job = DailyIngestionMetricsJob(
        spark, new_output_path(spark, "daily-intake"), corpus.stopwords
    )
    return job.replay(corpus.table("pair_years"))


@query
def stream_new_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pairs in the feed that are absent from the existing corpus."""
    corpus = Corpus(spark, data_dir)
    known = parse(corpus.table("ngram_records"))
    job = NewPairDetectionJob(
        spark, new_output_path(spark, "new-pairs"), corpus.stopwords, known
    )
    return job.catch_up(corpus.path("pair_years"))


@query
def stream_support_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once when a pair's decade count reaches the minimum support for a reliable score."""
    corpus = Corpus(spark, data_dir)
    job = SupportAlertJob(
        spark, new_output_path(spark, "support-alerts"), corpus.stopwords
    )
    return job.replay(corpus.table("pair_years"))
