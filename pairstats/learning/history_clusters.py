"""Cluster word pairs by their usage over time to identify era-specific vocabulary."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.functions.periods import DECADES
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_DECADE, BY_LANG, PAIR, count_pairs
from pairstats.sources.reports import REPORT_NAME, write_report
from pairstats.sources.scratch import materialize, new_output_path
from pairstats.sources.tables import create_literal_df, write_table

_CLUSTERED_SCHEMA = "lang string, w1 string, w2 string, decades int, cluster int"


def build_pair_histories(pairs: DataFrame, min_decades: int = 3) -> DataFrame:
    """Build each pair's ``history``: the fraction of its occurrences in each of ``DECADES``."""
    counts_df = aggregate(
        pairs,
        [*PAIR, "lang"],
        "int(count(*)) AS decades",
        "sum(c12) AS total",
        "map_from_entries(collect_list(struct(decade, c12))) AS counts",
    ).filter(f"decades >= {min_decades}")
    decades_expr = f"sequence({DECADES[0]}L, {DECADES[-1]}L, 10)"
    history = f"transform({decades_expr}, decade -> ifnull(counts[decade], 0) / total) AS history"
    return counts_df.selectExpr("lang", *PAIR, "decades", history)


def cluster_histories(
    histories: DataFrame, centres_path: str, clusters: int = 8
) -> DataFrame:
    """Assign each pair a k-means ``cluster`` within its language and write the cluster centres.

    A report saved with the centres records the iteration count per language and the maximum allowed.
    """
    spark = histories.sparkSession
    histories = materialize(histories).withColumn(
        "features", array_to_vector("history")
    )
    clustered_df = create_literal_df(spark, [], _CLUSTERED_SCHEMA)
    centre_rows = []
    kmeans = KMeans(k=clusters, predictionCol="cluster", seed=1, tol=0.005)
    iteration_report = {"max_passes": kmeans.getMaxIter()}
    has_distinct_expr = "min(xxhash64(history)) < max(xxhash64(history))"
    for lang, has_distinct_histories in aggregate(
        histories, BY_LANG, has_distinct_expr
    ).collect():
        lang_df = histories.filter(col("lang") == lang)
        if has_distinct_histories:
            model = kmeans.fit(lang_df)
            iteration_report[f"passes.{lang}"] = model.summary.numIter
            assigned_df, centres = model.transform(lang_df), model.clusterCenters()
        else:
            assigned_df, centres = lang_df.withColumn("cluster", lit(0)), [
                lang_df.first().history
            ]
        clustered_df = clustered_df.union(assigned_df.select(clustered_df.columns))
        centre_rows += [
            (lang, cluster, decade, float(share))
            for cluster, centre in enumerate(centres)
            for decade, share in zip(DECADES, centre)
        ]
    schema = "lang string, cluster int, decade bigint, share double"
    write_table(create_literal_df(spark, centre_rows, schema), centres_path)
    write_report(spark, f"{centres_path}/{REPORT_NAME}", iteration_report)
    return clustered_df


@query
def pair_history_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster word pairs by the decades in which they were used."""
    histories = build_pair_histories(
        count_pairs(Corpus(spark, data_dir).kept_rows(), BY_DECADE)
    )
    return cluster_histories(histories, new_output_path(spark, "history-centres"))
