"""Compare association measures with each other and with human labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.functions.association import round_score, pointwise_mutual_information
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_DECADE, BY_LANG, PAIR
from pairstats.operators.evaluation import compute_roc_auc, count_labels
from pairstats.operators.ranking import with_running_total
from pairstats.operators.skew import salted_join
from pairstats.sources.scratch import materialize

_UNPIVOT_MEASURES_SQL = (
    "stack(3, 'count', double(c12), 'llr', llr, 'pmi', pmi) AS (measure, value)"
)


def _compute_rounded_measures(scored: DataFrame) -> DataFrame:
    with_pmi = scored.withColumn("pmi", pointwise_mutual_information())
    return with_pmi.withColumns({"llr": round_score("llr"), "pmi": round_score("pmi")})


def correlate_rankings(scored: DataFrame) -> DataFrame:
    """Compute Spearman correlations between the LLR, count and PMI rankings of each decade.

    Pairs with equal values for all three measures are collapsed into one weighted row, and only
    distinct values are ranked. Ranks are centered so that their mean is 0.
    """
    group_cols = [*BY_DECADE, "c12", "llr", "pmi"]
    weighted = materialize(
        aggregate(_compute_rounded_measures(scored), group_cols, "count(*) AS pairs")
    )
    partition_cols = [*BY_DECADE, "measure"]
    value_counts = aggregate(
        weighted.selectExpr("*", _UNPIVOT_MEASURES_SQL),
        [*partition_cols, "value"],
        "sum(pairs) AS tied",
        "count(*) AS key_rows",
    )
    ranks = materialize(
        with_running_total(value_counts, partition_cols, ["value"], "tied").selectExpr(
            *partition_cols,
            "value",
            "key_rows",
            "ahead + (tied - group_total) / 2 AS rank",
        )
    )

    ranked = weighted.selectExpr(
        *BY_DECADE, "pairs", "double(c12) AS count", "llr", "pmi"
    )
    for measure in ("count", "llr", "pmi"):
        join_keys = [*BY_DECADE, measure]
        measure_ranks = ranks.filter(col("measure") == measure).withColumnRenamed(
            "value", measure
        )
        rank_lookup = measure_ranks.selectExpr(*join_keys, f"rank AS by_{measure}")
        ranked = salted_join(ranked, rank_lookup, join_keys, key_sizes=measure_ranks)

    def correlation_sql(x: str, y: str) -> str:
        denominator = (
            f"sqrt(sum(pairs * by_{x} * by_{x}) * sum(pairs * by_{y} * by_{y}))"
        )
        return f"try_divide(sum(pairs * by_{x} * by_{y}), {denominator}) AS {x}_vs_{y}"

    return aggregate(
        ranked,
        BY_DECADE,
        "sum(pairs) AS pairs",
        correlation_sql("llr", "count"),
        correlation_sql("llr", "pmi"),
        correlation_sql("pmi", "count"),
    )


def evaluate_measures(pooled_scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute ROC AUC per language and measure, with labeled collocations as the positive class."""
    labeled = _compute_rounded_measures(
        pooled_scores.join(count_labels(labels), [*BY_LANG, *PAIR])
    )
    unpivoted = labeled.selectExpr(
        "lang", "positives", "negatives", _UNPIVOT_MEASURES_SQL
    )
    return compute_roc_auc(unpivoted, ["lang", "measure"], "value")


@query
def measure_rank_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlations between log-likelihood, count and mutual information."""
    return correlate_rankings(Corpus(spark, data_dir).decade_scores())


@query
def measure_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well each association measure separates labeled collocations from other pairs."""
    corpus = Corpus(spark, data_dir)
    return evaluate_measures(corpus.pooled_scores(), corpus.table("pair_labels"))
