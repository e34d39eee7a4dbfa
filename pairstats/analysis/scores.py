"""Association scores, direction and statistical significance for all pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.functions.association import alternative_measures, association_sign
from pairstats.functions.statistics import is_significant
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_DECADE, PAIR
from pairstats.operators.ranking import DEFAULT_TOP_K, top_pairs, with_running_total
from pairstats.operators.scoring import score_pairs, with_totals
from pairstats.operators.skew import join_summary
from pairstats.sources.scratch import materialize, new_output_path
from pairstats.sources.tables import write_and_read_table


def compute_association_measures(
    pairs: DataFrame, group_cols: Sequence[str] = BY_DECADE
) -> DataFrame:
    """Compute each pair's expected count, PMI, normalized PMI, t-score, Dice and chi-square."""
    measures = alternative_measures()
    with_measures = with_totals(pairs, group_cols).withColumns(measures)
    return with_measures.selectExpr(*group_cols, *PAIR, "c12", *measures)


def rank_by_direction(
    scored: DataFrame, group_cols: Sequence[str] = BY_DECADE, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rank positively and negatively associated pairs separately, with their contingency tables."""
    direction_expr = (
        "CASE sign WHEN 1 THEN 'attracted' WHEN -1 THEN 'repelled' END AS direction"
    )
    with_direction = scored.withColumn("sign", association_sign()).selectExpr(
        "*", direction_expr
    )
    ranked = top_pairs(
        with_direction.filter("sign != 0"), [*group_cols, "direction"], k
    )
    contingency_exprs = (
        "c12 AS n11",
        "c1 - c12 AS n12",
        "c2 - c12 AS n21",
        "n - c1 - c2 + c12 AS n22",
    )
    return ranked.selectExpr(
        *group_cols, "direction", "rank", *PAIR, *contingency_exprs, "llr"
    )


def control_false_discoveries(pairs: DataFrame, fdr: float = 0.01) -> DataFrame:
    """Return each decade's significant pairs under the Benjamini-Hochberg procedure at ``fdr``.

    The p-value decreases as the score increases, so the procedure reduces to one score cutoff per
    decade. Only pairs that are significant before correction can reach it, and tied scores share
    a rank.
    """
    test_counts = aggregate(pairs, BY_DECADE, "count(*) AS tested")
    scored = score_pairs(pairs, BY_DECADE).selectExpr(*BY_DECADE, *PAIR, "c12", "llr")
    scored = materialize(scored)
    score_counts = aggregate(
        scored.filter(is_significant("llr", f"{fdr}D")),
        [*BY_DECADE, "llr"],
        "count(*) AS tied",
    )
    cumulative_counts = with_running_total(
        score_counts, BY_DECADE, [desc("llr")], "tied"
    )
    passing_scores = join_summary(cumulative_counts, test_counts, BY_DECADE).filter(
        is_significant("llr", f"{fdr}D * (ahead + tied) / tested")
    )
    cutoffs = aggregate(passing_scores, [*BY_DECADE, "tested"], "min(llr) AS cutoff")
    return (
        join_summary(scored, cutoffs, BY_DECADE).filter("llr >= cutoff").drop("cutoff")
    )


@query
def pair_llr_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every pair's counts and log-likelihood ratio per language and decade."""
    scored = Corpus(spark, data_dir).decade_scores()
    return write_and_read_table(
        scored, new_output_path(spark, "pair-scores"), BY_DECADE
    )


@query
def association_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute common alternative association measures for every pair and decade."""
    return compute_association_measures(Corpus(spark, data_dir).decade_counts())


@query
def attracted_and_repelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank positively and negatively associated pairs separately, since the score is unsigned."""
    return rank_by_direction(Corpus(spark, data_dir).decade_scores())


@query
def significant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all significant pairs at a false discovery rate of 1% per language and decade."""
    return control_false_discoveries(Corpus(spark, data_dir).decade_counts())
