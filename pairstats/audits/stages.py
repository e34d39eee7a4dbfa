"""Validate stored stage outputs before they are reused."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.operators.columns import aggregate
from pairstats.operators.stored_counts import (
    BY_RUN,
    match_decade_totals,
    match_word_totals,
    deduplicate_totals,
    get_stored_decade_totals,
    select_stored_pairs,
)
from pairstats.sources.scratch import materialize
from pairstats.sources.stage_files import COUNT_LINES, JOIN1_LINES, JOIN2_LINES


def count_unmatched(counts: DataFrame, join1: DataFrame, join2: DataFrame) -> DataFrame:
    """Count the pairs with a missing, invalid or valid total per stage, run and decade."""

    def summarize(
        stage: str, joined: DataFrame, total_col: str, min_total: int
    ) -> DataFrame:
        return aggregate(
            joined.selectExpr(f"'{stage}' AS stage", *BY_RUN, total_col),
            ["stage", *BY_RUN],
            "count(*) AS pairs_in",
            f"count_if({total_col} IS NULL) AS missing",
            f"count_if({total_col} < {min_total}) AS unusable",
            f"count_if({total_col} >= {min_total}) AS matched",
        )

    summaries = [
        summarize(
            "join1", match_word_totals(select_stored_pairs(counts), counts, 1), "c1", 0
        ),
        summarize("join2", match_word_totals(join1, counts, 2), "c2", 0),
        summarize(
            "llr", match_decade_totals(join2, get_stored_decade_totals(counts)), "n", 1
        ),
    ]
    return reduce(DataFrame.union, summaries)


def check_consistency(counts: DataFrame) -> DataFrame:
    """Reconcile pair counts with stored totals per run and decade, skipping runs without pairs."""
    pairs = aggregate(
        counts.filter("tag = 'C12'"),
        [*BY_RUN, "p1", "p2"],
        "sum(count) AS c12",
        "count(*) AS lines",
    )
    # Each pair contributes its count to its first word's C1 total and its second word's C2 total.
    contributions = pairs.selectExpr(
        *BY_RUN,
        "inline(array(struct('C1' AS tag, p1 AS word), struct('C2' AS tag, p2 AS word)))",
        "c12 AS claimed",
        "lines > 1 AS repeated",
    )
    stored_totals = deduplicate_totals(counts.filter("tag != 'C12'")).selectExpr(
        *BY_RUN, "tag", "p1 AS word", "count AS stored"
    )
    word_stats = aggregate(
        contributions.unionByName(stored_totals, allowMissingColumns=True),
        [*BY_RUN, "tag", "word"],
        "sum(claimed) AS claimed",
        "max(stored) AS stored",
        "count_if(repeated) AS repeated",
    )
    decade_stats = aggregate(
        word_stats,
        BY_RUN,
        "ifnull(sum(claimed) FILTER (WHERE tag = 'C1'), 0) AS sum_c12",
        "ifnull(sum(stored) FILTER (WHERE tag = 'C1'), 0) AS sum_c1",
        "ifnull(sum(stored) FILTER (WHERE tag = 'C2'), 0) AS sum_c2",
        "max(stored) FILTER (WHERE tag = 'N') AS n",
        "count_if(tag = 'C1' AND claimed IS DISTINCT FROM stored) AS wrong_c1",
        "count_if(tag = 'C2' AND claimed IS DISTINCT FROM stored) AS wrong_c2",
        "sum(if(tag = 'C1', repeated, 0)) AS repeated_pairs",
        "count(claimed) AS claims",
    )
    is_consistent = (
        "n <=> sum_c12 AND n <=> sum_c1 AND n <=> sum_c2 "
        "AND wrong_c1 + wrong_c2 + repeated_pairs = 0 AS consistent"
    )
    return (
        decade_stats.selectExpr(
            "*", is_consistent, "sum(claims) OVER (PARTITION BY run_id) AS run_claims"
        )
        .filter("run_claims > 0")
        .drop("claims", "run_claims")
    )


@query
def unmatched_pair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs each stage would drop because a word total or decade total is missing."""
    corpus = Corpus(spark, data_dir)
    return count_unmatched(
        materialize(COUNT_LINES.parse(corpus.table("count_lines"))),
        JOIN1_LINES.parse(corpus.table("join1_lines")),
        JOIN2_LINES.parse(corpus.table("join2_lines")),
    )


@query
def count_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that stored pair counts, word totals and decade totals are consistent."""
    lines = Corpus(spark, data_dir).table("count_lines")
    return check_consistency(COUNT_LINES.parse(lines))
