"""Find the pairs whose frequency differs most significantly between two decades or corpora."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.functions.association import association_sign, log_likelihood
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_DECADE, PAIR
from pairstats.operators.ranking import DEFAULT_TOP_K, top_pairs
from pairstats.operators.records import parse
from pairstats.operators.skew import join_summary
from pairstats.plans.settings import LANGUAGES
from pairstats.sources.scratch import materialize

# Explodes a row into two: one for its own decade (``is_now``) and one for the next decade.
EXPLODE_CURRENT_AND_PREVIOUS_DECADE = "inline(array(struct(decade, true AS is_now), struct(decade + 10 AS decade, false AS is_now)))"


def get_consecutive_decade_totals(pairs_df: DataFrame) -> DataFrame:
    """Return each decade's total (``total_a``) and the previous one's (``total_b``) if both exist."""
    totals_df = aggregate(pairs_df, BY_DECADE, "sum(c12) AS total_a")
    previous_df = totals_df.selectExpr(
        "lang", "decade + 10 AS decade", "total_a AS total_b"
    )
    return totals_df.join(previous_df, list(BY_DECADE))


def rank_contrasts(
    counts_df: DataFrame, totals_df: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` pairs most typical of each sample per decade, ranked by log-likelihood.

    ``counts_df`` has each pair's ``count_a`` and ``count_b``; ``totals_df`` has ``total_a`` and
    ``total_b`` for the decades to compare. In the result, ``favours_a`` is true for pairs that are
    overrepresented in sample A.
    """
    contingency_exprs = (
        "count_a",
        "total_a",
        "(count_a + count_b)",
        "(total_a + total_b)",
    )
    scored_df = (
        join_summary(counts_df, totals_df, BY_DECADE)
        .withColumns(
            {
                "llr": log_likelihood(*contingency_exprs),
                "sign": association_sign(*contingency_exprs),
            }
        )
        .filter("sign != 0")
        .selectExpr(*counts_df.columns, "llr", "sign > 0 AS favours_a")
    )
    return top_pairs(scored_df, [*BY_DECADE, "favours_a"], k)


def _pivot_sample_counts(df: DataFrame, is_a_col: str, count_col: str) -> DataFrame:
    return aggregate(
        df,
        [*BY_DECADE, *PAIR],
        f"sum(if({is_a_col}, {count_col}, 0)) AS count_a",
        f"sum(if({is_a_col}, 0, {count_col})) AS count_b",
    )


def rank_movers(pairs_df: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Rank the pairs whose frequency rose or fell most significantly since the previous decade."""
    window_sql = "OVER (PARTITION BY w2, w1, lang ORDER BY decade)"
    windowed_df = pairs_df.selectExpr(
        "*",
        f"if(lag(decade) {window_sql} = decade - 10, lag(c12) {window_sql}, 0) AS before",
        f"lead(decade) {window_sql} <=> decade + 10 AS lasts",
    )
    # If a pair is absent from the next decade, also emit a zero-count row for that decade.
    current_row_sql = "struct(decade, c12 AS count_a, before AS count_b)"
    zero_row_sql = "struct(decade + 10 AS decade, 0L AS count_a, c12 AS count_b)"
    explode_sql = (
        f"inline(slice(array({current_row_sql}, {zero_row_sql}), 1, if(lasts, 1, 2)))"
    )
    counts_df = windowed_df.selectExpr("lang", *PAIR, explode_sql)
    ranked_df = rank_contrasts(counts_df, get_consecutive_decade_totals(pairs_df), k)
    return ranked_df.selectExpr(
        *BY_DECADE,
        "if(favours_a, 'rising', 'falling') AS direction",
        "rank",
        *PAIR,
        "count_a AS count_now",
        "count_b AS count_before",
        "llr",
    )


def rank_keyness(
    records_df: DataFrame, feed_df: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rank the pairs most typical of each of two filtered corpora, for the decades they share."""
    columns = [*BY_DECADE, *PAIR, "occurrences"]
    combined_df = records_df.selectExpr(*columns, "true AS is_a").union(
        feed_df.selectExpr(*columns, "false")
    )
    counts_df = materialize(_pivot_sample_counts(combined_df, "is_a", "occurrences"))
    totals_df = aggregate(
        counts_df, BY_DECADE, "sum(count_a) AS total_a", "sum(count_b) AS total_b"
    )
    return rank_contrasts(
        counts_df, totals_df.filter("total_a > 0 AND total_b > 0"), k
    ).selectExpr(
        *BY_DECADE,
        "if(favours_a, 'records', 'feed') AS typical_of",
        "rank",
        *PAIR,
        "count_a AS count_records",
        "count_b AS count_feed",
        "llr",
    )


@query
def rising_and_falling_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs whose frequency changed most significantly between consecutive decades."""
    return rank_movers(Corpus(spark, data_dir).decade_counts())


@query
def corpus_keyness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs most typical of the raw corpus and of the feed, per decade."""
    corpus = Corpus(spark, data_dir)
    records_df = parse(
        corpus.table("ngram_records").filter(col("lang").isin(*LANGUAGES))
    )
    return rank_keyness(corpus.stopwords.drop(records_df), corpus.kept_rows())
