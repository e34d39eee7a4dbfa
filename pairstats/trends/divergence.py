"""Jensen-Shannon divergence between decades, for single words and for whole languages."""

from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.functions.statistics import js_divergence_from_overlap, js_overlap_term
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_DECADE, BY_LANG, PAIR, group_totals
from pairstats.operators.skew import join_summary, salted_join
from pairstats.sources.scratch import materialize


def _join_previous_decade(
    df: DataFrame, partition_by: str, count_col: str
) -> DataFrame:
    """Add the previous decade's count as ``<count_col>_before``, dropping rows that have none."""
    window = f"OVER (PARTITION BY {partition_by} ORDER BY decade)"
    lag_expr = (
        f"if(lag(decade) {window} = decade - 10, lag({count_col}) {window}, NULL)"
    )
    return df.selectExpr("*", f"{lag_expr} AS {count_col}_before").filter(
        f"{count_col}_before IS NOT NULL"
    )


def compute_context_drift(pair_counts: DataFrame, min_count: int = 50) -> DataFrame:
    """Compute the decade-over-decade divergence of each frequent word's next-word distribution."""
    word_keys = [*BY_DECADE, "w1"]
    totals = aggregate(pair_counts, word_keys, "sum(c12) AS c1", "count(*) AS key_rows")
    frequent_words = materialize(
        _join_previous_decade(totals.filter(f"c1 >= {min_count}"), "w1, lang", "c1")
    )
    shared_pairs = _join_previous_decade(pair_counts, "w2, w1, lang", "c12")
    terms = salted_join(
        shared_pairs, frequent_words, word_keys, key_sizes=frequent_words
    ).withColumn("term", js_overlap_term("(c12 / c1)", "(c12_before / c1_before)"))
    overlaps = aggregate(terms, word_keys, "count(*) AS shared", "sum(term) AS overlap")
    return (
        frequent_words.join(overlaps, word_keys, "left")
        .withColumn("divergence", js_divergence_from_overlap("overlap"))
        .selectExpr(
            "lang",
            "w1 AS word",
            "decade",
            "ifnull(shared, 0) AS shared_followers",
            "divergence",
        )
    )


def _build_decade_combinations(
    df: DataFrame, group_keys: list[str], value_col: str
) -> DataFrame:
    """Return all decade combinations ``a < b`` per group, as structs of decade and value.

    The collected arrays are bounded: a group has at most one row for each of 70 possible decades.
    """
    histories = aggregate(
        df,
        group_keys,
        f"sort_array(collect_list(struct(decade, {value_col}))) AS history",
    )
    exploded = histories.selectExpr(
        "lang", "history", "posexplode(history) AS (place, b)"
    )
    combinations = exploded.selectExpr(
        "lang", "explode(slice(history, 1, place)) AS a", "b"
    )
    return combinations.selectExpr("*", "a.decade AS decade_a", "b.decade AS decade_b")


def compare_decades(pair_counts: DataFrame) -> DataFrame:
    """Compute shared pair counts, Jaccard similarity and divergence between a language's decades."""
    keys = ["lang", "decade_a", "decade_b"]
    totals = group_totals(pair_counts, BY_DECADE)
    shares = join_summary(pair_counts, totals, BY_DECADE).selectExpr(
        "*", "c12 / n AS share"
    )
    terms = _build_decade_combinations(shares, [*BY_LANG, *PAIR], "share").withColumn(
        "term", js_overlap_term("a.share", "b.share")
    )
    overlaps = aggregate(
        terms, keys, "count(*) AS shared_pairs", "sum(term) AS overlap"
    )
    jaccard_expr = "shared_pairs / (a.pairs + b.pairs - shared_pairs) AS jaccard"
    return (
        _build_decade_combinations(totals, list(BY_LANG), "pairs")
        .join(overlaps, keys, "left")
        .fillna(0, "shared_pairs")
        .withColumn("divergence", js_divergence_from_overlap("overlap"))
        .selectExpr(*keys, "shared_pairs", jaccard_expr, "divergence")
    )


@query
def word_context_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how next-word distributions change between decades, a sign of semantic drift."""
    return compute_context_drift(Corpus(spark, data_dir).decade_counts())


@query
def decade_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pair distributions across all decades of a language to find periods of fast change."""
    return compare_decades(Corpus(spark, data_dir).decade_counts())
