"""Word totals, top collocates and word order preferences."""

from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.functions.association import association_sign, round_score
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_DECADE, group_totals, word_totals
from pairstats.operators.ranking import top_k
from pairstats.operators.skew import join_summary


def build_frequency_lexicon(pairs: DataFrame) -> DataFrame:
    """Return each word's totals and collocate counts per decade, joined with the decade total."""
    totals = group_totals(pairs, BY_DECADE).drop("pairs")
    return join_summary(word_totals(pairs, BY_DECADE), totals, BY_DECADE)


def build_partner_profiles(pooled_scores: DataFrame, k: int = 10) -> DataFrame:
    """Return each word's top ``k`` positively associated collocates per side, ranked by LLR."""
    collocates = pooled_scores.filter(association_sign() > 0).selectExpr(
        "lang",
        "stack(2, w1, 'right', w2, w2, 'left', w1) AS (word, side, partner)",
        "c12",
        "llr",
    )
    keys = ["lang", "word", "side"]
    ranked = top_k(collocates, keys, [round_score("llr").desc(), "partner"], k)
    return ranked.selectExpr(*keys, "rank", "partner", "c12", "llr")


def compute_order_preferences(filtered_rows: DataFrame) -> DataFrame:
    """For pairs seen in both orders, count each order and how often the dominant one flipped."""
    keys = ["lang", "word_a", "word_b"]
    unordered = filtered_rows.filter("w1 != w2").selectExpr(
        "*", "least(w1, w2) AS word_a", "greatest(w1, w2) AS word_b"
    )
    decade_counts = aggregate(
        unordered,
        [*keys, "decade"],
        "sum(if(w1 < w2, occurrences, 0)) AS forward",
        "sum(if(w1 > w2, occurrences, 0)) AS backward",
    ).selectExpr("*", "if(forward = backward, NULL, forward > backward) AS leader")
    window = "PARTITION BY word_b, word_a, lang ORDER BY decade"
    lagged = decade_counts.selectExpr(
        "*", f"lag(leader) IGNORE NULLS OVER ({window}) AS previous"
    )
    totals = aggregate(
        lagged,
        keys,
        "sum(forward) AS forward",
        "sum(backward) AS backward",
        "int(count_if(leader != previous)) AS flips",
    )
    share_sql = "forward / (double(forward) + backward) AS forward_share"
    both_orders = totals.filter("forward > 0 AND backward > 0")
    return both_orders.selectExpr(*keys, "forward", "backward", share_sql, "flips")


@query
def word_marginals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the frequency lexicon: each word's totals as first and as second word, per decade."""
    return build_frequency_lexicon(Corpus(spark, data_dir).decade_counts())


@query
def word_partner_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each word's top ten left and right collocates, as in a collocation dictionary."""
    return build_partner_profiles(Corpus(spark, data_dir).pooled_scores())


@query
def word_order_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dominant order of pairs seen in both orders, and whether it changes over time."""
    return compute_order_preferences(Corpus(spark, data_dir).kept_rows())
