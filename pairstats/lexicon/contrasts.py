"""Contrast near synonyms by the words that are more likely to follow one than the other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.functions.association import (
    STRONG_LLR_THRESHOLD,
    association_sign,
    round_score,
    log_likelihood,
)
from pairstats.lexicon.similarity import find_similar_follower_sets
from pairstats.operators.columns import aggregate
from pairstats.operators.skew import lookup_join, with_key_sums
from pairstats.sources.scratch import materialize

_WORD_PAIR_KEYS = ["lang", "word_a", "word_b"]


def contrast_followers(pooled_counts: DataFrame, word_pairs: DataFrame) -> DataFrame:
    """Compare how often each follower occurs after ``word_a`` and after ``word_b``.

    ``word_pairs`` has distinct rows of ``lang``, ``word_a`` and ``word_b``, from a similarity join
    or supplied by the user. ``llr`` tests ``count_a`` against ``count_b``, given each word's total
    count as a first word. ``preferred`` is the word after which the follower is significantly more
    likely, if any.
    """
    words = materialize(
        word_pairs.selectExpr(*_WORD_PAIR_KEYS, "explode(array(word_a, word_b)) AS w1")
    )
    joined = lookup_join(pooled_counts, words, ["lang", "w1"]).withColumnRenamed(
        "w2", "follower"
    )
    count_exprs = (
        f"sum(if(w1 = word_{side}, c12, 0)) AS count_{side}" for side in "ab"
    )
    followers = materialize(
        aggregate(joined, [*_WORD_PAIR_KEYS, "follower"], *count_exprs)
    )
    contingency = ("count_a", "total_a", "(count_a + count_b)", "(total_a + total_b)")
    likelier_word = when(association_sign(*contingency) > 0, col("word_a")).otherwise(
        col("word_b")
    )
    return (
        with_key_sums(
            followers, _WORD_PAIR_KEYS, {"total_a": "count_a", "total_b": "count_b"}
        )
        .withColumn("llr", log_likelihood(*contingency))
        .withColumn(
            "preferred", when(round_score("llr") >= STRONG_LLR_THRESHOLD, likelier_word)
        )
        .drop("total_a", "total_b")
    )


@query
def near_synonym_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the following words that distinguish each pair of similar words."""
    pooled_counts = Corpus(spark, data_dir).pooled_counts()
    return contrast_followers(pooled_counts, find_similar_follower_sets(pooled_counts))
