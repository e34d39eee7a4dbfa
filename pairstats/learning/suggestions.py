"""Suggest unseen collocates for a word, based on the collocates of similar words."""

from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.functions.association import round_score
from pairstats.lexicon.similarity import build_association_profiles, build_thesaurus
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_LANG, PAIR
from pairstats.operators.ranking import top_k
from pairstats.operators.skew import salted_join
from pairstats.sources.scratch import materialize


def suggest_partners(
    pooled_counts: DataFrame, min_cosine: float = 0.4, k: int = 10
) -> DataFrame:
    """Return the top ``k`` unseen following words for each word that has similar words.

    Each similar word votes for its own followers, weighted by its cosine similarity times that
    pair's PMI. ``score`` is the sum of the votes, ``supporters`` is their count, and
    ``best_supporter`` is the word with the largest vote.
    """
    profiles = build_association_profiles(pooled_counts)
    neighbours = build_thesaurus(profiles, min_cosine).selectExpr(
        "lang", "cosine", "stack(2, word_a, word_b, word_b, word_a) AS (w1, word)"
    )
    votes = salted_join(profiles, materialize(neighbours), ["lang", "word"])
    keys = [*BY_LANG, *PAIR]
    candidates = aggregate(
        votes.withColumnRenamed("feature", "w2"),
        keys,
        "sum(cosine * weight) AS score",
        "count(*) AS supporters",
        "min(struct(-cosine * weight, word)).word AS best_supporter",
    )
    unseen = candidates.join(pooled_counts, keys, "left_anti")
    ranked = top_k(unseen, ["lang", "w1"], [round_score("score").desc(), "w2"], k)
    return ranked.select(
        "lang", "w1", "rank", "w2", "score", "supporters", "best_supporter"
    )


@query
def unseen_pair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest plausible collocates that have not yet been observed with each word."""
    return suggest_partners(Corpus(spark, data_dir).pooled_counts())
