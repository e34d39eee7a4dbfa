"""Find synonym candidates by the distributional similarity of their following words."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.functions.association import (
    association_sign,
    pointwise_mutual_information,
)
from pairstats.operators.counts import BY_LANG
from pairstats.operators.scoring import with_totals
from pairstats.operators.similarity_join import Threshold, find_similar_profiles
from pairstats.sources.scratch import materialize

MIN_FOLLOWERS = 5


def find_similar_follower_sets(
    pooled_counts: DataFrame,
    min_jaccard: float = 0.5,
    min_followers: int = MIN_FOLLOWERS,
) -> DataFrame:
    """Return word pairs whose follower sets have a Jaccard similarity >= ``min_jaccard``."""
    profiles = pooled_counts.selectExpr(
        "lang", "w1 AS word", "w2 AS feature", "1L AS weight"
    )
    word_pairs = find_similar_profiles(
        profiles, Threshold.jaccard(min_jaccard), min_followers
    )
    return word_pairs.selectExpr(
        "lang",
        "word_a",
        "word_b",
        "overlap AS shared",
        "overlap / (mass_a + mass_b - overlap) AS jaccard",
    ).filter(f"jaccard >= {min_jaccard}D")


def build_association_profiles(
    pairs: DataFrame, group_cols: Sequence[str] = BY_LANG
) -> DataFrame:
    """Materialize each ``word``'s followers (``feature``) that have positive PMI (``weight``)."""
    positive_pairs = with_totals(pairs, group_cols).filter(association_sign() > 0)
    weighted = positive_pairs.withColumn("weight", pointwise_mutual_information())
    return materialize(
        weighted.selectExpr(*group_cols, "w1 AS word", "w2 AS feature", "weight")
    )


def build_thesaurus(
    profiles: DataFrame, min_cosine: float = 0.7, min_followers: int = MIN_FOLLOWERS
) -> DataFrame:
    """Return word pairs whose profiles have a cosine similarity >= ``min_cosine``.

    ``profiles`` is the output of :func:`build_association_profiles`.
    """
    word_pairs = find_similar_profiles(
        profiles, Threshold.cosine(min_cosine), min_followers
    )
    cosine_sql = "least(1D, overlap / sqrt(mass_a * mass_b)) AS cosine"
    return word_pairs.filter("overlap > 0").selectExpr(
        "lang", "word_a", "word_b", cosine_sql
    )


@query
def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find word pairs whose follower sets have a Jaccard similarity of at least 0.5."""
    return find_similar_follower_sets(Corpus(spark, data_dir).pooled_counts())


@query
def approx_similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a thesaurus from association profiles without an all-pairs comparison."""
    profiles = build_association_profiles(Corpus(spark, data_dir).pooled_counts())
    return build_thesaurus(profiles).withColumnRenamed("cosine", "cosine_estimate")
