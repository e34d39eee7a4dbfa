"""Map rare words that are likely OCR errors to a much more frequent word at edit distance 1."""

from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.operators.columns import aggregate
from pairstats.operators.skew import salted_join, repartition_for_compute
from pairstats.sources.scratch import materialize

_DIGEST_LENGTH = 32


def compute_word_frequencies(filtered_rows: DataFrame) -> DataFrame:
    """Sum each word's occurrences across both positions of a pair."""
    words = filtered_rows.selectExpr(
        "lang", "explode(array(w1, w2)) AS word", "occurrences"
    )
    return aggregate(words, ["lang", "word"], "sum(occurrences) AS frequency")


def _drop_isolated_long_words(words: DataFrame) -> DataFrame:
    """Drop very long words that share neither their prefix nor their suffix with another word.

    A single edit cannot change both ends of a long word, so these words have no neighbour at edit
    distance 1. Their deletion variants are also the most expensive to generate.
    """
    affix_sql = f"explode(array(left(word, {_DIGEST_LENGTH}), right(word, {_DIGEST_LENGTH}))) AS piece"
    affixes = words.filter(f"length(word) >= {2 * _DIGEST_LENGTH}").selectExpr(
        "*", affix_sql
    )
    shared_affixes = aggregate(affixes, ["lang", "piece"], "count(*) AS uses").filter(
        "uses > 1"
    )
    matched = salted_join(
        affixes, shared_affixes, ["lang", "piece"], "left_semi"
    ).select(words.columns)
    is_long = f"length(word) > {2 * _DIGEST_LENGTH}"
    return words.filter(f"NOT {is_long}").union(matched.filter(is_long).distinct())


def _generate_deletion_variants(words: DataFrame) -> DataFrame:
    """Explode each word into its single-character deletions, hashing the long ones.

    ``rest`` holds the variant and ``gap`` the deleted position, or 0 for the unchanged word.
    """
    variant_sql = "concat(left(word, gap - 1), substr(word, gap + 1))"
    return words.selectExpr(
        "*", "explode(sequence(0, length(word))) AS gap"
    ).selectExpr(
        "*",
        f"if(length({variant_sql}) < {_DIGEST_LENGTH}, {variant_sql}, md5({variant_sql})) AS rest",
    )


def find_canonical_spellings(
    words: DataFrame, min_ratio: int = 10, min_length: int = 4
) -> DataFrame:
    """Map each word to its most frequent neighbour, if at least ``min_ratio`` times as frequent.

    Neighbours are at edit distance 1: either one is a single-character deletion of the other, or
    they are equal after deleting the same position. Deletion variants therefore serve as the join
    key. Only the most frequent word per variant and position can be a canonical spelling, which
    keeps the join linear in the vocabulary size.
    """
    words = materialize(words.filter(f"length(word) >= {min_length}"))
    deletions = _generate_deletion_variants(
        repartition_for_compute(_drop_isolated_long_words(words), "word")
    )
    candidates = aggregate(
        deletions.filter(f"frequency >= {min_ratio}").withColumnRenamed(
            "gap", "leader_gap"
        ),
        ["rest", "lang", "leader_gap"],
        "min(struct(-frequency AS rarity, word)) AS leader",
    )
    neighbours = deletions.join(candidates.hint("merge"), ["rest", "lang"]).filter(
        "(gap = leader_gap OR gap = 0 OR leader_gap = 0) "
        f"AND frequency <= -leader.rarity DIV {min_ratio}"
    )
    best_matches = aggregate(
        neighbours, ["lang", "word", "frequency"], "min(leader) AS best"
    )
    return best_matches.selectExpr(
        "lang",
        "word",
        "frequency",
        "best.word AS standard",
        "-best.rarity AS standard_frequency",
    )


@query
def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map rare words to a frequent word at edit distance 1, so their counts can be merged."""
    return find_canonical_spellings(
        compute_word_frequencies(Corpus(spark, data_dir).kept_rows())
    )
