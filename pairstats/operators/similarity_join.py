"""Find all pairs of similar sparse profiles without a cross join.

This uses prefix filtering (Bayardo, Ma and Srikant 2007). Features are ordered from rare to common.
Two profiles cannot be similar on their common features alone, so they must share a feature in the
rare part, the *prefix*, of both. Common features, which have long posting lists, thus generate no
candidates and are only used to compute each candidate pair's exact overlap. There are no false
negatives.

A profile may have no rare features at all. Its candidates are then generated from multi-feature
signatures: see :mod:`pairstats.operators.signatures` for narrow profiles and
:mod:`pairstats.operators.class_signatures` for wide ones.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from pairstats.operators.class_signatures import COLLISION_COST, class_candidates
from pairstats.operators.columns import aggregate
from pairstats.operators.signatures import build_signature_buckets
from pairstats.operators.skew import lookup_join, salted_join, with_key_sums
from pairstats.sources.scratch import materialize

# Prevents rounding errors in the bounds from dropping a pair that lies exactly on the threshold.
_ROUNDING_TOLERANCE = 1 - 1e-9

# A profile with more features than this is *wide*, and is never collected into a single row.
_WIDE = 128

# Class signatures are tried for wide profiles with more prefix collisions per feature than this.
_CROWDED = 8

_CANDIDATE_PAIR_COLUMNS = ["lang", "word_a", "word_b", "mass_a", "mass_b"]


@dataclass(frozen=True)
class Threshold:
    """A similarity threshold in terms of *mass*, the sum of squared weights (squared L2 norm).

    If two profiles are similar, both have at least the fraction ``both_keep`` of their mass at or
    after their rarest shared feature, and one has at least the larger fraction ``one_keeps``.
    ``needed`` is SQL for the minimum overlap of similar profiles with ``mass_a`` and ``mass_b``.
    ``at_most`` is a SQL template for the maximum overlap of two subvectors with the given masses.
    """

    both_keep: float
    one_keeps: float
    needed: str
    at_most: str

    @classmethod
    def jaccard(cls, min_similarity: float) -> "Threshold":
        """Create a Jaccard threshold for sets, represented as profiles whose weights are all 1."""
        overlap_ratio = min_similarity / (1 + min_similarity)
        return cls(
            min_similarity,
            2 * overlap_ratio,
            f"{overlap_ratio}D * (mass_a + mass_b)",
            "least({}, {})",
        )

    @classmethod
    def cosine(cls, min_similarity: float) -> "Threshold":
        """Create a cosine threshold for profiles with positive weights."""
        return cls(
            min_similarity**2,
            min_similarity,
            f"{min_similarity}D * sqrt(mass_a * mass_b)",
            "sqrt({} * {})",
        )


def find_similar_profiles(
    entries: DataFrame, threshold: Threshold, min_features: int = 1
) -> DataFrame:
    """Find same-language word pairs that meet the threshold, within rounding tolerance.

    ``entries`` is a materialized table with one ``weight`` per ``lang``, ``word`` and ``feature``.
    Returns ``lang``, ``word_a`` and ``word_b`` (in sorted order), ``mass_a``, ``mass_b`` and
    ``overlap``, the dot product of the two profiles.
    """
    enriched = with_key_sums(entries, ["lang", "feature"], {"spread": "1"})
    sum_exprs = {"features": "1", "mass": "weight * weight"}
    enriched = with_key_sums(enriched, ["lang", "word"], sum_exprs, stored=entries)
    enriched = materialize(enriched.filter(f"features >= {min_features}"))
    pairs = _wide_candidates(enriched, threshold).union(
        _narrow_candidates(enriched.filter(f"features <= {_WIDE}"), threshold)
    )
    canonical_pairs = pairs.selectExpr(
        "lang",
        "least(word_a, word_b)",
        "greatest(word_a, word_b)",
        "if(word_a < word_b, mass_a, mass_b)",
        "if(word_a < word_b, mass_b, mass_a)",
    )
    candidates = materialize(canonical_pairs.toDF(*_CANDIDATE_PAIR_COLUMNS).distinct())
    smaller_mass_first = candidates.selectExpr(
        "*",
        "if(mass_a <= mass_b, word_a, word_b) AS word",
        "if(mass_a <= mass_b, word_b, word_a) AS other",
    )
    other_entries = entries.selectExpr(
        "lang", "word AS other", "feature", "weight AS other_weight"
    )
    probes = materialize(salted_join(entries, smaller_mass_first, ["lang", "word"]))
    shared_features = salted_join(probes, other_entries, ["lang", "other", "feature"])
    pairs = aggregate(
        shared_features, candidates.columns, "sum(weight * other_weight) AS overlap"
    )
    return pairs.filter(f"overlap >= {_ROUNDING_TOLERANCE}D * {threshold.needed}")


def _select_prefix_entries(entries: DataFrame, threshold: Threshold) -> DataFrame:
    """Select the entries in each word's long prefix that another word could share.

    Features with equal ``spread`` (number of words) are included or excluded together. A word's
    window therefore has one row per spread rather than per feature, and stays small even for the
    most frequent words. ``onward`` is the word's mass at this spread and above. ``short`` and
    ``long`` describe the prefixes that contain the entry: the ``last_spread`` in each, and
    ``tail``, the mass of the remaining suffix.
    """
    spread_keys = ["lang", "spread", "word"]
    word_window = "PARTITION BY word, lang"

    def prefix_sql(mass_fraction: float) -> str:
        in_prefix = f"onward >= {mass_fraction * _ROUNDING_TOLERANCE}D * mass"
        return f"""if({in_prefix}, struct(
            max(if({in_prefix}, spread, 0)) OVER ({word_window}) AS last_spread,
            max(if({in_prefix}, 0, onward)) OVER ({word_window}) AS tail), NULL)"""

    prefix_bounds = (
        aggregate(
            entries, spread_keys, "sum(weight * weight) AS own", "max(mass) AS mass"
        )
        .selectExpr(
            *spread_keys,
            "mass",
            f"sum(own) OVER ({word_window} ORDER BY spread DESC) AS onward",
        )
        .selectExpr(
            *spread_keys,
            "onward",
            f"{prefix_sql(threshold.one_keeps)} AS short",
            f"{prefix_sql(threshold.both_keep)} AS long",
        )
        .filter("long IS NOT NULL AND spread > 1")
    )
    return materialize(
        salted_join(
            entries.filter("spread > 1"), materialize(prefix_bounds), spread_keys
        )
    )


def _wide_candidates(entries: DataFrame, threshold: Threshold) -> DataFrame:
    """Generate candidate pairs in which at least one profile is wide."""
    prefixes = _select_prefix_entries(entries, threshold)
    word_keys = ["lang", "word"]
    short_prefixes = prefixes.filter(f"features > {_WIDE} AND short IS NOT NULL")
    costs = aggregate(
        short_prefixes, [*word_keys, "features"], "sum(double(spread)) AS meetings"
    )
    high_cost_words = costs.filter(f"meetings > {_CROWDED} * features").drop("features")
    mass_fraction = threshold.both_keep * _ROUNDING_TOLERANCE
    if high_cost_words.isEmpty() or not (
        result := class_candidates(entries, high_cost_words, mass_fraction)
    ):
        return _prefix_candidates(prefixes, threshold)
    covered_words, class_pairs = result
    remaining_prefixes = materialize(
        lookup_join(prefixes, covered_words, word_keys, "left_anti")
    )
    return _prefix_candidates(remaining_prefixes, threshold).unionByName(class_pairs)


def _prefix_candidates(prefixes: DataFrame, threshold: Threshold) -> DataFrame:
    """Join long and short prefixes to generate candidate pairs with at least one wide profile."""
    join_keys = ["lang", "feature", "b_is_wide"]
    is_wide = f"features > {_WIDE}"

    def build_join_side(prefix_col: str, suffix: str, b_is_wide: str) -> DataFrame:
        df = prefixes.filter(f"{prefix_col} IS NOT NULL").select("*", f"{prefix_col}.*")
        value_cols = ("word", "weight", "mass", "onward", "last_spread", "tail")
        aliased_cols = (f"{name} AS {name}_{suffix}" for name in value_cols)
        return df.selectExpr(
            "lang", "feature", f"{b_is_wide} AS b_is_wide", *aliased_cols
        )

    long_side = build_join_side(
        "long", "a", f"explode(if({is_wide}, array(true, false), array(true)))"
    )
    key_costs = aggregate(
        long_side, join_keys, f"{COLLISION_COST} * count(*) AS key_rows"
    )
    min_overlap = f"{_ROUNDING_TOLERANCE}D * {threshold.needed}"
    max_overlap_sql = threshold.at_most.format
    collisions = salted_join(
        long_side,
        build_join_side("short", "b", is_wide),
        join_keys,
        key_sizes=key_costs,
    ).filter(
        f"word_a != word_b AND {max_overlap_sql('mass_a', 'mass_b')} >= {min_overlap}"
    )
    # Shared features that the join did not match lie beyond the prefix that ends first.
    suffix_bound = (
        "if(last_spread_a <= last_spread_b, "
        f"{max_overlap_sql('tail_a', 'onward_b')}, {max_overlap_sql('onward_a', 'tail_b')})"
    )
    upper_bounds = aggregate(
        collisions,
        _CANDIDATE_PAIR_COLUMNS,
        f"sum(weight_a * weight_b) + min({suffix_bound}) AS bound",
    )
    return upper_bounds.filter(f"bound >= {min_overlap}").drop("bound")


def _narrow_candidates(entries: DataFrame, threshold: Threshold) -> DataFrame:
    """Generate candidate pairs of narrow profiles that share a signature."""
    members = build_signature_buckets(
        entries,
        threshold.both_keep * _ROUNDING_TOLERANCE,
        threshold.one_keeps * _ROUNDING_TOLERANCE,
    )
    join_keys = ["lang", "bucket"]
    long_side, short_side = (
        df.drop("is_short").toDF(
            *join_keys, f"word_{suffix}", f"mass_{suffix}", f"reach_{suffix}"
        )
        for df, suffix in ((members, "a"), (members.filter("is_short"), "b"))
    )
    key_costs = aggregate(
        members, join_keys, f"{COLLISION_COST} * count(*) AS key_rows"
    )
    upper_bound = threshold.at_most.format("reach_a", "reach_b")
    return (
        salted_join(long_side, short_side, join_keys, key_sizes=key_costs)
        .filter(
            f"word_a != word_b AND {upper_bound} >= {_ROUNDING_TOLERANCE}D * {threshold.needed}"
        )
        .select(_CANDIDATE_PAIR_COLUMNS)
    )
