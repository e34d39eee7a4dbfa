"""Generate candidate pairs for wide profiles without rare features, using the pigeonhole principle.

Such a profile collides with nearly every other on some feature, but similar profiles share many.
If features are hashed into few enough *classes*, two similar profiles must share ``k`` features in
one class (Wang et al. 2016). The ``k``-subsets of each class are a profile's signatures, which
dissimilar profiles rarely share. A larger ``k`` gives more signatures and fewer collisions; it is
increased as long as the measured cost drops. There are no false negatives.
"""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, pmod

from pairstats.operators.columns import aggregate
from pairstats.operators.skew import lookup_join, salted_join
from pairstats.sources.scratch import materialize

# A bucket's self-join is quadratic, so its row count is scaled by this factor when salting.
COLLISION_COST = 250

# Cost of generating and storing one signature, relative to one collision.
_SIGNATURE_COST_FACTOR = 2

# The class count is chosen so that similar profiles share this many signatures; others rarely do.
_SHARED_SIGNATURES = 6

_SUBSET_SIZES = (2, 3, 4)
_MAX_EXCLUDED = 1000


class OverlapLevel(NamedTuple):
    """Profiles in one language that share at least ``need`` features with any similar profile.

    ``meetings`` is their collision count when joined on single features, and ``widest`` is the
    largest profile size.
    """

    lang: str
    level: int
    need: int
    widest: int
    meetings: float


def _generate_signatures(
    entries: DataFrame, num_classes: int, subset_size: int
) -> DataFrame:
    """Emit a ``bucket`` hash per ``word`` for each subset of ``subset_size`` same-class features."""
    hashed = entries.selectExpr("word", "is_owner", "xxhash64(feature) AS item")
    keys = ["word", "is_owner", pmod("item", lit(num_classes))]
    subsets = aggregate(
        hashed, keys, "sort_array(collect_list(item)) AS items", "0L AS bucket"
    )
    for _ in range(subset_size):
        subsets = subsets.selectExpr("*", "posexplode(items) AS (at, item)").selectExpr(
            "word",
            "is_owner",
            "slice(items, at + 2, size(items)) AS items",
            "xxhash64(bucket, item) AS bucket",
        )
    return subsets.drop("items")


def _level_candidates(
    profiles: DataFrame, words: DataFrame, level: OverlapLevel
) -> DataFrame | None:
    """Return candidate pairs involving this level, or None if a single-feature join is cheaper."""
    in_lang = col("lang") == level.lang
    members = words.filter(in_lang).filter(
        f"features >= {level.need} AND need <= {level.widest}"
    )
    is_owner = f"level <=> {level.level} AS is_owner"
    members = members.selectExpr("*", is_owner, "features AS key_rows")
    # Excluding the n most frequent features reduces a pair's overlap by at most n.
    frequencies = aggregate(
        profiles.filter(in_lang), ["feature"], "max(spread) AS spread"
    )
    max_excluded = min(level.need // 8, _MAX_EXCLUDED)
    most_frequent = (
        frequencies.select("spread").orderBy(desc("spread")).take(max_excluded + 1)
    )
    max_freq = most_frequent[-1].spread
    min_overlap = level.need - sum(row.spread > max_freq for row in most_frequent)
    entries = (
        profiles.filter(in_lang)
        .filter(f"spread BETWEEN 2 AND {max_freq}")
        .select("word", "feature")
    )
    entries = lookup_join(
        entries, members.select("word", "is_owner"), ["word"], key_sizes=members
    )

    moments = members.selectExpr(
        *(f"sum(pow(features, {size}))" for size in _SUBSET_SIZES)
    ).first()
    best_cost, best_plan = level.meetings, None
    for size, moment in zip(_SUBSET_SIZES, moments):
        num_classes = (min_overlap - _SHARED_SIGNATURES) // (size - 1)
        if num_classes < 1:
            break
        cost = (
            _SIGNATURE_COST_FACTOR
            * moment
            / num_classes ** (size - 1)
            / math.factorial(size)
        )
        if cost >= best_cost:
            break
        signatures = materialize(_generate_signatures(entries, num_classes, size))
        bucket_sizes = aggregate(
            signatures, ["bucket"], "count(*) AS n", "count_if(is_owner) AS owners"
        )
        bucket_sizes = materialize(bucket_sizes.filter("n > 1 AND owners > 0"))
        cost += bucket_sizes.selectExpr(
            "ifnull(sum(double(n - 1) * owners), 0)"
        ).first()[0]
        if cost < best_cost:
            best_cost = cost
            best_plan = (signatures, bucket_sizes)
    if best_plan is None:
        return None

    signatures, bucket_sizes = best_plan
    collisions = salted_join(
        signatures.selectExpr("bucket", "word AS word_b", "is_owner"),
        signatures.filter("is_owner").selectExpr("bucket", "word AS word_a"),
        ["bucket"],
        key_sizes=bucket_sizes.selectExpr(
            "bucket", f"{COLLISION_COST} * n AS key_rows"
        ),
    ).filter("word_a < word_b OR NOT is_owner")
    pairs = (
        collisions.groupBy("word_a", "word_b")
        .count()
        .filter(f"count >= {_SHARED_SIGNATURES}")
    )
    pairs = materialized = materialize(pairs.select(lit(level.lang).alias("lang"), "*"))
    for side in "ab":
        masses = members.selectExpr(f"word AS word_{side}", f"mass AS mass_{side}")
        pairs = lookup_join(pairs, masses, [f"word_{side}"], stored=materialized)
    return pairs.drop("count")


def class_candidates(
    profiles: DataFrame, high_collision_words: DataFrame, min_mass_fraction: float
) -> tuple[DataFrame, DataFrame] | None:
    """Return the high-collision words for which signatures are cheaper, and their candidate pairs.

    ``profiles`` holds the entries with each feature's frequency (``spread``) and each word's
    ``mass``. ``high_collision_words`` holds each word's collision count (``meetings``) when joined
    on single features. Returns None if signatures are not cheaper for any word.
    """
    # Minimum number of shared features needed to cover the mass that a similar profile must share.
    min_overlap_expr = (
        f"ceil({min_mass_fraction}D * max(mass) / max(weight * weight)) AS need"
    )
    words = aggregate(
        profiles,
        ["lang", "word"],
        "count(*) AS features",
        "max(mass) AS mass",
        min_overlap_expr,
    )
    level = "if(meetings IS NULL, NULL, floor(log2(need))) AS level"
    words = materialize(
        words.join(high_collision_words, ["lang", "word"], "left").selectExpr(
            "*", level
        )
    )
    level_aggs = ("min(need)", "max(features)", "sum(meetings)")
    levels = aggregate(
        words.filter("level IS NOT NULL"), ["lang", "level"], *level_aggs
    ).collect()
    is_covered, candidate_dfs = lit(False), []
    for level in map(OverlapLevel._make, levels):
        if candidates := _level_candidates(profiles, words, level):
            is_covered |= (col("lang") == level.lang) & (col("level") == level.level)
            candidate_dfs.append(candidates)
    if not candidate_dfs:
        return None
    return words.filter(is_covered).select("lang", "word"), reduce(
        DataFrame.unionByName, candidate_dfs
    )
