"""Generate candidate pairs of narrow profiles using variable-length feature signatures.

Narrow profiles may contain only common features, so blocking on a single feature causes many
collisions. However, two similar profiles also share a second feature soon after their first, and a
third after that. A *bucket* holds the profiles whose first shared features could match its
signature. Oversized buckets are repeatedly split by the next shared feature for as long as that
measurably reduces the cost. There are no false negatives.
"""

from functools import reduce

from pyspark.sql import DataFrame

from pairstats.operators.columns import aggregate
from pairstats.operators.skew import lookup_join
from pairstats.sources.scratch import materialize

# Cost of generating and materializing one bucket member, relative to one collision.
_MEMBER_COST = 4

_COLLISIONS_SQL = "double(count(*)) * count_if(is_short) AS meetings"


def _build_profiles(entries: DataFrame) -> DataFrame:
    """Return each word's ``mass`` and ``items``, sorted rarest first and ending in a sentinel."""
    window_spec = "PARTITION BY word, lang ORDER BY spread DESC, feature DESC"
    item = "struct(spread, feature, double(weight * weight) AS own, double(onward) AS onward)"
    sentinel = "struct(0L AS spread, '' AS feature, 0D AS own, 0D AS onward)"
    return aggregate(
        entries.selectExpr("*", f"sum(weight * weight) OVER ({window_spec}) AS onward"),
        ["lang", "word"],
        "max(mass) AS mass",
        f"array_append(sort_array(collect_list({item})), {sentinel}) AS items",
    )


def _extend_signatures(
    members: DataFrame, both_keep: float, one_keeps: float
) -> DataFrame:
    """Explode each member into one row per item it could next share with a similar profile.

    ``reach`` is the resulting upper bound on its shared mass, and ``options`` is the number of
    items that could extend the signature further.
    """

    def can_extend_sql(item: str, index: str) -> str:
        has_enough_mass = f"matched + {item}.onward >= {both_keep}D * mass"
        return f"{index} > place AND {item}.spread != 1 AND {has_enough_mass}"

    return (
        members.drop("parent")
        .selectExpr("*", "bucket AS parent", "posexplode(items) AS (at, item)")
        .filter(can_extend_sql("item", "at"))
        .selectExpr(
            "lang",
            "word",
            "mass",
            "items",
            "parent",
            "xxhash64(parent, item.feature) AS bucket",
            "at AS place",
            "matched + item.onward AS reach",
            "matched + item.own AS matched",
        )
        .selectExpr(
            "* EXCEPT (items)",
            f"reach >= {one_keeps}D * mass AS is_short",
            f"size(filter(items, (next, at) -> {can_extend_sql('next', 'at')})) AS options",
        )
    )


def build_signature_buckets(
    entries: DataFrame, both_keep: float, one_keeps: float
) -> DataFrame:
    """Assign words to signature buckets and return the members of the final buckets.

    The result has ``lang``, ``bucket``, ``word``, ``mass``, ``reach`` and ``is_short``. Any two
    similar words share a bucket in which at least one of them ``is_short``. ``entries`` must have
    each feature's ``spread`` and each word's ``mass``, and contain only words with few features.
    """
    profiles = materialize(_build_profiles(entries))
    roots = profiles.selectExpr(
        "*", "xxhash64(lang) AS bucket", "-1 AS place", "0D AS matched"
    )
    members = materialize(_extend_signatures(roots, both_keep, one_keeps))
    leaf_dfs = []
    while True:
        bucket_costs = aggregate(
            members, ["bucket"], _COLLISIONS_SQL, "sum(options) AS children"
        )
        is_oversized = f"children > 0 AND 2 * {_MEMBER_COST} * children < meetings"
        oversized = materialize(bucket_costs.filter(is_oversized))
        if oversized.isEmpty():
            break
        parents = lookup_join(
            members, oversized.select("bucket"), ["bucket"], "left_semi"
        )
        parents = parents.join(profiles.drop("mass"), ["lang", "word"])
        children = materialize(_extend_signatures(parents, both_keep, one_keeps))
        child_costs = aggregate(children, ["parent", "bucket"], _COLLISIONS_SQL)
        costs_after_split = aggregate(child_costs, ["parent"], "sum(meetings)").toDF(
            "bucket", "meetings_left"
        )
        improved = oversized.join(costs_after_split, "bucket").filter(
            "2 * meetings_left < meetings"
        )
        split_buckets = materialize(improved.select("bucket"))
        leaf_dfs.append(lookup_join(members, split_buckets, ["bucket"], "left_anti"))
        members = lookup_join(
            children, split_buckets.toDF("parent"), ["parent"], "left_semi"
        )
    all_members = reduce(DataFrame.unionByName, leaf_dfs, members)
    return all_members.select("lang", "bucket", "word", "mass", "reach", "is_short")
