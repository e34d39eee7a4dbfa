"""Count the links within a very large near-duplicate cluster without pairwise comparison.

A leaf's *consensus* is the set of shingles present in a majority of its sets. Suppose it has ``c``
shingles, and a set is missing ``m`` of them and has ``e`` extra ones. Two sets then have an
intersection of at least ``c - m1 - m2`` and a union of at most ``c + e1 + e2``. All sets with
``m + t * e`` below ``(1 - t) * c / 2`` therefore have a pairwise Jaccard similarity of at least
``t``. They form the leaf's *clique*, whose link count can be derived from its size.
"""

from pyspark.sql import DataFrame

from pairstats.llm.components import node_priority_sql
from pairstats.operators.columns import aggregate
from pairstats.operators.skew import salted_join
from pairstats.sources.scratch import materialize

# Pairs within floating-point error of the threshold fall back to the exact comparison.
_TOLERANCE_FACTOR = 1 - 1e-9


class Cliques:
    """Finds the cliques in a materialized DataFrame of leaf ``members``.

    ``shingle_sets`` holds each member's distinct ``shingles``, keyed by leaf ``name`` and member
    ``id``. Only members with no earlier leaf are eligible, since all their pairs belong to the
    current leaf.
    """

    def __init__(self, members: DataFrame, shingle_sets: DataFrame, threshold: float):
        self._members = members.selectExpr("*", "leaf.name")
        agg_exprs = "count(*) AS key_rows", "max(leaf.weight) AS weight"
        self._leaves = materialize(aggregate(self._members, ["name"], *agg_exprs))
        eligible_sets = (
            self._members.filter("size(earlier) = 0")
            .selectExpr("name", "id", "copies", "leaf.size AS leaf_size")
            .join(shingle_sets, ["name", "id"])
        )
        exploded_shingles = eligible_sets.selectExpr(
            "name", "leaf_size", "explode(shingles) AS shingle"
        )
        majority_flags = aggregate(
            exploded_shingles,
            ["name", "shingle"],
            "2 * count(*) > max(leaf_size) AS by_most",
        )
        # The collected list is bounded: a consensus is less than twice the leaf's mean set size.
        consensus = aggregate(
            majority_flags.filter("by_most"),
            ["name"],
            "collect_list(shingle) AS consensus",
        )
        leaf_weights = self._leaves.selectExpr("name", "weight AS key_rows")
        overlap_stats = salted_join(
            eligible_sets, consensus, ["name"], key_sizes=leaf_weights
        ).selectExpr(
            "name",
            "id",
            "copies",
            "size(shingles) AS size",
            "size(consensus) AS agreed",
            "size(array_intersect(shingles, consensus)) AS kept",
        )
        deviation = f"agreed + {threshold}D * size - {1 + threshold}D * kept"
        is_near_consensus = (
            f"{deviation} < {_TOLERANCE_FACTOR * (1 - threshold) / 2}D * agreed"
        )
        self._inside = materialize(
            overlap_stats.filter(is_near_consensus).drop("agreed", "kept")
        )
        self._cliques = materialize(
            aggregate(
                self._inside,
                ["name"],
                "struct(count(*) AS size, sum(size) AS weight) AS found",
                "sum(copies) AS all_copies",
                f"min_by(id, {node_priority_sql('id')}) AS first",
            )
        )

    def marked_members(self) -> DataFrame:
        """Return members with ``in_clique`` set and ``clique`` totals subtracted from ``leaf``."""
        clique_members = self._inside.selectExpr("name", "id", "true AS is_inside")
        members = self._members.join(clique_members, ["name", "id"], "left")
        cliques = self._cliques.select("name", "found")
        remaining_leaf_sql = "leaf.size - clique.size AS size, name, leaf.weight - clique.weight AS weight"
        return (
            salted_join(members, cliques, ["name"], "left", self._leaves)
            .selectExpr("* EXCEPT (clique)", "ifnull(found, clique) AS clique")
            .selectExpr(
                "* EXCEPT (name, found, is_inside, in_clique, leaf)",
                "is_inside IS NOT NULL AS in_clique",
                f"struct({remaining_leaf_sql}) AS leaf",
            )
        )

    def links(self) -> DataFrame:
        """Return the ``name``, ``id``, ``links`` and ``first`` of each linked clique member.

        ``links`` counts its links within the clique, and ``first`` is the clique's representative.
        """
        joined = salted_join(
            self._inside, self._cliques, ["name"], key_sizes=self._leaves
        )
        link_counts = joined.selectExpr(
            "name", "id", "all_copies - copies AS links", "first"
        )
        return link_counts.filter("links > 0")
