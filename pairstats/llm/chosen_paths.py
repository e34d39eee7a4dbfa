"""Chosen Path bucketing for set similarity joins (Christiani, Pagh and Sivertsen 2018).

A run starts with all sets in one bucket. Each bucket is split along several branches: a branch
samples a few token positions, and sets with the same tokens at those positions form a child bucket.
The branching factor is chosen so that two similar sets are expected to collide in two branches,
while dissimilar sets separate quickly. Splitting stops at *leaves*: buckets that are small, or too
dense to benefit from another split. Runs are repeated as often as the target recall requires, and
all runs share the same passes over the data.
"""

import math
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate

from pyspark.sql import DataFrame

from pairstats.llm.shingles import NUM_PERMUTATIONS
from pairstats.operators.columns import aggregate
from pairstats.operators.skew import salted_join
from pairstats.sources.scratch import materialize

_TOKENS_PER_SPLIT = 3
_MAX_SPLITS = 8
_MAX_RUNS = 1000
_SAMPLED_PAIRS = 4

_LEAF_AGG_SQL = "struct(count(*) AS size, bit_xor(xxhash64(id)) AS name, sum(weight) AS weight) AS leaf"


def _token_at_sql(tokens: str, position: str) -> str:
    return f"substring({tokens}, 2 * {position} + 1, 2)"


def _merge_overlapping_leaves(dense_members: DataFrame) -> DataFrame:
    """Return dense leaf members, merging overlapping leaves where that reduces candidate pairs.

    Every branch of every run rediscovers most of a large cluster of near-duplicates. Leaves are
    considered overlapping if the largest leaf they share a member with is the same.
    """
    largest_leaf_sql = "max(leaf) OVER (PARTITION BY id) AS largest"
    dense_members = materialize(
        dense_members.selectExpr("*", "leaf.name", largest_leaf_sql)
    )
    leaf_groups = materialize(
        aggregate(
            dense_members,
            ["name"],
            "max(largest).name AS whole",
            "max(leaf.size) AS key_rows",
        )
    )
    members = salted_join(
        dense_members, leaf_groups, ["name"], key_sizes=leaf_groups
    ).select("whole", "id", "weight")
    merged_leaves = (
        aggregate(members.distinct(), ["whole"], _LEAF_AGG_SQL)
        .join(
            aggregate(leaf_groups, ["whole"], "sum(pow(key_rows, 2)) AS pairs"), "whole"
        )
        .filter("pow(leaf.size, 2) < pairs")
    )
    leaf_mapping = leaf_groups.join(merged_leaves, "whole").selectExpr(
        "name", "leaf AS united"
    )
    joined = salted_join(
        dense_members, leaf_mapping, ["name"], "left", key_sizes=leaf_groups
    )
    return materialize(joined.selectExpr("id", "ifnull(united, leaf) AS leaf"))


@dataclass(frozen=True)
class ChosenPaths:
    """Finds set pairs with similarity of at least ``threshold`` with probability >= ``recall``.

    The bound covers the worst case of pairs exactly at the threshold and leaves at maximum depth;
    recall is much higher for most pairs.
    """

    threshold: float = 0.8
    recall: float = 0.99999
    bucket_size: int = 1024

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_size > 1
        ):
            raise ValueError(f"not a usable setting: {self}")

    @property
    def branches(self) -> int:
        """The branching factor of each bucket split."""
        return math.ceil(2 / self.threshold**_TOKENS_PER_SPLIT)

    @cached_property
    def _chances(self) -> list[float]:
        """The binomial PMF of the matching token count for two sets exactly at the threshold."""
        p = self.threshold
        return [
            math.comb(NUM_PERMUTATIONS, n) * p**n * (1 - p) ** (NUM_PERMUTATIONS - n)
            for n in range(NUM_PERMUTATIONS + 1)
        ]

    @cached_property
    def least_equal_tokens(self) -> int:
        """The minimum number of matching tokens for a pair to be compared.

        This cutoff uses up to a tenth of the allowed false negative rate.
        """
        return sum(
            miss_prob <= (1 - self.recall) / 10
            for miss_prob in accumulate(self._chances)
        )

    def recall_after(self, num_runs: int) -> float:
        """Return the probability that two sets at the threshold share a leaf in ``num_runs`` runs."""
        recall = 0.0
        for num_matches in range(self.least_equal_tokens, NUM_PERMUTATIONS + 1):
            collision_prob = (num_matches / NUM_PERMUTATIONS) ** _TOKENS_PER_SPLIT
            survival_prob = 1.0
            for _ in range(_MAX_SPLITS):
                survival_prob = (
                    1 - (1 - collision_prob * survival_prob) ** self.branches
                )
            recall += self._chances[num_matches] * (1 - (1 - survival_prob) ** num_runs)
        return recall

    @cached_property
    def runs(self) -> int:
        """The minimum number of runs needed to reach the target recall."""
        for num_runs in range(1, _MAX_RUNS):
            if self.recall_after(num_runs) >= self.recall:
                return num_runs
        raise ValueError(
            f"a recall of {self.recall} is out of reach at {self.threshold}"
        )

    def leaves(self, sets: DataFrame) -> DataFrame:
        """Return leaf memberships: ``id`` and a ``leaf`` struct of ``size``, ``name``, ``weight``.

        ``sets`` is a materialized DataFrame of ``id``, ``tokens`` and ``weight``. A leaf's name is
        a hash of its members, so identical leaves from different paths count as one. Singleton
        buckets are dropped.
        """
        members = sets.selectExpr("*", f"explode(sequence(1L, {self.runs})) AS path")
        is_large = f"leaf.size > {self.bucket_size}"
        leaf_dfs = []
        for splits_left in reversed(range(_MAX_SPLITS)):
            children = self._split(members)
            buckets = materialize(
                aggregate(children, ["path"], _LEAF_AGG_SQL).filter("leaf.size > 1")
            )
            bucket_sizes = buckets.selectExpr("path", "leaf.size AS key_rows")
            bucket_members = materialize(
                salted_join(
                    children.drop("weight"), buckets, ["path"], key_sizes=bucket_sizes
                )
            )
            if not splits_left or buckets.filter(is_large).isEmpty():
                leaf_dfs.append(bucket_members)
                break
            leaf_dfs.append(bucket_members.filter(f"NOT {is_large}"))
            large_bucket_members = materialize(
                bucket_members.filter(is_large).join(sets, "id")
            )
            density_flags = materialize(self._density(large_bucket_members))
            flagged_members = salted_join(
                large_bucket_members, density_flags, ["path"], key_sizes=bucket_sizes
            )
            any_dense, all_dense = density_flags.selectExpr(
                "any(is_dense)", "every(is_dense)"
            ).first()
            if any_dense:
                leaf_dfs.append(
                    _merge_overlapping_leaves(
                        flagged_members.filter("is_dense").select(
                            "id", "weight", "leaf"
                        )
                    )
                )
            if all_dense:
                break
            members = flagged_members.filter("NOT is_dense")
        return reduce(DataFrame.union, (df.select("id", "leaf") for df in leaf_dfs))

    def _split(self, members: DataFrame) -> DataFrame:
        """Explode members to one row per branch, hashing its sampled tokens into the path."""
        sampled_tokens_sql = ", ".join(
            _token_at_sql(
                "tokens", f"pmod(hash(path, branch, {sample_idx}), {NUM_PERMUTATIONS})"
            )
            for sample_idx in range(_TOKENS_PER_SPLIT)
        )
        branched = members.selectExpr(
            "*", f"explode(sequence(1, {self.branches})) AS branch"
        )
        return branched.selectExpr(
            "id", "weight", f"xxhash64(path, branch, {sampled_tokens_sql}) AS path"
        )

    def _density(self, members: DataFrame) -> DataFrame:
        """Flag each ``path`` as ``is_dense`` if a split would leave over half as many pairs."""
        sample_exprs, collision_probs = [], []
        for sample_idx in range(_SAMPLED_PAIRS):
            sample_hash = f"xxhash64(tokens, path, {sample_idx})"
            sample_exprs += [
                f"min_by(tokens, {sample_hash}) AS a{sample_idx}",
                f"max_by(tokens, {sample_hash}) AS b{sample_idx}",
            ]
            is_match = f"{_token_at_sql(f'a{sample_idx}', 'at')} = {_token_at_sql(f'b{sample_idx}', 'at')}"
            num_matches = (
                f"size(filter(sequence(0, {NUM_PERMUTATIONS - 1}), at -> {is_match}))"
            )
            collision_probs.append(
                f"pow({num_matches} / {NUM_PERMUTATIONS}, {_TOKENS_PER_SPLIT})"
            )
        is_dense = f"{self.branches} * ({' + '.join(collision_probs)}) / {_SAMPLED_PAIRS} > 0.5 AS is_dense"
        return aggregate(members, ["path"], *sample_exprs).selectExpr("path", is_dense)
