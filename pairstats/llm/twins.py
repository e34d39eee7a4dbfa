"""Deduplicate equivalent shingle sets in an oversized leaf before pairwise comparison.

A shingle unique to one set in a leaf cannot match anything there and only contributes to that set's
size. The remaining, shared shingles form the set's *kernel*. Sets with the same kernel and size are
*twins*: they have the same links within the leaf, so only one representative needs comparing. A set
whose kernel is too small to reach the similarity threshold has no links. Processing many documents
generated from one template therefore costs no more than reading them.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pairstats.llm.documents import map_texts
from pairstats.llm.shingles import shingle_hashes
from pairstats.operators.columns import aggregate
from pairstats.operators.skew import salted_join
from pairstats.sources.scratch import materialize

_TWIN_GROUP_KEYS = ["name", "kernel", "kernel_size", "size", "history", "is_first_leaf"]


def _compute_shingle_sets(
    portions: Iterator[pa.Array], width: int
) -> Iterator[pa.Array]:
    for texts in portions:
        hashes, offsets = shingle_hashes(texts, width)
        shingle_sets = list(
            map(np.unique, np.split(hashes.view(np.int64), offsets[1:-1]))
        )
        yield pa.StructArray.from_arrays([pa.array(shingle_sets)], ["shingles"])


class TwinGroups:
    """Groups of equivalent shingle sets among leaf ``members``, which must have a ``text`` column.

    ``shingle_sets`` holds each member's ``shingles``. ``leaves`` holds the number of twin groups
    per leaf in ``key_rows``.
    """

    def __init__(self, members: DataFrame, width: int, threshold: float):
        texts_df = members.selectExpr("leaf.name", "id", "copies", "earlier", "text")
        sets_df = map_texts(
            texts_df,
            partial(_compute_shingle_sets, width=width),
            "shingles array<bigint>",
        )
        sets_df = materialize(sets_df.drop("text"))
        self.shingle_sets = sets_df.select("name", "id", "shingles")
        shingles_df = sets_df.selectExpr("name", "id", "explode(shingles) AS shingle")
        counts_df = aggregate(
            shingles_df, ["name", "shingle"], "count(*) AS sets", "min(id) AS id"
        )
        unshared_aggs = "count(*) AS own_size", "bit_xor(xxhash64(shingle)) AS own"
        unshared_df = aggregate(
            counts_df.filter("sets = 1"), ["name", "id"], *unshared_aggs
        )
        kernels_df = sets_df.join(unshared_df, ["name", "id"], "left").selectExpr(
            "name",
            "id",
            "copies",
            "xxhash64(earlier) AS history",
            "size(earlier) = 0 AS is_first_leaf",
            "size(shingles) AS size",
            "size(shingles) - ifnull(own_size, 0) AS kernel_size",
            "aggregate(shingles, ifnull(own, 0L), (rest, one) -> rest ^ xxhash64(one)) AS kernel",
        )
        self._sets = materialize(
            kernels_df.filter(f"kernel_size / size >= {threshold}D")
        )
        self._kinds = materialize(
            aggregate(
                self._sets,
                _TWIN_GROUP_KEYS,
                "min(id) AS first",
                "count(*) AS key_rows",
                "sum(copies) AS all_copies",
                f"kernel_size / (2 * size - kernel_size) >= {threshold}D AS are_linked",
            )
        )
        leaf_aggs = "count(*) AS key_rows", "sum(size) AS weight"
        self.leaves = materialize(aggregate(self._kinds, ["name"], *leaf_aggs))

    def stand_ins(self, members: DataFrame) -> DataFrame:
        """Return one representative per group, with summed ``copies`` and a reduced ``leaf``."""
        representatives_df = salted_join(
            self._kinds.selectExpr("name", "first AS id", "all_copies AS copies"),
            self.leaves.selectExpr(
                "name", "struct(key_rows AS size, name, weight) AS leaf"
            ),
            ["name"],
            key_sizes=self.leaves,
        )
        member_details_df = members.selectExpr("*", "leaf.name").drop("leaf", "copies")
        return member_details_df.join(representatives_df, ["name", "id"]).drop("name")

    def further_links(self, results: DataFrame) -> DataFrame:
        """Count links missing from representatives' ``results``, as ``id``, ``links``, ``first``."""
        links_df = aggregate(results, ["name", "id"], "sum(links)").toDF(
            "name", "first", "outside"
        )
        groups_df = self._kinds.join(links_df, ["name", "first"], "left")
        inter_group = "if(id = first, 0, ifnull(outside, 0))"
        # Twins share the same earlier leaves, so their pairs are counted only in the first one.
        intra_group = "if(are_linked AND is_first_leaf, all_copies - copies, 0)"
        twins_df = salted_join(
            self._sets, groups_df, _TWIN_GROUP_KEYS, key_sizes=self._kinds
        )
        counts_df = twins_df.selectExpr(
            "id", f"{inter_group} + {intra_group} AS links", "first"
        )
        return counts_df.filter("links > 0")
