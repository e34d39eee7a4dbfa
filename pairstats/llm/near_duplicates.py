"""Near-duplicate detection and clustering by a Jaccard similarity self-join on word shingles.

Exact duplicates share one shingle set, and :mod:`pairstats.llm.chosen_paths` splits the sets into
leaves. Each leaf is compared by brute force, with large leaves split into tiles of two blocks.
Candidates are filtered on their MinHash tokens, then verified exactly on their texts. A pair is
assigned to the first leaf that contains it, so it is counted once. Pairs are never materialized as
rows: a tile emits only a link count and a component for each set. Oversized leaves are first
reduced by :mod:`pairstats.llm.twins` and :mod:`pairstats.llm.cliques`.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, lit, monotonically_increasing_id

from pairstats.llm.arrays import run_offsets, to_list, rebatch_by_group
from pairstats.llm.chosen_paths import ChosenPaths
from pairstats.llm.cliques import Cliques
from pairstats.llm.components import connected_components, node_priority_sql
from pairstats.llm.documents import map_texts, read_input, text_key, sanitized_text
from pairstats.llm.findings import add_text_keys, join_findings
from pairstats.llm.shingles import (
    NUM_PERMUTATIONS,
    compute_minhash,
    intersection_sizes,
    shingle_hashes,
)
from pairstats.llm.twins import TwinGroups
from pairstats.operators.columns import aggregate
from pairstats.operators.ranking import top_k
from pairstats.operators.screening import split_by_membership_filter
from pairstats.operators.skew import salted_join
from pairstats.sources.scratch import materialize_and_clean_up, materialize

SHINGLE_WORDS = 5

# Approximate maximum number of shingles per leaf block, which bounds task memory.
_SHINGLES_PER_BLOCK = 500_000

# Twin and clique reduction pays off for leaves with more blocks than this. It never changes the
# result.
_MIN_BLOCKS_TO_SHRINK = 6

_TILE_SCHEMA = "tile bigint, side int, name bigint, id bigint, copies bigint, earlier array<bigint>"


def _members(signatures: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return one row per set and ``leaf``, with the names of the set's ``earlier`` leaves.

    Larger leaves come first, so the rest have few pairs left to compare. ``clique`` starts empty.
    """
    return (
        aggregate(leaves, ["id"], "sort_array(collect_set(leaf), false) AS leaves")
        .join(signatures, "id")
        .selectExpr("*", "leaves.name AS names", "posexplode(leaves) AS (place, leaf)")
        .selectExpr(
            "id", "key", "copies", "tokens", "leaf", "slice(names, 1, place) AS earlier"
        )
        .selectExpr(
            "*", "struct(0L AS size, 0L AS weight) AS clique", "false AS in_clique"
        )
    )


def _assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Return one row per member and tile. ``side`` is 1 or -1, or 0 in a single-block tile.

    A clique gets its own blocks, which are paired only with blocks outside the clique.
    """

    def num_blocks_sql(column: str) -> str:
        by_weight = f"least({column}.weight / {_SHINGLES_PER_BLOCK}, {column}.size)"
        return f"ceil(greatest({column}.size / {block_size}, {by_weight}))"

    hash_sql = "xxhash64(id, leaf.name)"
    num_outer = num_blocks_sql("leaf")
    num_inner = num_blocks_sql("clique")
    block_pairs = members.filter("leaf.size > 0").selectExpr(
        "*",
        f"if(in_clique, {num_outer} + pmod({hash_sql}, {num_inner}), pmod({hash_sql}, {num_outer})) AS block",
        f"explode(sequence(0L, {num_outer} + if(in_clique, 0, {num_inner}) - 1)) AS other",
    )
    return block_pairs.selectExpr(
        "xxhash64(leaf.name, least(block, other), greatest(block, other)) AS tile",
        "int(sign(block - other)) AS side",
        "leaf.name",
        "id",
        "copies",
        "earlier",
        "tokens",
    )


def _map_tiles(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``func`` to Arrow batches of complete tiles."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(num_partitions, "tile")
        .sortWithinPartitions("tile", expr(node_priority_sql("id")))
        .mapInArrow(
            lambda batches: map(func, rebatch_by_group(batches, "tile")), schema
        )
    )


def _iter_tile_pairs(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield each tile's start and end row offsets and a mask of the pairs it should compare."""
    sides = batch["side"].to_numpy().astype(np.int8)
    earlier = batch["earlier"].values.to_numpy()
    offsets = batch["earlier"].offsets.to_numpy()
    for start, end in pairwise(run_offsets(batch["tile"].to_numpy())):
        pair_mask = sides[start:end, None] == -sides[start:end]
        if offsets[end] > offsets[start]:
            pair_mask &= intersection_sizes(earlier, offsets[start : end + 1]) == 0
        np.fill_diagonal(pair_mask, False)
        yield start, end, pair_mask


def _filter_candidates(
    batch: pa.RecordBatch, least_equal_tokens: int
) -> pa.RecordBatch:
    """Keep rows that share enough MinHash tokens with a row they are paired with in their tile."""
    tokens = np.frombuffer(b"".join(to_list(batch["tokens"])), "<u2").reshape(
        -1, NUM_PERMUTATIONS
    )
    indexed_tokens = (tokens + (np.arange(NUM_PERMUTATIONS) << 16)).ravel()
    is_candidate = np.zeros(len(batch), bool)
    for start, end, pair_mask in _iter_tile_pairs(batch):
        if pair_mask.any():
            matches = intersection_sizes(
                indexed_tokens, NUM_PERMUTATIONS * np.arange(start, end + 1)
            )
            is_candidate[start:end] = (pair_mask & (matches >= least_equal_tokens)).any(
                axis=1
            )
    return batch.drop_columns("tokens").filter(is_candidate)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _verify_candidates(
    batch: pa.RecordBatch, width: int, threshold: float
) -> pa.RecordBatch:
    """Verify candidates by exact Jaccard similarity within each tile.

    Returns each linked set's number of matching documents (``links``) and the id of its component
    root (``first``).
    """
    shingles, offsets = shingle_hashes(batch["text"], width)
    ids = batch["id"].to_numpy()
    copies = batch["copies"].to_numpy()
    link_counts = np.zeros_like(ids)
    root_ids = np.zeros_like(ids)
    for start, end, pair_mask in _iter_tile_pairs(batch):
        overlap = intersection_sizes(shingles, offsets[start : end + 1])
        sizes = overlap.diagonal()
        adjacency = pair_mask & (
            overlap / (sizes[:, None] + sizes - overlap) >= threshold
        )
        link_counts[start:end] = adjacency @ copies[start:end]
        root_ids[start:end] = ids[start + _find_component_roots(adjacency)]
    results = {
        "name": batch["name"],
        "id": ids,
        "links": link_counts,
        "first": root_ids,
    }
    return pa.record_batch(results).filter(link_counts > 0)


def _join_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    _, texts = split_by_membership_filter(
        docs.select(text_key(), sanitized_text().alias("text")), candidates, ["key"]
    )
    return texts.dropDuplicates(["key"]).join(candidates, "key")


def _find_similarity_links(
    docs: DataFrame, signatures: DataFrame, width: int, paths: ChosenPaths
) -> DataFrame:
    """Return edges with a set's ``id``, a partial ``links`` count and a connected set's id."""
    leaves = paths.leaves(
        signatures.filter("weight > 0").select("id", "tokens", "weight")
    )
    members = _members(signatures, leaves)
    twins = None
    cliques = None
    max_leaf_size = _MIN_BLOCKS_TO_SHRINK * paths.bucket_size
    is_oversized = col("leaf.size") > max_leaf_size
    if not leaves.filter(is_oversized).isEmpty():
        skewed_members = materialize(members.filter(is_oversized))
        twins = TwinGroups(_join_texts(skewed_members, docs), width, paths.threshold)
        skewed_members = twins.stand_ins(skewed_members)
        if not twins.leaves.filter(f"key_rows > {max_leaf_size}").isEmpty():
            cliques = Cliques(
                materialize(skewed_members), twins.shingle_sets, paths.threshold
            )
            skewed_members = cliques.marked_members()
        members = members.filter(~is_oversized).unionByName(skewed_members)

    prefilter = partial(_filter_candidates, least_equal_tokens=paths.least_equal_tokens)
    rows = _map_tiles(
        _assign_tiles(members, paths.bucket_size), prefilter, _TILE_SCHEMA
    )
    tiles_sql = "collect_list(struct(tile, side, name, copies, earlier)) AS places"
    candidates = materialize(
        aggregate(rows, ["id"], tiles_sql).join(signatures.select("id", "key"), "id")
    )
    results = _map_tiles(
        _join_texts(candidates, docs).select("id", "text", inline("places")),
        partial(_verify_candidates, width=width, threshold=paths.threshold),
        "name bigint, id bigint, links bigint, first bigint",
    )
    if twins is None:
        return results.drop("name")
    results = materialize(results.union(cliques.links()) if cliques else results)
    return results.drop("name").union(twins.further_links(results))


def _cluster_linked_texts(docs: DataFrame, width: int, paths: ChosenPaths) -> DataFrame:
    """Return each distinct linked text's cluster and whether it is the cluster representative."""
    minhashed = map_texts(
        docs.select(col("doc_id").cast("long"), text_key(), "text"),
        lambda batches: (compute_minhash(texts, width) for texts in batches),
        "tokens binary, weight bigint",
    )
    deduplicated = aggregate(
        minhashed,
        ["key", "tokens", "weight"],
        "count(*) AS copies",
        "min(doc_id) AS doc_id",
    )
    signatures = materialize(
        deduplicated.withColumn("id", monotonically_increasing_id())
    )
    edges = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _find_similarity_links(docs, signatures, width, paths),
    )

    components = connected_components(
        edges.selectExpr("id AS a", "first AS b").filter("a != b")
    )
    linked = materialize(
        signatures.join(aggregate(edges, ["id"], "sum(links) AS links"), "id", "left")
        .join(components, "id", "left")
        .selectExpr(
            "key",
            "copies",
            "doc_id",
            "copies - 1 + ifnull(links, 0) AS n_links",
            "ifnull(component, id) AS component",
        )
        .filter("n_links > 0")
    )
    clusters = aggregate(
        linked,
        ["component"],
        "count(*) AS key_rows",
        "min(doc_id) AS class_id",
        "min(struct(doc_id IS NULL, doc_id, key)).key AS first_key",
    )
    return salted_join(linked, clusters, ["component"], key_sizes=clusters).selectExpr(
        "key", "copies", "class_id", "n_links", "key = first_key AS stands_for_class"
    )


def link_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, paths: ChosenPaths = ChosenPaths()
) -> DataFrame:
    """Add each document's ``n_links`` and ``class_id``, the minimum ``doc_id`` in its cluster.

    Two documents are linked if their texts are identical, or if their sets of lowercased
    ``width``-word shingles meet the Jaccard threshold of ``paths``. Clusters are the connected
    components of these links. A text shorter than ``width`` words is a single shingle. Texts
    without words link only to identical texts, with null treated as empty. Duplicate rows are
    linked to each other, and a cluster whose ids are all null has a null id. Texts are never
    truncated, empty input gives empty output, and existing columns with the output names are
    overwritten.
    """
    linked = materialize_and_clean_up(
        docs.sparkSession, lambda: _cluster_linked_texts(docs, width, paths)
    )
    return join_findings(docs, linked, class_id=col("doc_id"), n_links=lit(0))


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, paths: ChosenPaths = ChosenPaths()
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each :func:`link_near_duplicates` cluster.

    All null and empty texts are deduplicated to one row, as are rows with the same id and text.
    Texts are never truncated, all columns are preserved, and empty input gives empty output.
    """
    linked = materialize_and_clean_up(
        docs.sparkSession, lambda: _cluster_linked_texts(docs, width, paths)
    )
    unique_docs, candidates = split_by_membership_filter(
        add_text_keys(docs), linked, ["key"]
    )
    # Each task deduplicates its texts locally before the shuffle.
    deduplicated = top_k(candidates, ["key"], [col("row.doc_id").asc_nulls_last()], 1)
    representatives = deduplicated.join(
        linked.filter("NOT stands_for_class"), "key", "left_anti"
    )
    return unique_docs.select("row.*").union(representatives.select("row.*"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it links to."""
    docs = read_input(spark, data_dir).select("doc_id", "text")
    return link_near_duplicates(docs).select("doc_id", "class_id", "n_links")
