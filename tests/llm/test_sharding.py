"""Tests for weighted shard assignment and minimal key movement on rebalancing."""

import json
import math
import re
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from pairstats.llm.sharding import (
    Shard,
    assign_shards,
    document_shards,
    build_uniform_tree,
    add_shard,
    shard_for_key,
    write_shards,
)
from tests.llm.support import read_table_rows, create_documents_df
from tests.support import get_physical_plan, session_settings

SHARD_TREE = build_uniform_tree(3, 2, 2)
NUM_KEYS = 60_000


def count_shard_moves(spark, old_tree, new_tree):
    """Count keys for each (old shard, new shard) pair."""
    shard_cols = (
        shard_for_key(col("id"), tree).alias(name)
        for name, tree in (("a", old_tree), ("b", new_tree))
    )
    counts_df = spark.range(NUM_KEYS).select(*shard_cols).groupBy("a", "b").count()
    return {(a, b): n for a, b, n in counts_df.collect()}


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [replace(shard, weight=shard.number % 5) for shard in SHARD_TREE]
    total_weight = sum(shard.weight for shard in tree)
    expected = {
        (s.number, s.number): NUM_KEYS * s.weight / total_weight
        for s in tree
        if s.weight
    }
    assert count_shard_moves(spark, tree, tree[::-1]) == pytest.approx(
        expected, rel=0.07
    )


def test_adding_shard_moves_only_its_share_of_keys(spark):
    moves = {
        pair: n
        for pair, n in count_shard_moves(
            spark, SHARD_TREE, add_shard(SHARD_TREE)
        ).items()
        if pair[0] != pair[1]
    }
    assert {target for _, target in moves} == {12}
    assert sum(moves.values()) == pytest.approx(NUM_KEYS / 13, rel=0.05)


def test_keys_move_only_into_subtrees_that_gained_weight(spark):
    reweighted_tree = [replace(SHARD_TREE[0], weight=3), *SHARD_TREE[1:]]
    paths = {
        shard.number: (shard.region, shard.rack, shard.number) for shard in SHARD_TREE
    }
    moves = [
        (paths[a], paths[b])
        for a, b in count_shard_moves(spark, SHARD_TREE, reweighted_tree)
        if a != b
    ]
    assert moves
    for source, target in moves:
        branch_level = next(
            level for level in range(3) if source[level] != target[level]
        )
        assert target[: branch_level + 1] == paths[0][: branch_level + 1]


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    rows = [(doc_id, "text", None, None) for doc_id in (*range(300), 7, 7, None, None)]
    assigned_rows = assign_shards(
        create_documents_df(spark, rows), SHARD_TREE
    ).collect()
    assert_contiguous_slots(assigned_rows)
    assert len({(row.doc_id, row.shard) for row in assigned_rows}) == 301
    with session_settings(spark, {"spark.sql.shuffle.partitions": 17}):
        repartitioned_rows = assign_shards(
            create_documents_df(spark, rows[::-1]).repartition(4), SHARD_TREE
        ).collect()
    assert Counter(repartitioned_rows) == Counter(assigned_rows)


def test_slot_determines_output_file_and_row_offset(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id}", None, None) for doc_id in (*range(300), 7, None)]
    assigned_df = assign_shards(
        create_documents_df(spark, [*rows, (300, None, None, None)]), SHARD_TREE
    )
    write_shards(assigned_df, str(tmp_path / "shards"), rows_per_file=10)
    tables_by_dir = {
        path.parent: pq.ParquetFile(path).read() for path in tmp_path.rglob("*.parquet")
    }
    assert sum(map(len, tables_by_dir.values())) == 303
    for row in assigned_df.collect():
        part, offset = divmod(row.slot, 10)
        stored_row = tables_by_dir[
            tmp_path / f"shards/shard={row.shard}/part={part}"
        ].to_pylist()[offset]
        assert {**stored_row, "shard": row.shard} == row.asDict()


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, "r", "k", 0)], [Shard(0, "r", "k", -1)], SHARD_TREE * 2]
)
def test_rejects_invalid_shard_trees(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(lit(1), tree)


def test_document_shards_covers_all_documents_without_python_udfs(spark, sample_dir):
    result_df = document_shards(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    rows = result_df.collect()
    texts = {row["doc_id"]: row["text"].encode() for row in read_table_rows(sample_dir)}
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "key")
        for doc_id, data in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert {row.shard for row in rows} == set(range(16))
    assert all(row.grown_shard in (row.shard, 16) for row in rows)
    assert_contiguous_slots(rows)


def reference_shard(key, shards):
    """Select a shard by weighted rendezvous hashing at each level of the tree."""
    seed = xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
    path = ()
    for depth in (1, 2, 3):
        weights = Counter()
        for shard in shards:
            shard_path = (shard.region, shard.rack, shard.number)
            weights[shard_path[:depth]] += shard.weight * (
                shard_path[: depth - 1] == path
            )
        hashes = {
            child: xxhash.xxh64_intdigest(json.dumps(child), seed) for child in +weights
        }
        path = min(
            hashes, key=lambda child: -math.log(hashes[child] / 2**64) / weights[child]
        )
    return path[-1]


def test_shard_for_key_matches_reference_implementation(spark):
    shards = [
        replace(shard, weight=shard.number % 5) for shard in add_shard(SHARD_TREE)
    ]
    assigned_df = spark.range(-500, 500).select("id", shard_for_key(col("id"), shards))
    assert assigned_df.collect() == [
        (key, reference_shard(key, shards)) for key in range(-500, 500)
    ]
