"""Sharding by weighted rendezvous hashing over regions, racks and shards (Weil et al. 2006).

At each level of the tree, every child draws an exponential waiting time from a hash of the key and
the child's name, with its weight as the rate. The child with the smallest draw is selected.
Selection probability is proportional to weight, and draws are independent of siblings, so when
weights change, a key only moves into or out of a subtree whose weight changed.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    col,
    crc32,
    expr,
    from_json,
    lit,
    ln,
    octet_length,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from pairstats.llm.documents import pack_row, read_input, unpack_rows, sanitized_text
from pairstats.llm.numbering import document_shuffle_key, with_shuffled_index
from pairstats.sources.manifests import publishing

ROWS_PER_FILE = 100_000

_CHILDREN_SCHEMA = "array<array<struct<node: int, name: string, weight: double>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. A weight of 0 drains it. Rack names are scoped to their region."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_tree(
    regions: int, racks_per_region: int, shards_per_rack: int
) -> list[Shard]:
    """Build a full tree of equally weighted shards, numbered from 0."""
    shards_per_region = racks_per_region * shards_per_rack
    return [
        Shard(
            number,
            f"region-{number // shards_per_region}",
            f"rack-{number // shards_per_rack}",
        )
        for number in range(regions * shards_per_region)
    ]


def add_shard(shards: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Return the tree with a new shard in its own region, so that keys move only to that shard.

    Adding it to an existing rack would also move keys to the other shards in that region.
    """
    number = max(shard.number for shard in shards) + 1
    return [*shards, Shard(number, f"region-of-{number}", "rack-0", weight)]


def _build_tree_levels(shards: Sequence[Shard]) -> list[list[list[dict]]]:
    """Return each level's nodes grouped by parent. Leaves use their shard number as node id."""
    if len({shard.number for shard in shards}) < len(shards):
        raise ValueError("shard numbers must differ")
    weights = [shard.weight for shard in shards]
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    levels, parent_ids = [], {(): 0}
    for depth in (1, 2, 3):
        subtree_weights = defaultdict(float)
        for shard in shards:
            subtree_weights[
                (shard.region, shard.rack, shard.number)[:depth]
            ] += shard.weight
        paths = sorted(path for path, weight in subtree_weights.items() if weight)
        node_ids = {
            path: path[-1] if depth == 3 else node for node, path in enumerate(paths)
        }
        children = [[] for _ in parent_ids]
        for path, node in node_ids.items():
            child = {
                "node": node,
                "name": json.dumps(path),
                "weight": subtree_weights[path],
            }
            children[parent_ids[path[:-1]]].append(child)
        levels.append(children)
        parent_ids = node_ids
    return levels


def shard_for_key(key: Column, shards: Sequence[Shard]) -> Column:
    """Return the key's shard number, scoring only the children of nodes on its path."""

    def score_child(child: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, child["name"]), 12) + 0.5) / 2.0**52
        return struct(
            (-ln(uniform) / child.weight).alias("wait"), child.node.alias("node")
        )

    node = lit(0)
    for level in _build_tree_levels(shards):
        children = from_json(lit(json.dumps(level)), _CHILDREN_SCHEMA)[node]
        node = array_min(transform(children, score_child)).node
    return node


def assign_shards(
    docs: DataFrame, shards: Sequence[Shard], lot: Column | None = None
) -> DataFrame:
    """Add each document's ``shard``, based only on ``doc_id``, and its ``slot`` within the shard.

    Slots are consecutive from 0, ordered by the 64-bit shuffle key ``lot``, which defaults to a
    hash of id and text. Null ids are treated as one ordinary key. Duplicate rows get adjacent slots
    in the same shard. Null, empty and long texts get no special handling, empty input gives empty
    output, and existing columns with an output column's name are overwritten.
    """
    sharded = docs.select(
        pack_row(docs),
        shard_for_key(col("doc_id").cast("long"), shards).alias("shard"),
        document_shuffle_key() if lot is None else lot.alias("lot"),
    )
    indexed = with_shuffled_index(sharded, "shard").withColumnRenamed("number", "slot")
    return unpack_rows(indexed, "shard", "slot")


def write_shards(
    sharded: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Publish the output of :func:`assign_shards` as a new Parquet table, sorted by slot.

    Each ``shard=S/part=P`` partition holds one file, starting at slot ``P * rows_per_file``. This
    lets readers locate any slot without a listing, and lets many tasks write a large shard. An
    existing ``part`` column is overwritten, and empty shards have no directory.
    """
    if rows_per_file < 1:
        raise ValueError(f"rows_per_file must be at least 1, not {rows_per_file}")
    with_part = sharded.withColumn("part", expr(f"slot DIV {rows_per_file}"))
    ordered = with_part.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    with publishing(sharded.sparkSession, path) as staging_path:
        ordered.write.partitionBy("shard", "part").parquet(staging_path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards, and report its shard after adding a 17th."""
    shards = build_uniform_tree(regions=2, racks_per_region=2, shards_per_rack=4)
    manifest = read_input(spark, data_dir).select(
        "doc_id",
        (octet_length(sanitized_text()).cast("long") + 1).alias("size"),
        crc32(sanitized_text()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(manifest, shards, lot=xxhash64("doc_id", "text_crc32"))
    return sharded.withColumn(
        "grown_shard", shard_for_key(col("doc_id").cast("long"), add_shard(shards))
    )
