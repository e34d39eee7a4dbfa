"""Exact top-k inner product search, using an impact-ordered index per block of vectors."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from pairstats.llm.documents import read_input
from pairstats.llm.impact_index import ImpactIndex
from pairstats.operators.columns import aggregate
from pairstats.operators.ranking import top_k
from pairstats.sources.scratch import materialize

BLOCK_ROWS = 4096

# The largest double that fits in a signed 64-bit integer.
_MAX_INT64_DOUBLE = 2**63 - 1024

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each ``embedding`` with ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Components
    are clamped to the int64 range. Duplicate ids are deduplicated by keeping the greatest vector.
    Other columns are ignored.
    """
    all_finite = "forall(embedding, x -> abs(x) < double('inf'))"
    component = f"floor(least(greatest({scale} * x, -{_MAX_INT64_DOUBLE}D), {_MAX_INT64_DOUBLE}D))"
    valid_df = embeddings.selectExpr(
        "bigint(vec_id)", "CAST(embedding AS array<double>)"
    ).filter(f"vec_id IS NOT NULL AND {all_finite}")
    return aggregate(
        valid_df, ["vec_id"], f"max(transform(embedding, x -> {component})) AS vector"
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert the vectors to matrix rows, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width), np.int64)
    value_mask = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` vectors for each query within one tile."""
    width = pc.max(pc.list_value_length(tile["vector"])).as_py()
    queries = tile.filter(tile["is_query"])
    block = tile.filter(pc.invert(tile["is_query"])).sort_by("vec_id")
    ids = block["vec_id"].to_numpy()
    index = ImpactIndex(_to_padded_matrix(block["vector"], width))
    hits = [np.empty((3, 0), np.int64)]
    for query_id, query in zip(
        queries["vec_id"].to_numpy(), _to_padded_matrix(queries["vector"], width)
    ):
        rows, scores, _ = index.search(query, k, excluded=ids == query_id)
        hits.append(np.stack([np.full(len(rows), query_id), ids[rows], scores]))
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])


def search(
    vectors: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` vectors.

    Both inputs must be in the format returned by :func:`quantize`. The vector with the query's own
    id is excluded, ties are broken by smallest id, and shorter vectors are zero-padded. If there
    are fewer than ``k`` candidates, all are returned; an empty input gives an empty result. Scores
    are clamped to the int64 range.

    Both inputs are hash-partitioned into blocks of about ``block_rows`` rows. A task searches one
    vector block for one query block, so neither side has to be small enough to broadcast.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    block_counts = {
        "vector_block": math.ceil(vectors.count() / block_rows) or 1,
        "query_block": math.ceil(queries.count() / block_rows) or 1,
    }

    def assign_tiles(df: DataFrame, hashed_col: str, exploded_col: str) -> DataFrame:
        return df.selectExpr(
            "vec_id",
            "vector",
            f"{hashed_col == 'query_block'} AS is_query",
            f"pmod(xxhash64(vec_id), {block_counts[hashed_col]}) AS {hashed_col}",
            f"explode(sequence(0L, {block_counts[exploded_col] - 1})) AS {exploded_col}",
        )

    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hits = (
        assign_tiles(vectors, "vector_block", "query_block")
        .unionByName(assign_tiles(queries, "query_block", "vector_block"))
        .repartition(num_partitions, *block_counts)
        .groupBy(*block_counts)
        .applyInArrow(
            lambda tile: _search_tile(tile, k), "query_id long, vec_id long, score long"
        )
    )
    top_hits = top_k(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_hits.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors by inner product for every hundredth embedding."""
    vectors = materialize(quantize(read_input(spark, data_dir, "embeddings")))
    return search(vectors, vectors.filter("vec_id % 100 = 0"))
