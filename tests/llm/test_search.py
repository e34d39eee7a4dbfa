"""Tests that top-k vector search exactly matches brute-force scoring."""

import duckdb
import numpy as np
import pytest

from pairstats.llm.impact_index import ImpactIndex
from pairstats.llm.search import NEAREST_VECTORS_SQL, nearest_vectors, quantize, search
from pairstats.sources.scratch import materialize
from pairstats.sources.tables import create_literal_df, get_table_path
from tests.support import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize("magnitude", [2, 1000, 10**8, 2 * 10**9])
@pytest.mark.parametrize("density", [0.1, 1.0])
def test_index_search_matches_brute_force(magnitude, density):
    rng = np.random.default_rng(magnitude)
    vectors = rng.integers(-magnitude, magnitude, (600, 24)) * (
        rng.random((600, 24)) < density
    )
    vectors[400:] = vectors[0]
    index = ImpactIndex(vectors)
    for query_id in range(40):
        rows, scores, _ = index.search(
            vectors[query_id], 10, np.arange(600) == query_id
        )
        dot_products = (vectors.astype(object) @ vectors[query_id].astype(object)).clip(
            -(2**63), 2**63 - 1
        )
        expected = sorted(
            (-score, row) for row, score in enumerate(dot_products) if row != query_id
        )
        assert list(zip(-scores, rows)) == expected[:10]


def test_index_search_terminates_early_once_top_k_is_final():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-30, 30, (2000, 32))
    query = rng.integers(-500, 500, 32)
    vectors[:12] += query
    rows, _, entries_read = ImpactIndex(vectors).search(query, 10, np.zeros(2000, bool))
    assert rows.max() < 12
    assert entries_read < np.count_nonzero(vectors) / 4


def test_blockwise_search_matches_brute_force(spark):
    vectors = np.random.default_rng(2).integers(-3, 4, (90, 5))
    vectors_df = create_literal_df(
        spark, enumerate(vectors.tolist()), "vec_id bigint, vector array<bigint>"
    )
    expected = []
    for query_id in range(0, 90, 3):
        dot_products = (vectors @ vectors[query_id]).tolist()
        scores = sorted(
            (-score, row) for row, score in enumerate(dot_products) if row != query_id
        )
        expected += [
            (query_id, rank, row, -s) for rank, (s, row) in enumerate(scores[:4], 1)
        ]
    assert_same_rows(
        search(vectors_df, vectors_df.filter("vec_id % 3 = 0"), k=4, block_rows=13),
        expected,
    )


def test_search_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.0001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0.5, 0.0, 9.0]),
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan"), 1.0]),
        (7, [float("-inf"), 1.0]),
        (8, [1e30, 1.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = create_literal_df(spark, rows, EMBEDDINGS_SCHEMA)
    vectors_df = materialize(
        quantize(embeddings_df.selectExpr("*", "1 AS vector", "2 AS score", "3 AS x"))
    )
    result_df = search(vectors_df, vectors_df.filter("vec_id IN (0, 4)"), block_rows=1)
    expected_hits = [(8, 2**63 - 1), (1, 1024 * 512), (3, 1024 * 512), (2, 0)]
    assert_same_rows(
        result_df, [(0, rank, *hit) for rank, hit in enumerate(expected_hits, 1)]
    )
    assert search(vectors_df.limit(0), vectors_df).isEmpty()
    assert search(vectors_df, vectors_df.limit(0)).isEmpty()


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(get_table_path(sample_dir, "embeddings")).create_view(
        "embeddings"
    )
    expected = connection.sql(NEAREST_VECTORS_SQL).fetchall()
    assert_same_rows(nearest_vectors(spark, sample_dir), expected)
