"""Tests for graph algorithms against sequential references, using hubs, cliques and a long path."""

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations

import pytest

from pairstats.graph.communities import find_communities, modularity_convergence
from pairstats.graph.components import find_word_components
from pairstats.graph.density import core_numbers
from pairstats.graph.matching import greedy_matching
from pairstats.graph.network import WordGraph
from pairstats.operators.skew import fits_broadcast
from pairstats.sources.scratch import LoopCheckpoint
from pairstats.sources.tables import create_literal_df
from tests.brute_force import (
    find_connected_components,
    get_max_weight_edges,
    get_intra_group_edges,
    match_one_by_one,
    modularity,
    peel_cores,
)
from tests.odd_data import sample_zipf_word
from tests.support import assert_same_rows, get_physical_plan, measure_shuffle_rows


def build_edges():
    rng = random.Random(3)
    word_pairs = [
        (sample_zipf_word(rng, 150), sample_zipf_word(rng, 150)) for _ in range(500)
    ]
    for clique_id in range(4):
        members = [f"family{clique_id}.{index}" for index in range(4 + 2 * clique_id)]
        word_pairs += [*combinations(members, 2), (members[0], "tea")]
    edges = {
        ("en", *sorted(pair)): rng.choice([11.0, 11.0000001, 20.0, 300.0])
        for pair in word_pairs
    }
    edges |= {("en", f"path{n:02}", f"path{n + 1:02}"): 11.0 + n for n in range(20)}
    edges |= {("he", ",", "tea"): 12.0, ("he", "x", "y"): 12.0}
    return {key: weight for key, weight in edges.items() if key[1] != key[2]}


EDGES = build_edges()


def create_graph(spark, edges):
    rows = [(*key, weight) for key, weight in edges.items()]
    schema = "lang string, word_a string, word_b string, weight double"
    return WordGraph.from_edges(create_literal_df(spark, rows, schema))


@pytest.fixture(scope="module")
def small_graph(spark):
    return create_graph(spark, EDGES)


@pytest.fixture
def graph(spark, small_graph):
    """Return the graph with ``is_small`` recomputed for the current broadcast threshold."""
    return replace(small_graph, is_small=fits_broadcast(small_graph.words))


@pytest.fixture
def loop_tables(monkeypatch):
    """Capture the physical plan of every DataFrame passed to ``LoopCheckpoint.update``."""
    plans, original_update = [], LoopCheckpoint.update

    def spy_update(checkpoint, df):
        plans.append(get_physical_plan(df))
        return original_update(checkpoint, df)

    monkeypatch.setattr(LoopCheckpoint, "update", spy_update)
    return plans


def test_connected_components(any_size, graph):
    component_by_node = find_connected_components(EDGES)
    sizes = Counter(
        (node[0], component) for node, component in component_by_node.items()
    )
    expected = [
        (*node, component, sizes[node[0], component])
        for node, component in component_by_node.items()
    ]
    assert_same_rows(find_word_components(graph), expected)


def test_core_numbers(any_size, graph):
    assert_same_rows(core_numbers(graph), peel_cores(EDGES))


def test_greedy_matching(any_size, graph):
    assert_same_rows(greedy_matching(graph), match_one_by_one(EDGES))


@pytest.mark.parametrize(
    ("job", "one_by_one"),
    [(core_numbers, peel_cores), (greedy_matching, match_one_by_one)],
)
def test_long_path_converges_in_few_iterations(spark, loop_tables, job, one_by_one):
    edges = {("en", f"w{n:04}", f"w{n + 1:04}"): 11.0 + n for n in range(999)}
    edges["en", "w0000", "w0100"] = 11.0
    assert_same_rows(job(create_graph(spark, edges)), one_by_one(edges))
    assert len(loop_tables) < 30


def test_communities_are_connected_and_no_merge_improves_modularity(
    any_size, graph, loop_tables
):
    convergence = modularity_convergence()
    rows = find_communities(graph, convergence).collect()
    assert loop_tables[-1].count(") Scan parquet") <= 4
    community_by_node = {(row.lang, row.word): row.community for row in rows}
    assert len(rows) == len(community_by_node)
    assert community_by_node == find_connected_components(
        get_intra_group_edges(EDGES, community_by_node)
    )
    final_modularity, best_gain = modularity(EDGES, community_by_node, "en")
    baseline, _ = modularity(
        EDGES, find_connected_components(get_max_weight_edges(EDGES)), "en"
    )
    assert convergence.history["en"][0] == pytest.approx(baseline)
    assert final_modularity >= convergence.history["en"][-1] - 1e-9 > baseline
    assert best_gain <= 0.001


def test_unchanged_core_estimates_are_not_shuffled(spark):
    clique = {
        ("en", a, b): 11.0 for a, b in combinations([f"c{n:02}" for n in range(60)], 2)
    }
    tail = {("en", f"t{n}", f"t{n + 1}"): 11.0 for n in range(6)}
    spokes = {("en", f"c{n:02}", f"t{n}"): 11.0 for n in range(6)}
    edges, actual_rows = clique | tail | spokes, []
    graph = replace(create_graph(spark, edges), is_small=False)
    assert measure_shuffle_rows(
        spark, lambda: actual_rows.extend(core_numbers(graph).collect())
    ) < len(edges)
    assert_same_rows(actual_rows, peel_cores(edges))
