"""Greedy weighted matching: pair each word with at most one other, heaviest edges first."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.functions.association import round_score
from pairstats.graph.network import WordGraph, symmetrize_edges
from pairstats.operators.columns import aggregate
from pairstats.operators.ranking import top_k
from pairstats.sources.scratch import (
    LoopCheckpoint,
    materialize_and_clean_up,
    materialize,
)


def greedy_matching(graph: WordGraph) -> DataFrame:
    """Return the edges that a sequential greedy scan in descending weight order would select.

    An edge that is the best remaining one at both endpoints is always selected, so each iteration
    selects all such edges in parallel and drops the edges adjacent to them. If an iteration fails
    to halve the remaining edges, the next one also resolves chains of dependent edges.
    """
    remaining_edges = graph.edges.select("a", "b", round_score("weight").alias("score"))
    checkpoint = LoopCheckpoint()
    matched_batches = [remaining_edges.select("a", "b").limit(0)]
    num_remaining = remaining_edges.count()
    match_fn = _find_mutual_best_edges
    while num_remaining:
        matched_batches.append(
            materialize_and_clean_up(
                remaining_edges.sparkSession, partial(match_fn, graph, remaining_edges)
            )
        )
        matched_ids = matched_batches[-1].selectExpr("explode(array(a, b)) AS id")
        for endpoint in "ab":
            remaining_edges = graph.attach(
                remaining_edges, endpoint, matched_ids, "left_anti"
            )
        remaining_edges = checkpoint.update(remaining_edges)
        num_previous = num_remaining
        num_remaining = remaining_edges.count()
        match_fn = (
            _match_along_chains
            if 2 * num_remaining > num_previous
            else _find_mutual_best_edges
        )

    matched = graph.edges.join(reduce(DataFrame.union, matched_batches), ["a", "b"])
    for endpoint in "ab":
        matched = matched.join(
            graph.words.selectExpr(f"id AS {endpoint}", f"word AS word_{endpoint}"),
            endpoint,
        )
    return matched.select("lang", "word_a", "word_b", "weight")


def _find_mutual_best_edges(graph: WordGraph, edges: DataFrame) -> DataFrame:
    best_neighbours = aggregate(
        symmetrize_edges(edges), ["a"], "-max(struct(score, -b AS b)).b AS b"
    )
    joined = graph.attach(
        best_neighbours.filter("a < b"), "b", best_neighbours.toDF("id", "first")
    )
    return joined.filter("a = first").select("a", "b")


def _match_along_chains(graph: WordGraph, edges: DataFrame) -> DataFrame:
    """Select the mutual-best edges and the matches they imply along chains, by pointer jumping.

    If a word's best edge ranks second at its other endpoint, it is selected if and only if that
    endpoint's best edge is not. Each such edge stores a pointer to an edge further up the chain
    (``ahead``) and whether both have the same outcome (``agrees``). Each jump doubles the distance
    covered, until the pointer passes the head of the chain.
    """
    top_two_edges = top_k(symmetrize_edges(edges), ["a"], [desc("score"), "b"], 2)
    preferences = materialize(
        aggregate(
            top_two_edges,
            ["a"],
            "min_by(b, rank) AS b",
            "max(if(rank = 2, b, NULL)) AS second",
        )
    )
    checkpoint = LoopCheckpoint()
    pointers = checkpoint.update(
        graph.attach(
            preferences.drop("second"), "b", preferences.toDF("id", "first", "second")
        )
        .filter("a IN (first, second)")
        .selectExpr("a", "b", "if(a = first, NULL, b) AS ahead", "a = first AS agrees")
    )
    while not pointers.filter("ahead IS NOT NULL").isEmpty():
        next_hops = pointers.drop("b").toDF("ahead", "further", "it_agrees")
        advanced = pointers.join(next_hops, "ahead").selectExpr(
            "a", "b", "further", "agrees = it_agrees"
        )
        pointers = checkpoint.update(pointers.filter("ahead IS NULL").union(advanced))
    return (
        pointers.filter("agrees")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


@query
def exclusive_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each word with at most one other, so that frequent words do not dominate the list."""
    return greedy_matching(WordGraph.of_corpus(Corpus(spark, data_dir)))
