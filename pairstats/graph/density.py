"""Local density metrics for the word graph: k-core numbers and clustering coefficients."""

from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.graph.components import label_components
from pairstats.graph.network import WordGraph, symmetrize_edges
from pairstats.operators.columns import aggregate
from pairstats.operators.skew import BYTES_PER_FIELD, fits_broadcast, salted_join
from pairstats.session import broadcast_bytes
from pairstats.sources.scratch import LoopCheckpoint, materialize

# Propagating decrements along chains costs as much as several iterations, so run it periodically.
_STEPS_PER_CHAIN_SEARCH = 10


def core_numbers(graph: WordGraph) -> DataFrame:
    """Compute each word's core number: the largest k for which it belongs to the k-core.

    Estimates are initialized from the degrees. Each iteration lowers a word's estimate to the
    largest k for which k neighbours have an estimate of at least k, until nothing changes
    (Montresor, De Pellegrini and Miorandi 2013). Words of degree 1 cannot contribute to any core
    above the 1-core, so they are excluded from the iteration.

    For each k up to a word's estimate, ``support`` counts the neighbours that reported an estimate
    of at least k. As a result, only words whose estimate dropped below the last value they sent
    (``told``) need to send messages.
    """
    non_leaf_edges = graph.edges.filter("degree_a > 1 AND degree_b > 1")
    directed_edges = symmetrize_edges(
        non_leaf_edges.select("a", "b", "degree_a", "degree_b")
    )
    checkpoint = LoopCheckpoint()
    estimates = checkpoint.update(_init_core_estimates(directed_edges))
    directed_edges = materialize(directed_edges.select("a", "b"))
    max_broadcast_rows = broadcast_bytes(directed_edges.sparkSession) / (
        3 * BYTES_PER_FIELD
    )
    for iteration in count(1):
        changed = estimates.filter("core != told")
        num_changed, num_messages = changed.selectExpr("count(*)", "sum(links)").first()
        if not num_changed:
            break
        messages = replace(graph, is_small=num_changed <= max_broadcast_rows).attach(
            directed_edges, "b", changed["id", "core", "told"]
        )
        estimates = _apply_neighbour_updates(
            estimates, messages, is_small=num_messages <= max_broadcast_rows
        )
        if iteration % _STEPS_PER_CHAIN_SEARCH == 0:
            estimates = _propagate_core_decrements(
                graph, non_leaf_edges, checkpoint.update(estimates)
            )
        support_expr = (
            "filter(support, (others, i) -> i < least(others, core)) AS support"
        )
        truncated = estimates.selectExpr("id", "links", "told", support_expr)
        estimates = checkpoint.update(
            truncated.selectExpr("*", "size(support) AS core")
        )
    return graph.words.join(estimates, "id", "left").selectExpr(
        "lang", "word", "degree", "int(ifnull(core, 1)) AS core_number"
    )


def _init_core_estimates(directed_edges: DataFrame) -> DataFrame:
    """Count each word's ``links`` and set ``core`` to the h-index of its neighbours' degrees."""
    levels = directed_edges.selectExpr("a AS id", "least(degree_a, degree_b) AS level")
    histogram = aggregate(levels, ["id", "level"], "count(*) AS links")
    h_index_expr = (
        "least(level, sum(links) OVER (PARTITION BY id ORDER BY level DESC)) AS reached"
    )
    agg_exprs = "sum(links) AS links", "int(max(reached)) AS core"
    estimates = aggregate(histogram.selectExpr("*", h_index_expr), ["id"], *agg_exprs)
    return estimates.selectExpr("*", "0 AS told", "array_repeat(0L, core) AS support")


def _apply_neighbour_updates(
    estimates: DataFrame, messages: DataFrame, is_small: bool
) -> DataFrame:
    """Update the ``support`` of each word ``a`` with the messages from its neighbours."""
    deltas = messages.selectExpr(
        "a AS id", "stack(2, core, 1, told, -1) AS (level, change)"
    )
    level_deltas = aggregate(deltas, ["id", "level"], "sum(change) AS change")
    changes = aggregate(
        level_deltas, ["id"], "collect_list(struct(level, change)) AS changes"
    )
    count_expr = (
        "aggregate(changes, others, (total, c) -> total + if(c.level > i, c.change, 0))"
    )
    support_expr = f"if(changes IS NULL, support, transform(support, (others, i) -> {count_expr})) AS support"
    joined = estimates.join(
        changes.hint("broadcast" if is_small else "merge"), "id", "left"
    )
    return joined.selectExpr("id", "links", "core", "core AS told", support_expr)


def _propagate_core_decrements(
    graph: WordGraph, edges: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Decrement whole chains of estimates that would otherwise drop one word per iteration.

    ``estimates`` must have up-to-date ``support``. A word with estimate k needs k neighbours with
    an estimate of at least k. Connected words with the same estimate and no surplus support depend
    on each other, so all of them are decremented if any one has too little.
    """
    slack = estimates.selectExpr("id", "core", "support[core - 1] - core AS spare")
    critical_words = materialize(slack.filter("core > 1 AND spare <= 0"))
    graph = replace(graph, is_small=fits_broadcast(critical_words))
    for endpoint in "ab":
        edges = graph.attach(
            edges, endpoint, critical_words.selectExpr("id", f"core AS core_{endpoint}")
        )
    chains = label_components(graph, edges.filter("core_a = core_b"))
    unsupported_chains = (
        chains.join(critical_words.filter("spare < 0"), "id")
        .selectExpr("label AS id")
        .distinct()
    )
    to_decrement = graph.attach_to_groups(
        chains, "label", unsupported_chains, "left_semi"
    )
    return estimates.join(to_decrement, "id", "left").selectExpr(
        "id", "links", "if(label IS NULL, core, core - 1) AS core", "told", "support"
    )


def compute_clustering_coefficients(graph: WordGraph) -> DataFrame:
    """Compute each word's triangle count and local clustering coefficient.

    Every edge is oriented towards its higher-degree endpoint. With E edges, this bounds each word's
    out-degree by sqrt(2E) regardless of its degree, and each triangle is found exactly once by
    intersecting two adjacency lists.
    """
    oriented_edges = graph.edges.selectExpr(
        "if(degree_a <= degree_b, a, b) AS low",
        "if(degree_a <= degree_b, b, a) AS high",
    )
    adjacency = aggregate(oriented_edges, ["low"], "collect_list(high) AS above_low")
    candidate_edges = adjacency.filter("size(above_low) > 1").selectExpr(
        "*", "explode(above_low) AS middle"
    )
    key_sizes = graph.words.selectExpr("id AS middle", "degree AS key_rows")
    triangle_vertices = (
        salted_join(
            candidate_edges,
            adjacency.toDF("middle", "above_middle"),
            ["middle"],
            key_sizes=key_sizes,
        )
        .selectExpr(
            "low", "middle", "explode(array_intersect(above_low, above_middle)) AS top"
        )
        .selectExpr("explode(array(low, middle, top)) AS id")
    )
    triangle_counts = graph.words.join(
        aggregate(triangle_vertices, ["id"], "count(*) AS triangles"), "id", "left"
    )
    coefficient_expr = (
        "try_divide(2D * triangles, double(degree) * (degree - 1)) AS coefficient"
    )
    return triangle_counts.fillna(0, "triangles").selectExpr(
        "lang", "word", "degree", "triangles", coefficient_expr
    )


@query
def word_graph_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute core numbers, which separate the densely connected vocabulary from the periphery."""
    return core_numbers(WordGraph.of_corpus(Corpus(spark, data_dir)))


@query
def word_graph_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute local clustering coefficients; low values suggest ambiguous or function words."""
    return compute_clustering_coefficients(WordGraph.of_corpus(Corpus(spark, data_dir)))
