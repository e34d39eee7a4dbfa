"""Connected components by repeated contraction (Bögeholz, Brand and Todor 2020)."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.graph.network import WordGraph, symmetrize_edges
from pairstats.operators.columns import aggregate
from pairstats.sources.scratch import (
    LoopCheckpoint,
    materialize_and_clean_up,
    materialize,
)


def label_components(graph: WordGraph, edges: DataFrame) -> DataFrame:
    """Return a materialized table of ``id`` and component ``label`` for every word in ``edges``.

    In each iteration, every node takes the id of the highest-priority node among itself and its
    neighbours as its label, and nodes with the same label are contracted. Priority is the order of
    magnitude of the degree, which collapses hubs immediately, plus a random fraction, which
    shortens any path by a constant factor. The iteration count therefore grows with the logarithm
    of the component size, not with its diameter, and each iteration has fewer edges than the last.
    """
    return materialize_and_clean_up(
        edges.sparkSession, lambda: _compute_labels(graph, edges)
    )


def _compute_labels(graph: WordGraph, edges: DataFrame) -> DataFrame:
    edges = edges.select("a", "b", "degree_a", "degree_b")
    checkpoint, label_mappings = LoopCheckpoint(), []
    for iteration in count():
        priority_a, priority_b = (
            f"(floor(log2(degree_{endpoint})) + xxhash64({endpoint}, {iteration}) / pow(2, 64))"
            for endpoint in "ab"
        )
        candidates = edges.selectExpr(
            "explode(array(a, b)) AS id",
            f"if({priority_a} > {priority_b}, a, b) AS label",
            f"if({priority_a} > {priority_b}, degree_a, degree_b) AS degree",
            f"greatest({priority_a}, {priority_b}) AS eminence",
        )
        agg_exprs = (
            f"max_by({column}, eminence) AS {column}" for column in ("label", "degree")
        )
        label_mappings.append(materialize(aggregate(candidates, ["id"], *agg_exprs)))
        edges = checkpoint.update(_contract_edges(graph, edges, label_mappings[-1]))
        if edges.isEmpty():
            break

    labels = label_mappings.pop().select("id", "label")
    for label_mapping in reversed(label_mappings):
        joined = graph.attach_to_groups(
            label_mapping, "label", labels.toDF("id", "final"), "left"
        )
        labels = joined.selectExpr("id", "ifnull(final, label) AS label")
    return labels


def _contract_edges(
    graph: WordGraph, edges: DataFrame, label_mapping: DataFrame
) -> DataFrame:
    """Relabel both endpoints, then drop self-loops and duplicate edges."""
    relabelled = edges.selectExpr("a AS old_a", "b AS old_b")
    for endpoint in "ab":
        endpoint_labels = label_mapping.toDF("id", endpoint, f"degree_{endpoint}")
        relabelled = graph.attach_to_groups(
            relabelled, f"old_{endpoint}", endpoint_labels
        )
    return symmetrize_edges(relabelled.select(edges.columns)).filter("a < b").distinct()


def find_word_components(graph: WordGraph) -> DataFrame:
    """Return each word with its component's name (the first word in sort order) and size."""
    return graph.name_groups(label_components(graph, graph.edges)).selectExpr(
        "lang", "word", "group_name AS component", "group_size AS component_size"
    )


@query
def word_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components, which separate names and noise from the main vocabulary."""
    return find_word_components(WordGraph.of_corpus(Corpus(spark, data_dir)))
