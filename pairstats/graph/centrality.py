"""Weighted PageRank."""

from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.graph.network import WordGraph, symmetrize_edges
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_LANG
from pairstats.operators.skew import join_summary
from pairstats.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 5


def compute_pagerank(
    graph: WordGraph, num_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank for a fixed number of iterations; ``centrality`` sums to 1 per language."""
    teleport_probs = aggregate(graph.words, BY_LANG, "1 / count(*) AS uniform")
    vertices = join_summary(graph.words, teleport_probs, BY_LANG)
    directed_edges = symmetrize_edges(graph.edges.select("a", "b", "weight"))
    transitions = materialize(
        graph.attach(
            directed_edges, "a", vertices.select("id", "strength", "uniform")
        ).selectExpr("a", "b AS id", "weight / strength AS share", "uniform")
    )
    # Every vertex has a neighbour and so receives a contribution; no outer join is needed.
    update_sql = (
        f"(1 - {damping}D) * max(uniform) + {damping}D * sum(centrality * share)"
    )
    ranks = vertices.selectExpr("id", "uniform AS centrality")
    for iteration in range(1, num_iterations + 1):
        ranks = aggregate(
            graph.attach(transitions, "a", ranks), ["id"], f"{update_sql} AS centrality"
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            ranks = materialize(ranks)
    return graph.words.join(ranks, "id").drop("id")


@query
def word_graph_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each language's words by weighted PageRank in the association graph."""
    return compute_pagerank(WordGraph.of_corpus(Corpus(spark, data_dir)))
