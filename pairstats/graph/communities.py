"""Community detection on the word graph by greedy modularity maximization.

Let W be the total edge weight of a language. Merging two communities with strengths Sa and Sb,
connected by weight w, increases modularity by (w - Sa*Sb/2W) / W. Only merges with a positive gain
are applied, so communities stay connected and modularity never decreases.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.graph.components import label_components
from pairstats.graph.network import WordGraph, symmetrize_edges
from pairstats.operators.columns import aggregate
from pairstats.operators.convergence import Convergence
from pairstats.operators.counts import BY_LANG
from pairstats.operators.skew import join_summary
from pairstats.sources.scratch import LoopCheckpoint, new_output_path

MIN_GAIN = 0.001


def modularity_convergence() -> Convergence:
    """Return a criterion that stops once an iteration gains at most :data:`MIN_GAIN` modularity."""
    return Convergence("modularity", MIN_GAIN)


def find_communities(
    graph: WordGraph, progress: Convergence | None = None
) -> DataFrame:
    """Assign each word a ``community``, named after the first of its words in sort order.

    Initial communities are the connected components formed by each word's heaviest edge. Each
    iteration then merges eligible communities into a stronger neighbour in parallel, until
    modularity converges. Finally, large communities are merged until no remaining merge would gain
    more than :data:`MIN_GAIN`.
    """
    progress = progress or modularity_convergence()
    edge_checkpoint, label_checkpoint, proposal_checkpoint, merge_checkpoint = (
        LoopCheckpoint() for _ in range(4)
    )
    totals = aggregate(graph.words, BY_LANG, "sum(strength) AS twice_total")
    merges = labels = label_components(graph, _find_heaviest_edges(graph))
    edges = join_summary(
        symmetrize_edges(graph.edges.select("lang", "a", "b", "weight")),
        totals,
        BY_LANG,
    )
    converged = False
    while not converged:
        edges = edge_checkpoint.update(_aggregate_links(graph, edges, merges))
        cross_edges = _with_strengths(graph, edges).where("a != b")
        if converged := progress.has_settled(_compute_modularity(edges)):
            merges = merge_checkpoint.update(
                _merge_large_communities(cross_edges, MIN_GAIN)
            )
        else:
            merges = merge_checkpoint.update(
                _accept_merges(
                    graph, proposal_checkpoint.update(_propose_merges(cross_edges))
                )
            )
        labels = label_checkpoint.update(_relabel(graph, labels, "label", merges))
    return graph.name_groups(labels).selectExpr(
        "lang", "word", "group_name AS community"
    )


def _compute_modularity(edges: DataFrame) -> dict[str, float]:
    internal_share = "sum(if(a = b, weight, 0) / twice_total)"
    total_share = "sum(weight / twice_total)"
    contributions = aggregate(
        edges, ["lang", "a"], f"{internal_share} - pow({total_share}, 2) AS part"
    )
    return dict(aggregate(contributions, BY_LANG, "sum(part)").collect())


def _find_heaviest_edges(graph: WordGraph) -> DataFrame:
    heaviest_expr = "min(struct(-weight, b, degree_b)) AS heaviest"
    heaviest_edges = aggregate(
        symmetrize_edges(graph.edges), ["a", "degree_a"], heaviest_expr
    )
    return heaviest_edges.select("a", "degree_a", "heaviest.b", "heaviest.degree_b")


def _relabel(
    graph: WordGraph, df: DataFrame, column: str, merges: DataFrame
) -> DataFrame:
    joined = graph.attach_to_groups(df, column, merges.toDF("id", "moved_to"), "left")
    return joined.withColumn(column, expr(f"ifnull(moved_to, {column})")).select(
        df.columns
    )


def _aggregate_links(
    graph: WordGraph, edges: DataFrame, merges: DataFrame
) -> DataFrame:
    """Apply the merges and sum edge weights per community pair, keeping self-loops."""
    for endpoint in "ab":
        edges = _relabel(graph, edges, endpoint, merges)
    agg_exprs = ("sum(weight) AS weight", "max(twice_total) AS twice_total")
    return aggregate(edges, ["lang", "a", "b"], *agg_exprs)


def _with_strengths(graph: WordGraph, edges: DataFrame) -> DataFrame:
    strengths = aggregate(edges, ["a"], "sum(weight) AS strength")
    for endpoint in "ab":
        edges = graph.attach_to_groups(
            edges, endpoint, strengths.toDF("id", f"strength_{endpoint}")
        )
    return edges


def _propose_merges(edges: DataFrame) -> DataFrame:
    """Propose merging each community into the stronger neighbour with the highest positive gain.

    ``room`` is how much the target's strength can grow before the gain drops to zero.
    """
    candidates = edges.selectExpr(
        "*", "weight - strength_a * strength_b / twice_total AS gain"
    ).where(
        "gain > 0 AND (strength_a < strength_b OR strength_a = strength_b AND a < b)"
    )
    headroom_expr = "weight * twice_total / strength_a - strength_b AS room"
    proposals = aggregate(
        candidates, ["a"], f"max(struct(gain, b, strength_a, {headroom_expr})) AS best"
    )
    return proposals.select("a", "best.*")


def _accept_merges(graph: WordGraph, proposals: DataFrame) -> DataFrame:
    """Return the merge proposals that can safely be applied in parallel.

    A community that is the target of a proposal does not move. A proposal is accepted only if its
    gain stays positive even when all other proposals for the same target are applied first.
    """
    incoming_strengths = aggregate(proposals, ["b"], "sum(strength_a) AS queue").toDF(
        "id", "queue"
    )
    eligible = graph.attach_to_groups(proposals, "a", incoming_strengths, "left_anti")
    joined = graph.attach_to_groups(eligible, "b", incoming_strengths)
    return joined.where("queue - strength_a < room").select("a", "b")


def _merge_large_communities(edges: DataFrame, min_gain: float) -> DataFrame:
    """Greedily merge the large communities of each language, highest gain first.

    A merge can gain ``min_gain`` only if both communities have that share of the total weight. At
    most 2 / ``min_gain`` communities qualify, so their edges fit in one task for any graph size.
    """

    def merge_greedily(pdf: pd.DataFrame) -> pd.DataFrame:
        ids, first_rows, row_indices = np.unique(
            pdf["a"], return_index=True, return_inverse=True
        )
        strengths = pdf["strength_a"].to_numpy()[first_rows]
        gains = -np.outer(strengths, strengths) / pdf["twice_total"].iloc[0]
        gains[row_indices, np.searchsorted(ids, pdf["b"])] += pdf["weight"].to_numpy()
        np.fill_diagonal(gains, -np.inf)
        labels = ids.copy()
        while True:
            target, source = np.unravel_index(gains.argmax(), gains.shape)
            if gains[target, source] <= 0:
                return pd.DataFrame({"id": ids, "label": labels})
            # Gains are additive: a merged community's gains are the sum of those of its parts.
            gains[target] = gains[:, target] = gains[target] + gains[source]
            gains[source] = gains[:, source] = -np.inf
            labels[labels == ids[source]] = ids[target]

    candidate_edges = edges.where(
        f"least(strength_a, strength_b) >= {min_gain / 2}D * twice_total"
    )
    return candidate_edges.groupBy("lang").applyInPandas(
        merge_greedily, "id bigint, label bigint"
    )


@query
def word_graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the association network into communities of topically related words."""
    progress = modularity_convergence()
    communities = find_communities(
        WordGraph.of_corpus(Corpus(spark, data_dir)), progress
    )
    progress.report(spark, new_output_path(spark, "communities"))
    return communities
