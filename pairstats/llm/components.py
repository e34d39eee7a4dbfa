"""Connected components of a graph with integer node ids, using iterative contraction."""

from itertools import count

from pyspark.sql import DataFrame

from pairstats.operators.columns import aggregate
from pairstats.operators.skew import salted_join
from pairstats.sources.scratch import LoopCheckpoint, materialize

_STEPS_PER_ORDERING = 3


def node_priority_sql(node: str, step: int = 0) -> str:
    """Return SQL for a node's pseudorandom priority, where the lowest value comes first.

    A star centered on its first node contracts in a single step.
    """
    return f"xxhash64({node}, {step // _STEPS_PER_ORDERING})"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``id`` and ``component`` of every node in an edge list of ``a`` and ``b``.

    In each step, every node is labeled with the first node by priority among itself and its
    neighbors, and nodes with the same label are merged. Priorities are reseeded periodically, so
    the number of steps is logarithmic in the component size.
    """
    checkpoint, label_mappings = LoopCheckpoint(), []
    for step in count():
        candidate_labels = edges.selectExpr(
            "explode(array(a, b)) AS id",
            f"if({node_priority_sql('a', step)} < {node_priority_sql('b', step)}, a, b) AS name",
        )
        component_sql = f"min_by(name, {node_priority_sql('name', step)}) AS component"
        nodes = materialize(
            aggregate(candidate_labels, ["id"], component_sql, "count(*) AS key_rows")
        )
        label_mappings.append(nodes.drop("key_rows"))
        for endpoint in "ab":
            endpoint_labels = nodes.toDF(endpoint, f"new_{endpoint}", "key_rows")
            edges = salted_join(
                edges,
                endpoint_labels.drop("key_rows"),
                [endpoint],
                key_sizes=endpoint_labels,
            )
        relabeled_edges = edges.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = checkpoint.update(relabeled_edges.filter("a < b").distinct())
        if edges.isEmpty():
            break

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        component_sizes = aggregate(mapping, ["component"], "count(*) AS key_rows")
        final_labels = labels.toDF("component", "final")
        joined = salted_join(
            mapping, final_labels, ["component"], "left", component_sizes
        )
        labels = joined.selectExpr("id", "ifnull(final, component) AS component")
    return labels
