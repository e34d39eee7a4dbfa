"""Brute-force Python reference implementations of the core computations, for small inputs."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np


def g_squared(c12: float, c1: float, c2: float, n: float) -> float:
    """Compute the log-likelihood ratio of a 2x2 contingency table."""
    cells = [
        (c12, c1, c2),
        (c1 - c12, c1, n - c2),
        (c2 - c12, n - c1, c2),
        (n - c1 - c2 + c12, n - c1, n - c2),
    ]
    return 2 * sum(
        observed * math.log(observed * n / (row * col))
        for observed, row, col in cells
        if observed > 0
    )


def decade_counts(rows: Iterable[Sequence]) -> dict[tuple, Counter]:
    """Aggregate ``(lang, w1, w2, year, count)`` tuples into pair counts by language and decade."""
    decades = defaultdict(Counter)
    for lang, w1, w2, year, count in rows:
        decades[lang, year // 10 * 10][w1, w2] += count
    return decades


def score_all_pairs(counts: Mapping[tuple, int]) -> dict[tuple, float]:
    """Compute the log-likelihood ratio of every pair in one group."""
    w1_totals = Counter()
    w2_totals = Counter()
    n = sum(counts.values())
    for (w1, w2), count in counts.items():
        w1_totals[w1] += count
        w2_totals[w2] += count
    return {
        (w1, w2): g_squared(c, w1_totals[w1], w2_totals[w2], n)
        for (w1, w2), c in counts.items()
    }


def get_top_pairs(counts: Mapping[tuple, int], k: int = 100) -> list[tuple]:
    """Return ``(rank, w1, w2, score)`` for the top k pairs in one group."""
    ordered = sorted(
        score_all_pairs(counts).items(), key=lambda item: (-round(item[1], 6), item[0])
    )
    return [(rank, *pair, score) for rank, (pair, score) in enumerate(ordered[:k], 1)]


def top_lists(rows: Iterable[Sequence], k: int = 100) -> list[tuple]:
    """Return ``(lang, decade, rank, w1, w2, score)`` for the top k pairs per language and decade."""
    groups = decade_counts(rows).items()
    return [
        (*group, *entry)
        for group, counts in groups
        for entry in get_top_pairs(counts, k)
    ]


def roc_auc(samples: Iterable[tuple[float, bool]]) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative, with ties as half."""
    samples = list(samples)
    positives, negatives = (
        np.array([s for s, label in samples if label == target])
        for target in (True, False)
    )
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)


def find_significant_pairs(scores: Mapping[tuple, float], fdr: float) -> list[tuple]:
    """Return the pairs that are significant under the Benjamini-Hochberg procedure."""
    p_values = {
        pair: math.erfc(math.sqrt(max(score, 0) / 2)) for pair, score in scores.items()
    }
    passing = [
        p
        for i, p in enumerate(sorted(p_values.values()), 1)
        if p <= fdr * i / len(p_values)
    ]
    return [pair for pair in p_values if passing and p_values[pair] <= passing[-1]]


# A graph maps (language, word, word) edges to weights. A node is a (language, word) tuple.
Edges = Mapping[tuple[str, str, str], float]


def build_adjacency_map(edges: Edges) -> dict[tuple, dict[tuple, float]]:
    """Map each node to its neighbours and their edge weights."""
    adjacency = defaultdict(dict)
    for (lang, a, b), weight in edges.items():
        adjacency[lang, a][lang, b] = adjacency[lang, b][lang, a] = weight
    return dict(adjacency)


def find_connected_components(edges: Edges) -> dict[tuple, str]:
    """Label each node with the lexicographically smallest word in its connected component."""
    adjacency, labels = build_adjacency_map(edges), {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = start[1]
                stack += adjacency[node]
    return labels


def peel_cores(edges: Edges) -> list[tuple]:
    """Compute each node's degree and k-core number by removing the lowest-degree nodes first."""
    adjacency = build_adjacency_map(edges)
    remaining = {node: set(neighbours) for node, neighbours in adjacency.items()}
    cores, core_number = [], 0
    while remaining:
        core_number = max(core_number, min(map(len, remaining.values())))
        for node in [
            node
            for node, neighbours in remaining.items()
            if len(neighbours) <= core_number
        ]:
            cores.append((*node, len(adjacency[node]), core_number))
            for neighbour in remaining.pop(node):
                remaining[neighbour].remove(node)
    return cores


def match_one_by_one(edges: Edges) -> list[tuple]:
    """Return the edges and weights of a greedy matching, built in descending weight order."""
    matching, matched_nodes = [], set()
    for lang, a, b in sorted(edges, key=lambda edge: (-round(edges[edge], 6), edge)):
        if matched_nodes.isdisjoint({(lang, a), (lang, b)}):
            matched_nodes |= {(lang, a), (lang, b)}
            matching.append((lang, a, b, edges[lang, a, b]))
    return matching


def get_max_weight_edges(edges: Edges) -> Edges:
    """Return each node's maximum-weight edge, with its weight set to 1."""
    return {
        (
            *node,
            min(neighbours, key=lambda neighbour: (-neighbours[neighbour], neighbour))[
                1
            ],
        ): 1
        for node, neighbours in build_adjacency_map(edges).items()
    }


def get_intra_group_edges(edges: Edges, groups: Mapping[tuple, str]) -> Edges:
    """Return the edges whose endpoints are in the same group, with their weights set to 1."""
    return {
        (lang, a, b): 1 for lang, a, b in edges if groups[lang, a] == groups[lang, b]
    }


def modularity(
    edges: Edges, groups: Mapping[tuple, str], lang: str
) -> tuple[float, float]:
    """Return the modularity of a language's groups and the maximum gain from merging two."""
    group_pair_weights = Counter()
    strengths = Counter()
    for (edge_lang, a, b), weight in edges.items():
        if edge_lang == lang:
            group_pair_weights[
                tuple(sorted([groups[lang, a], groups[lang, b]]))
            ] += weight
            strengths[groups[lang, a]] += weight
            strengths[groups[lang, b]] += weight
    total = group_pair_weights.total()
    score = sum(
        group_pair_weights[g, g] / total - (s / 2 / total) ** 2
        for g, s in strengths.items()
    )
    gains = [
        weight / total - strengths[a] * strengths[b] / 2 / total**2
        for (a, b), weight in group_pair_weights.items()
        if a != b
    ]
    return score, max(gains, default=0)
