"""Constant-time longest common extension queries, using a suffix tree and its Euler tour.

The common prefix length of two suffixes equals the string depth of their leaves' lowest common
ancestor. That ancestor is the shallowest node on the tour between the two leaves (Bender and
Farach-Colton 2000), so a sparse table of range minima can answer queries in bulk.
"""

import numpy as np

_TERMINATOR = -1


def build_suffix_tree(symbols: list[int]) -> tuple[list[dict[int, int]], list[int]]:
    """Return each internal node's children, keyed by first symbol, and depth (Ukkonen 1995).

    Symbols are non-negative integers. Node 0 is the root, and a suffix's leaf is ``~start``.
    """
    text = [*symbols, _TERMINATOR]
    children = [{}]
    depths = [0]
    starts = [0]
    suffix_links = [0]
    node = start = 0
    for end, symbol in enumerate(text):
        unlinked_node = None
        # Suffixes before ``start`` already have leaves; ``node`` is on the next suffix's path.
        while start <= end:
            length = end - start
            edge_symbol = text[start + depths[node]]
            child = children[node].get(edge_symbol)
            if child is not None and child > 0 and depths[child] <= length:
                node = child
                continue
            branch_node = node
            if depths[node] < length:
                child_start = starts[child] if child > 0 else ~child
                if text[child_start + length] == symbol:
                    break
                branch_node = children[node][edge_symbol] = len(children)
                children.append({text[child_start + length]: child})
                depths.append(length)
                starts.append(child_start)
                suffix_links.append(0)
            if unlinked_node:
                suffix_links[unlinked_node] = branch_node
            if symbol in children[branch_node]:
                break
            children[branch_node][symbol] = ~start
            unlinked_node = branch_node if branch_node != node else None
            node, start = suffix_links[node], start + 1
    return children, depths


def euler_tour(children: list[dict[int, int]]) -> np.ndarray:
    """Return the nodes in Euler tour order, visiting children in ascending symbol order."""
    tour, visited, stack = [], set(), [0]
    while stack:
        tour.append(node := stack.pop())
        if node >= 0 and node not in visited:
            visited.add(node)
            for _, child in sorted(children[node].items(), reverse=True):
                stack += (node, child)
    return np.array(tour, np.int32)


class LongestCommonExtensions:
    """Index for the longest common prefix of any two suffixes of a sequence.

    ``ranks`` holds each suffix's lexicographic rank, including the empty suffix at rank 0.
    """

    def __init__(self, symbols: list[int]):
        children, depths = build_suffix_tree(symbols)
        tour = euler_tour(children)
        leaf_indices = np.flatnonzero(tour < 0)
        self.ranks = np.argsort(~tour[leaf_indices])
        tour_depths = np.where(
            tour < 0, len(symbols), np.array(depths, np.int32)[tour.clip(0)]
        )
        # Sparse table: row k is the minimum tour depth from each leaf to the leaf 2 ** k after it.
        self._minima = np.zeros(
            (len(leaf_indices).bit_length(), len(leaf_indices)), np.int32
        )
        self._minima[0] = np.minimum.reduceat(tour_depths, leaf_indices)
        for level, row in enumerate(self._minima[:-1]):
            step = 1 << level
            self._minima[level + 1, :-step] = np.minimum(row[:-step], row[step:])

    def lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the common prefix length for each pair of distinct suffix start positions."""
        low, high = np.sort([self.ranks[left], self.ranks[right]], axis=0)
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )
