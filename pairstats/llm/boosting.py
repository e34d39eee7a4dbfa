"""Gradient-boosted binary classification trees with monotonic constraints, stored as arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_L2_PENALTY = 1.0
_MIN_LEAF_ROWS = 3
_MIN_GAIN = 0.5


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with the nodes of all trees stored in flat, parallel arrays.

    A row moves from a node to ``child``, or to ``child + 1`` if its ``feature`` value exceeds the
    ``threshold``. A leaf is its own child and has an infinite threshold.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, vectorized over all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.child[nodes] + (feature_values > self.threshold[nodes])
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return quantile bin thresholds, each placed midway to the next distinct value."""
    distinct = np.unique(values)
    if len(distinct) > _NUM_BINS:
        quantiles = np.quantile(
            values, np.arange(1, _NUM_BINS) / _NUM_BINS, method="lower"
        )
        lower_indices = np.unique(
            np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
        )
    else:
        lower_indices = np.arange(len(distinct) - 1)
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _find_best_split(
    bins: np.ndarray,
    grad_stats: np.ndarray,
    constraints: np.ndarray,
    lower: float,
    upper: float,
) -> tuple[float, tuple[int, int, float] | None]:
    """Return a node's value and its best split, which is ``None`` if the gain is too small.

    A split is a tuple of feature, bin and the midpoint of the two child values. ``grad_stats``
    holds each row's gradient, Hessian and a count of 1. Values are clipped to ``[lower, upper]``,
    and a split must satisfy its feature's monotonic constraint.
    """

    def compute_value_and_gain(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        value = np.clip(-sums[0] / (sums[1] + _L2_PENALTY), lower, upper)
        return value, -value * (sums[0] + (sums[1] + _L2_PENALTY) * value / 2)

    histograms = [
        [np.bincount(column, stat, _NUM_BINS) for column in bins.T]
        for stat in grad_stats
    ]
    left = np.cumsum(histograms, axis=2)
    right = left[:, :, -1:] - left
    (left_value, left_gain), (right_value, right_gain) = compute_value_and_gain(
        left
    ), compute_value_and_gain(right)
    node_value, node_gain = compute_value_and_gain(grad_stats.sum(axis=1))
    is_valid = constraints[:, None] * (right_value - left_value) >= 0
    is_valid &= np.minimum(left[2], right[2]) >= _MIN_LEAF_ROWS
    gains = np.where(is_valid, left_gain + right_gain - node_gain, 0)
    best = np.unravel_index(gains.argmax(), gains.shape)
    if gains[best] < _MIN_GAIN:
        return node_value, None
    return node_value, (*best, (left_value[best] + right_value[best]) / 2)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    max_trees: int = 100,
    depth: int = 3,
    learning_rate: float = 0.2,
) -> Forest:
    """Fit up to ``max_trees`` trees on logistic loss, stopping early if no split has enough gain.

    A constraint of 1 or -1 makes the prediction non-decreasing or non-increasing in that feature.
    After a split on a constrained feature, both subtrees are bounded by the midpoint of the child
    values, which enforces the constraint globally. With no training rows, every prediction is 0.5.
    """
    constraints = np.asarray(constraints)
    thresholds = [_compute_bin_thresholds(column) for column in features.T]
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(thresholds, features.T)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), bias)
    roots, nodes = [], []
    for _ in range(max_trees):
        probs = _sigmoid(margins)
        grad_stats = np.stack(
            [probs - labels, probs * (1 - probs), np.ones(len(labels))]
        )
        roots.append(len(nodes))
        queue = [(np.arange(len(labels)), 0, -np.inf, np.inf)]
        for rows, level, lower, upper in queue:
            value, split = _find_best_split(
                bins[rows], grad_stats[:, rows], constraints, lower, upper
            )
            if split is None or level == depth:
                margins[rows] += learning_rate * value
                nodes.append((0, np.inf, len(nodes), learning_rate * value))
                continue
            feature, split_bin, midpoint = split
            nodes.append(
                (feature, thresholds[feature][split_bin], roots[-1] + len(queue), 0.0)
            )
            constraint = constraints[feature]
            goes_left = bins[rows, feature] <= split_bin
            split_bounds = [(lower, midpoint), (midpoint, upper)]
            child_bounds = (
                split_bounds[::constraint] if constraint else [(lower, upper)] * 2
            )
            queue.append((rows[goes_left], level + 1, *child_bounds[0]))
            queue.append((rows[~goes_left], level + 1, *child_bounds[1]))
        if len(queue) == 1:
            break
    return Forest(bias, depth, np.array(roots), *map(np.array, zip(*nodes)))
