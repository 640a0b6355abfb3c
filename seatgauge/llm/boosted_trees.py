"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

MAX_BINS = 255
LEAF_L2_PENALTY = 1.0
MIN_GAIN = 0.5
NEWTON_STEPS = 40


def logistic(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, default: Sequence[float]
) -> tuple[float, ...]:
    """Fit a logistic regression with bounded Newton steps, L2-regularizing the weights towards ``default``."""
    weights = np.array(default)
    for _ in range(NEWTON_STEPS):
        probs = logistic(features @ weights)
        gradient = features.T @ (labels - probs) - (weights - default)
        step = np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features + np.eye(len(weights)),
            gradient,
        )
        weights += step / max(np.abs(step).max(), 1)
    return tuple(weights.tolist())


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as parallel arrays indexed by node.

    At each node, a row goes to ``left`` if its ``feature`` is at most the ``threshold``, and to ``left + 1``
    otherwise. A leaf has an infinite threshold and is its own left child, so all rows can take ``depth`` steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    prior: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each feature row."""
        return logistic(self.margin(rows))

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Return the positive-class log-odds for each feature row. Traversal is vectorized over rows and trees."""
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(rows, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
        return self.prior + self.value[nodes].sum(axis=1)

    def margin_sql(self, features: str) -> str:
        """Return ``margin`` as a Spark SQL expression over an array of features."""

        def node_to_sql(node: int) -> str:
            if (left := self.left[node]) == node:
                return f"{float(self.value[node])!r}D"
            condition = (
                f"{features}[{self.feature[node]}] <= {float(self.threshold[node])!r}D"
            )
            return f"if({condition}, {node_to_sql(left)}, {node_to_sql(left + 1)})"

        return " + ".join([f"{self.prior!r}D", *map(node_to_sql, self.roots)])


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.3,
) -> Forest:
    """Fit trees to the logistic loss with Newton boosting.

    ``directions`` sets each feature's monotonic constraint on the probability: 1 for non-decreasing, -1 for
    non-increasing and 0 for none. With no training rows, the probability is 0.5.
    """
    builder = _TreeBuilder(rows, np.asarray(directions), learning_rate)
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins, roots = np.full(len(labels), prior), []
    for _ in range(trees):
        probs = logistic(margins)
        roots.append(len(builder.nodes))
        margins += builder.add_tree(labels - probs, probs * (1 - probs), depth)
    return Forest(*map(np.array, zip(*builder.nodes)), np.array(roots), depth, prior)


class _TreeBuilder:
    """Builds trees from histograms of binned features.

    A split on a constrained feature must order its child values, and their midpoint then bounds every leaf below them.
    """

    def __init__(
        self, rows: np.ndarray, directions: np.ndarray, learning_rate: float
    ) -> None:
        self.nodes: list[tuple[int, float, int, float] | None] = []
        self._directions = directions
        self._rate = learning_rate
        self._edges = [_bin_edges(column) for column in rows.T]
        self._bins = np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self._edges, rows.T)
            ]
        )

    def add_tree(
        self, gradients: np.ndarray, hessians: np.ndarray, depth: int
    ) -> np.ndarray:
        """Append one tree's nodes and return its prediction for each training row."""
        predictions = np.zeros(len(gradients))
        stack = [(len(self.nodes), np.arange(len(gradients)), depth, (-np.inf, np.inf))]
        self.nodes.append(None)
        while stack:
            node, row_indices, remaining_depth, bounds = stack.pop()
            grad = gradients[row_indices]
            hess = hessians[row_indices]
            split = (
                self._best_split(row_indices, grad, hess, bounds)
                if remaining_depth
                else None
            )
            if split is None:
                predictions[row_indices] = value = (
                    self._rate * _bounded_newton_step(grad.sum(), hess.sum(), bounds)[0]
                )
                self.nodes[node] = (0, np.inf, node, value)
                continue
            feature, edge, midpoint = split
            bounds_by_direction = {
                0: (bounds, bounds),
                1: ((bounds[0], midpoint), (midpoint, bounds[1])),
            }
            bounds_by_direction[-1] = bounds_by_direction[1][::-1]
            left_mask = self._bins[feature, row_indices] <= edge
            self.nodes[node] = (
                feature,
                self._edges[feature][edge],
                len(self.nodes),
                0.0,
            )
            for mask, child_bounds in zip(
                (left_mask, ~left_mask), bounds_by_direction[self._directions[feature]]
            ):
                stack.append(
                    (
                        len(self.nodes),
                        row_indices[mask],
                        remaining_depth - 1,
                        child_bounds,
                    )
                )
                self.nodes.append(None)
        return predictions

    def _best_split(
        self,
        row_indices: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        bounds: tuple[float, float],
    ) -> tuple[int, int, float] | None:
        """Return the feature and bin edge with the highest gain, and the midpoint of the two child values."""
        cum_grad, cum_hess = (
            np.cumsum(
                [
                    np.bincount(bins, weights, MAX_BINS + 1)
                    for bins in self._bins[:, row_indices]
                ],
                axis=1,
            )
            for weights in (gradients, hessians)
        )
        left, left_gain = _bounded_newton_step(cum_grad, cum_hess, bounds)
        right, right_gain = _bounded_newton_step(
            cum_grad[:, -1:] - cum_grad, cum_hess[:, -1:] - cum_hess, bounds
        )
        gains = np.where(
            self._directions[:, None] * (right - left) >= 0,
            left_gain + right_gain - left_gain[:, -1:],
            0,
        )
        if gains.max() < MIN_GAIN:
            return None
        feature = int(gains.max(axis=1).argmax())
        # Edges with no rows between them tie on gain. Pick the middle one to leave room on both sides.
        tied_edges = np.flatnonzero(gains[feature] == gains[feature].max())
        edge = int(tied_edges[len(tied_edges) // 2])
        return feature, edge, (left[feature, edge] + right[feature, edge]) / 2


def _bounded_newton_step(
    grad_sum: np.ndarray, hess_sum: np.ndarray, bounds: tuple[float, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within ``bounds`` and its loss reduction, given gradient and Hessian sums."""
    value = np.clip(grad_sum / (hess_sum + LEAF_L2_PENALTY), *bounds)
    return value, value * (grad_sum - value * (hess_sum + LEAF_L2_PENALTY) / 2)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, taken at evenly spaced ranks and at the widest gaps."""
    distinct = np.unique(values)
    gaps = np.arange(max(len(distinct) - 1, 0))
    widest = np.argsort(-np.diff(distinct), kind="stable")[: MAX_BINS // 4]
    selected = np.union1d(gaps[:: len(gaps) // (MAX_BINS - len(widest)) + 1], widest)
    return (distinct[selected] + distinct[selected + 1]) / 2
