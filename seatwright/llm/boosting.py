"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from seatwright.llm.arrays import logistic

_BINS = 64
_L2_REGULARIZATION = 1.0
_MIN_LEAF_HESSIAN = 0.5


class Forest(NamedTuple):
    """A tree ensemble stored as parallel arrays indexed by node.

    Node ``n`` routes a row to ``left[n]``, or to ``left[n] + 1`` if its value for ``feature[n]`` exceeds
    ``threshold[n]``. Leaves point to themselves, so traversal is vectorized over all rows and trees, one level per step.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return logistic(self.bias + self.value[nodes].sum(axis=1))


class _Split(NamedTuple):
    feature: int
    last_left_bin: int
    middle: float


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    num_trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.2,
) -> Forest:
    """Fit a forest using histogram-based Newton boosting.

    Predictions are non-decreasing in features whose constraint is 1 and non-increasing in those whose constraint is
    -1. Splits that violate a constraint are rejected, and the midpoint of a constrained split's child values bounds
    all leaf values in its subtrees.
    """
    constraints = np.asarray(constraints)
    thresholds = [_bin_thresholds(values) for values in features.T]
    bins = np.array(
        [
            np.searchsorted(edges, values)
            for edges, values in zip(thresholds, features.T)
        ],
        np.uint8,
    )
    bias = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    margin = np.full(len(labels), bias)
    nodes, roots = [], []
    for _ in range(num_trees):
        probabilities = logistic(margin)
        neg_grad = labels - probabilities
        hess = probabilities * (1 - probabilities)
        roots.append(len(nodes))
        nodes.append(None)
        stack = [(roots[-1], np.arange(len(labels)), max_depth, (-math.inf, math.inf))]
        while stack:
            node, indices, remaining_depth, bounds = stack.pop()
            split = remaining_depth and _find_best_split(
                bins[:, indices], neg_grad[indices], hess[indices], constraints, bounds
            )
            if not split:
                value = (
                    learning_rate
                    * _leaf_value_and_gain(
                        neg_grad[indices].sum(), hess[indices].sum(), bounds
                    )[0]
                )
                margin[indices] += value
                nodes[node] = (0, math.inf, node, value)
                continue
            nodes[node] = (
                split.feature,
                thresholds[split.feature][split.last_left_bin],
                len(nodes),
                0.0,
            )
            left_mask = bins[split.feature, indices] <= split.last_left_bin
            constraint = constraints[split.feature]
            split_bounds = (
                [(bounds[0], split.middle), (split.middle, bounds[1])][::constraint]
                if constraint
                else [bounds, bounds]
            )
            for child_indices, child_bounds in zip(
                (indices[left_mask], indices[~left_mask]), split_bounds
            ):
                stack.append(
                    (len(nodes), child_indices, remaining_depth - 1, child_bounds)
                )
                nodes.append(None)
    return Forest(*map(np.array, zip(*nodes)), np.array(roots), max_depth, bias)


def _bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between consecutive distinct values, subsampled to fewer than ``_BINS`` thresholds."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    return midpoints[:: len(midpoints) // (_BINS - 1) + 1]


def _leaf_value_and_gain(
    neg_grad: np.ndarray, hess: np.ndarray, bounds: tuple[float, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
    value = np.clip(neg_grad / (hess + _L2_REGULARIZATION), *bounds)
    return value, neg_grad * value - (hess + _L2_REGULARIZATION) * value**2 / 2


def _find_best_split(
    bins: np.ndarray,
    neg_grad: np.ndarray,
    hess: np.ndarray,
    constraints: np.ndarray,
    bounds: tuple[float, float],
) -> _Split | None:
    left_neg_grad, left_hess = (
        np.array(
            [np.bincount(feature_bins, weights, _BINS) for feature_bins in bins]
        ).cumsum(axis=1)
        for weights in (neg_grad, hess)
    )
    right_hess = hess.sum() - left_hess
    left_value, left_gain = _leaf_value_and_gain(left_neg_grad, left_hess, bounds)
    right_value, right_gain = _leaf_value_and_gain(
        neg_grad.sum() - left_neg_grad, right_hess, bounds
    )
    is_valid = np.minimum(left_hess, right_hess) >= _MIN_LEAF_HESSIAN
    is_valid &= constraints[:, None] * (right_value - left_value) >= 0
    gain = np.where(
        is_valid,
        left_gain
        + right_gain
        - _leaf_value_and_gain(neg_grad.sum(), hess.sum(), bounds)[1],
        0,
    )
    best = np.unravel_index(gain.argmax(), gain.shape)
    return (
        _Split(*map(int, best), (left_value[best] + right_value[best]) / 2)
        if gain[best] > 1e-6
        else None
    )
