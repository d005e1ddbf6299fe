"""Histogram-based gradient-boosted trees for binary classification.

Features are discretised into quantile bins once. Each tree then grows level by level: gradients are aggregated
into per-node histograms, and cumulative sums over the bins give the gain of every candidate split.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    trees: int = 120
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    ridge: float = 1.0
    min_leaf_rows: int = 2
    # Fraction of features sampled per tree, so the model does not rely on a single strong feature.
    feature_share: float = 0.5


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, flattened into arrays with one row per tree.

    Node n routes a row to node 2n + 2 if its feature exceeds the threshold, otherwise to node 2n + 1. A node that
    does not split has an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        prior: float,
        settings: BoostingSettings,
    ) -> Self:
        """Fit the trees by minimising logistic loss. The `prior` probability has the weight of one labelled row."""
        edges = _compute_bin_edges(values, settings.bins)
        binned = np.array(
            [
                np.searchsorted(feature_edges, column)
                for feature_edges, column in zip(edges, values.T)
            ]
        )
        positive_rate = (labels.sum() + prior) / (len(labels) + 1)
        bias = float(np.log(positive_rate / (1 - positive_rate)))

        margins = np.full(len(labels), bias)
        trees = []
        rng = np.random.default_rng(0)
        for _ in range(settings.trees):
            sampled_features = rng.permutation(len(edges))[
                : max(1, round(settings.feature_share * len(edges)))
            ]
            predicted = _sigmoid(margins)
            gradients, hessians = predicted - labels, predicted * (1 - predicted)
            features, bins, leaf_indices = _grow_tree(
                binned[sampled_features], gradients, hessians, settings
            )
            grad_sums, hess_sums = (
                np.bincount(leaf_indices, weights, 2**settings.depth)
                for weights in (gradients, hessians)
            )
            leaves = -settings.learning_rate * grad_sums / (hess_sums + settings.ridge)
            margins += leaves[leaf_indices]
            trees.append(
                (
                    sampled_features[features],
                    edges[sampled_features[features], bins],
                    leaves,
                )
            )
        return cls(bias, *map(np.array, zip(*trees)))

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities with a level-wise traversal vectorised over all rows and trees."""
        tree_count, internal_node_count = self.features.shape
        trees = np.arange(tree_count)
        rows = np.arange(len(values))[:, None]
        nodes = np.zeros((len(values), tree_count), np.intp)
        for _ in range(internal_node_count.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    values[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return _sigmoid(
            self.bias + self.leaves[trees, nodes - internal_node_count].sum(axis=1)
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Compute upper bin edges per feature, midway between a quantile and the next value. Unused edges are infinite."""
    edges = np.full((values.shape[1], bins), np.inf)
    for feature_edges, column in zip(edges, np.sort(values, axis=0).T):
        step = len(column) // bins + 1
        quantiles = np.unique(column[step - 1 :: step])
        next_values = np.append(column, np.inf)[
            np.searchsorted(column, quantiles, side="right")
        ]
        feature_edges[: len(quantiles)] = (quantiles + next_values) / 2
    return edges


def _grow_tree(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree. Return each internal node's split feature and last left bin, and each row's leaf index."""
    rows, nodes = np.arange(len(gradients)), np.zeros(len(gradients), np.intp)
    tree_features, tree_bins = [], []
    for level in range(settings.depth):
        gains = np.hstack(
            [
                _compute_split_gains(
                    nodes, column, gradients, hessians, 2**level, settings
                )
                for column in binned
            ]
        )
        features, bins = np.divmod(gains.argmax(axis=1), settings.bins)
        bins[gains.max(axis=1) <= 0] = settings.bins - 1
        nodes = 2 * nodes + (binned[features[nodes], rows] > bins[nodes])
        tree_features.append(features)
        tree_bins.append(bins)
    return np.concatenate(tree_features), np.concatenate(tree_bins), nodes


def _compute_split_gains(
    nodes: np.ndarray,
    column: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    node_count: int,
    settings: BoostingSettings,
) -> np.ndarray:
    """Compute the loss reduction from splitting each node after each bin of one feature."""
    flat_bins = nodes * settings.bins + column
    histograms = [
        np.bincount(flat_bins, weights, node_count * settings.bins)
        for weights in (gradients, hessians, None)
    ]
    left = np.reshape(histograms, (3, node_count, settings.bins)).cumsum(axis=2)
    parent = left[:, :, -1:]
    right = parent - left
    left_score, right_score, parent_score = (
        sums[0] ** 2 / (sums[1] + settings.ridge) for sums in (left, right, parent)
    )
    return np.where(
        np.minimum(left[2], right[2]) >= settings.min_leaf_rows,
        left_score + right_score - parent_score,
        0,
    )
