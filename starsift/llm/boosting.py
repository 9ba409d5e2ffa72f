"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingOptions:
    """Hyperparameters for model size, learning rate and regularization."""

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    l2: float = 2.0
    # A split must exceed the gain that the best of many candidates would reach by chance on noisy labels.
    min_gain: float = 4.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of each array, in heap order: node ``n`` has children ``2n`` and ``2n + 1``.

    A sample goes right if its feature value exceeds the threshold. Nodes without a split have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample, traversing all trees at once, level by level."""
        tree_count, leaf_count = self.leaves.shape
        tree_ids = np.arange(tree_count)
        node_ids = np.ones((len(samples), tree_count), np.intp)
        for _ in range(leaf_count.bit_length() - 1):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + (values > self.thresholds[tree_ids, node_ids])
        return _sigmoid(
            self.prior + self.leaves[tree_ids, node_ids - leaf_count].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    options: BoostingOptions = BoostingOptions(),
) -> BoostedTrees:
    """Fit trees by minimizing logistic loss with Newton steps. With no samples, the model always predicts 0.5."""
    shape = (options.trees if len(samples) else 0, 1 << options.depth)
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    model = BoostedTrees(
        np.zeros(shape, np.intp), np.full(shape, np.inf), np.zeros(shape), prior
    )
    if not len(samples):
        return model

    bin_edges = [_compute_bin_edges(column, options.bins) for column in samples.T]
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    margins = np.full(len(samples), prior)
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        predictions = _sigmoid(margins)
        residuals, hessians = labels - predictions, predictions * (1 - predictions)
        node_ids = np.ones(len(samples), np.intp)
        for level_size in (1 << depth for depth in range(options.depth)):
            gains = _compute_split_gains(
                binned, node_ids - level_size, level_size, residuals, hessians, options
            )
            for node_id, node_gains in enumerate(gains, level_size):
                feature, split_bin = np.unravel_index(
                    node_gains.argmax(), node_gains.shape
                )
                if node_gains[feature, split_bin] > options.min_gain:
                    # Break ties with the middle threshold, which leaves the widest margin on both sides.
                    tied_bins = np.flatnonzero(
                        node_gains[feature] == node_gains[feature, split_bin]
                    )
                    features[node_id], thresholds[node_id] = (
                        feature,
                        bin_edges[feature][tied_bins[len(tied_bins) // 2]],
                    )
            node_ids = 2 * node_ids + (
                samples[np.arange(len(samples)), features[node_ids]]
                > thresholds[node_ids]
            )
        leaf_ids = node_ids - len(leaves)
        residual_sum, hessian_sum = (
            np.bincount(leaf_ids, weights, len(leaves))
            for weights in (residuals, hessians)
        )
        leaves[:] = options.learning_rate * residual_sum / (hessian_sum + options.l2)
        margins += leaves[leaf_ids]
    return model


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Place edges between distinct values: mostly at quantiles, plus the widest gaps to separate rare clusters."""
    values = np.unique(column)
    quantile_indices = (
        np.searchsorted(
            values,
            np.quantile(column, np.linspace(0, 1, num_bins - num_bins // 8 - 1)),
            "right",
        )
        - 1
    )
    gap_indices = np.argsort(-np.diff(values), kind="stable")[: num_bins // 8]
    lower_indices = np.union1d(
        quantile_indices[quantile_indices < len(values) - 1], gap_indices
    )
    return np.append(
        (values[lower_indices] + values[lower_indices + 1]) / 2,
        np.full(num_bins - len(lower_indices), np.inf),
    )


def _compute_split_gains(
    binned: np.ndarray,
    node_indices: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    options: BoostingOptions,
) -> np.ndarray:
    """Return the gain of every candidate split, indexed by node, feature and last bin of the left child."""
    histogram_indices = node_indices * options.bins + binned

    def compute_left_sums(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, weights, num_nodes * options.bins).reshape(
                num_nodes, -1
            )
            for indices in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + options.l2)

    left_residual = compute_left_sums(residuals)
    left_hessian = compute_left_sums(hessians)
    total_residual = left_residual[..., -1:]
    total_hessian = left_hessian[..., -1:]
    split_score = score_leaf(left_residual, left_hessian) + score_leaf(
        total_residual - left_residual, total_hessian - left_hessian
    )
    return split_score - score_leaf(total_residual, total_hessian)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
