"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. ``penalty`` is the L2 penalty on leaf values; ``min_weight`` is the minimum hessian sum per leaf."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.1
    bins: int = 64
    penalty: float = 1.0
    min_weight: float = 0.5
    min_gain: float = 1.0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins. Edges are midpoints between distinct values; unused ones are infinite."""
    distinct = np.append(np.unique(values), np.inf)
    cuts = np.unique(
        np.searchsorted(
            distinct,
            np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower"),
        )
    )
    return np.pad(
        (distinct[cuts] + distinct[cuts + 1]) / 2,
        (0, num_bins - len(cuts)),
        constant_values=np.inf,
    )


def _best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and last left bin for each node in a level. If no split qualifies, all bins go left."""
    histogram_indices = node_ids * params.bins + binned

    def compute_left_sums(values: np.ndarray) -> np.ndarray:
        histograms = np.stack(
            [
                np.bincount(indices, values, num_nodes * params.bins)
                for indices in histogram_indices
            ]
        )
        return (
            histograms.reshape(len(binned), num_nodes, -1).swapaxes(0, 1).cumsum(axis=2)
        )

    def score_leaf(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + params.penalty)

    left_grad = compute_left_sums(gradient)
    left_hess = compute_left_sums(hessian)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    gain = (
        score_leaf(left_grad, left_hess)
        + score_leaf(total_grad - left_grad, total_hess - left_hess)
        - score_leaf(total_grad, total_hess)
    )
    gain[np.minimum(left_hess, total_hess - left_hess) < params.min_weight] = 0
    gain = gain.reshape(num_nodes, -1)
    best = np.where(
        gain.max(axis=1) > params.min_gain, gain.argmax(axis=1), params.bins - 1
    )
    return np.divmod(best, params.bins)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row. Node i has children 2i + 1 and, for values above its threshold, 2i + 2."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> "Forest":
        """Fit by minimising logistic loss with Newton steps. With no training examples, the model always predicts 0.5."""
        num_trees = params.trees if len(labels) else 0
        num_internal = 2**params.depth - 1
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        forest = cls(
            bias,
            np.zeros((num_trees, num_internal), int),
            np.zeros((num_trees, num_internal)),
            np.zeros((num_trees, num_internal + 1)),
        )
        if not num_trees:
            return forest
        edges = np.stack([_bin_edges(values, params.bins) for values in examples.T])
        binned = np.stack(list(map(np.searchsorted, edges, examples.T)))
        margins = np.full(len(labels), bias)
        row_ids = np.arange(len(labels))
        for tree in range(num_trees):
            probability = _sigmoid(margins)
            node_ids = np.zeros(len(labels), int)
            gradient = probability - labels
            hessian = probability * (1 - probability)
            for num_nodes in 2 ** np.arange(params.depth):
                feature, split_bin = _best_splits(
                    binned, node_ids, num_nodes, gradient, hessian, params
                )
                forest.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
                forest.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                    feature, split_bin
                ]
                node_ids = 2 * node_ids + (
                    binned[feature[node_ids], row_ids] > split_bin[node_ids]
                )
            step = np.bincount(node_ids, gradient, num_internal + 1) / (
                np.bincount(node_ids, hessian, num_internal + 1) + params.penalty
            )
            forest.leaves[tree] = -params.learning_rate * step
            margins += forest.leaves[tree, node_ids]
        return forest

    def probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row. Traversal is level-wise, vectorized over rows and trees."""
        tree_ids = np.arange(len(self.leaves))
        num_internal = self.features.shape[1]
        node_ids = np.zeros((len(examples), len(tree_ids)), int)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(
                examples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return _sigmoid(
            self.bias + self.leaves[tree_ids, node_ids - num_internal].sum(axis=1)
        )
