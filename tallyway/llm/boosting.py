"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Friedman, "Greedy Function Approximation", 2001; Ke et al., "LightGBM", 2017.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2_penalty: float = 2.0
    min_leaf_weight: float = 0.25


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per row of each array. Node n has children 2n + 1 and 2n + 2.

    A sample goes to the right child if its `feature` value exceeds `threshold`. Unsplit nodes have an infinite
    threshold.
    """

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is vectorised over samples and trees, one level at a time."""
        n_trees, n_internal = self.feature.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(features), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(features, self.feature[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.threshold[trees, nodes])
        return _sigmoid(self.prior + self.leaf[trees, nodes - n_internal].sum(axis=1))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    grad_hess: tuple[np.ndarray, np.ndarray],
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and last left bin for each node in a level, or the final bin if there is no gain."""
    hist_indices = binned + nodes * params.bins
    left_grad, left_hess = (
        np.array(
            [
                np.bincount(indices, derivative, n_nodes * params.bins)
                for indices in hist_indices
            ]
        )
        .reshape(len(binned), n_nodes, params.bins)
        .cumsum(axis=2)
        for derivative in grad_hess
    )

    def score(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
        return grad**2 / (hess + params.l2_penalty)

    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    gain = (
        score(left_grad, left_hess)
        + score(total_grad - left_grad, total_hess - left_hess)
        - score(total_grad, total_hess)
    )
    gain[np.minimum(left_hess, total_hess - left_hess) < params.min_leaf_weight] = 0
    gain = gain.transpose(1, 0, 2).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), params.bins)
    return feature, np.where(gain.max(axis=1) > 0, split_bin, params.bins - 1)


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit the ensemble by minimising logistic loss with Newton steps. With no training data, it always predicts 0.5."""
    n_leaves = 1 << params.depth
    n_positives = labels.sum()
    model = Forest(
        prior=float(np.log((n_positives + 1) / (len(labels) - n_positives + 1))),
        feature=np.zeros((params.trees, n_leaves - 1), np.int64),
        threshold=np.full((params.trees, n_leaves - 1), np.inf),
        leaf=np.zeros((params.trees, n_leaves)),
    )
    if not len(labels):
        return model
    bin_edges = np.quantile(
        features, np.arange(1, params.bins + 1) / params.bins, axis=0
    ).T
    bin_edges[:, -1] = np.inf
    binned = np.array(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, features.T)]
    )
    logits = np.full(len(labels), model.prior)
    row_indices = np.arange(len(labels))
    for tree in range(params.trees):
        probs, nodes = _sigmoid(logits), np.zeros(len(labels), np.int64)
        grad_hess = probs - labels, probs * (1 - probs)
        for n_nodes in 1 << np.arange(params.depth):
            feature, split_bin = _find_best_splits(
                binned, nodes, n_nodes, grad_hess, params
            )
            level = tree, slice(n_nodes - 1, 2 * n_nodes - 1)
            model.feature[level], model.threshold[level] = (
                feature,
                bin_edges[feature, split_bin],
            )
            nodes = 2 * nodes + (binned[feature[nodes], row_indices] > split_bin[nodes])
        leaf_grad, leaf_hess = (
            np.bincount(nodes, derivative, n_leaves) for derivative in grad_hess
        )
        model.leaf[tree] = (
            -params.learning_rate * leaf_grad / (leaf_hess + params.l2_penalty)
        )
        logits += model.leaf[tree, nodes]
    return model
