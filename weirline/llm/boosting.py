"""Gradient-boosted trees for binary classification, small enough to serialize with a task."""

from dataclasses import dataclass

import numpy as np

from weirline.llm.training import sigmoid
from weirline.session import ship_with_tasks

ship_with_tasks(__name__)

_N_BINS = 32
_RIDGE = 1.0


@dataclass(frozen=True)
class Tree:
    """A full binary tree in heap order. Samples go right if the feature exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample."""
        values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        node = np.zeros(len(samples), np.int64)
        for _ in range(len(self.features).bit_length()):
            node = (
                2 * node
                + 1
                + (values[row_offsets + self.features[node]] > self.thresholds[node])
            )
        return self.leaves[node - len(self.features)]


def predict(trees: list[Tree], samples: np.ndarray) -> np.ndarray:
    """Return the predicted log-odds for each sample."""
    return sum((tree.predict(samples) for tree in trees), np.zeros(len(samples)))


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 70,
    depth: int = 6,
    learning_rate: float = 0.3,
) -> list[Tree]:
    """Fit trees by Newton boosting on the logistic loss, using histogram-based splits.

    Each tree subsamples rows with a probability that increases with their error and applies
    inverse probability weights, so little time is spent on rows that are already well predicted.
    """
    bin_edges = np.quantile(
        samples, np.linspace(0, 1, _N_BINS), axis=0, method="lower"
    ).T
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)]
    )
    rng = np.random.default_rng(0)
    logits = np.zeros(len(samples))
    trees = []
    for _ in range(n_trees):
        probs = sigmoid(logits)
        errors = probs - labels
        sample_rates = np.minimum(
            0.02 + 0.15 * np.abs(errors) / np.abs(errors).mean(), 1
        )
        mask = rng.random(len(samples)) < sample_rates
        gradients = (errors / sample_rates)[mask]
        hessians = (probs * (1 - probs) / sample_rates)[mask]
        features, split_bins, leaf_values = _grow_tree(
            bins[mask], gradients, hessians, depth
        )
        trees.append(
            Tree(features, bin_edges[features, split_bins], learning_rate * leaf_values)
        )
        logits += trees[-1].predict(samples)
    return trees


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple:
    """Return each split's feature and highest left-child bin, and each leaf's Newton step."""
    n_features = bins.shape[1]
    feature_bins = bins + np.arange(n_features) * _N_BINS
    node, splits = np.zeros(len(bins), np.int64), []
    for level in range(depth):
        shape = (2**level, n_features, _N_BINS)
        hist_indices = (feature_bins + node[:, None] * n_features * _N_BINS).ravel()
        cum_grad, cum_hess = (
            np.bincount(hist_indices, np.repeat(values, n_features), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in (gradients, hessians)
        )
        gains = cum_grad**2 / (cum_hess + _RIDGE)
        gains += (cum_grad[..., -1:] - cum_grad) ** 2 / (
            cum_hess[..., -1:] - cum_hess + _RIDGE
        )
        feature, split_bin = np.divmod(
            gains.reshape(2**level, -1).argmax(axis=1), _N_BINS
        )
        node = 2 * node + (bins[np.arange(len(bins)), feature[node]] > split_bin[node])
        splits.append((feature, split_bin))
    leaf_values = -np.bincount(node, gradients, 2**depth) / (
        np.bincount(node, hessians, 2**depth) + _RIDGE
    )
    return *np.concatenate(splits, axis=1), leaf_values
