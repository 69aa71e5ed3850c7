"""Histogram-based gradient-boosted trees for binary classification (Friedman, 2001), stored as flat arrays.

Every tree is complete, so node `i` has children `2i + 1` and `2i + 2`. Traversal is vectorized across all rows and
trees, with one array lookup per level.
"""

from dataclasses import dataclass

import numpy as np

from knotwork.functions.shipping import register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class Forest:
    """A trained ensemble. `features` and `thresholds` have shape (trees, internal nodes), `leaves` (trees, leaves)."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of feature values."""
        num_trees, num_internal_nodes = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.bias + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. `l2` regularization shrinks the values of leaves with few samples."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Train a forest by minimizing log loss on `labels` in [0, 1]. With no samples, it always predicts 0.5."""
        bin_edges = self._cut_points(samples)
        binned = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins, trees = np.full(len(labels), bias), []
        for _ in range(self.trees):
            predicted = _sigmoid(margins)
            features, bins, leaves, leaf_indices = self._grow(
                binned, predicted - labels, predicted * (1 - predicted)
            )
            trees.append((features, bin_edges[features, bins], leaves))
            margins += leaves[leaf_indices]
        return Forest(bias, *map(np.array, zip(*trees)))

    def _cut_points(self, samples: np.ndarray) -> np.ndarray:
        """Return each feature's upper bin edges: its quantiles, then infinity, where a split sends every row left."""
        bin_edges = np.full((samples.shape[1], self.bins), np.inf)
        if len(samples):
            bin_edges[:, :-1] = np.quantile(
                samples, np.arange(1, self.bins) / self.bins, axis=0, method="midpoint"
            ).T
        return bin_edges

    def _grow(
        self, binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Grow one tree level-wise and return its split features, split bins, leaf values and each row's leaf index."""
        node, features, bins = np.zeros(len(gradients), np.intp), [], []
        for level in range(self.depth):
            flat_bins, size = node * self.bins + binned, 2**level * self.bins
            histograms = [
                [np.bincount(bin_ids, weights, size) for bin_ids in flat_bins]
                for weights in (gradients, hessians)
            ]
            left_sums = np.reshape(
                histograms, (2, len(binned), 2**level, self.bins)
            ).cumsum(axis=3)
            gain = self._merit(*left_sums) + self._merit(
                *(left_sums[..., -1:] - left_sums)
            )
            feature, split_bin = np.divmod(
                gain.swapaxes(0, 1).reshape(2**level, -1).argmax(axis=1), self.bins
            )
            features.append(feature)
            bins.append(split_bin)
            node = 2 * node + (
                binned[feature[node], np.arange(len(node))] > split_bin[node]
            )
        gradient_sum, hessian_sum = (
            np.bincount(node, weights, 2**self.depth)
            for weights in (gradients, hessians)
        )
        leaves = -self.learning_rate * gradient_sum / (hessian_sum + self.l2)
        return np.concatenate(features), np.concatenate(bins), leaves, node

    def _merit(self, gradient_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return gradient_sum**2 / (hessian_sum + self.l2)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
