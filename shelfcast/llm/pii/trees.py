"""Gradient-boosted trees with logistic loss, trained on a sample of byte-valued features."""

from typing import NamedTuple

import numpy as np

from shelfcast.llm.calibration import sigmoid

L2_PENALTY = 1.0


class BoostedTrees(NamedTuple):
    """Ensemble with one array row per tree. The root is node 1; n has children 2n and 2n + 1."""

    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        learning_rate: float,
    ) -> "BoostedTrees":
        """Fit trees sequentially, each taking a Newton step from the current ensemble's margins."""
        n_leaves = 1 << depth
        margins = np.zeros(len(samples))
        model = cls(
            *np.zeros((2, n_trees, n_leaves), np.intp), np.zeros((n_trees, n_leaves))
        )
        columns = np.ascontiguousarray(samples.T)
        row_idx = np.arange(len(samples))
        for features, thresholds, values in zip(*model, strict=True):
            probs = sigmoid(margins)
            nodes = np.ones(len(samples), np.intp)
            # Pack the gradient and Hessian into a complex number so one addition sums both.
            grad_hess = (labels - probs) + 1j * probs * (1 - probs)
            for level_start in 1 << np.arange(depth):
                level = slice(level_start, 2 * level_start)
                features[level], thresholds[level] = _find_best_splits(
                    columns, grad_hess, nodes - level_start, level_start
                )
                nodes = 2 * nodes + (
                    samples[row_idx, features[nodes]] > thresholds[nodes]
                )
            leaf_sums = np.zeros(n_leaves, complex)
            np.add.at(leaf_sums, nodes - n_leaves, grad_hess)
            values[:] = learning_rate * leaf_sums.real / (leaf_sums.imag + L2_PENALTY)
            margins += values[nodes - n_leaves]
        return model

    def margins(self, samples: np.ndarray) -> np.ndarray:
        n_trees, n_leaves = self.values.shape
        tree_idx = np.arange(n_trees)
        nodes = np.ones((len(samples), n_trees), np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            feature_values = np.take_along_axis(
                samples, self.features[tree_idx, nodes], axis=1
            )
            nodes = 2 * nodes + (feature_values > self.cuts[tree_idx, nodes])
        return self.values[tree_idx, nodes - n_leaves].sum(axis=1)


def _find_best_splits(
    columns: np.ndarray, grad_hess: np.ndarray, nodes: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and split threshold with the highest gain for each node."""
    gains, thresholds = [], []
    for column in columns:
        histogram = np.zeros((n_nodes, int(column.max()) + 1), complex)
        np.add.at(histogram.ravel(), nodes * histogram.shape[1] + column, grad_hess)
        left = histogram.cumsum(axis=1)
        gain = sum(
            side.real**2 / (side.imag + L2_PENALTY)
            for side in (left, left[:, -1:] - left)
        )
        gains.append(gain.max(axis=1))
        thresholds.append(gain.argmax(axis=1))
    best_features = np.argmax(gains, axis=0)
    return best_features, np.array(thresholds)[best_features, np.arange(n_nodes)]
