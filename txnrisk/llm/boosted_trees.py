"""Gradient-boosted trees for two classes, fitted on histograms and kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees: node k has the children 2k + 1 and 2k + 2."""

    base: float
    feature: np.ndarray  # tree, inner node
    threshold: np.ndarray  # tree, inner node; larger values go right
    value: np.ndarray  # tree, leaf

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row; all rows step down a tree together."""
        rows, total = np.arange(len(features)), np.full(len(features), self.base)
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(features), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (features[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, penalty: float = 1.0
) -> BoostedTrees:
    """Fit on rows in memory: one histogram of gradients per node, feature and bin."""
    n, width = features.shape
    share = np.clip(labels.mean() if n else 0.5, 0.001, 0.999)
    base = float(np.log(share / (1 - share)))
    inner = (1 << depth) - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if not n or len(np.unique(labels)) < 2:
        return BoostedTrees(base, feature[:0], threshold[:0], value[:0])
    cuts = np.quantile(features, np.arange(1, bins) / bins, axis=0).T
    binned = np.stack([np.searchsorted(cuts[f], features[:, f], "left") for f in range(width)])
    total = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            nodes, first = 1 << level, (1 << level) - 1
            at = (node - first) * bins
            left = np.empty((2, width, nodes, bins))
            for f in range(width):
                for k, weight in enumerate((slope, curve)):
                    left[k, f] = np.bincount(at + binned[f], weight, nodes * bins).reshape(nodes, bins)
            left = left.cumsum(axis=3)
            all_slope, all_curve = left[..., -1:]
            right = np.stack([all_slope, all_curve]) - left
            gain = left[0] ** 2 / (left[1] + penalty) + right[0] ** 2 / (right[1] + penalty) - all_slope**2 / (all_curve + penalty)
            gain = gain[:, :, :-1].transpose(1, 0, 2).reshape(nodes, -1)
            best = gain.argmax(axis=1)
            chosen, bin_ = np.divmod(best, bins - 1)
            splits = gain[np.arange(nodes), best] > 1e-9
            feature[t, first : first + nodes] = chosen
            threshold[t, first : first + nodes] = np.where(splits, cuts[chosen, bin_], np.inf)
            node = 2 * node + 1 + (features[np.arange(n), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + penalty)
        total += value[t, leaf]
    return BoostedTrees(base, feature, threshold, value)
