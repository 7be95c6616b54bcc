"""Gradient-boosted trees over histograms, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth: inner nodes by level, then leaves."""

    start: float
    feature: np.ndarray  # tree x inner node
    threshold: np.ndarray  # tree x inner node; greater values go right
    leaf: np.ndarray  # tree x leaf

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 of each row; all trees are walked level by level."""
        total = np.full(len(rows), self.start)
        inner = self.feature.shape[1]
        every = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), int)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, penalty: float = 2.0
) -> BoostedTrees:
    """Trees fitted to labels 0 and 1 with logistic loss.

    Split points are quantiles of each feature.  Without rows, every score is
    one half.
    """
    positive = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(positive / (1 - positive)))
    inner, leaves, features = 2**depth - 1, 2**depth, rows.shape[1]
    feature = np.zeros((trees, inner), int)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, leaves))
    if not len(rows):
        return BoostedTrees(start, feature, threshold, leaf)
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0, method="lower").T
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T)], axis=1)
    every, offsets = np.arange(len(rows)), np.arange(features) * bins
    total = np.full(len(rows), start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), int)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * (features * bins) + offsets + binned).ravel()
            shape = (width, features, bins)
            g = np.bincount(cell, np.repeat(slope, features), width * features * bins).reshape(shape).cumsum(axis=2)
            h = np.bincount(cell, np.repeat(curve, features), width * features * bins).reshape(shape).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
            gain[:, :, -1] = 0  # nothing goes right
            best = gain.reshape(width, -1).argmax(axis=1)
            chosen, at = best // bins, best % bins
            feature[t, first : first + width] = chosen
            threshold[t, first : first + width] = np.where(at < bins - 1, cuts[chosen, np.minimum(at, bins - 2)], np.inf)
            node = 2 * node + 1 + (rows[every, feature[t, node]] > threshold[t, node])
        g = np.bincount(node - inner, slope, leaves)
        h = np.bincount(node - inner, curve, leaves)
        leaf[t] = rate * g / (h + penalty)
        total += leaf[t][node - inner]
    return BoostedTrees(start, feature, threshold, leaf)
