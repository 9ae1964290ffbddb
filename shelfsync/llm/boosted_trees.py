"""Histogram gradient-boosted trees for a binary label, as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of one depth: node k's children are 2k + 1 and 2k + 2.

    ``feature`` and ``threshold`` have a row per tree and a column per inner node; ``leaf`` has
    a column per leaf. A value above the threshold goes right.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row; all trees are walked at once, level by level."""
        trees, inner = self.feature.shape
        if not trees:
            return np.full(len(rows), 1 / (1 + np.exp(-self.base)))
        node = np.zeros((len(rows), trees), np.int64)
        tree, row = np.arange(trees)[None, :], np.arange(len(rows))[:, None]
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (rows[row, self.feature[tree, node]] > self.threshold[tree, node])
        return 1 / (1 + np.exp(-self.base - self.leaf[tree, node - inner].sum(axis=1)))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
        bins: int = 64, penalty: float = 1.0, least_weight: float = 2.0) -> BoostedTrees:
    """Boost the logistic loss; splits are searched in histograms over quantile bins.

    With one label only, or without rows, the model is the smoothed share of label 1.
    """
    count, width = rows.shape
    inner = 2 ** depth - 1
    share = (labels.sum() + 1) / (count + 2)
    base = float(np.log(share / (1 - share)))
    features, thresholds, leaves = [], [], []
    if count and 0 < labels.sum() < count:
        borders = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
        binned = np.stack([np.searchsorted(borders[f], rows[:, f], "left") for f in range(width)], axis=1)
        slot = binned + np.arange(width) * bins
        margin = np.full(count, base)
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-margin))
            slope, bend = labels - chance, chance * (1 - chance)
            feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
            node = np.zeros(count, np.int64)
            for level in range(depth):
                first, nodes = 2 ** level - 1, 2 ** level
                place = ((node - first)[:, None] * (width * bins) + slot).ravel()
                hist = [np.bincount(place, np.repeat(x, width), nodes * width * bins).reshape(nodes, width, bins) for x in (slope, bend)]
                left = [np.cumsum(h, axis=2) for h in hist]
                whole = [x[:, :, -1:] for x in left]
                gain = sum(g * g / (h + penalty) for g, h in ((left[0], left[1]), (whole[0] - left[0], whole[1] - left[1])))
                gain -= whole[0] ** 2 / (whole[1] + penalty)
                gain[(left[1] < least_weight) | (whole[1] - left[1] < least_weight)] = 0
                for k in range(nodes):
                    f, b = np.unravel_index(gain[k].argmax(), gain[k].shape)
                    if gain[k, f, b] > 1e-6 and b < len(borders[f]):
                        feature[first + k], threshold[first + k] = f, borders[f][b]
                node = 2 * node + 1 + (rows[np.arange(count), feature[node]] > threshold[node])
            sums = [np.bincount(node - inner, x, inner + 1) for x in (slope, bend)]
            leaf = rate * sums[0] / (sums[1] + penalty)
            margin += leaf[node - inner]
            features.append(feature), thresholds.append(threshold), leaves.append(leaf)
    return BoostedTrees(base, np.array(features, np.int64).reshape(-1, inner), np.array(thresholds).reshape(-1, inner),
                        np.array(leaves).reshape(-1, inner + 1))
