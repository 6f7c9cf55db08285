"""Gradient-boosted trees on binned features, trained and scored with numpy.

Features are cut into at most 64 bins at quantiles of the training rows. Each tree grows level by
level from histograms of gradients; the forest is kept as flat arrays (feature, threshold, children,
value), so scoring walks all rows of a batch down one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Forest:
    """Trees of equal depth in heap order: the children of node i are 2 i + 1 and 2 i + 2."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes)
    value: np.ndarray  # (trees, leaves)
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        rows, total = np.arange(len(x)), np.full(len(x), self.start)
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def train(
    x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, ridge: float = 2.0
) -> Forest:
    """Fit a forest to rows ``x`` and classes ``y`` (0 or 1) by logistic loss.

    Without rows of both classes the forest scores every row by the share of class 1, one half if
    there are no rows.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    forest = Forest(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)), start)
    if len(np.unique(y)) < 2:
        return forest
    edges = np.quantile(x, np.arange(1, BINS) / BINS, axis=0).T
    binned = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    total, features = np.full(len(y), start), np.arange(x.shape[1])
    found: tuple[list, list, list] = ([], [], [])
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            key = ((node - first)[:, None] * len(features) + features) * BINS + binned
            shape = (width, len(features), BINS)
            sums = [
                np.bincount(key.ravel(), np.repeat(v, len(features)), int(np.prod(shape))).reshape(shape).cumsum(axis=2)
                for v in (gradient, weight)
            ]
            (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
            gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            best = gain[:, :, :-1].reshape(width, -1).argmax(axis=1)
            feature[first : first + width], cut = np.divmod(best, BINS - 1)
            threshold[first : first + width] = edges[feature[first : first + width], cut]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, gradient, leaves) / (np.bincount(leaf, weight, leaves) + ridge)
        total += value[leaf]
        for store, array in zip(found, (feature, threshold, value), strict=True):
            store.append(array)
    return Forest(*(np.stack(f) for f in found), start)
