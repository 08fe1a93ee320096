"""Gradient-boosted trees over binned features, flattened for numpy.

All trees are complete binary trees of one depth, stored level by level: the
children of node i are 2i+1 and 2i+2.  A node that isn't split sends every row
left.  So a whole model is four arrays, and scoring moves all rows through all
trees at once, one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Flat trees: the feature and threshold of inner nodes, the value of leaves."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        trees = np.arange(len(self.feature))
        inner = self.feature.shape[1]
        node = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(int(np.log2(inner + 1))):
            value = np.take_along_axis(rows, self.feature[trees, node], axis=1)
            node = 2 * node + 1 + (value > self.threshold[trees, node])
        total = self.base + self.leaf[trees, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1,
        bins: int = 64, least: float = 1.0, penalty: float = 1.0) -> Trees:
    """Boost trees on the logistic loss.

    Each feature is cut at its quantiles into ``bins`` bins.  For every node a
    histogram of gradients by bin gives the best split; ``least`` is the
    smallest sum of second derivatives on either side.  Labels of one kind only
    give a model that always answers with their share, smoothed.
    """
    n, width = rows.shape
    inner = 2**depth - 1
    share = (labels.sum() + 0.5) / (n + 1)
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                  np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    if n == 0 or labels.min() == labels.max():
        return model
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(c, rows[:, f], "left") for f, c in enumerate(cuts)], axis=1)
    slots = binned + np.arange(width) * bins
    total = np.full(n, model.base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            where = ((node - first)[:, None] * (width * bins) + slots).ravel()
            g, h = (np.bincount(where, np.repeat(x, width), count * width * bins).reshape(count, width, bins)
                    .cumsum(axis=2) for x in (gradient, weight))
            g_all, h_all = g[:, :1, -1:], h[:, :1, -1:]
            gain = g**2 / (h + penalty) + (g_all - g)**2 / (h_all - h + penalty) - g_all**2 / (h_all + penalty)
            gain[(h < least) | (h_all - h < least)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            for i in np.flatnonzero(gain.reshape(count, -1).max(axis=1) > 1e-6):
                f, b = divmod(int(best[i]), bins)
                model.feature[tree, first + i], model.threshold[tree, first + i] = f, cuts[f][b]
            right = rows[np.arange(n), model.feature[tree, node]] > model.threshold[tree, node]
            node = 2 * node + 1 + right
        leaf = node - inner
        g, h = (np.bincount(leaf, x, inner + 1) for x in (gradient, weight))
        model.leaf[tree] = rate * g / (h + penalty)
        total += model.leaf[tree, leaf]
    return model
