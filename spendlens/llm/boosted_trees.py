"""Small gradient-boosted decision trees that learn from sums over rows, wherever these lie."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Gradients are whole multiples of this, so their sums are exact in whatever order rows are added.
UNIT = 2.0 ** -20


class BoostedTrees:
    """Binary classifier: logistic loss, depth-limited trees, splits at given edges of each feature."""

    def __init__(self, edges: list[np.ndarray], rounds: int = 40, depth: int = 3, rate: float = 0.3, weight: float = 1.0):
        self.edges, self.rounds, self.depth, self.rate, self.weight = edges, rounds, depth, rate, weight
        self.base = 0.0
        # A tree is full: node i has children 2i + 1 and 2i + 2, and sends bins above its split right.
        self.feature = self.split = np.zeros((0, 2 ** depth - 1), np.int64)
        self.value = np.zeros((0, 2 ** depth))

    def binned(self, x: np.ndarray) -> np.ndarray:
        """Each value's bin: how many of its feature's edges are below it."""
        return np.stack([np.searchsorted(e, c, side="left") for e, c in zip(self.edges, x.T)], axis=1).astype(np.uint8)

    def fit(self, mean: float, total: Callable[[Callable], np.ndarray]) -> BoostedTrees:
        """Learn from rows with this mean label; ``total(f)`` adds up f(bins, labels, copies) over all parts of them."""
        mean = min(max(mean, 1e-3), 1 - 1e-3)
        self.base = float(np.log(mean / (1 - mean)))
        for _ in range(self.rounds):
            feature, split = np.zeros(2 ** self.depth - 1, np.int64), np.full(2 ** self.depth - 1, 255)
            for level in range(self.depth):
                sums = total(lambda *rows: self._histogram(feature, split, level, *rows))
                value = self._grow(feature, split, level, sums.reshape(2, 2 ** level, len(self.edges), -1) * UNIT)
            self.feature, self.split, self.value = (
                np.vstack(pair) for pair in ((self.feature, feature), (self.split, split), (self.value, value)))
        return self

    def _histogram(self, feature, split, level: int, bins, labels, copies) -> np.ndarray:
        """First and second derivatives of the loss by node of a level, feature and bin."""
        p = self.probability(bins)
        node = self._nodes(bins, feature[None], split[None], level)[:, 0] - (2 ** level - 1)
        width = max(map(len, self.edges)) + 1
        cell = ((node[:, None] * len(self.edges) + np.arange(len(self.edges))) * width + bins).ravel()
        return np.concatenate([
            np.bincount(cell, np.repeat(copies * np.rint(d / UNIT), len(self.edges)), 2 ** level * len(self.edges) * width)
            for d in (labels - p, p * (1 - p))])

    def _grow(self, feature, split, level: int, sums: np.ndarray) -> np.ndarray:
        """Split a level's nodes where that gains most; returns the values of the nodes below."""
        def score(part: np.ndarray) -> np.ndarray:
            return part[0] ** 2 / (part[1] + self.weight)

        below = np.cumsum(sums, axis=3)
        whole = below[:, :, :1, -1:]
        gain = (score(below) + score(whole - below) - score(whole)).reshape(2 ** level, -1)
        best = gain.argmax(axis=1)
        left = below.reshape(2, 2 ** level, -1)[:, np.arange(2 ** level), best]
        whole = whole[:, :, 0, 0]
        splits = gain.max(axis=1) > 1e-6
        left = np.where(splits, left, whole)
        node = np.flatnonzero(splits)
        feature[2 ** level - 1 + node], split[2 ** level - 1 + node] = np.divmod(best[node], sums.shape[3])
        gradient, curvature = np.stack([left, whole - left], axis=2).reshape(2, -1)
        return self.rate * gradient / (curvature + self.weight)

    def _nodes(self, bins: np.ndarray, feature: np.ndarray, split: np.ndarray, depth: int) -> np.ndarray:
        """The node of each tree that a row reaches at a depth."""
        node, rows, trees = np.zeros((len(bins), len(feature)), np.int64), np.arange(len(bins))[:, None], np.arange(len(feature))
        for _ in range(depth):
            node = 2 * node + 1 + (bins[rows, feature[trees, node]] > split[trees, node])
        return node

    def probability(self, bins: np.ndarray) -> np.ndarray:
        """Of the positive class, for binned rows."""
        leaf = self._nodes(bins, self.feature, self.split, self.depth) - (2 ** self.depth - 1)
        return 1 / (1 + np.exp(-self.base - self.value[np.arange(len(self.value)), leaf].sum(axis=1)))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class."""
        return self.probability(self.binned(x))
