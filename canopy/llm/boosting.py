"""Gradient-boosted trees for a yes/no label, on binned features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class BoostedTrees:
    """Each tree is an array of nodes (feature, bin, leaf value) in heap order."""

    edges: list[np.ndarray]
    base: float
    depth: int
    trees: list[np.ndarray] = field(default_factory=list)

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)], axis=1)

    def walk(self, tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
        for _ in range(self.depth):
            node = 2 * node + 1 + (bins[rows, tree[node, 0].astype(np.int64)] > tree[node, 1])
        return tree[node, 2]

    def probability(self, x: np.ndarray) -> np.ndarray:
        bins = self.binned(x)
        return sigmoid(self.base + sum((self.walk(t, bins) for t in self.trees), np.zeros(len(x))))


def train(x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3, penalty: float = 1.0) -> BoostedTrees:
    """Fit trees to the log-loss gradient; splits maximise the usual second-order gain."""
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS)[1:-1])) if len(x) else np.zeros(0) for j in range(x.shape[1])]
    share = (y.sum() + 1) / (len(y) + 2)
    model = BoostedTrees(edges, float(np.log(share / (1 - share))), depth)
    bins, raw = model.binned(x), np.full(len(y), model.base)
    for _ in range(rounds if len(y) else 0):
        p = sigmoid(raw)
        slope, curve = y - p, p * (1 - p)
        tree, node = np.zeros((2 ** (depth + 1) - 1, 3)), np.zeros(len(y), np.int64)
        tree[:, 1] = BINS  # a node without a useful split sends all rows left
        for at in range(len(tree)):
            rows = np.flatnonzero(node == at)
            total = slope[rows].sum(), curve[rows].sum() + penalty
            tree[at, 2] = rate * total[0] / total[1]
            if at >= 2**depth - 1 or not len(rows):
                continue
            best = 1e-6
            for j in range(x.shape[1]):
                left = np.cumsum(np.bincount(bins[rows, j], slope[rows], BINS)), np.cumsum(np.bincount(bins[rows, j], curve[rows], BINS)) + penalty
                right = total[0] - left[0], total[1] - left[1] + 2 * penalty
                gain = left[0] ** 2 / left[1] + right[0] ** 2 / np.maximum(right[1], penalty) - total[0] ** 2 / total[1]
                if gain.max() > best:
                    best, tree[at, 0], tree[at, 1] = gain.max(), j, gain.argmax()
            node[rows] = 2 * at + 1 + (bins[rows, int(tree[at, 0])] > tree[at, 1])
        model.trees.append(tree)
        raw = raw + model.walk(tree, bins)
    return model
