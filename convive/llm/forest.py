"""A small random forest for a few numeric features."""

from __future__ import annotations

import numpy as np


def _best_cut(x: np.ndarray, y: np.ndarray, features: np.ndarray) -> tuple[int, float] | None:
    """The (feature, bound) that leaves the least Gini impurity."""
    best, cut = len(y) * y.mean() * (1 - y.mean()) - 1e-9, None
    for f in features:
        bounds = np.unique(np.quantile(x[:, f], np.linspace(0, 1, 34)[1:-1]))
        low = x[:, f][:, None] <= bounds
        n = low.sum(axis=0)
        hits = (low & y[:, None]).sum(axis=0)
        rest, others = len(y) - n, y.sum() - hits
        impurity = hits - hits ** 2 / np.maximum(n, 1) + others - others ** 2 / np.maximum(rest, 1)
        impurity[(n == 0) | (rest == 0)] = np.inf
        if impurity.min() < best:
            best, cut = impurity.min(), (int(f), float(bounds[impurity.argmin()]))
    return cut


class Forest:
    """Trees over bootstrap samples, each cut looking at a part of the features."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 25, depth: int = 6, seed: int = 1):
        r = np.random.default_rng(seed)
        tried = max(1, round(np.sqrt(x.shape[1]))) + 1
        self.trees = []
        for _ in range(trees):
            nodes: list[list[float]] = []  # feature, bound, node if below, node if above, share

            def grow(rows: np.ndarray, left: int) -> int:
                at, share = len(nodes), (y[rows].sum() + 0.5) / (rows.size + 1)
                nodes.append([0, np.inf, at, at, share])
                features = r.permutation(x.shape[1])[:tried]
                cut = _best_cut(x[rows], y[rows], features) if left and rows.size >= 10 else None
                if cut:
                    low = x[rows, cut[0]] <= cut[1]
                    nodes[at] = [*cut, grow(rows[low], left - 1), grow(rows[~low], left - 1), share]
                return at

            grow(r.integers(0, len(y), len(y)), depth)
            self.trees.append(np.array(nodes))
        self.depth = depth

    def share(self, x: np.ndarray) -> np.ndarray:
        """The mean share of positive training rows in the leaves of each row."""
        out = np.zeros(len(x))
        for nodes in self.trees:
            at = np.zeros(len(x), int)
            for _ in range(self.depth):
                low = x[np.arange(len(x)), nodes[at, 0].astype(int)] <= nodes[at, 1]
                at = np.where(low, nodes[at, 2], nodes[at, 3]).astype(int)
            out += nodes[at, 4]
        return out / len(self.trees)
