"""Small gradient-boosted trees for yes-or-no decisions on numeric features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees of equal depth; a row goes right where its feature is over the cut."""
    base: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def logit(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of yes for each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, cut, leaf in self.trees:
            node = np.zeros(len(x), int)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return total


def _best_split(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, ridge: float) -> tuple[int, float]:
    """Feature and cut with the largest gain; (0, inf) sends all rows left."""
    gain, split = 1e-9, (0, np.inf)
    whole = slope.sum() ** 2 / (curve.sum() + ridge)
    for f in range(x.shape[1] if len(x) else 0):
        for cut in np.unique(np.quantile(x[:, f], np.linspace(0, 1, 17)[:-1], method="lower")):
            left = x[:, f] <= cut
            s, c = slope[left].sum(), curve[left].sum()
            now = s * s / (c + ridge) + (slope.sum() - s) ** 2 / (curve.sum() - c + ridge) - whole
            if now > gain:
                gain, split = now, (f, float(cut))
    return split


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 30, depth: int = 3,
                      rate: float = 0.3, ridge: float = 1.0) -> BoostedTrees:
    """Fit trees one after the other to what the earlier ones leave unexplained."""
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    score = np.full(len(y), model.base)
    for _ in range(trees if len(y) else 0):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        feature, cut = np.zeros(2 ** depth - 1, int), np.full(2 ** depth - 1, np.inf)
        node = np.zeros(len(y), int)
        for n in range(len(feature)):
            here = np.flatnonzero(node == n)
            feature[n], cut[n] = _best_split(x[here], slope[here], curve[here], ridge)
            node[here] = 2 * n + 1 + (x[here, feature[n]] > cut[n])
        at = node - len(feature)
        leaf = rate * np.bincount(at, slope, 2 ** depth) / (np.bincount(at, curve, 2 ** depth) + ridge)
        model.trees.append((feature, cut, leaf))
        score += leaf[at]
    return model
