"""Gradient-boosted trees in numpy, with monotonic constraints."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH, TREES, RATE, BINS, PENALTY, LEAST_WEIGHT = 3, 80, 0.15, 48, 1.0, 1.0


@dataclass
class BoostedTrees:
    """All trees as node arrays: row t holds tree t, node i has children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """The probability of the label 1 for each row of ``features``."""
        score = np.full(len(features), self.base)
        rows = np.arange(len(features))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(features), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (features[rows, feature[node]] > threshold[node])
            score += value[node - len(feature)]
        return 1 / (1 + np.exp(-score))


def fit(features: np.ndarray, labels: np.ndarray, monotone: np.ndarray) -> BoostedTrees:
    """Fit log-odds of ``labels`` (0 or 1, both present).

    Where ``monotone`` is 1 or -1, the score never falls or never rises with that
    feature: splits that break this are left out, and the middle between two
    branches bounds all leaves below them.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in features.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, features.T)], axis=1)
    inner = 2**DEPTH - 1
    shape = TREES, inner
    trees = BoostedTrees(np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros((TREES, inner + 1)),
                         float(np.log(labels.mean() / (1 - labels.mean()))))
    score = np.full(len(labels), trees.base)
    for t in range(TREES):
        chance = 1 / (1 + np.exp(-score))
        gradient, weight = labels - chance, chance * (1 - chance)

        def grow(node: int, rows: np.ndarray, low: float, high: float) -> None:
            if node >= inner:
                value = np.clip(gradient[rows].sum() / (weight[rows].sum() + PENALTY), low, high) * RATE
                trees.value[t, node - inner] = value
                score[rows] += value
                return
            best = 1e-6, None
            for f, edge in enumerate(edges):
                size = len(edge) + 1
                g = np.cumsum(np.bincount(binned[rows, f], gradient[rows], size))
                h = np.cumsum(np.bincount(binned[rows, f], weight[rows], size))
                left, right = g[:-1], g[-1] - g[:-1]
                left_weight, right_weight = h[:-1] + PENALTY, h[-1] - h[:-1] + PENALTY
                gain = left**2 / left_weight + right**2 / right_weight - g[-1]**2 / (h[-1] + PENALTY)
                gain[np.minimum(left_weight, right_weight) < PENALTY + LEAST_WEIGHT] = 0
                if monotone[f]:
                    rise = np.clip(right / right_weight, low, high) - np.clip(left / left_weight, low, high)
                    gain[monotone[f] * rise < 0] = 0
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    middle = np.clip([left[k] / left_weight[k], right[k] / right_weight[k]], low, high).mean()
                    best = gain[k], (f, k, middle)
            if best[1] is None:
                # No split helps: every row goes left, where the leaf takes them all.
                grow(2 * node + 1, rows, low, high)
                return
            f, k, middle = best[1]
            trees.feature[t, node], trees.threshold[t, node] = f, edges[f][k]
            goes_right = binned[rows, f] > k
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)),
                      0: ((low, high), (low, high))}[int(monotone[f])]
            grow(2 * node + 1, rows[~goes_right], *bounds[0])
            grow(2 * node + 2, rows[goes_right], *bounds[1])

        grow(0, np.arange(len(labels)), -np.inf, np.inf)
    return trees
