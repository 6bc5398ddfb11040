"""Gradient-boosted trees for yes/no labels, with monotonic constraints, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """All trees as node arrays of one shape: node 0 is the root, the children of node n
    are 2n + 1 and 2n + 2, and the last level holds the scores."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes): larger values go right
    score: np.ndarray  # (trees, leaves)
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of a positive label for each row of `x`."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, score in zip(self.feature, self.threshold, self.score):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += score[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(
    x: np.ndarray,
    y: np.ndarray,
    monotone: np.ndarray,
    trees: int = 80,
    depth: int = 3,
    rate: float = 0.15,
    bins: int = 64,
    smoothing: float = 5.0,
) -> Trees:
    """Fit to rows `x` and 0/1 labels `y`.

    `monotone` has, per feature, +1 or -1 where the probability may only rise or only fall
    with the feature, else 0: a split that breaks this is not taken, and the scores below a
    split on such a feature stay on their side of its midpoint.
    """
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) if len(c) else np.zeros(1) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)], axis=1)
    offset = np.arange(x.shape[1]) * bins
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    total, inner = np.full(len(y), start), 2**depth - 1
    out = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(len(y), np.int64)
        for n in range(inner):
            here = np.flatnonzero(node == n)
            low[2 * n + 1 : 2 * n + 3], high[2 * n + 1 : 2 * n + 3] = low[n], high[n]
            cells = (binned[here] + offset).ravel()
            sums = [np.bincount(cells, np.repeat(v[here], x.shape[1]), bins * x.shape[1]).reshape(-1, bins) for v in (gradient, weight)]
            (g_left, w_left), (g, w) = (np.cumsum(s, axis=1) for s in sums), (gradient[here].sum(), weight[here].sum())
            best = lambda gg, ww: np.clip(gg / (ww + smoothing), low[n], high[n])
            left, right = best(g_left, w_left), best(g - g_left, w - w_left)
            gain = left * g_left + right * (g - g_left) - best(g, w) * g
            gain[(right - left) * monotone[:, None] < 0] = 0
            gain[np.minimum(w_left, w - w_left) < 0.5] = 0
            f, c = np.unravel_index(np.argmax(gain), gain.shape)
            if gain[f, c] > 1e-9 and c < len(cuts[f]):
                feature[n], threshold[n] = f, cuts[f][c]
                middle = (left[f, c] + right[f, c]) / 2
                if monotone[f] > 0:
                    high[2 * n + 1] = low[2 * n + 2] = middle
                elif monotone[f] < 0:
                    low[2 * n + 1] = high[2 * n + 2] = middle
            node[here] = 2 * n + 1 + (x[here, feature[n]] > threshold[n])
        leaf = node - inner
        g, w = (np.bincount(leaf, v, inner + 1) for v in (gradient, weight))
        score = rate * np.clip(g / (w + smoothing), low[inner:], high[inner:])
        total += score[leaf]
        out.append((feature, threshold, score))
    return Trees(*(np.stack(a) for a in zip(*out)), start)
