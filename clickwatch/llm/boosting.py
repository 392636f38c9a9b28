"""Gradient-boosted trees with monotonic constraints, kept as flat numpy node arrays.

The trainer is meant for bounded samples of a few ten thousand labelled rows with
a dozen features. Scoring is vectorised: all rows step down one level of one tree
at a time, so a batch costs ``trees * depth`` array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """Nodes of all trees in one row of arrays; a leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                below = x[rows, self.feature[node]] <= self.threshold[node]
                node = np.where(below, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def train(
    x: np.ndarray,
    y: np.ndarray,
    monotone: np.ndarray,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    smoothing: float = 5.0,
) -> Trees:
    """Fit log-loss trees to labels 0/1.

    ``monotone`` holds +1, -1 or 0 per feature: the score never falls (rises) as a
    feature with +1 (-1) grows. A split that breaks its direction is refused, and
    both subtrees are bounded by the middle of the two sides' values.
    With one label only, or no rows, the result is a constant.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    nodes: list[list[float]] = []
    roots: list[int] = []
    base = float(np.log(share / (1 - share)))
    if len(y) and 0 < y.sum() < len(y):
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T, strict=True)], 1)
        total = np.full(len(y), base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-total))
            roots.append(_grow(nodes, binned, edges, p - y, p * (1 - p), monotone, depth, rate, smoothing, total))
    table = np.array(nodes or [[0, 0, 0, 0, 0]], float)
    return Trees(
        feature=table[:, 0].astype(np.int64),
        threshold=table[:, 1],
        left=table[:, 2].astype(np.int64),
        right=table[:, 3].astype(np.int64),
        value=table[:, 4],
        roots=np.array(roots, np.int64),
        depth=depth,
        base=base,
    )


def _grow(nodes, binned, edges, gradient, hessian, monotone, depth, rate, smoothing, total) -> int:
    """Append one tree to ``nodes``, add its values to ``total``, return its root."""

    def weight(g, h):
        return -g / (h + smoothing)

    def add(rows: np.ndarray, level: int, low: float, high: float) -> int:
        at = len(nodes)
        nodes.append([0, np.inf, at, at, 0.0])
        g, h = gradient[rows].sum(), hessian[rows].sum()
        best = None
        if level < depth:
            for f, edge in enumerate(edges):
                if not len(edge):
                    continue
                gs = np.cumsum(np.bincount(binned[rows, f], gradient[rows], len(edge) + 1))[:-1]
                hs = np.cumsum(np.bincount(binned[rows, f], hessian[rows], len(edge) + 1))[:-1]
                left = np.clip(weight(gs, hs), low, high)
                right = np.clip(weight(g - gs, h - hs), low, high)
                gain = gs**2 / (hs + smoothing) + (g - gs) ** 2 / (h - hs + smoothing) - g**2 / (h + smoothing)
                gain[(hs < 1) | (h - hs < 1) | (monotone[f] * (right - left) < 0)] = 0
                k = int(np.argmax(gain))
                if gain[k] > 1e-6 and (best is None or gain[k] > best[0]):
                    best = (gain[k], f, k, left[k], right[k])
        if best is None:
            value = float(np.clip(weight(g, h), low, high)) * rate
            nodes[at][4] = value
            total[rows] += value
            return at
        _, f, k, left, right = best
        middle = (left + right) / 2
        below = binned[rows, f] <= k
        lower, upper = (middle, high) if monotone[f] > 0 else (low, middle) if monotone[f] < 0 else (low, high)
        other = (low, middle) if monotone[f] > 0 else (middle, high) if monotone[f] < 0 else (low, high)
        children = add(rows[below], level + 1, *other), add(rows[~below], level + 1, lower, upper)
        nodes[at][:4] = [f, edges[f][k], *children]
        return at

    return add(np.arange(len(gradient)), 0, -np.inf, np.inf)
