"""Generalised additive model with pairwise interactions, learnt by cyclic boosting of shallow trees.

The model is a lookup table for each feature and for a few pairs of features;
a score is the sum of one entry of each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class AdditiveModel:
    """Bin edges of each feature, coarser edges for pairs, and the tables of contributions to the log-odds."""

    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]
    base: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(features), self.base)
        for j, (edges, table) in enumerate(zip(self.edges, self.tables, strict=True)):
            total += table[np.searchsorted(edges, features[:, j])]
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[np.searchsorted(self.pair_edges[i], features[:, i]), np.searchsorted(self.pair_edges[j], features[:, j])]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values of a tree over ordered bins, each cut where it explains the gradient best."""
    value = np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))
    if depth == 0 or len(gradient) < 2:
        return value
    g, w = np.cumsum(gradient), np.cumsum(weight)
    gain = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
    cut = int(np.argmax(gain)) + 1
    return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)])


def _quarters(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values of the best tree with one cut in each of two features, and what it explains."""
    g = np.pad(gradient.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    w = np.pad(weight.cumsum(0).cumsum(1), ((1, 0), (1, 0)))

    def parts(x: np.ndarray) -> np.ndarray:
        left, top, all_ = x[:, -1:], x[-1:, :], x[-1, -1]
        return np.stack([x, left - x, top - x, all_ - left - top + x])

    gain = (parts(g) ** 2 / (parts(w) + 1)).sum(0)
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    leaves = _leaf(parts(g)[:, i, j], parts(w)[:, i, j])
    value = np.empty_like(gradient)
    value[:i, :j], value[:i, j:], value[i:, :j], value[i:, j:] = leaves
    return value, float(gain[i, j])


def train(features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, bins: int = 64, pair_bins: int = 12, pairs: int = 6) -> AdditiveModel:
    """Learn a model from labelled rows; with one label only, every score leans to it."""
    rows, count = features.shape
    share = (labels.sum() + 1) / (rows + 2)
    base = float(np.log(share / (1 - share)))
    edges = [_edges(features[:, j], bins) if rows else np.empty(0) for j in range(count)]
    coarse = [_edges(features[:, j], pair_bins) if rows else np.empty(0) for j in range(count)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    model = AdditiveModel(edges, coarse, tables, [], [], base)
    if rows == 0:
        return model
    binned = [np.searchsorted(e, features[:, j]) for j, e in enumerate(edges)]
    rough = [np.searchsorted(e, features[:, j]) for j, e in enumerate(coarse)]
    total = np.full(rows, base)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for j, own in enumerate(binned):
            gradient, weight = errors()
            size = len(tables[j])
            step = rate * _tree(np.bincount(own, gradient, size), np.bincount(own, weight, size), 2)
            tables[j] += step
            total += step[own]

    def grid(i: int, j: int, values: np.ndarray) -> np.ndarray:
        shape = len(coarse[i]) + 1, len(coarse[j]) + 1
        return np.bincount(rough[i] * shape[1] + rough[j], values, shape[0] * shape[1]).reshape(shape)

    gradient, weight = errors()
    gains = {(i, j): _quarters(grid(i, j, gradient), grid(i, j, weight))[1] for i in range(count) for j in range(i)}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:pairs]
    model.pair_tables = [np.zeros((len(coarse[i]) + 1, len(coarse[j]) + 1)) for i, j in model.pairs]
    for _ in range(rounds // 3):
        for (i, j), table in zip(model.pairs, model.pair_tables, strict=True):
            gradient, weight = errors()
            step = rate * _quarters(grid(i, j, gradient), grid(i, j, weight))[0]
            table += step
            total += step[rough[i], rough[j]]
    return model
