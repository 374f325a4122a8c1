"""An additive model with pairwise interactions, boosted from shallow trees.

Each feature is cut into bins, and the model is a table of one number per bin, plus
tables over the bins of some pairs of features. Training goes round the features
again and again; each visit fits a small tree to what is still unexplained and
adds its leaves to the feature's table. A score is a sum of table entries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS, PAIR_BINS = 32, 8
PAIRS = 6
ROUNDS, PAIR_ROUNDS = 300, 60
RATE = 0.08
LEAVES = 3
#: Added to the weight of a leaf, so that rare bins stay near 0.
CAUTION = 3.0


@dataclass
class AdditiveModel:
    base: float = 0.0
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_cuts: list[np.ndarray] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 of each row."""
        total = np.full(len(features), self.base)
        for k, (cuts, table) in enumerate(zip(self.cuts, self.tables)):
            total += table[np.searchsorted(cuts, features[:, k], "right")]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[tuple(np.searchsorted(self.pair_cuts[k], features[:, k], "right") for k in (a, b))]
        return 1 / (1 + np.exp(-total))


def _cuts(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leaf values by bin of a tree with at most LEAVES leaves."""
    g, w = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + CAUTION)
    edges = [0, len(gradient)]
    while len(edges) <= LEAVES:
        best = (1e-9, 0)
        for a, b in zip(edges[:-1], edges[1:]):
            if b - a > 1:
                at = np.arange(a + 1, b)
                gains = gain(a, at) + gain(at, b) - gain(a, b)
                best = max(best, (float(gains.max()), int(at[gains.argmax()])))
        if not best[1]:
            break
        edges = sorted([*edges, best[1]])
    out = np.zeros(len(gradient))
    for a, b in zip(edges[:-1], edges[1:]):
        out[a:b] = (g[b] - g[a]) / (w[b] - w[a] + CAUTION)
    return out


def _quarters(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts each of two features once: its gain and leaf values."""
    pad = lambda x: np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    g, w = pad(gradient), pad(weight)
    best, leaves = 0.0, np.zeros_like(gradient)
    rows, columns = gradient.shape
    for a in range(1, rows):
        for b in range(1, columns):
            boxes = [(0, a, 0, b), (0, a, b, columns), (a, rows, 0, b), (a, rows, b, columns)]
            sums = [tuple(x[q, s] - x[p, s] - x[q, r] + x[p, r] for x in (g, w)) for p, q, r, s in boxes]
            gain = sum(x * x / (y + CAUTION) for x, y in sums)
            if gain > best:
                best, leaves = gain, np.zeros_like(gradient)
                for (p, q, r, s), (x, y) in zip(boxes, sums):
                    leaves[p:q, r:s] = x / (y + CAUTION)
    return best, leaves


def train(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the model. Without rows, or with one label only, it gives their smoothed share."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    columns = range(features.shape[1])
    model.cuts = [_cuts(features[:, k], BINS) for k in columns]
    model.pair_cuts = [_cuts(features[:, k], PAIR_BINS) for k in columns]
    binned = [np.searchsorted(model.cuts[k], features[:, k], "right") for k in columns]
    coarse = [np.searchsorted(model.pair_cuts[k], features[:, k], "right") for k in columns]
    model.tables = [np.zeros(len(cuts) + 1) for cuts in model.cuts]
    total = np.full(len(labels), model.base)
    for _ in range(ROUNDS):
        for k in columns:
            chance = 1 / (1 + np.exp(-total))
            size = len(model.tables[k])
            step = RATE * _tree(np.bincount(binned[k], labels - chance, size), np.bincount(binned[k], chance * (1 - chance), size))
            model.tables[k] += step
            total += step[binned[k]]

    def grid(a: int, b: int) -> tuple[float, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        shape = len(model.pair_cuts[a]) + 1, len(model.pair_cuts[b]) + 1
        cell = coarse[a] * shape[1] + coarse[b]
        return _quarters(*(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in (labels - chance, chance * (1 - chance))))

    gains = sorted(((grid(a, b)[0], a, b) for a in columns for b in columns if a < b), reverse=True)
    model.pairs = [(a, b) for _, a, b in gains[:PAIRS]]
    model.pair_tables = [np.zeros((len(model.pair_cuts[a]) + 1, len(model.pair_cuts[b]) + 1)) for a, b in model.pairs]
    for _ in range(PAIR_ROUNDS):
        for (a, b), table in zip(model.pairs, model.pair_tables):
            step = RATE * grid(a, b)[1]
            table += step
            total += step[coarse[a], coarse[b]]
    return model
