"""Find the sets of a group that overlap enough, with a tree of bitmaps.

Each set has a bitmap with a bit for every element. Sets that look alike lie next
to each other; a node of the tree holds the OR of its sets' bitmaps and their
smallest and largest size. Two nodes are compared before the sets below them: no
pair below can share more elements than the nodes have common bits, plus the
elements that fell on a bit already taken. Pairs of nodes that cannot reach the
threshold are left, and so are those whose sets are all connected already.
"""

from __future__ import annotations

import numpy as np

BITS = 4096
LEAF, FAN = 8, 4


class SignatureTree:
    def __init__(self, sets: list[np.ndarray], labels: np.ndarray, percent: int):
        """``sets`` are sorted distinct hashes, none empty; equal ``labels`` mean already connected."""
        sizes = np.array([len(x) for x in sets])
        lowest = np.array([x[0] for x in sets])
        self.order = np.lexsort((lowest, np.round(np.log(sizes) * 8)))
        self.sets = [sets[k] for k in self.order]
        self.sizes, self.labels, self.percent = sizes[self.order], labels[self.order].copy(), percent
        bits = np.zeros((len(sets), BITS // 64), np.uint64)
        for row, own in zip(bits, self.sets):
            flags = np.zeros(BITS, bool)
            flags[(own % np.uint64(BITS)).astype(np.int64)] = True
            row[:] = np.packbits(flags).view(np.uint64)
        # (bits, most elements beside the bits, smallest size, largest size) by level, sets first
        self.levels = [(bits, self.sizes - np.bitwise_count(bits).sum(1), self.sizes, self.sizes)]
        step = LEAF
        while len(self.levels[-1][0]) > 1 or len(self.levels) < 2:
            bits, extra, least, most = self.levels[-1]
            at = np.arange(0, len(bits), step)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.maximum.reduceat(extra, at), np.minimum.reduceat(least, at), np.maximum.reduceat(most, at)))
            step = FAN
        self.found: list[tuple[int, int]] = []

    def links(self) -> list[tuple[int, int]]:
        """Pairs of places in ``sets`` that overlap enough; they connect all that such pairs connect."""
        self._visit(len(self.levels) - 1, 0, 0)
        return [(int(self.order[a]), int(self.order[b])) for a, b in self.found]

    def _below(self, level: int, node: int) -> range:
        step = LEAF if level == 1 else FAN
        return range(node * step, min((node + 1) * step, len(self.levels[level - 1][0])))

    def _connected(self, level: int, a: int, b: int) -> bool:
        width = LEAF * FAN ** (level - 1)
        one = self.labels[a * width]
        return bool((self.labels[a * width : (a + 1) * width] == one).all() and (self.labels[b * width : (b + 1) * width] == one).all())

    def _visit(self, level: int, a: int, b: int) -> None:
        bits, extra, least, most = self.levels[level]
        larger = max(least[a], least[b])
        if 100 * min(most[a], most[b]) < self.percent * larger or self._connected(level, a, b):
            return
        if 100 * (int(np.bitwise_count(bits[a] & bits[b]).sum()) + min(extra[a], extra[b])) < self.percent * larger:
            return
        if level == 1:
            self._compare(self._below(1, a), self._below(1, b))
            return
        left, right = self._below(level, a), self._below(level, b)
        if a == b:
            for x in left:
                self._visit(level - 1, x, x)
        for x in left:
            for y in right:
                if x < y:
                    self._visit(level - 1, x, y)

    def _compare(self, left: range, right: range) -> None:
        bits, extra, sizes, _ = self.levels[0]
        a, b = slice(left.start, left.stop), slice(right.start, right.stop)
        most = np.bitwise_count(bits[a, None] & bits[None, b]).sum(2) + np.minimum(extra[a, None], extra[None, b])
        possible = (100 + self.percent) * most >= self.percent * (sizes[a, None] + sizes[None, b])
        possible &= self.labels[a, None] != self.labels[None, b]
        for x, y in np.argwhere(possible):
            x, y = left.start + int(x), right.start + int(y)
            if x < y and self.labels[x] != self.labels[y]:
                both = len(np.intersect1d(self.sets[x], self.sets[y], assume_unique=True))
                if 100 * both >= self.percent * (self.sizes[x] + self.sizes[y] - both):
                    self.found.append((x, y))
                    self.labels[self.labels == self.labels[y]] = self.labels[x]
