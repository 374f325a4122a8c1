"""An FM-index over a sequence of word numbers.

The suffixes of the sequence are sorted once. What is kept is the symbol before
each suffix, in a wavelet matrix, and the positions of some of the suffixes.
All phrases are searched at once, from their last word to their first.
"""

from __future__ import annotations

import numpy as np

#: Every so manieth position is stored; the others are found by walking left.
SAMPLE = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The positions in the order of their suffixes.

    0 is a break. Each break differs from all others, so a comparison ends there.
    The last symbol must be a break.
    """
    breaks = symbols == 0
    rank = np.where(breaks, np.cumsum(breaks) - 1, symbols.astype(np.int64) + breaks.sum() - 1)
    step = 1
    while True:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1 if step < len(rank) else 0
        key = rank * (len(rank) + int(symbols.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank[order] = new
        if new[-1] == len(rank) - 1:
            return order
        step *= 2


class FmIndex:
    def __init__(self, symbols: np.ndarray):
        """``symbols``: word numbers from 1, with 0 between texts and at the end."""
        order = suffix_order(symbols)
        before = symbols[order - 1]
        self.size = len(symbols)
        counts = np.bincount(symbols)
        self.start = np.concatenate([[0], np.cumsum(counts)])
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        row = before
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = (row >> bit) & 1
            self.levels.append((bit, ones, np.concatenate([[0], np.cumsum(ones)]), int(len(row) - ones.sum())))
            row = np.concatenate([row[ones == 0], row[ones == 1]])
        every = np.arange(len(counts))
        self.first = self._descend(every, np.zeros(len(counts), np.int64))
        # A text's first word is always sampled: a walk never passes a break.
        sampled = (order % SAMPLE == 0) | (before == 0)
        self.sampled, self.position = sampled, order[sampled]
        self.samples = np.concatenate([[0], np.cumsum(sampled)])

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, _, ones, zeros in self.levels:
            at = np.where((symbol >> bit) & 1, zeros + ones[at], at - ones[at])
        return at

    def _step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the suffixes that begin with ``symbol`` lie, before those counted by ``at``."""
        return self.start[symbol] + self._descend(symbol, at) - self.first[symbol]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes, from and to, that begin with each phrase; a row is padded with 0 on its left."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        known = phrases < len(self.first)
        for column in range(phrases.shape[1] - 1, -1, -1):
            high = np.where(known[:, column], high, low)
            active = np.flatnonzero((phrases[:, column] > 0) & (low < high))
            symbol = phrases[active, column]
            low[active], high[active] = self._step(symbol, low[active]), self._step(symbol, high[active])
        return low, high

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence."""
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(low)), count)
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
        found, walked = np.full(len(at), -1, np.int64), np.zeros(len(at), np.int64)
        open_ = np.arange(len(at))
        while len(open_):
            here = at[open_]
            done = self.sampled[here]
            found[open_[done]] = self.position[self.samples[here[done]]] + walked[open_[done]]
            open_, here = open_[~done], here[~done]
            symbol, below = np.zeros(len(here), np.int64), here
            for bit, bits, ones, zeros in self.levels:
                one = bits[below]
                symbol |= one << bit
                below = np.where(one, zeros + ones[below], below - ones[below])
            at[open_] = self.start[symbol] + below - self.first[symbol]
            walked[open_] += 1
        return phrase, found
