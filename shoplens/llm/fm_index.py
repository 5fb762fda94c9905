"""A full-text index over a sequence of symbols: counts and finds phrases by backward search.

The suffixes of the sequence are sorted once. What is kept is the symbol before each suffix, as a
wavelet matrix that answers "how often does this symbol occur before here", and the position of
every 16th suffix. All phrases of one length are searched together.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The start positions of all suffixes in sorted order, by doubling the compared length."""
    n = len(symbols)
    rank, compared = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[:max(0, n - compared)] = rank[compared:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        steps = np.diff(key[order]) > 0
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(steps)])
        if steps.all():
            return order
        compared *= 2


class FmIndex:
    """Indexes ``symbols``, which are 1 or more; 0 is added as their end."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int64)
        order = suffix_order(text)
        self.n = len(text)
        self.before = text[order - 1]
        sampled = order % SAMPLE_EVERY == 0
        self.sampled, self.samples = np.append(0, np.cumsum(sampled)), order[sampled]
        self.levels, row = [], self.before
        width = int(text.max()).bit_length()
        for bit in range(width - 1, -1, -1):
            ones = (row >> bit) & 1
            self.levels.append((bit, np.append(0, np.cumsum(ones)).astype(np.int32), int((ones == 0).sum())))
            row = np.concatenate([row[ones == 0], row[ones == 1]])
        counts = np.bincount(text, minlength=1 << width)
        self.first = np.cumsum(counts) - counts
        symbol = np.arange(1 << width)
        self.zero = self._descend(symbol, np.zeros(len(symbol), dtype=np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            above = ones[at]
            at = np.where((symbol >> bit) & 1, zeros + above, at - above)
        return at

    def back(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the suffixes before row ``at`` lie once ``symbol`` is put in front of them."""
        return self.first[symbol] + self._descend(symbol, at) - self.zero[symbol]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of the phrases (one a row): the phrase's row number and the position."""
        rows = np.arange(len(phrases))
        lo, hi = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.n)
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[rows, column]
            known = symbol < len(self.first)
            rows, symbol, lo, hi = rows[known], symbol[known], lo[known], hi[known]
            lo, hi = self.back(symbol, lo), self.back(symbol, hi)
            found = lo < hi
            rows, lo, hi = rows[found], lo[found], hi[found]
        n = hi - lo
        return np.repeat(rows, n), self.locate(
            np.repeat(lo, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))

    def locate(self, at: np.ndarray) -> np.ndarray:
        """The positions of the suffixes in rows ``at``: steps back to a row whose position is kept."""
        position = np.zeros(len(at), dtype=np.int64)
        left, steps = np.arange(len(at)), 0
        while len(left):
            kept = self.sampled[at + 1] > self.sampled[at]
            position[left[kept]] = self.samples[self.sampled[at[kept]]] + steps
            left, at = left[~kept], at[~kept]
            at = self.back(self.before[at], at)
            steps += 1
        return position
