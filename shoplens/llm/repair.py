"""Re-Pair grammar compression of token ids, with random access to any range of them.

Frequent pairs of neighbouring symbols are replaced by new symbols, round after round. What is kept
is the shortened sequence, a rule (two earlier symbols) for each new symbol, and how many ids each
rule stands for. The lengths tell which symbols hold a wanted range, so only those are expanded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROUNDS = 6
RULES_A_ROUND = 2_048
LEAST_COUNT = 8


@dataclass
class Grammar:
    """``symbols`` below ``base`` are ids; ``base + r`` stands for the two symbols of ``rules[r]``."""
    base: int
    symbols: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray

    def decode(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """The ids from position ``start`` up to ``end``."""
        sizes = np.concatenate([np.ones(self.base, dtype=np.int64), self.lengths])
        after = np.cumsum(sizes[self.symbols])
        total = int(after[-1]) if len(after) else 0
        end = total if end is None else min(end, total)
        if start >= end:
            return np.zeros(0, dtype=np.uint32)
        first, last = np.searchsorted(after, start, side="right"), np.searchsorted(after, end - 1, side="right")
        wanted = self.symbols[first:last + 1]
        skipped = start - (int(after[first - 1]) if first else 0)
        return self._expand(wanted)[skipped:skipped + end - start]

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        """Every rule's ids lie one after another in ``flat``, behind the plain ids."""
        starts = np.arange(self.base + len(self.rules))
        starts[self.base:] = self.base + np.cumsum(self.lengths) - self.lengths
        sizes = np.concatenate([np.ones(self.base, dtype=np.int64), self.lengths])
        flat = np.arange(self.base + int(self.lengths.sum()), dtype=np.uint32)
        for (a, b), at in zip(self.rules.tolist(), starts[self.base:].tolist()):
            for part in (a, b):
                size = sizes[part]
                flat[at:at + size] = flat[starts[part]:starts[part] + size]
                at += size
        n = sizes[symbols]
        return flat[np.repeat(starts[symbols] - np.cumsum(n) + n, n) + np.arange(n.sum())]


def compress(ids: np.ndarray, base: int) -> Grammar:
    """A grammar for ``ids``, all of them below ``base``."""
    rules: list[np.ndarray] = []
    lengths = np.ones(base, dtype=np.int64)
    # Two symbols make one sortable number; small vocabularies fit 32 bits.
    narrow = base + ROUNDS * RULES_A_ROUND <= 1 << 16
    kind, shift = (np.uint32, 16) if narrow else (np.uint64, 32)
    symbols = ids.astype(kind)
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        pairs = (symbols[:-1] << kind(shift)) | symbols[1:]
        order = np.sort(pairs)
        edges = np.flatnonzero(np.concatenate([[True], order[1:] != order[:-1], [True]]))
        counts = np.diff(edges)
        frequent = np.flatnonzero(counts >= LEAST_COUNT)
        if not len(frequent):
            break
        best = frequent[np.argsort(-counts[frequent], kind="stable")[:RULES_A_ROUND]]
        chosen = np.sort(order[edges[best]])
        new = np.stack([chosen >> kind(shift), chosen & kind((1 << shift) - 1)], axis=1).astype(np.int64)
        symbols = _replace(symbols, new, len(lengths))
        rules.append(new)
        lengths = np.concatenate([lengths, lengths[new].sum(axis=1)])
    return Grammar(base, symbols, np.concatenate(rules) if rules else np.zeros((0, 2), dtype=np.int64),
                   lengths[base:])


def _replace(symbols: np.ndarray, new: np.ndarray, next_symbol: int) -> np.ndarray:
    """Put new symbols in place of the pairs ``new``; of overlapping ones, the first, third and so on."""
    # A small table, by first and second part, tells the rule of any two neighbours.
    firsts, row = np.unique(new[:, 0], return_inverse=True)
    seconds, column = np.unique(new[:, 1], return_inverse=True)
    rows, columns = np.zeros(next_symbol, dtype=np.int32), np.zeros(next_symbol, dtype=np.int32)
    rows[firsts], columns[seconds] = np.arange(1, len(firsts) + 1) * (len(seconds) + 1), np.arange(1, len(seconds) + 1)
    rules = np.zeros((len(firsts) + 1) * (len(seconds) + 1), dtype=np.int32)
    rules[(row + 1) * (len(seconds) + 1) + column + 1] = np.arange(1, len(new) + 1)
    found = rules[rows[symbols[:-1]] + columns[symbols[1:]]]
    at = np.flatnonzero(found)
    if not len(at):
        return symbols
    begins = np.concatenate([[True], np.diff(at) > 1])
    place = np.arange(len(at))
    use = (place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0
    at = at[use]
    symbols[at] = found[at] + (next_symbol - 1)
    keep = np.ones(len(symbols), dtype=bool)
    keep[at + 1] = False
    return symbols[keep]
