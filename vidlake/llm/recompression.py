"""Run-length grammars by recompression, and longest common extensions on them.

A sequence of symbols is shortened by turns: every block of one repeated symbol
becomes a symbol of its own, then every pair of a left and a right symbol does,
the alphabet being parted anew each time.  Equal stretches of the sequence are
shortened alike but for a symbol at each border, so two positions are compared
by climbing while their symbols agree and descending where they first differ,
with at most one step aside at each level.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd


@dataclass
class Level:
    symbols: np.ndarray
    first: np.ndarray  # where each symbol of the next level begins here, then the end
    parent: np.ndarray  # the symbol of the next level that each one belongs to
    pairs: bool  # how the next level was made: from pairs, or from blocks


class Grammar:
    """Grammar over whole numbers; negative ones part the sequence and must all differ.

    The first and the last symbol must be negative.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        self.symbols, self.names = symbols.astype(np.int64), int(symbols.max(initial=0)) + 1
        luck = np.random.default_rng(0)
        while ((self.symbols[1:] >= 0) & (self.symbols[:-1] >= 0)).any():
            repeated = self.symbols[1:] == self.symbols[:-1]
            if repeated.any():
                self._shorten(~repeated, pairs=False)
            inner = self.symbols >= 0
            right = (self.symbols.astype(np.uint64) * (luck.integers(1 << 63, dtype=np.uint64) * np.uint64(2) + np.uint64(1))) >> np.uint64(63) == 1
            apart = (right[1:] != right[:-1]) & inner[1:] & inner[:-1]
            joined = [apart & right[1:], apart & right[:-1]]
            joined = max(joined, key=np.count_nonzero)
            if joined.any():
                self._shorten(~joined, pairs=True)

    def _shorten(self, begins: np.ndarray, pairs: bool) -> None:
        """Add a level on which every symbol but those that don't begin one is joined to the one before."""
        begins = np.append(True, begins)
        first = np.append(np.flatnonzero(begins), len(begins)).astype(np.int32)
        lengths = np.diff(first)
        symbols = self.symbols[first[:-1]]
        new = np.flatnonzero(lengths > 1)
        other = self.symbols[first[new] + 1] if pairs else lengths[new].astype(np.int64)
        codes, distinct = pd.factorize(symbols[new] * (int(other.max()) + 1) + other)
        symbols[new] = self.names + codes
        self.levels.append(Level(self.symbols, first, np.cumsum(begins, dtype=np.int32) - 1, pairs))
        self.symbols, self.names = symbols, self.names + len(distinct)

    def common(self, a: np.ndarray, b: np.ndarray, backward: bool = False) -> np.ndarray:
        """How many symbols agree from the different positions ``a`` and ``b`` on, or back from them."""
        query, start, step = np.arange(len(a)), a, -1 if backward else 1
        stopped = []
        for level in self.levels:
            same = level.symbols[a] == level.symbols[b]
            stopped.append([(query[~same], a[~same], b[~same])])
            query, a, b = query[same], a[same], b[same]
            # What is left of the symbols of the next level that these positions lie in.
            (left_a, whole_a), (left_b, whole_b) = (self._left(level, p, backward) for p in (a, b))
            move = np.where(whole_a & whole_b, 0, np.minimum(left_a, left_b)) * step
            a, b = a + move, b + move
            on = (whole_a & whole_b) | (left_a == left_b)
            stopped[-1].append((query[~on], a[~on], b[~on]))
            query, a, b = query[on], level.parent[a[on]], level.parent[b[on]]
        for level, found in zip(reversed(self.levels), reversed(stopped), strict=True):
            if len(query):
                lengths = np.minimum(*(level.first[p + 1] - level.first[p] for p in (a, b)))
                a, b = (level.first[p + 1] - 1 if backward else level.first[p] for p in (a, b))
                same = level.symbols[a] == level.symbols[b]
                move = np.where(same, 1 if level.pairs else lengths, 0) * step
                a, b = a + move, b + move
            query, a, b = (np.concatenate(parts) for parts in zip((query, a, b), *found, strict=True))
        agreed = np.zeros(len(start), dtype=np.int64)
        agreed[query] = (a - start[query]) * step
        return agreed

    @staticmethod
    def _left(level: Level, p: np.ndarray, backward: bool) -> tuple[np.ndarray, np.ndarray]:
        begin, end = level.first[level.parent[p]], level.first[level.parent[p] + 1]
        return (p - begin + 1, p == end - 1) if backward else (end - p, p == begin)
