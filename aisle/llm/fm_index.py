"""A compressed full-text index over word numbers: BWT in a wavelet matrix, searched backward.

All searches run for many patterns at once, as NumPy arrays of suffix intervals.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sorted order of all suffixes, by prefix doubling; a suffix sorts before its extensions."""
    n = len(symbols)
    rank = symbols.astype(np.int64) + 1
    width = 1
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[:n - width] = rank[width:]
        key = rank * (int(rank.max()) + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.ones(n, dtype=np.int64)
        new[1:] += np.cumsum(key[order][1:] != key[order][:-1])
        rank = np.empty(n, dtype=np.int64)
        rank[order] = new
        width *= 2
        if new[-1] == n or width >= n:
            return order


class FMIndex:
    """Counts how often word sequences occur in ``symbols`` (numbers from 0)."""

    def __init__(self, symbols: np.ndarray) -> None:
        order = suffix_array(symbols)
        column = symbols[order - 1].astype(np.int64)
        self.size = len(symbols)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels = []
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = (column >> bit) & 1 == 1
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, dtype=bool)),
                                 bitorder="little").view(np.uint64)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, counts, self.size - int(ones.sum())))
            column = np.concatenate([column[~ones], column[ones]])

    def _rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Occurrences of ``symbol`` among the first ``position`` BWT entries, plus where its run starts."""
        for bit, packed, counts, zeros in self.levels:
            word, rest = position >> 6, (position & 63).astype(np.uint64)
            ones = counts[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1)))
            position = np.where((symbol >> bit) & 1 == 1, zeros + ones, position - ones)
        return position

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix intervals of the patterns with ``symbol`` put before them."""
        run = self._rank(symbol, np.zeros_like(low))
        return (self.before[symbol] + self._rank(symbol, low) - run,
                self.before[symbol] + self._rank(symbol, high) - run)


def repeated_windows(index: FMIndex, symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which windows ``symbols[start:start + length]`` occur at least twice in the index.

    Streams every window from its last word backward. The matching statistic of
    a window end is how far its interval keeps two suffixes; a window is
    reported when that reaches ``length``, and leaves the search when it can't.
    """
    alive = np.arange(len(starts))
    last = symbols[starts + length - 1]
    low, high = index.before[last], index.before[last + 1]
    for back in range(2, length + 1):
        keep = high - low >= 2
        alive, low, high = alive[keep], low[keep], high[keep]
        if not len(alive):
            break
        low, high = index.extend(low, high, symbols[starts[alive] + length - back])
    found = np.zeros(len(starts), dtype=bool)
    found[alive[high - low >= 2]] = True
    return found
