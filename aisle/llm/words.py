"""Words of many texts at once, as NumPy arrays of positions and 64-bit hashes.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``. In UTF-8 these bytes
occur only as themselves, so words are found without decoding the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WHITE = b" \t\n\x0b\x0c\r"
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(WHITE)] = False

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Kept(dict):
    """Values a process has worked out; they stay out of what is sent to other processes."""

    def __reduce__(self) -> tuple:
        return _Kept, ()


_powers = _Kept()


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, 1 << 16)
        steps = np.full(size, base & _MASK, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``values[start:end]``, equal for equal runs wherever they stand."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(_INVERSE, len(values) + 1)[starts]
               + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of several texts: byte positions in ``data`` and, per text, where its words begin."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # words of text i are first[i] .. first[i + 1] - 1

    def hashes(self) -> np.ndarray:
        return run_hashes(_BYTE_CODE[np.frombuffer(self.data, np.uint8)], self.starts, self.ends)


def split_words(texts: list[bytes]) -> Words:
    """All words of ``texts``; texts are joined by a newline, so no word spans two of them."""
    data = b"\n".join(texts)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = _IS_WORD[np.frombuffer(data, np.uint8)]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
