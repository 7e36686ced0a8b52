"""Word and word-run hashes used by the duplicate and leak searches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


def texts_of(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; a null is the empty text."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order and high bits look random."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers[base]
    if len(known) < n:
        steps = np.full(max(n, 4096), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps)
    return known[:n]


class RunHasher:
    """Hashes of runs of consecutive words of one text, from prefix sums."""

    def __init__(self, words: np.ndarray) -> None:
        n = len(words)
        self.prefix = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(words * _power(_BASE, n), out=self.prefix[1:])
        self.inverse = _power(_INVERSE, n + 1)

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for the words starts[i]..ends[i]-1 of each i."""
        return mix((self.prefix[ends] - self.prefix[starts]) * self.inverse[starts])

    def grams(self, size: int) -> np.ndarray:
        """Hashes of all runs of ``size`` words, by start."""
        n = len(self.prefix) - size
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self.prefix[size:] - self.prefix[:n]) * self.inverse[:n])
