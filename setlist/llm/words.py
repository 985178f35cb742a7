"""Hashes of words and of runs of words, computed inside tasks.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return), which is what ``bytes.split`` cuts.
"""

from __future__ import annotations

import numpy as np
import xxhash

MAX_CACHED_WORDS = 100_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class _WordHashes(dict):
    """Hashes of words seen by this worker; forgotten when there are too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def _power(base: int, count: int) -> np.ndarray:
    if len(_powers[base]) < count:
        steps = np.full(max(count, 1 << 15), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:count]


class RunHashes:
    """64-bit hashes of any run of consecutive words of one text, in constant time each."""

    def __init__(self, hashes: np.ndarray):
        self.size = len(hashes)
        self._sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(hashes * _power(_BASE, self.size), out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the words from each start up to its end (exclusive)."""
        return (self._sums[ends] - self._sums[starts]) * _power(_INVERSE, self.size + 1)[starts]

    def every(self, length: int) -> np.ndarray:
        """Hashes of all runs of ``length`` words, in order."""
        count = max(self.size - length + 1, 0)
        return (self._sums[length:length + count] - self._sums[:count]) * _power(_INVERSE, count)
