"""64-bit hashes of words and of runs of words."""

from __future__ import annotations

import numpy as np
import xxhash

# Words kept per Python worker (about 120 bytes each) before the cache starts afresh.
MAX_CACHED_WORDS = 250_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _Hashes()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_hashes.__getitem__, words), dtype=np.uint64, count=len(words))


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words; none if there are fewer.

    Runs of twice the length are joined from two halves, so the work grows with the
    logarithm of the length.
    """
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    found, done, runs, size = None, 0, words, 1
    while True:
        if length & size:
            part = runs[done : done + n]
            found = part.copy() if found is None else _join(found, part)
            done += size
        if done == length:
            return found
        runs = _join(runs[:-size], runs[size:])
        size *= 2


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a * _FACTOR) ^ (a >> np.uint64(29))
    x = (x + b) * _MIX
    return x ^ (x >> np.uint64(32))
