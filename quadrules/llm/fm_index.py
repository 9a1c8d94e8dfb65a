"""An FM-index over sequences of word numbers, with vectorised search."""

from __future__ import annotations

import numpy as np

SAMPLE_STEP = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffixes of ``text`` in order, by prefix doubling. Every 0 ends a sequence and counts
    as a letter of its own, so equal sequences sort by place and no order goes past an end."""
    n = len(text)
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends) - 1, text + int(ends.sum())).astype(np.int64)
    order, step = np.argsort(rank, kind="stable"), 1
    while True:
        sorted_rank = rank[order]
        rank[order] = np.cumsum(np.concatenate([[0], sorted_rank[1:] != sorted_rank[:-1]]))
        if rank[order[-1]] == n - 1:
            return order
        following = np.zeros(n, dtype=np.int64)
        following[:-step] = rank[step:] + 1
        rank = rank * (n + 1) + following
        order, step = np.argsort(rank, kind="stable"), step * 2


class WaveletMatrix:
    """Ranks: how often a letter comes before a place, a bit of the letter at a time."""

    def __init__(self, letters: np.ndarray, bits: int):
        self._levels = []
        for bit in reversed(range(bits)):
            ones = (letters >> bit & 1).astype(bool)
            zeros_before = np.concatenate([[0], np.cumsum(~ones)])
            self._levels.append((bit, zeros_before))
            letters = np.concatenate([letters[~ones], letters[ones]])

    def rank(self, letter: np.ndarray, place: np.ndarray) -> np.ndarray:
        begin, end = np.zeros_like(place), place
        for bit, zeros in self._levels:
            one = (letter >> bit & 1).astype(bool)
            begin = np.where(one, zeros[-1] + begin - zeros[begin], zeros[begin])
            end = np.where(one, zeros[-1] + end - zeros[end], zeros[end])
        return end - begin


class FMIndex:
    """``text`` holds letters from 1 to ``letters``, and a 0 after each sequence."""

    def __init__(self, text: np.ndarray, letters: int):
        order = suffix_array(text)
        self._before = text[order - 1]
        self._tree = WaveletMatrix(self._before, max(1, letters.bit_length()))
        counts = np.bincount(text, minlength=letters + 1)
        self._smaller = np.concatenate([[0], np.cumsum(counts)])[:-1]
        # Places are kept at every eighth letter and at the start of each sequence.
        kept = (order % SAMPLE_STEP == 0) | (self._before == 0)
        self._samples_before = np.concatenate([[0], np.cumsum(kept)])
        self._samples = order[kept]
        self._n = len(text)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows (from, to) of the suffixes that begin with each phrase, by backward search.

        ``phrases`` has a row for each phrase, right-aligned."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self._n, dtype=np.int64)
        for back in range(1, phrases.shape[1] + 1):
            on = np.flatnonzero((back <= lengths) & (low < high))
            letter = phrases[on, -back]
            first = self._smaller[letter]
            low[on] = first + self._tree.rank(letter, low[on])
            high[on] = first + self._tree.rank(letter, high[on])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Places in the text of suffix rows: step back to a row whose place is kept."""
        rows, places = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        left, steps = np.arange(len(rows)), 0
        while len(left):
            at = rows[left]
            sample = self._samples_before[at]
            found = self._samples_before[at + 1] > sample
            places[left[found]] = self._samples[sample[found]] + steps
            left, at = left[~found], at[~found]
            letter = self._before[at]
            rows[left] = self._smaller[letter] + self._tree.rank(letter, at)
            steps += 1
        return places
