"""A compressed full-text index over sequences of words.

The text's Burrows-Wheeler transform is kept in a wavelet matrix: one bit of
each symbol on every level, with running counts.  That answers how often a word
precedes the occurrences of a phrase, and so extends a phrase to the left.
Thousands of phrases are extended side by side.
"""

from __future__ import annotations

import numpy as np


class FmIndex:
    """Index of ``text``, whole numbers from 1 on with a 0 after each sequence.

    Phrases of up to ``depth`` words can be searched.
    """

    def __init__(self, text: np.ndarray, depth: int):
        n = len(text)
        order = self._suffixes(text, depth)
        before = text[order - 1]  # what stands before the first suffix is the last 0
        counts = np.bincount(text, minlength=int(text.max()) + 1)
        self.levels = []
        now = before
        place = np.zeros(len(counts), np.int64)
        symbols = np.arange(len(counts))
        for level in reversed(range(int(text.max()).bit_length())):
            bit = (now >> level) & 1 == 1
            packed = np.zeros(-(-(n + 1) // 64) * 8, np.uint8)
            some = np.packbits(bit, bitorder="little")
            packed[:len(some)] = some
            words = packed.view(np.uint64)
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((level, words, ones, n - int(bit.sum())))
            now = np.concatenate([now[~bit], now[bit]])
            place = self._step(self.levels[-1], symbols, place)
        #: Where the suffixes that start with each word begin, less what the levels add.
        self.shift = np.cumsum(counts) - counts - place
        self.size = n

    @staticmethod
    def _suffixes(text: np.ndarray, depth: int) -> np.ndarray:
        """Starts of all suffixes in order of their first ``depth`` words, by doubling."""
        rank, done, n = text.astype(np.int64), 1, len(text)
        order = np.argsort(rank, kind="stable")
        while done < min(depth, n):
            key = rank * (n + 1)
            key[:n - done] += rank[done:] + 1
            order = np.argsort(key, kind="stable")
            key = key[order]
            rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
            done *= 2
        return order

    @staticmethod
    def _step(level: tuple, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        bit, words, ones, zeros = level
        block = at >> 6
        below = np.left_shift(np.uint64(1), (at & 63).astype(np.uint64)) - np.uint64(1)
        rank = ones[block] + np.bitwise_count(words[block] & below)
        return np.where((word >> bit) & 1 == 1, zeros + rank, at - rank)

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of phrases ``low:high`` with ``word`` put before each."""
        both, words = np.concatenate([low, high]), np.concatenate([word, word])
        for level in self.levels:
            both = self._step(level, words, both)
        both += self.shift[words]
        return both[:len(low)], both[len(low):]

    def matching_statistics(self, text: np.ndarray, ends: np.ndarray, most: int, times: int) -> np.ndarray:
        """For each end, the length of the longest phrase before it that occurs ``times`` or more.

        Phrases longer than ``most`` count as that; a 0 in ``text`` ends every phrase.
        """
        length = np.zeros(len(ends), np.int64)
        alive, low, high = np.arange(len(ends)), np.zeros(len(ends), np.int64), np.full(len(ends), self.size)
        for step in range(most):
            word = text[ends[alive] - step - 1]
            low, high = self.extend(word, low, high)
            ok = (high - low >= times) & (word > 0)
            alive, low, high = alive[ok], low[ok], high[ok]
            length[alive] = step + 1
            if not len(alive):
                break
        return length
