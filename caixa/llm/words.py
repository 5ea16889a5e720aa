"""Whole columns of texts as flat word arrays.

A word is a run of bytes other than the ASCII white space ``\\x20`` and
``\\x09``-``\\x0D``.  Texts are taken about a megabyte at a time, so memory does
not depend on the number of rows in an Arrow batch; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

_rng = np.random.default_rng(20240607)
_LETTER = _rng.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C13  # 3 modulo 8, so its powers repeat as late as they can
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int, step: int, name: str) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), step, np.uint64)
        factors[0] = 1
        _powers[name] = have = np.multiply.accumulate(factors)
    return have[:n]


@dataclass
class Words:
    """Texts of ``offsets[i]:offsets[i+1]`` in ``data``; their words are ``first[i]:first[i+1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` takes A-Z as a-z."""
        n = len(self.data)
        letters = _LETTER[_LOWER[self.data] if lower else self.data]
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(letters * _power(n, _STEP, "up"), out=total[1:])
        back = _power(n + 1, pow(_STEP, -1, 1 << 64), "down")
        return mix((total[self.ends] - total[self.starts]) * back[self.starts])

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of every run of ``k`` consecutive values; runs may span texts."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[i:i + n]
    return mix(total)


def runs_inside(first: np.ndarray, k: int, n: int) -> np.ndarray:
    """For each of ``n`` run starts, whether the run stays inside one text."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return owner[:n] == owner[k - 1:k - 1 + n]


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (null: empty) and each text's offset."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, between: np.ndarray = IS_SPACE) -> Words:
    """``between`` tells for each byte value whether it separates words."""
    data, offsets = flat(texts)
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(between[data], out=inside[:-1])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows whose texts in ``column`` take about ``limit`` bytes together."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = flat(batch[column])
            at = 0
            while at < batch.num_rows:
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
                yield batch.slice(at, to - at)
                at = to
