"""Words of whole Arrow text columns as 64-bit hashes, without a loop over rows.

A word is a run of characters other than the blank and the control characters
tab to carriage return. Texts are read as the UTF-8 bytes that Arrow holds, so
a batch of documents is one byte array. Word hashes are polynomial sums over
the bytes; they depend on the bytes alone and agree between processes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Text bytes handled at a time; bounds the arrays that a task holds. A text
# that is longer is handled alone.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """Words of some texts: ``first[i]:first[i + 1]`` are those of text i."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray  # byte position of each word in ``data``
    end: np.ndarray
    data: np.ndarray  # bytes of the texts
    bounds: np.ndarray  # byte position at which each text begins, and the end


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            size = max(n, CHUNK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down[:n]


class RangeHasher:
    """Hashes any byte range of ``data`` at a fixed cost."""

    def __init__(self, data: np.ndarray):
        up, self.down = _Powers.get(len(data) + 1)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=self.total[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.down[start] + (end - start).astype(np.uint64))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte range ``data[start:end]``."""
    return RangeHasher(data).of(start, end)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text begins; null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def split_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Find and hash the words between the given text bounds."""
    inside = ~_BLANK[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]  # a word ends where its text ends
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(range_hashes(data, start, end), np.searchsorted(start, bounds), start, end, data, bounds)


def slices(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut a text column into runs of rows of about ``limit`` bytes at most."""
    _, bounds = text_bytes(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield slice(at, to)
        at = to


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and where each text's begin.

    A text with fewer words has none.
    """
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, np.uint64), np.zeros(len(words.first), np.int64)
    total = np.zeros(n - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words.hashes[i : n - size + 1 + i]
    counts = np.maximum(np.diff(words.first) - size + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], counts)
    return mix(total[at]), first


def take_runs(values: np.ndarray, first: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put the runs ``values[first[i]:first[i + 1]]`` for i in ``which`` one after the other.

    Also returns where each of them begins, and the end.
    """
    sizes = (first[1:] - first[:-1])[which]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(ends[-1]) + np.repeat(first[which] - ends[:-1], sizes)], ends
