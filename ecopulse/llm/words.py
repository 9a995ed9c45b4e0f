"""Words and word n-grams of whole Arrow columns of text, as numpy arrays.

Texts are handled as one run of UTF-8 bytes, so the cost per word is a few
array operations and no Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Small blocks keep the temporary arrays, some fifty bytes per byte of text, out of the way of other tasks.
BLOCK_BYTES = 1 << 18
# Multiplier of the rolling sum that word hashes are taken from; any odd 64-bit number with well mixed bits.
BASE = 0x9E3779B97F4A7C15


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes (a longer text comes alone).

    Yields the first row, the bytes, and the offsets of the rows in them; null counts as empty.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and its inverse modulo 2 ** 64, for i below ``size``."""
    out = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        run = np.full(size, base, np.uint64)
        run[0] = 1
        out.append(np.cumprod(run, dtype=np.uint64))
    return out[0], out[1]


def powers_for(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Powers for every byte of ``data``; all but single long texts share one table."""
    return _powers(BLOCK_BYTES if len(data) <= BLOCK_BYTES else 1 << len(data).bit_length())


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of a block: the row, the bytes from start to end, and a 64-bit hash of each."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    rows: int

    def bounds(self) -> np.ndarray:
        """Where the words of each row begin, with the total at the end."""
        return np.searchsorted(self.row, np.arange(self.rows + 1))


def _table(is_word) -> np.ndarray:
    return np.array([is_word(b) for b in range(256)])


NOT_BLANK = _table(lambda b: b != 0x20 and not 9 <= b <= 13)
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def split_words(data: np.ndarray, offsets: np.ndarray, kept: np.ndarray = NOT_BLANK) -> Words:
    """Words are maximal runs of bytes marked in ``kept``; A-Z count as a-z."""
    rows = len(offsets) - 1
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = kept[data]
    before = np.empty(len(data) + 1, bool)
    before[0], before[1:] = False, inside[:-1]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    start = np.flatnonzero(inside & (~before | border))
    end = np.flatnonzero(before & (~inside | border))
    power, inverse = powers_for(data)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((FOLDED[data].astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=total[1:])
    h = mixed((total[end] - total[start]) * inverse[start])
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end, h, rows)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of each row, in order, and where each row's begin.

    A row with fewer words gives its whole sequence as one; a row without words gives none.
    """
    bounds = words.bounds()
    count = np.diff(bounds)
    length = np.minimum(count, size)
    taken = np.where(count > 0, np.maximum(count - size, 0) + 1, 0)
    begins = np.concatenate(([0], np.cumsum(taken)))
    row = np.repeat(np.arange(words.rows), taken)
    at = np.arange(begins[-1]) - begins[row] + bounds[row]
    h = length[row].astype(np.uint64)
    for i in range(size):
        inside = i < length[row]
        step = mixed(h * np.uint64(BASE) + words.hash[np.minimum(at + i, len(words.hash) - 1)]) if len(at) else h
        h = np.where(inside, step, h)
    return h, begins
