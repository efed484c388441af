"""Whole columns of text as numpy arrays, for use inside Arrow-batched tasks.

A text column arrives in a task as one byte buffer with offsets. The functions
here find the words of all its texts at once and give each word a 64-bit hash, so
that operators compare and count words without making a Python object for each.
Hashes depend on the bytes alone: every worker and every retry computes the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; temporary arrays take about thirty times as much.
SLICE_BYTES = 4 << 20
#: Text bytes that a model scores at once; it looks up several numbers for each byte, which take about a hundred times as much.
SCORED_BYTES = 1 << 20
HASH_BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans, true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Bytes of words that white space (space, tab, line ends, form feeds) separates.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of lines.
NOT_NEWLINE = ~byte_set((0x0A, 0x0A))
#: Bytes of lower-cased words made of a-z, digits and everything outside ASCII.
WORD_LETTERS = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of a column in order: text number, byte range and hash of each."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def text_slices(batches: Iterable[pa.RecordBatch], column: str,
                most: int = SLICE_BYTES, most_rows: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, offsets) for runs of rows with about ``most`` bytes of text.

    A longer text comes alone and whole. Null texts count as empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
            last = min(last, first + most_rows)
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """The distinct values in order; for hashes faster than ``np.unique``."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])[:len(x)]]


#: One random-looking value per byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse, modulo 2**64."""
    def of(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)
    return of(BASE), of(pow(BASE, -1, 2**64))


def range_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial hash of every byte range, from differences of one running sum."""
    keys = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        low = start[i]
        j = max(i + 1, int(np.searchsorted(end, low + HASH_BLOCK, "right")))
        n = int(end[j - 1] - low)
        power, inverse = _powers(HASH_BLOCK if n <= HASH_BLOCK else n)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data[low:low + n]] * power[:n], out=total[1:])
        s, e = start[i:j] - low, end[i:j] - low
        keys[i:j] = (total[e] - total[s]) * inverse[s]
        i = j
    return mix(keys)


def runs_of(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all maximal runs of ``word_bytes`` in each text, in order."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    edges = offsets[:-1][filled]
    first[edges] = inside[edges]
    edges = offsets[1:][filled] - 1
    last[edges] = inside[edges]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words_of(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """All maximal runs of ``word_bytes`` in each text, in order, with their hashes."""
    start, end = runs_of(data, offsets, word_bytes)
    if not len(start):
        return Words(start, start, end, np.zeros(0, np.uint64))
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end, range_keys(data, start, end))


def word_key(word: str) -> int:
    """The hash that ``words_of`` gives this word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(range_keys(data, np.array([0]), np.array([len(data)]))[0])


def windows_of(text: np.ndarray, key: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every n neighbouring words of one text."""
    count = len(key) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = total * np.uint64(BASE) + key[i:i + count]
    first = np.flatnonzero(text[:count] == text[n - 1:])
    return first, mix(total[first])


def characters_before(data: np.ndarray) -> np.ndarray:
    """Code points before each byte position, the end included."""
    count = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=count[1:])
    return count
