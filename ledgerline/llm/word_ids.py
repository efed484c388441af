"""Token ids of words, remembered by each worker.

A tokenizer that never joins words can encode every distinct word once. A worker keeps the
ids of the words it has met, up to a fixed number of words, and assembles whole columns of
texts from them with array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerline.llm.text_arrays import range_keys

#: Words whose ids a worker remembers; it starts afresh beyond that.
REMEMBERED_WORDS = 500_000

#: Encodes distinct words: all their ids in a row, and the number of ids of each.
Encode = Callable[[list], tuple[np.ndarray, np.ndarray]]


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers of all given ranges in a row."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)


def distinct_strings(data: np.ndarray, length: np.ndarray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The distinct strings among those that lie in ``data`` one behind the other, and the number of each one's string."""
    ends = np.concatenate([[0], np.cumsum(length)])
    found = pa.Array.from_buffers(pa.large_string(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
    return found.dictionary, found.indices.to_numpy()


def spread(ids: np.ndarray, length: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each string in ``which`` in a row and their number, from those of the distinct strings."""
    start = np.cumsum(length) - length
    return ids[ranges(start[which], length[which])], length[which]


class WordIds:
    """Looks up the ids of words, encoding those not met before."""

    def __init__(self, encode: Encode, most: int = REMEMBERED_WORDS) -> None:
        self.encode, self.most = encode, most
        self.forget()

    def forget(self) -> None:
        self.place: dict = {}
        self.ids, self.start, self.length = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __call__(self, words: Sequence) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in a row, and the number of ids of each word."""
        new = [w for w in dict.fromkeys(words) if w not in self.place]
        if new and len(new) + len(self.place) > self.most:
            self.forget()
            new = list(dict.fromkeys(words))
        if new:
            ids, length = self.encode(new)
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(length) - length])
            self.ids, self.length = np.concatenate([self.ids, ids]), np.concatenate([self.length, length])
        at = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))
        return self.ids[ranges(self.start[at], self.length[at])], self.length[at]


class WordTable:
    """Looks up the ids of distinct words like ``WordIds``, but keeps them in arrays.

    A word takes about 50 bytes, a quarter of what a dictionary needs. Words are found by their
    hashes and then compared, so that two words with one hash keep their own ids.
    """

    def __init__(self, encode: Encode, most_bytes: int) -> None:
        self.encode, self.most_bytes = encode, most_bytes
        self.forget()

    def forget(self) -> None:
        """Start with the empty word alone, which has no ids."""
        self.words = pa.array([""], pa.large_string())
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(2, np.int64)
        # hashes in order, and the word that each belongs to
        self.key, self.word = np.zeros(1, np.uint64), np.zeros(1, np.int32)

    def nbytes(self) -> int:
        return sum(x.nbytes for x in (self.words, self.ids, self.ends, self.key, self.word))

    def __call__(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the distinct words in a row, and the number of ids of each word."""
        if self.nbytes() > self.most_bytes:
            self.forget()
        edges = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
        key = range_keys(np.frombuffer(words.buffers()[2] or b"", np.uint8), edges[:-1], edges[1:])
        place = np.searchsorted(self.key, key)
        nearest = np.minimum(place, len(self.key) - 1)
        found = np.flatnonzero(self.key[nearest] == key)
        at = self.word[nearest[found]]
        same = pc.equal(self.words.take(pa.array(at)), words.take(pa.array(found))).to_numpy(zero_copy_only=False)
        which = np.full(len(words), -1)
        which[found[same]] = at[same]
        new = np.flatnonzero(which < 0)
        if len(new):
            which[new] = np.arange(len(self.words), len(self.words) + len(new))
            self.add(words.take(pa.array(new)))
            new = new[np.argsort(key[new])]
            self.key, self.word = np.insert(self.key, place[new], key[new]), np.insert(self.word, place[new], which[new])
        length = self.ends[which + 1] - self.ends[which]
        return self.ids[ranges(self.ends[which], length)], length

    def add(self, words: pa.LargeStringArray) -> None:
        ids, length = self.encode(words.to_pylist())
        self.words = pa.concat_arrays([self.words, words])
        self.ids, self.ends = np.concatenate([self.ids, ids]), np.concatenate([self.ends, self.ends[-1] + np.cumsum(length)])
