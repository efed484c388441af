"""Harmonic packing of documents into fixed-length training sequences.

A document's ids are cut at reciprocal fractions of the capacity C: whole sequences first,
then the longest C/k that fits, and so on while the rest is long. A bin of class k takes
exactly k pieces of that class, so each worker fills its bins alone, in one pass, without
knowing other lengths. Short rests go to classes of their own, with bounds that rise by
about an eighth. Only each worker's last, unfinished bins are packed again: their pieces are
dealt out anew in shares of bounded size, and every share is packed by best fit.

Defined cases: null and empty texts have only the end-of-document id; repeated rows are
packed as documents of their own; an empty table gives no sequence.
"""

from __future__ import annotations

import hashlib
import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.text_arrays import LOWER, NOT_SPACE, byte_set, runs_of, text_slices
from ledgerline.llm.word_ids import WordTable, distinct_strings, spread
from ledgerline.llm.worker_store import kept
from ledgerline.session import write_through

CAPACITY = 4096
#: Text bytes encoded at once; their words and ids take many times as much.
SLICE_BYTES = 1 << 20
END_OF_DOCUMENT = 2
#: Rests shorter than this share of the capacity are not cut again.
SHORTEST_CUT = 1 / 16
#: Bytes of words and ids that a worker remembers: more than a million words.
REMEMBERED_BYTES = 64 << 20
#: Words given to the tokenizer at once.
ENCODED_WORDS = 5_000
#: Ids of unfinished bins that one task packs again.
REPACK_IDS = 2_000_000
#: Sequence numbers: a task's number stands above these bits, repacked ones from the top bit on.
TASK_BITS, REPACKED = 32, 1 << 62

PLAIN_LETTERS, STOPS = byte_set((97, 122)), byte_set((44, 44), (46, 46))

PIECES = pa.schema([
    ("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("input_ids", pa.binary())])


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all words of lower-cased texts that the tokenizer encodes apart.

    White space separates them, and a comma or full stop behind plain letters is a word of its own.
    Other letters may become a letter and a mark, which the tokenizer joins with the punctuation.
    """
    start, end = runs_of(data, offsets, NOT_SPACE)
    others = np.zeros(len(data) + 1, np.int32)
    np.cumsum(~PLAIN_LETTERS[data], out=others[1:])
    mark = end[(end - start > 1) & STOPS[data[end - 1]] & (others[end - 1] == others[start])] - 1
    return np.sort(np.concatenate([start, mark]), kind="stable"), np.sort(np.concatenate([end, mark]), kind="stable")


class WordTokenizer:
    """One worker's tokenizer for texts whose words are encoded apart."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.word_end[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.word_ids = WordTable(self.encode_words, REMEMBERED_BYTES)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words."""
        plain = np.fromiter(map(str.isalpha, words), bool, len(words))
        order = np.argsort(~plain, kind="stable")
        items, n = [words[i] for i in order], int(plain.sum())
        runs = [self.encode_run(items[i:min(i + ENCODED_WORDS, last)], last == n)
                for first, last in ((0, n), (n, len(items))) for i in range(first, last, ENCODED_WORDS)]
        ids, length = (np.concatenate(x) for x in zip(*runs))
        return spread(ids, length, np.argsort(order))

    def encode_run(self, words: list[str], letters: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some words; those of letters alone go as one text, as each ends with a word-end token."""
        if letters:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.int32)
            ends = np.flatnonzero(self.word_end[ids])
            if len(ends) == len(words):
                return ids, np.diff(ends, prepend=-1)
        own = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for of in own for i in of], np.int32), np.array([len(of) for of in own], np.int64)

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text. The tokenizer ignores case and white space, so words are lower-cased and split first."""
        raw = [(t or "").encode() for t in texts]
        data, offsets = LOWER[np.frombuffer(b"".join(raw), np.uint8)], np.cumsum([0, *map(len, raw)])
        start, end = split_words(data, offsets)
        words, which = distinct_strings(data[NOT_SPACE[data]], end - start)
        ids, size = spread(*self.word_ids(words), which)
        ends = np.concatenate([[0], np.cumsum(size)])[np.searchsorted(start, offsets[1:])]
        return np.split(ids, ends[:-1])


def size_classes(capacity: int) -> tuple[list[int], list[int]]:
    """Pieces per bin of each class, in falling piece size: those cut to size, then those for rests."""
    last = max(1, int(1 / SHORTEST_CUT))
    rests = [last]
    while rests[-1] < capacity:
        rests.append(min(capacity, rests[-1] + max(1, rests[-1] // 8) if rests[-1] < 8 * last else rests[-1] * 2))
    return [k for k in range(1, last + 1) if capacity // k], rests


def cut(tokens: int, capacity: int, exact: list[int], rests: list[int]) -> Iterator[tuple[int, int]]:
    """Lengths and classes (pieces per bin; negative for rests) of a document's pieces."""
    for _ in range(tokens // capacity):
        yield capacity, 1
    tokens %= capacity
    for k in exact[1:]:
        if tokens >= capacity // k:
            yield capacity // k, k
            tokens -= capacity // k
    if tokens:
        yield tokens, -next(k for k in reversed(rests) if tokens <= capacity // k)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` ids.

    Returns a row per piece: ``id_col``, ``start`` (ids of its document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and ``input_ids`` as
    little-endian unsigned 32-bit integers. The packed pieces are written once, so that
    sequence numbers hold even if a task runs again.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    name, shared = hashlib.sha256(definition.encode()).hexdigest(), spark.sparkContext.broadcast(definition)
    exact, rests = size_classes(capacity)

    def rows_of(pieces: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*pieces), PIECES)], schema=PIECES)

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, waiting = kept(f"packing {name}", lambda: WordTokenizer(shared.value)), {}
        number = TaskContext.get().partitionId() << TASK_BITS
        for rows, _, _ in text_slices(batches, "text", SLICE_BYTES):
            out = []
            for doc, ids in zip(rows.column("id").to_pylist(), encode(rows.column("text").to_pylist())):
                raw, start, total = np.append(ids, end_id).astype("<u4").tobytes(), 0, len(ids) + 1
                for length, kind in cut(total, capacity, exact, rests):
                    own = waiting.setdefault(kind, [])
                    own.append((doc, start, length, total, raw[4 * start:4 * (start + length)]))
                    start += length
                    if len(own) == abs(kind):
                        offset = 0
                        for piece in own:
                            out.append((*piece[:4], number, offset, piece[4]))
                            offset += piece[2]
                        number += 1
                        own.clear()
            if out:
                yield rows_of(out)
            # else Arrow keeps what the largest batches and slices took
            pa.default_memory_pool().release_unused()
        if rest := [(*piece[:4], None, None, piece[4]) for own in waiting.values() for piece in own]:
            yield rows_of(rest)

    def best_fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
        pieces.sort(key=lambda p: (-p[2], p[0] is None, p[0] or 0, p[1]))
        number, room = REPACKED + (TaskContext.get().partitionId() << TASK_BITS), []
        out, bins = [], 0
        for piece in pieces:
            at = bisect_left(room, (piece[2], -1))
            free, own = room.pop(at) if at < len(room) else (capacity, bins)
            bins += own == bins
            out.append((*piece[:4], number + own, capacity - free, piece[6]))
            if free > piece[2]:
                insort(room, (free - piece[2], own))
        if out:
            yield rows_of(out)

    kind = "id long, start long, length long, doc_tokens long, sequence_id long, offset long, input_ids binary"
    packed = write_through(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        .mapInArrow(fill, kind), "packed-sequences")
    unfinished = packed.filter("sequence_id is null")
    shares = 1 + (unfinished.agg(F.sum("length")).first()[0] or 0) // REPACK_IDS
    again = unfinished.repartition(shares, F.xxhash64("id", "start", "doc_tokens")).mapInArrow(best_fit, kind)
    return packed.filter("sequence_id is not null").unionByName(write_through(again, "packed-sequences")).withColumnRenamed("id", id_col)
