"""Byte-level BPE encoding and decoding with recursive queries.

A split pattern cuts texts into words. The distinct words that a worker has not met yet
become rows of (word, position, token), beginning with one row per byte. A recursive DuckDB
query joins neighbouring tokens to the merge table and contracts each word's leftmost pair
of lowest rank, until no pair of the word can be merged. Decoding looks ids up in the
vocabulary and joins their bytes in order.

Words that are not done after a few steps go on in a second query. Where no later merge can
come out ahead of the current one, it contracts all places of the pair in one step, left to
right; long runs of one character then take few steps.

Defined cases: null and empty texts have no ids and decode to no bytes; a text of any length
is encoded whole; repeated rows each get their own result row.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.text_arrays import text_slices
from ledgerline.llm.word_ids import WordIds, distinct_strings, ranges, spread
from ledgerline.llm.worker_store import kept

#: Contractions, then letters, digits or other signs with an optional space before, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of words that one recursive query takes.
QUERY_BYTES = 400_000
#: Contractions that a word's first recursive query makes, and each later one; longer words go on in the next.
FIRST_STEPS, QUERY_STEPS = 16, 64
#: Text bytes that are encoded or decoded at once.
BATCH_BYTES = 2 << 20

#: The lowest pair's leftmost place alone: cheap, and enough for most words.
ONE_PLACE = "SELECT pairs.*, pairs.key IS NOT DISTINCT FROM best.key AS contracted FROM pairs JOIN best USING (word)"
#: All places of the pair at once, for words with long runs.
ALL_PLACES = """
SELECT *, leftmost OR equal AND (row - coalesce(max(CASE WHEN NOT equal THEN row END)
    OVER (ROWS UNBOUNDED PRECEDING), 0)) % 2 = 1 AS contracted
FROM (SELECT pairs.*, pairs.key IS NOT DISTINCT FROM best.key AS leftmost, row_number() OVER () AS row,
             coalesce(merged = best.key >> 32 AND NOT alone, false) AS equal
      FROM pairs JOIN best USING (word))
"""
ENCODE = """
WITH RECURSIVE state(step, word, pos, token) AS (
    SELECT 0, word, pos, token FROM words
    UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT step, word, pos, token, merged, alone, (merged::BIGINT << 32) | pos AS key
        FROM (SELECT *, CASE WHEN lead(word) OVER () = word THEN lead(token) OVER () END AS next FROM state WHERE step < {steps})
        LEFT JOIN merges ON pair = (token::BIGINT << 32 | next)),
    best AS (SELECT word, min(key) AS key FROM pairs GROUP BY word HAVING min(key) IS NOT NULL)
    SELECT step + 1, word, pos, CASE WHEN contracted THEN merged ELSE token END
    FROM (SELECT *, coalesce(lag(contracted) OVER (), false) AS absorbed FROM ({places}))
    WHERE NOT absorbed)
)
SELECT word, pos, token, step FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
ORDER BY word, pos
"""


def kinds_of_bytes() -> np.ndarray:
    """1 for letters, 2 for digits, 3 for other signs, 4 for the apostrophe, 5 for white space; 0 where one byte does not tell."""
    kind = np.zeros(256, np.uint8)
    kind[0x21:0x7F], kind[0x30:0x3A], kind[0x27] = 3, 2, 4
    kind[0x41:0x5B] = kind[0x61:0x7B] = 1
    kind[[0x20, *range(0x09, 0x0E)]] = 5
    return kind


KINDS = kinds_of_bytes()
#: Whether words of ``SPLIT_PATTERN`` always end between two bytes of these kinds.
ENDS_WORD = np.zeros((6, 6), bool)
ENDS_WORD[1, 2:], ENDS_WORD[2, [1, 3, 4, 5]], ENDS_WORD[3, [1, 2, 5]], ENDS_WORD[4, [2, 5]] = True, True, True, True


def sure_edges(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where the words of ``SPLIT_PATTERN`` end for sure, whatever stands around; most parts between them are words."""
    kind, cut = KINDS[data], np.zeros(len(data) + 1, bool)
    cut[1:-1] = ENDS_WORD.ravel()[6 * kind[:-1] + kind[1:]]
    # of white space, the last space belongs to the word behind it, if the text goes on
    follows = np.append(kind[1:], 0)[:len(kind)]
    follows[offsets[offsets > 0] - 1] = 0
    cut[:-1] |= (data == 0x20) & (follows > 0) & (follows < 5)
    cut[offsets] = True
    return np.flatnonzero(cut)


@dataclass
class MergeTable:
    """A vocabulary by rank, and every pair of tokens whose bytes joined are a token."""

    name: str
    tokens: list[bytes]
    ranks: np.ndarray
    pairs: np.ndarray
    alone: np.ndarray


def read_merges(path: str) -> MergeTable:
    """Read a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        content = lines.read()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    pairs = np.array([(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                      if t[:i] in ranks and t[i:] in ranks], np.int32).reshape(-1, 3)
    # tokens that can merge further at a lower rank than their own: contracted one place at a time
    low = np.concatenate([pairs[pairs[:, 2] < pairs[:, i], i] for i in (0, 1)])
    return MergeTable(hashlib.sha256(content).hexdigest(), list(ranks), np.array(list(ranks.values()), np.int32),
                      pairs, np.isin(pairs[:, 2], low))


class Codec:
    """One worker's DuckDB tables and the words it has encoded."""

    def __init__(self, table: MergeTable) -> None:
        # one thread: the query reads neighbours in the order of the rows
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        self.fill("merges", pair=table.pairs[:, 0].astype(np.int64) << 32 | table.pairs[:, 1], merged=table.pairs[:, 2], alone=table.alone)
        # the bytes of all tokens in a row, and where those of each id lie
        self.bytes = np.frombuffer(b"".join(table.tokens), np.uint8)
        size = np.array([len(t) for t in table.tokens], np.int64)
        self.start, self.size = np.zeros((2, table.ranks.max(initial=0) + 1), np.int64)
        self.start[table.ranks], self.size[table.ranks] = np.cumsum(size) - size, size
        self.byte = np.zeros(256, np.int32)
        for token, rank in zip(table.tokens, table.ranks):
            if len(token) == 1:
                self.byte[token[0]] = rank
        self.word_ids = WordIds(self.encode_words)

    def fill(self, name: str, **columns) -> None:
        self.db.register("rows", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM rows")
        self.db.unregister("rows")

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, by recursive queries over runs of them."""
        raw = [w.encode() for w in words]
        size = np.array([len(w) for w in raw], np.int64)
        ids, length, first = [], [], 0
        while first < len(raw):
            last = max(first + 1, int(np.searchsorted(np.cumsum(size[first:]), QUERY_BYTES, "right")) + first)
            data, own = np.frombuffer(b"".join(raw[first:last]), np.uint8), size[first:last]
            word = np.repeat(np.arange(last - first, dtype=np.int32), own)
            done = self.contract(word, self.byte[data])
            ids.append(done[1])
            length.append(np.bincount(done[0], minlength=last - first))
            first = last
        return np.concatenate(ids), np.concatenate(length)

    def contract(self, word: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the tokens of each word until none can be merged."""
        parts, steps, places = [], FIRST_STEPS, ONE_PLACE
        while len(word):
            self.fill("words", word=word, pos=np.arange(len(word), dtype=np.int32), token=token)
            got = self.db.sql(ENCODE.format(steps=steps, places=places)).to_arrow_table()
            word, token, step = (got[c].to_numpy() for c in ("word", "token", "step"))
            ended = step < steps
            parts.append((word[ended], token[ended]))
            word, token = word[~ended], token[~ended]
            steps, places = QUERY_STEPS, ALL_PLACES
        word, token = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(word, kind="stable")
        return word[order], token[order]

    def decode(self, ids: np.ndarray, length: np.ndarray) -> pa.Array:
        """The bytes of each row of ids; those that the vocabulary lacks have none."""
        known = (ids >= 0) & (ids < len(self.size))
        ids = np.where(known, ids, 0)
        size = np.where(known, self.size[ids], 0)
        ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(length)])]
        return pa.Array.from_buffers(pa.large_binary(), len(length), [
            None, pa.py_buffer(ends), pa.py_buffer(self.bytes[ranges(self.start[ids], size)])]).cast(pa.binary())


def codec(table: MergeTable) -> Codec:
    """This worker's codec for the table; tasks that follow one another share it."""
    return kept(f"byte pairs {table.name}", lambda: Codec(table))


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id",
                 text_col: str = "text", with_decoded: bool = False) -> DataFrame:
    """Token ids of every text, as ``id_col`` and ``ids``.

    ``with_decoded`` adds ``decoded``, the bytes that the ids decode to, from the same pass.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_merges(ranks_path))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, split = codec(shared.value), regex.compile(pattern)
        for rows, data, offsets in text_slices(batches, "text", BATCH_BYTES):
            edges = sure_edges(data, offsets) if pattern == SPLIT_PATTERN else np.unique(offsets)
            parts, which = distinct_strings(data, np.diff(edges))
            words = [[p] if pattern == SPLIT_PATTERN and p[p[0] == " ":].isalpha() else split.findall(p) for p in parts.to_pylist()]
            ids, size = own.word_ids([w for of in words for w in of])
            ends = np.concatenate([[0], np.cumsum(size)])[np.cumsum([0, *map(len, words)])]
            ids, size = spread(ids, np.diff(ends), which)
            ends = np.concatenate([[0], np.cumsum(size)])[np.searchsorted(edges, offsets)]
            columns = [rows.column("id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))]
            if with_decoded:
                columns.append(own.decode(ids, np.diff(ends)))
            yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "decoded"][:len(columns)])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        encode, f"id {id_type}, ids array<int>" + ", decoded binary" * with_decoded).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The bytes that each row of ids stands for, as ``id_col`` and ``decoded``."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_merges(ranks_path))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                ids = [np.array(x or [], np.int32) for x in rows.column("ids").to_pylist()]
                decoded = own.decode(np.concatenate(ids), np.array([len(x) for x in ids]))
                yield pa.RecordBatch.from_arrays([rows.column("id"), decoded], ["id", "decoded"])

    id_type = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids")).mapInArrow(
        decode, f"id {id_type}, decoded binary").withColumnRenamed("id", id_col)
