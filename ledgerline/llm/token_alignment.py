"""How the tokens of two tokenizers lie over the same text, measured over a whole corpus.

Equal texts are grouped by a shuffle on the full text, so every distinct text is encoded and
aligned once, and its pairs of overlapping tokens count as often as the text occurs. The pairs of
each text are stored in compact form: they are first counted over the corpus, then weighed by
these counts, without encoding a text again. A join hands the measures to all documents with the text.

Neither tokenizer joins the end of a word with the space behind it, nor letters with a mark behind
them. A worker therefore cuts texts there, aligns each distinct part once, remembers the result, and
puts texts together from it. Where the vocabularies have tokens across such cuts, texts are cut less.
Between two neighbouring token ends, of either tokenizer, lies exactly one pair of overlapping
tokens, so the pairs of many words are found with a few array operations.

Defined cases: null and empty texts, and texts that a tokenizer alters (its tokens' bytes are not
those of the text), have no tokens, so their counts are 0 and ``groups`` is empty; strings of
special tokens inside a text are plain text; repeated rows each get a result row; an empty table
gives no rows.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.llm.text_arrays import text_slices
from ledgerline.llm.word_ids import distinct_strings, ranges
from ledgerline.llm.worker_store import kept, release
from ledgerline.session import write_through

#: Parts that a worker remembers, about 300 bytes each; it starts afresh beyond that.
REMEMBERED_PARTS = 500_000
#: New parts that are encoded in one text.
RUN_PARTS = 5_000
#: Text bytes measured at once.
SLICE_BYTES = 1 << 20
#: Pairs counted or weighed at once.
SLICE_PAIRS = 1 << 18
#: Pair counts up to this number go to every worker (24 bytes each); more are joined.
SHARED_PAIRS = 4_000_000
SPACE = "▁"
#: White space as both tokenizers see it.
BLANKS = tuple("\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000") + tuple(map(chr, range(0x2000, 0x200B)))
#: Stands before a part that begins with a mark while it is encoded.
LEAD = " a"
#: Where a text may be cut: before a space with no white space before it, and before a mark or digit behind a letter.
AT_SPACES, AT_MARKS = 1, 2
SIZES, WEIGHTS = ["n_a", "n_b", "n_groups", "n_links"], ["n_best", "count_sum"]
MEASURES = SIZES + WEIGHTS


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def cut_tables() -> tuple[np.ndarray, np.ndarray]:
    """The kinds of cuts that may follow two bytes, and those that may come before a byte."""
    behind, before = np.full((256, 256), AT_SPACES, np.uint8), np.zeros(256, np.uint8)
    # longer characters with the last two bytes of a blank only leave a text uncut there
    for kinds, characters in ((AT_SPACES | AT_MARKS, filter(str.isalpha, map(chr, range(0x530)))), (0, BLANKS)):
        for raw in map(str.encode, characters):
            behind[raw[-2] if len(raw) > 1 else slice(None), raw[-1]] = kinds
    before[32] = AT_SPACES
    before[[10, *range(33, 65), *range(91, 97), *range(123, 127)]] = AT_MARKS
    return behind.ravel(), before


BEHIND, BEFORE = cut_tables()


def parts_of(data: np.ndarray, starts: np.ndarray, kinds: int) -> np.ndarray:
    """Where the parts of texts begin that lie in ``data`` one behind the other."""
    cut = np.zeros(len(data), bool)
    cut[2:] = BEHIND[data[:-2].astype(np.uint16) << 8 | data[1:-1]] & BEFORE[data[2:]] & kinds > 0
    cut[starts] = True
    return np.flatnonzero(cut)


class PartAligner:
    """One worker's two tokenizers and the parts of texts that it has aligned."""

    def __init__(self, definition: str, model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
        self.first.encode_special_tokens = True
        alphabet = byte_alphabet()
        vocabulary = self.first.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(map(alphabet.get, token)) if all(c in alphabet for c in token) else token.encode()
        pieces = [self.second.id_to_piece(i) for i in range(len(self.second))]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.a_size, self.b_size = (np.array([len(x) for x in of], np.int64) for of in (self.a_bytes, self.b_bytes))
        # a pair's number is its first id times the size of the second vocabulary, plus its second id
        self.pair_type = np.dtype("<u4" if len(self.a_size) * len(self.b_size) <= 1 << 32 else "<i8")
        self.blank = self.second.piece_to_id(SPACE)
        self.kinds = self.cuts_between_tokens()
        self.forget()

    def cuts_between_tokens(self) -> int:
        """The kinds of cuts that no token of either vocabulary lies across."""
        special, model = self.first.get_added_tokens_decoder(), self.second
        tokens = [x for i, x in enumerate(self.a_bytes) if x and i not in special]
        tokens += [x for i, x in enumerate(self.b_bytes) if x and not model.is_control(i) and not model.is_unknown(i)]
        data, size = np.frombuffer(b"".join(tokens), np.uint8), np.array([len(x) for x in tokens])
        return sum(kind for kind in (AT_SPACES, AT_MARKS) if len(parts_of(data, np.cumsum(size) - size, kind)) == len(tokens))

    def forget(self) -> None:
        """Drop all parts."""
        self.place: dict[str, int] = {}
        self.groups = pa.array([], pa.string())
        self.faithful = np.zeros(0, bool)
        self.measures = np.zeros((0, len(SIZES)), np.int32)
        self.links = np.zeros(0, self.pair_type)

    def places(self, parts: list[str]) -> np.ndarray:
        """Numbers of distinct parts among those remembered; new ones are aligned first."""
        new = [p for p in parts if p not in self.place]
        if new and len(new) + len(self.place) > REMEMBERED_PARTS:
            self.forget()
            new = parts
        alike: dict[tuple[bool, bool], list[str]] = {}
        for part in new:
            # in one text, a part must end before the space of the next
            alike.setdefault((part[0] != " ", self.kinds & AT_SPACES > 0 and part[-1] not in BLANKS), []).append(part)
        runs = [(of[i:i + RUN_PARTS], *kind) for kind, of in alike.items() for i in range(0, len(of), RUN_PARTS)]
        if runs:
            self.place.update(zip((p for run in runs for p in run[0]), range(len(self.place), len(self.place) + len(new))))
            faithful, measures, links, groups = zip(*(self.align(*run) for run in runs))
            self.faithful = np.concatenate([self.faithful, *faithful])
            self.measures = np.concatenate([self.measures, *measures])
            self.links = np.concatenate([self.links, *links])
            self.groups = pa.concat_arrays([self.groups, *groups])
        return np.fromiter(map(self.place.__getitem__, parts), np.int64, len(parts))

    def encode_run(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers and byte lengths of texts that stand in one text; none if it is altered."""
        text = "".join(texts)
        # the second tokenizer adds the first space itself
        a, b = self.first.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.second.encode(text[1:])
        if not b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)) == text.encode():
            return None
        return np.array(a, np.int64), np.array(b, np.int64), np.fromiter(map(len, map(str.encode, texts)), np.int64, len(texts))

    def encode_apart(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both tokenizers and byte lengths of texts one by one; altered texts have neither."""
        a = [e.ids for e in self.first.encode_batch_fast(texts, add_special_tokens=False)]
        # the second tokenizer adds the first space itself, but not to an empty text
        b = [ids or [self.blank] for ids in self.second.encode([t[1:] for t in texts], num_threads=1)]
        size = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            whole = text.encode()
            if b"".join(map(self.a_bytes.__getitem__, a[i])) == b"".join(map(self.b_bytes.__getitem__, b[i])) == whole:
                size[i] = len(whole)
            else:
                a[i], b[i] = [], []
        return *(np.array([i for ids in of for i in ids], np.int64) for of in (a, b)), size

    def align(self, parts: list[str], behind_letter: bool, together: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Encode distinct parts, in one text where they can stand ``together``, and find their groups and pairs.

        Returns whether each part is unaltered, its measures, and the pairs and groups of all.
        """
        texts = [LEAD + p for p in parts] if behind_letter else parts
        ids_a, ids_b, size = together and self.encode_run(texts) or self.encode_apart(texts)
        if behind_letter:
            lead = np.where(size > 0, len(LEAD), 0)
            size = size - lead
            borders = np.cumsum(np.stack([lead, size], 1))
            ids_a, ids_b = (ids[np.searchsorted(borders, np.cumsum(of[ids])) % 2 == 1]
                            for ids, of in ((ids_a, self.a_size), (ids_b, self.b_size)))
        end_a, end_b = np.cumsum(self.a_size[ids_a]), np.cumsum(self.b_size[ids_b])
        ends = np.sort(np.concatenate([end_a, end_b]), kind="stable")
        again = np.concatenate([[False], ends[1:] == ends[:-1]])[:len(ends)]
        ends, both = ends[~again], ends[again]
        pair = ids_a[np.searchsorted(end_a, ends)] * len(self.b_size) + ids_b[np.searchsorted(end_b, ends)] if len(ends) else ends
        borders = np.cumsum(size)
        measures = np.zeros((len(parts), len(SIZES)), np.int32)
        for column, found in enumerate((end_a, end_b, both, ends)):
            measures[:, column] = np.diff(np.searchsorted(found, borders, "right"), prepend=0)

        # the tokens of each group, those of the first tokenizer before the others, each with the sign behind it
        group = np.concatenate([2 * np.searchsorted(both, end_a), 2 * np.searchsorted(both, end_b) + 1])
        order = np.argsort(group, kind="stable")
        group, end = group[order], np.concatenate([end_a, end_b])[order]
        last = np.concatenate([group[1:] != group[:-1], [True]])[:len(group)]
        sign = np.where(last, np.where(group % 2 == 0, 1, np.where(np.isin(end, borders), 3, 2)), 0)
        tokens = pc.binary_join_element_wise(
            pa.array(np.concatenate([ids_a, ids_b])[order]).cast(pa.string()), pa.array([",", "|", ";", ""]).take(pa.array(sign)), "")
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(measures[:, 0] + measures[:, 1])]), pa.int32()), tokens)
        return size > 0, measures, pair.astype(self.pair_type), pc.binary_join(lists, "")


def sums(values: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Column sums of runs of rows of the given sizes."""
    total = np.concatenate([np.zeros((1, values.shape[1]), np.int64), np.cumsum(values, axis=0)])
    ends = np.cumsum(size)
    return total[ends] - total[ends - size]


def summed(pair: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs and the sum of each one's counts."""
    order = np.argsort(pair)
    pair, count = pair[order], count[order]
    starts = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]])[:len(pair)])
    return pair[starts], np.add.reduceat(count, starts) if len(starts) else count


def pair_slices(batches: Iterable[pa.RecordBatch], pair_type: np.dtype) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield rows with about ``SLICE_PAIRS`` pairs, these pairs, and their number per row. A longer text comes alone."""
    for batch in batches:
        ends = np.cumsum(batch.column("n_links").to_numpy())
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + SLICE_PAIRS, "right")))
            rows = batch.slice(first, last - first)
            pair = np.frombuffer(b"".join(rows.column("pairs").to_pylist()), pair_type).astype(np.int64)
            yield rows, pair, rows.column("n_links").to_numpy()
            first = last


def align_texts(docs: DataFrame, first_path: str, second_path: str, text_col: str = "text",
                shared_pairs: int = SHARED_PAIRS, of_groups: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Alignment of each distinct text under a byte-level tokenizer and a sentence-piece model.

    Returns ``text_key`` (see ``text_key``), the numbers of tokens ``n_a`` and ``n_b``, of
    ``n_groups`` between common token ends and of ``n_links`` (pairs of overlapping tokens),
    ``n_best`` (links whose pair is the second token's most frequent in the corpus),
    ``count_sum`` (the links' corpus counts added up), and ``groups``: the ids of both sides,
    as in ``1,2|3;4|5,6``, or what ``of_groups`` makes of them, such as a digest, which is then
    all that is stored.
    """
    spark = docs.sparkSession
    with open(first_path, encoding="utf-8") as file, open(second_path, "rb") as model:
        contents = file.read(), model.read()
    name = hashlib.sha256(contents[0].encode() + contents[1]).hexdigest()
    files, own = spark.sparkContext.broadcast(contents), PartAligner(*contents)
    pair_type, second_size = own.pair_type, len(own.b_size)
    texts = (docs.select(F.col(text_col).cast("string").alias("text")).filter("text <> ''")
             .groupBy("text").agg(F.count("*").alias("copies")).select(text_key("text").alias("text_key"), "copies", "text"))

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sizes, groups and pairs of every text; texts with an altered part have none."""
        aligner = kept(f"token alignment {name}", lambda: PartAligner(*files.value))
        for rows, data, offsets in text_slices(batches, "text", SLICE_BYTES):
            data, starts = np.insert(data, offsets[:-1], 32), offsets[:-1] + np.arange(len(offsets) - 1)
            begins = parts_of(data, starts, aligner.kinds)
            parts, which = distinct_strings(data, np.diff(begins, append=len(data)))
            at = aligner.places(parts.to_pylist())[which]
            size = np.diff(np.searchsorted(begins, starts), append=len(begins))
            bad = sums(~aligner.faithful[at][:, None], size)[:, 0] > 0
            at, size = at[np.repeat(~bad, size)], np.where(bad, 0, size)

            found, ends = sums(aligner.measures[at], size), np.concatenate([[0], np.cumsum(size)])
            groups = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), aligner.groups.take(pa.array(at)))
            links = aligner.measures[:, 3]
            pair = aligner.links[ranges((np.cumsum(links) - links)[at], links[at])]
            edges = pair_type.itemsize * np.concatenate([[0], np.cumsum(found[:, 3])])
            pairs = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(edges), pa.py_buffer(pair)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [rows.column("text_key"), rows.column("copies"), *map(pa.array, found.T), pc.binary_join(groups, ";"), pairs],
                ["text_key", "copies", *SIZES, "groups", "pairs"])
            # else Arrow keeps what the largest batches and slices took
            pa.default_memory_pool().release_unused()

    sizes = ", ".join(f"{m} long" for m in SIZES)
    aligned = write_through(
        texts.mapInArrow(align, f"text_key binary, copies long, {sizes}, groups string, pairs binary")
        .withColumn("groups", of_groups(F.col("groups"))), "aligned-texts")

    def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of every pair, added up over many texts."""
        release()
        pairs, counts, waiting = [], [], 0

        def result() -> pa.RecordBatch:
            pair, count = summed(np.concatenate(pairs), np.concatenate(counts))
            return pa.RecordBatch.from_arrays([pa.array(pair), pa.array(count)], ["pair", "count"])

        for rows, pair, size in pair_slices(batches, pair_type):
            pair, count = summed(pair, np.repeat(rows.column("copies").to_numpy(), size))
            pairs.append(pair)
            counts.append(count)
            waiting += len(pair)
            if waiting > 4_000_000:
                pairs[:], counts[:] = ([x] for x in summed(np.concatenate(pairs), np.concatenate(counts)))
                waiting = len(pairs[0])
                if waiting > 2_000_000:
                    yield result()
                    pairs, counts, waiting = [], [], 0
        if pairs:
            yield result()

    counts = write_through(aligned.select("copies", "n_links", "pairs").mapInArrow(count_pairs, "pair long, count long")
                           .groupBy("pair").agg(F.sum("count").alias("count")), "token-pairs")
    second = (F.col("pair") % second_size).alias("b")
    most = counts.groupBy(second).agg(F.max("count").alias("most"))
    known = counts.select("*", second).join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))
    if counts.count() <= shared_pairs:
        table = known.toPandas().sort_values("pair")
        shared = spark.sparkContext.broadcast([table[c].to_numpy(np.int64) for c in ("pair", "best", "count")])

        def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Add what the corpus counts say about each text's links."""
            release()
            numbers, *weights = shared.value
            weights = np.stack(weights, 1)
            for rows, pair, size in pair_slices(batches, pair_type):
                found = sums(weights[np.searchsorted(numbers, pair)], size)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("text_key"), *(rows.column(m) for m in SIZES), *map(pa.array, found.T), rows.column("groups")],
                    ["text_key", *MEASURES, "groups"])

        kind = f"text_key binary, {', '.join(f'{m} long' for m in MEASURES)}, groups {aligned.schema['groups'].dataType.simpleString()}"
        return aligned.drop("copies").mapInArrow(weigh, kind)

    def pair_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each link."""
        release()
        for rows, pair, size in pair_slices(batches, pair_type):
            text = pa.array(np.repeat(np.arange(len(size)), size))
            yield pa.RecordBatch.from_arrays([rows.column("text_key").take(text), pa.array(pair)], ["text_key", "pair"])

    looked_up = (aligned.select("text_key", "n_links", "pairs").mapInArrow(pair_rows, "text_key binary, pair long")
                 .groupBy("text_key", "pair").agg(F.count("*").alias("n")).join(known, "pair").groupBy("text_key")
                 .agg(F.sum(F.col("n") * F.col("best")).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")))
    return aligned.join(looked_up, "text_key", "left").select(
        "text_key", *SIZES, *(F.coalesce(m, F.lit(0)).alias(m) for m in WEIGHTS), "groups")


def text_key(text_col: str) -> Column:
    """What stands for a text in ``align_texts``: its SHA-256."""
    return F.unhex(F.sha2(F.col(text_col).cast("string"), 256))


def for_documents(docs: DataFrame, aligned: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The other columns of ``aligned`` for every document, null where its text has no tokens to align."""
    return docs.select(F.col(id_col), text_key(text_col).alias("text_key")).join(aligned, "text_key", "left").drop("text_key")
