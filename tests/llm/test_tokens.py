"""Byte-level BPE and packing against the tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerline.llm import byte_bpe, packing, queries
from tests.llm.rows import odd_documents, odd_texts, prose

LONG = [(100, "w" * 20_001), (101, "=" * 777 + " " * 999 + "ab" * 3000), (102, "don't they'll 'S it's"), (103, "á ≠ ≮ ΑΣ ΣΑΣ. İ"),
        (104, prose(5, 3000).replace(" ", "")), (105, "<|endoftext|> <|startoftext|>"), (-7, "")]


@pytest.fixture(scope="module")
def texts(sf0001):
    import duckdb
    return duckdb.sql(f"select doc_id, text from '{sf0001}/documents.parquet'").fetchall() + odd_texts() + LONG


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens"))
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    return path


def test_encoding_equals_tiktoken_and_decodes_to_the_text(spark, texts, folder):
    import tiktoken
    with open(queries.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def facts(i, text):
        ids = library.encode_ordinary(text or "")
        return (i, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                hashlib.sha256((text or "").encode()).hexdigest())

    got = queries.encoded_documents(spark, folder).collect()
    assert Counter(map(tuple, got)) == Counter(facts(*row) for row in texts)


def test_decoding_is_an_operator_of_its_own(spark):
    path = queries.tokenizer_file("byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(1, "zwölf Boxkämpfer 🙂"), (2, None)], "doc_id long, text string")
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in got} == {1: "zwölf Boxkämpfer 🙂", 2: ""}
    assert byte_bpe.encode_texts(odd_documents(spark).limit(0), path).collect() == []


def test_packing_places_every_id_once(spark, texts, folder):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    library.encode_special_tokens = True
    want = Counter()
    for i, text in texts:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT], "<u4")
        want[i, ids.tobytes()] += 1
    pieces = packing.pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), queries.tokenizer_file("word_bpe_49k.json")).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.input_ids) == 4 * p.length > 0
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    copies = {i for i, n in Counter(i for i, _ in texts).items() if n > 1}
    for i, own in by_doc.items():
        if i not in copies:
            own.sort(key=lambda p: p.start)
            assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
            assert want[i, b"".join(bytes(p.input_ids) for p in own)] == 1 and own[0].doc_tokens == sum(p.length for p in own)
    assert sum(p.length for p in pieces) == sum(len(ids) // 4 * n for (_, ids), n in want.items())
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert own[-1].offset + own[-1].length <= packing.CAPACITY
    used = sum(p.length for p in pieces)
    assert used > 0.97 * packing.CAPACITY * (len(by_sequence) - 1)


def test_words_are_encoded_as_in_the_whole_text():
    """Every letter before a comma and a full stop: some become a letter and a mark, which joins the punctuation."""
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    letters = [chr(i) for i in (*range(0x3000), *range(0xF900, 0xFFFF)) if chr(i).isalpha()]
    texts = ["BELGESİ. BELGESİ, belge.", *(f"ab{c}. b{c}, {c}." for c in letters)]
    got = packing.WordTokenizer(library.to_str())(texts)
    want = library.encode_batch(texts, add_special_tokens=False)
    assert [t for t, ids, e in zip(texts, got, want) if ids.tolist() != e.ids] == []


def test_packing_checksums_and_empty_table(spark, folder):
    row = queries.packed_documents(spark, folder).filter("doc_id = -7").first()
    assert (row.length, row.doc_tokens, row.ids_crc32) == (1, 1, zlib.crc32(np.array([2], "<u4").tobytes()))
    assert packing.pack_documents(odd_documents(spark).limit(0), queries.tokenizer_file("word_bpe_49k.json")).collect() == []


def test_sure_edges_keep_every_word():
    """Random strings, made up for this test, of signs that the split pattern treats differently."""
    import random

    import regex
    split, draw = regex.compile(byte_bpe.SPLIT_PATTERN), random.Random(1)
    signs = ["a", "B", "s", "ll", "'", "1", ",", " ", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "é", "漢", "“", "\x00", "🙂", "́", "٣"]
    texts = ["".join(draw.choices(signs, k=draw.randrange(12))) for _ in range(20_000)]
    raw = [t.encode() for t in texts]
    data, offsets = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
    edges = byte_bpe.sure_edges(data, offsets)
    assert set(offsets) <= set(edges)
    parts = [data[a:b].tobytes().decode() for a, b in zip(edges[:-1], edges[1:])]
    assert [w for p in parts for w in split.findall(p)] == [w for t in texts for w in split.findall(t)]


def test_distinct_words_are_looked_up_once():
    """Ids of a text's words come from its distinct parts, so a repeated text adds no look-up."""
    with open(queries.tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        encode = packing.WordTokenizer(file.read())
    asked, text = [], prose(3, 400)
    look_up = encode.word_ids
    encode.word_ids = lambda words: asked.append(len(words)) or look_up(words)
    one, = encode([text])
    many = encode([text] * 50)
    assert asked[0] == asked[1] < 400 and all((ids == one).all() for ids in many)


def test_remembered_words_take_little_memory():
    """Many distinct words, made up for this test: each may take 80 bytes with its ids."""
    import tracemalloc

    import pyarrow as pa
    with open(queries.tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        encode = packing.WordTokenizer(file.read())
    encode(["start"])
    tracemalloc.start()
    try:
        before = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes()
        for first in range(0, 100_000, 20_000):
            encode([" ".join(f"w{i}" for i in range(first, first + 20_000))])
        assert tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before < 80 * 100_000
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("one_hash", [False, True])
@pytest.mark.parametrize("most_bytes", [0, 1 << 20])
def test_words_keep_their_ids_whatever_is_remembered(monkeypatch, one_hash, most_bytes):
    """Words with one hash are told apart, and forgotten words are encoded again."""
    import pyarrow as pa

    from ledgerline.llm import word_ids
    if one_hash:
        monkeypatch.setattr(word_ids, "range_keys", lambda data, start, end: np.full(len(start), 7, np.uint64))

    def encode(words):
        raw = [w.encode() for w in words]
        return np.frombuffer(b"".join(raw), np.uint8).astype(np.int32), np.array([len(w) for w in raw])

    table = word_ids.WordTable(encode, most_bytes)
    for words in (["b", "añ"], ["añ", "c", "b"], [], ["long" * 99, "b"], ["c", "long" * 99, "d"]):
        ids, length = table(pa.array(words, pa.large_string()))
        assert [bytes(x.astype(np.uint8)).decode() for x in np.split(ids, np.cumsum(length))[:-1]] == words
