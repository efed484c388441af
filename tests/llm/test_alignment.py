"""Token alignment against a plain calculation over whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
import sentencepiece

from ledgerline.llm import token_alignment
from tests.llm.rows import odd_documents, odd_texts, prose

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def token_bytes(text: str, first: Tokenizer, second: sentencepiece.SentencePieceProcessor) -> tuple[list, list]:
    alphabet = token_alignment.byte_alphabet()
    a = [(i, bytes(alphabet[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids]
    b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
         for i in second.encode(text)]
    return a, b


def expected(texts: list[str | None]) -> list[tuple]:
    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    found, pairs = [], Counter()
    for text in texts:
        a, b = token_bytes(text, first, second) if text else ([], [])
        if text and not b"".join(x for _, x in a) == b"".join(x for _, x in b) == f" {text}".encode():
            a, b = [], []
        links, groups, i, j, end_a, end_b, own = [], [], 0, 0, 0, 0, ([], [])
        while i < len(a) or j < len(b):
            if end_a <= end_b:
                start, end_a, i = end_a, end_a + len(a[i][1]), i + 1
                own[0].append(a[i - 1][0])
            else:
                start, end_b, j = end_b, end_b + len(b[j][1]), j + 1
                own[1].append(b[j - 1][0])
            if end_a == end_b:
                groups.append("|".join(",".join(map(str, side)) for side in own))
                own = ([], [])
        at_a, at_b = 0, 0
        spans_a, spans_b = [], []
        for spans, of in ((spans_a, a), (spans_b, b)):
            at = 0
            for token, raw in of:
                spans.append((token, at, at + len(raw)))
                at += len(raw)
        first_b = 0
        for x, s, e in spans_a:
            while first_b < len(spans_b) and spans_b[first_b][2] <= s:
                first_b += 1
            k = first_b
            while k < len(spans_b) and spans_b[k][1] < e:
                links.append((x, spans_b[k][0]))
                k += 1
        pairs.update(links)
        found.append((len(a), len(b), groups, links))
    most = Counter()
    for (_, y), n in pairs.items():
        most[y] = max(most[y], n)
    return [(a, b, len(groups), len(links), sum(pairs[x] == most[x[1]] for x in links), sum(pairs[x] for x in links), ";".join(groups))
            for a, b, groups, links in found]


def texts() -> list[str | None]:
    """Odd texts, and strings made up of awkward pieces: runs of blanks, control strings, rare letters."""
    rng = random.Random(8)
    pieces = [" ", "  ", "\n", "\t", "\r\n", "\xa0", "　", "\x1c", "\x85", "▁", "a", "the", "It's", "don't", "12", "345", "é", "漢字", "🙂", "!?", "..",
              "<|endoftext|>", "</s>", "<0x41>", "_", "\x00", "Σ", "ß", "ﬁ", "é"]
    made_up = ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 14))) for _ in range(700)]
    return [t for _, t in odd_texts()] + made_up + [" ", "   ", "a ", " a", prose(5, 800)] + [prose(6, 90)] * 3


@pytest.mark.parametrize("shared_pairs", [token_alignment.SHARED_PAIRS, 10])
def test_alignment_matches_plain_calculation(spark, shared_pairs):
    """The second case has more pairs than are shared with the workers, so their counts are joined."""
    rows = texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, groups string").repartition(5)
    aligned = token_alignment.align_texts(docs, *FILES, shared_pairs=shared_pairs)
    got = {r[0]: r[1:] for r in token_alignment.for_documents(docs, aligned).collect()}
    assert len(got) == len(rows)
    for i, (text, want) in enumerate(zip(rows, expected(rows))):
        assert tuple(x or 0 for x in got[i][:6]) + (got[i][6] or "",) == want, repr(text)[:200]


def test_alignment_of_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    assert token_alignment.for_documents(docs, token_alignment.align_texts(docs, *FILES)).count() == len(odd_texts())
    nothing = docs.limit(0)
    assert token_alignment.for_documents(nothing, token_alignment.align_texts(nothing, *FILES)).collect() == []


def test_a_word_is_encoded_once_whatever_mark_follows():
    """Marks behind letters are parts of their own, unless a token of either vocabulary could lie across the cut."""
    with open(FILES[0], encoding="utf-8") as file, open(FILES[1], "rb") as model:
        aligner = token_alignment.PartAligner(file.read(), model.read())
    data = np.frombuffer(" stone stone, stone. école! x\u3000 y".encode(), np.uint8)
    starts = token_alignment.parts_of(data, np.array([0]), aligner.kinds)
    parts = [bytes(x).decode() for x in np.split(data, starts[1:])]
    assert parts == [" stone", " stone", ",", " stone", ".", " école", "!", " x\u3000 y"]
    aligner.places(sorted(set(parts)))
    assert len(aligner.place) == 6


def test_groups_can_be_stored_as_a_digest(spark):
    docs = odd_documents(spark)
    plain = {bytes(r.text_key): r.groups for r in token_alignment.align_texts(docs, *FILES).collect()}
    lengths = token_alignment.align_texts(docs, *FILES, of_groups=F.length).collect()
    assert {bytes(r.text_key): r.groups for r in lengths} == {key: len(groups) for key, groups in plain.items()}
