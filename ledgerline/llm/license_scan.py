"""Licence scan with a positional index of rare words.

Every licence phrase and notice is a template: a row of words. The index maps each licence
word to its templates and positions. One pass over the corpus counts how many texts hold
each licence word. In a second pass, the words with the highest inverse document frequency
vote: such a word at position p of a text, which stands at position q of a template, says
that the template begins at p - q. Where enough of a notice's rare words agree on one
beginning, its words are compared there, and it counts only if its mandatory key phrases
stand inside the match. Short phrases are found everywhere they stand: a phrase can only
occur where its rarest word does, so each place of that word is checked.

Defined cases: null and empty texts have no words and no match; repeated rows each get
their own result row. Words are runs of letters a-z (after lower-casing A-Z), digits and
characters outside ASCII.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.text_arrays import LOWER, WORD_LETTERS, text_slices, word_key, words_of


class Notice(NamedTuple):
    """A licence notice and the key phrases without which it is not that licence."""

    label: str
    text: str
    required: tuple[str, ...]


#: Phrases that name a licence wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening words of common licence notices, by SPDX identifier.
NOTICES = (
    Notice("Apache-2.0", "licensed under the apache license version 2 0 the license you may not use this file "
           "except in compliance with the license", ("apache license version 2 0",)),
    Notice("BSD-3-Clause", "redistribution and use in source and binary forms with or without modification are "
           "permitted provided that the following conditions are met", ("source and binary forms",)),
    Notice("CC-BY-4.0", "this work is licensed under a creative commons attribution 4 0 international license",
           ("creative commons attribution 4 0",)),
    Notice("GPL-2.0-or-later", "under the terms of the gnu general public license as published by the free software "
           "foundation either version 2 of the license or at your option any later version",
           ("gnu general public license", "version 2 of the license")),
    Notice("GPL-3.0-or-later", "under the terms of the gnu general public license as published by the free software "
           "foundation either version 3 of the license or at your option any later version",
           ("gnu general public license", "version 3 of the license")),
    Notice("ISC", "permission to use copy modify and or distribute this software for any purpose with or without fee "
           "is hereby granted", ("with or without fee",)),
    Notice("MIT", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
           "associated documentation files", ("free of charge to any person",)),
    Notice("MPL-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
           ("mozilla public license v 2 0",)),
    Notice("Unlicense", "this is free and unencumbered software released into the public domain",
           ("unencumbered software",)),
)

#: Rare words of a notice that vote on its beginning.
VOTERS = 8
#: Least share of a notice's words that must stand in their places.
LEAST_COVERAGE = 0.6


class Index(NamedTuple):
    """Sorted licence-word hashes; templates as numbers into them."""

    keys: np.ndarray
    phrases: list[tuple[str, np.ndarray]]
    notices: list[tuple[str, np.ndarray, list[np.ndarray]]]

    def lookup(self, key: np.ndarray) -> np.ndarray:
        """The licence-word number of each word, -1 for all other words."""
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, at, -1)


def build_index(phrases: dict[str, str], notices: tuple[Notice, ...]) -> Index:
    """Number the words of all templates."""
    texts = [*phrases, *(n.text for n in notices), *(r for n in notices for r in n.required)]
    keys = np.unique(np.array([word_key(w) for t in texts for w in t.split()], np.uint64))

    def number(text: str) -> np.ndarray:
        return np.searchsorted(keys, np.array([word_key(w) for w in text.split()], np.uint64))

    return Index(keys, [(label, number(p)) for p, label in phrases.items()],
                 [(n.label, number(n.text), [number(r) for r in n.required]) for n in notices])


def phrase_places(number: np.ndarray, text: np.ndarray, phrase: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Every word position where the phrase begins, checked around its rarest word."""
    anchor = int(np.argmax(rarity[phrase]))
    start = np.flatnonzero(number == phrase[anchor]) - anchor
    start = start[(start >= 0) & (start + len(phrase) <= len(number))]
    start = start[text[start] == text[start + len(phrase) - 1]]
    for k, word in enumerate(phrase):
        start = start[number[start + k] == word]
    return start


def notice_places(number: np.ndarray, text: np.ndarray, notice: np.ndarray, required: list[np.ndarray],
                  rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of a notice's matches, the share of it found there, and the text of each match.

    Only words of that text count, so a match does not depend on the texts beside it. If the text
    begins inside the notice, so does the match.
    """
    if not len(number):
        return np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
    voters = np.unique(notice)
    voters = voters[np.argsort(-rarity[voters], kind="stable")[:VOTERS]]
    starts = [np.flatnonzero(number == notice[q]) - q for q in np.flatnonzero(np.isin(notice, voters))]
    start, votes = np.unique(np.concatenate(starts), return_counts=True)
    start = start[votes >= (len(voters) + 1) // 2]
    place = start[:, None] + np.arange(len(notice))
    inside = np.clip(place, 0, len(number) - 1)
    own = text[inside[:, len(notice) // 2]]
    same = (place == inside) & (number[inside] == notice) & (text[inside] == own[:, None])
    share = same.mean(1)
    good = (share >= LEAST_COVERAGE) & (same[:, np.isin(notice, voters)].sum(1) >= (len(voters) + 1) // 2)
    first = np.maximum(start, np.searchsorted(text, own))
    end = np.minimum(start + len(notice), np.searchsorted(text, own, "right"))
    for phrase in required:
        at = phrase_places(number, text, phrase, rarity)
        good &= np.searchsorted(at, end) > np.searchsorted(at, first)
    return first[good], share[good], own[good]


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: tuple[Notice, ...] = NOTICES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence phrases and notices in every text.

    Returns ``id_col``, ``n_words`` and ``matches``: the label, the first word's number (from
    0), the share of the template found there, and whether it is one of ``phrases``.
    """
    index = build_index(phrases, notices)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(len(index.keys) + 1, np.int64), 0
        for rows, data, offsets in text_slices(batches, "text"):
            words = words_of(LOWER[data], offsets, WORD_LETTERS)
            number = index.lookup(words.key)
            own = np.unique(words.text[number >= 0] * len(index.keys) + number[number >= 0])
            found[:-1] += np.bincount(own % len(index.keys), minlength=len(index.keys))
            found[-1] += rows.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["word", "texts"])

    # one number for each licence word, whatever the corpus
    held = np.zeros(len(index.keys) + 1)
    for row in texts.mapInArrow(count, "word long, texts long").groupBy("word").agg(F.sum("texts")).collect():
        held[row[0]] = row[1]
    rarity = np.log((held[-1] + 1) / (held[:-1] + 1))

    match = pa.struct([("label", pa.string()), ("word", pa.int64()), ("share", pa.float64()), ("phrase", pa.bool_())])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text"):
            words = words_of(LOWER[data], offsets, WORD_LETTERS)
            number = index.lookup(words.key)
            n = np.bincount(words.text, minlength=rows.num_rows)
            first, matches = np.cumsum(n) - n, [[] for _ in range(rows.num_rows)]
            found = [(label, at, np.ones(len(at)), words.text[at], True) for label, phrase in index.phrases
                     for at in [phrase_places(number, words.text, phrase, rarity)]]
            found += [(label, *notice_places(number, words.text, notice, required, rarity), False)
                      for label, notice, required in index.notices]
            for label, at, share, own, is_phrase in found:
                for i, s, text in zip(at.tolist(), share.tolist(), own.tolist()):
                    matches[text].append({"label": label, "word": i - int(first[text]), "share": s, "phrase": is_phrase})
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(n), pa.array(matches, pa.list_(match))], ["id", "n_words", "matches"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(
        scan, f"id {id_type}, n_words long, matches array<struct<label:string,word:long,share:double,phrase:boolean>>",
    ).withColumnRenamed("id", id_col)
