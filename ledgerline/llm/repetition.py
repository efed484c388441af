"""Repetition coverage: how much of a text stands inside repeated n-grams and lines.

Rolling hashes of several n-gram lengths run over the words of whole columns in numpy.
For each length, the characters of words inside an n-gram that already occurred earlier
in the same text are counted once; the same is done for repeated lines. A text is
rejected when one of these shares passes its limit.

Defined cases: a null or empty text has no words and is rejected for its length; repeated
rows each get their own result row; a text shorter than an n-gram has none repeated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.text_arrays import (
    NOT_NEWLINE, NOT_SPACE, byte_set, characters_before, mix, text_slices, windows_of, words_of,
)

#: Largest allowed share of characters inside repeated n-grams, by n-gram length.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest allowed share of characters inside repeated lines.
LINE_LIMIT = 0.20
SYMBOLS = byte_set(*((ord(c), ord(c)) for c in "#*$%&|<>"))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars", "n_repeat_words")


def repeats(text: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per item: whether an equal one of the same text stands earlier, and earlier or later."""
    if not len(key):
        return np.zeros(0, bool), np.zeros(0, bool)
    own = mix(key + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    earlier, any_ = np.zeros(len(key), bool), np.zeros(len(key), bool)
    earlier[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return earlier, any_


def covered(count: int, first: np.ndarray, n: int) -> np.ndarray:
    """Which of ``count`` words lie in a window of n words beginning at ``first``."""
    steps = np.zeros(count + 1, np.int32)
    steps[first] += 1
    steps[first + n] -= 1
    return np.cumsum(steps[:-1]) > 0


def repetition_coverage(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        ngram_limits: dict[int, float] | None = None,
                        line_limit: float = LINE_LIMIT, repeat_window: int = 3) -> DataFrame:
    """Measure repetition in every text and judge it.

    Returns ``id_col``, the counts in ``COUNTS``, ``dup_ngram_chars`` (characters inside
    repeated n-grams, one entry per length in rising order) and ``passed``.
    ``n_repeat_words`` counts the words in windows of ``repeat_window`` words that occur
    at least twice, the first occurrence included.
    """
    limits = dict(sorted((ngram_limits or NGRAM_LIMITS).items()))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text"):
            n, chars = rows.num_rows, characters_before(data)
            words = words_of(data, offsets, NOT_SPACE)
            size = chars[words.end] - chars[words.start]

            def total(of: np.ndarray, weight: np.ndarray | None = None) -> np.ndarray:
                return np.bincount(of, weight, minlength=n).astype(np.int64)

            lines = words_of(data, offsets, NOT_NEWLINE)
            filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
            line_text, line_chars = lines.text[filled], (chars[lines.end] - chars[lines.start])[filled]
            again, _ = repeats(line_text, lines.key[filled])

            first, key = windows_of(words.text, words.key, repeat_window)
            twice = covered(len(size), first[repeats(words.text[first], key)[1]], repeat_window)
            dup_chars = []
            for length in limits:
                first, key = windows_of(words.text, words.key, length)
                inside = covered(len(size), first[repeats(words.text[first], key)[0]], length)
                dup_chars.append(total(words.text[inside], size[inside]))

            word_chars, line_total = total(words.text, size), total(line_text, line_chars)
            dup_line_chars = total(line_text[again], line_chars[again])
            passed = dup_line_chars <= line_limit * line_total
            for of, limit in zip(dup_chars, limits.values()):
                passed &= of <= limit * word_chars
            symbol_text = np.searchsorted(offsets, np.flatnonzero(SYMBOLS[data]), "right") - 1
            yield pa.RecordBatch.from_arrays([
                rows.column("id"), *map(pa.array, (
                    total(words.text), word_chars, total(symbol_text), total(line_text[again]),
                    dup_line_chars, total(words.text[twice]))),
                pa.array(list(np.stack(dup_chars, 1)), pa.list_(pa.int64())),
                pa.array(passed & (word_chars > 0)),
            ], ["id", *COUNTS, "dup_ngram_chars", "passed"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        measure, f"id {id_type}, {', '.join(f'{c} long' for c in COUNTS)}, dup_ngram_chars array<long>, passed boolean",
    ).withColumnRenamed("id", id_col)
