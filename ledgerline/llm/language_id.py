"""Language identification by prediction by partial matching.

Each language gets a tree of byte contexts of up to three bytes with the counts of the
byte that followed. A byte's code length is read from its longest known context; a byte
that never followed there costs an escape and is looked up in the next shorter context,
with the bytes already ruled out excluded. The counts are frozen after training, so every
(context, next byte) pair has one exact code length per language. These lengths stand in
a table, and scoring a text is a sum of look-ups over all its bytes. The language that
codes the text shortest wins.

Defined cases: a null text, or one without any letter, is ``und`` with score 0; so is every
text if no labelled text was given. Ties go to the alphabetically first language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerline.llm.sampling import rows_per_class
from ledgerline.llm.text_arrays import LOWER, SCORED_BYTES, byte_set, text_slices
from ledgerline.llm.worker_store import release

UNDETERMINED = "und"
#: Labelled texts per language that the trees are built from.
TEXTS_PER_LANGUAGE = 400
#: Three-byte contexts kept, the most frequent of all languages together.
MAX_CONTEXTS = 20_000
#: Distinct bytes with a symbol of their own; rarer ones share symbol 0.
MAX_SYMBOLS = 126
ASCII_LETTERS = byte_set((65, 90), (97, 122))


@dataclass
class ContextTrees:
    """Frozen code lengths: ``bits[node, symbol, language]``."""

    languages: list[str]
    symbol: np.ndarray
    node: np.ndarray
    bits: np.ndarray

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each language's tree needs for each text."""
        context, symbols = contexts(self.symbol[LOWER[data]], offsets, int(self.bits.shape[1]))
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        filled = offsets[1:] > offsets[:-1]
        if filled.any():
            cost = self.bits.reshape(-1, len(self.languages))[self.node[context] * self.bits.shape[1] + symbols]
            out[filled] = np.add.reduceat(cost, offsets[:-1][filled], axis=0, dtype=np.float64)
        return out


def contexts(symbols: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The three symbols before each one as one number; 0 stands before a text's start."""
    symbols = symbols.astype(np.int64)
    starts = offsets[:-1][offsets[1:] > offsets[:-1]]
    ends = offsets[1:][offsets[1:] > offsets[:-1]]
    context = np.zeros(len(symbols), np.int64)
    for back in (3, 2, 1):
        before = np.zeros(len(symbols), np.int64)
        before[back:] = symbols[:-back]
        for i in range(back):
            at = starts + i
            before[at[at < ends]] = 0
        context = context * size + before
    return context, symbols


def build_trees(texts: list[str], languages: list[str], max_contexts: int = MAX_CONTEXTS) -> ContextTrees:
    """Count contexts of the labelled texts and freeze their code lengths."""
    names = sorted(set(languages))
    by_name = {k: "".join(f"{t}\n" for t, l in zip(texts, languages) if l == k).encode() for k in names}
    raw = {k: LOWER[np.frombuffer(b, np.uint8)] for k, b in by_name.items()}
    seen = sum(np.bincount(x, minlength=256) for x in raw.values())
    common = np.sort(np.argsort(-seen, kind="stable")[:min(MAX_SYMBOLS, int((seen > 0).sum()))])
    symbol = np.zeros(256, np.uint8)
    symbol[common] = np.arange(1, len(common) + 1)
    size = len(common) + 1

    counts = {}
    for k, x in raw.items():
        context, s = contexts(symbol[x], np.array([0, len(x)]), size)
        counts[k] = np.unique(context * size + s, return_counts=True)
    totals = np.zeros(size**3, np.int64)
    for grams, n in counts.values():
        np.add.at(totals, grams // size, n)
    kept = np.argsort(-totals, kind="stable")[:min(max_contexts, int((totals > 0).sum()))]

    # nodes: the root, one per symbol, one per pair of symbols that occurs, then the kept triples
    pairs = np.unique(np.flatnonzero(totals) % size**2)
    pair_node = np.full(size**2, -1, np.int64)
    pair_node[pairs] = 1 + size + np.arange(len(pairs))
    pair_node = np.where(pair_node < 0, 1 + np.arange(size**2) % size, pair_node)
    node = np.tile(pair_node, size)
    node[kept] = 1 + size + len(pairs) + np.arange(len(kept))
    bits = np.empty((1 + size + len(pairs) + len(kept), size, len(names)), np.float32)
    for j, k in enumerate(names):
        grams, n = counts[k]
        context, s = grams // size, grams % size

        def followed(rows: int, row: np.ndarray) -> np.ndarray:
            known = row >= 0
            return np.bincount(row[known] * size + s[known], n[known], rows * size).reshape(rows, size)

        p = escaping(followed(1, np.zeros_like(context)), np.full((1, size), 1 / size))
        levels = [p]
        p = escaping(followed(size, context % size), np.repeat(p, size, 0))
        levels.append(p)
        row = np.full(size**2, -1, np.int64)
        row[pairs] = np.arange(len(pairs))
        p = escaping(followed(len(pairs), row[context % size**2]), p[pairs % size])
        levels.append(p)
        triple = np.full(size**3, -1, np.int64)
        triple[kept] = np.arange(len(kept))
        levels.append(escaping(followed(len(kept), triple[context]), p[row[kept % size**2]]))
        bits[:, :, j] = -np.log2(np.concatenate(levels))
    return ContextTrees(names, symbol, node.astype(np.int32), bits)


def escaping(count: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Next-symbol probabilities of contexts, given those of their shorter contexts.

    A symbol seen in the context has its count's share. The escape has as many shares as
    there are distinct symbols, spread over the unseen ones as the shorter context has them.
    """
    distinct = (count > 0).sum(1, keepdims=True)
    total = count.sum(1, keepdims=True) + distinct
    unseen = np.where(count > 0, 0, shorter)
    rest = np.maximum(unseen.sum(1, keepdims=True), 1e-12)
    with np.errstate(invalid="ignore", divide="ignore"):
        p = np.where(count > 0, count / total, unseen * (distinct / total) / rest)
    return np.maximum(np.where(distinct > 0, p, shorter), 1e-9)


def labelled_texts(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   texts_per_language: int = TEXTS_PER_LANGUAGE) -> pd.DataFrame:
    """At most ``texts_per_language`` labelled texts of each language, as ``text`` and ``lang``."""
    return rows_per_class(
        labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
        .filter("length(text) > 0"), "lang", texts_per_language)


def train_language_trees(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         texts_per_language: int = TEXTS_PER_LANGUAGE) -> ContextTrees | None:
    """Fit the trees on at most ``texts_per_language`` labelled texts of each language."""
    rows = labelled_texts(labelled, text_col, lang_col, texts_per_language)
    return build_trees(list(rows["text"]), list(rows["lang"])) if len(rows) else None


def left_out_lengths(rows: pd.DataFrame) -> dict[str, float]:
    """Bits per byte that 99 of 100 labelled texts of each language need at most when left out of training.

    Each half of the texts is coded by trees of the other half. A language without a text that is
    recognised so takes the highest value of the others, or infinity if there is none.
    """
    half, found = rows.groupby("lang").cumcount() % 2, {}
    for left_out in (0, 1):
        known, rest = rows[half != left_out], rows[half == left_out]
        if known.empty:
            continue
        trees = build_trees(list(known["text"]), list(known["lang"]))
        for text, language in zip(rest["text"], rest["lang"]):
            data = np.frombuffer(text.encode(), np.uint8)
            bits = trees.code_lengths(data, np.array([0, len(data)]))[0]
            if trees.languages[bits.argmin()] == language:
                found.setdefault(language, []).append(bits.min() / len(data))
    lengths = {k: float(np.quantile(v, 0.99)) for k, v in found.items()}
    return {k: lengths.get(k, max(lengths.values(), default=np.inf)) for k in sorted(set(rows["lang"]))}


Predict = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def predictor(spark: SparkSession, trees: ContextTrees | None) -> Predict:
    """What a task runs: from ``id`` and ``text`` to the columns of ``identify_languages``."""
    shared = spark.sparkContext.broadcast(trees)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        model = shared.value
        for rows, data, offsets in text_slices(batches, "text", SCORED_BYTES):
            letters = np.zeros(len(data) + 1, np.int64)
            np.cumsum(ASCII_LETTERS[data], out=letters[1:])
            known = letters[offsets[1:]] > letters[offsets[:-1]]
            for i in np.flatnonzero(~known & (offsets[1:] > offsets[:-1])):
                text = bytes(data[offsets[i]:offsets[i + 1]]).decode("utf-8", "replace")
                known[i] = any(map(str.isalpha, text))
            if model is None:
                known[:] = False
                bits = np.zeros((rows.num_rows, 1))
            else:
                bits = model.code_lengths(data, offsets)
            best = bits.argmin(1)
            score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            names = np.array(model.languages if model else [UNDETERMINED], object)
            yield pa.RecordBatch.from_arrays([
                rows.column("id"), pa.array(np.where(known, names[best], UNDETERMINED), pa.string()),
                pa.array(np.where(known, score, 0.0)),
                pa.array(bits.min(1) / np.maximum(np.diff(offsets), 1), mask=~known),
            ], ["id", "lang_pred", "score", "bits_per_byte"])

    return predict


def identify_languages(docs: DataFrame, trees: ContextTrees | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Predict each text's language.

    Returns ``id_col``, ``lang_pred``, ``score`` (the language's posterior probability under
    equal priors) and ``bits_per_byte`` (the winner's code length; null for ``und``).
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        predictor(docs.sparkSession, trees), f"id {id_type}, lang_pred string, score double, bits_per_byte double").withColumnRenamed("id", id_col)


def nearest_language(spark: SparkSession, trees: ContextTrees | None) -> Callable[[str | Column], Column]:
    """``lang_pred`` and ``bits_per_byte`` as a function on text columns, for decisions on rows whose other columns stay in Spark."""
    predict, names = predictor(spark, trees), ["lang_pred", "bits_per_byte"]
    nothing = pa.RecordBatch.from_arrays([pa.array([], pa.string()), pa.array([], pa.float64())], names)

    @F.arrow_udf("lang_pred string, bits_per_byte double")
    def nearest(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for text in texts:
            batch = pa.RecordBatch.from_arrays([pa.nulls(len(text)), text], ["id", "text"])
            yield pa.concat_arrays([rows.to_struct_array() for rows in [nothing, *(found.select(names) for found in predict([batch]))]])

    return nearest
