"""Toxic spans and document scores from a linear-chain conditional random field.

The field tags every word of a text as clean or toxic. Its training words are labelled from
document labels: a word counts as toxic where it stands in a toxic document and belongs to
a small set of words and word beginnings that explains the toxic documents; all other words
are clean.

Most words carry no weight of their own, so a stretch of them is one power of the same
two-by-two transition matrix. Forward and backward passes step from one weighted word to
the next and stay exact at the cost of the few weighted words. A document's score is the
probability that at least one of its words is toxic; words with a marginal probability of
one half or more give the offending spans.

Defined cases: a null or empty text scores 0 and has no span; without any toxic training
text every score is 0. Repeated rows each get their own result row.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerline.llm.sampling import draw_per_class, rows_per_class
from ledgerline.llm.text_arrays import (
    LOWER, SCORED_BYTES, WORD_LETTERS, Words, characters_before, distinct, mix, range_keys, text_slices, words_of,
)
from ledgerline.llm.worker_store import release

#: Labelled documents of each class that the field is fitted on.
TEXTS_PER_CLASS = 1500
#: Weighted words of one training sequence; a document with more is cut into several.
TRAIN_CHAIN = 24
#: The bits of a hash that identify a feature; training numbers its texts in the others.
HASH_BITS = np.uint64(2**64 - 2**20)
#: A word's features are the word itself (length 0) and its first bytes.
PREFIX_BYTES = (0, 9, 8, 7, 6, 5, 4)


@dataclass
class ToxicityField:
    """Weights of the field: sorted feature hashes per prefix length, and one weight each.

    ``steps`` holds the log potentials clean-to-toxic, toxic-to-clean, toxic-to-toxic
    and the bias of the toxic tag; staying clean has potential 0.
    """

    keys: dict[int, np.ndarray]
    weights: np.ndarray
    steps: np.ndarray

    def weighted(self, data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the weighted words and the feature of each; the longest feature counts."""
        feature, base = np.full(len(words.key), -1), 0
        for length, keys in self.keys.items():
            if len(keys):
                which, key = prefix_keys(data, words, length)
                at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                hit = (keys[at] == key) & (feature[which] < 0)
                feature[which[hit]] = base + at[hit]
            base += len(keys)
        found = np.flatnonzero(feature >= 0)
        return found, feature[found]


def prefix_keys(data: np.ndarray, words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Words of at least ``length`` bytes and the hashes of these first bytes; 0 takes whole words."""
    if not length:
        return np.arange(len(words.key)), words.key & HASH_BITS
    which = np.flatnonzero(words.end - words.start >= length)
    return which, range_keys(data, words.start[which], words.start[which] + length) & HASH_BITS


def chains(text: np.ndarray, position: np.ndarray, feature: np.ndarray, length: np.ndarray) -> tuple:
    """Lay the weighted words of texts out in rows.

    Returns the texts that have any, then per row and column the unweighted words before the
    weighted word and its feature (-1 behind the last), and the unweighted words after the last.
    """
    texts, first, count = np.unique(text, return_index=True, return_counts=True)
    column = np.arange(len(text)) - np.repeat(first, count)
    row = np.repeat(np.arange(len(texts)), count)
    gap, what = np.zeros((len(texts), count.max(initial=1)), np.int64), np.full((len(texts), count.max(initial=1)), -1)
    before = np.where(column > 0, np.concatenate([[-1], position[:-1]]), -1)
    gap[row, column], what[row, column] = position - before - 1, feature
    return texts, gap, what, length[texts] - position[first + count - 1] - 1


def cut_sequences(text: np.ndarray, position: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut texts with many weighted words before every ``TRAIN_CHAIN``-th of them.

    Returns the sequence and position of each weighted word, and the length and text of each
    sequence. Every word of a text is in one of its sequences.
    """
    place = np.arange(len(text)) - np.searchsorted(text, text)
    cut = (place > 0) & (place % TRAIN_CHAIN == 0)
    starts = np.concatenate([np.zeros(len(lengths), np.int64), position[cut]])
    source = np.concatenate([np.arange(len(lengths)), text[cut]])
    order = np.lexsort((starts, source))
    starts, source = starts[order], source[order]
    ends = np.where(np.concatenate([source[1:] == source[:-1], [False]])[:len(source)], np.roll(starts, -1), lengths[source])
    sequence = text + np.cumsum(cut)
    return sequence, position - starts[sequence], ends - starts, source


class Passes:
    """Forward and backward passes over rows of weighted words."""

    def __init__(self, steps: np.ndarray, weights: np.ndarray) -> None:
        into, out, stay, bias = steps
        self.step = np.array([[1.0, np.exp(into + bias)], [np.exp(out), np.exp(stay + bias)]])
        self.weights = np.exp(weights)
        values, vectors = np.linalg.eig(self.step)
        order = np.argsort(-values)
        self.top, self.ratio = float(np.log(values[order[0]])), float(values[order[1]] / values[order[0]])
        self.vectors, self.inverse = vectors[:, order], np.linalg.inv(vectors[:, order])

    def run(self, n: np.ndarray) -> np.ndarray:
        """The transition matrix to the powers n, each divided by exp(n * top)."""
        scale = np.ones((len(n), 2))
        scale[:, 1] = np.power(self.ratio, n)
        return np.einsum("ij,nj,jk->nik", self.vectors, scale, self.inverse)

    def marginals(self, gap: np.ndarray, what: np.ndarray, tail: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log of the partition sum per row, and the toxic marginal of each weighted word."""
        rows, columns = what.shape
        ahead, scale = np.tile([1.0, 0.0], (rows, 1)), np.zeros(rows)
        forward = np.zeros((rows, columns, 2))
        for j in range(columns):
            on = what[:, j] >= 0
            x = np.einsum("ni,nij->nj", ahead[on], self.run(gap[on, j])) @ self.step
            x[:, 1] *= self.weights[what[on, j]]
            total = x.sum(1)
            ahead[on] = x / total[:, None]
            scale[on] += np.log(total) + gap[on, j] * self.top
            forward[:, j] = ahead
        back = self.run(tail).sum(2)
        log_z = scale + np.log((ahead * back).sum(1)) + tail * self.top
        toxic = np.zeros((rows, columns))
        for j in reversed(range(columns)):
            on = what[:, j] >= 0
            both = forward[on, j] * back[on]
            toxic[on, j] = both[:, 1] / both.sum(1)
            x = back[on].copy()
            x[:, 1] *= self.weights[what[on, j]]
            x = np.einsum("nij,nj->ni", self.run(gap[on, j]), x @ self.step.T)
            back[on] = x / x.sum(1, keepdims=True)
        return log_z, toxic


def explaining_features(slices: list[tuple], toxic: np.ndarray) -> dict[int, np.ndarray]:
    """The words and word beginnings that explain the toxic texts.

    Candidates stand in toxic texts at least four times in five. Take the one in most toxic
    texts not explained yet, the longest among equals, until the next would explain fewer
    than 1 % of them (three at least). Then add every whole word that stands in toxic texts
    alone in a quarter as many different contexts as the most widespread such word, so that
    none is missed because others had explained its texts. Copies of a text add no context.
    """
    least = max(3, int(toxic.sum()) // 100)
    low = ~HASH_BITS
    postings = {}
    for length in PREFIX_BYTES:
        pairs = []
        for base, data, words in slices:
            which, key = prefix_keys(data, words, length)
            pairs.append(distinct(key | (words.text[which] + base).astype(np.uint64)))
        pairs = distinct(np.concatenate(pairs))
        owner = (pairs & low).astype(np.int64)
        keys, first, count = np.unique(pairs & HASH_BITS, return_index=True, return_counts=True)
        bad = np.add.reduceat(toxic[owner].astype(np.int64), first) if len(keys) else count
        for i in np.flatnonzero((bad >= least) & (bad >= 0.8 * count)):
            postings[length, int(keys[i])] = owner[first[i]:first[i] + count[i]]

    open_, chosen = toxic.copy(), {length: [] for length in PREFIX_BYTES}
    queue = [(-int(toxic[of].sum()), -k[0], k) for k, of in postings.items()]
    heapq.heapify(queue)
    while queue:
        gain, order, best = queue[0]
        now = int(open_[postings[best]].sum())
        if now < -gain:  # others have explained part of its texts since
            heapq.heapreplace(queue, (-now, order, best))
            continue
        if now < least:
            break
        open_[postings[best]] = False
        chosen[best[0]].append(best[1])
        heapq.heappop(queue)

    contexts = []
    for base, _, words in slices:
        before = np.concatenate([[0], words.key])[:len(words.key)].astype(np.uint64)
        context = mix(words.key + before) & (low ^ np.uint64(1)) | toxic[words.text + base].astype(np.uint64)
        contexts.append(distinct((words.key & HASH_BITS) | context))
    contexts = distinct(np.concatenate(contexts))
    keys, first, count = np.unique(contexts & HASH_BITS, return_index=True, return_counts=True)
    bad = np.add.reduceat((contexts & np.uint64(1)).astype(np.int64), first) if len(keys) else count
    alone = bad == count
    chosen[0] += [int(k) for k in keys[alone & (count >= max(3 * least, count[alone].max(initial=0) // 4))]]
    return {k: np.unique(np.array(v, np.uint64)) for k, v in chosen.items()}


def fit_field(texts: list[str], toxic: np.ndarray, rounds: int = 40, penalty: float = 0.02) -> ToxicityField | None:
    """Maximise the penalised log likelihood of the labelled words."""
    slices, base = [], 0
    lengths = np.zeros(len(texts), np.int64)
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    for rows, data, offsets in text_slices([batch], "text"):
        data = LOWER[data]
        words = words_of(data, offsets, WORD_LETTERS)
        lengths[base:base + rows.num_rows] = np.bincount(words.text, minlength=rows.num_rows)
        slices.append((base, data, words))
        base += rows.num_rows
    keys = explaining_features(slices, toxic)
    size = sum(map(len, keys.values()))
    if not size:
        return None
    field = ToxicityField(keys, np.full(size, 8.0), np.array([-2.0, 0.0, 0.0, -6.0]))
    found = []
    for base, data, words in slices:
        at, feature = field.weighted(data, words)
        found.append((words.text[at] + base, at - np.searchsorted(words.text, words.text[at]), feature))
    text, position, feature = (np.concatenate(x) for x in zip(*found))
    text, position, lengths, source = cut_sequences(text, position, lengths)
    owners, gap, what, tail = chains(text, position, feature, lengths)
    plain = np.setdiff1d(np.arange(len(lengths)), owners)
    label = (what >= 0) & toxic[source[owners]][:, None]
    after_toxic = np.zeros_like(label)
    after_toxic[:, 1:] = label[:, :-1]
    joined = int((label & after_toxic & (gap == 0)).sum())
    ended = int(label.sum()) - joined - int((label[:, -1] & (tail == 0)).sum())
    observed = np.array([int(label.sum()) - joined, ended, joined, int(label.sum())], float)
    on = what >= 0
    hits = np.bincount(what[on], label[on], size)

    def log_z(steps: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
        passes = Passes(steps, weights)
        z, marginal = passes.marginals(gap, what, tail)
        rest = np.log(passes.run(lengths[plain])[:, 0].sum(1)) + lengths[plain] * passes.top
        return float(z.sum() + rest.sum()), np.bincount(what[on], marginal[on], size)

    pace, last = np.full(4 + size, 0.1), np.zeros(4 + size)
    for _ in range(rounds):
        z, expected = log_z(field.steps, field.weights)
        slope = np.array([(log_z(field.steps + d, field.weights)[0] - z) / 1e-4 for d in np.eye(4) * 1e-4])
        gradient = np.concatenate([observed - slope - penalty * field.steps, hits - expected - penalty * field.weights])
        pace = np.clip(pace * np.where(gradient * last > 0, 1.2, 0.5), 1e-4, 1.0)
        last = gradient
        move = np.sign(gradient) * pace
        field.steps, field.weights = field.steps + move[:4], field.weights + move[4:]
        if pace.max() < 1e-3:
            break
    return field


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", texts_per_class: int = TEXTS_PER_CLASS) -> DataFrame:
    """The texts to fit the field on, with their labels.

    The labels are drawn first. They are then few, by ``texts_per_class``, and sent to the
    documents, so no text is shuffled.
    """
    drawn = draw_per_class(labels.select(id_col, label_col), label_col, texts_per_class).drop("_draw")
    return docs.select(id_col, text_col).join(F.broadcast(drawn), id_col)


def train_toxicity_field(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                         texts_per_class: int = TEXTS_PER_CLASS) -> ToxicityField | None:
    """Fit the field on at most ``texts_per_class`` toxic and as many clean documents."""
    rows = rows_per_class(
        labelled.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("toxic"))
        .filter("length(text) > 0"), "toxic", texts_per_class)
    return fit_field(list(rows["text"]), (rows["toxic"] == 1).to_numpy()) if len(rows) else None


Tag = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def tagger(spark: SparkSession, field: ToxicityField | None) -> Tag:
    """What a task runs: from ``id`` and ``text`` to ``id``, ``score`` and ``spans``."""
    shared = spark.sparkContext.broadcast(field)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def tag(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        model = shared.value
        passes = Passes(model.steps, model.weights) if model else None
        for rows, data, offsets in text_slices(batches, "text", SCORED_BYTES):
            score, spans = np.zeros(rows.num_rows), [[] for _ in range(rows.num_rows)]
            if passes:
                lower = LOWER[data]
                words = words_of(lower, offsets, WORD_LETTERS)
                n = np.bincount(words.text, minlength=rows.num_rows)
                log_z = np.log(passes.run(n)[:, 0].sum(1)) + n * passes.top
                at, feature = model.weighted(lower, words)
                if len(at):
                    position = at - (np.cumsum(n) - n)[words.text[at]]
                    owners, gap, what, tail = chains(words.text[at], position, feature, n)
                    log_z[owners], marginal = passes.marginals(gap, what, tail)
                    toxic = marginal[what >= 0]
                    before = characters_before(data)
                    for i in np.flatnonzero(toxic >= 0.5):
                        text, word = int(words.text[at[i]]), int(at[i])
                        start, end = (int(before[x] - before[offsets[text]]) for x in (words.start[word], words.end[word]))
                        own = spans[text]
                        if own and own[-1]["word"] == word - 1:
                            own[-1] |= {"end": end, "word": word, "score": max(own[-1]["score"], float(toxic[i]))}
                        else:
                            own.append({"start": start, "end": end, "word": word, "score": float(toxic[i])})
                score = np.clip(-np.expm1(-log_z), 0.0, 1.0)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(score), pa.array(spans, pa.list_(span))], ["id", "score", "spans"])

    return tag


def tag_toxicity(docs: DataFrame, field: ToxicityField | None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Score every text and mark its toxic spans.

    Returns ``id_col``, ``score`` and ``spans``: start and end in characters of each run of
    neighbouring toxic words, with the highest marginal probability in the run.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        tagger(docs.sparkSession, field), f"id {id_type}, score double, spans array<struct<start:long,end:long,score:double>>",
    ).withColumnRenamed("id", id_col)


def toxicity_score(spark: SparkSession, field: ToxicityField | None) -> Callable[[str | Column], Column]:
    """The score as a function on text columns, for decisions on rows whose other columns stay in Spark."""
    tag = tagger(spark, field)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for text in texts:
            batch = pa.RecordBatch.from_arrays([pa.nulls(len(text)), text], ["id", "text"])
            yield pa.concat_arrays([pa.array([], pa.float64()), *(rows.column("score") for rows in tag([batch]))])

    return score
