"""Nearest neighbours by inner product, as a join of matrix blocks.

Query vectors are dealt into blocks and all other vectors into slices, both of bounded size.
A task gets one block and one slice: a tile. It rounds the vectors to 8-bit integers and keeps
the length of each rounding error, so that the product of two rounded vectors lies within a
known distance of their inner product. Pairs that cannot be among a query's best any more are
passed over; the others are computed again in double precision and go to the query's heap of
its best. The heaps of all slices are merged in the end. The result is exact.

Of equal vectors, only the few with the smallest ids can be among anyone's best, as ties go to
the smaller id. The others are left out as candidates, so many copies of one vector cost little.

Defined cases: vectors that are null, empty, zero or hold null or non-finite components take no
part, nor do rows without an id; vectors of different length are never compared; rows repeated
under one id count once; a query with fewer candidates than asked for gets them all; empty
tables give no rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.llm.worker_store import release
from ledgerline.session import write_through

NEAREST = 20
#: Vectors of a query block and of a slice, on average.
BLOCK_ROWS, SLICE_ROWS = 2048, 8192
#: Candidates of a tile that are multiplied at once.
TILE_ROWS = 1024
MOST_TASKS = 10_000


class Rounded:
    """Vectors as 8-bit integers with a scale, their lengths and those of their rounding errors."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.exact = vectors
        self.scale = np.abs(vectors).max(1) / 127
        small = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        self.error = np.linalg.norm(vectors - small * self.scale[:, None], axis=1)
        self.length = np.linalg.norm(vectors, axis=1)
        # sums of products of 8-bit integers are exact in single precision up to 1,040 components
        self.small = small.astype(np.float32 if vectors.shape[1] <= 1040 else np.float64)


def product_bounds(x: Rounded, y: Rounded) -> tuple[np.ndarray, np.ndarray]:
    """The product of every row of x with every row of y from rounded vectors, and how far off it is at most."""
    near = (x.small @ y.small.T) * x.scale[:, None] * y.scale
    far = x.error[:, None] * y.length + (x.length + x.error)[:, None] * y.error + 1e-9 * x.length[:, None] * y.length
    return near, far


class BestMatches:
    """The best candidates of one block of queries so far, in a heap for each query."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        order = np.argsort(ids)
        self.ids, self.queries, self.k = ids[order], Rounded(vectors[order]), k
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in ids]
        self.least = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare some candidates with all queries. Heaps order by score, then by smaller id."""
        candidates = Rounded(vectors)
        near, far = product_bounds(self.queries, candidates)
        own = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        same = np.flatnonzero(self.ids[own] == ids)
        near[own[same], same] = -np.inf
        least = self.least
        if len(ids) > self.k and np.isinf(least).any():  # the k-th best of this tile is surely no better than that of all
            least = np.maximum(least, np.partition(near - far, -self.k, axis=1)[:, -self.k])
        query, candidate = np.nonzero((near + far >= least[:, None]) & (near > -np.inf))
        score = np.einsum("ij,ij->i", self.queries.exact[query], vectors[candidate])
        for q, pair in zip(query.tolist(), zip(score.tolist(), (-ids[candidate]).tolist())):
            heap = self.heaps[q]
            if len(heap) < self.k:
                heapq.heappush(heap, pair)
            elif pair > heap[0]:
                heapq.heapreplace(heap, pair)
        self.least = np.array([heap[0][0] if len(heap) == self.k else -np.inf for heap in self.heaps])

    def rows(self) -> pa.RecordBatch:
        """All heaps as rows."""
        found = [pair for heap in self.heaps for pair in heap]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids, [len(heap) for heap in self.heaps])), pa.array([-i for _, i in found], pa.int64()),
             pa.array([score for score, _ in found], pa.float64())], ["query_id", "vec_id", "score"])


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows with an id and a vector that can be compared, once for each id."""
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        .filter("id is not null and size(v) > 0 and exists(v, x -> x <> 0) "
                "and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
        .dropDuplicates(["id"]).withColumn("size", F.size("v")))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, the query's own id left out.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in double precision.
    """
    equal = Window.partitionBy("size", F.xxhash64("v"), F.xxhash64(F.lit(1), "v")).orderBy("id")
    candidates = write_through(
        usable(vectors, id_col, vector_col).withColumn("copy", F.row_number().over(equal)).filter(F.col("copy") <= k + 1).drop("copy"), "vectors")
    asked = write_through(usable(queries, id_col, vector_col), "vectors")
    blocks, slices = (-(-rows.count() // most) or 1 for rows, most in ((asked, BLOCK_ROWS), (candidates, SLICE_ROWS)))

    def place(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n))

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    tiles = (asked.select("*", place(blocks).alias("block"), numbers(slices).alias("slice"), F.lit(0).alias("candidate"))
             .unionByName(candidates.select("*", numbers(blocks).alias("block"), place(slices).alias("slice"), F.lit(1).alias("candidate"))))
    tasks = min(blocks * slices, MOST_TASKS)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each tile's queries come first, then its candidates in any number of batches."""
        release()
        tile, waiting, best = None, [], None
        for batch in batches:
            ids = batch.column("id").to_numpy()
            keys = np.stack([batch.column(c).to_numpy() for c in ("size", "block", "slice", "candidate")], 1)
            starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(1)])[:len(keys)])
            for first, last in zip(starts, [*starts[1:], len(keys)]):
                size, *_, candidate = key = keys[first].tolist()
                if key[:3] != tile:
                    if best:
                        yield best.rows()
                    tile, waiting, best = key[:3], [], None
                for at in range(first, last, TILE_ROWS):
                    rows = slice(at, min(at + TILE_ROWS, last))
                    part = ids[rows], batch.column("v").slice(at, rows.stop - at).flatten().to_numpy().reshape(-1, size)
                    if not candidate:
                        waiting.append(part)
                        continue
                    if waiting:
                        best, waiting = BestMatches(*map(np.concatenate, zip(*waiting)), k), []
                    if best:
                        best.add(*part)
        if best:
            yield best.rows()

    found = (tiles.repartitionById(tasks, F.pmod(F.col("block") * slices + F.col("slice"), F.lit(tasks)).cast("int"))
             .sortWithinPartitions("size", "block", "slice", "candidate")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
