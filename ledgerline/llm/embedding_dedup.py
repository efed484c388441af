"""Near-duplicate vectors by cosine, from products of 8-bit tiles.

Vectors of one label are dealt into blocks of bounded size, and every pair of blocks is a tile
of its own. A tile rounds its unit vectors to 8-bit integers and keeps the length of each
rounding error. The product of two rounded vectors then lies within a known distance of their
cosine: pairs surely above or surely below the threshold are settled by it, and only those
in between are computed again in double precision. Tiles return link counts and a spanning
forest of their links, never the pairs, so a group of many near copies stays small.

Equal vectors are compared once and counted with their number.

Defined cases: vectors that are null, zero or hold null or non-finite components, and
vectors without a label, link with nothing; vectors of different length never link; repeated
rows count as vectors of their own; a row without an id is compared under no id and left out
of the classes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.components import connected_components
from ledgerline.session import write_through

THRESHOLD = 0.98
#: Vectors of a block on average.
BLOCK_ROWS = 1024


def linked(x: np.ndarray, y: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of x and y (double precision, not zero) have a cosine of at least ``threshold``."""
    def rounded(v: np.ndarray) -> tuple[np.ndarray, ...]:
        unit = v / np.linalg.norm(v, axis=1, keepdims=True)
        scale = np.abs(unit).max(1, keepdims=True) / 127
        small = np.rint(unit / scale).astype(np.int8)
        return unit, small, scale, np.linalg.norm(unit - small * scale, axis=1)

    (u, a, s, e), (v, b, t, f) = rounded(x), rounded(y)
    # sums of products of 8-bit integers are exact in single precision up to 1,040 components
    exact = np.float32 if x.shape[1] <= 1040 else np.float64
    near = (a.astype(exact) @ b.astype(exact).T) * s * t.T
    # |u.v - near| <= |e||v| + |near u||f| with |near u| <= 1 + |e|; the last term is for double rounding
    bound = e[:, None] + (1 + e)[:, None] * f + 1e-9
    sure = near - bound >= threshold
    i, j = np.nonzero(~sure & (near + bound >= threshold))
    for first in range(0, len(i), 100_000):
        p, q = i[first:first + 100_000], j[first:first + 100_000]
        cosine = np.einsum("ij,ij->i", x[p], y[q]) / (np.linalg.norm(x[p], axis=1) * np.linalg.norm(y[q], axis=1))
        sure[p, q] = cosine >= threshold
    return sure


def forest(links: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row of x and each row of y reaches over the tile's links."""
    most = np.iinfo(np.int64).max
    x, y = x.copy(), y.copy()
    while True:
        before = x.sum(), y.sum()
        x = np.minimum(x, np.where(links, y, most).min(1, initial=most))
        y = np.minimum(y, np.where(links, x[:, None], most).min(0, initial=most))
        if (x.sum(), y.sum()) == before:
            return x, y


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link counts and classes of vectors with equal labels.

    Returns ``id_col``, ``n_links`` (other vectors linked directly) and ``component_id`` (the
    smallest id reachable over links, the vector's own included).
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("v"))
    able = F.expr("label is not null and size(v) > 0 and exists(v, x -> x <> 0) "
                  "and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = rows.withColumn("key", F.when(F.coalesce(able, F.lit(False)), F.struct(
        "label", F.size("v").alias("size"), F.xxhash64("v").alias("a"), F.xxhash64(F.lit(1), "v").alias("b"))))
    single = write_through(
        rows.filter("key is not null and id is not null").groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v"))
        .select("key", "id", "copies", "v", F.col("key.label").alias("label"), F.col("key.size").alias("size")), "vectors")

    blocks = single.groupBy("label", "size").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    dealt = (single.join(blocks, ["label", "size"]).withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("label", "size", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "copies", "v"))

    def tile(group: pd.DataFrame) -> pd.DataFrame:
        i, j = group["i"].iloc[0], group["j"].iloc[0]
        x, y = group[group["own"] == i], group[group["own"] == j]
        if not len(x) or not len(y):
            return pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")
        links = linked(np.stack(x["v"]), np.stack(y["v"]), threshold)
        if i == j:
            np.fill_diagonal(links, False)
        p, q = forest(links, x["id"].to_numpy(), y["id"].to_numpy())
        out = pd.DataFrame({"id": x["id"], "links": links @ y["copies"].to_numpy(), "root": np.minimum(p, q) if i == j else p})
        if i != j:
            out = pd.concat([out, pd.DataFrame({"id": y["id"], "links": x["copies"].to_numpy() @ links, "root": q})])
        return out[out["links"] > 0]

    found = write_through(dealt.groupBy("label", "size", "i", "j").applyInPandas(tile, "id long, links long, root long"), "vector-links")
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = (single.select("key", "id", "copies").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(classes.toDF("id", "component"), "id", "left")
             .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return rows.select("id", F.when(F.col("id").isNotNull(), F.col("key")).alias("key")).join(named, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
