"""Nearest vectors against all products."""

from __future__ import annotations

import numpy as np

from ledgerline.llm import nearest_vectors


def test_nearest_vectors_match_all_products(spark, sf0001, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "BLOCK_ROWS", 60)
    monkeypatch.setattr(nearest_vectors, "SLICE_ROWS", 200)
    rng = np.random.default_rng(4)
    rows = [(r.vec_id, [float(x) for x in r.embedding]) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()]
    copy = rng.normal(size=64).tolist()  # many equal vectors, of different lengths
    rows += [(10_000 + i, copy) for i in range(90)] + [(20_000 + i, (rng.normal(size=64) * 10.0 ** rng.integers(-3, 4)).tolist()) for i in range(100)]
    rows += [(30_000 + i, rng.integers(-2, 3, 3).astype(float).tolist()) for i in range(60)]  # ties, and few candidates
    odd = [(1, None), (2, [0.0] * 64), (3, [float("nan")] * 64), (4, [None] + [1.0] * 63), (5, []), (6, [float("inf")] * 64)]
    rows = [r for r in rows if r[0] > 6] + [(40_000 + i, v) for i, v in odd] + [(None, copy), rows[50], (50_000, [1.0] * 7)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, id int, block int")
    got = nearest_vectors.nearest_vectors(table, table.filter("vec_id % 3 = 0")).collect()
    good = {i: np.array(v) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    want = {}
    for q, x in good.items():
        if q % 3 == 0:
            score = {i: float((x * y).sum()) for i, y in good.items() if i != q and len(y) == len(x)}
            want[q] = sorted(score.items(), key=lambda pair: (-round(pair[1], 9), pair[0]))[:20]
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    assert {q for q in want if want[q]} == set(found)
    for q, pairs in found.items():
        assert np.allclose([s for _, s in pairs], [s for _, s in want[q]], rtol=1e-12), q
        assert [i for i, _ in pairs] == [i for i, _ in want[q]], q


def test_nearest_vectors_of_empty_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors.nearest_vectors(empty, empty).collect() == []
