"""Near-duplicate documents and vectors against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import embedding_dedup, ngram_join
from ledgerline.llm.components import connected_components
from ledgerline.session import write_through
from tests.llm.rows import odd_documents, odd_texts, prose


def components(nodes, edges):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in edges:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def test_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 240)] + [(1, 2), (2, 3), (3, 1), (9, 9)]
    edges += [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    edges = [(a, b) for a, b in edges if a != b]
    assert got == components({n for edge in edges for n in edge}, edges)
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def shingles(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {i: shingles(t) for i, t in rows if i is not None}
    ids = [i for i in sets if sets[i]]
    edges = [(a, b) for k, a in enumerate(ids) for b in ids[:k]
             if 0.7 < len(sets[a]) / len(sets[b]) < 1.4 and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c) for i, c in components(sets, edges).items()}


def copies(seed: int) -> list[tuple[int, str]]:
    """Groups of edited copies on both sides of the threshold, and texts around a shared passage."""
    rng, rows = random.Random(seed), []
    passage = prose(77, 70)
    for group in range(12):
        base = prose(100 + group, rng.choice([6, 12, 40, 150, 400])).split()
        for copy in range(rng.choice([2, 3, 25])):
            words = list(base)
            for _ in range(rng.randrange(0, max(2, len(words) // 20))):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(999)}"
            rows.append((10_000 + group * 100 + copy, " ".join(words)))
    return rows + [(20_000 + i, f"{prose(300 + i, 15 + i)} {passage}") for i in range(40)]


def test_near_duplicates_match_all_pairs(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    rows = [(i + 1000, t) for i, t in rows] + copies(1) + [r for r in odd_texts()]
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(7)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == expected(rows)
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def edited_copies() -> list[tuple[int, str]]:
    """Copies made up for the test: most match their original, many match only some others or none."""
    rng, base, rows = random.Random(6), prose(55, 130).split(), []
    for i in range(1300):
        words = list(base)
        for _ in range(rng.choice([0, 1, 2, 3, 4, 5, 7, 10])):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(60)}"
        if i % 5 == 0:
            del words[:rng.randrange(12)]
        rows.append((i, " ".join(words)))
    return rows


def test_large_group_of_edited_copies(spark):
    rows = edited_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert {r[0]: r[1:] for r in ngram_join.near_duplicates(docs).collect()} == expected(rows)


def test_edited_copies_make_few_pairs_and_are_indexed_once(spark, monkeypatch, capsys):
    tables, plans = {}, {}

    def noted(df, purpose):
        if purpose not in plans:
            df.explain()
            plans[purpose] = capsys.readouterr().out
        tables[purpose] = write_through(df, purpose)
        return tables[purpose]

    monkeypatch.setattr(ngram_join, "write_through", noted)
    rows = edited_copies()
    ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert plans["ngram-lists"].count("MapInArrow") == 1
    # nearly all pairs that are compared in full are similar
    assert 0 < tables["ngram-pairs"].count() < 1.2 * tables["ngram-links"].count()


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(4)
    for size in (1, 30, 900, 9000):
        common, own = rng.integers(0, 1 << 46, size, np.uint64), rng.integers(0, 1 << 46, size // 9 + 1, np.uint64)
        text = np.repeat([0, 1], [size, size + len(own)])
        one, other = ngram_join.sketches_of(text, np.concatenate([common, common, own]), 2).view(np.uint64)
        assert 0 < np.bitwise_count(one ^ other).sum() <= len(own)


def test_near_duplicates_of_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    got = ngram_join.near_duplicates(docs)
    assert got.count() == len(odd_texts()) and got.filter("doc_id = 7 and component_id = 6").count() == 1
    assert ngram_join.near_duplicates(docs.filter(F.lit(False))).collect() == []


def test_near_duplicate_vectors_match_all_pairs(spark, sf0001):
    rng = np.random.default_rng(3)
    rows = [(r.vec_id + 1000, r.embedding, r.label) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()]
    for group in range(6):  # near copies around the threshold
        base = rng.normal(size=64)
        rows += [(10_000 + 100 * group + i, (base + rng.normal(size=64) * s).tolist(), group % 2)
                 for i, s in enumerate(np.linspace(0, 0.3, 30))]
    rows += [(1, None, 1), (2, [0.0] * 64, 1), (3, [float("nan")] * 64, 1), (4, [None] + [1.0] * 63, 1), (5, [1.0, 2.0], 1),
             (6, [2.0, 4.0], 1), (7, [1.0, 2.0], None), (8, [], 1), (9, [1.0, 2.0], 1), (9, [1.0, 2.0], 1), (10, [float("inf"), 1.0], 1)]
    docs = spark.createDataFrame([(*r, 5, "k") for r in rows], "vec_id long, embedding array<double>, label int, id int, key string")
    got = sorted(map(tuple, embedding_dedup.near_duplicate_vectors(docs).collect()))
    good = [(k, i, l, np.array(v)) for k, (i, v, l) in enumerate(rows)
            if l is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    links, edges = [0] * len(rows), []
    for a, (k, i, l, v) in enumerate(good):
        for k2, i2, l2, v2 in good[:a]:
            if l == l2 and len(v) == len(v2) and v @ v2 / (np.linalg.norm(v) * np.linalg.norm(v2)) >= 0.98:
                links[k] += 1
                links[k2] += 1
                edges.append((i, i2))
    tops = components({r[0] for r in rows}, edges)
    assert got == sorted((r[0], n, tops[r[0]]) for r, n in zip(rows, links))
    assert embedding_dedup.near_duplicate_vectors(docs.limit(0)).collect() == []


def test_rounded_products_settle_every_pair():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 24))
    y = x[rng.permutation(300)] + rng.normal(size=(300, 24)) * rng.uniform(0, 0.5, (300, 1))
    cosine = (x @ y.T) / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1))
    for threshold in (0.5, 0.9, 0.98):
        assert (embedding_dedup.linked(x, y, threshold) == (cosine >= threshold)).all()
