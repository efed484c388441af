"""Licence scan, repetition, language and toxicity against plain per-text versions."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import language_id, license_scan, queries, repetition, sampling, text_arrays, toxicity
from tests.llm.rows import odd_documents, odd_texts, prose


def documents(sf0001):
    import duckdb
    return duckdb.sql(f"select doc_id, text from '{sf0001}/documents.parquet'").fetchall()


def test_word_hashes_depend_on_the_word_alone():
    text = ("é" + "ab cd " * 5 + "z" * (text_arrays.HASH_BLOCK + 5) + " cd").encode()
    data, offsets = np.frombuffer(text, np.uint8), np.array([0, len(text)])
    words = text_arrays.words_of(data, offsets, text_arrays.NOT_SPACE)
    assert [text[s:e] for s, e in zip(words.start, words.end)] == text.split()
    assert len(set(words.key.tolist())) == len(set(text.split()))
    assert int(words.key[-1]) == text_arrays.word_key("cd") == int(words.key[1])


def licence_facts(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = sorted((i, label) for p, label in license_scan.PHRASES.items() for i in range(len(words))
                    if words[i:i + len(p.split())] == p.split())
    return (len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
            ",".join(sorted({label for _, label in places})))


def test_license_labels_match_a_plain_search(spark, sf0001, tmp_path):
    more = [(9001, "MIT License mit license. CC-BY 4.0, gnu General public licence GNU general\nPublic License mit"),
            (9002, "mit"), (9003, "license mit license apache"), (9004, None)]
    rows = documents(sf0001) + odd_texts() + more
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.license_labels(spark, str(tmp_path)).collect()
    want = Counter((i, *licence_facts(t)) for i, t in rows)
    assert Counter(tuple(r)[:6] for r in got) == want
    assert all(0 <= r.score <= 1 for r in got)


def test_notice_needs_its_key_phrase(spark):
    notice = next(n.text for n in license_scan.NOTICES if n.label == "MIT")
    rows = [(1, f"Some header. {notice.capitalize()} (the software)"),
            (2, notice.replace("free of charge", "at low cost")), (3, notice.replace("hereby", "now"))]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: [(m.label, m.word, m.share == 1) for m in r.matches] for r in found} == {
        1: [("MIT", 2, True)], 2: [], 3: [("MIT", 0, False)]}


def test_notice_cut_by_a_text_border_stays_with_its_text(spark):
    """A text that begins inside a notice has the match; words of the text before it neither take nor complete it."""
    mit, apache = (next(n.text for n in license_scan.NOTICES if n.label == x) for x in ("MIT", "Apache-2.0"))
    begin, rest = apache.split(" version 2 0 ")
    rows = [(1, "An unrelated text"), (2, mit.removeprefix("permission ")), (3, f"{begin} version 2 0"), (4, rest)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = license_scan.scan_licenses(docs).collect()
    notices = {r.doc_id: [(m.label, m.word) for m in r.matches if not m.phrase] for r in found}
    assert notices == {1: [], 2: [("MIT", 0)], 3: [], 4: []}


def repetition_facts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside), failed)


def test_repetition_counts_match_a_plain_count(spark, sf0001, tmp_path):
    rows = documents(sf0001) + odd_texts()
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.repetition_quality(spark, str(tmp_path)).collect()
    assert Counter(tuple(r)[:7] for r in got) == Counter((i, *repetition_facts(t)) for i, t in rows)
    assert not any(r.kept and r.base_failed for r in got)


def test_repeated_ngram_characters(spark):
    block = "one two three four five six"
    rows = [(1, f"{block} x {block} y {prose(3, 200)}"), (2, prose(4, 200))]
    got = {r.doc_id: r for r in repetition.repetition_coverage(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].dup_ngram_chars[:3] == [len(block) - 5, len(block) - 5, 0] and got[2].dup_ngram_chars[0] == 0
    assert got[1].passed and got[2].passed


@pytest.mark.parametrize("operator", ["scan", "repetition", "language", "toxicity"])
def test_odd_and_empty_tables(spark, operator):
    docs = odd_documents(spark)
    run = {
        "scan": license_scan.scan_licenses, "repetition": repetition.repetition_coverage,
        "language": lambda d: language_id.identify_languages(d, language_id.train_language_trees(d)),
        "toxicity": lambda d: toxicity.tag_toxicity(d, toxicity.train_toxicity_field(d.withColumn("toxic", F.lit(0)))),
    }[operator]
    assert Counter(r.doc_id for r in run(docs).collect()) == Counter(i for i, _ in odd_texts())
    assert run(docs.limit(0)).collect() == []


def test_languages_of_held_out_documents(spark, sf001):
    got = queries.document_languages(spark, sf001)
    held = got.filter("held_out").join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert held.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


def test_context_trees_code_lengths_are_proper_and_und_without_letters(spark):
    texts = ["the cat sat on the mat and the hat"] * 3 + ["der hund und die katze sind im haus"] * 3
    trees = language_id.build_trees(texts, ["en"] * 3 + ["de"] * 3)
    assert np.allclose(np.exp2(-trees.bits.astype(float)).sum(1), 1, atol=1e-3)
    docs = spark.createDataFrame([(1, "the hat"), (2, "die hunde"), (3, "1234 ?"), (4, None), (5, "é")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, trees).collect()}
    assert got[1] == "en" and got[2] == "de" and got[3] == got[4] == "und" and got[5] != "und"


def test_toxicity_of_held_out_documents(spark, sf001):
    got = queries.toxicity_scores(spark, sf001)
    held = got.filter("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic"), "doc_id")
    good = held.selectExpr("avg(int(predicted = toxic))", "avg(if(toxic = 1, predicted, null))").first()
    assert good[0] > 0.95 and good[1] > 0.5


def test_chain_marginals_match_enumeration():
    """Compressed passes against a sum over all taggings of a short text."""
    from itertools import product
    steps, weights = np.array([-1.0, 0.3, 0.5, -0.7]), np.array([1.5, -0.4])
    features = [-1, 0, -1, -1, 1, 0, -1]
    total, toxic = 0.0, np.zeros(len(features))
    for tags in product((0, 1), repeat=len(features)):
        log = sum((steps[3] + (weights[f] if f >= 0 else 0)) * t for t, f in zip(tags, features))
        log += sum({(0, 1): steps[0], (1, 0): steps[1], (1, 1): steps[2]}.get(p, 0) for p in zip((0, *tags), tags))
        total += np.exp(log)
        toxic += np.exp(log) * np.array(tags)
    at = np.array([i for i, f in enumerate(features) if f >= 0])
    _, gap, what, tail = toxicity.chains(np.zeros(len(at), int), at, np.array(features)[at], np.array([len(features)]))
    log_z, marginal = toxicity.Passes(steps, weights).marginals(gap, what, tail)
    assert np.allclose(log_z, np.log(total)) and np.allclose(marginal[0], toxic[at] / total)


def test_toxic_spans_point_at_the_words(spark):
    """Insults and fillers here are made up for the test."""
    rows = [(i, f"{prose(i, 30)} {'you blorkhead fool' if i % 2 else 'my dear friend'} {prose(i + 99, 20)}", i % 2) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.tag_toxicity(docs, toxicity.train_toxicity_field(docs)).join(docs, "doc_id").collect()
    assert all((r.score >= 0.5) == (r.toxic == 1) for r in got)
    assert all("blorkhead" in r.text[s.start:s.end] or "fool" in r.text[s.start:s.end] or "you" in r.text[s.start:s.end]
               for r in got for s in r.spans) and any(r.spans for r in got)


def test_samples_stay_small_with_many_copies(spark):
    """Rows made up for the test: half of them are one text that is drawn."""
    rows = spark.range(40_000).select(F.when(F.col("id") % 2 == 0, "copy").otherwise(F.col("id").cast("string")).alias("text"), F.lit("x").alias("kind"))
    drawn = sampling.draw_per_class(rows, "kind", 300)
    assert 300 <= drawn.count() <= 600 and drawn.filter("text = 'copy'").count() <= 1
    assert len(sampling.rows_per_class(rows, "kind", 300)) == 300


def test_long_toxic_chains_are_cut_without_loss():
    text, position = np.array([0] * 60 + [2] * 3), np.array([*range(5, 65), 0, 4, 9])
    lengths = np.array([80, 7, 12])
    sequence, place, length, source = toxicity.cut_sequences(text, position, lengths)
    assert np.bincount(source, length).tolist() == lengths.tolist() and (source[sequence] == text).all()
    assert np.bincount(sequence).max() == toxicity.TRAIN_CHAIN and (place >= 0).all() and (place < length[sequence]).all()


def test_scoring_a_large_batch_takes_little_memory(spark):
    """Numbers for each byte stand in memory for a small part of a batch at a time."""
    import tracemalloc

    import pyarrow as pa
    texts = [prose(i, 400) for i in range(2500)]
    batch = pa.RecordBatch.from_arrays([pa.nulls(len(texts)), pa.array(texts)], ["id", "text"])
    trees = language_id.build_trees(texts[:40], ["en", "de", "fr", "es"] * 10)
    predict = language_id.predictor(spark, trees)
    assert batch.nbytes > 5 << 20
    tracemalloc.start()
    rows = sum(found.num_rows for found in predict([batch]))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(texts) and most < 200 << 20
