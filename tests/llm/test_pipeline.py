"""The corpus pipeline on small tables."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import odd_documents, prose


def test_stages_keep_clean_documents(spark, tmp_path):
    """Documents made up for the test: clean ones, copies, insults and rows without letters."""
    rows = [(i, prose(i, 80), "en") for i in range(60)] + [(100 + i, prose(i, 80) + " tail", "en") for i in range(10)]
    rows += [(200 + i, f"{prose(400 + i, 40)} you blorkhead {prose(500 + i, 30)}", "en") for i in range(30)]
    rows += [(300, "12 34", "en"), (301, None, None)]
    docs = spark.createDataFrame([(*r, "s", 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], 1, int(200 <= r[0] < 300)) for r in rows], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(range(60))


def test_stages_take_odd_and_empty_tables(spark, tmp_path):
    docs = odd_documents(spark)
    spark.createDataFrame([(1, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() > 0
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    # no document states its language: those with letters stay
    kept = corpus_pipeline.drop_unknown_languages(spark, docs, str(tmp_path)).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 4, 5, 5, 6, 7, 8, 10, 11, 12]


def test_rows_with_repeated_or_missing_ids_are_decided_one_by_one(spark, tmp_path):
    """Documents made up for the test: clean texts and insults under shared ids, copies with one id or none."""
    clean = [(i, prose(i, 80), "en") for i in range(40)]
    toxic = [(100 + i, f"{prose(400 + i, 40)} you blorkhead {prose(500 + i, 30)}", "en") for i in range(40)]
    labels = [(i, 1, int(i >= 100)) for i, _, _ in clean + toxic]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    copies = [(7, prose(900, 80), "en")] * 3 + [(None, prose(901, 80), "en")] * 3
    more = [(100, prose(902, 80), "en"), (None, f"{prose(903, 40)} you blorkhead {prose(904, 30)}", "en")]
    docs = spark.createDataFrame(clean + toxic + copies + more, "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    want = clean + [copies[0], copies[-1], more[0]]
    assert sorted(map(str, map(tuple, docs.collect()))) == sorted(map(str, want))


def test_texts_in_no_stated_language_go(spark, tmp_path):
    """Documents made up for the test: known prose with and without its language, a foreign text, random letters and a key."""
    foreign = "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto. " * 2
    letters = " ".join("".join(chr(97 + (i * i * 31 + k * k * 17 + i * k) % 26) for k in range(7)) for i in range(60))
    rows = [(i, prose(i, 80), "en" if i < 40 else None) for i in range(60)]
    rows += [(100, foreign, None), (101, letters, None), (102, "the mill turns past key 9f3kq82hx0", None), (103, "12 34", None), (104, "the mill " + "12 " * 400, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_unknown_languages(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in kept} == {*range(60), 102, 104}
