"""Numbering within a key: against ``row_number()`` over a key window, and in the work digest."""

import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.functions.ordering import ordinal_within
from ledgerline.plans.catalog import JOBS

from .conftest import data_root


def test_matches_row_number_with_a_hot_key(spark):
    rng = random.Random(11)
    # Made-up rows: key "hot" holds most of them; order values repeat, names break the ties.
    rows = [("hot" if i % 4 else f"k{i % 13}", rng.choice([None, rng.randrange(50)]), f"n{i:05d}") for i in range(4000)]
    df = spark.createDataFrame(rows, "user string, rank int, item string")
    order = [F.col("rank").asc_nulls_last(), F.col("item")]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = ordinal_within(df, ["user"], order)
        parts = got.select(F.spark_partition_id()).distinct().count()
        got_rows = sorted((tuple(r) for r in got.collect()), key=lambda r: (r[0], r[2]))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("user").orderBy(*order)))
    assert got.columns == ["user", "rank", "item", "position"]
    assert got_rows == sorted((tuple(r) for r in want.collect()), key=lambda r: (r[0], r[2]))
    assert parts > 1


def test_digest_positions_number_each_recipient_from_one(spark):
    for folder in ("sf0.01", "odd"):
        digest = JOBS["daily_work_digest"](spark, os.path.join(data_root(), folder))
        per = digest.groupBy("recipient").agg(
            F.count(F.lit(1)).alias("n"), F.countDistinct("position").alias("d"), F.min("position").alias("lo"),
            F.max("position").alias("hi"), F.max("item_count").alias("items"),
        )
        bad = per.where("n != d OR lo != 1 OR hi != n OR items != n")
        assert per.count() > 0
        assert bad.count() == 0, bad.take(3)


def test_ordered_join_matches_python_with_a_hot_key(spark):
    from ledgerline.functions.ordering import ordered_join

    rng = random.Random(3)
    # Made-up rows: key "hot" holds most; some values are NULL and some are empty text.
    rows = [("hot" if i % 6 else f"k{i % 9}", f"n{rng.randrange(10**5):05d}-{i}",
             rng.choice([None, "", f"v{i}"])) for i in range(3000)]
    rows += [("only-null", "a", None), ("only-null", "b", None)]
    df = spark.createDataFrame(rows, "k string, name string, v string")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = dict((r.k, (r.names, r.vs)) for r in ordered_join(
            df, ["k"], [F.col("name")], {"names": F.col("name"), "vs": F.col("v")}).collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    want = {}
    for k in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == k), key=lambda r: r[1])
        want[k] = (",".join(r[1] for r in mine), ",".join(r[2] for r in mine if r[2] is not None))
    assert got == want
