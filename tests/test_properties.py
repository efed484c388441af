"""Properties that hold for any data: bucket bounds, periods summing to the year, partition independence."""

from pyspark.sql import functions as F

from ledgerline.operators import targets as tg
from ledgerline.plans.catalog import JOBS
from ledgerline.sources.tables import Tables

from .compare import rows_of_spark


def test_sla_buckets_never_exceed_worked(spark, sf001):
    for job in ("ticket_sla_report", "hr_ticket_sla_report"):
        df = JOBS[job](spark, sf001)
        assert df.where(F.col("within_sla") + F.col("violated_sla") > F.col("worked")).count() == 0
        assert df.where("is_total").count() == 1


def test_periods_sum_to_the_year(spark, sf001):
    t = Tables(spark, sf001)
    for period in ("Monthly", "Quarterly", "Half-Yearly", "Yearly"):
        long = tg.target_variance(t.tree_node, t.sales_order, t.sales_order_line, "2024", period, "Amount")
        periods = long.where("period_index > 0").groupBy("sales_person", "item_group").agg(
            F.sum("target").alias("pt"), F.sum("achieved").alias("pa"))
        year = long.where("period_index = 0").select("sales_person", "item_group", "target", "achieved")
        off = periods.join(year, ["sales_person", "item_group"], "full").where(
            (F.abs(F.col("pt") - F.col("target")) > 1e-6) | (F.abs(F.col("pa") - F.col("achieved")) > 1e-6)
            | F.col("pt").isNull() | F.col("target").isNull()
        )
        assert off.count() == 0, period


def test_results_do_not_depend_on_partitioning(spark, sf001):
    jobs = ("achieved_rollup", "invoice_audit_report", "support_due_dates", "event_digest", "daily_work_digest")
    before = {j: rows_of_spark(JOBS[j](spark, sf001)) for j in jobs}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        after = {j: rows_of_spark(JOBS[j](spark, sf001)) for j in jobs}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for j in jobs:
        assert before[j] == after[j], j
