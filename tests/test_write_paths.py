"""Write paths: resumable event-log ingest, snapshot upserts, outbox de-duplication."""

import os
import tempfile

from pyspark.sql import functions as F
from ledgerline.plans import batches

from .compare import rows_of_spark


def _scratch():
    return tempfile.mkdtemp(prefix="ledgerline-write-test-")


def test_outbox_skips_messages_of_earlier_runs(spark, sf001):
    path = os.path.join(_scratch(), "outbox")
    batches.send_notifications(spark, sf001, path, as_of="2024-05-14")
    first = spark.read.parquet(path).count()
    batches.send_notifications(spark, sf001, path, as_of="2024-05-14")
    stored = spark.read.parquet(path)
    assert first > 0
    assert stored.count() == first
    assert stored.select("message_key").distinct().count() == first


def test_daily_run_and_cascade_produce_change_sets(spark, sf001):
    daily = batches.daily_scheduled_run(spark, sf001)
    jobs = {r["job"] for r in daily.select("job").distinct().collect()}
    assert {"overdue_ticket_sweep", "dormant_customer_sweep"} <= jobs
    cascade = batches.sales_order_submit_cascade(spark, sf001)
    steps = {r["step"] for r in cascade.select("step").distinct().collect()}
    assert {1, 2} <= steps
    assert cascade.where("step = 2").count() == cascade.where("step = 2").select("name").distinct().count()


def test_leave_allocations_are_written_once(spark, sf001):
    from ledgerline.operators import workforce
    from ledgerline.plans import writes

    path = os.path.join(_scratch(), "allocations")
    for _ in range(2):
        writes.grant_leave(spark, sf001, path, as_of="2024-05-14", rules=("monthly", "yearly"))
    stored = spark.read.parquet(path)
    employees = spark.read.parquet(f"{sf001}/employee.parquet")
    want = workforce.monthly_leave(employees, "2024-05-14").unionByName(workforce.yearly_leave(employees, "2024-05-14"))
    assert stored.count() == want.count() > 0
    assert stored.where("docstatus != 1").count() == 0


def test_ticket_ingest_splits_clean_and_quarantine(spark):
    from ledgerline.plans import writes

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    clean, quarantine = writes.write_ticket_ingest(spark, odd, os.path.join(_scratch(), "ingest"))
    good, bad = spark.read.parquet(clean), spark.read.parquet(quarantine)
    assert good.where(F.col("problem").isNotNull()).count() == 0
    assert bad.count() > 0 and bad.where(F.col("problem").isNull()).count() == 0
    assert good.count() + bad.count() == spark.read.parquet(f"{odd}/ticket.parquet").distinct().count()


def test_weekly_digests_one_per_business_line(spark, sf001):
    from ledgerline.plans import writes

    lines = {"Services": ("Managed Services", "Telephony"), "Projects": ("Internal", "External")}
    # The address is made up for the test.
    msgs = writes.weekly_overdue_digests(spark, sf001, lines, ["ops@example.test"], as_of="2024-05-14")
    rows = {r["subject"]: r for r in msgs.collect()}
    assert len(rows) == 2
    from ledgerline.operators import projects
    from ledgerline.sources.tables import Tables

    t = Tables(spark, sf001)

    def nulls_first(v):
        return (v is not None, v)

    for line, types in lines.items():
        tasks = projects.weekly_overdue_tasks(t.doc_change, t.app_user, "2024-05-14", types).collect()
        tasks.sort(key=lambda r: (r["assigned_to"] is None, nulls_first(r["assigned_to"]), nulls_first(r["end_date"]),
                                  nulls_first(r["project"]), nulls_first(r["line_idx"])))
        body = [r for r in rows.values() if line in r["subject"]][0]["body"]
        head, _, listed = body.partition("\n")
        assert head == f"{len(tasks)} overdue tasks"
        names = [(x.split(" | ")[1], x.split(" | ")[2]) for x in listed.split("\n")] if tasks else []
        assert names == [(r["project"], r["title"]) for r in tasks]
    path = os.path.join(_scratch(), "outbox")
    for _ in range(2):
        writes.send_weekly_overdue_digests(spark, sf001, path, lines, ["ops@example.test"], as_of="2024-05-14")
    assert spark.read.parquet(path).count() == 2


def test_nest_and_unnest_children_round_trip(spark):
    from ledgerline.sources.tables import nest_children, unnest_children

    parents = spark.createDataFrame([("SO1", "C1"), ("SO2", "C2"), ("SO3", None)], "name string, customer string")
    children = spark.createDataFrame([
        ("SO1", 2, "B", None), ("SO1", 1, "A", 1.5), ("SO2", 1, None, 2.0),
    ], "parent string, idx int, item string, qty double")
    nested = nest_children(parents, children, "items")
    got = {r["name"]: [c["item"] for c in r["items"]] for r in nested.collect()}
    assert got == {"SO1": ["A", "B"], "SO2": [None], "SO3": []}
    back = unnest_children(nested, "items").select(*children.columns)
    assert rows_of_spark(back) == rows_of_spark(children)


def test_recurring_messages_recur(spark, sf001):
    from ledgerline.plans import batches

    outbox = os.path.join(_scratch(), "outbox")
    stored = []
    for day in ("2024-05-14", "2024-05-15", "2024-05-21", "2025-05-14"):
        batches.send_notifications(spark, sf001, outbox, as_of=day)
        rows = spark.read.parquet(outbox)
        stored.append((rows.where("kind = 'invoice_statement'").count(), rows.where("kind = 'birthday_greeting'").count()))
    due = batches.notification_outbox(spark, sf001, "2024-05-21").where("kind = 'invoice_statement'").count()
    born = batches.notification_outbox(spark, sf001, "2024-05-14").where("kind = 'birthday_greeting'").count()
    assert [n for n, _ in stored] == [due, due, 2 * due, 3 * due] and due
    assert stored[3][1] >= stored[2][1] + born
