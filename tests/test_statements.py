"""Open-invoice statements with one customer holding most of the invoices."""

import datetime as dt
import decimal
import os
import random

from ledgerline.operators.sales import open_invoice_statements

from .conftest import data_root


def _expected(rows):
    groups = {}
    for r in rows:
        if r["status"] in ("Unpaid", "Overdue") and r["dont_send_email"] == 0:
            groups.setdefault((r["customer"], r["currency"]), []).append(r)
    out = []
    for (customer, currency), inv in groups.items():
        inv.sort(key=lambda r: (r["due_date"] is None, r["due_date"] or dt.date.min, r["name"]))
        recipients, contacts = [], []
        for r in inv:
            rcpt = r["notification_mail"] if r["notification_mail"] else r["contact_email"]
            if rcpt is not None and rcpt not in recipients:
                recipients.append(rcpt)
            if r["contact_display"] is not None and r["contact_display"] not in contacts:
                contacts.append(r["contact_display"])
        out.append((customer, currency, len(inv), sum(r["outstanding_amount"] for r in inv),
                    ",".join(r["name"] for r in inv), ",".join(recipients), ",".join(contacts)))
    return sorted(out)


def test_hot_customer_spread_over_partitions(spark):
    schema = spark.read.parquet(os.path.join(data_root(), "sf0.001", "sales_invoice.parquet")).schema
    rng = random.Random(7)
    rows = []
    # Made-up invoices: customer HOT holds most of them; some due dates and addresses are missing.
    for i in range(3000):
        customer = "HOT" if i % 10 else rng.choice(["C1", "C2", "C3"])
        rows.append({
            "name": f"INV-{rng.randrange(10**6):06d}-{i}", "customer": customer, "sales_order": None,
            "status": rng.choice(["Unpaid", "Overdue", "Paid"]), "docstatus": 1,
            "posting_date": dt.date(2024, 1, 1),
            "due_date": None if i % 17 == 0 else dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(60)),
            "currency": rng.choice(["USD", "EUR"]), "rounded_total": decimal.Decimal("1.000000"),
            "outstanding_amount": decimal.Decimal(rng.randrange(1, 10**6)) / 100,
            "dont_send_email": 1 if i % 23 == 0 else 0,
            "notification_mail": rng.choice([None, "", "billing@hot.example"]),
            "contact_email": rng.choice([None, f"c{i % 5}@example.com"]),
            "contact_display": rng.choice([None, f"Contact {i % 7}"]), "subscriptions": [],
        })
    df = spark.createDataFrame(rows, schema)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted(tuple(r) for r in open_invoice_statements(df).collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert got == _expected(rows)
