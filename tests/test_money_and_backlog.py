"""Forecast, price check, backlog and offboarding on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.operators import helpdesk, procurement, sales, staff_records


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_cash_forecast(spark):
    invoices = spark.createDataFrame([
        ("I1", "SO1", "Unpaid", 1, day("2024-04-02"), None, "EUR", Decimal(10)), ("I2", "SO1", "Return", 1, day("2024-06-02"), None, "EUR", Decimal(-5)),
        ("I3", None, "Overdue", 1, day("2024-06-02"), day("2024-07-01"), "EUR", Decimal(7)), ("I4", None, "Paid", 1, day("2024-06-02"), None, "USD", Decimal(0)),
    ], "name string, sales_order string, status string, docstatus int, posting_date date, due_date date, currency string, outstanding_amount decimal(18,6)")
    plan = [(2, day("2024-07-09"), Decimal(30)), (1, day("2024-05-01"), Decimal(20)), (3, None, None)]
    orders = spark.createDataFrame([("SO1", 1, "To Bill", "EUR", plan), ("SO2", 1, "Closed", "EUR", plan), ("SO3", 0, "Draft", "EUR", plan)],
                                   "name string, docstatus int, status string, currency string, payment_schedule array<struct<idx:int,due_date:date,payment_amount:decimal(18,6)>>")
    got = sorted(map(tuple, sales.cash_forecast(invoices, orders, "2024-05-14").collect()))
    assert got == [(day("2024-05-01"), "EUR", 10, 0, 10), (day("2024-07-01"), "EUR", 7, 30, 37)]


def test_purchase_price_check(spark):
    """Ties go to the latest offer, then the highest name; offers after the order or too long before it don't count."""
    def document(seq, table, name, date, *lines, docstatus=1):
        return seq, table, name, docstatus, f"P{seq}", day(date), [(i, item, Decimal(q), Decimal(r)) for i, (item, q, r) in enumerate(lines)]

    log = spark.createDataFrame([
        document(1, "supplier_quotation", "Q1", "2023-05-14", ("x", 1, 3)), document(2, "supplier_quotation", "Q2", "2023-05-13", ("x", 1, 1)),
        document(3, "supplier_quotation", "Q3", "2024-02-01", ("x", 1, 3), ("y", 1, 0)), document(4, "supplier_quotation", "Q4", "2024-02-01", ("x", 1, 3)),
        document(5, "supplier_quotation", "Q5", "2024-05-14", ("x", 1, 2)), document(6, "supplier_quotation", "Q6", "2024-02-02", ("x", 1, 1), docstatus=2),
        document(7, "purchase_order", "O1", "2024-05-13", ("x", 4, 5), ("y", 1, 9)), document(8, "purchase_order", "O2", "2024-05-14", ("x", 1, 1)),
    ], "seq long, table_name string, name string, docstatus int, party string, doc_date date, lines array<struct<idx:int,item_code:string,qty:decimal(18,6),rate:decimal(18,6)>>")
    got = {(r.purchase_order, r.idx): (r.best_rate, r.best_quotation, r.overpaid) for r in procurement.purchase_price_check(log).collect()}
    assert got == {("O1", 0): (3, "Q4", 8), ("O1", 1): (None, None, None), ("O2", 0): (2, "Q5", -1)}


def test_ticket_backlog(spark):
    rows = [("T1", "hr", "", "Closed ", day("2024-05-02"), dt.datetime(2024, 5, 1, 9)), ("T2", "hr", None, "Open", day("2024-05-01"), dt.datetime(2024, 5, 2)),
            ("T3", "hr", None, "closed", day("2024-04-01"), None), ("T4", "hr", None, "Closed", day("2024-05-01"), dt.datetime(2024, 5, 9)),
            ("T5", "hr", "G", "Open", day("2024-05-04"), None)]
    tickets = spark.createDataFrame(rows + rows[:2], "name string, desk string, engineer_group string, status string, opening_date date, resolution_date timestamp_ntz")
    got = sorted((str(r.day), r.opened, r.closed, r.open_at_end) for r in helpdesk.ticket_backlog(tickets, "2024-05-03").collect())
    assert got == [("2024-05-01", 2, 0, 2), ("2024-05-02", 1, 1, 2), ("2024-05-03", 0, 0, 2)]


def test_leavers_who_share_a_login_each_get_its_rows(spark):
    people = spark.createDataFrame([("E1", "Left", "u", "u", None), ("E2", "Left", "u", "", None), ("E3", "Active", "w", "w", "E1"), ("E4", "Left", None, None, "E1")],
                                   "name string, status string, user_id string, company_email string, reports_to string")
    users = spark.createDataFrame([("u", 1), ("w", 1), ("", 1)], "name string, enabled int")
    owned = spark.createDataFrame([("R1", "u"), ("R2", ""), ("R3", None)], "name string, user string")
    leads = owned.withColumnRenamed("user", "lead_owner").limit(0)
    log = spark.createDataFrame([(1, "opportunity", "O1", "u"), (2, "opportunity", "O1", "w")], "seq long, table_name string, name string, contact_by string")
    staff = spark.createDataFrame([("D1", "To-do", "Open", "u"), ("D2", "To-do", "Closed", "u")], "name string, kind string, status string, owner string")
    custody = spark.createDataFrame([("A1", "E2"), ("A2", None)], "asset string, employee string")
    got = sorted(map(tuple, staff_records.offboarding_gaps(people, users, owned, leads, log, staff, custody).collect()))
    assert got == [("E1", "login", "u"), ("E1", "permission", "R1"), ("E1", "report", "E3"), ("E1", "to-do", "D1"),
                   ("E2", "asset", "A1"), ("E2", "login", "u"), ("E2", "permission", "R1"), ("E2", "to-do", "D1")]
