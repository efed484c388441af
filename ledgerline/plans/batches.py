"""Multi-step batches and the write paths of the jobs.

* ``daily_scheduled_run``: the daily sweeps and grants for one date, as one
  change set ``(job, table_name, name, change, detail)``.
* ``sales_order_submit_cascade``: an order submit's effects in turn - phone
  numbers, opportunity conversion, then the lead follow-up that saving the
  converted opportunity triggers.
* ``notification_outbox``: invoice statements and greetings as outbox
  messages; ``send_notifications`` appends those earlier runs did not store.
* ``ingest_change_log`` / ``merge_document_snapshot``: append flagged events
  to a partitioned event log and upsert the current-state table, both
  resuming after the last stored ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import is_set
from ..operators import changes as ch
from ..operators import crm, helpdesk, sales, workforce
from ..sources import sinks
from ..sources.changelog import latest_states
from ..sources.tables import Tables
from . import defaults as D

CHANGE_SET = "job string, table_name string, name string, change string, detail string"


def _change(df: DataFrame, job: str, table: str, name: F.Column, change: F.Column, detail: F.Column) -> DataFrame:
    return df.select(F.lit(job).alias("job"), F.lit(table).alias("table_name"), name.cast("string").alias("name"),
                     change.cast("string").alias("change"), detail.cast("string").alias("detail"))


def daily_scheduled_run(spark: SparkSession, folder: str, as_of=D.AS_OF) -> DataFrame:
    """The daily batch for one date: overdue sweep, dormant customers, greetings, review to-dos, leave grants."""
    t = Tables(spark, folder)
    parts = [
        _change(helpdesk.overdue_tickets(t.ticket, as_of), "overdue_ticket_sweep", "ticket", F.col("ticket"),
                F.lit("status=Overdue"), F.col("due_date")),
        _change(crm.dormant_customers(t.erp_customer, t.sales_order, as_of), "dormant_customer_sweep", "erp_customer",
                F.col("customer"), F.lit("disabled=1"), F.col("last_order_date")),
        _change(workforce.employee_birthdays(t.employee, as_of), "employee_birthdays", "outbox", F.col("employee"),
                F.lit("birthday greeting"), F.col("company_email")),
        _change(workforce.work_anniversaries(t.employee, as_of), "work_anniversaries", "outbox", F.col("employee"),
                F.lit("anniversary greeting"), F.col("years")),
        _change(workforce.review_todos(t.employee, as_of), "review_todos", "todo", F.col("employee"),
                F.lit("open review to-do"), F.concat_ws(" due ", "owner", F.col("date").cast("string"))),
    ]
    for job, grants in (("probation_leave", workforce.probation_leave(t.employee, as_of)),
                        ("first_year_leave", workforce.first_year_leave(t.employee, as_of))):
        parts.append(_change(
            grants, job, "leave_allocation", F.col("employee"), F.col("leave_type"),
            F.format_string("%s days, %s to %s", F.col("new_leaves_allocated"), F.col("from_date"), F.col("to_date")),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_order_submit_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Order submit effects in order: phone numbers (1), opportunity status (2), lead follow-up (3).

    Step 3 applies the save rule of each converted opportunity raised from a
    lead: its next contact (both set) is copied to the lead.
    """
    t = Tables(spark, folder)
    phones = crm.phone_number_allocation(t.doc_change, t.sales_order).select(
        F.lit(1).alias("step"), F.lit("phone_number").alias("table_name"), F.col("did_no").alias("name"),
        F.to_json(F.struct("customer", "call_center_no", "sales_order", "in_use")).alias("changes"),
    )
    converted = crm.opportunity_conversion(t.doc_change)
    opps = converted.select(
        F.lit(2).alias("step"), F.lit("opportunity").alias("table_name"), F.col("opportunity").alias("name"),
        F.to_json(F.struct("status", "decided_by")).alias("changes"),
    )
    states = latest_states(t.doc_change, "opportunity", ["kind", "link_name", "contact_by", "contact_date"])
    follow = (
        states.join(converted.where(F.col("status") == "Converted").select(F.col("opportunity").alias("name")), "name",
                    "left_semi")
        .where((F.col("kind") == "Lead") & is_set("link_name") & is_set("contact_by") & F.col("contact_date").isNotNull())
        .join(t.crm_lead.select(F.col("name").alias("link_name")), "link_name", "left_semi")
        .groupBy("link_name").agg(F.max_by(F.struct("contact_by", "contact_date"), "state_seq").alias("c"))
        .select(F.lit(3).alias("step"), F.lit("crm_lead").alias("table_name"), F.col("link_name").alias("name"),
                F.to_json(F.col("c")).alias("changes"))
    )
    return phones.unionByName(opps).unionByName(follow)


def notification_outbox(spark: SparkSession, folder: str, as_of=D.AS_OF) -> DataFrame:
    """Outbox messages of one run: weekly invoice statements and today's birthday and anniversary greetings.

    Subjects name the statement's week and the greeting's year: a rerun repeats
    a stored message, and the next week's or year's run sends a new one.
    """
    t = Tables(spark, folder)
    day = F.lit(as_of).cast("date")
    year = F.date_format(day, " (yyyy)")
    statements = sales.open_invoice_statements(t.sales_invoice).where(F.col("recipients") != "")
    msgs = sinks.outbox_messages(
        statements, "invoice_statement", as_of,
        recipients=F.split("recipients", ","),
        subject=F.concat(F.lit("Statement of open invoices: "), F.col("customer"), F.lit(" ("), F.col("currency"),
                         F.lit("), week of "), F.date_format(F.date_trunc("week", day), "dd-MM-yyyy")),
        body=F.concat(F.lit("Invoices: "), F.col("invoices"), F.lit("\nTotal outstanding: "),
                      F.format_number("total_outstanding", 2)),
    )
    greetings = workforce.employee_birthdays(t.employee, as_of).where(is_set("company_email"))
    msgs = msgs.unionByName(sinks.outbox_messages(
        greetings, "birthday_greeting", as_of,
        recipients=F.array("company_email"),
        subject=F.concat(F.lit("Happy birthday, "), F.trim("employee_name"), year),
        body=F.concat(F.lit("Best wishes from all of us, "), F.trim("employee_name"), F.lit(".")),
    ))
    emails = t.employee.select(F.col("name").alias("employee"), "company_email")
    anniversaries = workforce.work_anniversaries(t.employee, as_of).join(emails, "employee").where(is_set("company_email"))
    msgs = msgs.unionByName(sinks.outbox_messages(
        anniversaries, "anniversary_greeting", as_of,
        recipients=F.array("company_email"),
        subject=F.concat(F.lit("Happy work anniversary, "), F.trim("employee_name"), year),
        body=F.format_string("Congratulations on %d years with us.", F.col("years")),
    ))
    return msgs


def send_notifications(spark: SparkSession, folder: str, outbox_path: str, as_of=D.AS_OF) -> None:
    """Append this run's messages to the outbox, skipping those stored by earlier runs."""
    sinks.write_outbox(spark, notification_outbox(spark, folder, as_of), outbox_path)


def ingest_change_log(spark: SparkSession, folder: str, log_path: str) -> None:
    """Append new events (past the stored last seq) with their flags to the partitioned event log."""
    last_seq, last_time = sinks.event_log_position(spark, log_path)
    events = ch.change_log_events(Tables(spark, folder).doc_change, after_seq=last_seq, known_max_time=last_time)
    sinks.append_event_log(events, log_path)


def merge_document_snapshot(spark: SparkSession, events: DataFrame, snapshot_path: str) -> int:
    """Upsert the current state of the documents that ``events`` touch; others stay untouched.

    ``events`` are change-log rows not merged before (for instance those past
    the snapshot's highest ``last_seq``); counts add up across merges.
    """
    changes = ch.document_snapshot(events)

    def combine(old: DataFrame, new: DataFrame) -> DataFrame:
        o, n = old.alias("o"), new.alias("n")
        later = F.col("n.last_seq") > F.coalesce(F.col("o.last_seq"), F.lit(-1))
        cols = [F.col("n.table_name").alias("table_name"), F.col("n.name").alias("name"),
                F.greatest("n.last_seq", "o.last_seq").alias("last_seq"),
                (F.col("n.events") + F.coalesce(F.col("o.events"), F.lit(0))).alias("events")]
        cols += [F.when(later, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in ch.SNAPSHOT_COLUMNS]
        return n.join(o, ["table_name", "name"], "left").select(*cols)

    return sinks.merge_snapshot(spark, snapshot_path, changes, ["table_name", "name"], combine=combine)
