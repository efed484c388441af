"""Digests and communications: who gets which rows, as tables.

Nothing is sent. Work items are computed in long form (one row per user
and item); digests aggregate them per recipient; messages go to an outbox
table (``sources.outbox``) that skips messages stored by earlier runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_set
from ..functions.ordering import ordinal_within
from ..sources.changelog import latest_states
from ..sources.tables import drop_copies
from .projects import grid_lines, project_states

LEAD_FOLLOW_UP_STATUSES = ("Lead", "Open", "Get Details", "Call Back", "On Hold")
OPPORTUNITY_FOLLOW_UP_STATUSES = ("Open", "Replied")

# Feed names in digest order.
FEEDS = ("Task", "To-do", "Lead", "Opportunity", "Quotation", "Ticket")


def failed_message_requeue(doc_change: DataFrame, limit: int = 1000) -> DataFrame:
    """The ``limit`` most recently modified Error messages go back to Not Sent.

    Ties on the modified time break by name. ``orderBy().limit()`` plans as a
    distributed top-k (each partition keeps its best ``limit`` rows).
    """
    states = latest_states(doc_change, "email_queue", ["status", "event_time"]).where(F.col("status") == "Error")
    return (
        states.select(F.col("name").alias("message"), F.col("event_time").alias("modified"))
        .orderBy(F.desc("modified"), F.asc("message"))
        .limit(limit)
        .withColumn("new_status", F.lit("Not Sent"))
    )


def clean_recipient_lists(doc_change: DataFrame, org: str) -> DataFrame:
    """Drop the comma before an organisation suffix in recipient display names.

    Every literal ``, <org>" <`` becomes `` <org>" <``; nothing else changes.
    """
    states = latest_states(doc_change, "communication", ["note"])
    cleaned = F.replace(F.col("note"), F.lit(f', {org}" <'), F.lit(f' {org}" <'))
    return states.select(
        F.col("name").alias("communication"), cleaned.alias("cleaned"),
        F.coalesce(cleaned != F.col("note"), F.lit(False)).alias("changed"),
    )


def _fmt_date(c: F.Column) -> F.Column:
    return F.coalesce(F.date_format(c, "dd-MM-yyyy"), F.lit("-"))


def _dash(c: F.Column) -> F.Column:
    return F.when(is_set(c), c).otherwise(F.lit("-"))


def daily_work_items(doc_change: DataFrame, leads: DataFrame, tickets: DataFrame, as_of,
                     todos: DataFrame | None = None) -> DataFrame:
    """Pending work items per user from the task, to-do, lead, opportunity, quotation and ticket feeds.

    Columns: ``user, feed, feed_rank, item, title, item_date, sort_key, line``
    where ``line`` is the display text (blanks as ``-``, dates as
    ``dd-MM-yyyy``) and ``sort_key`` orders items within a feed. ``todos``
    (``name, owner, date, status, task_name``) is optional.
    """
    day = F.lit(as_of).cast("date")
    feeds = []

    tasks = grid_lines(project_states(doc_change)).where(
        F.col("ln.status").isin("Open", "Overdue") & (F.col("ln.end_date") <= day) & is_set(F.col("ln.assigned_to"))
    ).select(
        F.col("ln.assigned_to").alias("user"), F.lit("Task").alias("feed"),
        F.coalesce(F.col("ln.task_id"), F.concat_ws("#", "project", F.col("ln.idx").cast("string"))).alias("item"),
        F.col("ln.title").alias("title"), F.col("ln.end_date").alias("item_date"),
        F.date_format(F.col("ln.end_date"), "yyyy-MM-dd").alias("sort_key"),
        F.concat_ws(" | ", _dash(F.col("project")), _dash(F.col("ln.title")), _fmt_date(F.col("ln.end_date")),
                    _dash(F.col("ln.status"))).alias("line"),
    )
    feeds.append(tasks)

    if todos is not None:
        feeds.append(todos.where((F.col("status") == "Open") & (F.col("date") <= day) & is_set("task_name")).select(
            F.col("owner").alias("user"), F.lit("To-do").alias("feed"), F.col("name").alias("item"),
            F.col("task_name").alias("title"), F.col("date").alias("item_date"),
            F.date_format("date", "yyyy-MM-dd").alias("sort_key"),
            F.concat_ws(" | ", _dash(F.col("task_name")), _fmt_date(F.col("date"))).alias("line"),
        ))

    feeds.append(leads.where(
        F.col("status").isin(*LEAD_FOLLOW_UP_STATUSES) & (F.to_date("contact_date") <= day) & is_set("contact_by")
    ).select(
        F.col("contact_by").alias("user"), F.lit("Lead").alias("feed"), F.col("name").alias("item"),
        F.col("lead_name").alias("title"), F.to_date("contact_date").alias("item_date"),
        F.concat_ws("|", F.coalesce("lead_name", F.lit("")), F.date_format("contact_date", "yyyy-MM-dd HH:mm:ss"))
        .alias("sort_key"),
        F.concat_ws(" | ", _dash(F.col("lead_name")), _dash(F.col("company_name")),
                    _fmt_date(F.to_date("contact_date")), _dash(F.col("status"))).alias("line"),
    ))

    opp = latest_states(doc_change, "opportunity", ["status", "party", "contact_by", "contact_date"])
    feeds.append(opp.where(
        F.col("status").isin(*OPPORTUNITY_FOLLOW_UP_STATUSES) & (F.to_date("contact_date") <= day) & is_set("contact_by")
    ).select(
        F.col("contact_by").alias("user"), F.lit("Opportunity").alias("feed"), F.col("name").alias("item"),
        F.col("party").alias("title"), F.to_date("contact_date").alias("item_date"),
        F.concat_ws("|", F.coalesce("party", F.lit("")), F.date_format("contact_date", "yyyy-MM-dd HH:mm:ss"))
        .alias("sort_key"),
        F.concat_ws(" | ", F.col("name"), _dash(F.col("party")), _fmt_date(F.to_date("contact_date")),
                    _dash(F.col("status"))).alias("line"),
    ))

    quotes = doc_change.where(F.col("table_name") == "quotation").groupBy("name").agg(
        F.max_by(F.struct("status", "docstatus", "party", "doc_date", "amount"), "seq").alias("s"),
        F.min_by("actor", "seq").alias("owner"),
    )
    feeds.append(quotes.where((F.col("s.status") == "Open") & (F.col("s.docstatus") < 2) & is_set("owner")).select(
        F.col("owner").alias("user"), F.lit("Quotation").alias("feed"), F.col("name").alias("item"),
        F.col("s.party").alias("title"), F.col("s.doc_date").alias("item_date"), F.col("name").alias("sort_key"),
        F.concat_ws(" | ", F.col("name"), _dash(F.col("s.party")), _fmt_date(F.col("s.doc_date")),
                    F.coalesce(F.col("s.amount").cast("string"), F.lit("-"))).alias("line"),
    ))

    feeds.append(drop_copies(tickets, ["name"]).where((F.col("status") == "Open") & is_set("assigned_to")).select(
        F.col("assigned_to").alias("user"), F.lit("Ticket").alias("feed"), F.col("name").alias("item"),
        F.col("subject").alias("title"), F.col("opening_date").alias("item_date"), F.col("name").alias("sort_key"),
        F.concat_ws(" | ", F.col("name"), _dash(F.col("subject")), _fmt_date(F.col("opening_date")))
        .alias("line"),
    ))

    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    rank = F.lit(0)
    for i, name in enumerate(FEEDS):
        rank = F.when(F.col("feed") == name, F.lit(i + 1)).otherwise(rank)
    return out.withColumn("feed_rank", rank.cast("int"))


def daily_work_digest(items: DataFrame, employees: DataFrame, as_of, fallback_cc: str) -> DataFrame:
    """One digest per user who is an employee's user, with the manager copied on Saturdays.

    Long form: one row per recipient and item, ``position`` numbering the
    items in feed order, then by each feed's sort key, with the digest's
    header (``cc``, ``subject``, ``item_count``) on every row and
    ``digests_sent``, the number of digests of the run. A renderer joins
    the lines in ``position`` order. No user's items are gathered into one
    value, and ``position`` comes from ``ordinal_within``, so a user with a
    large share of the work is numbered in several tasks, not sorted in one.

    The manager is the employee's ``reports_to``; when missing, Left, or
    without an address, ``fallback_cc`` is copied instead.
    """
    day = F.lit(as_of).cast("date")
    # A user linked to several employees takes the one with the lowest id.
    emp = employees.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("user")).agg(
        F.min_by(F.struct("name", "employee_name", "reports_to"), "name").alias("_e")
    ).select("user", F.col("_e.name").alias("employee"), "_e.employee_name", "_e.reports_to")
    mgr = employees.select(
        F.col("name").alias("reports_to"), F.col("status").alias("_mstatus"),
        F.coalesce(F.when(is_set("company_email"), F.col("company_email")), F.col("user_id")).alias("_maddr"),
    )
    saturday = F.dayofweek(day) == 7
    manager_ok = F.col("_mstatus").isNotNull() & (F.col("_mstatus") != "Left") & F.col("_maddr").isNotNull()
    cc = F.when(saturday, F.array(F.when(manager_ok, F.col("_maddr")).otherwise(F.lit(fallback_cc)))).otherwise(
        F.array().cast("array<string>")
    )
    header = (
        emp.join(mgr, "reports_to", "left")
        .select(
            "user", "employee", cc.alias("cc"),
            F.concat(F.lit("Pending work for "), F.trim("employee_name"), F.lit(" on "), F.date_format(day, "dd-MM-yyyy"))
            .alias("subject"),
        )
    )
    rows = items.select("user", "feed_rank", "sort_key", "item", "line").join(header, "user")
    numbered = ordinal_within(rows, ["user"], [F.col("feed_rank"), F.col("sort_key"), F.col("item")],
                              size_name="item_count")
    digests_sent = numbered.where(F.col("position") == 1).select(F.count(F.lit(1))).scalar()
    return numbered.select(
        F.col("user").alias("recipient"), "employee", "cc", "subject", "item_count",
        digests_sent.alias("digests_sent"), "position", "line",
    )


def next_contact_events(leads: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Calendar events implied by next-contact fields: one per lead and opportunity with both set.

    ``opportunities``: current states with ``name, contact_by, contact_date``.
    An event at midnight is an all-day event.
    """
    def events(df: DataFrame, kind: str, title: F.Column) -> DataFrame:
        return df.where(is_set("contact_by") & F.col("contact_date").isNotNull()).select(
            F.col("contact_by").alias("user"), F.lit(kind).alias("reference_type"), F.col("name").alias("reference_name"),
            F.concat(F.lit("Contact "), title).alias("subject"),
            F.col("contact_date").cast("timestamp_ntz").alias("starts_on"),
            F.lit(None).cast("timestamp_ntz").alias("ends_on"),
            (F.date_format("contact_date", "HH:mm:ss") == "00:00:00").cast("int").alias("all_day"),
        )

    lead_title = F.coalesce(F.when(is_set("lead_name"), F.col("lead_name")), F.col("name"))
    return events(leads, "Lead", lead_title).unionByName(events(opportunities, "Opportunity", F.col("name")))


def event_reminders(events: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """Today's calendar events per enabled system user, labelled ``hh:mm a`` or All Day.

    ``events``: ``user, reference_type, reference_name, subject, starts_on,
    ends_on, all_day``; an event is today's when ``as_of`` lies between its
    start and end dates (its start date when it has no end). ``position``
    orders a user's events by start, then reference. Long form: a digest is
    rendered from these rows, never collected into one list.
    """
    day = F.lit(as_of).cast("date")
    today = events.where(
        (F.to_date("starts_on") <= day) & (F.coalesce(F.to_date("ends_on"), F.to_date("starts_on")) >= day)
    )
    label = F.when(F.col("all_day") == 1, F.lit("All Day")).otherwise(F.date_format("starts_on", "hh:mm a"))
    enabled = users.where((F.col("enabled") == 1) & (F.col("user_type") == "System User")).select(
        F.col("name").alias("user"), "full_name"
    )
    rows = today.join(enabled, "user").select(
        "user", "full_name", "reference_type", "reference_name", "subject", "starts_on", label.alias("label")
    )
    return ordinal_within(rows, ["user"], [F.col("starts_on"), F.col("reference_type"), F.col("reference_name")])
