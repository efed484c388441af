"""Helpdesk: SLA reports, due dates, sweeps and ticket hygiene.

Tickets come from three desks (``support``, ``hr``, ``admin``) in one table.
Exported tickets can repeat identically; rows equal in ``name`` are copies,
so de-duplication keys on ``name`` alone (a shuffle on one column instead of
on every column).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import SATURDAY, SUNDAY, nth_working_day_after, with_holidays
from ..functions.columns import (
    blank_to_null,
    date_in_range,
    is_set,
    is_valid_time,
    pct_half_up,
    seconds_time,
    text_date,
    time_seconds,
)
from ..sources.changelog import events_of
from ..sources.tables import drop_copies
from .changes import SEQ_BLOCK

TICKET_STATUSES = ("Open", "Replied", "Hold", "Closed", "Overdue")

# Roles that may not put a ticket on Hold (exact text, en dashes included).
BARRED_HOLD_ROLES = (
    "Support Team – IT Outsourcing, Part Time",
    "Support Team – Annual Maintenance Contract",
    "Project User – IT Infrastructure",
)


def distinct_tickets(tickets: DataFrame) -> DataFrame:
    return drop_copies(tickets, ["name"])


# ---------------------------------------------------------------- SLA reports

def _sla_measures(deadline: F.Column, resolved_on: F.Column) -> list[F.Column]:
    return [
        F.count(F.lit(1)).alias("worked"),
        F.count_if(deadline > resolved_on).alias("within_sla"),
        F.count_if(deadline <= resolved_on).alias("violated_sla"),
    ]


def _with_total(grouped: DataFrame, key: str) -> DataFrame:
    """Append the total row (key NULL, ``is_total``) and the percentages.

    The total is a global aggregate over the already grouped rows, so it
    always yields exactly one row, zero counts on empty input. Its input
    shares the grouped plan's shuffle (exchange reuse).
    """
    total = grouped.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("worked", "within_sla", "violated_sla")]
    ).select(F.lit(None).cast("string").alias(key), F.lit(True).alias("is_total"), "worked", "within_sla", "violated_sla")
    rows = grouped.select(key, F.lit(False).alias("is_total"), "worked", "within_sla", "violated_sla").unionByName(total)
    return rows.withColumns({
        "pct_within": pct_half_up("within_sla", "worked"),
        "pct_violated": pct_half_up("violated_sla", "worked"),
    })


def ticket_sla(tickets: DataFrame, from_date, to_date, engineer_group: str | None = None) -> DataFrame:
    """Support tickets closed in ``[from_date, to_date]`` per engineer group.

    Within SLA: deadline (``expected_end_date``) strictly after the
    resolution date; closing on the deadline day is a violation. A missing
    deadline counts as worked only. Status must be exactly ``Closed``.
    """
    sel = tickets.where(
        (F.col("desk") == "support")
        & (F.col("status") == "Closed")
        & is_set("engineer_group")
        & date_in_range("resolution_date", from_date, to_date)
    )
    if engineer_group is not None:
        sel = sel.where(F.col("engineer_group") == engineer_group)
    sel = distinct_tickets(sel.select("name", "engineer_group", "expected_end_date", "resolution_date"))
    grouped = sel.groupBy("engineer_group").agg(
        *_sla_measures(F.col("expected_end_date"), F.to_date("resolution_date"))
    )
    out = _with_total(grouped, "engineer_group")
    return out.select("engineer_group", "is_total", "worked", "within_sla", "violated_sla", "pct_within", "pct_violated")


def hr_sla(tickets: DataFrame, users: DataFrame, from_date, to_date, user: str | None = None) -> DataFrame:
    """HR tickets closed in range per assignee, against their text due date."""
    sel = tickets.where(
        (F.col("desk") == "hr")
        & (F.col("status") == "Closed")
        & is_set("assigned_to")
        & date_in_range("resolution_date", from_date, to_date)
    )
    if user is not None:
        sel = sel.where(F.col("assigned_to") == user)
    sel = distinct_tickets(sel.select("name", "assigned_to", "due_date", "resolution_date"))
    grouped = sel.groupBy(F.col("assigned_to").alias("user_id")).agg(
        *_sla_measures(text_date("due_date"), F.to_date("resolution_date"))
    )
    out = _with_total(grouped, "user_id")
    names = users.select(F.col("name").alias("user_id"), F.col("full_name").alias("user_name"))
    return out.join(names, "user_id", "left").select(
        "user_id", "user_name", "is_total", "worked", "within_sla", "violated_sla", "pct_within", "pct_violated"
    )


# ------------------------------------------------------------------ due dates

def support_due_dates(tickets: DataFrame, holidays: DataFrame) -> DataFrame:
    """Due date and closing time of support tickets by support level.

    Saturday and Sunday are off. ``b`` is 1 when the ticket opens on a
    holiday or a Saturday. Remote Support Team: a holiday opening moves the
    time to 08:00:00; from 17:00 the ticket is due ``b + 1`` working days
    later with closing time minus 8 hours, before 17:00 ``b`` days later
    (the same day when 0) with closing time plus 4 hours. Level 1 takes 3
    working days, any other level 2, both keeping the opening time.
    """
    t = distinct_tickets(
        tickets.where((F.col("desk") == "support") & is_set("engineer_group"))
        .select("name", "company", "issue_level", "opening_date", "opening_time")
    )
    t = with_holidays(t, holidays, (SATURDAY, SUNDAY))
    b = (F.col("is_holiday") | (F.dayofweek("opening_date") == SATURDAY)).cast("int")
    remote = F.col("issue_level") == "Remote Support Team"
    secs = F.when(remote & F.col("is_holiday"), F.lit(8 * 3600)).otherwise(time_seconds("opening_time"))
    late = secs >= 17 * 3600
    n = F.when(remote, F.when(late, b + 1).otherwise(b)).when(F.col("issue_level") == "Level 1", 3).otherwise(2)
    closing = F.when(remote, F.when(late, secs - 8 * 3600).otherwise(secs + 4 * 3600)).otherwise(secs)
    t = t.withColumns({"n": n, "_secs": closing}).drop("is_holiday")
    due = nth_working_day_after(t, (SATURDAY, SUNDAY))
    return due.select(
        F.col("name").alias("ticket"),
        "due_date",
        F.when(F.col("_secs").isNotNull(), seconds_time("_secs")).alias("closing_time"),
    )


def hr_due_dates(tickets: DataFrame, holidays: DataFrame) -> DataFrame:
    """Due date and closing time of HR tickets under the HR policy.

    Only Saturday is off. A holiday opening moves the time to 08:00:00.
    From 18:00 the ticket is due ``3 + b`` working days later with closing
    time minus 9 hours; before, ``2 + b`` days and plus 5 hours, wrapping
    within the day.
    """
    t = distinct_tickets(
        tickets.where(F.col("desk") == "hr").select("name", "company", "opening_date", "opening_time")
    )
    t = with_holidays(t, holidays, (SATURDAY,))
    b = (F.col("is_holiday") | (F.dayofweek("opening_date") == SATURDAY)).cast("int")
    secs = F.when(F.col("is_holiday"), F.lit(8 * 3600)).otherwise(time_seconds("opening_time"))
    late = secs >= 18 * 3600
    t = t.withColumns({
        "n": F.when(late, b + 3).otherwise(b + 2),
        "_secs": F.when(late, secs - 9 * 3600).otherwise(secs + 5 * 3600),
    }).drop("is_holiday")
    due = nth_working_day_after(t, (SATURDAY,))
    return due.select(
        F.col("name").alias("ticket"),
        "due_date",
        F.when(F.col("_secs").isNotNull(), seconds_time("_secs")).alias("closing_time"),
    )


# ---------------------------------------------------------- sweeps and hygiene

def overdue_tickets(tickets: DataFrame, as_of) -> DataFrame:
    """HR and admin tickets still Open whose text due date is before ``as_of``."""
    due = text_date("due_date")
    sel = tickets.where(
        F.col("desk").isin("hr", "admin") & (F.col("status") == "Open") & (due < F.lit(as_of).cast("date"))
    )
    return distinct_tickets(sel.select("name", "desk", "due_date")).select(
        F.col("name").alias("ticket"), "desk", text_date("due_date").alias("due_date"), F.lit("Overdue").alias("new_status")
    )


def _stamp_marker(status: F.Column, previous: F.Column) -> F.Column:
    """``struct(seq, stamp)`` where an event sets or clears the resolution time, else NULL.

    Entering Closed (previous event absent or not Closed) sets the stamp to
    the event time; Open clears it (a marker whose stamp is NULL).
    """
    entering_closed = (status == "Closed") & (previous.isNull() | (previous != "Closed"))
    return (
        F.when(entering_closed, F.struct(F.col("seq"), F.col("event_time").alias("stamp")))
        .when(status == "Open", F.struct(F.col("seq"), F.lit(None).cast("timestamp").alias("stamp")))
    )


def ticket_resolution_stamps(doc_change: DataFrame, block: int = SEQ_BLOCK) -> DataFrame:
    """Resolution time across status changes of HR and admin tickets, one row per event.

    Per ticket in ``seq`` order: entering Closed (previous event not Closed)
    stamps the event time, Open clears it, anything else keeps it.
    """
    ev = events_of(doc_change, ["hr_issue", "admin_issue"]).select("seq", "name", "status", "event_time")
    return resolution_stamps(ev, block)


def resolution_stamps(events: DataFrame, block: int = SEQ_BLOCK, seed: DataFrame | None = None) -> DataFrame:
    """Replay the resolution-time rule over ``events`` (``seq, name, status, event_time``, one row per seq).

    Each row takes the last marker (a set or a clear) at or before it.
    ``seed`` (``ticket, status, resolution_date, last_seq``) is the state of
    each ticket before these events, as a stream keeps it between batches;
    every event of a seeded ticket must lie above its ``last_seq``. The seed
    acts as a first event whose status is the stored status and whose marker
    restores the stored resolution time. Seed rows are not returned.

    A ticket's events are cut into ``seq`` blocks of width ``block``, so one
    window partition holds at most ``block`` events however long a ticket's
    history is. Within a block every row but the first knows its previous
    status, hence its marker and the running last marker. A summary per
    (ticket, block) - first event, last status, last marker - then gives,
    from the ticket's earlier blocks, the previous status of each block's
    first row and the marker in force when the block begins. Blocks are a
    function of ``seq``, so the window, the summary and the final join
    share one shuffle of the events.
    """
    ev = events.select("seq", "name", "status", "event_time", F.lit(False).alias("_seed"))
    if seed is not None:
        ev = ev.unionByName(seed.select(
            F.col("last_seq").alias("seq"), F.col("ticket").alias("name"), "status",
            F.col("resolution_date").alias("event_time"), F.lit(True).alias("_seed"),
        ))
    ev = ev.withColumn("_blk", F.floor(F.col("seq") / F.lit(block)).cast("long"))
    w = Window.partitionBy("name", "_blk").orderBy("seq")
    inner = F.when(F.row_number().over(w) > 1, _stamp_marker(F.col("status"), F.lag("status").over(w)))
    cut = ev.withColumn("_running", F.last(inner, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    summary = cut.groupBy("name", "_blk").agg(
        F.min_by(F.struct("seq", "status", "event_time", "_seed"), "seq").alias("_first"),
        F.max_by("status", "seq").alias("_last_status"),
        F.max_by("_running", "seq").alias("_last_inner"),
    )
    by_block = Window.partitionBy("name").orderBy("_blk")
    first = F.col("_first")
    first_marker = F.when(
        first["_seed"], F.struct(first["seq"].alias("seq"), first["event_time"].alias("stamp"))
    ).when(
        (first["status"] == "Closed") & (F.col("_carry_status").isNull() | (F.col("_carry_status") != "Closed")),
        F.struct(first["seq"].alias("seq"), first["event_time"].alias("stamp")),
    ).when(first["status"] == "Open", F.struct(first["seq"].alias("seq"), F.lit(None).cast("timestamp").alias("stamp")))
    carried = (
        summary.withColumn("_carry_status", F.lag("_last_status").over(by_block))
        .withColumn("_first_marker", first_marker)
        .withColumn("_carry_marker", F.last(F.coalesce("_last_inner", "_first_marker"), ignorenulls=True).over(
            by_block.rowsBetween(Window.unboundedPreceding, -1)))
        .select("name", "_blk", "_first_marker", "_carry_marker")
    )
    resolved = F.coalesce("_running", "_first_marker", "_carry_marker")
    out = cut.join(carried, ["name", "_blk"])
    if seed is not None:
        out = out.where(~F.col("_seed"))
    return out.select("seq", F.col("name").alias("ticket"), "status", resolved["stamp"].alias("resolution_date"))


def hold_violations(doc_change: DataFrame, users: DataFrame, barred_roles=BARRED_HOLD_ROLES) -> DataFrame:
    """Ticket saves setting Hold by a user holding a barred role."""
    ev = events_of(doc_change, ["hr_issue", "admin_issue"], ["save"]).where(F.col("status") == "Hold")
    barred = F.array(*[F.lit(r) for r in barred_roles])
    holders = users.where(F.arrays_overlap(F.col("roles"), barred)).select(F.col("name").alias("actor"))
    return ev.join(holders, "actor", "left_semi").select(
        "seq", "table_name", "name", "actor", F.lit("hold_not_allowed").alias("rule")
    )


def ticket_ingest(tickets: DataFrame) -> DataFrame:
    """Distinct ticket rows with a parsed due date and the first broken rule."""
    t = distinct_tickets(tickets)
    trimmed = F.trim("due_date")
    problem = (
        F.when(~F.col("status").isin(*TICKET_STATUSES) | F.col("status").isNull(), "status")
        .when(F.col("subject").isNull() | (F.trim("subject") == ""), "subject")
        .when((F.coalesce(trimmed, F.lit("")) != "") & text_date("due_date").isNull(), "due_date")
        .when(~F.coalesce(is_valid_time("opening_time"), F.lit(False)), "opening_time")
    )
    return t.withColumns({"due_date_parsed": text_date("due_date"), "problem": problem})


def enrich_ticket_employees(tickets: DataFrame, employees: DataFrame) -> DataFrame:
    """HR and admin tickets with the employee's name, department, designation and manager."""
    t = distinct_tickets(tickets.where(F.col("desk").isin("hr", "admin")).select("name", "employee"))
    emp = employees.select(
        F.col("name").alias("employee"), "employee_name", "department", "designation",
        F.col("reports_to").alias("reporting_manager"),
    )
    mgr = employees.select(F.col("name").alias("reporting_manager"), F.col("employee_name").alias("manager_name"))
    return (
        t.join(emp, "employee", "left")
        .join(mgr, "reporting_manager", "left")
        .select(F.col("name").alias("ticket"), "employee", "employee_name", "department", "designation",
                "reporting_manager", "manager_name")
    )


def mirror_status_columns(tickets: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Each ticket's and sales order's status copied into a type-specific column."""
    t = distinct_tickets(tickets.select("name", "status")).select(
        F.lit("ticket").alias("table_name"), "name", F.col("status").alias("mirrored_status")
    )
    so = sales_orders.select(F.lit("sales_order").alias("table_name"), "name", F.col("status").alias("mirrored_status"))
    return t.unionByName(so)


def ticket_backlog(tickets: DataFrame, as_of) -> DataFrame:
    """Tickets opened, closed and still open at the end of every day, per desk and engineer group.

    A closed ticket closes on the day of its resolution, but not before it was opened; closed
    tickets without a resolution date are left out. Every group has a row for each day from its
    first ticket to ``as_of``. Tickets are counted per day first, so the running sum reads one
    row per group and day, however many tickets a group has.
    """
    last = F.lit(as_of).cast("date")
    t = distinct_tickets(tickets.select("name", "desk", "engineer_group", "status", "opening_date", "resolution_date"))
    is_closed = F.lower(F.trim("status")) == "closed"
    group = ["desk", "engineer_group"]
    t = t.where((F.col("opening_date") <= last) & (~is_closed | F.col("resolution_date").isNotNull())).select(
        "desk", blank_to_null("engineer_group").alias("engineer_group"), "opening_date",
        F.when(is_closed, F.greatest(F.to_date("resolution_date"), "opening_date")).alias("closed_on"))
    per_day = t.select(*group, F.explode(F.array(
        F.struct(F.col("opening_date").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("closed_on").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )).alias("e")).select(*group, "e.*").where(F.col("day") <= last).groupBy(*group, "day").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    every_day = t.groupBy(*group).agg(F.min("opening_date").alias("first")).select(
        *group, F.explode(F.sequence("first", last)).alias("day"), F.lit(0).alias("opened"), F.lit(0).alias("closed"))
    so_far = Window.partitionBy(*group).orderBy("day")
    return per_day.unionByName(every_day).groupBy(*group, "day").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed")
    ).withColumn("open_at_end", F.sum(F.col("opened") - F.col("closed")).over(so_far))
