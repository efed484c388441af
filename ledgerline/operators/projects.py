"""Projects and their task grids, from the change log.

A project's state is its highest-seq event; its task grid is that event's
``lines`` (title, status, dates, task_id, assignee, description). Rules
compare grids across a project's events instead of reading a task table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_set
from ..functions.ordering import ordinal_within
from ..sources.changelog import latest_states
from ..sources.tables import drop_copies

DONE_STATUSES = ("Closed", "Completed")


PROJECT_COLUMNS = ("kind", "party", "link_name", "amount", "doc_date", "docstatus", "status", "lines")


def project_states(doc_change: DataFrame, columns: tuple[str, ...] = PROJECT_COLUMNS) -> DataFrame:
    """Current project states: ``name, state_seq, kind (project type), party (customer),
    link_name (template), amount (percent complete), doc_date (start), docstatus, status, lines``.

    Only the ``columns`` asked for are read; the task grid (``lines``) is the widest by far."""
    return latest_states(doc_change, "project", list(columns))


def grid_lines(states: DataFrame) -> DataFrame:
    """One row per line of each current grid: ``project, state_seq, ln``."""
    return states.select(F.col("name").alias("project"), "state_seq", F.explode("lines").alias("ln"))


def task_progress(doc_change: DataFrame) -> DataFrame:
    """Progress 100 for done grid lines (Closed or Completed), 0 for Open; others keep theirs.

    When a task sits in several current grids, the latest saved project wins,
    whatever status it gives the task.
    """
    lines = grid_lines(project_states(doc_change)).where(F.col("ln.task_id").isNotNull())
    won = lines.groupBy(F.col("ln.task_id").alias("task_id")).agg(
        F.max(F.struct("state_seq", F.col("ln.idx").alias("idx"), "project", F.col("ln.status").alias("status"))).alias("w")
    )
    return won.where(F.col("w.status").isin("Open", *DONE_STATUSES)).select(
        "task_id", F.col("w.project").alias("project"),
        F.when(F.col("w.status") == "Open", 0).otherwise(100).alias("progress"),
    )


def unlink_removed_tasks(doc_change: DataFrame) -> DataFrame:
    """Tasks in an earlier grid of a project but not in its current grid lose the project link.

    One aggregate gives, per (project, task), the last event that listed it;
    a task is removed when that event is older than the project's state.
    """
    ev = doc_change.where(F.col("table_name") == "project").select(
        F.col("name").alias("project"), "seq", F.explode("lines.task_id").alias("task_id")
    ).where(F.col("task_id").isNotNull())
    last_listed = ev.groupBy("project", "task_id").agg(F.max("seq").alias("last_listed"))
    current = doc_change.where(F.col("table_name") == "project").groupBy(F.col("name").alias("project")).agg(
        F.max("seq").alias("state_seq")
    )
    return last_listed.join(current, "project").where(F.col("last_listed") < F.col("state_seq")).select(
        "project", "task_id", F.lit(None).cast("string").alias("project_after")
    )


def customer_project_status(doc_change: DataFrame) -> DataFrame:
    """Per customer, the latest saved project decides: Close when 100% complete, else Open."""
    states = project_states(doc_change, ("party", "amount")).where(F.col("party").isNotNull())
    won = states.groupBy(F.col("party").alias("customer")).agg(
        F.max(F.struct("state_seq", F.col("name").alias("project"), "amount")).alias("w")
    )
    return won.select(
        "customer",
        F.when(F.col("w.amount") == 100, "Close").otherwise("Open").alias("customer_status"),
        F.col("w.project").alias("project"),
    )


def weekly_overdue_tasks(doc_change: DataFrame, users: DataFrame, as_of, project_types) -> DataFrame:
    """Open or Overdue grid lines due by ``as_of`` of one business line's projects.

    Unassigned lines stay; the assignee's full name comes from the users.
    Presented by assignee, then end date.
    """
    states = project_states(doc_change).where(F.col("kind").isin(list(project_types)))
    lines = grid_lines(states).where(
        F.col("ln.status").isin("Open", "Overdue") & (F.col("ln.end_date") <= F.lit(as_of).cast("date"))
    )
    names = users.select(F.col("name").alias("assigned_to"), F.col("full_name").alias("assignee_name"))
    return (
        lines.select(
            "project", F.col("ln.idx").alias("line_idx"), F.col("ln.task_id").alias("task_id"),
            F.col("ln.title").alias("title"), F.col("ln.assigned_to").alias("assigned_to"),
            F.col("ln.end_date").alias("end_date"), F.col("ln.status").alias("status"),
        )
        .join(names, "assigned_to", "left")
        .select("project", "line_idx", "task_id", "title", "assigned_to", "assignee_name", "end_date", "status")
        .orderBy(F.col("assigned_to").asc_nulls_last(), "end_date", "project", "line_idx")
    )


def backfill_project_tasks(doc_change: DataFrame) -> DataFrame:
    """Tasks that point at a project (listed by an earlier grid) but are missing from its grid.

    They are appended after the current lines, ordered by start date, then
    status, with new ``idx`` values continuing the grid. The numbering runs
    over range-partitioned stretches of each project, so a project with a
    very long task list is not sorted in one task.
    """
    states = project_states(doc_change)
    ev = doc_change.where(F.col("table_name") == "project").select(
        F.col("name").alias("project"), "seq", F.explode("lines").alias("ln")
    ).where(F.col("ln.task_id").isNotNull())
    latest_version = ev.groupBy("project", F.col("ln.task_id").alias("task_id")).agg(
        F.max(F.struct("seq", "ln")).alias("v")
    )
    current = grid_lines(states).select("project", F.col("ln.task_id").alias("task_id")).where(
        F.col("task_id").isNotNull()
    )
    missing = latest_version.join(current, ["project", "task_id"], "left_anti")
    base = states.select(F.col("name").alias("project"),
                         F.coalesce(F.array_max("lines.idx"), F.lit(0)).alias("max_idx"))
    order = [F.col("v.ln.start_date").asc_nulls_last(), F.col("v.ln.status"), F.col("task_id")]
    numbered = ordinal_within(missing, ["project"], order, name="_pos")
    return numbered.join(base, "project").select(
        "project", "task_id",
        (F.col("max_idx") + F.col("_pos")).cast("int").alias("idx"),
        F.col("v.ln.title").alias("title"), F.col("v.ln.status").alias("status"),
        F.col("v.ln.start_date").alias("start_date"), F.col("v.ln.end_date").alias("end_date"),
        F.col("v.ln.assigned_to").alias("assigned_to"),
    )


GRID_COMPARED = ("title", "status", "start_date", "end_date", "description")


def sync_project_tasks(doc_change: DataFrame) -> DataFrame:
    """Task upserts from each project's current grid against its previously stored grid.

    A line without ``task_id`` inserts a task. A line with one updates the
    task only when title, status, a date or the description differs from the
    same task's line in the project's previous event (null-safe), or when that
    event has no tasks or does not exist. A task that is new to a grid which had
    others is left alone, and so is a change of assignee alone.
    Nothing is deleted.
    """
    ev = drop_copies(doc_change.where(F.col("table_name") == "project"), ["seq"]).select(
        F.col("name").alias("project"), "seq", "lines"
    )
    w = Window.partitionBy("project").orderBy(F.desc("seq"))
    ranked = ev.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    cur = ranked.where(F.col("_r") == 1).select("project", F.posexplode("lines").alias("_p", "ln"))
    prev = ranked.where(F.col("_r") == 2).select("project", F.explode("lines").alias("old")).where(
        F.col("old.task_id").isNotNull()
    ).select("project", F.col("old.task_id").alias("task_id"), "old")
    has_prev = prev.select("project", F.lit(True).alias("_had")).distinct()
    joined = cur.withColumn("task_id", F.col("ln.task_id")).join(prev, ["project", "task_id"], "left").join(
        has_prev, "project", "left"
    )
    differs = F.lit(False)
    for c in GRID_COMPARED:
        differs = differs | ~F.col(f"ln.{c}").eqNullSafe(F.col(f"old.{c}"))
    action = (
        F.when(F.col("task_id").isNull(), "insert")
        .when(F.col("_had").isNull() | (F.col("old").isNotNull() & differs), "update")
    )
    return joined.select(
        "project", F.col("ln.idx").alias("line_idx"), "task_id", action.alias("action"),
        F.col("ln.title").alias("title"), F.col("ln.status").alias("status"),
        F.col("ln.start_date").alias("start_date"), F.col("ln.end_date").alias("end_date"),
        F.col("ln.description").alias("description"),
        F.when(is_set("ln.assigned_to"), F.col("ln.assigned_to")).otherwise(F.col("old.assigned_to")).alias("assigned_to"),
    ).where(F.col("action").isNotNull())


def project_defaults(doc_change: DataFrame, sales_orders: DataFrame, templates: DataFrame) -> DataFrame:
    """A blank or External project type is taken from the sales order; the template follows the type.

    The project's sales order is its customer's latest submitted order
    (``party`` is the customer). ``templates`` has a ``project_type`` for each
    template; the first by name counts if a type has several. A type that is filled
    in brings its own template, even where the project had one.
    """
    states = project_states(doc_change, ("kind", "party", "link_name"))
    needs = ~is_set("kind") | (F.col("kind") == "External")
    orders = sales_orders.where(F.col("docstatus") == 1).groupBy(F.col("customer").alias("party")).agg(
        F.max_by(F.struct(F.col("name").alias("sales_order"), "project_type"),
                 F.struct("transaction_date", "name")).alias("o")
    )
    by_type = templates.where(is_set("project_type")).groupBy("project_type").agg(F.min("name").alias("template"))
    filled = states.join(orders, "party", "left").withColumn(
        "project_type", F.when(needs, F.coalesce(F.col("o.project_type"), F.col("kind"))).otherwise(F.col("kind"))
    )
    return filled.join(by_type, "project_type", "left").select(
        F.col("name").alias("project"), F.col("kind").alias("old_project_type"), "project_type",
        F.col("o.sales_order").alias("sales_order"),
        F.when(needs & ~F.col("project_type").eqNullSafe(F.col("kind")), F.col("template"))
        .otherwise(F.coalesce(F.col("link_name"), F.col("template"))).alias("project_template"),
        needs.alias("type_filled"),
    )


def expand_project_templates(doc_change: DataFrame, templates: DataFrame, as_of) -> DataFrame:
    """Open tasks created from the template of each project that has one and no tasks yet.

    ``templates``: ``(name, project_type, tasks)`` with the task lines as an
    array; ``start`` and ``duration`` are in days. A project has tasks when a
    line of its current grid names a task. Each new task starts ``start``
    days after the project's start date (``as_of`` when it has none) and ends
    ``duration`` days after that; a blank project type is filled from the
    template's. Projects meet one template row each, and the lines are
    exploded after the join, so a template that many projects use costs no more.
    """
    states = project_states(doc_change).where(is_set("link_name"))
    has_tasks = F.exists(F.coalesce(F.col("lines"), F.array()), lambda ln: ln["task_id"].isNotNull())
    todo = states.where(~has_tasks).select(
        F.col("name").alias("project"), F.col("link_name").alias("template"),
        F.coalesce(F.col("doc_date"), F.lit(as_of).cast("date")).alias("_start"), F.col("kind").alias("_type"),
    )
    tasks = todo.join(templates.withColumnRenamed("name", "template"), "template").withColumn("_t", F.explode("tasks"))
    start = F.date_add(F.col("_start"), F.coalesce(F.col("_t.start"), F.lit(0)))
    return tasks.select(
        "project", "template", "_t.idx", "_t.subject", F.lit("Open").alias("status"),
        start.alias("exp_start_date"), F.date_add(start, F.coalesce(F.col("_t.duration"), F.lit(0))).alias("exp_end_date"),
        "_t.description", "_t.task_weight", F.col("_t.assign_to").alias("assigned_to"),
        F.when(is_set("_type"), F.col("_type")).otherwise(F.col("project_type")).alias("project_type"),
    )
