"""Write paths of the scheduled jobs: the changes they make, applied to tables.

Each function reads the source tables of ``folder``, computes its job and
writes the result under paths given by the caller. Reruns are safe:
versioned tables gain a new version from the previous one (nothing is
overwritten), and appended tables skip rows that an earlier run stored.

* customer and ticket status updates: versioned snapshots, seeded from
  the source table on first use;
* leave allocations: appended, submitted, once per (rule, employee, leave
  type, from date);
* ticket ingest: clean and quarantined rows in one job, as the two
  partitions of one dataset;
* user permissions: the rows of users whose roles changed are replaced
  (including users left with none), and users lacking an employee are
  appended to a violations table;
* weekly overdue-task digests: one outbox message per business line;
* monthly sales per sales person and item group: corrected by changed orders only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import ordered_join
from ..operators import access, crm, helpdesk, projects, targets, workforce
from ..sources import sinks
from ..sources.tables import Tables
from . import defaults as D


def _seed(spark: SparkSession, path: str, rows: DataFrame) -> None:
    if sinks.latest_version(spark, path) is None:
        sinks.write_next_version(spark, path, rows)


def _sweep(spark: SparkSession, path: str, source: DataFrame, selected: DataFrame, column: str, value) -> int:
    """Bring the versioned table at ``path`` up to its source, then set ``column`` on the selected names.

    Source rows that are new, or modified after the stored row, replace it;
    all others keep what earlier sweeps set. Returns the version written.
    """
    rows, stored = source, sinks.read_snapshot(spark, path)
    if stored is not None:
        known = stored.select("name", F.col("modified").alias("_stored"))
        newer = source.join(known, "name", "left").where(F.col("_stored").isNull() | (F.col("modified") > F.col("_stored")))
        newer = newer.select(*stored.columns)
        rows = stored.join(newer.select("name"), "name", "left_anti").unionByName(newer)
    swept = rows.join(selected.select("name", F.lit(True).alias("_swept")).distinct(), "name", "left").withColumn(
        column, F.when(F.col("_swept"), F.lit(value).cast(source.schema[column].dataType)).otherwise(F.col(column)))
    return sinks.write_next_version(spark, path, swept.select(*source.columns))


def apply_dormant_customer_sweep(spark: SparkSession, folder: str, customer_path: str, as_of=D.AS_OF) -> int:
    """Set ``disabled = 1`` on dormant customers in the versioned customer table; returns the version."""
    t = Tables(spark, folder)
    selected = crm.dormant_customers(t.erp_customer, t.sales_order, as_of).select(F.col("customer").alias("name"))
    return _sweep(spark, customer_path, t.erp_customer, selected, "disabled", 1)


def apply_overdue_ticket_sweep(spark: SparkSession, folder: str, ticket_status_path: str, as_of=D.AS_OF) -> int:
    """Write status Overdue for the swept tickets into the versioned table ``(name, desk, status, modified)``."""
    t = Tables(spark, folder)
    source = helpdesk.distinct_tickets(t.ticket.select("name", "desk", "status", "modified"))
    selected = helpdesk.overdue_tickets(t.ticket, as_of).select(F.col("ticket").alias("name"))
    return _sweep(spark, ticket_status_path, source, selected, "status", "Overdue")


# The rules grant without checking each other's allocations (monthly and yearly
# Flexible Leave can start on the same day), so the rule is part of the key.
ALLOCATION_KEY = ["rule", "employee", "leave_type", "from_date"]


def write_leave_allocations(spark: SparkSession, allocations: DataFrame, path: str) -> None:
    """Append allocations as submitted (``docstatus = 1``), skipping those stored by earlier runs.

    ``allocations`` carries a ``rule`` column naming the grant that made it.
    """
    rows = allocations.withColumn("docstatus", F.lit(1)).dropDuplicates(ALLOCATION_KEY)
    if sinks.path_exists(spark, path):
        rows = rows.join(spark.read.parquet(path).select(*ALLOCATION_KEY), ALLOCATION_KEY, "left_anti")
    rows.write.mode("append").partitionBy("leave_type").parquet(path)


def grant_leave(spark: SparkSession, folder: str, path: str, as_of=D.AS_OF, rules=("probation", "first_year"),
                head_office_branch: str = D.HEAD_OFFICE_BRANCH) -> None:
    """Write the allocations of the given rules for ``as_of`` (daily: probation and first year;
    monthly: ``("monthly",)``; yearly: ``("yearly",)``)."""
    employees = Tables(spark, folder).employee
    made = {
        "probation": lambda: workforce.probation_leave(employees, as_of),
        "first_year": lambda: workforce.first_year_leave(employees, as_of),
        "monthly": lambda: workforce.monthly_leave(employees, as_of),
        "yearly": lambda: workforce.yearly_leave(employees, as_of, head_office_branch),
    }
    parts = [made[r]().withColumn("rule", F.lit(r)) for r in rules]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    write_leave_allocations(spark, out, path)


def write_ticket_ingest(spark: SparkSession, folder: str, path: str) -> tuple[str, str]:
    """Ingest ticket rows: clean rows and quarantined rows (with their problem) written in one job.

    Returns the folders of the clean table and of the quarantine.
    """
    rows = helpdesk.ticket_ingest(Tables(spark, folder).ticket).withColumn("valid", F.col("problem").isNull())
    rows.write.mode("errorifexists").partitionBy("valid").parquet(path)
    base = path.rstrip("/")
    return f"{base}/valid=true", f"{base}/valid=false"


def rebuild_permission_table(spark: SparkSession, folder: str, permission_path: str, violations_path: str,
                             hr_roles=D.HR_ROLES) -> int:
    """Replace the permissions of users whose roles changed; record users lacking an employee.

    Seeded with the stored permissions. Returns the version written.
    """
    t = Tables(spark, folder)
    _seed(spark, permission_path, t.user_permission)
    current = sinks.read_snapshot(spark, permission_path)
    merged = access.synced_permissions(current, t.app_user, t.role_grant, t.employee, hr_roles)
    violations = access.users_lacking_employee(t.app_user, t.role_grant, t.employee)
    if sinks.path_exists(spark, violations_path):
        violations = violations.exceptAll(spark.read.schema(violations.schema).parquet(violations_path))
    violations.write.mode("append").parquet(violations_path)
    return sinks.write_next_version(spark, permission_path, merged)


def weekly_overdue_digests(spark: SparkSession, folder: str, business_lines: dict[str, tuple], recipients: list[str],
                           as_of=D.AS_OF) -> DataFrame:
    """One outbox message per business line listing its overdue tasks by assignee, then end date."""
    t = Tables(spark, folder)
    lines = None
    for line, types in business_lines.items():
        tasks = projects.weekly_overdue_tasks(t.doc_change, t.app_user, as_of, types).withColumn(
            "business_line", F.lit(line))
        lines = tasks if lines is None else lines.unionByName(tasks)
    text = F.concat_ws(" | ", F.coalesce("assignee_name", "assigned_to", F.lit("Unassigned")), "project", "title",
                       F.date_format("end_date", "dd-MM-yyyy"), "status")
    # The body is built from range-partitioned chunks of each line's task list, so one
    # business line holding most overdue tasks is not sorted in one task.
    order = [F.col("assigned_to").isNull().alias("_unassigned"), F.col("assigned_to"), F.col("end_date"),
             F.col("project"), F.col("line_idx")]
    bodies = ordered_join(lines, ["business_line"], order, {"_lines": text}, sep="\n")
    counts = lines.groupBy("business_line").agg(F.count(F.lit(1)).alias("task_count"))
    per_line = counts.join(bodies, "business_line")
    return sinks.outbox_messages(
        per_line, "weekly_overdue_tasks", as_of,
        recipients=F.array(*[F.lit(r) for r in recipients]),
        subject=F.concat(F.lit("Overdue tasks, "), F.col("business_line"), F.lit(", "),
                         F.date_format(F.lit(as_of).cast("date"), "dd-MM-yyyy")),
        body=F.concat(F.col("task_count").cast("string"), F.lit(" overdue tasks\n"),
                      F.col("_lines")),
    )


def send_weekly_overdue_digests(spark: SparkSession, folder: str, outbox_path: str, business_lines: dict[str, tuple],
                                recipients: list[str], as_of=D.AS_OF) -> None:
    """Append the weekly digests that earlier runs did not store."""
    sinks.write_outbox(spark, weekly_overdue_digests(spark, folder, business_lines, recipients, as_of), outbox_path)


def update_stored_sales(spark: SparkSession, folder: str, sales_path: str, changed: DataFrame | None = None,
                        version: int | None = None) -> int:
    """Correct the stored monthly sales for the ``changed`` orders (``name``), by default for all; returns the version.

    Orders that changed since the last update are those with events in the change log since then.
    An order given twice is harmless. With ``version``, a repeated update is skipped.
    """
    t = Tables(spark, folder)
    stored = sinks.read_snapshot(spark, sales_path) if version is None else sinks.read_snapshot_before(spark, sales_path, version)
    rows = targets.corrected_sales(stored, t.sales_order if changed is None else changed, t.sales_order, t.sales_order_line)
    return sinks.merge_snapshot(spark, sales_path, rows, ["name", *targets.SALES_KEY], version=version)


def achieved_from_stored_sales(spark: SparkSession, folder: str, sales_path: str, fiscal_year=D.FISCAL_YEAR) -> DataFrame:
    """Achieved quantity and amount per target and month, without reading any order."""
    nodes = Tables(spark, folder).tree_node
    sales = targets.stored_member_sales(sinks.read_snapshot(spark, sales_path), fiscal_year)
    return targets.rolled_up(nodes, targets.sales_targets(nodes, fiscal_year), sales)
