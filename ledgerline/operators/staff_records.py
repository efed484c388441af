"""To-dos, asset requests and ticket raisers: records that staff keep or start."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_set
from ..functions.links import Fetch, fetch_links
from ..sources.changelog import latest_states


def due_todos(staff_documents: DataFrame, employees: DataFrame, as_of) -> DataFrame:
    """Open to-dos due by ``as_of`` whose owner is some employee's company email.

    One row per to-do, also where several employees share the address.
    """
    addresses = employees.where(is_set("company_email")).select(F.col("company_email").alias("owner")).distinct()
    return (
        staff_documents.where((F.col("kind") == "To-do") & (F.col("status") == "Open") & is_set("task_name")
                              & (F.col("due_date") <= F.lit(as_of).cast("date")))
        .join(addresses, "owner", "left_semi")
        .select(F.col("name").alias("todo"), "owner", "task_name", "due_date", "assign_to")
    )


def todo_feed(todos: DataFrame, employees: DataFrame) -> DataFrame:
    """Due to-dos as a feed of the daily work list, under the login of the address's owner."""
    logins = employees.where(is_set("user_id")).groupBy(F.col("company_email").alias("owner")).agg(F.min("user_id").alias("user"))
    return todos.join(logins, "owner", "left").select(
        F.col("todo").alias("name"), F.coalesce("user", "owner").alias("owner"), F.col("due_date").alias("date"),
        F.lit("Open").alias("status"), "task_name")


def asset_handover_drafts(staff_documents: DataFrame, employees: DataFrame, status: str = "Approved") -> DataFrame:
    """A draft handover for each asset request with this status, with the employee's details filled in."""
    people = employees.select(F.col("name").alias("employee"), "employee_name", "department", "designation", "reports_to")
    managers = employees.select(F.col("name").alias("reports_to"), F.col("employee_name").alias("manager_name"))
    requests = staff_documents.where((F.col("kind") == "Asset Request") & (F.col("status") == status))
    return requests.join(people, "employee", "left").join(managers, "reports_to", "left").select(
        F.col("name").alias("asset_request_ref"), F.col("request_date").alias("date"), "employee", "employee_name",
        "department", "designation", "reports_to", "manager_name", "asset_name", "asset_number", "details")


def ticket_raisers(tickets: DataFrame, doc_change: DataFrame) -> DataFrame:
    """Who raised each HR and admin ticket: where blank, the user who first saved it."""
    desks = F.when(F.col("table_name") == "hr_issue", "hr").when(F.col("table_name") == "admin_issue", "admin")
    first = doc_change.where((F.col("action") == "save") & desks.isNotNull()).groupBy(
        F.col("name"), desks.alias("desk")).agg(F.min_by("actor", "seq").alias("actor"))
    own = tickets.where(F.col("desk").isin("hr", "admin")).select("name", "desk", "raised_by").distinct()
    return own.join(first, ["name", "desk"], "left").select(
        F.col("name").alias("ticket"), F.when(is_set("raised_by"), F.col("raised_by")).otherwise(F.col("actor")).alias("raised_by"),
        (~is_set("raised_by") & F.col("actor").isNotNull()).alias("filled"))


#: What a document shows of the employee it names, and of their manager.
STAFF_LINKS = [
    *(Fetch(c, "employee", "employee", c) for c in ("employee_name", "department", "designation", "reports_to")),
    Fetch("manager_name", "reports_to", "employee", "employee_name"),
]


def enrich_staff_links(staff_documents: DataFrame, doc_change: DataFrame, meetings: DataFrame, employees: DataFrame) -> DataFrame:
    """Asset requests, handovers, returns and meetings with the details of each employee they name."""
    def named(rows: DataFrame, table: str, employee) -> DataFrame:
        return rows.select(F.lit(table).alias("table_name"), "name", employee.alias("employee"))

    documents = named(staff_documents.where(F.col("kind") == "Asset Request"), "asset_request", F.col("employee"))
    for table in ("asset_handover", "asset_return"):
        documents = documents.unionByName(named(latest_states(doc_change, table, ["party"]), table, F.col("party")))
    documents = documents.unionByName(named(meetings, "meeting", F.explode("company_attendees.employee")))
    return fetch_links(documents.where(is_set("employee")).distinct(), STAFF_LINKS, {"employee": employees}).select(
        "table_name", "name", "employee", "employee_name", "department", "designation", "reports_to", "manager_name")


def offboarding_gaps(employees: DataFrame, users: DataFrame, permissions: DataFrame, leads: DataFrame, doc_change: DataFrame,
                     staff_documents: DataFrame, custody: DataFrame) -> DataFrame:
    """What employees who have left still hold, as ``(employee, kind, item)``.

    ``custody`` has the current ``employee`` of each ``asset``. Everything that can be held is listed with its
    holder's login, address or employee name, and meets the leavers in one join.
    """
    left = employees.where(F.col("status") == "Left")
    holders = left.select(F.col("name").alias("employee"), F.explode(F.array_distinct(F.array(
        F.struct(F.lit("login").alias("by"), F.col("user_id").alias("holder")),
        F.struct(F.lit("address").alias("by"), F.col("company_email").alias("holder")),
        F.struct(F.lit("name").alias("by"), F.col("name").alias("holder")),
    ))).alias("h")).select("employee", "h.*").where(is_set("holder"))

    def held(rows: DataFrame, kind: str, holder: str, by: str = "login", item: str = "name") -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), F.lit(by).alias("by"), F.col(holder).alias("holder"), F.col(item).alias("item"))

    todos = staff_documents.where((F.col("kind") == "To-do") & (F.col("status") == "Open"))
    items = [
        held(users.where(F.col("enabled") == 1), "login", "name"),
        held(permissions, "permission", "user"),
        held(leads, "lead", "lead_owner"),
        held(latest_states(doc_change, "opportunity", ["contact_by"]), "opportunity", "contact_by"),
        held(todos, "to-do", "owner"),
        held(todos, "to-do", "owner", "address"),
        held(custody, "asset", "employee", "name", "asset"),
        held(employees.where(F.col("status") != "Left"), "report", "reports_to", "name"),
    ]
    return reduce(DataFrame.unionByName, items).join(holders, ["by", "holder"]).select("employee", "kind", "item").distinct()
