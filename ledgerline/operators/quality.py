"""Table quality: form rules as an audit, drafts derived from source documents, mirrored columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_set
from ..functions.field_mapping import Mapping, map_fields
from ..functions.form_rules import Allowed, Required, Unique, broken_rules
from ..functions.links import Fetch, fetch_links
from ..sources.changelog import latest_states
from .helpdesk import TICKET_STATUSES, distinct_tickets


def _broken_rules(rows: DataFrame, table: str, rules: dict[str, F.Column]) -> DataFrame:
    broken = F.array_compact(F.array(*[F.when(is_broken, F.lit(rule)) for rule, is_broken in rules.items()]))
    return rows.select(F.lit(table).alias("table_name"), "name", F.explode(broken).alias("rule"))


def constraint_violations(tickets: DataFrame, leads: DataFrame, sales_orders: DataFrame, employees: DataFrame,
                          users: DataFrame, customers: DataFrame, tree_nodes: DataFrame) -> DataFrame:
    """One row per broken form rule: ``(table_name, name, rule)``.

    Each table is read once: its rows look up the keys they link to, then
    list the rules that they break. ``''`` counts as unset.
    """
    def known(keys: DataFrame, column: str) -> DataFrame:
        return keys.select(F.col("name").alias(column), F.lit(True).alias(f"{column}_known"))

    t = distinct_tickets(tickets.select("name", "status", "subject", "employee", "assigned_to"))
    t = t.join(known(employees, "employee"), "employee", "left").join(known(users, "assigned_to"), "assigned_to", "left")
    sales_persons = tree_nodes.where(F.col("tree") == "sales_person")
    share = F.aggregate(
        "sales_team", F.lit(0).cast("decimal(38,6)"),
        lambda acc, m: acc + F.coalesce(m["allocated_percentage"], F.lit(0)).cast("decimal(38,6)"),
    )
    return _broken_rules(t, "ticket", {
        "status_domain": ~F.coalesce(F.col("status").isin(*TICKET_STATUSES), F.lit(False)),
        "subject_required": F.col("subject").isNull() | (F.trim("subject") == ""),
        "employee_link": is_set("employee") & F.col("employee_known").isNull(),
        "assignee_link": is_set("assigned_to") & F.col("assigned_to_known").isNull(),
    }).unionByName(_broken_rules(leads.join(known(sales_persons, "sales_person"), "sales_person", "left"), "crm_lead", {
        "sales_person_link": is_set("sales_person") & F.col("sales_person_known").isNull(),
    })).unionByName(_broken_rules(sales_orders.join(known(customers, "customer"), "customer", "left"), "sales_order", {
        "customer_link": F.col("customer_known").isNull(),
        "team_share": (F.size("sales_team") > 0) & (share != 100),
    }))


#: Fields of the document types that are drafted from others.
DRAFT_FIELDS = {
    "exit_form": ("employee", "employee_name", "company", "department", "designation", "reports_to", "date_of_joining", "status"),
    "visa_process": ("employee", "employee_name", "company", "department", "designation", "date_of_birth", "status"),
    "activity": ("customer", "customer_name", "customer_group", "territory", "date", "status"),
    "asset_handover": ("date", "status", "employee", "employee_name", "reports_to", "department", "designation", "asset_name",
                       "asset_number", "details", "asset_request_ref"),
    "asset_return": ("date", "status", "employee", "employee_name", "reports_to", "department", "designation", "asset_name",
                     "asset_number", "details", "asset_handover_ref"),
}
DRAFT_MAPPINGS = (
    Mapping("employee", "exit_form", {"name": "employee"}, frozenset({"status"})),
    Mapping("employee", "visa_process", {"name": "employee"}, frozenset({"status"})),
    Mapping("erp_customer", "activity", {"name": "customer"}),
    Mapping("asset_request", "asset_handover", {"name": "asset_request_ref", "request_date": "date"}, frozenset({"status"})),
    Mapping("asset_handover", "asset_return", {"name": "asset_handover_ref"}, frozenset({"status"})),
)
#: What documents that name an employee show of them.
EMPLOYEE_LINKS = [Fetch(c, "employee", "employee", c) for c in ("employee_name", "department", "designation", "reports_to")]


def derive_documents(employees: DataFrame, customers: DataFrame, staff_documents: DataFrame, doc_change: DataFrame) -> DataFrame:
    """Draft documents copied from source documents by same-named fields, as ``DRAFT_MAPPINGS`` declares.

    * exit form from each employee who has Left, visa process from each Active one;
    * activity from each enabled customer;
    * asset handover from each Approved asset request;
    * asset return from each submitted, Acknowledged asset handover.

    One long table: ``target_table, source_table, source_name`` and the fields of all targets;
    those that a target doesn't have, or that its source can't fill, are NULL.
    """
    people = {"employee": employees}
    requests = staff_documents.where((F.col("kind") == "Asset Request") & (F.col("status") == "Approved")).select(
        "name", "request_date", "status", "employee", "asset_name", "asset_number", "details")
    handovers = latest_states(doc_change, "asset_handover", ["docstatus", "status", "party", "link_name", "doc_date"]).where(
        (F.col("docstatus") == 1) & (F.col("status") == "Acknowledged")).select(
        "name", "status", F.col("party").alias("employee"), F.col("link_name").alias("asset_number"), F.col("doc_date").alias("date"))
    documents = {
        "exit_form": employees.where(F.col("status") == "Left"),
        "visa_process": employees.where(F.col("status") == "Active"),
        "activity": customers.where(F.col("disabled") == 0),
        "asset_handover": fetch_links(requests, EMPLOYEE_LINKS, people),
        "asset_return": fetch_links(handovers, EMPLOYEE_LINKS, people),
    }
    drafts = [map_fields(documents[m.target], m, DRAFT_FIELDS[m.target]) for m in DRAFT_MAPPINGS]
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), drafts)


PERMISSION_COLUMNS = ("user", "allow", "for_value", "is_default", "apply_to_all_doctypes", "applicable_for", "hide_descendants")
#: Values that the forms of these documents offer.
REQUEST_STATUSES = ("Applied", "Approved", "Rejected", "Transferred", "Acknowledged", "Returned", "Received", "Cancelled")
MEETING_STATUSES = ("Planned", "Invitation Sent", "Completed", "Cancelled")
TASK_STATUSES = ("Open", "Working", "Pending Review", "Overdue", "Completed", "Cancelled")
FORM_RULES = {
    "role_grant": [Required("for_value_required", "for_value", "coalesce(allow, '') not in ('Employee', 'User')"),
                   Required("applicable_for_required", "applicable_for", "coalesce(apply_to_all_doctypes, 0) <> 1")],
    "staff_document": [Required("asset_name_required", "asset_name"), Allowed("status_allowed", "status", REQUEST_STATUSES)],
    "meeting": [Allowed("status_allowed", "status", MEETING_STATUSES)],
    "employee": [Unique("user_id_unique", ("user_id",))],
    "project_template": [Unique("project_type_unique", ("project_type",))],
    "user_permission": [Unique("permission_unique", PERMISSION_COLUMNS)],
}


def form_rule_audit(role_grants: DataFrame, staff_documents: DataFrame, meetings: DataFrame, doc_change: DataFrame,
                    templates: DataFrame, employees: DataFrame, permissions: DataFrame, project_types) -> DataFrame:
    """Rows that break the form rules of their document type: ``(table_name, name, rule)``.

    Projects may have one of ``project_types`` and are judged by their current state.
    """
    projects = latest_states(doc_change, "project", ["kind", "lines"]).select("name", "kind", F.col("lines.status").alias("task_status"))
    tables = {
        "role_grant": role_grants.where(F.col("kind") == "restriction"),
        "staff_document": staff_documents.where(F.col("kind") == "Asset Request"),
        "meeting": meetings, "employee": employees, "project_template": templates, "user_permission": permissions,
        "project": projects,
    }
    rules = FORM_RULES | {"project": [Allowed("type_allowed", "kind", tuple(project_types)), Allowed("task_status_allowed", "task_status", TASK_STATUSES)]}
    return reduce(DataFrame.unionByName, (broken_rules(tables[name], name, own) for name, own in rules.items()))


def mirror_document_columns(doc_change: DataFrame) -> DataFrame:
    """Columns that documents copy from their own fields on save, as ``(table_name, name, column_name, value)``.

    A project's current status goes to ``project_status``; each task named
    in a current project grid takes that grid line's status as
    ``task_status`` (the latest grid wins when two name it); a loan
    application whose applicant type is Employee copies the applicant to
    ``employee``. Each is one aggregation per document over the change log.
    """
    projects = latest_states(doc_change, "project", ["status", "lines"])
    project_rows = projects.select(
        F.lit("project").alias("table_name"), "name", F.lit("project_status").alias("column_name"),
        F.col("status").alias("value"),
    )
    lines = projects.select("state_seq", F.explode("lines").alias("ln")).where(F.col("ln.task_id").isNotNull())
    task_rows = lines.groupBy(F.col("ln.task_id").alias("name")).agg(
        F.max_by(F.col("ln.status"), F.struct("state_seq", F.col("ln.idx"))).alias("value")
    ).select(F.lit("task").alias("table_name"), "name", F.lit("task_status").alias("column_name"), "value")
    loans = latest_states(doc_change, "loan_application", ["kind", "party"]).where(F.col("kind") == "Employee")
    loan_rows = loans.select(
        F.lit("loan_application").alias("table_name"), "name", F.lit("employee").alias("column_name"),
        F.col("party").alias("value"),
    )
    return project_rows.unionByName(task_rows).unionByName(loan_rows)
