"""Runnable project, digest and table-quality jobs, with DuckDB reference SQL where the result is fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import digests as dg
from ..operators import projects as pj
from ..operators import quality as ql
from ..sources.changelog import latest_states
from ..operators import staff_records as sr
from ..sources.tables import Tables
from . import defaults as D


def _state_cte(alias: str, table: str) -> str:
    return (f"{alias} AS (SELECT * FROM doc_change WHERE table_name = '{table}' "
            f"QUALIFY row_number() OVER (PARTITION BY name ORDER BY seq DESC) = 1)")


def task_progress(spark: SparkSession, folder: str) -> DataFrame:
    return pj.task_progress(Tables(spark, folder).doc_change)


TASK_PROGRESS_SQL = f"""
WITH {_state_cte("st", "project")},
l AS (SELECT name AS project, seq, unnest(lines) AS ln FROM st)
SELECT ln.task_id AS task_id, project, CASE WHEN ln.status = 'Open' THEN 0 ELSE 100 END AS progress
FROM l WHERE ln.task_id IS NOT NULL AND ln.status IN ('Open', 'Closed', 'Completed')
QUALIFY row_number() OVER (PARTITION BY ln.task_id ORDER BY seq DESC, ln.idx DESC) = 1
"""


def unlink_removed_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return pj.unlink_removed_tasks(Tables(spark, folder).doc_change)


UNLINK_REMOVED_TASKS_SQL = """
WITH ev AS (SELECT seq, name, lines FROM doc_change WHERE table_name = 'project'),
cur AS (SELECT name, max(seq) AS s FROM ev GROUP BY name),
listed AS (SELECT name, seq, unnest(lines).task_id AS task_id FROM ev)
SELECT DISTINCT l.name AS project, l.task_id, CAST(NULL AS VARCHAR) AS project_after
FROM listed l JOIN cur c ON c.name = l.name
WHERE l.task_id IS NOT NULL AND l.seq < c.s
  AND NOT EXISTS (SELECT 1 FROM listed x WHERE x.name = l.name AND x.seq = c.s AND x.task_id = l.task_id)
"""


def customer_project_status(spark: SparkSession, folder: str) -> DataFrame:
    return pj.customer_project_status(Tables(spark, folder).doc_change)


CUSTOMER_PROJECT_STATUS_SQL = f"""
WITH {_state_cte("st", "project")}
SELECT party AS customer, CASE WHEN amount = 100 THEN 'Close' ELSE 'Open' END AS customer_status, name AS project
FROM st WHERE party IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY party ORDER BY seq DESC) = 1
"""


def weekly_overdue_tasks(spark: SparkSession, folder: str, as_of=D.AS_OF, project_types=D.BUSINESS_LINE) -> DataFrame:
    t = Tables(spark, folder)
    return pj.weekly_overdue_tasks(t.doc_change, t.app_user, as_of, project_types)


_TYPES = ", ".join(f"'{p}'" for p in D.BUSINESS_LINE)

WEEKLY_OVERDUE_TASKS_SQL = f"""
WITH {_state_cte("st", "project")},
l AS (SELECT name AS project, unnest(lines) AS ln FROM st WHERE kind IN ({_TYPES}))
SELECT project, ln.idx AS line_idx, ln.task_id AS task_id, ln.title AS title, ln.assigned_to AS assigned_to,
       u.full_name AS assignee_name, ln.end_date AS end_date, ln.status AS status
FROM l LEFT JOIN app_user u ON u.name = l.ln.assigned_to
WHERE ln.status IN ('Open', 'Overdue') AND ln.end_date <= DATE '{D.AS_OF}'
"""


def backfill_project_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return pj.backfill_project_tasks(Tables(spark, folder).doc_change)


def sync_project_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return pj.sync_project_tasks(Tables(spark, folder).doc_change)


def project_defaults(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pj.project_defaults(t.doc_change, t.sales_order, t.project_template)


def failed_message_requeue(spark: SparkSession, folder: str) -> DataFrame:
    return dg.failed_message_requeue(Tables(spark, folder).doc_change)


FAILED_MESSAGE_REQUEUE_SQL = f"""
WITH {_state_cte("st", "email_queue")}
SELECT name AS message, event_time AS modified, 'Not Sent' AS new_status
FROM st WHERE status = 'Error' ORDER BY event_time DESC, name LIMIT 1000
"""


def clean_recipient_lists(spark: SparkSession, folder: str, org=D.ORGANISATION) -> DataFrame:
    return dg.clean_recipient_lists(Tables(spark, folder).doc_change, org)


CLEAN_RECIPIENT_LISTS_SQL = f"""
WITH {_state_cte("st", "communication")}
SELECT name AS communication, replace(note, ', {D.ORGANISATION}" <', ' {D.ORGANISATION}" <') AS cleaned,
       coalesce(replace(note, ', {D.ORGANISATION}" <', ' {D.ORGANISATION}" <') <> note, FALSE) AS changed
FROM st
"""


def _todos(t: Tables, as_of) -> DataFrame:
    return sr.todo_feed(sr.due_todos(t.staff_document, t.employee, as_of), t.employee)


def daily_work_items(spark: SparkSession, folder: str, as_of=D.AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return dg.daily_work_items(t.doc_change, t.crm_lead, t.ticket, as_of, _todos(t, as_of))


def daily_work_digest(spark: SparkSession, folder: str, as_of=D.AS_OF, fallback_cc=D.DIGEST_FALLBACK_CC) -> DataFrame:
    t = Tables(spark, folder)
    items = dg.daily_work_items(t.doc_change, t.crm_lead, t.ticket, as_of, _todos(t, as_of))
    return dg.daily_work_digest(items, t.employee, as_of, fallback_cc)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ql.constraint_violations(t.ticket, t.crm_lead, t.sales_order, t.employee, t.app_user, t.erp_customer,
                                    t.tree_node)


CONSTRAINT_VIOLATIONS_SQL = """
WITH t AS (SELECT DISTINCT name, status, subject, employee, assigned_to FROM ticket)
SELECT DISTINCT * FROM (
  SELECT 'ticket' AS table_name, name, 'status_domain' AS rule FROM t
  WHERE status IS NULL OR status NOT IN ('Open', 'Replied', 'Hold', 'Closed', 'Overdue')
  UNION ALL
  SELECT 'ticket', name, 'subject_required' FROM t WHERE subject IS NULL OR trim(subject) = ''
  UNION ALL
  SELECT 'ticket', name, 'employee_link' FROM t
  WHERE coalesce(employee, '') <> '' AND NOT EXISTS (SELECT 1 FROM employee e WHERE e.name = t.employee)
  UNION ALL
  SELECT 'ticket', name, 'assignee_link' FROM t
  WHERE coalesce(assigned_to, '') <> '' AND NOT EXISTS (SELECT 1 FROM app_user u WHERE u.name = t.assigned_to)
  UNION ALL
  SELECT 'crm_lead', name, 'sales_person_link' FROM crm_lead l
  WHERE coalesce(sales_person, '') <> ''
    AND NOT EXISTS (SELECT 1 FROM tree_node n WHERE n.tree = 'sales_person' AND n.name = l.sales_person)
  UNION ALL
  SELECT 'sales_order', name, 'customer_link' FROM sales_order s
  WHERE NOT EXISTS (SELECT 1 FROM erp_customer c WHERE c.name = s.customer)
  UNION ALL
  SELECT 'sales_order', name, 'team_share' FROM sales_order
  WHERE len(sales_team) > 0
    AND coalesce(list_sum(list_transform(sales_team, lambda m: coalesce(m.allocated_percentage, 0))), 0) <> 100
)
"""


def derive_documents(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ql.derive_documents(t.employee, t.erp_customer, t.staff_document, t.doc_change)


def form_rule_audit(spark: SparkSession, folder: str, project_types=D.PROJECT_TYPES) -> DataFrame:
    t = Tables(spark, folder)
    return ql.form_rule_audit(t.role_grant, t.staff_document, t.meeting, t.doc_change, t.project_template, t.employee,
                              t.user_permission, project_types)


_ALLOWED_TYPES = ", ".join(f"'{p}'" for p in D.PROJECT_TYPES)

FORM_RULE_AUDIT_SQL = f"""
WITH {_state_cte("st", "project")},
found AS (
    SELECT 'role_grant' AS table_name, name, 'for_value_required' AS rule FROM role_grant
    WHERE kind = 'restriction' AND coalesce(for_value, '') = '' AND coalesce(allow, '') NOT IN ('Employee', 'User')
    UNION ALL SELECT 'role_grant', name, 'applicable_for_required' FROM role_grant
    WHERE kind = 'restriction' AND coalesce(applicable_for, '') = '' AND apply_to_all_doctypes IS DISTINCT FROM 1
    UNION ALL SELECT 'staff_document', name, 'asset_name_required' FROM staff_document
    WHERE kind = 'Asset Request' AND coalesce(asset_name, '') = ''
    UNION ALL SELECT 'staff_document', name, 'status_allowed' FROM staff_document
    WHERE kind = 'Asset Request' AND status <> '' AND status NOT IN
        ('Applied', 'Approved', 'Rejected', 'Transferred', 'Acknowledged', 'Returned', 'Received', 'Cancelled')
    UNION ALL SELECT 'meeting', name, 'status_allowed' FROM meeting
    WHERE status <> '' AND status NOT IN ('Planned', 'Invitation Sent', 'Completed', 'Cancelled')
    UNION ALL SELECT 'project', name, 'type_allowed' FROM st WHERE kind <> '' AND kind NOT IN ({_ALLOWED_TYPES})
    UNION ALL SELECT DISTINCT 'project', name, 'task_status_allowed' FROM (SELECT name, unnest(lines) AS ln FROM st)
    WHERE ln.status <> '' AND ln.status NOT IN ('Open', 'Working', 'Pending Review', 'Overdue', 'Completed', 'Cancelled')
    UNION ALL SELECT 'employee', name, 'user_id_unique' FROM employee WHERE user_id <> ''
    QUALIFY count(*) OVER (PARTITION BY user_id) > 1
    UNION ALL SELECT 'project_template', name, 'project_type_unique' FROM project_template WHERE project_type <> ''
    QUALIFY count(*) OVER (PARTITION BY project_type) > 1
    UNION ALL SELECT 'user_permission', name, 'permission_unique' FROM user_permission QUALIFY count(*) OVER (
        PARTITION BY "user", allow, for_value, is_default, apply_to_all_doctypes, applicable_for, hide_descendants) > 1)
SELECT * FROM found
"""


def event_digest(spark: SparkSession, folder: str, as_of=D.AS_OF) -> DataFrame:
    """Calendar events of one day per enabled system user, from next-contact dates."""
    t = Tables(spark, folder)
    opportunities = latest_states(t.doc_change, "opportunity", ["contact_by", "contact_date"])
    events = dg.next_contact_events(t.crm_lead, opportunities)
    return dg.event_reminders(events, t.app_user, as_of)


EVENT_DIGEST_SQL = f"""
WITH {_state_cte("opp", "opportunity")},
ev AS (
  SELECT contact_by AS usr, 'Lead' AS reference_type, name AS reference_name,
         'Contact ' || CASE WHEN lead_name <> '' THEN lead_name ELSE name END AS subject, contact_date AS starts_on
  FROM crm_lead WHERE contact_by <> '' AND contact_date IS NOT NULL
  UNION ALL
  SELECT contact_by, 'Opportunity', name, 'Contact ' || name, CAST(contact_date AS TIMESTAMP)
  FROM opp WHERE contact_by <> '' AND contact_date IS NOT NULL
)
SELECT e.usr AS user, u.full_name, reference_type, reference_name, subject, starts_on,
       CASE WHEN strftime(starts_on, '%H:%M:%S') = '00:00:00' THEN 'All Day' ELSE strftime(starts_on, '%I:%M %p') END
         AS label,
       row_number() OVER (PARTITION BY e.usr ORDER BY starts_on, reference_type, reference_name) AS position
FROM ev e JOIN app_user u ON u.name = e.usr AND u.enabled = 1 AND u.user_type = 'System User'
WHERE CAST(starts_on AS DATE) = DATE '{D.AS_OF}'
"""


def mirror_document_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Project and task status mirrors and the employee of employee loan applications."""
    return ql.mirror_document_columns(Tables(spark, folder).doc_change)


MIRROR_DOCUMENT_COLUMNS_SQL = f"""
WITH {_state_cte("prj", "project")},
{_state_cte("loan", "loan_application")},
grid AS (SELECT seq, unnest(lines) AS ln FROM prj)
SELECT 'project' AS table_name, name, 'project_status' AS column_name, status AS value FROM prj
UNION ALL
SELECT 'task', ln.task_id, 'task_status', ln.status FROM grid WHERE ln.task_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ln.task_id ORDER BY seq DESC, ln.idx DESC) = 1
UNION ALL
SELECT 'loan_application', name, 'employee', party FROM loan WHERE kind = 'Employee'
"""


def expand_project_templates(spark: SparkSession, folder: str, as_of=D.AS_OF) -> DataFrame:
    """Tasks for projects that have a template and no tasks yet."""
    t = Tables(spark, folder)
    return pj.expand_project_templates(t.doc_change, t.project_template, as_of)


EXPAND_PROJECT_TEMPLATES_SQL = f"""
WITH {_state_cte('p', 'project')},
task AS (SELECT name, project_type, unnest(tasks) AS t FROM project_template)
SELECT p.name AS project, task.name AS template, t.idx, t.subject, 'Open' AS status,
       coalesce(p.doc_date, DATE '{D.AS_OF}') + coalesce(t.start, 0) AS exp_start_date,
       coalesce(p.doc_date, DATE '{D.AS_OF}') + coalesce(t.start, 0) + coalesce(t.duration, 0) AS exp_end_date,
       t.description, t.task_weight, t.assign_to AS assigned_to, coalesce(nullif(p.kind, ''), task.project_type) AS project_type
FROM p JOIN task ON task.name = p.link_name
WHERE p.link_name <> '' AND len(list_filter(coalesce(p.lines, []), lambda ln: ln.task_id IS NOT NULL)) = 0
"""
