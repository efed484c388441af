"""Runnable jobs over staff records, handovers and meetings, with DuckDB reference SQL where the result is fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import handover as ho
from ..operators import changes as ch
from ..operators import meetings as mt
from ..operators import staff_records as sr
from ..sources.changelog import latest_states
from ..sources.tables import Tables
from . import defaults as D


def due_todos(spark: SparkSession, folder: str, as_of=D.AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return sr.due_todos(t.staff_document, t.employee, as_of).orderBy("owner", "due_date")


DUE_TODOS_SQL = f"""
SELECT name AS todo, owner, task_name, due_date, assign_to FROM staff_document
WHERE kind = 'To-do' AND status = 'Open' AND due_date <= DATE '{D.AS_OF}' AND task_name <> '' AND owner <> ''
  AND owner IN (SELECT company_email FROM employee WHERE company_email IS NOT NULL)
"""


def asset_handover_drafts(spark: SparkSession, folder: str, status: str = "Approved") -> DataFrame:
    t = Tables(spark, folder)
    return sr.asset_handover_drafts(t.staff_document, t.employee, status)


ASSET_HANDOVER_DRAFTS_SQL = """
SELECT r.name AS asset_request_ref, r.request_date AS date, r.employee, e.employee_name, e.department, e.designation,
       e.reports_to, m.employee_name AS manager_name, r.asset_name, r.asset_number, r.details
FROM staff_document r LEFT JOIN employee e ON e.name = r.employee LEFT JOIN employee m ON m.name = e.reports_to
WHERE r.kind = 'Asset Request' AND r.status = 'Approved'
"""


def ticket_raisers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sr.ticket_raisers(t.ticket, t.doc_change)


TICKET_RAISERS_SQL = """
SELECT t.name AS ticket, coalesce(nullif(t.raised_by, ''), s.actor) AS raised_by,
       coalesce(t.raised_by, '') = '' AND s.actor IS NOT NULL AS filled
FROM (SELECT DISTINCT name, desk, raised_by FROM ticket WHERE desk IN ('hr', 'admin')) t
LEFT JOIN (SELECT name, table_name, arg_min(actor, seq) AS actor FROM doc_change WHERE action = 'save' GROUP BY ALL) s
  ON s.name = t.name AND s.table_name = t.desk || '_issue'
"""


def _handover_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, ...]:
    t = Tables(spark, folder)
    opportunities = latest_states(t.doc_change, "opportunity", ["contact_by"]).select("name", "contact_by")
    return ho.handovers_of(t.staff_document), t.crm_lead, opportunities, t.app_user, t.user_permission


def ownership_handover(spark: SparkSession, folder: str) -> DataFrame:
    """What the submitted handovers change."""
    return ho.ownership_handover(spark, *_handover_inputs(spark, folder))


def ownership_handover_reversal(spark: SparkSession, folder: str) -> DataFrame:
    """What the cancelled handovers move back."""
    return ho.ownership_handover_reversal(spark, *_handover_inputs(spark, folder))


def meeting_invitations(spark: SparkSession, folder: str) -> DataFrame:
    return mt.meeting_invitations(Tables(spark, folder).meeting)


def meeting_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return mt.meeting_minutes(Tables(spark, folder).meeting)


def enrich_staff_links(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sr.enrich_staff_links(t.staff_document, t.doc_change, t.meeting, t.employee)


ENRICH_STAFF_LINKS_SQL = """
WITH named AS (
    SELECT 'asset_request' AS table_name, name, employee FROM staff_document WHERE kind = 'Asset Request'
    UNION SELECT table_name, name, party FROM (
        SELECT * FROM doc_change WHERE table_name IN ('asset_handover', 'asset_return')
        QUALIFY row_number() OVER (PARTITION BY table_name, name ORDER BY seq DESC) = 1)
    UNION SELECT 'meeting', name, unnest(company_attendees).employee FROM meeting)
SELECT n.table_name, n.name, n.employee, e.employee_name, e.department, e.designation, e.reports_to, m.employee_name AS manager_name
FROM named n LEFT JOIN employee e ON e.name = n.employee LEFT JOIN employee m ON m.name = e.reports_to
WHERE n.employee <> ''
"""


def offboarding_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sr.offboarding_gaps(t.employee, t.app_user, t.user_permission, t.crm_lead, t.doc_change, t.staff_document,
                               ch.asset_custody(t.doc_change))


OFFBOARDING_GAPS_SQL = """
WITH l AS (SELECT * FROM employee WHERE status = 'Left'),
opportunity AS (SELECT name, contact_by FROM doc_change WHERE table_name = 'opportunity'
                QUALIFY row_number() OVER (PARTITION BY name ORDER BY seq DESC) = 1),
custody AS (
    SELECT link_name AS asset, CASE WHEN table_name = 'asset_handover' THEN party END AS employee FROM doc_change
    WHERE action = 'submit' AND link_name IS NOT NULL AND (table_name = 'asset_handover' AND status = 'Acknowledged'
        OR table_name = 'asset_return' AND status = 'Received')
    QUALIFY row_number() OVER (PARTITION BY link_name ORDER BY seq DESC) = 1)
SELECT l.name AS employee, 'login' AS kind, u.name AS item FROM l JOIN app_user u ON u.name = l.user_id AND u.enabled = 1 WHERE l.user_id <> ''
UNION SELECT l.name, 'permission', p.name FROM l JOIN user_permission p ON p."user" = l.user_id WHERE l.user_id <> ''
UNION SELECT l.name, 'lead', c.name FROM l JOIN crm_lead c ON c.lead_owner = l.user_id WHERE l.user_id <> ''
UNION SELECT l.name, 'opportunity', o.name FROM l JOIN opportunity o ON o.contact_by = l.user_id WHERE l.user_id <> ''
UNION SELECT l.name, 'to-do', s.name FROM l JOIN staff_document s ON s.kind = 'To-do' AND s.status = 'Open' AND s.owner <> ''
    AND (s.owner = l.user_id OR s.owner = l.company_email)
UNION SELECT l.name, 'asset', a.asset FROM l JOIN custody a ON a.employee = l.name
UNION SELECT l.name, 'report', e.name FROM l JOIN employee e ON e.reports_to = l.name AND e.status <> 'Left'
"""
