"""Runnable helpdesk jobs over a table folder, with DuckDB reference SQL.

Each ``*_SQL`` constant states the same result independently (in another
shape: correlated subqueries, recursive steps) over views named after the
tables, and ``tests/`` compares the job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import helpdesk as hd
from ..sources.tables import Tables
from . import defaults as D


def ticket_sla_report(spark: SparkSession, folder: str, from_date=D.REPORT_FROM, to_date=D.REPORT_TO,
                      engineer_group=None) -> DataFrame:
    return hd.ticket_sla(Tables(spark, folder).ticket, from_date, to_date, engineer_group)


TICKET_SLA_REPORT_SQL = f"""
WITH sel AS (
  SELECT DISTINCT name, engineer_group, expected_end_date, CAST(resolution_date AS DATE) AS resolved
  FROM ticket
  WHERE desk = 'support' AND status = 'Closed' AND coalesce(engineer_group, '') <> ''
    AND CAST(resolution_date AS DATE) BETWEEN DATE '{D.REPORT_FROM}' AND DATE '{D.REPORT_TO}'
), rows AS (
  SELECT engineer_group, FALSE AS is_total,
         (SELECT count(*) FROM sel s WHERE s.engineer_group = g.engineer_group) AS worked,
         (SELECT count(*) FROM sel s WHERE s.engineer_group = g.engineer_group
                                     AND s.expected_end_date > s.resolved) AS within_sla,
         (SELECT count(*) FROM sel s WHERE s.engineer_group = g.engineer_group
                                     AND s.expected_end_date <= s.resolved) AS violated_sla
  FROM (SELECT DISTINCT engineer_group FROM sel) g
  UNION ALL
  SELECT NULL, TRUE, (SELECT count(*) FROM sel),
         (SELECT count(*) FROM sel WHERE expected_end_date > resolved),
         (SELECT count(*) FROM sel WHERE expected_end_date <= resolved)
)
SELECT engineer_group, is_total, CAST(worked AS BIGINT) AS worked, CAST(within_sla AS BIGINT) AS within_sla,
       CAST(violated_sla AS BIGINT) AS violated_sla,
       CASE WHEN worked > 0 THEN CAST((20000 * within_sla + worked) // (2 * worked) AS DOUBLE) / 100 END AS pct_within,
       CASE WHEN worked > 0 THEN CAST((20000 * violated_sla + worked) // (2 * worked) AS DOUBLE) / 100 END AS pct_violated
FROM rows
"""


def hr_ticket_sla_report(spark: SparkSession, folder: str, from_date=D.REPORT_FROM, to_date=D.REPORT_TO,
                         user=None) -> DataFrame:
    t = Tables(spark, folder)
    return hd.hr_sla(t.ticket, t.app_user, from_date, to_date, user)


HR_TICKET_SLA_REPORT_SQL = f"""
WITH sel AS (
  SELECT DISTINCT name, assigned_to, CAST(resolution_date AS DATE) AS resolved,
         CASE WHEN regexp_full_match(trim(due_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(trim(due_date) AS DATE) END AS due
  FROM ticket
  WHERE desk = 'hr' AND status = 'Closed' AND coalesce(assigned_to, '') <> ''
    AND CAST(resolution_date AS DATE) BETWEEN DATE '{D.REPORT_FROM}' AND DATE '{D.REPORT_TO}'
), rows AS (
  SELECT assigned_to AS user_id, FALSE AS is_total, count(*) AS worked,
         count(*) FILTER (WHERE due > resolved) AS within_sla,
         count(*) FILTER (WHERE due <= resolved) AS violated_sla
  FROM sel GROUP BY assigned_to
  UNION ALL
  SELECT NULL, TRUE, count(*), count(*) FILTER (WHERE due > resolved), count(*) FILTER (WHERE due <= resolved)
  FROM sel
)
SELECT r.user_id, u.full_name AS user_name, r.is_total, CAST(worked AS BIGINT) AS worked,
       CAST(within_sla AS BIGINT) AS within_sla, CAST(violated_sla AS BIGINT) AS violated_sla,
       CASE WHEN worked > 0 THEN CAST((20000 * within_sla + worked) // (2 * worked) AS DOUBLE) / 100 END AS pct_within,
       CASE WHEN worked > 0 THEN CAST((20000 * violated_sla + worked) // (2 * worked) AS DOUBLE) / 100 END AS pct_violated
FROM rows r LEFT JOIN app_user u ON u.name = r.user_id
"""


def support_due_dates(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return hd.support_due_dates(t.ticket, t.holiday)


# Walks forward one calendar day at a time (a recursive CTE), counting working
# days, instead of using working-day ordinals.
_DUE_DATE_WALK_SQL = """
WITH RECURSIVE t AS (
  SELECT DISTINCT name, company, opening_date, {n} AS n, {secs} AS secs
  FROM (
    SELECT *, EXISTS (SELECT 1 FROM holiday h WHERE h.company = x.company AND h.holiday_date = x.opening_date) AS hol,
           CASE WHEN regexp_full_match(opening_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN
             CAST(substr(opening_time, 1, 2) AS INT) * 3600 + CAST(substr(opening_time, 4, 2) AS INT) * 60
             + CAST(substr(opening_time, 7, 2) AS INT) END AS raw_secs
    FROM ticket x WHERE {where}
  ) y
), walk(name, company, day, remaining) AS (
  SELECT name, company, opening_date, n FROM t
  UNION ALL
  SELECT w.name, w.company, CAST(w.day + INTERVAL 1 DAY AS DATE),
         w.remaining - CASE WHEN {weekend}
                              OR EXISTS (SELECT 1 FROM holiday h WHERE h.company = w.company
                                         AND h.holiday_date = CAST(w.day + INTERVAL 1 DAY AS DATE))
                            THEN 0 ELSE 1 END
  FROM walk w WHERE w.remaining > 0
)
SELECT t.name AS ticket,
       (SELECT min(day) FROM walk w WHERE w.name = t.name AND w.remaining = 0) AS due_date,
       printf('%02d:%02d:%02d', ((t.secs % 86400 + 86400) % 86400) // 3600,
              (((t.secs % 86400 + 86400) % 86400) % 3600) // 60, ((t.secs % 86400 + 86400) % 86400) % 60) AS closing_time
FROM t
"""

SUPPORT_DUE_DATES_SQL = _DUE_DATE_WALK_SQL.format(
    where="desk = 'support' AND coalesce(engineer_group, '') <> ''",
    n="""CASE WHEN issue_level = 'Remote Support Team' THEN
            (CASE WHEN hol OR dayofweek(opening_date) = 6 THEN 1 ELSE 0 END)
            + (CASE WHEN (CASE WHEN hol THEN 28800 ELSE raw_secs END) >= 61200 THEN 1 ELSE 0 END)
          WHEN issue_level = 'Level 1' THEN 3 ELSE 2 END""",
    secs="""CASE WHEN issue_level = 'Remote Support Team' THEN
            (CASE WHEN (CASE WHEN hol THEN 28800 ELSE raw_secs END) >= 61200
                  THEN (CASE WHEN hol THEN 28800 ELSE raw_secs END) - 28800
                  ELSE (CASE WHEN hol THEN 28800 ELSE raw_secs END) + 14400 END)
          ELSE raw_secs END""",
    weekend="dayofweek(CAST(w.day + INTERVAL 1 DAY AS DATE)) IN (0, 6)",
)


def hr_due_dates(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return hd.hr_due_dates(t.ticket, t.holiday)


HR_DUE_DATES_SQL = _DUE_DATE_WALK_SQL.format(
    where="desk = 'hr'",
    n="""(CASE WHEN hol OR dayofweek(opening_date) = 6 THEN 1 ELSE 0 END)
          + (CASE WHEN (CASE WHEN hol THEN 28800 ELSE raw_secs END) >= 64800 THEN 3 ELSE 2 END)""",
    secs="""CASE WHEN (CASE WHEN hol THEN 28800 ELSE raw_secs END) >= 64800
                 THEN (CASE WHEN hol THEN 28800 ELSE raw_secs END) - 32400
                 ELSE (CASE WHEN hol THEN 28800 ELSE raw_secs END) + 18000 END""",
    weekend="dayofweek(CAST(w.day + INTERVAL 1 DAY AS DATE)) = 6",
)


def overdue_ticket_sweep(spark: SparkSession, folder: str, as_of=D.AS_OF) -> DataFrame:
    return hd.overdue_tickets(Tables(spark, folder).ticket, as_of)


OVERDUE_TICKET_SWEEP_SQL = f"""
SELECT DISTINCT name AS ticket, desk, TRY_CAST(trim(due_date) AS DATE) AS due_date, 'Overdue' AS new_status
FROM ticket
WHERE desk IN ('hr', 'admin') AND status = 'Open'
  AND regexp_full_match(trim(due_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND TRY_CAST(trim(due_date) AS DATE) < DATE '{D.AS_OF}'
"""


def ticket_resolution_stamps(spark: SparkSession, folder: str) -> DataFrame:
    return hd.ticket_resolution_stamps(Tables(spark, folder).doc_change)


TICKET_RESOLUTION_STAMPS_SQL = """
WITH ev AS (
  SELECT DISTINCT seq, name, status, event_time FROM doc_change WHERE table_name IN ('hr_issue', 'admin_issue')
), marked AS (
  SELECT e.*,
    CASE WHEN status = 'Closed' AND coalesce((SELECT p.status FROM ev p WHERE p.name = e.name AND p.seq < e.seq
                                              ORDER BY p.seq DESC LIMIT 1), '') <> 'Closed' THEN 1
         WHEN status = 'Open' THEN 2 END AS mark
  FROM ev e
)
SELECT m.seq, m.name AS ticket, m.status,
  (SELECT CASE WHEN l.mark = 1 THEN l.event_time END FROM marked l
   WHERE l.name = m.name AND l.seq <= m.seq AND l.mark IS NOT NULL ORDER BY l.seq DESC LIMIT 1) AS resolution_date
FROM marked m
"""


def hold_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return hd.hold_violations(t.doc_change, t.app_user)


HOLD_VIOLATIONS_SQL = """
SELECT DISTINCT e.seq, e.table_name, e.name, e.actor, 'hold_not_allowed' AS rule
FROM doc_change e
WHERE e.table_name IN ('hr_issue', 'admin_issue') AND e.action = 'save' AND e.status = 'Hold'
  AND EXISTS (SELECT 1 FROM app_user u WHERE u.name = e.actor AND (
      list_contains(u.roles, 'Support Team – IT Outsourcing, Part Time')
      OR list_contains(u.roles, 'Support Team – Annual Maintenance Contract')
      OR list_contains(u.roles, 'Project User – IT Infrastructure')))
"""


def ticket_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return hd.ticket_ingest(Tables(spark, folder).ticket).select(
        "name", "desk", "status", "due_date_parsed", "problem"
    )


TICKET_INGEST_SQL = """
WITH t AS (SELECT DISTINCT name, desk, status, subject, due_date, opening_time FROM ticket)
SELECT name, desk, status,
  CASE WHEN regexp_full_match(trim(due_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(due_date) AS DATE) END
    AS due_date_parsed,
  CASE WHEN status IS NULL OR status NOT IN ('Open', 'Replied', 'Hold', 'Closed', 'Overdue') THEN 'status'
       WHEN subject IS NULL OR trim(subject) = '' THEN 'subject'
       WHEN coalesce(trim(due_date), '') <> '' AND (NOT regexp_full_match(trim(due_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            OR TRY_CAST(trim(due_date) AS DATE) IS NULL) THEN 'due_date'
       WHEN NOT coalesce(regexp_full_match(opening_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), FALSE)
            THEN 'opening_time'
  END AS problem
FROM t
"""


def enrich_ticket_employees(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return hd.enrich_ticket_employees(t.ticket, t.employee)


ENRICH_TICKET_EMPLOYEES_SQL = """
SELECT DISTINCT t.name AS ticket, t.employee, e.employee_name, e.department, e.designation,
       e.reports_to AS reporting_manager,
       (SELECT m.employee_name FROM employee m WHERE m.name = e.reports_to) AS manager_name
FROM ticket t LEFT JOIN employee e ON e.name = t.employee
WHERE t.desk IN ('hr', 'admin')
"""


def mirror_status_columns(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return hd.mirror_status_columns(t.ticket, t.sales_order)


MIRROR_STATUS_COLUMNS_SQL = """
SELECT DISTINCT 'ticket' AS table_name, name, status AS mirrored_status FROM ticket
UNION ALL
SELECT 'sales_order', name, status FROM sales_order
"""


def ticket_backlog(spark: SparkSession, folder: str, as_of=D.AS_OF) -> DataFrame:
    return hd.ticket_backlog(Tables(spark, folder).ticket, as_of)


TICKET_BACKLOG_SQL = f"""
WITH t AS (
    SELECT DISTINCT ON (name) name, desk, nullif(engineer_group, '') AS engineer_group, opening_date, resolution_date,
           lower(trim(status)) = 'closed' AS is_closed
    FROM ticket WHERE opening_date <= DATE '{D.AS_OF}'),
k AS (SELECT *, CASE WHEN is_closed THEN greatest(CAST(resolution_date AS DATE), opening_date) END AS closed_on
      FROM t WHERE NOT is_closed OR resolution_date IS NOT NULL),
d AS (SELECT desk, engineer_group, CAST(unnest(generate_series(min(opening_date), DATE '{D.AS_OF}', INTERVAL 1 DAY)) AS DATE) AS day
      FROM k GROUP BY desk, engineer_group)
SELECT d.desk, d.engineer_group, d.day, count(*) FILTER (k.opening_date = d.day) AS opened, count(*) FILTER (k.closed_on = d.day) AS closed,
       count(*) FILTER (k.opening_date <= d.day AND (k.closed_on IS NULL OR k.closed_on > d.day)) AS open_at_end
FROM d JOIN k ON k.desk = d.desk AND k.engineer_group IS NOT DISTINCT FROM d.engineer_group GROUP BY 1, 2, 3
"""
