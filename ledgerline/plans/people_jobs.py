"""Runnable people and access jobs, with DuckDB reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import access
from ..operators import workforce as wf
from ..sources.tables import Tables
from . import defaults as D

_DAY = f"DATE '{D.AS_OF}'"
_ACTIVE = "FROM employee WHERE status = 'Active'"


def employee_birthdays(spark: SparkSession, folder: str, as_of=D.AS_OF) -> DataFrame:
    return wf.employee_birthdays(Tables(spark, folder).employee, as_of)


EMPLOYEE_BIRTHDAYS_SQL = f"""
SELECT name AS employee, employee_name, company_email, date_of_birth {_ACTIVE}
  AND strftime(date_of_birth, '%m-%d') = strftime({_DAY}, '%m-%d')
"""


def work_anniversaries(spark: SparkSession, folder: str, as_of=D.AS_OF) -> DataFrame:
    return wf.work_anniversaries(Tables(spark, folder).employee, as_of)


WORK_ANNIVERSARIES_SQL = f"""
SELECT name AS employee, employee_name, CAST(year({_DAY}) - year(date_of_joining) AS INT) AS years {_ACTIVE}
  AND strftime(date_of_joining, '%m-%d') = strftime({_DAY}, '%m-%d') AND date_of_joining <= {_DAY}
"""


def review_todos(spark: SparkSession, folder: str, as_of=D.AS_OF) -> DataFrame:
    return wf.review_todos(Tables(spark, folder).employee, as_of)


REVIEW_TODOS_SQL = f"""
SELECT name AS employee, company_email AS owner, CAST({_DAY} + INTERVAL 7 DAY AS DATE) AS date, 'Open' AS status
{_ACTIVE} AND date_of_joining = CAST({_DAY} - INTERVAL 181 DAY AS DATE) AND coalesce(company_email, '') <> ''
"""


def probation_leave(spark: SparkSession, folder: str, as_of=D.AS_OF) -> DataFrame:
    return wf.probation_leave(Tables(spark, folder).employee, as_of)


PROBATION_LEAVE_SQL = f"""
SELECT name AS employee, 'Flexible Leave' AS leave_type, {_DAY} AS from_date,
       make_date(year({_DAY}), 12, 31) AS to_date,
       CAST(CASE WHEN year(date_of_joining) < year({_DAY}) THEN 12 ELSE 12 - month(date_of_joining) END AS DOUBLE)
         AS new_leaves_allocated,
       0 AS carry_forward
{_ACTIVE} AND probation_end_date = {_DAY}
"""


def first_year_leave(spark: SparkSession, folder: str, as_of=D.AS_OF) -> DataFrame:
    return wf.first_year_leave(Tables(spark, folder).employee, as_of)


FIRST_YEAR_LEAVE_SQL = f"""
SELECT name AS employee, 'Annual Leave' AS leave_type, {_DAY} AS from_date,
       CAST({_DAY} + INTERVAL 2 MONTH - INTERVAL 1 DAY AS DATE) AS to_date, 30.0 AS new_leaves_allocated,
       0 AS carry_forward
{_ACTIVE} AND CAST(date_of_joining + INTERVAL 1 YEAR AS DATE) = {_DAY}
"""


def monthly_leave(spark: SparkSession, folder: str, as_of=D.AS_OF) -> DataFrame:
    return wf.monthly_leave(Tables(spark, folder).employee, as_of)


MONTHLY_LEAVE_SQL = f"""
SELECT name AS employee, 'Flexible Leave' AS leave_type, {_DAY} AS from_date,
       CAST({_DAY} + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS to_date, 1.0 AS new_leaves_allocated,
       0 AS carry_forward
{_ACTIVE} AND probation_end_date <= {_DAY}
"""


def yearly_leave(spark: SparkSession, folder: str, as_of=D.AS_OF, head_office_branch=D.HEAD_OFFICE_BRANCH) -> DataFrame:
    return wf.yearly_leave(Tables(spark, folder).employee, as_of, head_office_branch)


YEARLY_LEAVE_SQL = f"""
WITH e AS (SELECT * {_ACTIVE} AND probation_end_date <= {_DAY}),
g AS (SELECT name, 'Flexible Leave' AS leave_type, 12.0 AS d FROM e
      UNION ALL
      SELECT name, 'Annual Leave', 30.0 FROM e WHERE branch = '{D.HEAD_OFFICE_BRANCH}')
SELECT name AS employee, leave_type, {_DAY} AS from_date,
       CAST({_DAY} + INTERVAL 11 MONTH + INTERVAL 30 DAY AS DATE) AS to_date, d AS new_leaves_allocated,
       0 AS carry_forward
FROM g
"""


def loan_cap_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return wf.loan_cap_violations(t.doc_change, t.employee)


LOAN_CAP_VIOLATIONS_SQL = """
WITH st AS (SELECT * FROM doc_change WHERE table_name = 'loan_application'
            QUALIFY row_number() OVER (PARTITION BY name ORDER BY seq DESC) = 1),
j AS (SELECT st.name AS loan, st.party AS employee, st.amount AS loan_amount, e.base_salary, e.name AS found
      FROM st LEFT JOIN employee e ON e.name = st.party)
SELECT loan, employee, loan_amount, base_salary,
       CASE WHEN found IS NULL OR base_salary IS NULL THEN 'missing_salary' ELSE 'over_cap' END AS rule
FROM j
WHERE found IS NULL OR base_salary IS NULL OR loan_amount > base_salary / 2
"""


def apply_role_restrictions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return access.apply_role_restrictions(t.role_grant, t.app_user, t.employee)


_PERMISSION_SQL = """
WITH holders AS (SELECT DISTINCT u.name AS usr, unnest(u.roles) AS role FROM app_user u WHERE {where}),
g AS (SELECT * FROM role_grant WHERE kind = 'restriction'),
p AS (
  SELECT h.usr AS "user", g.allow,
         CASE WHEN g.allow = 'Employee' THEN e.name WHEN g.allow = 'User' THEN h.usr ELSE g.for_value END AS for_value,
         g.is_default, g.apply_to_all_doctypes, g.applicable_for, g.hide_descendants
  FROM holders h JOIN g ON g.role = h.role
  LEFT JOIN employee e ON g.allow = 'Employee' AND e.user_id = h.usr
  WHERE g.allow IS DISTINCT FROM 'Employee' OR e.name IS NOT NULL
)
SELECT DISTINCT * FROM p {post}
"""

APPLY_ROLE_RESTRICTIONS_SQL = _PERMISSION_SQL.format(
    where="u.enabled = 1 AND u.name NOT IN ('Administrator', 'Guest')", post=""
)


def rebuild_user_permissions(spark: SparkSession, folder: str, hr_roles=D.HR_ROLES) -> DataFrame:
    t = Tables(spark, folder)
    return access.rebuild_user_permissions(t.app_user, t.role_grant, t.employee, hr_roles)


REBUILD_USER_PERMISSIONS_SQL = _PERMISSION_SQL.format(
    where="""u.name NOT IN ('Administrator', 'Guest')
      AND (u.previous_roles IS NULL OR list_sort(list_distinct(u.roles)) <> list_sort(list_distinct(u.previous_roles)))""",
    post="""WHERE NOT (p.allow = 'Employee' AND EXISTS (
      SELECT 1 FROM app_user x WHERE x.name = p."user"
      AND (list_contains(x.roles, 'HR User') OR list_contains(x.roles, 'HR Manager'))))""",
)


def blocked_modules(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return access.blocked_modules(t.app_user, t.role_grant)


BLOCKED_MODULES_SQL = """
WITH m AS (
  SELECT DISTINCT module FROM role_grant WHERE kind = 'module' AND module IS NOT NULL
  UNION
  SELECT unnest(['Help', 'Users and Permissions', 'Leaderboard', 'Getting Started', 'Settings', 'Customization',
                 'dashboard', 'Marketplace'])
)
SELECT u.name AS "user", m.module
FROM app_user u, m
WHERE u.name NOT IN ('Administrator', 'Guest')
  AND NOT EXISTS (SELECT 1 FROM role_grant g WHERE g.kind = 'module' AND g.module = m.module
                  AND list_contains(u.roles, g.role))
"""


def stored_permission_sync(spark: SparkSession, folder: str, hr_roles=D.HR_ROLES) -> DataFrame:
    """The stored permissions after the sync; ``writes.rebuild_permission_table`` stores them."""
    t = Tables(spark, folder)
    return access.synced_permissions(t.user_permission, t.app_user, t.role_grant, t.employee, hr_roles)


STORED_PERMISSION_SYNC_SQL = f"""
SELECT name, user, allow, for_value, is_default, apply_to_all_doctypes, applicable_for, hide_descendants
FROM user_permission WHERE user NOT IN (
    SELECT name FROM app_user WHERE name NOT IN ('Administrator', 'Guest')
    AND list_sort(list_distinct(roles)) IS DISTINCT FROM list_sort(list_distinct(previous_roles)))
UNION ALL SELECT NULL, user, allow, for_value, is_default, apply_to_all_doctypes, applicable_for, hide_descendants
FROM ({REBUILD_USER_PERMISSIONS_SQL})
"""
