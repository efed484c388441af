"""People rules: greetings, review to-dos, leave grants and loan caps.

All rules select Active employees only and compare dates built-in (Spark's
``add_months`` clips to the month end, so 29 February plus a year is
28 February). Allocations share one shape:
``(employee, leave_type, from_date, to_date, new_leaves_allocated, carry_forward)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_set
from ..sources.changelog import latest_states

FLEXIBLE = "Flexible Leave"
ANNUAL = "Annual Leave"


def _active(employees: DataFrame) -> DataFrame:
    return employees.where(F.col("status") == "Active")


def _day(as_of) -> F.Column:
    return F.lit(as_of).cast("date")


def _same_day_of_year(c: str, as_of) -> F.Column:
    """Month and day equal; 29 February matches only on 29 February."""
    return (F.month(c) == F.month(_day(as_of))) & (F.dayofmonth(c) == F.dayofmonth(_day(as_of)))


def employee_birthdays(employees: DataFrame, as_of) -> DataFrame:
    return _active(employees).where(_same_day_of_year("date_of_birth", as_of)).select(
        F.col("name").alias("employee"), "employee_name", "company_email", "date_of_birth"
    )


def work_anniversaries(employees: DataFrame, as_of) -> DataFrame:
    """Joining anniversaries with four-digit years served (0 on the joining day)."""
    return _active(employees).where(
        _same_day_of_year("date_of_joining", as_of) & (F.col("date_of_joining") <= _day(as_of))
    ).select(
        F.col("name").alias("employee"), "employee_name",
        (F.year(_day(as_of)) - F.year("date_of_joining")).cast("int").alias("years"),
    )


def review_todos(employees: DataFrame, as_of, days_after_joining: int = 181, due_in_days: int = 7) -> DataFrame:
    return _active(employees).where(
        (F.col("date_of_joining") == F.date_sub(_day(as_of), days_after_joining)) & is_set("company_email")
    ).select(
        F.col("name").alias("employee"), F.col("company_email").alias("owner"),
        F.date_add(_day(as_of), due_in_days).alias("date"), F.lit("Open").alias("status"),
    )


def _allocation(df: DataFrame, leave_type, from_date: F.Column, to_date: F.Column, days: F.Column) -> DataFrame:
    lt = leave_type if isinstance(leave_type, F.Column) else F.lit(leave_type)
    return df.select(
        F.col("name").alias("employee"), lt.alias("leave_type"), from_date.alias("from_date"),
        to_date.alias("to_date"), days.cast("double").alias("new_leaves_allocated"),
        F.lit(0).cast("int").alias("carry_forward"),
    )


def probation_leave(employees: DataFrame, as_of) -> DataFrame:
    """On the day probation ends: Flexible Leave to 31 December.

    12 days if the employee joined in an earlier year, else 12 minus the
    joining month.
    """
    day = _day(as_of)
    sel = _active(employees).where(F.col("probation_end_date") == day)
    days = F.when(F.year("date_of_joining") < F.year(day), 12).otherwise(12 - F.month("date_of_joining"))
    return _allocation(sel, FLEXIBLE, day, F.make_date(F.year(day), F.lit(12), F.lit(31)), days)


def first_year_leave(employees: DataFrame, as_of) -> DataFrame:
    """One year after joining: 30 days of Annual Leave for two months less a day."""
    day = _day(as_of)
    sel = _active(employees).where(F.add_months("date_of_joining", 12) == day)
    return _allocation(sel, ANNUAL, day, F.date_sub(F.add_months(day, 2), 1), F.lit(30))


def _past_probation(employees: DataFrame, as_of) -> DataFrame:
    return _active(employees).where(
        F.col("probation_end_date").isNotNull() & (F.col("probation_end_date") <= _day(as_of))
    )


def monthly_leave(employees: DataFrame, as_of) -> DataFrame:
    """Each month: one Flexible Leave day, valid for a month less a day."""
    day = _day(as_of)
    return _allocation(_past_probation(employees, as_of), FLEXIBLE, day, F.date_sub(F.add_months(day, 1), 1), F.lit(1))


def yearly_leave(employees: DataFrame, as_of, head_office_branch: str = "Headquarters") -> DataFrame:
    """Each year: 12 Flexible days for all, plus 30 Annual days at the head office.

    Both grants come from one scan: head-office rows explode into two.
    """
    day = _day(as_of)
    sel = _past_probation(employees, as_of)
    grants = F.when(
        F.col("branch") == head_office_branch,
        F.array(F.struct(F.lit(FLEXIBLE).alias("t"), F.lit(12).alias("d")), F.struct(F.lit(ANNUAL).alias("t"), F.lit(30).alias("d"))),
    ).otherwise(F.array(F.struct(F.lit(FLEXIBLE).alias("t"), F.lit(12).alias("d"))))
    exploded = sel.select("name", F.explode(grants).alias("g"))
    return _allocation(exploded, F.col("g.t"), day, F.date_add(F.add_months(day, 11), 30), F.col("g.d"))


def loan_cap_violations(doc_change: DataFrame, employees: DataFrame) -> DataFrame:
    """Loan applications above half the applicant's base salary, or with no salary on record.

    Exactly half is allowed; compared as ``2 * amount > base`` in decimals.
    """
    loans = latest_states(doc_change, "loan_application", ["party", "amount"])
    emp = employees.select(F.col("name").alias("party"), "base_salary", F.lit(True).alias("_found"))
    joined = loans.join(emp, "party", "left")
    rule = F.when(F.col("_found").isNull() | F.col("base_salary").isNull(), "missing_salary").when(
        F.col("amount") * 2 > F.col("base_salary"), "over_cap"
    )
    return joined.select(
        F.col("name").alias("loan"), F.col("party").alias("employee"), F.col("amount").alias("loan_amount"),
        "base_salary", rule.alias("rule"),
    ).where(F.col("rule").isNotNull())
