"""Day-based people rules on many business dates against plain-Python versions.

The dates come from the data (birthdays, joining days, probation ends) so
that every rule selects someone, plus the 28 February / 29 February / 1 March
edges in leap and common years.
"""

import calendar
import datetime as dt
import os

import pytest

from ledgerline.operators import workforce as wf
from ledgerline.sources.tables import read_table

from .conftest import data_root

FOLDERS = ["sf0.001", "odd"]
EDGE_DAYS = [dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2023, 2, 28),
             dt.date(2023, 3, 1), dt.date(2025, 2, 28)]


def _add_months(d, months):
    m = d.month - 1 + months
    y, m = d.year + m // 12, m % 12 + 1
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def _in_year(d, year):
    return dt.date(year, d.month, min(d.day, calendar.monthrange(year, d.month)[1]))


@pytest.fixture(scope="module", params=FOLDERS)
def people(request, spark):
    df = read_table(spark, os.path.join(data_root(), request.param), "employee")
    return df, df.collect()


def _active(rows):
    return [r for r in rows if r["status"] == "Active"]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_birthdays_and_anniversaries(people):
    df, rows = people
    days = sorted({_in_year(r["date_of_birth"], 2024) for r in rows[:6]} | {_in_year(r["date_of_joining"], 2025)
                                                                           for r in rows[:6]} | set(EDGE_DAYS))
    for day in days:
        want_b = sorted((r["name"], r["employee_name"], r["company_email"], r["date_of_birth"]) for r in _active(rows)
                        if (r["date_of_birth"].month, r["date_of_birth"].day) == (day.month, day.day))
        assert _rows(wf.employee_birthdays(df, day.isoformat())) == want_b, day
        want_a = sorted((r["name"], r["employee_name"], day.year - r["date_of_joining"].year) for r in _active(rows)
                        if (r["date_of_joining"].month, r["date_of_joining"].day) == (day.month, day.day)
                        and r["date_of_joining"] <= day)
        assert _rows(wf.work_anniversaries(df, day.isoformat())) == want_a, day


def test_review_todos(people):
    df, rows = people
    days = sorted({r["date_of_joining"] + dt.timedelta(days=181) for r in rows[:8]} | set(EDGE_DAYS))
    hits = 0
    for day in days:
        want = sorted((r["name"], r["company_email"], day + dt.timedelta(days=7), "Open") for r in _active(rows)
                      if r["date_of_joining"] == day - dt.timedelta(days=181) and r["company_email"])
        hits += len(want)
        assert _rows(wf.review_todos(df, day.isoformat())) == want, day
    assert hits > 0


def test_probation_and_first_year_leave(people):
    df, rows = people
    ends = sorted({r["probation_end_date"] for r in rows[:10] if r["probation_end_date"] is not None})
    hits = 0
    for day in ends + EDGE_DAYS:
        want = sorted(
            (r["name"], "Flexible Leave", day, dt.date(day.year, 12, 31),
             float(12 if r["date_of_joining"].year < day.year else 12 - r["date_of_joining"].month), 0)
            for r in _active(rows) if r["probation_end_date"] == day
        )
        hits += len(want)
        assert _rows(wf.probation_leave(df, day.isoformat())) == want, day
    years = sorted({_add_months(r["date_of_joining"], 12) for r in rows[:10]})
    for day in years + EDGE_DAYS:
        want = sorted(
            (r["name"], "Annual Leave", day, _add_months(day, 2) - dt.timedelta(days=1), 30.0, 0)
            for r in _active(rows) if _add_months(r["date_of_joining"], 12) == day
        )
        hits += len(want)
        assert _rows(wf.first_year_leave(df, day.isoformat())) == want, day
    assert hits > 0
