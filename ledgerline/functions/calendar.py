"""Business calendars: the n-th working day after a date, without a table of days.

Days off at the weekend follow a fixed pattern, so the number of weekdays up to a date, and the
date of the m-th weekday, are arithmetic. Only holidays need data: each company has one row with
its sorted holidays, and with the number of working days up to each. The due date is then the
m-th weekday, where m counts the working days needed and the holidays that fall before. No
calendar has to end somewhere, however far away the due date or however long a run of holidays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SATURDAY = 7  # dayofweek(): Sunday = 1 ... Saturday = 7
SUNDAY = 1
#: A Sunday; weeks are counted from the day after the weekend that precedes or holds it.
FIRST_SUNDAY = dt.date(2000, 1, 2)


class Weekdays:
    """Counts the days outside the weekend, which is Saturday, or Saturday and Sunday."""

    def __init__(self, weekend_days: tuple[int, ...]):
        self.weekend = weekend_days
        self.in_week = 7 - len(weekend_days)
        self.start = F.lit(FIRST_SUNDAY + dt.timedelta(days=int(SUNDAY in weekend_days)))

    def up_to(self, day: Column) -> Column:
        """The number of weekdays from the start up to and including ``day``."""
        since = F.datediff(day, self.start)
        return (F.floor(since / 7) * self.in_week + F.least(F.pmod(since, F.lit(7)) + 1, F.lit(self.in_week))).cast("int")

    def date_of(self, number: Column) -> Column:
        """The weekday up to which ``number`` are counted."""
        before = number - 1
        return F.date_add(self.start, (F.floor(before / self.in_week) * 7 + F.pmod(before, F.lit(self.in_week))).cast("int"))


def with_holidays(opened: DataFrame, holidays: DataFrame, weekend_days: tuple[int, ...], company_col: str = "company",
                  date_col: str = "opening_date") -> DataFrame:
    """Add ``is_holiday`` of each row's day, and what :func:`nth_working_day_after` needs of its company.

    Repeated holidays count once; a company without holidays has none.
    """
    week = Weekdays(weekend_days)
    per_company = holidays.where(F.col("company").isNotNull() & F.col("holiday_date").isNotNull()).groupBy(
        F.col("company").alias(company_col)).agg(F.array_sort(F.collect_set("holiday_date")).alias("_holidays"))
    weekdays_off = F.filter("_holidays", lambda day: ~F.dayofweek(day).isin(list(weekend_days)))
    # working days up to each holiday, which rise with the date
    worked = F.transform(weekdays_off, lambda day, i: week.up_to(day) - i - 1)
    per_company = per_company.select(company_col, "_holidays", weekdays_off.alias("_off"), worked.alias("_worked"))
    return opened.join(per_company, company_col, "left").withColumn(
        "is_holiday", F.coalesce(F.array_contains("_holidays", F.col(date_col)), F.lit(False))).drop("_holidays")


def nth_working_day_after(opened: DataFrame, weekend_days: tuple[int, ...], n_col: str = "n",
                          date_col: str = "opening_date") -> DataFrame:
    """Add ``due_date``: the ``n``-th working day strictly after ``date_col``; ``n = 0`` gives that date itself."""
    week, day = Weekdays(weekend_days), F.col(date_col)

    def count(array: str, test) -> Column:
        return F.coalesce(F.size(F.filter(array, test)), F.lit(0))

    opened = opened.withColumn("_target", week.up_to(day) - F.when(F.col("_off").isNull(), 0).otherwise(count("_off", lambda x: x <= day)) + F.col(n_col))
    between = F.when(F.col("_worked").isNull(), 0).otherwise(count("_worked", lambda x: x < F.col("_target")))
    due = F.when(F.col(n_col) == 0, day).otherwise(week.date_of(F.col("_target") + between))
    return opened.withColumn("due_date", due).drop("_off", "_worked", "_target")
