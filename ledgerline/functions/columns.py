"""Column expressions shared by the operators.

Everything here builds a ``Column`` from built-in Spark functions, so it stays
inside whole-stage code generation; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
SECONDS_PER_DAY = 86400


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_unset(c: str | Column) -> Column:
    """NULL and the empty string both mean "not filled in"."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def is_set(c: str | Column) -> Column:
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def blank_to_null(c: str | Column) -> Column:
    return F.nullif(col(c), F.lit(""))


def text_date(c: str | Column) -> Column:
    """A date kept as text: valid only as ``yyyy-MM-dd`` after trimming blanks.

    Other shapes (``dd-MM-yyyy``, ``TBD``, ``''``) and impossible calendar
    dates give NULL instead of failing the job.
    """
    trimmed = F.trim(col(c))
    return F.when(trimmed.rlike(ISO_DATE_PATTERN), trimmed.try_cast("date"))


def pct_half_up(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` rounded half up to two decimals, NULL for 0 / 0.

    Computed in integers, ``(20000 * part + whole) div (2 * whole) / 100``,
    so exact ties always round up and no binary fraction is involved.
    """
    part, whole = col(part).cast("long"), col(whole).cast("long")
    numerator, denominator = part * 20000 + whole, whole * 2
    quotient = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("long")
    return F.when(whole > 0, quotient.cast("double") / 100.0)


def is_valid_time(c: str | Column) -> Column:
    return col(c).rlike(TIME_PATTERN)


def time_seconds(c: str | Column) -> Column:
    """Seconds since midnight of an ``HH:mm:ss`` text, NULL if malformed."""
    c = col(c)
    return F.when(
        is_valid_time(c),
        F.substring(c, 1, 2).cast("int") * 3600
        + F.substring(c, 4, 2).cast("int") * 60
        + F.substring(c, 7, 2).cast("int"),
    )


def seconds_time(seconds: str | Column) -> Column:
    """``HH:mm:ss`` text of a second count, wrapping within the day."""
    s = F.pmod(col(seconds), F.lit(SECONDS_PER_DAY))
    return F.format_string(
        "%02d:%02d:%02d", (s / 3600).cast("int"), ((s % 3600) / 60).cast("int"), (s % 60).cast("int")
    )


def date_in_range(ts: str | Column, from_date, to_date) -> Column:
    """The date part of ``ts`` lies in ``[from_date, to_date]``.

    Written as a half-open range on the raw column so that Parquet row-group
    statistics can prune it.
    """
    ts = col(ts)
    lower = F.lit(from_date).cast("date").cast("timestamp_ntz")
    upper = F.date_add(F.lit(to_date).cast("date"), 1).cast("timestamp_ntz")
    return (ts >= lower) & (ts < upper)


def joined_list(values: Column, sep: str = ",") -> Column:
    """Join an array of text with ``sep``; an empty or NULL array gives ''."""
    return F.coalesce(F.array_join(values, sep), F.lit(""))
