"""Form rules kept as data, and the audit that finds the rows that break them.

A form says which fields must be filled in, which values they may have and which values no two
documents may share. These rules are declared once per table; ``broken_rules`` compiles all
rules on single rows into one pass over the table. Unique values are counted by an aggregation
first, so that copies of one value collapse before they are shuffled, and only the repeated
values meet the rows again.

NULL and ``''`` are unset. Unset fields break only ``Required`` rules.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from .columns import is_set, is_unset


class Required(NamedTuple):
    """The column must be set, in rows that meet the SQL condition ``when``."""

    name: str
    column: str
    when: str = "true"


class Allowed(NamedTuple):
    """The column's value, or each value of an array column, must be one of ``values``."""

    name: str
    column: str
    values: tuple[str, ...]


class Unique(NamedTuple):
    """No other row may have the same value; several columns count together, NULL equal to NULL."""

    name: str
    columns: tuple[str, ...]


def _breaks(rows: DataFrame, rule: Required | Allowed) -> Column:
    """Whether a row breaks the rule, by this row alone."""
    if isinstance(rule, Required):
        return F.expr(rule.when) & is_unset(rule.column)

    def wrong(value: Column) -> Column:
        return is_set(value) & ~value.isin(*rule.values)

    if isinstance(rows.schema[rule.column].dataType, ArrayType):
        return F.exists(rule.column, wrong)
    return wrong(F.col(rule.column))


def broken_rules(rows: DataFrame, table: str, rules: list[Required | Allowed | Unique], key: str = "name") -> DataFrame:
    """One row per document and broken rule: ``(table_name, name, rule)``."""
    single = [rule for rule in rules if not isinstance(rule, Unique)]
    parts = []
    if single:
        broken = F.array_compact(F.array(*(F.when(_breaks(rows, rule), F.lit(rule.name)) for rule in single)))
        parts.append(rows.select(F.col(key).alias("name"), F.explode(broken).alias("rule")))
    for rule in rules:
        if isinstance(rule, Unique):
            able = rows.where(is_set(rule.columns[0])) if len(rule.columns) == 1 else rows
            keyed = able.select(F.col(key).alias("name"), F.struct(*rule.columns).alias("value"))
            repeated = keyed.groupBy("value").count().where("count > 1").select("value")
            parts.append(keyed.join(repeated, "value", "left_semi").select("name", F.lit(rule.name).alias("rule")))
    return reduce(DataFrame.unionByName, parts).select(F.lit(table).alias("table_name"), "name", "rule")
