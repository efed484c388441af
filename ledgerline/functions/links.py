"""Declared links: columns that a document fetches from the documents it names."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Fetch(NamedTuple):
    """Fill ``column`` with ``field`` of the ``table`` row that the column ``through`` names."""

    column: str
    through: str
    table: str
    field: str


def fetch_links(rows: DataFrame, links: list[Fetch], tables: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with the fetched columns, NULL where a link finds no row.

    A link may go through a column that another one fetches (an employee's manager, then the
    manager's name), in whatever order they are declared. Links through one column into one
    table share a join.
    """
    waiting = list(links)
    while waiting:
        ready = [link for link in waiting if link.through in rows.columns]
        if not ready:
            raise ValueError(f"nothing fills {sorted({link.through for link in waiting})}")
        through, table = ready[0].through, ready[0].table
        joined = [link for link in ready if (link.through, link.table) == (through, table)]
        linked = tables[table].select(F.col("name").alias(through), *(F.col(link.field).alias(link.column) for link in joined))
        rows = rows.join(linked, through, "left")
        waiting = [link for link in waiting if link not in joined]
    return rows
