"""The document change log: one row per save, submit, cancel or update_after_submit.

Events are ordered by ``seq`` (arrival order), never by ``event_time``, which
can run backwards. A redelivered event repeats its ``seq`` with identical
columns, so every rule either drops repeats by ``seq`` or uses aggregates that
give the same answer with or without them (``max_by`` over ``seq``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import drop_copies

ACTIONS = ("save", "submit", "cancel", "update_after_submit")
DOCSTATUS_OF_ACTION = {"save": 0, "submit": 1, "cancel": 2, "update_after_submit": 1}


def events_of(doc_change: DataFrame, table_name: str | list[str],
              actions: list[str] | None = None) -> DataFrame:
    """Distinct events of one or more document types, optionally of some actions.

    The filter runs before the repeat removal so that it reaches the Parquet
    scan; the repeat removal shuffles only the selected events, on ``seq``.
    """
    names = [table_name] if isinstance(table_name, str) else list(table_name)
    df = doc_change.where(F.col("table_name").isin(names))
    if actions:
        df = df.where(F.col("action").isin(list(actions)))
    return drop_copies(df, ["seq"])


def latest_states(doc_change: DataFrame, table_name: str, columns: list[str] | None = None,
                  key: str = "name") -> DataFrame:
    """Current state of each document: the columns of its highest-seq event.

    One aggregation per document, keyed on ``name``: repeats of the same
    ``seq`` are identical and so cannot change the ``max_by`` winner, which
    saves a separate de-duplication shuffle. ``state_seq`` carries the
    winning ``seq``.
    """
    df = doc_change.where(F.col("table_name") == table_name)
    columns = columns or [c for c in doc_change.columns if c not in ("name",)]
    columns = [c for c in columns if c not in (key, "seq")]
    packed = F.struct(*[F.col(c) for c in ["seq", *columns]])
    return (
        df.groupBy(key)
        .agg(F.max_by(packed, F.col("seq")).alias("_s"))
        .select(F.col(key), F.col("_s.seq").alias("state_seq"), *[F.col(f"_s.{c}").alias(c) for c in columns])
    )


def first_line_link(lines_col: str = "lines") -> F.Column:
    """``link_name`` of the line with the lowest ``idx`` (NULL if none or unset).

    ``try_element_at``: an order without lines gives NULL instead of failing,
    wherever the optimizer places this expression relative to other filters.
    """
    ordered = F.array_sort(
        F.transform(F.col(lines_col), lambda ln: F.struct(ln["idx"].alias("idx"), ln["link_name"].alias("link_name")))
    )
    return F.try_element_at(ordered, F.lit(1))["link_name"]
