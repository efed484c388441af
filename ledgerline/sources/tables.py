"""Reading the ERP tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reads are lazy:
operators select the columns and rows they need, and Catalyst pushes those
projections and filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from .schemas import TABLE_SCHEMAS

ERP_TABLES = (
    "erp_customer", "employee", "app_user", "role_grant", "holiday", "tree_node",
    "ticket", "crm_lead", "sales_order", "sales_order_line", "sales_invoice", "doc_change",
    "staff_document", "user_permission", "project_template", "meeting",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder``; ERP tables are read with their declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).ticket``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


def drop_copies(df: DataFrame, keys: list[str], count_as: str | None = None) -> DataFrame:
    """One row per ``keys``, for tables whose rows equal in ``keys`` are copies.

    The change log repeats redelivered events under one ``seq``, the ticket
    export repeats a ticket under one ``name`` and order lines repeat under
    one ``(parent, idx)``; each repeat is a full copy. So each column's
    ``max`` over a group is the row itself. Unlike ``dropDuplicates``
    (planned with ``first``, which Spark treats as non-deterministic) this
    is deterministic, so when the result feeds several branches of a plan
    they share one shuffle; and it aggregates partially, so copies collapse
    on the map side however many there are. A whole-row ``distinct`` would
    group on every column, so Catalyst could not prune the columns a caller
    drops afterwards; with per-column ``max`` they fall away before the scan.
    ``count_as`` adds a column with the number of copies there were of each row.
    """
    others = [c for c in df.columns if c not in keys]
    counts = {count_as: F.count("*")} if count_as else {}
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in others], *[n.alias(c) for c, n in counts.items()]).select(*df.columns, *counts)


def nest_children(parents: DataFrame, children: DataFrame, into: str, parent_key: str = "name",
                  child_key: str = "parent", order: str = "idx") -> DataFrame:
    """Parents with their child rows as an array of structs in ``order``.

    Children are grouped per parent (a document's own rows, so each group
    is bounded by one document) and left-joined; a parent without children
    gets an empty array.
    """
    fields = [c for c in children.columns if c != child_key]
    if order in fields:
        fields = [order] + [c for c in fields if c != order]
    nested = children.groupBy(F.col(child_key).alias(parent_key)).agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias(into)
    )
    element = children.select(F.struct(*fields).alias("s")).schema["s"].dataType
    return parents.join(nested, parent_key, "left").withColumn(
        into, F.coalesce(F.col(into), F.array().cast(ArrayType(element)))
    )


def unnest_children(nested: DataFrame, column: str, parent_key: str = "name", child_key: str = "parent") -> DataFrame:
    """The inverse of :func:`nest_children`: one row per child with its parent's key."""
    return nested.select(F.col(parent_key).alias(child_key), F.explode(column).alias("_c")).select(child_key, "_c.*")
