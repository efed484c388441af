"""Ordered work within a key when one key may hold a large share of the rows.

A window partitioned by the key sorts each key's rows in one task; a key
with a third of the table makes that task a third of the job. Here the
same results come from pieces of bounded size:

1. the rows are range-partitioned on (key, order), so a hot key's rows are
   cut into consecutive stretches held by different partitions;
2. each (key, partition) stretch is worked on its own (``stretches``);
3. what a stretch needs from the key's earlier rows (a row count, a last
   value) comes from a summary with about one row per key and stretch.

The stretches are read twice (for their summary and for the final rows), so
they are written once as a table under the shared checkpoint folder. Both
reads then see the same stretch ids, and the input plan runs once instead
of once per reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import write_through

STRETCH = "_stretch"
INDEX = "_index"


def stretches(df: DataFrame, keys: list[str], order: list[Column], with_columns=None,
              purpose: str = "stretches") -> DataFrame:
    """``df`` cut into consecutive stretches of each key, written once.

    Adds ``_stretch`` (increasing along ``order`` within a key) and
    ``_index`` (1, 2, ... within the stretch). ``with_columns`` maps names to
    columns computed over the stretch before the write; a window passed in
    should be ``stretch_window(keys, order)``.
    """
    ranged = df.repartitionByRange(*[F.col(k) for k in keys], *order).withColumn(STRETCH, F.spark_partition_id())
    w = stretch_window(keys, order)
    cut = ranged.withColumn(INDEX, F.row_number().over(w))
    if with_columns:
        cut = cut.withColumns(with_columns)
    return write_through(cut, purpose)


def stretch_window(keys: list[str], order: list[Column]):
    """The window of one stretch of one key, in ``order``."""
    return Window.partitionBy(*keys, STRETCH).orderBy(*order)


def ordinal_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "position",
                   size_name: str | None = None) -> DataFrame:
    """``df`` plus ``name``: 1, 2, ... within each key in ``order``.

    Equal to ``row_number()`` over ``partitionBy(keys).orderBy(order)`` when
    ``order`` is a total order within a key (ties would be numbered in an
    arbitrary order either way). Key columns must not be NULL. With
    ``size_name``, each row also carries its key's row count, read off the
    same small table of stretch counts.
    """
    count, offset = "_ord_count", "_ord_offset"
    cut = stretches(df, keys, order, purpose="ordinal_within")
    counts = cut.groupBy(*keys, STRETCH).agg(F.max(INDEX).alias(count))
    earlier = Window.partitionBy(*keys).orderBy(STRETCH).rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum(count).over(Window.partitionBy(*keys)).cast("bigint").alias(size_name)] if size_name else []
    offsets = counts.select(*keys, STRETCH, F.coalesce(F.sum(count).over(earlier), F.lit(0)).alias(offset), *extra)
    return cut.join(offsets, [*keys, STRETCH]).select(
        *df.columns, (F.col(offset) + F.col(INDEX)).cast("int").alias(name), *([size_name] if size_name else [])
    )


def ordered_join(rows: DataFrame, keys: list[str], order: list[Column], values: dict[str, Column],
                 sep: str = ",") -> DataFrame:
    """``keys`` plus, for each name in ``values``, that column's non-NULL values joined by ``sep`` in ``order``.

    For reports whose output is a list per key (a customer's invoices, an
    order's subscriptions). The rows are range-partitioned on (keys, order),
    each partition joins its stretch of a key into one chunk per list, and
    the key's row concatenates its chunks by their first position. So the
    sorting is spread over many tasks even when one key holds most rows;
    only the finished text meets in the key's row. A chunk with no values
    for a list stays NULL and is skipped, so no separator is doubled; an
    empty text value still counts as a value. A key whose list is empty
    gets ``''``.
    """
    entry = F.struct(F.struct(*order).alias("_pos"), *[c.alias(n) for n, c in values.items()])
    ranged = rows.select(*keys, entry.alias("_e")).repartitionByRange(*[F.col(k) for k in keys], F.col("_e._pos"))

    def chunk(name: str) -> Column:
        items = F.col("_items").getField(name)
        return F.when(F.size(F.filter(items, lambda x: x.isNotNull())) > 0, F.array_join(items, sep)).alias(name)

    chunks = ranged.groupBy(*keys, F.spark_partition_id().alias("_part")).agg(
        F.min("_e._pos").alias("_first"), F.array_sort(F.collect_list("_e")).alias("_items")
    ).select(*keys, "_first", *[chunk(n) for n in values])
    joined = chunks.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_first", *values))).alias("_chunks"))
    return joined.select(*keys, *[F.coalesce(F.array_join(F.col("_chunks").getField(n), sep), F.lit("")).alias(n)
                                  for n in values])
