"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, functions as F


def draw_per_class(labelled: DataFrame, class_col: str, most: int) -> DataFrame:
    """Somewhat more than ``most`` distinct rows of each class (all, where there are fewer), with their ``_draw``.

    Rows are chosen by a hash, so the same table gives the same rows in any partitioning. Equal
    rows have equal hashes: they count once, and one of them is taken. Rows with a null class
    are left out.
    """
    known = labelled.filter(F.col(class_col).isNotNull()).withColumn("_hash", F.xxhash64(*labelled.columns))
    counts = {r[0]: r[1] for r in known.groupBy(class_col).agg(F.approx_count_distinct("_hash", 0.02)).collect()}
    drawn = known.withColumn("_draw", F.pmod("_hash", F.lit(1 << 30)) / float(1 << 30))
    if counts:
        share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, 1.3 * (most + 20) / n) if n > most else 1.0)))
        drawn = drawn.filter(F.col("_draw") < share[F.col(class_col)])
    return drawn.dropDuplicates(["_hash", class_col]).drop("_hash")


def rows_per_class(labelled: DataFrame, class_col: str, most: int) -> pd.DataFrame:
    """At most ``most`` distinct rows of each class on the driver, whatever the table's size."""
    chosen = draw_per_class(labelled, class_col, most).toPandas()
    chosen = chosen.sort_values(["_draw", *labelled.columns]).groupby(class_col).head(most)
    return chosen.drop(columns="_draw").reset_index(drop=True)
