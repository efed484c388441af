"""Nested-set trees (lft / rgt): closure tables without a range join.

A node D lies under A when ``A.lft <= D.lft`` and ``D.rgt <= A.rgt``. Rather
than a non-equi join (a nested loop over all node pairs), every ancestor
expands to the integer positions of its interval and meets its descendants
on an equi-join with ``D.lft``. The expansion emits ``rgt - lft + 1`` rows per
node, about twice the closure's size, and is hash-partitioned like any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def closure(nodes: DataFrame, tree_col: str = "tree") -> DataFrame:
    """``(tree, ancestor, descendant, depth)``, every node its own descendant at depth 0.

    ``depth`` is the number of nodes whose interval contains the
    descendant's and lies within the ancestor's, minus one. In a nested set
    that is the difference of the two nodes' levels, where a node's level is
    the number of its ancestors (itself included).
    """
    n = nodes.select(F.col(tree_col).alias("tree"), "name", "lft", "rgt")
    anc = n.select(
        "tree", F.col("name").alias("ancestor"), F.col("rgt").alias("a_rgt"),
        F.explode(F.sequence("lft", "rgt")).alias("pos"),
    )
    desc = n.select("tree", F.col("name").alias("descendant"), F.col("lft").alias("pos"), F.col("rgt").alias("d_rgt"))
    pairs = anc.join(desc, ["tree", "pos"]).where(F.col("d_rgt") <= F.col("a_rgt")).select("tree", "ancestor", "descendant")
    levels = pairs.groupBy("tree", F.col("descendant").alias("node")).agg(F.count(F.lit(1)).alias("level"))
    return (
        pairs.join(levels.withColumnRenamed("node", "ancestor").withColumnRenamed("level", "a_level"), ["tree", "ancestor"])
        .join(levels.withColumnRenamed("node", "descendant").withColumnRenamed("level", "d_level"), ["tree", "descendant"])
        .select("tree", "ancestor", "descendant", (F.col("d_level") - F.col("a_level")).cast("int").alias("depth"))
    )


def descendants_of(nodes: DataFrame, tree: str, ancestors: DataFrame | None = None) -> DataFrame:
    """``(ancestor, descendant)`` pairs of one tree, optionally only for some ancestors.

    ``ancestors`` is a one-column DataFrame ``ancestor``; restricting before
    the expansion keeps only the intervals that will be used.
    """
    n = nodes.where(F.col("tree") == tree).select("name", "lft", "rgt")
    a = n if ancestors is None else n.join(ancestors.withColumnRenamed("ancestor", "name").distinct(), "name", "left_semi")
    anc = a.select(F.col("name").alias("ancestor"), F.col("rgt").alias("a_rgt"), F.explode(F.sequence("lft", "rgt")).alias("pos"))
    desc = n.select(F.col("name").alias("descendant"), F.col("lft").alias("pos"), F.col("rgt").alias("d_rgt"))
    return anc.join(desc, "pos").where(F.col("d_rgt") <= F.col("a_rgt")).select("ancestor", "descendant")
