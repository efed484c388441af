"""Sales targets: periods, monthly targets, achieved sales and variance.

Targets sit on sales-person tree nodes as ``(fiscal_year, item_group,
target_qty, target_amount)`` entries. A target (P, G) is achieved by every
submitted order line whose item group lies under G, times every sales-team
member under P, weighted by the member's allocated percentage.

Plan shape of the achieved side (the expensive part):

1. order lines of the year's submitted orders are de-duplicated on
   ``(parent, idx)`` with a map-side partial step, so repeated copies of a
   line never travel together, then pre-aggregated per ``(parent,
   item_group)`` before the join to the orders' sales teams;
2. orders of the fiscal year explode their sales team, and the join yields
   share-weighted sums aggregated to ``(member, item_group, month)`` - a
   table bounded by people x groups x 12, independent of the order count;
3. only then are both tree closures joined (restricted to ancestors that
   carry targets), so the tree fan-out multiplies the small aggregate, never
   the order lines.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hierarchy import descendants_of
from ..sources.tables import drop_copies

PERIODS = {"Monthly": 1, "Quarterly": 3, "Half-Yearly": 6, "Yearly": 12}

MEASURES = {"Quantity": "qty", "Amount": "amount"}


def _year_bounds(fiscal_year):
    start = F.make_date(F.lit(int(fiscal_year)), F.lit(1), F.lit(1))
    return start, F.add_months(start, 12)


def month_name(month: F.Column) -> F.Column:
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMMM")


def period_of_month(month: F.Column, period: str) -> F.Column:
    step = PERIODS[period]
    return (F.floor((month - 1) / step) + 1).cast("int")


def sales_targets(tree_nodes: DataFrame, fiscal_year) -> DataFrame:
    """Target entries of the year, one per (sales_person, item_group): the highest idx wins."""
    entries = tree_nodes.where(F.col("tree") == "sales_person").select(
        F.col("name").alias("sales_person"), F.explode("targets").alias("t")
    ).where(F.col("t.fiscal_year") == str(fiscal_year))
    return (
        entries.groupBy("sales_person", F.col("t.item_group").alias("item_group"))
        .agg(F.max_by("t", F.col("t.idx")).alias("t"))
        .select("sales_person", "item_group", F.col("t.target_qty").alias("target_qty"),
                F.col("t.target_amount").alias("target_amount"))
    )


def monthly_targets(tree_nodes: DataFrame, fiscal_year) -> DataFrame:
    """Annual targets spread over 12 months by the person's distribution or evenly.

    Share of a month: 100/12 percent without a distribution; with one, the
    percentage of that month's entry for the year (lowest idx among
    repeats), 0 when missing. Computed in-row from the person's own
    distribution array: no join, no shuffle beyond the target de-duplication.
    """
    fy = str(fiscal_year)
    persons = tree_nodes.where(F.col("tree") == "sales_person").select(
        F.col("name").alias("sales_person"), "distribution_id", "distribution"
    )
    targets = sales_targets(tree_nodes, fiscal_year).join(persons, "sales_person")
    months = targets.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))).withColumn(
        "month_name", month_name(F.col("month"))
    )
    entry = F.try_element_at(
        F.array_sort(
            F.filter(
                F.col("distribution"),
                lambda d: (d["month"] == F.col("month_name")) & (d["fiscal_year"] == F.lit(fy)),
            )
        ),
        F.lit(1),
    )
    share = F.when(F.col("distribution").isNull(), F.lit(100.0 / 12)).otherwise(
        F.coalesce(entry["percentage_allocation"].cast("double"), F.lit(0.0))
    )
    return months.select(
        "sales_person", "item_group", F.col("month").cast("int").alias("month"), "month_name",
        (F.col("target_qty").cast("double") * share / 100.0).alias("target_qty"),
        (F.col("target_amount").cast("double") * share / 100.0).alias("target_amount"),
    )


def order_shares(sales_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """What each sales-team member sold in each order: ``parent``, ``date``, ``member``, ``item_group``, ``qty``, ``amount``.

    Distinct lines (parent, idx) of the orders, times each member's allocated percentage / 100.
    """
    lines = (
        order_lines.select("parent", "idx", "item_group", "stock_qty", "base_net_amount")
        .join(sales_orders.select(F.col("name").alias("parent")), "parent", "left_semi")
        .transform(lambda d: drop_copies(d, ["parent", "idx"]))
        .groupBy("parent", "item_group")
        .agg(F.sum("stock_qty").alias("qty"), F.sum("base_net_amount").alias("amount"))
    )
    team = sales_orders.select(F.col("name").alias("parent"), F.col("transaction_date").alias("date"), F.explode("sales_team").alias("m"))
    share = F.col("m.allocated_percentage")
    return lines.join(team, "parent").select(
        "parent", "date", F.col("m.sales_person").alias("member"), "item_group",
        (F.col("qty") * share / 100).alias("qty"), (F.col("amount") * share / 100).alias("amount"))


def member_sales(sales_orders: DataFrame, order_lines: DataFrame, fiscal_year, month: int | None = None) -> DataFrame:
    """Share-weighted sales per (member, item_group, month) of one fiscal year's submitted orders, or of one month of it."""
    start, end = _year_bounds(fiscal_year)
    if month is not None:
        start, end = F.add_months(start, month - 1), F.add_months(start, month)
    orders = sales_orders.where(
        (F.col("docstatus") == 1) & (F.col("transaction_date") >= start) & (F.col("transaction_date") < end))
    return order_shares(orders, order_lines).groupBy("member", "item_group", F.month("date").alias("month")).agg(
        F.sum("qty").alias("qty"), F.sum("amount").alias("amount"))


#: What stored sales are summed by.
SALES_KEY = ["year", "month", "member", "item_group"]


def corrected_sales(stored: DataFrame | None, changed: DataFrame, sales_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Rows that bring stored sales up to date after orders (``changed.name``) were added, edited, cancelled or deleted.

    Stored sales are one table, so that its parts are never out of step: a row for each order with
    its ``shares``, and rows without a ``name`` with the sums by :data:`SALES_KEY`. An order's old
    shares leave the sums and its present ones enter; other orders are not read. The returned rows
    replace those with the same name and key. Sums that fall to nothing stay as zeros.
    """
    names = changed.select("name").where(F.col("name").isNotNull()).distinct()
    orders = sales_orders.where(F.col("docstatus") == 1).join(names, "name", "left_semi")
    share = F.struct(F.year("date").alias("year"), F.month("date").alias("month"), "member", "item_group", "qty", "amount")
    present = order_shares(orders, order_lines).groupBy(F.col("parent").alias("name")).agg(F.collect_list(share).alias("shares"))
    present = names.join(present, "name", "left")
    moved = present.select(F.inline("shares")).withColumn("_moved", F.lit(True))
    if stored is not None:
        left = stored.join(names, "name", "left_semi").select(F.inline("shares"))
        left = left.select(*SALES_KEY, (-F.col("qty")).alias("qty"), (-F.col("amount")).alias("amount"), F.lit(True).alias("_moved"))
        sums = stored.where(F.col("name").isNull()).select(*SALES_KEY, "qty", "amount", F.lit(False).alias("_moved"))
        moved = moved.unionByName(left).unionByName(sums)
    sums = moved.groupBy(*SALES_KEY).agg(F.sum("qty").alias("qty"), F.sum("amount").alias("amount"), F.bool_or("_moved").alias("_moved"))
    return present.unionByName(sums.where("_moved").drop("_moved"), allowMissingColumns=True)


def stored_member_sales(stored: DataFrame, fiscal_year) -> DataFrame:
    """:func:`member_sales` of one fiscal year, read from stored sales."""
    return stored.where(F.col("name").isNull() & (F.col("year") == int(fiscal_year))).select("member", "item_group", "month", "qty", "amount")


def achieved_rollup(tree_nodes: DataFrame, sales_orders: DataFrame, order_lines: DataFrame, fiscal_year,
                    targets: DataFrame | None = None, month: int | None = None) -> DataFrame:
    """Achieved quantity and amount per target (P, G) and month 1..12.

    Sales under no target appear nowhere; months without sales give 0. With
    ``month``, only that month's orders are read.
    """
    targets = targets if targets is not None else sales_targets(tree_nodes, fiscal_year)
    return rolled_up(tree_nodes, targets, member_sales(sales_orders, order_lines, fiscal_year, month))


def rolled_up(tree_nodes: DataFrame, targets: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales per (member, item_group, month) summed up both trees to the targets' nodes."""
    targets = targets.select("sales_person", "item_group").distinct()
    persons = descendants_of(tree_nodes, "sales_person", targets.select(F.col("sales_person").alias("ancestor")))
    groups = descendants_of(tree_nodes, "item_group", targets.select(F.col("item_group").alias("ancestor")))
    rolled = (
        sales.join(persons.select(F.col("ancestor").alias("sales_person"), F.col("descendant").alias("member")), "member")
        .join(groups.select(F.col("ancestor").alias("target_group"), F.col("descendant").alias("item_group")), "item_group")
        .join(targets.withColumnRenamed("item_group", "target_group"), ["sales_person", "target_group"], "left_semi")
        .groupBy("sales_person", F.col("target_group").alias("item_group"), "month")
        .agg(F.sum("qty").alias("qty"), F.sum("amount").alias("amount"))
    )
    grid = targets.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    return grid.join(rolled, ["sales_person", "item_group", "month"], "left").select(
        "sales_person", "item_group", F.col("month").cast("int").alias("month"),
        F.coalesce(F.col("qty").cast("double"), F.lit(0.0)).alias("achieved_qty"),
        F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("achieved_amount"),
    )


def monthly_variance(tree_nodes: DataFrame, sales_orders: DataFrame, order_lines: DataFrame, fiscal_year,
                     target_on: str, sales_person: str | None = None, item_group: str | None = None,
                     month: int | None = None) -> DataFrame:
    """Long form ``(sales_person, item_group, month, target, achieved)`` for one measure, of all months or one."""
    measure = MEASURES[target_on]
    monthly = monthly_targets(tree_nodes, fiscal_year)
    targets = sales_targets(tree_nodes, fiscal_year)
    if sales_person is not None:
        monthly = monthly.where(F.col("sales_person") == sales_person)
        targets = targets.where(F.col("sales_person") == sales_person)
    if item_group is not None:
        monthly = monthly.where(F.col("item_group") == item_group)
        targets = targets.where(F.col("item_group") == item_group)
    if month is not None:
        monthly = monthly.where(F.col("month") == month)
    achieved = achieved_rollup(tree_nodes, sales_orders, order_lines, fiscal_year, targets, month)
    return monthly.join(achieved, ["sales_person", "item_group", "month"], "left").select(
        "sales_person", "item_group", "month",
        F.col(f"target_{measure}").alias("target"),
        F.coalesce(F.col(f"achieved_{measure}"), F.lit(0.0)).alias("achieved"),
    )


def target_variance(tree_nodes: DataFrame, sales_orders: DataFrame, order_lines: DataFrame, fiscal_year,
                    period: str, target_on: str, sales_person: str | None = None) -> DataFrame:
    """Per target and period (``period_index`` 1..) plus the year (``period_index`` 0).

    Each month row feeds both its period and the year in one aggregation
    (an exploded pair of indexes), so the year totals need no second pass.
    """
    long = monthly_variance(tree_nodes, sales_orders, order_lines, fiscal_year, target_on, sales_person)
    keyed = long.withColumn("period_index", F.explode(F.array(period_of_month(F.col("month"), period), F.lit(0))))
    return (
        keyed.groupBy("sales_person", "item_group", "period_index")
        .agg(F.sum("target").alias("target"), F.sum("achieved").alias("achieved"))
        .select("sales_person", "item_group", F.col("period_index").cast("int").alias("period_index"),
                "target", "achieved", (F.col("target") - F.col("achieved")).alias("variance"))
    )


def target_variance_current_month(tree_nodes: DataFrame, sales_orders: DataFrame, order_lines: DataFrame,
                                  as_of, fiscal_year, target_on: str) -> DataFrame:
    """The month of ``as_of``, taken by name within ``fiscal_year``; no year totals."""
    month = date.fromisoformat(str(as_of)[:10]).month
    long = monthly_variance(tree_nodes, sales_orders, order_lines, fiscal_year, target_on, month=month)
    return long.select(
        "sales_person", "item_group", "target", "achieved", (F.col("target") - F.col("achieved")).alias("variance")
    )


def target_variance_summary(spark, tree_nodes: DataFrame, sales_orders: DataFrame, order_lines: DataFrame,
                            fiscal_year, target_on: str, item_group: str) -> DataFrame:
    """Sum over all targets of one item group: quarters 1-4 and the year (0), always five rows."""
    long = monthly_variance(tree_nodes, sales_orders, order_lines, fiscal_year, target_on, item_group=item_group)
    keyed = long.withColumn("period_index", F.explode(F.array(period_of_month(F.col("month"), "Quarterly"), F.lit(0))))
    sums = keyed.groupBy("period_index").agg(F.sum("target").alias("target"), F.sum("achieved").alias("achieved"))
    periods = spark.range(0, 5).select(F.col("id").cast("int").alias("period_index"))
    return (
        periods.join(sums, "period_index", "left")
        .select(
            F.col("period_index").cast("int").alias("period_index"),
            F.coalesce("target", F.lit(0.0)).alias("target"),
            F.coalesce("achieved", F.lit(0.0)).alias("achieved"),
        )
        .withColumn("variance", F.col("target") - F.col("achieved"))
    )
