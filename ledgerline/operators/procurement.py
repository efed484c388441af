"""Procurement and payments: request order dates, SLA, quotation comparison, payment register."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.changelog import first_line_link, latest_states


def request_order_dates(doc_change: DataFrame) -> DataFrame:
    """First and last order dates of each material request, in submit (``seq``) order.

    Only the purchase order's first line (lowest ``idx``) names the request.
    ``min_by`` / ``max_by`` on ``seq``, not on the date: a later submit of an
    earlier-dated order still becomes the last order date.
    """
    po = doc_change.where((F.col("table_name") == "purchase_order") & (F.col("action") == "submit")).select(
        "seq", "doc_date", first_line_link().alias("material_request")
    ).where(F.col("material_request").isNotNull())
    return po.groupBy("material_request").agg(
        F.min_by("doc_date", "seq").alias("ordered_date"), F.max_by("doc_date", "seq").alias("last_ordered_date")
    )


def material_request_sla(doc_change: DataFrame, from_date, to_date) -> DataFrame:
    """Days from each request (posted in range, any docstatus) to its first and last order."""
    mr = latest_states(doc_change, "material_request", ["party", "link_name", "doc_date"]).where(
        F.col("doc_date").between(F.lit(from_date).cast("date"), F.lit(to_date).cast("date"))
    )
    dates = request_order_dates(doc_change)
    return mr.join(dates, mr["name"] == dates["material_request"], "left").select(
        F.col("name").alias("material_request"),
        F.col("party").alias("customer"),
        F.col("link_name").alias("sales_order"),
        F.col("doc_date").alias("posting_date"),
        F.col("ordered_date").alias("first_po_date"),
        F.col("last_ordered_date").alias("last_po_date"),
        F.datediff("ordered_date", "doc_date").alias("days_to_first"),
        F.datediff("last_ordered_date", "doc_date").alias("days_to_last"),
    )


def request_order_dates_after_cancel(doc_change: DataFrame) -> DataFrame:
    """After purchase orders are cancelled, each affected request's last order date.

    Taken from the most recently changed (highest state ``seq``) live order
    naming the request on any line; with none left both dates clear.
    """
    cancels = doc_change.where((F.col("table_name") == "purchase_order") & (F.col("action") == "cancel"))
    affected = cancels.select(F.explode("lines.link_name").alias("material_request")).where(
        F.col("material_request").isNotNull()
    ).distinct()
    live = latest_states(doc_change, "purchase_order", ["docstatus", "doc_date", "lines"]).where(F.col("docstatus") == 1)
    naming = live.select(
        "state_seq", "doc_date", F.explode(F.array_distinct(F.col("lines.link_name"))).alias("material_request")
    ).where(F.col("material_request").isNotNull())
    best = naming.groupBy("material_request").agg(F.max_by("doc_date", "state_seq").alias("last_ordered_date"))
    return affected.join(best, "material_request", "left").select(
        "material_request", "last_ordered_date", F.col("last_ordered_date").isNull().alias("cleared")
    )


def supplier_quote_comparison(doc_change: DataFrame, name: str | None = None, supplier: str | None = None,
                              material_request: str | None = None, item_code: str | None = None) -> DataFrame:
    """Matching supplier quotations expanded to all their lines.

    Line filters choose quotations, and both must hold on one line. Header
    values (quotation, supplier, grand total) show on the first line only.
    Presented newest quotation first, lines by ``idx``.
    """
    sq = latest_states(doc_change, "supplier_quotation", ["docstatus", "party", "amount", "lines"]).where(
        (F.col("docstatus") != 2) & (F.size("lines") > 0)
    )
    if name is not None:
        sq = sq.where(F.col("name") == name)
    if supplier is not None:
        sq = sq.where(F.col("party") == supplier)
    if material_request is not None or item_code is not None:
        def line_ok(ln):
            cond = F.lit(True)
            if material_request is not None:
                cond = cond & (ln["link_name"] == material_request)
            if item_code is not None:
                cond = cond & (ln["item_code"] == item_code)
            return cond
        sq = sq.where(F.exists("lines", line_ok))
    lines = sq.select("name", "state_seq", "party", "amount", F.explode("lines").alias("ln"),
                      F.array_min(F.col("lines.idx")).alias("_first"))
    first = F.col("ln.idx") == F.col("_first")
    return lines.select(
        F.col("name").alias("quotation_name"),
        F.col("ln.idx").alias("line_idx"),
        F.when(first, F.col("name")).alias("quotation"),
        F.col("ln.link_name").alias("material_request"),
        F.when(first, F.col("party")).alias("supplier"),
        F.col("ln.item_code").alias("item_code"),
        F.col("ln.item_name").alias("item_name"),
        F.col("ln.qty").alias("qty"),
        F.col("ln.rate").alias("rate"),
        F.when(first, F.col("amount")).alias("grand_total"),
        "state_seq",
    ).orderBy(F.desc("state_seq"), "line_idx").drop("state_seq")


def payment_register(doc_change: DataFrame, date) -> DataFrame:
    """One day's submitted receipts, then payments, each by name descending, then a total row."""
    pe = latest_states(doc_change, "payment_entry", ["docstatus", "doc_date", "kind", "party_type", "party", "amount"])
    day = pe.where(
        (F.col("docstatus") == 1) & (F.col("doc_date") == F.lit(date).cast("date")) & F.col("kind").isin("Receive", "Pay")
    )
    amount = F.col("amount").cast("decimal(38,6)")
    zero = F.lit(0).cast("decimal(38,6)")
    rows = day.select(
        F.col("name").alias("payment"), F.col("kind").alias("payment_type"), F.col("doc_date").alias("posting_date"),
        "party_type", "party",
        F.when(F.col("kind") == "Pay", amount).otherwise(zero).alias("paid_amount"),
        F.when(F.col("kind") == "Receive", amount).otherwise(zero).alias("received_amount"),
        F.lit(False).alias("is_total"),
        F.when(F.col("kind") == "Receive", 0).otherwise(1).alias("_block"),
    )
    return with_total_row(rows, ["paid_amount", "received_amount"], order=[F.col("_block"), F.desc("payment")])


def with_total_row(rows: DataFrame, sums: list[str], order: list | None = None) -> DataFrame:
    """Append one ``is_total`` row holding the sums of ``sums`` (zero on no rows).

    Non-summed columns are NULL on the total row. ``order`` sorts the detail
    rows; the total row always comes last. ``rows`` must carry a boolean
    ``is_total`` and may carry helper columns starting with ``_``.
    """
    total = rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(rows.schema[c].dataType).alias(c) for c in sums])
    for field in rows.schema.fields:
        if field.name not in sums:
            value = F.lit(True) if field.name == "is_total" else F.lit(None).cast(field.dataType)
            total = total.withColumn(field.name, value)
    total = total.select(*rows.columns)
    keyed = rows.withColumn("_last", F.lit(0)).unionByName(total.withColumn("_last", F.lit(1)))
    keys = [F.col("_last")] + list(order or [])
    helpers = [c for c in keyed.columns if c.startswith("_")]
    return keyed.orderBy(*keys).drop(*helpers)


def purchase_price_check(doc_change: DataFrame, days: int = 365) -> DataFrame:
    """What each purchased item cost against the lowest price that any supplier had quoted in the ``days`` before the order.

    Offers are first reduced to the best one per item and day. A window over an item's days then
    finds the best of each ordered day, so work grows with the number of days, not with
    orders times offers, even for an item that is in a tenth of all lines.
    """
    def lines(table: str, *columns: str) -> DataFrame:
        states = latest_states(doc_change, table, ["docstatus", "party", "doc_date", "lines"]).where(F.col("docstatus") == 1)
        return states.select("name", *columns, "doc_date", F.explode("lines").alias("line")).select(
            "name", *columns, "doc_date", F.col("line.idx").alias("idx"), F.col("line.item_code").alias("item_code"),
            F.col("line.qty").alias("qty"), F.col("line.rate").alias("rate"))

    ordered = lines("purchase_order", "party")
    # the greatest of these is the lowest rate, then the latest day, then the highest name
    best = lines("supplier_quotation").where((F.col("rate") > 0) & F.col("item_code").isNotNull()).groupBy("item_code", "doc_date").agg(
        F.max(F.struct((-F.col("rate")).alias("below"), "doc_date", "name")).alias("offer"))
    asked = ordered.where(F.col("item_code").isNotNull()).select("item_code", "doc_date").distinct()
    both = best.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    before = Window.partitionBy("item_code").orderBy(F.datediff("doc_date", F.lit("2000-01-01").cast("date"))).rangeBetween(-days, 0)
    found = both.withColumn("best", F.max("offer").over(before)).where("asked").select("item_code", "doc_date", "best")
    rate = -F.col("best.below")
    return ordered.join(found, ["item_code", "doc_date"], "left").select(
        F.col("name").alias("purchase_order"), F.col("party").alias("supplier"), "idx", "item_code", "qty", "rate",
        rate.cast("decimal(18,6)").alias("best_rate"), F.col("best.name").alias("best_quotation"),
        F.round((F.col("rate") - rate) * F.col("qty"), 6).cast("decimal(38,6)").alias("overpaid"))
