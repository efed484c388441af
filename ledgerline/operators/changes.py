"""Change-log ingest, current-state snapshots and nested documents.

* ``change_log_events``: one row per distinct event with ``valid`` and
  ``late`` flags, ready to append to a partitioned event table.
* ``document_snapshot``: the current state of every document.
* ``document_status_periods``: the status history of every document.
* ``nest_order_lines``: orders with their ordered lines (parent + child).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.changelog import DOCSTATUS_OF_ACTION
from ..sources.tables import drop_copies

# Width of the seq ranges used for the running maximum of event times. Each
# range is one window partition; the per-range maxima (one row per range)
# form the small table that carries the maximum across ranges.
SEQ_BLOCK = 1 << 20


def _expected_docstatus(action: F.Column) -> F.Column:
    expr = None
    for name, status in DOCSTATUS_OF_ACTION.items():
        expr = (F.when(action == name, F.lit(status)) if expr is None else expr.when(action == name, F.lit(status)))
    return expr


def running_max_before(events: DataFrame, order_col: str, value_col: str, out_col: str,
                       block: int = SEQ_BLOCK, floor: F.Column | None = None) -> DataFrame:
    """Add ``out_col``: the maximum of ``value_col`` over rows with a lower ``order_col``.

    A prefix maximum over the whole table without a single-partition
    window: rows are cut into ``order_col`` ranges of width ``block``; each
    range's maximum is computed by an aggregate, the maxima of all earlier
    ranges by a window over that small per-range table, and the in-range
    part by a window partitioned by range. ``floor`` (a literal) is a
    maximum already known from rows stored earlier.
    """
    blocked = events.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block)).cast("long"))
    per_block = blocked.groupBy("_blk").agg(F.max(value_col).alias("_bmax"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select("_blk", F.max("_bmax").over(earlier).alias("_carry"))
    within = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = blocked.join(carried, "_blk", "left").withColumn("_in", F.max(value_col).over(within))
    parts = [F.col("_carry"), F.col("_in")] + ([floor] if floor is not None else [])
    return out.withColumn(out_col, F.greatest(*parts)).drop("_blk", "_carry", "_in")


def change_log_events(doc_change: DataFrame, after_seq: int | None = None,
                      known_max_time=None) -> DataFrame:
    """Distinct events with ``valid`` and ``late`` flags.

    ``valid``: a known action whose docstatus agrees with it (save 0,
    submit 1, cancel 2, update_after_submit 1). ``late``: some event with a
    lower seq has a later event time. ``after_seq`` keeps only events past
    an earlier run's last seq; ``known_max_time`` is that run's latest event
    time, so lateness stays exact across runs.
    """
    ev = doc_change.select("seq", "table_name", "name", "action", "docstatus", "event_time")
    if after_seq is not None:
        ev = ev.where(F.col("seq") > after_seq)
    ev = drop_copies(ev, ["seq"])
    expected = _expected_docstatus(F.col("action"))
    ev = ev.withColumn("valid", F.coalesce(expected.isNotNull() & (F.col("docstatus") == expected), F.lit(False)))
    floor = F.lit(known_max_time).cast("timestamp") if known_max_time is not None else None
    ev = running_max_before(ev, "seq", "event_time", "_prev_max", floor=floor)
    return ev.withColumn("late", F.coalesce(F.col("event_time") < F.col("_prev_max"), F.lit(False))).drop("_prev_max")


SNAPSHOT_COLUMNS = ["action", "docstatus", "status", "party", "link_name", "doc_date", "amount"]


def document_snapshot(doc_change: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current state of every document: its highest-seq event, ``last_seq`` and distinct ``events``.

    Redelivered events (equal ``seq``) can't change which event is the latest, only the count. They
    are found by the documents' keys and ``seq`` alone, so no other column is shuffled for them.
    """
    event = ["table_name", "name", "seq"]
    copies = drop_copies(doc_change.select(*event), event, count_as="_copies")
    return latest_events(doc_change, copies.withColumn("_repeats", F.col("_copies") - 1), columns or SNAPSHOT_COLUMNS)


def latest_events(events: DataFrame, repeats: DataFrame, columns: list[str]) -> DataFrame:
    """Each document's highest-seq event, and how many ``events`` it has without the ``_repeats``.

    Maximum and sum are partial aggregates: a document with a very long history is reduced to one
    row per task before the shuffle on the document key.
    """
    latest = F.when(F.col("seq").isNotNull(), F.struct("seq", *columns))
    counted = events.select("table_name", "name", latest.alias("_latest"), F.lit(1).alias("events"))
    taken_off = repeats.where("_repeats > 0").select("table_name", "name", (-F.col("_repeats")).alias("events"))
    return (
        counted.unionByName(taken_off, allowMissingColumns=True)
        .groupBy("table_name", "name")
        .agg(F.max("_latest").alias("_latest"), F.sum("events").alias("events"))
        .select("table_name", "name", F.col("_latest.seq").alias("last_seq"), "events", *[f"_latest.{c}" for c in columns])
    )


LINE_FIELDS = ("item_code", "item_name", "item_group", "stock_qty", "base_net_amount")


def nest_order_lines(sales_orders: DataFrame, order_lines: DataFrame, fields=LINE_FIELDS) -> DataFrame:
    """Orders with their distinct lines in ``idx`` order; orders without lines included.

    The lines are shuffled once, on their order; repeated lines are dropped
    and orders put together where they land. ``lines`` is the nested view
    with ``fields`` of each line (``item_code`` among them), and only these
    columns are read; the summary columns are ``line_count``, ``item_codes``
    and ``net_total``.
    """
    columns = dict.fromkeys(["parent", "idx", *fields, "base_net_amount"])
    per_order = (
        drop_copies(order_lines.select(*columns).repartition("parent"), ["parent", "idx"])
        .groupBy("parent")
        .agg(F.array_sort(F.collect_list(F.struct("idx", *fields))).alias("lines"), F.sum("base_net_amount").alias("net_total"))
    )
    return sales_orders.select(F.col("name").alias("sales_order"), "customer").join(
        per_order, F.col("sales_order") == F.col("parent"), "left"
    ).select(
        "sales_order", "customer",
        F.coalesce(F.size("lines"), F.lit(0)).cast("int").alias("line_count"),
        F.coalesce(F.array_join(F.col("lines.item_code"), ","), F.lit("")).alias("item_codes"),
        F.coalesce(F.col("net_total"), F.lit(0)).cast("decimal(38,6)").alias("net_total"),
        "lines",
    )


def asset_custody(doc_change: DataFrame) -> DataFrame:
    """Holder of each asset after submitted Acknowledged handovers and Received returns."""
    ev = doc_change.where(
        (F.col("action") == "submit")
        & (((F.col("table_name") == "asset_handover") & (F.col("status") == "Acknowledged"))
           | ((F.col("table_name") == "asset_return") & (F.col("status") == "Received")))
        & F.col("link_name").isNotNull()
    )
    handover = F.col("table_name") == "asset_handover"
    won = ev.groupBy(F.col("link_name").alias("asset")).agg(
        F.max(F.struct(
            "seq",
            F.when(handover, F.col("party")).otherwise(F.lit("Company")).alias("holder"),
            F.when(handover, F.col("party")).alias("employee"),
            F.when(handover, F.col("doc_date")).alias("handover_date"),
        )).alias("w")
    )
    return won.select("asset", F.col("w.holder").alias("in_possession_with"), F.col("w.employee").alias("employee"),
                      F.col("w.handover_date").alias("handover_date"))


def document_status_periods(doc_change: DataFrame, block: int = SEQ_BLOCK) -> DataFrame:
    """Which status each document had, from when to when.

    Neighbouring events with one status form a period. Event times can run backwards, so an
    event's moment is the latest time seen in its document so far. Repeated deliveries are
    dropped.

    Events are shuffled once, to their document. Only a document with more than an eighth of ``block``
    events is cut into ``seq`` blocks of width ``block``, so no task holds more of one document however
    long its history is. One row per such block then tells what came before it and how its last period ends.
    """
    # a struct, as two documents without a name are equal then
    events = doc_change.where("seq is not null").select(F.struct("table_name", "name").alias("document"), "seq", "status", "event_time")
    # at most one document for every eighth of a block of events, so this table stays small
    cut = F.col("count") > block // 8
    long = F.broadcast(events.groupBy("document").count().where(cut))
    seq_block = F.when(cut, F.floor(F.col("seq") / block)).otherwise(0).alias("_blk")
    columns = ["document", seq_block, "seq", "status", "event_time"]
    runs = _status_runs(events.join(long, "document", "left").select(*columns))
    around = _around_blocks(_status_runs(events.join(long, "document").select(*columns)))

    next_run = F.lead(F.struct("_from")).over(Window.partitionBy("document", "_blk").orderBy("_run"))
    last, goes_on, known = F.col("_next_run").isNull(), F.coalesce("_goes_on", F.lit(False)), F.col("_known")
    return (
        runs.withColumn("_next_run", next_run)
        .join(around, ["document", "_blk"], "left")
        .where(~goes_on | (F.col("_run") > 0))
        .withColumn("period", (F.coalesce("_begun", F.lit(0)) + F.col("_run") + 1 - goes_on.cast("int")).cast("int"))
        .select(
            "document.*", "period", "status", "first_seq",
            (F.col("events") + F.when(last, F.coalesce("_more", F.lit(0))).otherwise(0)).alias("events"),
            F.coalesce(F.greatest("_from", "_before"), F.when(known["period"] == F.col("period"), known["moment"])).alias("entered_at"),
            F.coalesce(F.when(last, F.col("_next")).otherwise(F.greatest("_next_run._from", "_before")),
                       F.when(known["period"] == F.col("period") + 1, known["moment"])).alias("left_at"))
    )


def _status_runs(events: DataFrame) -> DataFrame:
    """Runs of equal status in each block of a document, numbered from 0."""
    in_block = Window.partitionBy("document", "_blk").orderBy("seq")
    return (
        drop_copies(events.repartition("document", "_blk"), ["document", "_blk", "seq"])
        .withColumn("_new", (F.row_number().over(in_block) > 1) & ~F.col("status").eqNullSafe(F.lag("status").over(in_block)))
        .withColumn("_moment", F.max("event_time").over(in_block))
        .withColumn("_run", F.sum(F.col("_new").cast("int")).over(in_block))
        .groupBy("document", "_blk", "_run")
        .agg(F.max("status").alias("status"), F.min("seq").alias("first_seq"), F.count("*").alias("events"),
             F.min("_moment").alias("_from"), F.max("_moment").alias("_to"))
    )


def _around_blocks(runs: DataFrame) -> DataFrame:
    """What each block of a document needs to know of the document's other blocks.

    * ``_goes_on``: whether its first run belongs to a period begun earlier
    * ``_begun``, ``_before``: periods begun, and the latest time seen, in earlier blocks
    * ``_more``, ``_next``: events that later blocks add to its last period, and when the next one begins
    * ``_known``: the document's first period with a time, as its first events may have none
    """
    by_block = Window.partitionBy("document").orderBy("_blk")
    earlier = by_block.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("document").orderBy(F.desc("_blk")).rowsBetween(Window.unboundedPreceding, -1)
    document = by_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first, second, timed, goes_on = F.col("_first"), F.col("_second"), F.col("_timed"), F.col("_goes_on")
    seen_before = F.col("_seen") - F.col("_events")

    def begins(after, moment):
        return F.struct(after.alias("after"), F.greatest(moment, "_before").alias("moment"))

    # the first period that begins in a block: the document's events before it, and its moment
    new_period = F.when(~goes_on, begins(seen_before, first["_from"])).when(second.isNotNull(), begins(seen_before + first["events"], second["_from"]))
    known = F.struct((F.col("_begun") + timed["_run"] + 1 - goes_on.cast("int")).alias("period"), timed["_from"].alias("moment"))
    return (
        runs.groupBy("document", "_blk")
        .agg(F.min_by(F.struct("status", "events", "_from"), "_run").alias("_first"),
             F.max(F.when(F.col("_run") == 1, F.struct("_from"))).alias("_second"),
             F.min(F.when(F.col("_from").isNotNull(), F.struct("_run", "_from"))).alias("_timed"),
             F.max_by("status", "_run").alias("_last"), F.max("_run").alias("_last_run"),
             F.sum("events").alias("_events"), F.max("_to").alias("_to"))
        .withColumn("_goes_on", (F.row_number().over(by_block) > 1) & first["status"].eqNullSafe(F.lag("_last").over(by_block)))
        .withColumn("_begun", F.coalesce(F.sum(F.col("_last_run") + 1 - goes_on.cast("int")).over(earlier), F.lit(0)))
        .withColumn("_before", F.max("_to").over(earlier))
        .withColumn("_seen", F.sum("_events").over(by_block))
        .withColumn("_total", F.sum("_events").over(document))
        .withColumn("_known", F.first(F.when(timed.isNotNull(), known), ignorenulls=True).over(document))
        .withColumn("_later", F.last(new_period, ignorenulls=True).over(later))
        .select("document", "_blk", "_goes_on", "_begun", "_before", "_known", F.col("_later.moment").alias("_next"),
                (F.coalesce("_later.after", "_total") - F.col("_seen")).alias("_more"))
    )
