"""CRM and sales rules driven by the document change log.

Each rule that the ERP ran per document event (submit, cancel, save) is
computed here for all documents at once: events are grouped by the
document they touch, and "the last event wins" becomes ``max_by(..., seq)``
or ``max(struct(seq, ...))``. Repeated deliveries of an event share its
``seq`` and are identical, so they never change a maximum; sums drop them
first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_set
from ..sources.changelog import events_of, latest_states
from ..sources.tables import drop_copies


def opportunity_quote_totals(doc_change: DataFrame) -> DataFrame:
    """Running total of submitted quotation amounts per opportunity.

    Submit adds, cancel subtracts, a NULL amount counts 0. ``reopened`` when
    the opportunity's last submit or cancel is a cancel that leaves 0.
    """
    ev = events_of(doc_change, "quotation", ["submit", "cancel"]).where(is_set("link_name"))
    signed = F.when(F.col("action") == "submit", 1).otherwise(-1) * F.coalesce(F.col("amount"), F.lit(0))
    return (
        ev.groupBy(F.col("link_name").alias("opportunity"))
        .agg(F.sum(signed).cast("decimal(38,6)").alias("quote_total"), F.max_by("action", "seq").alias("_last"))
        .select("opportunity", "quote_total",
                ((F.col("_last") == "cancel") & (F.col("quote_total") == 0)).alias("reopened"))
    )


def usable_quotations(doc_change: DataFrame) -> DataFrame:
    """Quotations whose current state is not cancelled and names an opportunity."""
    q = latest_states(doc_change, "quotation", ["docstatus", "link_name", "kind", "party"])
    return q.where((F.col("docstatus") != 2) & is_set("link_name")).select(
        F.col("name").alias("quotation"), F.col("link_name").alias("opportunity")
    )


def opportunity_conversion(doc_change: DataFrame) -> DataFrame:
    """Submitting an order built on a quotation converts its opportunity; cancelling reverts it."""
    orders = doc_change.where((F.col("table_name") == "sales_order") & F.col("action").isin("submit", "cancel"))
    mapped = orders.select("seq", "action", F.explode("lines").alias("ln")).select(
        "seq", "action", F.col("ln.link_name").alias("quotation")
    )
    mapped = mapped.join(usable_quotations(doc_change), "quotation")
    return (
        mapped.groupBy("opportunity")
        .agg(F.max(F.struct("seq", "action")).alias("d"))
        .select(
            "opportunity",
            F.when(F.col("d.action") == "submit", "Converted").otherwise("Quotation").alias("status"),
            F.col("d.seq").alias("decided_by"),
        )
    )


def lost_quote_cascade(doc_change: DataFrame) -> DataFrame:
    """An edit after submit marks the opportunity Lost, and a lead Lost Quotation."""
    ev = doc_change.where(
        (F.col("table_name") == "quotation") & (F.col("action") == "update_after_submit") & is_set("link_name")
    )
    opp = ev.select(F.lit("opportunity").alias("table_name"), F.col("link_name").alias("name"),
                    F.lit("Lost").alias("status"), "seq")
    lead = ev.where((F.col("kind") == "Lead") & is_set("party")).select(
        F.lit("crm_lead").alias("table_name"), F.col("party").alias("name"), F.lit("Lost Quotation").alias("status"), "seq"
    )
    return opp.unionByName(lead).groupBy("table_name", "name").agg(F.first("status").alias("status"),
                                                                   F.max("seq").alias("seq"))


def lead_followup_sync(doc_change: DataFrame, leads: DataFrame) -> DataFrame:
    """Opportunities raised from leads copy their next contact back and pass on Lost.

    ``contact_date`` is returned as a zoned timestamp, read in the session's
    time zone like every other event time.
    """
    ev = doc_change.where(
        (F.col("table_name") == "opportunity") & (F.col("action") == "save") & (F.col("kind") == "Lead")
        & is_set("link_name")
    )
    usable = F.col("contact_date").isNotNull() & is_set("contact_by")
    out = ev.groupBy(F.col("link_name").alias("lead")).agg(
        F.max(F.when(usable, F.struct("seq", "contact_by", "contact_date"))).alias("c"),
        F.bool_or(F.col("status") == "Lost").alias("lost"),
    )
    return out.join(leads.select(F.col("name").alias("lead")), "lead", "left_semi").select(
        "lead", F.col("c.contact_by").alias("contact_by"), F.col("c.contact_date").cast("timestamp").alias("contact_date"),
        F.coalesce("lost", F.lit(False)).alias("lost"),
    )


def lead_owner_sync(leads: DataFrame) -> DataFrame:
    """A lead's non-empty next-contact user becomes its owner."""
    return leads.where(is_set("contact_by")).select(
        F.col("name").alias("lead"), F.col("contact_by").alias("lead_owner"), F.col("lead_owner").alias("old_owner"),
        (~F.col("lead_owner").eqNullSafe(F.col("contact_by"))).alias("changed"),
    )


def phone_number_allocation(doc_change: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Each routed number goes to the customer of its latest submitted order; a cancel frees it.

    The per-number winner is ``max(struct(seq, ...))``; a number routed by
    many orders is a hot key, which the map-side partial aggregate absorbs.
    """
    ev = doc_change.where((F.col("table_name") == "sales_order") & F.col("action").isin("submit", "cancel")).select(
        "seq", "name", "action"
    )
    routed = ev.join(sales_orders.select("name", "customer", "call_routing"), "name").select(
        "seq", "name", "action", "customer", F.explode("call_routing").alias("r")
    )
    won = routed.groupBy(F.col("r.did_no").alias("did_no")).agg(
        F.max(F.struct("seq", "action", "customer", F.col("r.call_center_number").alias("ccn"), "name")).alias("w")
    )
    submit = F.col("w.action") == "submit"
    return won.select(
        "did_no",
        F.when(submit, F.col("w.customer")).alias("customer"),
        F.when(submit, F.col("w.ccn")).alias("call_center_no"),
        F.when(submit, F.col("w.name")).alias("sales_order"),
        F.when(submit, 1).otherwise(0).alias("in_use"),
    )


def dormant_customers(customers: DataFrame, sales_orders: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Enabled customers older than ``days`` with no order of any status in the last ``days``.

    One aggregation of orders per customer gives both the last order date
    and whether one falls in the window; the hot customer key is absorbed by
    the partial aggregate before the shuffle.
    """
    day = F.lit(as_of).cast("date")
    window_start = F.date_sub(day, days)
    per_customer = sales_orders.groupBy("customer").agg(
        F.max("transaction_date").alias("last_order_date"),
        F.bool_or(F.col("transaction_date").between(window_start, day)).alias("recent"),
    )
    cand = customers.where((F.col("disabled") == 0) & (F.to_date("creation") < window_start)).select(
        F.col("name").alias("customer")
    )
    return cand.join(per_customer, "customer", "left").where(~F.coalesce("recent", F.lit(False))).select(
        "customer", "last_order_date"
    )


def sales_owner_lookup(tree_nodes: DataFrame, employees: DataFrame) -> DataFrame:
    """Sales person -> employee -> user id and employee name."""
    sp = tree_nodes.where(F.col("tree") == "sales_person").select(F.col("name").alias("sales_person"), "employee")
    emp = employees.select(F.col("name").alias("employee"), "user_id", "employee_name")
    return sp.join(emp, "employee", "left").select("sales_person", "employee", "user_id", "employee_name")


def lead_conversion_funnel(leads: DataFrame, doc_change: DataFrame, sales_orders: DataFrame,
                           order_lines: DataFrame) -> DataFrame:
    """Leads per creation month and sales person that reached an opportunity, a quotation and an order.

    Each stage counts on its own. A submitted quotation belongs to the lead it was made for, or
    to the lead of its opportunity; a submitted order's lines belong to the lead of their
    quotation. Lines are summed per quotation before any lead is joined, so a quotation that
    many lines name stays one row.
    """
    opportunities = latest_states(doc_change, "opportunity", ["kind", "link_name"]).where(F.col("kind") == "Lead").select(
        F.col("name").alias("opportunity"), F.col("link_name").alias("opportunity_lead"))
    quotations = latest_states(doc_change, "quotation", ["kind", "party", "link_name", "docstatus"]).where(F.col("docstatus") == 1)
    quotations = quotations.join(opportunities, F.col("link_name") == F.col("opportunity"), "left").select(
        F.col("name").alias("quotation"), F.when(F.col("kind") == "Lead", F.col("party")).otherwise(F.col("opportunity_lead")).alias("lead"))
    lines = drop_copies(order_lines.where(F.col("prevdoc_docname").isNotNull())
                        .select("parent", "idx", "prevdoc_docname", "base_net_amount"), ["parent", "idx"])
    submitted = sales_orders.where(F.col("docstatus") == 1).select(F.col("name").alias("parent"))
    ordered = lines.join(submitted, "parent", "left_semi").groupBy(F.col("prevdoc_docname").alias("quotation")).agg(
        F.sum("base_net_amount").alias("amount"))
    quoted = quotations.join(ordered, "quotation", "left").groupBy("lead").agg(
        F.count("amount").alias("orders"), F.sum("amount").alias("amount"))
    with_opportunity = opportunities.select(F.col("opportunity_lead").alias("lead"), F.lit(True).alias("reached")).distinct()
    return (
        leads.select(F.col("name").alias("lead"), F.trunc("creation", "month").alias("month"),
                     F.when(F.col("sales_person") != "", F.col("sales_person")).alias("sales_person"))
        .join(with_opportunity, "lead", "left").join(quoted, "lead", "left")
        .groupBy("month", "sales_person").agg(
            F.count("*").alias("leads"), F.count("reached").alias("with_opportunity"), F.count("orders").alias("with_quotation"),
            F.count_if(F.col("orders") > 0).alias("with_order"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,6)").alias("ordered_amount"))
    )
