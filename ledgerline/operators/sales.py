"""Sales reports: lead funnel, invoice audit, open-invoice statements.

Reports that the ERP computed with one query per person or per order
(``1 + 7P``, ``1 + N``) are single aggregations here: the number of table
scans does not grow with the number of people, orders or customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import date_in_range, is_set
from ..functions.ordering import ordered_join


def lead_totals(leads: DataFrame, from_date, to_date) -> DataFrame:
    """Seven funnel counts per sales person over leads modified in range.

    A lead created in range but modified outside it is counted nowhere.
    """
    pop = leads.where(is_set("sales_person") & date_in_range("modified", from_date, to_date))
    status = F.col("status")
    return pop.groupBy("sales_person").agg(
        F.count_if(date_in_range("creation", from_date, to_date)).alias("created"),
        F.count(F.lit(1)).alias("modified"),
        F.count_if(status == "Interested").alias("interested"),
        F.count_if(status.isin("Call Back", "No Answer")).alias("call_back"),
        F.count_if(status == "Not Interested").alias("not_interested"),
        F.count_if((F.col("lead_type") == "Existing Office") & status.isNotNull()).alias("existing_office"),
        F.count_if((F.col("lead_type") == "New Office") & status.isNotNull()).alias("new_office"),
    )


def invoice_audit(sales_orders: DataFrame, invoices: DataFrame, customer: str | None = None) -> DataFrame:
    """Per open order: planned, actual and pending invoices, with invoice and subscription lists.

    Counts are partial aggregates per order; the three lists come from
    ``ordered_join``, so an order with a very large share of the invoices is
    sorted in many tasks. Both are left-joined to the open orders. An
    invoice with two subscriptions is listed twice but counted once; the
    subscription and date lists skip invoices without a subscription.
    """
    orders = sales_orders.where(
        (F.col("docstatus") < 2) & ~F.col("status").isin("Completed", "Closed")
    )
    if customer is not None:
        orders = orders.where(F.col("customer") == customer)
    counted = invoices.where(
        (F.col("docstatus") < 2) & ~F.col("status").isin("Return", "Credit Note Issued") & F.col("sales_order").isNotNull()
    )
    pairs = counted.select("sales_order", "name", F.explode_outer("subscriptions").alias("s")).select(
        "sales_order", "name", F.col("s.subscription").alias("subscription"), F.col("s.next_schedule_date").alias("next_date")
    )
    actual = pairs.groupBy("sales_order").agg(F.count_distinct("name").alias("actual"))
    has_sub = F.col("subscription").isNotNull()
    lists = ordered_join(pairs, ["sales_order"], [F.col("name"), F.col("subscription")], {
        "invoices": F.col("name"),
        "subscriptions": F.col("subscription"),
        "next_invoice_dates": F.when(has_sub, F.coalesce(F.date_format("next_date", "yyyy-MM-dd"), F.lit(""))),
    })
    out = orders.select(
        "customer", F.col("name").alias("sales_order"), F.col("contract_start_date").alias("start_date"),
        F.col("contract_end_date").alias("end_date"), F.size("payment_schedule").alias("planned"),
    ).join(actual, "sales_order", "left").join(lists, "sales_order", "left")
    return out.select(
        "customer", "sales_order", "start_date", "end_date",
        F.col("planned").cast("int").alias("planned"),
        F.coalesce("actual", F.lit(0)).cast("int").alias("actual"),
        F.coalesce("invoices", F.lit("")).alias("invoices"),
        (F.col("planned") - F.coalesce("actual", F.lit(0))).cast("int").alias("pending"),
        F.coalesce("subscriptions", F.lit("")).alias("subscriptions"),
        F.coalesce("next_invoice_dates", F.lit("")).alias("next_invoice_dates"),
    )


def open_invoice_statements(invoices: DataFrame) -> DataFrame:
    """Weekly statement per customer and currency of Unpaid and Overdue invoices.

    Invoices ordered by due date (missing last), then name. Recipients are
    the notification address, else the contact email, distinct in
    first-seen order; contacts likewise.

    One customer may hold a large share of the open invoices, and its row carries all of their
    names. The invoices are range-partitioned on (customer, currency, due date, name), and each
    partition sums up its stretch of a customer once: count, total, names, and the addresses in
    first-seen order. The customer's row then joins a few stretches in order. No task sorts or
    gathers a whole customer's invoices.
    """
    keys = ["customer", "currency"]
    recipient = F.when(is_set("notification_mail"), F.col("notification_mail")).otherwise(F.col("contact_email"))
    rows = invoices.where(F.col("status").isin("Unpaid", "Overdue") & (F.col("dont_send_email") == 0)).select(
        *keys, "outstanding_amount", F.struct(
            F.struct(F.col("due_date").isNull().alias("no_due"), "due_date", "name").alias("place"), "name",
            recipient.alias("recipient"), F.col("contact_display").alias("contact")).alias("row"))

    def seen(column: str) -> F.Column:
        return F.array_compact(F.array_distinct(F.col("rows").getField(column)))

    stretches = rows.repartitionByRange(*keys, "row.place").groupBy(*keys, F.spark_partition_id().alias("stretch")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("outstanding_amount").alias("amount"), F.array_sort(F.collect_list("row")).alias("rows")
    ).select(*keys, "invoices", "amount", F.struct(
        F.col("rows")[0]["place"].alias("place"), F.array_join(F.col("rows").getField("name"), ",").alias("names"),
        seen("recipient").alias("recipients"), seen("contact").alias("contacts")).alias("part"))
    parts = stretches.groupBy(*keys).agg(
        F.sum("invoices").alias("invoice_count"), F.sum("amount").cast("decimal(38,6)").alias("total_outstanding"),
        F.array_sort(F.collect_list("part")).alias("parts"))

    def joined(column: str) -> F.Column:
        return F.array_join(F.array_distinct(F.flatten(F.col("parts").getField(column))), ",").alias(column)

    return parts.select(*keys, "invoice_count", "total_outstanding", F.array_join(F.col("parts").getField("names"), ",").alias("invoices"),
                        joined("recipients"), joined("contacts"))


def cash_forecast(invoices: DataFrame, sales_orders: DataFrame, as_of) -> DataFrame:
    """Money expected per month and currency: what is owed on invoices, and what open orders have still to invoice.

    An order's payment schedule is invoiced from its start: as many of its first entries as it has
    invoices. Dates that are missing or before the month of ``as_of`` count in that month.
    """
    this_month = F.trunc(F.lit(as_of).cast("date"), "month")

    def month(day: F.Column) -> F.Column:
        return F.greatest(F.trunc(day, "month"), this_month).alias("month")

    real = invoices.where(~F.col("status").isin("Return", "Credit Note Issued"))
    money = "decimal(38,6)"
    owed = real.where((F.col("docstatus") == 1) & (F.col("outstanding_amount") != 0)).select(
        month(F.coalesce("due_date", "posting_date")), "currency", F.col("outstanding_amount").cast(money).alias("receivable"),
        F.lit(0).cast(money).alias("to_invoice"))
    invoiced = real.where((F.col("docstatus") < 2) & F.col("sales_order").isNotNull()).groupBy(
        F.col("sales_order").alias("name")).agg(F.count(F.lit(1)).cast("int").alias("invoiced"))
    orders = sales_orders.where((F.col("docstatus") == 1) & ~F.col("status").isin("Completed", "Closed") & (F.size("payment_schedule") > 0))
    entries = orders.join(invoiced, "name", "left").select(
        "currency", F.coalesce("invoiced", F.lit(0)).alias("invoiced"), F.posexplode(F.array_sort("payment_schedule")).alias("place", "entry"))
    planned = entries.where(F.col("place") >= F.col("invoiced")).select(
        month(F.col("entry.due_date")), "currency", F.lit(0).cast(money).alias("receivable"),
        F.coalesce(F.col("entry.payment_amount").cast(money), F.lit(0).cast(money)).alias("to_invoice"))
    sums = owed.unionByName(planned).groupBy("month", "currency").agg(
        F.sum("receivable").cast(money).alias("receivable"), F.sum("to_invoice").cast(money).alias("to_invoice"))
    return sums.withColumn("expected", (F.col("receivable") + F.col("to_invoice")).cast(money))
