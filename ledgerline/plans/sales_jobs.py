"""Runnable sales and CRM jobs over a table folder, with DuckDB reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import changes as ch
from ..operators import crm
from ..operators import sales
from ..sources.tables import Tables
from . import defaults as D

# Distinct events of the change log (repeated deliveries share a seq).
_EVENTS_CTE = "ev AS (SELECT * FROM doc_change QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1)"


def lead_totals_report(spark: SparkSession, folder: str, from_date=D.REPORT_FROM, to_date=D.REPORT_TO) -> DataFrame:
    return sales.lead_totals(Tables(spark, folder).crm_lead, from_date, to_date)


LEAD_TOTALS_REPORT_SQL = f"""
SELECT sales_person,
  count(*) FILTER (WHERE CAST(creation AS DATE) BETWEEN DATE '{D.REPORT_FROM}' AND DATE '{D.REPORT_TO}') AS created,
  count(*) AS modified,
  count(*) FILTER (WHERE status = 'Interested') AS interested,
  count(*) FILTER (WHERE status IN ('Call Back', 'No Answer')) AS call_back,
  count(*) FILTER (WHERE status = 'Not Interested') AS not_interested,
  count(*) FILTER (WHERE lead_type = 'Existing Office' AND status IS NOT NULL) AS existing_office,
  count(*) FILTER (WHERE lead_type = 'New Office' AND status IS NOT NULL) AS new_office
FROM crm_lead
WHERE coalesce(sales_person, '') <> ''
  AND CAST(modified AS DATE) BETWEEN DATE '{D.REPORT_FROM}' AND DATE '{D.REPORT_TO}'
GROUP BY sales_person
"""


def invoice_audit_report(spark: SparkSession, folder: str, customer=None) -> DataFrame:
    t = Tables(spark, folder)
    return sales.invoice_audit(t.sales_order, t.sales_invoice, customer)


INVOICE_AUDIT_REPORT_SQL = """
WITH o AS (SELECT * FROM sales_order WHERE docstatus < 2 AND status NOT IN ('Completed', 'Closed')),
inv AS (SELECT * FROM sales_invoice WHERE docstatus < 2 AND status NOT IN ('Return', 'Credit Note Issued')),
subs AS (SELECT name AS iname, unnest(subscriptions) AS sub FROM inv),
pairs AS (
  SELECT i.sales_order, i.name, s.sub.subscription AS subscription, s.sub.next_schedule_date AS nd
  FROM inv i LEFT JOIN subs s ON s.iname = i.name
)
SELECT o.customer, o.name AS sales_order, o.contract_start_date AS start_date, o.contract_end_date AS end_date,
  CAST(len(o.payment_schedule) AS INT) AS planned,
  CAST((SELECT count(DISTINCT name) FROM inv WHERE inv.sales_order = o.name) AS INT) AS actual,
  coalesce((SELECT string_agg(name, ',' ORDER BY name, subscription NULLS FIRST, nd NULLS FIRST)
            FROM pairs p WHERE p.sales_order = o.name), '') AS invoices,
  CAST(len(o.payment_schedule) - (SELECT count(DISTINCT name) FROM inv WHERE inv.sales_order = o.name) AS INT)
    AS pending,
  coalesce((SELECT string_agg(subscription, ',' ORDER BY name, subscription, nd NULLS FIRST)
            FROM pairs p WHERE p.sales_order = o.name AND subscription IS NOT NULL), '') AS subscriptions,
  coalesce((SELECT string_agg(coalesce(strftime(nd, '%Y-%m-%d'), ''), ',' ORDER BY name, subscription, nd NULLS FIRST)
            FROM pairs p WHERE p.sales_order = o.name AND subscription IS NOT NULL), '') AS next_invoice_dates
FROM o
"""


def open_invoice_statements(spark: SparkSession, folder: str) -> DataFrame:
    return sales.open_invoice_statements(Tables(spark, folder).sales_invoice)


OPEN_INVOICE_STATEMENTS_SQL = """
WITH s AS (
  SELECT *, CASE WHEN coalesce(notification_mail, '') <> '' THEN notification_mail ELSE contact_email END AS rcp,
         row_number() OVER (PARTITION BY customer, currency ORDER BY due_date NULLS LAST, name) AS rn
  FROM sales_invoice WHERE status IN ('Unpaid', 'Overdue') AND dont_send_email = 0
), g AS (
  SELECT customer, currency, count(*) AS invoice_count, CAST(sum(outstanding_amount) AS DECIMAL(38, 6)) AS total,
         string_agg(name, ',' ORDER BY rn) AS invoices
  FROM s GROUP BY customer, currency
), r AS (
  SELECT customer, currency, string_agg(rcp, ',' ORDER BY f) AS recipients
  FROM (SELECT customer, currency, rcp, min(rn) AS f FROM s WHERE rcp IS NOT NULL GROUP BY ALL) GROUP BY ALL
), c AS (
  SELECT customer, currency, string_agg(contact_display, ',' ORDER BY f) AS contacts
  FROM (SELECT customer, currency, contact_display, min(rn) AS f FROM s WHERE contact_display IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
)
SELECT g.customer, g.currency, g.invoice_count, g.total AS total_outstanding, g.invoices,
       coalesce(r.recipients, '') AS recipients, coalesce(c.contacts, '') AS contacts
FROM g LEFT JOIN r USING (customer, currency) LEFT JOIN c USING (customer, currency)
"""


def nest_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ch.nest_order_lines(t.sales_order, t.sales_order_line, ["item_code"]).drop("lines")


NEST_ORDER_LINES_SQL = """
WITH l AS (SELECT DISTINCT parent, idx, item_code, base_net_amount FROM sales_order_line)
SELECT o.name AS sales_order, o.customer, CAST(count(l.idx) AS INT) AS line_count,
       coalesce(string_agg(l.item_code, ',' ORDER BY l.idx), '') AS item_codes,
       CAST(coalesce(sum(l.base_net_amount), 0) AS DECIMAL(38, 6)) AS net_total
FROM sales_order o LEFT JOIN l ON l.parent = o.name
GROUP BY o.name, o.customer
"""


def dormant_customer_sweep(spark: SparkSession, folder: str, as_of=D.AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return crm.dormant_customers(t.erp_customer, t.sales_order, as_of)


DORMANT_CUSTOMER_SWEEP_SQL = f"""
SELECT c.name AS customer, (SELECT max(transaction_date) FROM sales_order s WHERE s.customer = c.name) AS last_order_date
FROM erp_customer c
WHERE c.disabled = 0 AND CAST(c.creation AS DATE) < CAST(DATE '{D.AS_OF}' - INTERVAL 90 DAY AS DATE)
  AND NOT EXISTS (SELECT 1 FROM sales_order s WHERE s.customer = c.name
                  AND s.transaction_date BETWEEN CAST(DATE '{D.AS_OF}' - INTERVAL 90 DAY AS DATE) AND DATE '{D.AS_OF}')
"""


def sales_owner_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return crm.sales_owner_lookup(t.tree_node, t.employee)


SALES_OWNER_LOOKUP_SQL = """
SELECT n.name AS sales_person, n.employee, e.user_id, e.employee_name
FROM tree_node n LEFT JOIN employee e ON e.name = n.employee
WHERE n.tree = 'sales_person'
"""


def lead_owner_sync(spark: SparkSession, folder: str) -> DataFrame:
    return crm.lead_owner_sync(Tables(spark, folder).crm_lead)


LEAD_OWNER_SYNC_SQL = """
SELECT name AS lead, contact_by AS lead_owner, lead_owner AS old_owner, lead_owner IS DISTINCT FROM contact_by AS changed
FROM crm_lead WHERE coalesce(contact_by, '') <> ''
"""


def phone_number_allocation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return crm.phone_number_allocation(t.doc_change, t.sales_order)


PHONE_NUMBER_ALLOCATION_SQL = """
WITH e AS (SELECT DISTINCT seq, name, action FROM doc_change
           WHERE table_name = 'sales_order' AND action IN ('submit', 'cancel')),
r AS (SELECT e.seq, e.action, s.name, s.customer, unnest(s.call_routing) AS cr FROM e JOIN sales_order s ON s.name = e.name),
w AS (SELECT *, row_number() OVER (PARTITION BY cr.did_no
                                   ORDER BY seq DESC, cr.call_center_number DESC NULLS LAST) AS rn FROM r)
SELECT cr.did_no AS did_no,
       CASE WHEN action = 'submit' THEN customer END AS customer,
       CASE WHEN action = 'submit' THEN cr.call_center_number END AS call_center_no,
       CASE WHEN action = 'submit' THEN name END AS sales_order,
       CASE WHEN action = 'submit' THEN 1 ELSE 0 END AS in_use
FROM w WHERE rn = 1
"""


def opportunity_quote_totals(spark: SparkSession, folder: str) -> DataFrame:
    return crm.opportunity_quote_totals(Tables(spark, folder).doc_change)


OPPORTUNITY_QUOTE_TOTALS_SQL = f"""
WITH {_EVENTS_CTE},
q AS (SELECT * FROM ev WHERE table_name = 'quotation' AND action IN ('submit', 'cancel')
      AND coalesce(link_name, '') <> '')
SELECT link_name AS opportunity,
  CAST(sum(CASE WHEN action = 'submit' THEN coalesce(amount, 0) ELSE -coalesce(amount, 0) END) AS DECIMAL(38, 6))
    AS quote_total,
  (arg_max(action, seq) = 'cancel'
   AND sum(CASE WHEN action = 'submit' THEN coalesce(amount, 0) ELSE -coalesce(amount, 0) END) = 0) AS reopened
FROM q GROUP BY link_name
"""


def opportunity_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return crm.opportunity_conversion(Tables(spark, folder).doc_change)


OPPORTUNITY_CONVERSION_SQL = """
WITH qs AS (SELECT name, docstatus, link_name FROM doc_change WHERE table_name = 'quotation'
            QUALIFY row_number() OVER (PARTITION BY name ORDER BY seq DESC) = 1),
usable AS (SELECT name, link_name FROM qs WHERE docstatus <> 2 AND coalesce(link_name, '') <> ''),
so AS (SELECT seq, action, unnest(lines) AS ln FROM doc_change
       WHERE table_name = 'sales_order' AND action IN ('submit', 'cancel')),
m AS (SELECT so.seq, so.action, u.link_name AS opp FROM so JOIN usable u ON u.name = so.ln.link_name)
SELECT opp AS opportunity, CASE WHEN arg_max(action, seq) = 'submit' THEN 'Converted' ELSE 'Quotation' END AS status,
       max(seq) AS decided_by
FROM m GROUP BY opp
"""


def lost_quote_cascade(spark: SparkSession, folder: str) -> DataFrame:
    return crm.lost_quote_cascade(Tables(spark, folder).doc_change)


LOST_QUOTE_CASCADE_SQL = """
WITH u AS (SELECT * FROM doc_change WHERE table_name = 'quotation' AND action = 'update_after_submit'
           AND coalesce(link_name, '') <> '')
SELECT 'opportunity' AS table_name, link_name AS name, 'Lost' AS status, max(seq) AS seq FROM u GROUP BY link_name
UNION ALL
SELECT 'crm_lead', party, 'Lost Quotation', max(seq) FROM u WHERE kind = 'Lead' AND coalesce(party, '') <> ''
GROUP BY party
"""


def lead_followup_sync(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return crm.lead_followup_sync(t.doc_change, t.crm_lead)


LEAD_FOLLOWUP_SYNC_SQL = """
WITH o AS (SELECT DISTINCT seq, link_name, contact_by, contact_date, status FROM doc_change
           WHERE table_name = 'opportunity' AND action = 'save' AND kind = 'Lead' AND coalesce(link_name, '') <> ''),
ok AS (SELECT * FROM o WHERE contact_date IS NOT NULL AND coalesce(contact_by, '') <> ''
       QUALIFY row_number() OVER (PARTITION BY link_name ORDER BY seq DESC) = 1)
SELECT l.link_name AS lead, ok.contact_by, CAST(ok.contact_date AS TIMESTAMPTZ) AS contact_date, l.lost
FROM (SELECT link_name, coalesce(bool_or(status = 'Lost'), FALSE) AS lost FROM o GROUP BY link_name) l
LEFT JOIN ok ON ok.link_name = l.link_name
WHERE l.link_name IN (SELECT name FROM crm_lead)
"""


def lead_conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return crm.lead_conversion_funnel(t.crm_lead, t.doc_change, t.sales_order, t.sales_order_line)


LEAD_CONVERSION_FUNNEL_SQL = """
WITH state AS (SELECT * FROM doc_change WHERE table_name IN ('opportunity', 'quotation')
               QUALIFY row_number() OVER (PARTITION BY table_name, name ORDER BY seq DESC) = 1),
opp AS (SELECT name, link_name AS lead FROM state WHERE table_name = 'opportunity' AND kind = 'Lead'),
quo AS (SELECT q.name, CASE WHEN q.kind = 'Lead' THEN q.party ELSE opp.lead END AS lead
        FROM state q LEFT JOIN opp ON opp.name = q.link_name WHERE q.table_name = 'quotation' AND q.docstatus = 1),
line AS (SELECT DISTINCT l.parent, l.idx, quo.lead, l.base_net_amount
         FROM sales_order_line l JOIN quo ON quo.name = l.prevdoc_docname
         WHERE l.parent IN (SELECT name FROM sales_order WHERE docstatus = 1))
SELECT CAST(date_trunc('month', creation) AS DATE) AS month, nullif(sales_person, '') AS sales_person, count(*) AS leads,
       count(*) FILTER (name IN (SELECT lead FROM opp WHERE lead IS NOT NULL)) AS with_opportunity,
       count(*) FILTER (name IN (SELECT lead FROM quo WHERE lead IS NOT NULL)) AS with_quotation,
       count(*) FILTER (name IN (SELECT lead FROM line WHERE lead IS NOT NULL)) AS with_order,
       coalesce(sum(amount), 0) AS ordered_amount
FROM crm_lead LEFT JOIN (SELECT lead, sum(base_net_amount) AS amount FROM line GROUP BY lead) o ON o.lead = crm_lead.name
GROUP BY ALL
"""


def cash_forecast(spark: SparkSession, folder: str, as_of=D.AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return sales.cash_forecast(t.sales_invoice, t.sales_order, as_of)


CASH_FORECAST_SQL = f"""
WITH inv AS (SELECT * FROM sales_invoice WHERE status NOT IN ('Return', 'Credit Note Issued')),
n AS (SELECT sales_order, count(*) AS invoiced FROM inv WHERE docstatus < 2 AND sales_order IS NOT NULL GROUP BY sales_order),
entry AS (
    SELECT name, currency, e.due_date AS due_date, e.payment_amount AS amount,
           row_number() OVER (PARTITION BY name ORDER BY e.idx NULLS FIRST, e.due_date NULLS FIRST, e.payment_amount NULLS FIRST) AS place
    FROM (SELECT name, currency, unnest(payment_schedule) AS e FROM sales_order WHERE docstatus = 1 AND status NOT IN ('Completed', 'Closed'))),
due AS (
    SELECT coalesce(due_date, posting_date) AS day, currency, outstanding_amount AS receivable, 0 AS to_invoice
    FROM inv WHERE docstatus = 1 AND outstanding_amount <> 0
    UNION ALL SELECT due_date, currency, 0, coalesce(amount, 0) FROM entry LEFT JOIN n ON n.sales_order = entry.name WHERE place > coalesce(invoiced, 0))
SELECT CAST(greatest(date_trunc('month', day), date_trunc('month', DATE '{D.AS_OF}')) AS DATE) AS month, currency, sum(receivable) AS receivable,
       sum(to_invoice) AS to_invoice, sum(receivable) + sum(to_invoice) AS expected
FROM due GROUP BY 1, 2
"""
