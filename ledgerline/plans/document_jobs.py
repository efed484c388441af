"""Runnable jobs over the document change log, with DuckDB reference SQL.

The reference SQL picks each document's state with ``row_number()`` windows
and correlated subqueries; the jobs use grouped ``max_by`` aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import changes as ch
from ..operators import procurement as pr
from ..sources.tables import Tables
from . import defaults as D


def _state_cte(alias: str, table: str) -> str:
    return (f"{alias} AS (SELECT * FROM doc_change WHERE table_name = '{table}' "
            f"QUALIFY row_number() OVER (PARTITION BY name ORDER BY seq DESC) = 1)")


def change_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ch.change_log_events(Tables(spark, folder).doc_change)


CHANGE_LOG_INGEST_SQL = """
WITH e AS (SELECT seq, table_name, name, action, docstatus, event_time FROM doc_change
           QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1)
SELECT seq, table_name, name, action, docstatus, event_time,
  coalesce(CASE action WHEN 'save' THEN docstatus = 0 WHEN 'submit' THEN docstatus = 1
                       WHEN 'cancel' THEN docstatus = 2 WHEN 'update_after_submit' THEN docstatus = 1
                       ELSE FALSE END, FALSE) AS valid,
  coalesce(event_time < max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), FALSE)
    AS late
FROM e
"""


def document_snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    return ch.document_snapshot(Tables(spark, folder).doc_change)


DOCUMENT_SNAPSHOT_MERGE_SQL = """
WITH e AS (SELECT * FROM doc_change QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
c AS (SELECT table_name, name, count(*) AS events FROM e GROUP BY table_name, name),
w AS (SELECT *, row_number() OVER (PARTITION BY table_name, name ORDER BY seq DESC) AS rn FROM e)
SELECT w.table_name, w.name, w.seq AS last_seq, c.events, w.action, w.docstatus, w.status, w.party, w.link_name,
       w.doc_date, w.amount
FROM w JOIN c ON c.table_name = w.table_name AND c.name = w.name
WHERE w.rn = 1
"""


def asset_custody(spark: SparkSession, folder: str) -> DataFrame:
    return ch.asset_custody(Tables(spark, folder).doc_change)


ASSET_CUSTODY_SQL = """
WITH q AS (SELECT DISTINCT seq, table_name, link_name, party, doc_date FROM doc_change
           WHERE action = 'submit' AND link_name IS NOT NULL
             AND ((table_name = 'asset_handover' AND status = 'Acknowledged')
                  OR (table_name = 'asset_return' AND status = 'Received'))),
w AS (SELECT *, row_number() OVER (PARTITION BY link_name ORDER BY seq DESC) AS rn FROM q)
SELECT link_name AS asset,
       CASE WHEN table_name = 'asset_handover' THEN party ELSE 'Company' END AS in_possession_with,
       CASE WHEN table_name = 'asset_handover' THEN party END AS employee,
       CASE WHEN table_name = 'asset_handover' THEN doc_date END AS handover_date
FROM w WHERE rn = 1
"""


def request_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    return pr.request_order_dates(Tables(spark, folder).doc_change)


_PO_SUBMITS_CTE = """po AS (
  SELECT DISTINCT seq, doc_date, (list_sort(list_transform(lines, lambda x: {'idx': x.idx, 'link_name': x.link_name})))[1].link_name AS mr
  FROM doc_change WHERE table_name = 'purchase_order' AND action = 'submit'
)"""

REQUEST_ORDER_DATES_SQL = f"""
WITH {_PO_SUBMITS_CTE}
SELECT mr AS material_request, arg_min(doc_date, seq) AS ordered_date, arg_max(doc_date, seq) AS last_ordered_date
FROM po WHERE mr IS NOT NULL GROUP BY mr
"""


def material_request_sla_report(spark: SparkSession, folder: str, from_date=D.REPORT_FROM,
                                to_date=D.REPORT_TO) -> DataFrame:
    return pr.material_request_sla(Tables(spark, folder).doc_change, from_date, to_date)


MATERIAL_REQUEST_SLA_REPORT_SQL = f"""
WITH {_PO_SUBMITS_CTE}, {_state_cte("st", "material_request")},
d AS (
  SELECT st.name, st.party, st.link_name, st.doc_date,
         (SELECT po.doc_date FROM po WHERE po.mr = st.name ORDER BY po.seq LIMIT 1) AS first_po_date,
         (SELECT po.doc_date FROM po WHERE po.mr = st.name ORDER BY po.seq DESC LIMIT 1) AS last_po_date
  FROM st WHERE st.doc_date BETWEEN DATE '{D.REPORT_FROM}' AND DATE '{D.REPORT_TO}'
)
SELECT name AS material_request, party AS customer, link_name AS sales_order, doc_date AS posting_date,
       first_po_date, last_po_date, CAST(first_po_date - doc_date AS INT) AS days_to_first,
       CAST(last_po_date - doc_date AS INT) AS days_to_last
FROM d
"""


def request_order_dates_after_cancel(spark: SparkSession, folder: str) -> DataFrame:
    return pr.request_order_dates_after_cancel(Tables(spark, folder).doc_change)


REQUEST_ORDER_DATES_AFTER_CANCEL_SQL = f"""
WITH {_state_cte("st", "purchase_order")},
aff AS (SELECT DISTINCT l.link_name AS mr
        FROM (SELECT unnest(lines) AS l FROM doc_change WHERE table_name = 'purchase_order' AND action = 'cancel')
        WHERE l.link_name IS NOT NULL),
live AS (SELECT seq, doc_date, unnest(lines) AS l FROM st WHERE docstatus = 1),
pick AS (SELECT a.mr, (SELECT live.doc_date FROM live WHERE live.l.link_name = a.mr ORDER BY live.seq DESC LIMIT 1) AS d
         FROM aff a)
SELECT mr AS material_request, d AS last_ordered_date, d IS NULL AS cleared FROM pick
"""


def supplier_quote_comparison_report(spark: SparkSession, folder: str, name=None, supplier=None,
                                     material_request=None, item_code=None) -> DataFrame:
    return pr.supplier_quote_comparison(Tables(spark, folder).doc_change, name, supplier, material_request, item_code)


SUPPLIER_QUOTE_COMPARISON_REPORT_SQL = f"""
WITH {_state_cte("st", "supplier_quotation")},
chosen AS (SELECT * FROM st WHERE docstatus <> 2 AND len(lines) > 0),
l AS (SELECT name, party, amount, list_min(list_transform(lines, lambda x: x.idx)) AS first_idx, unnest(lines) AS ln
      FROM chosen)
SELECT name AS quotation_name, ln.idx AS line_idx,
       CASE WHEN ln.idx = first_idx THEN name END AS quotation,
       ln.link_name AS material_request,
       CASE WHEN ln.idx = first_idx THEN party END AS supplier,
       ln.item_code AS item_code, ln.item_name AS item_name, ln.qty AS qty, ln.rate AS rate,
       CASE WHEN ln.idx = first_idx THEN amount END AS grand_total
FROM l
"""


def payment_register_report(spark: SparkSession, folder: str, date=D.PAYMENT_DATE) -> DataFrame:
    return pr.payment_register(Tables(spark, folder).doc_change, date)


PAYMENT_REGISTER_REPORT_SQL = f"""
WITH {_state_cte("st", "payment_entry")},
sel AS (SELECT * FROM st WHERE docstatus = 1 AND doc_date = DATE '{D.PAYMENT_DATE}' AND kind IN ('Receive', 'Pay'))
SELECT name AS payment, kind AS payment_type, doc_date AS posting_date, party_type, party,
       CAST(CASE WHEN kind = 'Pay' THEN amount ELSE 0 END AS DECIMAL(38, 6)) AS paid_amount,
       CAST(CASE WHEN kind = 'Receive' THEN amount ELSE 0 END AS DECIMAL(38, 6)) AS received_amount,
       FALSE AS is_total
FROM sel
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL,
       CAST(coalesce(sum(CASE WHEN kind = 'Pay' THEN amount ELSE 0 END), 0) AS DECIMAL(38, 6)),
       CAST(coalesce(sum(CASE WHEN kind = 'Receive' THEN amount ELSE 0 END), 0) AS DECIMAL(38, 6)),
       TRUE
FROM sel
"""


def document_status_periods(spark: SparkSession, folder: str) -> DataFrame:
    return ch.document_status_periods(Tables(spark, folder).doc_change)


DOCUMENT_STATUS_PERIODS_SQL = """
WITH ev AS (SELECT DISTINCT table_name, name, seq, status, event_time FROM doc_change),
marked AS (SELECT *, max(event_time) OVER w AS moment,
                  status IS DISTINCT FROM lag(status) OVER w OR row_number() OVER w = 1 AS starts
           FROM ev WINDOW w AS (PARTITION BY table_name, name ORDER BY seq)),
numbered AS (SELECT *, CAST(sum(starts::INT) OVER (PARTITION BY table_name, name ORDER BY seq) AS INT) AS period FROM marked),
periods AS (SELECT table_name, name, period, any_value(status) AS status, min(seq) AS first_seq, count(*) AS events,
                   arg_min(moment, seq) AS entered_at FROM numbered GROUP BY ALL)
SELECT *, lead(entered_at) OVER (PARTITION BY table_name, name ORDER BY period) AS left_at FROM periods
"""


def purchase_price_check(spark: SparkSession, folder: str, days: int = 365) -> DataFrame:
    return pr.purchase_price_check(Tables(spark, folder).doc_change, days)


PURCHASE_PRICE_CHECK_SQL = """
WITH st AS (
    SELECT * FROM (SELECT * FROM doc_change WHERE table_name IN ('purchase_order', 'supplier_quotation')
                   QUALIFY row_number() OVER (PARTITION BY table_name, name ORDER BY seq DESC) = 1) WHERE docstatus = 1),
ln AS (SELECT table_name, name, party, doc_date, unnest(lines) AS l FROM st),
offer AS (SELECT name, doc_date, l.item_code AS item_code, l.rate AS rate FROM ln WHERE table_name = 'supplier_quotation' AND l.rate > 0),
best AS (
    SELECT o.name, o.l.idx AS idx, f.rate, f.name AS quotation FROM ln o JOIN offer f ON f.item_code = o.l.item_code
        AND f.doc_date BETWEEN o.doc_date - INTERVAL 365 DAY AND o.doc_date
    WHERE o.table_name = 'purchase_order'
    QUALIFY row_number() OVER (PARTITION BY o.name, o.l.idx ORDER BY f.rate, f.doc_date DESC, f.name DESC) = 1)
SELECT o.name AS purchase_order, o.party AS supplier, o.l.idx AS idx, o.l.item_code AS item_code, o.l.qty AS qty, o.l.rate AS rate,
       b.rate AS best_rate, b.quotation AS best_quotation,
       round(CAST((o.l.rate - b.rate) AS DECIMAL(18,6)) * CAST(o.l.qty AS DECIMAL(18,6)), 6) AS overpaid
FROM ln o LEFT JOIN best b ON b.name = o.name AND b.idx = o.l.idx WHERE o.table_name = 'purchase_order'
"""
