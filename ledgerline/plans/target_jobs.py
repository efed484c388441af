"""Runnable sales-target jobs, with DuckDB reference SQL.

The reference SQL evaluates containment directly (``lft``/``rgt``
comparisons per line and team member, a correlated sum per target and
month) rather than through closures and pre-aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.hierarchy import closure
from ..operators import targets as tg
from ..sources.tables import Tables
from . import defaults as D


def hierarchy_closure(spark: SparkSession, folder: str) -> DataFrame:
    return closure(Tables(spark, folder).tree_node)


HIERARCHY_CLOSURE_SQL = """
SELECT a.tree, a.name AS ancestor, d.name AS descendant,
       CAST((SELECT count(*) FROM tree_node m WHERE m.tree = a.tree
              AND m.lft <= d.lft AND m.rgt >= d.rgt AND m.lft >= a.lft AND m.rgt <= a.rgt) - 1 AS INT) AS depth
FROM tree_node a JOIN tree_node d ON d.tree = a.tree AND d.lft >= a.lft AND d.rgt <= a.rgt
"""


def monthly_targets(spark: SparkSession, folder: str, fiscal_year=D.FISCAL_YEAR) -> DataFrame:
    return tg.monthly_targets(Tables(spark, folder).tree_node, fiscal_year)


def _monthly_targets_cte(fy: str) -> str:
    return f"""
mt AS (
  SELECT w.sales_person, w.t.item_group AS item_group, CAST(mo.m AS INT) AS month,
         monthname(make_date(2000, CAST(mo.m AS INT), 1)) AS month_name,
         CAST(w.t.target_qty AS DOUBLE) * (CASE WHEN w.distribution IS NULL THEN 100.0 / 12 ELSE coalesce(
             CAST((list_sort(list_filter(w.distribution, lambda d: d.month = monthname(make_date(2000, CAST(mo.m AS INT), 1))
                                          AND d.fiscal_year = '{fy}')))[1].percentage_allocation AS DOUBLE), 0) END) / 100
           AS target_qty,
         CAST(w.t.target_amount AS DOUBLE) * (CASE WHEN w.distribution IS NULL THEN 100.0 / 12 ELSE coalesce(
             CAST((list_sort(list_filter(w.distribution, lambda d: d.month = monthname(make_date(2000, CAST(mo.m AS INT), 1))
                                          AND d.fiscal_year = '{fy}')))[1].percentage_allocation AS DOUBLE), 0) END) / 100
           AS target_amount
  FROM (
    SELECT * FROM (SELECT name AS sales_person, distribution, unnest(targets) AS t FROM tree_node
                   WHERE tree = 'sales_person') x
    WHERE x.t.fiscal_year = '{fy}'
    QUALIFY row_number() OVER (PARTITION BY sales_person, x.t.item_group ORDER BY x.t.idx DESC) = 1
  ) w, range(1, 13) mo(m)
)"""


MONTHLY_TARGETS_SQL = f"WITH {_monthly_targets_cte(D.FISCAL_YEAR)} SELECT * FROM mt"


def _achieved_cte(fy: str) -> str:
    return f"""
ln AS (SELECT DISTINCT parent, idx, item_group, stock_qty, base_net_amount FROM sales_order_line),
so AS (SELECT name, month(transaction_date) AS m, unnest(sales_team) AS st FROM sales_order
       WHERE docstatus = 1 AND year(transaction_date) = {int(fy)}),
contrib AS (
  SELECT so.m, gi.lft AS g_lft, gi.rgt AS g_rgt, pm.lft AS p_lft, pm.rgt AS p_rgt,
         CAST(ln.stock_qty AS DECIMAL(38, 12)) * so.st.allocated_percentage / 100 AS q,
         CAST(ln.base_net_amount AS DECIMAL(38, 12)) * so.st.allocated_percentage / 100 AS a
  FROM ln JOIN so ON so.name = ln.parent
  JOIN tree_node gi ON gi.tree = 'item_group' AND gi.name = ln.item_group
  JOIN tree_node pm ON pm.tree = 'sales_person' AND pm.name = so.st.sales_person
),
tg AS (
  SELECT DISTINCT x.sales_person, x.t.item_group AS item_group
  FROM (SELECT name AS sales_person, unnest(targets) AS t FROM tree_node WHERE tree = 'sales_person') x
  WHERE x.t.fiscal_year = '{fy}'
),
ach AS (
  SELECT tg.sales_person, tg.item_group, CAST(mo.m AS INT) AS month,
    CAST(coalesce((SELECT sum(c.q) FROM contrib c, tree_node gt, tree_node pt
       WHERE gt.tree = 'item_group' AND gt.name = tg.item_group AND pt.tree = 'sales_person' AND pt.name = tg.sales_person
         AND c.m = mo.m AND c.g_lft >= gt.lft AND c.g_rgt <= gt.rgt AND c.p_lft >= pt.lft AND c.p_rgt <= pt.rgt), 0)
      AS DOUBLE) AS achieved_qty,
    CAST(coalesce((SELECT sum(c.a) FROM contrib c, tree_node gt, tree_node pt
       WHERE gt.tree = 'item_group' AND gt.name = tg.item_group AND pt.tree = 'sales_person' AND pt.name = tg.sales_person
         AND c.m = mo.m AND c.g_lft >= gt.lft AND c.g_rgt <= gt.rgt AND c.p_lft >= pt.lft AND c.p_rgt <= pt.rgt), 0)
      AS DOUBLE) AS achieved_amount
  FROM tg, range(1, 13) mo(m)
)"""


def achieved_rollup(spark: SparkSession, folder: str, fiscal_year=D.FISCAL_YEAR) -> DataFrame:
    t = Tables(spark, folder)
    return tg.achieved_rollup(t.tree_node, t.sales_order, t.sales_order_line, fiscal_year)


ACHIEVED_ROLLUP_SQL = f"WITH {_achieved_cte(D.FISCAL_YEAR)} SELECT * FROM ach"


def target_variance_report(spark: SparkSession, folder: str, fiscal_year=D.FISCAL_YEAR, period=D.PERIOD,
                           target_on=D.TARGET_ON, sales_person=None) -> DataFrame:
    t = Tables(spark, folder)
    return tg.target_variance(t.tree_node, t.sales_order, t.sales_order_line, fiscal_year, period, target_on,
                              sales_person)


def _variance_long_cte(fy: str, target_on: str) -> str:
    m = tg.MEASURES[target_on]
    return f"""{_monthly_targets_cte(fy)}, {_achieved_cte(fy)},
lv AS (
  SELECT mt.sales_person, mt.item_group, mt.month, mt.target_{m} AS target, ach.achieved_{m} AS achieved
  FROM mt JOIN ach USING (sales_person, item_group, month)
)"""


_STEP = tg.PERIODS[D.PERIOD]

TARGET_VARIANCE_REPORT_SQL = f"""
WITH {_variance_long_cte(D.FISCAL_YEAR, D.TARGET_ON)},
keyed AS (
  SELECT sales_person, item_group, CAST((month - 1) // {_STEP} + 1 AS INT) AS period_index, target, achieved FROM lv
  UNION ALL
  SELECT sales_person, item_group, 0, target, achieved FROM lv
)
SELECT sales_person, item_group, period_index, sum(target) AS target, sum(achieved) AS achieved,
       sum(target) - sum(achieved) AS variance
FROM keyed GROUP BY sales_person, item_group, period_index
"""


def target_variance_current_month(spark: SparkSession, folder: str, as_of=D.AS_OF, fiscal_year=D.FISCAL_YEAR,
                                  target_on=D.TARGET_ON) -> DataFrame:
    t = Tables(spark, folder)
    return tg.target_variance_current_month(t.tree_node, t.sales_order, t.sales_order_line, as_of, fiscal_year,
                                            target_on)


TARGET_VARIANCE_CURRENT_MONTH_SQL = f"""
WITH {_variance_long_cte(D.FISCAL_YEAR, D.TARGET_ON)}
SELECT sales_person, item_group, target, achieved, target - achieved AS variance
FROM lv WHERE month = month(DATE '{D.AS_OF}')
"""


def target_variance_summary(spark: SparkSession, folder: str, fiscal_year=D.FISCAL_YEAR, target_on=D.TARGET_ON,
                            item_group=D.SUMMARY_ITEM_GROUP) -> DataFrame:
    t = Tables(spark, folder)
    return tg.target_variance_summary(spark, t.tree_node, t.sales_order, t.sales_order_line, fiscal_year, target_on,
                                      item_group)


TARGET_VARIANCE_SUMMARY_SQL = f"""
WITH {_variance_long_cte(D.FISCAL_YEAR, D.TARGET_ON)},
sel AS (SELECT * FROM lv WHERE item_group = '{D.SUMMARY_ITEM_GROUP}')
SELECT CAST(p.i AS INT) AS period_index,
  coalesce((SELECT sum(target) FROM sel WHERE p.i = 0 OR (month - 1) // 3 + 1 = p.i), 0.0) AS target,
  coalesce((SELECT sum(achieved) FROM sel WHERE p.i = 0 OR (month - 1) // 3 + 1 = p.i), 0.0) AS achieved,
  coalesce((SELECT sum(target) FROM sel WHERE p.i = 0 OR (month - 1) // 3 + 1 = p.i), 0.0)
    - coalesce((SELECT sum(achieved) FROM sel WHERE p.i = 0 OR (month - 1) // 3 + 1 = p.i), 0.0) AS variance
FROM range(0, 5) p(i)
"""
