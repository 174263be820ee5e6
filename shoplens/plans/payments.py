"""Payment, deadline, membership and basket jobs over row_changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import orders as od
from shoplens.operators import payments as pm
from shoplens.operators import sales as sl
from shoplens.operators import users as us
from shoplens.plans.orders import ENTRIES_SQL, ORDER_REVENUE_STREAM_SQL, ORDER_STATE_MERGE_SQL
from shoplens.plans.sales import LINES_SQL
from shoplens.sources.tables import read_row_changes


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Find orders without payment, payments without an order, and amounts that differ."""
    changes = read_row_changes(spark, root)
    return pm.reconcile_payments(od.order_state_merge(changes), pm.current_payments(changes))


PAYMENT_RECONCILIATION_SQL = "WITH " + ENTRIES_SQL + ", o AS (" + ORDER_STATE_MERGE_SQL + """),
p AS (
  SELECT m['id'] AS id, nullif(m['order_id'], '') AS order_id,
         TRY_CAST(m['total_amount'] AS DECIMAL(18,2)) AS amt, gone
  FROM (SELECT u.m, e.event_type = 'DELETE' AS gone, e.seq, u.pos
        FROM ent e, unnest(CASE WHEN e.event_type = 'DELETE' THEN e.rows_before ELSE e.rows_after END)
             WITH ORDINALITY AS u(m, pos)
        WHERE e.schema_name = 'shopdb' AND e.table_name = 'payment_info' AND e.entry_type = 'ROWDATA'
          AND e.event_type IN ('INSERT', 'UPDATE', 'DELETE'))
  WHERE nullif(m['id'], '') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m['id'] ORDER BY seq DESC, pos DESC) = 1
),
g AS (SELECT order_id, count(*) AS payments, sum(amt) AS paid, count(amt) AS readable FROM p WHERE NOT gone GROUP BY order_id)
SELECT coalesce(o.id, g.order_id) AS order_id, o.order_status, o.total_amount AS order_amount,
       coalesce(g.payments, 0) AS payments, CAST(g.paid AS DECIMAL(18,2)) AS paid_amount,
       CASE WHEN o.id IS NULL THEN 'no_order' WHEN g.payments IS NULL THEN 'no_payment'
            WHEN o.total_amount IS NULL OR g.readable < g.payments THEN 'bad_amount'
            WHEN g.paid <> o.total_amount THEN 'amount_differs' ELSE 'matched' END AS state
FROM o FULL JOIN g ON o.id = g.order_id
"""


def order_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """When each order was created, paid, shipped or cancelled, and whether its deadline passed unpaid."""
    return pm.order_lifecycle(read_row_changes(spark, root))


ORDER_LIFECYCLE_SQL = "WITH " + ENTRIES_SQL + ", o AS (" + ORDER_STATE_MERGE_SQL + """),
i AS (
  SELECT u.m['id'] AS id, u.m['order_status'] AS status, e.change_time AS t, e.seq, u.pos,
         try_strptime(u.m['expire_time'], '%Y-%m-%d %H:%M:%S') AS expire_time
  FROM ent e, unnest(e.rows_after) WITH ORDINALITY AS u(m, pos)
  WHERE e.schema_name = 'shopdb' AND e.table_name = 'order_info' AND e.entry_type = 'ROWDATA'
    AND e.event_type IN ('INSERT', 'UPDATE')
),
firsts AS (
  SELECT id, min(t) AS created_at, min(t) FILTER (status = 'paid') AS paid_at,
         min(t) FILTER (status = 'shipped') AS shipped_at, min(t) FILTER (status = 'cancelled') AS cancelled_at
  FROM i GROUP BY id
),
lasts AS (SELECT id, expire_time FROM i QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1)
SELECT o.id AS order_id, created_at, paid_at, shipped_at, cancelled_at, expire_time,
       expire_time < (SELECT max(change_time) FROM ent)
         AND NOT coalesce(paid_at <= expire_time, false) AND NOT coalesce(shipped_at <= expire_time, false)
         AND NOT coalesce(cancelled_at <= expire_time, false) AS overdue
FROM o JOIN firsts USING (id) JOIN lasts USING (id)
"""


def revenue_by_member_level(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue by the level buyers had when they ordered; later upgrades move nothing."""
    changes = read_row_changes(spark, root)
    return pm.revenue_by_member_level(od.valid_orders(changes), us.user_changes(changes))


REVENUE_BY_MEMBER_LEVEL_SQL = "WITH " + ENTRIES_SQL + ", o AS (" + ORDER_REVENUE_STREAM_SQL + """),
c AS (
  SELECT u.m['id'] AS uid, e.seq, u.pos, e.change_time AS t,
         CASE WHEN e.event_type <> 'DELETE' THEN nullif(u.m['user_level'], '') END AS level
  FROM ent e, unnest(CASE WHEN e.event_type = 'DELETE' THEN e.rows_before ELSE e.rows_after END)
       WITH ORDINALITY AS u(m, pos)
  WHERE e.schema_name = 'shopdb' AND e.table_name = 'user_info' AND e.entry_type = 'ROWDATA'
    AND e.event_type IN ('INSERT', 'UPDATE', 'DELETE')
),
dated AS (
  SELECT o.*, c.level FROM o LEFT JOIN c ON c.uid = o.user_id AND c.t <= o.create_time
  QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY c.seq DESC NULLS LAST, c.pos DESC) = 1
)
SELECT create_date, level AS user_level, count(*) AS orders, count(DISTINCT user_id) AS buyers,
       CAST(sum(total_amount) AS DOUBLE) AS order_amount
FROM dated GROUP BY ALL
"""


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products bought in the same order, and how much more often than by chance."""
    return pm.bought_together(sl.order_lines(read_row_changes(spark, root)))


BOUGHT_TOGETHER_SQL = "WITH " + ENTRIES_SQL + LINES_SQL + """,
b AS (SELECT DISTINCT order_id, sku_id FROM lines WHERE order_id IS NOT NULL AND sku_id IS NOT NULL),
n AS (SELECT sku_id, count(*) AS held FROM b GROUP BY sku_id),
pairs AS (
  SELECT x.sku_id, y.sku_id AS other_sku_id, count(*) AS baskets
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku_id <> y.sku_id GROUP BY ALL
)
SELECT p.sku_id, other_sku_id, baskets, baskets / n.held AS confidence,
       baskets / n.held / (m.held / (SELECT count(DISTINCT order_id) FROM b)) AS lift
FROM pairs p JOIN n ON n.sku_id = p.sku_id JOIN n m ON m.sku_id = other_sku_id
"""
