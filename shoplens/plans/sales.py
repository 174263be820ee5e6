"""User and sale-detail jobs over row_changes (and provinces)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import orders as od
from shoplens.operators import sales as sl
from shoplens.operators import users as us
from shoplens.plans.orders import ENTRIES_SQL, ORDERS_SQL
from shoplens.sources.tables import read_provinces, read_row_changes

USERS_SQL = """,
user_rows AS (
  SELECT nullif(u.m['id'], '') AS user_id, e.seq, u.pos - 1 AS pos, e.change_time, u.m,
         e.event_type
  FROM ent e, unnest(e.rows_after) WITH ORDINALITY AS u(m, pos)
  WHERE e.schema_name = 'shopdb' AND e.table_name = 'user_info' AND e.entry_type = 'ROWDATA'
    AND e.event_type IN ('INSERT', 'UPDATE')
),
users AS (
  SELECT user_id, nullif(m['login_name'], '') AS login_name, nullif(m['nick_name'], '') AS nick_name,
         nullif(m['user_level'], '') AS user_level,
         CASE WHEN regexp_full_match(m['birthday'], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(m['birthday'], '%Y-%m-%d') AS DATE) END AS birthday,
         nullif(m['gender'], '') AS gender, seq
  FROM user_rows WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC, pos DESC) = 1
)
"""

LINES_SQL = """,
lines AS (
  SELECT nullif(u.m['id'], '') AS order_detail_id, nullif(u.m['order_id'], '') AS order_id,
         nullif(u.m['sku_id'], '') AS sku_id, nullif(u.m['sku_name'], '') AS sku_name,
         TRY_CAST(u.m['order_price'] AS DECIMAL(18,2)) AS sku_price,
         CASE WHEN regexp_full_match(trim(u.m['sku_num']), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(u.m['sku_num']) AS INTEGER) END AS sku_num,
         e.change_time AS line_time
  FROM ent e, unnest(e.rows_after) WITH ORDINALITY AS u(m, pos)
  WHERE e.schema_name = 'shopdb' AND e.table_name = 'order_detail' AND e.entry_type = 'ROWDATA'
    AND e.event_type = 'INSERT' AND nullif(u.m['id'], '') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY nullif(u.m['id'], '') ORDER BY e.seq DESC, u.pos DESC) = 1
)
"""

SALE_SQL = ORDERS_SQL + USERS_SQL + LINES_SQL + """,
sale AS (
  SELECT l.order_detail_id, l.order_id, o.order_status, o.create_time, o.user_id, l.sku_id,
         l.sku_name, l.sku_price, l.sku_num, o.province_id, u.gender AS user_gender, u.user_level,
         CAST(floor(datediff('day', u.birthday, o.create_date) / 365) AS INTEGER) AS user_age,
         o.create_date AS dt
  FROM lines l
  JOIN orders o ON o.id = l.order_id
   AND abs(epoch_us(l.line_time) - epoch_us(o.change_time)) <= 100000000
  LEFT JOIN users u ON u.user_id = o.user_id
)
"""


def _inputs(spark: SparkSession, root: str):
    changes = read_row_changes(spark, root)
    return (od.valid_orders(changes, keep=["change_time"]), sl.order_lines(changes),
            us.current_users(changes))


def user_dimension_stream(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each shop user from inserts and updates."""
    return us.current_users(read_row_changes(spark, root))


USER_DIMENSION_STREAM_SQL = "WITH " + ENTRIES_SQL + USERS_SQL + "SELECT * FROM users"


def user_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every shop user with its validity interval."""
    return us.user_history(read_row_changes(spark, root))


USER_HISTORY_SQL = "WITH " + ENTRIES_SQL + """,
ch AS (
  SELECT nullif(u.m['id'], '') AS user_id, e.seq, u.pos, e.change_time, u.m,
         e.event_type = 'DELETE' AS is_delete
  FROM ent e, unnest(CASE WHEN e.event_type = 'DELETE' THEN e.rows_before ELSE e.rows_after END)
       WITH ORDINALITY AS u(m, pos)
  WHERE e.schema_name = 'shopdb' AND e.table_name = 'user_info' AND e.entry_type = 'ROWDATA'
    AND e.event_type IN ('INSERT', 'UPDATE', 'DELETE')
),
seqd AS (
  SELECT *, lead(change_time) OVER (PARTITION BY user_id ORDER BY seq, pos) AS valid_to,
         sum(CASE WHEN is_delete THEN 0 ELSE 1 END)
           OVER (PARTITION BY user_id ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS version
  FROM ch WHERE user_id IS NOT NULL
)
SELECT user_id, CAST(version AS INTEGER) AS version, nullif(m['user_level'], '') AS user_level,
       nullif(m['gender'], '') AS gender,
       CASE WHEN regexp_full_match(m['birthday'], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(m['birthday'], '%Y-%m-%d') AS DATE) END AS birthday,
       change_time AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM seqd WHERE NOT is_delete
"""


def buyer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customer table: orders, amount, first and last order and current attributes per buyer."""
    changes = read_row_changes(spark, root)
    return us.buyer_summary(od.valid_orders(changes), us.current_users(changes))


BUYER_SUMMARY_SQL = ORDERS_SQL + USERS_SQL + """
SELECT o.user_id, count(*) AS orders, CAST(sum(o.total_amount) AS DOUBLE) AS order_amount,
       min(o.create_time) AS first_order, max(o.create_time) AS last_order,
       any_value(u.user_level) AS user_level, any_value(u.gender) AS gender
FROM orders o LEFT JOIN users u USING (user_id)
WHERE o.user_id IS NOT NULL GROUP BY o.user_id
"""


def sale_detail_stream(spark: SparkSession, root: str) -> DataFrame:
    """The sale-detail table: lines matched to orders within 100 s, with buyer attributes."""
    orders, lines, users = _inputs(spark, root)
    return sl.sale_details(orders, lines, users)


SALE_DETAIL_STREAM_SQL = SALE_SQL + "SELECT * FROM sale"


def order_line_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders against order lines, full outer on order id, with the match state."""
    orders, lines, _ = _inputs(spark, root)
    return sl.reconcile_orders_lines(orders, lines)


ORDER_LINE_RECONCILIATION_SQL = ORDERS_SQL + LINES_SQL + """
SELECT coalesce(o.id, l.order_id) AS order_id, l.order_detail_id,
       CASE WHEN o.id IS NOT NULL AND l.order_detail_id IS NOT NULL THEN 'matched'
            WHEN o.id IS NOT NULL THEN 'order_only' ELSE 'line_only' END AS match_state,
       o.change_time AS order_time, l.line_time
FROM orders o FULL OUTER JOIN lines l ON o.id = l.order_id
"""


def unmatched_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that found no order within 100 s, with the reason and the gap."""
    orders, lines, _ = _inputs(spark, root)
    return sl.unmatched_order_lines(orders, lines)


UNMATCHED_ORDER_LINES_SQL = ORDERS_SQL + LINES_SQL + """
SELECT l.order_detail_id, l.order_id, l.line_time,
       CASE WHEN o.id IS NULL THEN 'no_order' ELSE 'outside_window' END AS reason,
       (epoch_us(l.line_time) - epoch_us(o.change_time)) / 1e6 AS gap_s
FROM lines l LEFT JOIN orders o ON o.id = l.order_id
WHERE o.id IS NULL OR abs(epoch_us(l.line_time) - epoch_us(o.change_time)) > 100000000
"""


def order_amount_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose total differs from the sum of their lines."""
    orders, lines, _ = _inputs(spark, root)
    return sl.order_amount_mismatch(orders, lines)


ORDER_AMOUNT_MISMATCH_SQL = ORDERS_SQL + LINES_SQL + """,
per AS (
  SELECT order_id, count(*) AS line_count,
         bool_and(sku_price IS NOT NULL AND sku_num IS NOT NULL) AS ok,
         CAST(sum(sku_price * sku_num) AS DECIMAL(18,2)) AS lines_amount
  FROM lines GROUP BY order_id
)
SELECT p.order_id, o.total_amount, p.lines_amount,
       CAST(o.total_amount - p.lines_amount AS DECIMAL(18,2)) AS difference, p.line_count
FROM per p JOIN orders o ON o.id = p.order_id
WHERE p.ok AND o.total_amount <> p.lines_amount
"""


def sku_sales_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily lines, quantity and revenue per product from the sale-detail table."""
    return sl.sku_sales_daily(sale_detail_stream(spark, root))


SKU_SALES_SQL = SALE_SQL + """,
sku AS (
  SELECT dt, sku_id, count(*) AS lines, CAST(sum(sku_num) AS BIGINT) AS quantity,
         coalesce(CAST(sum(sku_price * sku_num) AS DOUBLE), 0.0) AS revenue
  FROM sale GROUP BY dt, sku_id
)
"""

SKU_SALES_DAILY_SQL = SKU_SALES_SQL + "SELECT * FROM sku"


def top_selling_skus(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten (by default) best-selling products of each day by quantity."""
    return sl.top_selling_skus(sku_sales_daily(spark, root), n)


TOP_SELLING_SKUS_SQL = SKU_SALES_SQL + """
SELECT dt, CAST(rank AS INTEGER) AS rank, sku_id, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY dt ORDER BY quantity DESC NULLS LAST, sku_id) AS rank
  FROM sku) WHERE rank <= 10
"""


def buyer_profile_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily sale rows and quantity by buyer age band and gender."""
    return sl.buyer_profile_daily(sale_detail_stream(spark, root))


BUYER_PROFILE_DAILY_SQL = SALE_SQL + """
SELECT dt,
       CASE WHEN user_age IS NULL THEN 'unknown' WHEN user_age < 20 THEN '20岁以下'
            WHEN user_age < 30 THEN '20-30岁' ELSE '30岁以上' END AS age_band,
       coalesce(user_gender, 'unknown') AS gender, count(*) AS row_count,
       CAST(sum(sku_num) AS BIGINT) AS quantity
FROM sale GROUP BY 1, 2, 3
"""


def sales_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Sold quantity per province, every province present."""
    return sl.sales_by_province(sale_detail_stream(spark, root), read_provinces(spark, root))


SALES_BY_PROVINCE_SQL = SALE_SQL + """
SELECT p.id AS province_id, p.name AS province_name,
       CAST(coalesce(sum(s.sku_num), 0) AS BIGINT) AS quantity
FROM provinces p LEFT JOIN sale s ON s.province_id = CAST(p.id AS VARCHAR)
GROUP BY 1, 2
"""
