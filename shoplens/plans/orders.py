"""Order and change-feed jobs over row_changes (and provinces)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import changes as ch
from shoplens.operators import orders as od
from shoplens.sources.tables import read_provinces, read_row_changes

# DuckDB fragments: entries once per seq, then order inserts checked and deduplicated.
ENTRIES_SQL = """
ent AS (
  SELECT seq, schema_name, table_name, entry_type, event_type,
         timezone('UTC', change_time) AS change_time, rows_after, rows_before
  FROM row_changes
  QUALIFY row_number() OVER (PARTITION BY seq) = 1
)
"""

ORDERS_SQL = "WITH " + ENTRIES_SQL + """,
order_rows AS (
  SELECT e.seq, CAST(u.pos - 1 AS INTEGER) AS pos, e.change_time, u.m
  FROM ent e, unnest(e.rows_after) WITH ORDINALITY AS u(m, pos)
  WHERE e.schema_name = 'shopdb' AND e.table_name = 'order_info'
    AND e.entry_type = 'ROWDATA' AND e.event_type = 'INSERT'
),
order_checked AS (
  SELECT seq, pos, change_time, m,
         nullif(m['id'], '') AS id,
         try_strptime(m['create_time'], '%Y-%m-%d %H:%M:%S') AS ct,
         TRY_CAST(m['total_amount'] AS DECIMAL(18,2)) AS amt
  FROM order_rows
),
orders AS (
  SELECT id, nullif(m['user_id'], '') AS user_id, nullif(m['province_id'], '') AS province_id,
         nullif(m['order_status'], '') AS order_status,
         substr(m['consignee_tel'], 1, 4) || '*****' AS consignee_tel,
         amt AS total_amount, ct AS create_time, CAST(ct AS DATE) AS create_date,
         strftime(ct, '%H') AS create_hour, seq, pos, change_time
  FROM order_checked
  WHERE id IS NOT NULL AND ct IS NOT NULL AND amt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1
)
"""


def orders(spark: SparkSession, root: str) -> DataFrame:
    return od.valid_orders(read_row_changes(spark, root))


def order_revenue_stream(spark: SparkSession, root: str) -> DataFrame:
    """Typed, masked order table: one row per valid inserted order id."""
    return orders(spark, root).select(*od.ORDER_COLUMNS)


ORDER_REVENUE_STREAM_SQL = ORDERS_SQL + """
SELECT id, user_id, province_id, order_status, consignee_tel, total_amount, create_time,
       create_date, create_hour
FROM orders
"""


def order_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined order inserts with the reason they failed validation."""
    return od.order_rejects(read_row_changes(spark, root))


ORDER_REJECTS_SQL = ORDERS_SQL + """
SELECT seq, pos, id AS order_id,
       CASE WHEN id IS NULL THEN 'missing_id'
            WHEN ct IS NULL THEN 'bad_create_time'
            ELSE 'bad_amount' END AS reason
FROM order_checked
WHERE id IS NULL OR ct IS NULL OR amt IS NULL
"""


def gmv_by_hour(spark: SparkSession, root: str, date=None) -> DataFrame:
    """Order amount of one day (default: the latest creation day) by creation hour."""
    return od.gmv_by_hour(orders(spark, root), date)


GMV_BY_HOUR_SQL = ORDERS_SQL + """
SELECT create_hour, CAST(sum(total_amount) AS DOUBLE) AS order_amount
FROM orders WHERE create_date = (SELECT max(create_date) FROM orders)
GROUP BY create_hour
"""


def live_hourly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Orders and amount per creation date and hour over the whole feed."""
    return od.hourly_revenue(orders(spark, root))


LIVE_HOURLY_REVENUE_SQL = ORDERS_SQL + """
SELECT create_date, create_hour, count(*) AS orders,
       CAST(sum(total_amount) AS DOUBLE) AS order_amount
FROM orders GROUP BY 1, 2
"""


def revenue_by_province_day(spark: SparkSession, root: str) -> DataFrame:
    """Order count and amount per creation day and province."""
    return od.revenue_by_province_day(orders(spark, root), read_provinces(spark, root))


REVENUE_BY_PROVINCE_DAY_SQL = ORDERS_SQL + """
SELECT o.create_date, o.province_id, p.name AS province_name, count(*) AS orders,
       CAST(sum(o.total_amount) AS DOUBLE) AS order_amount
FROM orders o LEFT JOIN provinces p ON CAST(p.id AS VARCHAR) = o.province_id
GROUP BY 1, 2, 3
"""


def approx_order_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per day: order count and approximate median, 90th and 99th percentile amount."""
    return od.order_amount_quantiles(orders(spark, root))


ORDER_AMOUNTS_SQL = ORDERS_SQL + """
SELECT create_date, CAST(total_amount AS DOUBLE) AS amount FROM orders
"""


def new_buyers_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Users placing their first order each day, and their order amount that day."""
    return od.new_buyers_by_day(orders(spark, root))


NEW_BUYERS_BY_DAY_SQL = ORDERS_SQL + """,
firsts AS (SELECT user_id, min(create_date) AS d FROM orders WHERE user_id IS NOT NULL GROUP BY 1)
SELECT f.d AS create_date, count(DISTINCT f.user_id) AS new_buyers,
       CAST(sum(o.total_amount) AS DOUBLE) AS first_day_amount
FROM firsts f JOIN orders o ON o.user_id = f.user_id AND o.create_date = f.d
GROUP BY 1
"""


def order_state_merge(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every shop order after inserts, updates and deletes."""
    return od.order_state_merge(read_row_changes(spark, root))


ORDER_STATE_SQL = "WITH " + ENTRIES_SQL + """,
changes AS (
  SELECT nullif(u.m['id'], '') AS id, e.seq, u.pos - 1 AS pos, false AS is_delete, u.m
  FROM ent e, unnest(e.rows_after) WITH ORDINALITY AS u(m, pos)
  WHERE e.schema_name = 'shopdb' AND e.table_name = 'order_info' AND e.entry_type = 'ROWDATA'
    AND e.event_type IN ('INSERT', 'UPDATE')
  UNION ALL
  SELECT nullif(u.m['id'], '') AS id, e.seq, u.pos - 1 AS pos, true AS is_delete, u.m
  FROM ent e, unnest(e.rows_before) WITH ORDINALITY AS u(m, pos)
  WHERE e.schema_name = 'shopdb' AND e.table_name = 'order_info' AND e.entry_type = 'ROWDATA'
    AND e.event_type = 'DELETE'
),
state AS (
  SELECT id, nullif(m['order_status'], '') AS order_status, nullif(m['user_id'], '') AS user_id,
         TRY_CAST(m['total_amount'] AS DECIMAL(18,2)) AS total_amount,
         try_strptime(m['create_time'], '%Y-%m-%d %H:%M:%S') AS create_time,
         try_strptime(m['operate_time'], '%Y-%m-%d %H:%M:%S') AS operate_time,
         nullif(m['tracking_no'], '') AS tracking_no,
         substr(m['consignee_tel'], 1, 4) || '*****' AS consignee_tel,
         seq AS last_seq, is_delete
  FROM changes WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1
)
"""

ORDER_STATE_MERGE_SQL = ORDER_STATE_SQL + """
SELECT * EXCLUDE (is_delete) FROM state WHERE NOT is_delete
"""


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Orders and amount per creation day and current status."""
    return od.order_status_funnel(order_state_merge(spark, root))


ORDER_STATUS_FUNNEL_SQL = ORDER_STATE_SQL + """
SELECT CAST(create_time AS DATE) AS create_date, order_status, count(*) AS orders,
       CAST(sum(total_amount) AS DOUBLE) AS order_amount
FROM state WHERE NOT is_delete AND create_time IS NOT NULL GROUP BY 1, 2
"""


def capture_row_changes(spark: SparkSession, root: str) -> DataFrame:
    """Routed change messages: one JSON after-image per changed row."""
    return ch.capture_row_changes(read_row_changes(spark, root))


CAPTURE_ROW_CHANGES_SQL = "WITH " + ENTRIES_SQL + """
SELECT e.seq, CAST(u.pos - 1 AS INTEGER) AS pos, e.table_name AS topic, e.change_time,
       CAST(to_json(u.m) AS VARCHAR) AS value
FROM ent e, unnest(e.rows_after) WITH ORDINALITY AS u(m, pos)
WHERE e.schema_name = 'shopdb' AND e.entry_type = 'ROWDATA'
  AND ((e.table_name = 'order_info' AND e.event_type = 'INSERT')
    OR (e.table_name = 'order_detail' AND e.event_type = 'INSERT')
    OR (e.table_name = 'user_info' AND e.event_type IN ('INSERT', 'UPDATE')))
"""


def change_feed_audit(spark: SparkSession, root: str) -> DataFrame:
    """Daily change-feed volume by database, table and operation, with redeliveries."""
    return ch.change_feed_audit(read_row_changes(spark, root))


CHANGE_FEED_AUDIT_SQL = """
WITH per_seq AS (
  SELECT seq, CAST(timezone('UTC', change_time) AS DATE) AS dt, schema_name, table_name,
         entry_type, event_type, count(*) AS copies, max(len(rows_after)) AS n
  FROM row_changes GROUP BY ALL
)
SELECT dt, schema_name, table_name, entry_type, event_type, count(*) AS entries,
       sum(n) AS changed_rows, sum(copies) AS deliveries
FROM per_seq GROUP BY ALL
"""


def valid_order_count(spark: SparkSession, root: str) -> int:
    return orders(spark, root).agg(F.count(F.lit(1))).first()[0]


def repeat_buyer_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per first-order day: buyers, and how many of them ordered again within 7 and 30 days."""
    return od.repeat_buyers(orders(spark, root))


REPEAT_BUYER_RATE_SQL = ORDERS_SQL + """,
days AS (SELECT DISTINCT user_id, create_date FROM orders WHERE user_id IS NOT NULL),
firsts AS (SELECT user_id, min(create_date) AS cohort_date FROM days GROUP BY 1),
nexts AS (
  SELECT f.user_id, f.cohort_date, min(d.create_date) AS next_date
  FROM firsts f LEFT JOIN days d ON d.user_id = f.user_id AND d.create_date > f.cohort_date
  GROUP BY 1, 2
)
SELECT cohort_date, count(*) AS buyers,
       count(*) FILTER (WHERE next_date - cohort_date <= 7) AS repeat_7d,
       count(*) FILTER (WHERE next_date - cohort_date <= 30) AS repeat_30d
FROM nexts GROUP BY 1
"""
