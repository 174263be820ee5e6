"""Erasure of deleted users from stored tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import erasure as er
from shoplens.operators.users import user_changes
from shoplens.plans import activity, alerts, logs, orders, sales
from shoplens.plans.common import FIRST_STARTUP_SQL
from shoplens.plans.orders import ENTRIES_SQL
from shoplens.session import checkpoint_root
from shoplens.sources.tables import read_row_changes

# The stored tables that name users, each with the job that fills it.
TABLES = {
    "startup_log_table": logs.startup_log_table,
    "event_log_table": logs.event_log_table,
    "daily_active_devices": activity.daily_active_devices,
    "coupon_alert_stream": alerts.coupon_alert_stream,
    "order_revenue_stream": orders.order_revenue_stream,
    "order_state_merge": orders.order_state_merge,
    "sale_detail_stream": sales.sale_detail_stream,
    "user_dimension_stream": sales.user_dimension_stream,
    "user_history": sales.user_history,
}
# Tables about the users themselves lose the whole rows.
USER_TABLES = ("user_dimension_stream", "user_history")


def store_tables(spark: SparkSession, root: str, store: str) -> None:
    """Write every table that names users to its folder below ``store``."""
    for name, job in TABLES.items():
        job(spark, root).write.parquet(f"{store}/{name}")


def erase_users(spark: SparkSession, store: str, users: DataFrame, out: str) -> DataFrame:
    """Write the tables below ``store`` anew below ``out`` without the data of ``users`` (user_id); returns what was erased.

    The report has one row per table and day with affected rows. Readers
    move to ``out`` when this returns; the old folders still hold the data and are the owner's to delete.
    """
    reports = []
    for name in TABLES:
        marked = er.mark_erased(spark.read.parquet(f"{store}/{name}"), users, key="doc_id")
        er.without_erased(marked, remove=name in USER_TABLES).write.parquet(f"{out}/{name}")
        reports.append(er.erased_rows(marked, name))
    return reduce(DataFrame.unionByName, reports)


def erase_deleted_users(spark: SparkSession, root: str) -> DataFrame:
    """Store a folder's tables, rewrite them without the users deleted in the shop database, and report what was erased."""
    base = f"{checkpoint_root(spark).rstrip('/')}/erasure-{uuid.uuid4().hex}"
    store_tables(spark, root, f"{base}/before")
    er.deleted_users(user_changes(read_row_changes(spark, root))).write.parquet(f"{base}/users")
    return erase_users(spark, f"{base}/before", spark.read.parquet(f"{base}/users"), f"{base}/after")


ERASE_DELETED_USERS_SQL = "WITH " + FIRST_STARTUP_SQL + ", " + ENTRIES_SQL + """,
alerts AS (""" + alerts.COUPON_ALERT_STREAM_SQL + """),
placed AS (""" + orders.ORDER_REVENUE_STREAM_SQL + """),
state AS (""" + orders.ORDER_STATE_MERGE_SQL + """),
sales AS (""" + sales.SALE_DETAIL_STREAM_SQL + """),
people AS (""" + sales.USER_DIMENSION_STREAM_SQL + """),
history AS (""" + sales.USER_HISTORY_SQL + """),
gone AS (
  SELECT id FROM (
    SELECT nullif(u.m['id'], '') AS id, e.event_type = 'DELETE' AS gone, e.seq, u.pos
    FROM ent e, unnest(CASE WHEN e.event_type = 'DELETE' THEN e.rows_before ELSE e.rows_after END) WITH ORDINALITY AS u(m, pos)
    WHERE e.schema_name = 'shopdb' AND e.table_name = 'user_info' AND e.entry_type = 'ROWDATA' AND e.event_type IN ('INSERT', 'UPDATE', 'DELETE'))
  WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1 AND gone
),
held AS (
  SELECT 'startup_log_table' AS table_name, log_date AS dt, CAST(log_id AS VARCHAR) AS k, uid AS id FROM parsed WHERE type = 'startup'
  UNION ALL SELECT 'event_log_table', log_date, CAST(log_id AS VARCHAR), uid FROM events
  UNION ALL SELECT 'daily_active_devices', log_date, mid, uid FROM dau
  UNION ALL SELECT 'coupon_alert_stream', alert_date, doc_id, unnest(uids) FROM alerts
  UNION ALL SELECT 'order_revenue_stream', create_date, id, user_id FROM placed
  UNION ALL SELECT 'order_state_merge', NULL, id, user_id FROM state
  UNION ALL SELECT 'sale_detail_stream', dt, order_detail_id, user_id FROM sales
  UNION ALL SELECT 'user_dimension_stream', NULL, user_id, user_id FROM people
  UNION ALL SELECT 'user_history', NULL, user_id || ':' || version, user_id FROM history
)
SELECT table_name, dt, count(DISTINCT k) AS row_count, count(DISTINCT id) AS users FROM held SEMI JOIN gone USING (id) GROUP BY ALL
"""
