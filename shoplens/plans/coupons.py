"""Coupon follow-up jobs over app_logs and row_changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import coupons as cp
from shoplens.operators import logs as lg
from shoplens.plans.alerts import COUPON_ALERT_STREAM_SQL, coupon_alert_stream
from shoplens.plans.common import DISTINCT_LOGS_SQL
from shoplens.plans.orders import ORDER_REVENUE_STREAM_SQL, orders
from shoplens.sources.tables import read_app_logs


def coupon_abuse_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts named in coupon-abuse alerts, with their devices and later orders, for fraud review."""
    return cp.coupon_abuse_accounts(coupon_alert_stream(spark, root), orders(spark, root))


COUPON_ABUSE_ACCOUNTS_SQL = "WITH a AS (" + COUPON_ALERT_STREAM_SQL + "), o AS (" + ORDER_REVENUE_STREAM_SQL + """),
n AS (SELECT unnest(uids) AS uid, mid, alert_time FROM a),
g AS (
  SELECT uid, count(*) AS alerts, count(DISTINCT mid) AS devices, min(alert_time) AS first_alert, max(alert_time) AS last_alert
  FROM n GROUP BY uid
)
SELECT g.*, count(o.id) AS orders, coalesce(CAST(sum(o.total_amount) AS DOUBLE), 0) AS order_amount
FROM g LEFT JOIN o ON o.user_id = g.uid AND o.create_time >= g.first_alert GROUP BY ALL
"""


def coupon_claim_to_order(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's coupon-claiming accounts that order within 24 hours of a claim."""
    events = lg.events(read_app_logs(spark, root), ["uid", "evid"])
    return cp.coupon_claim_to_order(events, orders(spark, root))


COUPON_CLAIM_TO_ORDER_SQL = "WITH " + DISTINCT_LOGS_SQL + ", o AS (" + ORDER_REVENUE_STREAM_SQL + """),
c AS (SELECT uid, log_date AS dt, received_at AS t FROM events WHERE evid = 'coupon' AND uid IS NOT NULL),
hits AS (
  SELECT DISTINCT c.uid, c.dt FROM c JOIN o ON o.user_id = c.uid
   AND o.create_time BETWEEN c.t AND c.t + INTERVAL 24 HOURS
),
days AS (SELECT dt, count(DISTINCT uid) AS claiming_accounts FROM c GROUP BY dt),
ordering AS (SELECT dt, count(*) AS n FROM hits GROUP BY dt)
SELECT dt, claiming_accounts, coalesce(n, 0) AS ordering_accounts, coalesce(n, 0) / claiming_accounts AS conversion
FROM days LEFT JOIN ordering USING (dt)
"""
