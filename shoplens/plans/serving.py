"""The stored tables behind the dashboard, fed from the published topics, and what is read from them.

The collector and the change capture publish every usable message with its key and event
time. One stream per stored table reads its topic, with its own checkpoint, so each resumes where it
stopped; messages it cannot use go to a quarantine beside the table.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.dashboard import KEYS, dashboard_export as export
from shoplens.operators.engagement import session_funnel as funnel
from shoplens.operators.orders import valid_orders
from shoplens.operators.outcomes import message_outcomes as outcomes
from shoplens.operators.periods import active_devices_by_period as by_period, store_active_days
from shoplens.functions.logbody import parsed_logs
from shoplens.plans.activity import daily_active_devices
from shoplens.plans.alerts import COUPON_ALERT_STREAM_SQL
from shoplens.plans.orders import ORDERS_SQL
from shoplens.plans.reports import REPORT_SQL
from shoplens.plans.logs import SESSIONS_SQL
from shoplens.plans.sales import SALE_SQL
from shoplens.session import checkpoint_root
from shoplens.sources import sinks
from shoplens.sources.tables import read_app_logs, read_provinces, read_row_changes
from shoplens.streaming import jobs


class ServingTables(NamedTuple):
    """The stored tables as they read now; None where no message has arrived."""

    active_devices: DataFrame | None
    orders: DataFrame | None
    sale_details: DataFrame | None
    coupon_alerts: DataFrame | None


def feed_serving_tables(spark: SparkSession, source: str, store: str) -> None:
    """Publish what has landed in ``source`` and bring every stored table below ``store`` up to date.

    Run it again, also after a stop at any point, to continue with what has landed since.
    """
    logs, changes = f"{store}/topics/logs", f"{store}/topics/changes"
    for query in [jobs.collect_app_logs_stream(spark, source, logs, f"{store}/archive", f"{store}/checkpoints/collect"),
                  jobs.capture_row_changes_stream(spark, source, changes, f"{store}/checkpoints/capture")]:
        jobs.run(query)
    feeds = [
        ("active_devices", jobs.daily_active_devices_stream, logs),
        ("coupon_alerts", jobs.coupon_alert_stream, logs),
        ("orders", jobs.order_revenue_stream, changes),
        ("sale_details", jobs.sale_detail_stream, changes),
        ("users", jobs.user_dimension_stream, changes),
    ]
    running = [job(spark, topics, f"{store}/{name}", checkpoint=f"{store}/checkpoints/{name}", from_topics=True) for name, job, topics in feeds]
    for query in running:
        jobs.run(query)


def read_serving_tables(spark: SparkSession, store: str, feed_ended: bool = False) -> ServingTables:
    """The stored tables below ``store``; with ``feed_ended`` the alerts of the last open windows too."""
    return ServingTables(
        jobs.read_daily_active_devices(spark, f"{store}/active_devices"),
        jobs.read_orders(spark, f"{store}/orders"),
        jobs.read_sale_details(spark, f"{store}/sale_details", f"{store}/users"),
        jobs.read_alerts(spark, f"{store}/coupon_alerts", closed_only=not feed_ended))


def summarise(tables: ServingTables) -> DataFrame | None:
    """Rows and newest time per stored table and day; None while no table holds rows."""
    times = {"active_devices": ("log_date", "ts"), "orders": ("create_date", "create_time"),
             "sale_details": ("dt", "create_time"), "coupon_alerts": ("alert_date", "alert_time")}
    out = None
    for name, (day, time) in times.items():
        table = getattr(tables, name)
        if table is not None:
            part = table.groupBy(F.lit(name).alias("table_name"), F.col(day).alias("dt")).agg(
                F.count(F.lit(1)).alias("row_count"), F.max(time).alias("newest"))
            out = part if out is None else out.unionByName(part)
    return out


def _fresh_store(spark: SparkSession, root: str) -> str:
    store = f"{checkpoint_root(spark).rstrip('/')}/serving-{uuid.uuid4().hex}"
    feed_serving_tables(spark, root, store)
    return store


def serving_tables_from_topics(spark: SparkSession, root: str) -> DataFrame:
    """Run a folder's feeds through the topics into new stored tables, and report rows and freshness per day."""
    found = summarise(read_serving_tables(spark, _fresh_store(spark, root), feed_ended=True))
    return found if found is not None else spark.createDataFrame([], "table_name string, dt date, row_count bigint, newest timestamp")


_SALES = SALE_SQL.removeprefix(ORDERS_SQL)

SERVING_TABLES_SQL = REPORT_SQL + _SALES + ", alerts AS (" + COUPON_ALERT_STREAM_SQL + """)
SELECT 'active_devices' AS table_name, log_date AS dt, count(*) AS row_count, max(ts) AS newest FROM dau GROUP BY dt
UNION ALL SELECT 'orders', create_date, count(*), max(create_time) FROM orders GROUP BY 2
UNION ALL SELECT 'sale_details', dt, count(*), max(create_time) FROM sale GROUP BY 2
UNION ALL SELECT 'coupon_alerts', alert_date, count(*), max(alert_time) FROM alerts GROUP BY 2
"""


def write_dashboard(spark: SparkSession, store: str, provinces: DataFrame, out: str) -> DataFrame:
    """Write every chart of every day, by date, from the stored tables below ``store``; returns the export as read."""
    tables = read_serving_tables(spark, store)
    dau, orders, sales = (t if t is not None else spark.createDataFrame([], schema) for t, schema in [
        (tables.active_devices, "log_date date, mid string, log_hour string"),
        (tables.orders, "create_date date, create_hour string, total_amount decimal(18,2)"),
        (tables.sale_details, "dt date, user_age int, user_gender string, province_id string, sku_num int")])
    sinks.upsert(export(dau, orders, sales, provinces), out, sinks.next_batch_id(spark, out), KEYS, partition_col="dt")
    written = sinks.read_keyed(spark, out, KEYS)
    return written.select(*KEYS, "value") if written is not None else spark.createDataFrame(
        [], "dt date, chart string, series string, label string, value double")


def dashboard_export(spark: SparkSession, root: str) -> DataFrame:
    """Store a folder's feeds, then produce every chart of the dashboard for every day from the stored tables."""
    store = _fresh_store(spark, root)
    return write_dashboard(spark, store, read_provinces(spark, root), f"{store}/dashboard")


DASHBOARD_EXPORT_SQL = REPORT_SQL + _SALES + """,
span AS (SELECT min(d) AS a, max(d) AS b FROM (SELECT log_date AS d FROM dau UNION ALL SELECT create_date FROM orders)),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS dt FROM span),
hours AS (SELECT lpad(CAST(i AS VARCHAR), 2, '0') AS hour FROM range(24) t(i)),
series AS (SELECT * FROM (VALUES ('today', 0), ('yesterday', 1)) s(series, back)),
bands AS (SELECT * FROM (VALUES ('20岁以下', -1000, 20), ('20-30岁', 20, 30), ('30岁以上', 30, 100000)) b(label, low, high))
SELECT dt, 'totals' AS chart, 'today' AS series, 'dau' AS label,
       CAST((SELECT count(*) FROM dau WHERE log_date = dt) AS DOUBLE) AS value FROM days
UNION ALL SELECT dt, 'totals', 'today', 'new_mid', (SELECT count(*) FROM (SELECT min(log_date) AS f FROM dau GROUP BY mid) WHERE f = dt) FROM days
UNION ALL SELECT dt, 'totals', 'today', 'order_amount', (SELECT sum(total_amount) FROM orders WHERE create_date = dt) FROM days
UNION ALL SELECT dt, 'dau', series, hour, (SELECT count(*) FROM dau WHERE log_date = dt - back AND log_hour = hour) FROM days, series, hours
UNION ALL SELECT dt, 'order_amount', series, hour,
       coalesce((SELECT sum(total_amount) FROM orders WHERE create_date = dt - back AND create_hour = hour), 0) FROM days, series, hours
UNION ALL SELECT d.dt, 'age', 'today', label, (SELECT count(*) FROM sale s WHERE s.dt = d.dt AND user_age >= low AND user_age < high) FROM days d, bands
UNION ALL SELECT d.dt, 'age', 'today', 'unknown', (SELECT count(*) FROM sale s WHERE s.dt = d.dt AND user_age IS NULL) FROM days d
UNION ALL SELECT dt, 'gender', 'today', coalesce(user_gender, 'unknown'), count(*) FROM sale GROUP BY ALL
UNION ALL SELECT d.dt, 'province', 'today', CAST(p.id AS VARCHAR),
       coalesce((SELECT sum(sku_num) FROM sale s WHERE s.dt = d.dt AND s.province_id = CAST(p.id AS VARCHAR)), 0) FROM days d, provinces p
"""


def active_devices_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices of the day, week and month up to each date, counted from daily bitmaps stored first."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/periods-{uuid.uuid4().hex}"
    store_active_days(daily_active_devices(spark, root), folder)
    return by_period(spark, folder)


ACTIVE_DEVICES_BY_PERIOD_SQL = REPORT_SQL + """,
days AS (SELECT CAST(unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY)) AS DATE) AS dt FROM dau)
SELECT dt, n AS days, (SELECT count(DISTINCT mid) FROM dau WHERE log_date > dt - n AND log_date <= dt) AS devices
FROM days, (VALUES (1), (7), (30)) p(n)
"""


def session_funnel(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Per day, how many app sessions get as far as a coupon claim, a cart add and an order by the same account."""
    logs = parsed_logs(read_app_logs(spark, root), ["mid", "uid", "evid"])
    return funnel(logs, valid_orders(read_row_changes(spark, root)), gap_seconds)


SESSION_FUNNEL_SQL = SESSIONS_SQL + ", " + ORDERS_SQL.removeprefix("WITH ") + """,
s AS (SELECT mid, sn, min(received_at) AS a, max(received_at) AS b FROM numbered GROUP BY ALL),
e AS (SELECT * FROM numbered WHERE type IS DISTINCT FROM 'startup' AND uid IS NOT NULL),
claims AS (SELECT mid, sn, uid, min(received_at) AS t FROM e WHERE evid = 'coupon' GROUP BY ALL),
carts AS (
  SELECT e.mid, e.sn, e.uid, min(e.received_at) AS t FROM e JOIN claims c USING (mid, sn, uid)
  WHERE evid = 'addCart' AND e.received_at >= c.t GROUP BY ALL
),
bought AS (
  SELECT DISTINCT mid, sn FROM carts c JOIN s USING (mid, sn) JOIN orders o ON o.user_id = c.uid
   AND o.create_time >= c.t AND o.create_time < s.b + INTERVAL 30 MINUTE
)
SELECT CAST(a AS DATE) AS dt, count(*) AS sessions,
       count(*) FILTER (WHERE (mid, sn) IN (SELECT (mid, sn) FROM claims)) AS claimed,
       count(*) FILTER (WHERE (mid, sn) IN (SELECT (mid, sn) FROM carts)) AS carted,
       count(*) FILTER (WHERE (mid, sn) IN (SELECT (mid, sn) FROM bought)) AS ordered
FROM s GROUP BY dt
"""


def message_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What became of every published message, per stored table and day."""
    return outcomes(read_app_logs(spark, root), read_row_changes(spark, root))


MESSAGE_OUTCOMES_SQL = REPORT_SQL + _SALES + """,
start AS (SELECT log_date AS dt, text_mid AS ok, row_number() OVER (PARTITION BY log_date, mid, text_mid ORDER BY received_at, log_id) AS rn
          FROM parsed WHERE type = 'startup'),
images AS (
  SELECT e.table_name AS t, CAST(e.change_time AS DATE) AS dt, e.seq, u.pos, u.m, nullif(u.m['id'], '') AS id
  FROM ent e, unnest(e.rows_after) WITH ORDINALITY AS u(m, pos)
  WHERE e.schema_name = 'shopdb' AND e.entry_type = 'ROWDATA'
    AND (e.event_type = 'INSERT' AND e.table_name IN ('order_info', 'order_detail', 'user_info') OR e.event_type = 'UPDATE' AND e.table_name = 'user_info')
),
judged AS (
  SELECT *, id IS NOT NULL AND (t <> 'order_info' OR try_strptime(m['create_time'], '%Y-%m-%d %H:%M:%S') IS NOT NULL
                                AND TRY_CAST(m['total_amount'] AS DECIMAL(18,2)) IS NOT NULL) AS ok FROM images
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY t, id, ok ORDER BY seq DESC, pos DESC) AS rn FROM judged)
SELECT table_name, dt, outcome, count(*) AS messages FROM (
  SELECT 'active_devices' AS table_name, dt, CASE WHEN ok IS NOT TRUE THEN 'rejected' WHEN rn > 1 THEN 'replaced' ELSE 'stored' END AS outcome FROM start
  UNION ALL SELECT 'event_logs', log_date, 'stored' FROM events
  UNION ALL SELECT CASE t WHEN 'order_info' THEN 'orders' WHEN 'order_detail' THEN 'sale_details' ELSE 'users' END, dt,
    CASE WHEN NOT ok THEN 'rejected' WHEN rn > 1 THEN 'replaced'
         WHEN t = 'order_detail' AND id NOT IN (SELECT order_detail_id FROM sale) THEN 'unmatched' ELSE 'stored' END FROM ranked
) GROUP BY ALL
"""
