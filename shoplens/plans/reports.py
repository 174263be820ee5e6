"""Dashboard jobs combining the active-device table and the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.logbody import parsed_logs
from shoplens.operators import reports as rp
from shoplens.plans.activity import daily_active_devices
from shoplens.plans.common import FIRST_STARTUP_SQL
from shoplens.plans.orders import ORDERS_SQL, orders
from shoplens.sources.tables import read_app_logs, read_provinces


def dashboard_daily_totals(spark: SparkSession, root: str, date=None) -> DataFrame:
    """The dashboard's three headline numbers for a date (default: latest active day)."""
    return rp.daily_totals(daily_active_devices(spark, root), orders(spark, root), date)


REPORT_SQL = "WITH " + FIRST_STARTUP_SQL + "," + ORDERS_SQL.removeprefix("WITH ")

DASHBOARD_DAILY_TOTALS_SQL = REPORT_SQL + """,
d AS (SELECT max(log_date) AS d FROM dau)
SELECT 'dau' AS id, '新增日活' AS name, CAST(count(*) AS DOUBLE) AS value
FROM dau WHERE log_date = (SELECT d FROM d)
UNION ALL
SELECT 'new_mid', '新增设备', CAST(count(*) AS DOUBLE)
FROM (SELECT mid, min(log_date) AS f FROM dau GROUP BY mid) WHERE f = (SELECT d FROM d)
UNION ALL
SELECT 'order_amount', '新增交易额', CAST(sum(total_amount) AS DOUBLE)
FROM orders WHERE create_date = (SELECT d FROM d)
"""


def dashboard_hourly_series(spark: SparkSession, root: str, metric: str = "dau",
                            date=None) -> DataFrame:
    """Hourly series of a metric for a date and the day before, all 24 hours filled."""
    return rp.hourly_comparison(spark, daily_active_devices(spark, root), orders(spark, root), metric, date)


DASHBOARD_HOURLY_SERIES_SQL = REPORT_SQL + """,
d AS (SELECT max(log_date) AS d FROM dau),
grid AS (
  SELECT CASE WHEN i < 24 THEN 'today' ELSE 'yesterday' END AS day,
         lpad(CAST(i % 24 AS VARCHAR), 2, '0') AS hour
  FROM range(48) t(i)
),
sums AS (
  SELECT CASE WHEN log_date = (SELECT d FROM d) THEN 'today' ELSE 'yesterday' END AS day,
         log_hour AS hour, count(*) AS n
  FROM dau WHERE log_date IN ((SELECT d FROM d), (SELECT d FROM d) - 1) GROUP BY 1, 2
)
SELECT g.day, g.hour, CAST(coalesce(s.n, 0) AS DOUBLE) AS value
FROM grid g LEFT JOIN sums s USING (day, hour)
"""


def dashboard_revenue_series(spark: SparkSession, root: str, date=None) -> DataFrame:
    """Hourly order amount of a date (default: latest creation day) and the day before, 48 rows."""
    return dashboard_hourly_series(spark, root, "order_amount", date)


DASHBOARD_REVENUE_SERIES_SQL = REPORT_SQL + """,
d AS (SELECT max(create_date) AS d FROM orders),
grid AS (
  SELECT CASE WHEN i < 24 THEN 'today' ELSE 'yesterday' END AS day,
         lpad(CAST(i % 24 AS VARCHAR), 2, '0') AS hour
  FROM range(48) t(i)
),
sums AS (
  SELECT CASE WHEN create_date = (SELECT d FROM d) THEN 'today' ELSE 'yesterday' END AS day,
         create_hour AS hour, sum(total_amount) AS v
  FROM orders WHERE create_date IN ((SELECT d FROM d), (SELECT d FROM d) - 1) GROUP BY 1, 2
)
SELECT g.day, g.hour, CAST(coalesce(s.v, 0) AS DOUBLE) AS value
FROM grid g LEFT JOIN sums s USING (day, hour)
"""


def daily_kpi_history(spark: SparkSession, root: str) -> DataFrame:
    """One row of headline numbers per day."""
    return rp.daily_kpis(daily_active_devices(spark, root), orders(spark, root))


DAILY_KPI_HISTORY_SQL = REPORT_SQL + """,
a AS (SELECT log_date AS dt, count(*) AS dau FROM dau GROUP BY 1),
n AS (SELECT f AS dt, count(*) AS new_mid FROM (SELECT mid, min(log_date) AS f FROM dau GROUP BY 1) GROUP BY 1),
o AS (SELECT create_date AS dt, count(*) AS orders, CAST(sum(total_amount) AS DOUBLE) AS order_amount
      FROM orders GROUP BY 1),
days AS (SELECT dt FROM a UNION SELECT dt FROM o)
SELECT days.dt, coalesce(a.dau, 0) AS dau, coalesce(n.new_mid, 0) AS new_mid,
       coalesce(o.orders, 0) AS orders, o.order_amount
FROM days LEFT JOIN a USING (dt) LEFT JOIN n USING (dt) LEFT JOIN o USING (dt)
"""


def daily_order_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per day: accounts that started the app, and how many of them ordered that day."""
    logs = parsed_logs(read_app_logs(spark, root), ["uid"])
    return rp.order_conversion(logs.where("is_startup"), orders(spark, root))


DAILY_ORDER_CONVERSION_SQL = REPORT_SQL + """,
act AS (SELECT DISTINCT log_date AS dt, uid FROM parsed WHERE type = 'startup' AND uid IS NOT NULL),
buy AS (SELECT DISTINCT create_date AS dt, user_id AS uid FROM orders WHERE user_id IS NOT NULL)
SELECT act.dt, count(*) AS active_accounts, count(buy.uid) AS buying_accounts,
       count(buy.uid) / count(*) AS conversion
FROM act LEFT JOIN buy USING (dt, uid) GROUP BY act.dt
"""


def province_daily_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per day and province: active devices, orders and order amount."""
    return rp.province_scorecard(daily_active_devices(spark, root), orders(spark, root),
                                 read_provinces(spark, root))


PROVINCE_DAILY_SCORECARD_SQL = REPORT_SQL + """,
span AS (SELECT min(dt) AS lo, max(dt) AS hi FROM (SELECT log_date AS dt FROM dau UNION ALL
                                                  SELECT create_date FROM orders)),
days AS (SELECT CAST(unnest(range((SELECT lo FROM span), (SELECT hi FROM span) + INTERVAL 1 DAY,
                                  INTERVAL 1 DAY)) AS DATE) AS dt),
a AS (SELECT log_date AS dt, area, count(*) AS n FROM dau GROUP BY 1, 2),
o AS (SELECT create_date AS dt, province_id, count(*) AS n, CAST(sum(total_amount) AS DOUBLE) AS amt
      FROM orders GROUP BY 1, 2)
SELECT days.dt, p.id AS province_id, p.name AS province_name,
       coalesce(a.n, 0) AS active_devices, coalesce(o.n, 0) AS orders,
       coalesce(o.amt, 0.0) AS order_amount
FROM days CROSS JOIN provinces p
LEFT JOIN a ON a.dt = days.dt AND a.area = lower(p.name)
LEFT JOIN o ON o.dt = days.dt AND o.province_id = CAST(p.id AS VARCHAR)
"""


def gmv_hourly_forecast(spark: SparkSession, root: str, history_days: int = 7) -> DataFrame:
    """Forecast of each day's hourly order amount, including the day after the input ends."""
    return rp.hourly_forecast(spark, orders(spark, root), history_days)
