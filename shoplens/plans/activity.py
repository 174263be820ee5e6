"""Active-device jobs: the daily serving table and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import activity as act
from shoplens.operators.logs import startups
from shoplens.plans.common import FIRST_STARTUP_SQL
from shoplens.sources.tables import read_app_logs


def startup_rows(spark: SparkSession, root: str) -> DataFrame:
    return startups(read_app_logs(spark, root), text_mid=True)


def daily_active_devices(spark: SparkSession, root: str) -> DataFrame:
    """Each device's first app start per UTC day: the active-device serving table."""
    return act.first_daily_startup(startup_rows(spark, root)).select(*act.DAU_COLUMNS)


DAILY_ACTIVE_DEVICES_SQL = "WITH " + FIRST_STARTUP_SQL + "SELECT * FROM dau"


def dau_by_hour(spark: SparkSession, root: str, date=None) -> DataFrame:
    """Active devices of one day (default: the latest) by the hour of their first start."""
    return act.dau_by_hour(daily_active_devices(spark, root), date)


DAU_BY_HOUR_SQL = "WITH " + FIRST_STARTUP_SQL + """
SELECT log_hour, count(*) AS dau FROM dau
WHERE log_date = (SELECT max(log_date) FROM dau)
GROUP BY log_hour
"""


def dau_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Active devices per day and area of the first start, for the dashboard map."""
    return act.dau_by_area(daily_active_devices(spark, root))


DAU_BY_AREA_SQL = "WITH " + FIRST_STARTUP_SQL + """
SELECT log_date, area, count(*) AS devices FROM dau GROUP BY log_date, area
"""


def new_devices_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Devices seen for the first time on each day."""
    return act.new_devices_by_day(daily_active_devices(spark, root))


NEW_DEVICES_BY_DAY_SQL = "WITH " + FIRST_STARTUP_SQL + """
SELECT first_date AS log_date, count(*) AS new_devices
FROM (SELECT mid, min(log_date) AS first_date FROM dau GROUP BY mid)
GROUP BY first_date
"""


def device_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Device dimension: first and last start, active days, attributes at first start."""
    return act.device_first_seen(startup_rows(spark, root))


DEVICE_FIRST_SEEN_SQL = "WITH " + FIRST_STARTUP_SQL + """,
firsts AS (
  SELECT mid, received_at AS first_seen, area, os, ch, vs,
         row_number() OVER (PARTITION BY mid ORDER BY received_at, log_id) AS rn
  FROM startups
),
spans AS (
  SELECT mid, max(received_at) AS last_seen, count(DISTINCT log_date) AS active_days
  FROM startups GROUP BY mid
)
SELECT f.mid, f.first_seen, CAST(f.first_seen AS DATE) AS first_date, s.last_seen,
       s.active_days, f.area, f.os, f.ch, f.vs
FROM firsts f JOIN spans s USING (mid) WHERE f.rn = 1
"""


def device_retention(spark: SparkSession, root: str) -> DataFrame:
    """Day-N retention of new-device cohorts up to the last day of the input."""
    return act.device_retention(daily_active_devices(spark, root))


DEVICE_RETENTION_SQL = "WITH " + FIRST_STARTUP_SQL + """,
cohort AS (SELECT mid, min(log_date) AS cohort_date FROM dau GROUP BY mid),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM cohort GROUP BY cohort_date),
grid AS (
  SELECT s.cohort_date, s.cohort_size, CAST(o.n AS INTEGER) AS day_offset
  FROM sizes s,
       LATERAL (SELECT unnest(range(0, (SELECT max(log_date) FROM dau) - s.cohort_date + 1)) AS n) o
),
hits AS (
  SELECT c.cohort_date, CAST(d.log_date - c.cohort_date AS INTEGER) AS day_offset,
         count(*) AS retained
  FROM dau d JOIN cohort c USING (mid) GROUP BY 1, 2
)
SELECT g.cohort_date, g.day_offset, g.cohort_size, coalesce(h.retained, 0) AS retained,
       coalesce(h.retained, 0) / g.cohort_size AS rate
FROM grid g LEFT JOIN hits h USING (cohort_date, day_offset)
"""


def app_version_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's active devices on each app version and operating system."""
    return act.app_version_adoption(daily_active_devices(spark, root))


APP_VERSION_ADOPTION_SQL = "WITH " + FIRST_STARTUP_SQL + """
SELECT log_date, os, vs, count(*) AS devices,
       count(*) / sum(count(*)) OVER (PARTITION BY log_date) AS share
FROM dau GROUP BY log_date, os, vs
"""


def approx_daily_active_devices(spark: SparkSession, root: str) -> DataFrame:
    """Fast HyperLogLog estimate of distinct active devices per day."""
    return act.approx_daily_active_devices(startup_rows(spark, root))


APPROX_DAILY_ACTIVE_DEVICES_SQL = "WITH " + FIRST_STARTUP_SQL + """
SELECT log_date, CAST(count(DISTINCT mid) AS DOUBLE) AS est_devices FROM startups GROUP BY log_date
"""


def dau_incremental_load(spark: SparkSession, root: str, known_up_to: int | None = None) -> DataFrame:
    """Rows an incremental load adds to a table built from log_ids up to ``known_up_to``.

    With no bound given, the table is taken to hold the first half of the
    log_id range, so the load covers the second half.
    """
    if known_up_to is None:
        top = read_app_logs(spark, root).agg(F.max("log_id")).first()[0]
        known_up_to = (top or 0) // 2
    rows = startup_rows(spark, root)
    old = rows.where(F.col("log_id") <= known_up_to)
    new = rows.where(F.col("log_id") > known_up_to)
    table = act.first_daily_startup(old)
    return act.incremental_dau(new, table)


DAU_INCREMENTAL_LOAD_SQL = "WITH " + FIRST_STARTUP_SQL.replace(
    "startups AS (SELECT * FROM parsed WHERE type = 'startup' AND text_mid)",
    "startups AS (SELECT * FROM parsed WHERE type = 'startup' AND text_mid),\n"
    "bound AS (SELECT max(log_id) // 2 AS k FROM app_logs),\n"
    "old AS (SELECT * FROM startups WHERE log_id <= (SELECT k FROM bound)),\n"
    "new AS (SELECT * FROM startups WHERE log_id > (SELECT k FROM bound))") + """
SELECT log_date, mid, log_hour, uid, received_at AS ts
FROM (SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY received_at, log_id) AS rn
      FROM new) n
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM old o WHERE o.log_date = n.log_date AND o.mid = n.mid)
"""


def load_new_devices(spark: SparkSession, root: str, table: str,
                     known_up_to: int | None = None) -> DataFrame:
    """Append to a serving table the first starts of (log_date, mid) pairs it does not hold yet.

    Reads startups with log_id above ``known_up_to`` (all when None), adds
    only pairs absent from ``table`` and returns the rows added. Running the
    same load again adds nothing, since every pair is then present.
    """
    from shoplens.sources import sinks
    rows = startup_rows(spark, root)
    if known_up_to is not None:
        rows = rows.where(F.col("log_id") > known_up_to)
    seen = sinks.read_keyed(spark, table, ["log_date", "mid"])
    if seen is None:
        seen = spark.createDataFrame([], "log_date date, mid string")
    added = act.exclude_seen(act.first_daily_startup(rows), seen)
    batch = sinks.next_batch_id(spark, table)
    sinks.append_batch(added.select(*act.DAU_COLUMNS, "log_id"), table, batch, "log_date")
    written = spark.read.parquet(table).where(F.col(sinks.BATCH) == batch)
    return written.select("log_date", "mid", "log_hour", "uid", "ts")



def channel_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's new devices by install channel and operating system."""
    return act.channel_adoption(act.device_first_seen(startup_rows(spark, root)))


CHANNEL_ADOPTION_SQL = "WITH " + FIRST_STARTUP_SQL + """,
firsts AS (
  SELECT mid, CAST(received_at AS DATE) AS first_date, ch, os
  FROM startups QUALIFY row_number() OVER (PARTITION BY mid ORDER BY received_at, log_id) = 1
)
SELECT first_date, ch, os, count(*) AS devices,
       count(*) / sum(count(*)) OVER (PARTITION BY first_date) AS share
FROM firsts GROUP BY 1, 2, 3
"""
