"""Helpers shared by the jobs, plus the DuckDB SQL fragments their stated results build on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_value(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """One-row DataFrame holding the largest value of ``col``."""
    return df.agg(F.max(col).alias(alias or col))


def on_latest(df: DataFrame, col: str, date=None) -> DataFrame:
    """Rows of ``df`` whose ``col`` equals ``date``, or its latest value when ``date`` is None.

    The latest value is a scalar subquery, evaluated once and applied as a
    filter, so the choice stays inside one plan.
    """
    if date is not None:
        return df.where(F.col(col) == F.lit(date).cast("date"))
    return df.where(F.col(col) == latest_value(df, col).scalar())


# DuckDB SQL over views named like the raw tables. Times are turned into
# naive UTC timestamps first, so days and hours are UTC whatever the zone.
DISTINCT_LOGS_SQL = """
logs AS (
  SELECT DISTINCT log_id, timezone('UTC', received_at) AS received_at, body FROM app_logs
),
objects AS (
  SELECT log_id, received_at, CAST(body AS JSON) AS j
  FROM logs
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
parsed AS (
  SELECT log_id, received_at,
         j->>'type' AS type, j->>'mid' AS mid, j->>'uid' AS uid, j->>'appid' AS appid,
         j->>'area' AS area, j->>'os' AS os, j->>'ch' AS ch, j->>'vs' AS vs,
         j->>'evid' AS evid, j->>'pgid' AS pgid, j->>'npgid' AS npgid, j->>'itemid' AS itemid,
         json_type(j->'mid') = 'VARCHAR' AS text_mid,
         CAST(received_at AS DATE) AS log_date, strftime(received_at, '%H') AS log_hour
  FROM objects
),
startups AS (SELECT * FROM parsed WHERE type = 'startup' AND text_mid),
events AS (SELECT * FROM parsed WHERE type IS DISTINCT FROM 'startup')
"""

FIRST_STARTUP_SQL = DISTINCT_LOGS_SQL + """,
dau AS (
  SELECT log_date, mid, log_hour, uid, appid, area, os, ch, vs, received_at AS ts
  FROM (SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY received_at, log_id) AS rn
        FROM startups)
  WHERE rn = 1
)
"""
