"""Coupon-abuse, item and navigation jobs over app_logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.logbody import parsed_logs
from shoplens.operators import alerts as al
from shoplens.operators import graph
from shoplens.operators.logs import distinct_by_log_id, events
from shoplens.plans.common import DISTINCT_LOGS_SQL
from shoplens.sources.tables import read_app_logs

ALERT_EVENT_FIELDS = ["mid", "uid", "evid", "itemid"]


def delivered_events(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour events with a device, copies of a delivery still present."""
    return events(read_app_logs(spark, root), ALERT_EVENT_FIELDS + ["pgid", "npgid"]).where(F.col("mid").isNotNull())


def alert_events(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour events with a device, one row per distinct log_id."""
    return distinct_by_log_id(delivered_events(spark, root))


def coupon_activity_windows(spark: SparkSession, root: str, size_s: int = 120,
                            slide_s: int = 8) -> DataFrame:
    """Per device and 2-minute window sliding by 8 s: the evidence behind coupon alerts."""
    ev = delivered_events(spark, root)
    return al.coupon_activity(al.device_windows(ev, size_s, slide_s))


WINDOWS_SQL = "WITH " + DISTINCT_LOGS_SQL + """,
dev AS (SELECT * FROM events WHERE mid IS NOT NULL),
fan AS (
  SELECT d.*, s AS start_s
  FROM dev d,
       LATERAL (SELECT unnest(range(CAST(floor((epoch(d.received_at) - 120) / 8) AS BIGINT) * 8 + 8,
                                    CAST(floor(epoch(d.received_at) / 8) AS BIGINT) * 8 + 1, 8)) AS s) w
),
win AS (
  SELECT mid, start_s, count(*) AS events,
         list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))) AS uids,
         list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))) AS item_ids,
         coalesce(bool_or(evid = 'clickItem'), false) AS viewed
  FROM fan GROUP BY mid, start_s
)
"""

COUPON_ACTIVITY_WINDOWS_SQL = WINDOWS_SQL + """
SELECT mid, to_timestamp(start_s) AT TIME ZONE 'UTC' AS window_start,
       to_timestamp(start_s + 120) AT TIME ZONE 'UTC' AS window_end, events,
       len(coalesce(uids, [])) AS coupon_accounts, len(coalesce(item_ids, [])) AS coupon_items, viewed
FROM win
"""


def coupon_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """The coupon-abuse alert index: one document per device and minute."""
    return al.coupon_alert_documents(delivered_events(spark, root))


ALERTS_SQL = WINDOWS_SQL + """,
alerting AS (
  SELECT mid, start_s, start_s + 120 AS end_s, uids, item_ids,
         mid || '-' || CAST((start_s + 120) * 1000 // 60000 AS VARCHAR) AS doc_id
  FROM win WHERE len(coalesce(uids, [])) >= 3 AND NOT viewed
),
kept AS (
  SELECT * FROM alerting QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY end_s DESC) = 1
),
acts AS (
  SELECT k.doc_id, list(d.evid ORDER BY d.received_at, d.log_id) AS events
  FROM kept k JOIN dev d ON d.mid = k.mid AND epoch(d.received_at) >= k.start_s
   AND epoch(d.received_at) < k.end_s AND d.evid IS NOT NULL
  GROUP BY k.doc_id
),
alerts AS (
  SELECT k.doc_id, k.mid, CAST(to_timestamp(k.end_s) AT TIME ZONE 'UTC' AS DATE) AS alert_date,
         to_timestamp(k.end_s) AT TIME ZONE 'UTC' AS alert_time, k.uids, k.item_ids,
         coalesce(a.events, []) AS events
  FROM kept k LEFT JOIN acts a USING (doc_id)
)
"""

COUPON_ALERT_STREAM_SQL = ALERTS_SQL + "SELECT * FROM alerts"


def alert_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of coupon-abuse alerts, flagged devices and flagged accounts."""
    return al.alert_daily_summary(coupon_alert_stream(spark, root))


ALERT_DAILY_SUMMARY_SQL = ALERTS_SQL + """
SELECT alert_date, count(*) AS alerts, count(DISTINCT mid) AS devices,
       (SELECT count(DISTINCT u) FROM (SELECT unnest(uids) AS u FROM alerts b
                                       WHERE b.alert_date = a.alert_date)) AS accounts
FROM alerts a GROUP BY alert_date
"""


def claims(spark: SparkSession, root: str) -> DataFrame:
    return al.coupon_claims(alert_events(spark, root))


def top_coupon_items(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The 20 (by default) most-claimed coupon items of each day."""
    return al.top_coupon_items(claims(spark, root), n)


CLAIMS_SQL = "WITH " + DISTINCT_LOGS_SQL + """,
claims AS (SELECT * FROM events WHERE mid IS NOT NULL AND evid = 'coupon' AND itemid IS NOT NULL)
"""

TOP_COUPON_ITEMS_SQL = CLAIMS_SQL + """
SELECT dt, CAST(rank AS INTEGER) AS rank, item_id, claims, devices, accounts FROM (
  SELECT log_date AS dt, itemid AS item_id, count(*) AS claims, count(DISTINCT mid) AS devices,
         count(DISTINCT uid) AS accounts,
         row_number() OVER (PARTITION BY log_date ORDER BY count(*) DESC, itemid) AS rank
  FROM claims GROUP BY 1, 2) WHERE rank <= 20
"""


def heavy_hitter_items(spark: SparkSession, root: str) -> DataFrame:
    """Items taking at least 1% of all coupon claims, with their claim counts."""
    return al.heavy_hitter_items(claims(spark, root))


HEAVY_HITTER_ITEMS_SQL = CLAIMS_SQL + """
SELECT itemid AS item_id, CAST(count(*) AS DOUBLE) AS est_claims FROM claims GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM claims)
"""


def account_sharing_groups(spark: SparkSession, root: str) -> DataFrame:
    """Accounts linked through shared devices, grouped into connected components."""
    logs = parsed_logs(read_app_logs(spark, root), ["mid", "uid"])
    pairs = logs.where(F.col("mid").isNotNull() & F.col("uid").isNotNull()) \
        .select("mid", "uid").distinct()
    edges = pairs.select(F.concat(F.lit("m"), "mid").alias("a"), F.concat(F.lit("u"), "uid").alias("b"))
    labels = graph.connected_components(edges)
    members = labels.select(
        "label", F.substring("node", 1, 1).alias("kind"), F.expr("substring(node, 2)").alias("id"))
    groups = members.groupBy("label").agg(
        F.min(F.when(F.col("kind") == "u", F.col("id"))).alias("group_id"),
        F.count_if(F.col("kind") == "u").alias("group_accounts"),
        F.count_if(F.col("kind") == "m").alias("group_devices"))
    accounts = members.where(F.col("kind") == "u").select("label", F.col("id").alias("uid"))
    return accounts.join(groups, "label").select("uid", "group_id", "group_accounts", "group_devices")


def page_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of app pages over the page-to-next-page navigation of behaviour events."""
    ev = alert_events(spark, root)
    whole = r"^[+-]?[0-9]+$"

    def page(name: str):
        return F.when(F.trim(name).rlike(whole), F.trim(name).try_cast("bigint"))

    moves = ev.select(page("pgid").alias("src"), page("npgid").alias("dst"), F.lit(1).cast("bigint").alias("w")).where(
        "src is not null and dst is not null")
    return graph.pagerank(moves)
