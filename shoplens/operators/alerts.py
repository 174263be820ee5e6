"""Coupon-abuse operators: sliding device windows, alerts, their throttling and summaries.

A device alerts in a window [start, start + size) when at least three
distinct accounts claim coupons there and no item is viewed. Windows start
on multiples of the slide since the epoch.

Windows are assembled from panes: time is cut into panes of
gcd(size, slide), and each device's events are summarised per pane. Events are
dealt out once, by device and block of time, so a busy device is spread over
many tasks. A window is then put together from the panes ahead of its first
one inside the same task; neither windows nor their parts are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.logs import distinct_by_log_id

COUPON = "coupon"
VIEW = "clickItem"


# Length of a block of time in windows: panes near a block's end also go to the next one, about one in so many.
BLOCK_WINDOWS = 30


def device_panes(events: DataFrame, size_s: int, slide_s: int, view_event: str | None = VIEW) -> DataFrame:
    """Per (mid, block, pane): events, coupon accounts and items (sets), whether an item was viewed, and the actions.

    ``first_s`` and ``last_s`` are the starts of the first and the last window that hold the pane.
    A pane is in every block in which one of its windows starts.
    """
    pane_s, block_s = math.gcd(size_s, slide_s), BLOCK_WINDOWS * size_s
    coupon = F.col("evid") == COUPON
    viewed = F.coalesce(F.col("evid") == view_event, F.lit(False)) if view_event else F.lit(False)
    p0 = F.col("pane") * pane_s
    first = (F.ceil((p0 + pane_s - size_s) / slide_s) * slide_s).cast("bigint")
    last = (F.floor(p0 / slide_s) * slide_s).cast("bigint")
    narrow = events.select(
        "mid", F.floor(F.unix_micros("received_at") / (pane_s * 1_000_000)).alias("pane"), "log_id", "received_at", "evid",
        F.when(coupon, F.col("uid")).alias("uid"), F.when(coupon, F.col("itemid")).alias("itemid"), viewed.alias("viewed"))
    dealt = narrow.withColumn("block", F.explode(F.sequence(
        F.floor(first / block_s), F.floor(last / block_s)))).repartition("mid", "block")
    return dealt.dropDuplicates(["mid", "block", "pane", "log_id"]).groupBy("mid", "block", "pane").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("uid").alias("uids"), F.collect_set("itemid").alias("items"),
        F.bool_or("viewed").alias("viewed"),
        F.collect_list(F.when(F.col("evid").isNotNull(), F.struct("received_at", "log_id", "evid"))).alias("actions"),
    ).withColumns({"first_s": first, "last_s": last})


def device_windows(events: DataFrame, size_s: int = 120, slide_s: int = 8,
                   view_event: str | None = VIEW, min_accounts: int = 0) -> DataFrame:
    """Per device and sliding window: event count, coupon accounts and items, item viewed, actions in no order.

    ``events`` has log_id, mid, uid, evid, itemid and received_at; copies of a
    log count once. ``view_event`` None ignores views entirely. Windows with
    fewer than ``min_accounts`` coupon accounts may be left out.
    """
    pane_s, block_s = math.gcd(size_s, slide_s), BLOCK_WINDOWS * size_s
    by_time = Window.partitionBy("mid", "block").orderBy("pane")
    ahead = by_time.rangeBetween(0, size_s // pane_s - 1)
    parts = ["pane", "n", "uids", "items", "viewed", "actions"]
    reach = device_panes(events, size_s, slide_s, view_event).select(
        "mid", "block", "last_s", F.greatest("first_s", F.lag("last_s").over(by_time) + slide_s).alias("first_s"),
        *[F.collect_list(name).over(ahead).alias(name) for name in parts])
    if min_accounts:
        reach = reach.where(F.size(F.array_distinct(F.flatten("uids"))) >= min_accounts)
    # Each pane opens the windows that no earlier pane is in, so every window comes up once.
    opened = reach.where("first_s <= last_s").withColumn(
        "start_s", F.explode(F.sequence("first_s", "last_s", F.lit(slide_s).cast("bigint"))))
    held = F.size(F.filter("pane", lambda p: p * pane_s < F.col("start_s") + size_s))

    def inside(name: str):
        return F.slice(name, F.lit(1), held)

    return opened.where(F.floor(F.col("start_s") / block_s) == F.col("block")).select(
        "mid", F.timestamp_seconds("start_s").alias("window_start"),
        F.timestamp_seconds(F.col("start_s") + size_s).alias("window_end"),
        F.aggregate(inside("n"), F.lit(0).cast("bigint"), lambda total, n: total + n).alias("events"),
        F.array_sort(F.array_distinct(F.flatten(inside("uids")))).alias("uids"),
        F.array_sort(F.array_distinct(F.flatten(inside("items")))).alias("item_ids"),
        F.array_contains(inside("viewed"), True).alias("viewed"),
        F.flatten(inside("actions")).alias("actions"))


def coupon_activity(windows: DataFrame) -> DataFrame:
    """The evidence columns of each device window, as counts."""
    return windows.select(
        "mid", "window_start", "window_end", F.col("events").cast("bigint"),
        F.size("uids").cast("bigint").alias("coupon_accounts"),
        F.size("item_ids").cast("bigint").alias("coupon_items"), "viewed")


def coupon_alerts(windows: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Windows with at least ``min_accounts`` coupon accounts and no item view."""
    return windows.where((F.size("uids") >= min_accounts) & ~F.col("viewed"))


def alert_doc_id(mid, alert_time, period_s: int = 60):
    """'<mid>-<epoch period>' of the alert time: one document per device per period."""
    return F.concat_ws("-", mid, F.floor(F.unix_millis(alert_time) / (period_s * 1000)).cast("string"))


def throttle_alerts(alerts: DataFrame, period_s: int = 60) -> DataFrame:
    """One alert per device and period: the one with the latest alert time survives."""
    keyed = alerts.withColumn("doc_id", alert_doc_id(F.col("mid"), F.col("window_end"), period_s))
    return keyed.groupBy("doc_id").agg(
        F.max("window_end").alias("alert_time"),
        *[F.max_by(name, "window_end").alias(name) for name in ["mid", "uids", "item_ids", "actions"]])


def coupon_alert_documents(events: DataFrame, size_s: int = 120, slide_s: int = 8,
                           min_accounts: int = 3, period_s: int = 60,
                           view_event: str | None = VIEW) -> DataFrame:
    """The alert index: one document per device and minute, with its evidence."""
    windows = device_windows(events, size_s, slide_s, view_event, min_accounts)
    alerts = throttle_alerts(coupon_alerts(windows, min_accounts), period_s)
    return alerts.select("doc_id", "mid", F.to_date("alert_time").alias("alert_date"), "alert_time", "uids", "item_ids",
                         F.transform(F.array_sort("actions"), lambda a: a["evid"]).alias("events"))


def _period(seconds, period_s: int):
    return F.floor(seconds / period_s).cast("bigint")


def touched_documents(events: DataFrame, size_s: int = 120, period_s: int = 60) -> DataFrame:
    """(mid, period) of each alert document that one of ``events`` can create, change or cancel."""
    second = F.floor(F.unix_micros("received_at") / 1_000_000)
    return events.select("mid", F.explode(F.sequence(
        _period(second, period_s), _period(second + size_s, period_s))).alias("period")).distinct()


def events_behind(touched: DataFrame, events: DataFrame, size_s: int = 120, period_s: int = 60) -> DataFrame:
    """The ``events`` that lie in any window of the ``touched`` documents, and a few around them."""
    around = touched.select("mid", F.explode(F.sequence(
        F.col("period") - math.ceil(size_s / period_s), F.col("period"))).alias("period")).distinct()
    second = F.floor(F.unix_micros("received_at") / 1_000_000)
    return events.withColumn("period", _period(second, period_s)).join(
        around, ["mid", "period"], "left_semi").drop("period")


def alert_daily_summary(alerts: DataFrame) -> DataFrame:
    """Per alert date: alerts, distinct devices and distinct accounts across all alerts."""
    return alerts.select("doc_id", "mid", "alert_date", F.explode_outer("uids").alias("uid")).groupBy("alert_date").agg(
        F.count_distinct("doc_id").alias("alerts"), F.count_distinct("mid").alias("devices"),
        F.count_distinct("uid").alias("accounts"))


def coupon_claims(events: DataFrame) -> DataFrame:
    """Coupon claims with an item, one row per distinct log_id."""
    return distinct_by_log_id(
        events.where((F.col("evid") == COUPON) & F.col("itemid").isNotNull())
        .select("log_id", "received_at", "mid", "uid", F.col("itemid").alias("item_id")))


def top_coupon_items(claims: DataFrame, n: int = 20) -> DataFrame:
    """Per UTC day, the ``n`` most-claimed items with distinct devices and accounts."""
    per = claims.groupBy(F.to_date("received_at").alias("dt"), "item_id").agg(
        F.count(F.lit(1)).alias("claims"), F.count_distinct("mid").alias("devices"),
        F.count_distinct("uid").alias("accounts"))
    order = Window.partitionBy("dt").orderBy(F.col("claims").desc(), F.col("item_id"))
    ranked = per.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("dt", F.col("rank").cast("int"), "item_id", "claims", "devices",
                         "accounts")


def heavy_hitter_items(claims: DataFrame, share: float = 0.01) -> DataFrame:
    """Items with at least ``share`` of all claims, with their claim counts.

    Counts are exact: the per-item aggregate is combined map-side, and the
    overall total is a scalar subquery over those counts.
    """
    per = claims.groupBy("item_id").agg(F.count(F.lit(1)).cast("double").alias("est_claims"))
    total = per.agg(F.sum("est_claims")).scalar()
    return per.where(F.col("est_claims") >= total * share)
