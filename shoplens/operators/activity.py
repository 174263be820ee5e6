"""Active-device operators: first start per device and day, and what is built on it.

The serving row of a device and UTC day is its startup with the smallest
received_at, ties broken by the smallest log_id. It is found with an
aggregate (minimum of a struct ordered by time, then log_id) rather than a
window, so a device that sends a large share of all logs is collapsed
map-side before the shuffle instead of landing whole in one task. Copies of
a delivery are identical, so they need no separate deduplication here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.logbody import utc_hour
from shoplens.operators.reports import of_day

ATTRS = ["uid", "appid", "area", "os", "ch", "vs"]
DAU_COLUMNS = ["log_date", "mid", "log_hour", *ATTRS, "ts"]


def first_daily_startup(startups: DataFrame, *also: Column) -> DataFrame:
    """One row per (log_date, mid): the earliest startup of that device that UTC day, with its log_id.

    ``also`` adds aggregates over all of the device's startups that day, named by their alias.
    """
    keyed = startups.where(F.col("mid").isNotNull()).withColumn(
        "log_date", F.to_date("received_at"))
    best = keyed.groupBy("log_date", "mid").agg(
        F.min(F.struct("received_at", "log_id", *ATTRS)).alias("s"), *also)
    return best.select(
        "log_date", "mid", utc_hour("s.received_at").alias("log_hour"),
        *[F.col(f"s.{a}").alias(a) for a in ATTRS],
        F.col("s.received_at").alias("ts"), "s.log_id", *best.columns[3:])


def dau_by_hour(dau: DataFrame, date=None) -> DataFrame:
    """Devices of one day (default: the latest) by the hour of their first start; empty hours absent."""
    hours = dau.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("dau"))
    return of_day(hours, "log_date", date).drop("log_date")


def dau_by_area(dau: DataFrame) -> DataFrame:
    """Devices per day and area of their first start; a null area is its own group."""
    return dau.groupBy("log_date", "area").agg(F.count(F.lit(1)).alias("devices"))


def first_dates(dau: DataFrame) -> DataFrame:
    """Each device's first active day: (mid, first_date)."""
    return dau.groupBy("mid").agg(F.min("log_date").alias("first_date"))


def new_devices_by_day(dau: DataFrame) -> DataFrame:
    """Devices whose first active day is each date. The date is taken after the minimum."""
    return (first_dates(dau).groupBy(F.col("first_date").alias("log_date"))
            .agg(F.count(F.lit(1)).alias("new_devices")))


def device_first_seen(startups: DataFrame) -> DataFrame:
    """Device dimension: first and last start, active days and attributes at first start."""
    rows = startups.where(F.col("mid").isNotNull())
    agg = rows.groupBy("mid").agg(
        F.min(F.struct("received_at", "log_id", "area", "os", "ch", "vs")).alias("f"),
        F.max("received_at").alias("last_seen"),
        F.count_distinct(F.to_date("received_at")).alias("active_days"),
    )
    return agg.select(
        "mid", F.col("f.received_at").alias("first_seen"),
        F.to_date("f.received_at").alias("first_date"), "last_seen", "active_days",
        *[F.col(f"f.{a}").alias(a) for a in ["area", "os", "ch", "vs"]])


def device_retention(dau: DataFrame) -> DataFrame:
    """Day-N retention of each first-day cohort, for N from 0 to the last date in the input."""
    active = dau.select("mid", "log_date")
    cohorts = first_dates(dau)
    offsets = (active.join(cohorts, "mid")
               .select(F.col("first_date").alias("cohort_date"),
                       F.datediff("log_date", "first_date").alias("day_offset")))
    retained = offsets.groupBy("cohort_date", "day_offset").agg(
        F.count(F.lit(1)).alias("retained"))
    sizes = cohorts.groupBy(F.col("first_date").alias("cohort_date")).agg(
        F.count(F.lit(1)).alias("cohort_size"))
    # One row per active date, so the window over all of them is as small as the calendar.
    days = dau.select(F.col("log_date").alias("cohort_date")).distinct()
    dated = (days.join(sizes, "cohort_date", "left")
             .withColumn("last_date", F.max("cohort_date").over(Window.partitionBy()))
             .where(F.col("cohort_size").isNotNull()))
    grid = dated.select(
        "cohort_date", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.datediff("last_date", "cohort_date"))).alias("day_offset"))
    out = grid.join(retained, ["cohort_date", "day_offset"], "left")
    return out.select(
        "cohort_date", F.col("day_offset").cast("int"), "cohort_size",
        F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"),
        (F.coalesce("retained", F.lit(0)) / F.col("cohort_size")).alias("rate"))


def app_version_adoption(dau: DataFrame) -> DataFrame:
    """Share of each day's active devices per (os, vs); null values form their own groups."""
    counts = dau.groupBy("log_date", "os", "vs").agg(F.count(F.lit(1)).alias("devices"))
    per_day = Window.partitionBy("log_date")
    return counts.withColumn("share", F.col("devices") / F.sum("devices").over(per_day))


def approx_daily_active_devices(startups: DataFrame, lg_k: int = 16) -> DataFrame:
    """Sketch estimate of distinct devices per day, merged from map-side HLL sketches.

    ``hll_sketch_agg`` keeps small days exact (list and set modes) and large
    days within about 0.4% at lg_k 16, with one small sketch per map task.
    """
    return (startups.where(F.col("mid").isNotNull())
            .groupBy(F.to_date("received_at").alias("log_date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("mid", lg_k)).cast("double")
                 .alias("est_devices")))


def exclude_seen(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Anti join: drop (log_date, mid) pairs already recorded in the serving table."""
    return candidates.join(seen.select("log_date", "mid"), ["log_date", "mid"], "left_anti")


def incremental_dau(new_startups: DataFrame, table: DataFrame) -> DataFrame:
    """Rows an incremental load adds: first new startup of each pair not yet in the table."""
    firsts = first_daily_startup(new_startups)
    return exclude_seen(firsts, table).select("log_date", "mid", "log_hour", "uid", "ts")


def channel_adoption(first_seen: DataFrame) -> DataFrame:
    """New devices per first day, install channel and OS, with their share of that day's new devices."""
    counts = first_seen.groupBy("first_date", "ch", "os").agg(F.count(F.lit(1)).alias("devices"))
    per_day = Window.partitionBy("first_date")
    return counts.withColumn("share", F.col("devices") / F.sum("devices").over(per_day))
