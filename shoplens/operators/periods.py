"""Distinct devices over any range of dates, from stored daily bitmaps.

Every device gets a number once. A day is stored as bitmaps over those numbers; the union of
days is the union of their bitmaps, so a week or a month is counted exactly without reading a log,
and a late log only adds a bit to its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources import sinks


def store_active_days(dau: DataFrame, folder: str) -> None:
    """Add (log_date, mid) rows to the device numbers and daily bitmaps below ``folder``; repeated rows change nothing."""
    spark = dau.sparkSession
    numbers, days = f"{folder}/numbers", f"{folder}/days"
    batch = sinks.next_batch_id(spark, numbers)
    known = sinks.read_raw(spark, numbers)
    fresh = dau.select("mid").distinct()
    start = 0
    if known is not None:
        fresh = fresh.join(known, "mid", "left_anti")
        start = known.agg(F.max("number")).first()[0] + 1
    # Written once and read back, so that a number never changes however often a task runs.
    sinks.append_batch(fresh.select("mid", (F.monotonically_increasing_id() + start).alias("number")), numbers, batch)
    bits = dau.select("log_date", "mid").join(sinks.read_raw(spark, numbers), "mid").groupBy(
        "log_date", F.bitmap_bucket_number("number").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
    sinks.append_batch(bits, days, sinks.next_batch_id(spark, days), "log_date")


def active_devices_by_period(spark: SparkSession, folder: str, periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Distinct devices of the ``days`` dates up to each date ``dt``, from the first to the last stored date."""
    stored = sinks.read_raw(spark, f"{folder}/days")
    if stored is None:
        return spark.createDataFrame([], "dt date, days int, devices long")
    span = stored.agg(F.min("log_date").alias("first"), F.max("log_date").alias("last"))
    lengths = F.explode(F.array(*[F.lit(p) for p in periods]))
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("dt")).select("dt", lengths.alias("days"))
    last = span.select("last").scalar()
    # A day's bitmaps count towards every period they lie in.
    reach = stored.select("log_date", "bucket", "bits", lengths.alias("days")).withColumn(
        "dt", F.explode(F.sequence("log_date", F.least(F.date_add("log_date", F.col("days") - 1), last))))
    counted = reach.groupBy("dt", "days", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n")).groupBy("dt", "days").agg(
        F.sum("n").alias("devices"))
    return calendar.join(counted, ["dt", "days"], "left").select("dt", "days", F.coalesce("devices", F.lit(0)).alias("devices"))
