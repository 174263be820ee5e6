"""Dashboard reports: headline totals, hourly comparisons, daily KPI history and scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Ids and names of the dashboard's headline numbers: active devices, new
# devices, order amount.
TOTAL_NAMES = [("dau", "新增日活"), ("new_mid", "新增设备"), ("order_amount", "新增交易额")]
METRICS = ("dau", "order_amount")


def devices_by_day(dau: DataFrame) -> DataFrame:
    """Per date: active devices and those active for the first time.

    A device's dates meet once, so both counts come from one reading of the
    table; a device has at most one row per date.
    """
    days = dau.groupBy("mid").agg(F.collect_list("log_date").alias("days"))
    each = days.select(F.array_min("days").alias("first"), F.explode("days").alias("dt"))
    return each.groupBy("dt").agg(F.count(F.lit(1)).alias("dau"), F.count_if(F.col("dt") == F.col("first")).alias("new_mid"))


def _sold_by_day(orders: DataFrame) -> DataFrame:
    return orders.groupBy(F.col("create_date").alias("dt")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("double").alias("order_amount"))


def of_day(counts: DataFrame, day: str, date=None) -> DataFrame:
    """Rows of ``date``, or of the latest day, of a small table of counts per day.

    Counting all days first and choosing then reads the source once; a choice among
    source rows would need a second reading to find the latest day.
    """
    if date is not None:
        return counts.where(F.col(day) == F.lit(date).cast("date"))
    return counts.withColumn("_last", F.max(day).over(Window.partitionBy())).where(F.col(day) == F.col("_last")).drop("_last")


def daily_totals(dau: DataFrame, orders: DataFrame, date=None) -> DataFrame:
    """Three rows (dau, new_mid, order_amount) for ``date``, by default the latest active day.

    The order amount is null on a day without orders.
    """
    devices = of_day(devices_by_day(dau), "dt", date).agg(
        F.max("dt").alias("_found"), *[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in ("dau", "new_mid")])
    day = F.col("_found") if date is None else F.lit(date).cast("date")
    row = devices.withColumn("dt", day).join(_sold_by_day(orders), "dt", "left")
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("id"), F.lit(n).alias("name"), F.col(i).alias("value")) for i, n in TOTAL_NAMES])))


def hourly_comparison(spark: SparkSession, dau: DataFrame, orders: DataFrame, metric: str, date=None) -> DataFrame:
    """48 rows: 'today' and 'yesterday' by hour '00'-'23', 0 where nothing falls in the hour.

    'today' is ``date``, by default the latest day of the metric. The table is
    grouped once; the 48-slot grid comes from ``range`` and is joined to that small result.
    """
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    if metric == "dau":
        hours = dau.groupBy(F.col("log_date").alias("day_date"), F.col("log_hour").alias("hour")).agg(F.count(F.lit(1)).alias("value"))
    else:
        hours = orders.groupBy(F.col("create_date").alias("day_date"), F.col("create_hour").alias("hour")).agg(
            F.sum("total_amount").cast("double").alias("value"))
    today = F.max("day_date").over(Window.partitionBy()) if date is None else F.lit(date).cast("date")
    day = F.when(F.col("day_date") == F.col("_today"), "today").when(F.col("day_date") == F.date_sub("_today", 1), "yesterday")
    return fill_hours(spark, hours.withColumn("_today", today).select(day.alias("day"), "hour", "value").where("day is not null"))


def fill_hours(spark: SparkSession, series: DataFrame, days: tuple[str, ...] = ("today", "yesterday")) -> DataFrame:
    """Expand sparse (day, hour, value) rows to hours '00'-'23' of each day, 0 where missing."""
    grid = spark.range(24 * len(days)).select(
        F.element_at(F.array(*[F.lit(d) for d in days]),
                     (F.floor(F.col("id") / 24) + 1).cast("int")).alias("day"),
        F.lpad((F.col("id") % 24).cast("string"), 2, "0").alias("hour"))
    return grid.join(F.broadcast(series), ["day", "hour"], "left").select(
        "day", "hour", F.coalesce(F.col("value").cast("double"), F.lit(0.0)).alias("value"))


def daily_kpis(dau: DataFrame, orders: DataFrame) -> DataFrame:
    """Per date with a startup or a valid order: dau, new devices, orders and order amount."""
    out = devices_by_day(dau).join(_sold_by_day(orders), "dt", "full_outer")
    return out.select("dt", F.coalesce("dau", F.lit(0)).alias("dau"),
                      F.coalesce("new_mid", F.lit(0)).alias("new_mid"),
                      F.coalesce("orders", F.lit(0)).alias("orders"), "order_amount")


def order_conversion(startups: DataFrame, orders: DataFrame) -> DataFrame:
    """Per day: accounts starting the app, how many of them ordered that day, and the ratio."""
    active = (startups.where(F.col("uid").isNotNull())
              .select(F.to_date("received_at").alias("dt"), F.col("uid")).distinct())
    buyers = (orders.where(F.col("user_id").isNotNull())
              .select(F.col("create_date").alias("dt"), F.col("user_id").alias("uid"), F.lit(True).alias("b"))
              .distinct())
    joined = active.join(buyers, ["dt", "uid"], "left")
    return joined.groupBy("dt").agg(
        F.count(F.lit(1)).alias("active_accounts"),
        F.count_if(F.col("b").isNotNull()).alias("buying_accounts"),
    ).withColumn("conversion", F.col("buying_accounts") / F.col("active_accounts"))


def province_scorecard(dau: DataFrame, orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Every province on every date of the input: active devices, orders and amount, zero-filled.

    The grid is the fixed province list with the date range exploded onto
    it; the large tables are aggregated first and joined to the grid.
    """
    dates = dau.select(F.col("log_date").alias("dt")).unionByName(
        orders.select(F.col("create_date").alias("dt")))
    span = dates.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi"))
    grid = provinces.select(
        F.col("id").alias("province_id"), F.col("name").alias("province_name"),
        F.explode(F.sequence(span.select("lo").scalar(), span.select("hi").scalar())).alias("dt"))
    active = dau.groupBy(F.col("log_date").alias("dt"), F.col("area")).agg(
        F.count(F.lit(1)).alias("active_devices"))
    sold = orders.groupBy(F.col("create_date").alias("dt"), "province_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("double").alias("order_amount"))
    g = grid.withColumn("area", F.lower("province_name")).withColumn(
        "pid", F.col("province_id").cast("string"))
    out = (g.join(active, ["dt", "area"], "left")
           .join(sold.withColumnRenamed("province_id", "pid"), ["dt", "pid"], "left"))
    return out.select(
        "dt", "province_id", "province_name",
        F.coalesce("active_devices", F.lit(0)).cast("bigint").alias("active_devices"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("order_amount", F.lit(0.0)).alias("order_amount"))


def hourly_forecast(spark: SparkSession, orders: DataFrame, history_days: int = 7) -> DataFrame:
    """Forecast of each day's hourly order amount from the same hour of the previous days.

    The forecast for a date and hour is the mean amount of that hour over the
    ``history_days`` days before it (missing hours count as 0). Rows cover
    every date of the input plus the day after the last one; ``actual`` is
    the observed amount, null for that next day. The zero-filled series
    (days x 24 rows) is built by exploding the date range, and the rolling
    mean is a window per hour over it.
    """

    hourly = orders.groupBy(F.col("create_date").alias("dt"), F.col("create_hour").alias("hour")) \
        .agg(F.sum("total_amount").cast("double").alias("amount"))
    span = orders.agg(F.min("create_date").alias("lo"), F.max("create_date").alias("hi"))
    grid = spark.range(24).select(
        F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"),
        F.explode(F.sequence(span.select("lo").scalar(),
                             F.date_add(span.select("hi").scalar(), 1))).alias("dt"))
    last = span.select("hi").scalar()
    series = grid.join(hourly, ["dt", "hour"], "left").withColumn(
        "actual", F.when(F.col("dt") <= last, F.coalesce("amount", F.lit(0.0))))
    past = Window.partitionBy("hour").orderBy("dt").rowsBetween(-history_days, -1)
    return series.select(
        F.col("dt").alias("forecast_date"), "hour",
        F.avg("actual").over(past).alias("forecast_amount"),
        F.count("actual").over(past).cast("int").alias("history_days"),
        "actual").where(F.col("history_days") > 0)
