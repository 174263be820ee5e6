"""Every chart of the dashboard for every day, computed from the serving tables in one pass each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.activity import first_dates
from shoplens.operators.sales import AGE_BANDS, UNKNOWN, age_band

KEYS = ["dt", "chart", "series", "label"]


def _slots(chart: str, labels: list[str], series: tuple[str, ...] = ("today",)):
    return [F.struct(F.lit(chart).alias("chart"), F.lit(s).alias("series"), F.lit(x).alias("label")) for s in series for x in labels]


def _fact(rows: DataFrame, dt: str, chart: str, label, value, series: str = "today") -> DataFrame:
    return rows.groupBy(F.col(dt).alias("dt"), F.lit(chart).alias("chart"), F.lit(series).alias("series"), label.alias("label")).agg(
        value.cast("double").alias("value"))


def dashboard_export(dau: DataFrame, orders: DataFrame, sales: DataFrame, provinces: DataFrame) -> DataFrame:
    """One row per date, chart, series and label, from the first to the last date with a start or an order.

    Charts: 'totals' (active devices, new devices, order amount), 'dau' and 'order_amount' by hour for the
    day and the day before, 'age' and 'gender' of sale rows, and 'province' quantities. Slots where nothing
    falls hold 0, except the order amount of a day without orders (null) and genders nobody had (no row).
    Each table is reduced to one row per date and label first; only those small results meet the calendar.
    """
    one = F.count(F.lit(1))
    hourly = _fact(dau, "log_date", "dau", F.col("log_hour"), one).unionByName(
        _fact(orders, "create_date", "order_amount", F.col("create_hour"), F.sum("total_amount")))
    facts = [
        hourly,
        hourly.withColumns({"dt": F.date_add("dt", 1), "series": F.lit("yesterday")}),
        _fact(dau, "log_date", "totals", F.lit("dau"), one),
        _fact(first_dates(dau), "first_date", "totals", F.lit("new_mid"), one),
        _fact(orders, "create_date", "totals", F.lit("order_amount"), F.sum("total_amount")),
        _fact(sales, "dt", "age", age_band(F.col("user_age")), one),
        _fact(sales.where("province_id is not null"), "dt", "province", F.col("province_id"), F.sum("sku_num")),
    ]
    found = facts[0]
    for fact in facts[1:]:
        found = found.unionByName(fact)

    span = dau.select(F.col("log_date").alias("dt")).unionByName(orders.select(F.col("create_date").alias("dt"))).agg(
        F.min("dt").alias("first"), F.max("dt").alias("last")).where("first is not null")
    hours = [f"{h:02d}" for h in range(24)]
    slots = F.array(*_slots("totals", ["dau", "new_mid", "order_amount"]), *_slots("dau", hours, ("today", "yesterday")),
                    *_slots("order_amount", hours, ("today", "yesterday")), *_slots("age", AGE_BANDS))
    # The province list is a fixed lookup table of a few dozen rows.
    places = provinces.agg(F.collect_list(F.struct(F.lit("province").alias("chart"), F.lit("today").alias("series"),
                                                   F.col("id").cast("string").alias("label")))).scalar()
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("dt")).select(
        "dt", F.explode(F.concat(slots, places)).alias("slot")).select("dt", "slot.*")
    empty = F.when((F.col("chart") != "totals") | (F.col("label") != "order_amount"), F.lit(0.0))
    filled = calendar.join(found, KEYS, "left").withColumn("value", F.coalesce("value", empty))
    genders = _fact(sales, "dt", "gender", F.coalesce("user_gender", F.lit(UNKNOWN)), one)
    return filled.unionByName(genders).select(*KEYS, "value")
