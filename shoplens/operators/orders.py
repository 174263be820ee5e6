"""Order operators: inserted orders from the change feed, validated, masked and keyed.

An order insert row is valid when its id is non-empty, its create_time
parses as 'yyyy-MM-dd HH:mm:ss' (UTC) and its total_amount as a decimal.
Invalid rows go to a quarantine with the first failing check. Among valid
rows of one id the highest (seq, position) wins. The phone number is
masked in the first projection, before any shuffle, state or table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.changes import (
    amount, explode_images, mask_phone, parse_datetime, shop_rowdata, text)
from shoplens.operators.keyed import latest_per_key
from shoplens.operators.reports import of_day

ORDER_COLUMNS = ["id", "user_id", "province_id", "order_status", "consignee_tel",
                 "total_amount", "create_time", "create_date", "create_hour"]


def order_insert_rows(changes: DataFrame) -> DataFrame:
    """Every rows_after element of shop order inserts: seq, pos, change_time, image."""
    return explode_images(shop_rowdata(changes, "order_info", ["INSERT"]), keep=["change_time"])


def checked_orders(rows: DataFrame) -> DataFrame:
    """Typed order rows with the first failing check in ``reason`` (null when valid)."""
    typed = rows.select(
        "seq", F.col("pos").cast("int").alias("pos"), "change_time",
        text("id").alias("id"),
        text("user_id").alias("user_id"),
        text("province_id").alias("province_id"),
        text("order_status").alias("order_status"),
        mask_phone(F.col("image")["consignee_tel"]).alias("consignee_tel"),
        amount(F.col("image")["total_amount"]).alias("total_amount"),
        parse_datetime(F.col("image")["create_time"]).alias("create_time"),
    )
    reason = (F.when(F.col("id").isNull(), "missing_id")
              .when(F.col("create_time").isNull(), "bad_create_time")
              .when(F.col("total_amount").isNull(), "bad_amount"))
    return typed.withColumn("reason", reason)


def order_rejects(changes: DataFrame) -> DataFrame:
    """Quarantined order insert rows: seq, pos, order_id, reason; each entry counted once."""
    bad = checked_orders(order_insert_rows(changes)).where(F.col("reason").isNotNull())
    return (bad.select("seq", "pos", F.col("id").alias("order_id"), "reason")
            .dropDuplicates(["seq", "pos"]))


def valid_orders(changes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per valid order id, the highest (seq, pos) winning, with date and hour.

    ``keep`` adds feed columns (seq, pos, change_time) for jobs that need them.
    """
    rows = checked_orders(order_insert_rows(changes)).where(F.col("reason").isNull())
    extra = keep or []
    base = ["id", "user_id", "province_id", "order_status", "consignee_tel",
            "total_amount", "create_time"]
    latest = latest_per_key(rows.select("seq", "pos", *base,
                                        *[c for c in extra if c not in ("seq", "pos")]),
                            ["id"], ["seq", "pos"])
    return latest.select(
        *base, F.to_date("create_time").alias("create_date"),
        F.date_format("create_time", "HH").alias("create_hour"), *extra)


def gmv_by_hour(orders: DataFrame, date=None) -> DataFrame:
    """Order amount of one day (default: the latest) per creation hour; hours without orders absent."""
    hours = orders.groupBy("create_date", "create_hour").agg(F.sum("total_amount").cast("double").alias("order_amount"))
    return of_day(hours, "create_date", date).drop("create_date")


def hourly_revenue(orders: DataFrame) -> DataFrame:
    """Orders and amount per (create_date, create_hour)."""
    return orders.groupBy("create_date", "create_hour").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("double").alias("order_amount"))


def revenue_by_province_day(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Orders and amount per creation day and province id, with the province name.

    The province list is a fixed lookup table of a few dozen rows, so it
    is broadcast.
    """
    totals = orders.groupBy("create_date", "province_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("double").alias("order_amount"))
    names = provinces.select(F.col("id").cast("string").alias("province_id"),
                             F.col("name").alias("province_name"))
    return totals.join(F.broadcast(names), "province_id", "left").select(
        "create_date", "province_id", "province_name", "orders", "order_amount")


def order_amount_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: order count and approximate 50th, 90th and 99th percentile amount."""
    q = F.percentile_approx(F.col("total_amount").cast("double"),
                            F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    return orders.groupBy("create_date").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")) \
        .select("create_date", "orders", F.col("q")[0].alias("p50"),
                F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def new_buyers_by_day(orders: DataFrame) -> DataFrame:
    """Users placing their first order each day, and what they ordered that day.

    Amounts are first summed per (user, day), then the earliest day of each
    user is picked by aggregate, so a user with many orders costs one row per
    day after map-side combining.
    """
    per_day = (orders.where(F.col("user_id").isNotNull())
               .groupBy("user_id", "create_date").agg(F.sum("total_amount").alias("amount")))
    first = per_day.groupBy("user_id").agg(F.min(F.struct("create_date", "amount")).alias("f"))
    return first.groupBy(F.col("f.create_date").alias("create_date")).agg(
        F.count(F.lit(1)).alias("new_buyers"),
        F.sum("f.amount").cast("double").alias("first_day_amount"))


def order_changes(changes: DataFrame, table: str = "order_info") -> DataFrame:
    """Images and deletes of shop orders, or rows of another table: id, seq, pos, is_delete, change_time, image."""
    entries = shop_rowdata(changes, table)
    images = explode_images(entries.where(F.col("event_type").isin("INSERT", "UPDATE")),
                            keep=["change_time"]).withColumn("is_delete", F.lit(False))
    deletes = explode_images(entries.where(F.col("event_type") == "DELETE"), "rows_before",
                             keep=["change_time"]).withColumn("is_delete", F.lit(True))
    both = images.unionByName(deletes)
    return both.select(text("id").alias("id"), "seq", F.col("pos").cast("int"), "is_delete",
                       "change_time", "image").where(F.col("id").isNotNull())


def order_state_merge(changes: DataFrame) -> DataFrame:
    """Current state of every order: the highest (seq, pos) change per id decides; deletes remove."""
    latest = latest_per_key(order_changes(changes), ["id"], ["seq", "pos"])
    alive = latest.where(~F.col("is_delete"))
    image = F.col("image")
    return alive.select(
        "id", text("order_status").alias("order_status"), text("user_id").alias("user_id"),
        amount(image["total_amount"]).alias("total_amount"),
        parse_datetime(image["create_time"]).alias("create_time"),
        parse_datetime(image["operate_time"]).alias("operate_time"),
        text("tracking_no").alias("tracking_no"),
        mask_phone(image["consignee_tel"]).alias("consignee_tel"),
        F.col("seq").alias("last_seq"))


def order_status_funnel(state: DataFrame) -> DataFrame:
    """Orders and amount per creation day and current status."""
    return (state.where(F.col("create_time").isNotNull())
            .groupBy(F.to_date("create_time").alias("create_date"), "order_status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total_amount").cast("double").alias("order_amount")))


def repeat_buyers(orders: DataFrame, horizons: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Per first-order day: buyers, and how many ordered again within each horizon (days).

    A repeat is an order on a later day, at most ``h`` days after the first.
    Orders are reduced to distinct (user, day) pairs first, then each user's
    first day and next later day come from one aggregate and one join on
    user, so a heavy buyer costs one row per active day.
    """
    days = orders.where(F.col("user_id").isNotNull()).select("user_id", "create_date").distinct()
    first = days.groupBy("user_id").agg(F.min("create_date").alias("cohort_date"))
    later = (days.join(first, "user_id").where(F.col("create_date") > F.col("cohort_date"))
             .groupBy("user_id").agg(F.min("create_date").alias("next_date")))
    users = first.join(later, "user_id", "left")
    gap = F.datediff("next_date", "cohort_date")
    return users.groupBy("cohort_date").agg(
        F.count(F.lit(1)).alias("buyers"),
        *[F.count_if(gap <= h).alias(f"repeat_{h}d") for h in horizons])
