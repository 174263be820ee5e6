"""Coupon follow-up: who was named in alerts, and whether claims lead to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def coupon_abuse_accounts(alerts: DataFrame, orders: DataFrame) -> DataFrame:
    """Accounts named in coupon alerts, with their devices and the orders placed since the first alert."""
    named = alerts.select(F.explode("uids").alias("uid"), "mid", "alert_time")
    accounts = named.groupBy("uid").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("mid").alias("devices"),
        F.min("alert_time").alias("first_alert"), F.max("alert_time").alias("last_alert"))
    o = orders.select("id", "user_id", "create_time", "total_amount")
    since = accounts.join(o, (F.col("uid") == F.col("user_id"))
                          & (F.col("create_time") >= F.col("first_alert")), "left")
    return since.groupBy("uid", "alerts", "devices", "first_alert", "last_alert").agg(
        F.count("id").alias("orders"),
        F.coalesce(F.sum("total_amount").cast("double"), F.lit(0.0)).alias("order_amount"))


def coupon_claim_to_order(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per day, the accounts that claimed a coupon and those ordering within 24 hours of a claim.

    An order follows a claim of its own day if it is not before that day's
    first claim, and one of the day before if it is at most 24 hours after that
    day's last claim. So the first and last times per account and day decide,
    and a busy account never multiplies its claims by its orders.
    """
    claims = (events.where("evid = 'coupon' and uid is not null")
              .groupBy("uid", F.to_date("received_at").alias("dt"))
              .agg(F.min("received_at").alias("first_claim"), F.max("received_at").alias("last_claim")))
    days = orders.where("user_id is not null").groupBy(F.col("user_id").alias("uid"), "create_date").agg(
        F.min("create_time").alias("first_order"), F.max("create_time").alias("last_order"))
    same_day = days.select("uid", F.col("create_date").alias("dt"), "last_order")
    next_day = days.select("uid", F.date_sub("create_date", 1).alias("dt"), "first_order")
    joined = claims.join(same_day, ["uid", "dt"], "left").join(next_day, ["uid", "dt"], "left")
    ordered = F.coalesce(F.col("last_order") >= F.col("first_claim"), F.lit(False)) | F.coalesce(
        F.col("first_order") <= F.col("last_claim") + F.expr("interval 24 hours"), F.lit(False))
    return joined.groupBy("dt").agg(
        F.count(F.lit(1)).alias("claiming_accounts"), F.count_if(ordered).alias("ordering_accounts"),
        (F.count_if(ordered) / F.count(F.lit(1))).alias("conversion"))
