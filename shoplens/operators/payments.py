"""Payments and deadlines: what became of each order after it was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.changes import amount, parse_datetime, text
from shoplens.operators.keyed import latest_as_of, latest_per_key
from shoplens.operators.orders import order_changes


def current_payments(changes: DataFrame) -> DataFrame:
    """Payments still present: id, order_id and paid amount (null when it does not parse)."""
    narrow = order_changes(changes, "payment_info").select(
        "id", "seq", "pos", "is_delete", text("order_id").alias("order_id"),
        amount(F.col("image")["total_amount"]).alias("amount"))
    return latest_per_key(narrow, ["id"], ["seq", "pos"]).where(~F.col("is_delete")).select(
        "id", "order_id", "amount")


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders and the payments naming them, with what is wrong in ``state``.

    Payments are summed per order before they meet the orders. Those without
    an order id share one row.
    """
    paid = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(18,2)").alias("paid_amount"),
        F.bool_and(F.col("amount").isNotNull()).alias("readable"))
    o = orders.select("id", "order_status", F.col("total_amount").alias("order_amount"))
    joined = o.join(paid, o.id == paid.order_id, "full_outer")
    state = (F.when(F.col("id").isNull(), "no_order")
             .when(F.col("payments").isNull(), "no_payment")
             .when(F.col("order_amount").isNull() | ~F.col("readable"), "bad_amount")
             .when(F.col("paid_amount") != F.col("order_amount"), "amount_differs")
             .otherwise("matched"))
    return joined.select(
        F.coalesce("id", "order_id").alias("order_id"), "order_status", "order_amount",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"), "paid_amount",
        state.alias("state"))


def order_lifecycle(changes: DataFrame) -> DataFrame:
    """First time each present order was seen, paid, shipped and cancelled, and whether it is overdue.

    An order is overdue when its deadline lies before the latest entry of the
    feed and nothing had settled it by then. One aggregate per order finds
    all of it, so copies of an entry change nothing.
    """
    rows = order_changes(changes).select(
        "id", "seq", "pos", "is_delete", "change_time", F.col("image")["order_status"].alias("status"),
        parse_datetime(F.col("image")["expire_time"]).alias("expire_time"))
    image = ~F.col("is_delete")

    def first(status: str):
        return F.min(F.when(image & (F.col("status") == status), F.col("change_time"))).alias(f"{status}_at")

    per_order = rows.groupBy("id").agg(
        F.min(F.when(image, F.col("change_time"))).alias("created_at"),
        first("paid"), first("shipped"), first("cancelled"),
        F.max_by(F.struct("is_delete", "expire_time"), F.struct("seq", "pos")).alias("last"))
    now = changes.agg(F.max("change_time")).scalar()
    deadline = F.col("last.expire_time")
    settled = F.coalesce(F.least("paid_at", "shipped_at", "cancelled_at") <= deadline, F.lit(False))
    return per_order.where(~F.col("last.is_delete")).select(
        F.col("id").alias("order_id"), "created_at", "paid_at", "shipped_at", "cancelled_at",
        deadline.alias("expire_time"), ((deadline < now) & ~settled).alias("overdue"))


def revenue_by_member_level(orders: DataFrame, user_changes: DataFrame) -> DataFrame:
    """Orders, buyers and amount per creation day and the level the buyer had when ordering.

    Of the buyer's changes up to the order's creation the last committed one
    decides; after a deletion the level is null. Each order counts once.
    """
    levels = user_changes.select(
        "user_id", F.col("change_time").alias("at"), "seq", "pos",
        F.when(~F.col("is_delete"), text("user_level")).alias("user_level"))
    dated = latest_as_of(orders.select("user_id", "create_time", "create_date", "total_amount"), "user_id", "create_time", levels, ["seq", "pos"])
    return dated.groupBy("create_date", F.col("version.user_level").alias("user_level")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers"),
        F.sum("total_amount").cast("double").alias("order_amount"))


def bought_together(lines: DataFrame) -> DataFrame:
    """Product pairs that share an order, with confidence and lift."""
    baskets = lines.where("order_id is not null and sku_id is not null").select("order_id", "sku_id").distinct()
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    held = baskets.groupBy("sku_id").agg(F.count(F.lit(1)).alias("held"))
    other = baskets.withColumnRenamed("sku_id", "other_sku_id")
    pairs = (baskets.join(other, "order_id").where("sku_id <> other_sku_id")
             .groupBy("sku_id", "other_sku_id").agg(F.count(F.lit(1)).alias("baskets")))
    counted = pairs.join(held, "sku_id").join(
        held.select(F.col("sku_id").alias("other_sku_id"), F.col("held").alias("other_held")), "other_sku_id")
    confidence = F.col("baskets") / F.col("held")
    return counted.select("sku_id", "other_sku_id", "baskets", confidence.alias("confidence"),
                          (confidence / (F.col("other_held") / total)).alias("lift"))
