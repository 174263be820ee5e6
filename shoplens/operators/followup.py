"""What people did before and after an order: channels that bring buyers, carts left behind, the order backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.changes import amount, text
from shoplens.operators.keyed import latest_as_of


def revenue_by_channel(orders: DataFrame, starts: DataFrame) -> DataFrame:
    """Orders, buyers and amount per creation day and the install channel of the buyer's last app start before the order.

    ``starts`` has log_id, uid, ts and ch. An order without an earlier start has no channel.
    """
    versions = starts.where("uid is not null").select(F.col("uid").alias("user_id"), F.col("ts").alias("at"), "ts", "log_id", "ch")
    credited = latest_as_of(orders.select("user_id", "create_time", "create_date", "total_amount"), "user_id", "create_time", versions, ["ts", "log_id"])
    return credited.groupBy("create_date", F.col("version.ch").alias("ch")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers"),
        F.sum("total_amount").cast("double").alias("order_amount"))


def abandoned_carts(events: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Products that accounts put in the cart and have not ordered since.

    ``events`` has one row per log with uid, evid, itemid and ts; ``lines`` the newest image of each order line with its
    seq and pos. The last purchase of a product by an account settles all earlier cart adds, so only that one is joined.
    """
    bought = lines.where("sku_id is not null").join(orders.select(F.col("id").alias("order_id"), "user_id", "create_time"), "order_id").where(
        "user_id is not null").groupBy(F.col("user_id").alias("uid"), F.col("sku_id").alias("item_id")).agg(F.max("create_time").alias("last_bought"))
    adds = events.where("evid = 'addCart' and uid is not null and itemid is not null").select("uid", F.col("itemid").alias("item_id"), "ts")
    open_adds = adds.join(bought, ["uid", "item_id"], "left").where("last_bought is null or ts > last_bought")
    carts = open_adds.groupBy("uid", "item_id").agg(
        F.count(F.lit(1)).alias("adds"), F.min("ts").alias("first_added"), F.max("ts").alias("last_added"))
    names = lines.groupBy(F.col("sku_id").alias("item_id")).agg(F.max_by("sku_name", F.struct("seq", "pos")).alias("sku_name"))
    return carts.join(names, "item_id", "left").select("uid", "item_id", "adds", "first_added", "last_added", "sku_name")


def order_backlog(changes: DataFrame) -> DataFrame:
    """Orders and amount per status as the order table stood at the end of every day.

    ``changes`` has one row per image or deletion of an order. An order adds to the status it takes on a day and
    leaves the one it had, so each day's backlog is a running sum, and a late change corrects all days from its own on.
    """
    day = F.to_date("change_time")
    state = F.struct("seq", "pos", "is_delete", text("order_status").alias("status"),
                     amount(F.col("image")["total_amount"]).alias("amount"))
    daily = changes.groupBy("id", day.alias("day")).agg(F.max(state).alias("state"))
    by_order = Window.partitionBy("id").orderBy("day")
    stood = daily.withColumn("state", F.max("state").over(by_order.rowsBetween(Window.unboundedPreceding, 0)))
    moves = stood.select("day", F.col("state").alias("new"), F.lag("state").over(by_order).alias("old"))
    both = moves.select("day", F.inline(F.array(F.struct(F.col("new").alias("s"), F.lit(1).alias("sign")), F.struct(F.col("old").alias("s"), F.lit(-1).alias("sign")))))
    steps = both.where("s is not null and not s.is_delete").groupBy("day", F.col("s.status").alias("order_status")).agg(
        F.sum("sign").alias("orders"), F.sum(F.when(F.col("s.amount").isNotNull(), F.col("sign"))).alias("priced"),
        F.sum(F.col("s.amount") * F.col("sign")).alias("cents"))
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = steps.select("order_status").distinct().withColumn(
        "day", F.explode(F.sequence(span.select("first").scalar(), span.select("last").scalar())))
    so_far = Window.partitionBy("order_status").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    same = F.col("c.order_status").eqNullSafe(F.col("s.order_status")) & (F.col("c.day") == F.col("s.day"))
    summed = calendar.alias("c").join(steps.alias("s"), same, "left").select(
        "c.day", "c.order_status", *[F.coalesce(f"s.{n}", F.lit(0)).alias(n) for n in ("orders", "priced", "cents")]).select(
        F.col("day").alias("snapshot_date"), "order_status", *[F.sum(n).over(so_far).alias(n) for n in ("orders", "priced", "cents")])
    return summed.where("orders > 0").select("snapshot_date", "order_status", "orders", F.when(F.col("priced") > 0, F.col("cents").cast("double")).alias("order_amount"))
