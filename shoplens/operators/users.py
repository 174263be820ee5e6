"""Shop-user operators: the current user dimension and the full version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.changes import explode_changes, explode_images, parse_date, shop_rowdata, text
from shoplens.operators.keyed import latest_per_key


def user_images(changes: DataFrame, deletes: bool = False) -> DataFrame:
    """Every user insert or update image with a non-empty id: user_id, seq, pos, change_time, image.

    With ``deletes`` the deleted rows too, told apart by is_delete.
    """
    if deletes:
        return identified_users(explode_changes(shop_rowdata(changes, "user_info")), "is_delete")
    return identified_users(explode_images(shop_rowdata(changes, "user_info", ["INSERT", "UPDATE"]), keep=["change_time"]))


def identified_users(rows: DataFrame, *keep: str) -> DataFrame:
    """User images that carry an id, keyed by it."""
    return (rows.select(text("id").alias("user_id"), "seq", F.col("pos").cast("int"),
                    "change_time", "image", *keep)
            .where(F.col("user_id").isNotNull()))


def current_users(changes: DataFrame) -> DataFrame:
    """One row per user: the image with the highest (seq, pos), whatever the delivery order."""
    latest = latest_per_key(user_images(changes), ["user_id"], ["seq", "pos"])
    image = F.col("image")
    return latest.select(
        "user_id", text("login_name").alias("login_name"), text("nick_name").alias("nick_name"),
        text("user_level").alias("user_level"), parse_date(image["birthday"]).alias("birthday"),
        text("gender").alias("gender"), "seq")


def user_changes(changes: DataFrame) -> DataFrame:
    """Every version and deletion of each user: user_id, seq, pos, change_time, image and is_delete."""
    return user_images(changes, deletes=True)


def user_history(changes: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """Dated versions of each user; a version ends at the user's next change or delete.

    Changes are ordered by (seq, pos). To keep a user with a very large
    share of all changes out of a single task, ordering happens in two
    levels: within chunks of ``chunk`` consecutive seq values (a window
    per user and chunk), and across the chunks of a user (a window over one
    summary row per user and chunk, carrying the chunk's first change time
    and its number of versions).
    """
    ordered = (user_changes(changes).dropDuplicates(["seq", "pos"])
               .withColumn("chunk", F.floor(F.col("seq") / chunk)))
    local = Window.partitionBy("user_id", "chunk").orderBy("seq", "pos")
    is_version = F.when(~F.col("is_delete"), 1).otherwise(0)
    ranked = ordered.select(
        "user_id", "chunk", "is_delete", "change_time", "image",
        F.lead("change_time").over(local).alias("next_in_chunk"),
        F.sum(is_version).over(local.rowsBetween(Window.unboundedPreceding, 0)).alias("local_version"))
    summary = ordered.groupBy("user_id", "chunk").agg(
        F.min_by("change_time", F.struct("seq", "pos")).alias("first_time"),
        F.sum(is_version).alias("versions"))
    across = Window.partitionBy("user_id").orderBy("chunk")
    carried = summary.select(
        "user_id", "chunk",
        F.lead("first_time").over(across).alias("next_chunk_time"),
        F.coalesce(F.sum("versions").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("versions_before"))
    image = F.col("image")
    out = ranked.where(~F.col("is_delete")).join(carried, ["user_id", "chunk"])
    valid_to = F.coalesce("next_in_chunk", "next_chunk_time")
    return out.select(
        "user_id", (F.col("versions_before") + F.col("local_version")).cast("int").alias("version"),
        text("user_level").alias("user_level"), text("gender").alias("gender"),
        parse_date(image["birthday"]).alias("birthday"),
        F.col("change_time").alias("valid_from"), valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"))


def buyer_summary(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Per buying user: order count, amount, first and last order, current level and gender."""
    per_user = orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("double").alias("order_amount"),
        F.min("create_time").alias("first_order"), F.max("create_time").alias("last_order"))
    return per_user.join(users.select("user_id", "user_level", "gender"), "user_id", "left")
