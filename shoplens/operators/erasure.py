"""Removal of deleted users' personal data from stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERSONAL = ("uid", "user_id", "consignee_tel", "user_gender", "user_level", "user_age")
DAYS = ("log_date", "alert_date", "create_date", "dt")


def deleted_users(changes: DataFrame) -> DataFrame:
    """Ids of the users whose newest change is a deletion (``changes`` as from ``user_changes``)."""
    last = changes.groupBy("user_id").agg(F.max_by("is_delete", F.struct("seq", "pos")).alias("gone"))
    return last.where("gone").select("user_id")


def mark_erased(table: DataFrame, users: DataFrame, key: str | None = None) -> DataFrame:
    """``table`` with ``_erased``: the ids of ``users`` that a row holds, null if none.

    A row holds the id in its uid or user_id, or in the array uids; rows of a table with uids are told apart by ``key``.
    """
    gone = users.select(F.col("user_id").alias("_id")).distinct()
    if "uids" not in table.columns:
        owner = "uid" if "uid" in table.columns else "user_id"
        return table.join(gone, F.col(owner) == F.col("_id"), "left").withColumn(
            "_erased", F.when(F.col("_id").isNotNull(), F.array("_id"))).drop("_id")
    held = table.select(key, F.explode("uids").alias("_id")).join(gone, "_id").groupBy(key).agg(F.collect_set("_id").alias("_erased"))
    return table.join(held, key, "left")


def without_erased(marked: DataFrame, remove: bool = False) -> DataFrame:
    """The rows of a marked table without what it told about erased users; with ``remove`` without their rows.

    Rows that stay keep everything else, such as amounts and times.
    """
    if remove:
        return marked.where("_erased is null").drop("_erased")
    blank = {c: F.when(F.col("_erased").isNull(), F.col(c)) for c in PERSONAL if c in marked.columns}
    if "uids" in marked.columns:
        kept = F.filter("uids", lambda u: ~F.coalesce(F.array_contains("_erased", u), F.lit(False)))
        blank["uids"] = F.when(F.col("_erased").isNull(), F.col("uids")).otherwise(kept)
    return marked.withColumns(blank).drop("_erased")


def erased_rows(marked: DataFrame, name: str) -> DataFrame:
    """Per day of a marked table, the affected rows and the users erased from them."""
    day = next((F.col(c) for c in DAYS if c in marked.columns), F.lit(None).cast("date"))
    held = marked.where("_erased is not null").select(day.alias("dt"), F.posexplode("_erased").alias("pos", "id"))
    return held.groupBy("dt").agg(F.count_if(F.col("pos") == 0).alias("row_count"), F.count_distinct("id").alias("users")).select(
        F.lit(name).alias("table_name"), "dt", "row_count", "users")
