"""Change-feed routing and audit.

An entry may be delivered twice with the same seq and identical values;
routing and audit count it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.changes import ROWDATA, SHOP_DB

# (table, operation) pairs published downstream: order and order-line
# inserts, user inserts and updates. Order updates and deletes are dropped,
# so cancellations never reduce revenue.
ROUTED_CHANGES = [
    ("order_info", "INSERT"),
    ("order_detail", "INSERT"),
    ("user_info", "INSERT"),
    ("user_info", "UPDATE"),
]


def route_changes(changes: DataFrame, database: str = SHOP_DB,
                  rules: list[tuple[str, str]] | None = None) -> DataFrame:
    """Row-data entries of ``database`` whose (table, operation) is routed."""
    rules = rules or ROUTED_CHANGES
    routed = F.lit(False)
    for table, op in rules:
        routed = routed | ((F.col("table_name") == table) & (F.col("event_type") == op))
    return changes.where((F.col("schema_name") == database) & (F.col("entry_type") == ROWDATA)
                         & F.coalesce(routed, F.lit(False)))


def flatten_changes(entries: DataFrame) -> DataFrame:
    """One message per changed row: seq, pos, topic (the table), change_time, value (JSON)."""
    return entries.select(
        "seq", F.col("table_name").alias("topic"), "change_time",
        F.posexplode("rows_after").alias("pos", "image"),
    ).select("seq", F.col("pos").cast("int"), "topic", "change_time",
             F.to_json("image").alias("value"))


def capture_row_changes(changes: DataFrame) -> DataFrame:
    """Routed after-images, one JSON message per changed row, each entry counted once."""
    entries = route_changes(changes).dropDuplicates(["seq"])
    return flatten_changes(entries)


def change_feed_audit(changes: DataFrame) -> DataFrame:
    """Daily entries, changed rows and deliveries per database, table and operation."""
    dims = ["schema_name", "table_name", "entry_type", "event_type"]
    per_seq = changes.groupBy("seq", F.to_date("change_time").alias("dt"), *dims).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.size("rows_after")).alias("rows"))
    return per_seq.groupBy("dt", *dims).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("rows").cast("bigint").alias("changed_rows"),
        F.sum("copies").cast("bigint").alias("deliveries"))
