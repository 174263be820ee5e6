"""What became of every published message, to show that the streams lose nothing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators import activity as act
from shoplens.operators import logs as lg
from shoplens.operators import orders as od
from shoplens.operators import sales as sl
from shoplens.operators import users as us
from shoplens.functions.changes import explode_images, shop_rowdata, text


def _per_day(rows: DataFrame, table: str, time: str = "change_time", **outcomes: Column) -> DataFrame:
    """Messages per day of each outcome, all counted in one pass."""
    days = rows.groupBy(F.to_date(time).alias("dt")).agg(*[count.cast("bigint").alias(name) for name, count in outcomes.items()])
    found = F.array(*[F.struct(F.lit(name).alias("outcome"), F.col(name).alias("messages")) for name in outcomes])
    return days.select(F.lit(table).alias("table_name"), "dt", F.inline(found))


def _keyed(messages: DataFrame, usable: Column, winners: DataFrame, table: str, time: str = "change_time") -> list[DataFrame]:
    """Stored winners per day; the other usable messages of the day were replaced."""
    return [_per_day(messages, table, time, rejected=F.count_if(~usable), replaced=F.count_if(usable)),
            _per_day(winners, table, time, stored=F.count(F.lit(1)), replaced=-F.count(F.lit(1)))]


def message_outcomes(logs: DataFrame, changes: DataFrame) -> DataFrame:
    """Messages per stored table, day and outcome: 'stored', 'replaced', 'unmatched' or 'rejected'.

    The newest message of each key is found by aggregate; what is left of a day's messages was
    replaced. So no message is joined back to its table.
    """
    # Startups without a device id form one group a day, so the pass that finds the first ones counts all outcomes.
    starts = lg.distinct_by_log_id(lg.startups(logs, text_mid=True)).withColumn("mid", F.struct("mid"))
    devices = act.first_daily_startup(starts, F.count(F.lit(1)).alias("starts"))
    known = F.col("mid.mid").isNotNull()
    counts = [_per_day(devices, "active_devices", "ts", rejected=F.sum(F.when(~known, F.col("starts"))), stored=F.count_if(known),
                       replaced=F.sum(F.when(known, F.col("starts") - 1))),
              _per_day(lg.distinct_by_log_id(lg.events(logs, ["evid"])), "event_logs", "received_at", stored=F.count(F.lit(1)))]

    # Messages are counted over distinct entries, the same for every table. The newest image of a key is the same with copies.
    once = changes.where(F.col("table_name").isin("order_info", "order_detail", "user_info") & F.col("event_type").isin("INSERT", "UPDATE")).drop(
        "rows_before").dropDuplicates(["seq"])
    placed = od.checked_orders(od.order_insert_rows(once))
    # The join below leaves out null ids; doing so here lets it share the orders found for the count.
    orders = od.valid_orders(changes, keep=["change_time"]).where("id is not null")
    counts += _keyed(placed, F.col("reason").isNull(), orders, "orders")

    rows = sl.typed_lines(sl.line_rows(once))
    lines = sl.order_lines(changes)
    counts += _keyed(rows, F.col("order_detail_id").isNotNull(), lines, "sale_details", "line_time")
    counts.append(_per_day(sl.unmatched_order_lines(orders, lines), "sale_details", "line_time", unmatched=F.count(F.lit(1)), stored=-F.count(F.lit(1))))

    images = explode_images(shop_rowdata(once, "user_info", ["INSERT", "UPDATE"]), keep=["change_time"])
    newest = us.user_images(once).groupBy("user_id").agg(F.max(F.struct("seq", "pos", "change_time")).alias("m")).select("m.change_time")
    counts += _keyed(images, text("id").isNotNull(), newest, "users")
    return reduce(DataFrame.unionByName, counts).groupBy("table_name", "dt", "outcome").agg(
        F.sum("messages").alias("messages")).where("messages > 0")
