"""Sale-detail operators: order lines, the order-to-line joins and sale reports.

Order lines carry no time of their own; the commit time of their change
entry (change_time) is their time, and the order's entry time is the
order's. A line joins its order when the two times are at most 100 seconds
apart, either way, both ends included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.changes import amount, explode_images, shop_rowdata, text, whole_number
from shoplens.operators.keyed import latest_per_key

# Buyer age bands of the sale-detail dashboard: under 20, 20 to under 30, 30 and over.
AGE_BANDS = ["20岁以下", "20-30岁", "30岁以上", "unknown"]
UNKNOWN = "unknown"

SALE_COLUMNS = ["order_detail_id", "order_id", "order_status", "create_time", "user_id",
                "sku_id", "sku_name", "sku_price", "sku_num", "province_id", "user_gender",
                "user_level", "user_age", "dt"]


def line_rows(changes: DataFrame) -> DataFrame:
    """Every rows_after element of order-line inserts: seq, pos, change_time, image."""
    return explode_images(shop_rowdata(changes, "order_detail", ["INSERT"]), keep=["change_time"])


def typed_lines(rows: DataFrame) -> DataFrame:
    """Typed order lines timed by their entry's change_time; the id is null where it is missing."""
    return rows.select(
        text("id").alias("order_detail_id"), "seq", F.col("pos").cast("int"),
        text("order_id").alias("order_id"), text("sku_id").alias("sku_id"),
        text("sku_name").alias("sku_name"),
        amount(F.col("image")["order_price"]).alias("sku_price"),
        whole_number(F.col("image")["sku_num"]).alias("sku_num"),
        F.col("change_time").alias("line_time"),
    )


def order_lines(changes: DataFrame) -> DataFrame:
    """One row per order line id (highest (seq, pos) wins), timed by its entry's change_time."""
    typed = typed_lines(line_rows(changes)).where(F.col("order_detail_id").isNotNull())
    return latest_per_key(typed, ["order_detail_id"], ["seq", "pos"]).drop("seq", "pos")


def timed_orders(orders: DataFrame) -> DataFrame:
    """Valid orders keyed for the line joins, with the entry time as order_time."""
    return orders.select(
        F.col("id").alias("order_id"), "order_status", "create_time", "user_id", "province_id",
        F.col("create_date").alias("dt"), F.col("change_time").alias("order_time"))


def within(line_time: Column, order_time: Column, seconds: int) -> Column:
    gap = F.unix_micros(line_time) - F.unix_micros(order_time)
    return F.abs(gap) <= seconds * 1_000_000


def join_orders_lines(orders: DataFrame, lines: DataFrame, tolerance_s: int = 100) -> DataFrame:
    """Inner interval join: each line with its order when their times are within the tolerance."""
    o = timed_orders(orders)
    joined = lines.join(o, "order_id")
    return joined.where(within(F.col("line_time"), F.col("order_time"), tolerance_s))


def enrich_users(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Lookup join adding gender, level and age (whole 365-day years at the sale date).

    A sale of an unknown user keeps null user fields. The sale side may be
    heavily skewed towards a few buyers; adaptive execution splits those
    partitions of the sort-merge join, and small user tables are broadcast
    at run time.
    """
    u = users.select("user_id", F.col("gender").alias("user_gender"), "user_level", "birthday")
    out = sales.join(u, "user_id", "left")
    return out.withColumn(
        "user_age", F.floor(F.datediff("dt", "birthday") / 365).cast("int")).drop("birthday")


def sale_details(orders: DataFrame, lines: DataFrame, users: DataFrame,
                 tolerance_s: int = 100) -> DataFrame:
    """The sale-detail table: matched lines with order, product and buyer attributes."""
    matched = join_orders_lines(orders, lines, tolerance_s)
    return enrich_users(matched, users).select(*SALE_COLUMNS)


def reconcile_orders_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Full outer match on order id: 'matched', 'order_only' and 'line_only' rows."""
    o = orders.select(F.col("id").alias("o_id"), F.col("change_time").alias("order_time"))
    ln = lines.select("order_detail_id", F.col("order_id").alias("l_order_id"), "line_time")
    joined = o.join(ln, o.o_id == ln.l_order_id, "full_outer")
    state = (F.when(F.col("o_id").isNotNull() & F.col("order_detail_id").isNotNull(), "matched")
             .when(F.col("o_id").isNotNull(), "order_only").otherwise("line_only"))
    return joined.select(
        F.coalesce("o_id", "l_order_id").alias("order_id"), "order_detail_id",
        state.alias("match_state"), "order_time", "line_time")


def unmatched_order_lines(orders: DataFrame, lines: DataFrame, tolerance_s: int = 100) -> DataFrame:
    """Lines that never reach the sale-detail table, and how far from their order they were."""
    o = orders.select(F.col("id").alias("order_id"), F.col("change_time").alias("order_time"))
    joined = lines.join(o, "order_id", "left")
    gap_s = (F.unix_micros("line_time") - F.unix_micros("order_time")) / 1e6
    missing = joined.where(F.col("order_time").isNull()
                           | ~within(F.col("line_time"), F.col("order_time"), tolerance_s))
    return missing.select(
        "order_detail_id", "order_id", "line_time",
        F.when(F.col("order_time").isNull(), "no_order").otherwise("outside_window").alias("reason"),
        gap_s.alias("gap_s"))


def order_amount_mismatch(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose total differs from the sum of unit price times quantity over their lines.

    Only orders whose every line has a parsable price and quantity are judged.
    Lines are summed per order before meeting the orders, so a large order
    never gathers its lines in one row.
    """
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.bool_and(F.col("sku_price").isNotNull() & F.col("sku_num").isNotNull()).alias("ok"),
        F.sum(F.col("sku_price") * F.col("sku_num")).alias("lines_amount"))
    o = orders.select(F.col("id").alias("order_id"), "total_amount")
    joined = per_order.where("ok").join(o, "order_id")
    lines_amount = F.col("lines_amount").cast("decimal(18,2)")
    return (joined.where(F.col("total_amount") != lines_amount)
            .select("order_id", "total_amount", lines_amount.alias("lines_amount"),
                    (F.col("total_amount") - lines_amount).cast("decimal(18,2)").alias("difference"),
                    "line_count"))


def sku_sales_daily(sales: DataFrame) -> DataFrame:
    """Per day and product: lines, quantity and revenue (unit price times quantity)."""
    return sales.groupBy("dt", "sku_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sku_num").cast("bigint").alias("quantity"),
        F.coalesce(F.sum(F.col("sku_price") * F.col("sku_num")).cast("double"),
                   F.lit(0.0)).alias("revenue"))


def top_selling_skus(sku_daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the largest quantity per day, ties by sku_id ascending.

    The row-number filter is planned as a group limit, so each map task keeps
    only its local top ``n`` per day before the shuffle.
    """
    order = Window.partitionBy("dt").orderBy(F.col("quantity").desc_nulls_last(), F.col("sku_id"))
    ranked = sku_daily.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select("dt", F.col("rank").cast("int"), "sku_id",
                                                   "quantity")


def age_band(age: Column) -> Column:
    return (F.when(age.isNull(), UNKNOWN).when(age < 20, AGE_BANDS[0])
            .when(age < 30, AGE_BANDS[1]).otherwise(AGE_BANDS[2]))


def buyer_profile_daily(sales: DataFrame) -> DataFrame:
    """Sale rows and quantity per day, buyer age band and gender."""
    return sales.groupBy(
        "dt", age_band(F.col("user_age")).alias("age_band"),
        F.coalesce("user_gender", F.lit(UNKNOWN)).alias("gender"),
    ).agg(F.count(F.lit(1)).alias("row_count"), F.sum("sku_num").cast("bigint").alias("quantity"))


def sales_by_province(sales: DataFrame, provinces: DataFrame) -> DataFrame:
    """Sold quantity per province, every province present (0 when none sold).

    Sales are summed per province id first; the fixed province list is then
    joined to that small result.
    """
    per = sales.groupBy("province_id").agg(F.sum("sku_num").alias("quantity"))
    p = provinces.select(F.col("id").alias("province_id"), F.col("name").alias("province_name"),
                         F.col("id").cast("string").alias("pid"))
    out = p.join(per.withColumnRenamed("province_id", "pid"), "pid", "left")
    return out.select("province_id", "province_name",
                      F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"))
