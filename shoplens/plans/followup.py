"""Jobs that follow buyers around their orders, over app_logs and row_changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import followup as fu
from shoplens.operators import logs as lg
from shoplens.operators import recommend as rc
from shoplens.operators.keyed import latest_per_key
from shoplens.operators.orders import order_changes, valid_orders
from shoplens.operators.sales import line_rows, typed_lines
from shoplens.plans.orders import ENTRIES_SQL
from shoplens.plans.reports import REPORT_SQL
from shoplens.plans.common import on_latest
from shoplens.plans.sales import LINES_SQL, sale_detail_stream
from shoplens.sources.tables import read_app_logs, read_row_changes


def revenue_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue by the install channel of the app start that preceded each order."""
    starts = lg.startups(read_app_logs(spark, root), ["uid", "ch"]).withColumnRenamed("received_at", "ts")
    return fu.revenue_by_channel(valid_orders(read_row_changes(spark, root)), starts)


REVENUE_BY_CHANNEL_SQL = REPORT_SQL + """,
credited AS (
  SELECT o.*, s.ch FROM orders o
  LEFT JOIN (SELECT * FROM parsed WHERE type = 'startup') s ON s.uid = o.user_id AND s.received_at <= o.create_time
  QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY s.received_at DESC NULLS LAST, s.log_id DESC) = 1
)
SELECT create_date, ch, count(*) AS orders, count(DISTINCT user_id) AS buyers, CAST(sum(total_amount) AS DOUBLE) AS order_amount
FROM credited GROUP BY ALL
"""


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Products that accounts put in the cart and have not ordered since."""
    events = lg.distinct_by_log_id(lg.events(read_app_logs(spark, root), ["uid", "evid", "itemid"]).where("evid = 'addCart'"))
    changes = read_row_changes(spark, root)
    lines = latest_per_key(typed_lines(line_rows(changes)).where(F.col("order_detail_id").isNotNull()), ["order_detail_id"], ["seq", "pos"])
    return fu.abandoned_carts(events.withColumnRenamed("received_at", "ts"), valid_orders(changes), lines)


ABANDONED_CARTS_SQL = REPORT_SQL + LINES_SQL.replace("e.change_time AS line_time", "e.change_time AS line_time, e.seq, u.pos") + """,
bought AS (SELECT o.user_id AS uid, l.sku_id AS item_id, o.create_time FROM lines l JOIN orders o ON o.id = l.order_id),
names AS (SELECT sku_id, sku_name FROM lines QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY seq DESC, pos DESC) = 1)
SELECT uid, itemid AS item_id, count(*) AS adds, min(received_at) AS first_added, max(received_at) AS last_added, any_value(n.sku_name) AS sku_name
FROM events e LEFT JOIN names n ON n.sku_id = e.itemid
WHERE evid = 'addCart' AND uid IS NOT NULL AND itemid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bought b WHERE b.uid = e.uid AND b.item_id = e.itemid AND b.create_time >= e.received_at)
GROUP BY uid, itemid
"""


def order_table_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Orders and amount per status as the order table stood at the end of every day."""
    return fu.order_backlog(order_changes(read_row_changes(spark, root)))


ORDER_TABLE_SNAPSHOTS_SQL = "WITH " + ENTRIES_SQL + """,
i AS (
  SELECT nullif(u.m['id'], '') AS id, e.seq, u.pos, CAST(e.change_time AS DATE) AS d, e.event_type = 'DELETE' AS gone,
         nullif(u.m['order_status'], '') AS order_status, TRY_CAST(u.m['total_amount'] AS DECIMAL(18,2)) AS amount
  FROM ent e, unnest(CASE WHEN e.event_type = 'DELETE' THEN e.rows_before ELSE e.rows_after END) WITH ORDINALITY AS u(m, pos)
  WHERE e.schema_name = 'shopdb' AND e.table_name = 'order_info' AND e.entry_type = 'ROWDATA'
    AND e.event_type IN ('INSERT', 'UPDATE', 'DELETE')
),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM i),
stood AS (
  SELECT day, i.* FROM days JOIN i ON d <= day WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY seq DESC, pos DESC) = 1
)
SELECT day AS snapshot_date, order_status, count(*) AS orders, CAST(sum(amount) AS DOUBLE) AS order_amount
FROM stood WHERE NOT gone GROUP BY ALL
"""


def _purchases(spark: SparkSession, root: str, date=None) -> tuple[DataFrame, DataFrame]:
    """Purchases before a day (the latest one by default) and on it."""
    sales = sale_detail_stream(spark, root).select("user_id", "sku_id", "dt")
    day = F.lit(date).cast("date") if date is not None else sales.agg(F.max("dt")).scalar()
    return sales.where(F.col("dt") < day), on_latest(sales, "dt", date)


def product_recommendations(spark: SparkSession, root: str, date=None, n: int = 10) -> DataFrame:
    """Ten products for each buyer that the buyer has not bought yet, learned from the purchases before ``date``."""
    return rc.recommend_products(_purchases(spark, root, date)[0], n)


def recommendation_hits(spark: SparkSession, root: str, date=None, n: int = 10) -> DataFrame:
    """How many recommendations came true on ``date``, beside those of the list of most bought products."""
    past, later = _purchases(spark, root, date)
    counts = [(name, rc.count_hits(job(past, n), later)) for name, job in (("learned", rc.recommend_products), ("most_bought", rc.popular_products))]
    return spark.createDataFrame(counts, "list string, hits long")
