"""Streaming jobs over landing folders of app logs and change-feed entries.

Each job reads its source as a stream, applies the same operators as the
batch jobs, and writes through ``foreachBatch`` into a keyed table (see
``shoplens.sources.sinks``), with its own checkpoint folder so a restart
resumes where it stopped and a replayed batch changes nothing. Jobs run
with ``availableNow`` by default (process what has landed, then stop);
pass ``trigger={"processingTime": "3 seconds"}`` to run continuously.

The jobs behind the dashboard read raw feeds or, with ``from_topics``, the messages
that the collector and the change capture published. Events have no deadline:
a late or repeated delivery corrects what a table holds.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoplens.functions.changes import (
    amount, parse_date, parse_datetime, shop_rowdata, text)
from shoplens.functions.logbody import parsed_logs, with_parsed_body
from shoplens.operators import activity as act
from shoplens.operators import alerts as al
from shoplens.operators import changes as ch
from shoplens.operators import engagement as eng
from shoplens.operators import logs as lg
from shoplens.operators import orders as od
from shoplens.operators import sales as sl
from shoplens.operators import users as us
from shoplens.sources import sinks
from shoplens.sources.tables import APP_LOGS, ROW_CHANGES, stream_table
from shoplens.sources.topics import topic_images, topic_logs
from shoplens.session import checkpoint_root


def _start(df: DataFrame, name: str, checkpoint: str, batch_fn, trigger: dict | None,
           output_mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(batch_fn))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _paths(spark: SparkSession, name: str, table: str | None, checkpoint: str | None):
    root = None if (table and checkpoint) else checkpoint_root(spark)
    return (table or os.path.join(root, "tables", name),
            checkpoint or os.path.join(root, "streams", name))


def _rejects(table: str) -> str:
    return table.rstrip("/") + "_rejects"


def _count(batch: DataFrame, batch_id: int, table: str, rejected) -> None:
    """Store how many rows a batch read and rejected, keyed by batch, so that a replay counts once."""
    counts = batch.agg(F.count(F.lit(1)).alias("read"), F.count_if(rejected).alias("rejected"))
    sinks.upsert(counts.select(F.lit(batch_id).cast("long").alias("batch"), "read", "rejected", (F.col("read") - F.col("rejected")).alias("used")),
                 table.rstrip("/") + "_counts", batch_id, ["batch"])


def read_batch_counts(spark: SparkSession, table: str) -> DataFrame | None:
    """Rows read, rejected and used by each batch of the stream that feeds ``table``.

    The sale-detail stream counts the order lines whose state a batch changed.
    """
    return sinks.read_keyed(spark, table.rstrip("/") + "_counts", ["batch"])


def read_rejects(spark: SparkSession, table: str) -> DataFrame | None:
    """Messages a job could not use, each once with the reason, however often it was delivered."""
    rows = sinks.stored_rows(spark, _rejects(table))
    return None if rows is None else rows.drop(sinks.BATCH).distinct()


def daily_active_devices_stream(spark: SparkSession, source: str, table: str | None = None,
                                checkpoint: str | None = None, trigger: dict | None = None,
                                max_files_per_trigger: int | None = None, from_topics: bool = False) -> StreamingQuery:
    """Keep each device's first start per UTC day in a serving table keyed by (log_date, mid).

    A batch stores the first start it saw of each device and day; the reader
    lets the earliest win, so an earlier start that arrives later replaces
    the row, and no state outlives a batch. Startups without a device id go to ``<table>_rejects``.
    """
    table, checkpoint = _paths(spark, "daily_active_devices", table, checkpoint)
    logs = topic_logs(spark, source, "startup") if from_topics else stream_table(spark, source, APP_LOGS, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _count(batch, batch_id, table, F.col("mid").isNull())
        sinks.upsert(act.first_daily_startup(batch), table, batch_id, ["log_date", "mid"], ["ts", "log_id"], "log_date", earliest=True)
        sinks.append_batch(batch.where("mid is null").select("log_id", F.lit("missing_mid").alias("reason")), _rejects(table), batch_id)
        batch.unpersist()

    return _start(lg.startups(logs, text_mid=True), "daily_active_devices", checkpoint, write, trigger)


def read_daily_active_devices(spark: SparkSession, table: str, dates=None) -> DataFrame | None:
    """The serving table as of now: the earliest start per (log_date, mid)."""
    where = F.col("log_date").isin(*dates) if dates else None
    rows = sinks.read_keyed(spark, table, ["log_date", "mid"], ["ts", "log_id"], where, earliest=True)
    return None if rows is None else rows.select(*act.DAU_COLUMNS)


def quarantine_logs_stream(spark: SparkSession, source: str, table: str | None = None,
                           checkpoint: str | None = None, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep log bodies that are not JSON objects, with their log_id, in a quarantine table."""
    table, checkpoint = _paths(spark, "unreadable_logs", table, checkpoint)
    logs = stream_table(spark, source, APP_LOGS, max_files_per_trigger)
    bad = with_parsed_body(logs, ["type"]).where(~F.col("is_object")).select(
        "log_id", "received_at", "body", F.to_date("received_at").alias("log_date"))

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.append_batch(batch.dropDuplicates(["log_id"]), table, batch_id, "log_date")

    return _start(bad, "unreadable_logs", checkpoint, write, trigger)


def order_revenue_stream(spark: SparkSession, source: str, table: str | None = None,
                         rejects: str | None = None, checkpoint: str | None = None,
                         trigger: dict | None = None,
                         max_files_per_trigger: int | None = None, from_topics: bool = False) -> StreamingQuery:
    """Masked, typed order table keyed by (create_date, id), plus a rejects quarantine.

    Stateless: each batch's order inserts are validated and masked in the
    first projection, valid rows are upserted (highest (seq, pos) wins on
    read) and invalid ones appended to the quarantine with their reason.
    """
    table, checkpoint = _paths(spark, "orders", table, checkpoint)
    rejects = rejects or _rejects(table)
    rows = (topic_images(spark, source, "order_info") if from_topics
            else od.order_insert_rows(stream_table(spark, source, ROW_CHANGES, max_files_per_trigger)))
    checked = od.checked_orders(rows)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _count(batch, batch_id, table, F.col("reason").isNotNull())
        good = batch.where(F.col("reason").isNull()).withColumn(
            "create_date", F.to_date("create_time")).withColumn(
            "create_hour", F.date_format("create_time", "HH")).drop("reason")
        sinks.upsert(good, table, batch_id, ["id"], ["seq", "pos"], "create_date")
        bad = batch.where(F.col("reason").isNotNull()).select(
            "seq", "pos", F.col("id").alias("order_id"), "reason")
        sinks.upsert(bad, rejects, batch_id, ["seq", "pos"])
        batch.unpersist()

    return _start(checked, "orders", checkpoint, write, trigger)


def read_orders(spark: SparkSession, table: str) -> DataFrame | None:
    """One row per order id from the streamed order table."""
    rows = sinks.read_keyed(spark, table, ["id"], ["seq", "pos"])
    return None if rows is None else rows.select(*od.ORDER_COLUMNS)


def read_order_rejects(spark: SparkSession, rejects: str) -> DataFrame | None:
    """Rejected order rows, each once however often its entry was delivered."""
    return sinks.read_keyed(spark, rejects, ["seq", "pos"])


def user_dimension_stream(spark: SparkSession, source: str, table: str | None = None,
                          checkpoint: str | None = None, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None, from_topics: bool = False) -> StreamingQuery:
    """Upsert every user image; on read the highest (seq, pos) per user wins, in any arrival order."""
    table, checkpoint = _paths(spark, "users", table, checkpoint)
    images = (us.identified_users(topic_images(spark, source, "user_info")) if from_topics
              else us.user_images(stream_table(spark, source, ROW_CHANGES, max_files_per_trigger)))

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert(batch.drop("change_time"), table, batch_id, ["user_id"], ["seq", "pos"])

    return _start(images, "users", checkpoint, write, trigger)


def read_users(spark: SparkSession, table: str) -> DataFrame | None:
    """Current users from the streamed user table."""
    rows = sinks.read_keyed(spark, table, ["user_id"], ["seq", "pos"])
    if rows is None:
        return None
    image = F.col("image")
    return rows.select(
        "user_id", text("login_name").alias("login_name"), text("nick_name").alias("nick_name"),
        text("user_level").alias("user_level"), parse_date(image["birthday"]).alias("birthday"),
        text("gender").alias("gender"), "seq")


def order_state_stream(spark: SparkSession, source: str, table: str | None = None,
                       checkpoint: str | None = None, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge order inserts, updates and deletes into a table keyed by id.

    Every change is kept with its (seq, pos); the reader lets the highest
    win, so a redelivered or late lower seq never overwrites a higher one.
    """
    table, checkpoint = _paths(spark, "order_state", table, checkpoint)
    changes = od.order_changes(stream_table(spark, source, ROW_CHANGES, max_files_per_trigger))
    masked = changes.withColumn("image", F.map_concat(
        F.map_filter("image", lambda k, v: k != "consignee_tel"),
        F.create_map(F.lit("consignee_tel"), od.mask_phone(F.col("image")["consignee_tel"]))))

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert(batch, table, batch_id, ["id"], ["seq", "pos"])

    return _start(masked, "order_state", checkpoint, write, trigger)


def read_order_state(spark: SparkSession, table: str) -> DataFrame | None:
    """Orders still present, as merged by the stream."""
    rows = sinks.read_keyed(spark, table, ["id"], ["seq", "pos"])
    if rows is None:
        return None
    image = F.col("image")
    return rows.where(~F.col("is_delete")).select(
        "id", text("order_status").alias("order_status"), text("user_id").alias("user_id"),
        amount(image["total_amount"]).alias("total_amount"),
        parse_datetime(image["create_time"]).alias("create_time"),
        parse_datetime(image["operate_time"]).alias("operate_time"),
        text("tracking_no").alias("tracking_no"), image["consignee_tel"].alias("consignee_tel"),
        F.col("seq").alias("last_seq"))


def capture_row_changes_stream(spark: SparkSession, source: str, topics: str | None = None,
                               checkpoint: str | None = None, trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Route the change feed and publish one JSON message per changed row to its topic.

    Every entry is published, however late. A redelivered entry and a replayed
    batch repeat messages with the same (seq, pos), which ``read_topic``
    collapses.
    """
    topics, checkpoint = _paths(spark, "topics", topics, checkpoint)
    entries = ch.route_changes(stream_table(spark, source, ROW_CHANGES, max_files_per_trigger))
    messages = ch.flatten_changes(entries)

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.publish_topics(batch.withColumnRenamed("change_time", "event_time"), topics, batch_id)

    return _start(messages, "capture_row_changes", checkpoint, write, trigger)


def collect_app_logs_stream(spark: SparkSession, source: str, topics: str | None = None,
                            archive: str | None = None, checkpoint: str | None = None,
                            trigger: dict | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stamp each log with its receive time, publish it to its topic and archive it by day.

    Every log is kept, however late. Redelivered logs repeat their log_id, which
    ``read_topic`` and ``read_log_archive`` collapse.
    """
    topics, checkpoint = _paths(spark, "log_topics", topics, checkpoint)
    archive = archive or topics.rstrip("/") + "_archive"
    logs = stream_table(spark, source, APP_LOGS, max_files_per_trigger)
    messages = _collect(logs)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        sinks.publish_topics(batch.drop("log_date"), topics, batch_id)
        sinks.upsert(batch.select("log_id", "log_date", "value"), archive, batch_id, ["log_id"], partition_col="log_date")
        batch.unpersist()

    return _start(messages, "collect_app_logs", checkpoint, write, trigger)


def read_log_archive(spark: SparkSession, archive: str) -> DataFrame | None:
    """Archived stamped lines, one row per log_id."""
    return sinks.read_keyed(spark, archive, ["log_id"])


def _collect(logs: DataFrame) -> DataFrame:
    parsed = with_parsed_body(logs, ["type"]).where("is_object")
    return parsed.select(
        "log_id", lg.route_topic().alias("topic"), lg.stamp_body().alias("value"),
        F.col("received_at").alias("event_time"), F.to_date("received_at").alias("log_date")).where(F.col("value").isNotNull())


def coupon_alert_stream(spark: SparkSession, source: str, index: str | None = None,
                        checkpoint: str | None = None,
                        size_s: int = 120, slide_s: int = 8, min_accounts: int = 3,
                        period_s: int = 60, with_actions: bool = True,
                        trigger: dict | None = None,
                        max_files_per_trigger: int | None = None, from_topics: bool = False) -> StreamingQuery:
    """Coupon-abuse alerts into a daily alert index keyed by (alert_date, doc_id).

    Events are stored beside the index by the hour, in ``<index>_events``. Each batch
    computes the documents its events can touch anew from the stored events
    of those hours, so an event has no deadline: a late coupon
    claim adds its alert, and a late item view cancels one, which is stored
    as a document without accounts. ``read_alerts`` shows an alert once its window has
    closed. ``with_actions=False`` leaves the list of actions (the
    alert's evidence trail) empty.
    """
    index, checkpoint = _paths(spark, "coupon_alerts", index, checkpoint)
    stored = index.rstrip("/") + "_events"
    logs = topic_logs(spark, source, "event") if from_topics else stream_table(spark, source, APP_LOGS, max_files_per_trigger)
    hour = F.floor(F.unix_seconds("received_at") / 3600)
    ev = lg.events(logs, ["mid", "uid", "evid", "itemid"]).withColumn("hour", hour)
    reach = math.ceil((size_s + period_s) / 3600)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.persist()
        _count(batch, batch_id, index, F.col("mid").isNull())
        sinks.append_batch(batch.where("mid is null").select("log_id", F.lit("missing_mid").alias("reason")), _rejects(index), batch_id)
        seen = batch.where("mid is not null")
        sinks.append_slots(seen, stored, batch_id, "hour")
        sinks.upsert(seen.agg(F.max("received_at").alias("seen_until")).select(F.lit(0).alias("stream"), "seen_until").where("seen_until is not null"),
                     _progress(index), batch_id, ["stream"], ["seen_until"])
        hours = {r[0] + away for r in seen.select("hour").distinct().collect() for away in range(-reach, reach + 1)}
        known = sinks.read_slots(session, stored, "hour", sorted(hours))
        if known is not None:
            touched = al.touched_documents(seen, size_s, period_s)
            ids = touched.select(F.concat_ws("-", "mid", F.col("period").cast("string")).alias("doc_id"))
            near = lg.distinct_by_log_id(al.events_behind(touched, known.drop("hour"), size_s, period_s))
            alerts = al.coupon_alert_documents(near, size_s, slide_s, min_accounts, period_s).join(ids, "doc_id", "left_semi")
            if not with_actions:
                alerts = alerts.withColumn("events", F.array().cast("array<string>"))
            days = [dt.date(1970, 1, 1) + dt.timedelta(days=n) for n in sorted({h // 24 for h in hours})]
            before = read_alerts(session, index, days, closed_only=False)
            if before is not None:
                cancelled = before.join(ids, "doc_id", "left_semi").join(alerts, "doc_id", "left_anti")
                alerts = alerts.unionByName(cancelled.withColumn("uids", F.lit(None).cast("array<string>")))
            sinks.write_documents(alerts.persist(), index, batch_id, "doc_id", "alert_date")
            alerts.unpersist()
        batch.unpersist()

    return _start(ev, "coupon_alerts", checkpoint, write, trigger)


def _progress(index: str) -> str:
    return index.rstrip("/") + "_progress"


def read_alerts(spark: SparkSession, index: str, dates=None, closed_only: bool = True) -> DataFrame | None:
    """The alerts as of now, one per document id; give the dates wanted to read only those.

    An alert shows once an event has been seen from after its window, because
    until then an item view could still clear the device. When a feed has
    ended, pass ``closed_only=False`` for those of its last windows too.
    """
    where = F.col("alert_date").isin(*dates) if dates else None
    rows = sinks.read_keyed(spark, index, ["doc_id"], where=where)
    if rows is None:
        return None
    alerts = rows.where(F.col("uids").isNotNull())
    if closed_only:
        seen = sinks.read_keyed(spark, _progress(index), ["stream"], ["seen_until"])
        alerts = alerts.where(F.col("alert_time") <= seen.select("seen_until").scalar())
    return alerts


_SALE_STATE = "held string"
_SALE_ORDER = "order_status string, create_time timestamp, user_id string, province_id string, dt date"
_SALE_LINE = "order_id string, sku_id string, sku_name string, sku_price decimal(18,2), sku_num int"
_SALE_MATCH = ("order_detail_id string, l_seq long, l_pos int, o_seq long, o_pos int, matched boolean, line_day date, "
               "line_row string, order_row string")


def _match_lines(tolerance_s: int):
    """Keep the newest order and lines of one order id, and tell for each line that changed whether it is sold."""
    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        order, lines = json.loads(state.get[0]) if state.exists else (None, {})
        changed: set[str] = set()
        for frame in frames:
            for line, *image in frame[["order_detail_id", "seq", "pos", "micros", "row"]].itertuples(index=False):
                image = [int(image[0]), int(image[1]), int(image[2]), image[3]]
                if line is None and (order is None or image[:2] > order[:2]):
                    order = image
                    changed |= lines.keys()
                elif line is not None and (line not in lines or image[:2] > lines[line][:2]):
                    lines[line] = image
                    changed.add(line)
        state.update((json.dumps([order, lines]),))
        if changed:
            rows = []
            for line in sorted(changed):
                seq, pos, micros, row = lines[line]
                sold = order is not None and abs(micros - order[2]) <= tolerance_s * 1_000_000
                rows.append((line, seq, pos, order[0] if order else -1, order[1] if order else -1, sold,
                             dt.date(1970, 1, 1) + dt.timedelta(days=micros // 86_400_000_000), row, order[3] if sold else None))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in _SALE_MATCH.split(", ")])
    return run


def sale_detail_stream(spark: SparkSession, source: str,
                       table: str | None = None, checkpoint: str | None = None,
                       tolerance_s: int = 100, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None, from_topics: bool = False) -> StreamingQuery:
    """Join order lines with their orders into a table keyed by order_detail_id, partitioned by day.

    A line is sold when its newest image and the newest image of its order lie
    within ``tolerance_s`` of each other. State holds both per order id, in
    any order of arrival, so a newer image can also take a sale back: the line is
    stored again as not sold. Lines without an id go to ``<table>_rejects``. Orders carry no phone
    number here. Buyer attributes are not stored: ``read_sale_details`` adds the current ones.
    """
    table, checkpoint = _paths(spark, "sale_detail", table, checkpoint)
    if from_topics:
        order_rows, line_rows = (topic_images(spark, source, topic) for topic in ("order_info", "order_detail"))
    else:
        changes = stream_table(spark, source, ROW_CHANGES, max_files_per_trigger)
        order_rows, line_rows = od.order_insert_rows(changes), sl.line_rows(changes)
    orders = od.checked_orders(order_rows).where("reason is null").select(
        F.col("id").alias("order_id"), F.lit(None).cast("string").alias("order_detail_id"), "seq", "pos",
        F.unix_micros("change_time").alias("micros"),
        F.to_json(F.struct("order_status", "create_time", "user_id", "province_id", F.to_date("create_time").alias("dt"))).alias("row"))
    # A line without an order matches nothing, but may replace an image that did; one without an id is a reject of its own.
    lines = sl.typed_lines(line_rows).select(
        F.when(F.col("order_detail_id").isNull(), F.concat_ws(" ", F.lit("reject"), "seq", "pos"))
        .otherwise(F.coalesce("order_id", F.concat(F.lit("line "), "order_detail_id"))).alias("order_id"),
        F.coalesce("order_detail_id", F.lit("")).alias("order_detail_id"), "seq", "pos",
        F.unix_micros("line_time").alias("micros"), F.to_json(F.struct("order_id", "sku_id", "sku_name", "sku_price", "sku_num")).alias("row"))
    matches = orders.unionByName(lines).groupBy("order_id").applyInPandasWithState(
        _match_lines(tolerance_s), _SALE_MATCH, _SALE_STATE, "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _count(batch, batch_id, table, F.col("order_detail_id") == "")
        line, order = F.from_json("line_row", _SALE_LINE), F.from_json("order_row", _SALE_ORDER)
        out = batch.where("order_detail_id <> ''").select("*", line.alias("line"), order.alias("of")).select(
            "order_detail_id", "l_seq", "l_pos", "o_seq", "o_pos", "matched", "line.*", "of.*", F.coalesce("of.dt", "line_day").alias("day"))
        sinks.upsert(out, table, batch_id, ["order_detail_id"], SALE_ORDER_BY, "day")
        sinks.append_batch(batch.where("order_detail_id = ''").select(
            F.col("l_seq").alias("seq"), F.col("l_pos").alias("pos"), F.lit("missing_id").alias("reason")), _rejects(table), batch_id)
        batch.unpersist()

    return _start(matches, "sale_detail", checkpoint, write, trigger, "update")


SALE_ORDER_BY = ["l_seq", "l_pos", "o_seq", "o_pos"]


def read_sale_details(spark: SparkSession, table: str, users_table: str) -> DataFrame | None:
    """One row per sold line, its latest image and order winning, with the buyer's current attributes.

    ``users_table`` is the table of ``user_dimension_stream``; before it exists
    buyer attributes are null.
    """
    rows = sinks.read_keyed(spark, table, ["order_detail_id"], SALE_ORDER_BY)
    if rows is None:
        return None
    users = read_users(spark, users_table)
    if users is None:
        users = spark.createDataFrame([], "user_id string, gender string, user_level string, "
                                          "birthday date")
    return sl.enrich_users(rows.where("matched"), users).select(*sl.SALE_COLUMNS)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` run to finish and surface its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def event_counts_per_minute_stream(spark: SparkSession, source: str, table: str | None = None,
                                   checkpoint: str | None = None, trigger: dict | None = None,
                                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the minute and action of every behaviour event, from which the counts are read.

    An event has no deadline: one delivered hours late still enters its
    minute, and a redelivered one repeats its log_id, which the reader
    counts once. So the job holds no state that grows or expires.
    """
    table, checkpoint = _paths(spark, "event_counts_per_minute", table, checkpoint)
    ev = lg.events(stream_table(spark, source, APP_LOGS, max_files_per_trigger), ["evid"]).select(
        "log_id", F.date_trunc("minute", "received_at").alias("window_start"), "evid",
        F.to_date("received_at").alias("dt"))

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert(batch, table, batch_id, ["log_id"], partition_col="dt")

    return _start(ev, "event_counts_per_minute", checkpoint, write, trigger)


def read_event_counts(spark: SparkSession, table: str, dates=None) -> DataFrame | None:
    """Behaviour events per UTC minute and action as of now; give the dates wanted to read only those."""
    where = F.col("dt").isin(*dates) if dates else None
    rows = sinks.read_keyed(spark, table, ["log_id"], where=where)
    return None if rows is None else rows.groupBy("window_start", "evid").agg(
        F.count(F.lit(1)).alias("events"))


_ORDER_PLACE = "seq long, pos int, create_date date, create_hour string, cents long"


def _revenue_changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What an order's newest image adds to its hour, and takes from the hour it was counted in before."""
    old = state.get if state.exists else None
    new = max((tuple(row) for frame in frames for row in frame[
        ["seq", "pos", "create_date", "create_hour", "cents"]].itertuples(index=False)), key=lambda r: r[:2])
    if old is None or new[:2] > tuple(old[:2]):
        state.update((int(new[0]), int(new[1]), new[2], new[3], int(new[4])))
        changes = [(new[2], new[3], 1, new[4])] + ([(old[2], old[3], -1, -old[4])] if old else [])
        yield pd.DataFrame(changes, columns=["create_date", "create_hour", "orders", "cents"])


def live_hourly_revenue_stream(spark: SparkSession, source: str, table: str | None = None,
                               checkpoint: str | None = None, trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Order count and amount per creation hour, updated as orders arrive.

    State holds the hour and amount each order is counted with. A newer image
    of an order takes these back and adds its own, also when it moves the
    order to another day. A batch so costs only its own orders, however old
    the table is, and stores one change per hour it touches.
    """
    table, checkpoint = _paths(spark, "live_hourly_revenue", table, checkpoint)
    changes = stream_table(spark, source, ROW_CHANGES, max_files_per_trigger)
    checked = od.checked_orders(od.order_insert_rows(changes)).where(F.col("reason").isNull()).select(
        "id", "seq", "pos", F.to_date("create_time").alias("create_date"),
        F.date_format("create_time", "HH").alias("create_hour"),
        (F.col("total_amount") * 100).cast("long").alias("cents"))
    moves = checked.groupBy("id").applyInPandasWithState(
        _revenue_changes, "create_date date, create_hour string, orders long, cents long", _ORDER_PLACE,
        "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        hours = batch.groupBy("create_date", "create_hour").agg(
            F.sum("orders").alias("orders"), F.sum("cents").alias("cents"))
        sinks.append_batch(hours, table, batch_id, "create_date")

    return _start(moves, "live_hourly_revenue", checkpoint, write, trigger, "update")


def read_hourly_revenue(spark: SparkSession, table: str) -> DataFrame | None:
    """The sum of all changes per creation hour; hours whose orders have all moved away are absent."""
    rows = sinks.read_appended(spark, table)
    return None if rows is None else rows.groupBy("create_date", "create_hour").agg(
        F.sum("orders").alias("orders"), (F.sum("cents") / 100).alias("order_amount")).where("orders > 0")


def app_sessions_stream(spark: SparkSession, source: str, table: str | None = None,
                        checkpoint: str | None = None, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the device, time and kind of every log, from which the sessions are read.

    A log has no deadline: one delivered hours late still lengthens, joins or
    opens sessions, and a redelivered one repeats its log_id, which the
    reader counts once.
    """
    table, checkpoint = _paths(spark, "app_sessions", table, checkpoint)
    logs = parsed_logs(stream_table(spark, source, APP_LOGS, max_files_per_trigger), ["mid", "uid", "evid"]).where(
        F.col("mid").isNotNull()).select("log_id", "received_at", "mid", "uid", "is_startup", "evid")

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert(batch, table, batch_id, ["log_id"])

    return _start(logs, "app_sessions", checkpoint, write, trigger)


def read_sessions(spark: SparkSession, table: str, gap_seconds: int = 1800, closed_only: bool = True) -> DataFrame | None:
    """Per-device sessions separated by ``gap_seconds`` without a log.

    A session shows once the gap has passed in event time, that is, when some
    device has sent a log that much later; a late log still corrects it. When a feed has ended,
    pass ``closed_only=False`` for its last sessions too.
    """
    logs = sinks.read_raw(spark, table)
    if logs is None:
        return None
    sessions = eng.app_sessions(logs, gap_seconds)
    if closed_only:
        seen = logs.agg(F.max("received_at")).scalar()
        sessions = sessions.where(F.col("session_end") + F.make_dt_interval(secs=F.lit(gap_seconds)) <= seen)
    return sessions


def user_history_stream(spark: SparkSession, source: str, table: str | None = None,
                        checkpoint: str | None = None, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge user changes into a change table from which the dated history is read."""
    table, checkpoint = _paths(spark, "user_changes", table, checkpoint)
    changes = stream_table(spark, source, ROW_CHANGES, max_files_per_trigger)
    user_entries = shop_rowdata(changes, "user_info").where(
        F.col("event_type").isin("INSERT", "UPDATE", "DELETE"))

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert(batch, table, batch_id, ["seq"])

    return _start(user_entries, "user_changes", checkpoint, write, trigger)


def read_user_history(spark: SparkSession, table: str) -> DataFrame | None:
    """Dated user versions from the merged change table; each version closed by the next change."""
    entries = sinks.read_raw(spark, table)
    return None if entries is None else us.user_history(entries)
