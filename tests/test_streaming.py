"""Streaming jobs: the serving tables equal the batch jobs, also after restarts and replays."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoplens.plans import activity, alerts, orders, sales
from shoplens.sources import sinks
from shoplens.streaming import jobs
from tests.conftest import rows_of


def land(src_root, name, folder, parts=4, reverse=False, extra=None):
    """Copy a table into ``parts`` files in delivery order, as a landing folder would receive it."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    key = "log_id" if name == "app_logs" else "seq"
    table = table.sort_by(key)
    step = -(-table.num_rows // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    if extra is not None:
        chunks.append(extra)
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(folder, f"{name}-{i:03d}.parquet"))
    return folder


def same(a, b):
    cols = list(a.columns)
    assert rows_of(a.toPandas(), cols) == rows_of(b.select(*cols).toPandas(), cols)


def test_daily_active_devices_stream(spark, sf001, scratch):
    src = land(sf001, "app_logs", f"{scratch}/in")
    table, ckpt = f"{scratch}/dau", f"{scratch}/ckpt"
    jobs.run(jobs.daily_active_devices_stream(spark, src, table, ckpt, max_files_per_trigger=1))
    got = jobs.read_daily_active_devices(spark, table)
    same(activity.daily_active_devices(spark, sf001), got)
    cols = list(got.columns)
    before = rows_of(got.toPandas(), cols)
    jobs.run(jobs.daily_active_devices_stream(spark, src, table, ckpt))
    replay = spark.read.parquet(table).where("batch_id = 0").drop("batch_id")
    sinks.append_batch(replay, table, 0, "log_date")
    after = jobs.read_daily_active_devices(spark, table)
    assert rows_of(after.toPandas(), cols) == before


def test_order_revenue_stream(spark, sf001, scratch):
    src = land(sf001, "row_changes", f"{scratch}/in", reverse=True)
    table = f"{scratch}/orders"
    jobs.run(jobs.order_revenue_stream(spark, src, table, checkpoint=f"{scratch}/ckpt",
                                       max_files_per_trigger=1))
    same(orders.order_revenue_stream(spark, sf001), jobs.read_orders(spark, table))
    rejects = jobs.read_order_rejects(spark, table + "_rejects")
    same(orders.order_rejects(spark, sf001), rejects)
    stored = spark.read.parquet(table).select("consignee_tel").where(
        F.length(F.regexp_replace("consignee_tel", r"\*", "")) > 4)
    assert stored.count() == 0


def test_user_and_order_state_streams_ignore_arrival_order(spark, sf001, scratch):
    src = land(sf001, "row_changes", f"{scratch}/in", parts=5, reverse=True)
    jobs.run(jobs.user_dimension_stream(spark, src, f"{scratch}/users", f"{scratch}/c1",
                                        max_files_per_trigger=1))
    same(sales.user_dimension_stream(spark, sf001), jobs.read_users(spark, f"{scratch}/users"))
    jobs.run(jobs.order_state_stream(spark, src, f"{scratch}/state", f"{scratch}/c2",
                                     max_files_per_trigger=1))
    same(orders.order_state_merge(spark, sf001), jobs.read_order_state(spark, f"{scratch}/state"))


def test_sale_detail_stream(spark, sf001, scratch):
    src = land(sf001, "row_changes", f"{scratch}/in", parts=3)
    jobs.run(jobs.sale_detail_stream(spark, src, f"{scratch}/sales", f"{scratch}/c2",
                                     max_files_per_trigger=1))
    early = jobs.read_sale_details(spark, f"{scratch}/sales", f"{scratch}/users")
    assert early.count() > 0 and early.where("user_level is not null").count() == 0
    # Users that arrive after their sales still show.
    jobs.run(jobs.user_dimension_stream(spark, src, f"{scratch}/users", f"{scratch}/c1"))
    got = jobs.read_sale_details(spark, f"{scratch}/sales", f"{scratch}/users")
    same(sales.sale_detail_stream(spark, sf001), got)


def _sentinel(src_root):
    schema = pq.read_schema(os.path.join(src_root, "app_logs.parquet"))
    # A made-up far-future log that only moves the event-time watermark past all real windows.
    far = pa.array([4102444800000000], pa.timestamp("us", tz="UTC"))
    return pa.table({"log_id": pa.array([10**15], pa.int64()), "received_at": far,
                     "body": pa.array(['{"type":"event","mid":"zz-sentinel","evid":"addCart"}'])},
                    schema=schema)


def test_coupon_alert_stream(spark, sf001, scratch):
    src = land(sf001, "app_logs", f"{scratch}/in", extra=_sentinel(sf001))
    index = f"{scratch}/alerts"
    jobs.run(jobs.coupon_alert_stream(spark, src, index, f"{scratch}/ckpt",
                                      max_files_per_trigger=1))
    got = jobs.read_alerts(spark, index)
    want = alerts.coupon_alert_stream(spark, sf001)
    assert want.count() > 0
    same(want, got)


def test_live_revenue_and_user_history_streams(spark, sf001, scratch):
    src = land(sf001, "row_changes", f"{scratch}/in", parts=4, reverse=True)
    jobs.run(jobs.live_hourly_revenue_stream(spark, src, f"{scratch}/rev", f"{scratch}/c1",
                                             max_files_per_trigger=1))
    same(orders.live_hourly_revenue(spark, sf001), jobs.read_hourly_revenue(spark, f"{scratch}/rev"))
    jobs.run(jobs.user_history_stream(spark, src, f"{scratch}/uc", f"{scratch}/c2",
                                      max_files_per_trigger=1))
    same(sales.user_history(spark, sf001), jobs.read_user_history(spark, f"{scratch}/uc"))


def _land_orders(spark, folder, name, entries):
    """Land made-up order inserts (seq, create_time, total_amount) of one order as one file."""
    from shoplens.sources.tables import ROW_CHANGES_SCHEMA
    rows = [(seq, "shopdb", "order_info", "ROWDATA", "INSERT", dt.datetime(2026, 3, 5),
             [{"id": "o1", "create_time": at, "total_amount": total}], None) for seq, at, total in entries]
    spark.createDataFrame(rows, ROW_CHANGES_SCHEMA).coalesce(1).write.parquet(f"{folder}/made/{name}")
    os.makedirs(f"{folder}/in", exist_ok=True)
    part = next(n for n in os.listdir(f"{folder}/made/{name}") if n.endswith(".parquet"))
    os.link(f"{folder}/made/{name}/{part}", f"{folder}/in/row_changes-{name}.parquet")


def test_moved_order_counts_in_its_new_hour_only(spark, scratch):
    def run():
        jobs.run(jobs.live_hourly_revenue_stream(spark, f"{scratch}/in", f"{scratch}/rev", f"{scratch}/c"))
        return [(str(r.create_date), r.create_hour, r.orders, r.order_amount)
                for r in jobs.read_hourly_revenue(spark, f"{scratch}/rev").collect()]

    _land_orders(spark, scratch, "1", [(5, "2026-03-05 10:00:00", "10.50")])
    assert run() == [("2026-03-05", "10", 1, 10.5)]
    _land_orders(spark, scratch, "2", [(9, "2026-03-07 11:00:00", "20.25")])
    assert run() == [("2026-03-07", "11", 1, 20.25)]
    _land_orders(spark, scratch, "3", [(5, "2026-03-05 10:00:00", "10.50")])
    assert run() == [("2026-03-07", "11", 1, 20.25)]


def test_redelivered_reject_shows_once(spark, scratch):
    for name in "12":
        _land_orders(spark, scratch, name, [(5, "2026-03-05 10:00:00", "abc")])
    jobs.run(jobs.order_revenue_stream(spark, f"{scratch}/in", f"{scratch}/o", checkpoint=f"{scratch}/c",
                                       max_files_per_trigger=1))
    assert [(r.seq, r.reason) for r in jobs.read_order_rejects(spark, f"{scratch}/o_rejects").collect()] == [(5, "bad_amount")]


def test_incremental_load_adds_nothing_twice(spark, sf001, scratch):
    table = f"{scratch}/dau"
    top = spark.read.parquet(f"{sf001}/app_logs.parquet").agg(F.max("log_id")).first()[0]
    first = activity.load_new_devices(spark, sf001, table)
    assert first.count() == activity.daily_active_devices(spark, sf001).count()
    assert activity.load_new_devices(spark, sf001, table).count() == 0
    assert activity.load_new_devices(spark, sf001, table, known_up_to=top // 2).count() == 0


def test_member_index_write_is_repeatable(spark, sf001, scratch):
    from shoplens.plans import search
    once = search.write_member_index(spark, sf001, f"{scratch}/idx")
    cols = list(once.columns)
    before = rows_of(once.toPandas(), cols)
    twice = search.write_member_index(spark, sf001, f"{scratch}/idx")
    assert rows_of(twice.toPandas(), cols) == before
    assert len(before) == search.index_member_docs(spark, sf001).count()


def test_topic_folder_round_trip(spark, sf001, scratch):
    from shoplens.sources.topics import read_topic
    src = land(sf001, "row_changes", f"{scratch}/in", parts=2)
    jobs.run(jobs.capture_row_changes_stream(spark, src, f"{scratch}/topics", f"{scratch}/c"))
    users = read_topic(spark, f"{scratch}/topics", "user_info")
    want = orders.capture_row_changes(spark, sf001).where("topic = 'user_info'")
    assert sorted(r.value for r in users.collect()) == sorted(r.value for r in want.collect())
    assert sinks.preview(users, 3).count() == 3


def test_coupon_alert_stream_without_actions(spark, sf001, scratch):
    src = land(sf001, "app_logs", f"{scratch}/in", parts=2, extra=_sentinel(sf001))
    index = f"{scratch}/alerts"
    jobs.run(jobs.coupon_alert_stream(spark, src, index, f"{scratch}/ckpt",
                                      with_actions=False))
    got = jobs.read_alerts(spark, index)
    assert got.where(F.size("events") > 0).count() == 0
    same(alerts.coupon_alert_stream(spark, sf001).drop("events"), got.drop("events"))


def test_late_and_repeated_deliveries_reach_the_topics(spark, scratch):
    from shoplens.sources.tables import APP_LOGS_SCHEMA
    from shoplens.sources.topics import read_topic
    noon = dt.datetime(2026, 3, 5, 12)
    times = [noon, noon + dt.timedelta(hours=1), noon + dt.timedelta(hours=2), noon - dt.timedelta(hours=5), noon]
    for i, (log_id, at) in enumerate(zip([1, 2, 3, 4, 1], times)):
        spark.createDataFrame([(log_id, at, '{"a":1,"a":2}')], APP_LOGS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/made/{i}")
        os.makedirs(f"{scratch}/in", exist_ok=True)
        part = next(n for n in os.listdir(f"{scratch}/made/{i}") if n.endswith(".parquet"))
        os.link(f"{scratch}/made/{i}/{part}", f"{scratch}/in/app_logs-{i}.parquet")
    jobs.run(jobs.collect_app_logs_stream(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/a", f"{scratch}/c", max_files_per_trigger=1))
    assert sorted(r.log_id for r in read_topic(spark, f"{scratch}/t", "event").collect()) == [1, 2, 3, 4]
    assert sorted(r.log_id for r in jobs.read_log_archive(spark, f"{scratch}/a").collect()) == [1, 2, 3, 4]


def _land_logs(spark, folder, name, logs):
    """Land made-up logs (log_id, received_at, body) as one file."""
    from shoplens.sources.tables import APP_LOGS_SCHEMA
    rows = [(log_id, at, json.dumps(body)) for log_id, at, body in logs]
    spark.createDataFrame(rows, APP_LOGS_SCHEMA).coalesce(1).write.parquet(f"{folder}/made/{name}")
    os.makedirs(f"{folder}/in", exist_ok=True)
    part = next(n for n in os.listdir(f"{folder}/made/{name}") if n.endswith(".parquet"))
    os.link(f"{folder}/made/{name}/{part}", f"{folder}/in/app_logs-{name}.parquet")


def test_logs_hours_late_correct_alerts_and_sessions(spark, scratch):
    noon, second = dt.datetime(2026, 3, 5, 12), dt.timedelta(seconds=1)

    def claim(log_id, mid, at):
        return log_id, at, {"type": "event", "mid": mid, "uid": f"u{log_id}", "evid": "coupon", "itemid": 7}

    def run():
        jobs.run(jobs.coupon_alert_stream(spark, f"{scratch}/in", f"{scratch}/alerts", f"{scratch}/c1"))
        jobs.run(jobs.app_sessions_stream(spark, f"{scratch}/in", f"{scratch}/sessions", f"{scratch}/c2"))
        alerts = {r.mid for r in jobs.read_alerts(spark, f"{scratch}/alerts").collect()}
        return alerts, sorted((r.mid, r.logs) for r in jobs.read_sessions(spark, f"{scratch}/sessions", closed_only=False).collect())

    _land_logs(spark, scratch, "1", [claim(i, "a", noon + i * second) for i in range(3)]
               + [claim(i, "b", noon + i * second) for i in (3, 4)] + [claim(5, "b", noon + 2400 * second)])
    assert run() == ({"a"}, [("a", 3), ("b", 1), ("b", 2)])
    _land_logs(spark, scratch, "2", [claim(6, "c", noon + dt.timedelta(hours=9))])
    assert run() == ({"a"}, [("a", 3), ("b", 1), ("b", 2), ("c", 1)])
    # Nine hours late: a view that clears device a, a third account on b, and a log that joins b's sessions.
    _land_logs(spark, scratch, "3", [(7, noon + 5 * second, {"type": "event", "mid": "a", "evid": "clickItem", "itemid": 7}),
                                     claim(8, "b", noon + 8 * second), claim(9, "b", noon + 1200 * second)])
    assert run() == ({"b"}, [("a", 4), ("b", 5), ("c", 1)])


def test_alerts_and_sessions_show_once_they_are_over(spark, scratch):
    noon, second = dt.datetime(2026, 3, 5, 12), dt.timedelta(seconds=1)

    def run(name, at):
        _land_logs(spark, scratch, name, [(int(name) * 10 + i, at + i * second, {"mid": f"m{name}", "uid": f"u{i}", "evid": "coupon"}) for i in range(3)])
        jobs.run(jobs.coupon_alert_stream(spark, f"{scratch}/in", f"{scratch}/alerts", f"{scratch}/c1"))
        jobs.run(jobs.app_sessions_stream(spark, f"{scratch}/in", f"{scratch}/sessions", f"{scratch}/c2"))
        return ({r.mid for r in jobs.read_alerts(spark, f"{scratch}/alerts").collect()},
                {r.mid for r in jobs.read_sessions(spark, f"{scratch}/sessions").collect()})

    assert run("1", noon) == (set(), set())
    assert run("2", noon + 300 * second) == ({"m1"}, set())
    assert run("3", noon + 2400 * second) == ({"m1", "m2"}, {"m1", "m2"})


def test_newer_images_take_sales_back(spark, scratch):
    """Orders and lines made up for the test; the stream equals the batch job after every delivery."""
    from shoplens.sources.tables import ROW_CHANGES_SCHEMA
    start = dt.datetime(2026, 3, 5, 12)

    def deliver(name, *entries):
        rows = [(seq, "shopdb", table, "ROWDATA", "INSERT", start + dt.timedelta(seconds=at), [image], None) for seq, table, at, image in entries]
        spark.createDataFrame(rows, ROW_CHANGES_SCHEMA).coalesce(1).write.parquet(f"{scratch}/made/{name}")
        os.makedirs(f"{scratch}/in", exist_ok=True)
        part = next(n for n in os.listdir(f"{scratch}/made/{name}") if n.endswith(".parquet"))
        os.link(f"{scratch}/made/{name}/{part}", f"{scratch}/in/row_changes-{name}.parquet")
        jobs.run(jobs.sale_detail_stream(spark, f"{scratch}/in", f"{scratch}/sales", f"{scratch}/c"))
        spark.read.schema(ROW_CHANGES_SCHEMA).parquet(f"{scratch}/in").write.parquet(f"{scratch}/all/{name}/row_changes.parquet")
        got = jobs.read_sale_details(spark, f"{scratch}/sales", f"{scratch}/users")
        same(sales.sale_detail_stream(spark, f"{scratch}/all/{name}"), got)
        return {(r.order_detail_id, r.order_id) for r in got.collect()}

    def order(i):
        return {"id": i, "create_time": "2026-03-05 12:00:00", "total_amount": "5.00"}

    assert deliver("1", (10, "order_detail", 30, {"id": "l1", "order_id": "a"}), (11, "order_detail", 30, {"id": "l2", "order_id": "a"})) == set()
    assert deliver("2", (5, "order_info", 0, order("a")), (6, "order_info", 0, order("b"))) == {("l1", "a"), ("l2", "a")}
    assert deliver("3", (12, "order_detail", 40, {"id": "l2", "order_id": "b"})) == {("l1", "a"), ("l2", "b")}
    assert deliver("4", (13, "order_detail", 50, {"id": "l2", "order_id": ""}), (14, "order_detail", 50, {"id": "", "order_id": "b"})) == {("l1", "a")}
    assert deliver("5", (20, "order_info", 600, order("a"))) == set()
    assert deliver("6", (21, "order_detail", 650, {"id": "l1", "order_id": "a"}), (5, "order_info", 0, order("a"))) == {("l1", "a")}
    assert [(r.seq, r.reason) for r in jobs.read_rejects(spark, f"{scratch}/sales").collect()] == [(14, "missing_id")]


def test_reads_stay_flat_over_many_batches(spark, scratch):
    table = f"{scratch}/t"
    for batch in range(12):
        rows = spark.createDataFrame([(batch % 5, batch), (batch, 0)], "id int, at int")
        sinks.upsert(rows, table, batch, ["id"], ["at"], every=4)
    sinks.append_batch(rows, table, 11)  # a replay of a batch that a snapshot covers
    stored = sinks.stored_rows(spark, table)
    assert all("_snapshots" in f for f in stored.inputFiles())
    sinks.upsert(rows, table, 12, ["id"], ["at"], every=4)
    files = sinks.stored_rows(spark, table).inputFiles()
    assert {f.split("batch_id=")[1].split("/")[0] for f in files if "_snapshots" not in f} == {"12"}
    got = {r.id: r.at for r in sinks.read_keyed(spark, table, ["id"], ["at"]).collect()}
    assert got == {0: 10, 1: 11, 2: 7, 3: 8, 4: 9} | {i: 0 for i in range(5, 12)}
