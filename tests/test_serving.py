"""Stored tables fed from topics: equal to the batch jobs, after stops and repeated deliveries too."""

import datetime as dt
import shutil

import pytest
from shoplens.operators.outcomes import message_outcomes
from shoplens.operators.periods import active_devices_by_period, store_active_days
from shoplens.plans import activity, alerts, orders, sales, serving
from shoplens.sources.tables import read_provinces
from shoplens.streaming import jobs
from tests.conftest import assert_same
from tests.test_streaming import land, same


def test_tables_equal_batch_jobs_after_stops_and_repeats(spark, sf001, scratch):
    store = f"{scratch}/store"
    # Logs before any change, changes in reverse order, then every delivery once more.
    land(sf001, "app_logs", f"{scratch}/in", parts=2)
    serving.feed_serving_tables(spark, f"{scratch}/in", store)
    land(sf001, "row_changes", f"{scratch}/in", parts=3, reverse=True)
    serving.feed_serving_tables(spark, f"{scratch}/in", store)
    for name in ("app_logs", "row_changes"):
        shutil.copy(f"{sf001}/{name}.parquet", f"{scratch}/in/{name}-again.parquet")
    serving.feed_serving_tables(spark, f"{scratch}/in", store)
    got = serving.read_serving_tables(spark, store, feed_ended=True)
    for table, want in [(got.active_devices, activity.daily_active_devices), (got.orders, orders.order_revenue_stream),
                        (got.sale_details, sales.sale_detail_stream), (got.coupon_alerts, alerts.coupon_alert_stream)]:
        same(want(spark, sf001), table)
    for name, topics, topic in [("active_devices", "logs", "startup"), ("coupon_alerts", "logs", "event"), ("orders", "changes", "order_info")]:
        counts = jobs.read_batch_counts(spark, f"{store}/{name}").agg({"read": "sum"}).first()[0]
        assert counts == spark.read.parquet(f"{store}/topics/{topics}").where(f"topic = '{topic}'").count()
    assert_same(serving.summarise(got), sf001, serving.SERVING_TABLES_SQL)
    assert_same(serving.write_dashboard(spark, store, read_provinces(spark, sf001), f"{scratch}/out"), sf001, serving.DASHBOARD_EXPORT_SQL)


def test_nothing_delivered(spark, sf001, scratch):
    assert serving.summarise(serving.read_serving_tables(spark, f"{scratch}/none")) is None
    assert serving.write_dashboard(spark, f"{scratch}/none", read_provinces(spark, sf001), f"{scratch}/out").count() == 0


@pytest.mark.parametrize("job, sql", [
    (serving.active_devices_by_period, serving.ACTIVE_DEVICES_BY_PERIOD_SQL), (serving.session_funnel, serving.SESSION_FUNNEL_SQL),
    (serving.message_outcomes, serving.MESSAGE_OUTCOMES_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_equal_sql(spark, data_root, job, sql, folder):
    root = f"{data_root}/{folder}"
    assert assert_same(job(spark, root), root, sql) > 0


def test_late_days_add_to_stored_bitmaps(spark, scratch):
    def day(d, *mids):
        return spark.createDataFrame([(dt.date(2026, 3, d), m) for m in mids], "log_date date, mid string")

    store_active_days(day(3, "a", "b"), scratch)
    store_active_days(day(6, "b", "c"), scratch)
    store_active_days(day(3, "d", "a"), scratch)
    got = {(r.dt.day, r.days): r.devices for r in active_devices_by_period(spark, scratch, (1, 2, 7)).collect()}
    assert got == {(3, 1): 3, (3, 2): 3, (3, 7): 3, (4, 1): 0, (4, 2): 3, (4, 7): 3, (5, 1): 0, (5, 2): 0, (5, 7): 3, (6, 1): 2, (6, 2): 2, (6, 7): 4}


def test_outcomes_of_odd_messages(spark, scratch):
    day, times = dt.date(2026, 3, 1), [dt.datetime(2026, 3, 1, 10, m) for m in range(60)]
    # Log bodies and changes made up for the test; each is delivered twice.
    bodies = ['{"type":"startup","mid":"a"}', '{"type":"startup","mid":"a","uid":"1"}', '{"type":"startup","mid":""}', '{"type":"startup","mid":7}', '{"type":"startup"}',
              '{"evid":"coupon"}', "{}", "[1]", '{"type":"start\\u0075p","mid":"b"}']
    spark.createDataFrame([(i, times[i], b) for i, b in enumerate(bodies)] * 2, "log_id long, received_at timestamp, body string").write.parquet(f"{scratch}/logs")
    good = {"id": "1", "create_time": "2026-03-01 10:00:00", "total_amount": "5"}
    changes = [("order_info", "INSERT", [good, good | {"id": ""}, good | {"id": "2", "total_amount": "x"}]), ("order_info", "INSERT", [good]), ("order_info", "UPDATE", [good]),
               ("order_detail", "INSERT", [{"id": "1", "order_id": "1"}, {"id": "2", "order_id": "9"}, {"id": "3"}, {"order_id": "1"}]),
               ("user_info", "INSERT", [{"id": "1"}, {"id": ""}]), ("user_info", "UPDATE", [{"id": "1"}]), ("user_info", "DELETE", []), (None, None, [])]
    spark.createDataFrame([(i, "shopdb", t, "ROWDATA", op, times[1], after, []) for i, (t, op, after) in enumerate(changes)] * 2,
                          "seq long, schema_name string, table_name string, entry_type string, event_type string, change_time timestamp, "
                          "rows_after array<map<string,string>>, rows_before array<map<string,string>>").write.parquet(f"{scratch}/changes")
    logs, feed = spark.read.parquet(f"{scratch}/logs"), spark.read.parquet(f"{scratch}/changes")
    got = message_outcomes(logs, feed)
    assert {tuple(r) for r in got.collect()} == {
        ("active_devices", day, "stored", 3), ("active_devices", day, "replaced", 1), ("active_devices", day, "rejected", 2), ("event_logs", day, "stored", 2),
        ("orders", day, "stored", 1), ("orders", day, "replaced", 1), ("orders", day, "rejected", 2),
        ("sale_details", day, "stored", 1), ("sale_details", day, "unmatched", 2), ("sale_details", day, "rejected", 1),
        ("users", day, "stored", 1), ("users", day, "replaced", 1), ("users", day, "rejected", 1)}
    assert message_outcomes(logs.where("false"), feed.where("false")).count() == 0
    # Startups are parsed once for all their outcomes, events once.
    assert got._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 2
