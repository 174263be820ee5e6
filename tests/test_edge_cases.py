"""Hand-made inputs for the edge cases of the operators; all rows here are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from shoplens.functions.changes import mask_phone
from shoplens.operators import alerts as al
from shoplens.operators import logs as lg
from shoplens.operators import sales as sl
from shoplens.operators import search as se
from shoplens.operators import users as us

EPOCH = 1704067200  # 2024-01-01 00:00:00 UTC


def at(seconds):
    return dt.datetime.fromtimestamp(EPOCH + seconds, dt.timezone.utc)


def log_rows(spark, rows):
    return spark.createDataFrame(
        [(i, at(t), body) for i, (t, body) in enumerate(rows, 1)],
        "log_id bigint, received_at timestamp, body string")


def test_routing_and_stamping(spark):
    logs = log_rows(spark, [
        (1, '{"type":"startup","mid":"d1","ts":5,"net":{"a":[1,2]},"n":7}'),
        (2, '{"type":"Startup","mid":"d1"}'),
        (3, '{"type":"event","mid":"d1","uid":null}'),
        (4, '{"mid":"d1"}'),
        (5, '{"type":"event","mid":"d1"'),
        (6, '[1,2]'),
    ])
    out = {r.log_id: (r.topic, json.loads(r.value)) for r in lg.collect_app_logs(logs).collect()}
    assert [out[i][0] for i in (1, 2, 3, 4)] == ["startup", "event", "event", "event"]
    assert 5 not in out and 6 not in out
    first = out[1][1]
    assert first["ts"] == (EPOCH + 1) * 1000
    assert first["net"] == {"a": [1, 2]} and first["n"] == 7
    assert out[3][1]["uid"] is None
    assert sorted(r.log_id for r in lg.unreadable_logs(logs).collect()) == [5, 6]


def test_phone_mask(spark):
    df = spark.createDataFrame([("55501234567",), ("12",), ("",), (None,)], "tel string")
    got = [r.m for r in df.select(mask_phone(F.col("tel")).alias("m")).collect()]
    assert got == ["5550*****", "12*****", "*****", None]


def events(spark, rows):
    return spark.createDataFrame(
        [(i, at(t), mid, uid, evid, item) for i, (t, mid, uid, evid, item) in enumerate(rows, 1)],
        "log_id bigint, received_at timestamp, mid string, uid string, evid string, itemid string")


def test_three_accounts_alert_in_fifteen_windows_and_three_documents(spark):
    ev = events(spark, [(1, "d1", "a", "coupon", "9"), (2, "d1", "b", "coupon", "9"),
                        (3, "d1", "c", "coupon", "8")])
    windows = al.device_windows(ev)
    assert al.coupon_alerts(windows).count() == 15
    docs = al.coupon_alert_documents(ev).collect()
    assert sorted(d.doc_id for d in docs) == ["d1-28401120", "d1-28401121", "d1-28401122"]
    ends = sorted(int(d.alert_time.timestamp()) - EPOCH for d in docs)
    assert ends == [56, 112, 120]
    assert all(d.uids == ["a", "b", "c"] and d.item_ids == ["8", "9"] for d in docs)
    assert all(d.events == ["coupon"] * 3 for d in docs)


def test_alert_cancelled_and_boundaries(spark):
    base = [(1, "d1", "a", "coupon", None), (2, "d1", "b", "coupon", None),
            (3, "d1", "c", "coupon", None)]
    viewed = events(spark, base + [(4, "d1", "a", "clickItem", "1")])
    assert al.coupon_alerts(al.device_windows(viewed)).count() == 0
    as_written = al.device_windows(viewed, view_event=None)
    assert al.coupon_alerts(as_written).count() == 15
    one = events(spark, [(0, "d1", "a", "coupon", None), (60, "d1", "b", "coupon", None),
                         (119, "d1", "c", "coupon", None)])
    assert al.coupon_alerts(al.device_windows(one)).count() == 1
    for times in ([0, 60, 120], [7, 60, 121]):
        ev = events(spark, [(t, "d1", u, "coupon", None) for t, u in zip(times, "abc")])
        assert al.coupon_alerts(al.device_windows(ev)).count() == 0
    same = events(spark, [(1, "d1", "a", "coupon", None)] * 3)
    nulls = events(spark, [(1, "d1", "a", "coupon", None), (2, "d1", "b", "coupon", None),
                           (3, "d1", None, "coupon", None)])
    for ev in (same, nulls):
        assert al.coupon_alerts(al.device_windows(ev)).count() == 0


def test_interval_join_bounds(spark):
    orders = spark.createDataFrame(
        [("o1", "unpaid", at(200), "u1", "1", at(200).date(), at(200))],
        "id string, order_status string, create_time timestamp, user_id string, "
        "province_id string, create_date date, change_time timestamp")
    lines = spark.createDataFrame(
        [(f"l{t}", "o1", "s", "n", None, None, at(t)) for t in (100, 300, 301)],
        "order_detail_id string, order_id string, sku_id string, sku_name string, "
        "sku_price decimal(18,2), sku_num int, line_time timestamp")
    got = sorted(r.order_detail_id for r in sl.join_orders_lines(orders, lines).collect())
    assert got == ["l100", "l300"]
    missing = sl.unmatched_order_lines(orders, lines).collect()
    assert [(r.order_detail_id, r.reason, r.gap_s) for r in missing] == [("l301", "outside_window", 101.0)]


def test_age_in_365_day_years_and_unknown_user(spark):
    sales = spark.createDataFrame(
        [("l1", "u1", dt.date(2020, 12, 26)), ("l2", "u1", dt.date(2020, 12, 27)),
         ("l3", "u9", dt.date(2020, 12, 27))], "order_detail_id string, user_id string, dt date")
    users = spark.createDataFrame([("u1", "M", "1", dt.date(2001, 1, 1))],
                                  "user_id string, gender string, user_level string, birthday date")
    got = {r.order_detail_id: r.user_age for r in sl.enrich_users(sales, users).collect()}
    assert got == {"l1": 19, "l2": 20, "l3": None}


def test_age_bands(spark):
    hits = spark.createDataFrame([(a,) for a in (19, 20, 29, 30, None)], "user_age int")
    got = {r.age_band: r.row_count for r in se.age_breakdown(spark, hits).collect()}
    assert got == {"20岁以下": 1, "20-30岁": 2, "30岁以上": 1, "unknown": 1}


def test_update_before_insert_higher_seq_wins(spark):
    rows = [(2, "UPDATE", [{"id": "7", "user_level": "3", "gender": "F", "birthday": "1990-01-02"}]),
            (1, "INSERT", [{"id": "7", "user_level": "1", "gender": "", "birthday": "0000-00-00"}])]
    changes = spark.createDataFrame(
        [(s, "shopdb", "user_info", "ROWDATA", op, at(s), img, None) for s, op, img in rows],
        "seq bigint, schema_name string, table_name string, entry_type string, event_type string, "
        "change_time timestamp, rows_after array<map<string,string>>, "
        "rows_before array<map<string,string>>")
    user = us.current_users(changes).collect()
    assert [(u.user_level, u.gender, u.birthday, u.seq) for u in user] == [
        ("3", "F", dt.date(1990, 1, 2), 2)]
    history = sorted(us.user_history(changes, chunk=1).collect(), key=lambda r: r.version)
    assert [(h.version, h.gender, h.is_current) for h in history] == [(1, None, False), (2, "F", True)]


def test_facet_ties_take_smallest_values(spark):
    hits = spark.createDataFrame([(chr(ord("k") - i),) for i in range(11)], "favor2 string")
    got = [r.value for r in se.top_terms(hits, "favor2").collect()]
    assert got == sorted(chr(ord("k") - i) for i in range(11))[:10]


def test_keyword_page_and_empty_keyword(spark):
    sales = spark.createDataFrame(
        [(f"l{i}", "o", "s", name, None, "u", "M", 30, dt.date(2024, 1, 1))
         for i, name in enumerate(["Red Widget", "blue widget", "红色 杯子", "red-cup"])],
        "order_detail_id string, order_id string, sku_id string, sku_name string, "
        "sku_price decimal(18,2), user_id string, user_gender string, user_age int, dt date")
    assert se.keyword_hits(sales, "").count() == 4
    assert se.keyword_hits(sales, "  ").count() == 4
    assert sorted(r.order_detail_id for r in se.keyword_hits(sales, "RED!").collect()) == ["l0", "l3"]
    assert [r.order_detail_id for r in se.keyword_hits(sales, "红").collect()] == ["l2"]
    assert se.keyword_hits(sales, "red widget").count() == 1
    page = se.search_page(se.keyword_hits(sales, ""), offset=10, size=5)
    assert page.count() == 0
    page = se.search_page(se.keyword_hits(sales, "widget"), offset=1, size=5).collect()
    assert [(r.order_detail_id, r.total_hits) for r in page] == [("l1", 2)]


def test_bodies_are_read_strictly_and_stamped_in_place(spark):
    """Bodies made up for the test: repeated keys, long numbers, single quotes, NaN and trailing text."""
    import json

    from pyspark.sql import functions as F

    from shoplens.operators import logs as lg
    bodies = ['{"mid":"a","x":1,"x":2}', '{"mid":12,"n":12345678901234567890123456789012345678901234}', "{'mid':'a'}",
              '{"a":NaN}', '{"a":1} junk', '{"ts":5,"net":{"ts":1}}', '{"a":1,"ts" : "z"}', "{}", None]
    logs = spark.createDataFrame(list(enumerate(bodies)), "log_id long, body string").withColumn(
        "received_at", F.timestamp_millis(F.lit(1772409600123)))
    values = {r.log_id: r.value for r in lg.collect_app_logs(logs).collect()}
    assert sorted(values) == [0, 1, 5, 6, 7]
    assert all(json.loads(v)["ts"] == 1772409600123 for v in values.values())
    assert values[0].startswith('{"mid":"a","x":1,"x":2') and "12345678901234567890123456789012345678901234" in values[1]
    assert sorted(r.log_id for r in lg.unreadable_logs(logs).collect()) == [2, 3, 4, 8]
    assert {r.log_id: r.mid for r in lg.event_log_table(logs).collect()} == {0: "a", 1: "12", 5: None, 6: None, 7: None}


def test_page_rank_settles_after_many_rounds_or_fails(spark):
    import pytest

    from shoplens.operators.graph import pagerank
    edges = spark.createDataFrame([(i, (i + 1) % 5, 1.0) for i in range(5)] + [(0, 2, 3.0)], "src long, dst long, w double")
    ranks = pagerank(edges, tol=1e-4)
    assert abs(sum(r["rank"] for r in ranks.collect()) - 1) < 1e-9
    with pytest.raises(RuntimeError):
        pagerank(edges, max_iter=2)


def test_generated_ids_do_not_depend_on_splits(spark):
    from shoplens.operators.search import index_documents
    rows = [(None, f"n{i % 7}", i % 3, None, "male", "a", None, None) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id string, username string, stu_id int, birth string, gender string, favor1 string, favor2 string, indexed_at timestamp")
    ids = [sorted(r.doc_id for r in index_documents(docs.repartition(n)).collect()) for n in (1, 5)]
    assert ids[0] == ids[1] and len(set(ids[0])) == 60
