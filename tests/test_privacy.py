"""Erasure of deleted users and the profile of log keys, against DuckDB SQL and small made-up tables."""

import datetime as dt

import pytest

from shoplens.operators import erasure as er
from shoplens.operators.logs import log_key_profile, startups
from shoplens.operators.users import user_changes
from shoplens.plans import privacy
from shoplens.sources.tables import read_row_changes
from tests.conftest import assert_same


def test_profile_of_unusual_bodies(spark):
    # Bodies made up for the test.
    bodies = ['{"type":"startup","a":1,"A":"1","n":null,"o":{"x":1},"l":[1],"b":true,"f":1.5e3}', '{"a":12345678901234567890123}', '{}', '{"a":1} x', "[1]", None]
    at = dt.datetime(2026, 3, 1)
    rows = spark.createDataFrame([(i, at, b) for i, b in enumerate(bodies)] * 2, "log_id long, received_at timestamp, body string")
    got = {(r.topic, r.key, r.value_type, r.logs) for r in log_key_profile(rows).collect()}
    assert got == {("startup", "type", "string", 1), ("startup", "a", "number", 1), ("startup", "A", "string", 1), ("startup", "n", "null", 1),
                   ("startup", "o", "object", 1), ("startup", "l", "array", 1), ("startup", "b", "boolean", 1), ("startup", "f", "number", 1),
                   ("event", "a", "number", 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_equals_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same(privacy.erase_deleted_users(spark, root), root, privacy.ERASE_DELETED_USERS_SQL)


def test_nothing_is_left_and_amounts_stay(spark, sf001, scratch):
    privacy.store_tables(spark, sf001, f"{scratch}/a")
    users = er.deleted_users(user_changes(read_row_changes(spark, sf001)))
    assert privacy.erase_users(spark, f"{scratch}/a", users, f"{scratch}/b").count() > 0
    assert privacy.erase_users(spark, f"{scratch}/b", users, f"{scratch}/c").count() == 0
    before, after = (spark.read.parquet(f"{scratch}/{x}/order_revenue_stream").select("id", "total_amount") for x in "ab")
    assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0


def test_ids_leave_arrays(spark):
    alerts = spark.createDataFrame([("x", ["1", "2"]), ("y", ["3"]), ("z", None), ("w", ["2"])], "doc_id string, uids array<string>")
    marked = er.mark_erased(alerts, spark.createDataFrame([("2",), ("2",), (None,)], "user_id string"), "doc_id")
    assert sorted((r.doc_id, r.uids) for r in er.without_erased(marked).collect()) == [("w", []), ("x", ["1"]), ("y", ["3"]), ("z", None)]


def test_report_reads_a_table_once(spark, scratch):
    day = dt.date(2026, 3, 1)
    spark.createDataFrame([("x", day, ["1", "2"]), ("y", day, ["2"]), ("z", None, ["2"]), ("w", day, ["3"])],
                          "doc_id string, alert_date date, uids array<string>").write.parquet(f"{scratch}/alerts")
    spark.createDataFrame([(i, day, u) for i, u in enumerate(["1", "1", "3", None])], "log_id long, log_date date, uid string").write.parquet(f"{scratch}/logs")
    users = spark.createDataFrame([("1",), ("2",)], "user_id string")
    alerts = er.erased_rows(er.mark_erased(spark.read.parquet(f"{scratch}/alerts"), users, "doc_id"), "alerts")
    assert {tuple(r) for r in alerts.collect()} == {("alerts", day, 2, 2), ("alerts", None, 1, 1)}
    logs = er.erased_rows(er.mark_erased(spark.read.parquet(f"{scratch}/logs"), users), "logs")
    assert logs._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert {tuple(r) for r in logs.collect()} == {("logs", day, 2, 1)}


def test_only_possible_startups_are_parsed(spark):
    # Bodies made up for the test.
    bodies = ['{"type":"startup","mid":"a"}', '{"type":"start\\u0075p","mid":"b"}', '{"type":"\\u0073\\u0074artup","mid":"c"}', '{"type":"Startup","mid":"d"}',
              '{"type":"event","mid":"startup"}', '{"evid":"coupon"}', '{"type":"startup"', "", None]
    at = dt.datetime(2026, 3, 1)
    found = startups(spark.createDataFrame([(i, at, b) for i, b in enumerate(bodies)] * 2, "log_id long, received_at timestamp, body string"))
    assert sorted(r.mid for r in found.collect()) == ["a", "a", "b", "b", "c", "c"]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("from_json") < plan.index("Contains(body")


def test_changes_and_deletions_of_users_in_one_reading(spark, scratch):
    # Changes made up for the test; each is delivered twice.
    one, two, none = {"id": "1"}, {"id": "2"}, {"id": ""}
    entries = [("INSERT", [one, two, none], []), ("UPDATE", [one], [two]), ("DELETE", [], [one, none]), ("DELETE", None, None), ("QUERY", [two], [two]), (None, [two], [two])]
    spark.createDataFrame([(i, "shopdb", "user_info", "ROWDATA", op, dt.datetime(2026, 3, 1), after, before) for i, (op, after, before) in enumerate(entries)] * 2,
                          "seq long, schema_name string, table_name string, entry_type string, event_type string, change_time timestamp, "
                          "rows_after array<map<string,string>>, rows_before array<map<string,string>>").write.parquet(f"{scratch}/changes")
    found = user_changes(spark.read.parquet(f"{scratch}/changes"))
    assert sorted((r.seq, r.pos, r.user_id, r.is_delete) for r in found.collect()) == sorted(
        [(0, 0, "1", False), (0, 1, "2", False), (1, 0, "1", False), (2, 0, "1", True)] * 2)
    assert [r.user_id for r in er.deleted_users(found).collect()] == ["1"]
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
