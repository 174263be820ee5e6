"""Log bodies at the edge of JSON; all bodies here are made up for the tests."""

import datetime as dt
import json

from shoplens.functions.logbody import parsed_logs
from shoplens.operators import logs as lg
from shoplens.operators.payments import revenue_by_member_level
from shoplens.plans import activity, alerts

AT = dt.datetime(2026, 3, 2, 5, tzinfo=dt.timezone.utc)
MS = int(AT.timestamp() * 1000)


def delivered(spark, bodies):
    return spark.createDataFrame([(i, AT, b) for i, b in enumerate(bodies)], "log_id long, received_at timestamp, body string")


def test_only_bodies_that_are_one_object_are_readable(spark):
    good = ['{}', ' {"mid":"a"}\n', '{"mid":"a","mid":"b"}', '{"mid":{"x":[1,2]}}', '{"mid":"}] x"}']
    bad = ['{"type":"startup","mid":"a"}{"type":"event"}', '{"a":1} x}', '{"a":1} x', '{"a":1},"k":2', '{"a":1},{"b":2}', '{"a":1}]',
           '{"a":1}}', '{"a":1', '[{"a":1}]', "{'a':1}", '{"a":NaN}', '{"a":1,}', '5', '"x"', 'null', '']
    logs = delivered(spark, good + bad)
    assert sorted(r.log_id for r in parsed_logs(logs).collect()) == list(range(len(good)))
    assert sorted(r.log_id for r in lg.unreadable_logs(logs).collect()) == list(range(len(good), len(good + bad)))
    assert lg.collect_app_logs(logs).count() == len(good)


def test_numeric_device_ids_are_text_but_not_active_devices(spark, scratch):
    logs = delivered(spark, ['{"type":"startup","mid":12}', '{"type":"startup","mid":"12"}', '{"type":"startup","mid":null}', '{"mid":7}'])
    assert sorted(r.mid or "" for r in lg.startup_log_table(logs).collect()) == ["", "12", "12"]
    assert [r.mid for r in lg.event_log_table(logs).collect()] == ["7"]
    report = lg.log_validation_report(logs).first()
    assert (report.startups, report.events, report.missing_mid) == (3, 1, 1)
    logs.where("log_id <> 1").write.parquet(f"{scratch}/app_logs.parquet")
    assert activity.daily_active_devices(spark, scratch).count() == 0


def test_stamp_replaces_only_the_outer_ts(spark):
    bodies = ['{"ts":5,"net":{"ts":6}}', '{"net":{"ts":6}}', '{"ts":{"a":[1]},"n":12345678901234567890123}', '{"ts":"x, \\"ts\\":1"}', '{ }', '{"a":1.50}',
              '{"ts":1,"ts":2,"a":null}']
    got = {r.log_id: r.value for r in lg.collect_app_logs(delivered(spark, bodies)).collect()}
    for i, body in enumerate(bodies):
        pairs = json.loads(got[i], object_pairs_hook=list)
        assert [v for k, v in pairs if k == "ts"] == [MS]
        assert {k: v for k, v in json.loads(got[i]).items() if k != "ts"} == {k: v for k, v in json.loads(body).items() if k != "ts"}


def test_page_numbers_that_fit_no_bigint_are_left_out(spark, scratch):
    bodies = [f'{{"mid":"a","pgid":{a},"npgid":{b}}}' for a, b in [(1, 2), (2, 1), (1, "99999999999999999999"), ('"x"', 1), (1.5, 2)]]
    delivered(spark, bodies).write.parquet(f"{scratch}/app_logs.parquet")
    assert sorted(r.page for r in alerts.page_flow_rank(spark, scratch).collect()) == [1, 2]


def test_member_level_follows_commits_when_times_run_backwards(spark):
    def at(hour):
        return AT + dt.timedelta(hours=hour)

    users = spark.createDataFrame(
        [("u", 1, 0, at(5), {"user_level": "1"}, False), ("u", 2, 0, at(3), {"user_level": "2"}, False), ("u", 3, 0, at(9), {"user_level": "3"}, False),
         ("u", 4, 0, at(8), {}, True), ("v", 5, 0, at(50), {"user_level": "9"}, False)],
        "user_id string, seq long, pos int, change_time timestamp, image map<string,string>, is_delete boolean")
    orders = spark.createDataFrame([(u, at(h), AT.date(), 1) for u, h in [("u", 2), ("u", 3), ("u", 6), ("u", 30), ("v", 49), (None, 6)]],
                                   "user_id string, create_time timestamp, create_date date, total_amount int")
    got = {r.user_level: r.orders for r in revenue_by_member_level(orders, users).collect()}
    assert got == {None: 4, "2": 2}
