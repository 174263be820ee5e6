"""Order and change-feed jobs against independent DuckDB SQL."""

import json

import pytest

from shoplens.plans import orders as po
from tests.conftest import assert_same, duck

CASES = [
    (po.order_revenue_stream, po.ORDER_REVENUE_STREAM_SQL),
    (po.order_rejects, po.ORDER_REJECTS_SQL),
    (po.gmv_by_hour, po.GMV_BY_HOUR_SQL),
    (po.live_hourly_revenue, po.LIVE_HOURLY_REVENUE_SQL),
    (po.revenue_by_province_day, po.REVENUE_BY_PROVINCE_DAY_SQL),
    (po.new_buyers_by_day, po.NEW_BUYERS_BY_DAY_SQL),
    (po.order_state_merge, po.ORDER_STATE_MERGE_SQL),
    (po.order_status_funnel, po.ORDER_STATUS_FUNNEL_SQL),
    (po.change_feed_audit, po.CHANGE_FEED_AUDIT_SQL),
    (po.repeat_buyer_rate, po.REPEAT_BUYER_RATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    n = assert_same(job(spark, root), root, sql)
    assert n > 0 or job is po.order_rejects


def test_capture_values_equal_as_json(spark, sf001):
    got = {(r.seq, r.pos): (r.topic, r.change_time, json.loads(r.value))
           for r in po.capture_row_changes(spark, sf001).collect()}
    want = duck(sf001, po.CAPTURE_ROW_CHANGES_SQL)
    assert len(got) == len(want) > 0
    for rec in want.itertuples():
        topic, _, value = got[(rec.seq, rec.pos)]
        assert topic == rec.topic and value == json.loads(rec.value)


def test_quantiles_within_rank_error(spark, sf001):
    amounts = duck(sf001, po.ORDER_AMOUNTS_SQL)
    by_day = {d: sorted(g.amount) for d, g in amounts.groupby(amounts.create_date.dt.date)}
    rows = po.approx_order_amount_quantiles(spark, sf001).collect()
    assert len(rows) == len(by_day)
    for r in rows:
        values = by_day[r.create_date]
        assert r.orders == len(values)
        slack = max(1, 0.01 * len(values))
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks and min(abs(k - q * len(values)) for k in ranks) <= slack + 1
