"""Alert, item and graph jobs against DuckDB SQL or brute-force versions."""

import numpy as np
import pytest

from shoplens.plans import alerts as pal
from tests.conftest import assert_same, duck

CASES = [
    (pal.coupon_activity_windows, pal.COUPON_ACTIVITY_WINDOWS_SQL),
    (pal.coupon_alert_stream, pal.COUPON_ALERT_STREAM_SQL),
    (pal.alert_daily_summary, pal.ALERT_DAILY_SUMMARY_SQL),
    (pal.top_coupon_items, pal.TOP_COUPON_ITEMS_SQL),
    (pal.heavy_hitter_items, pal.HEAVY_HITTER_ITEMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert assert_same(job(spark, root), root, sql) > 0


def test_alert_law(spark, sf001):
    windows = pal.coupon_activity_windows(spark, sf001)
    alerting = windows.where("coupon_accounts >= 3 AND NOT viewed")
    assert alerting.count() > 0


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for mid, uid in pairs:
        a, b = find(("m", mid)), find(("u", uid))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        uids = [n[1] for n in members if n[0] == "u"]
        mids = [n for n in members if n[0] == "m"]
        for u in uids:
            out[u] = (min(uids), len(uids), len(mids))
    return out


def test_account_groups_match_union_find(spark, sf001):
    sql = "WITH " + pal.DISTINCT_LOGS_SQL + \
        "SELECT DISTINCT mid, uid FROM parsed WHERE mid IS NOT NULL AND uid IS NOT NULL"
    pairs = duck(sf001, sql).itertuples(index=False, name=None)
    want = _components(pairs)
    got = {r.uid: (r.group_id, r.group_accounts, r.group_devices)
           for r in pal.account_sharing_groups(spark, sf001).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, sf001):
    sql = "WITH " + pal.DISTINCT_LOGS_SQL + """
        SELECT CAST(pgid AS BIGINT) AS a, CAST(npgid AS BIGINT) AS b, count(*) AS w FROM events
        WHERE mid IS NOT NULL AND regexp_full_match(trim(pgid), '[+-]?[0-9]+')
          AND regexp_full_match(trim(npgid), '[+-]?[0-9]+') GROUP BY 1, 2"""
    edges = duck(sf001, sql)
    pages = sorted(set(edges.a) | set(edges.b))
    idx = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    m = np.zeros((n, n))
    for a, b, w in edges.itertuples(index=False, name=None):
        m[idx[a], idx[b]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        spread = np.where(out > 0, 0, r).sum() / n
        flow = (m / np.where(out > 0, out, 1)[:, None]).T @ np.where(out > 0, r, 0)
        r = 0.15 / n + 0.85 * (flow + spread)
    got = {row.page: row.rank for row in pal.page_flow_rank(spark, sf001).collect()}
    assert set(got) == set(pages)
    for p in pages:
        assert abs(got[p] - r[idx[p]]) <= 1e-4 * r[idx[p]]


def test_windows_with_uneven_slide(spark, sf001):
    from pyspark.sql import functions as F

    from shoplens.operators import alerts as al
    ev = pal.alert_events(spark, sf001)
    panes = al.device_windows(ev, size_s=90, slide_s=20)
    direct = (ev.groupBy(F.window("received_at", "90 seconds", "20 seconds"), "mid")
              .agg(F.count(F.lit(1)).alias("events"),
                   F.size(F.collect_set(F.when(F.col("evid") == "coupon", F.col("uid")))).alias("u")))
    got = {(r.mid, r.window_start): (r.events, len(r.uids)) for r in panes.collect()}
    want = {(r.mid, r.window.start): (r.events, r.u) for r in direct.collect()}
    assert got == want


@pytest.mark.parametrize("job,shuffles", [(pal.coupon_activity_windows, 1), (pal.coupon_alert_stream, 2), (pal.alert_daily_summary, None)],
                         ids=["windows", "alerts", "summary"])
def test_logs_are_read_and_dealt_out_once(spark, sf001, job, shuffles):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert plan.count("REPARTITION_BY_COL") == 1
    if shuffles:
        assert plan.count("Exchange hashpartitioning") == shuffles


def test_windows_across_blocks_count_copies_once(spark):
    import datetime as dt

    from shoplens.operators import alerts as al
    size = 120
    edge = al.BLOCK_WINDOWS * size * 500_000
    seconds = [edge - 130, edge - 9, edge - 1, edge, edge + 7, edge + 119, edge + 300]
    # Events made up for the test; every log comes twice.
    rows = [(i, dt.datetime.fromtimestamp(t, dt.timezone.utc), "d", f"u{i}", "coupon", None) for i, t in enumerate(seconds)] * 2
    got = al.device_windows(spark.createDataFrame(rows, "log_id long, received_at timestamp, mid string, uid string, evid string, itemid string"))
    want = {}
    for i, t in enumerate(seconds):
        for start in range((t - size) // 8 * 8 + 8, t + 1, 8):
            want.setdefault(start, []).append(f"u{i}")
    found = [(int(r.window_start.timestamp()), r.events, r.uids) for r in got.collect()]
    assert sorted(found) == [(start, len(uids), uids) for start, uids in sorted(want.items())]
