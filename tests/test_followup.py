"""Follow-up reports against DuckDB SQL, and the backlog where a change arrives late."""

import datetime as dt

import pytest

from shoplens.operators.followup import order_backlog
from shoplens.operators.recommend import popular_products, recommend_products
from shoplens.plans import followup as fu
from tests.conftest import assert_same


@pytest.mark.parametrize("job, sql", [
    (fu.revenue_by_channel, fu.REVENUE_BY_CHANNEL_SQL), (fu.abandoned_carts, fu.ABANDONED_CARTS_SQL),
    (fu.order_table_snapshots, fu.ORDER_TABLE_SNAPSHOTS_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_equal_sql(spark, data_root, job, sql, folder):
    root = f"{data_root}/{folder}"
    assert assert_same(job(spark, root), root, sql) > 0


def test_backlog_follows_commits(spark):
    rows = [("a", 1, 2, "unpaid", "5.00", False), ("a", 3, 5, "paid", "5.00", False), ("a", 2, 6, "cancelled", "5.00", False),
            ("b", 4, 3, None, "x", False), ("b", 5, 6, None, None, True)]
    changes = spark.createDataFrame(
        [(i, seq, 0, gone, dt.datetime(2026, 3, day, 9), {"order_status": status, "total_amount": total}) for i, seq, day, status, total, gone in rows],
        "id string, seq long, pos int, is_delete boolean, change_time timestamp, image map<string,string>")
    got = sorted((r.snapshot_date.day, r.order_status or "", r.orders, r.order_amount) for r in order_backlog(changes).collect())
    assert got == [(2, "unpaid", 1, 5.0), (3, "", 1, None), (3, "unpaid", 1, 5.0), (4, "", 1, None), (4, "unpaid", 1, 5.0),
                   (5, "", 1, None), (5, "paid", 1, 5.0), (6, "paid", 1, 5.0)]


def test_recommendations_are_new_products(spark, sf001):
    got = fu.product_recommendations(spark, sf001).toPandas()
    past = fu._purchases(spark, sf001)[0].dropna().toPandas()
    bought, products = past.groupby("user_id")["sku_id"].agg(set), past["sku_id"].nunique()
    assert set(got["user_id"]) == set(bought.index) and not got.duplicated(["user_id", "sku_id"]).any()
    for user, rows in got.groupby("user_id"):
        assert sorted(rows["rank"]) == list(range(1, min(10, products - len(bought[user])) + 1))
        assert not set(rows["sku_id"]) & bought[user]
    hits = {r["list"]: r["hits"] for r in fu.recommendation_hits(spark, sf001).collect()}
    assert set(hits) == {"learned", "most_bought"}


def test_recommendations_follow_similar_buyers(spark):
    # Two groups of buyers with products of their own, a buyer of everything, and rows without a buyer or product.
    rows = [(f"{g}{u}", f"{g}-{p}") for g in "ab" for u in range(8) for p in range(6) if p != u % 6]
    rows += [("all", f"{g}-{p}") for g in "ab" for p in range(6)] + [(None, "a-1"), ("a1", None)]
    purchases = spark.createDataFrame(rows, "user_id string, sku_id string")
    got = recommend_products(purchases, 1).collect()
    assert len(got) == 16 and all(r.sku_id == f"{r.user_id[0]}-{int(r.user_id[1]) % 6}" for r in got)
    assert recommend_products(purchases.where("false")).count() == 0
    simple = {r.user_id: r.sku_id for r in popular_products(purchases, 1).collect()}
    assert simple["a0"] == "b-2" and "all" not in simple
