"""Dashboard and search jobs against DuckDB SQL, and the forecast against a pandas version."""

import pandas as pd
import pytest

from shoplens.plans import orders as po
from shoplens.plans import reports as pr
from shoplens.plans import search as ps
from tests.conftest import assert_same, duck

CASES = [
    (pr.dashboard_daily_totals, pr.DASHBOARD_DAILY_TOTALS_SQL),
    (pr.dashboard_hourly_series, pr.DASHBOARD_HOURLY_SERIES_SQL),
    (pr.daily_kpi_history, pr.DAILY_KPI_HISTORY_SQL),
    (pr.daily_order_conversion, pr.DAILY_ORDER_CONVERSION_SQL),
    (pr.province_daily_scorecard, pr.PROVINCE_DAILY_SCORECARD_SQL),
    (ps.sale_search_page, ps.SALE_SEARCH_PAGE_SQL),
    (ps.sale_age_breakdown, ps.SALE_AGE_BREAKDOWN_SQL),
    (ps.sale_gender_breakdown, ps.SALE_GENDER_BREAKDOWN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert assert_same(job(spark, root), root, sql) > 0


def test_unknown_metric_raises(spark, sf001):
    with pytest.raises(ValueError):
        pr.dashboard_hourly_series(spark, sf001, metric="new_mid")


def test_index_keeps_content(spark, sf001):
    got = ps.index_member_docs(spark, sf001)
    assert got.count() == got.select("doc_id").distinct().count()
    assert_same(got.drop("doc_id"), sf001, ps.INDEX_MEMBER_DOCS_CONTENT_SQL)
    again = ps.index_member_docs(spark, sf001)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, again.collect()))


def test_member_search_and_facet(spark, sf001):
    docs = ps.index_member_docs(spark, sf001).toPandas()
    name = docs.username.value_counts().index[0]
    hits = ps.member_doc_search(spark, sf001, value=name, text="1997 2000 2001 1998 2010")
    want = docs[(docs.username == name)]
    want = want[want.birth.fillna("").str.contains("1997|2000|2001|1998|2010")]
    assert sorted(hits.toPandas().doc_id) == sorted(want.doc_id)
    facet = ps.member_favor_facet(spark, sf001, value=name, text="1997 2000 2001 1998 2010")
    counts = want.favor2.dropna().value_counts()
    assert facet.count() == min(10, len(counts))


def test_keyword_page(spark, sf001):
    page = ps.sale_search_page(spark, sf001, keyword="", offset=10_000_000, size=5)
    assert page.count() == 0
    hits = ps.sale_hits(spark, sf001)
    names = [r.sku_name for r in hits.select("sku_name").limit(1).collect()]
    word = names[0].split()[0] if names and names[0] else ""
    some = ps.sale_search_page(spark, sf001, keyword=word.upper(), size=1000).toPandas()
    assert len(some) > 0 and (some.total_hits == len(some)).all()


def test_forecast_is_mean_of_previous_week(spark, sf001):
    orders = duck(sf001, po.LIVE_HOURLY_REVENUE_SQL)
    got = pr.gmv_hourly_forecast(spark, sf001).toPandas()
    series = orders.pivot_table(index="create_date", columns="create_hour", values="order_amount",
                                aggfunc="sum").reindex(columns=[f"{h:02d}" for h in range(24)])
    days = pd.date_range(series.index.min(), series.index.max())
    series = series.reindex(days).fillna(0.0)
    last = series.index.max()
    assert (pd.to_datetime(got.forecast_date).max() - last).days == 1
    for rec in got.sample(50, random_state=1).itertuples():
        d = pd.Timestamp(rec.forecast_date)
        past = series.loc[(series.index < d) & (series.index >= d - pd.Timedelta(days=7)), rec.hour]
        assert rec.history_days == len(past)
        assert abs(rec.forecast_amount - past.mean()) < 1e-6
