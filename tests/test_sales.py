"""User and sale-detail jobs against independent DuckDB SQL."""

import pytest

from shoplens.plans import sales as ps
from tests.conftest import assert_same

CASES = [
    (ps.user_dimension_stream, ps.USER_DIMENSION_STREAM_SQL),
    (ps.user_history, ps.USER_HISTORY_SQL),
    (ps.buyer_summary, ps.BUYER_SUMMARY_SQL),
    (ps.sale_detail_stream, ps.SALE_DETAIL_STREAM_SQL),
    (ps.order_line_reconciliation, ps.ORDER_LINE_RECONCILIATION_SQL),
    (ps.unmatched_order_lines, ps.UNMATCHED_ORDER_LINES_SQL),
    (ps.order_amount_mismatch, ps.ORDER_AMOUNT_MISMATCH_SQL),
    (ps.sku_sales_daily, ps.SKU_SALES_DAILY_SQL),
    (ps.top_selling_skus, ps.TOP_SELLING_SKUS_SQL),
    (ps.buyer_profile_daily, ps.BUYER_PROFILE_DAILY_SQL),
    (ps.sales_by_province, ps.SALES_BY_PROVINCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert assert_same(job(spark, root), root, sql) > 0


def test_each_line_once(spark, sf001):
    sales = ps.sale_detail_stream(spark, sf001)
    assert sales.count() == sales.select("order_detail_id").distinct().count()


def test_history_across_many_seq_chunks(spark, sf001):
    from shoplens.operators.users import user_history
    from shoplens.sources.tables import read_row_changes
    small = user_history(read_row_changes(spark, sf001), chunk=7)
    assert assert_same(small, sf001, ps.USER_HISTORY_SQL) > 0
