"""Payment, deadline, membership, basket and coupon follow-up jobs against independent DuckDB SQL."""

import pytest

from shoplens.plans import coupons, payments
from tests.conftest import assert_same

CASES = [
    (payments.payment_reconciliation, payments.PAYMENT_RECONCILIATION_SQL),
    (payments.order_lifecycle, payments.ORDER_LIFECYCLE_SQL),
    (payments.revenue_by_member_level, payments.REVENUE_BY_MEMBER_LEVEL_SQL),
    (payments.bought_together, payments.BOUGHT_TOGETHER_SQL),
    (coupons.coupon_abuse_accounts, coupons.COUPON_ABUSE_ACCOUNTS_SQL),
    (coupons.coupon_claim_to_order, coupons.COUPON_CLAIM_TO_ORDER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert assert_same(job(spark, root), root, sql) > 0 or folder == "odd"
