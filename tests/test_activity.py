"""Active-device jobs against independent DuckDB SQL over the same tables."""

import pytest

from shoplens.plans import activity as pa
from tests.conftest import assert_same

CASES = [
    (pa.daily_active_devices, pa.DAILY_ACTIVE_DEVICES_SQL),
    (pa.dau_by_hour, pa.DAU_BY_HOUR_SQL),
    (pa.dau_by_area, pa.DAU_BY_AREA_SQL),
    (pa.new_devices_by_day, pa.NEW_DEVICES_BY_DAY_SQL),
    (pa.device_first_seen, pa.DEVICE_FIRST_SEEN_SQL),
    (pa.device_retention, pa.DEVICE_RETENTION_SQL),
    (pa.app_version_adoption, pa.APP_VERSION_ADOPTION_SQL),
    (pa.dau_incremental_load, pa.DAU_INCREMENTAL_LOAD_SQL),
    (pa.channel_adoption, pa.CHANNEL_ADOPTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert assert_same(job(spark, root), root, sql) > 0


def test_approx_devices_within_error(spark, sf001):
    from tests.conftest import duck
    est = {r["log_date"]: r["est_devices"] for r in pa.approx_daily_active_devices(spark, sf001).collect()}
    exact = duck(sf001, pa.APPROX_DAILY_ACTIVE_DEVICES_SQL)
    assert len(est) == len(exact)
    for rec in exact.itertuples():
        assert abs(est[rec.log_date.date() if hasattr(rec.log_date, "date") else rec.log_date]
                   - rec.est_devices) <= 0.05 * rec.est_devices


def test_hours_add_up_to_day(spark, sf001):
    hours = pa.dau_by_hour(spark, sf001).agg({"dau": "sum"}).first()[0]
    dau = pa.daily_active_devices(spark, sf001)
    last = dau.agg({"log_date": "max"}).first()[0]
    assert hours == dau.where(dau.log_date == last).count()
