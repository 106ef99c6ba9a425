import math

import pytest

from simfleet.plans import inventory as inv
from simfleet.sources.tables import Tables

from .conftest import assert_same

CASES = [
    (inv.run_daily_usage_report, inv.DAILY_USAGE_REPORT_SQL),
    (inv.run_zero_usage_report, inv.ZERO_USAGE_REPORT_SQL),
    (inv.run_high_usage_scatter, inv.HIGH_USAGE_SCATTER_SQL),
    (inv.run_high_usage_first_per_value, inv.HIGH_USAGE_FIRST_PER_VALUE_SQL),
    (inv.run_newly_activated_report, inv.NEWLY_ACTIVATED_REPORT_SQL),
    (inv.run_rate_plan_limit_report, inv.RATE_PLAN_LIMIT_REPORT_SQL),
    (inv.run_rate_plan_share, inv.RATE_PLAN_SHARE_SQL),
    (inv.run_customer_sim_count, inv.CUSTOMER_SIM_COUNT_SQL),
    (inv.run_iccid_duplicate_report, inv.ICCID_DUPLICATE_REPORT_SQL),
    (inv.run_stale_sim_archive_requests, inv.STALE_SIM_ARCHIVE_REQUESTS_SQL),
    (inv.run_paged_device_list, inv.PAGED_DEVICE_LIST_SQL),
    (inv.run_sim_inventory_build, inv.SIM_INVENTORY_BUILD_SQL),
    (inv.run_rev_status_derivation, inv.REV_STATUS_DERIVATION_SQL),
    (inv.run_inventory_customer_refresh, inv.INVENTORY_CUSTOMER_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(job(spark, d), sql, d)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_quantiles_within_rank_error(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    t = Tables(spark, d)
    got = {r["customer_rate_plan_id"]: r for r in inv.usage_quantiles(t).collect()}
    rows = inv.devices(t.m2m_device, t.mobility_device,
                       ["customer_rate_plan_id", "carrier_cycle_usage", "is_active"]).collect()
    values: dict[int, list[int]] = {}
    for r in rows:
        if r["is_active"] and r["customer_rate_plan_id"] is not None and r["carrier_cycle_usage"] is not None:
            values.setdefault(r["customer_rate_plan_id"], []).append(r["carrier_cycle_usage"])
    assert set(got) == set(values)
    for plan, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[plan]["devices"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[plan][col]
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            tol = max(1, int(0.01 * n))
            assert lo - tol <= target <= hi + tol, (plan, q, v, lo, hi, target)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rev_status_matches_brute_force(spark, small_dir, odd_dir, which):
    import datetime as dt
    d = small_dir if which == "small" else odd_dir
    h = spark.read.parquet(f"{d}/device_status_history.parquet").collect()
    devs = [("m2m", r["id"], r["sim_status"]) for r in spark.read.parquet(f"{d}/m2m_device.parquet").collect()] + \
           [("mobility", r["id"], r["sim_status"]) for r in spark.read.parquet(f"{d}/mobility_device.parquet").collect()]
    by_dev = {}
    for r in h:
        if r["device_id"] is not None:
            by_dev.setdefault(("m2m", r["device_id"]), []).append(r)
        elif r["mobility_device_id"] is not None:
            by_dev.setdefault(("mobility", r["mobility_device_id"]), []).append(r)

    def norm(s):
        return s.strip().lower() if s is not None else None

    want = {}
    for fam, i, st in devs:
        ok = [r for r in by_dev.get((fam, i), []) if r["previous_status"] is not None and r["date_of_change"] is not None]
        a = any(norm(r["current_status"]) == "unknown" and norm(r["previous_status"]) == "c" for r in ok)
        tc = max([r["date_of_change"] for r in ok
                  if norm(r["current_status"]) == "c" and norm(r["previous_status"]) != "c"], default=None)
        tu = max([r["date_of_change"] for r in ok
                  if norm(r["current_status"]) == "unknown" and norm(r["previous_status"]) != "c"],
                 default=dt.datetime(1970, 1, 1))
        want[(fam, i)] = "C" if a and tc is not None and tu < tc else st
    got = {(r["family"], r["device_id"]): r["rev_status"] for r in inv.run_rev_status_derivation(spark, d).collect()}
    assert got == want
