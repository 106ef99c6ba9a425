import pytest

from simfleet.plans import pools, status

from .conftest import assert_same

CASES = [
    (status.run_device_status_trend_by_month, status.DEVICE_STATUS_TREND_BY_MONTH_SQL),
    (status.run_status_card_last_12_months, status.STATUS_CARD_LAST_12_MONTHS_SQL),
    (status.run_status_pie, status.STATUS_PIE_SQL),
    (status.run_status_history_report, status.STATUS_HISTORY_REPORT_SQL),
    (status.run_history_by_key, status.HISTORY_BY_KEY_SQL),
    (pools.run_customer_pool_aggregate_usage, pools.CUSTOMER_POOL_AGGREGATE_USAGE_SQL),
    (pools.run_customer_rate_pool_usage_report, pools.CUSTOMER_RATE_POOL_USAGE_REPORT_SQL),
    (pools.run_top_pools_by_usage, pools.TOP_POOLS_BY_USAGE_SQL),
    (pools.run_pool_group_summary, pools.POOL_GROUP_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(job(spark, d), sql, d)
