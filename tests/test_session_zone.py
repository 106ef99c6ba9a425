"""Jobs give the same results whatever the session time zone."""

import pytest

from simfleet.plans import dashboard, optimization, status, transfer, usage
from simfleet.streaming import usage as stream_usage

from .conftest import spark_rows

JOBS = [usage.run_customer_current_cycle_usage, optimization.run_charges_render_tenant_zone,
        status.run_status_history_report, dashboard.run_live_sessions, transfer.run_reverse_sync_merge,
        usage.run_device_usage_trend_by_month, stream_usage.run_usage_window_stream]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_other_session_zone(spark, small_dir, job):
    base = sorted(map(repr, spark_rows(job(spark, small_dir))[1]))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(map(repr, spark_rows(job(spark, small_dir))[1]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other
