import json

import pytest

from simfleet.plans import bulk_change as bc
from simfleet.plans import email
from simfleet.sources.tables import Tables

from .conftest import assert_same

CASES = [
    (email.run_email_counts, email.EMAIL_COUNTS_SQL),
    (email.run_email_by_day_week, email.EMAIL_BY_DAY_WEEK_SQL),
    (email.run_email_by_type_pivot, email.EMAIL_BY_TYPE_PIVOT_SQL),
    (email.run_email_errors_week, email.EMAIL_ERRORS_WEEK_SQL),
    (email.run_scheduled_report_window, email.SCHEDULED_REPORT_WINDOW_SQL),
    (bc.run_device_bulk_change_summary, bc.DEVICE_BULK_CHANGE_SUMMARY_SQL),
    (bc.run_change_request_stack, bc.CHANGE_REQUEST_STACK_SQL),
    (bc.run_bulk_change_json_parse, bc.BULK_CHANGE_JSON_PARSE_SQL),
    (bc.run_bulk_change_request_build, bc.BULK_CHANGE_REQUEST_BUILD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(job(spark, d), sql, d)


def test_report_windows():
    import datetime as dt
    from simfleet.functions.periods import report_window
    assert report_window("Daily", "2024-12-15") == (dt.datetime(2024, 12, 15), dt.datetime(2024, 12, 15, 23, 59, 59))
    assert report_window("Monthly", "2024-03-10") == (dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 29, 23, 59, 59))
    assert report_window("Custom date(3)", "2024-12-15")[0] == dt.datetime(2024, 12, 12)


def test_quarantine_holds_every_invalid_body(spark, odd_dir):
    parsed, bad = bc.parse_change_requests(Tables(spark, odd_dir))
    ids = {r["id"] for r in spark.read.parquet(f"{odd_dir}/device_change.parquet").select("id").collect()}
    p = {r["id"] for r in parsed.select("id").collect()}
    q = {r["id"] for r in bad.select("id").collect()}
    assert not (p & q) and p | q == ids


def test_request_body_is_json(spark, small_dir):
    for r in bc.run_bulk_change_request_build(spark, small_dir).collect():
        body = json.loads(r["request"])
        assert list(body) == ["change", "iccid", "plan"] and body["iccid"] == r["iccid"]


def test_unified_change_rows(spark, small_dir):
    t = Tables(spark, small_dir)
    out = bc.unified_change_requests(t)
    c = t.device_change
    m2m = c.where("change_family = 'm2m'").count()
    mob = c.where("change_family = 'mobility'").count()
    upd = c.where("change_family = 'mobility' AND processed_date IS NOT NULL").count()
    assert out.count() == m2m + mob + upd
    assert out.where("event = 'update'").count() == upd
