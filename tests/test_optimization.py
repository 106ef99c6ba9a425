import datetime as dt
from zoneinfo import ZoneInfo

import pytest

from simfleet.operators.numbering import row_number_within
from simfleet.plans import optimization as opt

from .conftest import assert_same

CASES = [
    (opt.run_optimization_best_queue_per_group, opt.OPTIMIZATION_BEST_QUEUE_PER_GROUP_SQL),
    (opt.run_optimization_instance_summary, opt.OPTIMIZATION_INSTANCE_SUMMARY_SQL),
    (opt.run_optimization_session_summary, opt.OPTIMIZATION_SESSION_SUMMARY_SQL),
    (opt.run_optimization_rate_plan_change_count, opt.OPTIMIZATION_RATE_PLAN_CHANGE_COUNT_SQL),
    (opt.run_optimization_customer_charges_count, opt.OPTIMIZATION_CUSTOMER_CHARGES_COUNT_SQL),
    (opt.run_optimization_charge_queue_summary, opt.OPTIMIZATION_CHARGE_QUEUE_SUMMARY_SQL),
    (opt.run_optimization_error_details, opt.OPTIMIZATION_ERROR_DETAILS_SQL),
    (opt.run_optimization_running_sessions, opt.OPTIMIZATION_RUNNING_SESSIONS_SQL),
    (opt.run_optimization_export_device_assignments, opt.OPTIMIZATION_EXPORT_DEVICE_ASSIGNMENTS_SQL),
    (opt.run_customer_charges_over_base, opt.CUSTOMER_CHARGES_OVER_BASE_SQL),
    (opt.run_charges_export_by_session, opt.CHARGES_EXPORT_BY_SESSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(job(spark, d), sql, d)


def test_row_numbers_exact_with_hot_group(spark):
    # one hot group with many rows spanning several blocks, plus small groups
    rows = [(1, i * 7) for i in range(5000)] + [(g, i) for g in range(2, 40) for i in range(3)]
    df = spark.createDataFrame(rows, "g INT, k BIGINT")
    got = row_number_within(df, ["g"], ["k"], "n").collect()
    by_group: dict[int, list] = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["k"], r["n"]))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [n for _, n in pairs] == list(range(1, len(pairs) + 1))


def test_row_numbers_descending_and_prefix(spark):
    rows = [(1, "b", 5), (1, "a", 9), (1, "a", 3), (1, None, 4), (2, "a", 1)]
    df = spark.createDataFrame(rows, "g INT, s STRING, k BIGINT")
    got = {(r["g"], r["s"], r["k"]): r["n"]
           for r in row_number_within(df, ["g"], ["s", "k"], "n", descending=[False, True]).collect()}
    assert got == {(1, None, 4): 1, (1, "a", 9): 2, (1, "a", 3): 3, (1, "b", 5): 4, (2, "a", 1): 1}


def test_zone_rendering_matches_python(spark, small_dir):
    df = opt.run_charges_render_tenant_zone(spark, small_dir)
    charges = {r["id"]: r for r in spark.read.parquet(f"{small_dir}/optimization_charge.parquet").collect()}
    zones = {r["id"]: r["time_zone"] for r in spark.read.parquet(f"{small_dir}/tenant_customer.parquet").collect()}
    for r in df.collect():
        c = charges[r["id"]]
        raw = zones.get(c["customer_id"])
        if raw is None or not raw.strip():
            name = "UTC"
        elif raw.strip().startswith("("):
            name = raw.split(")", 1)[1].replace(" ", "")
        else:
            name = raw.replace(" ", "")
        assert r["zone"] == name
        local = c["created_date"].replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(name)).replace(tzinfo=None)
        if local.time() == dt.time(0, 0, 0):
            local -= dt.timedelta(seconds=1)
        assert r["created_local"] == local.strftime("%m-%d-%Y %H:%M:%S")


def test_midnight_moves_back(spark):
    from pyspark.sql import functions as F
    from simfleet.functions.zones import render_local
    df = spark.createDataFrame([("2024-03-01 00:00:00", "UTC"), ("2024-03-01 00:00:01", None),
                                ("2024-02-29 18:30:00", "(UTC +05:30:00) Asia / Kolkata")], "t STRING, z STRING")
    z, text = render_local(F.col("t").cast("timestamp_ntz"), F.col("z"))
    got = [tuple(r) for r in df.select(z, text).collect()]
    assert got == [("UTC", "02-29-2024 23:59:59"), ("UTC", "03-01-2024 00:00:01"),
                   ("Asia/Kolkata", "02-29-2024 23:59:59")]


def test_report_bundle_writes_six(spark, small_dir):
    rows = opt.run_optimization_report_bundle(spark, small_dir).collect()
    assert len(rows) == 6 and len({r["report"] for r in rows}) == 6
