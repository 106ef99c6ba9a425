import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from simfleet.functions.periods import current_billing_period, ts_ntz
from simfleet.functions.units import bytes_to_mb
from simfleet.plans import usage
from simfleet.sources.tables import Tables

from .conftest import assert_same

CASES = [
    (usage.run_bytes_to_mb, usage.BYTES_TO_MB_SQL),
    (usage.run_device_usage_trend_by_month, usage.DEVICE_USAGE_TREND_BY_MONTH_SQL),
    (usage.run_usage_details_card, usage.USAGE_DETAILS_CARD_SQL),
    (usage.run_usage_by_line_report, usage.USAGE_BY_LINE_REPORT_SQL),
    (usage.run_current_billing_period, usage.CURRENT_BILLING_PERIOD_SQL),
    (usage.run_customer_current_cycle_usage, usage.CUSTOMER_CURRENT_CYCLE_USAGE_SQL),
    (usage.run_billing_period_bounds, usage.BILLING_PERIOD_BOUNDS_SQL),
    (usage.run_approx_active_devices_per_provider_month, usage.APPROX_ACTIVE_DEVICES_PER_PROVIDER_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(job(spark, d), sql, d)


def test_monthly_history_written_partitioned(spark, small_dir):
    df = usage.run_monthly_device_history(spark, small_dir)
    assert_same(df, usage.MONTHLY_DEVICE_HISTORY_SQL, small_dir)


def _mb_python(b, integration):
    b = Decimal(b or 0)
    div = Decimal(1000000) if integration == 12 else Decimal(1048576)
    return (b / div).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)


def test_mb_rule_exact_on_edges(spark):
    values = [None, 0, 1, 499, 500, 1023, 1024, 524, 525, 1048576, 1572864, 1048575,
              10 ** 12, 10 ** 12 + 1, 123456789, 987654321987, 524287, 524288]
    rows = [(v, i) for v in values for i in (12, 1, None)]
    df = spark.createDataFrame(rows, "b BIGINT, i INT")
    got = [r[0] for r in df.select(bytes_to_mb(F.col("b"), F.col("i"))).collect()]
    want = [_mb_python(v, i) for v, i in rows]
    assert got == want


def test_mb_rule_property(spark):
    import random
    rnd = random.Random(7)
    rows = [(rnd.randrange(0, 10 ** 13), rnd.choice([12, 3])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "b BIGINT, i INT")
    got = [r[0] for r in df.select(bytes_to_mb(F.col("b"), F.col("i"))).collect()]
    assert got == [_mb_python(v, i) for v, i in rows]


def test_billing_period_edges(spark):
    rows = [(31, 0, "2024-02-10 00:00:00"), (31, 23, "2024-02-29 23:00:00"), (1, 0, "2024-12-01 00:00:00"),
            (15, 5, "2024-12-15 12:00:00"), (28, None, "2024-01-31 10:00:00"), (None, 3, "2024-05-05 00:00:00")]
    df = spark.createDataFrame(rows, "d INT, h INT, a STRING")
    p = current_billing_period(F.col("d"), F.col("h"), F.col("a").cast("timestamp_ntz"))
    got = [r[0] for r in df.select(p).collect()]
    assert got[0] == (dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 29))
    assert got[1] == (dt.datetime(2024, 1, 31, 23), dt.datetime(2024, 2, 29, 23))
    assert got[2] == (dt.datetime(2024, 11, 1), dt.datetime(2024, 12, 1))
    assert got[3] == (dt.datetime(2024, 12, 15, 5), dt.datetime(2025, 1, 15, 5))
    assert got[4] == (dt.datetime(2024, 1, 28), dt.datetime(2024, 2, 28))
    assert got[5] is None


def test_usage_scan_prunes_columns(spark, small_dir):
    plan = usage.usage_trend_by_month(Tables(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "voice_usage" not in plan


def test_ts_literal_is_ntz(spark):
    assert dict(spark.range(1).select(ts_ntz("2024-01-01 00:00:00").alias("t")).dtypes)["t"] == "timestamp_ntz"


def test_unique_usage_skips_the_id_shuffle(spark, small_dir, tmp_path):
    deduped = spark.read.parquet(f"{small_dir}/device_usage.parquet").distinct()
    land = tmp_path / "landed"
    land.mkdir()
    import os
    for f in os.listdir(small_dir):
        if f != "device_usage.parquet":
            os.symlink(os.path.join(small_dir, f), land / f)
    deduped.write.parquet(str(land / "device_usage.parquet"))
    t = Tables(spark, str(land), usage_unique=True)
    fast = usage.usage_trend_by_month(t)
    plan = fast._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id" not in plan
    assert sorted(map(repr, fast.collect())) == sorted(map(repr, usage.usage_trend_by_month(Tables(spark, small_dir)).collect()))
