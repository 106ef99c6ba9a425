import pytest

from simfleet.plans import rateplans as rp

from .conftest import assert_same

CASES = [
    (rp.run_device_plan_best_fit, rp.DEVICE_PLAN_BEST_FIT_SQL),
    (rp.run_rate_plan_assigned_flag, rp.RATE_PLAN_ASSIGNED_FLAG_SQL),
    (rp.run_dropdown_lists, rp.DROPDOWN_LISTS_SQL),
    (rp.run_export_capped, rp.EXPORT_CAPPED_SQL),
    (rp.run_apply_plan_changes, rp.APPLY_PLAN_CHANGES_SQL),
    (rp.run_device_month_plan_view, rp.DEVICE_MONTH_PLAN_VIEW_SQL),
    (rp.run_plan_communication_map, rp.PLAN_COMMUNICATION_MAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(job(spark, d), sql, d)


def test_export_refused_above_cap(spark, small_dir, tmp_path):
    rows = rp.run_export_capped(spark, small_dir, out_dir=str(tmp_path), max_rows=10)
    assert rows.count() == 0
    assert (tmp_path / "REFUSED.txt").exists()


def test_plan_cost_rounding(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("10.5", "10", "5.0000", "0.00005"), ("1.001", "1", "0", "0.4999")],
                               "u STRING, p STRING, b STRING, o STRING")
    got = [r[0] for r in df.select(rp.plan_cost(F.col("u").cast("decimal(38,3)"), F.col("p").cast("decimal(25,10)"),
                                                F.col("b").cast("decimal(25,4)"),
                                                F.col("o").cast("decimal(25,4)"))).collect()]
    from decimal import Decimal
    assert got == [Decimal("5.0001"), Decimal("0.0005")]
