import datetime as dt
from decimal import Decimal

from simfleet.operators.joins import top1
from simfleet.plans.optimization import best_queues


def test_equal_costs_pick_smaller_queue_id(spark):
    # queues made up for the test: equal best costs, a null cost, a group with only nulls
    rows = [(3, 10, 1, 7, Decimal("5.0000")), (1, 10, 1, 7, Decimal("5.0000")), (2, 10, 1, 7, None),
            (4, 11, 1, 7, None), (5, 12, 2, 8, Decimal("1.0000"))]
    q = spark.createDataFrame(rows, "id BIGINT, comm_plan_group_id BIGINT, instance_id BIGINT, session_id BIGINT, "
                                    "total_cost DECIMAL(25,4)")
    for c in ("total_base_rate_amt", "total_rate_charge_amt", "total_overage_charge_amt"):
        q = q.withColumn(c, q["total_cost"])
    got = {r["comm_plan_group_id"]: r["queue_id"] for r in best_queues(q).collect()}
    assert got == {10: 1, 12: 5}


def test_latest_with_equal_times_takes_larger_id(spark):
    t = dt.datetime(2024, 5, 1, 12)
    rows = [("a", t, 1, "x"), ("a", t, 2, "y"), ("a", t - dt.timedelta(days=1), 9, "old"), ("b", t, 5, "z")]
    df = spark.createDataFrame(rows, "k STRING, ts TIMESTAMP_NTZ, id BIGINT, v STRING")
    got = {r["k"]: r["v"] for r in top1(df, ["k"], ["ts", "id"], ["v"], largest=True).collect()}
    assert got == {"a": "y", "b": "z"}
