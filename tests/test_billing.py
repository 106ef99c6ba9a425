import decimal
import random

import pytest
from pyspark.sql import functions as F

from simfleet.operators import hierarchy
from simfleet.plans import billing, optimization
from simfleet.sources.tables import SCHEMAS, Tables

from .conftest import assert_same

CASES = [
    (billing.run_account_group_billing, billing.ACCOUNT_GROUP_BILLING_SQL),
    (billing.run_billing_product_lines, billing.BILLING_PRODUCT_LINES_SQL),
    (billing.run_customer_directory, billing.CUSTOMER_DIRECTORY_SQL),
    (billing.run_customer_monthly_charges, billing.CUSTOMER_MONTHLY_CHARGES_SQL),
    (billing.run_customer_margin, billing.CUSTOMER_MARGIN_SQL),
    (optimization.run_optimization_savings, optimization.OPTIMIZATION_SAVINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(job(spark, d), sql, d)


def below(parents: dict) -> dict:
    """Each node's group, by walking up from every node."""
    groups = {node: {node} for node in parents}
    for node in parents:
        at, seen = parents[node], {node}
        while at in parents and at not in seen:
            seen.add(at)
            groups[at].add(node)
            at = parents[at]
    return groups


def test_group_totals_with_loops_and_a_long_chain(spark, monkeypatch):
    rng = random.Random(2)
    parents = {i: i - 1 for i in range(1000)}                       # a chain; 0 has a missing parent, -1
    parents |= {2000: 2000, 2001: 2000, 2002: 9999, 2003: None}      # its own parent, a missing one, none
    parents |= {3000 + i: 3000 + (i + 1) % 7 for i in range(7)}      # a loop of seven
    parents |= {4000 + i: rng.choice([3000, 3003, *range(4000, 4000 + i)]) for i in range(60)}  # branches of the loop
    parents |= {5000: 5001, 5001: 5000}
    rounds = []
    monkeypatch.setattr(hierarchy, "staged", lambda df, job, plain=hierarchy.staged: rounds.append(job) or plain(df, job))
    rows = spark.createDataFrame([(n, p, n % 10, "x") for n, p in parents.items()] + [(None, 1, 5, "x")], "id BIGINT, up BIGINT, n BIGINT, group_x STRING")
    found = {r["id"]: (r["group_n"], r["group_one"]) for r in hierarchy.group_totals(
        rows.withColumn("one", F.lit(1)), "id", "up", ["n", "one"]).collect()}
    expected = {n: (sum(m % 10 for m in g), len(g)) for n, g in below(parents).items()}
    assert found == expected | {None: (5, 1)}
    assert len(rounds) < 45  # doubling, not a step at a time
    assert hierarchy.group_totals(rows.limit(0), "id", "up", ["n"]).collect() == []


def test_product_lines_keep_devices_and_services_without_match(spark, small_dir):
    line = (7, 1, "Plan", 0, decimal.Decimal("2.5"), None, 1, "ACTIVE", True)
    ended = (8, 1, "Old", 3, None, None, 1, "DISCONNECTED", True)
    services = [(1, 1, 1, None, None, None, True, None, [line, line, ended]), (2, 1, 2, None, None, None, True, None, [ended]),
                (3, 1, None, 1, None, None, True, None, None)]
    t = Tables(spark, small_dir)
    t = t.with_frames(rev_service=spark.createDataFrame(services, SCHEMAS["rev_service"]), m2m_device=t.m2m_device.where("id <= 3"),
                      mobility_device=t.mobility_device.where("id = 1"))
    n_m2m = t.m2m_device.count()
    rows = {}
    for r in billing.billing_product_lines(t).collect():
        rows.setdefault((r["family"], r["device_id"]), []).append((r["service_id"], r["service_product_id"], r["billing_active"], r["package_id"]))
    assert rows["m2m", 1] == [(1, 7, True, None)] * 2 and rows["m2m", 2] == [(2, None, False, None)]
    assert rows["m2m", 3] == [(None, None, False, None)] and rows["mobility", 1] == [(3, None, False, None)]
    assert len(rows) == n_m2m + 1
