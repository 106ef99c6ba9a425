import datetime as dt
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from simfleet.plans import billing, bulk_change, cycle_costs, rule_runs
from simfleet.sources.tables import SCHEMAS, Tables
from simfleet.streaming import silence

from .conftest import assert_same
from .test_streaming import split_table

CASES = [
    (billing.run_billing_correction_requests, billing.BILLING_CORRECTION_REQUESTS_SQL),
    (bulk_change.run_bulk_change_apply, bulk_change.BULK_CHANGE_APPLY_SQL),
    (cycle_costs.run_projected_cycle_cost, cycle_costs.PROJECTED_CYCLE_COST_SQL),
    (cycle_costs.run_prorated_plan_charges, cycle_costs.PRORATED_PLAN_CHARGES_SQL),
    (silence.run_silent_device_stream, silence.SILENT_DEVICE_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(job(spark, d), sql, d)


def test_active_days_within_and_across_days(spark):
    changes = [  # made up: id, day of June 2024 with time, status
        (1, "03 10:00:00", " activated"), (2, "05 00:00:00", "Suspended"),                    # the 3rd and the 4th
        (3, "07 08:00:00", "Restored"), (4, "07 08:00:00", "Retired"),                        # no time at all
        (5, "09 08:00:00", "ACTIVATED"), (6, "09 08:00:01", None),                            # a second
        (7, "28 23:00:00", "Activated")]                                                      # until the end
    rows = [("m2m", 1, i, dt.datetime.fromisoformat(f"2024-06-{at}"), status) for i, at, status in changes]
    df = spark.createDataFrame(rows, "family STRING, device_id BIGINT, id BIGINT, date_of_change TIMESTAMP_NTZ, current_status STRING")
    spans = {(r["first_day"].isoformat(), r["last_day"].isoformat()) for r in cycle_costs.active_spans(df, "2024-07-02 00:00:00").collect()}
    assert spans == {("2024-06-03", "2024-06-04"), ("2024-06-09", "2024-06-09"), ("2024-06-28", "2024-07-01")}


def test_plan_changes_without_a_plan_are_rejected(spark, small_dir):
    bodies = ['{"plan": "A"}', '{"plan": 5}', '{"plan": null}', '{"plan": "B"} x', '[{"plan": "C"}]', None, "{}", '{"plan": "D", "n": [1]}']
    at = dt.datetime(2024, 1, 1)
    lines = [(i, 1, "m2m", "Change Rate Plan", " 77 ", b, "PROCESSED", None, True, None, 1, 1, at, at) for i, b in enumerate(bodies)]
    lines.append((99, 1, "m2m", "Port In", "77", None, "PROCESSED", None, True, False, 1, 1, at, at - dt.timedelta(days=1)))
    t = Tables(spark, small_dir)
    t = t.with_frames(device_change=spark.createDataFrame(lines, SCHEMAS["device_change"]),
                      m2m_device=t.m2m_device.where("id = 1").withColumn("iccid", F.lit("77 ")), mobility_device=t.mobility_device.limit(0))
    applying, rejected = bulk_change.processed_changes(t)
    assert {r["id"] for r in rejected.collect()} == {1, 2, 3, 4, 5, 6}
    (device,) = bulk_change.apply_changes(t, applying).collect()
    assert (device["customer_rate_plan_code"], device["applied_lines"], device["last_change_id"]) == ("D", 3, 7)


def replay(device, rules):
    """The firings on one device, step by step."""
    state, out = {c: device[c] for c in (rule_runs.STATUS, rule_runs.PLAN)}, []
    for name, provider, steps in rules:
        for place, (condition, *actions) in enumerate(steps, start=1):
            if provider in (None, device["service_provider_id"]) and state[condition[0]] == condition[1]:
                before = dict(state)
                state.update(actions)
                out.append((device["family"], device["id"], len(out) + 1, name, place, device["iccid"], device["msisdn"], before[rule_runs.STATUS],
                            state[rule_runs.STATUS], before[rule_runs.PLAN], state[rule_runs.PLAN]))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rules_fire_in_order_and_change_the_inventory(spark, small_dir, odd_dir, tmp_path, which):
    inventory, log = str(tmp_path / "inventory"), str(tmp_path / "log")
    rule_runs.write_inventory(Tables(spark, small_dir if which == "small" else odd_dir), inventory)

    def stored():
        return [r.asDict() for r in spark.read.schema(rule_runs.INVENTORY).parquet(inventory).collect()]

    before, total = stored(), 0
    for run in ("one", "two"):
        expected = [f for d in before if d["is_active"] for f in replay(d, rule_runs.RULES)]
        found = [tuple(r) for r in rule_runs.run_rules(spark, inventory, log, run).collect()]
        assert sorted(found, key=repr) == sorted(expected, key=repr)
        last = {f[:2]: {rule_runs.STATUS: f[8], rule_runs.PLAN: f[10]} for f in expected}
        before = [d | last.get((d["family"], d["id"]), {}) for d in before]
        assert sorted(map(repr, stored())) == sorted(map(repr, before))
        total += len(found)
    assert total and spark.read.parquet(log).count() == total


def test_rules_leave_other_providers_files_alone(spark, small_dir, tmp_path):
    inventory = str(tmp_path / "inventory")
    rule_runs.write_inventory(Tables(spark, small_dir), inventory)
    provider = Tables(spark, small_dir).m2m_device.where("is_active").first()["service_provider_id"]

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(inventory) for f in names if f.endswith(".parquet")}

    before = files()
    rules = [("all of one", provider, [[(rule_runs.STATUS, s), (rule_runs.PLAN, "NEW")] for s in range(1, 11)])]
    assert rule_runs.run_rules(spark, inventory, str(tmp_path / "log"), "one", rules).count() > 0
    gone = before - files()
    assert gone and all(f"service_provider_id={provider}/" in f for f in gone)


def test_late_usage_withdraws_silences(spark, odd_dir, tmp_path):
    files = split_table(odd_dir, "device_usage", str(tmp_path / "parts"), ["created_date", "id"], 6)
    random.Random(3).shuffle(files)
    live, root = tmp_path / "live", str(tmp_path / "state")
    live.mkdir()
    for f in files[:3]:
        shutil.copy(f, live)
    early = {tuple(r) for r in silence.run_silent_device_stream(spark, odd_dir, root=root, source_folder=str(live), max_files=1).collect()}
    for f in files[3:]:
        shutil.copy(f, live)
    shutil.copy(files[0], live / "again.parquet")
    out = silence.run_silent_device_stream(spark, odd_dir, root=root, source_folder=str(live), max_files=2)
    assert early - {tuple(r) for r in out.collect()}
    assert_same(out, silence.SILENT_DEVICE_STREAM_SQL, odd_dir)
