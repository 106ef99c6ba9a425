import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from simfleet.functions.rules import rule_column
from simfleet.plans import automation, dashboard, payments, uploads
from simfleet.sinks.store import TableStore
from simfleet.sources.tables import Tables


def test_rule_folds_from_the_right(spark):
    df = spark.createDataFrame([(a, b, c) for a in (0, 1) for b in (0, 1) for c in (0, 1)] + [(None, 1, 1)],
                               "a INT, b INT, c INT")
    fields = {k: F.col(k) for k in "abc"}
    rule = [["a", "=", 1], "AND", ["b", "=", 1], "OR", ["c", "=", 1]]
    got = {tuple(r[:3]) for r in df.where(rule_column(rule, fields)).collect()}
    assert got == {(1, 1, 0), (1, 0, 1), (1, 1, 1)}
    text = '[["a", "=", 1], "OR", ["b", "=", 1], "AND", ["c", "=", 1]]'
    got = {tuple(r[:3]) for r in df.where(rule_column(text, fields)).collect()}
    assert got == {(1, 0, 0), (1, 0, 1), (1, 1, 0), (1, 1, 1), (0, 1, 1), (None, 1, 1)}


def test_status_ids_become_names(spark):
    # steps made up for the test: ids as digits, words, an unknown id and a blank
    steps = spark.createDataFrame([(1, 7, None, "2", "Activated"), (2, 7, None, "5", "99"), (3, 8, None, " ", "1")],
                                  "id BIGINT, rule_id BIGINT, created_date TIMESTAMP_NTZ, from_status STRING, "
                                  "to_status STRING")
    got = {r["id"]: (r["from_status"], r["to_status"], r["step_order"])
           for r in automation.automation_rule_verification(steps, spark).collect()}
    assert got == {1: ("Deactivated", "Activated", 1), 2: ("Suspended", "99", 2), 3: (None, "Activated", 1)}


def test_cascade_delete_removes_whole_tree(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("automation_rule", spark.createDataFrame([(1,), (2,)], "id BIGINT"))
    store.write("automation_rule_detail", spark.createDataFrame([(10, 1), (11, 2)], "id BIGINT, rule_id BIGINT"))
    store.write("automation_rule_followup", spark.createDataFrame([(20, 1), (21, 2)], "id BIGINT, rule_id BIGINT"))
    store.write("automation_rule_followup_detail",
                spark.createDataFrame([(30, 20), (31, 21), (32, 20)], "id BIGINT, followup_id BIGINT"))
    report = {r["table"]: r["deleted"] for r in automation.apply_cascade_delete(store, [1]).collect()}
    assert report == {"automation_rule": 1, "automation_rule_detail": 1, "automation_rule_followup": 1,
                      "automation_rule_followup_detail": 2}
    assert [r["id"] for r in store.read("automation_rule_followup_detail").collect()] == [31]


def test_live_sessions_match_python(spark, small_dir):
    got = {r["user_id"]: (r["login"], r["last_request"], r["requests"])
           for r in dashboard.run_live_sessions(spark, small_dir).collect()}
    events = spark.read.parquet(os.path.join(small_dir, "events.parquet")).select("user_id", "ts").collect()
    by_user = {}
    for r in events:
        by_user.setdefault(r["user_id"], []).append(r["ts"])
    want = {}
    lo, hi = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    for u, ts in by_user.items():
        ts.sort()
        sessions, cur = [], [ts[0]]
        for t in ts[1:]:
            if t - cur[-1] >= dt.timedelta(minutes=30):
                sessions.append(cur)
                cur = [t]
            else:
                cur.append(t)
        sessions.append(cur)
        inside = [s for s in sessions if lo <= s[0] < hi]
        if inside:
            s = max(inside, key=lambda s: s[0])
            want[u] = (s[0], s[-1], len(s))
    assert got == want


def test_payload_explode(spark):
    # payloads made up for the test, one of them truncated
    rows = [('{"account": "A1", "payments": [{"transaction_id": 1, "amount": 2.5, "paid_at": "2024-01-01 10:00:00",'
             ' "method": "card"}, {"transaction_id": 2, "amount": 1.25, "paid_at": "bad", "method": "card"}]}',),
            ('{"account": "A2", "payments": []}',), ('{"account": "A3", "paym',)]
    df = spark.createDataFrame(rows, "payload STRING")
    tx, rejected = payments.explode_payloads(df)
    assert rejected.count() == 1
    out = {r["transaction_id"]: (r["account"], float(r["total_amount"]), r["transactions"], r["paid_at"])
           for r in payments.transactions_with_totals(df).collect()}
    assert out == {1: ("A1", 3.75, 2, dt.datetime(2024, 1, 1, 10)), 2: ("A1", 3.75, 2, None)}


def test_upload_check_and_load(spark, tmp_path):
    # an upload file made up for the test
    path = tmp_path / "up.csv"
    path.write_text("Tenant Id,Customer Name,Is Active,Notes\n1,Acme,Yes,x\n2,Beta,no,y\nthree,,maybe,z\n")
    target = spark.createDataFrame(
        [(5, 1, "Old", True, None, None)],
        "id BIGINT, tenant_id INT, customer_name STRING, is_active BOOLEAN, created_by STRING, "
        "created_date TIMESTAMP_NTZ")
    report = {(r["column_name"], r["issue"]) for r in uploads.upload_schema_check(spark, str(path), target).collect()}
    assert report == {("notes", "extra")}
    store = TableStore(spark, str(tmp_path / "store"))
    store.write("customers", target)
    added = uploads.bulk_load(spark, str(path), store, "customers", now=dt.datetime(2024, 5, 1))
    got = sorted((r["id"], r["tenant_id"], r["customer_name"], r["is_active"], r["created_by"]) for r in added.collect())
    assert got == [(6, 1, "Acme", True, "bulk_upload"), (7, 2, "Beta", False, "bulk_upload"),
                   (8, None, None, True, "bulk_upload")]
    assert store.read("customers").count() == 4
