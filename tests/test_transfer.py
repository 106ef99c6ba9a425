import datetime as dt

import pytest
from pyspark.sql import functions as F

from simfleet.plans import transfer as tr
from simfleet.sinks.store import JobState, TableStore
from simfleet.sources.tables import Tables

from .conftest import assert_same, spark_rows

CASES = [
    (tr.run_full_table_copy, tr.FULL_TABLE_COPY_SQL),
    (tr.run_incremental_copy_or_mark, tr.INCREMENTAL_COPY_OR_MARK_SQL),
    (tr.run_incremental_copy_and_mark, tr.INCREMENTAL_COPY_AND_MARK_SQL),
    (tr.run_reverse_sync_merge, tr.REVERSE_SYNC_MERGE_SQL),
    (tr.run_mapped_table_transfer, tr.MAPPED_TABLE_TRANSFER_SQL),
    (tr.run_dependent_table_transfer, tr.DEPENDENT_TABLE_TRANSFER_SQL),
    (tr.run_multi_schema_union_merge, tr.MULTI_SCHEMA_UNION_MERGE_SQL),
    (tr.run_predicate_update, tr.PREDICATE_UPDATE_SQL),
    (tr.run_usage_upsert_dedup, tr.USAGE_UPSERT_DEDUP_SQL),
    (tr.run_usage_ingest_validate, tr.USAGE_INGEST_VALIDATE_SQL),
    (tr.run_usage_incremental_daily, tr.USAGE_INCREMENTAL_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(job(spark, d), sql, d)


def test_incremental_copy_resumes_from_saved_mark(spark, odd_dir, tmp_path):
    root = str(tmp_path)
    first = tr.run_incremental_copy_or_mark(spark, odd_dir, root=root)
    n = first.count()
    state = JobState(spark, root).load("m2m_device_or")
    assert state["mark"]["id"] is not None
    again = tr.run_incremental_copy_or_mark(spark, odd_dir, root=root)
    assert again.count() == n
    assert sorted(spark_rows(again)[1], key=repr) == sorted(spark_rows(first)[1], key=repr)


def test_and_mark_second_run_adds_nothing(spark, odd_dir, tmp_path):
    root = str(tmp_path)
    a = tr.run_incremental_copy_and_mark(spark, odd_dir, root=root).count()
    store = TableStore(spark, root)
    v = store.current_version("m2m_device")
    b = tr.run_incremental_copy_and_mark(spark, odd_dir, root=root).count()
    assert a == b and store.current_version("m2m_device") == v


def test_uncommitted_version_is_invisible(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path))
    df = Tables(spark, small_dir).tenant_customer
    store.write("t", df)
    # a writer that stops after writing data but before committing leaves an unseen folder
    df.limit(3).write.parquet(str(tmp_path / "t" / "v00000002"))
    assert store.current_version("t") == 1 and store.read("t").count() == df.count()
    store.write("t", df)
    assert store.current_version("t") == 2 or store.current_version("t") == 3


def test_usage_upsert_is_idempotent_in_any_split(spark, odd_dir, tmp_path):
    usage = Tables(spark, odd_dir).device_usage
    store = TableStore(spark, str(tmp_path))
    parts = usage.randomSplit([0.5, 0.5], seed=3)
    for p in [parts[1], parts[0], parts[1]]:
        store.upsert("u", p, ["id"])
    got = sorted(spark_rows(store.read("u"))[1], key=repr)
    want = sorted(spark_rows(usage.distinct())[1], key=repr)
    assert got == want


def test_quarantine_and_valid_cover_all_ids(spark, odd_dir):
    usage = Tables(spark, odd_dir).device_usage
    valid, bad = tr.usage_validation(usage)
    v = {r[0] for r in valid.select("id").collect()}
    q = {r[0] for r in bad.select("id").collect()}
    assert not v & q and v | q == {r[0] for r in usage.select("id").distinct().collect()}
    assert {r[0] for r in bad.select("reason").distinct().collect()} <= {"no_device", "no_usage_date", "negative_usage"}


def test_job_order_run_resumes(spark, small_dir, tmp_path):
    first = {r["job"]: r for r in tr.run_job_order_run(spark, small_dir, root=str(tmp_path)).collect()}
    second = {r["job"]: r for r in tr.run_job_order_run(spark, small_dir, root=str(tmp_path)).collect()}
    assert [first[j]["run_order"] for j in ("tenant_customer_sync", "m2m_device_sync", "mobility_device_sync")] == [1, 2, 3]
    assert all(first[j]["rows_copied"] > 0 for j in first)
    assert all(second[j]["rows_copied"] == 0 for j in second)


def test_fk_propagation_keys(spark, small_dir, tmp_path):
    out = tr.run_fk_insert_propagation(spark, small_dir, root=str(tmp_path))
    cust = TableStore(spark, str(tmp_path)).read("customers")
    keys = [r["customer_key"] for r in cust.collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))
    m = {r["id"]: r["customer_key"] for r in cust.collect()}
    for r in out.collect():
        assert r["customer_key"] == m.get(r["source_customer_id"])


def test_filter_builder(spark):
    from simfleet.functions.filters import condition
    df = spark.createDataFrame([(1, "a", None), (2, "b", 5), (3, "c", 6)], "id INT, s STRING, p INT")
    got = [r["id"] for r in df.where(condition({"p": "not Null"}, {"s": ["b", "z"], "id": 3})).collect()]
    assert sorted(got) == [2, 3]
    got = [r["id"] for r in df.where(condition({"p": "Null"})).collect()]
    assert got == [1]


def test_bucketed_merge_rewrites_only_touched_buckets(spark, tmp_path):
    from simfleet.sinks.store import TableStore
    store = TableStore(spark, str(tmp_path), buckets=8)
    base = spark.range(0, 2000).selectExpr("id", "id * 2 AS v")
    store.upsert("t", base, ["id"])
    first = dict(store._entries("t", store.current_version("t")))
    assert len(first) == 8
    store.upsert("t", spark.createDataFrame([(5, -1), (5000, 7)], "id BIGINT, v BIGINT"), ["id"])
    second = dict(store._entries("t", store.current_version("t")))
    unchanged = [b for b in first if first[b] == second.get(b)]
    assert 6 <= len(unchanged) < 8
    rows = {r["id"]: r["v"] for r in store.read("t").collect()}
    assert len(rows) == 2001 and rows[5] == -1 and rows[5000] == 7 and rows[6] == 12
    # a table first written whole stays whole when merged into later
    store.write("w", base)
    store.upsert("w", spark.createDataFrame([(1, 0)], "id BIGINT, v BIGINT"), ["id"])
    assert store.read("w").count() == 2000
