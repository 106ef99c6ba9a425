import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from simfleet.plans import bulk_change, named_lists, optimization, schemas
from simfleet.sources.tables import Tables

from .conftest import duck_rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_customer_sessions_match_sql(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    found = {r["customer_name"]: tuple(map(tuple, r["sessions"])) for r in optimization.run_customer_session_list(spark, d).collect()}
    assert found == dict(duck_rows(optimization.CUSTOMER_SESSION_LIST_SQL, d)[1])


def test_customer_sessions_are_ordered_as_numbers(spark, small_dir):
    queues = [(1, 10, 1, None), (2, 9, 1, None), (3, 9, 1, "2024-05-31"), (4, 9, 2, "2024-05-31"), (5, 100, 3, "2024-05-31"), (6, 8, 1, None), (7, 8, None, None)]
    t = Tables(spark, small_dir).with_frames(
        optimization_queue=spark.createDataFrame(queues, "id BIGINT, session_id BIGINT, customer_id BIGINT, d STRING")
        .withColumn("billing_period_end_date", F.col("d").cast("timestamp_ntz")),
        optimization_charge=spark.createDataFrame([(q,) for q in (1, 1, 2, 3, 4, 5, 7, 99)], "queue_id BIGINT"),
        tenant_customer=spark.createDataFrame([(1, "Same"), (2, "Same"), (3, None)], "id BIGINT, customer_name STRING"))
    found = {r["customer_name"]: [tuple(s) for s in r["sessions"]] for r in optimization.customer_sessions(t).collect()}
    assert found == {"Same": [("9", "2024-05-31"), ("9", None), ("10", None)], None: [("100", "2024-05-31")]}


def test_list_follows_stored_columns_and_clock_changes(spark, small_dir, tmp_path):
    stored = tmp_path / "columns.csv"
    stored.write_text("list,position,column,label\ntenant_changes,2,created_date,Made\ntenant_changes,1,id,Number\n")
    t = Tables(spark, small_dir)
    # Central time springs forward at 08:00 UTC, Berlin falls back at 01:00 UTC.
    times = {1: (1, "2024-03-10 07:59:59"), 2: (1, "2024-03-10 08:00:00"), 3: (3, "2024-10-27 00:30:00"), 4: (3, "2024-10-27 01:30:00"), 5: (9, "2024-03-10 02:30:00")}
    rows = t.device_change.where("id = 1").drop("id", "tenant_id", "created_date").crossJoin(
        spark.createDataFrame([(i, *v) for i, v in times.items()], "id BIGINT, tenant_id INT, t STRING")).withColumn("created_date", F.col("t").cast("timestamp_ntz"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = named_lists.named_list(t.with_frames(device_change=rows), "tenant_changes", stored, labelled=True)
        assert found.columns == ["Number", "Made"]
        assert dict(map(tuple, found.collect())) == {1: "03-10-2024 01:59:59", 2: "03-10-2024 03:00:00", 3: "10-27-2024 02:30:00",
                                                     4: "10-27-2024 02:30:00", 5: "03-10-2024 02:30:00"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    with pytest.raises(ValueError, match="nothing"):
        named_lists.named_list(t, "nothing")


def test_edit_reaches_only_schemas_behind_the_merged_rows(spark, tmp_path):
    folder = str(tmp_path / "customers")
    rows = [(1, "a", None, True, "t1"), (2, "a", None, True, "t2"), (2, "a", "x", True, "t1"), (3, "b", "x", True, "t3"), (4, "b", "x", True, "t3"),
            (5, None, None, True, "t2"), (6, None, None, True, "t4"), (7, "a", None, False, "t3")]
    spark.createDataFrame(rows, "id INT, customer_name STRING, rev_customer_id STRING, is_active BOOLEAN, schema_tag STRING") \
        .write.partitionBy("schema_tag").parquet(folder)

    def files():
        return {tag: sorted(os.listdir(f"{folder}/schema_tag={tag}")) for tag in ("t1", "t2", "t3", "t4")}

    def edit():
        edited = schemas.edit_merged_rows(spark, folder, schemas.MERGED_BY, F.col("is_active"), {"is_active": F.lit(False)})
        return sorted(map(tuple, edited.collect()))

    before = files()
    assert edit() == [("t1", 1), ("t2", 2), ("t2", 5), ("t4", 6)]
    after = files()
    assert after["t3"] == before["t3"] and all(after[t] != before[t] for t in ("t1", "t2", "t4"))
    active = {(r["schema_tag"], r["id"]) for r in spark.read.parquet(folder).where("is_active").collect()}
    assert active == {("t1", 2), ("t3", 3), ("t3", 4)}
    assert edit() == [] and files() == after


def test_json_bodies_are_read_strictly(spark):
    bodies = {'{"a":1}': True, ' {"a": 1, "a": 2} ': True, "[1, 2]": True, "3": True, "null": True, '{"a":1} tail': False, '{"a":1}}': False,
              '{"a":1}]': False, "1, 2": False, "1] [2": False, '1} {"a":2': False, '{"a":': False, "{'a':1}": False, "": False, "  ": False, None: False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body STRING").withColumn("valid", bulk_change.is_json(F.col("body")))
    assert {r["body"]: r["valid"] for r in rows.collect()} == bodies
