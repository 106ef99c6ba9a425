import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from simfleet.plans import change_feed as cf
from simfleet.plans import inventory as inv
from simfleet.sinks.store import TableStore
from simfleet.streaming import change_feed as scf
from simfleet.streaming import inventory as sinv
from simfleet.streaming import usage as sus

from .conftest import assert_same, spark_rows


def split_table(src_dir, name, out_dir, order, parts):
    """Write the table as ``parts`` files in ``order`` so a stream sees them arrive in turn."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[(c, "ascending") for c in order]))
    os.makedirs(out_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        path = os.path.join(out_dir, f"{name}-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def test_change_feed_stream_matches_batch_with_restart_and_replay(spark, odd_dir, tmp_path):
    staged = tmp_path / "staged"
    files = split_table(odd_dir, "cdc_lines", str(staged), ["object_key", "line_no"], 6)
    live = tmp_path / "live"
    live.mkdir()
    root = str(tmp_path / "state")
    for f in files[:3]:
        shutil.copy(f, live)
    scf.run_change_feed_stream_apply(spark, odd_dir, root=root, source_folder=str(live), max_files=1)
    for f in files[3:]:
        shutil.copy(f, live)
    # an object delivered a second time after it was applied
    shutil.copy(files[1], live / "cdc_lines-replay.parquet")
    out = scf.run_change_feed_stream_apply(spark, odd_dir, root=root, source_folder=str(live), max_files=2)
    batch = cf.final_copy(cf.feed_state(spark.read.parquet(os.path.join(odd_dir, "cdc_lines.parquet"))))
    s_cols, s_rows = spark_rows(out)
    b_cols, b_rows = spark_rows(batch)
    assert s_cols == b_cols and sorted(s_rows, key=repr) == sorted(b_rows, key=repr)


def test_change_feed_apply_matches_sequential_replay(spark, odd_dir):
    parsed = cf.run_change_feed_parse(spark, odd_dir).collect()
    state = {}
    for r in sorted(parsed, key=lambda r: (r["object_key"], r["line_no"])):
        k = (r["index_name"], r["id"])
        row = tuple(r[c] for c in cf.COPY_COLUMNS)
        if r["op"] == "I":
            state[k] = row
        elif r["op"] == "U" and k in state:
            state[k] = row
        elif r["op"] == "D":
            state.pop(k, None)
    got = {(r["index_name"], r["id"]): tuple(r[c] for c in cf.COPY_COLUMNS)
           for r in cf.run_change_feed_apply(spark, odd_dir).collect()}
    assert got == state


USAGE_DAILY_SQL = """
WITH u AS (
  SELECT DISTINCT id, CASE WHEN m2m_device_id IS NOT NULL THEN 'm2m' ELSE 'mobility' END AS family,
         COALESCE(m2m_device_id, mobility_device_id) AS device_id, data_usage, usage_date FROM device_usage
  WHERE COALESCE(m2m_device_id, mobility_device_id) IS NOT NULL AND usage_date IS NOT NULL
)
SELECT family, device_id, CAST(usage_date AS DATE) AS day, CAST(SUM(COALESCE(data_usage, 0)) AS BIGINT)
       AS data_usage_bytes, COUNT(*) AS records
FROM u GROUP BY 1, 2, 3
"""


def test_usage_window_stream(spark, small_dir, tmp_path):
    split_table(small_dir, "device_usage", str(tmp_path / "u"), ["created_date", "id"], 4)
    out = sus.run_usage_window_stream(spark, small_dir, root=str(tmp_path / "s"), source_folder=str(tmp_path / "u"))
    assert_same(out.select("family", "device_id", "day", "data_usage_bytes", "records"), USAGE_DAILY_SQL, small_dir)


def test_usage_alerts_stream_matches_brute_force(spark, small_dir, tmp_path):
    split_table(small_dir, "device_usage", str(tmp_path / "u"), ["created_date", "id"], 3)
    threshold = 50_000_000
    out = sus.run_usage_rule_alerts_stream(spark, small_dir, root=str(tmp_path / "s"), threshold=threshold,
                                           source_folder=str(tmp_path / "u"))
    rows = {r["id"]: r for r in spark.read.parquet(os.path.join(small_dir, "device_usage.parquet")).collect()}
    groups = {}
    for r in rows.values():
        if r["usage_date"] is None or (r["m2m_device_id"] is None and r["mobility_device_id"] is None):
            continue
        fam = "m2m" if r["m2m_device_id"] is not None else "mobility"
        dev = r["m2m_device_id"] if fam == "m2m" else r["mobility_device_id"]
        groups.setdefault((fam, dev, r["usage_date"].year, r["usage_date"].month), []).append(r)
    want = {}
    for k, rs in groups.items():
        run, crossed = 0, None
        for r in sorted(rs, key=lambda r: (r["usage_date"], r["id"])):
            run += r["data_usage"] or 0
            if crossed is None and run > threshold:
                crossed = r["usage_date"]
        if run > threshold:
            want[k] = (crossed, run)
    got = {(r["family"], r["device_id"], r["bill_year"], r["bill_month"]): (r["crossed_at"], r["total_bytes"])
           for r in out.collect()}
    assert got == want and want


def test_derived_inventory_stream_matches_build(spark, small_dir, tmp_path):
    out = sinv.run_derived_inventory_stream(spark, small_dir, root=str(tmp_path / "inv"))
    assert_same(out, inv.SIM_INVENTORY_BUILD_SQL, small_dir)


def test_derived_inventory_follows_customer_and_plan_changes(spark, small_dir, tmp_path):
    import pyarrow as pa
    data = tmp_path / "data"
    data.mkdir()
    for f in os.listdir(small_dir):
        shutil.copyfile(os.path.join(small_dir, f), data / f)
    root = str(tmp_path / "inv")
    sinv.run_derived_inventory_stream(spark, str(data), root=root)
    cust = pq.read_table(data / "tenant_customer.parquet")
    plans = pq.read_table(data / "rate_plan.parquet")
    inv_rows = sinv.run_derived_inventory_stream(spark, str(data), root=root).collect()
    some = next(r for r in inv_rows if r["customer_id"] is not None)
    plan_code_row = next(r for r in inv_rows if r["rate_plan_code"] is not None)
    # a customer renamed and a plan recoded, made up for the test
    names = [("Renamed Customer" if i == some["customer_id"] else n)
             for i, n in zip(cust.column("id").to_pylist(), cust.column("customer_name").to_pylist())]
    cust = cust.set_column(cust.schema.get_field_index("customer_name"), "customer_name", pa.array(names))
    codes = [("NEW-CODE" if c == plan_code_row["rate_plan_code"] else c) for c in plans.column("rate_plan_code").to_pylist()]
    plans = plans.set_column(plans.schema.get_field_index("rate_plan_code"), "rate_plan_code", pa.array(codes))
    pq.write_table(cust, data / "tenant_customer.parquet")
    pq.write_table(plans, data / "rate_plan.parquet")
    ids = pa.array([some["customer_id"]])
    pq.write_table(cust.filter(pa.compute.is_in(cust.column("id"), ids)), data / "tenant_customer-update1.parquet")
    changed_plan = [i for i, c in zip(plans.column("id").to_pylist(), codes) if c == "NEW-CODE"]
    pq.write_table(plans.filter(pa.compute.is_in(plans.column("id"), pa.array(changed_plan))),
                   data / "rate_plan-update1.parquet")
    out = sinv.run_derived_inventory_stream(spark, str(data), root=root)
    got = {(r["family"], r["device_id"]): r for r in out.collect()}
    assert got[(some["family"], some["device_id"])]["customer_name"] == "Renamed Customer"
    assert got[(plan_code_row["family"], plan_code_row["device_id"])]["rate_plan_code"] == "NEW-CODE"
    assert len(got) == len(inv_rows)


def test_incremental_copy_stream_keeps_newest(spark, odd_dir, tmp_path):
    from simfleet.streaming import copy as scopy
    import pyarrow as pa
    data = tmp_path / "data"
    data.mkdir()
    shutil.copyfile(os.path.join(odd_dir, "m2m_device.parquet"), data / "m2m_device.parquet")
    root = str(tmp_path / "copy")
    first = scopy.run_incremental_copy_stream(spark, str(data), root=root)
    n = first.count()
    table = pq.read_table(data / "m2m_device.parquet")
    row = table.slice(0, 1)
    # an older version of one row arrives late, made up for the test
    old = row.set_column(row.schema.get_field_index("iccid"), "iccid", pa.array(["OLDER"]))
    old = old.set_column(old.schema.get_field_index("modified_date"), "modified_date",
                         pa.array([None], type=row.schema.field("modified_date").type))
    old = old.set_column(old.schema.get_field_index("created_date"), "created_date",
                         pa.array([dt_min()], type=row.schema.field("created_date").type))
    pq.write_table(old, data / "m2m_device-late.parquet")
    out = scopy.run_incremental_copy_stream(spark, str(data), root=root)
    assert out.count() == n
    key = row.column("id")[0].as_py()
    assert out.where(f"id = {key}").collect()[0]["iccid"] != "OLDER"


def dt_min():
    import datetime as dt
    return dt.datetime(1990, 1, 1)


def test_usage_stream_reads_folders_in_any_order_without_loss(spark, small_dir, tmp_path):
    table = pq.read_table(os.path.join(small_dir, "device_usage.parquet"))
    folder = tmp_path / "data" / "device_usage.parquet"
    folder.mkdir(parents=True)
    step = table.num_rows // 5 + 1
    for part in (3, 0, 4, 2, 1):
        pq.write_table(table.slice(part * step, step), folder / f"part-{part}.parquet")
    split = sus.run_usage_window_stream(spark, str(tmp_path / "data"), root=str(tmp_path / "a"), max_files=2)
    whole = sus.run_usage_window_stream(spark, small_dir, root=str(tmp_path / "b"))
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, whole.collect()))


def test_alerts_with_late_and_repeated_records_and_a_batch_run_twice(spark, tmp_path):
    import datetime as dt

    def batch(*rows):
        return spark.createDataFrame([(i, 1, None, n, dt.datetime(2024, 5, d, h)) for i, d, h, n in rows],
                                     "id BIGINT, m2m_device_id BIGINT, mobility_device_id BIGINT, data_usage BIGINT, usage_date TIMESTAMP_NTZ")

    batches = [batch((1, 10, 1, 60), (2, 20, 1, 30)), batch((3, 20, 2, 30), (1, 10, 1, 60), (4, 21, 0, None)), batch((5, 9, 5, 35), (2, 20, 1, 30), (6, 10, 0, 4))]
    root, found = str(tmp_path), []
    for name, schema in (("landed", sus.LANDED), ("sums", sus.SUMS), ("alerts", sus.ALERTS)):
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}")
    for number, rows in enumerate(batches):
        for _ in range(2):  # as after a failure
            sus.add_alerts(spark, root, rows, number, 95)
        alerts = spark.read.schema(sus.ALERTS).parquet(f"{root}/alerts").where(f"batch = {number}").distinct().collect()
        found.append([(a["crossed_at"].day, a["crossed_at"].hour, a["total_bytes"]) for a in alerts])
    assert found == [[], [(20, 2, 120)], [(10, 1, 159)]]
    assert sorted(map(tuple, sus.daily_sums(spark, root).select("data_usage_bytes", "records").collect())) == [(0, 1), (35, 1), (60, 2), (64, 2)]


def test_stream_reads_only_its_own_table(spark, small_dir, tmp_path):
    from simfleet.streaming.sources import run_until_caught_up, stream_table
    seen = []
    query = stream_table(spark, small_dir, "mobility_device").writeStream.foreachBatch(lambda df, _: seen.append(df.count())) \
        .option("checkpointLocation", str(tmp_path)).trigger(availableNow=True).start()
    run_until_caught_up(query)
    assert sum(seen) == spark.read.parquet(os.path.join(small_dir, "mobility_device.parquet")).count()


def test_alerts_are_looked_for_once_in_a_run(spark, small_dir, tmp_path):
    split_table(small_dir, "device_usage", str(tmp_path / "u"), ["created_date", "id"], 3)
    root = str(tmp_path / "s")
    sus.run_usage_rule_alerts_stream(spark, small_dir, root=root, source_folder=str(tmp_path / "u"))
    assert spark.read.schema(sus.LANDED).parquet(f"{root}/landed").select("batch").distinct().count() == 1


def test_inventory_is_merged_once_in_a_run(spark, small_dir, tmp_path):
    data, root = tmp_path / "data", str(tmp_path / "s")
    shutil.copytree(small_dir, data, copy_function=shutil.copyfile)
    data.chmod(0o755)
    (data / "m2m_device.parquet").unlink()
    split_table(small_dir, "m2m_device", str(data / "m2m_device.parquet"), ["id"], 3)
    assert_same(sinv.run_derived_inventory_stream(spark, str(data), root=root), inv.SIM_INVENTORY_BUILD_SQL, small_dir)
    assert TableStore(spark, root).current_version("sim_inventory") == 1


def test_copy_is_merged_once_in_a_run(spark, small_dir, tmp_path):
    from simfleet.streaming import copy as scopy
    root = str(tmp_path / "s")
    split_table(small_dir, "m2m_device", str(tmp_path / "data" / "m2m_device.parquet"), ["id"], 3)
    assert_same(scopy.run_incremental_copy_stream(spark, str(tmp_path / "data"), root=root), scopy.INCREMENTAL_COPY_STREAM_SQL, small_dir)
    assert TableStore(spark, root).current_version("m2m_device") == 1


def test_change_feed_is_merged_once_in_a_run(spark, odd_dir, tmp_path):
    split_table(odd_dir, "cdc_lines", str(tmp_path / "c"), ["object_key", "line_no"], 3)
    root = str(tmp_path / "s")
    scf.run_change_feed_stream_apply(spark, odd_dir, root=root, source_folder=str(tmp_path / "c"))
    assert TableStore(spark, root).current_version("feed_state") == 1
