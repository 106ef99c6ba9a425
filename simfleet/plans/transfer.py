"""Data movement between stores: full and incremental copies with high-water
marks, the reverse sync into a legacy-typed copy, config-mapped fan-out to
several targets, parent/child transfers with keys assigned by the target,
ordered copy jobs, multi-schema reads, predicate updates, and usage landing.

Targets are versioned tables (``sinks.store.TableStore``): a run writes a new
version and commits it last, and job marks are saved only after the commit,
so a stop at any point followed by a rerun gives the same target with no
duplicate keys. Keyed merges de-duplicate by key, so replays are harmless.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.filters import condition, past_mark
from ..functions.marks import id_and_time, parse_mark
from ..functions.periods import parse_ts, ts_ntz
from ..operators.devices import devices, device_of, family_of
from ..operators.numbering import row_number_within
from ..sinks.store import DEFAULT_BUCKETS, JobState, TableStore
from ..sources.tables import Tables


def _store(spark: SparkSession, root: str | None, job: str) -> tuple[TableStore, JobState, str]:
    from ..session import work_dir
    root = root or work_dir(spark, job)
    return TableStore(spark, root, buckets=DEFAULT_BUCKETS), JobState(spark, root), root


def change_time(df: DataFrame) -> F.Column:
    """When a row last changed: ``coalesce(modified_date, created_date)``."""
    return F.coalesce(F.col("modified_date"), F.col("created_date"))


def _mark_of(df: DataFrame, key: str = "id") -> dict:
    row = df.agg(F.max(key).alias("id"), F.max(change_time(df)).alias("t")).collect()[0]
    return {"id": row["id"], "time": row["t"].isoformat(sep=" ") if row["t"] is not None else None}


# ------------------------------------------------------------------ full_table_copy

def full_copy(spark: SparkSession, source: DataFrame, table: str, store: TableStore, state: JobState,
              job: str) -> DataFrame:
    """First copy of a whole table, its initial mark, and the job state set after the write."""
    store.write(table, source)
    written = store.read(table)
    mark = _mark_of(written)
    state.save(job, {"status": "done", "mark": mark, "rows": written.count()})
    return written


def run_full_table_copy(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    store, state, _ = _store(spark, root, "full_table_copy")
    return full_copy(spark, Tables(spark, data_dir).tenant_customer, "tenant_customer", store, state,
                     "tenant_customer_copy")


FULL_TABLE_COPY_SQL = "SELECT * FROM tenant_customer"


# ---------------------------------------------------------- incremental copies

def incremental_copy(spark: SparkSession, source: DataFrame, table: str, store: TableStore, state: JobState,
                     job: str, rule: str, mark_id=None, mark_time=None) -> tuple[DataFrame, dict]:
    """Upsert rows past the mark into ``table`` by id; advance the mark after the commit.

    The mark comes from the saved job state when present, else from the
    arguments. A state saved as text may hold a number, a time or a list of both.
    Returns the target and the job state after the run.
    """
    saved = state.load(job).get("mark")
    if isinstance(saved, str):
        mark_id, mark_time = id_and_time(parse_mark(saved))
    elif saved:
        mark_id, mark_time = saved.get("id"), saved.get("time")
    t = parse_ts(mark_time) if isinstance(mark_time, str) else mark_time
    pred = past_mark([(F.col("id"), None if mark_id is None else F.lit(mark_id)),
                      (change_time(source), None if t is None else ts_ntz(t))], rule)
    selected = source.where(pred)
    new = _mark_of(selected)
    if new["id"] is None:
        mark = {"id": mark_id, "time": t.isoformat(sep=" ") if t else None}
    else:
        store.upsert(table, selected, ["id"])
        # An edit to an old row must not move the mark back.
        old = {"id": mark_id, "time": t.isoformat(sep=" ") if t else None}
        mark = {k: max((v for v in (old[k], new[k]) if v is not None), default=None) for k in old}
    after = {"status": "done", "mark": mark, "rule": rule}
    state.save(job, after)
    return store.read(table, source.schema), after


def run_incremental_copy_or_mark(spark: SparkSession, data_dir: str, root: str | None = None,
                                 mark_id: int | None = 0, mark_time: str | None = None) -> DataFrame:
    store, state, _ = _store(spark, root, "incremental_copy_or_mark")
    target, _ = incremental_copy(spark, Tables(spark, data_dir).m2m_device, "m2m_device", store, state,
                                 "m2m_device_or", "or", mark_id, mark_time)
    return target


def run_incremental_copy_and_mark(spark: SparkSession, data_dir: str, root: str | None = None,
                                  mark_id: int | None = 0, mark_time: str | None = "2024-01-01 00:00:00") -> DataFrame:
    store, state, _ = _store(spark, root, "incremental_copy_and_mark")
    target, _ = incremental_copy(spark, Tables(spark, data_dir).m2m_device, "m2m_device", store, state,
                                 "m2m_device_and", "and", mark_id, mark_time)
    return target


INCREMENTAL_COPY_OR_MARK_SQL = "SELECT * FROM m2m_device WHERE id > 0"

INCREMENTAL_COPY_AND_MARK_SQL = """
SELECT * FROM m2m_device
WHERE id > 0 AND COALESCE(modified_date, created_date) > TIMESTAMP '2024-01-01 00:00:00'
"""


# -------------------------------------------------------------- reverse_sync_merge

LEGACY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def to_legacy(df: DataFrame, bool_cols: Sequence[str], time_cols: Sequence[str]) -> DataFrame:
    """Legacy typing: booleans as 0/1 integers, times as millisecond text (truncated)."""
    out = df
    for c in bool_cols:
        out = out.withColumn(c, F.col(c).cast("int"))
    for c in time_cols:
        # Formatting the naive time directly keeps the wall clock; the pattern's
        # three fraction digits cut (not round) to milliseconds.
        out = out.withColumn(c, F.date_format(F.col(c), LEGACY_TIME_FORMAT))
    return out


def reverse_sync(spark: SparkSession, customers: DataFrame, store: TableStore, state: JobState,
                 mark: str = "2024-06-01 00:00:00") -> DataFrame:
    """Merge customers edited after the saved mark, at first ``mark``, into the legacy copy by id."""
    mark = state.load("legacy_customer_sync").get("mark", mark)

    def legacy(df: DataFrame) -> DataFrame:
        return to_legacy(df, ["is_active"], ["created_date", "modified_date"])

    if not store.exists("legacy_customer"):
        store.write("legacy_customer", legacy(customers.where(F.col("modified_date").isNull())))
    edited = customers.where(F.col("modified_date") > ts_ntz(mark))
    store.upsert("legacy_customer", legacy(edited), ["id"])
    newest = edited.agg(F.max("modified_date")).collect()[0][0]
    state.save("legacy_customer_sync", {"mark": (newest or parse_ts(mark)).isoformat(sep=" ")})
    return store.read("legacy_customer")


def run_reverse_sync_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    store, state, _ = _store(spark, root, "reverse_sync_merge")
    return reverse_sync(spark, Tables(spark, data_dir).tenant_customer, store, state)


REVERSE_SYNC_MERGE_SQL = """
SELECT id, tenant_id, customer_name, rev_customer_id, customer_bill_period_end_day, customer_bill_period_end_hour,
       time_zone, CAST(is_active AS INTEGER) AS is_active,
       strftime(date_trunc('millisecond', created_date), '%Y-%m-%d %H:%M:%S.%g') AS created_date,
       strftime(date_trunc('millisecond', modified_date), '%Y-%m-%d %H:%M:%S.%g') AS modified_date
FROM tenant_customer WHERE modified_date IS NULL OR modified_date > TIMESTAMP '2024-06-01 00:00:00'
"""


# ----------------------------------------------------------- mapped_table_transfer

# Which targets each source table feeds, and how source columns map to target columns.
TABLE_MAP = {"m2m_device": ["sim_identity", "sim_plan"]}
COLUMN_MAP = {
    "sim_identity": {"id": "device_id", "iccid": "iccid"},
    "sim_plan": {"id": "device_id", "customer_id": "customer_id", "customer_rate_plan_id": "plan_id"},
}


def mapped_frames(source: DataFrame, targets: Sequence[str], column_map: Mapping[str, Mapping[str, str]]) \
        -> dict[str, DataFrame]:
    """One frame per target: the source columns renamed by the target's column map."""
    return {t: source.select(*[F.col(s).alias(d) for s, d in column_map[t].items()]) for t in targets}


def run_mapped_table_transfer(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write each mapped target as its own table; return their union tagged by target."""
    store, _, _ = _store(spark, root, "mapped_table_transfer")
    source = Tables(spark, data_dir).m2m_device
    frames = mapped_frames(source, TABLE_MAP["m2m_device"], COLUMN_MAP)
    out_cols = {"device_id": "bigint", "iccid": "string", "customer_id": "bigint", "plan_id": "int"}
    parts = []
    for target, frame in frames.items():
        store.write(target, frame)
        written = store.read(target)
        parts.append(written.select(F.lit(target).alias("target"),
                                    *[(F.col(c) if c in written.columns else F.lit(None)).cast(t).alias(c)
                                      for c, t in out_cols.items()]))
    return parts[0].unionByName(parts[1])


MAPPED_TABLE_TRANSFER_SQL = """
SELECT 'sim_identity' AS target, id AS device_id, iccid, CAST(NULL AS BIGINT) AS customer_id,
       CAST(NULL AS INTEGER) AS plan_id FROM m2m_device
UNION ALL
SELECT 'sim_plan', id, NULL, customer_id, customer_rate_plan_id FROM m2m_device
"""


# ------------------------------------------------------ keys assigned by the target

def assign_keys(parents: DataFrame, natural_key: str, start: int = 0, key: str = "new_id") -> DataFrame:
    """Give parents consecutive keys ``start+1, start+2, ...`` in ``natural_key`` order.

    The numbering is exact and spread over tasks (no single global window).
    """
    return row_number_within(parents, [], [natural_key], key).withColumn(key, F.col(key) + F.lit(start))


def key_map(parents: DataFrame, natural_key: str, start: int = 0) -> DataFrame:
    return assign_keys(parents.select(natural_key), natural_key, start).select(
        F.col(natural_key).alias("old_id"), "new_id")


def dependent_transfer(t: Tables, tenant: int = 1) -> tuple[DataFrame, DataFrame]:
    """``(customers with new ids, devices with the new customer id)`` for one tenant."""
    main = t.tenant_customer.where(F.col("tenant_id") == tenant)
    ids = key_map(main, "id")
    customers = main.join(ids.withColumnRenamed("old_id", "id"), "id", "inner")
    dev = devices(t.m2m_device, t.mobility_device, ["customer_id"]).where(F.col("customer_id").isNotNull())
    moved = dev.join(ids, dev["customer_id"] == ids["old_id"], "inner").select(
        "family", "device_id", F.col("customer_id").alias("old_customer_id"), F.col("new_id").alias("new_customer_id"))
    return customers, moved


def run_dependent_table_transfer(spark: SparkSession, data_dir: str, root: str | None = None,
                                 tenant: int = 1) -> DataFrame:
    """Write the tenant's customers with new ids, then their devices carrying those ids."""
    store, _, _ = _store(spark, root, "dependent_table_transfer")
    customers, moved = dependent_transfer(Tables(spark, data_dir), tenant)
    store.write("customers", customers)
    store.write("devices", moved)
    return store.read("devices")


DEPENDENT_TABLE_TRANSFER_SQL = """
WITH m AS (SELECT id, row_number() OVER (ORDER BY id) AS new_id FROM tenant_customer WHERE tenant_id = 1),
d AS (SELECT 'm2m' AS family, id AS device_id, customer_id FROM m2m_device
      UNION ALL SELECT 'mobility', id, customer_id FROM mobility_device)
SELECT d.family, d.device_id, d.customer_id AS old_customer_id, m.new_id AS new_customer_id
FROM d JOIN m ON m.id = d.customer_id
"""


def run_fk_insert_propagation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Insert customers into a target that assigns keys after its current largest key, then
    insert m2m devices whose customer reference is rewritten to the assigned key.

    The target already holds a first batch (the customers of the lowest tenant);
    the remaining customers get keys after it. Returns the inserted devices.
    """
    store, _, _ = _store(spark, root, "fk_insert_propagation")
    t = Tables(spark, data_dir)
    customers = t.tenant_customer
    first_tenant = customers.agg(F.min("tenant_id")).collect()[0][0]
    first = customers.where(F.col("tenant_id") == first_tenant)
    store.write("customers", assign_keys(first, "id", 0, "customer_key"))
    existing = store.read("customers")
    top = existing.agg(F.max("customer_key")).collect()[0][0] or 0
    rest = customers.join(existing.select("id"), "id", "left_anti")
    store.upsert("customers", assign_keys(rest, "id", top, "customer_key"), ["id"])
    keys = store.read("customers").select(F.col("id").alias("customer_id"), "customer_key")
    children = t.m2m_device.select(F.col("id").alias("device_id"), "iccid", "customer_id") \
        .join(keys, "customer_id", "left") \
        .select("device_id", "iccid", F.col("customer_id").alias("source_customer_id"), "customer_key")
    store.write("devices", children)
    return store.read("devices")


# -------------------------------------------------------------------- job_order_run

# Scheduled copy jobs in their run order: (order, job name, source table).
SCHEDULED_JOBS = [(1, "tenant_customer_sync", "tenant_customer"), (2, "m2m_device_sync", "m2m_device"),
                  (3, "mobility_device_sync", "mobility_device")]


def run_job_order_run(spark: SparkSession, data_dir: str, root: str | None = None,
                      jobs: Sequence[tuple[int, str, str]] = SCHEDULED_JOBS) -> DataFrame:
    """Run the scheduled copy jobs in order, each resuming from its own saved mark.

    Each job is an OR-mark incremental copy keyed by id. Returns one row per
    job with the rows copied in this run and the mark it saved.
    """
    store, state, _ = _store(spark, root, "job_order_run")
    t = Tables(spark, data_dir)
    results = []
    for order, job, table in sorted(jobs):
        before = state.load(job).get("mark") or {"id": 0, "time": None}
        source = t[table]
        pending = source.where(past_mark(
            [(F.col("id"), F.lit(before["id"]) if before["id"] is not None else None),
             (change_time(source), ts_ntz(before["time"]) if before["time"] else None)], "or")).count()
        _, after = incremental_copy(spark, source, table, store, state, job, "or", before["id"], before["time"])
        results.append((order, job, table, pending, after["mark"]["id"],
                        parse_ts(after["mark"]["time"]) if after["mark"]["time"] else None, after["status"]))
    return spark.createDataFrame(results, "run_order INT, job STRING, source_table STRING, rows_copied BIGINT, "
                                          "mark_id BIGINT, mark_time TIMESTAMP_NTZ, status STRING")


# ---------------------------------------------------------- multi_schema_union_merge

def merge_schema_duplicates(df: DataFrame, id_col: str = "id", tag_col: str = "schema_tag") -> DataFrame:
    """Merge rows equal apart from id and tag: ids ascending and distinct tags ascending, joined by '-'."""
    rest = [c for c in df.columns if c not in (id_col, tag_col)]
    return df.groupBy(*rest).agg(
        F.concat_ws("-", F.transform(F.array_sort(F.collect_list(id_col)), lambda x: x.cast("string"))).alias("ids"),
        F.concat_ws("-", F.array_sort(F.collect_set(tag_col))).alias("schema_tags"))


def multi_schema_customers(t: Tables) -> DataFrame:
    """The customer query over every tenant schema (one per tenant id), merged across schemas."""
    rows = t.tenant_customer.select("id", F.concat(F.lit("tenant_"), F.col("tenant_id").cast("string"))
                                    .alias("schema_tag"), "customer_name", "rev_customer_id", "is_active")
    return merge_schema_duplicates(rows)


def run_multi_schema_union_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_schema_customers(Tables(spark, data_dir))


MULTI_SCHEMA_UNION_MERGE_SQL = """
SELECT customer_name, rev_customer_id, is_active,
       string_agg(CAST(id AS VARCHAR), '-' ORDER BY id) AS ids,
       array_to_string(list_sort(list_distinct(list('tenant_' || tenant_id))), '-') AS schema_tags
FROM tenant_customer GROUP BY customer_name, rev_customer_id, is_active
"""


# ------------------------------------------------------------------ predicate_update

DEFAULT_RULE = {"in_lists": {"service_provider_id": [5, 6]},
                "any_of": {"sim_status": "Retired", "customer_id": "Null"}}


def predicate_update(df: DataFrame, set_values: Mapping[str, object], all_of=None, any_of=None, in_lists=None,
                     stamp: dt.datetime | None = None) -> DataFrame:
    """Rows meeting the rule get ``set_values`` (and ``modified_date`` = ``stamp`` when they change)."""
    hit = condition(all_of, any_of, in_lists)
    out = df.withColumn("_hit", hit)
    changed = F.lit(False)
    for col, value in set_values.items():
        changed = changed | (F.col("_hit") & ~F.col(col).eqNullSafe(F.lit(value)))
    out = out.withColumn("_changed", changed)
    for col, value in set_values.items():
        out = out.withColumn(col, F.when(F.col("_hit"), F.lit(value)).otherwise(F.col(col)))
    if stamp is not None and "modified_date" in df.columns:
        out = out.withColumn("modified_date", F.when(F.col("_changed"), ts_ntz(stamp)).otherwise(F.col("modified_date")))
    return out.drop("_hit")


def run_predicate_update(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Deactivate the m2m devices meeting the rule, write the new table version, report changes."""
    store, _, _ = _store(spark, root, "predicate_update")
    src = Tables(spark, data_dir).m2m_device
    updated = predicate_update(src, {"is_active": False}, **DEFAULT_RULE, stamp=dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None))
    store.write("m2m_device", updated.drop("_changed"))
    return updated.select("id", "is_active", F.col("_changed").alias("changed"))


PREDICATE_UPDATE_SQL = """
SELECT id, CASE WHEN rule THEN false ELSE is_active END AS is_active,
       rule AND is_active IS DISTINCT FROM false AS changed
FROM (SELECT *, COALESCE(service_provider_id IN (5, 6) AND (sim_status = 'Retired' OR customer_id IS NULL), false)
               AS rule FROM m2m_device)
"""


# --------------------------------------------------------------- usage landing jobs

def run_usage_upsert_dedup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge usage records into a table keyed by id; re-delivered copies collapse to one row."""
    store, _, _ = _store(spark, root, "usage_upsert_dedup")
    usage = Tables(spark, data_dir).device_usage
    store.upsert("device_usage", usage, ["id"])
    return store.read("device_usage")


USAGE_UPSERT_DEDUP_SQL = "SELECT DISTINCT * FROM device_usage"


def checked_usage(usage: DataFrame) -> DataFrame:
    """Usage records once per id with ``reason`` (null when valid, else why it is quarantined)."""
    has_device = F.col("m2m_device_id").isNotNull() | F.col("mobility_device_id").isNotNull()
    reason = (F.when(~has_device, "no_device").when(F.col("usage_date").isNull(), "no_usage_date")
              .when(F.col("data_usage") < 0, "negative_usage"))
    return usage.dropDuplicates(["id"]).withColumn("reason", reason)


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    return checked.where(F.col("reason").isNull()).drop("reason"), checked.where(F.col("reason").isNotNull())


def usage_validation(usage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``: valid records once per id; the rest with a reason."""
    return split_checked(checked_usage(usage))


def run_usage_ingest_validate(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land valid usage by id and quarantine the rest; replays change neither table."""
    store, _, _ = _store(spark, root, "usage_ingest_validate")
    usage = Tables(spark, data_dir).device_usage
    # Both outputs come from one de-duplicated pass, kept (memory, then disk) for the second write;
    # a lost block is recomputed from the source.
    checked = checked_usage(usage).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid, bad = split_checked(checked)
        store.upsert("usage_quarantine", bad, ["id"])
        store.upsert("device_usage", valid, ["id"])
    finally:
        checked.unpersist()
    return store.read("device_usage")



USAGE_INGEST_VALIDATE_SQL = """
SELECT DISTINCT * FROM device_usage
WHERE usage_date IS NOT NULL AND (m2m_device_id IS NOT NULL OR mobility_device_id IS NOT NULL)
  AND (data_usage IS NULL OR data_usage >= 0)
"""


def daily_totals(usage: DataFrame) -> DataFrame:
    rows = usage.where(F.col("usage_date").isNotNull()).dropDuplicates(["id"])
    dev = F.when(F.col("m2m_device_id").isNotNull() | F.col("mobility_device_id").isNotNull(),
                 F.struct(family_of(F.col("m2m_device_id"), F.col("mobility_device_id")).alias("f"),
                          device_of(F.col("m2m_device_id"), F.col("mobility_device_id")).alias("d")))
    return rows.groupBy(F.to_date("usage_date").alias("day")).agg(
        F.sum(F.coalesce("data_usage", F.lit(0))).cast("bigint").alias("data_usage_bytes"),
        F.count(F.lit(1)).alias("records"), F.count_distinct(dev).alias("devices"))


def incremental_daily(usage: DataFrame, mark: str) -> tuple[DataFrame, list]:
    """Totals of the days touched by records that arrived after ``mark``, and those days.

    Touched days are a calendar-bounded set; their range narrows the scan of
    all records, and only those days are recomputed.
    """
    arrived = usage.where((F.col("created_date") > ts_ntz(mark)) & F.col("usage_date").isNotNull())
    days = [r[0] for r in arrived.select(F.to_date("usage_date")).distinct().collect()]
    if not days:
        return daily_totals(usage.limit(0)), []
    lo, hi = min(days), max(days) + dt.timedelta(days=1)
    scan = usage.where((F.col("usage_date") >= ts_ntz(lo)) & (F.col("usage_date") < ts_ntz(hi)))
    totals = daily_totals(scan).where(F.col("day").isin(days))
    return totals, days


def run_usage_incremental_daily(spark: SparkSession, data_dir: str, root: str | None = None,
                                mark: str = "2024-12-01 00:00:00") -> DataFrame:
    """Recompute the touched days, overwrite only their partitions, and advance the mark."""
    store, state, root = _store(spark, root, "usage_incremental_daily")
    usage = Tables(spark, data_dir).device_usage
    saved = state.load("usage_daily").get("mark")
    totals, days = incremental_daily(usage, saved or mark)
    path = os.path.join(root, "daily_usage")
    (totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))
    newest = usage.agg(F.max("created_date")).collect()[0][0]
    state.save("usage_daily", {"mark": (newest or parse_ts(mark)).isoformat(sep=" "), "days": [str(d) for d in days]})
    written = spark.read.schema(totals.schema).parquet(path)
    return written.where(F.col("day").isin(days)).select("day", "data_usage_bytes", "records", "devices")


USAGE_INCREMENTAL_DAILY_SQL = """
WITH u AS (SELECT DISTINCT * FROM device_usage WHERE usage_date IS NOT NULL),
t AS (SELECT DISTINCT CAST(usage_date AS DATE) AS day FROM u WHERE created_date > TIMESTAMP '2024-12-01 00:00:00')
SELECT CAST(u.usage_date AS DATE) AS day, CAST(SUM(COALESCE(data_usage, 0)) AS BIGINT) AS data_usage_bytes,
       COUNT(*) AS records,
       COUNT(DISTINCT CASE WHEN m2m_device_id IS NOT NULL THEN 'm2m:' || m2m_device_id
                           WHEN mobility_device_id IS NOT NULL THEN 'mob:' || mobility_device_id END) AS devices
FROM u WHERE CAST(u.usage_date AS DATE) IN (SELECT day FROM t)
GROUP BY 1
"""
