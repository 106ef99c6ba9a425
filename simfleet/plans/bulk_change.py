"""Bulk change requests: per-request progress, stacked counts, typed parsing of
the JSON request bodies, request building from an ICCID list, the unified
change-request table of both device families, and changes applied to the devices.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.devices import devices
from ..operators.joins import fixed_dim, top1
from ..session import work_dir
from ..sources.tables import Tables


# ---------------------------------------------------- device_bulk_change_summary

def bulk_change_summary(t: Tables) -> DataFrame:
    """Per bulk change: lines, processed, failed and remaining counts, families, first creation."""
    c = t.device_change
    return c.groupBy("bulk_change_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_processed").eqNullSafe(True) & ~F.col("has_errors").eqNullSafe(True)).alias("processed"),
        F.count_if(F.col("has_errors").eqNullSafe(True)).alias("errors"),
        F.count_if(~F.col("is_processed").eqNullSafe(True)).alias("remaining"),
        F.concat_ws(",", F.array_sort(F.collect_set("change_family"))).alias("families"),
        F.min("created_date").alias("first_created"))


def run_device_bulk_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return bulk_change_summary(Tables(spark, data_dir))


DEVICE_BULK_CHANGE_SUMMARY_SQL = """
SELECT bulk_change_id, COUNT(*) AS total,
       COUNT(*) FILTER (WHERE is_processed IS TRUE AND has_errors IS NOT TRUE) AS processed,
       COUNT(*) FILTER (WHERE has_errors IS TRUE) AS errors,
       COUNT(*) FILTER (WHERE is_processed IS NOT TRUE) AS remaining,
       array_to_string(list_sort(list_distinct(list(change_family))), ',') AS families,
       MIN(created_date) AS first_created
FROM device_change GROUP BY bulk_change_id
"""


# ------------------------------------------------------------ change_request_stack

def change_request_stack(t: Tables, provider: str | int = "All") -> DataFrame:
    """Requests (distinct bulk changes) and lines per carrier and change type."""
    c = t.device_change
    if str(provider) != "All":
        c = c.where(F.col("service_provider_id") == int(provider))
    return c.groupBy("service_provider_id", "change_type").agg(
        F.count_distinct("bulk_change_id").alias("requests"), F.count(F.lit(1)).alias("lines"))


def run_change_request_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_request_stack(Tables(spark, data_dir))


CHANGE_REQUEST_STACK_SQL = """
SELECT service_provider_id, change_type, COUNT(DISTINCT bulk_change_id) AS requests, COUNT(*) AS lines
FROM device_change GROUP BY 1, 2
"""


# ------------------------------------------------------------ bulk_change_json_parse

def is_json(text: F.Column) -> F.Column:
    """Whether ``text`` is one JSON value and nothing else; repeated keys are allowed.

    The parser stops after the first value, so the text is read inside an object
    and inside an array: what may follow a value in one may not in the other.
    """
    strict = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "bad"}
    held = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v STRING, bad STRING", strict)
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "ARRAY<STRING>", strict)
    return F.coalesce(held["bad"].isNull() & (F.size(listed) == 1), F.lit(False))


def parse_change_requests(t: Tables) -> tuple[DataFrame, DataFrame]:
    """``(parsed, quarantine)``: typed fields of valid JSON bodies; ids of the rest with a reason."""
    c = t.device_change.select("id", "bulk_change_id", "change_request", is_json(F.col("change_request")).alias("valid"))
    ok = c.where("valid")

    def field(name: str) -> F.Column:
        return F.get_json_object("change_request", f"$.{name}")

    effective = F.try_to_timestamp(field("effective"), F.lit("yyyy-MM-dd")).cast("date")
    parsed = ok.select("id", "bulk_change_id", field("change").alias("change"), field("iccid").alias("iccid"),
                       field("plan").alias("plan"), effective.alias("effective"))
    bad = c.where("NOT valid").select(
        "id", F.when(F.col("change_request").isNull(), "null_body").otherwise("invalid_json").alias("reason"),
        "change_request")
    return parsed, bad


def run_bulk_change_json_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the bodies, write the quarantine table, return the parsed rows."""
    parsed, bad = parse_change_requests(Tables(spark, data_dir))
    out_dir = out_dir or work_dir(spark, "bulk_change_json_parse")
    bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    return parsed


BULK_CHANGE_JSON_PARSE_SQL = """
SELECT id, bulk_change_id, json_extract_string(change_request, '$.change') AS change,
       json_extract_string(change_request, '$.iccid') AS iccid,
       json_extract_string(change_request, '$.plan') AS plan,
       TRY_CAST(TRY_STRPTIME(json_extract_string(change_request, '$.effective'), '%Y-%m-%d') AS DATE) AS effective
FROM device_change WHERE change_request IS NOT NULL AND json_valid(change_request)
"""


# ------------------------------------------------------------- bulk_change_request_build

DEFAULT_REQUEST_ICCIDS = ("89010000000000000012", " 89014100000000000007", "0000")


def json_text(c: F.Column) -> F.Column:
    """A string as a JSON string literal (``null`` when null)."""
    return F.regexp_extract(F.to_json(F.array(c)), r"^\[(.*)\]$", 1)


def build_change_requests(t: Tables, iccids: Sequence[str] = DEFAULT_REQUEST_ICCIDS,
                          change_type: str = "Change Rate Plan", plan: str = "CRP-7") -> DataFrame:
    """One request per listed ICCID with the matched device (m2m first, then smaller id)."""
    wanted = [i.strip() for i in iccids]
    asked = t.spark.createDataFrame([(i + 1, v) for i, v in enumerate(wanted)], "pos INT, iccid STRING")
    dev = devices(t.m2m_device, t.mobility_device, ["iccid"]).withColumn("iccid", F.trim("iccid")) \
        .where(F.col("iccid").isin(wanted))
    match = top1(dev, ["iccid"], ["family", "device_id"], []) \
        .select("iccid", F.col("_o0").alias("family"), F.col("_o1").alias("device_id"))
    out = asked.join(match, "iccid", "left")
    body = F.concat(F.lit('{"change": '), json_text(F.lit(change_type)), F.lit(', "iccid": '), json_text(F.col("iccid")),
                    F.lit(', "plan": '), json_text(F.lit(plan)), F.lit("}"))
    return out.select("pos", "iccid", "family", "device_id", body.alias("request"))


def run_bulk_change_request_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_change_requests(Tables(spark, data_dir))


BULK_CHANGE_REQUEST_BUILD_SQL = """
WITH asked(pos, iccid) AS (VALUES (1, '89010000000000000012'), (2, '89014100000000000007'), (3, '0000')),
d AS (
  SELECT 'm2m' AS family, id AS device_id, trim(iccid) AS iccid FROM m2m_device
  UNION ALL SELECT 'mobility', id, trim(iccid) FROM mobility_device
), m AS (SELECT *, row_number() OVER (PARTITION BY iccid ORDER BY family, device_id) AS rn FROM d)
SELECT a.pos, a.iccid, m.family, m.device_id,
       '{"change": "Change Rate Plan", "iccid": "' || a.iccid || '", "plan": "CRP-7"}' AS request
FROM asked a LEFT JOIN m ON m.iccid = a.iccid AND m.rn = 1
"""


# ------------------------------------------------------------- unify_change_requests

def unified_change_requests(t: Tables) -> DataFrame:
    """M2M and mobility change lines in one table, keyed by origin (``m2m_id`` or ``mobility_id``).

    M2M lines are updated in place, so their one row shows the current state.
    A mobility line that has been processed keeps its original ``insert`` row
    (state NEW, unprocessed) and gains a second ``update`` row with the
    processed state, as the mobility update rule appends instead of
    overwriting. Number-porting lines belong to neither family and are left out.
    """
    c = t.device_change.where(F.col("change_family").isin("m2m", "mobility"))
    is_m2m = F.col("change_family") == "m2m"
    updated = ~is_m2m & F.col("processed_date").isNotNull()
    common = [F.when(is_m2m, F.col("id")).alias("m2m_id"), F.when(~is_m2m, F.col("id")).alias("mobility_id"),
              "bulk_change_id", "change_family", "change_type", F.trim("iccid").alias("iccid"),
              "service_provider_id", "tenant_id"]
    status = F.upper(F.trim("status"))
    inserts = c.select(*common, F.lit("insert").alias("event"),
                       F.when(updated, F.lit("NEW")).otherwise(status).alias("status"),
                       F.when(updated, F.lit(False)).otherwise(F.col("is_processed")).alias("is_processed"),
                       F.when(updated, F.lit(None).cast("boolean")).otherwise(F.col("has_errors")).alias("has_errors"),
                       F.col("created_date").alias("event_time"))
    updates = c.where(updated).select(*common, F.lit("update").alias("event"), status.alias("status"),
                                      "is_processed", "has_errors", F.col("processed_date").alias("event_time"))
    return inserts.unionByName(updates)


def run_unify_change_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return unified_change_requests(Tables(spark, data_dir))


# ----------------------------------------------------------------- bulk_change_apply

# The sim_status that a change of each type sets.
SETS_STATUS = {"Activate": "Activated", "Deactivate": "Deactivated"}
ARCHIVE, NEW_PLAN = "Archive", "Change Rate Plan"


def processed_changes(t: Tables) -> tuple[DataFrame, DataFrame]:
    """``(applying, rejected)``: successfully processed lines; apart, the plan changes that name no plan."""
    body = F.col("change_request")
    named = is_json(body) & F.expr("schema_of_variant(from_json(change_request, 'plan VARIANT').plan) = 'STRING'")
    lines = t.device_change.where("processed_date IS NOT NULL AND has_errors IS NOT TRUE").select(
        "id", F.col("change_family").alias("family"), F.trim("iccid").alias("iccid"), "change_type", "processed_date", "change_request",
        F.when((F.col("change_type") == NEW_PLAN) & named, F.get_json_object(body, "$.plan")).alias("plan"))
    rejected = (F.col("change_type") == NEW_PLAN) & F.col("plan").isNull()
    return lines.where(~rejected), lines.where(rejected).drop("plan")


def apply_changes(t: Tables, lines: DataFrame) -> DataFrame:
    """Every device as ``lines`` leave it, applied in order of processing.

    Of the lines that set a column only the last one shows, so they are reduced to
    the last of each kind for a SIM number, and no device's lines are replayed.
    """
    def last(sets: F.Column, value: F.Column) -> F.Column:
        return F.max(F.when(sets, F.struct("processed_date", "id", value.alias("value"))))

    kind = F.col("change_type")
    status = F.coalesce(*(F.when(kind == k, F.lit(v)) for k, v in SETS_STATUS.items()))
    changes = lines.where("iccid IS NOT NULL").groupBy("family", F.col("iccid").alias("sim")).agg(
        last(status.isNotNull(), status).alias("status"), last(kind == NEW_PLAN, F.col("plan")).alias("plan"),
        F.bool_or(kind == ARCHIVE).alias("archived"), F.count("*").alias("applied"), last(F.lit(True), F.col("id")).alias("last"))
    plan = fixed_dim(t.rate_plan.select(F.col("id").alias("customer_rate_plan_id"), "rate_plan_code"), "rate_plan")
    dev = (devices(t.m2m_device, t.mobility_device, ["iccid", "sim_status", "customer_rate_plan_id", "is_active"])
           .withColumn("sim", F.trim("iccid")).join(plan, "customer_rate_plan_id", "left"))
    return dev.join(changes, ["family", "sim"], "left").select(
        "family", "device_id", F.coalesce("status.value", "sim_status").alias("sim_status"),
        F.coalesce("plan.value", "rate_plan_code").alias("customer_rate_plan_code"),
        F.when(F.col("archived"), F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
        F.coalesce("applied", F.lit(0)).cast("bigint").alias("applied_lines"), F.col("last.id").alias("last_change_id"))


def run_bulk_change_apply(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all processed changes; rejected lines are written to ``rejected``."""
    t = Tables(spark, data_dir)
    applying, rejected = processed_changes(t)
    out_dir = out_dir or work_dir(spark, "bulk_change_apply")
    rejected.write.mode("overwrite").parquet(os.path.join(out_dir, "rejected"))
    return apply_changes(t, applying)


BULK_CHANGE_APPLY_SQL = """
WITH c AS (
  SELECT id, change_family, trim(iccid) AS sim, change_type, processed_date,
         CASE WHEN change_type = 'Change Rate Plan' AND json_valid(change_request) AND json_type(change_request, '$.plan') = 'VARCHAR'
              THEN json_extract_string(change_request, '$.plan') END AS plan
  FROM device_change WHERE processed_date IS NOT NULL AND has_errors IS NOT TRUE
),
a AS (
  SELECT change_family, sim, COUNT(*) AS n, arg_max(id, (processed_date, id)) AS last_id, bool_or(change_type = 'Archive') AS archived,
         arg_max(change_type || 'd', (processed_date, id)) FILTER (WHERE change_type IN ('Activate', 'Deactivate')) AS status,
         arg_max(plan, (processed_date, id)) FILTER (WHERE plan IS NOT NULL) AS plan
  FROM c WHERE change_type <> 'Change Rate Plan' OR plan IS NOT NULL GROUP BY 1, 2
),
d AS (
  SELECT 'm2m' AS family, id, trim(iccid) AS sim, sim_status, customer_rate_plan_id, is_active FROM m2m_device
  UNION ALL SELECT 'mobility', id, trim(iccid), sim_status, customer_rate_plan_id, is_active FROM mobility_device
)
SELECT d.family, d.id AS device_id, COALESCE(a.status, d.sim_status) AS sim_status, COALESCE(a.plan, r.rate_plan_code) AS customer_rate_plan_code,
       d.is_active AND a.archived IS NOT TRUE AS is_active, COALESCE(a.n, 0) AS applied_lines, a.last_id AS last_change_id
FROM d LEFT JOIN a ON a.change_family = d.family AND a.sim = d.sim LEFT JOIN rate_plan r ON r.id = d.customer_rate_plan_id
"""
