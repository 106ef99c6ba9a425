"""Automation rules: device alerts from usage rules, rule steps shown with
status names, and cascading deletes of a rule with everything under it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import rule_column
from ..functions.units import bytes_to_mb
from ..operators.devices import devices, norm_status
from ..operators.joins import fixed_dim
from ..operators.numbering import row_number_within
from ..sinks.store import TableStore
from ..sources.tables import Tables

# Device status words by device_status_id (1-10), in id order.
DEVICE_STATUSES = ["Activated", "Deactivated", "Inventory", "Test Ready", "Suspended", "Restored", "Retired", "c",
                   "unknown", "Pending Activation"]

DEFAULT_RULE = [["usage_mb", ">", 500], "AND", ["sms", ">", 10], "OR", ["status", "=", "suspended"]]


# -------------------------------------------------------------------- usage_rule_alerts

def rule_fields(t: Tables) -> DataFrame:
    """Devices with the fields rules can test: usage_mb, sms, sessions, status."""
    dev = devices(t.m2m_device, t.mobility_device,
                  ["service_provider_id", "carrier_cycle_usage", "ctd_sms_usage", "ctd_session_count", "sim_status"])
    sp = fixed_dim(t.service_provider.select(F.col("id").alias("service_provider_id"), "integration_id"),
                   "service_provider")
    dev = dev.join(sp, "service_provider_id", "left")
    return dev.select("family", "device_id",
                      bytes_to_mb(F.col("carrier_cycle_usage"), F.col("integration_id")).alias("usage_mb"),
                      F.col("ctd_sms_usage").alias("sms"), F.col("ctd_session_count").alias("sessions"),
                      norm_status(F.col("sim_status")).alias("status"))


def usage_rule_alerts(t: Tables, rule: Sequence | str = DEFAULT_RULE) -> DataFrame:
    """Devices matching the rule."""
    df = rule_fields(t)
    fields = {c: F.col(c) for c in ("usage_mb", "sms", "sessions", "status")}
    return df.where(rule_column(rule, fields)).select("family", "device_id")


def run_usage_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_rule_alerts(Tables(spark, data_dir))


USAGE_RULE_ALERTS_SQL = """
WITH d AS (
  SELECT 'm2m' AS family, * FROM m2m_device UNION ALL BY NAME SELECT 'mobility' AS family, * FROM mobility_device
), f AS (
  SELECT d.family, d.id AS device_id,
         CAST(ROUND(CASE WHEN sp.integration_id = 12 THEN CAST(COALESCE(d.carrier_cycle_usage, 0) AS DECIMAL(17,0)) * 0.000001
                    ELSE CAST(COALESCE(d.carrier_cycle_usage, 0) AS DECIMAL(17,0)) * 0.00000095367431640625 END, 3)
              AS DECIMAL(38,3)) AS usage_mb,
         d.ctd_sms_usage AS sms, lower(trim(d.sim_status)) AS status
  FROM d LEFT JOIN service_provider sp ON sp.id = d.service_provider_id
)
SELECT family, device_id FROM f
WHERE COALESCE(usage_mb > 500, false) AND (COALESCE(sms > 10, false) OR COALESCE(status = 'suspended', false))
"""


# ------------------------------------------------------- automation_rule_verification

def status_names(spark: SparkSession) -> DataFrame:
    """The fixed status list keyed by device_status_id."""
    return spark.createDataFrame(list(enumerate(DEVICE_STATUSES, start=1)), "status_id INT, status_name STRING")


def steps_with_status_names(steps: DataFrame, value_cols: Sequence[str], names: DataFrame) -> DataFrame:
    """Replace status ids written as digits in ``value_cols`` with their status names.

    Values with letters are kept as written; digit values with no known status
    stay as written; other values become null.
    """
    out = steps
    lookup = F.broadcast(names)
    for c in value_cols:
        v = F.trim(F.col(c))
        is_id = v.rlike(r"^[0-9]+$")
        keyed = out.withColumn("_sid", F.when(is_id, v.try_cast("int")))
        joined = keyed.join(lookup, keyed["_sid"] == lookup["status_id"], "left")
        out = joined.withColumn(c, F.when(v.rlike("[A-Za-z]"), F.col(c))
                                  .when(is_id, F.coalesce(F.col("status_name"), F.col(c)))) \
                    .drop("_sid", "status_id", "status_name")
    return out


def automation_rule_verification(steps: DataFrame, spark: SparkSession) -> DataFrame:
    """Rule steps (``id, rule_id, created_date, from_status, to_status, ...``) with status names
    shown and ``step_order`` numbered per rule by creation time, then id."""
    named = steps_with_status_names(steps, ["from_status", "to_status"], status_names(spark))
    return row_number_within(named, ["rule_id"], ["created_date", "id"], "step_order")


# ------------------------------------------------------------------- cascade_delete

# Tables of a rule, parent first.
CASCADE = ["automation_rule", "automation_rule_detail", "automation_rule_followup", "automation_rule_followup_detail"]


def cascade_delete(tables: Mapping[str, DataFrame], rule_ids: Sequence[int]) -> dict[str, DataFrame]:
    """Tables after deleting rules ``rule_ids`` with their details, follow-ups and follow-up details.

    Each level is a left-anti join against the keys deleted at the level above,
    so the deletion runs as a few distributed joins whatever the table sizes.
    """
    spark = next(iter(tables.values())).sparkSession
    doomed_rules = spark.createDataFrame([(int(i),) for i in rule_ids], "id BIGINT")
    doomed_followups = tables["automation_rule_followup"].join(
        doomed_rules.withColumnRenamed("id", "rule_id"), "rule_id", "left_semi").select("id")
    out = {
        "automation_rule": tables["automation_rule"].join(doomed_rules, "id", "left_anti"),
        "automation_rule_detail": tables["automation_rule_detail"].join(
            doomed_rules.withColumnRenamed("id", "rule_id"), "rule_id", "left_anti"),
        "automation_rule_followup": tables["automation_rule_followup"].join(
            doomed_rules.withColumnRenamed("id", "rule_id"), "rule_id", "left_anti"),
        "automation_rule_followup_detail": tables["automation_rule_followup_detail"].join(
            doomed_followups.withColumnRenamed("id", "followup_id"), "followup_id", "left_anti"),
    }
    return out


def apply_cascade_delete(store: TableStore, rule_ids: Sequence[int]) -> DataFrame:
    """Delete from the stored rule tables (new versions) and report rows kept and removed per table."""
    spark = store.spark
    before = {name: store.read(name) for name in CASCADE}
    after = cascade_delete(before, rule_ids)
    counts = []
    for name in CASCADE:
        n_before = before[name].count()
        store.write(name, after[name])
        n_after = store.read(name).count()
        counts.append((name, n_before, n_after, n_before - n_after))
    return spark.createDataFrame(counts, "table STRING, rows_before BIGINT, rows_after BIGINT, deleted BIGINT")
