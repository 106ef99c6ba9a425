"""Revenue assurance: carrier status versus billing records per device.

A device is active at the carrier when its SIM status reads ``activated``
(trimmed, any case) and active in billing when its inventory row is active.
The group view counts devices per billing account with the variance between
the two; the discrepancy view counts each kind of mismatch per carrier and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.devices import devices, norm_status
from ..sources.tables import Tables

# Mismatch messages, from the carrier's point of view.
MSG_MISSING = "Status missing at carrier"
MSG_CARRIER_ONLY = "Active at carrier, inactive in billing"
MSG_BILLING_ONLY = "Inactive at carrier, active in billing"


def _flags(t: Tables) -> DataFrame:
    dev = devices(t.m2m_device, t.mobility_device,
                  ["account_number", "service_provider_id", "sim_status", "is_active", "modified_date", "created_date"])
    return dev.withColumns({
        "carrier_active": F.coalesce(norm_status(F.col("sim_status")) == "activated", F.lit(False)),
        "billing_active": F.coalesce(F.col("is_active"), F.lit(False)),
    })


def assurance_group(t: Tables) -> DataFrame:
    """Per billing account: devices, active in billing, active at carrier, both, and the variance."""
    d = _flags(t)
    return d.groupBy("account_number").agg(
        F.count(F.lit(1)).alias("devices"),
        F.count_if("billing_active").alias("billing_active"),
        F.count_if("carrier_active").alias("carrier_active"),
        F.count_if(F.col("billing_active") & F.col("carrier_active")).alias("both_active"),
        F.count_if(F.col("billing_active") != F.col("carrier_active")).alias("variance"))


def run_revenue_assurance_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return assurance_group(Tables(spark, data_dir))


REVENUE_ASSURANCE_GROUP_SQL = """
WITH d AS (
  SELECT account_number, COALESCE(lower(trim(sim_status)) = 'activated', false) AS c, COALESCE(is_active, false) AS b
  FROM (SELECT account_number, sim_status, is_active FROM m2m_device
        UNION ALL SELECT account_number, sim_status, is_active FROM mobility_device)
)
SELECT account_number, COUNT(*) AS devices, COUNT(*) FILTER (WHERE b) AS billing_active,
       COUNT(*) FILTER (WHERE c) AS carrier_active, COUNT(*) FILTER (WHERE b AND c) AS both_active,
       COUNT(*) FILTER (WHERE b <> c) AS variance
FROM d GROUP BY account_number
"""


def discrepancies(t: Tables) -> DataFrame:
    """Mismatch messages per carrier and day of the device's last change, with counts."""
    d = _flags(t)
    blank = F.coalesce(F.trim(F.col("sim_status")) == "", F.lit(True))
    message = (F.when(blank, F.lit(MSG_MISSING))
               .when(F.col("carrier_active") & ~F.col("billing_active"), F.lit(MSG_CARRIER_ONLY))
               .when(~F.col("carrier_active") & F.col("billing_active") &
                     (norm_status(F.col("sim_status")) != "activated"), F.lit(MSG_BILLING_ONLY)))
    d = d.withColumn("message", message).where(F.col("message").isNotNull())
    return d.groupBy("service_provider_id", F.to_date(F.coalesce("modified_date", "created_date")).alias("day"),
                     "message").agg(F.count(F.lit(1)).alias("devices"))


def run_revenue_assurance_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    return discrepancies(Tables(spark, data_dir))


REVENUE_ASSURANCE_DISCREPANCIES_SQL = f"""
WITH d AS (
  SELECT service_provider_id, CAST(COALESCE(modified_date, created_date) AS DATE) AS day,
         COALESCE(trim(sim_status) = '', true) AS blank,
         COALESCE(lower(trim(sim_status)) = 'activated', false) AS c, COALESCE(is_active, false) AS b
  FROM (SELECT service_provider_id, sim_status, is_active, modified_date, created_date FROM m2m_device
        UNION ALL SELECT service_provider_id, sim_status, is_active, modified_date, created_date FROM mobility_device)
), m AS (
  SELECT service_provider_id, day,
         CASE WHEN blank THEN '{MSG_MISSING}' WHEN c AND NOT b THEN '{MSG_CARRIER_ONLY}'
              WHEN NOT c AND b THEN '{MSG_BILLING_ONLY}' END AS message
  FROM d
)
SELECT service_provider_id, day, message, COUNT(*) AS devices FROM m WHERE message IS NOT NULL GROUP BY 1, 2, 3
"""


def assurance_list(t: Tables, variance_only: bool = False) -> DataFrame:
    """Each device with its carrier and billing flags and its billing account's group counts.

    With ``variance_only`` only devices whose carrier and billing states differ.
    """
    d = _flags(t).select("family", "device_id", "account_number", "service_provider_id", "sim_status",
                         "is_active", "carrier_active", "billing_active")
    if variance_only:
        d = d.where(F.col("carrier_active") != F.col("billing_active"))
    g = assurance_group(t).select(F.col("account_number").alias("_acct"),
                                  F.col("devices").alias("account_devices"),
                                  F.col("billing_active").alias("account_billing_active"),
                                  F.col("carrier_active").alias("account_carrier_active"),
                                  F.col("variance").alias("account_variance"))
    out = d.join(g, d["account_number"].eqNullSafe(g["_acct"]), "left").drop("_acct")
    return out


def run_revenue_assurance_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return assurance_list(Tables(spark, data_dir))


def run_revenue_assurance_variance_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return assurance_list(Tables(spark, data_dir), variance_only=True)


_LIST_SQL = """
WITH d AS (
  SELECT 'm2m' AS family, id AS device_id, account_number, service_provider_id, sim_status, is_active FROM m2m_device
  UNION ALL
  SELECT 'mobility', id, account_number, service_provider_id, sim_status, is_active FROM mobility_device
), f AS (
  SELECT *, COALESCE(lower(trim(sim_status)) = 'activated', false) AS carrier_active,
         COALESCE(is_active, false) AS billing_active FROM d
), g AS (
  SELECT account_number, COUNT(*) AS n, COUNT(*) FILTER (WHERE billing_active) AS b,
         COUNT(*) FILTER (WHERE carrier_active) AS c, COUNT(*) FILTER (WHERE billing_active <> carrier_active) AS v
  FROM f GROUP BY 1
)
SELECT f.family, f.device_id, f.account_number, f.service_provider_id, f.sim_status, f.is_active, f.carrier_active,
       f.billing_active, g.n AS account_devices, g.b AS account_billing_active, g.c AS account_carrier_active,
       g.v AS account_variance
FROM f LEFT JOIN g ON g.account_number IS NOT DISTINCT FROM f.account_number
"""

REVENUE_ASSURANCE_LIST_SQL = _LIST_SQL
REVENUE_ASSURANCE_VARIANCE_LIST_SQL = _LIST_SQL + " WHERE f.carrier_active <> f.billing_active"


def discrepancy_map(t: Tables) -> DataFrame:
    """Per carrier, a map from discrepancy message to device count (for a stacked bar)."""
    per = discrepancies(t).groupBy("service_provider_id", "message").agg(F.sum("devices").alias("devices"))
    return per.groupBy("service_provider_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("message", "devices")))).alias("messages"))


def run_revenue_assurance_discrepancy_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return discrepancy_map(Tables(spark, data_dir))
