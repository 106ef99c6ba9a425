"""Device status views: monthly end-of-month status, activation cards, status
pie, corrected status history and history lookups by SIM.

The corrected history is an as-of lookup (``operators.asof``): per device, the
latest strictly earlier change, found from day-block maxima and a same-day
window, so a device with a very long history is not sorted in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import ts_ntz
from ..operators.asof import latest_before
from ..operators.devices import devices, history_device_key, norm_status
from ..operators.joins import top1
from ..operators.numbering import row_number_within
from ..sources.tables import Tables
from .usage import DEVICES_SQL

DEFAULT_AS_OF = "2024-12-15 12:00:00"

_HISTORY_SQL = """
h AS (
  SELECT *, CASE WHEN device_id IS NOT NULL THEN 'm2m' WHEN mobility_device_id IS NOT NULL THEN 'mobility' END
              AS family, COALESCE(device_id, mobility_device_id) AS dev_id
  FROM device_status_history
)"""


# ------------------------------------------------ device_status_trend_by_month

def status_trend_by_month(t: Tables) -> DataFrame:
    """Per month and status: devices whose last change in the month has that status."""
    h = history_device_key(t.device_status_history) \
        .where(F.col("date_of_change").isNotNull() & F.col("current_status").isNotNull())
    h = h.withColumns({"bill_year": F.year("date_of_change"), "bill_month": F.month("date_of_change"),
                       "status": norm_status(F.col("current_status"))})
    last = top1(h, ["family", "device_id", "bill_year", "bill_month"], ["date_of_change", "id"], ["status"],
                largest=True)
    return last.groupBy("bill_year", "bill_month", "status").agg(F.count(F.lit(1)).alias("devices"))


def run_device_status_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_trend_by_month(Tables(spark, data_dir))


DEVICE_STATUS_TREND_BY_MONTH_SQL = f"""
WITH {_HISTORY_SQL.strip()},
r AS (
  SELECT CAST(year(date_of_change) AS INT) AS bill_year, CAST(month(date_of_change) AS INT) AS bill_month,
         lower(trim(current_status)) AS status,
         row_number() OVER (PARTITION BY family, dev_id, year(date_of_change), month(date_of_change)
                            ORDER BY date_of_change DESC, id DESC) AS rn
  FROM h WHERE family IS NOT NULL AND date_of_change IS NOT NULL AND current_status IS NOT NULL
)
SELECT bill_year, bill_month, status, COUNT(*) AS devices FROM r WHERE rn = 1 GROUP BY 1, 2, 3
"""


# ------------------------------------------------- status_card_last_12_months

def status_card(t: Tables, as_of: str = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Activations and deactivations per month for the latest months with changes."""
    h = t.device_status_history.where(F.col("date_of_change").isNotNull()
                                      & (F.col("date_of_change") <= ts_ntz(as_of)))
    s = norm_status(F.col("current_status"))
    monthly = h.groupBy(F.year("date_of_change").alias("bill_year"), F.month("date_of_change").alias("bill_month")) \
        .agg(F.count_if(s == "activated").alias("activated"), F.count_if(s == "deactivated").alias("deactivated"))
    return monthly.orderBy(F.desc("bill_year"), F.desc("bill_month")).limit(months) \
                  .orderBy("bill_year", "bill_month")


def run_status_card_last_12_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_card(Tables(spark, data_dir))


STATUS_CARD_LAST_12_MONTHS_SQL = """
SELECT * FROM (
  SELECT CAST(year(date_of_change) AS INT) AS bill_year, CAST(month(date_of_change) AS INT) AS bill_month,
         COUNT(*) FILTER (WHERE lower(trim(current_status)) = 'activated') AS activated,
         COUNT(*) FILTER (WHERE lower(trim(current_status)) = 'deactivated') AS deactivated
  FROM device_status_history
  WHERE date_of_change IS NOT NULL AND date_of_change <= TIMESTAMP '2024-12-15 12:00:00'
  GROUP BY 1, 2 ORDER BY 1 DESC, 2 DESC LIMIT 12
) ORDER BY 1, 2
"""


# ------------------------------------------------------------------ status_pie

PIE_STATUSES = ("Activated", "Deactivated")


def status_pie(t: Tables, start: str = "2024-06-01", end: str = "2024-06-30", provider: str | int = "All") -> DataFrame:
    """Activated vs deactivated devices changed in ``[start, end + 1 day]`` (both ends included)."""
    lo = dt.datetime.fromisoformat(start[:10])
    hi = dt.datetime.fromisoformat(end[:10]) + dt.timedelta(days=1)
    dev = devices(t.m2m_device, t.mobility_device, ["service_provider_id", "sim_status", "modified_date",
                                                   "created_date"])
    changed = F.coalesce("modified_date", "created_date")
    dev = dev.where(changed.between(ts_ntz(lo), ts_ntz(hi)))
    if str(provider) != "All":
        dev = dev.where(F.col("service_provider_id") == int(provider))
    s = norm_status(F.col("sim_status"))
    counts = dev.agg(*[F.count_if(s == label.lower()).alias(label) for label in PIE_STATUSES])
    stack = ", ".join(f"'{label}', `{label}`" for label in PIE_STATUSES)
    return counts.selectExpr(f"stack({len(PIE_STATUSES)}, {stack}) AS (status, devices)")


def run_status_pie(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_pie(Tables(spark, data_dir))


STATUS_PIE_SQL = f"""
WITH {DEVICES_SQL.strip()},
d AS (
  SELECT lower(trim(sim_status)) AS s FROM devices
  WHERE COALESCE(modified_date, created_date) BETWEEN TIMESTAMP '2024-06-01' AND TIMESTAMP '2024-07-01'
)
SELECT 'Activated' AS status, (SELECT COUNT(*) FROM d WHERE s = 'activated') AS devices
UNION ALL
SELECT 'Deactivated', (SELECT COUNT(*) FROM d WHERE s = 'deactivated')
"""


# ------------------------------------------------------- status_history_report

def status_history_report(t: Tables) -> DataFrame:
    """Status changes with a wrongly repeated previous status replaced by the one before.

    The replacement is the current status of the same device's latest change
    strictly before this one (ties: larger id), restricted to the row's tenant
    when it has one.
    """
    h = history_device_key(t.device_status_history)
    dev = devices(t.m2m_device, t.mobility_device, ["customer_id"])
    cust = t.tenant_customer.select(F.col("id").alias("customer_id"), F.col("tenant_id").alias("customer_tenant"))
    dev = dev.join(cust, "customer_id", "left").select("family", "device_id", "customer_tenant")
    h = h.join(dev, ["family", "device_id"], "inner")

    h = latest_before(h, ["family", "device_id"], "date_of_change", "id", ["current_status"], out="_any")
    h = latest_before(h, ["family", "device_id", "tenant_id"], "date_of_change", "id", ["current_status"],
                      out="_same")
    before = F.when(F.col("tenant_id").isNull(), F.col("_any.current_status")) \
              .otherwise(F.col("_same.current_status"))
    prev = F.when(F.col("previous_status") == F.col("current_status"), before).otherwise(F.col("previous_status"))
    return h.select("id", "family", "device_id", "iccid", prev.alias("previous_status"), "current_status",
                    "date_of_change", F.coalesce("tenant_id", "customer_tenant").alias("tenant_id"))


def run_status_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_history_report(Tables(spark, data_dir))


STATUS_HISTORY_REPORT_SQL = f"""
WITH {_HISTORY_SQL.strip()}, {DEVICES_SQL.strip()},
k AS (
  SELECT h.*, c.tenant_id AS customer_tenant FROM h
  JOIN devices d ON d.family = h.family AND d.device_id = h.dev_id
  LEFT JOIN tenant_customer c ON c.id = d.customer_id
)
SELECT k.id, k.family, k.dev_id AS device_id, k.iccid,
  CASE WHEN k.previous_status = k.current_status THEN (
         SELECT p.current_status FROM h p
         WHERE p.family = k.family AND p.dev_id = k.dev_id AND p.date_of_change < k.date_of_change
           AND (k.tenant_id IS NULL OR p.tenant_id = k.tenant_id)
         ORDER BY p.date_of_change DESC, p.id DESC LIMIT 1)
       ELSE k.previous_status END AS previous_status,
  k.current_status, k.date_of_change, COALESCE(k.tenant_id, k.customer_tenant) AS tenant_id
FROM k
"""


# --------------------------------------------------------------- history_by_key

DEFAULT_ICCIDS = ("89010000000000000012", "89014100000000000007")


def history_by_key(t: Tables, iccids=DEFAULT_ICCIDS) -> DataFrame:
    """All status history rows of the listed SIMs, numbered newest first per SIM."""
    wanted = [i.strip() for i in iccids]
    h = t.device_status_history.withColumn("iccid", F.trim("iccid")).where(F.col("iccid").isin(wanted))
    h = h.select("id", "iccid", "previous_status", "current_status", "date_of_change", "changed_by")
    return row_number_within(h, ["iccid"], ["date_of_change", "id"], "pos", descending=[True, True]) \
        .select("id", "iccid", "previous_status", "current_status", "date_of_change", "changed_by", "pos")


def run_history_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_by_key(Tables(spark, data_dir))


HISTORY_BY_KEY_SQL = """
SELECT id, trim(iccid) AS iccid, previous_status, current_status, date_of_change, changed_by,
       row_number() OVER (PARTITION BY trim(iccid) ORDER BY date_of_change DESC NULLS LAST, id DESC) AS pos
FROM device_status_history WHERE trim(iccid) IN ('89010000000000000012', '89014100000000000007')
"""

