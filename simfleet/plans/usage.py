"""Usage views: megabytes per record, monthly trends, billing-cycle usage.

All views read ``device_usage`` once per id (re-delivered copies collapse),
attribute each record to ``(family, device_id)``, and aggregate before joining
to the inventories, so the large side of every join is already reduced to one
row per device (and month) when it meets the device tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import current_billing_period, hour_of, parse_ts, period_end_in_month, ts_ntz
from ..functions.units import bytes_to_mb
from ..operators.devices import device_of, devices, distinct_usage, family_of
from ..operators.joins import fixed_dim
from ..sources.tables import Tables

DEFAULT_AS_OF = "2024-12-15 12:00:00"

# DuckDB expression of the megabyte rule (decimal MB for integration 12).
MB_SQL = (
    "CAST(ROUND(CASE WHEN {i} = 12 THEN CAST(COALESCE({b}, 0) AS DECIMAL(17,0)) * 0.000001 "
    "ELSE CAST(COALESCE({b}, 0) AS DECIMAL(17,0)) * 0.00000095367431640625 END, 3) AS DECIMAL(38,3))"
)

# DuckDB: usage once per id, attributed to a device family.
USAGE_ROWS_SQL = """
usage_rows AS (
  SELECT DISTINCT id, data_usage, sms_usage, usage_date, created_date,
         CASE WHEN m2m_device_id IS NOT NULL THEN 'm2m'
              WHEN mobility_device_id IS NOT NULL THEN 'mobility' END AS family,
         COALESCE(m2m_device_id, mobility_device_id) AS device_id
  FROM device_usage
)"""

DEVICES_SQL = """
devices AS (
  SELECT 'm2m' AS family, id AS device_id, * FROM m2m_device
  UNION ALL BY NAME
  SELECT 'mobility' AS family, id AS device_id, * FROM mobility_device
)"""


def _device_integration(t: Tables) -> DataFrame:
    """``(family, device_id) -> service_provider_id, integration_id``."""
    dev = devices(t.m2m_device, t.mobility_device, ["service_provider_id"])
    sp = fixed_dim(t.service_provider.select(F.col("id").alias("service_provider_id"), "integration_id"),
                   "service_provider")
    return dev.join(sp, "service_provider_id", "left")


# ---------------------------------------------------------------- bytes_to_mb

def usage_megabytes(t: Tables) -> DataFrame:
    """Each usage record's bytes in megabytes by its device's carrier rule."""
    rows = distinct_usage(t.device_usage, ["data_usage"], t.usage_unique)
    lookup = _device_integration(t).select("family", "device_id", "integration_id")
    out = rows.join(lookup, ["family", "device_id"], "left")
    return out.select("id", "family", "device_id", "data_usage",
                      bytes_to_mb(F.col("data_usage"), F.col("integration_id")).alias("data_usage_mb"))


def run_bytes_to_mb(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_megabytes(Tables(spark, data_dir))


BYTES_TO_MB_SQL = f"""
WITH {USAGE_ROWS_SQL.strip()}, {DEVICES_SQL.strip()}
SELECT u.id, u.family, u.device_id, u.data_usage,
       {MB_SQL.format(i='sp.integration_id', b='u.data_usage')} AS data_usage_mb
FROM usage_rows u
LEFT JOIN devices d ON d.family = u.family AND d.device_id = u.device_id
LEFT JOIN service_provider sp ON sp.id = d.service_provider_id
WHERE u.family IS NOT NULL
"""


# ------------------------------------------------- device_usage_trend_by_month

def usage_trend_by_month(t: Tables) -> DataFrame:
    """Per billing account and month: total bytes, devices with usage, average."""
    rows = distinct_usage(t.device_usage, ["data_usage", "usage_date"], t.usage_unique).where(F.col("usage_date").isNotNull())
    per_device = (rows.groupBy("family", "device_id",
                               F.year("usage_date").alias("bill_year"),
                               F.month("usage_date").alias("bill_month"))
                  .agg(F.sum(F.coalesce("data_usage", F.lit(0))).alias("bytes")))
    accounts = devices(t.m2m_device, t.mobility_device, ["account_number"])
    joined = per_device.join(accounts, ["family", "device_id"], "left")
    out = (joined.groupBy("account_number", "bill_year", "bill_month")
           .agg(F.sum("bytes").cast("bigint").alias("total_bytes"),
                F.count(F.lit(1)).alias("device_count")))
    return out.withColumn("avg_bytes_per_device",
                          F.col("total_bytes").cast("double") / F.col("device_count").cast("double"))


def run_device_usage_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_trend_by_month(Tables(spark, data_dir))


DEVICE_USAGE_TREND_BY_MONTH_SQL = f"""
WITH {USAGE_ROWS_SQL.strip()}, {DEVICES_SQL.strip()}
SELECT d.account_number, CAST(year(u.usage_date) AS INT) AS bill_year,
       CAST(month(u.usage_date) AS INT) AS bill_month,
       CAST(SUM(COALESCE(u.data_usage, 0)) AS BIGINT) AS total_bytes,
       COUNT(DISTINCT (u.family, u.device_id)) AS device_count,
       CAST(SUM(COALESCE(u.data_usage, 0)) AS DOUBLE) / COUNT(DISTINCT (u.family, u.device_id))
         AS avg_bytes_per_device
FROM usage_rows u
LEFT JOIN devices d ON d.family = u.family AND d.device_id = u.device_id
WHERE u.family IS NOT NULL AND u.usage_date IS NOT NULL
GROUP BY 1, 2, 3
"""


# ------------------------------------------------------ monthly_device_history

def monthly_history(t: Tables) -> DataFrame:
    """One history row per device and calendar month of usage."""
    rows = distinct_usage(t.device_usage, ["data_usage", "sms_usage", "usage_date"], t.usage_unique) \
        .where(F.col("usage_date").isNotNull())
    return (rows.groupBy("family", "device_id",
                         F.year("usage_date").alias("bill_year"),
                         F.month("usage_date").alias("bill_month"))
            .agg(F.sum(F.coalesce("data_usage", F.lit(0))).cast("bigint").alias("data_usage_bytes"),
                 F.sum(F.coalesce("sms_usage", F.lit(0))).cast("bigint").alias("sms_usage"),
                 F.count(F.lit(1)).alias("records")))


def run_monthly_device_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the monthly history partitioned by year and month and read it back."""
    from ..session import work_dir
    from ..sinks.store import write_partitioned
    out_dir = out_dir or work_dir(spark, "monthly_device_history")
    df = monthly_history(Tables(spark, data_dir))
    return write_partitioned(spark, df, out_dir, ["bill_year", "bill_month"])


MONTHLY_DEVICE_HISTORY_SQL = f"""
WITH {USAGE_ROWS_SQL.strip()}
SELECT family, device_id, CAST(year(usage_date) AS INT) AS bill_year,
       CAST(month(usage_date) AS INT) AS bill_month,
       CAST(SUM(COALESCE(data_usage, 0)) AS BIGINT) AS data_usage_bytes,
       CAST(SUM(COALESCE(sms_usage, 0)) AS BIGINT) AS sms_usage,
       COUNT(*) AS records
FROM usage_rows WHERE family IS NOT NULL AND usage_date IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


# ---------------------------------------------------------- usage_details_card

def usage_details_card(t: Tables, as_of: str = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """The latest ``months`` calendar months with usage up to ``as_of``.

    Orphan records (no device) count in the bytes but not in the devices.
    """
    rows = (t.device_usage.select("id", "m2m_device_id", "mobility_device_id", "data_usage", "usage_date")
            .where(F.col("usage_date").isNotNull() & (F.col("usage_date") <= ts_ntz(as_of)))
            .dropDuplicates(["id"]))
    dev_key = F.when(F.col("m2m_device_id").isNotNull() | F.col("mobility_device_id").isNotNull(),
                     F.struct(family_of(F.col("m2m_device_id"), F.col("mobility_device_id")).alias("f"),
                              device_of(F.col("m2m_device_id"), F.col("mobility_device_id")).alias("d")))
    monthly = (rows.groupBy(F.year("usage_date").alias("bill_year"), F.month("usage_date").alias("bill_month"))
               .agg(F.sum(F.coalesce("data_usage", F.lit(0))).cast("bigint").alias("usage_bytes"),
                    F.count_distinct(dev_key).alias("devices")))
    latest = monthly.orderBy(F.desc("bill_year"), F.desc("bill_month")).limit(months)
    return latest.orderBy("bill_year", "bill_month")


def run_usage_details_card(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_details_card(Tables(spark, data_dir))


USAGE_DETAILS_CARD_SQL = """
WITH r AS (
  SELECT DISTINCT id, m2m_device_id, mobility_device_id, data_usage, usage_date FROM device_usage
  WHERE usage_date IS NOT NULL AND usage_date <= TIMESTAMP '2024-12-15 12:00:00'
), m AS (
  SELECT CAST(year(usage_date) AS INT) AS bill_year, CAST(month(usage_date) AS INT) AS bill_month,
         CAST(SUM(COALESCE(data_usage, 0)) AS BIGINT) AS usage_bytes,
         COUNT(DISTINCT CASE WHEN m2m_device_id IS NOT NULL THEN 'm2m:' || m2m_device_id
                             WHEN mobility_device_id IS NOT NULL THEN 'mob:' || mobility_device_id END) AS devices
  FROM r GROUP BY 1, 2
)
SELECT * FROM m ORDER BY bill_year DESC, bill_month DESC LIMIT 12
"""


# -------------------------------------------------------- usage_by_line_report

def usage_by_line(t: Tables, month: str = "2024-11") -> DataFrame:
    """Usage per line for one month, keeping active, used or newly activated lines."""
    year, mon = (int(x) for x in month.split("-")[:2])
    start = dt.datetime(year, mon, 1)
    end = dt.datetime(year + (mon == 12), mon % 12 + 1, 1)
    rows = distinct_usage(t.device_usage.where((F.col("usage_date") >= ts_ntz(start))
                                               & (F.col("usage_date") < ts_ntz(end))),
                          ["data_usage"], t.usage_unique)
    per_device = rows.groupBy("family", "device_id").agg(
        F.sum(F.coalesce("data_usage", F.lit(0))).cast("bigint").alias("usage_bytes"))
    dev = _device_lines(t)
    out = dev.join(per_device, ["family", "device_id"], "left") \
             .withColumn("usage_bytes", F.coalesce("usage_bytes", F.lit(0).cast("bigint")))
    activated = (F.col("date_activated") >= ts_ntz(start)) & (F.col("date_activated") < ts_ntz(end))
    keep = F.col("is_active").eqNullSafe(True) | (F.col("usage_bytes") > 0) | F.coalesce(activated, F.lit(False))
    return out.where(keep).select(
        "family", "device_id", "iccid", "usage_bytes",
        bytes_to_mb(F.col("usage_bytes"), F.col("integration_id")).alias("usage_mb"), "is_active")


def _device_lines(t: Tables) -> DataFrame:
    dev = devices(t.m2m_device, t.mobility_device,
                  ["iccid", "service_provider_id", "is_active", "date_activated"])
    sp = fixed_dim(t.service_provider.select(F.col("id").alias("service_provider_id"), "integration_id"),
                   "service_provider")
    return dev.join(sp, "service_provider_id", "left")


def run_usage_by_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_by_line(Tables(spark, data_dir))


USAGE_BY_LINE_REPORT_SQL = f"""
WITH {USAGE_ROWS_SQL.strip()}, {DEVICES_SQL.strip()},
u AS (
  SELECT family, device_id, CAST(SUM(COALESCE(data_usage, 0)) AS BIGINT) AS usage_bytes
  FROM usage_rows
  WHERE family IS NOT NULL AND usage_date >= TIMESTAMP '2024-11-01' AND usage_date < TIMESTAMP '2024-12-01'
  GROUP BY 1, 2
)
SELECT d.family, d.device_id, d.iccid, COALESCE(u.usage_bytes, 0) AS usage_bytes,
       {MB_SQL.format(i='sp.integration_id', b='COALESCE(u.usage_bytes, 0)')} AS usage_mb, d.is_active
FROM devices d
LEFT JOIN u ON u.family = d.family AND u.device_id = d.device_id
LEFT JOIN service_provider sp ON sp.id = d.service_provider_id
WHERE d.is_active IS TRUE OR COALESCE(u.usage_bytes, 0) > 0
   OR (d.date_activated >= TIMESTAMP '2024-11-01' AND d.date_activated < TIMESTAMP '2024-12-01')
"""


# ---------------------------------------------- current billing period queries

def customer_periods(t: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each customer's current billing period at ``as_of``."""
    c = t.tenant_customer
    p = current_billing_period(F.col("customer_bill_period_end_day"), F.col("customer_bill_period_end_hour"),
                               ts_ntz(as_of))
    return (c.where(F.col("customer_bill_period_end_day").isNotNull())
            .select(F.col("id").alias("customer_id"), p.alias("p"))
            .select("customer_id", "p.start_date", "p.end_date"))


def run_current_billing_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_periods(Tables(spark, data_dir))


_PERIOD_SQL = """
periods AS (
  SELECT id AS customer_id, d, h, m0,
         CASE WHEN make_timestamp(year(m0), month(m0), least(d, day(last_day(m0))), h, 0, 0)
                   >= TIMESTAMP '2024-12-15 12:00:00' THEN m0 ELSE m0 + INTERVAL 1 MONTH END AS em
  FROM (SELECT id, customer_bill_period_end_day AS d, COALESCE(customer_bill_period_end_hour, 0) AS h,
               DATE '2024-12-01' AS m0
        FROM tenant_customer WHERE customer_bill_period_end_day IS NOT NULL)
), bounds AS (
  SELECT customer_id,
         CAST(make_timestamp(year(em - INTERVAL 1 MONTH), month(em - INTERVAL 1 MONTH),
                        least(d, day(last_day(em - INTERVAL 1 MONTH))), h, 0, 0) AS TIMESTAMP) AS start_date,
         CAST(make_timestamp(year(em), month(em), least(d, day(last_day(em))), h, 0, 0) AS TIMESTAMP) AS end_date
  FROM periods
)"""

CURRENT_BILLING_PERIOD_SQL = f"WITH {_PERIOD_SQL.strip()} SELECT customer_id, start_date, end_date FROM bounds"


def cycle_usage(t: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each device's usage inside its customer's current billing period.

    Every current period starts at most 62 days before ``as_of`` and ends at
    most 32 days after it, so the usage scan is narrowed to that window first
    (pushed into the parquet reader). Period bounds fall on whole hours, so a
    record lies in a period exactly when its hour does: usage is reduced to one
    row per device and hour (a map-side aggregate) before meeting the periods.
    """
    when = parse_ts(as_of)
    lo, hi = when - dt.timedelta(days=62), when + dt.timedelta(days=32)
    usage = t.device_usage.where((F.col("usage_date") >= ts_ntz(lo)) & (F.col("usage_date") < ts_ntz(hi)))
    rows = distinct_usage(usage, ["data_usage", "usage_date"], t.usage_unique)
    hourly = rows.groupBy("family", "device_id", hour_of(F.col("usage_date")).alias("hour")) \
        .agg(F.sum(F.coalesce("data_usage", F.lit(0))).alias("bytes"))
    dev = devices(t.m2m_device, t.mobility_device, ["customer_id", "service_provider_id"]) \
        .where(F.col("customer_id").isNotNull())
    dev = dev.join(customer_periods(t, as_of), "customer_id", "inner")
    hit = hourly.join(dev, ["family", "device_id"], "inner") \
        .where((F.col("hour") >= F.col("start_date")) & (F.col("hour") < F.col("end_date")))
    per_device = hit.groupBy("family", "device_id", "customer_id", "service_provider_id", "start_date", "end_date") \
        .agg(F.sum("bytes").cast("bigint").alias("cycle_usage_bytes"))
    sp = fixed_dim(t.service_provider.select(F.col("id").alias("service_provider_id"), "integration_id"),
                   "service_provider")
    out = per_device.join(sp, "service_provider_id", "left")
    return out.select("family", "device_id", "customer_id", "start_date", "end_date", "cycle_usage_bytes",
                      bytes_to_mb(F.col("cycle_usage_bytes"), F.col("integration_id")).alias("cycle_usage_mb"))


def run_customer_current_cycle_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return cycle_usage(Tables(spark, data_dir))


CUSTOMER_CURRENT_CYCLE_USAGE_SQL = f"""
WITH {_PERIOD_SQL.strip()}, {USAGE_ROWS_SQL.strip()}, {DEVICES_SQL.strip()}
SELECT d.family, d.device_id, d.customer_id, b.start_date, b.end_date,
       CAST(SUM(COALESCE(u.data_usage, 0)) AS BIGINT) AS cycle_usage_bytes,
       {MB_SQL.format(i='ANY_VALUE(sp.integration_id)', b='SUM(COALESCE(u.data_usage, 0))')} AS cycle_usage_mb
FROM devices d
JOIN bounds b ON b.customer_id = d.customer_id
JOIN usage_rows u ON u.family = d.family AND u.device_id = d.device_id
     AND u.usage_date >= b.start_date AND u.usage_date < b.end_date
LEFT JOIN service_provider sp ON sp.id = d.service_provider_id
GROUP BY d.family, d.device_id, d.customer_id, b.start_date, b.end_date
"""


# ------------------------------------------------------- billing_period_bounds

def billing_period_bounds(t: Tables, bill_month: str = "2024-11") -> DataFrame:
    """Earliest start and latest end of all carriers' cycles for one bill month."""
    year, mon = (int(x) for x in bill_month.split("-")[:2])
    this_month = F.make_date(F.lit(year), F.lit(mon), F.lit(1))
    sp = t.service_provider.where(F.col("bill_period_end_day").isNotNull())
    end = period_end_in_month(this_month, F.col("bill_period_end_day"), F.col("bill_period_end_hour"))
    start = period_end_in_month(F.add_months(this_month, -1), F.col("bill_period_end_day"),
                                F.col("bill_period_end_hour"))
    agg = sp.agg(F.min(start).alias("period_start"), F.max(end).alias("period_end"),
                 F.count(F.lit(1)).alias("providers"))
    return agg.select(F.lit(year).cast("int").alias("bill_year"), F.lit(mon).cast("int").alias("bill_month"),
                      "period_start", "period_end", "providers")


def run_billing_period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing_period_bounds(Tables(spark, data_dir))


BILLING_PERIOD_BOUNDS_SQL = """
WITH p AS (
  SELECT bill_period_end_day AS d, COALESCE(bill_period_end_hour, 0) AS h FROM service_provider
  WHERE bill_period_end_day IS NOT NULL
)
SELECT 2024 AS bill_year, 11 AS bill_month,
       CAST(MIN(make_timestamp(2024, 10, least(d, 31), h, 0, 0)) AS TIMESTAMP) AS period_start,
       CAST(MAX(make_timestamp(2024, 11, least(d, 30), h, 0, 0)) AS TIMESTAMP) AS period_end,
       COUNT(*) AS providers
FROM p
"""


# ------------------------------------------ approx_active_devices_per_provider_month

def active_devices_per_provider_month(t: Tables) -> DataFrame:
    """Distinct devices with usage per carrier and month.

    Usage is first reduced to distinct (device, month) pairs, which combine on
    the map side; only those pairs meet the device table. The count on the
    reduced pairs is exact and costs no more than a sketch would here, since a
    sketch would still need the device join to learn each record's carrier.
    """
    pairs = (t.device_usage.select("m2m_device_id", "mobility_device_id", "usage_date")
             .where(F.col("usage_date").isNotNull())
             .select(F.when(F.col("m2m_device_id").isNotNull(), F.lit("m2m"))
                      .when(F.col("mobility_device_id").isNotNull(), F.lit("mobility")).alias("family"),
                     F.coalesce("m2m_device_id", "mobility_device_id").alias("device_id"),
                     F.year("usage_date").alias("bill_year"), F.month("usage_date").alias("bill_month"))
             .where(F.col("family").isNotNull())
             .distinct())
    dev = devices(t.m2m_device, t.mobility_device, ["service_provider_id"])
    joined = pairs.join(dev, ["family", "device_id"], "inner")
    return (joined.groupBy("service_provider_id", "bill_year", "bill_month")
            .agg(F.count(F.lit(1)).alias("active_devices")))


def run_approx_active_devices_per_provider_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_devices_per_provider_month(Tables(spark, data_dir))


APPROX_ACTIVE_DEVICES_PER_PROVIDER_MONTH_SQL = f"""
WITH {USAGE_ROWS_SQL.strip()}, {DEVICES_SQL.strip()}
SELECT d.service_provider_id, CAST(year(u.usage_date) AS INT) AS bill_year,
       CAST(month(u.usage_date) AS INT) AS bill_month,
       COUNT(DISTINCT (u.family, u.device_id)) AS active_devices
FROM usage_rows u JOIN devices d ON d.family = u.family AND d.device_id = u.device_id
WHERE u.usage_date IS NOT NULL
GROUP BY 1, 2, 3
"""
