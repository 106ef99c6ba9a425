"""Inventory views over both device families: usage lists, activation lists,
plan shares, duplicate SIMs, archive requests, the denormalized SIM inventory
and the billing-facing status.

The device tables grow with the fleet, so joins between them and customers are
left to the planner (adaptive execution broadcasts only what it measures as
small); carriers and rate plans are fixed-size and broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_ratio
from ..functions.periods import parse_ts, ts_ntz
from ..functions.units import bytes_to_mb
from ..operators.devices import devices, history_device_key, norm_status
from ..operators.joins import fixed_dim, top1
from ..sources.tables import Tables
from .pools import SHARE_SQL
from .usage import DEVICES_SQL, MB_SQL

DEFAULT_AS_OF = "2024-12-15 12:00:00"


def _providers(t: Tables, *cols: str) -> DataFrame:
    sp = t.service_provider.select(F.col("id").alias("service_provider_id"), *cols)
    return fixed_dim(sp, "service_provider")


def _plans(t: Tables, *cols: str) -> DataFrame:
    rp = t.rate_plan.select(F.col("id").alias("customer_rate_plan_id"), *cols)
    return fixed_dim(rp, "rate_plan")


def _customers(t: Tables, *cols: str) -> DataFrame:
    return t.tenant_customer.select(F.col("id").alias("customer_id"), *cols)


def _usage_mb() -> F.Column:
    return bytes_to_mb(F.col("carrier_cycle_usage"), F.col("integration_id"))


# ---------------------------------------------------------- daily_usage_report

def daily_usage(t: Tables) -> DataFrame:
    """Each active device's carrier-cycle usage in megabytes with SMS and sessions."""
    dev = devices(t.m2m_device, t.mobility_device,
                  ["iccid", "service_provider_id", "customer_id", "carrier_cycle_usage", "ctd_sms_usage",
                   "ctd_session_count", "is_active"]).where(F.col("is_active"))
    out = dev.join(_providers(t, "integration_id"), "service_provider_id", "left") \
             .join(_customers(t, "customer_name"), "customer_id", "left")
    return out.select("family", "device_id", "iccid", "service_provider_id", "customer_name",
                      _usage_mb().alias("usage_mb"), "ctd_sms_usage", "ctd_session_count")


def run_daily_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_usage(Tables(spark, data_dir))


DAILY_USAGE_REPORT_SQL = f"""
WITH {DEVICES_SQL.strip()}
SELECT d.family, d.device_id, d.iccid, d.service_provider_id, c.customer_name,
       {MB_SQL.format(i='sp.integration_id', b='d.carrier_cycle_usage')} AS usage_mb,
       d.ctd_sms_usage, d.ctd_session_count
FROM devices d
LEFT JOIN service_provider sp ON sp.id = d.service_provider_id
LEFT JOIN tenant_customer c ON c.id = d.customer_id
WHERE d.is_active
"""


# ----------------------------------------------------------- zero_usage_report

def zero_usage(t: Tables) -> DataFrame:
    """Active devices with no carrier-cycle usage."""
    dev = devices(t.m2m_device, t.mobility_device,
                  ["iccid", "sim_status", "customer_id", "last_usage_date", "carrier_cycle_usage", "is_active"])
    return dev.where(F.col("is_active") & (F.coalesce("carrier_cycle_usage", F.lit(0)) == 0)) \
              .select("family", "device_id", "iccid", "sim_status", "customer_id", "last_usage_date")


def run_zero_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return zero_usage(Tables(spark, data_dir))


ZERO_USAGE_REPORT_SQL = f"""
WITH {DEVICES_SQL.strip()}
SELECT family, device_id, iccid, sim_status, customer_id, last_usage_date FROM devices
WHERE is_active AND COALESCE(carrier_cycle_usage, 0) = 0
"""


# ---------------------------------------------------------- high_usage_scatter

def high_usage_scatter(t: Tables) -> DataFrame:
    """Usage-versus-sessions points of active, activated devices."""
    dev = devices(t.m2m_device, t.mobility_device,
                  ["service_provider_id", "sim_status", "carrier_cycle_usage", "ctd_session_count", "is_active"])
    dev = dev.where(F.col("is_active") & (norm_status(F.col("sim_status")) == "activated"))
    out = dev.join(_providers(t, "integration_id"), "service_provider_id", "left")
    return out.select("family", "device_id", _usage_mb().alias("usage_mb"),
                      F.coalesce("ctd_session_count", F.lit(0)).cast("bigint").alias("sessions"))


def run_high_usage_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_usage_scatter(Tables(spark, data_dir))


HIGH_USAGE_SCATTER_SQL = f"""
WITH {DEVICES_SQL.strip()}
SELECT d.family, d.device_id, {MB_SQL.format(i='sp.integration_id', b='d.carrier_cycle_usage')} AS usage_mb,
       CAST(COALESCE(d.ctd_session_count, 0) AS BIGINT) AS sessions
FROM devices d LEFT JOIN service_provider sp ON sp.id = d.service_provider_id
WHERE d.is_active AND lower(trim(d.sim_status)) = 'activated'
"""


# -------------------------------------------------- high_usage_first_per_value

def high_usage_first_per_value(t: Tables) -> DataFrame:
    """Mobility high-usage chart: per distinct usage in MB, the largest session count."""
    dev = t.mobility_device.where(F.col("is_active")) \
        .select("service_provider_id", "carrier_cycle_usage", "ctd_session_count")
    dev = dev.join(_providers(t, "integration_id"), "service_provider_id", "left")
    return (dev.groupBy(_usage_mb().alias("usage_mb"))
            .agg(F.max(F.coalesce("ctd_session_count", F.lit(0))).cast("bigint").alias("sessions"),
                 F.count(F.lit(1)).alias("devices")))


def run_high_usage_first_per_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_usage_first_per_value(Tables(spark, data_dir))


HIGH_USAGE_FIRST_PER_VALUE_SQL = f"""
SELECT {MB_SQL.format(i='sp.integration_id', b='d.carrier_cycle_usage')} AS usage_mb,
       CAST(MAX(COALESCE(d.ctd_session_count, 0)) AS BIGINT) AS sessions, COUNT(*) AS devices
FROM mobility_device d LEFT JOIN service_provider sp ON sp.id = d.service_provider_id
WHERE d.is_active
GROUP BY 1
"""


# ------------------------------------------------------ newly_activated_report

def newly_activated(t: Tables, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Active devices activated within ``days`` days up to ``as_of`` (both ends included)."""
    end = parse_ts(as_of)
    start = end - dt.timedelta(days=days)
    dev = devices(t.m2m_device, t.mobility_device, ["iccid", "date_activated", "customer_id", "is_active"])
    return dev.where(F.col("is_active") & F.col("date_activated").between(ts_ntz(start), ts_ntz(end))) \
              .select("family", "device_id", "iccid", "date_activated", "customer_id")


def run_newly_activated_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return newly_activated(Tables(spark, data_dir))


NEWLY_ACTIVATED_REPORT_SQL = f"""
WITH {DEVICES_SQL.strip()}
SELECT family, device_id, iccid, date_activated, customer_id FROM devices
WHERE is_active AND date_activated >= TIMESTAMP '2024-12-15 12:00:00' - INTERVAL 30 DAY
  AND date_activated <= TIMESTAMP '2024-12-15 12:00:00'
"""


# ------------------------------------------------------- rate_plan_limit_report

def rate_plan_limit(t: Tables) -> DataFrame:
    """Active m2m SIMs, usage and sessions by carrier, account, customer and plan size."""
    dev = t.m2m_device.where(F.col("is_active")).select(
        "service_provider_id", "account_number", "customer_id", "customer_rate_plan_id",
        "carrier_cycle_usage", "ctd_session_count")
    dev = dev.join(_plans(t, "plan_mb"), "customer_rate_plan_id", "left")
    per_group = (dev.groupBy("service_provider_id", "account_number", "customer_id", "plan_mb")
                 .agg(F.count(F.lit(1)).alias("sim_count"),
                      F.sum(F.coalesce("carrier_cycle_usage", F.lit(0))).cast("bigint").alias("carrier_cycle_usage"),
                      F.sum(F.coalesce("ctd_session_count", F.lit(0))).cast("bigint").alias("ctd_session_count")))
    out = per_group.join(_providers(t, "service_provider_name"), "service_provider_id", "left") \
                   .join(_customers(t, "customer_name", "tenant_id"), "customer_id", "left")
    return out.select("service_provider_id", "account_number", "customer_id", "plan_mb", "service_provider_name",
                      "customer_name", "tenant_id", "sim_count", "carrier_cycle_usage", "ctd_session_count")


def run_rate_plan_limit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_plan_limit(Tables(spark, data_dir))


RATE_PLAN_LIMIT_REPORT_SQL = """
SELECT d.service_provider_id, d.account_number, d.customer_id, rp.plan_mb,
       ANY_VALUE(sp.service_provider_name) AS service_provider_name,
       ANY_VALUE(c.customer_name) AS customer_name, ANY_VALUE(c.tenant_id) AS tenant_id,
       COUNT(*) AS sim_count,
       CAST(SUM(COALESCE(d.carrier_cycle_usage, 0)) AS BIGINT) AS carrier_cycle_usage,
       CAST(SUM(COALESCE(d.ctd_session_count, 0)) AS BIGINT) AS ctd_session_count
FROM m2m_device d
LEFT JOIN rate_plan rp ON rp.id = d.customer_rate_plan_id
LEFT JOIN service_provider sp ON sp.id = d.service_provider_id
LEFT JOIN tenant_customer c ON c.id = d.customer_id
WHERE d.is_active
GROUP BY d.service_provider_id, d.account_number, d.customer_id, rp.plan_mb
"""


# -------------------------------------------------------------- rate_plan_share

def rate_plan_share(t: Tables) -> DataFrame:
    """Active SIMs per plan size and each size's share of all active SIMs."""
    active = devices(t.m2m_device, t.mobility_device, ["customer_rate_plan_id", "is_active"]).where(F.col("is_active"))
    dev = active.join(_plans(t, "plan_mb"), "customer_rate_plan_id", "left")
    per_size = dev.groupBy("plan_mb").agg(F.count(F.lit(1)).alias("sim_count"))
    # The total is one scalar subquery kept in a column, so it is computed once.
    total = active.select(F.count(F.lit(1))).scalar()
    return per_size.withColumn("_total", total).select(
        "plan_mb", "sim_count", round_ratio(F.col("sim_count") * 100, F.col("_total"), 2).cast("decimal(18,2)")
        .alias("share_percent"))


def run_rate_plan_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_plan_share(Tables(spark, data_dir))


RATE_PLAN_SHARE_SQL = f"""
WITH {DEVICES_SQL.strip()},
a AS (SELECT rp.plan_mb FROM devices d LEFT JOIN rate_plan rp ON rp.id = d.customer_rate_plan_id WHERE d.is_active)
SELECT plan_mb, COUNT(*) AS sim_count,
       {SHARE_SQL.format(n='COUNT(*)', d='(SELECT COUNT(*) FROM a)')} AS share_percent
FROM a GROUP BY plan_mb
"""


# ------------------------------------------------------------ customer_sim_count

def customer_sim_count(t: Tables) -> DataFrame:
    """Per billing account: customers sharing it and SIMs those customers hold."""
    cust = t.tenant_customer.where(F.col("rev_customer_id").isNotNull()) \
        .select(F.col("id").alias("customer_id"), "rev_customer_id")
    dev = devices(t.m2m_device, t.mobility_device, ["customer_id"]).where(F.col("customer_id").isNotNull())
    per_customer = dev.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    out = cust.join(per_customer, "customer_id", "left")
    return out.groupBy("rev_customer_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("sims"))


def run_customer_sim_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_sim_count(Tables(spark, data_dir))


CUSTOMER_SIM_COUNT_SQL = f"""
WITH {DEVICES_SQL.strip()}
SELECT c.rev_customer_id, COUNT(*) AS customers,
       CAST(COALESCE(SUM((SELECT COUNT(*) FROM devices d WHERE d.customer_id = c.id)), 0) AS BIGINT) AS sims
FROM tenant_customer c WHERE c.rev_customer_id IS NOT NULL
GROUP BY c.rev_customer_id
"""


# ----------------------------------------------------------- iccid_duplicate_report

def iccid_duplicates(t: Tables) -> DataFrame:
    """SIM numbers held by two or more device rows after trimming blanks."""
    dev = devices(t.m2m_device, t.mobility_device, ["iccid"]) \
        .select(F.trim("iccid").alias("iccid"),
                F.concat_ws(":", "family", F.col("device_id").cast("string")).alias("k"))
    out = dev.groupBy("iccid").agg(F.count(F.lit(1)).alias("devices"),
                                   F.array_sort(F.collect_list("k")).alias("keys"))
    return out.where(F.col("devices") >= 2) \
              .select("iccid", "devices", F.concat_ws(",", "keys").alias("device_keys"))


def run_iccid_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return iccid_duplicates(Tables(spark, data_dir))


ICCID_DUPLICATE_REPORT_SQL = f"""
WITH {DEVICES_SQL.strip()}
SELECT trim(iccid) AS iccid, COUNT(*) AS devices,
       string_agg(family || ':' || CAST(device_id AS VARCHAR), ',' ORDER BY family || ':' || CAST(device_id AS VARCHAR))
         AS device_keys
FROM devices GROUP BY trim(iccid) HAVING COUNT(*) >= 2
"""


# -------------------------------------------------- stale_sim_archive_requests

def stale_sim_archive_requests(t: Tables, as_of: str = DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    """One archive request per SIM deactivated for more than ``days`` days."""
    cutoff = parse_ts(as_of) - dt.timedelta(days=days)
    dev = devices(t.m2m_device, t.mobility_device, ["iccid", "sim_status", "modified_date", "created_date"])
    stale = dev.where((norm_status(F.col("sim_status")) == "deactivated")
                      & (F.coalesce("modified_date", "created_date") < ts_ntz(cutoff)))
    first = top1(stale.withColumn("iccid", F.trim("iccid")), ["iccid"], ["family", "device_id"], [])
    return first.select("iccid", F.col("_o0").alias("family"), F.col("_o1").alias("device_id"),
                        F.lit("Archive").alias("change_type"))


def run_stale_sim_archive_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return stale_sim_archive_requests(Tables(spark, data_dir))


STALE_SIM_ARCHIVE_REQUESTS_SQL = f"""
WITH {DEVICES_SQL.strip()},
s AS (
  SELECT trim(iccid) AS iccid, family, device_id,
         row_number() OVER (PARTITION BY trim(iccid) ORDER BY family, device_id) AS rn
  FROM devices
  WHERE lower(trim(sim_status)) = 'deactivated'
    AND COALESCE(modified_date, created_date) < TIMESTAMP '2024-12-15 12:00:00' - INTERVAL 365 DAY
)
SELECT iccid, family, device_id, 'Archive' AS change_type FROM s WHERE rn = 1
"""


# ------------------------------------------------------------ paged_device_list

def paged_devices(t: Tables, page: int = 2, size: int = 50) -> DataFrame:
    """One page of the device list, newest first, with the total number of devices.

    The page comes from a top-k (each partition keeps its best ``(page+1)*size``
    rows); the total is a scalar subquery, so no step moves all rows to one task.
    """
    dev = devices(t.m2m_device, t.mobility_device, ["iccid", "created_date"])
    ordered = dev.orderBy(F.col("created_date").desc_nulls_last(), F.col("family").asc(),
                          F.col("device_id").desc())
    top = ordered.limit((page + 1) * size).offset(page * size)
    total = dev.select(F.count(F.lit(1))).scalar()
    # The window sees only the page's rows (at most ``size``).
    page_order = Window.orderBy(F.col("created_date").desc_nulls_last(), F.col("family").asc(),
                                F.col("device_id").desc())
    numbered = top.withColumn("row_no", F.lit(page * size) + F.row_number().over(page_order))
    return numbered.select(F.col("row_no").cast("bigint"), "family", "device_id", "iccid",
                           total.alias("total"))


def run_paged_device_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return paged_devices(Tables(spark, data_dir))


PAGED_DEVICE_LIST_SQL = f"""
WITH {DEVICES_SQL.strip()},
o AS (
  SELECT row_number() OVER (ORDER BY created_date DESC NULLS LAST, family ASC, device_id DESC) AS row_no,
         family, device_id, iccid FROM devices
)
SELECT row_no, family, device_id, iccid, (SELECT COUNT(*) FROM devices) AS total
FROM o WHERE row_no BETWEEN 101 AND 150
"""


# ------------------------------------------------ approx_usage_quantiles_per_plan

def usage_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of carrier-cycle usage of active devices per rate plan.

    ``percentile_approx`` keeps a mergeable quantile sketch per plan, so a plan
    holding a large share of the fleet is summarised on the map side instead of
    being sorted in one task; values are taken from the data.
    """
    dev = devices(t.m2m_device, t.mobility_device, ["customer_rate_plan_id", "carrier_cycle_usage", "is_active"])
    dev = dev.where(F.col("is_active") & F.col("customer_rate_plan_id").isNotNull()
                    & F.col("carrier_cycle_usage").isNotNull())
    q = F.percentile_approx("carrier_cycle_usage", [0.5, 0.9, 0.99], accuracy)
    out = dev.groupBy("customer_rate_plan_id").agg(F.count(F.lit(1)).alias("devices"), q.alias("q"))
    return out.select("customer_rate_plan_id", "devices",
                      F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
                      F.col("q")[2].cast("bigint").alias("p99"))


def run_approx_usage_quantiles_per_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_quantiles(Tables(spark, data_dir))


# ----------------------------------------------------------- sim_inventory_build

def status_dates(history: DataFrame) -> DataFrame:
    """First activation and last deactivation per device from keyed status history."""
    h = history.where(F.col("date_of_change").isNotNull())
    s = norm_status(F.col("current_status"))
    return h.groupBy("family", "device_id").agg(
        F.min(F.when(s == "activated", F.col("date_of_change"))).alias("first_activated_date"),
        F.max(F.when(s == "deactivated", F.col("date_of_change"))).alias("last_deactivated_date"))


INVENTORY_DEVICE_COLUMNS = ["iccid", "service_provider_id", "sim_status", "customer_id", "customer_rate_plan_id",
                            "carrier_cycle_usage", "is_active"]


def inventory_rows(dev: DataFrame, t: Tables) -> DataFrame:
    """Inventory rows of the devices in ``dev`` (``family``, ``device_id`` and the device columns).

    Used for the full build and for incremental refreshes of changed devices;
    the status-history dates are aggregated only for the devices present.
    """
    history = history_device_key(t.device_status_history).join(dev.select("family", "device_id"),
                                                                ["family", "device_id"], "left_semi")
    out = (dev.join(_providers(t, F.col("display_name").alias("service_provider_name"), "integration_id"),
                    "service_provider_id", "left")
           .join(_customers(t, "customer_name"), "customer_id", "left")
           .join(_plans(t, "rate_plan_code", "plan_mb"), "customer_rate_plan_id", "left")
           .join(status_dates(history), ["family", "device_id"], "left"))
    return out.select("family", "device_id", "iccid", "service_provider_id", "service_provider_name",
                      "integration_id", "sim_status", "customer_id", "customer_name", "rate_plan_code", "plan_mb",
                      _usage_mb().alias("carrier_cycle_usage_mb"), "first_activated_date",
                      "last_deactivated_date", "is_active")


def sim_inventory(t: Tables) -> DataFrame:
    """The denormalized SIM inventory row of every device of both families."""
    return inventory_rows(devices(t.m2m_device, t.mobility_device, INVENTORY_DEVICE_COLUMNS), t)


def run_sim_inventory_build(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Build the inventory and commit it as a new version of table ``sim_inventory``."""
    from ..session import work_dir
    from ..sinks.store import TableStore
    store = TableStore(spark, store_root or work_dir(spark, "sim_inventory"))
    store.write("sim_inventory", sim_inventory(Tables(spark, data_dir)))
    return store.read("sim_inventory")


SIM_INVENTORY_BUILD_SQL = f"""
WITH {DEVICES_SQL.strip()},
h AS (
  SELECT CASE WHEN device_id IS NOT NULL THEN 'm2m' WHEN mobility_device_id IS NOT NULL THEN 'mobility' END AS family,
         COALESCE(device_id, mobility_device_id) AS device_id,
         MIN(CASE WHEN lower(trim(current_status)) = 'activated' THEN date_of_change END) AS first_activated_date,
         MAX(CASE WHEN lower(trim(current_status)) = 'deactivated' THEN date_of_change END) AS last_deactivated_date
  FROM device_status_history GROUP BY 1, 2
)
SELECT d.family, d.device_id, d.iccid, d.service_provider_id, sp.display_name AS service_provider_name,
       sp.integration_id, d.sim_status, d.customer_id, c.customer_name, rp.rate_plan_code, rp.plan_mb,
       {MB_SQL.format(i='sp.integration_id', b='d.carrier_cycle_usage')} AS carrier_cycle_usage_mb,
       h.first_activated_date, h.last_deactivated_date, d.is_active
FROM devices d
LEFT JOIN service_provider sp ON sp.id = d.service_provider_id
LEFT JOIN tenant_customer c ON c.id = d.customer_id
LEFT JOIN rate_plan rp ON rp.id = d.customer_rate_plan_id
LEFT JOIN h ON h.family = d.family AND h.device_id = d.device_id
"""


# --------------------------------------------------------- rev_status_derivation

def rev_status(t: Tables) -> DataFrame:
    """Billing-facing status: 'C' for a cancel not undone by a later unknown, else the SIM status."""
    h = history_device_key(t.device_status_history)
    cur, prev = norm_status(F.col("current_status")), norm_status(F.col("previous_status"))
    dated = F.col("date_of_change").isNotNull()
    flags = h.groupBy("family", "device_id").agg(
        F.max((cur == "unknown") & (prev == "c") & dated).alias("a"),
        F.max(F.when((cur == "c") & (prev != "c") & dated, F.col("date_of_change"))).alias("t_cancel"),
        F.max(F.when((cur == "unknown") & (prev != "c") & dated, F.col("date_of_change"))).alias("t_unknown"))
    dev = devices(t.m2m_device, t.mobility_device, ["sim_status"])
    out = dev.join(flags, ["family", "device_id"], "left")
    t_unknown = F.coalesce(F.col("t_unknown"), ts_ntz("1970-01-01 00:00:00"))
    is_c = F.coalesce(F.col("a"), F.lit(False)) & F.coalesce(t_unknown < F.col("t_cancel"), F.lit(False))
    return out.select("family", "device_id", F.when(is_c, F.lit("C")).otherwise(F.col("sim_status")).alias("rev_status"))


def run_rev_status_derivation(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev_status(Tables(spark, data_dir))


REV_STATUS_DERIVATION_SQL = f"""
WITH {DEVICES_SQL.strip()},
h AS (
  SELECT CASE WHEN device_id IS NOT NULL THEN 'm2m' WHEN mobility_device_id IS NOT NULL THEN 'mobility' END AS family,
         COALESCE(device_id, mobility_device_id) AS device_id,
         lower(trim(current_status)) AS cur, lower(trim(previous_status)) AS prev, date_of_change
  FROM device_status_history
)
SELECT d.family, d.device_id,
  CASE WHEN EXISTS (SELECT 1 FROM h WHERE h.family = d.family AND h.device_id = d.device_id
                    AND h.cur = 'unknown' AND h.prev = 'c' AND h.date_of_change IS NOT NULL)
        AND COALESCE((SELECT MAX(date_of_change) FROM h WHERE h.family = d.family AND h.device_id = d.device_id
                      AND h.cur = 'unknown' AND h.prev <> 'c'), TIMESTAMP '1970-01-01')
            < (SELECT MAX(date_of_change) FROM h WHERE h.family = d.family AND h.device_id = d.device_id
               AND h.cur = 'c' AND h.prev <> 'c')
       THEN 'C' ELSE d.sim_status END AS rev_status
FROM devices d
"""


# ---------------------------------------------------- inventory_customer_refresh

def customer_refresh(t: Tables, mark: str = "2024-10-01 00:00:00") -> DataFrame:
    """Customer columns for the inventory rows of customers changed after ``mark``."""
    changed = t.tenant_customer.where(F.col("modified_date") > ts_ntz(mark)) \
        .select(F.col("id").alias("customer_id"), "customer_name", "rev_customer_id", "tenant_id")
    dev = devices(t.m2m_device, t.mobility_device, ["customer_id"]).where(F.col("customer_id").isNotNull())
    return dev.join(changed, "customer_id", "inner") \
              .select("family", "device_id", "customer_id", "customer_name", "rev_customer_id", "tenant_id")


def run_inventory_customer_refresh(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Update the customer columns of the stored inventory for changed customers.

    The inventory is built (or read from ``store_root``), the changed rows are
    merged by device, and the changes are returned.
    """
    from ..session import work_dir
    from ..sinks.store import TableStore
    t = Tables(spark, data_dir)
    store = TableStore(spark, store_root or work_dir(spark, "inventory_refresh"))
    if not store.exists("sim_inventory"):
        store.write("sim_inventory", sim_inventory(t))
    changes = customer_refresh(t)
    inv = store.read("sim_inventory")
    updated = inv.join(changes.select("family", "device_id", "customer_id",
                                      F.col("customer_name").alias("_new_name")),
                       ["family", "device_id", "customer_id"], "inner") \
        .withColumn("customer_name", F.col("_new_name")).drop("_new_name").select(*inv.columns)
    store.upsert("sim_inventory", updated, ["family", "device_id"])
    return changes


INVENTORY_CUSTOMER_REFRESH_SQL = f"""
WITH {DEVICES_SQL.strip()}
SELECT d.family, d.device_id, d.customer_id, c.customer_name, c.rev_customer_id, c.tenant_id
FROM devices d JOIN tenant_customer c ON c.id = d.customer_id
WHERE c.modified_date > TIMESTAMP '2024-10-01 00:00:00'
"""
