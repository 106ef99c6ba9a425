"""Shared data pools: per-pool usage and allocation, per-device pool report,
top pools by percent used, and mobility pool-group summary.

A pool row is an active device in a customer rate pool whose carrier is
active and whose customer rate plan is an active plan; the pool is
``(customer_rate_pool_id, service_provider_id)`` across both families.
Byte sums are kept as ``decimal(38,0)`` so pool totals never overflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_ratio, to_units
from ..functions.periods import current_billing_period
from ..functions.units import bytes_to_mb
from ..operators.devices import devices
from ..operators.joins import fixed_dim
from ..sources.tables import Tables
from .usage import DEVICES_SQL, MB_SQL

ALLOC = "decimal(38,10)"

# DuckDB: round half up(u / a * 100, 2) with integer arithmetic (u has 3 decimals, a has 10).
PCT_SQL = ("CAST(CAST(((CAST({u} * 1000 AS HUGEINT) * 200000000000 + CAST({a} * 10000000000 AS HUGEINT))"
           " // (2 * CAST({a} * 10000000000 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))")
# DuckDB: round half up(n * 100 / d, 2) for integers n, d > 0.
SHARE_SQL = "CAST(CAST(((CAST({n} AS HUGEINT) * 20000 + {d}) // (2 * {d})) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))"


def pool_rows(t: Tables) -> DataFrame:
    dev = devices(t.m2m_device, t.mobility_device,
                  ["service_provider_id", "customer_rate_pool_id", "customer_rate_plan_id", "carrier_cycle_usage",
                   "is_active"])
    dev = dev.where(F.col("is_active") & F.col("customer_rate_pool_id").isNotNull())
    sp = fixed_dim(t.service_provider.where(F.col("is_active")).select(
        F.col("id").alias("service_provider_id"), F.col("display_name").alias("service_provider_name"),
        "integration_id"), "service_provider")
    rp = fixed_dim(t.rate_plan.where(F.col("is_active")).select(
        F.col("id").alias("customer_rate_plan_id"), "plan_mb"), "rate_plan")
    return dev.join(sp, "service_provider_id", "inner").join(rp, "customer_rate_plan_id", "inner")


_POOL_ROWS_SQL = f"""
{DEVICES_SQL.strip()},
pr AS (
  SELECT d.*, sp.display_name AS service_provider_name, sp.integration_id, rp.plan_mb
  FROM devices d JOIN service_provider sp ON sp.id = d.service_provider_id AND sp.is_active
  JOIN rate_plan rp ON rp.id = d.customer_rate_plan_id AND rp.is_active
  WHERE d.is_active AND d.customer_rate_pool_id IS NOT NULL
)"""


def _pool_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_rate_pool_id", "service_provider_id").agg(
        F.sum(F.coalesce("carrier_cycle_usage", F.lit(0)).cast("decimal(38,0)")).alias("pool_bytes"),
        F.sum("plan_mb").cast(ALLOC).alias("pool_allocation_mb"),
        F.max("integration_id").alias("integration_id"))


def _percent(usage_mb: F.Column, alloc_mb: F.Column) -> F.Column:
    """``round half up(usage / allocation * 100, 2)`` exactly; null when allocation is 0."""
    return round_ratio(to_units(usage_mb, 3) * F.lit(10 ** 9).cast("decimal(38,0)"), to_units(alloc_mb, 10), 2) \
        .cast("decimal(18,2)")


# ---------------------------------------------------- customer_pool_aggregate_usage

def pool_aggregate_usage(t: Tables) -> DataFrame:
    """Per pool, family and carrier: device count, bytes and summed plan allocation."""
    rows = pool_rows(t)
    return rows.groupBy("family", "customer_rate_pool_id", "service_provider_id").agg(
        F.max("service_provider_name").alias("service_provider_name"),
        F.max("integration_id").alias("integration_id"),
        F.sum(F.coalesce("carrier_cycle_usage", F.lit(0))).cast("bigint").alias("data_usage_bytes"),
        F.sum("plan_mb").cast(ALLOC).alias("allocation_mb"),
        F.count(F.lit(1)).alias("num_records"))


def run_customer_pool_aggregate_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return pool_aggregate_usage(Tables(spark, data_dir))


CUSTOMER_POOL_AGGREGATE_USAGE_SQL = f"""
WITH {_POOL_ROWS_SQL.strip()}
SELECT family, customer_rate_pool_id, service_provider_id, ANY_VALUE(service_provider_name) AS service_provider_name,
       ANY_VALUE(integration_id) AS integration_id,
       CAST(SUM(COALESCE(carrier_cycle_usage, 0)) AS BIGINT) AS data_usage_bytes,
       CAST(SUM(plan_mb) AS DECIMAL(38,10)) AS allocation_mb, COUNT(*) AS num_records
FROM pr GROUP BY 1, 2, 3
"""


# -------------------------------------------------- customer_rate_pool_usage_report

def pool_usage_report(t: Tables) -> DataFrame:
    """Per pooled device: its usage, its pool's usage, allocation, MB left and percent used."""
    rows = pool_rows(t)
    pools = _pool_totals(rows).withColumn(
        "pool_usage_mb", bytes_to_mb(F.col("pool_bytes"), F.col("integration_id"))).drop("integration_id")
    out = rows.join(pools, ["customer_rate_pool_id", "service_provider_id"], "inner")
    left = (F.col("pool_allocation_mb").cast("decimal(30,10)") - F.col("pool_usage_mb").cast("decimal(30,10)"))
    return out.select(
        "family", "device_id", "customer_rate_pool_id",
        bytes_to_mb(F.col("carrier_cycle_usage"), F.col("integration_id")).alias("device_usage_mb"),
        "pool_usage_mb", "pool_allocation_mb", left.cast(ALLOC).alias("pool_left_mb"),
        _percent(F.col("pool_usage_mb"), F.col("pool_allocation_mb")).alias("pool_usage_percent"))


def run_customer_rate_pool_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pool_usage_report(Tables(spark, data_dir))


_POOLS_SQL = f"""
pools AS (
  SELECT customer_rate_pool_id, service_provider_id,
         {MB_SQL.format(i='ANY_VALUE(integration_id)', b='SUM(COALESCE(carrier_cycle_usage, 0))')} AS pool_usage_mb,
         CAST(SUM(plan_mb) AS DECIMAL(38,10)) AS pool_allocation_mb
  FROM pr GROUP BY 1, 2
)"""

CUSTOMER_RATE_POOL_USAGE_REPORT_SQL = f"""
WITH {_POOL_ROWS_SQL.strip()}, {_POOLS_SQL.strip()}
SELECT pr.family, pr.device_id, pr.customer_rate_pool_id,
       {MB_SQL.format(i='pr.integration_id', b='pr.carrier_cycle_usage')} AS device_usage_mb,
       p.pool_usage_mb, p.pool_allocation_mb,
       CAST(p.pool_allocation_mb - p.pool_usage_mb AS DECIMAL(38,10)) AS pool_left_mb,
       CASE WHEN p.pool_allocation_mb = 0 THEN NULL
            ELSE {PCT_SQL.format(u='p.pool_usage_mb', a='p.pool_allocation_mb')} END AS pool_usage_percent
FROM pr JOIN pools p ON p.customer_rate_pool_id = pr.customer_rate_pool_id
  AND p.service_provider_id = pr.service_provider_id
"""


# -------------------------------------------------------------- top_pools_by_usage

def top_pools(t: Tables, n: int = 12) -> DataFrame:
    """The ``n`` pools with the highest percent of allocation used (a top-k report)."""
    pools = _pool_totals(pool_rows(t)).where(F.col("pool_allocation_mb") != 0)
    pools = pools.withColumn("usage_percent", _percent(bytes_to_mb(F.col("pool_bytes"), F.col("integration_id")),
                                                       F.col("pool_allocation_mb")))
    order = [F.col("usage_percent").desc(), F.col("customer_rate_pool_id").asc(), F.col("service_provider_id").asc()]
    top = pools.orderBy(*order).limit(n)
    # The window sees only the n rows of the top-k.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "customer_rate_pool_id", "service_provider_id", "usage_percent")


def run_top_pools_by_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_pools(Tables(spark, data_dir))


TOP_POOLS_BY_USAGE_SQL = f"""
WITH {_POOL_ROWS_SQL.strip()}, {_POOLS_SQL.strip()},
pct AS (
  SELECT customer_rate_pool_id, service_provider_id,
         {PCT_SQL.format(u='pool_usage_mb', a='pool_allocation_mb')} AS usage_percent
  FROM pools WHERE pool_allocation_mb <> 0
)
SELECT CAST(row_number() OVER (ORDER BY usage_percent DESC, customer_rate_pool_id, service_provider_id) AS INT) AS rank,
       customer_rate_pool_id, service_provider_id, usage_percent
FROM pct ORDER BY rank LIMIT 12
"""


# ------------------------------------------------------------- pool_group_summary

def pool_group_summary(t: Tables) -> DataFrame:
    """Mobility data pools: devices, active devices, bytes and share of all pooled bytes."""
    d = t.mobility_device.select(F.trim("pool_id").alias("pool_id"), "is_active", "carrier_cycle_usage") \
        .where(F.col("pool_id").isNotNull() & (F.col("pool_id") != ""))
    per_pool = d.groupBy("pool_id").agg(
        F.count(F.lit(1)).alias("devices"), F.count_if(F.col("is_active")).alias("active_devices"),
        F.sum(F.coalesce("carrier_cycle_usage", F.lit(0))).cast("bigint").alias("data_usage_bytes"))
    # The total is one scalar subquery kept in a column, so it is computed once.
    total = d.select(F.sum(F.coalesce("carrier_cycle_usage", F.lit(0)).cast("decimal(38,0)"))).scalar()
    share = F.coalesce(round_ratio(F.col("data_usage_bytes") * 100, F.col("_total"), 2), F.lit(0)).cast("decimal(18,2)")
    return per_pool.withColumn("_total", total).withColumn("share_percent", share).drop("_total")


def run_pool_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pool_group_summary(Tables(spark, data_dir))


POOL_GROUP_SUMMARY_SQL = f"""
WITH d AS (
  SELECT trim(pool_id) AS pool_id, is_active, carrier_cycle_usage FROM mobility_device
  WHERE pool_id IS NOT NULL AND trim(pool_id) <> ''
), t AS (SELECT SUM(COALESCE(carrier_cycle_usage, 0)) AS total FROM d)
SELECT pool_id, COUNT(*) AS devices, COUNT(*) FILTER (WHERE is_active) AS active_devices,
       CAST(SUM(COALESCE(carrier_cycle_usage, 0)) AS BIGINT) AS data_usage_bytes,
       CAST(CASE WHEN (SELECT total FROM t) = 0 THEN 0
            ELSE {SHARE_SQL.format(n='SUM(COALESCE(carrier_cycle_usage, 0))', d='(SELECT total FROM t)')}
            END AS DECIMAL(18,2)) AS share_percent
FROM d GROUP BY pool_id
"""


# ---------------------------------------------------------- shared mobility allowances

def shared_usage(t: Tables) -> DataFrame:
    """The carriers' usage of shared mobility plans, blank group and pool ids as null."""
    return t.mobility_device_usage_aggregate.withColumns({c: F.nullif(F.trim(c), F.lit("")) for c in ("data_group_id", "pool_id")})


def devices_by(t: Tables, column: str) -> DataFrame:
    """How many mobility devices share each value of ``column``."""
    ids = t.mobility_device.select(F.nullif(F.trim(column), F.lit("")).alias(column)).where(F.col(column).isNotNull())
    return ids.groupBy(column).agg(F.count("*").alias(f"{column}_devices"))


def pool_groups_with_cycles(t: Tables, as_of: str = "2024-12-15 12:00:00") -> DataFrame:
    """Use and remainder of each shared allowance, with its devices and the carrier's billing cycle."""
    carrier = fixed_dim(t.service_provider.select(
        F.col("id").alias("service_provider_id"), F.col("display_name").alias("service_provider_name"),
        current_billing_period(F.col("bill_period_end_day"), F.col("bill_period_end_hour"), F.lit(as_of).cast("timestamp_ntz")).alias("cycle")),
        "service_provider")
    rows = shared_usage(t).where("pool_id IS NOT NULL OR data_group_id IS NOT NULL")
    rows = (rows.join(carrier, "service_provider_id").join(t.mobility_device.select("billing_account_number"), "billing_account_number", "left_semi")
            .join(devices_by(t, "pool_id"), "pool_id", "left").join(devices_by(t, "data_group_id"), "data_group_id", "left"))
    used, limit = F.coalesce("data_usage", F.lit(0)), F.nullif("data_total", F.lit(0))
    return rows.select(
        "id", "foundation_account_number", "billing_account_number", "data_group_id", "pool_id", "data_usage",
        F.col("data_total").alias("plan_limit_bytes"), (limit - used).alias("data_remaining"),
        round_ratio(used.cast("decimal(38,0)") * 100, limit, 2).cast("decimal(18,2)").alias("data_usage_percentage"),
        round_ratio((limit - used).cast("decimal(38,0)") * 100, limit, 2).cast("decimal(18,2)").alias("data_remaining_percentage"),
        "service_provider_name", F.coalesce("pool_id_devices", F.lit(0)).alias("pool_device_count"),
        F.coalesce("data_group_id_devices", F.lit(0)).alias("data_group_device_count"), "created_date", "is_active",
        F.col("cycle.start_date").alias("billing_cycle_start_date"), F.col("cycle.end_date").alias("billing_cycle_end_date"))


def run_pool_group_summary_with_billing_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pool_groups_with_cycles(Tables(spark, data_dir))


# DuckDB: n * 100 / d rounded half away from zero to 2 decimals, for integers n of any sign and d > 0.
_SIGNED_PERCENT_SQL = ("CAST(sign({n}) * ((abs(CAST({n} AS HUGEINT)) * 20000 + {d}) // (2 * {d})) * 0.01 AS DECIMAL(18,2))")
_SHARED_SQL = """
a AS (SELECT * REPLACE (NULLIF(trim(data_group_id), '') AS data_group_id, NULLIF(trim(pool_id), '') AS pool_id) FROM mobility_device_usage_aggregate),
m AS (SELECT * REPLACE (NULLIF(trim(data_group_id), '') AS data_group_id, NULLIF(trim(pool_id), '') AS pool_id) FROM mobility_device)"""

POOL_GROUP_SUMMARY_WITH_BILLING_CYCLES_SQL = f"""
WITH {_SHARED_SQL.strip()},
day AS (SELECT TIMESTAMP '2024-12-15 12:00:00' AS as_of),
ends AS (
  SELECT p.id, k, CASE WHEN bill_period_end_day IS NOT NULL THEN
         make_timestamp(year(first), month(first), least(bill_period_end_day, day(last_day(first))), COALESCE(bill_period_end_hour, 0), 0, 0) END AS e
  FROM service_provider p, (SELECT k, CAST(date_trunc('month', as_of) AS DATE) + to_months(CAST(k AS INT)) AS first FROM day, range(-1, 2) r(k)) months
),
cycle AS (
  SELECT now.id, CASE WHEN now.e >= as_of THEN before.e ELSE now.e END AS s, CASE WHEN now.e >= as_of THEN now.e ELSE after.e END AS e
  FROM day, ends now JOIN ends before ON before.id = now.id AND before.k = -1 JOIN ends after ON after.id = now.id AND after.k = 1 WHERE now.k = 0
),
x AS (SELECT *, COALESCE(data_usage, 0) AS used, NULLIF(data_total, 0) AS lim FROM a WHERE pool_id IS NOT NULL OR data_group_id IS NOT NULL)
SELECT x.id, foundation_account_number, billing_account_number, data_group_id, pool_id, data_usage, data_total AS plan_limit_bytes,
       lim - used AS data_remaining, {_SIGNED_PERCENT_SQL.format(n="used", d="lim")} AS data_usage_percentage,
       {_SIGNED_PERCENT_SQL.format(n="(lim - used)", d="lim")} AS data_remaining_percentage, p.display_name AS service_provider_name,
       (SELECT COUNT(*) FROM m WHERE m.pool_id = x.pool_id) AS pool_device_count,
       (SELECT COUNT(*) FROM m WHERE m.data_group_id = x.data_group_id) AS data_group_device_count, x.created_date, x.is_active,
       cycle.s AS billing_cycle_start_date, cycle.e AS billing_cycle_end_date
FROM x JOIN service_provider p ON p.id = x.service_provider_id JOIN cycle ON cycle.id = p.id
WHERE billing_account_number IN (SELECT billing_account_number FROM mobility_device WHERE billing_account_number IS NOT NULL)
"""


def top_group_pools(t: Tables, n: int = 12) -> DataFrame:
    """The ``n`` shared data groups or pools that have used most of their allowance (a top-k report)."""
    rows = shared_usage(t).where("data_total <> 0")
    known = [F.col(f"{c}_devices").isNotNull() for c in ("data_group_id", "pool_id")]
    rows = (rows.join(devices_by(t, "data_group_id"), "data_group_id", "left").join(devices_by(t, "pool_id"), "pool_id", "left")
            .where(known[0] | known[1]))
    percent = round_ratio(F.coalesce("data_usage", F.lit(0)).cast("decimal(38,0)") * 100, F.col("data_total"), 2).cast("decimal(18,2)")
    keys = ["foundation_account_number", "data_group_id", "pool_id"]
    groups = rows.groupBy(*keys).agg(F.max(percent).alias("usage_percent"))
    order = [F.desc("usage_percent"), *(F.asc_nulls_last(k) for k in keys)]
    # The window sees only the n rows of the top-k.
    top = groups.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return top.select("rank", F.coalesce("data_group_id", "pool_id").alias("name"), *keys, "usage_percent")


def run_top_group_pools_by_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_group_pools(Tables(spark, data_dir))


TOP_GROUP_POOLS_BY_USAGE_SQL = f"""
WITH {_SHARED_SQL.strip()},
g AS (
  SELECT foundation_account_number, data_group_id, pool_id,
         MAX({_SIGNED_PERCENT_SQL.format(n="COALESCE(data_usage, 0)", d="data_total")}) AS usage_percent
  FROM a WHERE data_total <> 0 AND (data_group_id IN (SELECT data_group_id FROM m WHERE data_group_id IS NOT NULL)
                                    OR pool_id IN (SELECT pool_id FROM m WHERE pool_id IS NOT NULL))
  GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY usage_percent DESC, foundation_account_number NULLS LAST, data_group_id NULLS LAST, pool_id NULLS LAST) AS INT) AS rank,
       COALESCE(data_group_id, pool_id) AS name, * FROM g ORDER BY rank LIMIT 12
"""
