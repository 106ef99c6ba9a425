"""What devices cost over time: a running billing period projected to its end, and base prices by active days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_ratio, to_units
from ..functions.periods import hour_of, ntz_micros, parse_ts, ts_ntz
from ..functions.units import DECIMAL_MB_INTEGRATION
from ..operators.devices import devices, distinct_usage, history_device_key, norm_status
from ..operators.joins import fixed_dim
from ..sources.tables import Tables
from .usage import _PERIOD_SQL, DEFAULT_AS_OF, customer_periods

# Sim statuses in which a device is billed.
LIVE = ("activated", "restored")


# ------------------------------------------------------------- projected_cycle_cost

def projected_cycle_cost(t: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each device's usage and cost at the end of its customer's period, if usage goes on as until ``as_of``.

    A period starts on a whole hour, at most 62 days before ``as_of``. So only
    those days are scanned, and usage shrinks to a row per device and hour before
    it meets the periods, however much one device sends.
    """
    when = parse_ts(as_of)
    recent = t.device_usage.where((F.col("usage_date") >= ts_ntz(when - dt.timedelta(days=62))) & (F.col("usage_date") < ts_ntz(when)))
    hourly = (distinct_usage(recent, ["data_usage", "usage_date"], t.usage_unique)
              .groupBy("family", "device_id", hour_of(F.col("usage_date")).alias("hour")).agg(F.sum("data_usage").alias("bytes")))
    plan = fixed_dim(t.rate_plan.select(F.col("id").alias("customer_rate_plan_id"), "plan_mb", "base_rate", "overage_rate_cost"), "rate_plan")
    carrier = fixed_dim(t.service_provider.select(F.col("id").alias("service_provider_id"), "integration_id"), "service_provider")
    dev = (devices(t.m2m_device, t.mobility_device, ["service_provider_id", "customer_id", "customer_rate_plan_id", "is_active"]).where("is_active")
           .join(plan, "customer_rate_plan_id").join(carrier, "service_provider_id", "left").join(customer_periods(t, as_of), "customer_id"))
    used = (hourly.join(dev.select("family", "device_id", "start_date"), ["family", "device_id"]).where("hour >= start_date")
            .groupBy("family", "device_id").agg(F.sum("bytes").alias("bytes")))

    def number(column: str) -> Column:
        return F.coalesce(F.col(column).cast("double"), F.lit(0.0))

    start, now, end = ntz_micros(F.col("start_date")), ntz_micros(ts_ntz(as_of)), ntz_micros(F.col("end_date"))
    per_mb = F.when(F.col("integration_id") == DECIMAL_MB_INTEGRATION, 1e6).otherwise(2.0 ** 20)
    return (dev.join(used, ["family", "device_id"], "left")
            .withColumn("usage_mb", number("bytes") / per_mb)
            .withColumn("projected_mb", F.col("usage_mb") * (end - start) / (now - start))
            .withColumn("projected_overage", F.greatest(F.col("projected_mb") - F.col("plan_mb").cast("double"), F.lit(0.0)) * number("overage_rate_cost"))
            .select("family", "device_id", "customer_id", F.col("end_date").alias("period_end"), "usage_mb", "projected_mb", "projected_overage",
                    (number("base_rate") + F.col("projected_overage")).alias("projected_cost")))


def run_projected_cycle_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return projected_cycle_cost(Tables(spark, data_dir))


PROJECTED_CYCLE_COST_SQL = f"""
WITH {_PERIOD_SQL.strip()},
d AS (
  SELECT 'm2m' AS family, id, service_provider_id, customer_id, customer_rate_plan_id FROM m2m_device WHERE is_active
  UNION ALL SELECT 'mobility', id, service_provider_id, customer_id, customer_rate_plan_id FROM mobility_device WHERE is_active
),
u AS (
  SELECT DISTINCT ON (id) id, CASE WHEN m2m_device_id IS NOT NULL THEN 'm2m' ELSE 'mobility' END AS family,
         COALESCE(m2m_device_id, mobility_device_id) AS device_id, usage_date, data_usage
  FROM device_usage WHERE usage_date < TIMESTAMP '{DEFAULT_AS_OF}'
),
s AS (
  SELECT d.family, d.id, d.customer_id, b.start_date, b.end_date, r.plan_mb, r.base_rate, r.overage_rate_cost,
         COALESCE(SUM(u.data_usage), 0) / CASE WHEN any_value(p.integration_id) = 12 THEN 1000000.0::DOUBLE ELSE 1048576.0::DOUBLE END AS mb
  FROM d JOIN bounds b USING (customer_id) JOIN rate_plan r ON r.id = d.customer_rate_plan_id
  LEFT JOIN service_provider p ON p.id = d.service_provider_id
  LEFT JOIN u ON u.family = d.family AND u.device_id = d.id AND u.usage_date >= b.start_date
  GROUP BY ALL
),
x AS (
  SELECT *, mb * epoch(end_date - start_date) / epoch(TIMESTAMP '{DEFAULT_AS_OF}' - start_date) AS projected FROM s
),
y AS (SELECT *, greatest(projected - plan_mb::DOUBLE, 0) * COALESCE(overage_rate_cost, 0)::DOUBLE AS overage FROM x)
SELECT family, id AS device_id, customer_id, end_date AS period_end, mb AS usage_mb, projected AS projected_mb,
       overage AS projected_overage, COALESCE(base_rate, 0)::DOUBLE + overage AS projected_cost
FROM y
"""


# ------------------------------------------------------------- prorated_plan_charges

AS_OF = "2025-01-01 00:00:00"


def active_spans(changes: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Runs of whole days, first to last, on which a device was active for any time.

    ``changes`` holds family, device_id, id, date_of_change and current_status. All
    that counts of a day is whether any status of it was active, the last one, and
    whether the day before reached into it. So changes are reduced to days first,
    and only a device's days are put in order.
    """
    live = F.coalesce(norm_status(F.col("current_status")).isin(*LIVE), F.lit(False))
    # Of changes at one moment only the last one takes effect.
    moments = changes.where(F.col("date_of_change") < ts_ntz(as_of)).groupBy("family", "device_id", "date_of_change").agg(
        F.max(F.struct("id", live.alias("live")))["live"].alias("live"))
    days = moments.groupBy("family", "device_id", F.to_date("date_of_change").alias("day")).agg(
        F.min("date_of_change").alias("first_change"), F.bool_or("live").alias("any_live"),
        F.max(F.struct("date_of_change", "live"))["live"].alias("ends_live"))
    in_order = Window.partitionBy("family", "device_id").orderBy("day")
    reached = F.coalesce(F.lag("ends_live").over(in_order), F.lit(False)) & (F.col("first_change") > F.col("day").cast("timestamp_ntz"))
    last_day = (parse_ts(as_of) - dt.timedelta(microseconds=1)).date()
    until = F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), F.lit(last_day))
    return (days.withColumns({"active": F.col("any_live") | reached, "last_day": F.when(F.col("ends_live"), until).otherwise(F.col("day"))})
            .where("active").select("family", "device_id", F.col("day").alias("first_day"), "last_day"))


def prorated_plan_charges(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Each device's active days and share of its plan's base price, by calendar month."""
    changes = history_device_key(t.device_status_history.select("id", "device_id", "mobility_device_id", "date_of_change", "current_status"))
    months = F.sequence(F.trunc("first_day", "month"), F.trunc("last_day", "month"), F.expr("INTERVAL 1 MONTH"))
    days = F.date_diff(F.least("last_day", F.last_day("month")), F.greatest("first_day", "month")) + 1
    active = (active_spans(changes, as_of).withColumn("month", F.explode(months)).groupBy("family", "device_id", "month")
              .agg(F.sum(days).cast("int").alias("active_days")))
    plan = fixed_dim(t.rate_plan.select(F.col("id").alias("customer_rate_plan_id"), "base_rate"), "rate_plan")
    dev = devices(t.m2m_device, t.mobility_device, ["customer_rate_plan_id"]).join(plan, "customer_rate_plan_id", "left")
    share = round_ratio(to_units(F.col("base_rate"), 4) * F.col("active_days"), F.dayofmonth(F.last_day("month")) * 10_000, 4)
    return active.join(dev, ["family", "device_id"]).select(
        "family", "device_id", F.year("month").alias("bill_year"), F.month("month").alias("bill_month"), "active_days",
        F.coalesce(share, F.lit(0)).cast("decimal(38,4)").alias("base_amount"))


def run_prorated_plan_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return prorated_plan_charges(Tables(spark, data_dir))


PRORATED_PLAN_CHARGES_SQL = f"""
WITH h AS (
  SELECT CASE WHEN device_id IS NOT NULL THEN 'm2m' ELSE 'mobility' END AS family, COALESCE(device_id, mobility_device_id) AS device_id,
         lower(trim(current_status)) IN ('activated', 'restored') AS live, date_of_change AS since,
         COALESCE(LEAD(date_of_change) OVER (PARTITION BY device_id IS NULL, COALESCE(device_id, mobility_device_id)
                                             ORDER BY date_of_change, id), TIMESTAMP '{AS_OF}') AS until
  FROM device_status_history WHERE date_of_change < TIMESTAMP '{AS_OF}'
),
days AS (
  SELECT DISTINCT family, device_id, CAST(unnest(generate_series(date_trunc('day', since), date_trunc('day', until - INTERVAL 1 MICROSECOND),
                                                                 INTERVAL 1 DAY)) AS DATE) AS day
  FROM h WHERE live AND since < until
),
d AS (
  SELECT 'm2m' AS family, id, customer_rate_plan_id FROM m2m_device UNION ALL SELECT 'mobility', id, customer_rate_plan_id FROM mobility_device
),
m AS (SELECT family, device_id, date_trunc('month', day) AS m, COUNT(*) AS n, day(last_day(any_value(day))) AS length FROM days GROUP BY 1, 2, 3)
SELECT m.family, device_id, CAST(year(m.m) AS INT) AS bill_year, CAST(month(m.m) AS INT) AS bill_month, CAST(n AS INT) AS active_days,
       CAST(CAST(COALESCE((CAST(base_rate * 10000 AS HUGEINT) * n * 2 + length) // (length * 2), 0) AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(38,4)) AS base_amount
FROM m JOIN d ON d.family = m.family AND d.id = m.device_id LEFT JOIN rate_plan r ON r.id = d.customer_rate_plan_id
"""
