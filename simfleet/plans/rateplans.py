"""Rate-plan jobs: best-fit plan per device, plan lists with flags, dropdowns,
capped export, applying optimization results, and the plan to bill per month.

Rate plans are a fixed-size dimension (a few hundred rows), so pairing each
device with its carrier's candidate plans is a broadcast join whose fan-out is
bounded by the plans per carrier, not by the data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import charge
from ..functions.periods import parse_ts
from ..functions.units import bytes_to_mb
from ..operators.asof import latest_before
from ..operators.devices import devices, distinct_usage, family_of, device_of
from ..operators.joins import fixed_dim, top1
from ..sources.tables import Tables
from .usage import DEVICES_SQL, MB_SQL, USAGE_ROWS_SQL

DEFAULT_AS_OF = "2024-12-15 12:00:00"


# ---------------------------------------------------------- device_plan_best_fit

def plan_cost(usage_mb: F.Column, plan_mb: F.Column, base: F.Column, overage: F.Column) -> F.Column:
    """``base + max(0, usage - plan) * overage`` rounded half up to 4 decimals.

    Operands are narrowed first so the product keeps all 14 decimals and the
    single rounding is exact.
    """
    excess = F.greatest(usage_mb.cast("decimal(24,10)") - plan_mb.cast("decimal(24,10)"),
                        F.lit(0).cast("decimal(24,10)"))
    return charge(base, excess, overage)


def best_fit(t: Tables) -> DataFrame:
    """Cheapest active plan of the device's carrier for its current cycle usage."""
    dev = devices(t.m2m_device, t.mobility_device,
                  ["service_provider_id", "carrier_cycle_usage", "customer_rate_plan_id", "is_active"]) \
        .where(F.col("is_active"))
    sp = fixed_dim(t.service_provider.select(F.col("id").alias("service_provider_id"), "integration_id"),
                   "service_provider")
    dev = dev.join(sp, "service_provider_id", "left") \
             .withColumn("usage_mb", bytes_to_mb(F.col("carrier_cycle_usage"), F.col("integration_id")))
    plans = fixed_dim(t.rate_plan.where(F.col("is_active") & F.col("base_rate").isNotNull()
                                        & F.col("overage_rate_cost").isNotNull())
                      .select(F.col("id").alias("plan_id"), "service_provider_id", "plan_mb", "base_rate",
                              "overage_rate_cost"), "rate_plan")
    cand = dev.join(plans, "service_provider_id", "inner") \
              .withColumn("cost", plan_cost(F.col("usage_mb"), F.col("plan_mb"), F.col("base_rate"),
                                            F.col("overage_rate_cost")))
    best = top1(cand, ["family", "device_id"], ["cost", "plan_id"], ["customer_rate_plan_id"])
    return best.select("family", "device_id", F.col("_o1").alias("best_plan_id"), F.col("_o0").alias("best_cost"),
                       F.col("customer_rate_plan_id").alias("current_plan_id"))


def run_device_plan_best_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_fit(Tables(spark, data_dir))


DEVICE_PLAN_BEST_FIT_SQL = f"""
WITH {DEVICES_SQL.strip()},
c AS (
  SELECT d.family, d.device_id, d.customer_rate_plan_id, rp.id AS plan_id,
         CAST(ROUND(rp.base_rate + GREATEST(
              {MB_SQL.format(i='sp.integration_id', b='d.carrier_cycle_usage')} - rp.plan_mb, 0)
              * rp.overage_rate_cost, 4) AS DECIMAL(38,4)) AS cost
  FROM devices d LEFT JOIN service_provider sp ON sp.id = d.service_provider_id
  JOIN rate_plan rp ON rp.service_provider_id = d.service_provider_id AND rp.is_active
       AND rp.base_rate IS NOT NULL AND rp.overage_rate_cost IS NOT NULL
  WHERE d.is_active
), r AS (SELECT *, row_number() OVER (PARTITION BY family, device_id ORDER BY cost, plan_id) AS rn FROM c)
SELECT family, device_id, plan_id AS best_plan_id, cost AS best_cost, customer_rate_plan_id AS current_plan_id
FROM r WHERE rn = 1
"""


# ------------------------------------------------------- rate_plan_assigned_flag

def plans_with_assigned_flag(t: Tables) -> DataFrame:
    """Plans newest first; ``assigned`` when the carrier already had a plan with a smaller id."""
    rp = t.rate_plan
    first = rp.groupBy("service_provider_id").agg(F.min("id").alias("_first"))
    out = rp.join(fixed_dim(first, "rate_plan"), "service_provider_id", "left")
    rank = F.row_number().over(Window.orderBy(F.col("created_date").desc_nulls_last(), F.col("id").desc()))
    return out.select("id", "rate_plan_code", "rate_plan_name", "service_provider_id",
                      (F.col("id") > F.col("_first")).alias("assigned"), rank.cast("bigint").alias("rank"))


def run_rate_plan_assigned_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans_with_assigned_flag(Tables(spark, data_dir))


RATE_PLAN_ASSIGNED_FLAG_SQL = """
SELECT id, rate_plan_code, rate_plan_name, service_provider_id,
       EXISTS (SELECT 1 FROM rate_plan o WHERE o.service_provider_id = p.service_provider_id AND o.id < p.id)
         AS assigned,
       row_number() OVER (ORDER BY created_date DESC, id DESC) AS rank
FROM rate_plan p
"""


# ---------------------------------------------------------------- dropdown_lists

def plan_code_dropdown(t: Tables) -> DataFrame:
    """Per carrier with active plans: its active plan codes, unique and sorted by code point."""
    rp = t.rate_plan.where(F.col("is_active"))
    return rp.groupBy("service_provider_id").agg(F.array_sort(F.collect_set("rate_plan_code")).alias("plan_codes"))


def run_dropdown_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_code_dropdown(Tables(spark, data_dir))


DROPDOWN_LISTS_SQL = """
SELECT service_provider_id, list_sort(list_distinct(list(rate_plan_code))) AS plan_codes
FROM rate_plan WHERE is_active GROUP BY service_provider_id
"""


# ------------------------------------------------------------------ export_capped

def money_text(amount: F.Column, scale: int) -> F.Column:
    """``$`` and the amount rounded half up to ``scale`` decimals; empty text when null."""
    rounded = F.round(amount, scale).cast(f"decimal(38,{scale})").cast("string")
    return F.coalesce(F.concat(F.lit("$"), rounded), F.lit(""))


def plan_export_rows(t: Tables, provider: str | int = "All") -> DataFrame:
    rp = t.rate_plan
    if str(provider) != "All":
        rp = rp.where(F.col("service_provider_id") == int(provider))
    return rp


def capped_plan_export(t: Tables, provider: str | int = "All", max_rows: int = 500) -> tuple[DataFrame, bool]:
    """The numbered plan list, or no rows when it holds more than ``max_rows`` plans.

    Returns ``(rows, refused)``. The size check reads at most ``max_rows + 1``
    rows, so an oversized export is refused without scanning it all.
    """
    rp = plan_export_rows(t, provider)
    refused = rp.limit(max_rows + 1).count() > max_rows
    if refused:
        rp = rp.limit(0)
    # At most max_rows rows remain, so one ordered window is bounded by the cap.
    s_no = F.row_number().over(Window.orderBy("id")).cast("bigint")
    out = rp.select(s_no.alias("s_no"), "id", "rate_plan_code", "rate_plan_name",
                    money_text(F.col("base_rate"), 2).alias("base_rate_text"),
                    money_text(F.col("overage_rate_cost"), 4).alias("overage_text"))
    return out, refused


def run_export_capped(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      provider: str | int = "All", max_rows: int = 500) -> DataFrame:
    """Write the plan list as one CSV file with headers, or a refusal note when over the cap."""
    from ..session import work_dir
    from ..sinks.store import write_csv, write_text
    out_dir = out_dir or work_dir(spark, "export_capped")
    rows, refused = capped_plan_export(Tables(spark, data_dir), provider, max_rows)
    if refused:
        write_text(spark, os.path.join(out_dir, "REFUSED.txt"),
                   f"export refused: more than {max_rows} rows\n")
    else:
        labels = {"s_no": "S.No", "id": "Id", "rate_plan_code": "Rate Plan Code",
                  "rate_plan_name": "Rate Plan Name", "base_rate_text": "Base Rate", "overage_text": "Overage Rate"}
        write_csv(rows, os.path.join(out_dir, "rate_plans"), labels)
    return rows


EXPORT_CAPPED_SQL = """
SELECT row_number() OVER (ORDER BY id) AS s_no, id, rate_plan_code, rate_plan_name,
       COALESCE('$' || CAST(CAST(ROUND(base_rate, 2) AS DECIMAL(38,2)) AS VARCHAR), '') AS base_rate_text,
       COALESCE('$' || CAST(CAST(ROUND(overage_rate_cost, 4) AS DECIMAL(38,4)) AS VARCHAR), '') AS overage_text
FROM rate_plan WHERE (SELECT COUNT(*) FROM rate_plan) <= 500
"""


# ------------------------------------------------------------- apply_plan_changes

def plan_changes(t: Tables) -> DataFrame:
    """Each device's plan after applying its newest processed, error-free charge line."""
    lines = t.optimization_charge.where(F.col("is_processed") & ~F.col("has_errors").eqNullSafe(True))
    lines = lines.select(family_of(F.col("m2m_device_id"), F.col("mobility_device_id")).alias("family"),
                         device_of(F.col("m2m_device_id"), F.col("mobility_device_id")).alias("device_id"),
                         "created_date", "id", "rate_plan_id").where(F.col("family").isNotNull())
    newest = top1(lines, ["family", "device_id"], ["created_date", "id"], ["rate_plan_id"], largest=True) \
        .select("family", "device_id", "rate_plan_id")
    dev = devices(t.m2m_device, t.mobility_device, ["customer_rate_plan_id"])
    out = dev.join(newest, ["family", "device_id"], "left")
    new = F.when(F.col("rate_plan_id").isNotNull(), F.col("rate_plan_id")).otherwise(F.col("customer_rate_plan_id"))
    return out.select("family", "device_id", F.col("customer_rate_plan_id").alias("old_plan_id"),
                      new.alias("new_plan_id"),
                      (~new.eqNullSafe(F.col("customer_rate_plan_id"))).alias("changed"))


def run_apply_plan_changes(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Write new versions of both device tables with updated plans; report old and new plans."""
    from ..session import work_dir
    from ..sinks.store import TableStore
    t = Tables(spark, data_dir)
    store = TableStore(spark, store_root or work_dir(spark, "apply_plan_changes"))
    changes = plan_changes(t)
    for family, table in (("m2m", "m2m_device"), ("mobility", "mobility_device")):
        src = t[table]
        upd = changes.where(F.col("family") == family).select(F.col("device_id").alias("id"), "new_plan_id")
        updated = src.join(upd, "id", "left").withColumn(
            "customer_rate_plan_id", F.coalesce("new_plan_id", "customer_rate_plan_id")).select(*src.columns)
        store.write(table, updated)
    return changes


APPLY_PLAN_CHANGES_SQL = f"""
WITH {DEVICES_SQL.strip()},
l AS (
  SELECT CASE WHEN m2m_device_id IS NOT NULL THEN 'm2m' ELSE 'mobility' END AS family,
         COALESCE(m2m_device_id, mobility_device_id) AS device_id, rate_plan_id,
         row_number() OVER (PARTITION BY CASE WHEN m2m_device_id IS NOT NULL THEN 'm2m' ELSE 'mobility' END,
                            COALESCE(m2m_device_id, mobility_device_id) ORDER BY created_date DESC, id DESC) AS rn
  FROM optimization_charge
  WHERE is_processed AND has_errors IS NOT TRUE AND COALESCE(m2m_device_id, mobility_device_id) IS NOT NULL
)
SELECT d.family, d.device_id, d.customer_rate_plan_id AS old_plan_id,
       CASE WHEN l.device_id IS NOT NULL THEN l.rate_plan_id ELSE d.customer_rate_plan_id END AS new_plan_id,
       (CASE WHEN l.device_id IS NOT NULL THEN l.rate_plan_id ELSE d.customer_rate_plan_id END)
         IS DISTINCT FROM d.customer_rate_plan_id AS changed
FROM devices d LEFT JOIN l ON l.family = d.family AND l.device_id = d.device_id AND l.rn = 1
"""


# --------------------------------------------------------- device_month_plan_view

def month_plan_view(t: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per device and usage month, the plan to bill.

    The current month uses the device's plan; earlier months use the newest
    charge line created strictly before the month ended. Month-end markers
    and charge lines are interleaved per device and each marker takes the
    latest earlier line (``operators.asof``), without sorting a device's
    whole history in one task.
    """
    now = parse_ts(as_of)
    rows = distinct_usage(t.device_usage, ["usage_date"], t.usage_unique).where(F.col("usage_date").isNotNull())
    months = rows.select("family", "device_id", F.trunc(F.to_date("usage_date"), "month").alias("m")).distinct()
    dev = devices(t.m2m_device, t.mobility_device, ["customer_rate_plan_id"])
    months = months.join(dev, ["family", "device_id"], "inner")
    markers = months.select("family", "device_id", F.add_months("m", 1).cast("timestamp_ntz").alias("ts"),
                            F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("line_id"),
                            F.lit(None).cast("int").alias("plan"), "m", "customer_rate_plan_id")
    c = t.optimization_charge.where(F.col("created_date").isNotNull())
    charges = c.select(family_of(F.col("m2m_device_id"), F.col("mobility_device_id")).alias("family"),
                       device_of(F.col("m2m_device_id"), F.col("mobility_device_id")).alias("device_id"),
                       F.col("created_date").alias("ts"), F.lit(1).alias("kind"), F.col("id").alias("line_id"),
                       F.col("rate_plan_id").alias("plan"), F.lit(None).cast("date").alias("m"),
                       F.lit(None).cast("int").alias("customer_rate_plan_id")) \
        .where(F.col("family").isNotNull()) \
        .join(months.select("family", "device_id").distinct(), ["family", "device_id"], "left_semi")
    events = markers.unionByName(charges)
    carried = latest_before(events, ["family", "device_id"], "ts", "line_id", ["plan"], out="_before",
                            candidate=F.col("kind") == 1) \
        .where(F.col("kind") == 0).withColumn("historic", F.col("_before.plan"))
    current = F.trunc(F.lit(now.date().isoformat()).cast("date"), "month")
    plan = F.when(F.col("m") == current, F.col("customer_rate_plan_id")).otherwise(F.col("historic"))
    return carried.select("family", "device_id", F.year("m").alias("bill_year"), F.month("m").alias("bill_month"),
                          plan.alias("plan_id"))


def run_device_month_plan_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_plan_view(Tables(spark, data_dir))


DEVICE_MONTH_PLAN_VIEW_SQL = f"""
WITH {USAGE_ROWS_SQL.strip()}, {DEVICES_SQL.strip()},
m AS (
  SELECT DISTINCT u.family, u.device_id, date_trunc('month', u.usage_date) AS m, d.customer_rate_plan_id
  FROM usage_rows u JOIN devices d ON d.family = u.family AND d.device_id = u.device_id
  WHERE u.usage_date IS NOT NULL
), c AS (
  SELECT CASE WHEN m2m_device_id IS NOT NULL THEN 'm2m' ELSE 'mobility' END AS family,
         COALESCE(m2m_device_id, mobility_device_id) AS device_id, created_date, id, rate_plan_id
  FROM optimization_charge WHERE COALESCE(m2m_device_id, mobility_device_id) IS NOT NULL
)
SELECT m.family, m.device_id, CAST(year(m.m) AS INT) AS bill_year, CAST(month(m.m) AS INT) AS bill_month,
       CASE WHEN m.m = DATE '2024-12-01' THEN m.customer_rate_plan_id ELSE (
         SELECT c.rate_plan_id FROM c WHERE c.family = m.family AND c.device_id = m.device_id
           AND c.created_date < m.m + INTERVAL 1 MONTH
         ORDER BY c.created_date DESC, c.id DESC LIMIT 1) END AS plan_id
FROM m
"""


# -------------------------------------------------------- plan_communication_map

def plan_communication_map(t: Tables) -> DataFrame:
    """Per carrier and carrier rate plan, the sorted communication plans seen on devices."""
    dev = devices(t.m2m_device, t.mobility_device, ["service_provider_id", "carrier_rate_plan", "communication_plan"])
    dev = dev.where(F.col("carrier_rate_plan").isNotNull() & F.col("communication_plan").isNotNull())
    return dev.groupBy("service_provider_id", "carrier_rate_plan").agg(
        F.array_sort(F.collect_set("communication_plan")).alias("communication_plans"),
        F.count(F.lit(1)).alias("devices"))


def run_plan_communication_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_communication_map(Tables(spark, data_dir))


PLAN_COMMUNICATION_MAP_SQL = f"""
WITH {DEVICES_SQL.strip()}
SELECT service_provider_id, carrier_rate_plan, list_sort(list_distinct(list(communication_plan)))
         AS communication_plans, COUNT(*) AS devices
FROM devices WHERE carrier_rate_plan IS NOT NULL AND communication_plan IS NOT NULL
GROUP BY 1, 2
"""

