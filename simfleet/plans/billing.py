"""The billing system's side: accounts, their services and product lines, and what customers owe.

A service bills a device through its product lines. A line counts as billed while
its status is ``ACTIVE`` and it is marked active.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import charge
from ..functions.units import bytes_to_mb
from ..operators.devices import MOBILITY, M2M, devices, distinct_usage, norm_status, with_device_key
from ..operators.hierarchy import group_totals
from ..operators.joins import fixed_dim
from ..session import staged, work_dir
from ..sources.tables import Tables
from .usage import MB_SQL

MONEY = "decimal(38,4)"


def billed_lines(products: Column) -> Column:
    """The entries of a service's product list that are being billed."""
    return F.filter(products, lambda line: (line["status"] == "ACTIVE") & line["is_active"])


def served_devices() -> Column:
    """A service's device of each family; ``device_id`` is null where it has none."""
    return F.array(F.struct(F.lit(M2M).alias("family"), F.col("m2m_device_id").alias("device_id")),
                   F.struct(F.lit(MOBILITY).alias("family"), F.col("mobility_device_id").alias("device_id")))


# ------------------------------------------------------------ account_group_billing

def account_group_billing(t: Tables) -> DataFrame:
    """What each account pays itself, and what it pays with all accounts below it."""
    lines = t.rev_service.select(F.col("rev_customer_id").alias("account_id"), F.explode(billed_lines(F.col("products"))).alias("line"))
    own = lines.groupBy("account_id").agg(F.sum(F.col("line.rate") * F.col("line.quantity")).cast(MONEY).alias("own_amount"))
    accounts = (t.rev_customer.select(F.col("id").alias("account_id"), "parent_customer_id").join(own, "account_id", "left")
                .withColumns({"own_amount": F.coalesce("own_amount", F.lit(0)).cast(MONEY), "accounts": F.lit(1).cast("bigint")}))
    groups = group_totals(accounts, "account_id", "parent_customer_id", ["accounts", "own_amount"])
    return groups.select("account_id", "own_amount", F.col("group_accounts"), F.col("group_own_amount").alias("group_amount"))


def run_account_group_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_group_billing(Tables(spark, data_dir))


_LINES_SQL = """
lines AS (
  SELECT s.id AS service_id, s.rev_customer_id, l FROM rev_service s, unnest(s.products) AS u(l)
  WHERE l.status = 'ACTIVE' AND l.is_active
)
"""

ACCOUNT_GROUP_BILLING_SQL = f"""
WITH RECURSIVE {_LINES_SQL.strip()},
own AS (
  SELECT c.id, CAST(COALESCE(SUM(l.rate * l.quantity), 0) AS DECIMAL(38,4)) AS amount
  FROM rev_customer c LEFT JOIN lines ON lines.rev_customer_id = c.id GROUP BY c.id
),
below AS (
  SELECT id AS top, id FROM rev_customer
  UNION SELECT b.top, c.id FROM below b JOIN rev_customer c ON c.parent_customer_id = b.id
)
SELECT b.top AS account_id, o.amount AS own_amount, COUNT(*) AS group_accounts,
       CAST(SUM(own.amount) AS DECIMAL(38,4)) AS group_amount
FROM below b JOIN own ON own.id = b.id JOIN own o ON o.id = b.top GROUP BY b.top, o.amount
"""


# ------------------------------------------------------------ billing_product_lines

def billing_product_lines(t: Tables) -> DataFrame:
    """Each device with each of its billed product lines, for comparing carrier and billing.

    A device without a service, and a service without a billed line, appear once
    with nulls for what is missing. A service that names a device of either
    family counts for both.
    """
    dev = devices(t.m2m_device, t.mobility_device, ["service_provider_id", "iccid", "msisdn", "sim_status", "customer_id"])
    services = (t.rev_service.withColumn("device", F.explode(served_devices())).where("device.device_id IS NOT NULL")
                .select("device.*", F.col("id").alias("service_id"), "activated_date", "disconnected_date",
                        F.explode_outer(billed_lines(F.col("products"))).alias("line")))
    carrier = fixed_dim(t.service_provider.select(F.col("id").alias("service_provider_id"), "integration_id"), "service_provider")
    customer = t.tenant_customer.select(F.col("id").alias("customer_id"), F.col("rev_customer_id").alias("account_number"), "customer_name")
    rows = (dev.join(services, ["family", "device_id"], "left").join(carrier, "service_provider_id", "left")
            .join(customer, "customer_id", "left"))
    return rows.select(
        "family", "device_id", "service_id", F.col("line.id").alias("service_product_id"),
        F.when(F.col("integration_id").isin(12, 13), F.col("iccid")).otherwise(F.coalesce("msisdn", "iccid")).alias("service_number"),
        F.coalesce(norm_status(F.col("sim_status")).isin("activated", "restored"), F.lit(False)).alias("carrier_active"),
        F.col("line").isNotNull().alias("billing_active"), "activated_date", "disconnected_date",
        F.nullif("line.package_id", F.lit(0)).alias("package_id"), "line.product_id", F.col("line.description").alias("product_description"),
        "line.rate", "line.cost", "line.quantity", "account_number", "customer_name")


def run_billing_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing_product_lines(Tables(spark, data_dir))


BILLING_PRODUCT_LINES_SQL = f"""
WITH {_LINES_SQL.strip()},
d AS (
  SELECT 'm2m' AS family, id, service_provider_id, iccid, msisdn, sim_status, customer_id FROM m2m_device
  UNION ALL SELECT 'mobility', id, service_provider_id, iccid, msisdn, sim_status, customer_id FROM mobility_device
)
SELECT d.family, d.id AS device_id, s.id AS service_id, l.id AS service_product_id,
       CASE WHEN p.integration_id IN (12, 13) THEN iccid ELSE COALESCE(msisdn, iccid) END AS service_number,
       COALESCE(lower(trim(sim_status)) IN ('activated', 'restored'), false) AS carrier_active,
       lines.service_id IS NOT NULL AS billing_active, s.activated_date, s.disconnected_date,
       NULLIF(l.package_id, 0) AS package_id, l.product_id, l.description AS product_description, l.rate, l.cost, l.quantity,
       c.rev_customer_id AS account_number, c.customer_name
FROM d LEFT JOIN rev_service s ON d.id = CASE d.family WHEN 'm2m' THEN s.m2m_device_id ELSE s.mobility_device_id END
LEFT JOIN lines ON lines.service_id = s.id
LEFT JOIN service_provider p ON p.id = d.service_provider_id LEFT JOIN tenant_customer c ON c.id = d.customer_id
"""


# --------------------------------------------------------------- customer_directory

def customer_directory(t: Tables) -> DataFrame:
    """Active billing customers with each active tenant customer of the same account number."""
    billing = t.rev_customer.where("is_active").select(
        F.col("id").alias("billing_customer_id"), F.when(F.col("agent_is_active"), F.col("agent_name")).alias("agent_name"),
        F.col("customer_name").alias("name"), "rev_customer_id")
    tenants = t.tenant_customer.where("is_active").select(
        F.col("id").alias("customer_id"), "tenant_id", "rev_customer_id", "customer_bill_period_end_day", "customer_bill_period_end_hour", "modified_date")
    return billing.join(tenants, "rev_customer_id").select(
        "billing_customer_id", "customer_id", "tenant_id", "agent_name", "name", F.col("rev_customer_id").alias("account"),
        "customer_bill_period_end_day", "customer_bill_period_end_hour", "modified_date")


def run_customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_directory(Tables(spark, data_dir))


CUSTOMER_DIRECTORY_SQL = """
SELECT b.id AS billing_customer_id, c.id AS customer_id, c.tenant_id, CASE WHEN b.agent_is_active THEN b.agent_name END AS agent_name,
       b.customer_name AS name, b.rev_customer_id AS account, c.customer_bill_period_end_day, c.customer_bill_period_end_hour, c.modified_date
FROM rev_customer b JOIN tenant_customer c USING (rev_customer_id) WHERE b.is_active AND c.is_active
"""


# --------------------------------------------------------- customer_monthly_charges

CURRENT_MONTH = "2024-12"


def plans_in_force(t: Tables, months: DataFrame, current_month: str) -> DataFrame:
    """``months`` (family, device_id, month, assigned_plan) with the ``plan_id`` to bill.

    That is the plan of the device's last optimization line up to the month's end;
    without one, and in the current month, the plan assigned to the device.
    """
    lines = with_device_key(t.optimization_charge, "m2m_device_id", "mobility_device_id")
    latest = lines.groupBy("family", "device_id", F.trunc("created_date", "month").alias("month")).agg(
        F.max(F.struct("created_date", "id", F.col("rate_plan_id").alias("plan_id"))).alias("line"))
    # One row at most for each device and month, so a device's window is short.
    so_far = Window.partitionBy("family", "device_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = months.join(latest, ["family", "device_id", "month"], "full").withColumn("line", F.last("line", ignorenulls=True).over(so_far))
    past = F.date_format("month", "yyyy-MM") != current_month
    return both.where("billed").withColumn("plan_id", F.coalesce(F.when(past, F.col("line.plan_id")), F.col("assigned_plan")))


def customer_monthly_charges(t: Tables, current_month: str = CURRENT_MONTH) -> DataFrame:
    """What each customer owes for each month: every device's usage priced with the plan then valid."""
    usage = distinct_usage(t.device_usage, ["data_usage", "usage_date"], t.usage_unique).where("usage_date IS NOT NULL")
    usage = usage.groupBy("family", "device_id", F.trunc("usage_date", "month").alias("month")).agg(F.sum("data_usage").alias("bytes"))
    dev = devices(t.m2m_device, t.mobility_device, ["service_provider_id", "customer_id", "customer_rate_plan_id"])
    carrier = fixed_dim(t.service_provider.select(F.col("id").alias("service_provider_id"), "integration_id"), "service_provider")
    months = usage.join(dev, ["family", "device_id"]).join(carrier, "service_provider_id", "left").select(
        "family", "device_id", "month", "customer_id", F.col("customer_rate_plan_id").alias("assigned_plan"),
        bytes_to_mb(F.col("bytes"), F.col("integration_id")).alias("usage_mb"), F.lit(True).alias("billed"))
    plan = fixed_dim(t.rate_plan.select(F.col("id").alias("plan_id"), "plan_mb", "base_rate", "overage_rate_cost"), "rate_plan")
    none = F.lit(0).cast("decimal(20,4)")
    excess = F.greatest(F.col("usage_mb").cast("decimal(20,3)") - F.col("plan_mb").cast("decimal(20,10)"), none)
    priced = plans_in_force(t, months, current_month).join(plan, "plan_id", "left").withColumns({
        "base": F.coalesce("base_rate", none).cast(MONEY),
        "overage": F.coalesce(charge(none, excess, F.coalesce("overage_rate_cost", none)), none).cast(MONEY)})
    return priced.groupBy("customer_id", F.year("month").alias("bill_year"), F.month("month").alias("bill_month")).agg(
        F.count("*").alias("devices"), F.count_if(F.col("plan_mb").isNull()).alias("unpriced_devices"),
        F.sum("usage_mb").cast("decimal(38,3)").alias("usage_mb"), F.sum("base").cast(MONEY).alias("base_amount"),
        F.sum("overage").cast(MONEY).alias("overage_amount")).withColumn(
        "total_amount", (F.col("base_amount") + F.col("overage_amount")).cast(MONEY))


def run_customer_monthly_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_monthly_charges(Tables(spark, data_dir))


CUSTOMER_MONTHLY_CHARGES_SQL = f"""
WITH u AS (
  SELECT DISTINCT ON (id) id, CASE WHEN m2m_device_id IS NOT NULL THEN 'm2m' ELSE 'mobility' END AS family,
         COALESCE(m2m_device_id, mobility_device_id) AS device_id, date_trunc('month', usage_date) AS m, data_usage
  FROM device_usage WHERE usage_date IS NOT NULL
),
d AS (
  SELECT 'm2m' AS family, id, service_provider_id, customer_id, customer_rate_plan_id FROM m2m_device
  UNION ALL SELECT 'mobility', id, service_provider_id, customer_id, customer_rate_plan_id FROM mobility_device
),
dm AS (
  SELECT d.family, d.id, d.customer_id, d.customer_rate_plan_id, m,
         {MB_SQL.format(i='p.integration_id', b='SUM(data_usage)')} AS mb
  FROM u JOIN d ON d.family = u.family AND d.id = u.device_id LEFT JOIN service_provider p ON p.id = d.service_provider_id
  GROUP BY d.family, d.id, d.customer_id, d.customer_rate_plan_id, m, p.integration_id
),
o AS (
  SELECT CASE WHEN m2m_device_id IS NOT NULL THEN 'm2m' ELSE 'mobility' END AS family,
         COALESCE(m2m_device_id, mobility_device_id) AS id, created_date, id AS line_id, rate_plan_id FROM optimization_charge
),
x AS (
  SELECT dm.*, CASE WHEN m = TIMESTAMP '{CURRENT_MONTH}-01' THEN customer_rate_plan_id ELSE COALESCE(
    (SELECT arg_max(rate_plan_id, (created_date, line_id)) FROM o
     WHERE o.family = dm.family AND o.id = dm.id AND o.created_date < dm.m + INTERVAL 1 MONTH), customer_rate_plan_id) END AS plan_id
  FROM dm
),
y AS (
  SELECT x.*, r.id AS known, CAST(COALESCE(r.base_rate, 0) AS DECIMAL(18,4)) AS base,
         CAST(round(CAST(greatest(mb - r.plan_mb, 0) AS DECIMAL(20,10)) * CAST(COALESCE(overage_rate_cost, 0) AS DECIMAL(14,4)), 4) AS DECIMAL(38,4)) AS over
  FROM x LEFT JOIN rate_plan r ON r.id = x.plan_id
)
SELECT customer_id, CAST(year(m) AS INT) AS bill_year, CAST(month(m) AS INT) AS bill_month, COUNT(*) AS devices,
       COUNT(*) FILTER (WHERE known IS NULL) AS unpriced_devices, CAST(SUM(mb) AS DECIMAL(38,3)) AS usage_mb,
       CAST(SUM(base) AS DECIMAL(38,4)) AS base_amount, CAST(COALESCE(SUM(over), 0) AS DECIMAL(38,4)) AS overage_amount,
       CAST(SUM(base) + COALESCE(SUM(over), 0) AS DECIMAL(38,4)) AS total_amount
FROM y GROUP BY 1, 2, 3
"""


# ------------------------------------------------------------------ customer_margin

def carrier_costs(t: Tables) -> DataFrame:
    """Each active device with its customer and what its carrier charges for this cycle (null without a known plan)."""
    dev = devices(t.m2m_device, t.mobility_device, ["service_provider_id", "customer_id", "carrier_rate_plan", "carrier_cycle_usage", "is_active"]).where("is_active")
    carrier = fixed_dim(t.service_provider.select(F.col("id").alias("service_provider_id"), "integration_id"), "service_provider")
    plans = t.carrier_rate_plan.groupBy("service_provider_id", F.col("rate_plan_code").alias("carrier_rate_plan")).agg(
        F.min(F.struct("id", "plan_mb", "base_rate", "overage_rate_cost")).alias("plan"))
    rows = dev.join(carrier, "service_provider_id", "left").join(F.broadcast(plans), ["service_provider_id", "carrier_rate_plan"], "left")
    none = F.lit(0).cast("decimal(20,4)")
    usage = bytes_to_mb(F.col("carrier_cycle_usage"), F.col("integration_id")).cast("decimal(20,3)")
    excess = F.when(F.col("plan.plan_mb") == 0, none).otherwise(F.greatest(usage - F.col("plan.plan_mb").cast("decimal(20,10)"), none))
    rate, base = (F.coalesce(F.col(f"plan.{c}"), F.lit(0)).cast("decimal(20,10)") for c in ("overage_rate_cost", "base_rate"))
    # Carriers' prices have ten decimals: both factors are narrowed so that their product keeps 14 of them.
    cost = F.round(base + excess.cast("decimal(17,7)") * rate.cast("decimal(17,7)"), 4).cast(MONEY)
    return rows.select("family", "device_id", "customer_id", F.when(F.col("plan").isNotNull(), cost).alias("carrier_cost"))


def customer_margin(t: Tables) -> DataFrame:
    """What customers pay for their devices' services less what the carriers charge for these devices."""
    billed = (t.rev_service.select(F.explode(served_devices()).alias("device"), "products").where("device.device_id IS NOT NULL")
              .select("device.*", F.explode(billed_lines(F.col("products"))).alias("line"))
              .groupBy("family", "device_id").agg(F.sum(F.col("line.rate") * F.col("line.quantity")).cast(MONEY).alias("billed")))
    rows = carrier_costs(t).join(billed, ["family", "device_id"], "left")

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(MONEY)

    return rows.groupBy("customer_id").agg(
        F.count("*").alias("devices"), F.count_if(F.col("carrier_cost").isNull()).alias("unpriced_devices"), total("billed").alias("billed_amount"),
        total("carrier_cost").alias("carrier_cost")).withColumn("margin", (F.col("billed_amount") - F.col("carrier_cost")).cast(MONEY))


def run_customer_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_margin(Tables(spark, data_dir))


CUSTOMER_MARGIN_SQL = f"""
WITH {_LINES_SQL.strip()},
d AS (
  SELECT 'm2m' AS family, id, service_provider_id, customer_id, carrier_rate_plan, carrier_cycle_usage FROM m2m_device WHERE is_active
  UNION ALL SELECT 'mobility', id, service_provider_id, customer_id, carrier_rate_plan, carrier_cycle_usage FROM mobility_device WHERE is_active
),
b AS (
  SELECT family, device_id, SUM(l.rate * l.quantity) AS billed FROM lines JOIN (
    SELECT id AS service_id, 'm2m' AS family, m2m_device_id AS device_id FROM rev_service
    UNION ALL SELECT id, 'mobility', mobility_device_id FROM rev_service) USING (service_id) GROUP BY 1, 2
),
p AS (SELECT DISTINCT ON (service_provider_id, rate_plan_code) * FROM carrier_rate_plan ORDER BY service_provider_id, rate_plan_code, id),
x AS (
  SELECT d.*, p.id AS plan_id, b.billed, p.plan_mb, p.base_rate, p.overage_rate_cost,
         {MB_SQL.format(i='s.integration_id', b='carrier_cycle_usage')} AS mb
  FROM d LEFT JOIN service_provider s ON s.id = d.service_provider_id
  LEFT JOIN p ON p.service_provider_id = d.service_provider_id AND p.rate_plan_code = d.carrier_rate_plan
  LEFT JOIN b ON b.family = d.family AND b.device_id = d.id
),
y AS (
  SELECT *, CASE WHEN plan_id IS NOT NULL THEN CAST(round(CAST(COALESCE(base_rate, 0) AS DECIMAL(20,10)) + CASE WHEN plan_mb = 0 THEN 0 ELSE
    CAST(greatest(mb - plan_mb, 0) AS DECIMAL(17,7)) * CAST(COALESCE(overage_rate_cost, 0) AS DECIMAL(17,7)) END, 4) AS DECIMAL(38,4)) END AS cost FROM x
)
SELECT customer_id, COUNT(*) AS devices, COUNT(*) FILTER (WHERE plan_id IS NULL) AS unpriced_devices,
       CAST(COALESCE(SUM(billed), 0) AS DECIMAL(38,4)) AS billed_amount, CAST(COALESCE(SUM(cost), 0) AS DECIMAL(38,4)) AS carrier_cost,
       CAST(COALESCE(SUM(billed), 0) - COALESCE(SUM(cost), 0) AS DECIMAL(38,4)) AS margin
FROM y GROUP BY 1
"""


# ------------------------------------------------------ billing_correction_requests

def billing_correction_requests(t: Tables) -> DataFrame:
    """What would make billing agree with the carriers: product lines to stop, to move to another account or to start.

    A line of a device that isn't live is stopped, one billed to another account than
    the device's is moved, and a live device without any line gets one.
    """
    dev = devices(t.m2m_device, t.mobility_device, ["sim_status", "customer_id", "customer_rate_plan_id"]).withColumn(
        "live", F.coalesce(norm_status(F.col("sim_status")).isin("activated", "restored"), F.lit(False)))
    account = t.tenant_customer.select(F.col("id").alias("customer_id"), F.col("rev_customer_id").alias("account"))
    plan = fixed_dim(t.rate_plan.select(F.col("id").alias("customer_rate_plan_id"), "base_rate"), "rate_plan")
    billed = t.rev_customer.select(F.col("id").alias("billed_id"), F.col("rev_customer_id").alias("billed_account"))
    lines = (t.rev_service.select(F.explode(served_devices()).alias("device"), F.col("id").alias("service_id"), F.col("rev_customer_id").alias("billed_id"),
                                  F.explode(billed_lines(F.col("products"))).alias("line"))
             .where("device.device_id IS NOT NULL").select("device.*", "service_id", "billed_id", "line").join(billed, "billed_id", "left"))
    rows = dev.join(account, "customer_id", "left").join(plan, "customer_rate_plan_id", "left").join(lines, ["family", "device_id"], "left")
    has_line, has_account = F.col("service_id").isNotNull(), F.col("account").isNotNull()
    action = (F.when(has_line & ~F.col("live"), "stop")
              .when(has_line & has_account & ~F.col("account").eqNullSafe(F.col("billed_account")), "move")
              .when(~has_line & has_account & F.col("live"), "start"))
    amount = F.when(has_line, (F.col("line.rate") * F.col("line.quantity")).cast(MONEY)).otherwise(F.col("base_rate").cast(MONEY))
    return rows.withColumn("action", action).where("action IS NOT NULL").select(
        "action", "family", "device_id", "service_id", F.col("line.id").alias("service_product_id"), F.col("billed_account").alias("from_account"),
        F.when(F.col("action") != "stop", F.col("account")).alias("to_account"), amount.alias("monthly_amount"))


def run_billing_correction_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All requests. Those to stop a line that has no id can't be sent; they are also written to ``failed`` with the reason."""
    requests = staged(billing_correction_requests(Tables(spark, data_dir)), "billing_correction_requests")
    out_dir = out_dir or work_dir(spark, "billing_correction_requests")
    (requests.where("action = 'stop' AND service_product_id IS NULL").withColumn("reason", F.lit("the product line has no id"))
     .write.mode("overwrite").parquet(os.path.join(out_dir, "failed")))
    return requests


BILLING_CORRECTION_REQUESTS_SQL = f"""
WITH {_LINES_SQL.strip()},
d AS (
  SELECT x.*, COALESCE(lower(trim(sim_status)) IN ('activated', 'restored'), false) AS live, c.rev_customer_id AS account FROM (
    SELECT 'm2m' AS family, id, sim_status, customer_id, customer_rate_plan_id FROM m2m_device
    UNION ALL SELECT 'mobility', id, sim_status, customer_id, customer_rate_plan_id FROM mobility_device) x
  LEFT JOIN tenant_customer c ON c.id = x.customer_id
),
b AS (
  SELECT d.*, s.id AS service_id, lines.l, r.rev_customer_id AS billed
  FROM d JOIN rev_service s ON d.id = CASE d.family WHEN 'm2m' THEN s.m2m_device_id ELSE s.mobility_device_id END
  JOIN lines ON lines.service_id = s.id LEFT JOIN rev_customer r ON r.id = s.rev_customer_id
)
SELECT CASE WHEN live THEN 'move' ELSE 'stop' END AS action, family, id AS device_id, service_id, l.id AS service_product_id,
       billed AS from_account, CASE WHEN live THEN account END AS to_account, CAST(l.rate * l.quantity AS DECIMAL(38,4)) AS monthly_amount
FROM b WHERE NOT live OR (account IS NOT NULL AND account IS DISTINCT FROM billed)
UNION ALL
SELECT 'start', family, d.id, NULL, NULL, NULL, account, CAST(p.base_rate AS DECIMAL(38,4))
FROM d LEFT JOIN rate_plan p ON p.id = d.customer_rate_plan_id
WHERE live AND account IS NOT NULL AND NOT EXISTS (FROM b WHERE b.family = d.family AND b.id = d.id)
"""
