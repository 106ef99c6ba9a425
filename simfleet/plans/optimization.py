"""Rate-plan optimization views: best queue per communication group, instance
and session summaries, plan-change and charge counts, error lists, exports.

Pre-aggregates are keyed by instance (or session) and computed once; the
summaries join those small keyed frames instead of re-scanning queues per
column. Best-per-group picks are struct minima, which combine on the map side.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import charge, round_ratio, to_units
from ..functions.units import DECIMAL_MB_INTEGRATION, bytes_to_mb
from ..functions.zones import render_local
from ..operators.devices import device_of, devices, family_of
from ..operators.joins import fixed_dim, top1
from ..operators.numbering import row_number_within
from ..sources.tables import Tables
from .usage import MB_SQL

MONEY = "decimal(38,4)"

_BEST_SQL = """
best AS (
  SELECT * FROM (
    SELECT q.*, row_number() OVER (PARTITION BY comm_plan_group_id ORDER BY total_cost, id) AS rn
    FROM optimization_queue q WHERE total_cost IS NOT NULL
  ) WHERE rn = 1
)"""

_LINES_SQL = """
lines AS (
  SELECT c.*, q.instance_id, q.session_id FROM optimization_charge c JOIN optimization_queue q ON q.id = c.queue_id
)"""


def best_queues(queues: DataFrame) -> DataFrame:
    """The cheapest queue of every communication group (ties: smaller id)."""
    priced = queues.where(F.col("total_cost").isNotNull())
    best = top1(priced, ["comm_plan_group_id"], ["total_cost", "id"],
                ["instance_id", "session_id", "total_base_rate_amt", "total_rate_charge_amt",
                 "total_overage_charge_amt"])
    return best.select("comm_plan_group_id", "instance_id", F.col("_o1").alias("queue_id"),
                       F.col("_o0").alias("total_cost"), "total_base_rate_amt", "total_rate_charge_amt",
                       "total_overage_charge_amt", "session_id")


def charge_lines(t: Tables, *queue_columns: str) -> DataFrame:
    """Charge lines with their queue's instance and session; lines without a queue drop out."""
    q = t.optimization_queue.select(F.col("id").alias("queue_id"), "instance_id", "session_id",
                                    "billing_period_end_date", *queue_columns)
    return t.optimization_charge.join(q, "queue_id", "inner")


# ------------------------------------------------ optimization_best_queue_per_group

def run_optimization_best_queue_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_queues(Tables(spark, data_dir).optimization_queue).drop("session_id")


OPTIMIZATION_BEST_QUEUE_PER_GROUP_SQL = f"""
WITH {_BEST_SQL.strip()}
SELECT comm_plan_group_id, instance_id, id AS queue_id, total_cost, total_base_rate_amt,
       total_rate_charge_amt, total_overage_charge_amt FROM best
"""


# --------------------------------------------------- optimization_instance_summary

def instance_summary(t: Tables) -> DataFrame:
    """Per instance: best total cost over its groups, counts, run times and state."""
    q = t.optimization_queue
    base = q.groupBy("instance_id").agg(
        F.max("session_id").alias("session_id"), F.max("customer_id").alias("customer_id"),
        F.max("service_provider_id").alias("service_provider_id"),
        F.max("optimization_type_id").alias("optimization_type_id"),
        F.count_distinct("comm_plan_group_id").alias("group_count"),
        F.count(F.lit(1)).alias("queue_count"),
        F.min("run_start_time").alias("run_start"), F.max("run_end_time").alias("run_end"),
        F.min(F.col("run_status_id") == 6).alias("finished"))
    best = best_queues(q).groupBy("instance_id").agg(F.sum("total_cost").cast(MONEY).alias("best_total_cost"))
    lines = charge_lines(t).withColumns({
        "family": family_of(F.col("m2m_device_id"), F.col("mobility_device_id")),
        "device_id": device_of(F.col("m2m_device_id"), F.col("mobility_device_id"))})
    devices = lines.where(F.col("family").isNotNull()).select("instance_id", "family", "device_id").distinct() \
        .groupBy("instance_id").agg(F.count(F.lit(1)).alias("device_count"))
    out = base.join(best, "instance_id", "left").join(devices, "instance_id", "left")
    return out.select("instance_id", "session_id", "customer_id", "service_provider_id", "optimization_type_id",
                      "best_total_cost", "group_count", "queue_count",
                      F.coalesce("device_count", F.lit(0)).cast("bigint").alias("device_count"),
                      "run_start", "run_end", "finished")


def run_optimization_instance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return instance_summary(Tables(spark, data_dir))


OPTIMIZATION_INSTANCE_SUMMARY_SQL = f"""
WITH {_BEST_SQL.strip()}, {_LINES_SQL.strip()},
b AS (SELECT instance_id, CAST(SUM(total_cost) AS DECIMAL(38,4)) AS best_total_cost FROM best GROUP BY 1),
d AS (
  SELECT instance_id, COUNT(DISTINCT (CASE WHEN m2m_device_id IS NOT NULL THEN 'm2m' ELSE 'mobility' END,
                                     COALESCE(m2m_device_id, mobility_device_id))) AS device_count
  FROM lines WHERE m2m_device_id IS NOT NULL OR mobility_device_id IS NOT NULL GROUP BY 1
)
SELECT q.instance_id, MAX(q.session_id) AS session_id, MAX(q.customer_id) AS customer_id,
       MAX(q.service_provider_id) AS service_provider_id, MAX(q.optimization_type_id) AS optimization_type_id,
       ANY_VALUE(b.best_total_cost) AS best_total_cost, COUNT(DISTINCT q.comm_plan_group_id) AS group_count,
       COUNT(*) AS queue_count, CAST(COALESCE(ANY_VALUE(d.device_count), 0) AS BIGINT) AS device_count,
       MIN(q.run_start_time) AS run_start, MAX(q.run_end_time) AS run_end,
       bool_and(q.run_status_id = 6) AS finished
FROM optimization_queue q
LEFT JOIN b ON b.instance_id = q.instance_id
LEFT JOIN d ON d.instance_id = q.instance_id
GROUP BY q.instance_id
"""


# ---------------------------------------------------- optimization_session_summary

def session_summary(t: Tables) -> DataFrame:
    """Per session: instances, finished instances, best total cost, creation, running flag."""
    q = t.optimization_queue
    per_instance = q.groupBy("session_id", "instance_id").agg(F.min(F.col("run_status_id") == 6).alias("fin"))
    inst = per_instance.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("instances"),
        F.count_if(F.col("fin")).alias("finished_instances"))
    base = q.groupBy("session_id").agg(
        F.max("customer_id").alias("customer_id"), F.max("optimization_type_id").alias("optimization_type_id"),
        F.min("created_date").alias("created"), F.max(F.col("run_status_id") != 6).alias("is_running"))
    best = best_queues(q).groupBy("session_id").agg(F.sum("total_cost").cast(MONEY).alias("best_total_cost"))
    out = base.join(inst, "session_id").join(best, "session_id", "left")
    return out.select("session_id", "customer_id", "optimization_type_id", "instances", "finished_instances",
                      "best_total_cost", "created", "is_running")


def run_optimization_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_summary(Tables(spark, data_dir))


OPTIMIZATION_SESSION_SUMMARY_SQL = f"""
WITH {_BEST_SQL.strip()},
i AS (SELECT session_id, instance_id, bool_and(run_status_id = 6) AS fin FROM optimization_queue GROUP BY 1, 2),
b AS (SELECT session_id, CAST(SUM(total_cost) AS DECIMAL(38,4)) AS best_total_cost FROM best GROUP BY 1)
SELECT q.session_id, MAX(q.customer_id) AS customer_id, MAX(q.optimization_type_id) AS optimization_type_id,
       (SELECT COUNT(*) FROM i WHERE i.session_id = q.session_id) AS instances,
       (SELECT COUNT(*) FROM i WHERE i.session_id = q.session_id AND i.fin) AS finished_instances,
       ANY_VALUE(b.best_total_cost) AS best_total_cost, MIN(q.created_date) AS created,
       bool_or(q.run_status_id <> 6) AS is_running
FROM optimization_queue q LEFT JOIN b ON b.session_id = q.session_id
GROUP BY q.session_id
"""


# --------------------------------------------- optimization_rate_plan_change_count

def rate_plan_change_count(t: Tables) -> DataFrame:
    """Per instance: devices whose plan changes and devices that keep theirs."""
    lines = charge_lines(t).withColumns({
        "family": family_of(F.col("m2m_device_id"), F.col("mobility_device_id")),
        "device_id": device_of(F.col("m2m_device_id"), F.col("mobility_device_id"))}) \
        .where(F.col("family").isNotNull())
    prev, new = F.col("previous_rate_plan_id"), F.col("rate_plan_id")
    per_device = lines.groupBy("instance_id", "family", "device_id").agg(
        F.max(prev.isNotNull() & (prev != new)).alias("changes"),
        F.max(prev == new).alias("keeps"))
    return per_device.groupBy("instance_id").agg(
        F.count_if(F.coalesce("changes", F.lit(False))).alias("changed_devices"),
        F.count_if(F.coalesce("keeps", F.lit(False))).alias("unchanged_devices"))


def run_optimization_rate_plan_change_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_plan_change_count(Tables(spark, data_dir))


OPTIMIZATION_RATE_PLAN_CHANGE_COUNT_SQL = f"""
WITH {_LINES_SQL.strip()},
l AS (
  SELECT instance_id, CASE WHEN m2m_device_id IS NOT NULL THEN 'm2m' ELSE 'mobility' END AS family,
         COALESCE(m2m_device_id, mobility_device_id) AS device_id, previous_rate_plan_id AS p, rate_plan_id AS r
  FROM lines WHERE m2m_device_id IS NOT NULL OR mobility_device_id IS NOT NULL
)
SELECT instance_id,
       COUNT(DISTINCT CASE WHEN p IS NOT NULL AND p <> r THEN family || ':' || device_id END) AS changed_devices,
       COUNT(DISTINCT CASE WHEN p = r THEN family || ':' || device_id END) AS unchanged_devices
FROM l GROUP BY instance_id
"""


# --------------------------------------------- optimization_customer_charges_count

def customer_charges_count(t: Tables) -> DataFrame:
    """Per instance: charge, overage and SMS totals, line count, lines without a customer."""
    z = F.lit(0).cast(MONEY)
    return charge_lines(t).groupBy("instance_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("charge_amount").cast(MONEY), z).alias("total_charge"),
        F.coalesce(F.sum("overage_charge_amount").cast(MONEY), z).alias("total_overage"),
        F.coalesce(F.sum("sms_charge_amount").cast(MONEY), z).alias("total_sms"),
        F.count_if(F.col("customer_id").isNull()).alias("unassigned_lines"))


def run_optimization_customer_charges_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_charges_count(Tables(spark, data_dir))


OPTIMIZATION_CUSTOMER_CHARGES_COUNT_SQL = f"""
WITH {_LINES_SQL.strip()}
SELECT instance_id, COUNT(*) AS lines,
       CAST(COALESCE(SUM(charge_amount), 0) AS DECIMAL(38,4)) AS total_charge,
       CAST(COALESCE(SUM(overage_charge_amount), 0) AS DECIMAL(38,4)) AS total_overage,
       CAST(COALESCE(SUM(sms_charge_amount), 0) AS DECIMAL(38,4)) AS total_sms,
       COUNT(*) FILTER (WHERE customer_id IS NULL) AS unassigned_lines
FROM lines GROUP BY instance_id
"""


# ------------------------------------------------ optimization_charge_queue_summary

def charge_queue_summary(t: Tables) -> DataFrame:
    """Per queue: line count, charge total and the push status text."""
    c = t.optimization_charge
    out = c.groupBy("queue_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("charge_amount").cast(MONEY), F.lit(0).cast(MONEY)).alias("total_charge"),
        F.max(F.col("has_errors").eqNullSafe(True)).alias("err"),
        F.min(F.col("is_processed").eqNullSafe(True)).alias("done"))
    status = F.when(F.col("err"), "Error").when(F.col("done"), "Processed").otherwise("Pending")
    return out.select("queue_id", "lines", "total_charge", status.alias("status_text"))


def run_optimization_charge_queue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return charge_queue_summary(Tables(spark, data_dir))


OPTIMIZATION_CHARGE_QUEUE_SUMMARY_SQL = """
SELECT queue_id, COUNT(*) AS lines, CAST(COALESCE(SUM(charge_amount), 0) AS DECIMAL(38,4)) AS total_charge,
       CASE WHEN bool_or(has_errors IS TRUE) THEN 'Error'
            WHEN bool_and(is_processed IS TRUE) THEN 'Processed' ELSE 'Pending' END AS status_text
FROM optimization_charge GROUP BY queue_id
"""


# ------------------------------------------------------ optimization_error_details

def error_details(t: Tables) -> DataFrame:
    """Failed charge lines with customer name, SIM and error text."""
    c = t.optimization_charge.where(F.col("has_errors"))
    cust = t.tenant_customer.select(F.col("id").alias("customer_id"), "customer_name")
    return c.join(cust, "customer_id", "left").select(
        "id", "queue_id", "customer_id", "customer_name", F.trim("iccid").alias("iccid"), "error_message")


def run_optimization_error_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_details(Tables(spark, data_dir))


OPTIMIZATION_ERROR_DETAILS_SQL = """
SELECT o.id, o.queue_id, o.customer_id, c.customer_name, trim(o.iccid) AS iccid, o.error_message
FROM optimization_charge o LEFT JOIN tenant_customer c ON c.id = o.customer_id
WHERE o.has_errors
"""


# --------------------------------------------------- optimization_running_sessions

def running_sessions(t: Tables) -> DataFrame:
    """Sessions with at least one queue not finished (status other than 6)."""
    q = t.optimization_queue
    out = q.groupBy("session_id").agg(
        F.max("customer_id").alias("customer_id"), F.max("optimization_type_id").alias("optimization_type_id"),
        F.count_if(F.col("run_status_id") != 6).alias("open_queues"))
    return out.where(F.col("open_queues") > 0)


def run_optimization_running_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_sessions(Tables(spark, data_dir))


OPTIMIZATION_RUNNING_SESSIONS_SQL = """
SELECT session_id, MAX(customer_id) AS customer_id, MAX(optimization_type_id) AS optimization_type_id,
       COUNT(*) FILTER (WHERE run_status_id <> 6) AS open_queues
FROM optimization_queue GROUP BY session_id HAVING COUNT(*) FILTER (WHERE run_status_id <> 6) > 0
"""


# ------------------------------------------- optimization_export_device_assignments

def device_assignments(t: Tables) -> DataFrame:
    """Per charge line: assigned plan, charge and average cost per megabyte, as its carrier counts them."""
    carrier = fixed_dim(t.service_provider.select(F.col("id").alias("service_provider_id"), "integration_id"), "service_provider")
    lines = charge_lines(t, "service_provider_id").join(carrier, "service_provider_id", "left")
    usage = F.col("data_usage")
    megabyte = F.when(F.col("integration_id") == DECIMAL_MB_INTEGRATION, F.lit(1e6)).otherwise(F.lit(1048576.0))
    cost = F.when(usage.isNotNull() & (usage != 0) & F.col("charge_amount").isNotNull(),
                  F.col("charge_amount").cast("double") / (usage.cast("double") / megabyte))
    return lines.select("id", "instance_id",
                        family_of(F.col("m2m_device_id"), F.col("mobility_device_id")).alias("family"),
                        device_of(F.col("m2m_device_id"), F.col("mobility_device_id")).alias("device_id"),
                        "rate_plan_code", "charge_amount", cost.alias("cost_per_mb"))


def run_optimization_export_device_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_assignments(Tables(spark, data_dir))


OPTIMIZATION_EXPORT_DEVICE_ASSIGNMENTS_SQL = f"""
WITH {_LINES_SQL.strip()}
SELECT l.id, instance_id,
       CASE WHEN m2m_device_id IS NOT NULL THEN 'm2m' WHEN mobility_device_id IS NOT NULL THEN 'mobility' END AS family,
       COALESCE(m2m_device_id, mobility_device_id) AS device_id, rate_plan_code, charge_amount,
       CASE WHEN data_usage IS NULL OR data_usage = 0 OR charge_amount IS NULL THEN NULL
            ELSE CAST(charge_amount AS DOUBLE) / (CAST(data_usage AS DOUBLE)
                 / CASE WHEN p.integration_id = 12 THEN 1000000.0 ELSE 1048576.0 END) END AS cost_per_mb
FROM (SELECT lines.*, q.service_provider_id FROM lines JOIN optimization_queue q ON q.id = lines.queue_id) l
LEFT JOIN service_provider p ON p.id = l.service_provider_id
"""


# ------------------------------------------------------ customer_charges_over_base

def charges_over_base(t: Tables) -> DataFrame:
    """Per instance: lines charged above the base rate and the total excess."""
    lines = charge_lines(t)
    over = F.col("charge_amount") > F.col("base_charge_amount")
    return lines.groupBy("instance_id").agg(
        F.count_if(F.coalesce(over, F.lit(False))).alias("lines_over_base"),
        F.coalesce(F.sum(F.when(over, F.col("charge_amount") - F.col("base_charge_amount"))).cast(MONEY),
                   F.lit(0).cast(MONEY)).alias("excess_amount"))


def run_customer_charges_over_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return charges_over_base(Tables(spark, data_dir))


CUSTOMER_CHARGES_OVER_BASE_SQL = f"""
WITH {_LINES_SQL.strip()}
SELECT instance_id, COUNT(*) FILTER (WHERE charge_amount > base_charge_amount) AS lines_over_base,
       CAST(COALESCE(SUM(charge_amount - base_charge_amount) FILTER (WHERE charge_amount > base_charge_amount), 0)
            AS DECIMAL(38,4)) AS excess_amount
FROM lines GROUP BY instance_id
"""


# ------------------------------------------------------- charges_export_by_session

# Display labels of the exported charge columns.
CHARGE_EXPORT_LABELS = {
    "row_no": "S.No", "id": "Line Id", "iccid": "ICCID", "rate_plan_code": "Rate Plan Code",
    "charge_amount": "Charge Amount", "base_charge_amount": "Base Charge Amount",
    "overage_charge_amount": "Overage Charge Amount",
}


def charges_by_session(t: Tables) -> DataFrame:
    """Charge lines per session, numbered by line id, with the session's billing month."""
    lines = charge_lines(t).select(
        "session_id", "id", F.trim("iccid").alias("iccid"), "rate_plan_code", "charge_amount",
        "base_charge_amount", "overage_charge_amount",
        F.concat(F.lit("charges_"), F.date_format("billing_period_end_date", "yyyy-MM")).alias("period"))
    numbered = row_number_within(lines, ["session_id"], ["id"], "row_no")
    return numbered.select("session_id", "row_no", "id", "iccid", "rate_plan_code", "charge_amount",
                           "base_charge_amount", "overage_charge_amount", "period")


def run_charges_export_by_session(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one CSV folder per billing month and session; return the exported rows."""
    from ..session import work_dir
    out_dir = out_dir or work_dir(spark, "charges_export")
    df = charges_by_session(Tables(spark, data_dir))
    labelled = df.select("period", "session_id",
                         *[F.col(c).alias(CHARGE_EXPORT_LABELS[c]) for c in CHARGE_EXPORT_LABELS])
    labelled.write.mode("overwrite").partitionBy("period", "session_id").option("header", True).csv(out_dir)
    return df


CHARGES_EXPORT_BY_SESSION_SQL = """
SELECT q.session_id, row_number() OVER (PARTITION BY q.session_id ORDER BY c.id) AS row_no, c.id,
       trim(c.iccid) AS iccid, c.rate_plan_code, c.charge_amount, c.base_charge_amount, c.overage_charge_amount,
       'charges_' || strftime(q.billing_period_end_date, '%Y-%m') AS period
FROM optimization_charge c JOIN optimization_queue q ON q.id = c.queue_id
"""


# ---------------------------------------------------- charges_render_tenant_zone

def charges_in_tenant_zone(t: Tables) -> DataFrame:
    """Charge line times rendered in the customer's zone as MM-dd-yyyy HH:mm:ss."""
    cust = t.tenant_customer.select(F.col("id").alias("customer_id"), "time_zone")
    c = t.optimization_charge.select("id", "customer_id", "created_date").join(cust, "customer_id", "left")
    zone, text = render_local(F.col("created_date"), F.col("time_zone"))
    return c.select("id", "customer_id", zone.alias("zone"), text.alias("created_local"))


def run_charges_render_tenant_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return charges_in_tenant_zone(Tables(spark, data_dir))


# ---------------------------------------------------------- optimization_report_bundle

def report_bundle(t: Tables, session_id: int) -> dict[str, DataFrame]:
    """The six reports of one session, by file name."""
    q = t.optimization_queue.where(F.col("session_id") == session_id)
    charges = t.optimization_charge.join(q.select(F.col("id").alias("queue_id")), "queue_id", "left_semi")
    scoped = t.with_frames(optimization_queue=q, optimization_charge=charges)
    return {
        "instance_summary": instance_summary(scoped),
        "best_queues": best_queues(q),
        "charge_queue_summary": charge_queue_summary(scoped),
        "rate_plan_changes": rate_plan_change_count(scoped),
        "customer_charges": customer_charges_count(scoped),
        "error_details": error_details(scoped),
    }


def run_optimization_report_bundle(spark: SparkSession, data_dir: str, session_id: int | None = None,
                                   out_dir: str | None = None) -> DataFrame:
    """Write the six reports of one session (default: the session with the most queues).

    Returns one row per written report: ``report``, ``rows``, ``path``.
    """
    from ..session import work_dir
    from ..sinks.store import write_csv
    t = Tables(spark, data_dir)
    if session_id is None:
        top = (t.optimization_queue.groupBy("session_id").count()
               .orderBy(F.desc("count"), F.asc("session_id")).limit(1).collect())
        session_id = top[0]["session_id"] if top else -1
    out_dir = out_dir or work_dir(spark, "optimization_report_bundle")
    written = []
    for name, df in report_bundle(t, session_id).items():
        path = os.path.join(out_dir, f"session_{session_id}", name)
        write_csv(df, path)
        written.append((name, path))
    parts = [spark.read.option("header", True).csv(p).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("report"), "rows", F.lit(p).alias("path")) for n, p in written]
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    return manifest.select(F.lit(session_id).cast("bigint").alias("session_id"), "report", "rows", "path")


# ------------------------------------------------------------ optimization list views

def _instance_base(t: Tables) -> DataFrame:
    """Instance summary plus billing period, best-queue rate/overage totals and customer names."""
    q = t.optimization_queue
    periods = q.groupBy("instance_id").agg(F.min("billing_period_start_date").alias("billing_period_start_date"),
                                           F.max("billing_period_end_date").alias("billing_period_end_date"))
    best = best_queues(q).groupBy("instance_id").agg(
        F.sum("total_rate_charge_amt").cast(MONEY).alias("total_rate_charge_amt"),
        F.sum("total_overage_charge_amt").cast(MONEY).alias("total_overage_charge_amt"))
    cust = t.tenant_customer.select(F.col("id").alias("customer_id"), "customer_name", "rev_customer_id")
    inst = instance_summary(t).join(periods, "instance_id", "left").join(best, "instance_id", "left") \
        .join(cust, "customer_id", "left")
    days = F.coalesce(F.datediff(F.col("billing_period_end_date"), F.col("billing_period_start_date")), F.lit(0))
    return inst.withColumns({
        "billing_period_duration": days,
        "run_status": F.when(F.col("finished"), "Finished").otherwise("Running"),
        "total_charges": F.col("total_rate_charge_amt") + F.col("total_overage_charge_amt"),
        "pushed_charges": F.when(F.col("session_id").isNotNull(), "true").otherwise("false"),
    })


def customer_optimization_list(t: Tables) -> DataFrame:
    """Customer optimization runs with their charge totals (optimization type 1)."""
    inst = _instance_base(t).where(F.col("optimization_type_id") == 1)
    charges = customer_charges_count(t).select("instance_id", F.col("total_charge").alias("total_charge_amount"),
                                               F.col("total_sms").alias("sms_charge_total"))
    out = inst.join(charges, "instance_id", "left")
    return out.select("instance_id", "session_id", "customer_id", "customer_name", "rev_customer_id",
                      "service_provider_id", "billing_period_start_date", "billing_period_end_date",
                      "billing_period_duration", "run_status", "run_start", "device_count",
                      "total_rate_charge_amt", "total_overage_charge_amt", "total_charges", "total_charge_amount",
                      "sms_charge_total", "pushed_charges")


def run_customer_optimization_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_optimization_list(Tables(spark, data_dir))


def carrier_optimization_list(t: Tables) -> DataFrame:
    """Carrier optimization runs (type 0) with plan-change and charge counts and the session's button flags.

    download: every instance of the session finished and it has charge lines;
    info: the session has a positive best cost and at least one charge line per
    device; upload: positive best cost and no more charge lines than instances.
    """
    inst = _instance_base(t).where(F.col("optimization_type_id") == 0)
    lines = charge_lines(t)
    devices_per_session = lines.select(
        "session_id", family_of(F.col("m2m_device_id"), F.col("mobility_device_id")).alias("f"),
        device_of(F.col("m2m_device_id"), F.col("mobility_device_id")).alias("d")) \
        .where(F.col("f").isNotNull()).distinct().groupBy("session_id").agg(F.count(F.lit(1)).alias("s_devices"))
    line_counts = lines.groupBy("session_id").agg(F.count(F.lit(1)).alias("s_lines"))
    sess = session_summary(t).select("session_id", "instances", "finished_instances",
                                     F.col("best_total_cost").alias("s_cost")) \
        .join(line_counts, "session_id", "left").join(devices_per_session, "session_id", "left")
    s_lines = F.coalesce(F.col("s_lines"), F.lit(0))
    positive = F.coalesce(F.col("s_cost") > 0, F.lit(False))
    flags = sess.select(
        "session_id",
        ((s_lines > 0) & (F.col("finished_instances") == F.col("instances"))).alias("download"),
        (positive & (s_lines >= F.coalesce(F.col("s_devices"), F.lit(0)))).alias("info"),
        (positive & (s_lines <= F.col("instances"))).alias("upload"))
    changes = rate_plan_change_count(t)
    charges = customer_charges_count(t).select(
        "instance_id", F.col("lines").alias("charge_count"), F.col("total_overage").alias("overage_charge_amount"),
        F.col("total_charge").alias("total_charge_amount"), F.col("unassigned_lines").alias("unassigned_device_count"),
        F.col("total_sms").alias("sms_charge_total"))
    cross = charges_over_base(t).select("instance_id", F.col("lines_over_base").alias("cross_opt_charge_count"),
                                        F.col("excess_amount").alias("cross_opt_excess_amount"))
    out = inst.join(flags, "session_id", "left").join(changes, "instance_id", "left") \
        .join(charges, "instance_id", "left").join(cross, "instance_id", "left")
    return out.select("instance_id", "session_id", "service_provider_id", "billing_period_start_date",
                      "billing_period_end_date", "billing_period_duration", "run_status", "run_start", "run_end",
                      "device_count", "best_total_cost", "total_rate_charge_amt", "total_overage_charge_amt",
                      "total_charges", F.coalesce("download", F.lit(False)).alias("download"),
                      F.coalesce("info", F.lit(False)).alias("info"), F.coalesce("upload", F.lit(False)).alias("upload"),
                      "changed_devices", "unchanged_devices", "charge_count", "overage_charge_amount",
                      "total_charge_amount", "unassigned_device_count", "sms_charge_total",
                      "cross_opt_charge_count", "cross_opt_excess_amount", "pushed_charges")


def run_carrier_optimization_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return carrier_optimization_list(Tables(spark, data_dir))


# ------------------------------------------------------------------ charge_line_detail

def charge_line_detail(t: Tables) -> DataFrame:
    """Charge lines with queue, plan, device and customer details.

    A line's customer is matched by the line's own customer id OR by its
    queue's customer id. An OR join condition would plan as a nested loop, so
    it runs as two equi-joins whose union is de-duplicated per (line, customer).
    """
    q = t.optimization_queue.select(F.col("id").alias("queue_id"), "instance_id", "session_id",
                                    F.col("customer_id").alias("queue_customer_id"),
                                    "billing_period_start_date", "billing_period_end_date")
    lines = t.optimization_charge.drop("rate_plan_code").join(q, "queue_id", "inner").withColumns({
        "family": family_of(F.col("m2m_device_id"), F.col("mobility_device_id")),
        "device_id": device_of(F.col("m2m_device_id"), F.col("mobility_device_id"))})
    cust = t.tenant_customer.select(F.col("id").alias("_cid"), "customer_name", "rev_customer_id")
    by_line = lines.join(cust, lines["customer_id"] == cust["_cid"], "inner")
    by_queue = lines.join(cust, lines["queue_customer_id"] == cust["_cid"], "inner")
    matched = by_line.unionByName(by_queue).dropDuplicates(["id", "_cid"])
    plans = fixed_dim(t.rate_plan.select(F.col("id").alias("rate_plan_id"), "rate_plan_code", "base_rate", "plan_mb",
                                         "overage_rate_cost"), "rate_plan")
    dev = devices(t.m2m_device, t.mobility_device, ["iccid", "msisdn", "service_provider_id"]) \
        .withColumnRenamed("iccid", "device_iccid")
    out = matched.join(plans, "rate_plan_id", "left").join(dev, ["family", "device_id"], "left")
    days = F.coalesce(F.datediff("billing_period_end_date", "billing_period_start_date"), F.lit(0))
    return out.select("id", F.col("_cid").alias("matched_customer_id"), "customer_name", "rev_customer_id",
                      "queue_id", "instance_id", "session_id", "family", "device_id",
                      F.coalesce(F.trim("device_iccid"), F.trim("iccid")).alias("iccid"), "msisdn",
                      "service_provider_id", "rate_plan_id", "rate_plan_code", "base_rate", "plan_mb",
                      "overage_rate_cost", "charge_amount", "base_charge_amount", "overage_charge_amount",
                      "sms_charge_amount", "is_processed", "has_errors", "error_message",
                      "billing_period_start_date", "billing_period_end_date", days.alias("billing_period_duration"))


def run_charge_line_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return charge_line_detail(Tables(spark, data_dir))


# -------------------------------------------------------------- push_charges_by_session

def push_charges(t: Tables) -> DataFrame:
    """Distinct SIM lines to push per session and instance, with the instance's charge total,
    the SIM's error text and the number of distinct SIMs in the session."""
    q = t.optimization_queue.select(F.col("id").alias("queue_id"), "instance_id", "session_id",
                                    "service_provider_id", F.col("customer_id").alias("queue_customer_id"))
    lines = t.optimization_charge.join(q, "queue_id", "inner").withColumn("iccid", F.trim("iccid"))
    per_sim = lines.groupBy("session_id", "instance_id", "iccid").agg(
        F.max("service_provider_id").alias("service_provider_id"),
        F.max("queue_customer_id").alias("customer_id"),
        F.max("error_message").alias("error_message"))
    totals = customer_charges_count(t).select("instance_id", F.col("total_charge").alias("total_charge_amount"))
    sims = lines.groupBy("session_id").agg(F.count_distinct("iccid").alias("session_sims"))
    cust = t.tenant_customer.select(F.col("id").alias("customer_id"), "customer_name")
    out = per_sim.join(totals, "instance_id", "left").join(sims, "session_id", "left").join(cust, "customer_id", "left")
    return out.select("session_id", "instance_id", "iccid", "service_provider_id", "customer_id", "customer_name",
                      "total_charge_amount", "error_message", "session_sims")


def run_push_charges_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return push_charges(Tables(spark, data_dir))


PUSH_CHARGES_BY_SESSION_SQL = """
WITH l AS (
  SELECT c.*, trim(c.iccid) AS sim, q.instance_id, q.session_id, q.service_provider_id AS sp,
         q.customer_id AS qc
  FROM optimization_charge c JOIN optimization_queue q ON q.id = c.queue_id
), tot AS (SELECT instance_id, CAST(COALESCE(SUM(charge_amount), 0) AS DECIMAL(38,4)) AS t FROM l GROUP BY 1),
s AS (SELECT session_id, COUNT(DISTINCT sim) AS n FROM l GROUP BY 1),
p AS (SELECT session_id, instance_id, sim, MAX(sp) AS sp, MAX(qc) AS qc, MAX(error_message) AS e FROM l GROUP BY 1, 2, 3)
SELECT p.session_id, p.instance_id, p.sim AS iccid, p.sp AS service_provider_id, p.qc AS customer_id,
       c.customer_name, tot.t AS total_charge_amount, p.e AS error_message, s.n AS session_sims
FROM p LEFT JOIN tot ON tot.instance_id = p.instance_id LEFT JOIN s ON s.session_id = p.session_id
LEFT JOIN tenant_customer c ON c.id = p.qc
"""

CHARGE_LINE_DETAIL_SQL = """
WITH l AS (
  SELECT c.*, q.instance_id, q.session_id, q.customer_id AS qc, q.billing_period_start_date,
         q.billing_period_end_date
  FROM optimization_charge c JOIN optimization_queue q ON q.id = c.queue_id
), d AS (
  SELECT 'm2m' AS family, id AS device_id, iccid, msisdn, service_provider_id FROM m2m_device
  UNION ALL SELECT 'mobility', id, iccid, msisdn, service_provider_id FROM mobility_device
)
SELECT DISTINCT l.id, t.id AS matched_customer_id, t.customer_name, t.rev_customer_id, l.queue_id, l.instance_id,
       l.session_id,
       CASE WHEN l.m2m_device_id IS NOT NULL THEN 'm2m' WHEN l.mobility_device_id IS NOT NULL THEN 'mobility' END
         AS family,
       COALESCE(l.m2m_device_id, l.mobility_device_id) AS device_id, COALESCE(trim(d.iccid), trim(l.iccid)) AS iccid,
       d.msisdn, d.service_provider_id, l.rate_plan_id, rp.rate_plan_code, rp.base_rate, rp.plan_mb,
       rp.overage_rate_cost, l.charge_amount, l.base_charge_amount, l.overage_charge_amount, l.sms_charge_amount,
       l.is_processed, l.has_errors, l.error_message, l.billing_period_start_date, l.billing_period_end_date,
       COALESCE(CAST(datediff('day', CAST(l.billing_period_start_date AS DATE), CAST(l.billing_period_end_date AS DATE))
                AS INTEGER), 0) AS billing_period_duration
FROM l JOIN tenant_customer t ON t.id = l.customer_id OR t.id = l.qc
LEFT JOIN rate_plan rp ON rp.id = l.rate_plan_id
LEFT JOIN d ON d.family = (CASE WHEN l.m2m_device_id IS NOT NULL THEN 'm2m' WHEN l.mobility_device_id IS NOT NULL
                                THEN 'mobility' END)
          AND d.device_id = COALESCE(l.m2m_device_id, l.mobility_device_id)
"""


# ------------------------------------------------------------ session charge reports

def customer_charge_ranking(t: Tables) -> DataFrame:
    """Per session and customer: charge total, lines and error lines, ranked by total charge.

    The rank is exact within each session (highest total first, ties by
    customer id) without sorting a large session in one task.
    """
    lines = charge_lines(t).where(F.col("customer_id").isNotNull())
    per = lines.groupBy("session_id", "customer_id").agg(
        F.coalesce(F.sum("charge_amount").cast(MONEY), F.lit(0).cast(MONEY)).alias("total_charge"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("has_errors").eqNullSafe(True)).alias("error_lines"))
    ranked = row_number_within(per, ["session_id"], ["total_charge", "customer_id"], "rank",
                               descending=[True, False])
    cust = t.tenant_customer.select(F.col("id").alias("customer_id"), "customer_name")
    return ranked.join(cust, "customer_id", "left").select(
        "session_id", "rank", "customer_id", "customer_name", "total_charge", "lines", "error_lines")


def run_customer_charge_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_charge_ranking(Tables(spark, data_dir))


CUSTOMER_CHARGE_RANKING_SQL = f"""
WITH {_LINES_SQL.strip()},
p AS (
  SELECT session_id, customer_id, CAST(COALESCE(SUM(charge_amount), 0) AS DECIMAL(38,4)) AS total_charge,
         COUNT(*) AS lines, COUNT(*) FILTER (WHERE has_errors IS TRUE) AS error_lines
  FROM lines WHERE customer_id IS NOT NULL GROUP BY 1, 2
)
SELECT p.session_id, row_number() OVER (PARTITION BY p.session_id ORDER BY p.total_charge DESC, p.customer_id) AS rank,
       p.customer_id, c.customer_name, p.total_charge, p.lines, p.error_lines
FROM p LEFT JOIN tenant_customer c ON c.id = p.customer_id
"""


def session_charge_summary(t: Tables) -> DataFrame:
    """Per session: charge lines, distinct SIMs, charge totals, processed and failed lines."""
    lines = charge_lines(t)
    z = F.lit(0).cast(MONEY)
    return lines.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.trim("iccid")).alias("sims"),
        F.coalesce(F.sum("charge_amount").cast(MONEY), z).alias("total_charge"),
        F.coalesce(F.sum("base_charge_amount").cast(MONEY), z).alias("total_base_charge"),
        F.coalesce(F.sum("overage_charge_amount").cast(MONEY), z).alias("total_overage"),
        F.count_if(F.col("is_processed").eqNullSafe(True)).alias("processed_lines"),
        F.count_if(F.col("has_errors").eqNullSafe(True)).alias("error_lines"))


def run_session_charge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_charge_summary(Tables(spark, data_dir))


SESSION_CHARGE_SUMMARY_SQL = f"""
WITH {_LINES_SQL.strip()}
SELECT session_id, COUNT(*) AS lines, COUNT(DISTINCT trim(iccid)) AS sims,
       CAST(COALESCE(SUM(charge_amount), 0) AS DECIMAL(38,4)) AS total_charge,
       CAST(COALESCE(SUM(base_charge_amount), 0) AS DECIMAL(38,4)) AS total_base_charge,
       CAST(COALESCE(SUM(overage_charge_amount), 0) AS DECIMAL(38,4)) AS total_overage,
       COUNT(*) FILTER (WHERE is_processed IS TRUE) AS processed_lines,
       COUNT(*) FILTER (WHERE has_errors IS TRUE) AS error_lines
FROM lines GROUP BY session_id
"""


# ------------------------------------------------------------ customer_session_list

def customer_sessions(t: Tables) -> DataFrame:
    """Each customer's optimization sessions that have charge lines, with their billing period ends.

    Customers of one name share a list. Sessions are ordered as numbers, then by
    date with unknown dates last.
    """
    charged = t.optimization_queue.join(t.optimization_charge.select(F.col("queue_id").alias("id")), "id", "left_semi")
    customers = t.tenant_customer.select(F.col("id").alias("customer_id"), "customer_name")
    end = F.col("billing_period_end_date").cast("date")
    session = F.struct("session_id", end.isNull().alias("open"), end.alias("end"))
    return charged.join(customers, "customer_id").groupBy("customer_name").agg(F.transform(
        F.array_sort(F.collect_set(session)),
        lambda s: F.struct(s["session_id"].cast("string").alias("session_id"), s["end"].cast("string").alias("billing_period_end_date")),
    ).alias("sessions"))


def run_customer_session_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_sessions(Tables(spark, data_dir))


CUSTOMER_SESSION_LIST_SQL = """
WITH s AS (
  SELECT DISTINCT c.customer_name, q.session_id, CAST(q.billing_period_end_date AS DATE) AS d
  FROM optimization_charge o JOIN optimization_queue q ON q.id = o.queue_id JOIN tenant_customer c ON c.id = q.customer_id
)
SELECT customer_name, list(row(CAST(session_id AS VARCHAR), CAST(d AS VARCHAR)) ORDER BY session_id, d NULLS LAST) AS sessions
FROM s GROUP BY customer_name
"""


# -------------------------------------------------------------- optimization_savings

def optimization_savings(t: Tables) -> DataFrame:
    """Each session's lines of the cheapest queues, priced with their new and with their previous plans."""
    queues = best_queues(t.optimization_queue).select("queue_id").join(
        t.optimization_queue.select(F.col("id").alias("queue_id"), "session_id", "service_provider_id"), "queue_id")
    carrier = fixed_dim(t.service_provider.select(F.col("id").alias("service_provider_id"), "integration_id"), "service_provider")
    lines = t.optimization_charge.select("queue_id", "rate_plan_id", "previous_rate_plan_id", "data_usage").join(queues, "queue_id") \
        .join(carrier, "service_provider_id", "left").withColumn("mb", bytes_to_mb(F.col("data_usage"), F.col("integration_id")))
    none = F.lit(0).cast("decimal(20,4)")
    for column, price in (("rate_plan_id", "new"), ("previous_rate_plan_id", "previous")):
        plan = fixed_dim(t.rate_plan.select(F.col("id").alias(column), "plan_mb", "base_rate", "overage_rate_cost"), "rate_plan")
        excess = F.greatest(F.col("mb").cast("decimal(20,3)") - F.col("plan_mb").cast("decimal(20,10)"), none)
        cost = charge(F.coalesce("base_rate", none), excess, F.coalesce("overage_rate_cost", none))
        lines = lines.join(plan, column, "left").withColumn(price, F.when(F.col("plan_mb").isNotNull(), cost)).drop("plan_mb", "base_rate", "overage_rate_cost")
    priced = F.col("new").isNotNull() & F.col("previous").isNotNull()

    def total(price: str) -> Column:
        return F.coalesce(F.sum(F.when(priced, F.col(price))), F.lit(0)).cast("decimal(38,4)").alias(f"{price}_amount")

    sums = lines.groupBy("session_id").agg(F.count("*").alias("lines"), F.count_if(~priced).alias("unpriced_lines"), total("previous"), total("new"))
    saving = (F.col("previous_amount") - F.col("new_amount")).cast("decimal(38,4)")
    percent = round_ratio(to_units(saving, 4) * 100, to_units(F.col("previous_amount"), 4), 2).cast("decimal(18,2)")
    return sums.withColumns({"saving": saving, "saving_percent": percent})


def run_optimization_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    return optimization_savings(Tables(spark, data_dir))


_PRICE_SQL = ("CAST(round(CAST(COALESCE({p}.base_rate, 0) AS DECIMAL(20,4)) + CAST(greatest(mb - {p}.plan_mb, 0) AS DECIMAL(20,10))"
              " * CAST(COALESCE({p}.overage_rate_cost, 0) AS DECIMAL(14,4)), 4) AS DECIMAL(38,4))")

OPTIMIZATION_SAVINGS_SQL = f"""
WITH best AS (
  SELECT DISTINCT ON (comm_plan_group_id) id, session_id, service_provider_id FROM optimization_queue WHERE total_cost IS NOT NULL
  ORDER BY comm_plan_group_id, total_cost, id
),
l AS (
  SELECT b.session_id, o.rate_plan_id, o.previous_rate_plan_id, {MB_SQL.format(i='s.integration_id', b='o.data_usage')} AS mb
  FROM optimization_charge o JOIN best b ON b.id = o.queue_id LEFT JOIN service_provider s ON s.id = b.service_provider_id
),
x AS (
  SELECT session_id, n.id IS NOT NULL AND p.id IS NOT NULL AS priced, {_PRICE_SQL.format(p='n')} AS new, {_PRICE_SQL.format(p='p')} AS previous
  FROM l LEFT JOIN rate_plan n ON n.id = l.rate_plan_id LEFT JOIN rate_plan p ON p.id = l.previous_rate_plan_id
),
s AS (
  SELECT session_id, COUNT(*) AS lines, COUNT(*) FILTER (WHERE NOT priced) AS unpriced_lines,
         CAST(COALESCE(SUM(previous) FILTER (WHERE priced), 0) AS DECIMAL(38,4)) AS previous_amount,
         CAST(COALESCE(SUM(new) FILTER (WHERE priced), 0) AS DECIMAL(38,4)) AS new_amount
  FROM x GROUP BY 1
),
u AS (SELECT *, CAST((previous_amount - new_amount) * 10000 AS HUGEINT) AS n, CAST(previous_amount * 10000 AS HUGEINT) AS d FROM s)
SELECT session_id, lines, unpriced_lines, previous_amount, new_amount, CAST(previous_amount - new_amount AS DECIMAL(38,4)) AS saving,
       CASE WHEN d <> 0 THEN CAST(CAST(CASE WHEN n < 0 THEN -1 ELSE 1 END * ((abs(n) * 20000 + d) // (2 * d)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS saving_percent
FROM u
"""
