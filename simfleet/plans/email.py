"""Notification-mail dashboards: counters per type, a zero-filled week by day,
a day × type pivot, one partner's failures, and scheduled report windows.

Week views join counts to a seven-day calendar built with ``sequence`` so days
without mail show zeros; the mail table is filtered to the week first, and the
filter reaches the parquet scan.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import date_lit, report_window, ts_ntz, week_of
from ..sources.tables import Tables

DEFAULT_WEEK_DAY = "2024-12-15"
# Mail types shown on the dashboard, as stored.
MAIL_TYPES = ("Application", "AWS", "Infra")


def _week_calendar(spark: SparkSession, day: str) -> tuple[DataFrame, dt.date, dt.date]:
    monday, sunday = week_of(day)
    cal = spark.range(1).select(F.explode(F.sequence(date_lit(monday), date_lit(sunday))).alias("day"))
    return cal, monday, sunday


def _in_week(df: DataFrame, monday: dt.date, sunday: dt.date) -> DataFrame:
    start = dt.datetime.combine(monday, dt.time())
    end = dt.datetime.combine(sunday + dt.timedelta(days=1), dt.time())
    return df.where((F.col("created_date") >= ts_ntz(start)) & (F.col("created_date") < ts_ntz(end))) \
             .withColumn("day", F.to_date("created_date"))


# ------------------------------------------------------------------ email_counts

def email_counts(t: Tables, start: str = "2024-01-01", end: str = "2024-12-31") -> DataFrame:
    """Per mail type: total with a known status, failed, succeeded, distinct templates."""
    m = t.email_audit.where(F.to_date("created_date").between(date_lit(start), date_lit(end))) \
        .where(F.col("email_type").isin(list(MAIL_TYPES)))
    s = F.col("email_status")
    counts = m.groupBy("email_type").agg(
        F.count_if(s.isNotNull() & (s != "N/A")).alias("total"),
        F.count_if(s == "failure").alias("failed"),
        F.count_if(s == "success").alias("succeeded"),
        F.count_distinct("template_name").alias("templates"))
    types = t.spark.createDataFrame([(x,) for x in MAIL_TYPES], "email_type STRING")
    out = types.join(counts, "email_type", "left")
    return out.select("email_type", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                      for c in ("total", "failed", "succeeded", "templates")])


def run_email_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return email_counts(Tables(spark, data_dir))


EMAIL_COUNTS_SQL = """
WITH types(email_type) AS (VALUES ('Application'), ('AWS'), ('Infra')),
m AS (SELECT * FROM email_audit WHERE CAST(created_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT t.email_type,
       COUNT(m.id) FILTER (WHERE m.email_status IS NOT NULL AND m.email_status <> 'N/A') AS total,
       COUNT(m.id) FILTER (WHERE m.email_status = 'failure') AS failed,
       COUNT(m.id) FILTER (WHERE m.email_status = 'success') AS succeeded,
       COUNT(DISTINCT m.template_name) AS templates
FROM types t LEFT JOIN m ON m.email_type = t.email_type GROUP BY t.email_type
"""


# ------------------------------------------------------------- email_by_day_week

def email_by_day(t: Tables, day: str = DEFAULT_WEEK_DAY) -> DataFrame:
    """Mails sent and failed per day of the week holding ``day``, zero filled."""
    cal, monday, sunday = _week_calendar(t.spark, day)
    per_day = _in_week(t.email_audit, monday, sunday).groupBy("day").agg(
        F.count(F.lit(1)).alias("sent"), F.count_if(F.col("email_status") == "failure").alias("failed"))
    out = cal.join(per_day, "day", "left")
    return out.select("day", F.date_format("day", "EEEE").alias("weekday"),
                      F.coalesce("sent", F.lit(0)).cast("bigint").alias("sent"),
                      F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"))


def run_email_by_day_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return email_by_day(Tables(spark, data_dir))


EMAIL_BY_DAY_WEEK_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-12-09', DATE '2024-12-16', INTERVAL 1 DAY) r(d))
SELECT cal.day, dayname(cal.day) AS weekday, COUNT(e.id) AS sent,
       COUNT(e.id) FILTER (WHERE e.email_status = 'failure') AS failed
FROM cal LEFT JOIN email_audit e ON CAST(e.created_date AS DATE) = cal.day
GROUP BY cal.day
"""


# ----------------------------------------------------------- email_by_type_pivot

def email_by_type(t: Tables, day: str = DEFAULT_WEEK_DAY) -> DataFrame:
    """Daily mail counts of one week pivoted by type; zero where a type has no mail."""
    cal, monday, sunday = _week_calendar(t.spark, day)
    pivot = _in_week(t.email_audit, monday, sunday).groupBy("day").pivot("email_type", list(MAIL_TYPES)).count()
    out = cal.join(pivot, "day", "left")
    return out.select("day", *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x.lower()) for x in MAIL_TYPES])


def run_email_by_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return email_by_type(Tables(spark, data_dir))


EMAIL_BY_TYPE_PIVOT_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-12-09', DATE '2024-12-16', INTERVAL 1 DAY) r(d))
SELECT cal.day,
       COUNT(e.id) FILTER (WHERE e.email_type = 'Application') AS application,
       COUNT(e.id) FILTER (WHERE e.email_type = 'AWS') AS aws,
       COUNT(e.id) FILTER (WHERE e.email_type = 'Infra') AS infra
FROM cal LEFT JOIN email_audit e ON CAST(e.created_date AS DATE) = cal.day
GROUP BY cal.day
"""


# ------------------------------------------------------------- email_errors_week

def partner_failures(t: Tables, partner: str = "Cedar Logistics", day: str = DEFAULT_WEEK_DAY) -> DataFrame:
    """Failed mails of one partner per day of a week, zero filled."""
    cal, monday, sunday = _week_calendar(t.spark, day)
    m = _in_week(t.email_audit.where((F.col("partner_name") == partner) & (F.col("email_status") == "failure")),
                 monday, sunday)
    per_day = m.groupBy("day").agg(F.count(F.lit(1)).alias("failures"))
    return cal.join(per_day, "day", "left").select("day", F.coalesce("failures", F.lit(0)).cast("bigint")
                                                   .alias("failures"))


def run_email_errors_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return partner_failures(Tables(spark, data_dir))


EMAIL_ERRORS_WEEK_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-12-09', DATE '2024-12-16', INTERVAL 1 DAY) r(d))
SELECT cal.day, COUNT(e.id) AS failures
FROM cal LEFT JOIN email_audit e ON CAST(e.created_date AS DATE) = cal.day
  AND e.partner_name = 'Cedar Logistics' AND e.email_status = 'failure'
GROUP BY cal.day
"""


# ------------------------------------------------------- scheduled_report_window

def scheduled_report(t: Tables, frequency: str = "Weekly", today: str = "2024-12-15") -> DataFrame:
    """Mail rows inside the report window of ``frequency`` ending ``today`` (bounds inclusive)."""
    start, end = report_window(frequency, today)
    m = t.email_audit.where(F.col("created_date").between(ts_ntz(start), ts_ntz(end)))
    return m.select("id", "created_date", "email_type", "email_status", "template_name")


def run_scheduled_report_window(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                frequency: str = "Weekly", today: str = "2024-12-15") -> DataFrame:
    """Select the window's rows and write them as one CSV report for this run."""
    from ..session import work_dir
    from ..sinks.store import write_csv
    rows = scheduled_report(Tables(spark, data_dir), frequency, today)
    out_dir = out_dir or work_dir(spark, "scheduled_report")
    name = frequency.strip().lower().replace(" ", "_").replace("(", "").replace(")", "")
    write_csv(rows, os.path.join(out_dir, f"email_report_{name}_{today}"))
    return rows


SCHEDULED_REPORT_WINDOW_SQL = """
SELECT id, created_date, email_type, email_status, template_name FROM email_audit
WHERE created_date BETWEEN TIMESTAMP '2024-12-08 00:00:00' AND TIMESTAMP '2024-12-15 23:59:59'
"""
