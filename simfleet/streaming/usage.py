"""Streaming usage jobs: daily per-device totals by event time, and monthly
data-usage threshold alerts.

Deliveries are gathered first, so a run has one batch, however many files have
arrived. It adds to what is stored and reads little of it back:

- ``landed``: the usage records themselves, a folder for each day. A batch looks
  up only the ids of its own days there, to leave out re-delivered records.
- ``sums``: what each batch adds to a device's day, a folder for each month.
- ``alerts``: for each batch, the alerts of the device-months that it adds to. The
  latest one of a device-month counts.

Every row carries its batch, so a batch that is run again after a failure adds
only copies, which readers leave out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.devices import with_device_key
from ..operators.running import crossing_days, crossing_rows
from ..session import staged, work_dir
from .sources import gathered, run_until_caught_up, stream_folder, stream_table

DAY_KEYS = ["family", "device_id", "day"]
MONTH_KEYS = ["family", "device_id", "month"]

LANDED = "id BIGINT, m2m_device_id BIGINT, mobility_device_id BIGINT, usage_date TIMESTAMP_NTZ, data_usage BIGINT, batch BIGINT, day DATE"
SUMS = "family STRING, device_id BIGINT, day DATE, data_usage_bytes BIGINT, records BIGINT, batch BIGINT, month DATE"
ALERTS = "family STRING, device_id BIGINT, month DATE, crossed_at TIMESTAMP_NTZ, total_bytes BIGINT, batch BIGINT"


def _usage_stream(spark: SparkSession, data_dir: str, source_folder: str | None, max_files: int | None) -> DataFrame:
    if source_folder:
        return stream_folder(spark, source_folder, "device_usage", max_files)
    return stream_table(spark, data_dir, "device_usage", max_files)


def _stored(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(os.path.join(root, name))


def _days(df: DataFrame, column: str) -> list:
    """The different days or months of a batch, of which the calendar has few."""
    return [r[0] for r in df.select(column).distinct().collect()]


def land_usage(spark: SparkSession, root: str, batch: DataFrame, number: int) -> DataFrame:
    """Store a batch's records that no earlier batch has brought, and return them."""
    rows = (batch.where("COALESCE(m2m_device_id, mobility_device_id) IS NOT NULL AND usage_date IS NOT NULL")
            .withColumns({"day": F.to_date("usage_date"), "batch": F.lit(number).cast("bigint")}))
    days = _days(rows, "day")
    landed = _stored(spark, root, "landed", LANDED).where(F.col("day").isin(days))
    new = rows.dropDuplicates(["id"]).join(landed.where(F.col("batch") < number).select("id"), "id", "left_anti")
    names = [f.name for f in landed.schema]
    new.select(*names).hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(os.path.join(root, "landed"))
    return _stored(spark, root, "landed", LANDED).where(F.col("day").isin(days) & (F.col("batch") == number)).dropDuplicates(["id"])


def add_daily_sums(spark: SparkSession, root: str, batch: DataFrame, number: int) -> None:
    """Add a batch's new records to the daily sums."""
    new = with_device_key(land_usage(spark, root, batch, number), "m2m_device_id", "mobility_device_id")
    sums = new.groupBy(*DAY_KEYS).agg(F.coalesce(F.sum("data_usage"), F.lit(0)).alias("data_usage_bytes"), F.count("*").alias("records"))
    (sums.withColumns({"batch": F.lit(number).cast("bigint"), "month": F.trunc("day", "month")}).hint("rebalance", "month")
     .write.mode("append").partitionBy("month").parquet(os.path.join(root, "sums")))


def _daily(sums: DataFrame) -> DataFrame:
    return (sums.dropDuplicates([*DAY_KEYS, "batch"]).groupBy(*DAY_KEYS, "month")
            .agg(F.sum("data_usage_bytes").alias("data_usage_bytes"), F.sum("records").alias("records")))


def daily_sums(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and records per device and day."""
    return _daily(_stored(spark, root, "sums", SUMS))


def add_alerts(spark: SparkSession, root: str, batch: DataFrame, number: int, threshold: int) -> None:
    """Store the alerts of the device-months that a batch adds to.

    Stored sums tell the day on which a device passes the threshold; only the
    records of those days are read again, for the exact moment.
    """
    add_daily_sums(spark, root, batch, number)
    sums = _stored(spark, root, "sums", SUMS)
    sums = sums.where(F.col("month").isin(_days(sums.where(F.col("batch") == number), "month")))
    # Only a device-month whose positive sums exceed the threshold can pass it; few do.
    touched = (sums.groupBy(*MONTH_KEYS).agg(F.max("batch").alias("batch"), F.sum(F.greatest("data_usage_bytes", F.lit(0)).cast("decimal(38,0)")).alias("most"))
               .where((F.col("batch") == number) & (F.col("most") > threshold)))
    daily = _daily(sums.join(touched.select(*MONTH_KEYS), MONTH_KEYS, "left_semi"))
    crossing = staged(crossing_days(daily, MONTH_KEYS, "day", "data_usage_bytes", threshold), "usage_alerts")
    landed = _stored(spark, root, "landed", LANDED).where(F.col("day").isin(_days(crossing, "day"))).withColumn("month", F.trunc("day", "month"))
    rows = (with_device_key(landed, "m2m_device_id", "mobility_device_id")
            .join(crossing.select(*MONTH_KEYS, "day"), [*MONTH_KEYS, "day"], "left_semi").dropDuplicates(["id"]))
    alerts = crossing_rows(rows, crossing, MONTH_KEYS, "day", "usage_date", "id", "data_usage", threshold)
    alerts.select(*MONTH_KEYS, "crossed_at", F.col("total").alias("total_bytes"), F.lit(number).cast("bigint").alias("batch")) \
        .write.mode("append").parquet(os.path.join(root, "alerts"))


def _run(spark: SparkSession, root: str, stream: DataFrame, each_batch) -> None:
    """Run ``each_batch`` over all that has arrived since the last run; a restart goes on from the checkpoint."""
    for name, schema in (("landed", LANDED), ("sums", SUMS), ("alerts", ALERTS)):
        spark.createDataFrame([], schema).write.mode("append").parquet(os.path.join(root, name))
    stream = stream.select("id", "m2m_device_id", "mobility_device_id", "data_usage", "usage_date")
    run_until_caught_up(gathered(stream, root).writeStream.foreachBatch(each_batch).option("checkpointLocation", os.path.join(root, "_applied"))
                        .trigger(availableNow=True).start())


def run_usage_window_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                            source_folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream usage into totals per device and UTC day, re-deliveries removed."""
    root = root or work_dir(spark, "usage_window_stream")
    _run(spark, root, _usage_stream(spark, data_dir, source_folder, max_files), lambda df, n: add_daily_sums(spark, root, df, n))
    return daily_sums(spark, root).select(*DAY_KEYS, "data_usage_bytes", "records")


def run_usage_rule_alerts_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                                 threshold: int = 1 << 30, source_folder: str | None = None,
                                 max_files: int | None = 1) -> DataFrame:
    """One alert per device and month whose running usage exceeds ``threshold`` bytes."""
    root = root or work_dir(spark, "usage_rule_alerts_stream")
    _run(spark, root, _usage_stream(spark, data_dir, source_folder, max_files), lambda df, n: add_alerts(spark, root, df, n, threshold))
    latest = _stored(spark, root, "alerts", ALERTS).groupBy(*MONTH_KEYS).agg(F.max(F.struct("batch", "crossed_at", "total_bytes")).alias("alert"))
    return latest.select("family", "device_id", F.year("month").alias("bill_year"), F.month("month").alias("bill_month"),
                         "alert.crossed_at", "alert.total_bytes")
