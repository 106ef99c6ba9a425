"""Silent devices, reported from the usage stream.

A batch stores only the spans in which its devices sent, and no batch reads what
earlier ones have stored. Silences are the gaps between all spans of a device, so
a late record shortens, splits or removes one by closing its gap, and a batch that
is run again after a failure adds spans that change nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.devices import with_device_key
from ..session import work_dir
from .sources import run_until_caught_up, stream_folder, stream_table

DEVICE = ["family", "device_id"]
SPANS = "family STRING, device_id BIGINT, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ"
SILENT_DAYS = 14


def usage_spans(usage: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """Spans (first_at, last_at) of each device without a gap of more than ``silent_days``.

    Days come first: a device has few of them, however many records it sends.
    """
    days = (with_device_key(usage, "m2m_device_id", "mobility_device_id").where("family IS NOT NULL AND usage_date IS NOT NULL")
            .groupBy(*DEVICE, F.to_date("usage_date").alias("day")).agg(F.min("usage_date").alias("first_at"), F.max("usage_date").alias("last_at")))
    return (days.groupBy(*DEVICE, F.session_window("first_at", f"{silent_days} days"))
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")).drop("session_window"))


def silences(spans: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """Gaps of more than ``silent_days`` between spans, which may overlap and repeat.

    A device whose last record is that much older than the newest of all is still
    silent: its ``back_at`` is null.
    """
    longest = F.expr(f"INTERVAL {silent_days} DAYS")
    earlier = Window.partitionBy(*DEVICE).orderBy("first_at").rowsBetween(Window.unboundedPreceding, -1)
    ended = (spans.withColumn("silent_since", F.max("last_at").over(earlier)).where(F.col("first_at") > F.col("silent_since") + longest)
             .select(*DEVICE, "silent_since", F.col("first_at").alias("back_at")))
    newest = spans.agg(F.max("last_at")).scalar()
    lasting = (spans.groupBy(*DEVICE).agg(F.max("last_at").alias("silent_since")).where(F.col("silent_since") + longest < newest)
               .withColumn("back_at", F.lit(None).cast("timestamp_ntz")))
    return ended.unionByName(lasting)


def run_silent_device_stream(spark: SparkSession, data_dir: str, root: str | None = None, source_folder: str | None = None,
                             max_files: int | None = None, silent_days: int = SILENT_DAYS) -> DataFrame:
    """Take in all usage that has arrived and return the silences known by then; a restart goes on from the checkpoint."""
    root = root or work_dir(spark, "silent_device_stream")
    folder = os.path.join(root, "spans")
    spark.createDataFrame([], SPANS).write.mode("append").parquet(folder)
    stream = (stream_folder(spark, source_folder, "device_usage", max_files) if source_folder
              else stream_table(spark, data_dir, "device_usage", max_files))
    run_until_caught_up(stream.writeStream.foreachBatch(lambda df, _: usage_spans(df, silent_days).write.mode("append").parquet(folder))
                        .option("checkpointLocation", os.path.join(root, "_checkpoint")).trigger(availableNow=True).start())
    return silences(spark.read.schema(SPANS).parquet(folder), silent_days)


SILENT_DEVICE_STREAM_SQL = f"""
WITH u AS (
  SELECT CASE WHEN m2m_device_id IS NOT NULL THEN 'm2m' ELSE 'mobility' END AS family,
         COALESCE(m2m_device_id, mobility_device_id) AS device_id, usage_date AS silent_since
  FROM device_usage WHERE COALESCE(m2m_device_id, mobility_device_id) IS NOT NULL AND usage_date IS NOT NULL
),
g AS (SELECT *, LEAD(silent_since) OVER (PARTITION BY family, device_id ORDER BY silent_since) AS back_at FROM u)
SELECT * FROM g
WHERE COALESCE(back_at, (SELECT MAX(silent_since) FROM u)) > silent_since + INTERVAL {SILENT_DAYS} DAY
"""
