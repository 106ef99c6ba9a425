"""First crossing of a threshold by a running sum, per group, from daily sums.

A running sum over every row of a group is a sort of the whole group in one
task. Daily sums (at most 31 per group and month) tell on which day the sum
crosses the threshold; only the rows of that day are then ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def crossing_days(daily: DataFrame, keys: Sequence[str], day: str, value: str, threshold: int) -> DataFrame:
    """Per ``keys`` whose total exceeds ``threshold``: the crossing ``day``, ``before`` (the sum until then) and ``total``."""
    value_sum = F.sum(F.col(value).cast("decimal(38,0)"))
    so_far = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.withColumns({"_so_far": value_sum.over(so_far), "total": value_sum.over(Window.partitionBy(*keys))})
    first = running.where(F.col("_so_far") > threshold).groupBy(*keys, "total").agg(
        F.min(F.struct(F.col(day).alias("day"), (F.col("_so_far") - F.col(value)).alias("before"))).alias("_first"))
    return first.select(*keys, F.col("_first.day").alias(day), F.col("_first.before").alias("before"), F.col("total").cast("bigint").alias("total"))


def crossing_rows(rows: DataFrame, crossing: DataFrame, keys: Sequence[str], day: str, ts: str, row_id: str, value: str,
                  threshold: int) -> DataFrame:
    """``crossing`` with ``crossed_at``: ``ts`` of the row, in order of ``ts`` and ``row_id``, at which the sum passes ``threshold``.

    ``rows`` holds at least all rows of the crossing days; null values count as 0.
    """
    order = Window.partitionBy(*keys).orderBy(ts, row_id).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = F.sum(F.coalesce(F.col(value), F.lit(0)).cast("decimal(38,0)")).over(order)
    reached = rows.join(crossing, [*keys, day]).where("total IS NOT NULL").withColumn("_so_far", F.col("before") + added)
    return reached.where(F.col("_so_far") > threshold).groupBy(*keys, "total").agg(F.min(ts).alias("crossed_at"))
