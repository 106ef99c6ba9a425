"""Exact 1-based row numbers within groups, without one task per group.

``row_number() OVER (PARTITION BY g ORDER BY k)`` sorts each group in a single
task, so a group that holds a third of all rows is a straggler. Here all rows are
dealt to tasks by ranges of the whole ordering, groups first: ranges hold like
numbers of rows, and a large group simply spans several. A row's number is its
place among the rows of its group in its range, plus the group's rows in earlier
ranges. Only those counts, one per group and range, are ordered again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import staged

# ``monotonically_increasing_id`` holds the task in the bits above these, the row's place below.
_PLACE_BITS = 33


def row_number_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str,
                      descending: Sequence[bool] | None = None) -> DataFrame:
    """Add ``name`` = position of the row within ``keys`` ordered by ``order``.

    ``descending`` flags each ``order`` column (default all ascending); nulls in
    ordering columns sort first ascending, last descending, and null keys form a
    group. Rows that are equal in keys and order are numbered in any order. The
    ordered rows are written once, since ranges drawn twice could differ.
    """
    descending = descending or [False] * len(order)
    by = [*(F.col(k).asc() for k in keys),
          *(F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_first() for c, desc in zip(order, descending))]
    ordered = df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id())
    ordered = staged(ordered.withColumn("_range", F.shiftright("_at", _PLACE_BITS)), "row_numbers")

    runs = ordered.groupBy(*keys, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(*(F.col(k).alias(f"_r_{k}") for k in keys), F.col("_range").alias("_r_range"),
                       (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    same = [ordered["_range"] == runs["_r_range"], *(ordered[k].eqNullSafe(runs[f"_r_{k}"]) for k in keys)]
    return (ordered.join(runs, same).withColumn(name, F.col("_at") + F.col("_shift"))
            .drop("_at", "_range", "_r_range", "_shift", *(f"_r_{k}" for k in keys)))
