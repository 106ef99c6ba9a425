"""As-of lookup: for every row, the latest candidate row of its group that is
strictly earlier in time.

A per-group window over all rows sorts each group in one task, so a group
with a large share of the rows becomes a straggler. Here time is cut into day
blocks: each (group, day) yields its latest candidate (a map-side aggregate),
a running maximum over a group's day blocks gives the latest candidate of all
earlier days (a window over at most one row per day), and only the rows of
the same day are ordered to add the same-day candidates that are earlier.
Candidates compare by ``(time, id)``, so ties on time go to the larger id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.periods import ntz_micros


def _greater(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.greatest(a, b))


def latest_before(df: DataFrame, keys: Sequence[str], ts: str, row_id: str, values: Sequence[str],
                  out: str = "before", candidate: Column | None = None) -> DataFrame:
    """Add ``out`` = struct ``(ts, id, *values)`` of the latest candidate with an earlier ``ts``.

    Rows with a null ``ts`` get null and are never candidates. ``candidate``
    (default: every row) marks which rows may be found.
    """
    is_cand = F.col(ts).isNotNull() if candidate is None else (F.col(ts).isNotNull() & candidate)
    cand = F.when(is_cand, F.struct(F.col(ts).alias("_t"), F.col(row_id).alias("_i"),
                                    *[F.col(v).alias(v) for v in values]))
    d = df.withColumns({"_day": F.to_date(ts), "_cand": cand})

    per_day = d.groupBy(*keys, "_day").agg(F.max("_cand").alias("_day_max"))
    earlier_days = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("_prev_days", F.max("_day_max").over(earlier_days)).drop("_day_max")

    micros = ntz_micros(F.col(ts))
    same_day = Window.partitionBy(*keys, "_day").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_same_day", F.max("_cand").over(same_day))

    joined = d.join(per_day.select(*[F.col(k).alias(f"_r_{k}") for k in [*keys, "_day"]], "_prev_days"),
                    [d[k].eqNullSafe(F.col(f"_r_{k}")) for k in [*keys, "_day"]], "left") \
        .drop(*[f"_r_{k}" for k in [*keys, "_day"]])
    result = F.when(F.col(ts).isNotNull(), _greater(F.col("_prev_days"), F.col("_same_day")))
    return joined.withColumn(out, result).drop("_day", "_cand", "_prev_days", "_same_day")
