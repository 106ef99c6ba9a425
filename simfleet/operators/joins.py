"""Join and top-1 helpers that keep plans shuffle-light and skew-safe.

- Fixed-size dimensions (carriers, rate plans) are broadcast; their row bound is
  part of the data model, not a guess. Everything that grows with the fleet is
  left to the planner, where adaptive execution broadcasts at run time only
  when the measured size is under the threshold and otherwise sort-merges,
  splitting skewed partitions.
- Top-1 per group is an aggregate of a struct (``min``/``max`` compare structs
  field by field), which combines partially on the map side: a hot group never
  has to be sorted or collected in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import FIXED_SIZE_TABLES


def fixed_dim(df: DataFrame, table: str) -> DataFrame:
    """Broadcast a dimension whose size does not grow with the data."""
    if table not in FIXED_SIZE_TABLES:
        raise ValueError(f"{table} grows with the data; let the planner choose the join")
    return F.broadcast(df)


def top1(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
         payload: Sequence[str], largest: bool = False) -> DataFrame:
    """One row per ``keys``: the row with the smallest (or largest) ``order`` tuple.

    ``order`` columns must be non-null for a meaningful pick (filter first);
    ties are broken by the later ``order`` entries, so end with a unique id.
    Returns ``keys`` plus the ``order`` values (named ``_o0`` …) and ``payload``.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)] + [F.col(p).alias(p) for p in payload]
    pick = F.max if largest else F.min
    best = df.groupBy(*keys).agg(pick(F.struct(*fields)).alias("_best"))
    return best.select(*keys, "_best.*")
