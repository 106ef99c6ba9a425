"""Applying insert / update / delete operations as a mergeable aggregate.

Replaying ``I`` (put row), ``U`` (replace fields of an existing key) and ``D``
(remove key) in order gives, for each key, a state that depends only on:

- ``reset``: the last ``I`` or ``D`` by position — the key is alive at the end
  exactly when this is an ``I`` (updates on a missing key are ignored), and
- ``last``: the last operation of any kind by position — after the last ``I``
  only updates can follow, so its fields are the final row.

Both are ``max`` aggregates over ``struct(position, ...)``: they combine on the
map side (a key with a third of all operations is never sorted in one task),
they are order independent, and re-applying the same operations changes
nothing. Merging a new batch into stored state is the same ``max`` again, so
any split into micro-batches, any replay and any restart give the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summarize(ops: DataFrame, keys: Sequence[str], position: Sequence[str], payload: Sequence[str],
              op_col: str = "op") -> DataFrame:
    """Per key: ``reset`` = max (position, op) over I/D, ``last`` = max (position, fields) over all ops."""
    pos = [F.col(p).alias(f"_p{i}") for i, p in enumerate(position)]
    is_reset = F.col(op_col).isin("I", "D")
    reset = F.when(is_reset, F.struct(*pos, F.col(op_col).alias("op")))
    last = F.struct(*pos, *[F.col(c) for c in payload])
    return ops.groupBy(*keys).agg(F.max(reset).alias("reset"), F.max(last).alias("last"))


def _greater(a: Column, b: Column) -> Column:
    """Null-aware maximum of two comparable structs."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.greatest(a, b))


def merge(state: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine stored summaries with a batch's summaries (same columns)."""
    s = state.select(*keys, F.col("reset").alias("_sr"), F.col("last").alias("_sl"))
    b = batch.select(*keys, F.col("reset").alias("_br"), F.col("last").alias("_bl"))
    both = s.join(b, list(keys), "full_outer")
    return both.select(*keys, _greater(F.col("_sr"), F.col("_br")).alias("reset"),
                       _greater(F.col("_sl"), F.col("_bl")).alias("last"))


def alive_rows(summary: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Keys alive at the end with their last written fields."""
    alive = summary.where(F.col("reset.op") == "I")
    return alive.select(*keys, *[F.col(f"last.{c}").alias(c) for c in payload])
