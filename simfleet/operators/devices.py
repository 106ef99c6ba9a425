"""The two device families as one keyed frame, and usage attributed to devices.

A device is keyed by ``(family, device_id)``: ``m2m`` rows come from
``m2m_device`` and ``mobility`` rows from ``mobility_device``; the two id
sequences overlap, so the family is part of the key everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

M2M = "m2m"
MOBILITY = "mobility"


def devices(m2m: DataFrame, mobility: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Union of both inventories: ``family``, ``device_id`` and ``columns``.

    Columns missing from one family (``pool_id`` exists only on mobility) are
    null there. Only the listed columns are read from the parquet scans.
    """
    def one(df: DataFrame, family: str) -> DataFrame:
        cols = [F.lit(family).alias("family"), F.col("id").alias("device_id")]
        for c in columns:
            cols.append(F.col(c) if c in df.columns else F.lit(None).alias(c))
        return df.select(*cols)

    left = one(m2m, M2M)
    right = one(mobility, MOBILITY)
    # Give the null placeholders the other family's type before the union.
    for c in columns:
        if c not in m2m.columns:
            left = left.withColumn(c, F.col(c).cast(mobility.schema[c].dataType))
        if c not in mobility.columns:
            right = right.withColumn(c, F.col(c).cast(m2m.schema[c].dataType))
    return left.unionByName(right)


def family_of(m2m_id: Column, mobility_id: Column) -> Column:
    """``m2m`` when the m2m id is set, else ``mobility`` when that id is set, else null."""
    return F.when(m2m_id.isNotNull(), F.lit(M2M)).when(mobility_id.isNotNull(), F.lit(MOBILITY))


def device_of(m2m_id: Column, mobility_id: Column) -> Column:
    return F.coalesce(m2m_id, mobility_id)


def with_device_key(df: DataFrame, m2m_col: str, mobility_col: str) -> DataFrame:
    """Add ``family`` and ``device_id`` from a pair of per-family id columns."""
    return df.withColumns({
        "family": family_of(F.col(m2m_col), F.col(mobility_col)),
        "device_id": device_of(F.col(m2m_col), F.col(mobility_col)),
    })


def distinct_usage(usage: DataFrame, columns: Sequence[str] = (), unique: bool = False) -> DataFrame:
    """Usage records once per id, with ``family`` and ``device_id``.

    Re-delivered records are whole-row copies with the same id, so keeping one
    row per id over the needed columns is exact. The de-duplication shuffles by
    id, which spreads evenly even when one device sends a large share of the
    records; ``unique=True`` (input already one row per id) skips it. Rows
    attributed to neither family are dropped.
    """
    needed = ["id", "m2m_device_id", "mobility_device_id", *[c for c in columns if c not in
                                                             ("id", "m2m_device_id", "mobility_device_id")]]
    rows = usage.select(*needed)
    if not unique:
        rows = rows.dropDuplicates(["id"])
    rows = with_device_key(rows, "m2m_device_id", "mobility_device_id")
    return rows.where(F.col("family").isNotNull())


def history_device_key(history: DataFrame) -> DataFrame:
    """Status history with ``family``/``device_id`` (m2m by ``device_id``, else mobility)."""
    return history.withColumns({
        "family": family_of(F.col("device_id"), F.col("mobility_device_id")),
        "device_id": device_of(F.col("device_id"), F.col("mobility_device_id")),
    }).where(F.col("family").isNotNull())


def norm_status(c: Column) -> Column:
    """Status words compare after trimming blanks and lower-casing."""
    return F.lower(F.trim(c))
