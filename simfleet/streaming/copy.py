"""Streaming incremental copy: new or changed source rows, as they arrive in
files, are gathered and merged once in a run into a target table keyed by id.

The stream's checkpoint plays the role of the high-water mark: it records
which files were copied, and a restart resumes after them. Within and across
micro-batches the row with the later change time wins (ties: the later file
position is irrelevant, equal change times are equal rows), so a replayed or
late file never overwrites a newer version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sinks.store import DEFAULT_BUCKETS, TableStore
from .sources import gathered, run_until_caught_up, stream_table


def _changed_at() -> F.Column:
    return F.coalesce(F.col("modified_date"), F.col("created_date"))


def newest_per_key(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per key: the one with the latest change time (nulls oldest)."""
    w = Window.partitionBy(key).orderBy(_changed_at().desc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def keep_newer(current: DataFrame, updates: DataFrame, key: str = "id") -> DataFrame:
    """Merge where an update replaces a stored row only if it is not older."""
    return newest_per_key(current.unionByName(updates), key)


def copy_batch(store: TableStore, table: str, batch: DataFrame) -> None:
    store.merge(table, newest_per_key(batch), ["id"], keep_newer)


def run_incremental_copy_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                                table: str = "m2m_device", max_files: int | None = 1) -> DataFrame:
    """Copy ``table`` as a stream into a target keyed by id and return the target."""
    from ..session import work_dir
    root = root or work_dir(spark, "incremental_copy_stream")
    store = TableStore(spark, root, buckets=DEFAULT_BUCKETS)
    source = stream_table(spark, data_dir, table, max_files)
    q = (gathered(source, root).writeStream.foreachBatch(lambda df, _e: copy_batch(store, table, df))
         .option("checkpointLocation", os.path.join(root, "_applied"))
         .trigger(availableNow=True).start())
    run_until_caught_up(q)
    return store.read(table, source.schema)


INCREMENTAL_COPY_STREAM_SQL = "SELECT * FROM m2m_device"
