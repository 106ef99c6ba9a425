"""Keeping the SIM inventory current from row changes, as row triggers did.

Changes of four tables arrive as one stream of events: device rows (both
families), customer rows, rate-plan rows and status-history rows. Each event
is reduced to the key it touches (a device, a customer or a plan) and gathered;
once in a run, a batch of all new events maps customers and plans to their devices through the current
device tables, rebuilds the inventory rows of all affected devices against
fresh snapshots of devices, carriers, customers, plans and status history (as a
trigger sees the tables at the time it fires), and merges them by device into
the bucketed inventory table. One query with one checkpoint feeds the table,
so merges never compete, and a replayed batch rebuilds the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.devices import devices, history_device_key
from ..plans.inventory import INVENTORY_DEVICE_COLUMNS, inventory_rows
from ..sinks.store import DEFAULT_BUCKETS, TableStore
from ..sources.tables import Tables
from .sources import gathered, run_until_caught_up, stream_table

KEYS = ["family", "device_id"]
EVENT_COLUMNS = ["kind", "family", "device_id", "ref_id"]


def change_events(spark: SparkSession, data_dir: str, max_files: int | None) -> DataFrame:
    """One stream of ``(kind, family, device_id, ref_id)`` events from the four changing tables."""
    def keyed(name: str, kind: str, family, device_id, ref_id) -> DataFrame:
        s = stream_table(spark, data_dir, name, max_files)
        return s.select(F.lit(kind).alias("kind"), family.alias("family"), device_id.cast("bigint").alias("device_id"),
                        ref_id.cast("bigint").alias("ref_id"))

    none = F.lit(None)
    parts = [
        keyed("m2m_device", "device", F.lit("m2m"), F.col("id"), none),
        keyed("mobility_device", "device", F.lit("mobility"), F.col("id"), none),
        keyed("tenant_customer", "customer", none.cast("string"), none, F.col("id")),
        keyed("rate_plan", "plan", none.cast("string"), none, F.col("id")),
    ]
    history = history_device_key(stream_table(spark, data_dir, "device_status_history", max_files))
    parts.append(history.select(F.lit("status").alias("kind"), "family", F.col("device_id").cast("bigint"),
                                F.lit(None).cast("bigint").alias("ref_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def affected_devices(events: DataFrame, current_devices: DataFrame) -> DataFrame:
    """Device keys touched by a batch of events: direct ones, and those of changed customers or plans."""
    direct = events.where(F.col("kind").isin("device", "status")).select(*KEYS)
    by_customer = current_devices.join(
        events.where(F.col("kind") == "customer").select(F.col("ref_id").alias("customer_id")),
        "customer_id", "left_semi").select(*KEYS)
    by_plan = current_devices.join(
        events.where(F.col("kind") == "plan").select(F.col("ref_id").cast("int").alias("customer_rate_plan_id")),
        "customer_rate_plan_id", "left_semi").select(*KEYS)
    return direct.unionByName(by_customer).unionByName(by_plan).distinct()


def apply_batch(store: TableStore, data_dir: str, batch: DataFrame) -> None:
    t = Tables(batch.sparkSession, data_dir)
    current = devices(t.m2m_device, t.mobility_device, INVENTORY_DEVICE_COLUMNS)
    touched = affected_devices(batch, current)
    rows = inventory_rows(current.join(touched, KEYS, "left_semi"), t)
    store.upsert("sim_inventory", rows, KEYS)


def run_derived_inventory_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                                 max_files: int | None = 1) -> DataFrame:
    """Run the change stream until caught up and return the maintained inventory."""
    from ..session import work_dir
    root = root or work_dir(spark, "derived_inventory_stream")
    store = TableStore(spark, root, buckets=DEFAULT_BUCKETS)
    q = (gathered(change_events(spark, data_dir, max_files), root).writeStream
         .foreachBatch(lambda df, _e: apply_batch(store, data_dir, df))
         .option("checkpointLocation", os.path.join(root, "_applied"))
         .trigger(availableNow=True).start())
    run_until_caught_up(q)
    return store.read("sim_inventory")
