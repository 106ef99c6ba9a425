"""Automation rules run on the device inventory.

A rule moves devices on: a step whose condition a device meets sets its status or
carrier plan, and the next step sees the device as that left it. All steps are one
expression on the device's row, so running them takes no shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.devices import M2M, MOBILITY
from ..session import staged, work_dir
from ..sources.tables import SCHEMAS, Tables

STATUS, PLAN = "device_status_id", "carrier_rate_plan"

#: Each rule's name, the provider it covers (None: all) and its steps. A step is a condition, an action and any follow-up actions.
RULES = [
    ("ready", None, [[(STATUS, 3), (STATUS, 4), (PLAN, "IOT 1MB")], [(STATUS, 4), (STATUS, 10)]]),
    ("park", None, [[(STATUS, 5), (PLAN, "M2M 10MB")], [(PLAN, "UNL DATA"), (PLAN, "FLEX 5GB")]]),
    ("upgrade", 10, [[(PLAN, "M2M 10MB"), (PLAN, "M2M 250MB")]]),
]

INVENTORY = SCHEMAS["mobility_device"] + ", family STRING"
STEP = "STRUCT<rule: STRING, provider: INT, place: INT, if_status: INT, if_plan: STRING, set_status: INT, set_plan: STRING>"
FIRING = ("STRUCT<automation_rule_name: STRING, rule_step: INT, status_id_before: INT, status_id_after: INT, "
          "carrier_plan_before: STRING, carrier_plan_after: STRING>")


def firings(rules: Sequence) -> Column:
    """The steps that fire on a device, in order, as an array with the state before and after each."""
    steps = []
    for name, provider, of_rule in rules:
        for place, (condition, *actions) in enumerate(of_rule, start=1):
            met, then = dict([condition]), dict(actions)
            steps.append(F.struct(*map(F.lit, (name, provider, place, met.get(STATUS), met.get(PLAN), then.get(STATUS), then.get(PLAN)))).cast(STEP))

    def run(device: Column, step: Column) -> Column:
        met = F.when(step["if_status"].isNotNull(), device["status"] == step["if_status"]).otherwise(device["plan"] == step["if_plan"])
        fires = F.coalesce(met & (step["provider"].isNull() | (step["provider"] == F.col("service_provider_id"))), F.lit(False))
        status, plan = F.coalesce(step["set_status"], device["status"]), F.coalesce(step["set_plan"], device["plan"])
        fired = F.struct(step["rule"], step["place"], device["status"], status, device["plan"], plan).cast(FIRING)
        after = F.struct(status.alias("status"), plan.alias("plan"), F.concat(device["fired"], F.array(fired)).alias("fired"))
        return F.when(fires, after).otherwise(device)

    as_stored = F.struct(F.col(STATUS).alias("status"), F.col(PLAN).alias("plan"), F.array().cast(f"ARRAY<{FIRING}>").alias("fired"))
    return F.aggregate(F.array(*steps).cast(f"ARRAY<{STEP}>"), as_stored, run)["fired"]


def run_rules(spark: SparkSession, inventory: str, log: str, run: str, rules: Sequence = RULES) -> DataFrame:
    """Run ``rules`` on all active devices of ``inventory``, write the changed devices back and return the firings.

    ``inventory`` is a table of both families, partitioned by family and
    service_provider_id; only providers with a changed device are written again.
    Firings are added to ``log`` as the partition ``run`` before that, so a run
    that stops between the two can be repeated under its name without logging twice.
    """
    table = spark.read.schema(INVENTORY).parquet(inventory)
    fired = (table.where("is_active").select("family", F.col("id").alias("device_id"), "service_provider_id", F.col("iccid").alias("sim"),
                                             F.col("msisdn").alias("subscriber_number"), F.posexplode(firings(rules)).alias("place", "firing"))
             .select("family", "device_id", (F.col("place") + 1).cast("bigint").alias("step_order"), "firing.automation_rule_name", "firing.rule_step",
                     "sim", "subscriber_number", "firing.status_id_before", "firing.status_id_after", "firing.carrier_plan_before",
                     "firing.carrier_plan_after", "service_provider_id"))
    fired = staged(fired, "rule_run")
    rows = fired.drop("service_provider_id")
    rows.withColumn("run", F.lit(run)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(log)

    last = fired.groupBy("family", "device_id").agg(F.max(F.struct("step_order", "status_id_after", "carrier_plan_after")).alias("_last"))
    touched = table.join(fired.select("family", "service_provider_id").distinct(), ["family", "service_provider_id"], "left_semi")
    changed = (touched.join(last.withColumnRenamed("device_id", "id"), ["family", "id"], "left")
               .withColumns({STATUS: F.when(F.col("_last").isNotNull(), F.col("_last.status_id_after")).otherwise(F.col(STATUS)),
                             PLAN: F.when(F.col("_last").isNotNull(), F.col("_last.carrier_plan_after")).otherwise(F.col(PLAN))})
               .select(*table.columns))
    # Written apart first: the folders to replace are still being read until then.
    (staged(changed, "rule_run").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("family", "service_provider_id").parquet(inventory))
    return rows


def write_inventory(t: Tables, folder: str) -> None:
    """Both device tables as one, laid out for ``run_rules``."""
    both = t.m2m_device.withColumn("family", F.lit(M2M)).unionByName(t.mobility_device.withColumn("family", F.lit(MOBILITY)), allowMissingColumns=True)
    both.write.partitionBy("family", "service_provider_id").parquet(folder)


def run_automation_rule_run(spark: SparkSession, data_dir: str, folder: str | None = None, run: str = "first") -> DataFrame:
    """Run the standard rules on a copy of the inventory and return what they changed."""
    folder = folder or work_dir(spark, "automation_rule_run")
    inventory = os.path.join(folder, "inventory")
    write_inventory(Tables(spark, data_dir), inventory)
    return run_rules(spark, inventory, os.path.join(folder, "log"), run)
