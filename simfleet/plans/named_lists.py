"""Named lists: the tables that users page through, each found by its name.

Which columns a list shows, in which order and under which labels is stored in
``list_columns.csv``, so a list is changed without changing its query. A file of
the same form can be given instead, for instance one for each customer.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.zones import display_text
from ..operators.joins import fixed_dim
from ..operators.numbering import row_number_within
from ..sources.tables import Tables

COLUMNS_FILE = Path(__file__).with_name("list_columns.csv")
PAGE_SIZE = 100
TENANT_ZONES = {1: "America/Chicago", 2: "America/New_York", 3: "Europe/Berlin", 4: "Asia/Kolkata", 5: "Australia/Sydney"}


def page_of(row_no: Column) -> Column:
    return F.floor((row_no - 1) / PAGE_SIZE) + 1


def provider_names(t: Tables) -> DataFrame:
    return fixed_dim(t.service_provider.select(F.col("id").alias("service_provider_id"), F.col("display_name").alias("service_provider")),
                     "service_provider")


def tenant_changes(t: Tables, zones: Mapping[int, str] = TENANT_ZONES) -> DataFrame:
    """Each tenant's change lines, newest first, with times in the tenant's zone (UTC if it has none)."""
    lines = t.device_change.select("tenant_id", "id", "bulk_change_id", "service_provider_id", "change_type", "iccid", "status",
                                   "created_date", "processed_date")
    lines = row_number_within(lines, ["tenant_id"], ["created_date", "id"], "row_no", descending=[True, True])
    totals = lines.groupBy(F.col("tenant_id").alias("tenant")).agg(F.max("row_no").alias("total"))
    zone = F.lit("UTC")
    for tenant, name in zones.items():
        zone = F.when(F.col("tenant_id") == tenant, name).otherwise(zone)

    def local(column: str) -> Column:
        return display_text(F.convert_timezone(F.lit("UTC"), zone, F.col(column)))

    return (lines.join(totals, F.col("tenant_id").eqNullSafe(F.col("tenant"))).join(provider_names(t), "service_provider_id", "left")
            .withColumns({"page": page_of(F.col("row_no")), "created_date": local("created_date"), "processed_date": local("processed_date")}))


def rate_plans(t: Tables) -> DataFrame:
    """The carriers' plans that have a friendly name, newest first. The table has a fixed size."""
    plans = t.carrier_rate_plan
    counts = plans.groupBy("service_provider_id").agg((F.count("*") > 1).alias("assigned"))
    total = plans.select(F.count("*")).scalar()
    order = Window.orderBy(F.desc("modified_date"), F.desc("id"))
    listed = plans.where("friendly_name IS NOT NULL").withColumn("row_no", F.row_number().over(order).cast("bigint"))
    return (listed.join(F.broadcast(counts), "service_provider_id").join(provider_names(t), "service_provider_id", "left")
            .withColumns({"page": page_of(F.col("row_no")), "total_count": total, "modified_date": F.col("modified_date").cast("date").cast("string")}))


LISTS = {"tenant_changes": tenant_changes, "rate_plans": rate_plans}


def list_columns(name: str, columns_file: str | Path = COLUMNS_FILE) -> dict[str, str]:
    """The columns of list ``name`` in their order, each with its label."""
    with open(columns_file, encoding="utf-8", newline="") as f:
        rows = [r for r in csv.DictReader(f) if r["list"] == name]
    if not rows or name not in LISTS:
        raise ValueError(f"no list is named {name!r}")
    return {r["column"]: r["label"] for r in sorted(rows, key=lambda r: int(r["position"]))}


def named_list(t: Tables, name: str, columns_file: str | Path = COLUMNS_FILE, labelled: bool = False) -> DataFrame:
    """All rows of list ``name``; ``labelled`` names the columns as users see them."""
    columns = list_columns(name, columns_file)
    return LISTS[name](t).select(*(F.col(c).alias(label if labelled else c) for c, label in columns.items()))


def run_tenant_change_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return named_list(Tables(spark, data_dir), "tenant_changes")


_ZONES_SQL = " ".join(f"WHEN {tenant} THEN '{zone}'" for tenant, zone in TENANT_ZONES.items())

TENANT_CHANGE_LIST_SQL = f"""
WITH c AS (SELECT *, CASE tenant_id {_ZONES_SQL} ELSE 'UTC' END AS zone,
                  row_number() OVER (PARTITION BY tenant_id ORDER BY created_date DESC, id DESC) AS row_no FROM device_change)
SELECT c.tenant_id, row_no, (row_no - 1) // {PAGE_SIZE} + 1 AS page, COUNT(*) OVER (PARTITION BY c.tenant_id) AS total, c.id, bulk_change_id,
       p.display_name AS service_provider, change_type, iccid, status,
       strftime(timezone(zone, timezone('UTC', c.created_date)), '%m-%d-%Y %H:%M:%S') AS created_date,
       strftime(timezone(zone, timezone('UTC', processed_date)), '%m-%d-%Y %H:%M:%S') AS processed_date
FROM c LEFT JOIN service_provider p ON p.id = c.service_provider_id
"""


def run_rate_plan_list_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return named_list(Tables(spark, data_dir), "rate_plans")


RATE_PLAN_LIST_PAGE_SQL = f"""
WITH l AS (SELECT *, row_number() OVER (ORDER BY modified_date DESC, id DESC) AS row_no FROM carrier_rate_plan WHERE friendly_name IS NOT NULL)
SELECT row_no, (row_no - 1) // {PAGE_SIZE} + 1 AS page, (SELECT COUNT(*) FROM carrier_rate_plan) AS total_count, l.id,
       p.display_name AS service_provider, rate_plan_short_name, friendly_name, device_type, base_rate, overage_rate_cost, plan_mb,
       data_per_overage_charge, allows_sim_pooling, is_retired, modified_by, CAST(CAST(modified_date AS DATE) AS VARCHAR) AS modified_date,
       (SELECT COUNT(*) > 1 FROM carrier_rate_plan o WHERE o.service_provider_id = l.service_provider_id) AS assigned
FROM l LEFT JOIN service_provider p ON p.id = l.service_provider_id
"""
