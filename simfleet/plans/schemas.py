"""Edits of merged rows, written back to the tenant schemas that they came from.

Every tenant keeps its rows in a schema of its own; users see rows that are equal
across schemas as one. The schemas lie in one table, a partition folder each, so
an edit rewrites the folders of the schemas that it changes and no other.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import staged, work_dir
from ..sources.tables import Tables

MERGED_BY = ("customer_name", "rev_customer_id", "is_active")


def edit_merged_rows(spark: SparkSession, folder: str, merged_by: Sequence[str], where: Column, values: Mapping[str, Column]) -> DataFrame:
    """Set ``values`` on every row behind the merged rows that ``where`` holds for.

    ``folder`` is a table with an ``id``, partitioned by ``schema_tag``. Rows equal
    in ``merged_by``, nulls included, are one merged row; it is edited if it comes
    from two or more schemas. Returns (schema_tag, id) of the rows edited. Without
    any, nothing is written.
    """
    table = spark.read.parquet(folder)
    merged = (table.where(where).groupBy(*(F.col(c).alias(f"_{c}") for c in merged_by))
              .agg(F.min("schema_tag").alias("_first"), F.max("schema_tag").alias("_last")).where("_first < _last"))
    same = [table[c].eqNullSafe(merged[f"_{c}"]) for c in merged_by]
    edited = staged(table.join(merged, same, "left_semi").select("schema_tag", "id"), "merged_edit")
    if edited.isEmpty():
        return edited
    mark = edited.select("schema_tag", "id", F.lit(True).alias("_edited"))
    touched = table.join(edited.select("schema_tag").distinct(), "schema_tag", "left_semi").join(mark, ["schema_tag", "id"], "left")
    changed = touched.withColumns({c: F.when(F.col("_edited"), v).otherwise(F.col(c)) for c, v in values.items()}).select(*table.columns)
    # Written apart first: the folders to replace are still being read until then.
    (staged(changed, "merged_edit").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("schema_tag").parquet(folder))
    return edited


def run_multi_schema_edit(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Deactivate active customers that several tenants share, and return every customer's state."""
    folder = folder or os.path.join(work_dir(spark, "multi_schema_edit"), "customers")
    customers = Tables(spark, data_dir).tenant_customer
    # Without rows there would be no partition, and so no file that holds the columns.
    by_schema = [] if customers.isEmpty() else ["schema_tag"]
    customers.withColumn("schema_tag", F.concat(F.lit("tenant_"), "tenant_id")).write.partitionBy(*by_schema).parquet(folder)
    edited = edit_merged_rows(spark, folder, MERGED_BY, F.col("is_active"), {"is_active": F.lit(False)})
    return (spark.read.parquet(folder).select("schema_tag", "id", "is_active")
            .join(edited.withColumn("changed", F.lit(True)), ["schema_tag", "id"], "left")
            .select("id", "schema_tag", "is_active", F.coalesce("changed", F.lit(False)).alias("changed")))


MULTI_SCHEMA_EDIT_SQL = """
WITH m AS (
  SELECT *, is_active AND MIN(tenant_id) OVER w < MAX(tenant_id) OVER w AS changed FROM tenant_customer
  WINDOW w AS (PARTITION BY customer_name, rev_customer_id, is_active)
)
SELECT id, 'tenant_' || tenant_id AS schema_tag, is_active AND NOT changed AS is_active, changed FROM m
"""
