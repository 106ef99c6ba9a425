"""Bulk uploads: spreadsheet-style CSV files of customers or devices.

Headers are display text; they are turned into snake-case column names and
compared with the target table before loading. Loading casts each column to
the target type (values that do not parse become null), maps yes/no text to
booleans, fills defaults and audit columns, gives new rows keys after the
target's largest key, and appends them to the target table.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from ..functions.text import snake_case
from ..operators.numbering import row_number_within
from ..session import staged

AUDIT_COLUMNS = ("created_by", "created_date", "modified_by", "modified_date")


def read_upload(spark: SparkSession, path: str) -> DataFrame:
    """The upload with every value as text and snake-case column names."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return raw.toDF(*[snake_case(c) for c in raw.columns])


def schema_differences(upload_columns: Sequence[str], target: StructType,
                       ignore: Sequence[str] = ("id", *AUDIT_COLUMNS)) -> tuple[list[str], list[str]]:
    """``(missing, extra)``: target columns the upload lacks, upload columns the target lacks."""
    want = sorted(f.name for f in target.fields if f.name not in ignore)
    have = sorted(snake_case(c) for c in upload_columns)
    return [c for c in want if c not in have], [c for c in have if c not in want]


def schema_report(spark: SparkSession, upload_columns: Sequence[str], target: StructType) -> DataFrame:
    missing, extra = schema_differences(upload_columns, target)
    rows = [(c, "missing") for c in missing] + [(c, "extra") for c in extra]
    return spark.createDataFrame(rows, "column_name STRING, issue STRING")


def yes_no(c: F.Column) -> F.Column:
    """Upload yes/no text as a boolean: ``no`` (any case) is false, any other text true, blank null."""
    v = F.trim(c)
    return F.when(v.isNull() | (v == ""), F.lit(None).cast("boolean")).otherwise(F.lower(v) != "no")


def conform(upload: DataFrame, target: StructType, defaults: Mapping[str, object], user: str,
            now: dt.datetime) -> DataFrame:
    """Upload rows typed and ordered as the target (without keys), with defaults and audit columns."""
    cols = []
    for f in target.fields:
        if f.name == "id":
            continue
        if f.name in ("created_date",):
            cols.append(F.lit(now.strftime("%Y-%m-%d %H:%M:%S")).cast(f.dataType).alias(f.name))
        elif f.name == "created_by":
            cols.append(F.lit(user).cast(f.dataType).alias(f.name))
        elif f.name in upload.columns:
            v = F.col(f.name)
            typed = yes_no(v) if isinstance(f.dataType, BooleanType) else F.trim(v).try_cast(f.dataType)
            if f.name in defaults:
                typed = F.coalesce(typed, F.lit(defaults[f.name]).cast(f.dataType))
            cols.append(typed.alias(f.name))
        elif f.name in defaults:
            cols.append(F.lit(defaults[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return upload.select(*cols)


def with_new_keys(rows: DataFrame, after: int, order: Sequence[str]) -> DataFrame:
    """Keys ``after+1 ..`` in ``order`` (last column integral), numbered without a global window."""
    numbered = row_number_within(rows.withColumn("_seq", F.monotonically_increasing_id()), [],
                                 [*order, "_seq"], "_n")
    return numbered.withColumn("id", F.col("_n") + F.lit(after)).drop("_n", "_seq")


def split_upload(upload: DataFrame, targets: Mapping[str, tuple[Sequence[str], Sequence[str]]]) -> dict[str, DataFrame]:
    """One upload feeding several tables: ``{target: (columns, dedupe_keys)}``.

    Each target takes its columns; targets with ``dedupe_keys`` keep one row per
    key (for example the customer rows repeated on every device line).
    """
    out = {}
    for name, (columns, keys) in targets.items():
        part = upload.select(*columns)
        out[name] = part.dropDuplicates(list(keys)) if keys else part
    return out


#: The customer sheet's columns, and the tables it feeds: their columns, and those that a table holds once.
CUSTOMER_SHEET = ("agent_name", "customer_name", "rev_customer_id", "tenant_id", "customer_bill_period_end_day", "customer_bill_period_end_hour")
CUSTOMER_SHEET_TARGETS = {
    "revcustomer": (("customer_name", "rev_customer_id", "agent_name"), ()),
    "revagent": (("agent_name",), ("agent_name",)),
    "customers": (("tenant_id", "customer_name", "customer_bill_period_end_day", "customer_bill_period_end_hour"), ()),
}


def append_sheet(sheet: DataFrame, folder: str, template: Sequence[str] = CUSTOMER_SHEET,
                 targets: Mapping[str, tuple[Sequence[str], Sequence[str]]] = CUSTOMER_SHEET_TARGETS) -> dict[str, DataFrame]:
    """Split an uploaded sheet and append each part to its own table under ``folder``; returns the parts.

    A sheet whose columns differ from ``template`` is refused with the names of the
    missing and the extra columns, before any table changes. The sheet is read
    once: all parts come from one stored copy.
    """
    missing, extra = [c for c in template if c not in sheet.columns], [c for c in sheet.columns if c not in template]
    if missing or extra:
        raise ValueError(f"the sheet differs from the template: missing columns {missing}, extra columns {extra}")
    parts = split_upload(staged(sheet, "customer_sheet"), targets)
    for name, part in parts.items():
        part.write.mode("append").parquet(os.path.join(folder, name))
    return parts
