"""Upload jobs: check an upload's columns against its target table, and load
it (typed, defaulted, audited, keyed after the target's largest key) by
appending to the target.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.store import TableStore
from ..sources.uploads import conform, read_upload, schema_report, with_new_keys

# Defaults of uploaded customer rows.
CUSTOMER_DEFAULTS = {"is_active": True}


def upload_schema_check(spark: SparkSession, upload_path: str, target: DataFrame) -> DataFrame:
    """Missing and extra columns of the upload compared with ``target`` (id and audit columns aside)."""
    upload = read_upload(spark, upload_path)
    return schema_report(spark, upload.columns, target.schema)


def bulk_load(spark: SparkSession, upload_path: str, store: TableStore, table: str,
              defaults: Mapping[str, object] = CUSTOMER_DEFAULTS, user: str = "bulk_upload",
              now: dt.datetime | None = None) -> DataFrame:
    """Append the upload to ``table`` and return the appended rows."""
    target = store.read(table)
    now = now or dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    rows = conform(read_upload(spark, upload_path), target.schema, defaults, user, now)
    top = target.agg(F.max("id")).collect()[0][0] or 0
    keyed = with_new_keys(rows, int(top), ["created_date"]).select(*target.columns)
    store.append(table, keyed)
    return store.read(table).where(F.col("id") > top).select(*target.columns)
