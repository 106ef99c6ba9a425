"""Change-feed jobs: typed parsing with quarantine, and applying the feed to a
keyed copy per index (batch form; the streaming form lives in
``simfleet.streaming.change_feed`` and shares every step).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators.changes import alive_rows, summarize
from ..sources.change_feed import PAYLOAD, TYPED_FIELDS, parsed_and_quarantined
from ..sources.tables import Tables

KEYS = ["index_name", "id"]
POSITION = ["object_key", "line_no"]
COPY_COLUMNS = ["index_name", "id", *PAYLOAD]
COPY_SCHEMA = "index_name STRING, " + ", ".join(f"{n} {t.upper()}" for n, t in TYPED_FIELDS)


def run_change_feed_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every distinct line; write lines that cannot be applied to a quarantine table."""
    from ..session import work_dir
    parsed, bad = parsed_and_quarantined(Tables(spark, data_dir).cdc_lines)
    out_dir = out_dir or work_dir(spark, "change_feed_parse")
    bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    return parsed.select("object_key", "line_no", "op", "index_name", *[n for n, _ in TYPED_FIELDS])


def feed_state(cdc_lines: DataFrame) -> DataFrame:
    """Per (index, id): the mergeable summary of all its operations."""
    parsed, _ = parsed_and_quarantined(cdc_lines)
    return summarize(parsed, KEYS, POSITION, PAYLOAD)


def final_copy(state: DataFrame) -> DataFrame:
    return alive_rows(state, KEYS, PAYLOAD).select(*COPY_COLUMNS)


def run_change_feed_apply(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all change objects and write the resulting copy, one folder per index."""
    from ..session import work_dir
    from ..sinks.store import write_partitioned
    out_dir = out_dir or work_dir(spark, "change_feed_apply")
    copy = final_copy(feed_state(Tables(spark, data_dir).cdc_lines))
    return write_partitioned(spark, copy, os.path.join(out_dir, "copy"), ["index_name"])


_PARSE_SQL = r"""
lines AS (SELECT DISTINCT object_key, line_no, line FROM cdc_lines),
cols AS (
  SELECT object_key, line_no, split_part(object_key, '/', 3) AS index_name,
         regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS f
  FROM lines
),
raw AS (
  SELECT object_key, line_no, index_name,
         list_transform(f, lambda x: CASE WHEN x LIKE '"%"' THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                     ELSE x END) AS v
  FROM cols
),
nv AS (
  SELECT object_key, line_no, index_name, v[1] AS op,
         list_transform(v, lambda x: CASE WHEN x IN ('', 'NULL', 'null', 'None') THEN NULL ELSE x END) AS w
  FROM raw
),
typed AS (
  SELECT object_key, line_no, op, index_name,
    TRY_CAST(trim(w[2]) AS BIGINT) AS id,
    CASE WHEN index_name = 'sim_inventory' THEN w[3] END AS iccid,
    CASE WHEN index_name = 'sim_inventory' THEN w[4] END AS customer_name,
    CASE WHEN index_name = 'sim_inventory' THEN w[5] END AS sim_status,
    CASE WHEN index_name = 'sim_inventory' THEN w[6] END AS carrier_rate_plan,
    CASE WHEN index_name = 'sim_inventory' THEN TRY_CAST(trim(w[7]) AS BIGINT) END AS data_usage,
    CASE WHEN index_name = 'sim_inventory' THEN w[8] WHEN index_name = 'customer_pool' THEN w[5] END AS b,
    CASE WHEN index_name = 'sim_inventory' THEN w[9] END AS lu,
    CASE WHEN index_name = 'sim_inventory' THEN w[10] WHEN index_name = 'customer_pool' THEN w[6] END AS md,
    CASE WHEN index_name = 'customer_pool' THEN w[3] END AS pool_name,
    CASE WHEN index_name = 'customer_pool' THEN TRY_CAST(trim(w[4]) AS INTEGER) END AS tenant_id
  FROM nv
),
parsed AS (
  SELECT object_key, line_no, op, index_name, id, iccid, customer_name, sim_status, carrier_rate_plan, data_usage,
    CASE WHEN b IS NULL THEN NULL ELSE lower(trim(b)) IN ('true', '1') END AS is_active,
    CASE WHEN regexp_matches(trim(lu), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$')
         THEN TRY_CAST(trim(lu) AS TIMESTAMP) END AS last_usage_date,
    CASE WHEN regexp_matches(trim(md), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$')
         THEN TRY_CAST(trim(md) AS TIMESTAMP) END AS modified_date,
    pool_name, tenant_id
  FROM typed
  WHERE op IN ('I', 'U', 'D') AND index_name IN ('sim_inventory', 'customer_pool') AND id IS NOT NULL
)"""

CHANGE_FEED_PARSE_SQL = f"WITH {_PARSE_SQL.strip()} SELECT * FROM parsed"

CHANGE_FEED_APPLY_SQL = f"""
WITH {_PARSE_SQL.strip()},
k AS (
  SELECT index_name, id,
         arg_max(op, (object_key, line_no)) FILTER (WHERE op IN ('I', 'D')) AS reset_op,
         arg_max((object_key, line_no), (object_key, line_no)) AS last_pos
  FROM parsed GROUP BY 1, 2
)
SELECT p.index_name, p.id, p.iccid, p.customer_name, p.sim_status, p.carrier_rate_plan, p.data_usage,
       p.is_active, p.last_usage_date, p.modified_date, p.pool_name, p.tenant_id
FROM k JOIN parsed p ON p.index_name = k.index_name AND p.id = k.id
  AND (p.object_key, p.line_no) = k.last_pos
WHERE k.reset_op = 'I'
"""

