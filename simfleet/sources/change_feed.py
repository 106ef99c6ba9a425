"""Change-capture lines: headerless CSV rows ``op, field1, field2, ...``.

Each object key looks like ``<prefix>/<schema>/<index>/<name>.csv``; the third
path part names the index, and the index fixes the order of the fields. The
parser is pure Column expressions (``from_csv`` + typed coercion), so it runs in
the JVM on every partition, in batch and in streaming alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field order of each index's CSV lines (after the op letter), with their types.
INDEX_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "sim_inventory": [
        ("id", "bigint"), ("iccid", "string"), ("customer_name", "string"), ("sim_status", "string"),
        ("carrier_rate_plan", "string"), ("data_usage", "bigint"), ("is_active", "boolean"),
        ("last_usage_date", "timestamp_ntz"), ("modified_date", "timestamp_ntz"),
    ],
    "customer_pool": [
        ("id", "bigint"), ("pool_name", "string"), ("tenant_id", "int"), ("is_active", "boolean"),
        ("modified_date", "timestamp_ntz"),
    ],
}

# Output columns of a parsed line: every index's fields, typed, in a stable order.
TYPED_FIELDS: list[tuple[str, str]] = [
    ("id", "bigint"), ("iccid", "string"), ("customer_name", "string"), ("sim_status", "string"),
    ("carrier_rate_plan", "string"), ("data_usage", "bigint"), ("is_active", "boolean"),
    ("last_usage_date", "timestamp_ntz"), ("modified_date", "timestamp_ntz"), ("pool_name", "string"),
    ("tenant_id", "int"),
]
PAYLOAD = [n for n, _ in TYPED_FIELDS if n != "id"]
OPS = ("I", "U", "D")
# Text values that stand for null in the feed.
NULL_TOKENS = ("", "NULL", "null", "None")
_TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"
_WIDTH = 1 + max(len(v) for v in INDEX_SCHEMAS.values())
_RAW_SCHEMA = ", ".join(f"c{i} STRING" for i in range(_WIDTH))


def null_token(c: Column) -> Column:
    """The value, or null when it is one of the null tokens."""
    return F.when(c.isin(*NULL_TOKENS), F.lit(None)).otherwise(c)


def coerce(c: Column, dtype: str) -> Column:
    """Typed value of a feed field; values that do not parse become null."""
    v = null_token(c)
    if dtype == "string":
        return v
    if dtype == "boolean":
        return F.when(v.isNull(), F.lit(None).cast("boolean")).otherwise(F.lower(F.trim(v)).isin("true", "1"))
    if dtype == "timestamp_ntz":
        t = F.trim(v)
        return F.when(t.rlike(_TS_PATTERN), t.try_cast("timestamp_ntz"))
    return F.trim(v).try_cast(dtype)


def index_of(object_key: Column) -> Column:
    """Index name: the third ``/``-separated part of the object key, null in a shorter key."""
    return F.get(F.split(object_key, "/"), F.lit(2))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed view of every line: ``object_key, line_no, op, index_name, <fields>, ok``.

    ``ok`` is false for lines that cannot be applied: unknown op letter or
    index, blank line, or an id that does not parse.
    """
    raw = F.from_csv(F.col("line"), _RAW_SCHEMA, {"mode": "PERMISSIVE", "nullValue": "\u0000", "escape": '"'})
    df = lines.select("object_key", "line_no", "line", index_of(F.col("object_key")).alias("index_name"),
                      raw.alias("r"))
    typed = {name: F.lit(None).cast(dtype) for name, dtype in TYPED_FIELDS}
    for name, dtype in TYPED_FIELDS:
        expr = None
        for index, fields in INDEX_SCHEMAS.items():
            pos = [n for n, _ in fields].index(name) + 1 if name in [n for n, _ in fields] else None
            if pos is None:
                continue
            value = coerce(F.col(f"r.c{pos}"), dtype)
            expr = F.when(F.col("index_name") == index, value) if expr is None else \
                expr.when(F.col("index_name") == index, value)
        if expr is not None:
            typed[name] = expr
    op = F.col("r.c0")
    out = df.select("object_key", "line_no", "line", op.alias("op"), "index_name",
                    *[typed[n].cast(t).alias(n) for n, t in TYPED_FIELDS])
    ok = F.col("op").isin(*OPS) & F.col("index_name").isin(*INDEX_SCHEMAS) & F.col("id").isNotNull()
    return out.withColumn("ok", F.coalesce(ok, F.lit(False)))


def parsed_and_quarantined(cdc_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(parsed, quarantine)`` for one delivery of lines; repeated objects collapse first."""
    lines = cdc_lines.dropDuplicates(["object_key", "line_no"])
    p = parse_lines(lines)
    parsed = p.where("ok").drop("ok", "line")
    bad = p.where(~F.col("ok")).select(
        "object_key", "line_no", "line",
        F.when(F.trim(F.coalesce("line", F.lit(""))) == "", "blank_line")
         .when(~F.coalesce(F.col("op").isin(*OPS), F.lit(False)), "unknown_op")
         .when(~F.coalesce(F.col("index_name").isin(*INDEX_SCHEMAS), F.lit(False)), "unknown_index")
         .otherwise("bad_id").alias("reason"))
    return parsed, bad
