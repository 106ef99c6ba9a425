"""Payment payloads: nested JSON documents of an account's transactions.

A payload is JSON text ``{"account": ..., "payments": [{"transaction_id",
"amount", "paid_at", "method"}, ...]}``. Parsing uses a declared schema
(``from_json``), one row per transaction comes from ``explode``, and account
totals are a grouped sum; payloads that do not parse are kept aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = ("account STRING, payments ARRAY<STRUCT<transaction_id: BIGINT, amount: DECIMAL(25,4), "
                  "paid_at: STRING, method: STRING>>")


def explode_payloads(payloads: DataFrame, text_col: str = "payload") -> tuple[DataFrame, DataFrame]:
    """``(transactions, rejected)`` from a frame with one JSON payload per row."""
    parsed = payloads.withColumn("_p", F.from_json(F.col(text_col), PAYLOAD_SCHEMA))
    ok = parsed.where(F.col("_p.account").isNotNull())
    rows = ok.select(F.col("_p.account").alias("account"), F.explode("_p.payments").alias("t"))
    tx = rows.select("account", F.col("t.transaction_id").alias("transaction_id"),
                     F.col("t.amount").alias("amount"),
                     F.col("t.paid_at").try_cast("timestamp_ntz").alias("paid_at"), F.col("t.method").alias("method"))
    rejected = parsed.where(F.col("_p.account").isNull()).drop("_p")
    return tx, rejected


def account_totals(tx: DataFrame) -> DataFrame:
    return tx.groupBy("account").agg(F.count(F.lit(1)).alias("transactions"),
                                     F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,4)").alias("total_amount"))


def transactions_with_totals(payloads: DataFrame) -> DataFrame:
    """One row per transaction with its account's transaction count and total."""
    tx, _ = explode_payloads(payloads)
    return tx.join(account_totals(tx), "account", "inner")
