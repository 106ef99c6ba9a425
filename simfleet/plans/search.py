"""Searchable copy of the device inventories and the searches over it.

The copy carries one normalized ``search_text`` column per device (lower-cased
values of the searchable fields joined by single spaces), written partitioned
by family. Searches are column predicates on that copy; ranks are exact global
positions computed without a single-task window (see ``operators.numbering``).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.devices import devices, norm_status
from ..operators.numbering import row_number_within
from ..sources.tables import Tables

# Device fields that make up the search text, in order.
SEARCH_FIELDS = ["iccid", "msisdn", "imei", "sim_status", "carrier_rate_plan", "account_number", "customer_name"]
TRIMMED = {"iccid", "sim_status", "customer_name"}
COPY_COLUMNS = ["family", "id", "iccid", "msisdn", "sim_status", "customer_name", "service_provider_id", "is_active",
                "search_text"]


def search_copy(t: Tables) -> DataFrame:
    """One row per device of both families with its customer name and search text."""
    dev = devices(t.m2m_device, t.mobility_device,
                  ["iccid", "msisdn", "imei", "sim_status", "carrier_rate_plan", "account_number", "customer_id",
                   "service_provider_id", "is_active"])
    cust = t.tenant_customer.select(F.col("id").alias("customer_id"), "customer_name")
    dev = dev.join(cust, "customer_id", "left")
    parts = [F.trim(F.col(c)) if c in TRIMMED else F.col(c) for c in SEARCH_FIELDS]
    text = F.lower(F.concat_ws(" ", *parts))
    return dev.select(F.col("family"), F.col("device_id").alias("id"), "iccid", "msisdn", "sim_status",
                      "customer_name", "service_provider_id", "is_active", text.alias("search_text"))


def run_search_copy_rebuild(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the search copy, written partitioned by family, and return it."""
    from ..session import work_dir
    from ..sinks.store import write_partitioned
    out_dir = out_dir or work_dir(spark, "search_copy")
    return write_partitioned(spark, search_copy(Tables(spark, data_dir)), os.path.join(out_dir, "search_copy"),
                             ["family"])


_COPY_SQL = """
copy AS (
  SELECT d.family, d.id, d.iccid, d.msisdn, d.sim_status, c.customer_name, d.service_provider_id, d.is_active,
         lower(concat_ws(' ', trim(d.iccid), d.msisdn, d.imei, trim(d.sim_status), d.carrier_rate_plan,
                         d.account_number, trim(c.customer_name))) AS search_text
  FROM (SELECT 'm2m' AS family, * FROM m2m_device UNION ALL BY NAME SELECT 'mobility' AS family, * FROM mobility_device) d
  LEFT JOIN tenant_customer c ON c.id = d.customer_id
)"""

SEARCH_COPY_REBUILD_SQL = f"WITH {_COPY_SQL.strip()} SELECT * FROM copy"


# ------------------------------------------------------------------ search_phrase

def phrase_matches(copy: DataFrame, phrase: str) -> DataFrame:
    needle = phrase.strip().lower()
    return copy.where(F.col("is_active") & F.col("search_text").contains(needle))


def search_phrase(t: Tables, phrase: str = "acme") -> DataFrame:
    """Active devices whose search text contains ``phrase``, ranked by family then id."""
    hits = phrase_matches(search_copy(t), phrase).select("family", "id", "iccid")
    return row_number_within(hits, [], ["family", "id"], "rank")


def page(ranked: DataFrame, number: int, size: int) -> DataFrame:
    """Ranks ``number*size + 1 .. (number+1)*size``."""
    return ranked.where(F.col("rank").between(number * size + 1, (number + 1) * size))


def run_search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_phrase(Tables(spark, data_dir))


SEARCH_PHRASE_SQL = f"""
WITH {_COPY_SQL.strip()}
SELECT family, id, iccid, row_number() OVER (ORDER BY family, id) AS rank
FROM copy WHERE is_active AND contains(search_text, 'acme')
"""


# ------------------------------------------------------------------- search_terms

DEFAULT_TERMS = {"sim_status": ["Activated", "Suspended"], "service_provider_id": [3], "carrier_rate_plan": []}


def search_terms(t: Tables, terms: dict[str, Sequence] | None = None) -> DataFrame:
    """Devices matching every non-empty field list (one value: equals; several: any of).

    Text compares after trimming and lower-casing; null never matches.
    """
    terms = DEFAULT_TERMS if terms is None else terms
    fields = list(terms)
    dev = devices(t.m2m_device, t.mobility_device, sorted(set(fields) | {"sim_status", "service_provider_id"}))
    cond = F.lit(True)
    for field, values in terms.items():
        if not values:
            continue
        if all(isinstance(v, str) for v in values):
            cond = cond & norm_status(F.col(field)).isin([v.strip().lower() for v in values])
        else:
            cond = cond & F.col(field).isin(list(values))
    return dev.where(F.coalesce(cond, F.lit(False))).select(
        "family", F.col("device_id").alias("id"), "sim_status", "service_provider_id")


def run_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_terms(Tables(spark, data_dir))


SEARCH_TERMS_SQL = """
SELECT family, id, sim_status, service_provider_id FROM (
  SELECT 'm2m' AS family, id, sim_status, service_provider_id FROM m2m_device
  UNION ALL SELECT 'mobility', id, sim_status, service_provider_id FROM mobility_device
) WHERE lower(trim(sim_status)) IN ('activated', 'suspended') AND service_provider_id IN (3)
"""


# ------------------------------------------------------------------ search_across

DEVICE_TEXT_FIELDS = ["iccid", "msisdn", "sim_status", "carrier_rate_plan", "account_number", "device_description"]
CUSTOMER_TEXT_FIELDS = ["customer_name", "rev_customer_id", "time_zone"]


def _score(fields: Sequence[str], needle: str) -> F.Column:
    hits = [F.coalesce(F.lower(F.col(f)).contains(needle), F.lit(False)).cast("int") for f in fields]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return total


def search_across(t: Tables, term: str = "north") -> DataFrame:
    """Rows of both device tables and customers scored by fields containing ``term``, best first."""
    needle = term.strip().lower()
    parts = [
        t.m2m_device.select(F.lit("m2m_device").alias("source"), "id", _score(DEVICE_TEXT_FIELDS, needle).alias("score")),
        t.mobility_device.select(F.lit("mobility_device").alias("source"), "id",
                                 _score(DEVICE_TEXT_FIELDS, needle).alias("score")),
        t.tenant_customer.select(F.lit("tenant_customer").alias("source"), "id",
                                 _score(CUSTOMER_TEXT_FIELDS, needle).alias("score")),
    ]
    scored = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("score") >= 1)
    return row_number_within(scored, [], ["score", "source", "id"], "rank", descending=[True, False, False])


def run_search_across(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_across(Tables(spark, data_dir))


def _sql_score(fields: Sequence[str]) -> str:
    return " + ".join(f"CAST(COALESCE(contains(lower({f}), 'north'), false) AS INT)" for f in fields)


SEARCH_ACROSS_SQL = f"""
WITH s AS (
  SELECT 'm2m_device' AS source, id, {_sql_score(DEVICE_TEXT_FIELDS)} AS score FROM m2m_device
  UNION ALL SELECT 'mobility_device', id, {_sql_score(DEVICE_TEXT_FIELDS)} FROM mobility_device
  UNION ALL SELECT 'tenant_customer', id, {_sql_score(CUSTOMER_TEXT_FIELDS)} FROM tenant_customer
)
SELECT source, id, score, row_number() OVER (ORDER BY score DESC, source, id) AS rank FROM s WHERE score >= 1
"""


# ---------------------------------------------------------------- search_dropdown

def rate_plan_values(t: Tables) -> DataFrame:
    """Distinct carrier rate plan values of both inventories, as stored, without null and 'None'."""
    dev = devices(t.m2m_device, t.mobility_device, ["carrier_rate_plan"])
    return dev.select(F.col("carrier_rate_plan").alias("value")) \
              .where(F.col("value").isNotNull() & (F.col("value") != "None")).distinct()


def run_search_dropdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_plan_values(Tables(spark, data_dir))


SEARCH_DROPDOWN_SQL = """
SELECT DISTINCT carrier_rate_plan AS value FROM (
  SELECT carrier_rate_plan FROM m2m_device UNION ALL SELECT carrier_rate_plan FROM mobility_device
) WHERE carrier_rate_plan IS NOT NULL AND carrier_rate_plan <> 'None'
"""


# ------------------------------------------------------------------ search_export

# Header labels of the exported search result.
EXPORT_LABELS = {"iccid": "ICCID", "msisdn": "MSISDN", "sim_status": "SIM Status", "customer_name": "Customer Name"}


def search_export_rows(t: Tables, phrase: str = "acme") -> DataFrame:
    return phrase_matches(search_copy(t), phrase).select("family", "id", "iccid", "msisdn", "sim_status",
                                                          "customer_name")


def run_search_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      phrase: str = "acme") -> DataFrame:
    """Write the phrase search result as one labelled CSV file and return its rows."""
    from ..session import work_dir
    from ..sinks.store import write_csv
    rows = search_export_rows(Tables(spark, data_dir), phrase)
    out_dir = out_dir or work_dir(spark, "search_export")
    write_csv(rows.select(*EXPORT_LABELS), os.path.join(out_dir, "search_export"), EXPORT_LABELS)
    return rows


SEARCH_EXPORT_SQL = f"""
WITH {_COPY_SQL.strip()}
SELECT family, id, iccid, msisdn, sim_status, customer_name FROM copy
WHERE is_active AND contains(search_text, 'acme')
"""
