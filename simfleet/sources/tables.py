"""Declared schemas of the back-office tables and a loader that applies them.

Reading with a declared schema (instead of inferring it) keeps the types of the
jobs stable and lets Spark prune columns and push filters into the parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

_DEVICE_COLUMNS = (
    "id BIGINT, service_provider_id INT, iccid STRING, msisdn STRING, imei STRING, "
    "device_status_id INT, sim_status STRING, carrier_rate_plan STRING, communication_plan STRING, "
    "carrier_cycle_usage BIGINT, ctd_sms_usage BIGINT, ctd_session_count BIGINT, "
    "last_usage_date TIMESTAMP_NTZ, date_activated TIMESTAMP_NTZ, last_activated_date TIMESTAMP_NTZ, "
    "customer_id BIGINT, customer_rate_plan_id INT, customer_rate_pool_id INT, account_number STRING, "
    "device_description STRING, is_active BOOLEAN, created_by STRING, created_date TIMESTAMP_NTZ, "
    "modified_date TIMESTAMP_NTZ, deleted_date TIMESTAMP_NTZ"
)

# Column lists of the back-office tables, in stored order.
SCHEMAS: dict[str, str] = {
    "service_provider": (
        "id INT, service_provider_name STRING, display_name STRING, integration_id INT, "
        "bill_period_end_day INT, bill_period_end_hour INT, tenant_id INT, is_active BOOLEAN, "
        "created_date TIMESTAMP_NTZ"
    ),
    "rate_plan": (
        "id INT, rate_plan_code STRING, rate_plan_name STRING, service_provider_id INT, "
        "plan_mb DECIMAL(25,10), base_rate DECIMAL(25,4), overage_rate_cost DECIMAL(25,4), "
        "allows_sim_pooling BOOLEAN, is_active BOOLEAN, created_date TIMESTAMP_NTZ"
    ),
    "tenant_customer": (
        "id BIGINT, tenant_id INT, customer_name STRING, rev_customer_id STRING, "
        "customer_bill_period_end_day INT, customer_bill_period_end_hour INT, time_zone STRING, "
        "is_active BOOLEAN, created_date TIMESTAMP_NTZ, modified_date TIMESTAMP_NTZ"
    ),
    "m2m_device": _DEVICE_COLUMNS,
    "mobility_device": _DEVICE_COLUMNS + (
        ", data_group_id STRING, pool_id STRING, foundation_account_number STRING, "
        "billing_account_number STRING"
    ),
    "device_usage": (
        "id BIGINT, m2m_device_id BIGINT, mobility_device_id BIGINT, data_usage BIGINT, "
        "sms_usage BIGINT, voice_usage BIGINT, usage_date TIMESTAMP_NTZ, device_status_id INT, "
        "created_by STRING, created_date TIMESTAMP_NTZ"
    ),
    "device_status_history": (
        "id BIGINT, device_id BIGINT, mobility_device_id BIGINT, iccid STRING, previous_status STRING, "
        "current_status STRING, change_event_type STRING, date_of_change TIMESTAMP_NTZ, "
        "changed_by STRING, service_provider_id INT, tenant_id INT, bulk_change_id BIGINT, "
        "is_active BOOLEAN"
    ),
    "optimization_queue": (
        "id BIGINT, instance_id BIGINT, session_id BIGINT, comm_plan_group_id BIGINT, "
        "optimization_type_id INT, customer_id BIGINT, service_provider_id INT, run_status_id INT, "
        "run_start_time TIMESTAMP_NTZ, run_end_time TIMESTAMP_NTZ, total_cost DECIMAL(25,4), "
        "total_base_rate_amt DECIMAL(25,4), total_rate_charge_amt DECIMAL(25,4), "
        "total_overage_charge_amt DECIMAL(25,4), billing_period_start_date TIMESTAMP_NTZ, "
        "billing_period_end_date TIMESTAMP_NTZ, uses_proration BOOLEAN, is_active BOOLEAN, "
        "created_date TIMESTAMP_NTZ"
    ),
    "optimization_charge": (
        "id BIGINT, queue_id BIGINT, m2m_device_id BIGINT, mobility_device_id BIGINT, iccid STRING, "
        "customer_id BIGINT, rate_plan_id INT, previous_rate_plan_id INT, rate_plan_code STRING, "
        "data_usage BIGINT, charge_amount DECIMAL(25,4), base_charge_amount DECIMAL(25,4), "
        "overage_charge_amount DECIMAL(25,4), sms_charge_amount DECIMAL(25,4), is_processed BOOLEAN, "
        "has_errors BOOLEAN, error_message STRING, created_date TIMESTAMP_NTZ"
    ),
    "device_change": (
        "id BIGINT, bulk_change_id BIGINT, change_family STRING, change_type STRING, iccid STRING, "
        "change_request STRING, status STRING, status_details STRING, is_processed BOOLEAN, "
        "has_errors BOOLEAN, service_provider_id INT, tenant_id INT, created_date TIMESTAMP_NTZ, "
        "processed_date TIMESTAMP_NTZ"
    ),
    "cdc_lines": "object_key STRING, line_no INT, line STRING",
    "email_audit": (
        "id BIGINT, created_date TIMESTAMP_NTZ, email_type STRING, email_status STRING, "
        "partner_name STRING, template_name STRING, recipient_count INT, error_message STRING"
    ),
    "carrier_rate_plan": (
        "id INT, service_provider_id INT, rate_plan_code STRING, rate_plan_short_name STRING, "
        "friendly_name STRING, device_type STRING, plan_mb DECIMAL(25,10), base_rate DECIMAL(25,10), "
        "overage_rate_cost DECIMAL(25,10), data_per_overage_charge DECIMAL(25,10), "
        "allows_sim_pooling BOOLEAN, is_retired BOOLEAN, modified_by STRING, created_date TIMESTAMP_NTZ, "
        "modified_date TIMESTAMP_NTZ"
    ),
    "mobility_device_usage_aggregate": (
        "id BIGINT, service_provider_id INT, foundation_account_number STRING, billing_account_number STRING, "
        "data_group_id STRING, pool_id STRING, data_usage BIGINT, data_total BIGINT, is_active BOOLEAN, "
        "created_date TIMESTAMP_NTZ"
    ),
    "rev_customer": (
        "id BIGINT, rev_customer_id STRING, customer_name STRING, parent_customer_id BIGINT, "
        "agent_name STRING, agent_is_active BOOLEAN, status STRING, is_active BOOLEAN, created_date TIMESTAMP_NTZ"
    ),
    "rev_service": (
        "id BIGINT, rev_customer_id BIGINT, m2m_device_id BIGINT, mobility_device_id BIGINT, "
        "activated_date TIMESTAMP_NTZ, disconnected_date TIMESTAMP_NTZ, is_active BOOLEAN, "
        "created_date TIMESTAMP_NTZ, products ARRAY<STRUCT<id: BIGINT, product_id: INT, description: STRING, "
        "package_id: INT, rate: DECIMAL(25,4), cost: DECIMAL(25,4), quantity: INT, status: STRING, is_active: BOOLEAN>>"
    ),
}

# Tables whose size does not grow with the fleet: safe to broadcast.
FIXED_SIZE_TABLES = {"service_provider": 10_000, "rate_plan": 100_000, "carrier_rate_plan": 100_000}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).m2m_device``.

    ``usage_unique=True`` declares that ``device_usage`` already holds one row
    per id (for example the table landed by the usage landing jobs), so views
    skip their de-duplication shuffle.
    """

    def __init__(self, spark: SparkSession, data_dir: str, usage_unique: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.usage_unique = usage_unique
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A view of the same folder in which the given tables are replaced by frames."""
        other = Tables(self.spark, self.data_dir, self.usage_unique)
        other._cache.update(self._cache)
        other._cache.update(frames)
        return other
