"""Byte-to-megabyte conversion by carrier rule.

Carriers on integration 12 bill in decimal megabytes (10^6 bytes); all others
in binary megabytes (2^20 bytes). Results are rounded half up to 3 decimals and
null bytes count as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_MB_INTEGRATION = 12
# Exact reciprocals: 1/10^6 and 1/2^20 as finite decimals, typed narrowly so the
# product keeps its scale (a plain decimal literal would be DECIMAL(38,18)).
_PER_DECIMAL_MB = ("0.000001", "decimal(6,6)")
_PER_BINARY_MB = ("0.00000095367431640625", "decimal(20,20)")


def bytes_to_mb(bytes_col: Column, integration_id: Column, scale: int = 3) -> Column:
    """Megabytes of ``bytes_col`` on a carrier with ``integration_id``.

    The product with an exact decimal reciprocal keeps at least 17 decimals,
    far below the smallest distance between k/2^20 and a rounding midpoint, so
    the final half-up rounding is exact (no double rounding through doubles).
    A null integration (unknown provider) takes the binary rule.
    """
    b = F.coalesce(bytes_col.cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    per_decimal = F.lit(_PER_DECIMAL_MB[0]).cast(_PER_DECIMAL_MB[1])
    per_binary = F.lit(_PER_BINARY_MB[0]).cast(_PER_BINARY_MB[1])
    mb = F.when(integration_id == DECIMAL_MB_INTEGRATION, b * per_decimal).otherwise(b * per_binary)
    return F.round(mb, scale).cast(f"decimal(38,{scale})")


def decimal_bytes_to_mb(bytes_col: Column, integration_id: Column, scale: int = 3) -> Column:
    """Same rule for byte sums held as ``decimal(38,0)`` (pool totals)."""
    return bytes_to_mb(bytes_col, integration_id, scale)


def register_sql_functions(spark) -> None:
    """Register the megabyte rule as a SQL function for SQL users.

    ``convert_bytes_to_mb(bytes BIGINT, integration_id INT)`` returns
    ``DECIMAL(38,3)`` with the same rule as :func:`bytes_to_mb`.
    """
    spark.sql(
        """
        CREATE OR REPLACE TEMPORARY FUNCTION convert_bytes_to_mb(b BIGINT, integration_id INT)
        RETURNS DECIMAL(38,3)
        RETURN CAST(ROUND(CASE WHEN integration_id = 12
                               THEN CAST(COALESCE(b, 0) AS DECIMAL(20,0)) * 0.000001BD
                               ELSE CAST(COALESCE(b, 0) AS DECIMAL(20,0)) * 0.00000095367431640625BD
                          END, 3) AS DECIMAL(38,3))
        """
    )
