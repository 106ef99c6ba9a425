"""Reading from relational databases in parallel.

A table is read as ``partitions`` range slices of a numeric or time column,
each by its own task, instead of one count query followed by sequential
OFFSET pages. A stored query text can be read the same way. Pushed filters
(for example a high-water mark) go into each slice's WHERE clause.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_partitioned(spark: SparkSession, url: str, table: str, column: str, lower, upper, partitions: int,
                     properties: Mapping[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` as ``partitions`` slices of ``column`` between ``lower`` and ``upper``.

    Rows outside the bounds are still read (by the first and last slice); the
    bounds only set the slice width.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", column).option("lowerBound", str(lower)).option("upperBound", str(upper))
              .option("numPartitions", str(partitions)).option("fetchsize", str(fetch_size)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_query(spark: SparkSession, url: str, query: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read the result of a stored query text (one task; wrap large queries as a subquery table instead)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
