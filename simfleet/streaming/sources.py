"""Streaming reads of the back-office tables.

A table folder is watched as a file stream with the table's declared schema;
``max_files`` bounds each micro-batch so files are taken in arrival order.

A merge into stored tables costs up to the size of those tables, however little
it brings. Jobs that merge therefore take their input through ``gathered``, and
merge once in a run instead of once for each delivery.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import SCHEMAS


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``data_dir``: ``<name>.parquet`` and later deliveries ``<name>-*.parquet``, files or folders."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{data_dir}/{name}{{,-*}}.parquet")


def stream_folder(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream every parquet file in ``folder`` as rows of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def gathered(stream: DataFrame, root: str) -> DataFrame:
    """Store under ``root`` all rows that ``stream`` can bring now, each once, and stream them again from there.

    The returned stream has no bound on its batches: one batch holds all that
    has arrived since the last run, and is repeated as it was after a failure.
    """
    folder = os.path.join(root, "arrived")
    run_until_caught_up(stream.writeStream.format("parquet").option("path", folder)
                        .option("checkpointLocation", os.path.join(root, "_arrivals")).trigger(availableNow=True).start())
    return stream.sparkSession.readStream.schema(stream.schema).parquet(folder)


def run_until_caught_up(query) -> None:
    """Wait for an ``availableNow`` query to drain its input and surface any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
