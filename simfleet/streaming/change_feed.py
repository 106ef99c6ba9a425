"""Streaming change-feed apply.

Lines are gathered as they arrive. Once in a run, all new ones are parsed and
summarized (see ``simfleet.operators.changes``) and merged into the stored
per-key summaries with ``max``, rewriting only the key buckets they touch; the
copy per index is then written from the merged state. Because the merge is idempotent and order
independent, a batch re-run after a failure, a re-delivered object, or any
split of the objects into micro-batches leaves the same result, and the
checkpoint lets a stopped query resume where it left off.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators.changes import merge
from ..plans.change_feed import COPY_COLUMNS, COPY_SCHEMA, KEYS, feed_state, final_copy
from ..sinks.store import DEFAULT_BUCKETS, TableStore
from .sources import gathered, run_until_caught_up, stream_folder, stream_table


def apply_batch(store: TableStore, batch: DataFrame) -> None:
    """Merge one micro-batch's summaries into the stored state (touched key buckets only)."""
    store.merge("feed_state", feed_state(batch), KEYS, lambda current, new: merge(current, new, KEYS))


def write_copy(store: TableStore) -> None:
    """Write the copy per index from the current state (empty before any change arrived)."""
    state = store.read("feed_state")
    copy = store.spark.createDataFrame([], COPY_SCHEMA) if state is None else final_copy(state)
    store.write("copy", copy, partition_by=["index_name"])


def start(spark: SparkSession, lines: DataFrame, root: str):
    """Start the apply query over a stream of ``cdc_lines`` rows; state and checkpoint live under ``root``."""
    store = TableStore(spark, root, buckets=DEFAULT_BUCKETS)
    return (gathered(lines, root).writeStream
            .foreachBatch(lambda df, _epoch: apply_batch(store, df))
            .option("checkpointLocation", os.path.join(root, "_applied"))
            .trigger(availableNow=True)
            .start())


def current_copy(spark: SparkSession, root: str) -> DataFrame:
    """The written copy per index, columns in copy order."""
    copy = TableStore(spark, root).read("copy", COPY_SCHEMA)
    if copy is None:
        raise RuntimeError("the change feed has not been applied yet")
    return copy.select(*COPY_COLUMNS)


def run_change_feed_stream_apply(spark: SparkSession, data_dir: str, root: str | None = None,
                                 source_folder: str | None = None, max_files: int | None = 1) -> DataFrame:
    """Apply the change lines as a stream until caught up; return the copy per index."""
    from ..session import work_dir
    root = root or work_dir(spark, "change_feed_stream")
    lines = stream_folder(spark, source_folder, "cdc_lines", max_files) if source_folder \
        else stream_table(spark, data_dir, "cdc_lines", max_files)
    run_until_caught_up(start(spark, lines, root))
    write_copy(TableStore(spark, root, buckets=DEFAULT_BUCKETS))
    return current_copy(spark, root)
