"""Token files: frequency-ranked ids in a byte-aligned variable-length coding.

Every id is replaced by its rank in the corpus, so frequent tokens take one
byte and the rest two or more. The lengths stand apart, four two-bit lengths in
each control byte, so a reader gets them from one table lookup and needs no
branch per value. A file holds documents in ascending ``doc_id`` order; files
are Parquet, committed by Spark, so a lost executor leaves no half-written one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from simfleet.llm.shared import read_table, remove_folder, staged_in, tokenizer_file
from simfleet.llm.tokens import bounded, encoder
from simfleet.session import work_dir

#: The lengths in bytes of the four values that each control byte speaks for.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1
#: The bits of four bytes that a value of so many bytes uses.
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)

IDS_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, ids BINARY"
PACKED_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, controls BINARY, data BINARY"
FILE_SCHEMA = "doc_id BIGINT, shard INT, start_in_shard BIGINT, n_tokens BIGINT, controls BINARY, data BINARY"


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Unsigned 32-bit values as control bytes and data bytes."""
    values = np.ascontiguousarray(values, dtype="<u4")
    sizes = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, dtype=np.uint8)
    codes[: len(values)] = sizes - 1
    controls = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) < sizes[:, None]
    return controls.tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(controls: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values that ``pack`` has written."""
    sizes = LENGTHS[np.frombuffer(controls, dtype=np.uint8)].ravel()[:n]
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    held = data + b"\0\0\0"
    words = np.ndarray(shape=(len(held) - 3,), dtype="<u4", buffer=held, strides=(1,))
    return words[starts] & MASKS[sizes]


def _packed(doc_ids: pa.Array, values: list[np.ndarray]) -> pa.RecordBatch:
    """Documents with their values packed."""
    packed = [pack(v) for v in values]
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array([len(v) for v in values], pa.int64()), pa.array([c for c, _ in packed], pa.binary()), pa.array([d for _, d in packed], pa.binary())],
        names=["doc_id", "n_tokens", "controls", "data"])


def _unpacked(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The values of each document of a batch."""
    return [unpack(c.as_py(), d.as_py(), n.as_py()) for c, d, n in zip(batch.column("controls"), batch.column("data"), batch.column("n_tokens"))]


def _plain(doc_ids: pa.Array, ids: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Documents with their ids side by side, two bytes each where that is enough, else four."""
    ids = ids.astype("<u2" if ids.max(initial=0) <= 0xFFFF else "<u4")
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array(np.diff(at), pa.int64()), pa.array([ids[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())],
        names=["doc_id", "n_tokens", "ids"])


def _ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The ids of each document of a batch that ``_plain`` has made; an end mark is always there."""
    return [np.frombuffer(ids, dtype=f"<u{len(ids) // n}") for ids, n in zip(batch.column("ids").to_pylist(), batch.column("n_tokens").to_pylist())]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> None:
    """Write all texts of ``docs`` (doc_id, text) as token files under ``folder``.

    A null text is an empty one: only its end mark is written. A repeated
    ``doc_id`` is written as often as it comes. An empty table gives files
    without rows. Other columns are ignored.
    """
    spark = docs.sparkSession

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            ids, at = encoder(tokenizer).encode(batch.column("text"), end_id)
            yield _plain(batch.column("doc_id"), ids, at)

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    ids, ids_folder = staged_in(texts.mapInArrow(tokenize, IDS_SCHEMA), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, dtype=np.int64)
        for batch in bounded(batches, "ids"):
            found = np.bincount(np.concatenate([np.zeros(0, np.uint16), *_ids(batch)]), minlength=len(counts))
            found[: len(counts)] += counts
            counts = found
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used], pa.int64())], names=["id", "n"])

    # One row for each id of the vocabulary at most.
    ranked = [r["id"] for r in ids.mapInArrow(count, "id BIGINT, n BIGINT").groupBy("id")
              .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "id").select("id").collect()]
    spark.createDataFrame([(i, r) for r, i in enumerate(ranked)], "id BIGINT, rank BIGINT").coalesce(1) \
        .write.parquet(os.path.join(folder, "vocabulary"))
    ranks = np.zeros(max(ranked, default=0) + 1, dtype=np.uint32)
    ranks[np.array(ranked, dtype=np.int64)] = np.arange(len(ranked))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "ids"):
            yield _packed(batch.column("doc_id"), [ranks[v] for v in _ids(batch)])

    # Ranges are drawn from the rows, so these are written out first: finding the ranges must not code them again.
    coded, coded_folder = staged_in(ids.mapInArrow(rank, PACKED_SCHEMA), "token-ranks")
    remove_folder(spark, ids_folder)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            ends = start + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(sizes), shard, np.int32)), pa.array(ends - sizes),
                 *(batch.column(c) for c in ("n_tokens", "controls", "data"))],
                names=["doc_id", "shard", "start_in_shard", "n_tokens", "controls", "data"])
            start = int(ends[-1]) if len(ends) else start

    # The hash spreads a doc_id that many rows share.
    spread = F.xxhash64("data")
    (coded.repartitionByRange("doc_id", spread).sortWithinPartitions("doc_id", spread)
     .mapInArrow(place, FILE_SCHEMA).write.parquet(os.path.join(folder, "shards")))
    remove_folder(spark, coded_folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) from token files.

    ``ids`` are little-endian unsigned 32-bit integers, ``start`` is the number
    of ids of all documents before this one.
    """
    ranked = [r["id"] for r in spark.read.parquet(os.path.join(folder, "vocabulary")).orderBy("rank").collect()]
    ids = np.array(ranked or [0], dtype="<u4")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "data"):
            found = [ids[v].tobytes() for v in _unpacked(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("shard"), batch.column("start_in_shard"), batch.column("n_tokens"),
                 pa.array(found, pa.binary())],
                names=["doc_id", "shard", "start_in_shard", "n_tokens", "ids"])

    rows = spark.read.schema(FILE_SCHEMA).parquet(os.path.join(folder, "shards"))
    # One row for each file; files follow one another by shard.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    return (rows.mapInArrow(decode, "doc_id BIGINT, shard INT, start_in_shard BIGINT, n_tokens BIGINT, ids BINARY")
            .join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("shard_start") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids"))


def run_token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and return, from the files, each one's place and checksum."""
    folder = work_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer or tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
