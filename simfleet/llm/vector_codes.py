"""Vector codes: each part of a vector becomes the number of its nearest codebook entry.

Vectors are turned into integers, so every distance, and with it every code, is
exact and the same on each run. Which entry is nearest is found with pivots: the
distances from all parts to a few fixed points are computed once and stored. A
part's distance to an entry is at least the difference of their distances to any
pivot, so entries are tried by that bound, and a part is done as soon as the
bound passes the best distance found.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from simfleet.llm.shared import read_table, staged
from simfleet.llm.vectors import matrix, usable_vectors


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The Euclidean distance of each row of ``x`` to each row of ``y``."""
    return np.sqrt(((x[:, None] - y[None]).astype(np.float64) ** 2).sum(axis=2))


def far_apart(entries: np.ndarray, n: int) -> np.ndarray:
    """``n`` of the entries, each as far as can be from those before it."""
    chosen = [0]
    gap = distances(entries, entries[[0]])[:, 0]
    while len(chosen) < min(n, len(entries)):
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, distances(entries, entries[[chosen[-1]]])[:, 0])
    return entries[chosen]


def nearest_entries(x: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each row's nearest entry (the first of several), its squared distance, and how many distances that took."""
    between = distances(pivots, entries)
    bound = np.zeros((len(x), len(entries)))
    for near, to_entries in zip(to_pivots.T, between):
        np.maximum(bound, np.abs(near[:, None] - to_entries), out=bound)
    # Stored distances are rounded to 24 bits; the bound gives way by more than that.
    bound -= 1e-6 * (to_pivots.max(axis=1, initial=0)[:, None] + between.max(initial=0))
    order = np.argsort(bound, axis=1)
    bound = np.take_along_axis(bound, order, axis=1)
    best, at = np.full(len(x), np.iinfo(np.int64).max), np.full(len(x), len(entries))
    rows, tried = np.arange(len(x)), 0
    for k in range(len(entries)):
        rows = rows[np.maximum(bound[rows, k], 0) ** 2 <= best[rows]]
        if not len(rows):
            break
        entry = order[rows, k]
        found = ((x[rows] - entries[entry]) ** 2).sum(axis=1)
        better = (found < best[rows]) | ((found == best[rows]) & (entry < at[rows]))
        best[rows[better]], at[rows[better]] = found[better], entry[better]
        tried += len(rows)
    return at, best, tried


def encode_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                   pivots: int = 4) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` (vec_id, embedding) with codes instead of vectors, and the codebooks.

    Components are multiplied by ``scale`` and rounded down. Each of the equal
    ``parts`` has a codebook that starts as that part of the vectors with the
    smallest ids; each round moves every entry to the mean, rounded down, of the
    parts nearest to it. An entry without parts stays. Ties go to the first entry.

    Returned columns: all others of ``vectors``, ``code`` (two hex digits for each
    part) and ``error`` (the squared distances to the entries, summed); columns of
    those names are replaced. The codebooks are indexed by part, entry, component.

    Vectors that are null or hold null or non-finite components are left out, as
    are those whose squared distances pass 64 bits (components of some 700,000 at
    64 dimensions); see ``usable_vectors`` for other lengths. Repeated rows are
    coded each. With fewer vectors than ``entries`` the codebooks are as short; an
    empty table gives no rows and empty codebooks.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits for each part, so a codebook has 256 entries at most")
    kept, n, length = usable_vectors(vectors.drop("code", "error"))
    if length % parts:
        raise ValueError(f"vectors of length {length} don't divide into {parts} equal parts")
    if n:
        largest = math.sqrt(2.0 ** 63 / length) / (2 * scale) / 2
        kept = kept.where(F.forall("embedding", lambda x: F.abs(x) < largest))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).collect()
    books = np.floor(np.array([r["embedding"] for r in first], dtype=np.float64).reshape(len(first), parts, -1 if first else 0) * scale)
    books = books.astype(np.int64).transpose(1, 0, 2)
    fixed = [far_apart(b, pivots) for b in books] if first else []

    others = [c for c in kept.columns if c != "embedding"]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.select(*others).schema)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.floor(matrix(batch.column("embedding")) * scale).astype("<i8").reshape(batch.num_rows, parts, -1)
            near = np.stack([distances(x[:, p], fixed[p]) for p in range(parts)], axis=1).astype("<f4")
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array([v.tobytes() for v in x], pa.binary()),
                                              pa.array([v.tobytes() for v in near], pa.binary())], names=[*others, "_parts", "_to_pivots"])

    measured = staged(kept.select(*others, "embedding").mapInArrow(measure, schema + "_parts BINARY, _to_pivots BINARY"), "vector-parts")

    def assign(batch: pa.RecordBatch, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The integer parts of a batch, and the entry and squared distance of each."""
        x = np.frombuffer(b"".join(batch.column("_parts").to_pylist()), "<i8").reshape(batch.num_rows, parts, -1)
        near = np.frombuffer(b"".join(batch.column("_to_pivots").to_pylist()), "<f4").reshape(batch.num_rows, parts, -1)
        found = [nearest_entries(x[:, p], near[:, p].astype(np.float64), books[p], fixed[p])[:2] for p in range(parts)]
        return x, np.stack([at for at, _ in found], axis=1), np.stack([d for _, d in found], axis=1)

    for _ in range(rounds if first else 0):
        def total(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                if batch.num_rows:
                    x, at, _ = assign(batch, books)
                    for p in range(parts):
                        np.add.at(sums[p], at[:, p], x[:, p])
                        counts[p] += np.bincount(at[:, p], minlength=books.shape[1])
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(list(sums[part, entry]), pa.list_(pa.int64())),
                                              pa.array(counts[part, entry])], names=["part", "entry", "sums", "n"])

        # One row for each component of each entry.
        sums = (measured.select("_parts", "_to_pivots").mapInArrow(total, "part BIGINT, entry BIGINT, sums ARRAY<BIGINT>, n BIGINT")
                .select("part", "entry", "n", F.posexplode("sums").alias("place", "total")).groupBy("part", "entry", "place")
                .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")))
        books = books.copy()
        for r in sums.collect():
            books[r["part"], r["entry"], r["place"]] = int(r["total"]) // r["n"]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, at, squared = assign(batch, books)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array([v.tobytes().hex() for v in at.astype(np.uint8)]),
                                                  pa.array(squared.sum(axis=1))], names=[*others, "code", "error"])

    return measured.mapInArrow(code, schema + "code STRING, error BIGINT"), books


def run_vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code and error of each vector, with its label's error and a checksum of the codebooks."""
    coded, books = encode_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    coded = staged(coded, "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
