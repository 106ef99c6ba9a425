"""Approximate nearest neighbours by cross-polytope hashing.

A hash function turns a vector by a random rotation and takes the signed axis
that it then lies nearest to. Rotations are three rounds of random signs and a
fast Hadamard transform, so they need no matrix. Larger tables join several
functions into one bucket number, the last one over fewer axes, so that buckets
keep their size as the table grows.

A query looks into the buckets that it comes closest to, in each of several
tables. How many, is measured: a bounded sample of queries is searched by brute
force, and the fewest buckets are taken that hold the wanted share of their
neighbours. Where neighbours are close these are few; where vectors are spread
evenly, and no index can tell near from far, they approach all buckets and the
search approaches the exact one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from simfleet.llm.shared import read_table, staged
from simfleet.llm.vectors import matrix, usable_vectors

#: Rows that a bucket holds on average before a further hash function splits it.
BUCKET_ROWS = 2000
#: Most rows, and most queries, of one bucket that meet in one group; larger buckets are split.
BLOCK = 8192
#: Queries searched by brute force to learn how many buckets to look into.
SAMPLE = 200

PAIR = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row, whose length is a power of two."""
    n, size = x.shape
    half = 1
    while half < size:
        pairs = x.reshape(n, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
        half *= 2
    return x / math.sqrt(size)


@dataclass
class CrossPolytopes:
    """The hash functions: ``signs`` by table, function and round, and each function's number of signed axes."""

    axes: list[int]
    signs: np.ndarray

    @classmethod
    def draw(cls, length: int, rows: int, tables: int, bucket_rows: int = BUCKET_ROWS, seed: int = 7) -> CrossPolytopes:
        """Functions for so many vectors of one length."""
        size = 1 << max(length - 1, 0).bit_length()
        axes, left = [2 * size], rows / bucket_rows / (2 * size)
        while left >= 2:
            axes.append(min(2 * size, 1 << int(math.log2(left))))
            left /= axes[-1]
        signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, len(axes), 3, size))
        return cls(axes, signs)

    @property
    def buckets(self) -> int:
        """Buckets of one table."""
        return math.prod(self.axes)

    def closeness(self, x: np.ndarray, table: int, function: int) -> np.ndarray:
        """How far each row of ``x`` points towards each signed axis."""
        turned = np.zeros((len(x), self.signs.shape[-1]))
        turned[:, : x.shape[1]] = x / np.linalg.norm(x, axis=1, keepdims=True)
        for signs in self.signs[table, function]:
            turned = hadamard(turned * signs)
        used = turned[:, : self.axes[function] // 2]
        return np.concatenate([used, -used], axis=1)

    def bucket(self, x: np.ndarray) -> np.ndarray:
        """The bucket of each row in each table; numbers differ between tables."""
        found = np.zeros((len(x), len(self.signs)), dtype=np.int64)
        for t in range(len(self.signs)):
            for f, axes in enumerate(self.axes):
                found[:, t] = found[:, t] * axes + self.closeness(x, t, f).argmax(axis=1)
        return found * len(self.signs) + np.arange(len(self.signs))

    def nearest_buckets(self, x: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` buckets of each table that each row comes closest to, table by table."""
        found = []
        for t in range(len(self.signs)):
            code, total = np.zeros((len(x), 1), dtype=np.int64), np.zeros((len(x), 1))
            for f, axes in enumerate(self.axes):
                close = self.closeness(x, t, f)
                order = np.argsort(-close, axis=1, kind="stable")[:, :n]
                close = np.take_along_axis(close, order, axis=1)
                # Of two ranked lists, only pairs whose ranks multiply to n or less can be among the best n.
                i, j = np.nonzero(np.outer(np.arange(code.shape[1]) + 1, np.arange(order.shape[1]) + 1) <= n)
                total, code = total[:, i] + close[:, j], code[:, i] * axes + order[:, j]
                best = np.argsort(-total, axis=1, kind="stable")[:, :n]
                total, code = np.take_along_axis(total, best, axis=1), np.take_along_axis(code, best, axis=1)
            found.append(code * len(self.signs) + t)
        return np.concatenate(found, axis=1)


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Each query's ``k`` nearest rows but its own: places of queries and rows, and exact distances.

    A product of matrices finds the rows that may be among the nearest; only
    those are measured on the vectors themselves, so that equal vectors have
    equal distances wherever they are met.
    """
    parts = []
    own, length = (rows * rows).sum(axis=1), rows.shape[1]
    for at in range(0, len(queries), 256):
        some, some_ids = queries[at:at + 256], query_ids[at:at + 256]
        norm = (some * some).sum(axis=1)[:, None]
        rough = norm + own - 2 * (some @ rows.T)
        rough[some_ids[:, None] == ids] = np.inf
        kept = min(k, len(rows)) - 1
        limit = np.partition(rough, kept, axis=1)[:, [kept]]
        error = 8 * length * np.finfo(float).eps * (norm + own.max())
        q, r = np.nonzero((rough <= limit + error) & (rough < np.inf))
        score = np.concatenate([np.sqrt(((some[q[s:s + 65_536]] - rows[r[s:s + 65_536]]) ** 2).sum(axis=1))
                                for s in range(0, len(q), 65_536)] or [np.zeros(0)])
        order = np.lexsort((ids[r], score, q))
        q, r, score = q[order], r[order], score[order]
        first = np.arange(len(q)) - np.searchsorted(q, q) < k
        parts.append((q[first] + at, r[first], score[first]))
    return tuple(np.concatenate(p) for p in zip(*parts))


def _pairs(query_ids: np.ndarray, ids: np.ndarray, found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    q, r, score = found
    return pa.RecordBatch.from_arrays([pa.array(query_ids[q]), pa.array(ids[r]), pa.array(score)], names=["query_id", "vec_id", "score"])


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best of the pairs found, ranked; a pair may come from several tables."""
    best = F.slice(F.array_sort(F.collect_set(F.struct("score", "vec_id"))), 1, k)
    return (pairs.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "found"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "found.vec_id", "found.score"))


def _buckets_to_look_into(rows: DataFrame, queries: DataFrame, hashes: CrossPolytopes, k: int, recall: float) -> int:
    """The fewest buckets of each table that hold the share ``recall`` of the sampled queries' neighbours."""
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    if not sample:
        return 1
    ids, vectors = np.array([r["vec_id"] for r in sample]), np.array([r["embedding"] for r in sample], dtype=np.float64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = batch.column("vec_id").to_numpy()
                yield _pairs(ids, own, nearest(vectors, ids, matrix(batch.column("embedding")), own, k))

    near = _best(rows.select("vec_id", "embedding").mapInArrow(search, PAIR), k)
    near = rows.join(F.broadcast(near.select("query_id", "vec_id")), "vec_id").select("query_id", "embedding").collect()
    if not near:
        return 1
    place = {i: p for p, i in enumerate(ids.tolist())}
    of = np.array([place[r["query_id"]] for r in near])
    held = hashes.bucket(np.array([r["embedding"] for r in near], dtype=np.float64))
    n = 1
    while n < hashes.buckets:
        looked = hashes.nearest_buckets(vectors, n)
        hits = np.mean([np.isin(h, looked[q]).any() for h, q in zip(held, of)])
        if hits >= recall:
            break
        n = min(hashes.buckets, n + max(1, n // 4))
    return n


def _search(index: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Compare each query with the rows of its buckets, in blocks of bounded size."""
    rows = index.select(F.explode("buckets").alias("bucket"), "vec_id", "embedding", F.lit(0).alias("side"))
    queries = asked.select(F.explode("buckets").alias("bucket"), "vec_id", "embedding", F.lit(1).alias("side"))
    both = rows.unionByName(queries)

    def blocks(side: int) -> Column:
        return F.ceil(F.sum((F.col("side") == side).cast("bigint")) / BLOCK)

    # A bucket of many near copies becomes a grid: blocks of rows by blocks of queries.
    large = staged(both.groupBy("bucket").agg(blocks(0).alias("down"), blocks(1).alias("across")).where("down > 1 OR across > 1"), "large-buckets")
    down, across = F.greatest("down", F.lit(1)), F.greatest("across", F.lit(1))
    spread = F.xxhash64("vec_id")
    cells = (both.join(large, "bucket", "left")
             .withColumn("i", F.when(F.col("side") == 0, F.array(F.pmod(spread, down))).otherwise(F.sequence(F.lit(0), down - 1)))
             .withColumn("j", F.when(F.col("side") == 1, F.array(F.pmod(spread, across))).otherwise(F.sequence(F.lit(0), across - 1)))
             .withColumn("i", F.explode("i")).withColumn("j", F.explode("j"))
             .select(F.xxhash64("bucket", "i", "j").alias("cell"), "bucket", "i", "j", "side", "vec_id", "embedding"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, vectors = None, [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in ("bucket", "i", "j", "side")], axis=1)
            own, values = batch.column("vec_id").to_numpy(), matrix(batch.column("embedding"))
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for a, b in zip([0, *edges], [*edges, len(keys)]):
                if tuple(keys[a, :3]) != cell:
                    cell, ids, vectors = tuple(keys[a, :3]), [], []
                if keys[a, 3] == 0:
                    ids.append(own[a:b])
                    vectors.append(values[a:b])
                elif ids:
                    held, near = np.concatenate(ids), np.concatenate(vectors)
                    yield _pairs(own[a:b], held, nearest(values[a:b], own[a:b], near, held, k))

    return _best(cells.repartition("cell").sortWithinPartitions("cell", "bucket", "i", "j", "side").drop("cell").mapInArrow(search, PAIR), k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.97, tables: int = 4,
                       bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) nearest to each row that ``is_query`` holds for.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance of
    the vectors as given. Ties go to the smaller ``vec_id``; a query never finds
    its own id. ``recall`` is the share of the true neighbours that a sample of
    queries has to find. A query that finds fewer than ``k`` looks into all
    buckets, so small tables are answered in full.

    Vectors that are null, zero, or hold null or non-finite components take no
    part, nor do rows without an id (see ``usable_vectors`` for other lengths).
    Copies of a row count once. Other columns are ignored, unless ``is_query``
    uses them. An empty table, or one without queries, gives no rows.
    """
    rows, n, length = usable_vectors(vectors.where(F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)))
    hashes = CrossPolytopes.draw(length, n, tables, bucket_rows)
    # Of equal vectors only the first k + 1 ids can be among anyone's k nearest.
    first = Window.partitionBy("embedding").orderBy("vec_id")
    rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", F.coalesce(is_query, F.lit(False)).alias("asks"))
    few = rows.select("vec_id", "embedding").withColumn("at", F.dense_rank().over(first)).where(F.col("at") <= k + 1).drop("at")
    held = dict(few.dtypes)["embedding"]

    def hashed(df: DataFrame, per_table: int | None) -> DataFrame:
        """``df`` with the buckets of each row, or those that it looks into."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    part = batch.slice(at, 1000)
                    x = matrix(part.column("embedding"))
                    found = hashes.bucket(x) if per_table is None else hashes.nearest_buckets(x, per_table)
                    yield pa.RecordBatch.from_arrays([part.column("vec_id"), part.column("embedding"), pa.array(list(found), pa.list_(pa.int64()))],
                                                     names=["vec_id", "embedding", "buckets"])
        return df.mapInArrow(add, f"vec_id BIGINT, embedding {held}, buckets ARRAY<BIGINT>")

    index = staged(hashed(few.dropDuplicates(["embedding", "vec_id"]), None), "vector-index")
    queries = rows.where("asks").select("vec_id", "embedding")
    asked = hashed(queries, _buckets_to_look_into(index, queries, hashes, k, recall))
    found = staged(_search(index, asked, k), "neighbours")
    enough = found.where(F.col("rank") == min(k, n - 1)).select(F.col("query_id").alias("vec_id"))
    short = staged(queries.join(enough, "vec_id", "left_anti"), "short-queries")
    if short.isEmpty():
        return found
    again = _search(index, hashed(short, hashes.buckets), k)
    return found.join(short.select(F.col("vec_id").alias("query_id")).distinct(), "query_id", "left_anti").unionByName(again)


def run_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
