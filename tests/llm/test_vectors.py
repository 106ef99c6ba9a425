"""Nearest neighbours and vector codes against plain numpy, on vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from simfleet.llm import neighbours, vector_codes
from simfleet.llm.vectors import usable_vectors

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, code STRING, score DOUBLE"
NAN, INF = float("nan"), float("inf")


def near_groups(n: int, length: int, seed: int = 5) -> np.ndarray:
    """Vectors around a few centres, a third of them close to one."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(20, length))
    x = centres[np.where(np.arange(n) % 3 == 0, 0, rng.integers(0, 20, n))] + rng.normal(size=(n, length)) * 0.4
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


def frame(spark, vectors, first=0):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], None if i % 4 == 3 else i % 4, "x", 1.0)
            for i, v in enumerate(vectors, first)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, [], [None, 1.0, 0.0, 0.0], [NAN, 1.0, 0.0, 0.0], [INF, 0.0, 0.0, 0.0], [1.0]]


def true_neighbours(x, ids, query, k):
    distance = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
    distance[ids == ids[query]] = np.inf
    return [(int(ids[i]), distance[i]) for i in np.lexsort((ids, distance))[:k] if distance[i] < np.inf]


def test_usable_vectors_leaves_odd_ones_out(spark):
    kept, n, length = usable_vectors(frame(spark, [*ODD, [1.0, 2.0, 3.0, 4.0], [0.0, 0.0, 0.0, 0.0]]))
    assert (n, length, sorted(r["vec_id"] for r in kept.collect())) == (2, 4, [6, 7])


@pytest.mark.parametrize("bucket_rows", [2000, 5], ids=["one function", "two functions"])
def test_neighbours_are_found(spark, bucket_rows, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 64)  # the large group is split
    x = near_groups(3000, 16)
    found = neighbours.nearest_neighbours(frame(spark, x), F.col("vec_id") % 50 == 0, recall=0.95, bucket_rows=bucket_rows).toPandas()
    x, ids, hits = x.astype(np.float64), np.arange(len(x)), 0
    assert sorted(found.query_id.unique()) == list(range(0, 3000, 50))
    for query, own in found.sort_values("rank").groupby("query_id"):
        assert own["rank"].tolist() == list(range(1, 11)) and query not in set(own["vec_id"])
        assert own["score"].tolist() == pytest.approx(np.sqrt(((x[own["vec_id"]] - x[query]) ** 2).sum(axis=1)), abs=1e-15)
        assert list(zip(own["score"], own["vec_id"])) == sorted(zip(own["score"], own["vec_id"]))
        hits += len({i for i, _ in true_neighbours(x, ids, query, 10)} & set(own["vec_id"]))
    assert hits / 600 >= 0.9


def test_small_and_repeated_vectors_are_answered_in_full(spark):
    same, other = [0.5, 0.5, 0.5, 0.5], [1.0, 0.0, 0.0, 0.0]
    odd = [v for v in ODD] + [[0.0, 0.0, 0.0, 0.0]]
    rows = frame(spark, odd + [same] * 20 + [other, [-1.0, 0.0, 0.0, 0.0]])
    found = neighbours.nearest_neighbours(rows.union(rows), F.col("vec_id").isin(0, 3, 6, 7, 27), k=3)
    got = [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found.orderBy("query_id", "rank").collect()]
    assert got == [(7, 1, 8, 0.0), (7, 2, 9, 0.0), (7, 3, 10, 0.0), (27, 1, 7, 1.0), (27, 2, 8, 1.0), (27, 3, 9, 1.0)]
    few = neighbours.nearest_neighbours(frame(spark, [other, [-1.0, 0.0, 0.0, 0.0], same]), F.lit(True)).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in few] == [(0, 2), (0, 1), (1, 2), (1, 0), (2, 0), (2, 1)]
    for empty in (rows.limit(0), rows.where("vec_id < 7"), rows.where("vec_id = 7")):
        assert neighbours.nearest_neighbours(empty, F.lit(True)).collect() == []


def plain_codes(x, parts, entries, rounds):
    """Codes, errors and codebooks with every distance computed."""
    x = np.floor(x.astype(np.float64) * 256).astype(np.int64).reshape(len(x), parts, -1)
    books = x[:entries].copy()
    for last in range(rounds + 1):
        distance = ((x[:, None] - books[None]) ** 2).sum(axis=3)
        at = distance.argmin(axis=1)
        if last == rounds:
            return [bytes(a.tolist()).hex() for a in at], distance.min(axis=1).sum(axis=1).tolist(), books.transpose(1, 0, 2)
        for p in range(parts):
            for e in range(len(books)):
                own = x[at[:, p] == e, p]
                if len(own):
                    books[e, p] = own.sum(axis=0) // len(own)


def test_codes_equal_those_of_all_distances(spark):
    x = np.concatenate([near_groups(700, 16), np.round(near_groups(300, 16) * 4) / 4])  # many equal parts and ties
    coded, books = vector_codes.encode_vectors(frame(spark, x), parts=4, entries=40)
    rows = coded.orderBy("vec_id").collect()
    codes, errors, expected = plain_codes(x, 4, 40, 2)
    assert coded.columns == ["vec_id", "label", "score", "code", "error"]
    assert [r["code"] for r in rows] == codes and [r["error"] for r in rows] == errors
    assert (books == expected).all()


def test_codes_of_few_odd_and_no_vectors(spark):
    x = np.array([[1, 2, 3, 4], [1, 2, 3, 4], [-0.001, 0, 9, 9]], dtype=np.float32)
    rows = frame(spark, [*ODD, *x, [3e38] * 4])
    coded, books = vector_codes.encode_vectors(rows, parts=2)
    codes, errors, expected = plain_codes(x, 2, 64, 2)
    assert [(r["vec_id"], r["code"], r["error"]) for r in coded.orderBy("vec_id").collect()] == list(zip([6, 7, 8], codes, errors))
    assert (books == expected).all()
    coded, books = vector_codes.encode_vectors(rows.where("vec_id < 2"))
    assert coded.collect() == [] and books.size == 0


def test_pivots_spare_distances():
    x = (near_groups(2000, 8) * 256).astype(np.int64)
    entries = x[:64]
    pivots = vector_codes.far_apart(entries, 4)
    at, best, tried = vector_codes.nearest_entries(x, vector_codes.distances(x, pivots), entries, pivots)
    every = ((x[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (at == every.argmin(axis=1)).all() and (best == every.min(axis=1)).all()
    assert tried < every.size / 3
