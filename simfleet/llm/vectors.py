"""What the operators on tables of vectors share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def usable_vectors(df: DataFrame, vector: str = "embedding") -> tuple[DataFrame, int, int]:
    """The rows whose ``vector`` can be reckoned with, their number and its length.

    A vector that is null or empty, or has a null or non-finite component, takes
    no part. Nor does one of another length than most have (the shorter length
    where two are as common). Without any such row the length is 0.
    """
    whole = df.where(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    found = (whole.groupBy(F.size(vector).alias("length")).count().where("length > 0")
             .orderBy(F.desc("count"), "length").first())
    n, length = (found["count"], found["length"]) if found else (0, 0)
    return whole.where(F.size(vector) == length) if n else whole.limit(0), n, length


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)
