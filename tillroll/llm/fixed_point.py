"""Embeddings as vectors of integers, on which sums and distances are exact."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scaled entries stay below this, so that differences fit 64 bits.
LARGEST = 2**62


class Shape(NamedTuple):
    """Entries in each vector, and the largest scaled entry without its sign."""

    dims: int
    largest: int


def usable(vector: str, scale: int) -> Column:
    """Whether a vector is there and all its entries are finite numbers.  One so
    large that it doesn't fit 62 bits after scaling counts as infinite."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < LARGEST / scale)), F.lit(False))


def scaled(vector: str, scale: int) -> Column:
    """``floor(scale * entry)`` of every entry."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(scale))))


def shape(df: DataFrame, vector: str, scale: int) -> Shape:
    """The shape that most usable vectors have (of equally common lengths, the shortest)."""
    x = scaled(vector, scale)
    found = (
        df.where(usable(vector, scale))
        .groupBy(F.size(vector).alias("dims"))
        .agg(F.count("*").alias("n"), F.max(F.greatest(F.array_max(x), -F.array_min(x))).alias("largest"))
        .orderBy(F.desc("n"), "dims")
        .first()
    )
    return Shape(found["dims"], found["largest"] or 0) if found else Shape(0, 0)


def matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """Rows of a batch of vectors of equal length."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), dims)
