"""Whitened embeddings: their main components, without correlation and of equal spread.

Entries become integers, and the covariance comes from exact sums over the
distinct vectors, so it doesn't depend on partitions or on how often a vector is
repeated.  Cross-products are counted on bit slices: in every batch each dimension
is shifted to start at 0, bit ``a`` of all rows is packed into 64-bit words, and

    sum(x_i * x_j) = sum over bits a, b of 2^(a+b) * popcount(slice_ia & slice_jb)

Each task adds up its batches and returns one row of sums; the driver sees a number
for each pair of dimensions.  Their covariance is centred as integers and only then
split into components.

Vectors that are null, hold null or non-finite entries, or differ in length from
most others are left out.  Components without variance can't be whitened and are left
out too: an empty table or equal vectors give none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import stored
from tillroll.llm.fixed_point import matrix, scaled, shape, usable

#: Variances below this part of all variance come from rounding.
NO_VARIANCE = 1e-12


def bit_slices(x: np.ndarray) -> np.ndarray:
    """Bit slices of non-negative integers (rows by dimensions), as dimensions by
    bits by 64-bit words."""
    bits = max(1, int(x.max(initial=0)).bit_length())
    columns = np.pad(x.T.astype(np.uint64), ((0, 0), (0, -len(x) % 64)))
    slices = (columns[:, None] >> np.arange(bits, dtype=np.uint64)[:, None]) & np.uint64(1)
    return np.packbits(slices.astype(np.uint8), axis=-1).view(np.uint64)


def exact_sums(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the columns, and of the products of every two, as Python integers."""
    n, dims = x.shape
    low = x.min(axis=0)
    slices = bit_slices(x - low)
    bits = slices.shape[1]
    # Plain integers hold the weighted counts unless entries are very wide.
    kind = np.int64 if 2 * bits + n.bit_length() < 62 else object
    weights = np.array([1 << a for a in range(bits)], kind)
    above = np.bitwise_count(slices).sum(axis=-1, dtype=np.int64).astype(kind) @ weights
    products = np.zeros((dims, dims), object)
    for i in range(dims):
        for a in range(bits):
            common = np.bitwise_count(slices[i, a] & slices[i:]).sum(axis=-1, dtype=np.int64)
            products[i, i:] += (common.astype(kind) @ weights * weights[a]).astype(object)
    products = np.triu(products) + np.triu(products, 1).T
    low, above = low.astype(object), above.astype(object)
    return above + n * low, products + np.outer(low, above) + np.outer(above, low) + n * np.outer(low, low)


@dataclass
class Whitening:
    """A fitted whitening.  ``values`` are the components' variances from the largest
    down, ``axes`` their unit vectors in columns."""

    scale: int
    n: int
    sums: np.ndarray
    values: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        centre = np.array([s / self.n for s in self.sums])
        return (x - centre) @ self.axes / np.sqrt(self.values)

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Exact squared distance of ``n * x`` from the sums."""
        largest = max(map(abs, [*self.sums, int(np.abs(x).max(initial=0))]), default=0)
        kind = np.int64 if largest * int(np.abs(x).max(initial=0)) * max(x.shape[1], 1) < 2**62 else object
        rows, sums = x.astype(kind), self.sums.astype(kind)
        squares, along = (rows * rows).sum(axis=1).astype(object), (rows @ sums).astype(object)
        return self.n**2 * squares - 2 * self.n * along + sum(int(s) ** 2 for s in self.sums)


def fit(vectors: DataFrame, components: int = 4, scale: int = 256, vector_col: str = "embedding") -> Whitening:
    """Components of the distinct vectors ``floor(scale * entry)``."""
    dims, _ = shape(vectors, vector_col, scale)
    distinct = stored(
        vectors.where(usable(vector_col, scale) & (F.size(vector_col) == dims)).select(scaled(vector_col, scale).alias("x")).distinct(),
        "whitening",
    )

    def task_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(dims, object), np.zeros((dims, dims), object)
        for batch in batches:
            if len(batch):
                s, p = exact_sums(matrix(batch.column(0), dims))
                n, sums, products = n + len(batch), sums + s, products + p
        row = [n, *sums, *products[np.triu_indices(dims)]]
        yield pa.RecordBatch.from_arrays([pa.array([[*map(int, row)]], pa.list_(pa.decimal128(38, 0)))], names=["sums"])

    added = distinct.mapInArrow(task_sums, "sums array<decimal(38,0)>").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total"))
    totals = [int(r["total"]) for r in added.orderBy("pos").collect()] if dims else []  # a number for each pair of dimensions
    n = totals[0] if totals else 0
    if not n:
        return Whitening(scale, 0, np.zeros(dims, object), np.zeros(0), np.zeros((dims, 0)), np.zeros(0))
    sums, products = np.array(totals[1 : dims + 1], object), np.zeros((dims, dims), object)
    products[np.triu_indices(dims)] = totals[dims + 1 :]
    centred = n * products - np.outer(sums, sums)
    covariance = np.array([[centred[min(i, j), max(i, j)] / n**2 for j in range(dims)] for i in range(dims)])
    values, axes = np.linalg.eigh(covariance)
    trace = np.trace(covariance)
    kept = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > NO_VARIANCE * trace]
    found = Whitening(scale, n, sums, values[kept], axes[:, kept], values[kept] / trace if kept else np.zeros(0))
    if kept:
        found.identity_error = measured_error(distinct, found)
    return found


def measured_error(distinct: DataFrame, whitening: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors, as they
    come out, and the identity."""
    size = len(whitening.values)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            white = whitening.apply(matrix(batch.column(0), len(whitening.sums)))
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], names=["products"])

    added = distinct.mapInArrow(products, "products array<double>").select(F.posexplode("products")).groupBy("pos").agg(F.sum("col").alias("total"))
    covariance = np.array([r["total"] for r in added.orderBy("pos").collect()]).reshape(size, size) / whitening.n
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(vectors: DataFrame, whitening: Whitening, vector_col: str = "embedding", out_col: str = "white") -> DataFrame:
    """The usable rows of ``vectors`` with ``out_col``, a struct of ``deviation``
    (exact) and ``whitened`` (a number for each component).  A column of that name is
    replaced."""
    dims = len(whitening.sums)

    @F.arrow_udf("deviation decimal(38,0), whitened array<double>")
    def applied(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = matrix(batch, dims)
            yield pa.StructArray.from_arrays(
                [pa.array([*map(int, whitening.deviation(x))], pa.decimal128(38, 0)), pa.array([*whitening.apply(x)], pa.list_(pa.float64()))],
                names=["deviation", "whitened"],
            )

    kept = vectors.where(usable(vector_col, whitening.scale) & (F.size(vector_col) == dims))
    return kept.withColumn(out_col, applied(scaled(vector_col, whitening.scale)))
