"""Short codes for embeddings: each part of a vector is named by the nearest entry of
its own codebook (product quantization).

``fit`` starts every codebook with the parts of the first rows and moves entries to
the mean of the parts that they are nearest to, a fixed number of times.  Vectors are
integers, so means, distances and ties don't depend on partitions.  Tasks return sums
for each entry only.

The nearest entry is found by slicing and intersecting.  Along each dimension entries
are sorted, and the mask of the first ``j`` of them is kept for every ``j``; two masks
give the entries within any range.  The distance to one close entry is a radius that
the nearest one can't lie beyond, so the entries whose coordinates are within it along
every dimension, an AND of masks, are all that need to be measured.

Vectors that are null, hold null or non-finite entries, or differ in length from most
others are left out.  Where a vector doesn't divide evenly, its first parts are longer
by one.  With fewer rows than entries the codebooks are smaller; an empty table gives
none, and no rows.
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


class NearestEntry:
    """Search for the nearest of the entries of one codebook (rows of ``entries``)."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count = len(entries)
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.coordinates = np.take_along_axis(entries, self.order, axis=0)
        own = np.zeros((count, count // 64 + 1), np.uint64)
        own[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count) % 64).astype(np.uint64)
        none = np.zeros_like(own[:1])
        self.first = [np.concatenate([none, np.bitwise_or.accumulate(own[o], axis=0)]) for o in self.order.T]
        spread = self.coordinates[-1] - self.coordinates[0]
        self.widest = int(np.argmax(spread))

    def _distance(self, x: np.ndarray, entry: np.ndarray) -> np.ndarray:
        apart = x - self.entries[entry]
        return (apart * apart).sum(axis=1)

    def search(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every row, of equally near ones the first, and its
        squared distance."""
        d = self.widest
        at = np.minimum(np.searchsorted(self.coordinates[:, d], x[:, d]), len(self.entries) - 1)
        reach = np.sqrt(self._distance(x, self.order[at, d]).astype(float)) * (1 + 1e-12)
        radius = np.ceil(reach).astype(np.int64).astype(x.dtype)
        near = np.full((len(x), self.first[0].shape[1]), ~np.uint64(0))
        for d, first in enumerate(self.first):
            low = np.searchsorted(self.coordinates[:, d], x[:, d] - radius)
            high = np.searchsorted(self.coordinates[:, d], x[:, d] + radius, side="right")
            near &= first[high] & ~first[low]
        best, least = np.full(len(x), -1), np.zeros(len(x), x.dtype)
        for k in range(len(self.entries)):
            rows = np.flatnonzero(near[:, k // 64] >> np.uint64(k % 64) & np.uint64(1))
            distance = self._distance(x[rows], np.full(len(rows), k))
            nearer = (best[rows] < 0) | (distance < least[rows])
            best[rows[nearer]], least[rows[nearer]] = k, distance[nearer]
        return best, least


@dataclass
class Codebooks:
    """Entries by part, as integers of ``scale`` to one."""

    scale: int
    dims: int
    entries: list[np.ndarray]

    def parts(self, x: np.ndarray) -> list[np.ndarray]:
        """Columns of ``x`` by part, in the integers that the entries are in."""
        ends = np.cumsum([e.shape[1] for e in self.entries])
        return np.split(x.astype(self.entries[0].dtype), ends[:-1], axis=1)


def fit(
    vectors: DataFrame,
    order_col: str,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    vector_col: str = "embedding",
) -> Codebooks:
    """Codebooks for ``parts`` parts, started from the ``entries`` usable rows that come
    first by ``order_col`` (nulls last, ties by vector)."""
    dims, largest = shape(vectors, vector_col, scale)
    if not dims:
        return Codebooks(scale, 0, [])
    kept = vectors.where(usable(vector_col, scale) & (F.size(vector_col) == dims))
    x = scaled(vector_col, scale)
    start = kept.select(F.col(order_col).alias("at"), x.alias("x")).orderBy(F.asc_nulls_last("at"), "x").limit(entries).collect()
    # Squared distances of very wide vectors need Python's integers.
    kind = np.int64 if dims * (2 * largest + 1) ** 2 < 2**62 else object
    books = Codebooks(scale, dims, np.array_split(np.array([r["x"] for r in start], kind), min(parts, dims), axis=1))
    integers = stored(kept.select(x.alias("x")), "vector_codes")
    for _ in range(rounds):
        sums = {(r["part"], r["entry"], r["pos"]): int(r["total"]) for r in _entry_sums(integers, books).collect()}
        for part, book in enumerate(books.entries):
            book[:] = [
                [sums[part, k, i + 1] // sums[part, k, 0] for i in range(len(old))] if (part, k, 0) in sums else old
                for k, old in enumerate(book.tolist())
            ]
    return books


def _entry_sums(integers: DataFrame, books: Codebooks) -> DataFrame:
    """By part and entry: at ``pos`` 0 how many parts are nearest to it, then their sums."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [NearestEntry(e) for e in books.entries]
        totals = [np.zeros((len(e), e.shape[1] + 1), object) for e in books.entries]
        for batch in batches:
            for search, total, x in zip(searches, totals, books.parts(matrix(batch.column(0), books.dims)), strict=True):
                nearest, _ = search.search(x)
                for k in np.unique(nearest):
                    own = x[nearest == k]
                    total[k] += np.array([len(own), *own.sum(axis=0)], object)
        rows = [(p, k, [*map(int, row)]) for p, total in enumerate(totals) for k, row in enumerate(total) if row[0]]
        part, entry, values = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(values, pa.list_(pa.decimal128(38, 0)))],
            names=["part", "entry", "sums"],
        )

    found = integers.mapInArrow(sums, "part int, entry int, sums array<decimal(38,0)>")
    return found.select("part", "entry", F.posexplode("sums")).groupBy("part", "entry", "pos").agg(F.sum("col").alias("total"))


def encode(vectors: DataFrame, books: Codebooks, vector_col: str = "embedding", out_col: str = "coded") -> DataFrame:
    """The usable rows of ``vectors`` with ``out_col``, a struct of ``code`` (an entry
    for each part) and ``error`` (the squared distance from those entries, in scaled
    integers).  A column of that name is replaced."""

    @F.arrow_udf("code array<int>, error decimal(38,0)")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searches = [NearestEntry(e) for e in books.entries]
        for batch in batches:
            codes, error = np.zeros((len(batch), len(searches)), np.int32), np.zeros(len(batch), object)
            if len(batch):
                for i, (search, x) in enumerate(zip(searches, books.parts(matrix(batch, books.dims)), strict=True)):
                    codes[:, i], distance = search.search(x)
                    error += distance
            yield pa.StructArray.from_arrays(
                [pa.array([*codes], pa.list_(pa.int32())), pa.array([*map(int, error)], pa.decimal128(38, 0))], names=["code", "error"]
            )

    kept = vectors.where(usable(vector_col, books.scale) & (F.size(vector_col) == books.dims) & F.lit(bool(books.entries)))
    return kept.withColumn(out_col, nearest(scaled(vector_col, books.scale)))


def decode(coded: DataFrame, books: Codebooks, code_col: str, out_col: str = "embedding") -> DataFrame:
    """Adds the vector that each code stands for, from ``code_col`` as ``encode`` gives it."""
    tables = [F.array([F.array([F.lit(float(v) / books.scale) for v in e]) for e in book.tolist()]) for book in books.entries]
    parts = [F.get(table, F.get(code_col, F.lit(i))) for i, table in enumerate(tables)]
    return coded.withColumn(out_col, F.concat(*parts) if parts else F.lit(None).cast("array<double>"))
