"""Distributed global ranks, running sums and exact quantiles.

A window with an ``orderBy`` but no ``partitionBy`` runs in one task.  Global
ranks are built instead from a range partitioning on a unique composite key:

1. ``repartitionByRange`` samples the key and splits it into contiguous
   ranges; ``sortWithinPartitions`` orders each range.
2. ``monotonically_increasing_id`` then encodes (range number, position in
   range).  The table is checkpointed to the shared folder at this point, so
   ranges and positions are fixed and survive lost executors.
3. Row counts (and sums) per range -- one row per range, a size bounded by
   the number of ranges -- give each range's offset.

Because the key is unique, ranges are balanced even when one value (say a
frequency of 1) is held by a third of all rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir

_POSITION_BITS = 33


def _sort_exprs(order: Sequence[tuple[str, bool]]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last() for c, asc in order]


def range_count(spark) -> int:
    """Number of key ranges: the session's shuffle partition count, which a
    cluster sizes to its data; offsets are collected one row per range."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def global_rank(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    rank_col: str = "rank",
    running_sums: Sequence[str] = (),
    ranges: int | None = None,
    with_totals: bool = False,
):
    """Add a 1-based global rank (and running sums) in the given order.

    ``order`` is a list of (column, ascending) that must form a unique key.
    Returns the ranked DataFrame and the total row count (and, with
    ``with_totals``, the total of each running-sum column).  A running sum
    ``c`` appears as column ``running_<c>``: the sum of ``c`` over all rows
    up to and including this one in rank order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_ranges = ranges or range_count(spark)
    sort = _sort_exprs(order)
    ranged = (
        df.repartitionByRange(n_ranges, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    ranged = ranged.withColumn("_part", F.shiftright("_rid", _POSITION_BITS).cast("int")).withColumn(
        "_pos", F.col("_rid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)) + 1
    )
    # One row per range: bounded by n_ranges, so collecting it is safe.
    per_range = (
        ranged.groupBy("_part")
        .agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in running_sums])
        .collect()
    )
    counts = [0] * n_ranges
    sums = {c: [0] * n_ranges for c in running_sums}
    for row in per_range:
        counts[row["_part"]] = row["n"]
        for c in running_sums:
            sums[c][row["_part"]] = row[c] if row[c] is not None else 0
    before = [sum(counts[:i]) for i in range(n_ranges)]
    total = sum(counts)
    out = ranged.withColumn(rank_col, F.array(*[F.lit(b) for b in before])[F.col("_part")] + F.col("_pos"))
    if running_sums:
        local = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
        for c in running_sums:
            prefix = [sum(sums[c][:i]) for i in range(n_ranges)]
            dtype = dict(df.dtypes)[c]
            offsets = F.array(*[F.lit(p).cast(dtype) for p in prefix])
            out = out.withColumn(f"running_{c}", F.sum(c).over(local) + offsets[F.col("_part")])
    out = out.drop("_rid", "_part", "_pos")
    if with_totals:
        sums_total = {c: (sum(sums[c]) if total else None) for c in running_sums}
        return out, total, sums_total
    return out, total


def interpolated(values_at, n: int, probs: Sequence[float]) -> list[float]:
    """Quantiles of ``n`` values; ``values_at(i)`` is the i-th smallest, from 0."""
    out = []
    for p in probs:
        pos = p * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        v_lo, v_hi = float(values_at(lo)), float(values_at(hi))
        out.append(v_lo + (pos - lo) * (v_hi - v_lo))
    return out


def exact_quantiles(
    df: DataFrame,
    col: str,
    probs: Sequence[float] = (0.0, 0.25, 0.5, 0.75, 1.0),
    tie_key: str | None = None,
    histogram_limit: int = 200_000,
) -> list[float] | None:
    """Linearly interpolated quantiles of the non-null values of ``col``.

    Few distinct values (days, counts): a value histogram, bounded by
    ``histogram_limit`` rows, is collected.  Otherwise the order statistics
    are picked from a global rank on (``col``, ``tie_key``).  Returns None
    when there are no values.
    """
    values = df.where(F.col(col).isNotNull())
    stats = values.agg(F.count("*").alias("n"), F.approx_count_distinct(col, 0.05).alias("d")).first()
    n = stats["n"]
    if n == 0:
        return None
    if stats["d"] <= histogram_limit or tie_key is None:
        hist = values.groupBy(col).count().orderBy(col).collect()
        bounds, acc = [], 0
        for row in hist:
            acc += row["count"]
            bounds.append(acc)

        def value_at(i: int):
            lo, hi = 0, len(bounds) - 1
            while lo < hi:
                mid = (lo + hi) // 2
                if bounds[mid] > i:
                    hi = mid
                else:
                    lo = mid + 1
            return hist[lo][col]

        return interpolated(value_at, n, probs)
    ranked, total = global_rank(values.select(col, tie_key), [(col, True), (tie_key, True)], "_r")
    wanted = sorted({int(math.floor(p * (total - 1))) + 1 for p in probs} | {int(math.ceil(p * (total - 1))) + 1 for p in probs})
    picked = {r["_r"]: r[col] for r in ranked.where(F.col("_r").isin(wanted)).select("_r", col).collect()}
    return interpolated(lambda i: picked[i + 1], total, probs)
