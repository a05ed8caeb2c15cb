"""Shards of near-equal size by histogram sort.

Documents are ordered by a hash of their text and then by id, which mixes
sources and keeps equal texts side by side.  The order is cut at splitters.
Each round counts the exact bytes that lie below evenly spaced candidate
boundaries, over all partitions, and narrows every splitter to the interval its
target falls in, until the cut is within tolerance or between two neighbouring
documents.  Ties in the hash go on by id, so even one text held by a third of
all rows is cut where the target asks.  Only the rows still in question are
counted again, and the driver sees one row per candidate.  Then rows are
exchanged once, into their final order.

Sizes are the UTF-8 bytes of the text plus a fixed overhead; a null text has
none.  Rows with null ids come first among equal texts.  An empty table gives no
rows, and with fewer documents than shards some shards stay empty.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import materialize
from tillroll.operators.ranking import global_rank

CANDIDATES = 1024
LOWEST = -(1 << 63)


def _at_or_after(splitter: tuple[int, int]) -> Column:
    key, place = splitter
    if place <= LOWEST:
        return F.col("key") >= key
    return (F.col("key") > key) | ((F.col("key") == key) & (F.col("place") >= F.lit(place).cast("decimal(20,0)")))


def splitters(sized: DataFrame, shards: int, tolerance: float) -> tuple[list[tuple[int, int]], list[int]]:
    """Cuts ``(key, place)`` between shards, with the rows before each.

    ``sized`` has ``key`` (not negative), ``place`` (decimal) and ``size``.
    """
    total = sized.agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high")).first()
    if total["size"] is None:
        return [], []
    targets = {j: total["size"] * j / shards for j in range(1, shards)}
    slack = tolerance * total["size"] / shards
    # An open interval: the key it is in (None: it spans keys), first and last
    # value, and the bytes and rows before it.
    start = (None, total["low"], total["high"], 0, 0)
    where = dict.fromkeys(targets, start)
    cuts: dict[int, tuple[tuple[int, int], int]] = {}
    while where:
        regions = list(dict.fromkeys(where.values()))
        number = F.lit(None)
        interval = F.lit(None)
        for i, (key, low, high, *_) in enumerate(regions):
            value = F.col("key") if key is None else F.col("place")
            inside = value.between(F.lit(low), F.lit(high))
            if key is not None:
                inside = inside & (F.col("key") == key)
            width = (high - low) // CANDIDATES + 1
            offset = value.cast("decimal(20,0)") - F.lit(low).cast("decimal(20,0)")
            number = F.when(inside, i).otherwise(number)
            interval = F.when(inside, F.floor(offset / F.lit(width).cast("decimal(20,0)"))).otherwise(interval)
        counted = (
            sized.select(number.cast("int").alias("region"), interval.cast("long").alias("interval"), "key", "place", "size")
            .where("region is not null")
            .groupBy("region", "interval")
            .agg(
                F.sum("size").alias("size"), F.count("*").alias("n"), F.min("key").alias("k0"), F.max("key").alias("k1"),
                F.min("place").alias("p0"), F.max("place").alias("p1"),
            )
            .collect()
        )  # at most CANDIDATES rows for each splitter
        for i, region in enumerate(regions):
            key, _, _, bytes_before, rows_before = region
            bins = sorted((r for r in counted if r["region"] == i), key=lambda r: r["interval"])
            edges = [bytes_before, *accumulate((r["size"] for r in bins), initial=bytes_before)][1:]
            rows = list(accumulate((r["n"] for r in bins), initial=rows_before))
            for j in [j for j, r in where.items() if r == region]:
                at = min(bisect_right(edges, targets[j]) - 1, len(bins) - 1)
                b = bins[at]
                one_key = b["k0"] == b["k1"]
                low, high = (b["k0"], b["k1"]) if key is None else (int(b["p0"]), int(b["p1"]))
                before, after = targets[j] - edges[at], edges[at + 1] - targets[j]
                if min(before, after) <= slack or b["n"] == 1 or one_key and b["p0"] == b["p1"]:
                    edge = low if before <= after else high + 1
                    cut = (edge, LOWEST) if key is None else (key, edge)
                    cuts[j] = cut, rows[at] if before <= after else rows[at + 1]
                    del where[j]
                elif key is None and one_key:
                    where[j] = (b["k0"], int(b["p0"]), int(b["p1"]), edges[at], rows[at])
                else:
                    where[j] = (key, low, high, edges[at], rows[at])
    return [cuts[j][0] for j in sorted(cuts)], [cuts[j][1] for j in sorted(cuts)]


def shard_by_size(
    docs: DataFrame,
    shards: int = 24,
    overhead: int = 8,
    tolerance: float = 0.001,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: ``id_col``, ``size``, ``text_crc32``, ``shard`` and
    ``slot``, its place in the shard from 0 without gaps."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sized = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.shiftrightunsigned(F.xxhash64(text), 2).alias("key"),
            F.coalesce(F.col(id_col).cast("decimal(20,0)"), F.lit(LOWEST).cast("decimal(20,0)")).alias("place"),
            (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        )
    )
    cuts, before = splitters(sized, shards, tolerance)
    ranked, _ = global_rank(sized, [("key", True), ("place", True)])
    shard = sum((_at_or_after(c).cast("int") for c in cuts), F.lit(0))
    first = F.array(*[F.lit(n).cast("long") for n in [0, *before]])
    return ranked.withColumn("shard", shard).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("rank") - 1 - first[F.col("shard")]).cast("long").alias("slot")
    )
