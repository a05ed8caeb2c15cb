"""SimHash fingerprints of documents and search among them.

Each distinct word of a text votes with its length, for or against every bit of
the fingerprint, as its own hash has the bit set or not; the majority decides.
Texts with most words in common agree in most bits.  Votes are summed two to a
64-bit number: the total length of a text's words stays below 2**31, so they
never run into each other.

``count_within`` finds fingerprints that differ in at most ``radius`` bits.  With
``radius + 1`` blocks, any such pair agrees in one whole block.  Each block in
turn comes first in a table of its own, on which the join runs, and all bits are
compared after it.

Everything is built from SQL functions.  Null and empty texts have a fingerprint
of zeros.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import doc_text, materialize

BITS = 128
_LANES = 0x100000001


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` with the two halves ``f0`` and ``f1`` of each text's fingerprint.
    ``keys`` must tell the texts apart."""
    words = texts.select(*keys, F.array_distinct(F.split(F.lower(doc_text(text_col)), r"\s+")).alias("words"))
    # The outer form keeps Spark from parting each text twice.
    terms = words.select(*keys, F.explode_outer("words").alias("word"))
    terms = terms.select(
        *keys,
        F.length("word").cast("long").alias("weight"),
        F.xxhash64("word").alias("h0"),
        F.xxhash64("word", F.lit(1)).alias("h1"),
    )
    votes = terms.groupBy(*keys).agg(
        F.sum("weight").alias("total"),
        *[
            F.sum(F.shiftrightunsigned(h, k).bitwiseAND(F.lit(_LANES)) * F.col("weight")).alias(f"{h}_{k}")
            for h in ("h0", "h1")
            for k in range(32)
        ],
    )

    def half(h: str) -> Column:
        low = [F.col(f"{h}_{k}").bitwiseAND(F.lit(0xFFFFFFFF)) for k in range(32)]
        high = [F.shiftrightunsigned(f"{h}_{k}", 32) for k in range(32)]
        bits = [F.when(v * 2 > F.col("total"), F.shiftleft(F.lit(1).cast("long"), k)).otherwise(F.lit(0).cast("long")) for k, v in enumerate(low + high)]
        return reduce(Column.bitwiseOR, bits)

    return votes.select(*keys, half("h0").alias("f0"), half("h1").alias("f1"))


def as_hex(f0: Column, f1: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(f0), 16, "0"), F.lpad(F.hex(f1), 16, "0")))


def differing_bits(a0: Column, a1: Column, b0: Column, b1: Column) -> Column:
    return F.bit_count(a0.bitwiseXOR(b0)) + F.bit_count(a1.bitwiseXOR(b1))


def likeness(a0: Column, a1: Column, b0: Column, b1: Column) -> Column:
    """Share of equal bits."""
    return 1 - differing_bits(a0, a1, b0, b1) / F.lit(float(BITS))


def count_within(prints: DataFrame, queries: DataFrame, radius: int = 3) -> DataFrame:
    """Distinct ``(f0, f1)`` of ``queries`` with ``n_near``, the number of rows of
    ``prints`` (themselves included) within ``radius`` bits."""
    if radius not in (1, 3, 7):
        raise ValueError("radius + 1 blocks must part the fingerprint evenly: use 1, 3 or 7")
    size = BITS // (radius + 1)
    mask = F.lit((1 << size) - 1 if size < 64 else -1)

    def blocks(a: str, b: str) -> list[Column]:
        return [F.shiftrightunsigned(h, s).bitwiseAND(mask) for h in (a, b) for s in range(0, 64, size)]

    def tables(rows: DataFrame) -> DataFrame:
        return rows.select("*", F.posexplode(F.array(*blocks(*rows.columns[:2]))).alias("table", "block"))

    held = tables(prints.groupBy("f0", "f1").agg(F.count("*").alias("n")))
    asked = tables(queries.select(F.col("f0").alias("q0"), F.col("f1").alias("q1")).distinct())
    same = F.array(*[x == y for x, y in zip(blocks("f0", "f1"), blocks("q0", "q1"))])
    return (
        held.join(asked, ["table", "block"])
        .where(differing_bits(F.col("f0"), F.col("f1"), F.col("q0"), F.col("q1")) <= radius)
        .where(F.array_position(same, True) == F.col("table") + 1)  # count a pair in its first table only
        .groupBy(F.col("q0").alias("f0"), F.col("q1").alias("f1"))
        .agg(F.sum("n").alias("n_near"))
    )


def _bucket(value: Column, bounds: list[int]) -> Column:
    """Number of ascending ``bounds`` that are at most ``value``, looked up in two steps."""
    step = math.isqrt(len(bounds)) + 1
    array = lambda values: F.array(*[F.lit(v).cast("long") for v in values]) if values else F.array().cast("array<bigint>")
    row = F.size(F.filter(array(bounds[step - 1 :: step]), lambda b: b <= value))
    rest = F.slice(array(bounds), row * step + 1, F.lit(step))
    return row * step + F.size(F.filter(rest, lambda b: b <= value))


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` (a number of its own), ``id``, ``text``, ``next_id`` and ``next_text``:
    each document with the following one by id; after the last comes the first.

    Texts are dealt out once, by ranges of ids.  The first document of a range is
    sent to the range before it as well.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"), doc_text(text_col).alias("text"))
    rows, low, high = texts.agg(F.count("*"), F.min("id"), F.max("id")).first()
    ranges = math.isqrt(rows) // 2 + 1
    found = texts.agg(F.percentile_approx("id", [(i + 1) / ranges for i in range(ranges)], 20 * ranges)).first()[0]
    bounds = sorted({b for b in found or [] if b > low})
    own = F.col("own")
    starts = F.array(*[F.lit(b).cast("long") for b in bounds]) if bounds else F.array().cast("array<bigint>")
    is_start = (own > 0) & (F.get(starts, own - 1) == F.col("id"))
    sent = F.concat(
        F.array(F.struct(own.alias("range"), F.lit(0).alias("guest"))),
        F.when(is_start, F.array(F.struct((own - 1).alias("range"), F.lit(1).alias("guest")))).otherwise(F.array()),
        F.when(F.col("id") == F.lit(low), F.array(F.struct(F.lit(len(bounds)).alias("range"), F.lit(2).alias("guest")))).otherwise(F.array()),
    )
    dealt = texts.withColumn("own", _bucket(F.col("id"), bounds)).select("id", "text", F.inline(sent))
    order = Window.partitionBy("range").orderBy("guest", "id", F.xxhash64("text"))
    return (
        dealt.withColumn("next_id", F.lead("id").over(order))
        .withColumn("next_text", F.lead("text").over(order))
        .withColumn("row", F.shiftleft(F.col("range").cast("long"), 40) + F.row_number().over(order))
        .where("guest = 0")
        .select("row", "id", "text", "next_id", "next_text")
    )


def fingerprint_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints tell an edited text from another one.

    The edit replaces the second half of each text by as much of the beginning
    of the next document.  Per document: ``n_chars``, ``edited_sha256``, both
    fingerprints, ``near_edited`` and ``near_next`` (likeness to the edited text
    and to the next document), and for every 50th id ``n_near``, the number of
    other documents within 3 bits.  Repeated rows count as documents of their own.
    """
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - half), F.substring(F.col("next_text"), F.lit(1), half))
    pairs = with_next(docs, id_col, text_col).withColumn("edited", edited)
    hashes = [F.xxhash64("text").alias("own"), F.xxhash64("next_text").alias("next")]
    both = pairs.select(
        "row", "id", "next_id", *hashes, size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "edited")).alias("version", "version_text"),
    )
    keys = ["row", "id", "next_id", "own", "next", "n_chars", "edited_sha256", "version"]
    prints = materialize(fingerprints(both, keys, "version_text"))
    first, second = (prints.where(F.col("version") == v).drop("version") for v in (0, 1))
    rows = first.join(second.select("row", F.col("f0").alias("e0"), F.col("f1").alias("e1")), "row")
    following = first.select(F.col("id").alias("next_id"), F.col("own").alias("next"), F.col("f0").alias("n0"), F.col("f1").alias("n1")).distinct()
    asked = first.where("id % 50 = 0")
    near = count_within(first, asked).select("f0", "f1", "n_near")
    f = [F.col(c) for c in ("f0", "f1", "e0", "e1", "n0", "n1")]
    return (
        rows.join(following, ["next_id", "next"])
        .join(near, ["f0", "f1"], "left")
        .select(
            F.when(F.col("id") > F.lit(-(1 << 63)), F.col("id")).alias(id_col),
            "n_chars",
            "edited_sha256",
            as_hex(f[0], f[1]).alias("fingerprint"),
            as_hex(f[2], f[3]).alias("edited_fingerprint"),
            likeness(*f[:4]).alias("near_edited"),
            likeness(*f[:2], *f[4:]).alias("near_next"),
            F.when(F.col("id") % 50 == 0, F.col("n_near") - 1).alias("n_near"),
        )
    )
