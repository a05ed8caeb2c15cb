"""Removal of passages that occur earlier in the corpus.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts at an
earlier place: in a document with a smaller id, or earlier in the same one.

1. Each text is marked with anchors, places chosen by the hash of the ``GRAM``
   bytes from there, so that every string of ``LENGTH`` bytes holds one at the
   same offset wherever it occurs.  Copies within a batch are marked once.
2. Anchors with equal hashes meet.  If the bytes around them, as far as a common
   string can reach, have been seen before, all of these are covered.  Of other
   surroundings only the first of each kind is looked at further, and only beside
   others that agree with it for ``LEFT`` bytes before the anchor or ``RIGHT``
   behind it, as any common string must: these are the edges of repeated passages.
3. For them the surroundings themselves are fetched.  Common strings lie at the same
   distance from the anchor, so a suffix array for each distance, built for many
   groups at once, brings equal strings together.

Null and empty texts have no bytes.  Rows that repeat both id and text count as
one document; rows without an id come first.  Whole copies of an earlier
document need no anchors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import doc_text, materialize
from tillroll.llm.minhash import grouped_rows
from tillroll.llm.shingles import byte_sums, earlier_equals, mixed
from tillroll.llm.suffix_array import suffix_orders

LENGTH = 100
GRAM = 16
BEFORE = LENGTH - GRAM
LEFT = 42
RIGHT = LENGTH + 1 - LEFT
HIGH = np.uint64(0xFFFFFFFFFFFF0000)
WIDTH = BEFORE + LENGTH
#: Surroundings sorted together, if their groups are smaller.
GROUP = 1 << 14


def _sliding(extreme: np.ufunc, x: np.ndarray, width: int, fill: int) -> np.ndarray:
    """Extreme of every run of ``width`` entries, by running extremes from both
    ends of blocks of that width."""
    blocks = np.full(-(-len(x) // width) * width, fill, x.dtype)
    blocks[: len(x)] = x
    blocks = blocks.reshape(-1, width)
    ahead = extreme.accumulate(blocks, axis=1).ravel()
    back = extreme.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return extreme(back[: len(x) - width + 1], ahead[width - 1 : len(x)])


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors in texts laid end to end, each of ``LENGTH`` bytes or more: place,
    text, hash, hash of all bytes within reach, and short hashes (16 bits) of the
    ``LEFT`` bytes before and the ``RIGHT`` behind, 0 where there are fewer."""
    of_run = byte_sums(data)
    grams = mixed(of_run(np.arange(len(data) - GRAM + 1), np.arange(GRAM, len(data) + 1)))
    width = BEFORE + 1
    least = _sliding(np.minimum, grams, width, np.uint64(2**64 - 1))
    # A place counts if it is the least of a window that lies within one text.
    starts = np.concatenate([[0], ends[:-1]])
    owner = np.repeat(np.arange(len(ends)), ends - starts)
    within = owner[: len(least)] == owner[LENGTH - 1 : LENGTH - 1 + len(least)]
    least = np.where(within, least, np.uint64(0))
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    place = np.flatnonzero((_sliding(np.maximum, padded, width, np.uint64(0)) == grams) & (grams > 0))
    text = owner[place]
    left, right = np.maximum(place - BEFORE, starts[text]), np.minimum(place + LENGTH, ends[text])
    around = mixed(of_run(left, right) ^ mixed((place - left).astype(np.uint64) * np.uint64(1000) + (right - place).astype(np.uint64)))
    sides = [np.zeros(len(place), np.uint64) for _ in range(2)]
    for side, some, start, end in ((sides[0], place - left >= LEFT, place - LEFT, place), (sides[1], right - place >= RIGHT, place, place + RIGHT)):
        side[some] = (mixed(of_run(start[some], end[some])) >> np.uint64(48)) | np.uint64(1)
    return place, text, grams[place], around, *sides


def _kind(anchor: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Equal for anchors with equal surroundings."""
    return mixed(anchor.view(np.uint64)) + around.view(np.uint64)


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, t, text) to anchors.  Rows are many, so their parts are packed: ``code``
    holds the hash and the short one behind it, ``around`` the hash of all bytes
    within reach and the short one before it, ``spot`` the place in the text, the
    bytes within reach behind it and ``t``.

    Of equal surroundings in a slice only the first travel on, so that common ones
    don't pile up in one task.  What the others cover is known at once: such a span
    has a negative ``spot`` (start and ``t``), its end in ``around`` and any code."""
    for batch in batches:
        first: dict[bytes, tuple[int, int, bytes]] = {}
        for i, t, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            data = text.as_buffer()
            if len(data) < LENGTH:
                continue
            key = hashlib.blake2b(data, digest_size=16).digest()
            if key not in first or i < first[key][0]:
                first[key] = i, t, data
        rows = list(first.values())
        while rows:
            some, size = [], 0
            while rows and size < 1 << 18:
                some.append(rows.pop())
                size += len(some[-1][2])
            ends = np.cumsum([len(r[2]) for r in some])
            starts = np.concatenate([[0], ends[:-1]])
            place, text, code, around, before, behind = anchors(np.frombuffer(b"".join(r[2] for r in some), np.uint8), ends)
            ids, ts = np.array([r[0] for r in some], np.int64), np.array([r[1] for r in some], np.int64)
            code = ((code & HIGH) | behind).view(np.int64)
            around = ((around & HIGH) | before).view(np.int64)
            at, reach = place - starts[text], np.minimum(ends[text] - place, LENGTH)
            spot = at << 23 | reach << 16 | ts[text]
            order, first_seen = np.lexsort((spot, ids[text])), np.empty(len(spot), bool)
            first_seen[order] = earlier_equals(_kind(code >> 16, around)[order]) == 0
            begin, end = at - np.minimum(at, BEFORE), at + reach
            again = np.flatnonzero(~first_seen & (end - begin >= LENGTH))
            new = np.ones(len(again) + 1, bool)
            new[1:-1] = (text[again[1:]] != text[again[:-1]]) | (begin[again[1:]] > end[again[:-1]])
            begin, end, text_of = begin[again[new[:-1]]], end[again[new[1:]]], text[again[new[:-1]]]
            lot = mixed((ids[text_of] + begin).astype(np.uint64)).view(np.int64)
            columns = (
                (code[first_seen], lot), (ids[text[first_seen]], ids[text_of]),
                (spot[first_seen], ~(begin << 16 | ts[text_of])), (around[first_seen], end),
            )
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], names=["code", "id", "spot", "around"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted anchors to covered spans (``code`` null) and edges to look at."""
    for rows, bounds in grouped_rows(batches):
        sizes = np.diff(bounds)
        columns = [c.to_numpy() for c in rows.columns]
        known = columns[3] < 0
        # Rows that repeat id and text are one document, wherever they were marked.
        repeated = np.concatenate([[False], np.all([c[1:] == c[:-1] for c in columns], axis=0)])
        several = np.repeat(sizes > 1, sizes) & ~known & ~repeated
        _, _, i, spot, end = (c[known] for c in columns)
        out = [(None, i, ~spot & 0xFFFF, ~spot >> 16, end)]
        anchor, code, i, spot, around = (c[several] for c in columns)
        at, t = spot >> 23, (spot & 0xFFFF).astype(np.int32)
        left, right = np.minimum(at, BEFORE), spot >> 16 & 127
        first = earlier_equals(_kind(anchor, around)) == 0
        covered = ~first & (left + right >= LENGTH)
        out.append((None, i[covered], t[covered], (at - left)[covered], (at + right)[covered]))
        for salt, short in enumerate((around & 0xFFFF, code & 0xFFFF)):
            some = np.flatnonzero(first & (short > 0))
            group = mixed(mixed(anchor[some].view(np.uint64) + np.uint64(salt)) + short[some].astype(np.uint64))
            _, place, n = np.unique(group, return_inverse=True, return_counts=True)
            edge = n[place] > 1
            some, group = some[edge], group[edge]
            out.append((group.view(np.int64), i[some], t[some], at[some], at[some]))
        for group, *columns in out:
            code = pa.nulls(len(columns[0]), pa.int64()) if group is None else pa.array(group)
            kinds = [np.int64, np.int32, np.int32, np.int32]
            yield pa.RecordBatch.from_arrays([code, *[pa.array(x.astype(k)) for x, k in zip(columns, kinds)]], names=["code", "id", "t", "start", "end"])


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(texts with ``_edges``) to the ``WIDTH`` bytes around each edge, of which those
    from ``start`` to ``end`` are the text's."""

    def rows(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        *columns, around = (np.concatenate(c) for c in zip(*parts))
        kinds = [np.int64, np.int64, np.int32, np.int32, np.int32, np.int32]
        places = pa.array(np.arange(len(around) + 1, dtype=np.int32) * WIDTH)
        data = pa.Array.from_buffers(pa.binary(), len(around), [None, places.buffers()[1], pa.py_buffer(around)])
        return pa.RecordBatch.from_arrays([*[pa.array(c.astype(k)) for c, k in zip(columns, kinds)], data], names=["code", "id", "at", "t", "start", "end", "around"])

    for batch in batches:
        lists = batch.column("_edges")
        code, at = (x.to_numpy() for x in lists.values.flatten())
        bounds, parts, size = lists.offsets.to_numpy(), [], 0
        ids, ts = batch.column("_id").to_numpy(), batch.column("_t").to_numpy()
        for k, text in enumerate(batch.column("_data")):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            own = slice(bounds[k], bounds[k + 1])
            padded = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(LENGTH, np.uint8)])
            for some in np.array_split(np.arange(own.start, own.stop), (own.stop - own.start >> 14) + 1):
                spot = at[some]
                left, right = BEFORE - np.minimum(spot, BEFORE), BEFORE + np.minimum(len(data) - spot, LENGTH)
                parts.append((code[some], np.full(len(some), ids[k]), spot, np.full(len(some), ts[k]), left, right, padded[spot[:, None] + np.arange(WIDTH)]))
                size += len(some)
                if size >= 1 << 14:
                    yield rows(parts)
                    parts, size = [], 0
        if parts:
            yield rows(parts)


def repeated_spans(around: np.ndarray, start: np.ndarray, end: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows that share strings of ``LENGTH`` bytes with a row of a smaller ``place``,
    and where these strings start and end.

    Rows are bytes around a common string, so equal strings begin in the same column.
    In the suffix array of a column they are neighbours."""
    first, last = np.full(len(around), WIDTH), np.full(len(around), -1)
    for column, order in suffix_orders(around):
        if column > BEFORE:
            continue
        order = order[(start[order] <= column) & (end[order] >= column + LENGTH)]
        if len(order) < 2:
            continue
        new = np.ones(len(order), bool)
        strings = around[:, column : column + LENGTH]
        for k in range(1, len(order), 1 << 14):
            some = order[k - 1 : k + (1 << 14)]
            ordered = strings[some]
            new[k : k + (1 << 14)] = (ordered[1:] != ordered[:-1]).any(axis=1)
        run = np.flatnonzero(new)
        least = np.minimum.reduceat(place[order], run)[np.cumsum(new) - 1]
        again = order[place[order] > least]
        first[again] = column
        last[again] = np.maximum(last[again], column)
    found = np.flatnonzero(last >= 0)
    return found, first[found], last[found] + LENGTH


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted surroundings to covered spans."""
    for rows, bounds in grouped_rows(batches):
        done = 0
        for stop in bounds[1:].tolist():
            if stop - done < GROUP and stop < len(rows):
                continue
            some = rows.slice(done, stop - done)
            done = stop
            i, at, t, start, end = (some.column(c).to_numpy() for c in ("id", "at", "t", "start", "end"))
            around = np.frombuffer(b"".join(some.column("around").to_pylist()), np.uint8).reshape(-1, WIDTH)
            # One place may be in two groups: it is no copy of itself.
            order = np.lexsort((t, at, i))
            new = np.concatenate([[0], (np.diff(i[order]) != 0) | (np.diff(at[order]) != 0) | (np.diff(t[order]) != 0)])
            place = np.empty(len(order), np.int64)
            place[order] = np.cumsum(new)
            found, first, last = repeated_spans(around, start, end, place)
            columns = i[found], t[found], at[found] + first - BEFORE, at[found] + last - BEFORE
            kinds = [np.int64, np.int32, np.int32, np.int32]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(k)) for c, k in zip(columns, kinds)], names=["id", "t", "start", "end"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes, binary), ``n_removed`` and
    ``n_spans`` (runs of removed bytes).  With ``whole_characters``, ``kept`` also lacks
    what remains of characters that have lost some of their bytes."""
    text = doc_text(text_col).cast("binary")
    key = [F.coalesce(F.col(id_col).cast("bigint"), F.lit(-(1 << 63))).alias("id"), F.hash(text).bitwiseAND(0xFFFF).alias("t")]
    texts = docs.select(*key, text.alias("data"))
    # Both joins below read the same columns, so that texts are shuffled once for both.
    own = [c for c in docs.columns if c not in ("kept", "n_removed", "n_spans")]
    keyed = docs.select(*own, key[0].alias("_id"), key[1].alias("_t"))
    marked = texts.mapInArrow(_mark, "code bigint, id bigint, spot bigint, around bigint")
    anchor = F.shiftright("code", 16).alias("anchor")
    met = materialize(
        marked.repartition(anchor).select(anchor, "*").sortWithinPartitions("anchor", "id", "spot").mapInArrow(_meet, "code bigint, id bigint, t int, start int, end int")
    )
    edges = met.where("code is not null").groupBy(F.col("id").alias("_id"), F.col("t").alias("_t")).agg(F.collect_list(F.struct("code", "start")).alias("_edges"))
    surroundings = (
        keyed.join(edges, ["_id", "_t"])
        .withColumn("_data", text)
        .mapInArrow(_fetch, "code bigint, id bigint, at int, t int, start int, end int, around binary")
        .repartition("code")
        .sortWithinPartitions("code", "id", "at")
    )
    compared = surroundings.mapInArrow(_compare, "id bigint, t int, start int, end int")
    sized = texts.select("id", "t", F.xxhash64("data").alias("h"), F.octet_length("data").alias("end")).where(F.col("end") >= LENGTH)
    firsts = sized.groupBy("t", "h", "end").agg(F.min("id").alias("first"))
    copies = sized.join(firsts, ["t", "h", "end"]).where("id > first").select("id", "t", F.lit(0).alias("start"), "end").distinct()
    spans = met.where("code is null").drop("code").unionByName(compared).unionByName(copies)
    spans = spans.groupBy("id", "t").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    @F.arrow_udf("struct<kept:binary, n_removed:bigint, n_spans:bigint>")
    def cut(data: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(data, spans):
            text, last, kept, runs = text.as_buffer().to_pybytes(), 0, [], 0
            end = -1
            for start, stop in sorted((s["start"], s["end"]) for s in found.as_py() or []):
                if start > end:
                    runs += 1
                    kept.append(text[last:start])
                last = end = max(end, stop)
            kept = b"".join([*kept, text[last:]])
            n_removed = len(text) - len(kept)
            if whole_characters and runs:
                kept = kept.decode("utf-8", "ignore").encode("utf-8")
            out.append((kept, n_removed, runs))
        columns = list(zip(*out)) or [[]] * 3
        kinds = [pa.binary(), pa.int64(), pa.int64()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["kept", "n_removed", "n_spans"])

    spans = spans.select(F.col("id").alias("_id"), F.col("t").alias("_t"), "spans")
    result = keyed.join(spans, ["_id", "_t"], "left").withColumn("_cut", cut.asNondeterministic()(text, F.col("spans")))
    return result.select(*own, "_cut.*")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of ``text_col``.  A character that
    has lost some of its bytes goes as a whole."""
    # The other columns travel in a struct, so that none can clash.
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("own")
    found = remove_repeats(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), others), "id", whole_characters=True)
    cut = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text")).alias(text_col)
    return found.select(*[cut if c == text_col else F.col(f"own.`{c}`") for c in docs.columns])
