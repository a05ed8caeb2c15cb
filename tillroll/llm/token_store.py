"""Token ids stored as directly addressable codes.

``write`` encodes whole texts, ends each document with an end id, and writes
all ids in ascending order of the document id.  The file format is a table of
blocks.  A block splits its ids into bytes: level 0 holds the low byte of every
id, and one bit per id says whether the id goes on at the next level, where
only those ids have an entry.  Set bits counted at every ``DIRECTORY_STEP``
positions (the rank directory) give an id's place at the next level, so
``token_at`` reads any single id from a few bytes without decoding the block.

Documents are put in order once, by ranges of their ids, before they are
encoded; every later step works on one range or on a row per range.  Spark
writes the table, so a lost executor's part is written again.  The folder comes
from the caller and must be shared by all machines.

Null and empty texts hold the end id alone.  Rows with equal or null ids stay
separate documents (nulls first, ties in the order of their texts).
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.bpe import slices

DIRECTORY_STEP = 512
BLOCK_IDS = 1 << 20
KNOWN_PIECES = 400_000
#: The byte-level pattern never joins bytes across these pieces: white space but for
#: the last of a run, a word with the space before it, or single white space.
PIECES = re.compile(r"\s+(?!\S)| ?\S+|\s")
#: White space to Python but not to the library.
SEPARATORS = re.compile("[\x1c-\x1f]")

STORE_SCHEMA = (
    "part int, block int, doc_ids array<bigint>, lengths array<bigint>, n_ids bigint, "
    "levels array<binary>, more array<binary>, directories array<binary>"
)


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Byte levels, continuation bitmaps and rank directories of non-negative ids."""
    levels, more, directories = [], [], []
    rest = np.asarray(ids, np.uint64)
    while True:
        levels.append(rest.astype(np.uint8).tobytes())
        rest = rest >> np.uint64(8)
        goes_on = rest > 0
        more.append(np.packbits(goes_on, bitorder="little").tobytes())
        before = np.concatenate([[0], np.cumsum(goes_on)])[::DIRECTORY_STEP]
        directories.append(before.astype("<u4").tobytes())
        rest = rest[goes_on]
        if not len(rest):
            return levels, more, directories


def unpack(levels: list[bytes], more: list[bytes]) -> np.ndarray:
    """All ids of a block."""
    values = np.zeros(0, np.uint64)
    for data, bits in zip(reversed(levels), reversed(more)):
        low = np.frombuffer(data, np.uint8).astype(np.uint64)
        goes_on = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(low), bitorder="little").astype(bool)
        low[goes_on] |= values << np.uint64(8)
        values = low
    return values


def token_at(levels: list[bytes], more: list[bytes], directories: list[bytes], position: int) -> int:
    """One id of a block, read in place."""
    value = 0
    for level, (data, bits, directory) in enumerate(zip(levels, more, directories)):
        value |= data[position] << (8 * level)
        if not bits[position >> 3] >> (position & 7) & 1:
            return value
        step = position // DIRECTORY_STEP
        start = step * (DIRECTORY_STEP // 8)
        before = int.from_bytes(bits[start : position >> 3], "little").bit_count()
        before += (bits[position >> 3] & ((1 << (position & 7)) - 1)).bit_count()
        position = int.from_bytes(directory[4 * step : 4 * step + 4], "little") + before
    return value


class _Encoder:
    """The tokenizers library behind a memory of pieces already encoded.

    New pieces are handed over joined by line feeds.  These stay tokens of their own,
    so the ids can be parted there, and the library is called once for many pieces.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.line_feed = self._library_ids(["\n"])[0][0]

    def _library_ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in found]

    def _pieces(self, text: str) -> list[str]:
        whole = SEPARATORS.search(text) or any(s in text for s in self.special)
        return [text] if whole else PIECES.findall(text)

    def _learn(self, pieces: list[str]) -> None:
        alone = [p for p in pieces if p.isspace() or SEPARATORS.search(p) or any(s in p for s in self.special)]
        self.known.update(zip(alone, [ids.tobytes() for ids in self._library_ids(alone)]))
        joined = [p for p in pieces if p not in self.known]
        lists = [joined[i : i + 1000] for i in range(0, len(joined), 1000)]
        for some, ids in zip(lists, self._library_ids(["\n".join([*some, ""]) for some in lists])):
            ends = np.flatnonzero(ids == self.line_feed).tolist()
            data = ids.tobytes()
            self.known.update((p, data[4 * a + 4 : 4 * b]) for p, a, b in zip(some, [-1, *ends[:-1]], ends, strict=True))

    def text_ids(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as the bytes of 32-bit integers."""
        rows = [self._pieces(t) for t in texts]
        pieces = set(chain.from_iterable(rows))
        new = pieces.difference(self.known)
        if len(self.known) + len(new) > KNOWN_PIECES:
            # What these texts need stays; the rest makes room.
            self.known = {p: self.known[p] for p in pieces.difference(new)}
        self._learn([*new])
        return [b"".join(map(self.known.__getitem__, row)) for row in rows]


@lru_cache(maxsize=2)
def _encoder(path: str) -> _Encoder:
    return _Encoder(path)


def write(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Writes the ids of all documents to ``folder``, which must not exist yet."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer_file), np.uint32(end_id).tobytes()
        part, block, doc_ids, rows, size = None, 0, [], [], 0

        def packed() -> pa.RecordBatch:
            levels, more, directories = pack(np.frombuffer(b"".join(rows), np.uint32))
            row = [part, block, doc_ids, [len(r) // 4 for r in rows], size, levels, more, directories]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema
            )

        for batch in batches:
            part = batch.column(2)[0].as_py() if batch.num_rows else part
            at = 0
            for texts in slices(batch.column(1)):
                for ids in encoder.text_ids(texts):
                    doc_ids.append(batch.column(0)[at].as_py())
                    rows.append(ids + end)
                    size += len(rows[-1]) // 4
                    at += 1
                    if size >= BLOCK_IDS:
                        yield packed()
                        block, doc_ids, rows, size = block + 1, [], [], 0
        if rows:
            yield packed()

    binaries = pa.list_(pa.binary())
    schema = pa.schema(
        [("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))]
        + [("n_ids", pa.int64()), ("levels", binaries), ("more", binaries), ("directories", binaries)]
    )
    (
        docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
        .repartitionByRange("id", F.xxhash64("text"))
        .sortWithinPartitions("id", "text")
        .select("id", "text", F.spark_partition_id().alias("part"))
        .mapInArrow(blocks, STORE_SCHEMA)
        .write.parquet(folder)
    )


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.Array], np.ndarray, np.ndarray]]:
    """Per block: ``doc_id``, ``start`` and ``n_tokens`` of its documents, all ids, and
    where each document's begin (and the last one's end)."""
    for batch in batches:
        for doc_ids, lengths, start, levels, more in zip(*[batch.column(i) for i in range(5)]):
            lengths = np.array(lengths.as_py(), np.int64)
            ends = np.concatenate([[0], np.cumsum(lengths)])
            columns = [pa.array(doc_ids.as_py(), pa.int64()), pa.array(ends[:-1] + start.as_py()), pa.array(lengths)]
            yield columns, unpack(levels.as_py(), more.as_py()), ends


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (array<bigint>)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, ids, ends in _unpacked(batches):
            rows = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([*columns, rows], names=["doc_id", "start", "n_tokens", "ids"])

    return _placed(spark, folder).mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids array<bigint>")


def tokens_at(spark: SparkSession, folder: str, places: DataFrame) -> DataFrame:
    """The single ids at ``places`` (``doc_id`` and ``position`` in that document, from
    0) with their ``token``, read without decoding any block.  Places outside a
    document, and unknown documents, give no rows."""

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, block = None, None
            found = []
            for key, place, *columns in zip(*[batch.column(i) for i in range(5)]):
                if key != held:
                    held, block = key, [c.as_py() for c in columns]
                found.append(token_at(*block, place.as_py()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("position"), pa.array(found, pa.int64())], names=["doc_id", "position", "token"])

    blocks = spark.read.schema(STORE_SCHEMA).parquet(folder)
    documents = blocks.select("part", "block", "lengths", F.posexplode("doc_ids").alias("i", "doc_id"))
    before = F.aggregate(F.slice("lengths", 1, F.col("i")), F.lit(0).cast("bigint"), lambda a, n: a + n)
    starts = documents.select("part", "block", "doc_id", before.alias("first"), F.get("lengths", F.col("i")).alias("n"))
    asked = places.select("doc_id", F.col("position").cast("bigint").alias("position")).join(starts, "doc_id")
    asked = asked.where("position >= 0 and position < n").withColumn("place", F.col("first") + F.col("position"))
    return (
        asked.join(blocks.select("part", "block", "levels", "more", "directories"), ["part", "block"])
        .select((F.col("part").cast("bigint") * (1 << 32) + F.col("block")).alias("key"), "place", "levels", "more", "directories", "doc_id", "position")
        .mapInArrow(picked, "doc_id bigint, position bigint, token bigint")
    )


def _placed(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks with the number of ids before them.  Only counts, a row per block,
    are put in order."""
    stored = spark.read.schema(STORE_SCHEMA).parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")
    )
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored.select("part", "block", "n_ids").select(
        "part", "block", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("block_start")
    )
    starts = counts.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("start"))
    return stored.join(starts, ["part", "block"]).select("doc_ids", "lengths", "start", "levels", "more")


def document_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``
    of its ids as little-endian 32-bit integers, read back from the files."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, ids, ends in _unpacked(batches):
            data = ids.astype("<u4")
            crc = pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*columns, crc], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return _placed(spark, folder).mapInArrow(summed, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
