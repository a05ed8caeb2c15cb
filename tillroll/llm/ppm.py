"""Language-model scores by prediction by partial matching.

Training counts, over the running text of all training documents, how often each
byte followed each context of up to ``ORDER`` bytes.  Contexts reach across words,
so phrases and grammar count as much as spelling.  A text is its words in lower
case with a space behind each, and a line feed at its end.

A byte seen in the longest context gets its share there.  Otherwise the model
pays for an escape and goes on in the next shorter context, leaving out the bytes
that the longer one has already ruled out (symbol exclusion).  Below the empty
context all bytes are alike.

The counts stay in the cluster, dealt by the ``NEAR`` bytes before each byte: all
longer contexts of a byte are then in one place, and the shorter ones are few
enough to be sent along.  There every distinct string of a byte and its context is
priced once.  The prices of the commonest strings are sent to all tasks; the others
are looked up by a join, so no context is lost.

The model also adapts to the text it reads.  What the document itself has shown so
far, the words after this one and its words in general, is mixed with the
probability from training, which weighs as much as ``PAIR_WEIGHT`` and
``WORD_WEIGHT`` observations.  Repetitive texts so become predictable.

A base score beside it is that of single words with add-0.1 smoothing.  Counts of
the ``frequent`` commonest words are sent along; rarer words are looked up by a
join, so no count is lost.

Null and empty texts consist of their end alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import doc_text, materialize, stored
from tillroll.llm.minhash import grouped_rows
from tillroll.llm.shingles import earlier_equals, mixed, text_slices

ORDER = 7
NEAR = 3
#: Bytes of text whose contexts a task counts before it passes them on.
COUNTED_BYTES = 8_000_000
HELD_WORDS = 300_000
PAIR_WEIGHT, WORD_WEIGHT = 30, 3000


def _words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split()


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)`` over all documents, counted in each task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flushed() -> pa.RecordBatch:
            words, n = pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())
            return pa.RecordBatch.from_arrays([words, n], names=["word", "n"])

        for batch in batches:
            for texts in text_slices(batch.column(0)):
                for text in texts:
                    counts.update(_words(text))
                if len(counts) > HELD_WORDS:
                    yield flushed()
                    counts.clear()
        if counts:
            yield flushed()

    counted = docs.select(doc_text(text_col).alias("text")).mapInArrow(count, "word binary, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _masked(codes: np.ndarray, level: int) -> np.ndarray:
    """Codes cut down to contexts of ``level`` bytes."""
    return codes & np.uint64((1 << 8 * (level + 1)) - 1)


def byte_events(words: list[bytes], last: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each word, and the space behind it: a code of that byte
    with the ``ORDER`` bytes before it, and the number of its word.  Words numbered
    in ``last`` end a document, with a line feed; contexts begin there anew."""
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.uint64)
    data[0] = 10
    if last is not None:
        data[np.cumsum(sizes)[last]] = 10
    codes = data.copy()
    for back in range(1, ORDER + 1):
        codes[back:] |= data[:-back] << np.uint64(8 * back)
    at = np.arange(len(data))
    start = np.maximum.accumulate(np.where(data == 10, at, 0))
    masks = np.array([(1 << 8 * (k + 1)) - 1 for k in range(ORDER + 1)], np.uint64)
    return codes[1:] & masks[np.minimum(at[1:] - start[:-1], ORDER)], np.repeat(np.arange(len(words)), sizes)


def _documents(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """All words of the texts, with an empty one at the end of each, and how many
    each text has."""
    split = [[*_words(t), b""] for t in texts]
    return list(chain.from_iterable(split)), np.array([len(ws) for ws in split], np.int64)


def _context_counts(docs: DataFrame) -> DataFrame:
    """``(code, n)``: how often each byte followed each longest context in training,
    counted in each task; 0 for what only other documents have.  ``docs`` has
    ``text`` and ``training``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list[np.ndarray]] = {True: [], False: []}

        def flushed(training: bool) -> pa.RecordBatch:
            codes, n = np.unique(np.concatenate(held[training]), return_counts=True)
            held[training].clear()
            return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n * training)], names=["code", "n"])

        for batch in batches:
            for training in held:
                for texts in text_slices(batch.column(0).filter(pa.array(batch.column(1).to_numpy(zero_copy_only=False) == training))):
                    words, sizes = _documents(texts)
                    held[training].append(byte_events(words, np.cumsum(sizes) - 1)[0])
                    if sum(map(len, held[training])) > COUNTED_BYTES:
                        yield flushed(training)
        yield from (flushed(training) for training in held if held[training])

    return docs.mapInArrow(count, "code bigint, n bigint")


class Trie:
    """Byte contexts with their followers, as sorted arrays for each level.
    ``below`` has the levels under the given ones."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]], below: Trie | None = None):
        fields = ("codes", "n", "contexts", "total", "distinct", "excluded")
        for field in fields:
            setattr(self, field, [*getattr(below, field)] if below else [])
        for level, (codes, n) in enumerate(levels, len(self.codes)):
            order = np.argsort(codes)
            codes, n = codes[order].astype(np.uint64), n[order].astype(float)
            contexts, starts = np.unique(codes >> np.uint64(8), return_index=True)
            self.codes.append(codes)
            self.n.append(n)
            self.contexts.append(contexts)
            add = lambda x: np.add.reduceat(x, starts) if len(starts) else np.zeros(0)
            self.total.append(add(n))
            self.distinct.append(add(np.ones(len(n))))
            # What the followers of a context weigh in the next shorter one.
            lower = self._find(self.codes[level - 1], codes & np.uint64((1 << 8 * level) - 1))[0] if level else None
            self.excluded.append(add(self.n[level - 1][lower]) if level else np.zeros(len(contexts)))

    @staticmethod
    def _find(held: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(held):
            return np.zeros(len(asked), int), np.zeros(len(asked), bool)
        at = np.minimum(np.searchsorted(held, asked), len(held) - 1)
        return at, held[at] == asked

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """Log10 probability of each coded byte after its context."""
        out, rest = np.zeros(len(codes)), np.arange(len(codes))
        ruled_n, ruled_d = np.zeros(len(codes)), np.zeros(len(codes))
        for level in range(ORDER, -1, -1):
            own = codes[rest] & np.uint64((1 << 8 * (level + 1)) - 1)
            c, seen = self._find(self.contexts[level], own >> np.uint64(8))
            e, hit = self._find(self.codes[level], own)
            if not seen.any():
                continue
            n, d = self.total[level][c] - ruled_n[rest], self.distinct[level][c] - ruled_d[rest]
            out[rest[hit]] += np.log10(self.n[level][e[hit]] / (n + d)[hit])
            escaped = seen & ~hit & (d > 0)
            out[rest[escaped]] += np.log10(d[escaped] / (n + d)[escaped])
            ruled_n[rest[seen]] = self.excluded[level][c[seen]]
            ruled_d[rest[seen]] = self.distinct[level][c[seen]]
            rest = rest[~hit]
        out[rest] -= np.log10(256 - ruled_d[rest].clip(max=255))
        return out


def _levels(codes: np.ndarray, n: np.ndarray, levels: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct codes and their counts, cut down to each of the levels."""
    out = []
    for level in reversed(levels):
        codes, place = np.unique(_masked(codes, level), return_inverse=True)
        n = np.bincount(place, weights=n, minlength=len(codes))
        out.insert(0, (codes, n))
    return out


def context_chances(docs: DataFrame) -> DataFrame:
    """``(code, n, log)``: for every distinct byte with its context in ``docs``
    (``text`` and ``training``) its count in training and log10 probability."""
    counts = stored(_context_counts(docs), "contexts")
    short = F.col("code").bitwiseAND((1 << 8 * NEAR) - 1)
    table = counts.where("n > 0").groupBy(short.alias("code")).agg(F.sum("n").alias("n")).toArrow()
    codes, n = (table.column(c).to_numpy() for c in ("code", "n"))
    below = docs.sparkSession.sparkContext.broadcast(Trie(_levels(codes.astype(np.uint64), n, range(NEAR))))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in grouped_rows(batches):
            codes, place = np.unique(rows.column("code").to_numpy().view(np.uint64), return_inverse=True)
            n = np.bincount(place, weights=rows.column("n").to_numpy())
            trie = Trie(_levels(codes[n > 0], n[n > 0], range(NEAR, ORDER + 1)), below.value)
            columns = [codes.view(np.int64), n.astype(np.int64), trie.log10(codes).astype(np.float32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["code", "n", "log"])

    near = F.shiftrightunsigned("code", 8).bitwiseAND((1 << 8 * NEAR) - 1)
    dealt = counts.select(near.alias("near"), "code", "n").repartition("near").sortWithinPartitions("near")
    return dealt.mapInArrow(price, "code bigint, n bigint, log float")


def adapted(words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What documents have shown before each of their words (numbered, in reading
    order), as ``a`` and ``b``: its probability is ``a + b * chance``, with the
    chance from training."""
    own = (doc.astype(np.uint64) << np.uint64(32)) + words.astype(np.uint64)
    seen = earlier_equals(own)
    first = np.concatenate([[True], doc[1:] != doc[:-1]])
    place = np.arange(len(doc)) - np.flatnonzero(first)[np.cumsum(first) - 1]
    a, b = seen / (place + WORD_WEIGHT), WORD_WEIGHT / (place + WORD_WEIGHT)
    pairs = earlier_equals(mixed(np.roll(own, 1)) + own)
    weight = np.roll(seen, 1) + PAIR_WEIGHT
    return np.where(first, a, (pairs + PAIR_WEIGHT * a) / weight), np.where(first, b, PAIR_WEIGHT * b / weight)


def _commonest(chances: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes, ascending, and log10 probabilities of at most ``limit`` rows."""
    # Rows by rounded logarithm of their count: a few hundred.
    step = F.floor(F.log2(F.col("n") + 1) * 8)
    least, kept = 0, 0
    for row in sorted(chances.groupBy(step.alias("s")).count().collect(), key=lambda r: -r["s"]):
        kept += row["count"]
        if kept > limit:
            least = row["s"] + 1
            break
    table = chances.where(step >= least).select("code", "log").toArrow()
    codes = table.column("code").to_numpy().view(np.uint64)
    order = np.argsort(codes)
    return codes[order], table.column("log").to_numpy()[order].astype(float)


def score_documents(
    docs: DataFrame,
    in_training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent: int = 100_000,
    frequent_contexts: int = 4_000_000,
) -> DataFrame:
    """Per document: ``id_col``, ``n_tokens`` (words and the end), ``n_known``,
    ``train_tokens``, ``base_score`` and ``score`` (log10 probabilities).
    ``in_training`` tells which documents the model learns from.  ``frequent`` and
    ``frequent_contexts`` only say how much is sent to all tasks."""
    spark = docs.sparkSession
    training = docs.where(in_training)
    words = materialize(word_counts(training, text_col))
    ends = training.count()
    sums = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    total, distinct = sums["n"] + ends, sums["v"] + (ends > 0)
    common = words.orderBy(F.desc("n"), "word").limit(frequent).toArrow()
    held = dict(zip(common.column("word").to_pylist(), common.column("n").to_pylist())) | ({b"": ends} if ends else {})
    flag = F.coalesce(in_training, F.lit(False)).alias("training")
    chances = stored(context_chances(docs.select(doc_text(text_col).alias("text"), flag)), "contexts")
    model = spark.sparkContext.broadcast((*_commonest(chances, frequent_contexts), held))

    @F.arrow_udf(
        "struct<n_tokens:bigint, n_known:bigint, base:double, score:double, rare:array<binary>,"
        " open:array<struct<a:double, log:double, codes:array<bigint>>>>"
    )
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codes, logs, counts = model.value
        known: dict[bytes, int] = {}
        base = np.zeros(0)
        for batch in batches:
            rows = []
            for texts in text_slices(batch):
                flat, sizes = _documents(texts)
                if len(known) > HELD_WORDS:
                    known, base = {}, base[:0]
                if new := [w for w in set(flat) if w not in known]:
                    known.update(zip(new, range(len(known), len(known) + len(new))))
                    base = np.concatenate([base, [log10(counts[w] + 0.1) if w in counts else np.nan for w in new]])
                words = np.fromiter(map(known.__getitem__, flat), np.int64, len(flat))
                doc = np.repeat(np.arange(len(texts)), sizes)
                add = lambda x: np.bincount(doc, weights=x, minlength=len(texts))
                bases = base[words]
                rare = np.isnan(bases)
                rare_words = [[] for _ in texts]
                for i in np.flatnonzero(rare):
                    rare_words[doc[i]].append(flat[i])
                events, owner = byte_events(flat, np.cumsum(sizes) - 1)
                asked, place = np.unique(events, return_inverse=True)
                at, hit = Trie._find(codes, asked)
                log = np.zeros(len(asked))
                log[hit] = logs[at[hit]]
                a, b = adapted(words, doc)
                log = np.bincount(owner, weights=log[place], minlength=len(flat)) + np.log10(b)
                # Bytes that the held contexts lack.  Words new to their document
                # just add up; of others the whole word must be known first.
                lacking = np.flatnonzero(~hit[place])
                waits = np.zeros(len(flat), bool)
                waits[owner[lacking]] = True
                waits &= a > 0
                value = np.where(a > 0, np.log10(np.where(a > 0, a + 10**log, 1)), log)
                open_words = [{} for _ in texts]
                for i, code in zip(owner[lacking].tolist(), events[lacking].view(np.int64).tolist()):
                    key = i if waits[i] else -1
                    entry = open_words[doc[i]].get(key)
                    if entry is None:
                        entry = open_words[doc[i]][key] = {"a": a[i] if waits[i] else 0.0, "log": log[i] if waits[i] else 0.0, "codes": []}
                    entry["codes"].append(code)
                rows += zip(
                    sizes, sizes - add(rare).astype(int), add(np.nan_to_num(bases)), add(np.where(waits, 0, value)),
                    rare_words, [[*entries.values()] for entries in open_words],
                )
            columns = list(zip(*rows)) or [[]] * 6
            entry_kind = pa.struct({"a": pa.float64(), "log": pa.float64(), "codes": pa.list_(pa.int64())})
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(entry_kind)]
            yield pa.StructArray.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["n_tokens", "n_known", "base", "score", "rare", "open"]
            )

    rows = docs.select(F.col(id_col), scored.asNondeterministic()(F.col(text_col).cast("string")).alias("s"))
    rows = stored(rows.select(id_col, "s.*").withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = rows.select("row", F.explode("rare").alias("word")).join(words, "word", "left")
    rare = rare.groupBy("row").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.1))).alias("rare_base")
    )
    entries = rows.select("row", F.posexplode("open").alias("entry", "e"))
    entries = entries.select("row", "entry", "e.a", F.col("e.log").alias("start"), F.explode("e.codes").alias("code"))
    entries = entries.join(chances.select("code", "log"), "code").groupBy("row", "entry", "a", "start").agg(F.sum("log").alias("log"))
    log = F.col("start") + F.col("log")
    price = F.when(F.col("a") > 0, F.log10(F.col("a") + F.pow(F.lit(10.0), log))).otherwise(log)
    looked_up = entries.groupBy("row").agg(F.sum(price).alias("looked_up"))
    smoothing = log10(total + 0.1 * (distinct + 1))
    zero = F.lit(0)
    return rows.drop("rare", "open").join(rare, "row", "left").join(looked_up, "row", "left").select(
        id_col,
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", zero) - F.col("n_tokens") * smoothing).alias("base_score"),
        (F.col("score") + F.coalesce("looked_up", zero)).alias("score"),
    )
