"""Byte-pair encoding and decoding with a word-level vocabulary file.

``encode`` turns each text into its token ids and ``decode`` turns ids back
into text.  Both are Arrow functions on one column, so every row is worked on
where it lies and no row moves between machines.

A word is encoded on a contiguous array of its parts, beside an array of the
ranks of neighbouring parts.  The smallest rank is found by scanning, its
boundary is deleted, and the two ranks next to it are looked up again.  New
words of like length are rows of one matrix, so NumPy does each step for
thousands of words at once.  Words are short, so the scan beats any queue; for
very long words (over ``LONG_WORD`` parts) the same merges come from a heap,
whose cost does not grow with the square of the length.  Each worker remembers
the ids of words it has met.

Null and empty texts have no ids, and decoding no ids gives an empty text.
Extra columns pass through; an existing column of the result's name is
replaced.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONG_WORD = 200
KNOWN_CHUNKS = 250_000
NO_MERGE = 1 << 60

# Unicode white space, spelt out because Python's own \s also takes U+001C to U+001F.
SPACE = "\t-\r \x85\xa0  -     　"
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
# str.split() parts words at these too, though they are not white space here.
SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files:
    visible Latin-1 characters for themselves, the others from U+0100 on."""
    visible = {b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD}
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class WordVocabulary:
    """Merges and ids read from a tokenizer file with word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.first = [vocab[s] for s in byte_symbols()]
        self.last = [vocab[s + self.end] for s in byte_symbols()]
        self.rank = {(vocab[a], vocab[b]): r for r, (a, b) in enumerate(model["merges"])}
        self.merged = np.array([vocab[a + b] for a, b in model["merges"]], np.int64)
        pairs = np.array([a << 32 | b for a, b in self.rank], np.int64)
        self.pair_rank = np.argsort(pairs)
        self.pairs = pairs[self.pair_rank]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.known: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each neighbouring pair, or ``NO_MERGE``."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.pair_rank[at], NO_MERGE)

    def _merge(self, parts: np.ndarray) -> np.ndarray:
        """Merges every row of a matrix of parts as far as it goes.  Rows end in
        -1, which no merge takes."""
        done, open_rows = parts.copy(), np.arange(len(parts))
        ranks = self._ranks(parts[:, :-1], parts[:, 1:])
        while len(open_rows):
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(at)), at]
            if (ended := least == NO_MERGE).any():
                done[open_rows[ended]] = -1
                done[open_rows[ended], : parts.shape[1]] = parts[ended]
                going = ~ended
                open_rows, parts, ranks, at, least = open_rows[going], parts[going], ranks[going], at[going], least[going]
                if not len(open_rows):
                    break
            rows = np.arange(len(at))
            parts[rows, at] = self.merged[least]
            # Delete the boundary: everything behind it moves up by one.
            column = np.arange(parts.shape[1] - 1)
            parts = np.take_along_axis(parts, column + (column > at[:, None]), axis=1)
            column = column[:-1]
            ranks = np.take_along_axis(ranks, column + (column >= at[:, None]), axis=1)
            for near in (at - 1, at):
                some = rows[(near >= 0) & (near < ranks.shape[1])]
                ranks[some, near[some]] = self._ranks(parts[some, near[some]], parts[some, near[some] + 1])
        return done

    def word_ids(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words (no white space inside) as the bytes of 32-bit integers."""
        out, data = {}, sorted((w.encode("utf-8") for w in words), key=len)
        while data and len(data[-1]) > LONG_WORD:
            word = data.pop()
            ids = self._long_word_ids([self.first[b] for b in word[:-1]] + [self.last[word[-1]]])
            out[word.decode("utf-8")] = np.array(ids, np.int32).tobytes()
        first, last = np.array(self.first, np.int64), np.array(self.last, np.int64)
        for start in range(0, len(data), 4096):
            some = data[start : start + 4096]
            sizes = np.array([len(w) for w in some])
            parts = np.full((len(some), sizes[-1] + 1), -1, np.int64)
            inside = np.arange(sizes[-1] + 1) < sizes[:, None]
            letters = np.frombuffer(b"".join(some), np.uint8)
            parts[inside] = first[letters]
            parts[np.arange(len(some)), sizes - 1] = last[letters[np.cumsum(sizes) - 1]]
            merged = self._merge(parts)
            kept = merged >= 0
            ids, ends = merged[kept].astype(np.int32).tobytes(), np.cumsum(kept.sum(axis=1)) * 4
            for word, a, b in zip(some, [0, *ends], ends):
                out[word.decode("utf-8")] = ids[a:b]
        return out

    def _long_word_ids(self, parts: list[int]) -> list[int]:
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        queue = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := self.rank.get(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            if j < 0 or parts[i] < 0 or self.rank.get((parts[i], parts[j])) != rank:
                continue  # one of the two has been merged meanwhile
            parts[i], parts[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (r := self.rank.get((parts[a], parts[b]))) is not None:
                    heapq.heappush(queue, (r, a))
        return [p for p in parts if p >= 0]

    def _learn(self, chunks: set[str]) -> None:
        """Remembers the ids of chunks between white space."""
        words = {c: WORDS.findall(c) for c in chunks}
        ids = self.word_ids(list({w for found in words.values() for w in found}))
        self.known.update((c, b"".join([ids[w] for w in found])) for c, found in words.items())

    def text_ids(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as the bytes of 32-bit integers."""
        pieces = [self.special_pattern.split(t) if "<|" in t else [t] for t in texts]
        chunks = [[_chunks(p) for p in found[::2]] for found in pieces]
        new = {c for found in chunks for part in found for c in part if c not in self.known}
        if new:
            if len(self.known) + len(new) > KNOWN_CHUNKS:
                self.known.clear()
                new = {c for found in chunks for part in found for c in part}
            self._learn(new)
        get, out = self.known.__getitem__, []
        for found, parts in zip(pieces, chunks):
            ids = [b"".join(map(get, part)) for part in parts]
            for k, token in enumerate(found[1::2]):
                ids[k] += np.int32(self.special[token]).tobytes()
            out.append(b"".join(ids))
        return out


def _chunks(text: str) -> list[str]:
    """The normalised text parted at white space."""
    # A capital sigma becomes the same small letter everywhere in a word.
    text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
    return [text] if SEPARATORS.search(text) else text.split()


def slices(texts: pa.Array, size: int = 1 << 20) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of about ``size`` characters."""
    some, total = [], 0
    for text in texts:
        some.append(text.as_py() or "")
        total += len(some[-1])
        if total >= size:
            yield some
            some, total = [], 0
    if some:
        yield some


@lru_cache(maxsize=2)
def vocabulary(path: str) -> WordVocabulary:
    """The vocabulary, read once in each worker."""
    return WordVocabulary(path)


def _ids_of(texts: pa.Array, vocab: WordVocabulary) -> pa.Array:
    rows = [row for some in slices(texts) for row in vocab.text_ids(some)]
    ends = np.cumsum([0, *map(len, rows)]) // 4
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(rows))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def _text_of(ids: pa.Array, vocab: WordVocabulary) -> pa.Array:
    ids = ids.fill_null([]) if ids.null_count else ids
    flat = ids.flatten()
    if flat.null_count or len(flat) and (pc.min(flat).as_py() < 0 or pc.max(flat).as_py() >= len(vocab.tokens)):
        kept = [[i for i in row if i is not None and 0 <= i < len(vocab.tokens)] for row in ids.to_pylist()]
        ids = pa.array(kept, pa.list_(pa.int32()))
        flat = ids.flatten()
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))])
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(vocab.tokens).take(flat)), " ")


def encode(docs: DataFrame, vocabulary_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Adds ``ids_col``, the token ids of each whole text, as array<int>."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = vocabulary(vocabulary_file)
        for texts in batches:
            yield _ids_of(texts, vocab)

    return docs.withColumn(ids_col, ids.asNondeterministic()(F.col(text_col).cast("string")))


def decode(docs: DataFrame, vocabulary_file: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Adds ``text_col``, the text of the token ids: tokens as the vocabulary
    spells them, parted by spaces, special tokens included.  Ids outside the
    vocabulary are left out."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = vocabulary(vocabulary_file)
        for ids in batches:
            yield _text_of(ids, vocab)

    return docs.withColumn(text_col, text(F.col(ids_col)))


def round_trip(docs: DataFrame, vocabulary_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` and ``decoded`` in place of the text.  Both are made in one
    worker, which takes half the memory of ``encode`` and ``decode`` in a row."""

    @F.arrow_udf("struct<ids:array<int>, decoded:string>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = vocabulary(vocabulary_file)
        for texts in batches:
            # Few rows at a time: long texts have many tokens.
            parts = [_ids_of(texts.slice(i, 500), vocab) for i in range(0, len(texts), 500)]
            pairs = [pa.StructArray.from_arrays([ids, _text_of(ids, vocab)], names=["ids", "decoded"]) for ids in parts]
            yield pa.concat_arrays(pairs) if pairs else pa.array([], pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())]))

    others = [f"`{c}`" for c in docs.columns if c not in (text_col, "ids", "decoded")]
    both = docs.withColumn("ids", coded.asNondeterministic()(F.col(text_col).cast("string")))
    return both.select(*others, "ids.ids", "ids.decoded")
