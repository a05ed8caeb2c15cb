"""Token counts of whole texts under a SentencePiece model.

No piece of the model holds a space behind a letter, so a text's count is the
sum over its pre-tokens: each run of spaces with the word behind it.  Lengths
are looked up in two tiers, both on the machine that holds the row.  The first
is a table of frequent pre-tokens, counted over a random sample of documents,
measured once and sent to every worker; ``table_size`` bounds it.  The second
is each worker's cache, filled by the library for whatever the table misses.
The sample changes only how often the library is asked, never a count, and no
pre-token is shuffled.

Null and empty texts have 0 tokens.  Extra columns pass through; existing
columns of the results' names are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import WordCache, doc_text

SPACED = re.compile(" +[^ ]*")
#: The model writes a space as this letter.
SPACE_LETTER = "▁"


@lru_cache(maxsize=2)
def _model(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=2)
def _measured(path: str) -> WordCache:
    """The worker's own lengths, kept from batch to batch."""
    encode = _model(path).encode
    return WordCache(lambda word: len(encode(word)) if word else 1)  # nothing behind a space: the space alone


class _TwoTier(dict):
    """Frequent lengths, with the worker's cache behind them."""

    def __init__(self, frequent: dict[str, int], rest: WordCache):
        super().__init__(frequent)
        self.rest = rest

    def __missing__(self, word: str) -> int:
        return self.rest[word]


def count_text(text: str, lengths: dict[str, int], path: str) -> int:
    """Tokens of one text."""
    if not text:
        return 0
    if SPACE_LETTER in text:  # its spaces can't be told from this letter
        return len(_model(path).encode(text))
    if text[0] == " " or text[-1] == " " or "  " in text:
        return sum(lengths[run[1:]] for run in SPACED.findall(" " + text))
    return sum(map(lengths.__getitem__, text.split(" ")))


def frequent_lengths(
    docs: DataFrame, model_file: str, text_col: str = "text", table_size: int = 50_000, sample_docs: int = 5_000
) -> dict[str, int]:
    """Token lengths of the most frequent words in about ``sample_docs`` documents."""
    rows = docs.count()
    sample = docs.select(doc_text(text_col).alias("t")).sample(min(1.0, sample_docs / max(rows, 1)), seed=7)
    words = (
        sample.select(F.explode(F.split("t", " ")).alias("word"))
        .groupBy("word")
        .count()
        .where("count > 1 and length(word) < 100")
        .orderBy(F.desc("count"), "word")
        .limit(table_size)
        .collect()
    )
    encode = _model(model_file).encode
    return {r["word"]: len(encode(r["word"])) for r in words if r["word"] and SPACE_LETTER not in r["word"]}


def count_tokens(
    docs: DataFrame, model_file: str, text_col: str = "text", count_col: str = "n_tokens", table_size: int = 50_000
) -> DataFrame:
    """Adds ``count_col``, the number of tokens of each whole text."""
    frequent = docs.sparkSession.sparkContext.broadcast(
        frequent_lengths(docs, model_file, text_col, table_size)
    )

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = _TwoTier(frequent.value, _measured(model_file))
        for texts in batches:
            yield pa.array([count_text(t.as_py() or "", lengths, model_file) for t in texts], pa.int64())

    return docs.withColumn(count_col, counts(F.col(text_col).cast("string")))
