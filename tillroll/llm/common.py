"""Small helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import if_small, materialize, stored

__all__ = ["WordCache", "ascii_lower", "crc_bucket", "doc_text", "if_small", "materialize", "stored", "tokenizer_file"]


class WordCache(dict):
    """A dictionary that computes missing values and starts afresh when full,
    so that a long-lived worker's memory stays bounded."""

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def doc_text(col: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only, whatever the locale."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def crc_bucket(df: DataFrame, key: str, buckets: int) -> Column:
    """Stable fold number of a row: crc32 of the key as text, modulo ``buckets``
    (a null key counts as empty text)."""
    return (F.crc32(F.coalesce(df[key].cast("string"), F.lit("")).cast("binary")) % buckets).cast("int")
