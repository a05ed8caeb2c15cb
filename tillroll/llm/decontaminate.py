"""Removal of benchmark passages from training documents.

Benchmark items give windows of ``window`` consecutive words (an item with fewer
words is one window).  The hashes of these windows form a small table that is
sent to every task, once a count has shown that it is small; otherwise Spark
joins on it by a shuffle.  Each document's own windows are looked up in it, hits
are verified word by word, and the words they cover are marked.

Words are runs of letters and digits with A-Z in lower case; letters outside
ASCII count as letters.  Everything is built from SQL functions.  Null and empty
texts have no words.  Rows with equal texts get equal results, whatever their
ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import ascii_lower, doc_text, materialize

BROADCAST_WINDOWS = 1_000_000
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text."""
    return F.array_remove(F.split(ascii_lower(text), GAPS), "")


def window_code(words: Column, start: Column, size: int) -> Column:
    """Hash of ``size`` words from ``start`` (0 is the first), or of as many as
    there are.  Words are read singly, since a slice would copy the whole array."""
    return F.xxhash64(*[F.get(words, start + k) for k in range(size)])


def benchmark_windows(benchmark: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """``(code, item_words, item_id)``: every distinct window of every item."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item_id"), words_of(doc_text(text_col)).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (window - 1), F.lit(1)))
    windows = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, window))).alias("item_words"))
    return windows.distinct().select(window_code(F.col("item_words"), F.lit(0), window).alias("code"), "item_words", "item_id")


def _text_key(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("t0"), F.xxhash64(text, F.lit(1)).alias("t1")]


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "item_id", text_col: str = "text", doc_text_col: str = "text"
) -> DataFrame:
    """Per distinct text with a hit: its key ``(t0, t1)``, the ``spans`` of words
    covered (first and last word, from 0, in order), ``n_hit`` and the sorted
    ``items``."""
    known = materialize(benchmark_windows(benchmark, window, id_col, text_col))
    sizes = [r[0] for r in known.select(F.size("item_words")).distinct().collect()]  # at most ``window`` of them
    codes = known.groupBy("code").agg(F.collect_set("item_words").alias("candidates"))
    if known.count() <= BROADCAST_WINDOWS:
        codes = F.broadcast(codes)
    text = doc_text(doc_text_col)
    split = docs.select(*_text_key(text), words_of(text).alias("w")).where(F.size("w") > 0)

    def codes_of(w: Column) -> Column:
        # One entry for each place and size of window; near the end windows get
        # shorter, and are then what a short item may equal.
        starts = F.sequence(F.lit(0), F.size(w) - 1)
        sized = lambda n: F.transform(starts, lambda i: window_code(w, i, n))
        return F.concat(*map(sized, sorted(sizes) or [window]))

    # The words are bound to a name of their own, or Spark would part the text
    # anew for every window.
    hashed = split.withColumn("codes", F.transform(F.array("w"), codes_of)[0])
    # The outer form keeps Spark from working out all codes twice, once to see
    # whether there are any.
    found = (
        hashed.select("t0", "t1", "w", F.posexplode_outer("codes").alias("entry", "code"))
        .join(codes, "code")
        .select("t0", "t1", (F.col("entry") % F.size("w")).alias("at"), "w", F.explode("candidates").alias("item_words"))
        .where(F.slice("w", F.col("at") + 1, F.size("item_words")) == F.col("item_words"))
        .select("t0", "t1", "at", "item_words")
        .distinct()
    )
    found = materialize(found)
    items = (
        found.select("t0", "t1", "item_words").distinct().join(known.select("item_words", "item_id"), "item_words")
        .groupBy("t0", "t1").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    hits = found.groupBy("t0", "t1", "at").agg((F.col("at") + F.max(F.size("item_words")) - 1).alias("last"))
    by_text = Window.partitionBy("t0", "t1").orderBy("at")
    reached = F.max("last").over(by_text.rowsBetween(Window.unboundedPreceding, -1))
    numbered = hits.withColumn("new", (F.coalesce(reached, F.lit(-2)) + 1 < F.col("at")).cast("int"))
    numbered = numbered.withColumn("span", F.sum("new").over(by_text))
    spans = numbered.groupBy("t0", "t1", "span").agg(F.min("at").alias("first"), F.max("last").alias("last"))
    covered = spans.groupBy("t0", "t1").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"), F.sum(F.col("last") - F.col("first") + 1).alias("n_hit")
    )
    return covered.join(items, ["t0", "t1"])


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id") -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside a benchmark window),
    ``n_items``, ``items_sha256`` of the comma-joined item ids, ``contaminated``
    and the ``spans``."""
    text = doc_text()
    counted = docs.select(F.col(id_col), *_text_key(text), F.size(words_of(text)).cast("long").alias("n_words"))
    found = find_passages(docs, benchmark, window)
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(found, ["t0", "t1"], "left").select(
        id_col, "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "spans",
    )


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text") -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text_col``: each covered
    word goes together with the gap behind it."""
    found = materialize(find_passages(docs, benchmark, window, doc_text_col=text_col).select("t0", "t1", "spans"))
    text = doc_text(text_col)
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    before = F.regexp_extract(text, f"^{GAPS}", 0)
    pieces = F.regexp_extract_all(text, F.lit(f"{word}[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]*"), F.lit(0))
    left = F.filter(pieces, lambda _, i: ~F.exists("spans", lambda s: i.between(s["first"], s["last"])))
    keys = [c.alias(n) for c, n in zip([F.xxhash64(text), F.xxhash64(text, F.lit(1))], ["_t0", "_t1"])]
    found = found.select(F.col("t0").alias("_t0"), F.col("t1").alias("_t1"), "spans")
    cut = F.when(F.col("spans").isNull(), F.col(text_col)).otherwise(F.concat(before, F.array_join(left, "")))
    return docs.select("*", *keys).join(found, ["_t0", "_t1"], "left").withColumn(text_col, cut).select(*docs.columns)
