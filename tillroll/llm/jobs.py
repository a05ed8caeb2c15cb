"""Named jobs of the text operators: each takes ``(spark, data_dir)`` and runs
one operator over a whole table: ``documents``, ``embeddings`` or ``pages``.

Digests stand for texts and id lists, so that a run can be compared with another
one without moving its contents.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    bpe,
    decontaminate,
    minhash,
    ppm,
    repeats,
    sharding,
    simhash,
    token_counts,
    token_store,
    toxicity,
    url_filter,
    vector_codes,
    whitening,
)
from tillroll.llm.common import crc_bucket, if_small, stored, tokenizer_file
from tillroll.session import work_path
from tillroll.sources.tables import read_table


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    vocabulary = tokenizer_file("word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe.round_trip(docs, vocabulary)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return minhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), words=4, threshold=0.8)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 shards of near-equal bytes."""
    shards = sharding.shard_by_size(read_table(spark, data_dir, "documents"), shards=24)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of documents and of edited copies, and how alike they are."""
    return simhash.fingerprint_report(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return decontaminate.contamination_report(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of ``limit``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every document's token ids and reports what the files hold."""
    folder = work_path(spark, "token_store", fresh=True) + "/ids"
    token_store.write(read_table(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return token_store.document_checksums(spark, folder)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a byte model and a word model,
    learnt from nine tenths of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    fold = crc_bucket(docs, "doc_id", 10)
    scored = ppm.score_documents(docs, fold != 0)
    return scored.select(
        "doc_id", (crc_bucket(scored, "doc_id", 10) == 0).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is toxic, learnt from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_examples(spark, data_dir), score_col="score")
    return scored.select(
        "doc_id", (crc_bucket(scored, "doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxicity_examples(spark: SparkSession, data_dir: str) -> toxicity.Examples:
    """Labelled examples outside the held-out fifth."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    chosen = stored(toxicity.drawn(labels.where(crc_bucket(labels, "doc_id", 5) != 0)), "toxicity")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.fit(docs.join(if_small(chosen), "doc_id"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages that occur earlier."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return repeats.remove_repeats(docs).select(
        "doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, a row for each."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    fitted = whitening.fit(vectors, components=4)
    explained = F.array([F.lit(float(x)) for x in fitted.explained]).cast("array<double>")
    return (
        whitening.whiten(vectors, fitted)
        .select("vec_id", F.col("white.deviation").cast("long").alias("deviation"), F.posexplode("white.whitened"))
        .select(
            "vec_id", (F.col("pos") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
            F.col("col").alias("whitened"), F.get(explained, F.col("pos")).alias("explained"),
            F.lit(fitted.identity_error).alias("identity_error"),
        )
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of eight entries for every embedding, and what it loses, alone and by label."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.fit(vectors, order_col="vec_id")
    digits = F.transform("coded.code", lambda k: F.lower(F.lpad(F.hex(k), 2, "0")))
    coded = stored(
        vector_codes.encode(vectors, books).select(
            "vec_id", "label", F.array_join(digits, "").alias("code"), F.col("coded.error").cast("long").alias("error")
        ),
        "embedding_codes",
    )
    by_label = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "embedding_codes")
    digest = hashlib.sha256(",".join(str(v) for book in books.entries for entry in book.tolist() for v in entry).encode()).hexdigest()
    return coded.join(if_small(by_label), F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


#: Which parts of the web a crawl may and may not take, whatever their reputation.
CRAWL_RULES = (
    url_filter.Rule("org", "/", True),
    url_filter.Rule("example.org", "/es/", False),
    url_filter.Rule("example.org", "/en/1", False),
    url_filter.Rule("com", "/fr/", True),
    url_filter.Rule("com", "/de/", False),
)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may stay, by its address.

    Addresses end in the number of the document taken from the page
    (``/en/7817.html``), and the labels of that document are the page's outcome: good
    if neither toxic nor of low quality.  Other pages have none."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(url_filter.path_of(F.col("url")), r"^/[^/]+/([0-9]{1,18})(?:[./]|$)", 1)
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    outcomes = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.min(F.when(bad, 0).when(F.coalesce("toxic", "quality").isNotNull(), 1)).alias("good"))
    )
    known = pages.withColumn("doc_id", number.try_cast("long"))
    judged = url_filter.judge(known.join(outcomes, "doc_id", "left"), F.col("good"), CRAWL_RULES)
    return judged.select(
        "page_id", "judged.host", "judged.path", "judged.rule",
        F.when(F.col("judged.allow"), "allow").otherwise("block").alias("verdict"), "judged.good_bound",
    )
