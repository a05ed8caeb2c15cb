"""Prepares documents for training a language model, in stages.

Toxic documents go; of each group of near-duplicates one stays; passages that
occur earlier in the corpus and passages of benchmarks are cut out; what is left
is encoded.  Every stage is written as Parquet and read again by the next one, so
a lost machine or a restart never repeats the stages before.

Null and empty texts are kept as they are, up to their encoding as no ids.  Rows that
repeat an id are one document to the stages that look for copies: all of them go or
stay.  Rows without an id can't be named as copies and stay.  An empty table gives an
empty one, and columns of any other name pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, decontaminate, jobs, minhash, repeats, toxicity
from tillroll.llm.common import tokenizer_file
from tillroll.session import work_path
from tillroll.sources.tables import read_table


def _sized(docs: DataFrame) -> DataFrame:
    """``docs`` with the length of the text, if they have it, brought up to date."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likelier harmless than toxic."""
    scored = toxicity.score(docs, jobs.toxicity_examples(spark, data_dir), score_col="_toxicity")
    return scored.where("_toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return minhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 100 bytes or more that occur earlier."""
    return _sized(repeats.without_repeats(docs))


def cut_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return _sized(decontaminate.remove_passages(docs, read_table(spark, data_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    coded = bpe.round_trip(docs, tokenizer_file("word_bpe_49k.json"))
    return coded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("benchmark_decontamination", cut_benchmarks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns what the last one wrote."""
    folder = work_path(spark, "corpus", fresh=True)
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
