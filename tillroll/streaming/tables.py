"""Merge-on-read tables written by streaming micro-batches.

Each micro-batch writes its rows into its own ``epoch=<id>`` folder with
``overwrite``, so replaying a batch after a restart replaces exactly what it
wrote before: the sink is idempotent, and together with the query's
checkpoint every input row counts exactly once.  Readers take the newest
row per key across epochs.

A keyed table is compacted every ``COMPACT_EVERY`` epochs: the newest row of
every key goes to a ``snapshot=<id>`` folder that stands for all epochs up to
that one.  Readers take the newest finished snapshot and the few epochs after
it, so a batch costs the same however many came before.  A snapshot counts
once Spark has marked it as complete; until then, and after a stop halfway,
the one before is read.  Older folders are left for the owner of the table to
clear away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPACT_EVERY = 10


def write_epoch(df: DataFrame, path: str, epoch_id: int, keys: Sequence[str] = ()) -> DataFrame:
    """Write a micro-batch and return it as written, so that further steps don't run
    the batch's query again.  A table with ``keys`` is compacted when it is due."""
    path = path.rstrip("/")
    df.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")
    if keys and (epoch_id + 1) % COMPACT_EVERY == 0:
        rows = latest(read_epochs(df.sparkSession, path, df.schema.simpleString(), up_to=epoch_id), keys)
        rows.write.mode("overwrite").parquet(f"{path}/snapshot={epoch_id}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/epoch={epoch_id}")


def _numbers(spark: SparkSession, path: str, kind: str) -> list[int]:
    """Ids of the finished ``kind=<id>`` folders of a table, ascending."""
    found = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{kind}=*/_SUCCESS")
    files = found.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(found) or []
    return sorted(int(f.getPath().getParent().getName().partition("=")[2]) for f in files)


def read_epochs(spark: SparkSession, path: str, schema: str, up_to: int | None = None) -> DataFrame:
    """All rows that count, with their ``epoch``: the newest snapshot and what was
    written since, up to an epoch if one is given; empty before any batch."""
    path = path.rstrip("/")
    inside = lambda n: up_to is None or n <= up_to
    snapshot = max(filter(inside, _numbers(spark, path, "snapshot")), default=-1)
    out = spark.createDataFrame([], schema).withColumn("epoch", F.lit(0).cast("bigint"))
    parts = [("snapshot", snapshot)] * (snapshot >= 0) + [("epoch", n) for n in _numbers(spark, path, "epoch") if n > snapshot and inside(n)]
    for kind, n in parts:
        rows = spark.read.schema(out.drop("epoch").schema).parquet(f"{path}/{kind}={n}")
        out = out.unionByName(rows.withColumn("epoch", F.lit(n).cast("bigint")))
    return out


def read_newest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of the newest epoch alone, for tables that each batch writes whole."""
    epochs = _numbers(spark, path.rstrip("/"), "epoch")
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/epoch={epochs[-1]}") if epochs else spark.createDataFrame([], schema)


def latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row (largest epoch) per key; null keys are ordinary keys."""
    values = [c for c in df.columns if c not in (*keys, "epoch")]
    newest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
