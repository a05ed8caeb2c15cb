"""Session helpers: building a session for the command line and locating the
shared work folder that checkpoints, written tables and models go to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(app_name: str = "tillroll", master: str | None = None) -> SparkSession:
    """A session for running jobs from the command line.

    On a cluster the submitter owns master, memory and checkpoint settings;
    here adaptive execution is switched on (Spark's default) and the web UI
    off, so a batch run opens no server.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


# Local fallback folders, one per SparkContext, for sessions without
# ``spark.checkpoint.dir`` (that setting cannot be changed once the context
# has started).
_LOCAL_ROOTS: dict[int, str] = {}

RUN_TAG_KEY = "tillroll.work.run"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh folder of its own;
    a cluster session without it is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key not in _LOCAL_ROOTS:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tillroll jobs")
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="tillroll-")
    return _LOCAL_ROOTS[key]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared folder for a job's tables, models and state.

    The session setting ``tillroll.work.run``, when present, adds a run
    folder, so separate runs (say, timing runs) keep separate state.
    ``fresh`` adds a unique last part.
    """
    run = spark.conf.get(RUN_TAG_KEY, None)
    prefix = [checkpoint_root(spark), "tillroll"] + ([f"run-{run}"] if run else [])
    path = "/".join([*prefix, *parts])
    if fresh:
        path = f"{path}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    Used where an operator reads an intermediate table several times (for
    quantiles, ranks and scalars): the table is computed once, and a lost
    executor does not force the work before it to be redone.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read from there.

    Like ``materialize``, but compressed, and later readers take only the
    columns that they use.
    """
    path = work_path(df.sparkSession, name, fresh=True) + "/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, *keys: str, source: DataFrame, rows: int = 500_000) -> DataFrame:
    """``df`` dealt by ``keys`` into parts of about ``rows`` rows of the table it comes
    from, ``source``, so that a task's share doesn't grow with the table.  Smaller
    tables are left to the planner."""
    parts = -(-source.count() // rows)
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(parts, least), *keys) if parts > 1 else df


def if_small(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """``df``, marked for broadcasting if it has at most ``rows`` rows; beyond
    that the planner chooses the join."""
    return F.broadcast(df) if df.count() <= rows else df
