"""Continuous ingest of uploaded CSV files.

Each micro-batch parses the newest upload of every file name it contains
and writes those lines, plus the (file name, file id, upload time) of every
upload it saw, into its epoch folder.  The current lines table is the lines
of each name's newest known upload, resolved when read, so uploads arriving
out of order, replaced files and files that lost their required columns all
resolve to the newest upload of the name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources import uploads
from tillroll.sources.tables import UPLOAD_FILES_SCHEMA
from tillroll.streaming.tables import read_epochs, write_epoch

VERSIONS_SCHEMA = "file_name string, file_id bigint, uploaded_at timestamp_ntz"


def upload_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", batch_bytes: int = 1 << 28) -> DataFrame:
    """Uploads arriving as Parquet files (one row per upload) in ``folder``, in
    micro-batches of about ``batch_bytes``, one file at least."""
    return (
        spark.readStream.schema(UPLOAD_FILES_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def run_upload_ingest(stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> None:
    """Keep ``table`` (``lines`` and ``versions`` sub-tables) up to date."""

    def sink(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.select("file_name", "file_id", "uploaded_at"), f"{table}/versions", epoch_id)
        write_epoch(uploads.ingest_csv_uploads(batch), f"{table}/lines", epoch_id)

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()


def read_upload_lines(spark: SparkSession, table: str) -> DataFrame:
    """Lines of the newest upload of every file name seen so far."""
    versions = read_epochs(spark, f"{table}/versions", VERSIONS_SCHEMA)
    current = versions.groupBy("file_name").agg(
        F.max_by("file_id", F.struct("uploaded_at", "file_id")).alias("file_id")
    )
    lines = read_epochs(spark, f"{table}/lines", uploads.UPLOAD_LINES_SCHEMA).drop("epoch")
    # An upload delivered again in a later batch is written again with the
    # same content; one copy of each line of the current upload is kept.
    current_lines = lines.join(current, ["file_name", "file_id"], "left_semi")
    first = Window.partitionBy("file_name", "line_no").orderBy("file_id")
    return (
        current_lines.withColumn("_copy", F.row_number().over(first))
        .where(F.col("_copy") == 1)
        .select(*uploads.UPLOAD_LINE_COLUMNS)
    )
