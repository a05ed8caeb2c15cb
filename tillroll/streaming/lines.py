"""Streaming monthly revenue, KPIs and RFM values over arriving invoice lines.

Lines arrive as Parquet files in a landing folder, processed in arrival
order; late lines count whenever they come.  A micro-batch takes as many files
as fit its size, so a backlog of many small files needs few batches, each with
its own cost for state and tables.

* Monthly revenue is a streaming aggregation keyed by month; the state store
  keeps the running sums and each trigger rewrites the small month table.
* KPIs and RFM values share one ledger: a streaming aggregation keyed by
  (invoice, customer) holding revenue, line count and latest time.  Distinct
  counts are then plain counts of ledger keys, exact across all batches.
  After each batch the customers it touched are recomputed from the ledger
  and upserted into the customer table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import line_revenue, month_text, whole_days_between
from tillroll.sources.tables import INVOICE_LINES_SCHEMA
from tillroll.streaming.tables import latest, read_epochs, read_newest, write_epoch

LEDGER_SCHEMA = "invoice string, customer_id bigint, revenue decimal(38,3), lines bigint, last_ts timestamp_ntz"
CUSTOMER_SCHEMA = "customer_id bigint, last_ts timestamp_ntz, frequency bigint, monetary decimal(38,3)"


def line_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", batch_bytes: int = 1 << 30) -> DataFrame:
    """Invoice lines arriving as Parquet files in ``folder``, in micro-batches of about
    ``batch_bytes``, one file at least."""
    return (
        spark.readStream.schema(INVOICE_LINES_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def _run(query_builder, checkpoint: str, once: bool) -> None:
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()


# Monthly revenue ---------------------------------------------------------

def run_monthly_revenue(stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> None:
    """Maintain monthly revenue at ``table``: every trigger writes the full
    month table (complete mode; one row per month) into its epoch folder."""
    agg = stream.groupBy(month_text("invoice_ts").alias("ds")).agg(
        F.sum(line_revenue(stream)).cast("decimal(38,3)").alias("y")
    )

    def sink(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, table, epoch_id)

    _run(agg.writeStream.outputMode("complete").foreachBatch(sink), checkpoint, once)


def read_monthly_revenue(spark: SparkSession, table: str) -> DataFrame:
    """The month table of the newest epoch."""
    return read_newest(spark, table, "ds string, y decimal(38,3)").orderBy(F.asc_nulls_last("ds"))


# Invoice ledger: KPIs and RFM -----------------------------------------------

def run_invoice_ledger(
    stream: DataFrame, ledger: str, checkpoint: str, customers: str | None = None, once: bool = True
) -> None:
    """Maintain the (invoice, customer) ledger and, optionally, the upserted
    per-customer table."""
    agg = stream.groupBy("invoice", "customer_id").agg(
        F.sum(line_revenue(stream)).cast("decimal(38,3)").alias("revenue"),
        F.count("*").alias("lines"),
        F.max("invoice_ts").alias("last_ts"),
    )
    spark = stream.sparkSession

    def sink(batch: DataFrame, epoch_id: int) -> None:
        written = write_epoch(batch, ledger, epoch_id, keys=["invoice", "customer_id"])
        if customers is None:
            return
        touched = written.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
        current = latest(read_epochs(spark, ledger, LEDGER_SCHEMA, up_to=epoch_id), ["invoice", "customer_id"])
        rows = (
            current.join(touched, "customer_id", "left_semi")
            .groupBy("customer_id")
            .agg(
                F.max("last_ts").alias("last_ts"),
                F.count("*").alias("frequency"),
                F.sum("revenue").cast("decimal(38,3)").alias("monetary"),
            )
        )
        write_epoch(rows, customers, epoch_id, keys=["customer_id"])

    _run(agg.writeStream.outputMode("update").foreachBatch(sink), checkpoint, once)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    return latest(read_epochs(spark, ledger, LEDGER_SCHEMA), ["invoice", "customer_id"])


def kpis_from_ledger(ledger: DataFrame) -> DataFrame:
    """KPIs of everything consumed so far."""
    agg = ledger.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,3)").alias("total_sales"),
        F.count_distinct("invoice").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
    )
    return agg.select(
        "total_sales",
        "total_orders",
        "total_customers",
        F.when(F.col("total_orders") > 0, F.col("total_sales").cast("double") / F.col("total_orders"))
        .otherwise(F.lit(0.0))
        .alias("aov"),
    )


def rfm_from_tables(spark: SparkSession, ledger: str, customers: str) -> DataFrame:
    """RFM values from the upserted customer table; the anchor is the latest
    time in the whole ledger (customers or not) plus one day."""
    anchor = read_ledger(spark, ledger).select(F.max("last_ts") + F.expr("INTERVAL 1 DAY")).scalar()
    rows = latest(read_epochs(spark, customers, CUSTOMER_SCHEMA), ["customer_id"])
    return rows.select(
        "customer_id",
        whole_days_between(F.col("last_ts"), anchor).alias("recency"),
        "frequency",
        "monetary",
    )
