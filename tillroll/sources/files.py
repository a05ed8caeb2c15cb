"""Invoice lines from CSV files in storage.

``spark.read.csv`` splits the files across tasks (quoted fields may span
lines), every column is read as text, and the header names are conformed
to typed invoice-line columns with the same tolerant parsers as the other
ingest paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.prepare import conform_columns


def read_invoice_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed invoice lines from one CSV file or a folder of them (UTF-8,
    header row, standard quoting)."""
    raw = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return conform_columns(raw)
