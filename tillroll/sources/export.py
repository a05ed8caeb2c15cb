"""CSV import and export of report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    # Text keeps the spaces at its ends.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of UTF-8 CSV part files with a header row, fields
    quoted where they hold commas, quotes or line breaks (quotes doubled);
    an earlier export at ``path`` is replaced."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("quoteAll", "false").csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV written by :func:`write_csv` (or any header CSV); without a
    schema every column is text."""
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def export_reports(reports: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each named report as a CSV folder under ``out_dir`` and return
    (report, data_rows) for what was written."""
    spark = next(iter(reports.values())).sparkSession
    counts = []
    for name, df in reports.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_csv(df, path)
        written = read_csv(spark, path, schema=", ".join(f"`{c}` string" for c in df.columns))
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "report string, data_rows bigint")
