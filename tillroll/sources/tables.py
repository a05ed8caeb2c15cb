"""Parquet tables of the retail data set.

Tables live in one folder as ``<name>.parquet``.  Reading is lazy: Catalyst
prunes columns and pushes filters into the scan of whatever operators run on
top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INVOICE_LINE_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "price",
    "customer_id",
    "country",
    "loaded_at",
]

INVOICE_LINES_SCHEMA = (
    "invoice string, stock_code string, description string, quantity bigint, "
    "invoice_ts timestamp_ntz, price decimal(12,3), customer_id bigint, country string, "
    "loaded_at timestamp_ntz"
)

SHEET_ROWS_SCHEMA = (
    "sheet string, row_no bigint, invoice string, stock_code string, description string, "
    "quantity string, invoice_date string, price string, customer_id string, country string"
)

UPLOAD_FILES_SCHEMA = "file_id bigint, file_name string, uploaded_at timestamp_ntz, content string"

FORECAST_UPLOADS_SCHEMA = (
    "batch_id bigint, series string, model string, ds date, y double, yhat double, "
    "yhat_lower double, yhat_upper double"
)

COST_PRICES_SCHEMA = "entry_id bigint, stock_code string, month date, unit_cost decimal(12,3)"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it names."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines as loaded, one row per line, repeats included."""
    return read_table(spark, data_dir, "invoice_lines").select(*INVOICE_LINE_COLUMNS)


def sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of the yearly spreadsheet exports, read with an all-text schema."""
    return spark.read.schema(SHEET_ROWS_SCHEMA).parquet(table_path(data_dir, "sheet_rows"))


def upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded CSV files, one row per upload."""
    return spark.read.schema(UPLOAD_FILES_SCHEMA).parquet(table_path(data_dir, "upload_files"))


def forecast_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded monthly forecasts, one row per value."""
    return spark.read.schema(FORECAST_UPLOADS_SCHEMA).parquet(table_path(data_dir, "forecast_uploads"))


def cost_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cost price list, one row per entry of a product's cost in a month."""
    return spark.read.schema(COST_PRICES_SCHEMA).parquet(table_path(data_dir, "cost_prices"))
