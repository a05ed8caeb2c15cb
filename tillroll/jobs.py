"""Named jobs: each takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns its result DataFrame (lazily where the job
allows; jobs that write tables or train models run when called).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import (
    baskets,
    bridge,
    categories,
    cohorts,
    cube,
    customer_value,
    customers,
    evaluation,
    forecast,
    ledger,
    linear,
    margins,
    migration,
    models,
    planning,
    prepare,
    recommend,
    reorder,
    report,
    sales,
    series,
)
from tillroll.plans import customer_models, dashboard, forecasting, yearly_report
from tillroll.plans.common import write_tables
from tillroll.session import materialize, stored, work_path
from tillroll.sources import export, sheets, tables, uploads
from tillroll.streaming import lines as stream_lines
from tillroll.streaming import uploads as stream_uploads


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.invoice_lines(spark, data_dir)


def _rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_metrics(_lines(spark, data_dir))


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_scores(_rfm(spark, data_dir))


# Sales -------------------------------------------------------------------

def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.kpis(_lines(spark, data_dir))


def approx_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.approx_kpis(_lines(spark, data_dir))


def avg_margin_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.avg_margin_pct(_lines(spark, data_dir))


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_metrics(_lines(spark, data_dir))


def product_canonical_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_canonical_metrics(_lines(spark, data_dir))


def product_return_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_return_matches(_lines(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_return_rates(_lines(spark, data_dir))


def country_canonical_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.country_canonical_revenue(_lines(spark, data_dir))


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.country_revenue(_lines(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_products(_lines(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_countries(_lines(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of the revenue page for every setting of its three filters."""
    return cube.revenue_cube(_lines(spark, data_dir))


def customer_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes margins per product and customer, per product, and overall, and
    returns the first of these tables."""
    out_dir = work_path(spark, "margins")
    table = f"{out_dir}/customer_margin"
    margins.customer_margin(_lines(spark, data_dir), tables.cost_prices(spark, data_dir)).write.mode("overwrite").parquet(table)
    written = spark.read.parquet(table)
    write_tables(
        spark,
        {"product_margin": margins.margin_totals(written, ["stock_code"]), "overall_margin": margins.margin_totals(written, [])},
        out_dir,
    )
    return written


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes why revenue changed between two years per country and product, per country,
    per product and overall, and returns the first of these tables."""
    out_dir = work_path(spark, "bridge")
    table = f"{out_dir}/revenue_bridge"
    bridge.revenue_bridge(_lines(spark, data_dir)).write.mode("overwrite").parquet(table)
    written = spark.read.parquet(table)
    totals = {"country_bridge": ["country"], "product_bridge": ["stock_code"], "overall_bridge": []}
    write_tables(spark, {name: bridge.bridge_totals(written, keys) for name, keys in totals.items()}, out_dir)
    return written


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products are bought together, for cross-selling and bundles."""
    return baskets.basket_rules(_lines(spark, data_dir))


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorts products into categories by their descriptions.  Also writes the centres, for
    sorting in new products, and revenue per month, category and country."""
    lines = _lines(spark, data_dir)
    found, centres = categories.product_categories(lines)
    out_dir = work_path(spark, "categories")
    table = f"{out_dir}/product_categories"
    found.write.mode("overwrite").parquet(table)
    written = spark.read.parquet(table)
    write_tables(spark, {"centres": centres, "category_revenue": categories.category_revenue(lines, written)}, out_dir)
    return written


# Series ------------------------------------------------------------------

def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.monthly_revenue(_lines(spark, data_dir))


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.monthly_series(_lines(spark, data_dir))


def monthly_series_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.monthly_series(_lines(spark, data_dir), ["country"])


def product_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.product_monthly_series(_lines(spark, data_dir))


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.series_stats(_lines(spark, data_dir))


def series_stats_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.series_stats_by_country(_lines(spark, data_dir))


def naive_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.naive_fit(_lines(spark, data_dir))


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.naive_forecast(_lines(spark, data_dir))


def naive_forecast_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.naive_forecast(_lines(spark, data_dir), ["country"])


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.seasonal_decompose(series.monthly_series(_lines(spark, data_dir)))


def seasonal_decompose_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    dense = series.monthly_series(_lines(spark, data_dir), ["country"])
    return series.seasonal_decompose(dense, ["country"])


# Customers ---------------------------------------------------------------

def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rfm(spark, data_dir)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir)


def rfm_scores_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_scores(_rfm(spark, data_dir), on_degenerate="error")


def rfm_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_code_counts(_scores(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_segments(_scores(spark, data_dir))


def rfm_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_segment_counts(customers.rfm_segments(_scores(spark, data_dir)))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_customers(_scores(spark, data_dir))


def pareto_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.pareto_customers(_rfm(spark, data_dir))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the profiles, exports them as a CSV folder with a header under
    the work folder, and returns the written profile table."""
    lines = _lines(spark, data_dir)
    profile = customers.customer_profile(lines, customers.rfm_scores(customers.rfm_metrics(lines)))
    table_path = work_path(spark, "customer_profile", "table")
    profile.write.mode("overwrite").parquet(table_path)
    written = spark.read.parquet(table_path)
    export.write_csv(written, work_path(spark, "customer_profile", "export"))
    return written


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every customer's scores and segment at each month's end, and returns how
    many customers moved between segments each month and what they spent."""
    table = work_path(spark, "segments_by_month") + "/table"
    migration.segments_by_month(_lines(spark, data_dir)).write.mode("overwrite").parquet(table)
    return migration.segment_migration(spark.read.parquet(table))


def approx_rfm_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.approx_rfm_edges(_rfm(spark, data_dir))


# Cohorts -----------------------------------------------------------------

def line_cohort_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.line_cohort_month(_lines(spark, data_dir))


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_counts(_lines(spark, data_dir))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_matrix(_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(_lines(spark, data_dir))


def cohort_retention_first_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention_first_month(_lines(spark, data_dir))


# Preparation and ingest ---------------------------------------------------

def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.calendar_parts(_lines(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.clean_transactions(_lines(spark, data_dir))


def numeric_complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.numeric_complete_cases(_lines(spark, data_dir))


def ingest_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the typed lines and the quarantine, then reads the lines back."""
    lines_path = work_path(spark, "sheet_ingest", "lines")
    rejects_path = work_path(spark, "sheet_ingest", "rejects")
    sheets.write_sheet_ingest(tables.sheet_rows(spark, data_dir), lines_path, rejects_path)
    return spark.read.parquet(lines_path).select("row_no", "sheet", *sheets.TYPED_LINE_COLUMNS)


def sheet_row_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.sheet_row_rejects(tables.sheet_rows(spark, data_dir))


def ingest_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brings the upload lines table and quarantine up to date, then reads the lines."""
    table = work_path(spark, "uploads")
    uploads.write_upload_lines(tables.upload_files(spark, data_dir), table)
    return uploads.read_upload_lines(spark, table)


def upload_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.upload_file_checks(tables.upload_files(spark, data_dir))


def sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrites the ledger of loaded lines, yearly sheets and uploads, and reads it
    back.  A rerun gives the same table."""
    merged = ledger.sales_ledger(
        {
            "in_loaded": _lines(spark, data_dir),
            "in_sheets": sheets.ingest_sheet_rows(tables.sheet_rows(spark, data_dir)),
            "in_uploads": uploads.ingest_csv_uploads(tables.upload_files(spark, data_dir)),
        }
    )
    path = work_path(spark, "sales_ledger", "lines")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Forecast scoring, reports and exports -------------------------------------

def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.uploaded_forecast_errors(tables.forecast_uploads(spark, data_dir))


def forecast_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.forecast_tracking(tables.forecast_uploads(spark, data_dir), _lines(spark, data_dir))


def naive_backtest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.naive_backtest_errors(_lines(spark, data_dir))


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    # Pareto shares and segments both read the customer table.
    rfm = materialize(customers.rfm_metrics(lines))
    segments = customers.rfm_segments(customers.rfm_scores(rfm))
    return report.summary_report(lines, rfm, segments)


def yearly_sheets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report on the two yearly sheets, with its tables written beside it."""
    return yearly_report.yearly_sheets_report(tables.sheet_rows(spark, data_dir), work_path(spark, "yearly_sheets"))


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes monthly sales, product metrics and RFM scores as CSV folders."""
    lines = _lines(spark, data_dir)
    out_dir = work_path(spark, "exports")
    return export.export_reports(
        {
            "monthly_sales": series.monthly_revenue(lines),
            "product_metrics": sales.product_metrics(lines),
            "rfm": customers.rfm_scores(customers.rfm_metrics(lines)),
        },
        out_dir,
    )


# Models --------------------------------------------------------------------

def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.holdout_split(_rfm(spark, data_dir))


def standardized_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.standardized_rfm(_rfm(spark, data_dir))


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.churn_labels(_rfm(spark, data_dir))


def churn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains, saves the model under the work folder and returns its metrics."""
    metrics, _ = models.churn_classifier(_rfm(spark, data_dir), work_path(spark, "models", "churn"))
    return metrics


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters customers; saves the model and its centres under the work folder."""
    rfm = _rfm(spark, data_dir)
    assigned, centres, _ = models.cluster_customers(
        models.standardized_rfm(rfm), rfm, model_path=work_path(spark, "models", "clusters")
    )
    centres.write.mode("overwrite").parquet(work_path(spark, "models", "cluster_centres"))
    return assigned


def revenue_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics, _ = models.revenue_regression(_lines(spark, data_dir), work_path(spark, "models", "revenue"))
    return metrics


def profit_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit of customers' lines by least squares on their other numbers: saves the
    model and its errors, and returns the test rows with their predictions."""
    lines = _lines(spark, data_dir).where(F.col("customer_id").isNotNull())
    costed = margins.with_unit_cost(lines, tables.cost_prices(spark, data_dir)).where(F.col("unit_cost").isNotNull())
    rows = costed.select(
        *lines.columns,
        "unit_cost",
        (F.col("quantity") * F.col("price")).cast("decimal(33,3)").alias("revenue"),
        (F.col("quantity") * (F.col("price") - F.col("unit_cost"))).cast("decimal(38,3)").alias("profit"),
    )
    features = ["quantity", "price", "customer_id", "unit_cost", "revenue"]
    scored, fitted = linear.holdout_regression(rows, "profit", features, keys=lines.columns)
    fitted.save(spark, work_path(spark, "models", "profit"))
    result = stored(scored.select(*features, "profit", "predicted"), "profit_regression")
    linear.regression_errors(result, "profit").write.mode("overwrite").parquet(work_path(spark, "models", "profit_errors"))
    return result


def reorder_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each customer orders again within 90 days: saves the model and its
    accuracy on the test customers."""
    scored, fitted = reorder.reorder_prediction(_lines(spark, data_dir))
    fitted.save(spark, work_path(spark, "models", "reorder"))
    reorder.reorder_accuracy(scored).write.mode("overwrite").parquet(work_path(spark, "models", "reorder_accuracy"))
    return scored


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer will buy in the next six months: saves the fitted parameters."""
    forecasts, fitted = customer_value.customer_value_forecast(_lines(spark, data_dir))
    fitted.save(spark, work_path(spark, "models", "customer_value"))
    return forecasts


# Recommendation ------------------------------------------------------------

def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.interaction_matrix(_lines(spark, data_dir))


def customer_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.customer_similarity(recommend.interaction_matrix(_lines(spark, data_dir)))


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.similar_customers(recommend.interaction_matrix(_lines(spark, data_dir)))


def similar_customers_lookup(
    spark: SparkSession, data_dir: str, customer_ids: Iterable[int] = (14000, 15000, 15001, 15010, 99)
) -> DataFrame:
    """The five most similar customers of those asked for."""
    return recommend.similar_customers_lookup(recommend.interaction_matrix(_lines(spark, data_dir)), customer_ids)


def approx_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.approx_similar_customers(recommend.interaction_matrix(_lines(spark, data_dir)))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return recommend.product_recommendations(lines, recommend.similar_customers(recommend.interaction_matrix(lines)))


# Model forecasts -------------------------------------------------------------

def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.arima_forecast(series.monthly_series(_lines(spark, data_dir)))


def arima_forecast_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    dense = series.monthly_series(_lines(spark, data_dir), ["country"])
    return forecast.arima_forecast(dense, ["country"])


def trend_seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: all lines ('ALL') and every country."""
    lines = _lines(spark, data_dir)
    overall = series.monthly_series(lines).select(F.lit("ALL").alias("series"), "ds", "y")
    countries = series.monthly_series(lines, ["country"]).select(F.col("country").alias("series"), "ds", "y")
    return forecast.trend_seasonal_forecast(overall.unionByName(countries), ["series"])


def planning_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes six-month forecasts for the total, every country and every product, which
    add up, and reads them back."""
    table = work_path(spark, "planning_forecast") + "/table"
    planning.planning_forecast(_lines(spark, data_dir)).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


# Streaming -------------------------------------------------------------------

def _stream_paths(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    key = hashlib.sha1(source.encode()).hexdigest()[:12]
    return work_path(spark, "streams", name, key, "table"), work_path(spark, "streams", name, key, "checkpoint")


def _arriving(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern of a table's files, for a table that is one file
    as well as for a folder of parts."""
    path = spark._jvm.org.apache.hadoop.fs.Path(tables.table_path(data_dir, name))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    return (path.toString(), "*.parquet") if status.isDirectory() else (data_dir, path.getName())


def streaming_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumes the invoice-line table as a stream, then reads the month table."""
    table, checkpoint = _stream_paths(spark, "monthly_revenue", data_dir)
    stream_lines.run_monthly_revenue(stream_lines.line_stream(spark, *_arriving(spark, data_dir, "invoice_lines")), table, checkpoint)
    return stream_lines.read_monthly_revenue(spark, table)


def streaming_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _stream_paths(spark, "kpis", data_dir)
    stream_lines.run_invoice_ledger(stream_lines.line_stream(spark, *_arriving(spark, data_dir, "invoice_lines")), table, checkpoint)
    return stream_lines.kpis_from_ledger(stream_lines.read_ledger(spark, table))


def streaming_rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _stream_paths(spark, "rfm", data_dir)
    ledger, customers_table = f"{table}/ledger", f"{table}/customers"
    stream_lines.run_invoice_ledger(
        stream_lines.line_stream(spark, *_arriving(spark, data_dir, "invoice_lines")), ledger, checkpoint, customers_table
    )
    return stream_lines.rfm_from_tables(spark, ledger, customers_table)


def streaming_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _stream_paths(spark, "upload_ingest", data_dir)
    stream_uploads.run_upload_ingest(stream_uploads.upload_stream(spark, *_arriving(spark, data_dir, "upload_files")), table, checkpoint)
    return stream_uploads.read_upload_lines(spark, table)


# Whole jobs ------------------------------------------------------------------

def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_refresh(_lines(spark, data_dir), work_path(spark, "dashboard"))


def customer_models_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_models.customer_models_refresh(_lines(spark, data_dir), work_path(spark, "customer_models"))


def forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.forecast_refresh(_lines(spark, data_dir), work_path(spark, "forecasting"))
