"""The management dashboard's refresh: every table behind its pages.

Each table is its own aggregate over a column-pruned scan of the lines:
the lines are not lines, because near the full table would have to be
held (every column but ``loaded_at`` is used somewhere) and a pruned
Parquet scan costs less than caching and re-reading that much.  Each
aggregate shuffles only its own grouping keys after a map-side partial
step.  The three exported reports are read back from the written tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.operators import cohorts, customers, sales, series
from tillroll.plans.common import write_tables
from tillroll.sources import export


def dashboard_refresh(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write every dashboard table under ``out_dir/tables`` and the CSV
    exports under ``out_dir/exports``; return (table, rows, path).

    Base tables come from the lines; rankings and counts are then derived
    from the written base tables, which are small.
    """
    spark = lines.sparkSession
    tables_dir = f"{out_dir}/tables"
    base = write_tables(
        spark,
        {
            "kpis": sales.kpis(lines),
            "avg_margin_pct": sales.avg_margin_pct(lines),
            "monthly_revenue": series.monthly_revenue(lines),
            "series_stats": series.series_stats(lines),
            "naive_forecast": series.naive_forecast(lines),
            "product_metrics": sales.product_metrics(lines),
            "country_revenue": sales.country_revenue(lines),
            "rfm_scores": customers.rfm_scores(customers.rfm_metrics(lines)),
            "cohort_matrix": cohorts.cohort_matrix(lines),
            "cohort_retention": cohorts.cohort_retention(lines),
        },
        tables_dir,
    )
    written = {name: spark.read.parquet(f"{tables_dir}/{name}") for name in ("product_metrics", "country_revenue", "rfm_scores", "monthly_revenue")}
    products, countries, scores = written["product_metrics"], written["country_revenue"], written["rfm_scores"]
    derived = write_tables(
        spark,
        {
            "top_products": sales.top_products_of(products),
            "top_countries": sales.top_countries_of(countries),
            "rfm_code_counts": customers.rfm_code_counts(scores),
            "top_customers": customers.top_customers(scores),
        },
        tables_dir,
    )
    exported = export.export_reports(
        {"monthly_sales": written["monthly_revenue"], "product_metrics": products, "rfm": scores},
        f"{out_dir}/exports",
    )
    exported = exported.selectExpr(
        "concat('export:', report) AS table", "data_rows AS rows", f"'{out_dir}/exports/' || report AS path"
    )
    return base.unionByName(derived).unionByName(exported)
