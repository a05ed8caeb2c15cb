"""The management summary report's data as (section, metric, value) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import customers, sales


def summary_report(lines: DataFrame, rfm: DataFrame, segments: DataFrame) -> DataFrame:
    """Twelve rows: four KPIs, three Pareto figures, five segment sizes.

    Each part is a one-row aggregate; ``unpivot`` turns the columns into
    rows, so the report is a union of three tiny tables.
    """
    k = sales.kpis(lines).select(
        F.col("total_sales").cast("double").alias("total_sales"),
        F.col("total_orders").cast("double").alias("total_orders"),
        F.col("total_customers").cast("double").alias("total_customers"),
        F.col("aov").cast("double").alias("aov"),
    )
    kpi_rows = k.unpivot([], ["total_sales", "total_orders", "total_customers", "aov"], "metric", "value")
    pareto = customers.pareto_customers(rfm)
    p = pareto.agg(
        F.count(F.when(F.col("is_top"), 1)).alias("top"),
        F.count("*").alias("n"),
        F.sum(F.when(F.col("is_top"), F.col("monetary"))).alias("top_money"),
        F.sum("monetary").alias("total"),
    ).select(
        F.col("top").cast("double").alias("top_customers"),
        F.when(F.col("n") > 0, F.col("top") / F.col("n")).otherwise(F.lit(0.0)).cast("double").alias(
            "top_customer_share"
        ),
        F.when(F.col("total") > 0, F.coalesce(F.col("top_money"), F.lit(0)).cast("double") / F.col("total").cast("double"))
        .cast("double")
        .alias("top_revenue_share"),
    )
    pareto_rows = p.unpivot([], ["top_customers", "top_customer_share", "top_revenue_share"], "metric", "value")
    seg = customers.rfm_segment_counts(segments).select(
        F.col("segment").alias("metric"), F.col("customers").cast("double").alias("value")
    )
    return (
        kpi_rows.select(F.lit("kpi").alias("section"), "metric", "value")
        .unionByName(pareto_rows.select(F.lit("pareto").alias("section"), "metric", "value"))
        .unionByName(seg.select(F.lit("segment").alias("section"), "metric", "value"))
    )


# Reference SQL (DuckDB dialect) over a view named ``invoice_lines``.

SUMMARY_REPORT_SQL = f"""
WITH k AS ({sales.KPIS_SQL}),
     p AS ({customers.PARETO_CUSTOMERS_SQL}),
     pa AS (SELECT count(*) FILTER (WHERE is_top) AS top, count(*) AS n,
                   sum(monetary) FILTER (WHERE is_top) AS top_money, sum(monetary) AS total FROM p),
     s AS ({customers.RFM_SEGMENT_COUNTS_SQL})
SELECT 'kpi' AS section, 'total_sales' AS metric, CAST(total_sales AS DOUBLE) AS value FROM k
UNION ALL SELECT 'kpi', 'total_orders', CAST(total_orders AS DOUBLE) FROM k
UNION ALL SELECT 'kpi', 'total_customers', CAST(total_customers AS DOUBLE) FROM k
UNION ALL SELECT 'kpi', 'aov', CAST(aov AS DOUBLE) FROM k
UNION ALL SELECT 'pareto', 'top_customers', CAST(top AS DOUBLE) FROM pa
UNION ALL SELECT 'pareto', 'top_customer_share', CASE WHEN n > 0 THEN top / n ELSE 0.0 END FROM pa
UNION ALL SELECT 'pareto', 'top_revenue_share',
                 CASE WHEN total > 0 THEN CAST(coalesce(top_money, 0) AS DOUBLE) / CAST(total AS DOUBLE) END FROM pa
UNION ALL SELECT 'segment', segment, CAST(customers AS DOUBLE) FROM s
"""
