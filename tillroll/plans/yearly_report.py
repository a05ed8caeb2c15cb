"""The report on the two yearly sheets: load, clean, summarise, with every dropped row
accounted for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import is_blank
from tillroll.operators import customers, prepare, report, sales, series
from tillroll.plans.common import write_tables
from tillroll.session import materialize, stored
from tillroll.sources import sheets

REASONS = ["header", "blank", "no_invoice", "duplicate", "missing", "invalid"]


def judged_sheet_rows(rows: DataFrame) -> DataFrame:
    """Typed sheet rows with the first ``reason`` to drop each, null for rows to keep.

    Of rows equal in all values, whatever their sheet, the one with the smallest number
    stays; they are counted together by an aggregate, so a row pasted a million times
    burdens no task.  Then rows without time, customer, quantity, price or description
    go, and those whose quantity or price isn't positive.
    """
    classified = stored(sheets.classify_sheet_rows(rows), "sheet_rows")
    typed = sheets.typed_lines(classified)
    values = [c for c in sheets.TYPED_LINE_COLUMNS if c not in ("revenue", "invoice_month")]
    first = typed.where(F.col("reason").isNull()).groupBy(*values).agg(F.min("row_no").alias("row_no"))
    first = first.select("row_no", F.lit(True).alias("is_first"))
    needed = ["invoice_ts", "customer_id", "quantity", "price"]
    missing = is_blank("description")
    for c in needed:
        missing |= F.col(c).isNull()
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("is_first").isNull(), "duplicate")
        .when(missing, "missing")
        .when((F.col("quantity") <= 0) | (F.col("price") <= 0), "invalid")
    )
    return typed.join(first, "row_no", "left").select("row_no", "sheet", *sheets.TYPED_LINE_COLUMNS, reason.alias("reason"))


def yearly_sheets_report(rows: DataFrame, out_dir: str) -> DataFrame:
    """Writes the kept lines, the dropped rows with their reason, monthly revenue, top
    products and revenue per country, and the report, which it returns: counts of rows
    read, dropped and kept, then KPIs, Pareto figures and segments of the kept lines.

    Every table replaces that of an earlier run.  Copies of a row number are one row.
    """
    spark = rows.sparkSession
    judged = stored(judged_sheet_rows(rows), "judged_sheet_rows")
    kept = judged.where(F.col("reason").isNull()).drop("reason", "invoice_month")
    write_tables(
        spark,
        {
            "lines": prepare.calendar_parts(kept),
            "dropped_rows": judged.where(F.col("reason").isNotNull()),
        },
        out_dir,
    )
    lines = spark.read.parquet(f"{out_dir}/lines")
    counts = judged.agg(
        F.count("*").alias("read"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REASONS],
        F.count(F.when(F.col("reason").isNull(), 1)).alias("kept"),
    )
    counted = counts.unpivot([], counts.columns, "metric", "value").select(
        F.lit("rows").alias("section"), "metric", F.col("value").cast("double").alias("value")
    )
    rfm = materialize(customers.rfm_metrics(lines))
    summary = report.summary_report(lines, rfm, customers.rfm_segments(customers.rfm_scores(rfm)))
    write_tables(
        spark,
        {
            "monthly_revenue": series.monthly_revenue(lines),
            "top_products": sales.top_products(lines),
            "country_revenue": sales.country_revenue(lines),
            "report": counted.unionByName(summary),
        },
        out_dir,
    )
    return spark.read.parquet(f"{out_dir}/report")


# Reference SQL (DuckDB dialect) over a view named ``sheet_rows``.

YEARLY_SHEETS_REPORT_SQL = f"""
WITH typed_rows AS ({sheets.INGEST_SHEET_ROWS_SQL}),
     rejected AS ({sheets.SHEET_ROW_REJECTS_SQL}),
     placed AS (SELECT *, row_number() OVER (PARTITION BY invoice, stock_code, description, quantity, invoice_ts, price,
                                             customer_id, country ORDER BY row_no) AS place
                FROM typed_rows),
     judged AS (SELECT *, CASE WHEN place > 1 THEN 'duplicate'
                               WHEN invoice_ts IS NULL OR customer_id IS NULL OR quantity IS NULL OR price IS NULL
                                    OR regexp_replace(coalesce(description, ''), '\\s', '', 'g') = '' THEN 'missing'
                               WHEN quantity <= 0 OR price <= 0 THEN 'invalid' ELSE 'kept' END AS reason
                FROM placed),
     invoice_lines AS (SELECT * FROM judged WHERE reason = 'kept'),
     reasons AS (SELECT reason FROM judged UNION ALL SELECT reason FROM rejected),
     summary AS ({report.SUMMARY_REPORT_SQL})
SELECT 'rows' AS section, 'read' AS metric, CAST(count(*) AS DOUBLE) AS value FROM reasons
UNION ALL
SELECT 'rows', m.metric, CAST(count(reasons.reason) AS DOUBLE)
FROM (SELECT unnest(['header', 'blank', 'no_invoice', 'duplicate', 'missing', 'invalid', 'kept']) AS metric) m
LEFT JOIN reasons ON reasons.reason = m.metric GROUP BY m.metric
UNION ALL
SELECT * FROM summary
"""
