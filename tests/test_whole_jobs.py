"""Whole jobs on the odd tables: they finish, write every table they list,
and their key figures agree with the single operators."""

from __future__ import annotations

import tempfile

from tillroll.operators import sales
from tillroll.plans import dashboard, forecasting
from tillroll.sources import tables


def test_dashboard_refresh(spark, odd_dir):
    lines = tables.invoice_lines(spark, odd_dir)
    out = tempfile.mkdtemp(prefix="dashboard-")
    summary = {r.table: r for r in dashboard.dashboard_refresh(lines, out).collect()}
    assert {"kpis", "monthly_revenue", "product_metrics", "rfm_scores", "cohort_retention", "export:rfm"} <= set(summary)
    written = spark.read.parquet(summary["kpis"].path).first()
    assert written.total_sales == sales.kpis(lines).first().total_sales
    assert summary["export:rfm"].rows == summary["rfm_scores"].rows


def test_forecast_refresh(spark, odd_dir):
    lines = tables.invoice_lines(spark, odd_dir)
    out = tempfile.mkdtemp(prefix="forecasting-")
    summary = {r.table: r for r in forecasting.forecast_refresh(lines, out).collect()}
    assert summary["forecasts"].rows > 0 and summary["holdout_errors"].rows > 0
    errors = spark.read.parquet(summary["holdout_errors"].path)
    assert set(r.model for r in errors.select("model").distinct().collect()) == {"arima", "trend_seasonal"}
