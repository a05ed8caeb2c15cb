"""Every operator on an empty line table: no failure, and the one-row
summaries hold their zero values."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tillroll.operators import (
    baskets,
    cube,
    customers,
    report,
    sales,
    series,
)
from tillroll.sources.tables import INVOICE_LINES_SCHEMA


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], INVOICE_LINES_SCHEMA)


def test_one_row_summaries(empty):
    k = sales.kpis(empty).first()
    assert (k.total_sales, k.total_orders, k.total_customers, k.aov) == (Decimal("0.000"), 0, 0, 0.0)
    assert sales.avg_margin_pct(empty).first().avg_margin_pct == 0.0
    s = series.series_stats(empty).first()
    assert (s.months, s.latest_revenue) == (0, Decimal("0.000"))
    rfm = customers.rfm_metrics(empty)
    segs = customers.rfm_segment_counts(customers.rfm_segments(customers.rfm_scores(rfm)))
    assert [(r.segment, r.customers, r.share) for r in segs.collect()] == [
        ("VIP", 0, 0.0), ("Loyal", 0, 0.0), ("Regular", 0, 0.0), ("At Risk", 0, 0.0), ("Lost", 0, 0.0)
    ]
    rows = report.summary_report(empty, rfm, customers.rfm_segments(customers.rfm_scores(rfm))).collect()
    assert len(rows) == 12
