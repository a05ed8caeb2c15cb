"""Model jobs: split properties, k-means laws, churn accuracy, regression on
an exact linear target, approximate KPIs and quartile edges."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import customers, sales
from tillroll.sources import tables


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return tables.invoice_lines(spark, small_dir)


@pytest.fixture(scope="module")
def rfm(lines):
    return customers.rfm_metrics(lines).persist()


def test_approx_kpis_within_five_percent(lines):
    exact = sales.kpis(lines).first()
    approx = sales.approx_kpis(lines).first()
    assert approx.total_sales == exact.total_sales
    assert abs(approx.approx_orders - exact.total_orders) <= 0.05 * exact.total_orders
    assert abs(approx.approx_customers - exact.total_customers) <= 0.05 * exact.total_customers


def test_approx_rfm_edges_are_near_exact_positions(rfm):
    edges = {r.measure: r for r in customers.approx_rfm_edges(rfm).collect()}
    filled = rfm.select(
        F.coalesce("recency", F.lit(rfm.select(F.max("recency")).first()[0])).cast("double").alias("recency"),
        F.col("monetary").cast("double").alias("monetary"),
    ).toPandas()
    n = len(filled)
    for measure in ("recency", "monetary"):
        values = np.sort(filled[measure].to_numpy())
        e = edges[measure]
        assert e.q25 <= e.q50 <= e.q75
        for q, v in ((0.25, e.q25), (0.5, e.q50), (0.75, e.q75)):
            positions = np.nonzero(values == v)[0]
            assert len(positions) > 0
            target = q * (n - 1)
            assert np.min(np.abs(positions - target)) <= 0.01 * n + 1
