"""Golden values on the twelve-line table of ``fixtures``."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.fixtures import tiny_lines
from tillroll.operators import cohorts, customers, evaluation, sales, series


@pytest.fixture(scope="module")
def lines(spark):
    return tiny_lines(spark)


def test_kpis(lines):
    row = sales.kpis(lines).first()
    assert row.total_sales == Decimal("422.000")
    assert (row.total_orders, row.total_customers) == (11, 6)
    assert row.aov == pytest.approx(422 / 11)


def test_monthly_revenue_keeps_undated_row_last(lines):
    rows = [(r.ds, r.y) for r in series.monthly_revenue(lines).collect()]
    assert rows == [("2010-01", Decimal("50")), ("2010-02", Decimal("70")), ("2010-04", Decimal("292")), (None, Decimal("10"))]


def test_dense_series_fills_gaps(lines):
    rows = [(r.ds, r.y) for r in series.monthly_series(lines).orderBy("ds").collect()]
    assert rows == [
        (dt.date(2010, 1, 31), Decimal("50")),
        (dt.date(2010, 2, 28), Decimal("70")),
        (dt.date(2010, 3, 31), Decimal("0")),
        (dt.date(2010, 4, 30), Decimal("292")),
    ]


def test_product_metrics(lines):
    got = {r.stock_code: (r.total_revenue, r.quantity_sold, r.num_orders) for r in sales.product_metrics(lines).collect()}
    assert got == {
        "A": (Decimal("75"), 15, 5),
        "B": (Decimal("140"), 7, 4),
        "C": (Decimal("200"), 4, 2),
        "D": (Decimal("7"), 1, 1),
    }


def test_country_revenue(lines):
    assert [(r.country, r.revenue) for r in sales.country_revenue(lines).collect()] == [
        ("UK", Decimal("330")),
        ("Germany", Decimal("50")),
        ("France", Decimal("35")),
    ]


def test_rfm_values_scores_and_segments(lines):
    rfm = customers.rfm_metrics(lines)
    scores = customers.rfm_scores(rfm)
    segs = {r.customer_id: r.segment for r in customers.rfm_segments(scores).collect()}
    got = {r.customer_id: (r.recency, r.frequency, r.monetary, r.rfm) for r in scores.collect()}
    assert got == {
        1: (74, 2, Decimal("60"), "123"),
        2: (101, 2, Decimal("30"), "131"),
        3: (21, 2, Decimal("190"), "344"),
        4: (29, 1, Decimal("50"), "212"),
        5: (10, 1, Decimal("5"), "411"),
        6: (2, 2, Decimal("80"), "444"),
    }
    assert segs == {1: "Lost", 2: "At Risk", 3: "VIP", 4: "At Risk", 5: "Regular", 6: "VIP"}


def test_pareto_flags(lines):
    flagged = {r.customer_id for r in customers.pareto_customers(customers.rfm_metrics(lines)).collect() if r.is_top}
    assert flagged == {3, 6, 1, 4}


def test_cohort_retention_own_size(lines):
    got = {(r.cohort_month.month, r.months_since): r.retention_pct for r in cohorts.cohort_retention(lines).collect()}
    assert [got[(1, k)] for k in range(4)] == [100.0, 50.0, 0.0, 0.0]
    assert [got[(2, k)] for k in range(3)] == [100.0, 0.0, 100.0]
    assert got[(4, 0)] == 100.0


def test_cohort_retention_first_month(lines):
    got = {
        (r.cohort_month.month, r.month.month): r.retention_pct
        for r in cohorts.cohort_retention_first_month(lines).collect()
    }
    assert [got[(1, m)] for m in (1, 2, 4)] == [100.0, 50.0, 0.0]
    assert [got[(2, m)] for m in (1, 2, 4)] == [0.0, float("inf"), float("inf")]
    assert [got[(4, m)] for m in (1, 2, 4)] == [0.0, 0.0, float("inf")]


def test_naive_forecast_and_errors(lines):
    rows = series.naive_forecast(lines).orderBy("ds").collect()
    assert [float(r.yhat) for r in rows] == [50, 50, 70, 292, 292, 292]
    assert [r.ds for r in rows[3:]] == [dt.date(2010, 5, 31), dt.date(2010, 6, 30), dt.date(2010, 7, 31)]
    history = series.naive_forecast(lines).where("y IS NOT NULL").selectExpr("'all' AS k", "y", "yhat")
    err = evaluation.forecast_errors(history, ["k"]).first()
    assert err.n_pairs == 3
    assert err.mae == pytest.approx(80.666667, abs=1e-6)
    assert err.rmse == pytest.approx(128.690844, abs=1e-6)
    assert err.mape == pytest.approx(34.866275, abs=1e-6)


def test_strict_scores_fail_on_missing_recency(spark, lines):
    # Customer 7 has only an undated line, so its recency is null.
    extra = spark.createDataFrame(
        [("2000", "A", "mug", 1, None, Decimal("5.00"), 7, "UK", dt.datetime(2010, 5, 2))], lines.schema
    )
    rfm = customers.rfm_metrics(lines.unionByName(extra))
    with pytest.raises(customers.DegenerateScoresError, match="recency"):
        customers.rfm_scores(rfm, on_degenerate="error")
    lenient = customers.rfm_scores(rfm).where("customer_id = 7").first()
    assert lenient.recency is None and lenient.r_score == 1


def test_strict_scores_fail_on_equal_edges(spark, lines):
    one = lines.where("customer_id = 1")
    with pytest.raises(customers.DegenerateScoresError):
        customers.rfm_scores(customers.rfm_metrics(one), on_degenerate="error")
    assert customers.rfm_scores(customers.rfm_metrics(one)).first().rfm == "111"


def test_return_matched_to_its_sale(lines):
    rows = sales.product_return_matches(lines).collect()
    assert [(r.return_invoice, r.sale_invoice, r.returned, r.days_to_return) for r in rows] == [("C1009", "1008", 1, 3)]
    rates = {r.stock_code: r.return_rate for r in sales.product_return_rates(lines).collect()}
    assert rates["B"] == pytest.approx(1 / 8) and rates["A"] == 0.0
