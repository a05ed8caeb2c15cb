"""Property tests on random small line tables (made up by Hypothesis):
identities between operators, and RFM scores against a direct pandas
computation of the scoring rules."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tillroll.operators import cohorts, customers, sales, series
from tillroll.sources.tables import INVOICE_LINES_SCHEMA

BASE = dt.datetime(2022, 1, 1)

line = st.tuples(
    st.sampled_from(["1", "2", "3", "C4", "5", "6", "7"]),
    st.sampled_from(["A", "B", "C"]),
    st.sampled_from(["mug", "lamp", None, " "]),
    st.integers(-3, 20),
    st.one_of(st.none(), st.integers(0, 700 * 24).map(lambda h: BASE + dt.timedelta(hours=h))),
    st.sampled_from([Decimal("0.000"), Decimal("1.250"), Decimal("3.000"), Decimal("9.990")]),
    st.one_of(st.none(), st.integers(1, 9)),
    st.sampled_from(["UK", "France", None]),
)
tables = st.lists(line, min_size=1, max_size=40)
# Each example runs several Spark jobs, so examples are few and failing
# cases are reported as found rather than shrunk.
SETTINGS = settings(
    max_examples=8,
    deadline=None,
    phases=[Phase.explicit, Phase.reuse, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


def _df(spark, rows):
    loaded = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(*r, loaded) for r in rows], INVOICE_LINES_SCHEMA)


@SETTINGS
@given(rows=tables)
def test_totals_reconcile(spark, rows):
    lines = _df(spark, rows)
    total = sales.kpis(lines).first().total_sales
    assert sum(r.total_revenue for r in sales.product_metrics(lines).collect()) == total
    assert sum(r.y for r in series.monthly_revenue(lines).collect()) == total
    dated = sum(Decimal(q) * p for _, _, _, q, ts, p, _, _ in rows if ts is not None)
    assert sum((r.y for r in series.monthly_series(lines).collect()), Decimal(0)) == dated
    for r in cohorts.cohort_retention(lines).where("months_since = 0").collect():
        assert r.retention_pct == 100.0


def _linear_quantiles(values, probs):
    return [float(np.quantile(np.asarray(values, dtype=float), p, method="linear")) for p in probs]


def _expected_scores(rows):
    df = pd.DataFrame(rows, columns=["invoice", "stock", "desc", "q", "ts", "p", "cust", "country"])
    anchor = df.ts.dropna().max() + dt.timedelta(days=1) if df.ts.notna().any() else None
    out = {}
    cust = df[df.cust.notna()]
    for c, g in cust.groupby("cust"):
        last = g.ts.dropna().max() if g.ts.notna().any() else None
        rec = None if last is None or anchor is None else math.floor((anchor - last).total_seconds() / 86400)
        out[int(c)] = [rec, g.invoice.nunique(), sum(Decimal(int(q)) * p for q, p in zip(g.q, g.p))]
    if not out:
        return {}
    ids = sorted(out)
    recs = [out[i][0] for i in ids]
    largest = max((r for r in recs if r is not None), default=None)
    filled = [largest if r is None else r for r in recs]
    money = [float(out[i][2]) for i in ids]
    n = len(ids)

    def bins(values):
        # No value at all (no dated line anywhere): no edges, so degenerate.
        if any(v is None for v in values):
            return None
        e = _linear_quantiles(values, [0, 0.25, 0.5, 0.75, 1])
        if len(set(e)) < 5:
            return None
        return [1 + (v > e[1]) + (v > e[2]) + (v > e[3]) for v in values]

    r_bins, m_bins = bins(filled), bins(money)
    order = sorted(ids, key=lambda i: (out[i][1], i))
    rank = {i: k + 1 for k, i in enumerate(order)}
    result = {}
    for j, i in enumerate(ids):
        r_score = 1 if r_bins is None else 5 - r_bins[j]
        m_score = 1 if m_bins is None else m_bins[j]
        f_score = 1 if n == 1 else 1 + sum(4 * (rank[i] - 1) > k * (n - 1) for k in (1, 2, 3))
        result[i] = f"{r_score}{f_score}{m_score}"
    return result


@SETTINGS
@given(rows=tables)
def test_rfm_scores_follow_the_rules(spark, rows):
    lines = _df(spark, rows)
    got = {r.customer_id: r.rfm for r in customers.rfm_scores(customers.rfm_metrics(lines)).collect()}
    assert got == _expected_scores(rows)


@SETTINGS
@given(rows=tables)
def test_pareto_shares_are_cumulative(spark, rows):
    lines = _df(spark, rows)
    ranked = sorted(customers.pareto_customers(customers.rfm_metrics(lines)).collect(), key=lambda r: r.rank)
    assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
    total = sum(r.monetary for r in ranked)
    if ranked and total > 0:
        assert ranked[0].is_top
        assert math.isclose(ranked[-1].cum_share, 1.0, rel_tol=1e-12)
    else:
        assert all(r.cum_share is None and r.is_top is False for r in ranked)


def test_decomposition_adds_up(spark):
    # A made-up four-year series with trend, season and noise.
    n = 48
    rng = np.random.default_rng(3)
    y = 100 + np.arange(n) + 10 * np.sin(np.arange(n) * math.pi / 6) + rng.normal(size=n)
    ds = [d.date() for d in pd.date_range("2020-01-31", periods=n, freq="ME")]
    df = spark.createDataFrame([(d, float(v)) for d, v in zip(ds, y)], "ds date, y double")
    rows = series.seasonal_decompose(df).orderBy("ds").collect()
    assert sum(r.trend is not None for r in rows) == n - 12
    for r in rows:
        if r.trend is not None:
            assert math.isclose(r.trend + r.seasonal + r.resid, r.y, rel_tol=1e-12)
    assert math.isclose(sum(r.seasonal for r in rows[:12]), 0.0, abs_tol=1e-9)


pair = st.tuples(
    st.sampled_from(["a", "b"]),
    st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 1.0, 2.5, -4.0, 10.0])),
    st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 1.0, 3.0, -2.0])),
)


def _expected_errors(rows):
    out = {}
    for key in {k for k, _, _ in rows}:
        use = [(y, f) for k, y, f in rows if k == key and y is not None and f is not None and y == y and f == f]
        if not use:
            out[key] = (0, None, None, None)
            continue
        e = [y - f for y, f in use]
        kept = [(y, f) for y, f in use if not (y == 0 and f == 0)]
        if not kept:
            mape = None
        elif any(y == 0 for y, _ in kept):
            mape = float("inf")
        else:
            mape = 100 * sum(abs((y - f) / y) for y, f in kept) / len(kept)
        out[key] = (len(use), sum(map(abs, e)) / len(e), math.sqrt(sum(x * x for x in e) / len(e)), mape)
    return out


@SETTINGS
@given(rows=st.lists(pair, min_size=1, max_size=12))
def test_forecast_errors_follow_the_rules(spark, rows):
    from tillroll.operators import evaluation

    df = spark.createDataFrame(rows, "k string, y double, yhat double")
    got = {r.k: (r.n_pairs, r.mae, r.rmse, r.mape) for r in evaluation.forecast_errors(df, ["k"]).collect()}
    expected = _expected_errors(rows)
    assert set(got) == set(expected)
    for key, values in expected.items():
        for g, e in zip(got[key], values):
            assert (g is None and e is None) or g == e or math.isclose(g, e, rel_tol=1e-12)
