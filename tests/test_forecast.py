"""Per-series fits: the ARMA(1,1) likelihood and forecast against a
brute-force Gaussian computation, recovery of planted parameters, and the
Spark wrappers on short, constant and regular series."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from tillroll.operators import forecast


def _acov(phi, theta, n):
    g = np.zeros(n)
    g[0] = (1 + 2 * phi * theta + theta**2) / (1 - phi**2)
    if n > 1:
        g[1] = (phi + theta) * (1 + phi * theta) / (1 - phi**2)
    for h in range(2, n):
        g[h] = phi * g[h - 1]
    return g


def _brute(w, phi, theta):
    n = len(w)
    g = _acov(phi, theta, n + 1)
    cov = np.array([[g[abs(i - j)] for j in range(n)] for i in range(n)])
    inv = np.linalg.inv(cov)
    sigma2 = float(w @ inv @ w) / n
    _, logdet = np.linalg.slogdet(cov)
    ll = -0.5 * (n * math.log(2 * math.pi * sigma2) + n + logdet)
    nxt = float(g[1:][::-1] @ inv @ w)
    return ll, nxt


def _simulate(n, phi, theta, seed=7):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n + 100)
    w = np.zeros(n + 100)
    for t in range(1, n + 100):
        w[t] = phi * w[t - 1] + e[t] + theta * e[t - 1]
    return w[100:]


@pytest.mark.parametrize("phi,theta", [(0.6, 0.3), (-0.4, 0.7), (0.9, -0.5), (0.0, 0.0)])
def test_loglik_and_forecast_equal_brute_force(phi, theta):
    w = _simulate(40, 0.5, 0.2)
    ll, nxt = forecast.arma11_loglik(w, np.array([phi]), np.array([theta]))
    b_ll, b_nxt = _brute(w, phi, theta)
    assert ll[0] == pytest.approx(b_ll, rel=1e-9)
    assert nxt[0] == pytest.approx(b_nxt, rel=1e-8, abs=1e-10)


def test_planted_parameters_are_recovered():
    w = _simulate(600, 0.6, 0.3)
    phi, theta = forecast.fit_arma11(w)
    assert abs(phi - 0.6) < 0.1 and abs(theta - 0.3) < 0.1


def test_short_and_constant_series():
    assert np.all(np.isnan(forecast.arima111_forecast(np.array([1.0, 2.0, 3.0]))))
    assert np.allclose(forecast.arima111_forecast(np.full(10, 7.5)), 7.5)


def _frame(spark, key, values, start=dt.date(2020, 1, 31)):
    ds = [d.date() for d in pd.date_range(start, periods=len(values), freq="ME")]
    return spark.createDataFrame([(key, d, float(v)) for d, v in zip(ds, values)], "k string, ds date, y double")


def test_arima_job_per_key(spark):
    trend = np.arange(48) * 3.0 + 10 * np.sin(np.arange(48) * 2 * math.pi / 12)
    df = _frame(spark, "trend", trend).unionByName(_frame(spark, "short", [1.0, 2.0])).unionByName(
        _frame(spark, "flat", [5.0] * 12)
    )
    out = forecast.arima_forecast(df, ["k"]).toPandas()
    assert len(out) == 18
    assert out[out.k == "short"].yhat.isna().all()
    assert np.allclose(out[out.k == "flat"].yhat, 5.0)
    first = out[out.k == "trend"].sort_values("ds").ds.iloc[0]
    assert first == dt.date(2024, 1, 31)


def test_trend_seasonal_recovers_pattern(spark):
    n = 48
    season = 10 * np.sin(np.arange(n) * 2 * math.pi / 12)
    df = _frame(spark, "s", 100 + 2.0 * np.arange(n) + season)
    out = forecast.trend_seasonal_forecast(df, ["k"]).toPandas().sort_values("ds")
    assert len(out) == n + 6
    hist = out.iloc[:n]
    assert np.max(np.abs(hist.yhat.to_numpy() - (100 + 2.0 * np.arange(n) + season))) < 3.0
    assert (out.yhat_lower <= out.yhat).all() and (out.yhat <= out.yhat_upper).all()


def test_trend_bounds_hold_most_later_months():
    # Made-up series: a trend that turns, seasons and noise.
    rng = np.random.default_rng(3)
    ds, at = pd.Series(pd.date_range("2020-01-31", periods=42, freq="ME")), np.arange(42)
    inside = []
    for _ in range(100):
        trend = 100 + rng.normal(0, 1) * at + rng.normal(0, 1) * np.maximum(at - 15, 0)
        y = trend + 10 * np.sin(at * 2 * math.pi / 12) + rng.normal(0, 8, 42)
        out = forecast.trend_seasonal_fit(ds[:36], y[:36]).iloc[36:]
        inside += ((out.yhat_lower <= y[36:]) & (y[36:] <= out.yhat_upper)).tolist()
    assert 0.7 <= np.mean(inside) <= 0.9


def test_trend_fit_of_flat_empty_and_short_series():
    ds = pd.Series(pd.date_range("2020-01-31", periods=24, freq="ME"))
    for n, value in ((24, 5.0), (24, 0.0), (3, 7.0), (3, -7.0)):
        out = forecast.trend_seasonal_fit(ds[:n], np.full(n, value))
        assert len(out) == n + 6 and np.isfinite(out[["yhat", "yhat_lower", "yhat_upper"]].to_numpy()).all()
        assert np.allclose(out.yhat, value, atol=0.05 * abs(value) + 1e-6)
