"""Per-series model forecasts: ARIMA(1,1,1) and trend plus yearly
seasonality.

Series are built with Spark (dense monthly totals per key), shuffled by key
and fitted one series per group with ``applyInPandas``; each group holds one
series of monthly points, so its size is the number of months, however many
lines the series came from.  A series that cannot be fitted gets null
forecasts instead of failing the job.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_STEPS = 6
_BOUND = 0.9999


# ARIMA(1,1,1) -----------------------------------------------------------

def arma11_loglik(w: np.ndarray, phi: np.ndarray, theta: np.ndarray):
    """Concentrated exact Gaussian log-likelihood of ARMA(1,1) with no
    constant, for arrays of (phi, theta) at once.

    With state (w_t, theta * e_t) the Kalman recursion collapses to a
    scalar prediction ``a`` and its variance ``p``:
    v = w - a, a' = phi a + (phi p + theta) v / p,
    p' = phi^2 p + 2 phi theta + theta^2 + 1 - (phi p + theta)^2 / p,
    starting from the stationary variance.  Returns the log-likelihood and
    the one-step forecast of the next difference.
    """
    n = len(w)
    a = np.zeros_like(phi)
    p = (1.0 + 2.0 * phi * theta + theta * theta) / (1.0 - phi * phi)
    sum_log_f = np.zeros_like(phi)
    sum_v2_f = np.zeros_like(phi)
    for t in range(n):
        v = w[t] - a
        sum_log_f += np.log(p)
        sum_v2_f += v * v / p
        gain = (phi * p + theta) / p
        a = phi * a + gain * v
        p = phi * phi * p + 2.0 * phi * theta + theta * theta + 1.0 - (phi * p + theta) ** 2 / p
    sigma2 = sum_v2_f / n
    with np.errstate(divide="ignore"):
        ll = -0.5 * (n * np.log(2.0 * math.pi * sigma2) + n + sum_log_f)
    return ll, a


def fit_arma11(w: np.ndarray) -> tuple[float, float]:
    """Maximum-likelihood (phi, theta) inside (-1, 1) by a deterministic
    coarse-to-fine grid search."""
    centre, half, step = (0.0, 0.0), 0.98, 0.02
    best = (0.0, 0.0)
    for _ in range(4):
        grid_p = np.clip(np.arange(centre[0] - half, centre[0] + half + step / 2, step), -_BOUND, _BOUND)
        grid_t = np.clip(np.arange(centre[1] - half, centre[1] + half + step / 2, step), -_BOUND, _BOUND)
        pp, tt = np.meshgrid(grid_p, grid_t, indexing="ij")
        ll, _ = arma11_loglik(w, pp.ravel(), tt.ravel())
        ll = np.where(np.isfinite(ll), ll, -np.inf)
        i = int(np.argmax(ll))
        best = (float(pp.ravel()[i]), float(tt.ravel()[i]))
        centre, half, step = best, step * 2, step / 20
    return best


def arima111_forecast(y: np.ndarray, steps: int = DEFAULT_STEPS, min_points: int = 4) -> np.ndarray:
    """Conditional expected values of the next ``steps`` points of ``y``
    under ARIMA(1,1,1) with no constant; NaN when the series is too short."""
    y = np.asarray(y, dtype=float)
    if len(y) < min_points or not np.all(np.isfinite(y)):
        return np.full(steps, np.nan)
    w = np.diff(y)
    if np.allclose(w, 0.0):
        return np.full(steps, y[-1])
    phi, theta = fit_arma11(w)
    _, a = arma11_loglik(w, np.array([phi]), np.array([theta]))
    next_w = float(a[0])
    diffs = np.array([next_w * phi**h for h in range(steps)])
    return y[-1] + np.cumsum(diffs)


def _month_ends_after(last: pd.Timestamp, steps: int) -> list:
    start = pd.Timestamp(last) + pd.offsets.MonthEnd(1)
    return [d.date() for d in pd.date_range(start, periods=steps, freq="ME")]


def arima_forecast(series: DataFrame, keys: Sequence[str] = (), steps: int = DEFAULT_STEPS) -> DataFrame:
    """Six month-end forecasts per key from dense series (keys, ds, y)."""
    ks = list(keys)
    schema = T.StructType(
        [*[series.schema[k] for k in ks], T.StructField("ds", T.DateType()), T.StructField("yhat", T.DoubleType())]
    )

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        y = pdf["y"].astype(float).to_numpy()
        try:
            yhat = arima111_forecast(y, steps)
        except Exception:
            yhat = np.full(steps, np.nan)
        out = pd.DataFrame({"ds": _month_ends_after(pdf["ds"].iloc[-1], steps), "yhat": yhat})
        for k in ks:
            out.insert(ks.index(k), k, pdf[k].iloc[0])
        out["yhat"] = out["yhat"].astype(float).where(np.isfinite(out["yhat"]), None)
        return out[[*ks, "ds", "yhat"]]

    data = series.select(*ks, "ds", F.col("y").cast("double").alias("y"))
    if ks:
        return data.groupBy(*ks).applyInPandas(fit, schema)
    # The global series is one group of its months.
    return data.groupBy(F.lit(0).alias("_series")).applyInPandas(fit, schema)


# Trend plus yearly seasonality -----------------------------------------

def trend_seasonal_fit(
    ds: pd.Series,
    y: np.ndarray,
    steps: int = DEFAULT_STEPS,
    changepoints: int = 25,
    changepoint_range: float = 0.8,
    fourier_order: int = 5,
    changepoint_scale: float = 0.05,
    seasonal_scale: float = 0.1,
    interval: float = 0.8,
    simulations: int = 1000,
    seed: int = 42,
) -> pd.DataFrame:
    """Piecewise-linear trend plus yearly Fourier terms, fitted to the scaled series.

    The slope may change at points in the first 80% of history.  Changes have a Laplace
    prior, so most are 0; seasonal terms have a normal one.  The bounds are quantiles of
    simulated series, which vary the fitted terms within their uncertainty, add noise, and
    let the trend turn in the future as often and as much as it did before.
    """
    hist = pd.to_datetime(pd.Series(ds)).reset_index(drop=True)
    future = pd.Series(pd.to_datetime(_month_ends_after(hist.iloc[-1], steps)))
    all_ds = pd.concat([hist, future], ignore_index=True)
    n = len(hist)
    days = (all_ds - hist.iloc[0]).dt.days.to_numpy(dtype=float)
    t = days / max(days[n - 1], 1.0)
    y = np.asarray(y, dtype=float)
    scale = max(np.max(np.abs(y)), 1e-12)
    ys = y / scale
    early = t[1 : max(1, math.floor(changepoint_range * n))]
    turns = early[np.unique(np.linspace(0, len(early) - 1, min(changepoints, len(early))).astype(int))] if len(early) else early
    year = 2 * math.pi * np.outer((all_ds - pd.Timestamp("1970-01-01")).dt.days / 365.25, np.arange(1, fourier_order + 1))
    X = np.column_stack([np.ones_like(t), t, np.maximum(t[:, None] - turns, 0.0), np.sin(year), np.cos(year)])
    Xh, bends = X[:n], slice(2, 2 + len(turns))

    # Both priors as penalties on squares: a slope change's grows as it nears 0.
    # A least noise keeps the sums solvable where the terms fit exactly.
    least = 1e-6
    noise, change = float(np.var(ys)) + least, np.full(len(turns), changepoint_scale)
    for _ in range(60):
        penalty = np.concatenate([[1e-9, 1e-9], noise / (changepoint_scale * (np.abs(change) + 1e-7)), np.full(2 * fourier_order, noise / seasonal_scale**2)])
        inverse = np.linalg.inv(Xh.T @ Xh + np.diag(penalty))
        beta = inverse @ Xh.T @ ys
        change = beta[bends]
        free = n - np.sum((Xh @ inverse) * Xh)
        noise = float(np.sum((ys - Xh @ beta) ** 2)) / max(free, 1.0) + least

    rng = np.random.default_rng(seed)
    drawn = rng.multivariate_normal(beta, noise * (inverse + inverse.T) / 2, simulations, method="eigh") @ X.T
    ahead = np.diff(t[n - 1 :])
    often = rng.random((simulations, steps)) < np.minimum(len(turns) * ahead / changepoint_range, 1.0)
    turned = often * rng.laplace(0.0, np.mean(np.abs(change)) + 1e-8 if len(turns) else 1e-8, (simulations, steps))
    drawn[:, n:] += np.cumsum(np.cumsum(turned, axis=1) * ahead, axis=1)
    drawn += rng.normal(0.0, math.sqrt(noise), drawn.shape)
    lower, upper = np.quantile(drawn, [(1 - interval) / 2, (1 + interval) / 2], axis=0)
    yhat = X @ beta
    return pd.DataFrame(
        {
            "ds": [d.date() for d in all_ds],
            "yhat": yhat * scale,
            "yhat_lower": np.minimum(lower, yhat) * scale,
            "yhat_upper": np.maximum(upper, yhat) * scale,
        }
    )


def trend_seasonal_forecast(
    series: DataFrame, keys: Sequence[str] = (), steps: int = DEFAULT_STEPS, min_points: int = 3
) -> DataFrame:
    """History and ``steps`` future month ends with ``yhat`` and 80% bounds
    per key; series shorter than ``min_points`` get null values."""
    ks = list(keys)
    schema = T.StructType(
        [
            *[series.schema[k] for k in ks],
            T.StructField("ds", T.DateType()),
            T.StructField("yhat", T.DoubleType()),
            T.StructField("yhat_lower", T.DoubleType()),
            T.StructField("yhat_upper", T.DoubleType()),
        ]
    )

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        try:
            if len(pdf) < min_points:
                raise ValueError("series too short")
            out = trend_seasonal_fit(pdf["ds"], pdf["y"].astype(float).to_numpy(), steps)
        except Exception:
            ds = list(pdf["ds"]) + _month_ends_after(pdf["ds"].iloc[-1], steps)
            out = pd.DataFrame({"ds": ds, "yhat": None, "yhat_lower": None, "yhat_upper": None})
        for i, k in enumerate(ks):
            out.insert(i, k, pdf[k].iloc[0])
        return out[[*ks, "ds", "yhat", "yhat_lower", "yhat_upper"]]

    data = series.select(*ks, "ds", F.col("y").cast("double").alias("y"))
    if ks:
        return data.groupBy(*ks).applyInPandas(fit, schema)
    return data.groupBy(F.lit(0).alias("_series")).applyInPandas(fit, schema)
