"""Least squares and logistic regression against dense solutions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from tillroll.operators import linear


def test_columns_of_any_size_and_dependent_ones(spark):
    # Made-up rows: an id near 10^12, its double, a tiny price, and noise.
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        big, small = 10**12 + int(rng.integers(0, 50)), Decimal(int(rng.integers(1, 9))) / 1000
        rows.append((big, 2 * big, small, 7, Decimal(3 * (big - 10**12)) + 500 * small + int(rng.integers(0, 3))))
    df = spark.createDataFrame([*rows, (None, 1, Decimal(1), 7, Decimal(1))], "a bigint, b bigint, c decimal(12,3), d int, y decimal(20,3)")
    fitted = linear.fit(df, "y", ["a", "b", "c", "d"])
    x = np.array([[r[0] - 10**12, float(r[2]), 1.0] for r in rows])
    y = np.array([float(r[4]) for r in rows])
    expected = x @ np.linalg.lstsq(x, y, rcond=None)[0]
    got = [r[0] for r in df.where("a is not null").select(fitted.predict()).collect()]
    assert np.allclose(got, expected, atol=1e-6)
    assert fitted.coefficients[1] == fitted.coefficients[3] == 0
    assert fitted.rows == 300


def test_target_must_be_a_number(spark):
    df = spark.createDataFrame([(1, "x", 2.5)], "a int, name string, y double")
    for target in ("missing", "name"):
        with pytest.raises(ValueError, match=target):
            linear.fit(df, target, ["a"])
    with pytest.raises(ValueError, match="name"):
        linear.fit(df, "y", ["name"])
    nothing = linear.fit(df.limit(0), "y", ["a"])
    assert df.select(nothing.predict()).first()[0] is None


def test_saved_fit_predicts_the_same(spark, tmp_path):
    df = spark.range(50).select(F.col("id"), (F.col("id") * 1.5 + F.col("id") % 3).alias("y"))
    fitted = linear.fit(df, "y", ["id"])
    fitted.save(spark, str(tmp_path / "fit"))
    assert linear.LinearFit.load(spark, str(tmp_path / "fit")) == fitted


def _dense_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients after many damped Newton steps; the last is the intercept."""
    scale = x.std(axis=0) + (x.std(axis=0) == 0)
    z = np.column_stack([(x - x.mean(axis=0)) / scale, np.ones(len(x))])
    penalty = np.append(1 / scale**2, 0)
    at = np.zeros(z.shape[1])

    def loss(b):
        return np.logaddexp(0, z @ b).sum() - y @ (z @ b) + penalty @ b**2 / 2

    for _ in range(200):
        p = 1 / (1 + np.exp(-z @ at))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag(penalty), z.T @ (p - y) + penalty * at)
        size = 1.0
        while loss(at - size * step) > loss(at) and size > 1e-9:
            size /= 2
        at = at - size * step
    return 1 / (1 + np.exp(-z @ at)), loss(at)
