"""Distributed ranks and exact quantiles against NumPy, on made-up values
with heavy ties (a third of the rows share one value)."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.operators.ranking import exact_quantiles, global_rank


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(11)
    v = np.round(rng.gamma(2.0, 50.0, size=3000), 2)
    v[:1000] = 7.0
    rows = [(int(i), float(x)) for i, x in zip(rng.permutation(3000), v)]
    return spark.createDataFrame(rows, "id bigint, x double"), v


@pytest.mark.parametrize("limit", [200_000, 0])
def test_quantiles_both_paths(values, limit):
    df, v = values
    probs = (0.0, 0.25, 0.5, 0.75, 1.0)
    got = exact_quantiles(df, "x", probs, tie_key="id", histogram_limit=limit)
    expected = [float(np.quantile(v, p, method="linear")) for p in probs]
    assert got == pytest.approx(expected, rel=1e-12)


def test_rank_and_running_sum(values, spark):
    df, v = values
    ranked, n, totals = global_rank(df, [("x", False), ("id", True)], "rank", running_sums=["x"], ranges=7, with_totals=True)
    rows = sorted(ranked.collect(), key=lambda r: r.rank)
    assert n == 3000 and [r.rank for r in rows] == list(range(1, 3001))
    order = sorted(((-r.x, r.id) for r in rows))
    assert [(-r.x, r.id) for r in rows] == order
    assert np.allclose([r.running_x for r in rows], np.cumsum([r.x for r in rows]))
    assert totals["x"] == pytest.approx(float(v.sum()))
