"""What each customer will buy in the next months, to see whom to keep.

The model knows a customer by three numbers: repeat purchases, the day of the last one
and the days observed, both counted from the first purchase.  While active, a customer
buys at a steady rate; after each repeat purchase they may leave for good.  Rates differ
between customers by a gamma distribution and chances of leaving by a beta distribution.

The fit needs sums of likelihoods only.  Tasks add them up for many settings of the four
parameters at once, so a step is one pass over the distinct histories.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.customers import rfm_metrics
from tillroll.session import stored

HISTORY = ["repeats", "last_day", "days"]
#: Logarithms of parameters stay within this, where a limit is reached for all purposes.
FARTHEST = 25.0


def purchase_histories(lines: DataFrame) -> DataFrame:
    """Per customer the days with a purchase (``purchases``) and the model's three numbers.
    Lines without customer, time or positive quantity are no purchase."""
    end = lines.select(F.to_date(F.max("invoice_ts"))).scalar()
    bought = lines.where(F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull() & (F.col("quantity") > 0))
    day = F.to_date("invoice_ts")
    per_customer = bought.groupBy("customer_id").agg(F.count_distinct(day).alias("purchases"), F.min(day).alias("first"), F.max(day).alias("last"))
    return per_customer.select(
        "customer_id",
        "purchases",
        (F.col("purchases") - 1).cast("int").alias("repeats"),
        F.date_diff("last", "first").alias("last_day"),
        F.date_diff(end, "first").alias("days"),
    )


def log_likelihoods(logs: np.ndarray, repeats: np.ndarray, last_day: np.ndarray, days: np.ndarray) -> np.ndarray:
    """Log-likelihood of each history, given the logarithms of shape, scale, leave and stay.
    They may be complex, which gives exact slopes."""
    shape, scale, leave, stay = np.exp(logs)
    i = np.arange(repeats.max(initial=0))
    chain = np.cumsum(np.log(shape + i) + np.log(stay + i) - np.log(leave + stay + i))
    common = np.concatenate([[0], chain])[repeats]
    # Still active at the end, or gone since the last purchase.
    active = -shape * np.log1p(days / scale) - repeats * np.log(scale + days)
    gone = -shape * np.log1p(last_day / scale) - repeats * np.log(scale + last_day)
    gone = gone + np.log(leave) - np.log(stay + np.maximum(repeats, 1) - 1)
    more = np.where(gone.real > active.real, gone, active)
    either = more + np.log1p(np.exp(active + gone - 2 * more))
    return common + np.where(repeats > 0, either, active)


def beta_points(leave: float, stay: float, n: int = 48) -> tuple[np.ndarray, np.ndarray]:
    """Points and weights whose sums are averages over a beta distribution
    (Gauss-Jacobi quadrature, from the eigenvalues of its recurrence)."""
    k, s = np.arange(1, n), leave + stay - 2
    first = (leave - stay) / (leave + stay)
    rest = (leave - stay) * s / ((2 * k + s) * (2 * k + s + 2))
    # The first term has a factor that cancels, and might be 0 / 0.
    ratio = np.concatenate([[1.0], (k[1:] + s) / (2 * k[1:] + s - 1)])
    side = 4 * k * (k + stay - 1) * (k + leave - 1) * ratio / ((2 * k + s) ** 2 * (2 * k + s + 1))
    points, vectors = np.linalg.eigh(np.diag([first, *rest]) + np.diag(np.sqrt(side), 1) + np.diag(np.sqrt(side), -1))
    return ((1 + points) / 2).clip(1e-300), vectors[0] ** 2


@dataclass
class BuyingModel:
    """Rates follow a gamma distribution (``shape``, and ``scale`` in days), chances of
    leaving after a repeat purchase a beta distribution (``leave``, ``stay``)."""

    shape: float
    scale: float
    leave: float
    stay: float

    def active(self) -> Column:
        """Chance that a customer with the history at hand is active at its end."""
        x, since = F.col("repeats"), F.col("days") - F.col("last_day")
        odds = F.lit(self.leave) / (F.lit(self.stay) + x - 1) * F.exp((x + self.shape) * F.log1p(since / (F.col("last_day") + self.scale)))
        return F.when(x == 0, F.lit(1.0)).otherwise(1 / (1 + odds))

    def purchases_if_active(self, ahead: int) -> Column:
        """Expected purchases in the next ``ahead`` days of a customer who is active."""
        shape, scale, leave, stay = self.shape, self.scale, self.leave, self.stay

        @F.pandas_udf("double")
        def expected(repeats: pd.Series, days: pd.Series) -> pd.Series:
            out = np.zeros(len(repeats))
            for x in repeats.unique():
                own = (repeats == x).to_numpy()
                chance, weight = beta_points(leave, stay + x)
                grown = np.log1p(np.outer(ahead / (scale + days[own].to_numpy()), chance))
                out[own] = (-np.expm1(-(shape + x) * grown) / chance) @ weight
            return pd.Series(out)

        return expected("repeats", "days")

    def save(self, spark: SparkSession, path: str) -> None:
        """Writes the parameters as a Parquet table of one row."""
        columns = "shape double, scale double, leave double, stay double"
        spark.createDataFrame([tuple(asdict(self).values())], columns).coalesce(1).write.mode("overwrite").parquet(path)


def _totals(histories: DataFrame, points: np.ndarray) -> np.ndarray:
    """Log-likelihood of all histories (``n`` customers each) at each of the points."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(len(points), complex)
        for b in batches:
            history = [b[c].to_numpy() for c in HISTORY]
            sums += [log_likelihoods(p, *history) @ b["n"].to_numpy() for p in points]
        yield pd.DataFrame({"point": np.arange(len(points)), "real": sums.real, "imag": sums.imag})

    parts = histories.mapInPandas(add, "point int, real double, imag double")
    rows = parts.groupBy("point").agg(F.sum("real").alias("real"), F.sum("imag").alias("imag")).collect()
    out = np.zeros(len(points), complex)
    for r in rows:
        out[r["point"]] = complex(r["real"], r["imag"])
    return out


def fit_buying(histories: DataFrame, tolerance: float = 1e-7) -> BuyingModel:
    """The most likely parameters, by Newton steps from the best of a coarse grid.

    If the likelihood grows for ever in some direction (say, because nobody ever leaves),
    steps go on until nothing is gained."""
    distinct = stored(histories.groupBy(*HISTORY).agg(F.count("*").alias("n")), "purchase_histories")
    tiny, apart, axes = 1e-20, 1e-4, np.eye(4)
    grid = np.array([*product([-2.0, 0.0, 2.0], [0.0, 2.0, 4.0, 6.0, 8.0], [-3.0, -1.0, 1.0], [-1.0, 1.0, 3.0])])
    at = grid[np.argmax(_totals(distinct, grid).real)]
    while True:
        slopes = at + 1j * tiny * axes
        bends = [slopes + side * apart * axis for axis in axes for side in (1, -1)]
        sums = _totals(distinct, np.concatenate([slopes, *bends]))
        gradient, around = sums[:4].imag / tiny, sums[4:].imag.reshape(4, 2, 4) / tiny
        curvature = (around[:, 1] - around[:, 0]) / (2 * apart)
        sizes, directions = np.linalg.eigh((curvature + curvature.T) / 2)
        step = directions @ (directions.T @ gradient / np.abs(sizes).clip(1e-12))
        if gradient @ step <= tolerance:
            break
        step *= min(1.0, 4 / np.linalg.norm(step))
        tried = (at + np.outer(2.0 ** np.arange(2, -20, -1), step)).clip(-FARTHEST, FARTHEST)
        found = _totals(distinct, tried).real
        if found.max() <= sums[0].real:
            break
        at = tried[np.argmax(found)]
    return BuyingModel(*np.exp(at).tolist())


def customer_value_forecast(lines: DataFrame, ahead: int = 180) -> tuple[DataFrame, BuyingModel]:
    """Per customer with a purchase: the chance of being active (``p_active``), purchases
    to expect in the next ``ahead`` days, and their value at the customer's usual spending
    (revenue, returns included, per purchase).  Also returns the fitted model."""
    histories = stored(purchase_histories(lines), "purchase_histories")
    model = fit_buying(histories)
    spent = rfm_metrics(lines).select("customer_id", F.col("monetary").cast("double").alias("monetary"))
    scored = histories.withColumn("p_active", model.active()).withColumn("if_active", model.purchases_if_active(ahead))
    expected = F.col("p_active") * F.col("if_active")
    return scored.join(spent, "customer_id").select(
        "customer_id",
        "purchases",
        "p_active",
        expected.alias("expected_purchases"),
        (expected * F.col("monetary") / F.col("purchases")).alias("expected_value"),
    ), model
