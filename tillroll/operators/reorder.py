"""Which customers will order again, from what they did before a cutoff.

The label is whether a customer bought anything in the last days of the data; every
feature comes from the lines before.  The model is a logistic regression with a small
penalty, driven to its optimum by Newton steps.  A step needs the gradient and the
curvature, ten sums over the customers that one aggregate adds up, so the fit is a
few passes over a table with a row for each customer, whatever the number of lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.customers import rfm_metrics
from tillroll.operators.models import RFM_FEATURES, hash_split
from tillroll.session import stored


@dataclass
class LogisticFit:
    """Log-odds of label 1: ``intercept`` plus ``coefficients`` times the features.
    With one label only, the intercept is infinite; without rows, ``rows`` is 0."""

    features: list[str]
    intercept: float
    coefficients: list[float]
    rows: int

    def probability(self) -> Column:
        if not self.rows:
            return F.lit(None).cast("double")
        if np.isinf(self.intercept):
            return F.lit(1.0 if self.intercept > 0 else 0.0)
        log_odds = sum((F.lit(b) * F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f, b in zip(self.features, self.coefficients)), F.lit(self.intercept))
        return _chance(log_odds)

    def save(self, spark: SparkSession, path: str) -> None:
        """Writes a row per term as a Parquet table."""
        terms = [("", self.intercept), *zip(self.features, self.coefficients)]
        rows = [(i, *term, self.rows) for i, term in enumerate(terms)]
        spark.createDataFrame(rows, "place int, feature string, coefficient double, rows bigint").coalesce(1).write.mode("overwrite").parquet(path)


def _chance(log_odds: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-log_odds))


def fit_logistic(rows: DataFrame, features: list[str], label: str, penalty: float = 1.0, tolerance: float = 1e-9) -> LogisticFit:
    """Minimises the summed log-loss plus ``penalty / 2`` times the squared coefficients
    of the features as they are; the intercept is free.

    Steps are taken on centred, scaled features, which changes the path but not the
    optimum: the penalty is scaled along.  A step that doesn't lower the loss is halved.
    """
    values = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features]
    stats = rows.agg(
        F.count("*").alias("n"), F.sum(label).alias("ones"),
        *[F.avg(v).alias(f"m{i}") for i, v in enumerate(values)], *[F.stddev_pop(v).alias(f"d{i}") for i, v in enumerate(values)],
    ).first()
    n, ones = stats["n"], stats["ones"] or 0
    if ones in (0, n):
        return LogisticFit(features, float("inf") if ones else float("-inf"), [0.0] * len(features), n)
    means = np.array([stats[f"m{i}"] for i in range(len(features))])
    scales = np.array([stats[f"d{i}"] or 1.0 for i in range(len(features))])
    x = [F.lit(1.0), *[(v - F.lit(float(m))) / F.lit(float(d)) for v, m, d in zip(values, means, scales)]]
    weights = np.array([0.0, *(penalty / scales**2)])
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]

    def sums(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Loss, gradient and curvature."""
        z = sum((F.lit(float(b)) * c for b, c in zip(at, x)), F.lit(0.0))
        p = _chance(z)
        # log(1 + e^z) without overflow.
        loss = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - F.col(label) * z
        r = rows.agg(
            F.sum(loss).alias("loss"),
            *[F.sum((p - F.col(label)) * c).alias(f"g{i}") for i, c in enumerate(x)],
            *[F.sum(p * (1 - p) * x[i] * x[j]).alias(f"h{i}_{j}") for i, j in pairs],
        ).first()
        curvature = np.diag(weights)
        for i, j in pairs:
            curvature[i, j] += r[f"h{i}_{j}"]
            curvature[j, i] = curvature[i, j]
        return r["loss"] + weights @ at**2 / 2, np.array([r[f"g{i}"] for i in range(len(x))]) + weights * at, curvature

    at = np.array([np.log(ones / (n - ones)), *[0.0] * len(features)])
    loss, gradient, curvature = sums(at)
    while True:
        step = np.linalg.lstsq(curvature, gradient, rcond=None)[0]
        gain = float(gradient @ step)
        if gain <= tolerance:
            break
        size = 1.0
        tried = sums(at - step)
        while tried[0] > loss - 1e-4 * size * gain and size > 1e-6:
            size /= 2
            tried = sums(at - size * step)
        if tried[0] >= loss:
            break
        at, (loss, gradient, curvature) = at - size * step, tried
    slopes = at[1:] / scales
    return LogisticFit(features, float(at[0] - slopes @ means), slopes.tolist(), n)


def reorder_features(lines: DataFrame, days: int = 90) -> DataFrame:
    """Per customer with a line before the cutoff (``days`` before the latest line):
    recency, frequency and monetary value up to then, and ``reordered``, 1 if anything
    was bought since."""
    dated = lines.where(F.col("invoice_ts").isNotNull())
    cutoff = lines.select(F.max("invoice_ts") - F.make_interval(days=F.lit(days))).first()[0]
    at = F.lit(cutoff).cast("timestamp_ntz")
    before = rfm_metrics(dated.where(F.col("invoice_ts") < at), anchor=at)
    buyers = dated.where((F.col("invoice_ts") >= at) & (F.col("quantity") > 0) & F.col("customer_id").isNotNull())
    again = buyers.groupBy("customer_id").agg(F.lit(1).alias("reordered"))
    return before.join(again, "customer_id", "left").select(*before.columns, F.coalesce("reordered", F.lit(0)).alias("reordered"))


def reorder_prediction(lines: DataFrame, days: int = 90, test_share: float = 0.25, seed: int = 42) -> tuple[DataFrame, LogisticFit]:
    """Every customer of ``reorder_features`` with its side of the holdout and the
    ``probability`` of another order, and the model fitted to the training side."""
    rows = stored(reorder_features(lines, days).withColumn("is_test", hash_split(["customer_id"], test_share, seed)), "reorder_prediction")
    fitted = fit_logistic(rows.where(~F.col("is_test")), RFM_FEATURES, "reordered")
    return rows.withColumn("probability", fitted.probability()), fitted


def reorder_accuracy(scored: DataFrame) -> DataFrame:
    """Share of test customers whose likelier label is right, next to the share of the
    commoner label, which a model must beat."""
    right = (F.col("probability") >= 0.5).cast("int") == F.col("reordered")
    share = F.avg(F.col("reordered").cast("double"))
    return scored.where("is_test").agg(F.count("*").alias("n_test"), F.avg(right.cast("double")).alias("accuracy"), F.greatest(share, 1 - share).alias("commoner"))
