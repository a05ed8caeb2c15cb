"""Least squares of any numeric column on others, solved exactly.

Sums of products decide a least-squares fit, and on money and counts they can be exact:
every column is taken as a decimal, and one aggregate over the training rows adds up the
products of every two.  The normal equations are then solved in fractions on the driver
(a handful of columns), so neither columns that differ by orders of magnitude nor ones
that nearly or fully depend on each other blur the result.  A column that adds nothing
to those before it gets coefficient 0, which is one of the equally good solutions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.models import hash_split

#: Decimals kept of columns of floating-point numbers, and the most of any column.
FRACTION_DIGITS = 6


def _exact(df: DataFrame, name: str) -> Column:
    """A numeric column as a decimal of 19 digits, so that products fit 38."""
    kind = df.schema[name].dataType
    if not isinstance(kind, T.NumericType):
        raise ValueError(f"column {name!r} is not numeric but {kind.simpleString()}")
    digits = 0 if isinstance(kind, T.IntegralType) else min(getattr(kind, "scale", FRACTION_DIGITS), FRACTION_DIGITS)
    return F.col(name).cast(T.DecimalType(19, digits))


@dataclass
class LinearFit:
    """A fitted linear function, with the mean and deviation of each feature.
    ``centre`` is its value at the means as they are stored: unlike the intercept it isn't
    blurred by large columns."""

    target: str
    features: list[str]
    centre: float
    coefficients: list[float]
    means: list[float]
    deviations: list[float]
    rows: int

    def predict(self) -> Column:
        """The prediction for a row, null if the fit had no rows."""
        if not self.rows:
            return F.lit(None).cast("double")
        terms = [F.lit(b) * (F.col(f).cast("double") - F.lit(m)) for f, b, m in zip(self.features, self.coefficients, self.means)]
        return sum(terms, F.lit(self.centre))

    @property
    def intercept(self) -> float:
        return self.centre - sum(b * m for b, m in zip(self.coefficients, self.means))

    def save(self, spark: SparkSession, path: str) -> None:
        """Writes the centre, then each feature's term, as rows of a Parquet table."""
        terms = [("", self.centre, 0.0, 0.0), *zip(self.features, self.coefficients, self.means, self.deviations)]
        rows = [(self.target, i, *term, self.rows) for i, term in enumerate(terms)]
        schema = "target string, place int, feature string, coefficient double, mean double, deviation double, rows bigint"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearFit:
        first, *terms = spark.read.parquet(path).orderBy("place").collect()
        columns = [[t[c] for t in terms] for c in ("feature", "coefficient", "mean", "deviation")]
        return cls(first["target"], columns[0], first["coefficient"], *columns[1:], first["rows"])


def fit(df: DataFrame, target: str, features: Sequence[str]) -> LinearFit:
    """Least squares of ``target`` on ``features``, with intercept, over the rows where
    none of them is null.  Fails if a column is missing or not numeric."""
    missing = [c for c in (target, *features) if c not in df.columns]
    if missing:
        raise ValueError(f"no column {missing[0]!r}")
    names = [*features, target]
    columns = [_exact(df, c) for c in names]
    rows = df.select(*[c.alias(f"x{i}") for i, c in enumerate(columns)]).dropna()
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = rows.agg(
        F.count("*").alias("n"),
        *[F.sum(f"x{i}").alias(f"s{i}") for i in range(len(names))],
        *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}_{j}") for i, j in pairs],
    ).first()
    n, size = sums["n"], len(features)
    if not n:
        return LinearFit(target, [*features], 0.0, [0.0] * size, [0.0] * size, [0.0] * size, 0)
    means = [Fraction(sums[f"s{i}"]) / n for i in range(size + 1)]
    spread = {(i, j): Fraction(sums[f"p{i}_{j}"]) / n - means[i] * means[j] for i, j in pairs}
    slopes = _solve([[spread[min(i, j), max(i, j)] for j in range(size + 1)] for i in range(size)])
    near = [float(m) for m in means[:-1]]
    centre = means[-1] + sum(b * (Fraction(at) - m) for b, at, m in zip(slopes, near, means))
    return LinearFit(
        target, [*features], float(centre), [*map(float, slopes)], near,
        [float(spread[i, i]) ** 0.5 for i in range(size)], n,
    )


def _solve(rows: list[list[Fraction]]) -> list[Fraction]:
    """Solves the normal equations (coefficients, then right side, in each row)."""
    rows, used = [[*r] for r in rows], []
    for i in range(len(rows)):
        if not rows[i][i]:  # no spread beyond what earlier columns explain
            continue
        used.append(i)
        rows[i] = [v / rows[i][i] for v in rows[i]]
        for k, row in enumerate(rows):
            if k != i and row[i]:
                rows[k] = [a - row[i] * b for a, b in zip(row, rows[i])]
    return [rows[i][-1] if i in used else Fraction(0) for i in range(len(rows))]


def holdout_regression(
    df: DataFrame, target: str, features: Sequence[str], keys: Sequence[str], test_share: float = 0.2, seed: int = 42
) -> tuple[DataFrame, LinearFit]:
    """Fits on the training side of a split by a hash of ``keys``, and returns the test
    rows with ``predicted``, and the fit."""
    is_test = hash_split([*keys], test_share, seed)
    fitted = fit(df.where(~is_test), target, features)
    return df.where(is_test).withColumn("predicted", fitted.predict()), fitted


def regression_errors(scored: DataFrame, target: str) -> DataFrame:
    """RMSE and R-squared of ``predicted`` (R-squared is null if the target is constant)."""
    y, e = F.col(target).cast("double"), F.col(target).cast("double") - F.col("predicted")
    sums = scored.where(F.col("predicted").isNotNull()).agg(F.count("*").alias("n_test"), F.avg(e * e).alias("mse"), F.var_pop(y).alias("spread"))
    return sums.select("n_test", F.sqrt("mse").alias("rmse"), F.when(F.col("spread") > 0, 1 - F.col("mse") / F.col("spread")).alias("r2"))
