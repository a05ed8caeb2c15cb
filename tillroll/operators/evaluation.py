"""Forecast accuracy: MAE, RMSE and MAPE per series.

Errors are plain grouped aggregates over (keys, y, yhat) pairs, so scoring
millions of uploaded forecasts is one partial aggregate and one shuffle of
one row per group and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import line_revenue, month_start
from tillroll.operators import series as series_ops
from tillroll.session import if_small, stored


def _usable(c: str) -> F.Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def forecast_errors(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: pairs with both ``y`` and ``yhat`` present (not null, not
    NaN), their MAE, RMSE and MAPE in percent.

    MAPE skips pairs where both are 0 and is +inf when some actual is 0 with
    a non-zero forecast; all three are null without pairs.
    """
    y, yhat = F.col("y").cast("double"), F.col("yhat").cast("double")
    e = y - yhat
    use = _usable("y") & _usable("yhat")
    skipped = (y == 0) & (yhat == 0)
    zero_actual = (y == 0) & (yhat != 0)
    agg = pairs.groupBy(*keys).agg(
        F.count(F.when(use, 1)).alias("n_pairs"),
        F.avg(F.when(use, F.abs(e))).alias("mae"),
        F.sqrt(F.avg(F.when(use, e * e))).alias("rmse"),
        F.avg(F.when(use & ~skipped & ~zero_actual, F.abs(e / y))).alias("_mape"),
        F.count(F.when(use & ~skipped, 1)).alias("_n_mape"),
        F.max(F.when(use & zero_actual, 1).otherwise(0)).alias("_inf"),
    )
    mape = (
        F.when(F.col("_n_mape") == 0, F.lit(None).cast("double"))
        .when(F.col("_inf") == 1, F.lit(float("inf")))
        .otherwise(F.lit(100.0) * F.col("_mape"))
    )
    return agg.select(*keys, "n_pairs", "mae", "rmse", mape.alias("mape"))


def uploaded_forecast_errors(uploads: DataFrame) -> DataFrame:
    """Scores of uploaded forecasts per (batch, series, model)."""
    return forecast_errors(uploads, ["batch_id", "series", "model"])


def naive_backtest_errors(lines: DataFrame) -> DataFrame:
    """Accuracy of the naive forecast on history: one row for all lines
    (country null) and one per country."""
    overall = series_ops.naive_forecast(lines).where(F.col("y").isNotNull())
    overall = overall.select(F.lit(None).cast("string").alias("country"), "y", "yhat")
    by_country = series_ops.naive_forecast(lines, ["country"]).where(F.col("y").isNotNull())
    pairs = overall.unionByName(by_country.select("country", "y", "yhat"))
    return forecast_errors(pairs, ["country"])


def monthly_actuals(lines: DataFrame) -> DataFrame:
    """Revenue per month of every forecast series: ``ALL`` lines, each country and each
    stock code.  A line counts once in a series, even if its country and stock code
    are the same text."""
    monthly = lines.where(F.col("invoice_ts").isNotNull()).groupBy(month_start("invoice_ts").alias("month"), "country", "stock_code")
    return (
        monthly.agg(F.sum(line_revenue(lines)).cast("decimal(38,3)").alias("revenue"))
        .select("month", "revenue", F.explode(F.array_distinct(F.array(F.lit("ALL"), "country", "stock_code"))).alias("series"))
        .where(F.col("series").isNotNull())
        .groupBy("series", "month")
        .agg(F.sum("revenue").cast("double").alias("actual"))
    )


def forecast_tracking(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """How well each model forecast months that were still to come when it was uploaded,
    per series, and which model did best.

    Forecasts without an actual are matched with the revenue that ``lines`` show for
    that month now, 0 if there is none.  The latest month of the lines may be incomplete
    and is left out, as are months before the first.  ``is_best`` is the lowest rmse to 6
    decimals, of equal ones the model first by name.
    """
    actuals = stored(monthly_actuals(lines), "forecast_tracking")
    span = actuals.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    open_months = uploads.where(F.col("y").isNull() & _usable("yhat")).withColumn("month", month_start("ds"))
    due = open_months.where(F.col("month").between(F.lit(span["first"]), F.lit(span["last"])) & (F.col("month") < F.lit(span["last"])))
    pairs = due.select("series", "model", "month", "yhat").join(if_small(actuals), ["series", "month"], "left")
    errors = forecast_errors(pairs.withColumn("y", F.coalesce("actual", F.lit(0.0))), ["series", "model"])
    order = Window.partitionBy("series").orderBy(F.round("rmse", 6), "model")
    return errors.withColumn("is_best", F.row_number().over(order) == 1)


# Reference SQL (DuckDB dialect).

FORECAST_ERRORS_SQL = """
WITH p AS (SELECT batch_id, series, model, y, yhat,
                  y IS NOT NULL AND NOT isnan(y) AND yhat IS NOT NULL AND NOT isnan(yhat) AS use
           FROM forecast_uploads)
SELECT batch_id, series, model,
       count(*) FILTER (WHERE use) AS n_pairs,
       avg(abs(y - yhat)) FILTER (WHERE use) AS mae,
       sqrt(avg((y - yhat) * (y - yhat)) FILTER (WHERE use)) AS rmse,
       CASE WHEN count(*) FILTER (WHERE use AND NOT (y = 0 AND yhat = 0)) = 0 THEN NULL
            WHEN bool_or(use AND y = 0 AND yhat <> 0) THEN CAST('inf' AS DOUBLE)
            ELSE 100 * avg(abs((y - yhat) / y)) FILTER (WHERE use AND y <> 0) END AS mape
FROM p GROUP BY batch_id, series, model
"""


def _naive_history_sql(key: str | None) -> str:
    k = f"{key}, " if key else ""
    kn = f" AND {key} IS NOT NULL" if key else ""
    part = f"PARTITION BY {key} " if key else ""
    return f"""
SELECT {k if key else "CAST(NULL AS VARCHAR) AS country, "}CAST(y AS DOUBLE) AS y,
       CAST(CASE WHEN count(*) OVER ({part}) = 1 THEN NULL
                 ELSE coalesce(lag(y) OVER ({part}ORDER BY mo), y) END AS DOUBLE) AS yhat
FROM (SELECT {k}date_trunc('month', invoice_ts) AS mo, sum(quantity * price) AS y
      FROM invoice_lines WHERE invoice_ts IS NOT NULL{kn} GROUP BY ALL)
"""


NAIVE_BACKTEST_ERRORS_SQL = f"""
WITH p AS ({_naive_history_sql(None)} UNION ALL {_naive_history_sql("country")}),
     q AS (SELECT *, yhat IS NOT NULL AS use FROM p)
SELECT country,
       count(*) FILTER (WHERE use) AS n_pairs,
       avg(abs(y - yhat)) FILTER (WHERE use) AS mae,
       sqrt(avg((y - yhat) * (y - yhat)) FILTER (WHERE use)) AS rmse,
       CASE WHEN count(*) FILTER (WHERE use AND NOT (y = 0 AND yhat = 0)) = 0 THEN NULL
            WHEN bool_or(use AND y = 0 AND yhat <> 0) THEN CAST('inf' AS DOUBLE)
            ELSE 100 * avg(abs((y - yhat) / y)) FILTER (WHERE use AND y <> 0) END AS mape
FROM q GROUP BY country
"""

FORECAST_TRACKING_SQL = """
WITH m AS (SELECT *, date_trunc('month', invoice_ts) AS mo FROM invoice_lines WHERE invoice_ts IS NOT NULL),
     p AS (SELECT u.series, u.model, u.yhat,
                  coalesce((SELECT CAST(sum(quantity * price) AS DOUBLE) FROM m
                            WHERE m.mo = date_trunc('month', u.ds)
                              AND (u.series = 'ALL' OR m.country = u.series OR m.stock_code = u.series)), 0) AS y
           FROM forecast_uploads u
           WHERE u.y IS NULL AND u.yhat IS NOT NULL AND NOT isnan(u.yhat)
             AND date_trunc('month', u.ds) >= (SELECT min(mo) FROM m) AND date_trunc('month', u.ds) < (SELECT max(mo) FROM m)),
     e AS (SELECT series, model, count(*) AS n_pairs, avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) * (y - yhat))) AS rmse,
                  CASE WHEN count(*) FILTER (WHERE NOT (y = 0 AND yhat = 0)) = 0 THEN NULL
                       WHEN bool_or(y = 0 AND yhat <> 0) THEN CAST('inf' AS DOUBLE)
                       ELSE 100 * avg(abs((y - yhat) / y)) FILTER (WHERE y <> 0) END AS mape
           FROM p GROUP BY series, model)
SELECT *, row_number() OVER (PARTITION BY series ORDER BY round(rmse, 6), model) = 1 AS is_best FROM e
"""
