"""Revenue forecasts for the total, every country and every product that add up.

Each series is forecast on its own.  What the countries' forecasts lack to that of the
total is then spread over them by their usual size, and likewise for products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import line_revenue, month_start
from tillroll.operators.forecast import DEFAULT_STEPS, arima_forecast
from tillroll.operators.ranking import range_count
from tillroll.session import stored

MONEY = "decimal(38,3)"
SERIES = ["level", "series"]


def planning_series(lines: DataFrame) -> DataFrame:
    """Monthly revenue per ``level`` ('total', 'country', 'product') and ``series``.

    Series end before the month of the latest invoice, which may be incomplete, and have
    0 in months without lines.  The total's ``series`` is null; a null country is a
    series of its own.
    """
    current = lines.select(month_start(F.max("invoice_ts"))).scalar()
    past = lines.where(F.col("invoice_ts") < current.cast("timestamp_ntz"))
    finest = stored(
        past.groupBy("country", "stock_code", month_start("invoice_ts").alias("month")).agg(F.sum(line_revenue(lines)).cast(MONEY).alias("y")),
        "planning_months",
    )
    levels = F.array(
        F.struct(F.lit("total").alias("level"), F.lit(None).cast("string").alias("series")),
        F.struct(F.lit("country").alias("level"), F.col("country").alias("series")),
        F.struct(F.lit("product").alias("level"), F.col("stock_code").alias("series")),
    )
    observed = finest.select(F.inline(levels), "month", "y").groupBy(*SERIES, "month").agg(F.sum("y").alias("y"))
    gaps = observed.groupBy(*SERIES).agg(F.min("month").alias("first")).select(
        *SERIES,
        F.explode(F.sequence("first", F.add_months(current, -1), F.expr("INTERVAL 1 MONTH"))).alias("month"),
        F.lit(0).cast(MONEY).alias("y"),
    )
    return observed.unionByName(gaps).groupBy(*SERIES, F.last_day("month").alias("ds")).agg(F.sum("y").cast(MONEY).alias("y"))


def planning_forecast(lines: DataFrame, steps: int = DEFAULT_STEPS) -> DataFrame:
    """Forecasts for ``steps`` months per series: ``base`` for itself alone (its last value
    if no model can be fitted), and ``yhat``, which adds up to the total on each level."""
    dense = stored(planning_series(lines), "planning_series")
    usual = dense.groupBy(*SERIES).agg(
        F.avg(F.abs(F.col("y").cast("double"))).alias("size"), F.max_by(F.col("y").cast("double"), "ds").alias("latest")
    )
    # Series are small but dear to fit: a stated number of parts keeps them from being
    # merged into a few tasks by size.
    dealt = dense.repartition(range_count(dense.sparkSession), *SERIES)
    fitted, u = arima_forecast(dealt, SERIES, steps).alias("f"), usual.alias("u")
    same = (F.col("f.level") == F.col("u.level")) & F.col("f.series").eqNullSafe(F.col("u.series"))
    based = stored(
        fitted.join(u, same).select("f.level", "f.series", "ds", F.coalesce("yhat", "latest").alias("base"), "size"), "planning_bases"
    )
    # One row per level and month.
    sums = based.groupBy("level", "ds").agg(F.sum("base").alias("bases"), F.sum("size").alias("sizes"))
    total = sums.where("level = 'total'").select("ds", F.col("bases").alias("total"))
    lacking = F.broadcast(sums.join(F.broadcast(total), "ds"))
    share = F.coalesce(F.try_divide("size", "sizes"), F.lit(0.0))
    return based.join(lacking, ["level", "ds"]).select(
        *SERIES, "ds", "base", (F.col("base") + (F.col("total") - F.col("bases")) * share).alias("yhat")
    )
