"""The forecasting job: dense monthly series per key, decomposition, model
forecasts, a holdout evaluation and the written forecast table.

Series are built once (all lines as series 'ALL' plus one per country),
written and read back; every later step works on that small table.  The
holdout refits each model without its last ``holdout`` months and scores
the forecasts of those months against the actuals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import evaluation, forecast, series
from tillroll.plans.common import write_tables


def build_series(lines: DataFrame) -> DataFrame:
    overall = series.monthly_series(lines).select(F.lit("ALL").alias("series"), "ds", "y")
    countries = series.monthly_series(lines, ["country"]).select(F.col("country").alias("series"), "ds", "y")
    return overall.unionByName(countries)


def forecast_refresh(lines: DataFrame, out_dir: str, holdout: int = 6) -> DataFrame:
    spark = lines.sparkSession
    series_path = f"{out_dir}/tables/series"
    build_series(lines).write.mode("overwrite").parquet(series_path)
    dense = spark.read.parquet(series_path)
    keys = ["series"]
    arima = forecast.arima_forecast(dense, keys).withColumn("model", F.lit("arima"))
    trend = forecast.trend_seasonal_forecast(dense, keys)
    last = F.max("ds").over(Window.partitionBy("series"))
    ranked = dense.withColumn("_last", last)
    history = ranked.where(F.col("ds") <= F.last_day(F.add_months("_last", -holdout))).drop("_last")
    held = ranked.where(F.col("ds") > F.last_day(F.add_months("_last", -holdout))).drop("_last")
    back = forecast.arima_forecast(history, keys, steps=holdout).withColumn("model", F.lit("arima")).unionByName(
        forecast.trend_seasonal_forecast(history, keys, steps=holdout)
        .join(history.select("series", "ds"), ["series", "ds"], "left_anti")
        .select("series", "ds", "yhat")
        .withColumn("model", F.lit("trend_seasonal"))
    )
    pairs = held.join(back, ["series", "ds"]).select("series", "model", "y", "yhat")
    return write_tables(
        spark,
        {
            "decomposition": series.seasonal_decompose(dense, keys),
            "forecasts": arima.select("series", "model", "ds", "yhat", F.lit(None).cast("double").alias("yhat_lower"),
                                      F.lit(None).cast("double").alias("yhat_upper"))
            .unionByName(trend.withColumn("model", F.lit("trend_seasonal"))),
            "holdout_errors": evaluation.forecast_errors(pairs, ["series", "model"]),
        },
        f"{out_dir}/tables",
    )
