"""Why revenue changed from one year to the next: volumes, prices, or products that
came and went.

Both years are summed in one pass per country and product.  The effects of a row add
up to its change in revenue, so they can be summed over countries or products.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import line_revenue, month_start

MONEY = "decimal(38,3)"
EFFECTS = ["volume_effect", "price_effect", "range_effect"]


def revenue_bridge(lines: DataFrame) -> DataFrame:
    """Revenue and units of two years per country and product, with the three effects.

    The year is the twelve calendar months before that of the latest invoice, which may
    be incomplete.  Undated lines and lines of price 0 take no part; a null country is a
    value of its own.  Volume is valued at the average price of the year before.  Where
    either year has no positive number of units, all of the change is a matter of range.
    """
    month = lines.select(month_start(F.max("invoice_ts"))).scalar()
    start, middle, end = (F.add_months(month, -back).cast("timestamp_ntz") for back in (24, 12, 0))
    ts = F.col("invoice_ts")
    within = lines.where((ts >= start) & (ts < end) & (F.col("price") != 0))
    before = ts < middle

    def total(value: F.Column, chosen: F.Column, kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(chosen, value)), F.lit(0)).cast(kind)

    sums = within.groupBy("country", "stock_code").agg(
        total(line_revenue(lines), before, MONEY).alias("revenue_before"),
        total(line_revenue(lines), ~before, MONEY).alias("revenue"),
        total(F.col("quantity"), before, "bigint").alias("units_before"),
        total(F.col("quantity"), ~before, "bigint").alias("units"),
    )
    old, new = F.col("revenue_before").cast("double"), F.col("revenue").cast("double")
    sold = (F.col("units_before") > 0) & (F.col("units") > 0)
    at_old_price = F.col("units") * old / F.col("units_before")
    by_volume = (F.col("units") - F.col("units_before")) * old / F.col("units_before")
    return sums.select(
        "*",
        F.when(sold, by_volume).otherwise(0.0).alias("volume_effect"),
        F.when(sold, new - at_old_price).otherwise(0.0).alias("price_effect"),
        F.when(sold, 0.0).otherwise((F.col("revenue") - F.col("revenue_before")).cast("double")).alias("range_effect"),
    )


def bridge_totals(bridge: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The bridge summed per ``keys``; without keys, one row."""
    sums = [F.sum(c).alias(c) for c in ["revenue_before", "revenue", *EFFECTS]]
    return bridge.groupBy(*keys).agg(*sums)


# Reference SQL (DuckDB dialect) over a view named ``invoice_lines``.

REVENUE_BRIDGE_SQL = """
WITH m AS (SELECT date_trunc('month', max(invoice_ts)) AS m FROM invoice_lines),
     l AS (SELECT country, stock_code, quantity, quantity * price AS revenue, invoice_ts < m - INTERVAL 12 MONTH AS old
           FROM invoice_lines, m WHERE invoice_ts >= m - INTERVAL 24 MONTH AND invoice_ts < m AND price <> 0),
     s AS (SELECT country, stock_code,
                  CAST(coalesce(sum(revenue) FILTER (WHERE old), 0) AS DECIMAL(38,3)) AS revenue_before,
                  CAST(coalesce(sum(revenue) FILTER (WHERE NOT old), 0) AS DECIMAL(38,3)) AS revenue,
                  CAST(coalesce(sum(quantity) FILTER (WHERE old), 0) AS BIGINT) AS units_before,
                  CAST(coalesce(sum(quantity) FILTER (WHERE NOT old), 0) AS BIGINT) AS units
           FROM l GROUP BY country, stock_code),
     d AS (SELECT *, units_before > 0 AND units > 0 AS sold, CAST(revenue_before AS DOUBLE) AS b, CAST(revenue AS DOUBLE) AS r FROM s)
SELECT country, stock_code, revenue_before, revenue, units_before, units,
       CASE WHEN sold THEN (units - units_before) * b / units_before ELSE 0.0 END AS volume_effect,
       CASE WHEN sold THEN r - units * b / units_before ELSE 0.0 END AS price_effect,
       CASE WHEN sold THEN 0.0 ELSE r - b END AS range_effect
FROM d
"""
