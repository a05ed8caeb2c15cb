"""Margins from the cost price list: per product and customer, per product, overall.

The price list has one cost for a product and calendar month, corrected by later
entries.  It is small (products times months) and is broadcast behind a check of its
size, so lines get their cost where they are read and only partial sums are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import line_revenue, month_text
from tillroll.session import if_small

MONEY = "decimal(38,3)"


def valid_costs(cost_prices: DataFrame) -> DataFrame:
    """The cost that counts for each product and month: of the entries with a cost,
    the newest (largest ``entry_id``)."""
    return (
        cost_prices.where(F.col("unit_cost").isNotNull())
        .groupBy("stock_code", month_text("month").alias("month"))
        .agg(F.max_by("unit_cost", "entry_id").alias("unit_cost"))
    )


def with_unit_cost(lines: DataFrame, cost_prices: DataFrame) -> DataFrame:
    """``lines`` with ``unit_cost``: 0 where the price is 0 (a stock adjustment, not a
    sale), else the cost valid in the month of the invoice; null where there is none."""
    costs = valid_costs(cost_prices).select(
        F.col("stock_code").alias("_code"), F.col("month").alias("_month"), F.col("unit_cost").alias("_cost")
    )
    held = (lines["stock_code"] == F.col("_code")) & (month_text(lines["invoice_ts"]) == F.col("_month"))
    cost = F.when(F.col("price") == 0, F.lit(0)).otherwise(F.col("_cost")).cast("decimal(12,3)")
    return lines.join(if_small(costs), held, "left").withColumn("unit_cost", cost).drop("_code", "_month", "_cost")


def _margin_pct() -> Column:
    """Margin as a percentage of the revenue whose costs are known."""
    costed = F.col("revenue") - F.col("uncosted_revenue")
    return F.when(costed > 0, 100.0 * F.col("margin").cast("double") / costed.cast("double")).alias("margin_pct")


def customer_margin(lines: DataFrame, cost_prices: DataFrame) -> DataFrame:
    """Per product and customer (guests are one group): revenue, the part of it
    without a known cost, and the margin on the rest (null if there is none)."""
    known = F.col("unit_cost").isNotNull()
    revenue = line_revenue(lines)
    sums = with_unit_cost(lines, cost_prices).groupBy("stock_code", "customer_id").agg(
        F.sum(revenue).cast(MONEY).alias("revenue"),
        F.coalesce(F.sum(F.when(~known, revenue)), F.lit(0)).cast(MONEY).alias("uncosted_revenue"),
        F.sum(F.when(known, F.col("quantity") * (F.col("price") - F.col("unit_cost")))).cast(MONEY).alias("margin"),
    )
    return sums.select("*", _margin_pct())


def margin_totals(margins: DataFrame, keys: list[str]) -> DataFrame:
    """``customer_margin`` added up per ``keys``: per product, per customer or, without
    keys, over everything (one row, the margin percentage of a report)."""
    money = ["revenue", "uncosted_revenue", "margin"]
    return margins.groupBy(*keys).agg(*[F.sum(c).cast(MONEY).alias(c) for c in money]).select("*", _margin_pct())


# Reference SQL (DuckDB dialect) over views named ``invoice_lines`` and ``cost_prices``.

COSTED_LINES_SQL = """
SELECT l.*, CASE WHEN l.price = 0 THEN 0 ELSE c.unit_cost END AS unit_cost
FROM invoice_lines l
LEFT JOIN (SELECT stock_code, date_trunc('month', month) AS month, arg_max(unit_cost, entry_id) AS unit_cost
           FROM cost_prices WHERE unit_cost IS NOT NULL GROUP BY ALL) c
  ON c.stock_code = l.stock_code AND c.month = date_trunc('month', l.invoice_ts)
"""

CUSTOMER_MARGIN_SQL = f"""
WITH s AS (SELECT stock_code, customer_id, CAST(sum(quantity * price) AS DECIMAL(38,3)) AS revenue,
                  CAST(coalesce(sum(quantity * price) FILTER (WHERE unit_cost IS NULL), 0) AS DECIMAL(38,3)) AS uncosted_revenue,
                  CAST(sum(quantity * (price - unit_cost)) AS DECIMAL(38,3)) AS margin
           FROM ({COSTED_LINES_SQL}) GROUP BY ALL)
SELECT *, CASE WHEN revenue - uncosted_revenue > 0
               THEN 100 * CAST(margin AS DOUBLE) / CAST(revenue - uncosted_revenue AS DOUBLE) END AS margin_pct
FROM s
"""
