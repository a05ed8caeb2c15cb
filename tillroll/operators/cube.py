"""Revenue, units, orders and customers for every choice of month, country and
product: what a report page shows when its filters are set or left open.

A grouping over three dimensions has eight choices, and orders and customers must
be counted anew in each, as they don't add up.  Spreading every line over eight
groupings and two distinct counts would shuffle it 24 times.  Here the lines are
reduced once to their distinct combinations.  Money and units are then added up from
the totals of the finest grouping.  An order or customer is brought together once per
product, with the months and countries it was seen in (few, whatever the number of
lines), and once over all products; from each such row follow the groups that it
counts in.  A wholesale customer's lines are reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import line_revenue, month_text
from tillroll.session import stored

CHOICES = ["by_month", "by_country", "by_product"]
DIMENSIONS = ["month", "country", "stock_code"]
MONEY = "decimal(38,3)"


def revenue_cube(lines: DataFrame) -> DataFrame:
    """One row per choice of dimensions and combination of their values that occurs.

    ``by_month``, ``by_country`` and ``by_product`` tell which dimensions are chosen; a
    null month (undated lines) or country is a value of its own.  Both distinct counts
    are exact in every row.
    """
    combinations = stored(
        lines.groupBy(month_text("invoice_ts").alias("month"), "country", "stock_code", "invoice", "customer_id").agg(
            F.sum(line_revenue(lines)).cast(MONEY).alias("revenue"), F.sum("quantity").alias("units")
        ),
        "revenue_cube",
    )
    finest = combinations.groupBy(*DIMENSIONS).agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units"))
    totals = finest.cube(*DIMENSIONS).agg(
        *[(F.grouping(d) == 0).alias(c) for c, d in zip(CHOICES, DIMENSIONS)], F.sum("revenue").alias("revenue"), F.sum("units").alias("units")
    )
    parts = [totals, _distinct(combinations, "invoice", "orders"), _distinct(combinations, "customer_id", "customers")]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy(*CHOICES, *DIMENSIONS).agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("units").alias("units"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"),
    )


def _distinct(combinations: DataFrame, what: str, name: str) -> DataFrame:
    """How many values of ``what`` each group of each choice has, as ``name``."""
    known = combinations.where(F.col(what).isNotNull())
    seen = F.collect_set(F.struct("month", "country")).alias("seen")
    by_product = known.groupBy("stock_code", what).agg(seen).select(F.lit(True).alias("by_product"), "stock_code", "seen")
    overall = known.groupBy(what).agg(seen).select(F.lit(False).alias("by_product"), F.lit(None).cast("string").alias("stock_code"), "seen")
    groups = F.concat(
        F.array(_group()),
        F.transform(F.array_distinct("seen.month"), lambda m: _group(month=m)),
        F.transform(F.array_distinct("seen.country"), lambda c: _group(country=c)),
        F.transform("seen", lambda s: _group(month=s["month"], country=s["country"])),
    )
    return (
        by_product.unionByName(overall)
        .select("by_product", "stock_code", F.inline(groups))
        .groupBy(*CHOICES, *DIMENSIONS)
        .agg(F.count("*").alias(name))
    )


def _group(**chosen: Column) -> Column:
    """A group of the choice of the dimensions given."""
    null = F.lit(None).cast("string")
    return F.struct(
        F.lit("month" in chosen).alias("by_month"),
        F.lit("country" in chosen).alias("by_country"),
        chosen.get("month", null).alias("month"),
        chosen.get("country", null).alias("country"),
    )


# Reference SQL (DuckDB dialect) over a view named ``invoice_lines``.

REVENUE_CUBE_SQL = """
SELECT grouping(month) = 0 AS by_month, grouping(country) = 0 AS by_country, grouping(stock_code) = 0 AS by_product,
       month, country, stock_code, CAST(sum(quantity * price) AS DECIMAL(38,3)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT invoice) AS orders, count(DISTINCT customer_id) AS customers
FROM (SELECT *, strftime(invoice_ts, '%Y-%m') AS month FROM invoice_lines)
GROUP BY CUBE (month, country, stock_code)
"""
