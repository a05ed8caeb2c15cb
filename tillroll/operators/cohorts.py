"""Acquisition cohorts and retention.

Lines are reduced first to distinct (customer, month) pairs with a partial
aggregate, which bounds everything after it by customers times active
months.  A customer's cohort is the minimum of their months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import month_start
from tillroll.session import if_small, materialize, stored


def customer_months(lines: DataFrame) -> DataFrame:
    """Distinct (customer_id, month, cohort_month) of dated customer lines.

    The lines are reduced map-side to distinct pairs before the shuffle.
    """
    pairs = (
        lines.where(F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull())
        .select("customer_id", month_start("invoice_ts").alias("month"))
        .distinct()
    )
    # The pairs are at most (customers x months) rows and a customer has at
    # most one row per month, so a window per customer is never skewed.
    first = F.min("month").over(Window.partitionBy("customer_id"))
    return pairs.withColumn("cohort_month", first)


def line_cohort_month(lines: DataFrame) -> DataFrame:
    """Every line with the month of its customer's first dated purchase.

    The per-customer minimum, two numbers a customer, is sent to the lines, which
    then stay where they are.  Beyond some millions of customers the planner chooses
    the join, and adaptive execution splits a hot customer's partition (skew join).
    Lines without a customer stay out of the join, where they would all meet in one
    partition.
    """
    first = (
        lines.where(F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("invoice_ts").alias("_first_ts"))
    )
    first = if_small(stored(first, "first_purchases"), 4_000_000)
    month = month_start("_first_ts").alias("cohort_month")
    tagged = lines.where(F.col("customer_id").isNotNull()).join(first, "customer_id", "left").select(*lines.columns, month)
    guests = lines.where(F.col("customer_id").isNull()).withColumn("_first_ts", F.lit(None).cast("timestamp_ntz"))
    return tagged.unionByName(guests.select(*lines.columns, month))


def cohort_counts(lines: DataFrame) -> DataFrame:
    """Distinct active customers per (cohort month, activity month)."""
    return (
        customer_months(lines)
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("customers"))
    )


def cohort_matrix(lines: DataFrame) -> DataFrame:
    """Every (cohort month, activity month) pair of the observed months, zero
    filled.  The grid is cohorts times calendar months, generated by a
    ``sequence`` over the month span and an equi-join to the observed months.
    """
    # Small (cohorts x months); read for bounds, months and the join.
    counts = materialize(cohort_counts(lines))
    months = counts.select("month").distinct()
    first, last = counts.select(F.min("month")).scalar(), counts.select(F.max("month")).scalar()
    cohorts = counts.select("cohort_month").distinct()
    grid = cohorts.select(
        "cohort_month", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    ).join(months, "month")
    return grid.join(counts, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers")
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Active customers of each cohort by months since its start, as a
    percentage of the cohort's own size, up to the latest activity month."""
    counts = materialize(cohort_counts(lines))
    last = counts.select(F.max("month")).scalar()
    cohorts = counts.select("cohort_month").distinct()
    span = F.months_between(last, F.col("cohort_month")).cast("int")
    grid = cohorts.select("cohort_month", F.explode(F.sequence(F.lit(0), span)).alias("months_since"))
    keyed = counts.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "customers",
    )
    out = grid.join(keyed, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", F.coalesce("customers", F.lit(0)).cast("bigint").alias("active")
    )
    size = keyed.where(F.col("months_since") == 0).select("cohort_month", F.col("customers").alias("size"))
    return out.join(size, "cohort_month", "left").select(
        "cohort_month",
        F.col("months_since").cast("int").alias("months_since"),
        "active",
        (F.lit(100.0) * F.col("active") / F.col("size")).alias("retention_pct"),
    )


def cohort_retention_first_month(lines: DataFrame) -> DataFrame:
    """The grid of ``cohort_matrix`` divided, for every cohort, by its count
    in the earliest activity month (0 for all cohorts but the first).
    Division by 0 gives +inf for active cells and 0 for empty ones."""
    matrix = materialize(cohort_matrix(lines))
    first = matrix.select(F.min("month")).scalar()
    base = matrix.where(F.col("month") == first).select("cohort_month", F.col("customers").alias("d"))
    out = matrix.join(base, "cohort_month", "left")
    d = F.coalesce("d", F.lit(0))
    pct = (
        F.when(d > 0, F.lit(100.0) * F.col("customers") / d)
        .when(F.col("customers") > 0, F.lit(float("inf")))
        .otherwise(F.lit(0.0))
    )
    return out.select("cohort_month", "month", "customers", pct.alias("retention_pct"))


# Reference SQL (DuckDB dialect) over a view named ``invoice_lines``.

LINE_COHORT_MONTH_SQL = """
WITH f AS (SELECT customer_id, min(invoice_ts) AS ft FROM invoice_lines
           WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL GROUP BY customer_id)
SELECT l.invoice, l.stock_code, l.description, l.quantity, l.invoice_ts, l.price, l.customer_id, l.country,
       l.loaded_at, CAST(date_trunc('month', f.ft) AS DATE) AS cohort_month
FROM invoice_lines l LEFT JOIN f ON l.customer_id = f.customer_id
"""

COHORT_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month
           FROM invoice_lines WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL),
     c AS (SELECT customer_id, min(month) AS cohort_month FROM p GROUP BY customer_id)
SELECT cohort_month, month, count(*) AS customers FROM p JOIN c USING (customer_id) GROUP BY cohort_month, month
"""

COHORT_MATRIX_SQL = f"""
WITH cc AS ({COHORT_COUNTS_SQL}),
     cs AS (SELECT DISTINCT cohort_month FROM cc),
     ms AS (SELECT DISTINCT month FROM cc)
SELECT cs.cohort_month, ms.month, CAST(coalesce(cc.customers, 0) AS BIGINT) AS customers
FROM cs CROSS JOIN ms LEFT JOIN cc ON cc.cohort_month = cs.cohort_month AND cc.month = ms.month
"""

COHORT_RETENTION_SQL = f"""
WITH cc AS ({COHORT_COUNTS_SQL}),
     lm AS (SELECT max(month) AS l FROM cc),
     cs AS (SELECT DISTINCT cohort_month FROM cc),
     g AS (SELECT cohort_month, unnest(range(0, datediff('month', cohort_month, l) + 1)) AS k FROM cs, lm),
     kk AS (SELECT cohort_month, datediff('month', cohort_month, month) AS k, customers FROM cc),
     sz AS (SELECT cohort_month, customers AS size FROM kk WHERE k = 0)
SELECT g.cohort_month, CAST(g.k AS INTEGER) AS months_since, CAST(coalesce(kk.customers, 0) AS BIGINT) AS active,
       100.0 * coalesce(kk.customers, 0) / sz.size AS retention_pct
FROM g LEFT JOIN kk ON kk.cohort_month = g.cohort_month AND kk.k = g.k
       LEFT JOIN sz ON sz.cohort_month = g.cohort_month
"""

COHORT_RETENTION_FIRST_MONTH_SQL = f"""
WITH mx AS ({COHORT_MATRIX_SQL}),
     fm AS (SELECT min(month) AS f FROM mx),
     d AS (SELECT cohort_month, customers AS d FROM mx, fm WHERE month = fm.f)
SELECT mx.cohort_month, mx.month, mx.customers,
       CASE WHEN coalesce(d.d, 0) > 0 THEN 100.0 * mx.customers / d.d
            WHEN mx.customers > 0 THEN CAST('inf' AS DOUBLE) ELSE 0.0 END AS retention_pct
FROM mx LEFT JOIN d USING (cohort_month)
"""
