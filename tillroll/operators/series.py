"""Monthly revenue series: sparse, dense, per key, naive forecasts and
additive seasonal decomposition.

Lines are first reduced to one row per (key, month) with a partial
aggregate, so everything after that point works on a table whose size is the
number of series times the number of months.  Windows are partitioned by the
series keys; the global series (no keys) is a single window over its months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import line_revenue, month_start, month_text

MONEY = "decimal(38,3)"


def _keys(keys: Sequence[str] | str | None) -> list[str]:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per observed month as ``ds`` (``yyyy-MM``) and ``y``.

    Undated lines form one row with a null ``ds``, ordered last, so the rows
    add up to total sales.
    """
    return (
        lines.groupBy(month_text("invoice_ts").alias("ds"))
        .agg(F.sum(line_revenue(lines)).cast(MONEY).alias("y"))
        .orderBy(F.asc_nulls_last("ds"))
    )


def monthly_totals(
    lines: DataFrame,
    keys: Sequence[str] | str | None = None,
    with_units: bool = False,
) -> DataFrame:
    """Revenue (and units) per key and observed month; ``month`` is the first
    day.  Undated lines and lines with a null key are left out."""
    ks = _keys(keys)
    dated = lines.where(F.col("invoice_ts").isNotNull())
    for k in ks:
        dated = dated.where(F.col(k).isNotNull())
    aggs = [F.sum(line_revenue(lines)).cast(MONEY).alias("y")]
    if with_units:
        aggs.append(F.sum("quantity").cast("bigint").alias("units"))
    return dated.groupBy(*ks, month_start("invoice_ts").alias("month")).agg(*aggs)


def monthly_series(
    lines: DataFrame,
    keys: Sequence[str] | str | None = None,
    with_units: bool = False,
) -> DataFrame:
    """Dense monthly series per key: every month from the key's first to last
    dated month, ``ds`` = month end, empty months 0.

    The calendar is generated per key with ``sequence`` over the key's own
    first and last month and left-joined to the sparse totals on
    (key, month); no cross product is formed.
    """
    ks = _keys(keys)
    totals = monthly_totals(lines, ks, with_units)
    bounds = totals.groupBy(*ks).agg(F.min("month").alias("first"), F.max("month").alias("last"))
    calendar = bounds.select(
        *ks, F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    dense = calendar.join(totals, [*ks, "month"], "left")
    cols = [*ks, F.last_day("month").alias("ds"), F.coalesce("y", F.lit(0).cast(MONEY)).cast(MONEY).alias("y")]
    if with_units:
        cols.append(F.coalesce("units", F.lit(0)).cast("bigint").alias("units"))
    return dense.select(*cols)


def product_monthly_series(lines: DataFrame) -> DataFrame:
    """Dense monthly revenue and units per stock code."""
    return monthly_series(lines, ["stock_code"], with_units=True)


def series_stats(lines: DataFrame) -> DataFrame:
    """One row: number of observed months and the latest month's revenue."""
    monthly = lines.where(F.col("invoice_ts").isNotNull()).groupBy(month_text("invoice_ts").alias("ds")).agg(
        F.sum(line_revenue(lines)).cast(MONEY).alias("y")
    )
    return monthly.agg(
        F.count("*").alias("months"),
        F.coalesce(F.max_by("y", "ds"), F.lit(0).cast(MONEY)).cast(MONEY).alias("latest_revenue"),
    )


def series_stats_by_country(lines: DataFrame) -> DataFrame:
    """Per country: observed months, latest month and its revenue."""
    monthly = (
        lines.where(F.col("invoice_ts").isNotNull() & F.col("country").isNotNull())
        .groupBy("country", month_text("invoice_ts").alias("ds"))
        .agg(F.sum(line_revenue(lines)).cast(MONEY).alias("y"))
    )
    return monthly.groupBy("country").agg(
        F.count("*").alias("months"),
        F.max("ds").alias("latest_month"),
        F.max_by("y", "ds").cast(MONEY).alias("latest_revenue"),
    )


def _naive_history(totals: DataFrame, ks: list[str]) -> DataFrame:
    """Observed months per key with the previous observed month's revenue."""
    w = Window.partitionBy(*ks).orderBy("month")
    n = F.count("*").over(Window.partitionBy(*ks))
    prev = F.lag("y").over(w)
    return totals.select(
        *ks,
        "month",
        "y",
        F.when(n == 1, F.lit(None).cast(MONEY)).otherwise(F.coalesce(prev, F.col("y"))).alias("yhat"),
        n.alias("n"),
    )


def naive_fit(lines: DataFrame) -> DataFrame:
    """In-sample naive forecast: each observed month predicted by the
    previous observed month; the first by itself; a lone month gets null."""
    totals = monthly_totals(lines)
    hist = _naive_history(totals, [])
    return hist.select(month_text("month").alias("ds"), "y", "yhat").orderBy("ds")


def naive_forecast(
    lines: DataFrame,
    keys: Sequence[str] | str | None = None,
    min_horizon: int = 3,
    horizon_share: float = 0.15,
) -> DataFrame:
    """Naive fit on observed months plus ``max(min_horizon, floor(share * n))``
    future month ends carrying the last observed revenue, per key."""
    ks = _keys(keys)
    hist = _naive_history(monthly_totals(lines, ks), ks)
    history = hist.select(*ks, F.last_day("month").alias("ds"), "y", "yhat")
    # Without keys this is a global aggregate, which yields a row even when
    # there is no history; such a row has no last month and is dropped.
    last = hist.groupBy(*ks).agg(
        F.max("month").alias("last_month"),
        F.max_by("y", "month").alias("last_y"),
        F.first("n").alias("n"),
    ).where(F.col("last_month").isNotNull())
    horizon = F.greatest(F.lit(min_horizon), F.floor(F.col("n") * F.lit(horizon_share)).cast("int"))
    future = last.select(
        *ks,
        F.explode(F.sequence(F.lit(1), horizon)).alias("step"),
        "last_month",
        "last_y",
    ).select(
        *ks,
        F.last_day(F.add_months("last_month", F.col("step"))).alias("ds"),
        F.lit(None).cast(MONEY).alias("y"),
        F.col("last_y").cast(MONEY).alias("yhat"),
    )
    return history.unionByName(future)


def seasonal_decompose(
    series: DataFrame,
    keys: Sequence[str] | str | None = None,
    period: int = 12,
) -> DataFrame:
    """Additive decomposition of dense series (``keys``, ``ds``, ``y``).

    trend = centred 2 x ``period`` moving average (null for the first and
    last period/2 points); seasonal = per-phase mean of ``y - trend``,
    centred to sum to zero over one period; resid = y - trend - seasonal.
    Series shorter than two periods get null components.
    """
    ks = _keys(keys)
    half = period // 2
    w = Window.partitionBy(*ks).orderBy("ds")
    y = F.col("y").cast("double")
    base = series.select(
        *ks,
        "ds",
        y.alias("y"),
        (F.row_number().over(w) - 1).alias("t"),
        F.count("*").over(Window.partitionBy(*ks)).alias("n"),
        F.sum(y).over(w.rowsBetween(-half, half)).alias("s"),
        F.lag(y, half).over(w).alias("lo"),
        F.lead(y, half).over(w).alias("hi"),
    )
    trend = F.when(
        (F.col("n") >= 2 * period) & F.col("lo").isNotNull() & F.col("hi").isNotNull(),
        (F.col("s") - 0.5 * (F.col("lo") + F.col("hi"))) / period,
    )
    with_trend = base.select(*ks, "ds", "y", "n", (F.col("t") % period).alias("phase"), trend.alias("trend"))
    phases = (
        with_trend.where(F.col("trend").isNotNull())
        .groupBy(*ks, "phase")
        .agg(F.avg(F.col("y") - F.col("trend")).alias("a"))
    )
    phases = phases.select(
        *ks, "phase", (F.col("a") - F.avg("a").over(Window.partitionBy(*ks))).alias("seasonal")
    )
    out = with_trend.join(phases, [*ks, "phase"], "left")
    seasonal = F.when(F.col("n") >= 2 * period, F.col("seasonal"))
    return out.select(
        *ks,
        "ds",
        "y",
        "trend",
        seasonal.alias("seasonal"),
        (F.col("y") - F.col("trend") - seasonal).alias("resid"),
    )


# Reference SQL (DuckDB dialect) over a view named ``invoice_lines``.

MONTHLY_REVENUE_SQL = """
SELECT strftime(invoice_ts, '%Y-%m') AS ds, CAST(sum(quantity * price) AS DECIMAL(38,3)) AS y
FROM invoice_lines
GROUP BY 1
ORDER BY ds NULLS LAST
"""


def _dense_series_sql(key: str | None, units: bool = False) -> str:
    k = f"{key}, " if key else ""
    kn = f" AND {key} IS NOT NULL" if key else ""
    on = f"c.{key} = t.{key} AND " if key else ""
    u_in = ", sum(quantity) AS units" if units else ""
    u_out = ", CAST(coalesce(t.units, 0) AS BIGINT) AS units" if units else ""
    group = "GROUP BY ALL"
    return f"""
WITH t AS (SELECT {k}CAST(date_trunc('month', invoice_ts) AS DATE) AS m, sum(quantity * price) AS y{u_in}
           FROM invoice_lines WHERE invoice_ts IS NOT NULL{kn} {group}),
     b AS (SELECT {k}min(m) AS lo, max(m) AS hi FROM t {group}),
     c AS (SELECT {k}CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM b)
SELECT {"c." + key + ", " if key else ""}last_day(c.m) AS ds, CAST(coalesce(t.y, 0) AS DECIMAL(38,3)) AS y{u_out}
FROM c LEFT JOIN t ON {on}c.m = t.m
"""


MONTHLY_SERIES_SQL = _dense_series_sql(None)
MONTHLY_SERIES_BY_COUNTRY_SQL = _dense_series_sql("country")
PRODUCT_MONTHLY_SERIES_SQL = _dense_series_sql("stock_code", units=True)

SERIES_STATS_SQL = """
WITH m AS (SELECT strftime(invoice_ts, '%Y-%m') AS ds, sum(quantity * price) AS y
           FROM invoice_lines WHERE invoice_ts IS NOT NULL GROUP BY 1)
SELECT count(*) AS months, CAST(coalesce(arg_max(y, ds), 0) AS DECIMAL(38,3)) AS latest_revenue FROM m
"""

SERIES_STATS_BY_COUNTRY_SQL = """
WITH m AS (SELECT country, strftime(invoice_ts, '%Y-%m') AS ds, sum(quantity * price) AS y
           FROM invoice_lines WHERE invoice_ts IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2)
SELECT country, count(*) AS months, max(ds) AS latest_month,
       CAST(arg_max(y, ds) AS DECIMAL(38,3)) AS latest_revenue
FROM m GROUP BY country
"""

NAIVE_FIT_SQL = """
WITH m AS (SELECT strftime(invoice_ts, '%Y-%m') AS ds, sum(quantity * price) AS y
           FROM invoice_lines WHERE invoice_ts IS NOT NULL GROUP BY 1)
SELECT ds, CAST(y AS DECIMAL(38,3)) AS y,
       CAST(CASE WHEN count(*) OVER () = 1 THEN NULL ELSE coalesce(lag(y) OVER (ORDER BY ds), y) END
            AS DECIMAL(38,3)) AS yhat
FROM m ORDER BY ds
"""


def _naive_forecast_sql(key: str | None) -> str:
    k = f"{key}, " if key else ""
    kn = f" AND {key} IS NOT NULL" if key else ""
    part = f"PARTITION BY {key} " if key else ""
    return f"""
WITH m AS (SELECT {k}CAST(date_trunc('month', invoice_ts) AS DATE) AS mo, sum(quantity * price) AS y
           FROM invoice_lines WHERE invoice_ts IS NOT NULL{kn} GROUP BY ALL),
     h AS (SELECT {k}mo, y, count(*) OVER ({part}) AS n,
                  CASE WHEN count(*) OVER ({part}) = 1 THEN NULL
                       ELSE coalesce(lag(y) OVER ({part}ORDER BY mo), y) END AS yhat FROM m),
     l AS (SELECT {k}max(mo) AS lm, arg_max(y, mo) AS ly, max(n) AS n FROM h GROUP BY ALL),
     f AS (SELECT {k}last_day(lm + to_months(CAST(i AS INTEGER))) AS ds, ly AS yhat
           FROM l, range(1, CAST(greatest(3, floor(0.15 * n)) AS BIGINT) + 1) AS r(i))
SELECT {k}last_day(mo) AS ds, CAST(y AS DECIMAL(38,3)) AS y, CAST(yhat AS DECIMAL(38,3)) AS yhat FROM h
UNION ALL
SELECT {k}ds, CAST(NULL AS DECIMAL(38,3)) AS y, CAST(yhat AS DECIMAL(38,3)) AS yhat FROM f
"""


NAIVE_FORECAST_SQL = _naive_forecast_sql(None)
NAIVE_FORECAST_BY_COUNTRY_SQL = _naive_forecast_sql("country")


def _decompose_sql(key: str | None, dense_sql: str) -> str:
    k = f"{key}, " if key else ""
    part = f"PARTITION BY {key} " if key else ""
    return f"""
WITH s AS ({dense_sql}),
     b AS (SELECT {k}ds, CAST(y AS DOUBLE) AS y,
                  row_number() OVER ({part}ORDER BY ds) - 1 AS t,
                  count(*) OVER ({part}) AS n,
                  sum(CAST(y AS DOUBLE)) OVER ({part}ORDER BY ds ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) AS s13,
                  lag(CAST(y AS DOUBLE), 6) OVER ({part}ORDER BY ds) AS lo,
                  lead(CAST(y AS DOUBLE), 6) OVER ({part}ORDER BY ds) AS hi
           FROM s),
     tr AS (SELECT {k}ds, y, n, t % 12 AS ph,
                   CASE WHEN n >= 24 AND lo IS NOT NULL AND hi IS NOT NULL
                        THEN (s13 - 0.5 * (lo + hi)) / 12 END AS trend
            FROM b),
     a AS (SELECT {k}ph, avg(y - trend) AS a FROM tr WHERE trend IS NOT NULL GROUP BY ALL),
     sa AS (SELECT {k}ph, a - avg(a) OVER ({part}) AS seas FROM a)
SELECT {"tr." + key + ", " if key else ""}tr.ds, tr.y, tr.trend,
       CASE WHEN tr.n >= 24 THEN sa.seas END AS seasonal,
       tr.y - tr.trend - CASE WHEN tr.n >= 24 THEN sa.seas END AS resid
FROM tr LEFT JOIN sa ON {"tr." + key + " = sa." + key + " AND " if key else ""}tr.ph = sa.ph
"""


SEASONAL_DECOMPOSE_SQL = _decompose_sql(None, MONTHLY_SERIES_SQL)
SEASONAL_DECOMPOSE_BY_COUNTRY_SQL = _decompose_sql("country", MONTHLY_SERIES_BY_COUNTRY_SQL)
