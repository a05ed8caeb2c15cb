"""Sales KPIs, product and country rankings.

Revenue is ``quantity * price`` kept as an exact decimal, so sums do not
depend on partitioning or task order.  Every aggregate here is a hash
aggregate with a map-side partial step; a hot customer or country is folded
into one partial row per task before the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import line_revenue, whole_days_between

# Placeholder product economics of the dashboard: no returns, flat 30% margin.
DEFAULT_RETURN_RATE = 0.0
DEFAULT_MARGIN_RATE = Decimal("0.30")



def total_sales_col(lines: DataFrame) -> Column:
    """Sum of line revenue, 0 over no lines."""
    return F.coalesce(F.sum(line_revenue(lines)), F.lit(Decimal("0.000"))).cast("decimal(38,3)")


def kpis(lines: DataFrame) -> DataFrame:
    """One row: total sales, distinct orders, distinct customers, average order value.

    Repeated lines count every time; lines without a customer count toward
    sales and orders.  Distinct counts are exact.
    """
    agg = lines.agg(
        total_sales_col(lines).alias("total_sales"),
        F.count_distinct("invoice").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
    )
    return agg.select(
        "total_sales",
        "total_orders",
        "total_customers",
        F.when(F.col("total_orders") > 0, F.col("total_sales").cast("double") / F.col("total_orders"))
        .otherwise(F.lit(0.0))
        .alias("aov"),
    )


def approx_kpis(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """KPIs with HyperLogLog++ distinct counts (relative standard deviation ``rsd``).

    The sketches merge map-side, so the cost is one pass and one tiny shuffle
    however many distinct invoices there are.
    """
    agg = lines.agg(
        total_sales_col(lines).alias("total_sales"),
        F.approx_count_distinct("invoice", rsd).cast("double").alias("approx_orders"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
    )
    return agg.select(
        "total_sales",
        "approx_orders",
        "approx_customers",
        F.when(F.col("approx_orders") > 0, F.col("total_sales").cast("double") / F.col("approx_orders"))
        .otherwise(F.lit(0.0))
        .alias("approx_aov"),
    )


def product_metrics(
    lines: DataFrame,
    margin_rate: Decimal = DEFAULT_MARGIN_RATE,
    return_rate: float = DEFAULT_RETURN_RATE,
) -> DataFrame:
    """Per (stock code, description): revenue, units, distinct orders and the
    placeholder return rate and margin.  A null description is its own group."""
    agg = lines.groupBy("stock_code", "description").agg(
        F.sum(line_revenue(lines)).cast("decimal(38,3)").alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("quantity_sold"),
        F.count_distinct("invoice").alias("num_orders"),
    )
    return agg.select(
        "stock_code",
        "description",
        "total_revenue",
        "quantity_sold",
        "num_orders",
        F.lit(float(return_rate)).alias("return_rate"),
        (F.col("total_revenue") * F.lit(Decimal(margin_rate))).cast("decimal(38,4)").alias("margin"),
    )


def avg_margin_pct(lines: DataFrame, margin_rate: Decimal = DEFAULT_MARGIN_RATE) -> DataFrame:
    """One row: 100 * total product margin / total sales, 0 unless sales are positive.

    Margins are a flat rate of each product's revenue, so their exact decimal
    sum equals the rate times total sales; one global aggregate suffices and
    no per-product shuffle is needed.
    """
    agg = lines.agg(total_sales_col(lines).alias("total_sales"))
    margin = F.col("total_sales") * F.lit(Decimal(margin_rate))
    return agg.select(
        F.when(F.col("total_sales") > 0, F.lit(100.0) * margin.cast("double") / F.col("total_sales").cast("double"))
        .otherwise(F.lit(0.0))
        .alias("avg_margin_pct")
    )


def country_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per non-null country as stored, descending (ties by country)."""
    return (
        lines.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.sum(line_revenue(lines)).cast("decimal(38,3)").alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc("country"))
    )


def top_products(lines: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` products with the most revenue, labelled by description or
    else stock code."""
    return top_products_of(product_metrics(lines), k)


def top_products_of(products: DataFrame, k: int = 15) -> DataFrame:
    """Top ``k`` rows of a product-metrics table.  ``orderBy(...).limit(k)``
    plans as a per-task top-k, so only k rows per task are shuffled."""
    order = F.desc("total_revenue"), F.asc("stock_code"), F.asc_nulls_first("description")
    top = products.orderBy(*order).limit(k)
    # The window below runs over at most k rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "stock_code",
        "description",
        F.coalesce("description", "stock_code").alias("label"),
        "total_revenue",
    )


def top_countries(lines: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` countries with the most revenue."""
    return top_countries_of(country_revenue(lines), k)


def top_countries_of(countries: DataFrame, k: int = 15) -> DataFrame:
    """Top ``k`` rows of a country-revenue table."""
    order = F.desc("revenue"), F.asc("country")
    top = countries.orderBy(*order).limit(k)
    # The window below runs over at most k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "country", "revenue")


def product_return_rates(lines: DataFrame) -> DataFrame:
    """Per stock code: units sold on ordinary invoices, units returned on
    cancellation invoices (invoice text starting with ``C``), and their
    ratio (null when nothing was sold), the measured counterpart of the
    placeholder return rate of ``product_metrics``.  One hash aggregate
    keyed by stock code, partial before the shuffle."""
    cancelled = F.col("invoice").startswith("C")
    agg = lines.groupBy("stock_code").agg(
        F.coalesce(F.sum(F.when(~cancelled & (F.col("quantity") > 0), F.col("quantity"))), F.lit(0))
        .cast("bigint")
        .alias("units_sold"),
        F.coalesce(F.sum(F.when(cancelled & (F.col("quantity") < 0), -F.col("quantity"))), F.lit(0))
        .cast("bigint")
        .alias("units_returned"),
    )
    return agg.select(
        "stock_code",
        "units_sold",
        "units_returned",
        F.when(F.col("units_sold") > 0, F.col("units_returned") / F.col("units_sold")).alias("return_rate"),
    )


# Abbreviations and older names of countries, by normalised spelling
# (lower case, single spaces), and the normalised name they stand for.
COUNTRY_ALIASES = {
    "uk": "united kingdom",
    "u.k.": "united kingdom",
    "great britain": "united kingdom",
    "eire": "ireland",
    "usa": "united states",
    "rsa": "south africa",
}


def country_key(col: str = "country", aliases: dict[str, str] | None = None) -> Column:
    """Normalised country: white space trimmed and collapsed, lower case,
    abbreviations mapped through ``aliases``."""
    aliases = COUNTRY_ALIASES if aliases is None else aliases
    norm = F.lower(F.regexp_replace(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""), r"\s+", " "))
    if not aliases:
        return norm
    mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.coalesce(mapping[norm], norm)


def country_canonical_revenue(lines: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Revenue per country after folding spellings together.

    Spellings that normalise to the same key are one country, named by its
    most frequent trimmed spelling (by lines; ties to the smaller text).
    The lines are reduced to one row per stored spelling by a partial
    aggregate; naming and folding then work on those few rows.
    """
    # Aggregate by the stored spelling first: the normalising expressions
    # then run once per distinct spelling, not once per line.
    raw = (
        lines.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count("*").alias("n"), F.sum(line_revenue(lines)).alias("rev"))
    )
    keyed = raw.select(
        country_key("country", aliases).alias("key"),
        F.regexp_replace(F.col("country"), r"^\s+|\s+$", "").alias("spelling"),
        "n",
        "rev",
    )
    spellings = keyed.groupBy("key", "spelling").agg(F.sum("n").alias("n"), F.sum("rev").alias("rev"))
    w = Window.partitionBy("key").orderBy(F.desc("n"), F.asc("spelling"))
    named = spellings.withColumn("_r", F.row_number().over(w))
    return (
        named.groupBy("key")
        .agg(
            F.max_by("spelling", F.when(F.col("_r") == 1, 1).otherwise(0)).alias("country"),
            F.sum("rev").cast("decimal(38,3)").alias("revenue"),
            F.array_sort(F.collect_list("spelling")).alias("spellings"),
            # Blank names are dropped here, on the folded rows: a filter on
            # the key itself would be pushed below the first aggregate and
            # evaluated once per line.
            F.max(F.length("key")).alias("_key_length"),
        )
        .where(F.col("_key_length") > 0)
        .select("country", "revenue", "spellings")
        .orderBy(F.desc("revenue"), F.asc("country"))
    )


def product_canonical_metrics(lines: DataFrame) -> DataFrame:
    """Product metrics per stock code, whatever the description typed.

    The description shown is the most frequent spelling among the code's
    lines after trimming and collapsing white space (ties to the smaller
    text; null when the code never has one); ``spellings`` lists the
    distinct stored spellings.  Revenue, units and distinct orders are one
    aggregate keyed by stock code; the naming step ranks only the distinct
    spellings.
    """
    clean = F.regexp_replace(F.regexp_replace(F.col("description"), r"^\s+|\s+$", ""), r"\s+", " ")
    totals = lines.groupBy("stock_code").agg(
        F.sum(line_revenue(lines)).cast("decimal(38,3)").alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("quantity_sold"),
        F.count_distinct("invoice").alias("num_orders"),
    )
    spellings = (
        lines.where(F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(F.count("*").alias("n"))
        .withColumn("clean", clean)
    )
    votes = spellings.groupBy("stock_code", "clean").agg(F.sum("n").alias("n"))
    # Blank spellings rank last and name nothing; ordering rather than a
    # filter keeps the folding on distinct spellings (a filter on ``clean``
    # would be pushed below the aggregates and run once per line).
    w = Window.partitionBy("stock_code").orderBy((F.col("clean") == "").asc(), F.desc("n"), F.asc("clean"))
    names = votes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        "stock_code", F.when(F.col("clean") != "", F.col("clean")).alias("description")
    )
    listed = spellings.groupBy("stock_code").agg(F.array_sort(F.collect_list("description")).alias("spellings"))
    return (
        totals.join(names, "stock_code", "left")
        .join(listed, "stock_code", "left")
        .select(
            "stock_code",
            "description",
            "total_revenue",
            "quantity_sold",
            "num_orders",
            F.coalesce("spellings", F.array().cast("array<string>")).alias("spellings"),
        )
    )


def product_return_matches(lines: DataFrame) -> DataFrame:
    """Each returned line matched to the sale it most likely reverses.

    A return is a line of a cancellation invoice (text starting with ``C``)
    with negative quantity; its sale is the latest line of an ordinary
    invoice with positive quantity for the same customer and stock code at
    or before the return's time (ties to the larger invoice text).  Lines
    without customer or time take no part.

    This is an as-of join written as one window: sales and returns of a
    (customer, stock code) are ordered by time, sales first at equal times,
    and each return takes the last sale seen so far.  Only that pair's lines
    share a task, never all lines of a customer.
    """
    cancelled = F.col("invoice").startswith("C")
    base = lines.where(F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull())
    sales_ = base.where(~cancelled & (F.col("quantity") > 0)).select(
        "customer_id", "stock_code", "invoice_ts", F.lit(0).alias("kind"), "invoice",
        F.lit(None).cast("bigint").alias("returned"),
    )
    returns = base.where(cancelled & (F.col("quantity") < 0)).select(
        "customer_id", "stock_code", "invoice_ts", F.lit(1).alias("kind"), "invoice",
        (-F.col("quantity")).alias("returned"),
    )
    w = (
        Window.partitionBy("customer_id", "stock_code")
        .orderBy("invoice_ts", "kind", "invoice")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sale = F.when(F.col("kind") == 0, F.struct(F.col("invoice").alias("inv"), F.col("invoice_ts").alias("ts")))
    matched = sales_.unionByName(returns).withColumn("_sale", F.last(sale, ignorenulls=True).over(w))
    return matched.where(F.col("kind") == 1).select(
        F.col("invoice").alias("return_invoice"),
        "stock_code",
        "customer_id",
        F.col("invoice_ts").alias("return_ts"),
        "returned",
        F.col("_sale.inv").alias("sale_invoice"),
        F.col("_sale.ts").alias("sale_ts"),
        whole_days_between(F.col("_sale.ts"), F.col("invoice_ts")).alias("days_to_return"),
    )


# Reference SQL (DuckDB dialect) over a view named ``invoice_lines``; the
# tests compare each operator with its statement.

KPIS_SQL = """
SELECT CAST(coalesce(sum(quantity * price), 0) AS DECIMAL(38,3)) AS total_sales,
       count(DISTINCT invoice) AS total_orders,
       count(DISTINCT customer_id) AS total_customers,
       CASE WHEN count(DISTINCT invoice) > 0
            THEN CAST(coalesce(sum(quantity * price), 0) AS DOUBLE) / count(DISTINCT invoice)
            ELSE 0.0 END AS aov
FROM invoice_lines
"""

PRODUCT_METRICS_SQL = """
SELECT stock_code, description,
       CAST(sum(quantity * price) AS DECIMAL(38,3)) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS quantity_sold,
       count(DISTINCT invoice) AS num_orders,
       CAST(0.0 AS DOUBLE) AS return_rate,
       CAST(0.30 * sum(quantity * price) AS DECIMAL(38,4)) AS margin
FROM invoice_lines
GROUP BY stock_code, description
"""

AVG_MARGIN_PCT_SQL = f"""
WITH p AS ({PRODUCT_METRICS_SQL}),
     t AS (SELECT coalesce(sum(quantity * price), 0) AS s FROM invoice_lines)
SELECT CASE WHEN t.s > 0
            THEN 100.0 * CAST((SELECT sum(margin) FROM p) AS DOUBLE) / CAST(t.s AS DOUBLE)
            ELSE 0.0 END AS avg_margin_pct
FROM t
"""

COUNTRY_REVENUE_SQL = """
SELECT country, CAST(sum(quantity * price) AS DECIMAL(38,3)) AS revenue
FROM invoice_lines
WHERE country IS NOT NULL
GROUP BY country
ORDER BY revenue DESC, country
"""

TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, stock_code, description NULLS FIRST) AS INTEGER) AS rank,
       stock_code, description, coalesce(description, stock_code) AS label, total_revenue
FROM ({PRODUCT_METRICS_SQL})
ORDER BY rank
LIMIT 15
"""

TOP_COUNTRIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, country) AS INTEGER) AS rank, country, revenue
FROM ({COUNTRY_REVENUE_SQL})
ORDER BY rank
LIMIT 15
"""

PRODUCT_RETURN_RATES_SQL = """
WITH a AS (
  SELECT stock_code,
         CAST(coalesce(sum(quantity) FILTER (WHERE NOT starts_with(invoice, 'C') AND quantity > 0), 0) AS BIGINT)
           AS units_sold,
         CAST(coalesce(sum(-quantity) FILTER (WHERE starts_with(invoice, 'C') AND quantity < 0), 0) AS BIGINT)
           AS units_returned
  FROM invoice_lines GROUP BY stock_code)
SELECT stock_code, units_sold, units_returned,
       CASE WHEN units_sold > 0 THEN units_returned / units_sold END AS return_rate
FROM a
"""

COUNTRY_CANONICAL_REVENUE_SQL = """
WITH k AS (
  SELECT CASE lower(regexp_replace(regexp_replace(country, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))
              WHEN 'uk' THEN 'united kingdom' WHEN 'u.k.' THEN 'united kingdom'
              WHEN 'great britain' THEN 'united kingdom' WHEN 'eire' THEN 'ireland'
              WHEN 'usa' THEN 'united states' WHEN 'rsa' THEN 'south africa'
              ELSE lower(regexp_replace(regexp_replace(country, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) END AS key,
         regexp_replace(country, '^\\s+|\\s+$', '', 'g') AS spelling,
         quantity * price AS rev
  FROM invoice_lines WHERE country IS NOT NULL),
  s AS (SELECT key, spelling, count(*) AS n, sum(rev) AS rev FROM k WHERE key <> '' GROUP BY key, spelling),
  r AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY n DESC, spelling) AS rn FROM s)
SELECT max(spelling) FILTER (WHERE rn = 1) AS country, CAST(sum(rev) AS DECIMAL(38,3)) AS revenue,
       list_sort(list(spelling)) AS spellings
FROM r GROUP BY key
ORDER BY revenue DESC, country
"""

PRODUCT_CANONICAL_METRICS_SQL = """
WITH t AS (SELECT stock_code, CAST(sum(quantity * price) AS DECIMAL(38,3)) AS total_revenue,
                  CAST(sum(quantity) AS BIGINT) AS quantity_sold, count(DISTINCT invoice) AS num_orders
           FROM invoice_lines GROUP BY stock_code),
     s AS (SELECT stock_code, description, count(*) AS n,
                  regexp_replace(regexp_replace(description, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS clean
           FROM invoice_lines WHERE description IS NOT NULL GROUP BY stock_code, description),
     v AS (SELECT stock_code, clean, sum(n) AS n FROM s WHERE clean <> '' GROUP BY stock_code, clean),
     nm AS (SELECT stock_code, clean AS description FROM v
            QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, clean) = 1),
     l AS (SELECT stock_code, list_sort(list(description)) AS spellings FROM s GROUP BY stock_code)
SELECT t.stock_code, nm.description, t.total_revenue, t.quantity_sold, t.num_orders,
       coalesce(l.spellings, CAST([] AS VARCHAR[])) AS spellings
FROM t LEFT JOIN nm USING (stock_code) LEFT JOIN l USING (stock_code)
"""

PRODUCT_RETURN_MATCHES_SQL = """
WITH b AS (SELECT * FROM invoice_lines WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL),
     sl AS (SELECT customer_id, stock_code, invoice_ts, max(invoice) AS invoice FROM b
            WHERE NOT starts_with(invoice, 'C') AND quantity > 0 GROUP BY ALL),
     r AS (SELECT invoice, stock_code, customer_id, invoice_ts, -quantity AS returned FROM b
           WHERE starts_with(invoice, 'C') AND quantity < 0)
SELECT r.invoice AS return_invoice, r.stock_code, r.customer_id, r.invoice_ts AS return_ts, r.returned,
       sl.invoice AS sale_invoice, sl.invoice_ts AS sale_ts,
       CAST(floor(epoch(r.invoice_ts - sl.invoice_ts) / 86400) AS INTEGER) AS days_to_return
FROM r ASOF LEFT JOIN sl
  ON r.customer_id = sl.customer_id AND r.stock_code = sl.stock_code AND r.invoice_ts >= sl.invoice_ts
"""
