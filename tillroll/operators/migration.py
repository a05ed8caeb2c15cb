"""How customers move between the named segments, month by month.

Scores at a month's end must see only the lines dated up to then.  Scoring the lines
anew for every month would read them as often as there are months.  Here lines are
reduced once to what each customer did in each month; running totals give every
customer's recency, frequency and monetary value at each month's end, and one global
order per measure, with the month as its first key, ranks all months at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import line_revenue, month_start, whole_days_between
from tillroll.operators.customers import MONEY, SCORE_COLUMNS, degenerate, quartile_bin, rank_score, segment_col
from tillroll.operators.ranking import global_rank, interpolated
from tillroll.session import stored

QUARTERS = (0.0, 0.25, 0.5, 0.75, 1.0)


def _kept_up(df: DataFrame, keys: Sequence[str], last: F.Column) -> DataFrame:
    """Each row, which tells of a ``month``, again for the months up to the next row
    of its keys, or up to ``last``; ``since`` is the month it told of."""
    following = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), last)
    return df.withColumn("until", until).select(
        *[c for c in df.columns if c != "month"],
        F.col("month").alias("since"),
        F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )


def month_end_values(lines: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value of every customer at the end of each month
    since their first dated purchase, and what they ``spent`` in that month."""
    dated = lines.where(F.col("invoice_ts").isNotNull())
    last = lines.select(month_start(F.max("invoice_ts"))).scalar()
    orders = (
        dated.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "invoice", month_start("invoice_ts").alias("month"))
        .agg(F.max("invoice_ts").alias("last_ts"), F.sum(line_revenue(lines)).alias("spent"))
    )
    # An invoice with lines in several months counts from the first of them.
    place = F.row_number().over(Window.partitionBy("customer_id", "invoice").orderBy("month"))
    activity = (
        orders.withColumn("is_new", (place == 1).cast("int"))
        .groupBy("customer_id", "month")
        .agg(F.max("last_ts").alias("last_ts"), F.sum("is_new").alias("orders"), F.sum("spent").cast(MONEY).alias("spent"))
    )
    so_far = Window.partitionBy("customer_id").orderBy("month")
    running = activity.select(
        "customer_id", "month", "last_ts", "spent",
        F.sum("orders").over(so_far).alias("frequency"),
        F.sum("spent").over(so_far).cast(MONEY).alias("monetary"),
    )
    # One row per month: the window and the broadcast are as small as the calendar.
    latest = dated.groupBy(month_start("invoice_ts").alias("month")).agg(F.max("invoice_ts").alias("latest"))
    latest = _kept_up(latest, [], last).drop("since")
    return _kept_up(running, ["customer_id"], last).join(F.broadcast(latest), "month").select(
        "month",
        "customer_id",
        whole_days_between("last_ts", F.col("latest") + F.expr("INTERVAL 1 DAY")).alias("recency"),
        "frequency",
        "monetary",
        F.when(F.col("since") == F.col("month"), F.col("spent")).otherwise(0).cast(MONEY).alias("spent"),
    )


def _quartile_edges(values: DataFrame, months: DataFrame, col: str) -> dict:
    """Minimum, quartiles and maximum of ``col`` per month; None where two are equal."""
    ranked, _ = global_rank(values.select("month", col, "customer_id"), [("month", True), (col, True), ("customer_id", True)], "rank")
    place = F.col("rank") - F.col("earlier") - 1
    beside_an_edge = F.lit(False)
    for k in range(5):
        beside_an_edge |= F.abs(4 * place - k * (F.col("n") - 1)) < 4
    # At most ten rows a month.
    picked = ranked.join(F.broadcast(months), "month").where(beside_an_edge).select("month", "n", place.alias("place"), col).collect()
    found: dict = {}
    for row in picked:
        found.setdefault((row["month"], row["n"]), {})[row["place"]] = row[col]
    edges = {month: interpolated(at.__getitem__, n, QUARTERS) for (month, n), at in found.items()}
    return {month: None if degenerate(e) else e for month, e in edges.items()}


def segments_by_month(lines: DataFrame) -> DataFrame:
    """Scores and segment of every customer at each month's end, as scoring only the
    lines dated up to then would give them.  Undated lines never count."""
    spark = lines.sparkSession
    values = stored(month_end_values(lines), "month_end_values")
    counts = sorted((r["month"], r["count"]) for r in values.groupBy("month").count().collect())
    sizes = [(month, n, sum(c for _, c in counts[:i])) for i, (month, n) in enumerate(counts)]
    months = spark.createDataFrame(sizes, "month date, n bigint, earlier bigint")
    recency, monetary = (_quartile_edges(values, months, col) for col in ("recency", "monetary"))
    scales = spark.createDataFrame(
        [(*size, recency[size[0]], monetary[size[0]]) for size in sizes],
        "month date, n bigint, earlier bigint, r_edges array<double>, m_edges array<double>",
    )
    ranked, _ = global_rank(values, [("month", True), ("frequency", True), ("customer_id", True)], "rank")
    r = F.when(F.col("r_edges").isNull(), 1).otherwise(5 - quartile_bin("recency", F.col("r_edges")))
    m = F.when(F.col("m_edges").isNull(), 1).otherwise(quartile_bin("monetary", F.col("m_edges")))
    scored = (
        ranked.join(F.broadcast(scales), "month")
        .withColumn("r_score", r.cast("int"))
        .withColumn("f_score", rank_score(F.col("rank") - F.col("earlier"), F.col("n")).cast("int"))
        .withColumn("m_score", m.cast("int"))
        .withColumn("rfm", F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")]))
    )
    return scored.select("month", *SCORE_COLUMNS, segment_col().alias("segment"), "spent")


def segment_migration(segments: DataFrame) -> DataFrame:
    """Customers per month, segment a month earlier (null: not yet a customer) and
    segment now, with what they spent in the month, from ``segments_by_month``."""
    earlier = F.lag("segment").over(Window.partitionBy("customer_id").orderBy("month"))
    moves = segments.select("month", earlier.alias("from_segment"), F.col("segment").alias("to_segment"), "spent")
    return moves.groupBy("month", "from_segment", "to_segment").agg(
        F.count("*").alias("customers"), F.sum("spent").cast(MONEY).alias("revenue")
    )


# Reference SQL (DuckDB dialect) over a view named ``invoice_lines``.

SEGMENT_MIGRATION_SQL = """
WITH l AS (SELECT * FROM invoice_lines WHERE invoice_ts IS NOT NULL),
     c AS (SELECT unnest(generate_series(date_trunc('month', min(invoice_ts)), date_trunc('month', max(invoice_ts)),
                                         INTERVAL 1 MONTH)) AS month FROM l),
     u AS (SELECT c.month, l.* FROM c JOIN l ON l.invoice_ts < c.month + INTERVAL 1 MONTH),
     a AS (SELECT month, max(invoice_ts) + INTERVAL 1 DAY AS anchor FROM u GROUP BY month),
     v AS (SELECT u.month, customer_id, CAST(floor(epoch(any_value(anchor) - max(invoice_ts)) / 86400) AS INTEGER) AS recency,
                  count(DISTINCT invoice) AS frequency, CAST(sum(quantity * price) AS DOUBLE) AS monetary,
                  coalesce(sum(quantity * price) FILTER (WHERE invoice_ts >= u.month), 0) AS spent
           FROM u JOIN a ON a.month = u.month WHERE customer_id IS NOT NULL GROUP BY u.month, customer_id),
     e AS (SELECT month, count(*) AS n, quantile_cont(CAST(recency AS DOUBLE), [0, 0.25, 0.5, 0.75, 1]) AS r,
                  quantile_cont(monetary, [0, 0.25, 0.5, 0.75, 1]) AS q
           FROM v GROUP BY month),
     f AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY frequency, customer_id) - 1 AS place FROM v),
     s AS (SELECT f.*,
                  CASE WHEN len(list_distinct(r)) < 5 THEN 1
                       ELSE 4 - CAST(recency > r[2] AS INTEGER) - CAST(recency > r[3] AS INTEGER) - CAST(recency > r[4] AS INTEGER)
                  END AS r_score,
                  1 + CAST(4 * place > n - 1 AS INTEGER) + CAST(4 * place > 2 * (n - 1) AS INTEGER)
                    + CAST(4 * place > 3 * (n - 1) AS INTEGER) AS f_score,
                  CASE WHEN len(list_distinct(q)) < 5 THEN 1
                       ELSE 1 + CAST(monetary > q[2] AS INTEGER) + CAST(monetary > q[3] AS INTEGER) + CAST(monetary > q[4] AS INTEGER)
                  END AS m_score
           FROM f JOIN e ON e.month = f.month),
     g AS (SELECT *, CASE WHEN r_score >= 3 AND f_score >= 3 AND m_score = 4 THEN 'VIP'
                          WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
                          WHEN r_score >= 3 THEN 'Regular'
                          WHEN r_score = 2 OR f_score >= 3 THEN 'At Risk'
                          ELSE 'Lost' END AS segment FROM s),
     h AS (SELECT *, lag(segment) OVER (PARTITION BY customer_id ORDER BY month) AS earlier FROM g)
SELECT CAST(month AS DATE) AS month, earlier AS from_segment, segment AS to_segment, count(*) AS customers,
       CAST(sum(spent) AS DECIMAL(38,3)) AS revenue
FROM h GROUP BY ALL
"""
