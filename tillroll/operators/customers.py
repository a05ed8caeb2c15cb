"""Customer tables: RFM values, quartile scores, segments, Pareto shares,
profiles and rankings.

The per-customer aggregate is one hash aggregate keyed by ``customer_id``
(partial sums and maxima before the shuffle, so a wholesale account that
holds a large share of the lines costs no more than any other key).  The
RFM anchor is a scalar subquery.  Scores use exact quartiles and a
distributed global rank (see ``ranking``), never a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import line_revenue, month_text, whole_days_between
from tillroll.operators.ranking import exact_quantiles, global_rank
from tillroll.session import materialize

MONEY = "decimal(38,3)"
RFM_COLUMNS = ["customer_id", "recency", "frequency", "monetary"]
SCORE_COLUMNS = [*RFM_COLUMNS, "r_score", "f_score", "m_score", "rfm"]

# Segment names, in the order the rules are tried.
SEGMENTS = ["VIP", "Loyal", "Regular", "At Risk", "Lost"]


class DegenerateScoresError(ValueError):
    """Quartile edges of a measure coincide, or recency is missing."""


def rfm_metrics(lines: DataFrame, anchor: F.Column | None = None) -> DataFrame:
    """Per customer: recency (whole days from last purchase to the anchor),
    frequency (distinct invoices) and monetary (summed revenue).

    Unless given, the anchor is the latest invoice time of all lines, customers
    or not, plus one day.  Customers whose lines are all undated get null recency.
    """
    if anchor is None:
        anchor = lines.select(F.max("invoice_ts") + F.expr("INTERVAL 1 DAY")).scalar()
    per_customer = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("invoice_ts").alias("last_ts"),
            F.count_distinct("invoice").alias("frequency"),
            F.sum(line_revenue(lines)).cast(MONEY).alias("monetary"),
        )
    )
    return per_customer.select(
        "customer_id",
        whole_days_between(F.col("last_ts"), anchor).alias("recency"),
        "frequency",
        "monetary",
    )


def quartile_bin(col: str, edges: list[float] | F.Column) -> F.Column:
    """1 to 4: one more than the number of inner edges below the value."""
    x = F.col(col).cast("double")
    return (
        F.lit(1)
        + F.when(x > edges[1], 1).otherwise(0)
        + F.when(x > edges[2], 1).otherwise(0)
        + F.when(x > edges[3], 1).otherwise(0)
    )


def rank_score(rank: F.Column, n: int | F.Column) -> F.Column:
    """1 to 4: the quarter of ``n`` ranks that a rank from 1 lies in."""
    score = F.lit(1)
    for k in (1, 2, 3):
        score = score + F.when(4 * (rank - 1) > k * (F.lit(n) - 1), 1).otherwise(0)
    return score


def degenerate(edges: list[float] | None) -> bool:
    """Whether quartile edges coincide or are missing."""
    return edges is None or len(set(edges)) < len(edges)


def _fill_recency(rfm: DataFrame) -> DataFrame:
    largest = rfm.select(F.max("recency")).scalar()
    return rfm.withColumn("recency", F.coalesce(F.col("recency"), largest).cast("int"))


def rfm_scores(rfm: DataFrame, on_degenerate: str = "one") -> DataFrame:
    """Quartile scores and the three-digit RFM code per customer.

    R and M bin the value against exact quartile edges (R reversed).  F bins
    the customer's rank by (frequency, customer_id) so equal frequencies may
    score differently.  ``on_degenerate='one'`` scores a measure whose edges
    coincide as all 1 and treats missing recency as the largest recency;
    ``'error'`` raises :class:`DegenerateScoresError` instead.
    """
    if on_degenerate not in ("one", "error"):
        raise ValueError("on_degenerate must be 'one' or 'error'")
    strict = on_degenerate == "error"
    # Quartiles, the rank and the checks all read the customer table.
    rfm = materialize(rfm.select(*RFM_COLUMNS))
    if strict:
        if rfm.where(F.col("recency").isNull()).limit(1).count() > 0:
            raise DegenerateScoresError("recency is missing for some customers")
        source = rfm.withColumn("_rec", F.col("recency"))
    else:
        largest = rfm.select(F.max("recency")).scalar()
        source = rfm.withColumn("_rec", F.coalesce(F.col("recency"), largest).cast("int"))
    edges = {
        "recency": exact_quantiles(source, "_rec", tie_key="customer_id"),
        "monetary": exact_quantiles(source, "monetary", tie_key="customer_id"),
    }
    for measure in ("recency", "monetary"):
        if strict and degenerate(edges[measure]):
            raise DegenerateScoresError(f"quartile edges of {measure} coincide")
    ranked, n = global_rank(
        source.select(*RFM_COLUMNS, "_rec"), [("frequency", True), ("customer_id", True)], "_f_rank"
    )
    if strict and n <= 1:
        raise DegenerateScoresError("quartile edges of recency coincide: only one customer")
    r = F.lit(1) if degenerate(edges["recency"]) else F.lit(5) - quartile_bin("_rec", edges["recency"])
    m = F.lit(1) if degenerate(edges["monetary"]) else quartile_bin("monetary", edges["monetary"])
    f = rank_score(F.col("_f_rank"), n)
    scored = ranked.select(
        *RFM_COLUMNS,
        r.cast("int").alias("r_score"),
        f.cast("int").alias("f_score"),
        m.cast("int").alias("m_score"),
    )
    return scored.withColumn(
        "rfm", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    )


def segment_col() -> F.Column:
    """Named segment from the three scores; the first matching rule wins."""
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return (
        F.when((r >= 3) & (f >= 3) & (m == 4), "VIP")
        .when((r >= 3) & (f >= 3), "Loyal")
        .when(r >= 3, "Regular")
        .when((r == 2) | (f >= 3), "At Risk")
        .otherwise("Lost")
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Scores with the named segment of each customer."""
    return scores.select("customer_id", "r_score", "f_score", "m_score", "rfm", segment_col().alias("segment"))


def rfm_code_counts(scores: DataFrame) -> DataFrame:
    """Customers per three-digit code, ordered by code."""
    return scores.groupBy("rfm").agg(F.count("*").alias("customers")).orderBy("rfm")


def rfm_segment_counts(segments: DataFrame) -> DataFrame:
    """Customers and share per segment name, all five names present."""
    spark = segments.sparkSession
    names = spark.createDataFrame([(i, s) for i, s in enumerate(SEGMENTS)], "ord int, segment string")
    counts = segments.groupBy("segment").agg(F.count("*").alias("customers"))
    total = segments.select(F.count("*")).scalar()
    # Five fixed names joined to at most five counts.
    out = names.join(F.broadcast(counts), "segment", "left").select(
        "ord", "segment", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers")
    )
    return out.select(
        "segment",
        "customers",
        F.when(total > 0, F.col("customers") / total).otherwise(F.lit(0.0)).cast("double").alias("share"),
        "ord",
    ).orderBy("ord").drop("ord")


def top_customers(scores: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` customers with the highest monetary value."""
    top = scores.orderBy(F.desc("monetary"), F.asc("customer_id")).limit(k)
    # The window runs over at most k rows.
    w = Window.orderBy(F.desc("monetary"), F.asc("customer_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *SCORE_COLUMNS)


def pareto_customers(rfm: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Cumulative revenue share in descending monetary order; ``is_top``
    flags customers whose preceding share is below ``threshold``.

    The running sum comes from the distributed rank, whose per-range sums
    also give the total, so the customer table is computed once.
    """
    ranked, _, totals = global_rank(
        rfm.select("customer_id", "monetary"),
        [("monetary", False), ("customer_id", True)],
        "rank",
        running_sums=["monetary"],
        with_totals=True,
    )
    total = totals["monetary"]
    positive = total is not None and total > 0
    share = F.col("running_monetary").cast("double") / F.lit(float(total or 0))
    before = (F.col("running_monetary") - F.col("monetary")).cast("double") / F.lit(float(total or 0))
    return ranked.select(
        "customer_id",
        "monetary",
        F.col("rank").cast("bigint").alias("rank"),
        (share if positive else F.lit(None).cast("double")).alias("cum_share"),
        (before < threshold if positive else F.lit(False)).alias("is_top"),
    )


def customer_profile(lines: DataFrame, scores: DataFrame) -> DataFrame:
    """Per scored customer: first and last purchase, cohort month, line
    count, RFM values, scores and segment."""
    activity = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("invoice_ts").alias("first_purchase"),
            F.max("invoice_ts").alias("last_purchase"),
            F.count("*").alias("lines"),
        )
    )
    return scores.join(activity, "customer_id", "left").select(
        "customer_id",
        "first_purchase",
        "last_purchase",
        month_text("first_purchase").alias("cohort_month"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        "recency",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        "rfm",
        segment_col().alias("segment"),
    )


def approx_rfm_edges(rfm: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartile edges of recency (nulls as the largest) and
    monetary with ``percentile_approx``: one pass, bounded-size sketches
    merged map-side, rank error about 1/accuracy."""
    filled = _fill_recency(rfm)
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    agg = filled.agg(
        F.percentile_approx(F.col("recency").cast("double"), probs, accuracy).alias("r"),
        F.percentile_approx(F.col("monetary").cast("double"), probs, accuracy).alias("m"),
    )
    rows = agg.select(
        F.explode(
            F.array(
                F.struct(F.lit("recency").alias("measure"), F.col("r").alias("q")),
                F.struct(F.lit("monetary").alias("measure"), F.col("m").alias("q")),
            )
        ).alias("e")
    )
    return rows.where(F.col("e.q").isNotNull()).select(
        F.col("e.measure").alias("measure"),
        F.col("e.q")[0].alias("q25"),
        F.col("e.q")[1].alias("q50"),
        F.col("e.q")[2].alias("q75"),
    )


# Reference SQL (DuckDB dialect) over a view named ``invoice_lines``.

RFM_METRICS_SQL = """
WITH a AS (SELECT max(invoice_ts) + INTERVAL 1 DAY AS anchor FROM invoice_lines)
SELECT customer_id,
       CAST(floor(epoch(a.anchor - max(invoice_ts)) / 86400) AS INTEGER) AS recency,
       count(DISTINCT invoice) AS frequency,
       CAST(sum(quantity * price) AS DECIMAL(38,3)) AS monetary
FROM invoice_lines, a
WHERE customer_id IS NOT NULL
GROUP BY customer_id, a.anchor
"""

RFM_SCORES_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}),
     f AS (SELECT *, coalesce(recency, max(recency) OVER ()) AS rec FROM m),
     e AS (SELECT quantile_cont(CAST(rec AS DOUBLE), [0, 0.25, 0.5, 0.75, 1]) AS r,
                  quantile_cont(CAST(monetary AS DOUBLE), [0, 0.25, 0.5, 0.75, 1]) AS q,
                  count(*) AS n
           FROM f),
     s AS (SELECT f.*, row_number() OVER (ORDER BY frequency, customer_id) AS fr FROM f),
     sc AS (
       SELECT customer_id, recency, frequency, monetary,
              CAST(CASE WHEN len(list_distinct(e.r)) < 5 THEN 1
                        ELSE 4 - CAST(rec > e.r[2] AS INTEGER) - CAST(rec > e.r[3] AS INTEGER)
                               - CAST(rec > e.r[4] AS INTEGER) END AS INTEGER) AS r_score,
              CAST(CASE WHEN e.n <= 1 THEN 1
                        ELSE 1 + CAST(4 * (fr - 1) > (e.n - 1) AS INTEGER)
                               + CAST(4 * (fr - 1) > 2 * (e.n - 1) AS INTEGER)
                               + CAST(4 * (fr - 1) > 3 * (e.n - 1) AS INTEGER) END AS INTEGER) AS f_score,
              CAST(CASE WHEN len(list_distinct(e.q)) < 5 THEN 1
                        ELSE 1 + CAST(CAST(monetary AS DOUBLE) > e.q[2] AS INTEGER)
                               + CAST(CAST(monetary AS DOUBLE) > e.q[3] AS INTEGER)
                               + CAST(CAST(monetary AS DOUBLE) > e.q[4] AS INTEGER) END AS INTEGER) AS m_score
       FROM s, e)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm FROM sc
"""

SEGMENT_CASE_SQL = """
CASE WHEN r_score >= 3 AND f_score >= 3 AND m_score = 4 THEN 'VIP'
     WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
     WHEN r_score >= 3 THEN 'Regular'
     WHEN r_score = 2 OR f_score >= 3 THEN 'At Risk'
     ELSE 'Lost' END
"""

RFM_CODE_COUNTS_SQL = f"""
SELECT rfm, count(*) AS customers FROM ({RFM_SCORES_SQL}) GROUP BY rfm ORDER BY rfm
"""

RFM_SEGMENTS_SQL = f"""
SELECT customer_id, r_score, f_score, m_score, rfm, {SEGMENT_CASE_SQL} AS segment FROM ({RFM_SCORES_SQL})
"""

RFM_SEGMENT_COUNTS_SQL = f"""
WITH s AS ({RFM_SEGMENTS_SQL}),
     names AS (SELECT * FROM (VALUES (0, 'VIP'), (1, 'Loyal'), (2, 'Regular'), (3, 'At Risk'), (4, 'Lost')) v(ord, segment)),
     c AS (SELECT segment, count(*) AS customers FROM s GROUP BY segment),
     t AS (SELECT count(*) AS total FROM s)
SELECT names.segment, CAST(coalesce(c.customers, 0) AS BIGINT) AS customers,
       CASE WHEN t.total > 0 THEN coalesce(c.customers, 0) / t.total ELSE 0.0 END AS share
FROM names LEFT JOIN c USING (segment), t
ORDER BY names.ord
"""

TOP_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY monetary DESC, customer_id) AS INTEGER) AS rank,
       customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm
FROM ({RFM_SCORES_SQL})
ORDER BY rank
LIMIT 50
"""

PARETO_CUSTOMERS_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}),
     t AS (SELECT sum(monetary) AS tot FROM m),
     r AS (SELECT customer_id, monetary,
                  row_number() OVER (ORDER BY monetary DESC, customer_id) AS rank,
                  sum(monetary) OVER (ORDER BY monetary DESC, customer_id ROWS UNBOUNDED PRECEDING) AS cum
           FROM m)
SELECT customer_id, monetary, rank,
       CASE WHEN tot > 0 THEN CAST(cum AS DOUBLE) / CAST(tot AS DOUBLE) END AS cum_share,
       CASE WHEN tot > 0 THEN CAST(cum - monetary AS DOUBLE) / CAST(tot AS DOUBLE) < 0.8 ELSE false END AS is_top
FROM r, t
"""

CUSTOMER_PROFILE_SQL = f"""
WITH s AS ({RFM_SCORES_SQL}),
     a AS (SELECT customer_id, min(invoice_ts) AS fp, max(invoice_ts) AS lp, count(*) AS n
           FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT s.customer_id, a.fp AS first_purchase, a.lp AS last_purchase, strftime(a.fp, '%Y-%m') AS cohort_month,
       CAST(coalesce(a.n, 0) AS BIGINT) AS lines, recency, frequency, monetary, r_score, f_score, m_score, rfm,
       {SEGMENT_CASE_SQL} AS segment
FROM s LEFT JOIN a USING (customer_id)
"""
