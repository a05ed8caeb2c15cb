"""The merged ledger, margins and the revenue cube against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import tiny_lines
from tillroll import jobs
from tillroll.operators import cube, margins, sales
from tillroll.sources import tables


def test_newest_known_cost_of_the_month_counts(spark):
    month = dt.date(2010, 1, 1)
    entries = [
        (1, "A", month, Decimal("1.000")), (3, "A", month, Decimal("3.000")), (2, "A", month, Decimal("2.000")),
        (9, "A", month, None), (4, "B", dt.date(2010, 2, 1), Decimal("25.000")), (5, "D", month, Decimal("1.000")),
    ]
    costs = spark.createDataFrame(entries, tables.COST_PRICES_SCHEMA)
    found = {(r.stock_code, r.customer_id): r for r in margins.customer_margin(tiny_lines(spark), costs).collect()}
    # Customer 1 bought 2 A in January (cost 3) and 6 in February (no cost known).
    mug = found["A", 1]
    assert (mug.revenue, mug.uncosted_revenue, mug.margin, mug.margin_pct) == (40, 30, 4, 40.0)
    # B sells below its cost in February, and has no cost in January.
    assert found["B", 3].margin == -10 and found["B", 1].margin is None
    assert found["D", None].uncosted_revenue == 7


def test_margin_totals_add_up(spark, small_dir):
    per_customer = jobs.customer_margin(spark, small_dir)
    overall = margins.margin_totals(per_customer, []).first()
    assert overall.revenue == jobs.kpis(spark, small_dir).first().total_sales
    products = margins.margin_totals(per_customer, ["stock_code"])
    assert products.agg(F.sum("margin")).first()[0] == overall.margin
    assert 0 < overall.margin_pct < 100


def test_every_choice_of_the_cube_has_all_revenue(spark):
    lines = tiny_lines(spark)
    rows = cube.revenue_cube(lines).collect()
    total = sales.kpis(lines).first()
    choices = Counter()
    for r in rows:
        choices[r.by_month, r.by_country, r.by_product] += r.revenue
    assert len(choices) == 8 and set(choices.values()) == {total.total_sales}
    (everything,) = [r for r in rows if not (r.by_month or r.by_country or r.by_product)]
    assert (everything.orders, everything.customers) == (total.total_orders, total.total_customers)
    # A missing country is a value, not a total.
    (unknown,) = [r for r in rows if r.by_country and not r.by_month and not r.by_product and r.country is None]
    assert (unknown.revenue, unknown.orders, unknown.customers) == (7, 1, 0)
