"""Product categories against centres worked out in plain Python, and customer value
against the model's formulas and simulated customers."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import categories, customer_value, sales
from tillroll.operators.customer_value import BuyingModel
from tillroll.session import work_path
from tillroll.sources import tables
from tillroll.sources.tables import INVOICE_LINES_SCHEMA


def _line(code, description, price="1.000", customer=1, day=1, quantity=1):
    ts = dt.datetime(2010, 1, 1) + dt.timedelta(days=day - 1)
    return (f"{customer}-{day}", code, description, quantity, ts, Decimal(price), customer, "UK", ts)


def test_every_product_is_in_the_nearest_category(spark, odd_dir):
    found = {r.stock_code: r for r in jobs.product_categories(spark, odd_dir).collect()}
    lines = tables.invoice_lines(spark, odd_dir)
    words = defaultdict(set)
    for r in lines.where("price != 0").select("stock_code", "description").distinct().collect():
        if "0" <= r.stock_code[0] <= "9":
            words[r.stock_code] |= {w.lower() for w in re.findall(r"[^\W\d_]+", r.description or "")}
    words = {code: ws for code, ws in words.items() if ws}
    assert found.keys() == words.keys()
    assert {r.category for r in found.values()} == set(range(20))

    held = Counter(w for ws in words.values() for w in ws)
    place = {w: i for i, w in enumerate(sorted(held))}
    vectors = np.zeros((len(words), len(place)))
    for row, ws in zip(vectors, words.values()):
        for w in ws:
            row[place[w]] = math.log(1 + len(words) / held[w])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    own = np.array([found[code].category for code in words])
    centres = np.array([vectors[own == c].mean(axis=0) for c in range(20)])
    cosines = vectors @ (centres / np.linalg.norm(centres, axis=1, keepdims=True)).T
    assert np.all(cosines[np.arange(len(own)), own] >= cosines.max(axis=1) - 2e-9)
    names = sorted(held)
    assert {(r.category, r.label) for r in found.values()} == {(c, names[np.argmax(centre.round(9))]) for c, centre in enumerate(centres)}
    of_words = defaultdict(set)
    for code, ws in words.items():
        of_words[frozenset(ws)].add(found[code].category)
    assert all(len(c) == 1 for c in of_words.values())

    revenue = spark.read.parquet(work_path(spark, "categories") + "/category_revenue")
    assert revenue.agg(F.sum("revenue")).first()[0] == sales.kpis(lines).first().total_sales


def test_few_products_have_a_category_each(spark):
    rows = [_line("1", "Red  CUP"), _line("2", "cup, red"), _line("3", "Plate é"), _line("4", "12"), _line("5", None), _line("6", "damaged", "0.000"), _line("POST", "postage")]
    found = categories.product_categories(spark.createDataFrame(rows, INVOICE_LINES_SCHEMA))[0].collect()
    by_code = {r.stock_code: (r.category, r.label) for r in found}
    assert by_code == {"1": (0, "cup"), "2": (0, "cup"), "3": (1, "plate")}
    assert categories.product_categories(spark.createDataFrame([], INVOICE_LINES_SCHEMA))[0].count() == 0


def _by_formula(model, x, last, days):
    """Log-likelihood of one history from gamma and beta functions."""
    r, alpha, a, b = model
    beta = lambda p, q: math.lgamma(p) + math.lgamma(q) - math.lgamma(p + q)
    rate = math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha)
    active = math.exp(beta(a, b + x) - beta(a, b) + rate - (r + x) * math.log(alpha + days))
    gone = math.exp(beta(a + 1, b + x - 1) - beta(a, b) + rate - (r + x) * math.log(alpha + last)) if x else 0.0
    return math.log(active + gone)


def test_fit_is_the_most_likely_and_finds_planted_habits(spark):
    # Simulated customers, made up for the test.
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(3000):
        rate, chance, days = rng.gamma(1.5) / 40, rng.beta(1.0, 3.0), int(rng.integers(200, 700))
        at, x, last = 0.0, 0, 0.0
        while (at := at + rng.exponential(1 / rate)) < days:
            x, last = x + 1, at
            if rng.random() < chance:
                break
        rows.append((x, int(last), days))
    fitted = customer_value.fit_buying(spark.createDataFrame(rows, "repeats int, last_day int, days int"))
    best = np.array([fitted.shape, fitted.scale, fitted.leave, fitted.stay])
    total = lambda model: sum(n * _by_formula(model, *row) for row, n in Counter(rows).items())
    top = total(best)
    for axis in np.eye(4):
        for side in (-0.02, 0.02):
            assert total(best * np.exp(side * axis)) < top
    assert fitted.shape / fitted.scale == pytest.approx(1.5 / 40, rel=0.15)
    assert fitted.leave / (fitted.leave + fitted.stay) == pytest.approx(0.25, rel=0.15)


@pytest.mark.parametrize("leave,stay", [(1.0, 3.0), (0.7, 1.3), (2.5, 40.0)])
def test_expected_purchases_match_integration(spark, leave, stay):
    model = BuyingModel(0.8, 30.0, leave, stay)
    rows = [(0, 0, 0), (0, 0, 400), (3, 90, 100), (3, 90, 500), (60, 700, 701)]
    table = spark.createDataFrame(rows, "repeats int, last_day int, days int")
    got = table.select(*table.columns, model.active().alias("active"), model.purchases_if_active(180).alias("ahead")).collect()
    # Midpoints of an even grid in p ** leave, which evens out the peak at 0.
    p = ((np.arange(400_000) + 0.5) / 400_000) ** (1 / leave)
    for r in got:
        weight = (1 - p) ** (stay + r.repeats - 1)
        value = (1 - (1 + p * 180 / (30 + r.days)) ** -(0.8 + r.repeats)) / p
        assert r.ahead == pytest.approx((weight * value).sum() / weight.sum(), rel=1e-3)
        if r.repeats:
            odds = leave / (stay + r.repeats - 1) * ((30 + r.days) / (30 + r.last_day)) ** (0.8 + r.repeats)
            assert r.active == pytest.approx(1 / (1 + odds))
        else:
            assert r.active == 1


def test_customer_values_cover_all_buyers(spark, odd_dir):
    rows = jobs.customer_value_forecast(spark, odd_dir).collect()
    bought = tables.invoice_lines(spark, odd_dir).where("customer_id is not null and invoice_ts is not null and quantity > 0")
    days = {r.customer_id: r.n for r in bought.groupBy("customer_id").agg(F.count_distinct(F.to_date("invoice_ts")).alias("n")).collect()}
    assert len(rows) == len(days) and {r.customer_id: r.purchases for r in rows} == days
    assert all(0 <= r.p_active <= 1 and r.expected_purchases >= 0 for r in rows)
    assert spark.read.parquet(work_path(spark, "models", "customer_value")).count() == 1


def test_purchases_are_days_and_nobody_is_fine(spark):
    rows = [_line("1", "x", day=1), _line("2", "x", day=1), _line("1", "x", day=11), _line("1", "x", day=15, quantity=-1), _line("1", "x", customer=2, day=15)]
    lines = spark.createDataFrame(rows, INVOICE_LINES_SCHEMA)
    got = {tuple(r) for r in customer_value.purchase_histories(lines).collect()}
    assert got == {(1, 2, 1, 10, 14), (2, 1, 0, 0, 0)}
    assert customer_value.customer_value_forecast(lines.where("false"))[0].count() == 0
