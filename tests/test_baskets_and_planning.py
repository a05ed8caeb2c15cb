"""Basket rules against counting by hand, forecasts that add up, and the tables
written beside the yearly report and the revenue bridge."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.fixtures import tiny_lines
from tillroll import jobs
from tillroll.operators import baskets, bridge, migration, planning, series
from tillroll.session import work_path
from tillroll.sources import tables
from tillroll.sources.tables import INVOICE_LINES_SCHEMA

# Made-up baskets: products of each invoice, one of them a service code.
BASKETS = [["10", "11", "12"], ["10", "11", "12"], ["10", "11"], ["10", "POST"], ["12", "9é"], ["11", "12"], ["POST"]]


def _basket_lines(spark, baskets_, repeats=2):
    ts, price = dt.datetime(2010, 1, 1), Decimal("1.000")
    rows = [
        (str(i), code, "x", 1, ts, price, 1, "UK", ts)
        for i, basket in enumerate(baskets_)
        for code in basket
        for _ in range(repeats)
    ]
    # A return makes no basket.
    return spark.createDataFrame([*rows, ("C1", "10", "x", -1, ts, price, 1, "UK", ts)], INVOICE_LINES_SCHEMA)


@pytest.mark.parametrize("least,one_in", [(1, 500), (2, 500), (1, 3), (9, 500)])
def test_rules_match_counting_every_set(spark, least, one_in):
    held = [sorted(c for c in basket if c[0].isdigit()) for basket in BASKETS]
    held = [b for b in held if b]
    counts = Counter(s for b in held for size in range(1, len(b) + 1) for s in combinations(b, size))
    n = len(held)
    expected = {}
    for items, count in counts.items():
        if len(items) > 1 and count >= least and count * one_in >= n:
            for item in items:
                rest = tuple(i for i in items if i != item)
                confidence = count / counts[rest]
                expected[rest, item] = (count, count / n, confidence, confidence / (counts[item,] / n))
    rules = baskets.basket_rules(_basket_lines(spark, BASKETS), least, one_in).collect()
    got = {(tuple(r.antecedent), r.consequent): (r.baskets, r.support, r.confidence, r.lift) for r in rules}
    assert len(rules) == len(got) and got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values)


def test_frequent_sets_of_any_size_are_found(spark):
    held = [("a", "b", "c", "d", "e")] * 3 + [("a", "c", "e"), ("b", "d"), ("a", "b", "d", "f"), ("f",)]
    counts = Counter(s for b in held for size in range(1, len(b) + 1) for s in combinations(b, size))
    found = baskets.frequent_sets(spark.createDataFrame([(list(b),) for b in held], "items array<string>"), 3)
    assert sorted((tuple(sorted(r["items"])), r.freq) for r in found.collect()) == sorted((s, n) for s, n in counts.items() if n >= 3)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_planned_countries_and_products_add_up(spark, data_root, folder):
    lines = tables.invoice_lines(spark, f"{data_root}/{folder}")
    rows = planning.planning_forecast(lines).collect()
    assert len({(r.level, r.series, r.ds) for r in rows}) == len(rows)
    sums, months = Counter(), set()
    for r in rows:
        sums[r.level, r.ds] += r.yhat
        months.add(r.ds)
    assert len(months) == 6
    for ds in months:
        assert sums["country", ds] == pytest.approx(sums["total", ds], abs=0.01)
        assert sums["product", ds] == pytest.approx(sums["total", ds], abs=0.01)
    current = lines.select(F.trunc(F.max("invoice_ts"), "month")).first()[0]
    assert min(months) == (current.replace(day=28) + dt.timedelta(4)).replace(day=1) - dt.timedelta(1)
    countries = {r.country for r in lines.where(F.col("invoice_ts") < F.lit(current)).select("country").distinct().collect()}
    assert {r.series for r in rows if r.level == "country"} == countries


def test_planning_series_fill_gaps_with_zero(spark):
    rows = planning.planning_series(tiny_lines(spark)).collect()
    total = {r.ds.month: r.y for r in rows if r.level == "total"}
    # April is the month of the latest invoice; March has no lines.
    assert total == {1: 50, 2: 70, 3: 0}
    short = [r for r in planning.planning_forecast(tiny_lines(spark)).collect() if r.level == "total"]
    assert [r.base for r in short] == [0.0] * 6


def test_bridge_effects_explain_the_whole_change(spark, small_dir):
    rows = jobs.revenue_bridge(spark, small_dir)
    (whole,) = spark.read.parquet(work_path(spark, "bridge") + "/overall_bridge").collect()
    change = float(whole.revenue - whole.revenue_before)
    assert sum(whole[c] for c in bridge.EFFECTS) == pytest.approx(change, abs=0.01)
    for r in rows.collect():
        assert sum(r[c] for c in bridge.EFFECTS) == pytest.approx(float(r.revenue - r.revenue_before), abs=1e-6)


def test_later_lines_leave_earlier_segments_alone(spark, odd_dir):
    lines = tables.invoice_lines(spark, odd_dir)
    until = dt.datetime(2023, 1, 1)
    whole = migration.segments_by_month(lines).where(F.col("month") < F.lit(until)).collect()
    early = migration.segments_by_month(lines.where(F.col("invoice_ts") < F.lit(until))).collect()
    assert early and sorted(whole) == sorted(early)


def test_yearly_report_accounts_for_every_row(spark, small_dir):
    figures = {(r.section, r.metric): r.value for r in jobs.yearly_sheets_report(spark, small_dir).collect()}
    counts = {metric: int(value) for (section, metric), value in figures.items() if section == "rows"}
    read, kept = counts.pop("read"), counts["kept"]
    assert read == sum(counts.values()) == tables.sheet_rows(spark, small_dir).count()
    out_dir = work_path(spark, "yearly_sheets")
    lines = spark.read.parquet(f"{out_dir}/lines")
    assert lines.count() == kept and {"revenue", "year", "month", "invoice_month"} <= set(lines.columns)
    assert spark.read.parquet(f"{out_dir}/dropped_rows").count() == read - kept
    monthly = spark.read.parquet(f"{out_dir}/monthly_revenue")
    assert float(monthly.agg(F.sum("y")).first()[0]) == pytest.approx(figures["kpi", "total_sales"])
    assert series.series_stats(lines).first().months == monthly.count()
