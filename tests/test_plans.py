"""Plan shape and partition invariance.

* No job evaluates a row-at-a-time Python UDF.
* No window over lines or customers runs without a partition key.
* Results do not depend on the number of shuffle partitions or ranges.
"""

from __future__ import annotations

import pytest

from tillroll import jobs
from tillroll.operators import customers
from tillroll.sources import tables

LINE_AND_CUSTOMER_JOBS = [
    jobs.kpis,
    jobs.product_metrics,
    jobs.rfm_metrics,
    jobs.rfm_scores,
    jobs.pareto_customers,
    jobs.customer_profile,
    jobs.line_cohort_month,
    jobs.cohort_counts,
    jobs.cohort_retention,
    jobs.interaction_matrix,
    jobs.similar_customers,
    jobs.clean_transactions,
    jobs.holdout_split,
    jobs.churn_labels,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _nodes(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))
    subqueries = node.subqueries()
    for i in range(subqueries.size()):
        yield from _nodes(subqueries.apply(i))


def _global_windows(df) -> list[str]:
    """Window operators without a partition key in the physical plan."""
    plan = df._jdf.queryExecution().sparkPlan()
    return [
        n.toString()
        for n in _nodes(plan)
        if n.getClass().getSimpleName() == "WindowExec" and n.partitionSpec().isEmpty()
    ]


def test_the_window_check_sees_a_global_window(spark, small_dir):
    # The monthly naive fit is a single window over at most a few hundred months.
    assert _global_windows(jobs.naive_fit(spark, small_dir))


@pytest.mark.parametrize("job", LINE_AND_CUSTOMER_JOBS, ids=lambda j: j.__name__)
def test_no_python_rows_and_no_global_windows(spark, small_dir, job):
    df = job(spark, small_dir)
    assert "BatchEvalPython" not in _plan(df)
    assert _global_windows(df) == []


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(jobs.country_revenue(spark, small_dir))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "isnotnull(country" in scan
    assert "ReadSchema: struct<quantity:bigint,price:decimal(12,3),country:string>" in scan


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("partitions", ["3", "13"])
def test_ranked_results_ignore_partitioning(spark, odd_dir, partitions):
    lines = tables.invoice_lines(spark, odd_dir)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    base_scores = _rows(customers.rfm_scores(customers.rfm_metrics(lines)))
    base_pareto = _rows(customers.pareto_customers(customers.rfm_metrics(lines)))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        assert _rows(customers.rfm_scores(customers.rfm_metrics(lines.repartition(7)))) == base_scores
        assert _rows(customers.pareto_customers(customers.rfm_metrics(lines.repartition(5)))) == base_pareto
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
