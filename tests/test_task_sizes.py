"""What one task holds must not grow with the table."""

from __future__ import annotations

import pytest

from tillroll.operators import cohorts


@pytest.fixture
def few_tasks(spark):
    """Shuffles of two tasks, and tables that the planner takes for large."""
    settings = {"spark.sql.shuffle.partitions": "2", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _lines(spark, n: int):
    return spark.range(n).selectExpr(
        "string(id) AS invoice", "string(85048 + id % 7) AS stock_code", "concat('MUG ', id % 7) AS description",
        "1 + id % 3 AS quantity", "timestamp_ntz'2010-01-04 09:00:00' + make_dt_interval(id % 50) AS invoice_ts",
        "CAST(1 + id % 5 AS decimal(12,3)) AS price", "id % 50 AS customer_id", "concat('Land ', id % 3) AS country",
        "timestamp_ntz'2011-01-01 00:00:00' AS loaded_at",
    )


def test_lines_stay_in_place_for_their_cohort_month(spark, few_tasks):
    found = cohorts.line_cohort_month(_lines(spark, 1000))
    assert found.select("cohort_month").distinct().count() == 2
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
