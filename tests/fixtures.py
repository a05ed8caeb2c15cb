"""Small hand-made invoice-line tables for golden tests.

The rows are made up for the tests: twelve lines of six customers over four
months, with a return, an anonymous line and an unparseable date.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import INVOICE_LINES_SCHEMA


def _ts(text: str | None):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text else None


TINY_ROWS = [
    ("1001", "A", "mug", 2, "2010-01-05 10:00:00", "5.00", 1, "UK"),
    ("1001", "B", "lamp", 1, "2010-01-05 10:00:00", "20.00", 1, "UK"),
    ("1002", "A", "mug", 4, "2010-01-20 09:00:00", "5.00", 2, "France"),
    ("1003", "B", "lamp", 2, "2010-02-10 15:00:00", "20.00", 3, "UK"),
    ("1004", "A", "mug", 6, "2010-02-15 12:00:00", "5.00", 1, "UK"),
    ("1005", "C", "rug", 1, "2010-04-01 18:00:00", "50.00", 4, "Germany"),
    ("1006", "C", "rug", 3, "2010-04-10 08:00:00", "50.00", 3, "UK"),
    ("1007", "A", "mug", 1, "2010-04-20 18:00:00", "5.00", 5, "France"),
    ("1008", "B", "lamp", 5, "2010-04-25 11:00:00", "20.00", 6, "UK"),
    ("C1009", "B", "lamp", -1, "2010-04-28 16:00:00", "20.00", 6, "UK"),
    ("1010", "D", None, 1, "2010-04-30 09:00:00", "7.00", None, None),
    ("1011", "A", "mug", 2, None, "5.00", 2, "France"),
]


def tiny_lines(spark: SparkSession) -> DataFrame:
    loaded = dt.datetime(2010, 5, 2)
    rows = [
        (inv, code, desc, qty, _ts(ts), Decimal(price), cust, country, loaded)
        for inv, code, desc, qty, ts, price, cust, country in TINY_ROWS
    ]
    return spark.createDataFrame(rows, INVOICE_LINES_SCHEMA)
