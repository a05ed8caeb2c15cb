"""Invoice CSV files in storage: header clean-up, typing and derived columns."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal
from tillroll.sources.files import read_invoice_csv

# Made-up exports of two periods, one with a supplied revenue column.
FIRST = (
    "Invoice,StockCode,Description,Quantity,InvoiceDate, Price ,Customer ID,Country\n"
    '1,A,"MUG, RED",2,2023-01-02 10:00:00,1.50,15.0,UK\n'
    "2,B,LAMP,x,junk,2.5,,France\n"
)
SECOND = (
    "Invoice,StockCode,Description,InvoiceDate,Quantity,Price,Customer ID,Country,TotalRevenue\n"
    "3,C,RUG,1/3/2023 8:05,4,0.125,17,UK,\n"
)


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_supplied_revenue_drives_the_sums(spark):
    from tillroll.operators import customers, sales, series

    folder = tempfile.mkdtemp(prefix="csv-revenue-")
    # Made-up export whose supplied revenue differs from quantity * price.
    _write(
        folder,
        "x.csv",
        "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country,TotalRevenue\n"
        "1,A,MUG,2,2023-01-02 10:00:00,1.00,7,UK,5.00\n"
        "2,A,MUG,1,2023-02-02 10:00:00,1.00,7,UK,1.00\n",
    )
    lines = read_invoice_csv(spark, folder)
    assert sales.kpis(lines).first().total_sales == Decimal("6.000")
    assert [r.y for r in series.monthly_revenue(lines).collect()] == [Decimal("5.000"), Decimal("1.000")]
    assert customers.rfm_metrics(lines).first().monetary == Decimal("6.000")


def test_missing_optional_columns_are_null(spark):
    from tillroll.operators import sales

    folder = tempfile.mkdtemp(prefix="csv-missing-")
    # Made-up export without Customer ID and Country columns.
    _write(folder, "x.csv", "Invoice,StockCode,Description,Quantity,InvoiceDate,Price\n1,A,MUG,2,2023-01-02 10:00:00,1.50\n")
    lines = read_invoice_csv(spark, folder)
    row = lines.first()
    assert row.customer_id is None and row.country is None and row.revenue == Decimal("3.000")
    k = sales.kpis(lines).first()
    assert (k.total_orders, k.total_customers) == (1, 0)
