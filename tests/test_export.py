"""CSV export: reading each exported folder back gives the same rows."""

from __future__ import annotations

import tempfile

from tests.fixtures import tiny_lines
from tillroll.session import work_path
from tillroll.operators import customers, sales, series
from tillroll.sources import export


def test_export_round_trip(spark):
    lines = tiny_lines(spark)
    reports = {
        "monthly_sales": series.monthly_revenue(lines),
        "product_metrics": sales.product_metrics(lines),
        "rfm": customers.rfm_scores(customers.rfm_metrics(lines)),
    }
    out = tempfile.mkdtemp(prefix="export-test-")
    counts = {r.report: r.data_rows for r in export.export_reports(reports, out).collect()}
    assert counts == {"monthly_sales": 4, "product_metrics": 4, "rfm": 6}
    # A second export of the same name replaces the first.
    export.export_reports(reports, out)
    for name, df in reports.items():
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        back = export.read_csv(spark, f"{out}/{name}", schema)
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_text_with_commas_quotes_and_line_breaks(spark):
    # Made-up product notes with awkward characters.
    df = spark.createDataFrame([("a,b", 'say "hi"'), ("two\nlines", None)], "x string, y string")
    out = tempfile.mkdtemp(prefix="export-text-")
    export.write_csv(df, out)
    back = export.read_csv(spark, out, "x string, y string")
    assert sorted(back.collect()) == sorted(df.collect())


def test_text_keeps_spaces_at_its_ends(spark):
    path = work_path(spark, "export_spaces", fresh=True) + "/csv"
    rows = [(" MUG ", "a,b "), ("TEA  POT", ' "x"')]
    export.write_csv(spark.createDataFrame(rows, "a string, b string"), path)
    assert sorted(map(tuple, export.read_csv(spark, path).collect())) == sorted(rows)
