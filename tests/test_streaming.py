"""Streaming jobs: lines arrive as several files in arrival order, the query
stops half-way and restarts from its checkpoint; the result must equal the
batch job over all lines, with nothing counted twice."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tillroll import jobs
from tillroll.operators import customers, sales, series
from tillroll.session import work_path
from tillroll.sources import tables
from tillroll.streaming import lines as stream_lines
from tillroll.streaming import tables as stream_tables


def _arrivals(df, order_col, parts, folder):
    """Split ``df`` into ``parts`` chunks in ``order_col`` order (test data
    only: a global window over a small table)."""
    from pyspark.sql import Window

    n = df.count()
    numbered = df.withColumn("_chunk", ((F.row_number().over(Window.orderBy(order_col)) - 1) * parts / n).cast("int"))
    return [(os.path.join(folder, f"part-{i:03d}.parquet"), numbered.where(F.col("_chunk") == i).drop("_chunk"))
            for i in range(parts)]


def _land(spark, schema, path_chunks, landing):
    """Write each chunk as one Parquet file, then move it into the landing
    folder, so every arrival appears complete."""
    for path, chunk in path_chunks:
        chunk.coalesce(1).write.mode("overwrite").parquet(path + ".dir")
        for name in os.listdir(path + ".dir"):
            if name.endswith(".parquet"):
                os.replace(os.path.join(path + ".dir", name), os.path.join(landing, os.path.basename(path)))


@pytest.fixture(scope="module")
def odd_lines(spark, odd_dir):
    return tables.invoice_lines(spark, odd_dir)


def test_line_streams_restart_without_double_counting(spark, odd_lines, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "landing")
    staging = os.path.join(work, "staging")
    os.makedirs(landing)
    os.makedirs(staging)
    chunks = _arrivals(odd_lines, "loaded_at", 4, staging)
    months, ledger, custs = (os.path.join(work, n) for n in ("months", "ledger", "customers"))
    ck_m, ck_l = os.path.join(work, "ck_m"), os.path.join(work, "ck_l")

    def run():
        stream_lines.run_monthly_revenue(stream_lines.line_stream(spark, landing), months, ck_m)
        stream_lines.run_invoice_ledger(stream_lines.line_stream(spark, landing), ledger, ck_l, custs)

    _land(spark, odd_lines.schema, chunks[:2], landing)
    run()
    run()  # a restart with nothing new changes nothing
    _land(spark, odd_lines.schema, chunks[2:], landing)
    run()

    got_months = stream_lines.read_monthly_revenue(spark, months)
    assert_same(got_months, odd_dir, series.MONTHLY_REVENUE_SQL, ordered=True)
    got_kpis = stream_lines.kpis_from_ledger(stream_lines.read_ledger(spark, ledger))
    assert_same(got_kpis, odd_dir, sales.KPIS_SQL)
    got_rfm = stream_lines.rfm_from_tables(spark, ledger, custs)
    assert_same(got_rfm, odd_dir, customers.RFM_METRICS_SQL)


def test_a_table_of_several_parts_is_consumed_whole(spark, small_dir):
    folder = work_path(spark, "parts", fresh=True)
    tables.invoice_lines(spark, small_dir).limit(500).repartition(3).write.parquet(f"{folder}/invoice_lines.parquet")
    assert jobs.streaming_kpis(spark, folder).collect() == jobs.kpis(spark, folder).collect()


def test_compacted_tables_read_the_same(spark, tmp_path, monkeypatch):
    """Made-up batches: later rows of a key replace earlier ones, null keys too."""
    monkeypatch.setattr(stream_tables, "COMPACT_EVERY", 3)
    schema, path, current = "k int, v int", str(tmp_path / "table"), {}
    for epoch in range(8):
        rows = [(k, 100 * epoch + k) for k in range(epoch % 3, epoch + 2)] + [(None, epoch)]
        current.update(rows)
        stream_tables.write_epoch(spark.createDataFrame(rows, schema), path, epoch, keys=["k"])
        read = stream_tables.read_epochs(spark, path, schema)
        assert {r.k: r.v for r in stream_tables.latest(read, ["k"]).collect()} == current
        # One snapshot and at most two epochs after it, however many came before.
        assert read.select("epoch").distinct().count() <= 3
    # A batch that runs again after a stop replaces its epoch and its snapshot.
    before = {r.k: r.v for r in stream_tables.latest(stream_tables.read_epochs(spark, path, schema, up_to=5), ["k"]).collect()}
    again = spark.createDataFrame([(k, 500 + k) for k in range(2, 7)] + [(None, 5)], schema)
    stream_tables.write_epoch(again, path, 5, keys=["k"])
    assert {r.k: r.v for r in stream_tables.latest(stream_tables.read_epochs(spark, path, schema, up_to=5), ["k"]).collect()} == before
    # A snapshot that was never finished doesn't count.
    (tmp_path / "table" / "snapshot=7").mkdir()
    assert {r.k: r.v for r in stream_tables.latest(stream_tables.read_epochs(spark, path, schema), ["k"]).collect()} == current


def test_a_backlog_of_small_files_is_one_batch(spark, odd_lines):
    work = tempfile.mkdtemp(prefix="stream-test-")
    odd_lines.repartition(6).write.parquet(f"{work}/landing")
    stream_lines.run_monthly_revenue(stream_lines.line_stream(spark, f"{work}/landing"), f"{work}/months", f"{work}/state")
    assert [n for n in os.listdir(f"{work}/months") if n.startswith("epoch=")] == ["epoch=0"]
