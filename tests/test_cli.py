"""The command line lists the jobs and runs one."""

from __future__ import annotations

import tempfile

from tillroll.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(available_jobs())
    assert {"kpis", "rfm_scores", "dashboard_refresh", "streaming_kpis"} <= set(listed)


def test_runs_a_job_into_parquet(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="cli-") + "/kpis"
    assert main(["kpis", odd_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
