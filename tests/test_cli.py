"""The command-line runner."""

from __future__ import annotations

from starmart.__main__ import job_names, main

from tests.conftest import raw_dir


def test_lists_every_job():
    names = job_names()
    assert "refresh_warehouse" in names and "monthly_revenue" in names
    assert "warehouse" not in names and "stream_root" not in names


def test_runs_a_job_and_writes_its_result(spark, tmp_path):
    out = str(tmp_path / "monthly")
    assert main(["monthly_revenue", raw_dir("sf0.001"), "--out", out], spark=spark) == 0
    assert spark.read.parquet(out).count() > 0
