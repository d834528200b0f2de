"""The command-line runner finds every job and runs one."""

from __future__ import annotations

from starmetrics import cli


def test_runs_a_job(spark, sf0001, scratch):
    out = scratch + "/out"
    assert cli.main(["run", "sales_by_year", "--data", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_describes_jobs():
    assert cli.describe("sales_by_year").startswith("Yearly sales")
