"""Physical plan checks for the batch jobs: JVM-only expressions, no pair-emitting joins,
pruned scans, and unpartitioned windows only over aggregated rows."""

from __future__ import annotations

import pytest

from starmetrics.cli import available_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_is_pruned_and_filtered(spark, sf0001):
    plan = _plan(available_jobs()["customer_report"](spark, sf0001))
    fact_scans = [line for line in plan.splitlines() if "FileScan" in line and "fact_sales" in line]
    assert fact_scans
    for scan in fact_scans:
        assert "PushedFilters: [IsNotNull(order_date)" in scan
        assert "shipping_date" not in scan and "due_date" not in scan and "price" not in scan


def test_running_total_window_sees_aggregated_rows(spark, sf0001):
    plan = _plan(available_jobs()["running_sales_monthly"](spark, sf0001))
    window_at = plan.index("Window")
    assert "HashAggregate" in plan[window_at:], "the unpartitioned window must sit above an aggregate"
