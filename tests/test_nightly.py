"""The nightly run equals a fresh build, whatever arrives late, is repeated or was stopped."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmetrics.operators import reports
from starmetrics.plans.nightly import CUSTOMERS, PRODUCTS, NightlyReports
from starmetrics.sources import snapshots
from starmetrics.sources.csv_landing import landing_rejects, read_landing_table
from starmetrics.sources.tables import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, read_table

FIRST, SECOND = dt.date(2024, 12, 31), dt.date(2025, 1, 15)


def same(a, b):
    return a.columns == b.columns and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_late_customers_repeats_and_a_stop(spark, data_root, scratch):
    landing = read_table(spark, f"{data_root}/sf0.001", "csv_landing")
    late = F.col("file_name").endswith("gold.dim_customers.csv") | (F.pmod(F.xxhash64("file_name"), F.lit(3)) == 0)
    nights = {"a": (landing.where(~late), FIRST), "b": (landing.where(late), SECOND)}
    nightly = NightlyReports(spark, scratch)
    nightly.run("a", *nights["a"])
    assert nightly.report(CUSTOMERS).where("customer_key is not null").count() == 0
    before = nightly.report(PRODUCTS).collect()
    nightly.run("a", *nights["b"])  # a finished night stays as it is
    assert nightly.nights() == ["a"] and nightly.report(PRODUCTS).collect() == before

    build = reports.product_report_from_measures
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(reports, "product_report_from_measures", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            nightly.run("b", *nights["b"])
    assert reports.product_report_from_measures is build and NightlyReports(spark, scratch).nights() == ["a"]
    nightly.run("b", *nights["b"])

    fact, customers, products = (read_landing_table(landing, t) for t in (FACT_SALES, DIM_CUSTOMERS, DIM_PRODUCTS))
    assert same(nightly.table(FACT_SALES), fact) and same(nightly.table(DIM_CUSTOMERS), customers)
    assert same(nightly.report(CUSTOMERS), reports.customer_report(fact, customers, SECOND))
    assert same(nightly.report(PRODUCTS), reports.product_report(fact, products, SECOND))
    assert same(nightly.quarantine(FACT_SALES), landing_rejects(landing, [FACT_SALES]))
    nightly.export(f"{scratch}/snapshots")
    assert same(snapshots.read_snapshot(spark, f"{scratch}/snapshots", CUSTOMERS, "csv"), nightly.report(CUSTOMERS))
