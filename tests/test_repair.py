"""Repaired dimensions: one row per key, none missing, and every dropped row in the quarantine."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmetrics.operators import reports
from starmetrics.plans import repair_jobs
from starmetrics.sources.tables import read_star
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_summary_matches_sql(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    assert_matches_sql(repair_jobs.repair_dimensions_job(spark, data_dir), repair_jobs.REPAIR_DIMENSIONS_SQL, data_dir)


@pytest.mark.parametrize("table,key,latest_by", [("customers", "customer_key", None), ("products", "product_key", "start_date")])
def test_repaired_table_and_quarantine_hold_every_row(spark, odd_dir, scratch, table, key, latest_by):
    s = read_star(spark, odd_dir)
    dimension = getattr(s, table)
    repaired, dropped = repair_jobs.repair_dimension(s.fact, dimension, key, scratch, latest_by)
    assert repaired.where(F.col(key).isNull()).count() == 0
    assert repaired.select(key).distinct().count() == repaired.count()
    loaded = repaired.join(dimension.select(key).distinct(), key, "left_semi").select(dimension.columns)
    again = loaded.union(dropped.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(dimension.columns))
    assert again.exceptAll(dimension).count() == 0 and dimension.exceptAll(again).count() == 0
    if latest_by:
        latest = dimension.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(latest_by).alias("latest"))
        assert loaded.join(latest, key).where(~F.col(latest_by).eqNullSafe(F.col("latest"))).count() == 0


def test_reports_over_repaired_dimensions_neither_multiply_nor_merge(spark, odd_dir, scratch):
    s = read_star(spark, odd_dir)
    repaired, _ = repair_jobs.repair_dimension(s.fact, s.customers, "customer_key", scratch)
    report = reports.customer_report(s.fact, repaired, "2025-01-15")
    dated = s.fact.where("order_date is not null")
    assert report.agg(F.sum("total_sales")).first() == dated.agg(F.sum("sales_amount")).first()
    assert report.where("customer_key is not null").count() == dated.select("customer_key").where("customer_key is not null").distinct().count()
