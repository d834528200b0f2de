"""One run through the whole flow: landing CSV -> gold tables -> reports -> snapshots -> dashboard."""

from __future__ import annotations

from starmetrics.operators import explore, reports
from starmetrics.plans import load_jobs
from starmetrics.plans.snapshot_jobs import dashboard_refresh, export_report_snapshots
from starmetrics.sources import snapshots
from starmetrics.sources.tables import CSV_LANDING, read_table
from tests.oracle import assert_same_rows

AS_OF = "2025-01-15"


def test_landing_to_dashboard(spark, sf001, scratch):
    landing = read_table(spark, sf001, CSV_LANDING)
    summary = {r["table_name"]: r for r in load_jobs.load_gold_tables(spark, landing, "gold_e2e", scratch + "/wh").collect()}
    assert all(r["rows_loaded"] > 0 for r in summary.values())
    fact = spark.table("gold_e2e.fact_sales")
    customers = spark.table("gold_e2e.dim_customers")
    products = spark.table("gold_e2e.dim_products")

    exported = export_report_snapshots(fact, customers, products, scratch + "/snap", AS_OF).collect()
    assert {(r["view_name"], r["format"]) for r in exported} == {
        ("product_reports", "parquet"),
        ("product_reports", "csv"),
        ("customer_reports", "parquet"),
        ("customer_reports", "csv"),
    }
    cr = reports.customer_report(fact, customers, AS_OF)
    loaded = snapshots.load_report(spark, scratch + "/snap", "customer_reports")
    assert loaded.source == "parquet"
    assert_same_rows([tuple(r) for r in loaded.data.collect()], [tuple(r) for r in cr.collect()])

    panels = dashboard_refresh(spark, scratch + "/snap", ["VIP"], [], [], [], [])
    kpis = {r["label"]: r["value"] for r in panels.collect() if r["panel"] == "customer_kpis"}
    direct = explore.customer_kpis(cr, ["VIP"], []).first()
    assert kpis["total_customers"] == direct["total_customers"]
    assert kpis["all_customers"] == cr.count()
    spark.sql("DROP DATABASE gold_e2e CASCADE")
