"""Snapshot export and dashboard loading: round trips, fallback and failure handling."""

from __future__ import annotations

import os

import pytest

from starmetrics.operators import explore, reports
from starmetrics.plans import snapshot_jobs as S
from starmetrics.sources import snapshots
from starmetrics.sources.tables import read_star, read_table
from tests.oracle import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def exported(spark, data_root):
    import tempfile

    data_dir = f"{data_root}/odd"
    folder = tempfile.mkdtemp(prefix="starmetrics-snap-")
    s = read_star(spark, data_dir)
    summary = S.export_report_snapshots(s.fact, s.customers, s.products, folder, S.REPORT_AS_OF).collect()
    return data_dir, folder, summary


def test_export_summary_matches_sql(exported, spark):
    data_dir, folder, summary = exported
    from tests.oracle import duckdb_result

    _, expected = duckdb_result(S.EXPORT_REPORT_SNAPSHOTS_SQL, data_dir)
    assert_same_rows([tuple(r) for r in summary], expected)
    assert spark.catalog.tableExists("customer_reports") and spark.catalog.tableExists("product_reports")


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
@pytest.mark.parametrize("view", ["customer_reports", "product_reports"])
def test_round_trip_keeps_rows_and_types(exported, spark, fmt, view):
    data_dir, folder, _ = exported
    s = read_star(spark, data_dir)
    report = (
        reports.customer_report(s.fact, s.customers, S.REPORT_AS_OF)
        if view == "customer_reports"
        else reports.product_report(s.fact, s.products, S.REPORT_AS_OF)
    )
    back = snapshots.read_snapshot(spark, folder, view, fmt)
    assert back.schema == snapshots.REPORT_SCHEMAS[view]
    assert [f.dataType for f in report.schema.fields] == [f.dataType for f in back.schema.fields]
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in report.collect()])


def test_csv_keeps_edge_spaces_and_null_as_empty(exported, spark):
    _, folder, _ = exported
    text = "".join(
        open(os.path.join(root, f), encoding="utf-8").read()
        for root, _, files in os.walk(snapshots.snapshot_path(folder, "customer_reports", "csv"))
        for f in files
        if f.endswith(".csv")
    )
    header = text.splitlines()[0]
    assert header.startswith("customer_key,customer_number,customer_name")
    # The orphan row has no key and no number; its name is a single space.
    assert "\n,, ," in "\n" + text


def test_fallback_to_csv_when_parquet_is_corrupt(exported, spark, scratch):
    _, folder, _ = exported
    import shutil

    copy = os.path.join(scratch, "snap")
    shutil.copytree(folder, copy)
    pq_dir = snapshots.snapshot_path(copy, "customer_reports", "parquet")
    for f in os.listdir(pq_dir):
        if f.endswith(".parquet"):
            # Deliberately corrupted file, made up for the test.
            with open(os.path.join(pq_dir, f), "wb") as fh:
                fh.write(b"not a parquet file")
    loaded = snapshots.load_report(spark, copy, "customer_reports", "parquet")
    assert loaded.source == "csv"
    expected = snapshots.read_snapshot(spark, folder, "customer_reports", "parquet").collect()
    assert_same_rows([tuple(r) for r in loaded.data.collect()], [tuple(r) for r in expected])


def test_neither_file_gives_empty_flagged_result(spark, scratch):
    loaded = snapshots.load_report(spark, scratch, "product_reports")
    assert not loaded.ok and loaded.data.count() == 0
    assert loaded.data.schema == snapshots.REPORT_SCHEMAS["product_reports"]


def test_unknown_view_is_an_error(spark, scratch):
    with pytest.raises(ValueError):
        snapshots.load_report(spark, scratch, "report_customers")


def test_load_report_snapshot_job_matches_sql(spark, sf001):
    assert_matches_sql(S.load_report_snapshot_job(spark, sf001), S.LOAD_REPORT_SNAPSHOT_SQL, sf001)


def test_dashboard_refresh_applies_the_newest_selection(spark, sf0001):
    rows = S.dashboard_refresh_job(spark, sf0001).collect()
    panels = {}
    for r in rows:
        panels.setdefault(r["panel"], {})[r["label"]] = r["value"]
    s, filters = read_star(spark, sf0001), read_table(spark, sf0001, "dashboard_filters").collect()
    newest = {p: max((f for f in filters if f.page == p), key=lambda f: (f.created_at, f.selection_id)) for p in ("customers", "products")}
    customers = reports.customer_report(s.fact, s.customers, S.REPORT_AS_OF)
    products = reports.product_report(s.fact, s.products, S.REPORT_AS_OF)
    c, p = newest["customers"], newest["products"]
    for panel, kpis in (
        ("customer_kpis", explore.customer_kpis(customers, c.customer_segments, c.age_groups)),
        ("product_kpis", explore.product_kpis(products, p.categories, p.subcategories, p.product_segments)),
    ):
        expected = {k: None if v is None else float(v) for k, v in kpis.first().asDict().items()}
        assert panels[panel] == pytest.approx(expected)
    for panel, chart in (
        ("sales_by_category", explore.report_sales_by_category(products).select("category", "total_sales")),
        ("customers_by_segment", explore.customer_segment_distribution(customers).select("customer_segment", "customers")),
        ("products_by_segment", explore.product_segment_distribution(products).select("product_segment", "products")),
    ):
        assert panels[panel] == {r[0]: None if r[1] is None else float(r[1]) for r in chart.collect()}


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_snapshots_keep_every_text(spark, scratch, fmt):
    schema = snapshots.REPORT_SCHEMAS["customer_reports"]
    # Made up for the test.
    names = ["a\nb", "a\rb", "a\r\nb", '"q"', "b\\", '\\"x', "", None, " edge ", "a,b", '""', "\\N", "\n"]
    rows = [tuple(n if f.name == "customer_name" else i if f.name == "customer_key" else None for f in schema.fields) for i, n in enumerate(names)]
    snapshots.export(spark.createDataFrame(rows, schema), scratch, "customer_reports", fmt)
    loaded = snapshots.load_report(spark, scratch, "customer_reports", fmt)
    assert loaded.source == fmt
    assert [r.customer_name for r in loaded.data.orderBy("customer_key").collect()] == names


def test_reports_published_as_catalog_tables(spark, sf0001, scratch):
    from starmetrics.sources.warehouse import publish_report_tables

    s = read_star(spark, sf0001)
    cr = reports.customer_report(s.fact, s.customers, S.REPORT_AS_OF)
    pr = reports.product_report(s.fact, s.products, S.REPORT_AS_OF)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS gold_pub LOCATION '{scratch}/gold_pub'")
    publish_report_tables(cr, pr, "gold_pub")
    assert_same_rows([tuple(r) for r in spark.table("gold_pub.customer_reports").collect()],
                     [tuple(r) for r in cr.collect()])
    assert spark.table("gold_pub.product_reports").count() == pr.count()
    spark.sql("DROP DATABASE gold_pub CASCADE")
