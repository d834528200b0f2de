"""Landing CSV parsing, full loads and the incremental loader."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmetrics.plans import load_jobs as L
from starmetrics.sources import csv_landing
from starmetrics.sources.tables import CSV_LANDING, read_table
from tests.oracle import assert_matches_sql, assert_same_rows

CASES = [
    (L.read_fact_sales_csv_job, L.READ_FACT_SALES_CSV_SQL),
    (L.read_dim_customers_csv_job, L.READ_DIM_CUSTOMERS_CSV_SQL),
    (L.read_dim_products_csv_job, L.READ_DIM_PRODUCTS_CSV_SQL),
    (L.csv_reject_report_job, L.CSV_REJECT_REPORT_SQL),
    (L.load_gold_tables_from_csv_job, L.LOAD_GOLD_TABLES_FROM_CSV_SQL),
    (L.fact_sales_incremental_load_job, L.FACT_SALES_INCREMENTAL_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_landing_matches_sql(spark, data_root, job, sql, which):
    data_dir = f"{data_root}/{which}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_field_rules_on_built_lines(spark):
    # Lines made up for the test: header, CR endings, padding, bad numbers and dates, blank lines.
    name = "x/gold.fact_sales.csv"
    rows = [
        (name, 1, "order_number,product_key,customer_key,order_date,shipping_date,due_date,sales_amount,quantity,price"),
        (name, 2, "SO1, 7 ,11,2021-01-05,,2021-01-20,100,2,50\r"),
        (name, 3, "\r"),
        (name, 4, ""),
        (name, 5, "SO2,7,11,2021-02-30,,,1,1,1"),
        (name, 6, "SO3,N/A,11,2021-02-03,,,1,1,1"),
        (name, 7, "SO4,7,11,15/03/2021,,,12.5,1,1"),
        (name, 8, "SO5,7,11,2021-02-03,,,1,1"),
        (name, 9, "SO6,7,11,2021-02-03,,,1,40000,1"),
        (name, 10, " SO7 ,+7,-11,2021-02-03,,,-5,0,1e3"),
        (name, 11, "SO8,7,11,2021-02-03,,,1,1,1\r\r"),
    ]
    landing = spark.createDataFrame(rows, "file_name string, line_number long, line string")
    good = csv_landing.read_landing_table(landing, "fact_sales").collect()
    assert [r["order_number"] for r in good] == ["SO1"]
    assert good[0]["product_key"] == 7 and good[0]["shipping_date"] is None
    rejects = {r["line_number"]: r["reason"] for r in csv_landing.landing_rejects(landing, ["fact_sales"]).collect()}
    assert rejects == {
        5: "bad_date",
        6: "bad_number",
        7: "bad_date",
        8: "field_count",
        9: "bad_number",
        10: "bad_number",
        11: "bad_number",
    }


def test_full_load_and_rerun(spark, sf001, scratch):
    landing = read_table(spark, sf001, CSV_LANDING)
    first = {r[0]: (r[1], r[2]) for r in L.load_gold_tables(spark, landing, "gold_t", scratch + "/wh").collect()}
    again = {r[0]: (r[1], r[2]) for r in L.load_gold_tables(spark, landing, "gold_t", scratch + "/wh").collect()}
    assert first == again
    for table in L.LOAD_ORDER:
        expected = csv_landing.read_landing_table(landing, table).collect()
        assert_same_rows(spark.table(f"gold_t.{table}").collect(), expected)
        assert first[table][0] == len(expected)
    assert spark.table("gold_t.csv_quarantine").count() == csv_landing.landing_rejects(landing).count()
    spark.sql("DROP DATABASE gold_t CASCADE")


def test_incremental_load_survives_a_stop(spark, sf001, scratch, monkeypatch):
    landing = read_table(spark, sf001, CSV_LANDING)
    table = scratch + "/fact"
    file_id, begun = L._file_id, []

    def stop_at_third(name):
        begun.append(name)
        if len(begun) > 2:
            raise RuntimeError("stopped between files")
        return file_id(name)

    monkeypatch.setattr(L, "_file_id", stop_at_third)
    with pytest.raises(RuntimeError, match="between files"):
        L.incremental_fact_load(spark, landing, table)
    monkeypatch.undo()
    partial = L.read_incremental_fact(spark, table)
    expected = csv_landing.read_landing_table(landing, "fact_sales").collect()
    assert 0 < partial.count() < len(expected)
    # A stop mid-file: the third file's data is written but not yet recorded in the ledger.
    files = sorted(
        r[0] for r in landing.where(F.col("file_name").endswith("gold.fact_sales.csv")).select("file_name").distinct().collect()
    )
    third = csv_landing.read_landing_table(landing.where(F.col("file_name") == files[2]), "fact_sales")
    third.write.mode("overwrite").parquet(f"{table}/data/load_file={L._file_id(files[2])}")
    final = L.incremental_fact_load(spark, landing, table)
    assert_same_rows(final.collect(), expected)
    rerun = L.incremental_fact_load(spark, landing, table)
    assert rerun.count() == len(expected)


def test_reader_quarantines_rejected_lines(spark, sf001, scratch):
    landing = read_table(spark, sf001, CSV_LANDING)
    good = csv_landing.read_landing_table(landing, "dim_products", scratch + "/q")
    quarantined = spark.read.parquet(scratch + "/q")
    assert quarantined.columns == csv_landing.REJECT_COLUMNS
    assert quarantined.count() == csv_landing.landing_rejects(landing, ["dim_products"]).count()
    assert good.count() + quarantined.count() == csv_landing.parse_landing(landing, "dim_products").count()
