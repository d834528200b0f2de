"""Reading gold tables from CSV files with the declared schema."""

from __future__ import annotations

import os

import pytest

from starmetrics.sources.csv_files import read_table_csv
from starmetrics.sources.tables import DIM_PRODUCTS_SCHEMA, read_table
from tests.oracle import assert_same_rows


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


HEADER = "product_key,product_id,product_number,product_name,category_id,category,subcategory,maintenance,cost,product_line,start_date\n"


def test_round_trip_of_a_written_table(spark, sf001, scratch):
    products = read_table(spark, sf001, "dim_products")
    folder = os.path.join(scratch, "gold.dim_products.csv")
    products.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false").option(
        "ignoreTrailingWhiteSpace", "false"
    ).csv(folder)
    back = read_table_csv(spark, "dim_products", folder)
    assert back.schema == DIM_PRODUCTS_SCHEMA
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in products.collect()])


def test_malformed_row_fails_or_is_quarantined(spark, scratch):
    # Rows made up for the test; the second has a cost that is not a number.
    path = os.path.join(scratch, "in", "gold.dim_products.csv")
    _write(path, HEADER + "1,11,P1,Alpha,GE,Gear,Bells,No,100,Trail,2021-02-05\n"
                          "2,12,P2,Beta,GE,Gear,Bells,No,N/A,Trail,2021-02-05\n"
                          "3,13,P3,Gamma,,,,,,,\n")
    with pytest.raises(Exception):
        read_table_csv(spark, "dim_products", path).collect()
    good = read_table_csv(spark, "dim_products", path, os.path.join(scratch, "q"))
    assert sorted(r["product_key"] for r in good.collect()) == [1, 3]
    bad = spark.read.parquet(os.path.join(scratch, "q")).collect()
    assert len(bad) == 1 and bad[0]["line"].startswith("2,12,P2")
