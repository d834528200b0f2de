"""Groupings that leave nearly as many groups as lines get their lines dealt out first, in tasks that stay small."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmetrics.functions import partitions
from starmetrics.functions.partitions import dealt_out
from starmetrics.operators import comparison, quality, reports
from starmetrics.sources.tables import DIM_CUSTOMERS_SCHEMA, DIM_PRODUCTS_SCHEMA, FACT_SALES_SCHEMA

AS_OF = dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def star(spark):
    day = dt.date(2024, 5, 1)
    # Keys 8 and 9 and the missing key are in no dimension; order A is shared by a known and two unknown keys.
    keys = [("A", 1, 1), ("A", 2, 1), ("B", 1, 1), ("A", 8, 8), ("A", 9, 9), ("C", None, None), ("C", 1, 2)]
    lines = [(order, product, customer, day, day, day, 10, 2, 5) for order, product, customer in keys]
    customers = [(k, k, f"N{k}", "Ann", "Lee", country, None, None, day, day) for k, country in ((1, "France"), (1, "France"), (2, None))]
    products = [(k, k, f"P{k}", f"Product {k}", "X", "Parts", "Bolts", None, 3, None, day) for k in (1, 2)]
    return (
        spark.createDataFrame(lines, FACT_SALES_SCHEMA),
        spark.createDataFrame(customers, DIM_CUSTOMERS_SCHEMA),
        spark.createDataFrame(products, DIM_PRODUCTS_SCHEMA),
    )


BUILDS = {
    "customer_report": lambda f, c, p: reports.customer_report(f, c, AS_OF),
    "product_report": lambda f, c, p: reports.product_report(f, p, AS_OF),
    "customer_segments_only": lambda f, c, p: reports.customer_report(f, c, AS_OF, columns=["customer_segment", "age_group"]),
    "monthly_sales_by_country": lambda f, c, p: comparison.monthly_sales_by_country(f, c),
    "sales_quality_profile": lambda f, c, p: quality.sales_quality_profile(f, c, p),
}


@pytest.mark.parametrize("name", BUILDS)
def test_lines_are_dealt_out_before_they_are_grouped(star, name):
    plan = BUILDS[name](*star)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan


def test_small_partitions_are_not_merged(spark):
    rows = spark.range(1000).withColumn("k", F.col("id") % 500)
    tasks = dealt_out(rows, "k").groupBy("k").count().select(F.spark_partition_id()).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("name", BUILDS)
def test_more_lines_get_more_tasks(star, monkeypatch, name):
    fact, customers, products = star
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 1)
    lines = fact.unionByName(fact).unionByName(fact)
    plan = BUILDS[name](lines, customers, products)._jdf.queryExecution().executedPlan().toString()
    assert ", 21), REPARTITION_BY_NUM" in plan and ", 8), REPARTITION_BY_NUM" not in plan


def test_orders_and_products_of_unknown_customers_count_once(star):
    fact, customers, _ = star
    rows = reports.customer_report(fact, customers, AS_OF).select("customer_key", "total_orders", "total_products", "total_sales").collect()
    # Customer 1 is loaded twice, so its sales count twice.
    assert {tuple(r) for r in rows} == {(1, 2, 2, 60), (2, 1, 1, 10), (None, 2, 2, 30)}


def test_country_sales_count_a_customer_loaded_twice_once(star):
    fact, customers, _ = star
    rows = comparison.monthly_sales_by_country(fact, customers).select("country", "total_sales", "total_customer", "total_quantity").collect()
    assert {tuple(r) for r in rows} == {("France", 60, 1, 12), (None, 40, 3, 8)}
