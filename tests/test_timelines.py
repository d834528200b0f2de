"""The analyses along the calendar equal independent SQL, on regular tables and on the odd copy."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmetrics.operators import timelines
from starmetrics.plans import timeline_jobs as J
from starmetrics.sources.tables import DIM_CUSTOMERS_SCHEMA, DIM_PRODUCTS_SCHEMA, FACT_SALES_SCHEMA, read_table
from tests.oracle import assert_matches_sql

CASES = [
    (J.reseller_price_check_job, J.RESELLER_PRICE_CHECK_SQL),
    (J.open_orders_by_day_job, J.OPEN_ORDERS_BY_DAY_SQL),
    (J.product_sales_last_28_days_job, J.PRODUCT_SALES_LAST_28_DAYS_SQL),
    (J.sales_change_drivers_job, J.SALES_CHANGE_DRIVERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, which):
    data_dir = f"{data_root}/{which}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir, tol=1e-6)


def test_repeated_own_lines_change_no_price(spark, sf0001):
    reseller, fact = (read_table(spark, sf0001, t) for t in ("reseller_sales", "fact_sales"))
    once, twice = (timelines.reseller_price_check(reseller, f) for f in (fact, fact.union(fact)))
    assert once.count() == reseller.count() and once.exceptAll(twice).count() == 0


def test_effects_add_up_to_the_change(spark, sf001):
    found = J.sales_change_drivers_job(spark, sf001)
    gap = F.col("volume_effect") + F.col("price_effect") + F.col("range_effect") - F.col("current_sales") + F.col("previous_sales")
    assert found.count() > 10 and found.where(F.abs(gap) > 0.02).count() == 0


def test_order_is_open_on_both_end_days(spark):
    day = lambda n: dt.date(2024, 2, n)
    fact = spark.createDataFrame(
        [("a", 1, 1, day(1), None, None, 5, 1, 5), ("a", 2, 2, None, day(3), None, 7, 1, 7), ("b", 1, 9, day(3), day(3), None, None, 1, 1), ("c", 1, 1, day(5), day(4), None, 1, 1, 1)],
        FACT_SALES_SCHEMA,
    )
    customers = spark.createDataFrame([(1, "Chile"), (2, None), (2, None)], "customer_key long, country string")
    found = sorted(map(tuple, timelines.open_orders_by_day(fact, customers).collect()), key=str)
    assert found == sorted([(day(n), c, 1 + (n == 3 and c is None), 12) for n in (1, 2, 3) for c in ("Chile", None)], key=str)


def test_empty_tables(spark):
    fact, customers, products = (spark.createDataFrame([], s) for s in (FACT_SALES_SCHEMA, DIM_CUSTOMERS_SCHEMA, DIM_PRODUCTS_SCHEMA))
    assert timelines.reseller_price_check(fact, fact).count() == 0
    assert timelines.open_orders_by_day(fact, customers).count() == 0
    assert timelines.product_sales_last_28_days(fact).count() == 0
    assert timelines.sales_change_drivers(fact, products).count() == 0
