"""Reports and analyses send little more than each line's own columns between tasks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmetrics.operators import insights, reports
from starmetrics.plans import dashboard_jobs as D
from starmetrics.sources.tables import DIM_CUSTOMERS_SCHEMA, DIM_PRODUCTS_SCHEMA, FACT_SALES_SCHEMA

AS_OF = dt.date(2025, 1, 15)
LINES = 20_000


@pytest.fixture()
def star(spark):
    """Lines made up for the test: orders of four lines, 500 customers, 50 products, a few keys unknown."""
    made = {
        "order_number": F.concat(F.lit("SO"), (F.col("id") / 4).cast("long").cast("string")),
        "product_key": F.col("id") * 7 % 51,
        "customer_key": (F.col("id") / 4).cast("long") % 503,
        "order_date": F.date_add(F.lit("2023-01-01").cast("date"), (F.col("id") % 700).cast("int")),
        "sales_amount": F.abs(F.hash("id")) % 1_000_000,
        "quantity": F.col("id") % 3,
        "price": F.lit(5),
    }
    lines = spark.range(LINES).select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in FACT_SALES_SCHEMA.fields])

    def dimension(schema, key, n):
        return spark.range(n).select(*[(F.col("id") if f.name == key else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])

    return lines, dimension(DIM_CUSTOMERS_SCHEMA, "customer_key", 500), dimension(DIM_PRODUCTS_SCHEMA, "product_key", 50)


def _sent(node) -> int:
    own = node.metrics().get("shuffleBytesWritten").get().value() if node.nodeName() == "Exchange" else 0
    return own + sum(_sent(node.children().apply(i)) for i in range(node.children().size()))


def bytes_per_line(spark, build) -> float:
    """Bytes that all exchanges of a run write for each line, with dimensions too large to broadcast."""
    before = {c: spark.conf.get(c) for c in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = build()
        df.collect()
        return _sent(df._jdf.queryExecution().executedPlan()) / LINES
    finally:
        for c, value in before.items():
            spark.conf.set(c, value)


def test_customer_report_sends_lines_once_and_bare_values(spark, star):
    fact, customers, _ = star
    assert bytes_per_line(spark, lambda: reports.customer_report(fact, customers, AS_OF)) < 60


def test_product_report_sends_bare_values(spark, star):
    fact, _, products = star
    assert bytes_per_line(spark, lambda: reports.product_report(fact, products, AS_OF)) < 90


def test_top_customers_need_no_distinct_counts(spark, sf0001):
    plan = D.top_customers_by_sales_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "sales_amount" in plan and "order_number" not in plan


def test_sales_cube_copies_no_line_for_its_subtotals(star):
    plan = insights.sales_cube(*star)._jdf.queryExecution().executedPlan().toString()
    assert "collect_set" in plan and "Expand" not in plan
