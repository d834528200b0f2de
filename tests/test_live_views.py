"""The published report views equal the report operators and follow a later load."""

from __future__ import annotations

import pytest

from starmetrics.operators.reports import customer_report, product_report
from starmetrics.sources.live_views import publish_live_report_views
from starmetrics.sources.tables import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, read_star
from starmetrics.sources.warehouse import create_warehouse
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_views_follow_the_tables(spark, data_root, scratch, which):
    star = read_star(spark, f"{data_root}/{which}")
    create_warehouse(spark, "views_test", f"{scratch}/views_test_{which}", reset=True)
    star.fact.where("quantity = 1").write.insertInto(f"views_test.{FACT_SALES}")
    star.customers.write.insertInto(f"views_test.{DIM_CUSTOMERS}")
    publish_live_report_views(spark, "views_test")
    before = spark.table("views_test.product_reports").count()
    star.fact.where("quantity is distinct from 1").write.insertInto(f"views_test.{FACT_SALES}")
    star.products.write.insertInto(f"views_test.{DIM_PRODUCTS}")
    assert before == 1  # no product is known yet
    other = spark.newSession()
    for name, report in (("customer_reports", customer_report(star.fact, star.customers)), ("product_reports", product_report(star.fact, star.products))):
        view = other.table(f"views_test.{name}")
        assert view.columns == report.columns
        assert_same_rows([tuple(r) for r in view.collect()], [tuple(r) for r in report.collect()])
    spark.sql("DROP DATABASE views_test CASCADE")


def test_views_sum_up_lines_before_they_meet_texts(spark, scratch):
    create_warehouse(spark, "views_plan", f"{scratch}/views_plan", reset=True)
    publish_live_report_views(spark, "views_plan")
    for name, text in (("customer_reports", "customer_number"), ("product_reports", "product_name")):
        plan = spark.table(f"views_plan.{name}")._jdf.queryExecution().optimizedPlan().toString()
        copied = [line for line in plan.splitlines() if "Expand [" in line]
        assert copied and not any(text in line for line in copied)
    spark.sql("DROP DATABASE views_plan CASCADE")
