"""The plans a large cluster takes give the same answers.

At full scale the dimensions exceed the broadcast threshold, so joins are
shuffled, and adaptive execution splits skewed partitions. These tests force
those physical paths on small inputs (broadcast off, tiny skew thresholds,
many shuffle partitions) and on a deliberately skewed copy of the fact table
where one product, one customer and the NULL customer key each hold a large
share of the lines, and compare with the ordinary run and with SQL.
"""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from starmetrics.operators import comparison, explore, quality, reports, segments
from starmetrics.plans import analysis_jobs as A
from starmetrics.plans import dashboard_jobs as D
from starmetrics.plans import quality_jobs as Q
from starmetrics.sources.tables import read_star
from tests.oracle import assert_matches_sql, assert_same_rows

LARGE_PATH_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "37",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@contextmanager
def large_paths(spark):
    old = {k: spark.conf.get(k, None) for k in LARGE_PATH_CONF}
    for k, v in LARGE_PATH_CONF.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


JOBS = [
    (A.customer_report_job, A.CUSTOMER_REPORT_SQL),
    (A.product_report_job, A.PRODUCT_REPORT_SQL),
    (A.category_share_job, A.CATEGORY_SHARE_SQL),
    (A.monthly_sales_by_country_job, A.MONTHLY_SALES_BY_COUNTRY_SQL),
    (A.customer_segment_counts_job, A.CUSTOMER_SEGMENT_COUNTS_SQL),
    (A.top_products_per_year_job, A.TOP_PRODUCTS_PER_YEAR_SQL),
    (D.customer_kpis_per_selection_job, D.CUSTOMER_KPIS_PER_SELECTION_SQL),
    (D.top_customers_by_sales_job, D.TOP_CUSTOMERS_BY_SALES_SQL),
    (Q.sales_quality_profile_job, Q.SALES_QUALITY_PROFILE_SQL),
    (Q.orphan_fact_lines_job, Q.ORPHAN_FACT_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_shuffled_joins_match_sql(spark, odd_dir, job, sql):
    with large_paths(spark):
        df = job(spark, odd_dir)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        assert_matches_sql(df, sql, odd_dir)


@pytest.fixture(scope="module")
def skewed(spark, odd_dir):
    """The odd fact table plus extra lines concentrated on one product, one customer and NULL keys.

    The extra lines are made up for the test: copies of real lines re-keyed to
    the hot values.
    """
    s = read_star(spark, odd_dir)
    base = s.fact
    hot_product = base.withColumn("product_key", F.lit(7).cast("long"))
    hot_key = base.agg(F.min("customer_key")).scalar()
    hot_customer = base.withColumn("customer_key", hot_key)
    null_customer = base.withColumn("customer_key", F.lit(None).cast("long"))
    fact = base.unionByName(hot_product).unionByName(hot_customer).unionByName(null_customer)
    return fact, s.customers, s.products


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize(
    "build",
    [
        lambda f, c, p: reports.customer_report(f, c, A.REPORT_AS_OF),
        lambda f, c, p: reports.product_report(f, p, A.REPORT_AS_OF),
        lambda f, c, p: comparison.category_share_by_year(f, p),
        lambda f, c, p: comparison.top_products_per_year(f),
        lambda f, c, p: segments.customer_spending(f, c),
        lambda f, c, p: segments.segment_history_monthly(f),
        lambda f, c, p: quality.orphan_fact_lines(f, c, p),
        lambda f, c, p: explore.top_customers_by_sales(reports.customer_report(f, c, A.REPORT_AS_OF), 25),
    ],
    ids=[
        "customer_report",
        "product_report",
        "category_share_by_year",
        "top_products_per_year",
        "customer_spending",
        "segment_history_monthly",
        "orphan_fact_lines",
        "top_customers",
    ],
)
def test_skewed_keys_give_the_same_answer_on_both_paths(spark, skewed, build):
    fact, customers, products = skewed
    expected = _rows(build(fact, customers, products))
    with large_paths(spark):
        got = _rows(build(fact, customers, products))
    assert_same_rows(got, expected)
