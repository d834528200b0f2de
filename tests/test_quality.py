"""Data-quality and reconciliation jobs against DuckDB SQL; approximate summaries against exact values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmetrics.operators import quality
from starmetrics.plans import quality_jobs as Q
from starmetrics.sources.tables import FACT_SALES_SCHEMA
from tests.oracle import assert_matches_sql, duckdb_result

CASES = [
    (Q.sales_quality_profile_job, Q.SALES_QUALITY_PROFILE_SQL),
    (Q.duplicate_fact_lines_job, Q.DUPLICATE_FACT_LINES_SQL),
    (Q.orphan_fact_lines_job, Q.ORPHAN_FACT_LINES_SQL),
    (Q.duplicate_dimension_keys_job, Q.DUPLICATE_DIMENSION_KEYS_SQL),
    (Q.dimension_quality_profile_job, Q.DIMENSION_QUALITY_PROFILE_SQL),
    (Q.reconcile_report_totals_job, Q.RECONCILE_REPORT_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, which):
    data_dir = f"{data_root}/{which}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_duplicates_add_up_to_repeated_lines(spark, odd_dir):
    dup = Q.duplicate_fact_lines_job(spark, odd_dir).agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    profile = Q.sales_quality_profile_job(spark, odd_dir).first()
    assert dup == profile["repeated_lines"]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_distinct_customers_within_five_percent(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    got = {r[0]: r[1] for r in Q.approx_distinct_customers_by_month_job(spark, data_dir).collect()}
    _, exact = duckdb_result(
        "SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_key) FROM fact_sales "
        "WHERE order_date IS NOT NULL GROUP BY 1",
        data_dir,
    )
    assert set(got) == {r[0] for r in exact}
    for month, n in exact:
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def _rank_ok(values, v, q, n):
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    rows = Q.approx_line_amount_quantiles_job(spark, data_dir).collect()
    _, raw = duckdb_result(
        "SELECT p.category, f.sales_amount FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key "
        "WHERE f.sales_amount IS NOT NULL",
        data_dir,
    )
    groups: dict = {}
    for cat, amt in raw:
        groups.setdefault(cat, []).append(amt)
    assert {r["category"] for r in rows} == set(groups)
    for r in rows:
        vals = groups[r["category"]]
        assert r["lines"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, r[col], q, len(vals)), (r["category"], col)


def test_approx_median_order_value(spark, sf001):
    from starmetrics.plans.analysis_jobs import customer_report_job

    report = customer_report_job(spark, sf001).collect()
    rows = Q.approx_median_order_value_by_segment_job(spark, sf001).collect()
    for r in rows:
        vals = [x["avg_order_value"] for x in report
                if x["customer_segment"] == r["customer_segment"] and x["avg_order_value"] is not None]
        assert r["customers"] == len(vals)
        assert _rank_ok(vals, r["median_order_value"], 0.5, len(vals))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_frequent_products_bounds(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    got = {r[0]: r[1] for r in Q.approx_top_products_job(spark, data_dir).collect()}
    _, exact = duckdb_result(
        "SELECT product_key, count(*) FROM fact_sales WHERE product_key IS NOT NULL GROUP BY 1", data_dir
    )
    total = sum(n for _, n in exact)
    for key, n in exact:
        if n >= 0.01 * total:
            assert key in got
        if n < 0.005 * total:
            assert key not in got
        if key in got:
            assert abs(got[key] - n) <= 0.001 * total


def test_totals_balance_when_dimension_keys_are_unique(spark, sf001):
    from starmetrics.operators import quality
    from starmetrics.sources.tables import read_star

    s = read_star(spark, sf001)
    customers = s.customers.dropDuplicates(["customer_key"])
    products = s.products.dropDuplicates(["product_key"])
    row = quality.reconcile_report_totals(s.fact, customers, products, "2025-01-15").first()
    assert row["balanced"] is True
    assert row["all_sales"] == row["dated_sales"] + row["undated_sales"]
    repeated = quality.reconcile_report_totals(s.fact, s.customers, s.products, "2025-01-15").first()
    assert repeated["balanced"] is False


def test_whole_lines_are_compared_only_if_their_hash_recurs(spark):
    # Order lines made up for the test.
    line = ("O1", 10, None, None, None, None, 100, 1, 100)
    fact = spark.createDataFrame([line, line, ("O2", *line[1:])], FACT_SALES_SCHEMA)
    repeated = quality.duplicate_fact_lines(fact)
    assert [tuple(r) for r in repeated.collect()] == [(*line, 2)]
    assert "Aggregate [_hash" in repeated._jdf.queryExecution().optimizedPlan().toString()
