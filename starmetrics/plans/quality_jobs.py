"""Ready-to-run data-quality, reconciliation and approximate-summary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmetrics.operators import approx, quality, reports, summaries
from starmetrics.plans.analysis_jobs import (
    CUSTOMER_REPORT_SQL,
    PRODUCT_REPORT_SQL,
    REPORT_AS_OF,
    RUNNING_SALES_MONTHLY_SQL,
)
from starmetrics.session import new_work_folder
from starmetrics.sources.tables import read_star


def sales_quality_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return quality.sales_quality_profile(s.fact, s.customers, s.products)


def duplicate_fact_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_fact_lines(read_star(spark, data_dir).fact)


def orphan_fact_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return quality.orphan_fact_lines(s.fact, s.customers, s.products)


def duplicate_dimension_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return quality.duplicate_dimension_keys(s.customers, s.products)


def dimension_quality_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return quality.dimension_quality_profile(s.customers, s.products)


def reconcile_report_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return quality.reconcile_report_totals(s.fact, s.customers, s.products, REPORT_AS_OF)


def approx_distinct_customers_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(read_star(spark, data_dir).fact)


def active_customers_any_span_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers of the 7, 28, 91 and 364 days up to each selling day, from stored daily sketches."""
    daily = summaries.write_daily_customers(read_star(spark, data_dir).fact, new_work_folder(spark, "daily-customers"))
    return summaries.active_customers(daily, [7, 28, 91, 364])


def approx_line_amount_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return approx.approx_line_amount_quantiles(s.fact, s.products)


def approx_median_order_value_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    report = reports.customer_report(s.fact, s.customers, REPORT_AS_OF, columns=["customer_segment", "avg_order_value"])
    return approx.approx_median_order_value_by_segment(report)


def approx_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on at least one percent of the lines with a product key, with their line counts."""
    return approx.frequent_products(read_star(spark, data_dir).fact, min_share=0.01)


_FACT_COLS = "order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price"

SALES_QUALITY_PROFILE_SQL = f"""
WITH ck AS (SELECT DISTINCT customer_key FROM dim_customers WHERE customer_key IS NOT NULL),
pk AS (SELECT DISTINCT product_key FROM dim_products WHERE product_key IS NOT NULL),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT {_FACT_COLS} FROM fact_sales))
SELECT CAST(count(*) AS BIGINT) AS total_lines,
       CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS undated_lines,
       CAST(count(*) FILTER (WHERE quantity = 0) AS BIGINT) AS zero_quantity_lines,
       CAST(count(*) FILTER (WHERE sales_amount IS NULL) AS BIGINT) AS null_amount_lines,
       CAST(count(*) FILTER (WHERE sales_amount < 0) AS BIGINT) AS negative_amount_lines,
       CAST(count(*) FILTER (WHERE customer_key IS NULL) AS BIGINT) AS null_customer_key_lines,
       CAST(count(*) FILTER (WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM ck))
            AS BIGINT) AS orphan_customer_lines,
       CAST(count(*) FILTER (WHERE product_key IS NULL) AS BIGINT) AS null_product_key_lines,
       CAST(count(*) FILTER (WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM pk))
            AS BIGINT) AS orphan_product_lines,
       CAST(count(*) FILTER (WHERE shipping_date < order_date) AS BIGINT) AS ship_before_order_lines,
       CAST(count(*) FILTER (WHERE sales_amount::BIGINT <> price::BIGINT * quantity::BIGINT) AS BIGINT)
           AS amount_mismatch_lines,
       CAST(count(*) - (SELECT n FROM d) AS BIGINT) AS repeated_lines
FROM fact_sales
"""

DUPLICATE_FACT_LINES_SQL = f"""
SELECT {_FACT_COLS}, CAST(count(*) AS BIGINT) AS copies FROM fact_sales GROUP BY ALL HAVING count(*) >= 2
"""

ORPHAN_FACT_LINES_SQL = f"""
WITH f AS (
  SELECT {_FACT_COLS},
         customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = fact_sales.customer_key)
             AS cm,
         product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = fact_sales.product_key)
             AS pm
  FROM fact_sales)
SELECT {_FACT_COLS}, CASE WHEN cm AND pm THEN 'both' WHEN cm THEN 'customer' ELSE 'product' END AS missing
FROM f WHERE cm OR pm
"""

DUPLICATE_DIMENSION_KEYS_SQL = """
SELECT 'dim_customers' AS table_name, customer_key AS key_value, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (customer_key, customer_id, customer_number, first_name, last_name, country,
                            marital_status, gender, birthdate, create_date)) AS BIGINT) AS versions
FROM dim_customers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) >= 2
UNION ALL
SELECT 'dim_products', product_key, CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT (product_key, product_id, product_number, product_name, category_id, category, subcategory,
                            maintenance, cost, product_line, start_date)) AS BIGINT)
FROM dim_products WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) >= 2
"""

DIMENSION_QUALITY_PROFILE_SQL = """
SELECT * FROM
 (SELECT CAST(count(*) AS BIGINT) AS customers_rows,
         CAST(count(*) FILTER (WHERE customer_key IS NULL) AS BIGINT) AS customers_null_key,
         CAST(count(*) FILTER (WHERE first_name IS NULL OR last_name IS NULL) AS BIGINT) AS customers_null_name,
         CAST(count(*) FILTER (WHERE birthdate IS NULL) AS BIGINT) AS customers_null_birthdate,
         CAST(count(*) FILTER (WHERE birthdate > create_date) AS BIGINT) AS customers_born_after_created,
         CAST(count(*) FILTER (WHERE first_name LIKE ' %' OR first_name LIKE '% '
                                  OR last_name LIKE ' %' OR last_name LIKE '% ') AS BIGINT) AS customers_name_edge_space
  FROM dim_customers),
 (SELECT CAST(count(*) AS BIGINT) AS products_rows,
         CAST(count(*) FILTER (WHERE product_key IS NULL) AS BIGINT) AS products_null_key,
         CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS products_null_category,
         CAST(count(*) FILTER (WHERE cost IS NULL) AS BIGINT) AS products_null_cost,
         CAST(count(*) FILTER (WHERE category NOT IN ('Cycles', 'Parts', 'Apparel', 'Gear')) AS BIGINT)
             AS products_category_not_canonical,
         CAST(count(*) FILTER (WHERE length(product_name) > 50) AS BIGINT) AS products_name_over_50
  FROM dim_products)
"""

RECONCILE_REPORT_TOTALS_SQL = f"""
WITH t AS (
  SELECT CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS all_sales,
         CAST(coalesce(sum(sales_amount) FILTER (WHERE order_date IS NOT NULL), 0) AS BIGINT) AS dated_sales,
         CAST(coalesce(sum(sales_amount) FILTER (WHERE order_date IS NULL), 0) AS BIGINT) AS undated_sales
  FROM fact_sales),
r AS (SELECT CAST(coalesce(arg_max(running_total_sales, order_date), 0) AS BIGINT) AS running_total_last
      FROM ({RUNNING_SALES_MONTHLY_SQL})),
c AS (SELECT CAST(coalesce(sum(total_sales), 0) AS BIGINT) AS customer_report_sales FROM ({CUSTOMER_REPORT_SQL})),
p AS (SELECT CAST(coalesce(sum(total_sales), 0) AS BIGINT) AS product_report_sales FROM ({PRODUCT_REPORT_SQL}))
SELECT all_sales, dated_sales, undated_sales, running_total_last, customer_report_sales, product_report_sales,
       running_total_last = dated_sales AND customer_report_sales = dated_sales
           AND product_report_sales = dated_sales AS balanced
FROM t, r, c, p
"""
