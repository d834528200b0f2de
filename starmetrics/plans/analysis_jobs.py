"""Ready-to-run analysis jobs over the star schema stored in a folder.

Each job takes ``(spark, data_dir)``, reads ``fact_sales``, ``dim_customers``
and ``dim_products`` from ``data_dir`` and returns a lazy DataFrame. Reports
are computed as of :data:`REPORT_AS_OF` unless another date is passed.

Next to the jobs are SQL statements that state independently, in plain SQL
over the same tables, what several of the jobs return; the test suite runs
them in DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starmetrics.operators import comparison, reports, segments, trends
from starmetrics.sources.tables import read_star

REPORT_AS_OF = dt.date(2025, 1, 15)


# --- change over time ----------------------------------------------------------------


def sales_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.sales_by_year(read_star(spark, data_dir).fact)


def sales_by_month_of_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.sales_by_month_of_year(read_star(spark, data_dir).fact)


def sales_by_year_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.sales_by_year_month(read_star(spark, data_dir).fact)


def sales_monthly_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.sales_monthly_trend(read_star(spark, data_dir).fact)


def monthly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_sales(read_star(spark, data_dir).fact)


def running_sales_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.running_sales_monthly(read_star(spark, data_dir).fact)


def running_sales_ytd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.running_sales_ytd(read_star(spark, data_dir).fact)


def running_sales_yearly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.running_sales_yearly(read_star(spark, data_dir).fact)


def cumulative_sales_and_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.cumulative_sales_and_price(read_star(spark, data_dir).fact)


def product_daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return trends.product_daily_sales(s.fact, s.products)


def customer_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.customer_cohort_retention(read_star(spark, data_dir).fact)


def shipping_delay_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.shipping_delay_by_month(read_star(spark, data_dir).fact)


_DATED = "SELECT * FROM fact_sales WHERE order_date IS NOT NULL"
_SUMMARY = (
    "CAST(sum(sales_amount) AS BIGINT) AS total_sales, "
    "CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customer, "
    "CAST(sum(quantity) AS BIGINT) AS total_quantity"
)

SALES_BY_YEAR_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, {_SUMMARY}
FROM ({_DATED}) GROUP BY 1 ORDER BY 1
"""

SALES_BY_MONTH_OF_YEAR_SQL = f"""
SELECT CAST(month(order_date) AS INTEGER) AS order_month, {_SUMMARY}
FROM ({_DATED}) GROUP BY 1 ORDER BY 1
"""

SALES_BY_YEAR_MONTH_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       {_SUMMARY}
FROM ({_DATED}) GROUP BY 1, 2 ORDER BY 1, 2
"""

SALES_MONTHLY_TREND_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date, {_SUMMARY}
FROM ({_DATED}) GROUP BY 1 ORDER BY 1
"""

MONTHLY_SALES_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date, CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM ({_DATED}) GROUP BY 1 ORDER BY 1
"""

RUNNING_SALES_MONTHLY_SQL = f"""
SELECT order_date, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY order_date) AS BIGINT) AS running_total_sales
FROM ({MONTHLY_SALES_SQL})
"""

RUNNING_SALES_YTD_SQL = f"""
SELECT order_date, total_sales,
       CAST(sum(total_sales) OVER (PARTITION BY year(order_date) ORDER BY order_date) AS BIGINT)
           AS running_total_sales
FROM ({MONTHLY_SALES_SQL})
"""

RUNNING_SALES_YEARLY_SQL = f"""
WITH y AS (
  SELECT CAST(date_trunc('year', order_date) AS DATE) AS order_date, CAST(sum(sales_amount) AS BIGINT) AS total_sales
  FROM ({_DATED}) GROUP BY 1)
SELECT order_date, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY order_date) AS BIGINT) AS running_total_sales
FROM y
"""

CUMULATIVE_SALES_AND_PRICE_SQL = f"""
WITH y AS (
  SELECT CAST(date_trunc('year', order_date) AS DATE) AS order_date,
         CAST(sum(sales_amount) AS BIGINT) AS total_sales,
         sum(price) // nullif(count(price), 0) AS avg_price
  FROM ({_DATED}) GROUP BY 1)
SELECT order_date, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY order_date) AS BIGINT) AS running_total_sales,
       CAST(sum(avg_price) OVER (ORDER BY order_date) // nullif(count(avg_price) OVER (ORDER BY order_date), 0)
            AS BIGINT) AS moving_avg_price
FROM y ORDER BY order_date
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH a AS (
  SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM ({_DATED}) WHERE customer_key IS NOT NULL),
c AS (SELECT customer_key, min(month) AS cohort_month FROM a GROUP BY 1),
n AS (
  SELECT c.cohort_month,
         CAST(12 * (year(a.month) - year(c.cohort_month)) + month(a.month) - month(c.cohort_month) AS INTEGER)
             AS months_since,
         CAST(count(*) AS BIGINT) AS customers
  FROM a JOIN c USING (customer_key) GROUP BY 1, 2)
SELECT cohort_month, months_since, customers,
       CAST(max(CASE WHEN months_since = 0 THEN customers END) OVER (PARTITION BY cohort_month) AS BIGINT)
           AS cohort_customers,
       round(customers / max(CASE WHEN months_since = 0 THEN customers END) OVER (PARTITION BY cohort_month), 4)
           AS retention
FROM n
"""

SHIPPING_DELAY_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date, CAST(count(*) AS BIGINT) AS lines,
       avg(date_diff('day', order_date, shipping_date)) AS avg_ship_days,
       CAST(count(*) FILTER (WHERE shipping_date > due_date) AS BIGINT) AS late_lines,
       CAST(count(*) FILTER (WHERE shipping_date < order_date) AS BIGINT) AS ship_before_order_lines,
       round(count(*) FILTER (WHERE shipping_date > due_date) / count(*), 4) AS late_share
FROM ({_DATED}) WHERE shipping_date IS NOT NULL GROUP BY 1
"""

PRODUCT_DAILY_SALES_SQL = """
SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_name,
       CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL
GROUP BY f.order_date, p.product_name
"""


# --- performance and shares ----------------------------------------------------------


def product_yearly_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return comparison.product_yearly_performance(s.fact, s.products)


def category_yearly_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return comparison.category_yearly_performance(s.fact, s.products)


def category_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return comparison.category_sales(s.fact, s.products)


def category_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return comparison.category_share(s.fact, s.products)


def category_share_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return comparison.category_share_label(s.fact, s.products)


def category_share_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return comparison.category_share_by_year(s.fact, s.products)


def running_sales_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return comparison.running_sales_by_category(s.fact, s.products)


def monthly_sales_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return comparison.monthly_sales_by_country(s.fact, s.customers)


def product_cohort_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return comparison.product_cohort_revenue(s.fact, s.products)


def top_products_per_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.top_products_per_year(read_star(spark, data_dir).fact, k=10)


_PRODUCT_LINES_ALL = """
SELECT f.*, p.product_name, p.category, p.subcategory, p.cost, p.product_key AS dim_product_key
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
"""


def _yearly_performance_sql(entity: str, mean_count: str, py_basis: str) -> str:
    return f"""
WITH y AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, {entity},
         CAST(sum(sales_amount) AS BIGINT) AS current_sales
  FROM ({_PRODUCT_LINES_ALL}) WHERE order_date IS NOT NULL GROUP BY 1, 2),
m AS (
  SELECT *, CAST(sum(current_sales) OVER (PARTITION BY {entity}) //
                 nullif({mean_count} OVER (PARTITION BY {entity}), 0) AS BIGINT) AS avg_sales,
         lag(current_sales) OVER (PARTITION BY {entity} ORDER BY order_year) AS py_sales
  FROM y)
SELECT order_year, {entity}, current_sales, avg_sales, current_sales - avg_sales AS diff_avg,
       CASE WHEN current_sales - avg_sales > 0 THEN 'Above Avg'
            WHEN current_sales - avg_sales < 0 THEN 'Below Avg' ELSE 'Avg' END AS avg_change,
       py_sales, current_sales - py_sales AS diff_py,
       CASE WHEN {py_basis} > 0 THEN 'Increase' WHEN {py_basis} < 0 THEN 'Decrease' ELSE 'No Change' END
           AS py_change
FROM m
"""


PRODUCT_YEARLY_PERFORMANCE_SQL = _yearly_performance_sql(
    "product_name", "count(current_sales)", "current_sales - avg_sales"
)
CATEGORY_YEARLY_PERFORMANCE_SQL = _yearly_performance_sql("category", "count(*)", "current_sales - py_sales")

CATEGORY_SALES_SQL = f"""
SELECT category, CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM ({_PRODUCT_LINES_ALL}) GROUP BY category
"""

CATEGORY_SHARE_SQL = f"""
WITH c AS ({CATEGORY_SALES_SQL}),
t AS (SELECT CAST(sum(total_sales) AS BIGINT) AS overall_sales FROM c)
SELECT c.category, c.total_sales, t.overall_sales,
       round(c.total_sales::DOUBLE / nullif(t.overall_sales, 0)::DOUBLE * 100, 2) AS percentage_of_total
FROM c, t ORDER BY c.total_sales DESC NULLS LAST
"""

CATEGORY_SHARE_LABEL_SQL = f"""
SELECT category, total_sales, overall_sales,
       CASE WHEN percentage_of_total IS NULL THEN NULL
            ELSE regexp_replace(CAST(CAST(percentage_of_total AS DECIMAL(38, 2)) AS VARCHAR), '\\.?0+$', '') || '%'
       END AS percentage_of_total
FROM ({CATEGORY_SHARE_SQL})
"""

CATEGORY_SHARE_BY_YEAR_SQL = f"""
WITH c AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, category, CAST(sum(sales_amount) AS BIGINT) AS total_sales
  FROM ({_PRODUCT_LINES_ALL}) WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT order_year, category, total_sales,
       CAST(sum(total_sales) OVER (PARTITION BY order_year) AS BIGINT) AS year_sales,
       round(total_sales::DOUBLE / nullif(sum(total_sales) OVER (PARTITION BY order_year), 0)::DOUBLE * 100, 2)
           AS percentage_of_total
FROM c
"""

RUNNING_SALES_BY_CATEGORY_SQL = f"""
WITH c AS (
  SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS order_date,
         CAST(sum(sales_amount) AS BIGINT) AS total_sales
  FROM ({_PRODUCT_LINES_ALL}) WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT category, order_date, total_sales,
       CAST(sum(total_sales) OVER (PARTITION BY category ORDER BY order_date) AS BIGINT) AS running_total_sales
FROM c
"""

MONTHLY_SALES_BY_COUNTRY_SQL = """
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS order_date, c.country,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       CAST(count(DISTINCT f.customer_key) AS BIGINT) AS total_customer,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2
"""

PRODUCT_COHORT_REVENUE_SQL = """
WITH c AS (
  SELECT CAST(year(p.start_date) AS INTEGER) AS launch_year, CAST(year(f.order_date) AS INTEGER) AS order_year,
         CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
SELECT launch_year, order_year, total_sales,
       round(total_sales::DOUBLE / nullif(sum(total_sales) OVER (PARTITION BY order_year), 0)::DOUBLE * 100, 2)
           AS share_of_year
FROM c
"""

TOP_PRODUCTS_PER_YEAR_SQL = """
WITH s AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, product_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales WHERE order_date IS NOT NULL AND product_key IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY order_year ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
  FROM s WHERE total_sales IS NOT NULL)
SELECT order_year, product_key, total_sales, sales_rank FROM r WHERE sales_rank <= 10
"""


# --- segments ---------------------------------------------------------------------------


def product_cost_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.product_cost_bands(read_star(spark, data_dir).products)


def cost_band_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.cost_band_counts(read_star(spark, data_dir).products)


def customer_spending_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return segments.customer_spending(s.fact, s.customers)


def customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return segments.customer_segments(s.fact, s.customers)


def customer_segment_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return segments.customer_segment_counts(s.fact, s.customers)


def segment_history_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_history_monthly(
        read_star(spark, data_dir).fact, start=dt.date(2017, 1, 31), end=dt.date(2024, 12, 31)
    )


def customer_segment_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.customer_segment_migration(
        read_star(spark, data_dir).fact, from_end=dt.date(2023, 12, 31), to_end=dt.date(2024, 12, 31)
    )


_COST_RANGE = """CASE WHEN cost < 100 THEN 'Below 100' WHEN cost BETWEEN 100 AND 500 THEN '100-500'
            WHEN cost > 500 AND cost <= 1000 THEN '500-1000' ELSE 'Above 1000' END"""

PRODUCT_COST_BANDS_SQL = f"""
SELECT product_key, product_name, cost, {_COST_RANGE} AS cost_range FROM dim_products
"""

COST_BAND_COUNTS_SQL = f"""
SELECT cost_range, CAST(count(product_key) AS BIGINT) AS total_products
FROM ({PRODUCT_COST_BANDS_SQL}) GROUP BY cost_range ORDER BY total_products DESC, cost_range
"""

CUSTOMER_SPENDING_SQL = """
WITH s AS (
  SELECT c.customer_key, CAST(sum(f.sales_amount) AS BIGINT) AS total_spending,
         min(f.order_date) AS first_order, max(f.order_date) AS last_order
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  GROUP BY c.customer_key)
SELECT customer_key, total_spending, first_order, last_order,
       CAST(12 * (year(last_order) - year(first_order)) + month(last_order) - month(first_order) AS INTEGER)
           AS life_span
FROM s
"""

_SEGMENT = """CASE WHEN life_span >= 12 AND total_spending > 5000 THEN 'VIP'
            WHEN life_span >= 12 AND total_spending <= 5000 THEN 'REGULAR' ELSE 'NEW' END"""

CUSTOMER_SEGMENTS_SQL = f"""
SELECT customer_key, total_spending, life_span, {_SEGMENT} AS customer_segment FROM ({CUSTOMER_SPENDING_SQL})
"""

CUSTOMER_SEGMENT_COUNTS_SQL = f"""
SELECT customer_segment, CAST(count(customer_key) AS BIGINT) AS total_customers
FROM ({CUSTOMER_SEGMENTS_SQL}) GROUP BY customer_segment ORDER BY total_customers DESC
"""

SEGMENT_HISTORY_MONTHLY_SQL = """
WITH ends AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end
  FROM range(DATE '2017-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)),
per AS (
  SELECT e.month_end, f.customer_key, sum(f.sales_amount) AS spend,
         12 * (year(max(f.order_date)) - year(min(f.order_date))) + month(max(f.order_date)) - month(min(f.order_date))
             AS span
  FROM ends e JOIN fact_sales f ON f.order_date <= e.month_end
  WHERE f.order_date IS NOT NULL AND f.customer_key IS NOT NULL
  GROUP BY e.month_end, f.customer_key)
SELECT month_end,
       CASE WHEN span >= 12 AND spend > 5000 THEN 'VIP' WHEN span >= 12 AND spend <= 5000 THEN 'REGULAR'
            ELSE 'NEW' END AS customer_segment,
       CAST(count(*) AS BIGINT) AS customers
FROM per GROUP BY 1, 2
"""

CUSTOMER_SEGMENT_MIGRATION_SQL = """
WITH s AS (
  SELECT customer_key, cutoff, sum(sales_amount) AS spend,
         12 * (year(max(order_date)) - year(min(order_date))) + month(max(order_date)) - month(min(order_date)) AS span
  FROM fact_sales, (VALUES (DATE '2023-12-31'), (DATE '2024-12-31')) v(cutoff)
  WHERE order_date IS NOT NULL AND customer_key IS NOT NULL AND order_date <= cutoff
  GROUP BY customer_key, cutoff),
seg AS (
  SELECT customer_key, cutoff,
         CASE WHEN span >= 12 AND spend > 5000 THEN 'VIP' WHEN span >= 12 AND spend <= 5000 THEN 'REGULAR'
              ELSE 'NEW' END AS segment
  FROM s)
SELECT coalesce(a.segment, 'NONE') AS from_segment, b.segment AS to_segment, CAST(count(*) AS BIGINT) AS customers
FROM seg b LEFT JOIN seg a ON a.customer_key = b.customer_key AND a.cutoff = DATE '2023-12-31'
WHERE b.cutoff = DATE '2024-12-31'
GROUP BY 1, 2
"""


# --- entity reports ------------------------------------------------------------------------


def customer_activity_job(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    s = read_star(spark, data_dir)
    return reports.customer_activity(s.fact, s.customers, as_of)


def customer_activity_segments_job(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    s = read_star(spark, data_dir)
    return reports.customer_activity_segments(s.fact, s.customers, as_of)


def customer_report_job(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """The customer report, also published as the temporary view ``customer_reports``."""
    s = read_star(spark, data_dir)
    report = reports.customer_report(s.fact, s.customers, as_of)
    report.createOrReplaceTempView("customer_reports")
    return report


def product_report_job(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """The product report, also published as the temporary view ``product_reports``."""
    s = read_star(spark, data_dir)
    report = reports.product_report(s.fact, s.products, as_of)
    report.createOrReplaceTempView("product_reports")
    return report


_AGE_GROUP = """CASE WHEN age < 20 THEN 'Under 20' WHEN age BETWEEN 20 AND 29 THEN 'Under 20-29'
            WHEN age BETWEEN 30 AND 39 THEN 'Under 30-39' WHEN age BETWEEN 40 AND 49 THEN 'Under 40-49'
            ELSE '50 and Above' END"""

_CUSTOMER_MEASURES = """
SELECT c.customer_key, c.customer_number,
       coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '') AS customer_name,
       CAST(2025 - year(c.birthdate) AS INTEGER) AS age,
       CAST(count(DISTINCT f.order_number) AS BIGINT) AS total_orders,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(count(DISTINCT f.product_key) AS BIGINT) AS total_products,
       min(f.order_date) AS first_order, max(f.order_date) AS last_order_date
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

_SPAN = "CAST(12 * (year(last_order_date) - year(first_order)) + month(last_order_date) - month(first_order) AS INTEGER)"

CUSTOMER_ACTIVITY_SQL = f"""
SELECT customer_key, customer_number, customer_name AS fullname, age, total_orders,
       total_quantity AS total_sales, total_products, last_order_date, {_SPAN} AS life_span
FROM ({_CUSTOMER_MEASURES})
"""

CUSTOMER_ACTIVITY_SEGMENTS_SQL = f"""
SELECT customer_key, customer_number, fullname, age, {_AGE_GROUP} AS age_group,
       CASE WHEN life_span >= 12 AND total_sales > 5000 THEN 'VIP'
            WHEN life_span >= 12 AND total_sales <= 5000 THEN 'REGULAR' ELSE 'NEW' END AS customer_segment,
       total_orders, total_sales, total_products, last_order_date, life_span
FROM ({CUSTOMER_ACTIVITY_SQL})
"""

CUSTOMER_REPORT_SQL = f"""
WITH m AS (SELECT *, {_SPAN} AS life_span FROM ({_CUSTOMER_MEASURES}))
SELECT customer_key, customer_number, customer_name, age, {_AGE_GROUP} AS age_group,
       CASE WHEN life_span >= 12 AND total_sales > 5000 THEN 'VIP'
            WHEN life_span >= 12 AND total_sales <= 5000 THEN 'REGULAR' ELSE 'NEW' END AS customer_segment,
       last_order_date,
       CAST(12 * (2025 - year(last_order_date)) + 1 - month(last_order_date) AS INTEGER) AS recency,
       total_orders, total_sales, total_quantity, total_products, life_span,
       CAST(CASE WHEN total_sales = 0 THEN 0 WHEN total_orders = 0 THEN NULL
                 ELSE total_sales // total_orders END AS BIGINT) AS avg_order_value,
       CAST(CASE WHEN life_span = 0 THEN total_sales ELSE total_sales // life_span END AS BIGINT)
           AS avg_monthly_spend
FROM m
"""

PRODUCT_REPORT_SQL = """
WITH m AS (
  SELECT p.product_key, p.product_name, p.category, p.subcategory, p.cost,
         min(f.order_date) AS first_sale, max(f.order_date) AS last_sale_date,
         CAST(count(DISTINCT f.order_number) AS BIGINT) AS total_orders,
         CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
         CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
         CAST(count(DISTINCT f.customer_key) AS BIGINT) AS total_customers,
         avg(CASE WHEN f.quantity <> 0 THEN f.sales_amount::DOUBLE / f.quantity END) AS mean_price
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5),
s AS (
  SELECT *, CAST(12 * (year(last_sale_date) - year(first_sale)) + month(last_sale_date) - month(first_sale)
                 AS INTEGER) AS lifespan FROM m)
SELECT product_key, product_name, category, subcategory, cost, last_sale_date,
       CAST(12 * (2025 - year(last_sale_date)) + 1 - month(last_sale_date) AS INTEGER) AS recency_in_months,
       CASE WHEN total_sales > 50000 THEN 'High-Performer' WHEN total_sales >= 10000 THEN 'Mid-Range'
            ELSE 'Low-Performer' END AS product_segment,
       lifespan, total_orders, total_sales, total_quantity, total_customers,
       round(mean_price, 1) AS avg_selling_price,
       CAST(CASE WHEN total_orders = 0 THEN 0 ELSE total_sales // total_orders END AS BIGINT) AS avg_order_revenue,
       CAST(CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales // lifespan END AS BIGINT)
           AS avg_monthly_revenue
FROM s
"""
