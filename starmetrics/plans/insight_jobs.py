"""Ready-to-run jobs for the analyses across both dimensions, each with SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmetrics.operators import insights
from starmetrics.sources.tables import read_star


def sales_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return insights.sales_cube(s.fact, s.customers, s.products)


SALES_CUBE_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(order_year) = 0 THEN 'order_year' END,
                      CASE WHEN grouping(country) = 0 THEN 'country' END,
                      CASE WHEN grouping(category) = 0 THEN 'category' END) AS grouped_by,
       order_year, country, category, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT order_number) AS total_orders,
       count(DISTINCT customer_key) AS total_customers
FROM (SELECT f.*, year(f.order_date) AS order_year, c.country, p.category
      FROM fact_sales f LEFT JOIN dim_customers c USING (customer_key) LEFT JOIN dim_products p USING (product_key)
      WHERE f.order_date IS NOT NULL)
GROUP BY CUBE (order_year, country, category)
"""


def gross_margin_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return insights.gross_margin_by_category(s.fact, s.products)


GROSS_MARGIN_BY_CATEGORY_SQL = """
WITH lines AS (SELECT row_number() OVER () AS line, * FROM fact_sales WHERE order_date IS NOT NULL),
choice AS (
  SELECT l.*, p.category, p.cost, row_number() OVER (PARTITION BY line ORDER BY
           coalesce(p.start_date, DATE '0001-01-01') <= l.order_date DESC,
           CASE WHEN coalesce(p.start_date, DATE '0001-01-01') <= l.order_date
                THEN -date_diff('day', DATE '0001-01-01', coalesce(p.start_date, DATE '0001-01-01'))
                ELSE date_diff('day', DATE '0001-01-01', p.start_date) END,
           p.cost DESC NULLS LAST, p.category NULLS LAST) AS place
  FROM lines l LEFT JOIN dim_products p ON l.product_key = p.product_key),
costed AS (
  SELECT *, sales_amount IS NOT NULL AND quantity IS NOT NULL AND cost IS NOT NULL AS ok,
         CAST(quantity AS BIGINT) * cost * CASE WHEN sales_amount < 0 THEN -1 ELSE 1 END AS line_cost
  FROM choice WHERE place = 1),
totals AS (
  SELECT year(order_date) AS order_year, category,
         CAST(coalesce(sum(sales_amount) FILTER (ok), 0) AS BIGINT) AS total_sales,
         CAST(coalesce(sum(line_cost) FILTER (ok), 0) AS BIGINT) AS total_cost,
         CAST(coalesce(sum(sales_amount) FILTER (NOT ok), 0) AS BIGINT) AS uncosted_sales
  FROM costed GROUP BY ALL)
SELECT order_year, category, total_sales, total_cost, total_sales - total_cost AS gross_margin,
       round(100 * (total_sales - total_cost) / nullif(total_sales, 0)::DOUBLE, 2) AS margin_percentage, uncosted_sales
FROM totals
"""


def customer_signup_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return insights.customer_signup_conversion(s.fact, s.customers)


CUSTOMER_SIGNUP_CONVERSION_SQL = """
WITH c AS (SELECT customer_key, min(create_date) AS created FROM dim_customers WHERE customer_key IS NOT NULL GROUP BY 1),
f AS (SELECT customer_key, min(order_date) AS first_sale FROM fact_sales GROUP BY 1),
d AS (SELECT created, first_sale, least(created, first_sale) AS signup FROM c LEFT JOIN f USING (customer_key))
SELECT CAST(date_trunc('month', signup) AS DATE) AS signup_month, count(*) AS customers,
       count(*) FILTER (first_sale < created) AS sale_before_account,
       count(*) FILTER (first_sale - signup <= 90) AS buyers_90_days, count(first_sale) AS buyers,
       round(100.0 * count(*) FILTER (first_sale - signup <= 90) / count(*), 2) AS conversion_90_days
FROM d GROUP BY 1
"""


def products_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.products_bought_together(read_star(spark, data_dir).fact)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT order_number, product_key FROM fact_sales
           WHERE order_number IS NOT NULL AND product_key IS NOT NULL),
n AS (SELECT product_key, count(*) AS orders FROM i GROUP BY 1),
t AS (SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders_together
      FROM i a JOIN i b ON a.order_number = b.order_number AND a.product_key < b.product_key GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_number) FROM i) / (a.orders::DOUBLE * b.orders) AS lift
FROM t JOIN n a ON a.product_key = product_a JOIN n b ON b.product_key = product_b
"""
