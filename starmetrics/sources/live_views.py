"""Lasting report views: SQL over the stored gold tables, so each reading shows the tables as they stand that day."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Lines are summed up per key that the dimension has (all others together) before they meet its texts.
CUSTOMER_REPORTS_VIEW = """
WITH known AS (SELECT DISTINCT customer_key FROM {database}.dim_customers WHERE customer_key IS NOT NULL),
per_key AS (
  SELECT /*+ SHUFFLE_HASH(k) */ k.customer_key,
         count(DISTINCT f.order_number) AS total_orders, sum(f.sales_amount) AS total_sales,
         sum(f.quantity) AS total_quantity, count(DISTINCT f.product_key) AS total_products,
         min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
  FROM {database}.fact_sales f LEFT JOIN known k ON f.customer_key = k.customer_key
  WHERE f.order_date IS NOT NULL
  GROUP BY k.customer_key),
measures AS (
  SELECT m.customer_key, c.customer_number,
         concat(coalesce(c.first_name, ''), ' ', coalesce(c.last_name, '')) AS customer_name,
         year(current_date()) - year(c.birthdate) AS age,
         max(m.total_orders) AS total_orders, sum(m.total_sales) AS total_sales,
         sum(m.total_quantity) AS total_quantity, max(m.total_products) AS total_products,
         min(m.first_order_date) AS first_order_date, max(m.last_order_date) AS last_order_date
  FROM per_key m LEFT JOIN {database}.dim_customers c ON m.customer_key = c.customer_key
  GROUP BY 1, 2, 3, 4),
spans AS (
  SELECT *, 12 * (year(last_order_date) - year(first_order_date)) + month(last_order_date) - month(first_order_date) AS life_span
  FROM measures)
SELECT customer_key, customer_number, customer_name, age,
       CASE WHEN age < 20 THEN 'Under 20' WHEN age < 30 THEN 'Under 20-29' WHEN age < 40 THEN 'Under 30-39'
            WHEN age < 50 THEN 'Under 40-49' ELSE '50 and Above' END AS age_group,
       CASE WHEN life_span >= 12 AND total_sales > 5000 THEN 'VIP'
            WHEN life_span >= 12 AND total_sales <= 5000 THEN 'REGULAR' ELSE 'NEW' END AS customer_segment,
       last_order_date,
       12 * (year(current_date()) - year(last_order_date)) + month(current_date()) - month(last_order_date) AS recency,
       total_orders, total_sales, total_quantity, total_products, life_span,
       CASE WHEN total_sales = 0 THEN 0 ELSE total_sales div nullif(total_orders, 0) END AS avg_order_value,
       CASE WHEN life_span = 0 THEN total_sales ELSE total_sales div nullif(life_span, 0) END AS avg_monthly_spend
FROM spans
"""

PRODUCT_REPORTS_VIEW = """
WITH known AS (SELECT DISTINCT product_key FROM {database}.dim_products WHERE product_key IS NOT NULL),
per_key AS (
  SELECT k.product_key,
         count(DISTINCT f.order_number) AS total_orders, sum(f.sales_amount) AS total_sales,
         sum(f.quantity) AS total_quantity, count(DISTINCT f.customer_key) AS total_customers,
         sum(f.sales_amount / CAST(nullif(f.quantity, 0) AS DOUBLE)) AS price_sum,
         count(f.sales_amount / CAST(nullif(f.quantity, 0) AS DOUBLE)) AS price_count,
         min(f.order_date) AS first_sale_date, max(f.order_date) AS last_sale_date
  FROM {database}.fact_sales f LEFT JOIN known k ON f.product_key = k.product_key
  WHERE f.order_date IS NOT NULL
  GROUP BY k.product_key),
measures AS (
  SELECT m.product_key, p.product_name, p.category, p.subcategory, p.cost,
         max(m.total_orders) AS total_orders, sum(m.total_sales) AS total_sales,
         sum(m.total_quantity) AS total_quantity, max(m.total_customers) AS total_customers,
         sum(m.price_sum) / nullif(sum(m.price_count), 0) AS mean_price,
         min(m.first_sale_date) AS first_sale_date, max(m.last_sale_date) AS last_sale_date
  FROM per_key m LEFT JOIN {database}.dim_products p ON m.product_key = p.product_key
  GROUP BY 1, 2, 3, 4, 5),
spans AS (
  SELECT *, 12 * (year(last_sale_date) - year(first_sale_date)) + month(last_sale_date) - month(first_sale_date) AS lifespan
  FROM measures)
SELECT product_key, product_name, category, subcategory, cost, last_sale_date,
       12 * (year(current_date()) - year(last_sale_date)) + month(current_date()) - month(last_sale_date) AS recency_in_months,
       CASE WHEN total_sales > 50000 THEN 'High-Performer' WHEN total_sales >= 10000 THEN 'Mid-Range'
            ELSE 'Low-Performer' END AS product_segment,
       lifespan, total_orders, total_sales, total_quantity, total_customers,
       round(mean_price * 10, 0) / 10 AS avg_selling_price,
       CASE WHEN total_orders = 0 THEN 0 ELSE total_sales div nullif(total_orders, 0) END AS avg_order_revenue,
       CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales div nullif(lifespan, 0) END AS avg_monthly_revenue
FROM spans
"""


def publish_live_report_views(spark: SparkSession, database: str = "gold") -> None:
    """Create or replace ``<database>.customer_reports`` and ``<database>.product_reports`` over its gold tables.

    The views belong to the catalog, not to the session, hold no copy of the
    data and use the default bands; ages and recencies count up to the day of
    reading. With a persistent catalog they outlast the application.
    """
    for name, query in (("customer_reports", CUSTOMER_REPORTS_VIEW), ("product_reports", PRODUCT_REPORTS_VIEW)):
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {query.format(database=f'`{database}`')}")
