"""Ready-to-run jobs for the analyses along the calendar, each with SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmetrics.operators import timelines
from starmetrics.sources.tables import FACT_SALES, RESELLER_SALES, read_star, read_table


def reseller_price_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return timelines.reseller_price_check(read_table(spark, data_dir, RESELLER_SALES), read_table(spark, data_dir, FACT_SALES))


RESELLER_PRICE_CHECK_SQL = """
WITH own AS (
  SELECT product_key, order_date, max(price) AS own_price FROM fact_sales
  WHERE product_key IS NOT NULL AND order_date IS NOT NULL AND price IS NOT NULL GROUP BY ALL)
SELECT r.order_number, r.product_key, r.order_date, r.price,
       o.order_date AS own_price_date, o.own_price, r.price - o.own_price AS price_gap
FROM reseller_sales r ASOF LEFT JOIN own o ON r.product_key = o.product_key AND r.order_date >= o.order_date
"""


def open_orders_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return timelines.open_orders_by_day(s.fact, s.customers)


OPEN_ORDERS_BY_DAY_SQL = """
WITH orders AS (
  SELECT order_number, min(order_date) AS placed, max(shipping_date) AS shipped, coalesce(sum(sales_amount), 0) AS sales
  FROM fact_sales WHERE order_number IS NOT NULL GROUP BY order_number),
countries AS (SELECT DISTINCT f.order_number, c.country FROM fact_sales f JOIN dim_customers c USING (customer_key))
SELECT CAST(day AS DATE) AS day, country, count(*) AS open_orders, CAST(sum(sales) AS BIGINT) AS open_sales
FROM (SELECT o.*, c.country, unnest(generate_series(placed, shipped, INTERVAL 1 DAY)) AS day
      FROM orders o LEFT JOIN countries c USING (order_number) WHERE shipped >= placed)
GROUP BY ALL
"""


def product_sales_last_28_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return timelines.product_sales_last_28_days(read_table(spark, data_dir, FACT_SALES))


PRODUCT_SALES_LAST_28_DAYS_SQL = """
WITH daily AS (
  SELECT product_key, order_date, sum(sales_amount) AS sales, sum(quantity) AS quantity FROM fact_sales
  WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL)
SELECT d.product_key, d.order_date,
       CAST(coalesce(sum(e.sales) FILTER (d.order_date - e.order_date < 28), 0) AS BIGINT) AS sales_28_days,
       CAST(coalesce(sum(e.quantity) FILTER (d.order_date - e.order_date < 28), 0) AS BIGINT) AS quantity_28_days,
       CAST(coalesce(sum(e.sales) FILTER (d.order_date - e.order_date >= 28), 0) AS BIGINT) AS previous_28_days
FROM daily d JOIN daily e ON d.product_key = e.product_key AND d.order_date - e.order_date BETWEEN 0 AND 55
GROUP BY ALL
"""


def sales_change_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_star(spark, data_dir)
    return timelines.sales_change_drivers(s.fact, s.products)


SALES_CHANGE_DRIVERS_SQL = """
WITH lines AS (
  SELECT p.category, f.product_key, year(f.order_date) AS y, f.sales_amount AS s, f.quantity AS q
  FROM fact_sales f LEFT JOIN dim_products p USING (product_key)
  WHERE f.order_date IS NOT NULL AND f.sales_amount IS NOT NULL AND f.quantity IS NOT NULL),
grid AS (
  SELECT category, unnest(range((SELECT min(y) FROM lines) + 1, (SELECT max(y) FROM lines) + 1)) AS y
  FROM (SELECT DISTINCT category FROM lines)),
parts AS (
  SELECT g.category, g.y, l.product_key,
         coalesce(sum(l.s) FILTER (l.y = g.y - 1), 0) AS s0, coalesce(sum(l.q) FILTER (l.y = g.y - 1), 0) AS q0,
         coalesce(sum(l.s) FILTER (l.y = g.y), 0) AS s1, coalesce(sum(l.q) FILTER (l.y = g.y), 0) AS q1
  FROM grid g LEFT JOIN lines l ON g.category IS NOT DISTINCT FROM l.category AND l.y IN (g.y - 1, g.y)
  GROUP BY ALL)
SELECT CAST(y AS INTEGER) AS order_year, category, CAST(sum(s0) AS BIGINT) AS previous_sales, CAST(sum(s1) AS BIGINT) AS current_sales,
       round(sum(CASE WHEN q0 > 0 AND q1 > 0 THEN (q1 - q0) * s0 / q0 ELSE 0 END), 2) AS volume_effect,
       round(sum(CASE WHEN q0 > 0 AND q1 > 0 THEN s1 - q1 * s0 / q0 ELSE 0 END), 2) AS price_effect,
       CAST(sum(CASE WHEN q0 > 0 AND q1 > 0 THEN 0 ELSE s1 - s0 END) AS BIGINT) AS range_effect
FROM parts GROUP BY ALL
"""
