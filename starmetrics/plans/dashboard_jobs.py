"""Ready-to-run dashboard jobs: the report dashboard's options, filters, KPIs and charts.

Each job builds the customer or product report from the tables under
``data_dir`` as of :data:`REPORT_AS_OF` and applies one dashboard computation.
The default selections are those of the dashboard's standard view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmetrics.operators import explore, reports
from starmetrics.plans.analysis_jobs import CUSTOMER_REPORT_SQL, PRODUCT_REPORT_SQL, REPORT_AS_OF
from starmetrics.sources.tables import DASHBOARD_FILTERS, read_star, read_table

# Standard view of the customers page.
DEFAULT_CUSTOMER_SEGMENTS = ["VIP", "NEW"]
DEFAULT_AGE_GROUPS = ["Under 30-39", "Under 40-49", "50 and Above"]
# Standard view of the products page.
DEFAULT_CATEGORIES = ["Cycles", "Parts"]
DEFAULT_SUBCATEGORIES: list[str] = []
DEFAULT_PRODUCT_SEGMENTS = ["High-Performer", "Mid-Range"]
# Categories whose subcategories the products page offers by default.
DEFAULT_OPTION_CATEGORIES = ["Cycles", "Gear"]


# Report columns that the figures and charts of each page are made of.
CUSTOMER_CHART_COLUMNS = ["customer_segment", "age_group", "avg_order_value", "avg_monthly_spend"]
PRODUCT_CHART_COLUMNS = ["category", "subcategory", "product_segment", "total_sales", "avg_monthly_revenue"]


def _customer_report(spark: SparkSession, data_dir: str, columns: list[str] | None = CUSTOMER_CHART_COLUMNS) -> DataFrame:
    s = read_star(spark, data_dir)
    return reports.customer_report(s.fact, s.customers, REPORT_AS_OF, columns=columns)


def _product_report(spark: SparkSession, data_dir: str, columns: list[str] | None = PRODUCT_CHART_COLUMNS) -> DataFrame:
    s = read_star(spark, data_dir)
    return reports.product_report(s.fact, s.products, REPORT_AS_OF, columns=columns)


def age_group_options_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.age_group_options(_customer_report(spark, data_dir))


def category_options_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.category_options(_product_report(spark, data_dir))


def subcategory_options_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.subcategory_options(_product_report(spark, data_dir), DEFAULT_OPTION_CATEGORIES)


def filter_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.filter_customers(_customer_report(spark, data_dir, None), DEFAULT_CUSTOMER_SEGMENTS, DEFAULT_AGE_GROUPS)


def filter_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.filter_products(
        _product_report(spark, data_dir, None), DEFAULT_CATEGORIES, DEFAULT_SUBCATEGORIES, DEFAULT_PRODUCT_SEGMENTS
    )


def customer_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.customer_kpis(_customer_report(spark, data_dir), DEFAULT_CUSTOMER_SEGMENTS, DEFAULT_AGE_GROUPS)


def product_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.product_kpis(
        _product_report(spark, data_dir), DEFAULT_CATEGORIES, DEFAULT_SUBCATEGORIES, DEFAULT_PRODUCT_SEGMENTS
    )


def customer_segment_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.customer_segment_distribution(_customer_report(spark, data_dir))


def customers_by_age_group_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.customers_by_age_group(_customer_report(spark, data_dir))


def avg_monthly_spend_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.avg_monthly_spend_by_segment(_customer_report(spark, data_dir))


def avg_order_value_by_age_group_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.avg_order_value_by_age_group(_customer_report(spark, data_dir))


def report_sales_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.report_sales_by_category(_product_report(spark, data_dir))


def product_segment_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.product_segment_distribution(_product_report(spark, data_dir))


def top_subcategories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.top_subcategories(_product_report(spark, data_dir), k=5)


def avg_monthly_revenue_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.avg_monthly_revenue_by_category(_product_report(spark, data_dir))


def subcategory_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.subcategory_share(_product_report(spark, data_dir))


def top_customers_by_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["customer_key", "customer_number", "customer_name", "customer_segment", "total_sales"]
    return explore.top_customers_by_sales(_customer_report(spark, data_dir, columns), k=100)


def segment_sales_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.segment_sales_share(_customer_report(spark, data_dir, ["customer_key", "customer_segment", "total_sales"]))


def customer_kpis_per_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    selections = read_table(spark, data_dir, DASHBOARD_FILTERS)
    return explore.customer_kpis_per_selection(_customer_report(spark, data_dir), selections)


def product_kpis_per_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    selections = read_table(spark, data_dir, DASHBOARD_FILTERS)
    return explore.product_kpis_per_selection(_product_report(spark, data_dir), selections)


def subcategory_options_per_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    selections = read_table(spark, data_dir, DASHBOARD_FILTERS)
    return explore.subcategory_options_per_selection(_product_report(spark, data_dir), selections)


_CR = f"({CUSTOMER_REPORT_SQL})"
_PR = f"({PRODUCT_REPORT_SQL})"
_AGE_ORDER = "list_position(['Under 20', 'Under 20-29', 'Under 30-39', 'Under 40-49', '50 and Above'], age_group)"
_CUSTOMER_KEEP = (
    "customer_segment IN ('VIP', 'NEW') AND age_group IN ('Under 30-39', 'Under 40-49', '50 and Above')"
)
_PRODUCT_KEEP = "category IN ('Cycles', 'Parts') AND product_segment IN ('High-Performer', 'Mid-Range')"

AGE_GROUP_OPTIONS_SQL = f"""
SELECT DISTINCT age_group FROM {_CR} WHERE age_group IS NOT NULL
"""

CATEGORY_OPTIONS_SQL = f"""
SELECT DISTINCT category FROM {_PR} WHERE category IS NOT NULL
"""

SUBCATEGORY_OPTIONS_SQL = f"""
SELECT DISTINCT subcategory FROM {_PR} WHERE category IN ('Cycles', 'Gear') AND subcategory IS NOT NULL
"""

FILTER_CUSTOMERS_SQL = f"""
SELECT * FROM {_CR} WHERE {_CUSTOMER_KEEP}
"""

FILTER_PRODUCTS_SQL = f"""
SELECT * FROM {_PR} WHERE {_PRODUCT_KEEP}
"""

CUSTOMER_KPIS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE {_CUSTOMER_KEEP}) AS BIGINT) AS total_customers,
       CAST(count(*) FILTER (WHERE {_CUSTOMER_KEEP} AND customer_segment = 'VIP') AS BIGINT) AS vip_customers,
       avg(avg_order_value) FILTER (WHERE {_CUSTOMER_KEEP}) AS avg_order_value,
       avg(avg_monthly_spend) FILTER (WHERE {_CUSTOMER_KEEP}) AS avg_monthly_spend,
       CAST(count(*) AS BIGINT) AS all_customers
FROM {_CR}
"""

PRODUCT_KPIS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE {_PRODUCT_KEEP}) AS BIGINT) AS total_products,
       CAST(count(DISTINCT category) FILTER (WHERE {_PRODUCT_KEEP}) AS BIGINT) AS categories,
       CAST(count(*) FILTER (WHERE {_PRODUCT_KEEP} AND product_segment = 'High-Performer') AS BIGINT)
           AS high_performers,
       CAST(coalesce(sum(total_sales) FILTER (WHERE {_PRODUCT_KEEP}), 0) AS BIGINT) AS total_revenue,
       CAST(count(*) AS BIGINT) AS all_products
FROM {_PR}
"""

CUSTOMER_SEGMENT_DISTRIBUTION_SQL = f"""
SELECT customer_segment, CAST(count(*) AS BIGINT) AS customers FROM {_CR}
WHERE customer_segment IS NOT NULL GROUP BY 1 ORDER BY customers DESC, customer_segment
"""

CUSTOMERS_BY_AGE_GROUP_SQL = f"""
SELECT age_group, CAST(count(*) AS BIGINT) AS customers FROM {_CR}
WHERE age_group IS NOT NULL GROUP BY 1 ORDER BY {_AGE_ORDER}
"""

AVG_MONTHLY_SPEND_BY_SEGMENT_SQL = f"""
SELECT customer_segment, avg(avg_monthly_spend) AS avg_monthly_spend FROM {_CR}
WHERE customer_segment IS NOT NULL GROUP BY 1 HAVING avg(avg_monthly_spend) IS NOT NULL
"""

AVG_ORDER_VALUE_BY_AGE_GROUP_SQL = f"""
SELECT age_group, avg(avg_order_value) AS avg_order_value FROM {_CR}
WHERE age_group IS NOT NULL GROUP BY 1 HAVING avg(avg_order_value) IS NOT NULL
"""

REPORT_SALES_BY_CATEGORY_SQL = f"""
SELECT category, CAST(coalesce(sum(total_sales), 0) AS BIGINT) AS total_sales FROM {_PR}
WHERE category IS NOT NULL GROUP BY 1 ORDER BY total_sales DESC, category
"""

PRODUCT_SEGMENT_DISTRIBUTION_SQL = f"""
SELECT product_segment, CAST(count(*) AS BIGINT) AS products FROM {_PR}
WHERE product_segment IS NOT NULL GROUP BY 1 ORDER BY products DESC, product_segment
"""

TOP_SUBCATEGORIES_SQL = f"""
WITH s AS (
  SELECT subcategory, CAST(coalesce(sum(total_sales), 0) AS BIGINT) AS total_sales FROM {_PR}
  WHERE subcategory IS NOT NULL GROUP BY 1 ORDER BY total_sales DESC, subcategory LIMIT 5)
SELECT * FROM s ORDER BY total_sales
"""

AVG_MONTHLY_REVENUE_BY_CATEGORY_SQL = f"""
SELECT category, avg(avg_monthly_revenue) AS avg_monthly_revenue FROM {_PR}
WHERE category IS NOT NULL GROUP BY 1 ORDER BY avg_monthly_revenue DESC NULLS LAST, category
"""

SUBCATEGORY_SHARE_SQL = f"""
WITH s AS (
  SELECT category, subcategory, CAST(coalesce(sum(total_sales), 0) AS BIGINT) AS total_sales FROM {_PR}
  WHERE category IS NOT NULL AND subcategory IS NOT NULL GROUP BY 1, 2)
SELECT category, subcategory, total_sales,
       round_even(100.0 * total_sales / nullif(sum(total_sales) OVER (), 0), 1) AS pct
FROM s ORDER BY total_sales DESC
"""

TOP_CUSTOMERS_BY_SALES_SQL = f"""
WITH r AS (
  SELECT customer_key, customer_number, customer_name, customer_segment, total_sales,
         CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
  FROM {_CR} WHERE customer_key IS NOT NULL AND total_sales IS NOT NULL)
SELECT * FROM r WHERE sales_rank <= 100
"""

SEGMENT_SALES_SHARE_SQL = f"""
WITH cr AS {_CR}, t AS (SELECT sum(total_sales) AS s FROM cr)
SELECT customer_segment, CAST(count(customer_key) AS BIGINT) AS customers,
       CAST(coalesce(sum(total_sales), 0) AS BIGINT) AS total_sales,
       round(100.0 * coalesce(sum(total_sales), 0)::DOUBLE / nullif(any_value(t.s), 0)::DOUBLE, 2) AS share
FROM cr, t WHERE customer_segment IS NOT NULL GROUP BY 1
"""

CUSTOMER_KPIS_PER_SELECTION_SQL = f"""
WITH cr AS (SELECT *, 1 AS matched FROM {_CR}),
sel AS (SELECT * FROM dashboard_filters WHERE page = 'customers')
SELECT s.selection_id,
       CAST(count(cr.matched) AS BIGINT) AS total_customers,
       CAST(count(*) FILTER (WHERE cr.customer_segment = 'VIP') AS BIGINT) AS vip_customers,
       avg(cr.avg_order_value) AS avg_order_value,
       avg(cr.avg_monthly_spend) AS avg_monthly_spend,
       (SELECT CAST(count(*) AS BIGINT) FROM cr) AS all_customers
FROM sel s LEFT JOIN cr
  ON (coalesce(len(s.customer_segments), 0) = 0 OR list_contains(s.customer_segments, cr.customer_segment))
 AND (coalesce(len(s.age_groups), 0) = 0 OR list_contains(s.age_groups, cr.age_group))
GROUP BY s.selection_id
"""

PRODUCT_KPIS_PER_SELECTION_SQL = f"""
WITH pr AS (SELECT *, 1 AS matched FROM {_PR}),
sel AS (SELECT * FROM dashboard_filters WHERE page = 'products')
SELECT s.selection_id,
       CAST(count(pr.matched) AS BIGINT) AS total_products,
       CAST(count(DISTINCT pr.category) AS BIGINT) AS categories,
       CAST(count(*) FILTER (WHERE pr.product_segment = 'High-Performer') AS BIGINT) AS high_performers,
       CAST(coalesce(sum(pr.total_sales), 0) AS BIGINT) AS total_revenue,
       (SELECT CAST(count(*) AS BIGINT) FROM pr) AS all_products
FROM sel s LEFT JOIN pr
  ON (coalesce(len(s.categories), 0) = 0 OR list_contains(s.categories, pr.category))
 AND (coalesce(len(s.subcategories), 0) = 0 OR list_contains(s.subcategories, pr.subcategory))
 AND (coalesce(len(s.product_segments), 0) = 0 OR list_contains(s.product_segments, pr.product_segment))
GROUP BY s.selection_id
"""

SUBCATEGORY_OPTIONS_PER_SELECTION_SQL = f"""
WITH pr AS {_PR},
sel AS (SELECT * FROM dashboard_filters WHERE page = 'products')
SELECT DISTINCT s.selection_id, pr.subcategory
FROM sel s JOIN pr
  ON (coalesce(len(s.categories), 0) = 0 OR list_contains(s.categories, pr.category))
WHERE pr.subcategory IS NOT NULL
"""
