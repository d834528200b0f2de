"""Each analysis and dashboard job equals an independent SQL statement run in DuckDB.

Checked on the regular tables and on the small odd copy with NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from starmetrics.plans import analysis_jobs as A
from starmetrics.plans import dashboard_jobs as D
from tests.oracle import assert_matches_sql

CASES = [
    (A.sales_by_year_job, A.SALES_BY_YEAR_SQL),
    (A.sales_by_month_of_year_job, A.SALES_BY_MONTH_OF_YEAR_SQL),
    (A.sales_by_year_month_job, A.SALES_BY_YEAR_MONTH_SQL),
    (A.sales_monthly_trend_job, A.SALES_MONTHLY_TREND_SQL),
    (A.monthly_sales_job, A.MONTHLY_SALES_SQL),
    (A.running_sales_monthly_job, A.RUNNING_SALES_MONTHLY_SQL),
    (A.running_sales_ytd_job, A.RUNNING_SALES_YTD_SQL),
    (A.running_sales_yearly_job, A.RUNNING_SALES_YEARLY_SQL),
    (A.cumulative_sales_and_price_job, A.CUMULATIVE_SALES_AND_PRICE_SQL),
    (A.product_daily_sales_job, A.PRODUCT_DAILY_SALES_SQL),
    (A.customer_cohort_retention_job, A.CUSTOMER_COHORT_RETENTION_SQL),
    (A.shipping_delay_by_month_job, A.SHIPPING_DELAY_BY_MONTH_SQL),
    (A.product_yearly_performance_job, A.PRODUCT_YEARLY_PERFORMANCE_SQL),
    (A.category_yearly_performance_job, A.CATEGORY_YEARLY_PERFORMANCE_SQL),
    (A.category_sales_job, A.CATEGORY_SALES_SQL),
    (A.category_share_job, A.CATEGORY_SHARE_SQL),
    (A.category_share_label_job, A.CATEGORY_SHARE_LABEL_SQL),
    (A.category_share_by_year_job, A.CATEGORY_SHARE_BY_YEAR_SQL),
    (A.running_sales_by_category_job, A.RUNNING_SALES_BY_CATEGORY_SQL),
    (A.monthly_sales_by_country_job, A.MONTHLY_SALES_BY_COUNTRY_SQL),
    (A.top_products_per_year_job, A.TOP_PRODUCTS_PER_YEAR_SQL),
    (A.product_cohort_revenue_job, A.PRODUCT_COHORT_REVENUE_SQL),
    (A.product_cost_bands_job, A.PRODUCT_COST_BANDS_SQL),
    (A.cost_band_counts_job, A.COST_BAND_COUNTS_SQL),
    (A.customer_spending_job, A.CUSTOMER_SPENDING_SQL),
    (A.customer_segments_job, A.CUSTOMER_SEGMENTS_SQL),
    (A.customer_segment_counts_job, A.CUSTOMER_SEGMENT_COUNTS_SQL),
    (A.segment_history_monthly_job, A.SEGMENT_HISTORY_MONTHLY_SQL),
    (A.customer_segment_migration_job, A.CUSTOMER_SEGMENT_MIGRATION_SQL),
    (A.customer_activity_job, A.CUSTOMER_ACTIVITY_SQL),
    (A.customer_activity_segments_job, A.CUSTOMER_ACTIVITY_SEGMENTS_SQL),
    (A.customer_report_job, A.CUSTOMER_REPORT_SQL),
    (A.product_report_job, A.PRODUCT_REPORT_SQL),
    (D.age_group_options_job, D.AGE_GROUP_OPTIONS_SQL),
    (D.category_options_job, D.CATEGORY_OPTIONS_SQL),
    (D.subcategory_options_job, D.SUBCATEGORY_OPTIONS_SQL),
    (D.filter_customers_job, D.FILTER_CUSTOMERS_SQL),
    (D.filter_products_job, D.FILTER_PRODUCTS_SQL),
    (D.customer_kpis_job, D.CUSTOMER_KPIS_SQL),
    (D.product_kpis_job, D.PRODUCT_KPIS_SQL),
    (D.customer_segment_distribution_job, D.CUSTOMER_SEGMENT_DISTRIBUTION_SQL),
    (D.customers_by_age_group_job, D.CUSTOMERS_BY_AGE_GROUP_SQL),
    (D.avg_monthly_spend_by_segment_job, D.AVG_MONTHLY_SPEND_BY_SEGMENT_SQL),
    (D.avg_order_value_by_age_group_job, D.AVG_ORDER_VALUE_BY_AGE_GROUP_SQL),
    (D.report_sales_by_category_job, D.REPORT_SALES_BY_CATEGORY_SQL),
    (D.product_segment_distribution_job, D.PRODUCT_SEGMENT_DISTRIBUTION_SQL),
    (D.top_subcategories_job, D.TOP_SUBCATEGORIES_SQL),
    (D.avg_monthly_revenue_by_category_job, D.AVG_MONTHLY_REVENUE_BY_CATEGORY_SQL),
    (D.subcategory_share_job, D.SUBCATEGORY_SHARE_SQL),
    (D.top_customers_by_sales_job, D.TOP_CUSTOMERS_BY_SALES_SQL),
    (D.segment_sales_share_job, D.SEGMENT_SALES_SHARE_SQL),
    (D.customer_kpis_per_selection_job, D.CUSTOMER_KPIS_PER_SELECTION_SQL),
    (D.product_kpis_per_selection_job, D.PRODUCT_KPIS_PER_SELECTION_SQL),
    (D.subcategory_options_per_selection_job, D.SUBCATEGORY_OPTIONS_PER_SELECTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, which):
    data_dir = f"{data_root}/{which}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir, tol=1e-9)
