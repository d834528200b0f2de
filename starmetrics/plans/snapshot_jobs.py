"""Report snapshots for the dashboard, and one full dashboard refresh.

``export_report_snapshots`` computes both reports with one shared ``as_of``,
publishes them as named views and writes each as Parquet and as CSV (product
report first). The CSV copy is written from the Parquet snapshot, so each
report's joins and aggregates run once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.operators import explore, reports
from starmetrics.plans.analysis_jobs import CUSTOMER_REPORT_SQL, PRODUCT_REPORT_SQL, REPORT_AS_OF
from starmetrics.session import new_work_folder
from starmetrics.sources import snapshots, warehouse
from starmetrics.sources.tables import DASHBOARD_FILTERS, read_star, read_table


class SnapshotExportError(RuntimeError):
    """A snapshot write failed; later snapshots were not attempted."""


def export_report_snapshots(
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    directory: str,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Write both reports, as of ``as_of`` (today by default), under ``directory`` as Parquet and CSV snapshots.

    Returns one row per written snapshot: view_name, format and row_count, the
    latter read back from the written files.
    """
    spark = fact.sparkSession
    if as_of is None:
        as_of = dt.date.today()
    cr = reports.customer_report(fact, customers, as_of)
    pr = reports.product_report(fact, products, as_of)
    warehouse.register_report_views(cr, pr)
    written = []
    for view, report in (("product_reports", pr), ("customer_reports", cr)):
        for fmt in snapshots.FORMATS:
            try:
                source = report if fmt == "parquet" else snapshots.read_snapshot(spark, directory, view, "parquet")
                snapshots.export(source, directory, view, fmt)
            except Exception as err:
                raise SnapshotExportError(f"writing {view} as {fmt} failed; stopped there") from err
            written.append((view, fmt))
    out = None
    for view, fmt in written:
        count = snapshots.read_snapshot(spark, directory, view, fmt).agg(F.count(F.lit(1))).scalar()
        row = spark.range(1).select(F.lit(view).alias("view_name"), F.lit(fmt).alias("format"), count.alias("row_count"))
        out = row if out is None else out.unionByName(row)
    return out


def _panel(df: DataFrame, panel: str, label: str, value: str | None) -> DataFrame:
    return df.select(
        F.lit(panel).alias("panel"),
        F.col(label).cast("string").alias("label"),
        (F.col(value).cast("double") if value else F.lit(None).cast("double")).alias("value"),
    )


def _kpi_panel(kpis: DataFrame, panel: str) -> DataFrame:
    stacked = F.stack(
        F.lit(len(kpis.columns)), *[x for c in kpis.columns for x in (F.lit(c), F.col(c).cast("double"))]
    ).alias("label", "value")
    return kpis.select(stacked).select(F.lit(panel).alias("panel"), "label", "value")


def dashboard_refresh(
    spark: SparkSession,
    directory: str,
    segments: list[str] | None = None,
    age_groups: list[str] | None = None,
    categories: list[str] | None = None,
    subcategories: list[str] | None = None,
    product_segments: list[str] | None = None,
) -> DataFrame:
    """One dashboard run over the snapshots in ``directory``.

    Loads both snapshots (Parquet preferred, CSV as fallback), derives the
    filter options, applies the selection and returns every figure the
    dashboard shows as rows of (panel, label, value): options (value NULL),
    KPIs of the selection and the chart aggregates of the unfiltered reports.
    """
    cr_loaded = snapshots.load_report(spark, directory, "customer_reports")
    pr_loaded = snapshots.load_report(spark, directory, "product_reports")
    cr, pr = cr_loaded.data, pr_loaded.data
    parts = [
        _panel(explore.age_group_options(cr), "option_age_group", "age_group", None),
        _panel(explore.category_options(pr), "option_category", "category", None),
        _panel(explore.subcategory_options(pr, categories), "option_subcategory", "subcategory", None),
        _kpi_panel(explore.customer_kpis(cr, segments, age_groups), "customer_kpis"),
        _kpi_panel(explore.product_kpis(pr, categories, subcategories, product_segments), "product_kpis"),
        _panel(explore.customer_segment_distribution(cr), "customers_by_segment", "customer_segment", "customers"),
        _panel(explore.customers_by_age_group(cr), "customers_by_age_group", "age_group", "customers"),
        _panel(explore.avg_monthly_spend_by_segment(cr), "avg_monthly_spend_by_segment", "customer_segment",
               "avg_monthly_spend"),
        _panel(explore.avg_order_value_by_age_group(cr), "avg_order_value_by_age_group", "age_group",
               "avg_order_value"),
        _panel(explore.report_sales_by_category(pr), "sales_by_category", "category", "total_sales"),
        _panel(explore.product_segment_distribution(pr), "products_by_segment", "product_segment", "products"),
        _panel(explore.top_subcategories(pr, 5), "top_subcategories", "subcategory", "total_sales"),
        _panel(explore.avg_monthly_revenue_by_category(pr), "avg_monthly_revenue_by_category", "category",
               "avg_monthly_revenue"),
        explore.subcategory_share(pr).select(
            F.lit("subcategory_share").alias("panel"),
            F.concat_ws(" / ", "category", "subcategory").alias("label"),
            F.col("pct").alias("value"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- jobs -------------------------------------------------------------------------------------


def export_report_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both reports written as Parquet and CSV snapshots under a fresh folder; rows written per snapshot."""
    s = read_star(spark, data_dir)
    return export_report_snapshots(s.fact, s.customers, s.products, new_work_folder(spark, "snapshots"), REPORT_AS_OF)


def load_report_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the snapshots, then read the customer report back as the dashboard does."""
    s = read_star(spark, data_dir)
    folder = new_work_folder(spark, "snapshots")
    export_report_snapshots(s.fact, s.customers, s.products, folder, REPORT_AS_OF).collect()
    loaded = snapshots.load_report(spark, folder, "customer_reports", "parquet")
    if not loaded.ok:
        raise RuntimeError(f"neither snapshot of the customer report in {folder} can be read")
    return loaded.data


def latest_selection(filters: DataFrame, page: str, columns: list[str]) -> dict[str, list[str] | None]:
    """The newest saved selection of a dashboard page, as lists by column; without any, nothing is filtered."""
    newest = filters.where(F.col("page") == page).orderBy(F.desc("created_at"), F.desc("selection_id")).select(*columns).first()
    return newest.asDict() if newest else dict.fromkeys(columns)


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the snapshots, then run the dashboard over them with the newest saved selection of each page."""
    s = read_star(spark, data_dir)
    folder = new_work_folder(spark, "snapshots")
    export_report_snapshots(s.fact, s.customers, s.products, folder, REPORT_AS_OF).collect()
    filters = read_table(spark, data_dir, DASHBOARD_FILTERS)
    customers = latest_selection(filters, "customers", ["customer_segments", "age_groups"])
    products = latest_selection(filters, "products", ["categories", "subcategories", "product_segments"])
    return dashboard_refresh(spark, folder, segments=customers["customer_segments"], age_groups=customers["age_groups"], **products)


# --- SQL statements of what the snapshot jobs return ----------------------------------------

EXPORT_REPORT_SNAPSHOTS_SQL = f"""
WITH p AS (SELECT CAST(count(*) AS BIGINT) AS n FROM ({PRODUCT_REPORT_SQL})),
c AS (SELECT CAST(count(*) AS BIGINT) AS n FROM ({CUSTOMER_REPORT_SQL}))
SELECT 'product_reports' AS view_name, 'parquet' AS format, n AS row_count FROM p
UNION ALL SELECT 'product_reports', 'csv', n FROM p
UNION ALL SELECT 'customer_reports', 'parquet', n FROM c
UNION ALL SELECT 'customer_reports', 'csv', n FROM c
"""

LOAD_REPORT_SNAPSHOT_SQL = CUSTOMER_REPORT_SQL
