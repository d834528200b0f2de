"""Dashboard aggregates over the customer and product reports.

These are the figures a report dashboard shows: filter options, filtered
rows, headline KPIs and chart aggregates. Chart aggregates drop NULL group
keys; sums of an empty or all-NULL group are 0 and means are NULL. Sorts carry
a final tie-breaker so results are stable.

Saved selections (one row per selection, with list-valued filters) are
evaluated for all selections at once with one equi-join: the report is first
reduced to "cells" (one row per combination of the filtered columns, with
partial counts and sums), each selection's first non-empty list is exploded
and joined to the cells on that column (a selection without filters joins a
wildcard row of every cell), and the remaining lists are checked with
``array_contains``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmetrics.functions.columns import in_list_or_all, round_half_away, round_half_even, safe_ratio
from starmetrics.functions.rules import AGE_LABELS, CUSTOMER_LABELS
from starmetrics.operators.comparison import top_k_with_ties


def _label_order(col: str, labels: Sequence[str]) -> Column:
    return F.array_position(F.array(*[F.lit(x) for x in labels]), F.col(col))


def age_group_options(customer_report: DataFrame, labels: Sequence[str] = AGE_LABELS) -> DataFrame:
    """Age groups present in the report, youngest first."""
    return (
        customer_report.select("age_group")
        .where(F.col("age_group").isin(list(labels)))
        .distinct()
        .orderBy(_label_order("age_group", labels))
    )


def category_options(product_report: DataFrame) -> DataFrame:
    """Distinct non-NULL categories, sorted by code point."""
    return product_report.select("category").where(F.col("category").isNotNull()).distinct().orderBy("category")


def subcategory_options(product_report: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Distinct non-NULL subcategories within the chosen categories (all if none are chosen)."""
    rows = product_report.where(in_list_or_all("category", categories))
    return rows.select("subcategory").where(F.col("subcategory").isNotNull()).distinct().orderBy("subcategory")


def filter_customers(
    customer_report: DataFrame, segments: list[str] | None = None, age_groups: list[str] | None = None
) -> DataFrame:
    """Report rows whose segment and age group are in the chosen lists (empty list: no filter)."""
    return customer_report.where(in_list_or_all("customer_segment", segments) & in_list_or_all("age_group", age_groups))


def filter_products(
    product_report: DataFrame,
    categories: list[str] | None = None,
    subcategories: list[str] | None = None,
    segments: list[str] | None = None,
) -> DataFrame:
    """Report rows matching the category, subcategory and segment lists (empty list: no filter)."""
    return product_report.where(
        in_list_or_all("category", categories)
        & in_list_or_all("subcategory", subcategories)
        & in_list_or_all("product_segment", segments)
    )


def customer_kpis(
    customer_report: DataFrame, segments: list[str] | None = None, age_groups: list[str] | None = None
) -> DataFrame:
    """One row of headline figures for a selection, plus the unfiltered row count."""
    keep = in_list_or_all("customer_segment", segments) & in_list_or_all("age_group", age_groups)
    return customer_report.agg(
        F.count_if(keep).alias("total_customers"),
        F.count_if(keep & (F.col("customer_segment") == "VIP")).alias("vip_customers"),
        F.avg(F.when(keep, F.col("avg_order_value"))).alias("avg_order_value"),
        F.avg(F.when(keep, F.col("avg_monthly_spend"))).alias("avg_monthly_spend"),
        F.count(F.lit(1)).alias("all_customers"),
    )


def product_kpis(
    product_report: DataFrame,
    categories: list[str] | None = None,
    subcategories: list[str] | None = None,
    segments: list[str] | None = None,
) -> DataFrame:
    """One row of headline product figures for a selection, plus the unfiltered row count."""
    keep = (
        in_list_or_all("category", categories)
        & in_list_or_all("subcategory", subcategories)
        & in_list_or_all("product_segment", segments)
    )
    return product_report.agg(
        F.count_if(keep).alias("total_products"),
        F.countDistinct(F.when(keep, F.col("category"))).alias("categories"),
        F.count_if(keep & (F.col("product_segment") == "High-Performer")).alias("high_performers"),
        F.coalesce(F.sum(F.when(keep, F.col("total_sales"))), F.lit(0)).cast("long").alias("total_revenue"),
        F.count(F.lit(1)).alias("all_products"),
    )


def _counts(report: DataFrame, key: str, out: str) -> DataFrame:
    return report.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))


def customer_segment_distribution(customer_report: DataFrame) -> DataFrame:
    """Report rows per customer segment, most first."""
    return _counts(customer_report, "customer_segment", "customers").orderBy(
        F.col("customers").desc(), F.col("customer_segment").asc()
    )


def customers_by_age_group(customer_report: DataFrame, labels: Sequence[str] = AGE_LABELS) -> DataFrame:
    """Report rows per age group, youngest first; absent groups are omitted."""
    return (
        _counts(customer_report, "age_group", "customers")
        .where(F.col("age_group").isin(list(labels)))
        .orderBy(_label_order("age_group", labels))
    )


def avg_monthly_spend_by_segment(customer_report: DataFrame, labels: Sequence[str] = CUSTOMER_LABELS) -> DataFrame:
    """Mean monthly spend per segment in the fixed order VIP, REGULAR, NEW; NULL means dropped."""
    return (
        customer_report.where(F.col("customer_segment").isin(list(labels)))
        .groupBy("customer_segment")
        .agg(F.avg("avg_monthly_spend").alias("avg_monthly_spend"))
        .where(F.col("avg_monthly_spend").isNotNull())
        .orderBy(_label_order("customer_segment", labels))
    )


def avg_order_value_by_age_group(customer_report: DataFrame, labels: Sequence[str] = AGE_LABELS) -> DataFrame:
    """Mean order value per age group, youngest first; NULL means dropped."""
    return (
        customer_report.where(F.col("age_group").isin(list(labels)))
        .groupBy("age_group")
        .agg(F.avg("avg_order_value").alias("avg_order_value"))
        .where(F.col("avg_order_value").isNotNull())
        .orderBy(_label_order("age_group", labels))
    )


def _sales_by(product_report: DataFrame, keys: list[str]) -> DataFrame:
    rows = product_report
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(F.coalesce(F.sum("total_sales"), F.lit(0)).cast("long").alias("total_sales"))


def report_sales_by_category(product_report: DataFrame) -> DataFrame:
    """Report sales per non-NULL category, largest first."""
    return _sales_by(product_report, ["category"]).orderBy(F.col("total_sales").desc(), F.col("category").asc())


def product_segment_distribution(product_report: DataFrame) -> DataFrame:
    """Report rows per product segment, most first."""
    return _counts(product_report, "product_segment", "products").orderBy(
        F.col("products").desc(), F.col("product_segment").asc()
    )


def top_subcategories(product_report: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` subcategories with the most sales (ties broken by name), returned ascending."""
    ranked = _sales_by(product_report, ["subcategory"]).orderBy(
        F.col("total_sales").desc(), F.col("subcategory").asc()
    )
    return ranked.limit(k).orderBy(F.col("total_sales").asc(), F.col("subcategory").desc())


def avg_monthly_revenue_by_category(product_report: DataFrame) -> DataFrame:
    """Mean monthly revenue per non-NULL category, highest first, NULL means last."""
    return (
        product_report.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.avg("avg_monthly_revenue").alias("avg_monthly_revenue"))
        .orderBy(F.col("avg_monthly_revenue").desc_nulls_last(), F.col("category").asc())
    )


def subcategory_share(product_report: DataFrame) -> DataFrame:
    """Sales and percent share (1 decimal, ties to even) per (category, subcategory), largest first."""
    per = _sales_by(product_report, ["category", "subcategory"])
    total = per.agg(F.sum("total_sales")).scalar()
    pct = round_half_even(F.col("total_sales") * 100.0 / F.nullif(total.cast("double"), F.lit(0.0)), 1)
    return per.withColumn("pct", pct).orderBy(
        F.col("total_sales").desc(), F.col("category").asc(), F.col("subcategory").asc()
    )


def top_customers_by_sales(customer_report: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` report rows with the highest sales, ties at the boundary kept."""
    rows = customer_report.where(F.col("customer_key").isNotNull() & F.col("total_sales").isNotNull()).select(
        "customer_key", "customer_number", "customer_name", "customer_segment", "total_sales"
    )
    return top_k_with_ties(rows, [], "total_sales", k, "sales_rank", ["customer_key", "customer_number"])


def segment_sales_share(customer_report: DataFrame) -> DataFrame:
    """Customers and share of report sales per customer segment (orphan row in the denominator)."""
    total = customer_report.agg(F.sum("total_sales")).scalar()
    per = (
        customer_report.where(F.col("customer_segment").isNotNull())
        .groupBy("customer_segment")
        .agg(
            F.count("customer_key").alias("customers"),
            F.coalesce(F.sum("total_sales"), F.lit(0)).cast("long").alias("total_sales"),
        )
    )
    return per.withColumn("share", round_half_away(safe_ratio(F.col("total_sales"), total) * 100.0, 2))


# --- saved selections -------------------------------------------------------------------


def _normalised_list(col: str) -> Column:
    """Distinct values of a list filter; NULL becomes the empty list."""
    return F.array_distinct(F.coalesce(F.col(col), F.array().cast("array<string>")))


def _match_selections(selections: DataFrame, cells: DataFrame, filters: list[tuple[str, str]]) -> DataFrame:
    """(selection_id, cell) pairs where every non-empty list filter of the selection holds for the cell.

    ``filters`` pairs a selection list column with the cell column it filters.
    One equi-join does the work: each cell is unpivoted into one row per
    filtered column (index, value) plus a wildcard row, and each selection
    explodes only its first non-empty list (or the wildcard when every list is
    empty). The other lists are then checked on the joined rows. A NULL cell
    value matches no list value, and a NULL or empty list keeps every cell.
    """
    lists = [_normalised_list(lst).alias(lst) for lst, _ in filters]
    sel = selections.select("selection_id", *lists)
    driving = F.lit(-1)
    driving_list = F.array(F.lit(""))
    for i, (lst, _) in reversed(list(enumerate(filters))):
        driving = F.when(F.size(lst) > 0, F.lit(i)).otherwise(driving)
        driving_list = F.when(F.size(lst) > 0, F.col(lst)).otherwise(driving_list)
    probes = sel.select(
        "*", driving.alias("_index"), F.explode(driving_list).alias("_value")
    )
    keys = [F.struct(F.lit(-1).alias("i"), F.lit("").alias("v"))] + [
        F.struct(F.lit(i).alias("i"), F.col(cell_col).cast("string").alias("v"))
        for i, (_, cell_col) in enumerate(filters)
    ]
    cell_rows = cells.select("*", F.explode(F.array(*keys)).alias("_key")).select(
        "*", F.col("_key.i").alias("_cell_index"), F.col("_key.v").alias("_cell_value")
    ).drop("_key")
    joined = probes.join(
        cell_rows,
        (probes["_index"] == cell_rows["_cell_index"]) & (probes["_value"] == cell_rows["_cell_value"]),
        "inner",
    )
    for lst, cell_col in filters:
        joined = joined.where(
            (F.size(F.col(lst)) == 0) | F.coalesce(F.array_contains(F.col(lst), F.col(cell_col)), F.lit(False))
        )
    return joined.drop("_index", "_value", "_cell_index", "_cell_value", *[lst for lst, _ in filters])


CUSTOMER_SELECTION_FILTERS = [("customer_segments", "customer_segment"), ("age_groups", "age_group")]
PRODUCT_SELECTION_FILTERS = [
    ("categories", "category"),
    ("subcategories", "subcategory"),
    ("product_segments", "product_segment"),
]


def customer_kpis_per_selection(customer_report: DataFrame, selections: DataFrame) -> DataFrame:
    """``customer_kpis`` for every saved customers-page selection at once."""
    sels = selections.where(F.col("page") == "customers")
    cells = customer_report.groupBy("customer_segment", "age_group").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("customer_segment") == "VIP").alias("vip"),
        F.sum("avg_order_value").alias("aov_sum"),
        F.count("avg_order_value").alias("aov_n"),
        F.sum("avg_monthly_spend").alias("ams_sum"),
        F.count("avg_monthly_spend").alias("ams_n"),
    )
    per_sel = (
        _match_selections(sels, cells, CUSTOMER_SELECTION_FILTERS)
        .groupBy("selection_id")
        .agg(*[F.sum(m).alias(m) for m in ["rows", "vip", "aov_sum", "aov_n", "ams_sum", "ams_n"]])
    )
    all_rows = cells.agg(F.sum("rows")).scalar()
    return sels.select("selection_id").join(per_sel, "selection_id", "left").select(
        "selection_id",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("total_customers"),
        F.coalesce(F.col("vip"), F.lit(0)).cast("long").alias("vip_customers"),
        (F.col("aov_sum") / F.nullif(F.col("aov_n").cast("double"), F.lit(0.0))).alias("avg_order_value"),
        (F.col("ams_sum") / F.nullif(F.col("ams_n").cast("double"), F.lit(0.0))).alias("avg_monthly_spend"),
        F.coalesce(all_rows, F.lit(0)).cast("long").alias("all_customers"),
    )


def product_kpis_per_selection(product_report: DataFrame, selections: DataFrame) -> DataFrame:
    """``product_kpis`` for every saved products-page selection at once."""
    sels = selections.where(F.col("page") == "products")
    cells = product_report.groupBy("category", "subcategory", "product_segment").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("product_segment") == "High-Performer").alias("high"),
        F.sum("total_sales").alias("revenue"),
    )
    per_sel = (
        _match_selections(sels, cells, PRODUCT_SELECTION_FILTERS)
        .groupBy("selection_id")
        .agg(
            F.sum("rows").alias("rows"),
            F.countDistinct("category").alias("categories"),
            F.sum("high").alias("high"),
            F.sum("revenue").alias("revenue"),
        )
    )
    all_rows = cells.agg(F.sum("rows")).scalar()
    return sels.select("selection_id").join(per_sel, "selection_id", "left").select(
        "selection_id",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("total_products"),
        F.coalesce(F.col("categories"), F.lit(0)).cast("long").alias("categories"),
        F.coalesce(F.col("high"), F.lit(0)).cast("long").alias("high_performers"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("long").alias("total_revenue"),
        F.coalesce(all_rows, F.lit(0)).cast("long").alias("all_products"),
    )


def subcategory_options_per_selection(product_report: DataFrame, selections: DataFrame, spread: int = 16) -> DataFrame:
    """(selection_id, subcategory) choices offered to every saved products-page selection.

    A selection with categories gets the subcategories of those categories
    (equi-join on category). A selection without categories is offered every
    subcategory; that part of the output is inherently selections x
    subcategories, produced by an equi-join on a salt so it spreads over
    ``spread`` tasks instead of one.
    """
    sels = selections.where(F.col("page") == "products").select(
        "selection_id", _normalised_list("categories").alias("categories")
    )
    cells = (
        product_report.where(F.col("subcategory").isNotNull()).select("category", "subcategory").distinct()
    )
    chosen = sels.where(F.size("categories") > 0).select("selection_id", F.explode("categories").alias("category"))
    by_category = chosen.join(cells, "category", "inner").select("selection_id", "subcategory")
    every = cells.select("subcategory").distinct()
    salted_every = every.select("subcategory", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("_salt"))
    open_sels = sels.where(F.size("categories") == 0).select(
        "selection_id", F.pmod(F.xxhash64("selection_id"), F.lit(spread)).cast("int").alias("_salt")
    )
    unfiltered = open_sels.join(salted_every, "_salt", "inner").select("selection_id", "subcategory")
    return by_category.unionByName(unfiltered).distinct()
