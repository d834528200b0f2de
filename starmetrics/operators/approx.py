"""Approximate summaries with bounded error: distinct counts, quantiles and frequent products.

Every estimator is a mergeable aggregate (HyperLogLog++ sketches, quantile
summaries, partial counts), so Spark computes it with map-side partial
aggregation and never gathers a group's raw values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.functions.columns import first_of_month
from starmetrics.operators.comparison import lines_with_products
from starmetrics.operators.trends import dated_lines


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct fact customer keys per month (HyperLogLog++, relative std. error ``rsd``)."""
    return dated_lines(fact).groupBy(first_of_month("order_date").alias("order_date")).agg(
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customers")
    )


def approx_line_amount_quantiles(fact: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact line count and approximate 50th, 90th and 99th percentiles of line amounts per category.

    The rank error of ``percentile_approx`` is at most ``n / accuracy``; every
    returned value is one of the group's amounts.
    """
    joined = lines_with_products(fact, products, ["category"], dated=False)
    q = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        joined.groupBy("category")
        .agg(F.count("sales_amount").alias("lines"), q.alias("q"))
        .where(F.col("lines") > 0)
        .select(
            "category",
            "lines",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def approx_median_order_value_by_segment(customer_report: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact customer count and approximate median ``avg_order_value`` per segment."""
    rows = customer_report.where(F.col("customer_segment").isNotNull() & F.col("avg_order_value").isNotNull())
    return rows.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("avg_order_value", 0.5, accuracy).cast("long").alias("median_order_value"),
    )


def frequent_products(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of the lines with a product key, with their line counts.

    Line counts are exact partial-aggregated counts (a product key holding a
    third of all lines still aggregates on the map side first); the total is a
    scalar subquery over those counts.
    """
    counts = (
        fact.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(F.count(F.lit(1)).alias("approx_lines"))
    )
    total = counts.agg(F.sum("approx_lines")).scalar()
    return counts.where(F.col("approx_lines") >= F.lit(min_share) * total)
