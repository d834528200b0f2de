"""Change over time and cumulative analyses of dated order lines.

All operators drop lines without an ``order_date`` first (the filter reaches
the Parquet scan), aggregate to calendar buckets with map-side partial
aggregation, and only then apply any window. Windows without a partition key
run on a single task, which is safe here because the input is already one row
per month or year (about a hundred rows), not per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmetrics.functions.columns import (
    div_trunc,
    first_of_month,
    first_of_year,
    months_between_boundaries,
    round_half_away,
)


def dated_lines(fact: DataFrame) -> DataFrame:
    """Order lines with a non-NULL ``order_date``."""
    return fact.where(F.col("order_date").isNotNull())


def _period_summary(fact: DataFrame, keys: list[Column]) -> DataFrame:
    """Sales, distinct fact customers and units per period key, sorted by the key."""
    return dated_lines(fact).groupBy(*keys).agg(
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.countDistinct("customer_key").alias("total_customer"),
        F.sum("quantity").cast("long").alias("total_quantity"),
    )


def sales_by_year(fact: DataFrame) -> DataFrame:
    """Yearly sales, distinct customers and units, keyed by ``order_year``."""
    return _period_summary(fact, [F.year("order_date").alias("order_year")]).orderBy("order_year")


def sales_by_month_of_year(fact: DataFrame) -> DataFrame:
    """Seasonality: sales, customers and units per month number 1-12, pooling all years."""
    return _period_summary(fact, [F.month("order_date").alias("order_month")]).orderBy("order_month")


def sales_by_year_month(fact: DataFrame) -> DataFrame:
    """Sales, customers and units per (order_year, order_month)."""
    keys = [F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")]
    return _period_summary(fact, keys).orderBy("order_year", "order_month")


def sales_monthly_trend(fact: DataFrame) -> DataFrame:
    """Monthly trend keyed by ``order_date``, the first day of the month (a date)."""
    return _period_summary(fact, [first_of_month("order_date").alias("order_date")]).orderBy("order_date")


def _bucket_sales(fact: DataFrame, bucket: Column) -> DataFrame:
    return dated_lines(fact).groupBy(bucket.alias("order_date")).agg(
        F.sum("sales_amount").cast("long").alias("total_sales")
    )


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Total sales per month keyed by the month's first day, sorted by month."""
    return _bucket_sales(fact, first_of_month("order_date")).orderBy("order_date")


def _running(df: DataFrame, partition: list[Column] | None = None) -> DataFrame:
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if partition:
        w = w.partitionBy(*partition)
    return df.withColumn("running_total_sales", F.sum("total_sales").over(w).cast("long"))


def running_sales_monthly(fact: DataFrame) -> DataFrame:
    """Monthly sales with a running total across all months (never restarts)."""
    return _running(_bucket_sales(fact, first_of_month("order_date")))


def running_sales_ytd(fact: DataFrame) -> DataFrame:
    """Monthly sales with a running total that restarts each calendar year."""
    return _running(_bucket_sales(fact, first_of_month("order_date")), [F.year("order_date")])


def running_sales_yearly(fact: DataFrame) -> DataFrame:
    """Yearly sales (keyed by January 1) with a running total across years."""
    return _running(_bucket_sales(fact, first_of_year("order_date")))


def cumulative_sales_and_price(fact: DataFrame) -> DataFrame:
    """Yearly sales, running total, and an expanding mean of each year's integer mean price.

    The year's mean price is ``sum(price) div count(price)``; ``moving_avg_price``
    is the truncated mean of those yearly means up to and including the year, an
    expanding mean of means, neither weighted by lines nor sliding.
    """
    yearly = dated_lines(fact).groupBy(first_of_year("order_date").alias("order_date")).agg(
        F.sum("sales_amount").cast("long").alias("total_sales"),
        div_trunc(F.sum("price"), F.count("price")).alias("avg_price"),
    )
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return yearly.select(
        "order_date",
        "total_sales",
        F.sum("total_sales").over(w).cast("long").alias("running_total_sales"),
        div_trunc(F.sum("avg_price").over(w), F.count("avg_price").over(w)).alias("moving_avg_price"),
    ).orderBy("order_date")


def product_daily_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per (day, product name), shown with the year only, so (year, name) repeats per day.

    Lines are summed per (product key, day) before the product names are
    attached, so only those rows meet the dimension.
    """
    per = dated_lines(fact).groupBy("product_key", "order_date").agg(F.sum("sales_amount").alias("s"))
    joined = per.join(products.select("product_key", "product_name"), "product_key", "left")
    return (
        joined.groupBy("order_date", "product_name")
        .agg(F.sum("s").cast("long").alias("current_sales"))
        .select(F.year("order_date").alias("order_year"), "product_name", "current_sales")
    )


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort that buys again 0, 1, 2, ... months later.

    Built from distinct (customer, month) activity pairs of dated lines with a
    customer key; a window per customer (one row per active month) finds the
    cohort month, so no line-level data is windowed.
    """
    active = (
        dated_lines(fact)
        .where(F.col("customer_key").isNotNull())
        .select("customer_key", first_of_month("order_date").alias("month"))
        .distinct()
    )
    cohort = F.min("month").over(Window.partitionBy("customer_key"))
    counts = (
        active.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", months_between_boundaries("cohort_month", "month").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_customers", size).withColumn(
        "retention", round_half_away(F.col("customers") / F.col("cohort_customers").cast("double"), 4)
    )


def shipping_delay_by_month(fact: DataFrame) -> DataFrame:
    """Per order month: lines, mean days to ship, lines shipped after their due date or before the order."""
    lines = dated_lines(fact).where(F.col("shipping_date").isNotNull())
    days = F.datediff("shipping_date", "order_date")
    late = F.col("due_date").isNotNull() & (F.col("shipping_date") > F.col("due_date"))
    return (
        lines.groupBy(first_of_month("order_date").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg(days).alias("avg_ship_days"),
            F.count_if(late).alias("late_lines"),
            F.count_if(days < 0).alias("ship_before_order_lines"),
        )
        .withColumn("late_share", round_half_away(F.col("late_lines") / F.col("lines").cast("double"), 4))
    )
