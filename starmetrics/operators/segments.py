"""Cost bands, customer spending segments and how segments evolve over time.

Customer segments group by the dimension's key after a left join, so all
orphan and NULL-key lines merge into one NULL-key row. The history operators
work on the fact's own customer key and never expand customers by month: a
customer's segment can only change in a month where the customer buys, so the
history is built from per-customer change events and a running sum per
segment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmetrics.functions.columns import first_of_month, months_between_boundaries
from starmetrics.functions.rules import DEFAULT_RULES, Rules
from starmetrics.operators.reports import Measure, measures_per_entity, per_dimension_group
from starmetrics.operators.trends import dated_lines


def product_cost_bands(products: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every product row, sold or not, with its ``cost_range`` band."""
    return products.select("product_key", "product_name", "cost", rules.cost.band("cost").alias("cost_range"))


def cost_band_counts(products: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Products per cost band (non-NULL keys, each repeat counted), largest band first."""
    return (
        product_cost_bands(products, rules)
        .groupBy("cost_range")
        .agg(F.count("product_key").alias("total_products"))
        .orderBy(F.col("total_products").desc(), F.col("cost_range").asc())
    )


def customer_spending(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per dimension customer key: total spend over all lines, first and last order, months between.

    Aggregated per fact key first and then joined to the dimension's keys (see
    ``reports.per_dimension_group``); orphan keys merge into the NULL-key row.
    """
    measures = [
        Measure("total_spending", "sum", F.col("sales_amount")),
        Measure("first_order", "min", F.col("order_date")),
        Measure("last_order", "max", F.col("order_date")),
    ]
    per_key = measures_per_entity(fact, "customer_key", customers, measures, many_keys=True)
    return per_dimension_group(per_key, "customer_key", customers, [], [], measures).withColumn(
        "life_span", months_between_boundaries("first_order", "last_order")
    )


def customer_segments(fact: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each customer labelled VIP, REGULAR or NEW from tenure (life span) and spend."""
    return customer_spending(fact, customers).select(
        "customer_key",
        "total_spending",
        "life_span",
        rules.customer.segment("life_span", "total_spending").alias("customer_segment"),
    )


def customer_segment_counts(fact: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Customers per segment; the merged orphan row is not counted, so a segment can show 0."""
    return (
        customer_segments(fact, customers, rules)
        .groupBy("customer_segment")
        .agg(F.count("customer_key").alias("total_customers"))
        .orderBy(F.col("total_customers").desc(), F.col("customer_segment").asc())
    )


def _month_start(d: dt.date | Column) -> Column:
    return F.trunc(F.lit(d), "month") if isinstance(d, dt.date) else F.trunc(d, "month")


def segment_history_monthly(
    fact: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Customer segment counts as they stood at every month end from ``start`` to ``end``.

    ``start`` and ``end`` default to the first and last month with a dated line.
    At month end E a fact customer key's spend is the sum of its dated lines up
    to E and its span the months between its first and last order up to E.
    Plan: aggregate lines to (customer, month); a window per customer (at most
    one row per active month) gives the segment from each active month on;
    each change becomes a +1 / -1 event, and a running sum per segment over the
    month grid yields the counts. Work is linear in customer-months; no
    customer is ever paired with every month.
    """
    dated = dated_lines(fact)
    first_month = _month_start(start if start is not None else dated.agg(F.min("order_date")).scalar())
    last_month = _month_start(end if end is not None else dated.agg(F.max("order_date")).scalar())
    monthly = (
        dated.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key", first_of_month("order_date").alias("month"))
        .agg(F.sum("sales_amount").alias("spend"), F.min("order_date").alias("first_date"))
    )
    per_customer = Window.partitionBy("customer_key").orderBy("month")
    upto = per_customer.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = monthly.select(
        "customer_key",
        "month",
        F.lead("month").over(per_customer).alias("next_month"),
        rules.customer.segment(
            months_between_boundaries(F.min("first_date").over(upto), F.col("month")),
            F.sum("spend").over(upto),
        ).alias("customer_segment"),
    )
    # A state holds from its month until the next active month; months before
    # the grid collapse onto its first month and months after it never show.
    enter = states.select(F.greatest(F.col("month"), first_month).alias("month"), "customer_segment", F.lit(1).alias("delta"))
    leave = states.where(F.col("next_month").isNotNull()).select(
        F.greatest(F.col("next_month"), first_month).alias("month"),
        "customer_segment",
        F.lit(-1).alias("delta"),
    )
    deltas = (
        enter.unionByName(leave)
        .where(F.col("month") <= last_month)
        .groupBy("month", "customer_segment")
        .agg(F.sum("delta").alias("delta"))
    )
    labels = F.array(*[F.lit(x) for x in rules.customer.labels])
    grid = fact.sparkSession.range(1).select(
        F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))).alias("month"),
    ).select("month", F.explode(labels).alias("customer_segment"))
    running = Window.partitionBy("customer_segment").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(deltas, ["month", "customer_segment"], "left")
        .withColumn("customers", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running).cast("long"))
        .where(F.col("customers") > 0)
        .select(F.last_day("month").alias("month_end"), "customer_segment", "customers")
    )


def customer_segment_migration(
    fact: DataFrame,
    from_end: dt.date | None = None,
    to_end: dt.date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """How many fact customer keys moved between segments from one cut-off date to the next.

    The cut-offs default to the last year end of the data (December 31 of the
    latest order's year) and the year end before it. One pass over the dated
    lines computes both cut-off states per customer with conditional
    aggregates; a customer without a line by ``from_end`` comes from ``NONE``.
    """
    d = F.col("order_date")
    if to_end is None:
        latest = dated_lines(fact).agg(F.max("order_date")).scalar()
        to_col = F.make_date(F.year(latest), F.lit(12), F.lit(31))
    else:
        to_col = F.lit(to_end)
    from_col = F.lit(from_end) if from_end is not None else F.add_months(to_col, -12)
    by1, by2 = d <= from_col, d <= to_col
    amt = F.col("sales_amount")
    per = (
        dated_lines(fact)
        .where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.count(F.when(by1, 1)).alias("lines1"),
            F.sum(F.when(by1, amt)).alias("spend1"),
            F.min(F.when(by1, d)).alias("first1"),
            F.max(F.when(by1, d)).alias("last1"),
            F.count(F.when(by2, 1)).alias("lines2"),
            F.sum(F.when(by2, amt)).alias("spend2"),
            F.min(F.when(by2, d)).alias("first2"),
            F.max(F.when(by2, d)).alias("last2"),
        )
        .where(F.col("lines2") > 0)
    )
    seg1 = rules.customer.segment(months_between_boundaries("first1", "last1"), "spend1")
    seg2 = rules.customer.segment(months_between_boundaries("first2", "last2"), "spend2")
    return (
        per.select(
            F.when(F.col("lines1") == 0, F.lit("NONE")).otherwise(seg1).alias("from_segment"),
            seg2.alias("to_segment"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
