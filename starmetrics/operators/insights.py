"""Analyses across both dimensions: the sales cube, gross margin, sign-up conversion and joint purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmetrics.functions.columns import first_of_month, round_half_away, safe_ratio

CUBE = ["order_year", "country", "category"]


def _groups(cell: Column) -> Column:
    """The eight groups, from the grand total to the cell itself, that a year, country and category count in."""
    kept = [[c for i, c in enumerate(CUBE) if n >> i & 1] for n in range(2 ** len(CUBE))]
    return F.array(*[F.struct(F.lit(",".join(k)).alias("grouped_by"), *[F.when(F.lit(c in k), cell[c]).alias(c) for c in CUBE]) for k in kept])


def sales_cube(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, units, orders and customers for every combination of year, country and category, with all subtotals.

    ``grouped_by`` names the columns that a row is about; the others are NULL in
    it. Orders and customers are distinct counts, so they do not add up: the
    cells of each order or customer are collected, and it counts once in every
    group that holds any of them.
    """
    lines = (
        fact.where(F.col("order_date").isNotNull())
        .join(customers.select("customer_key", "country"), "customer_key", "left")
        .join(products.select("product_key", "category"), "product_key", "left")
        .withColumn("cell", F.struct(F.year("order_date").alias("order_year"), "country", "category"))
    )
    sums = lines.groupBy("cell").agg(F.sum("sales_amount").alias("total_sales"), F.sum("quantity").alias("total_quantity"))
    parts = sums.select(F.explode(_groups(F.col("cell"))).alias("group"), "total_sales", "total_quantity")
    for column, name in (("order_number", "total_orders"), ("customer_key", "total_customers")):
        cells = lines.where(F.col(column).isNotNull()).groupBy(column).agg(F.sort_array(F.collect_set("cell")).alias("cells"))
        alike = cells.groupBy("cells").agg(F.count("*").alias(name))
        groups = alike.select(F.explode(F.array_distinct(F.flatten(F.transform("cells", _groups)))).alias("group"), name)
        parts = parts.unionByName(groups, allowMissingColumns=True)
    totals = [F.sum(c).alias(c) for c in ("total_sales", "total_quantity")]
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("total_orders", "total_customers")]
    return parts.groupBy("group").agg(*totals, *counts).select("group.*", "total_sales", "total_quantity", "total_orders", "total_customers")


def _versions() -> Column:
    """All rows of a product as an array, the latest start first, then the higher cost, then the first category."""
    start, cost = F.unix_date("start_date"), F.col("cost").cast("long")
    last = F.lit(2**62)
    return F.sort_array(
        F.collect_set(
            F.struct(
                F.coalesce(-start, last).alias("age"),
                F.coalesce(-cost, last).alias("cheapness"),
                F.col("category").isNull().alias("unnamed"),
                "category",
                "cost",
                "start_date",
            )
        )
    )


def gross_margin_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly gross margin per product category, at the unit cost that applied when each line was ordered.

    A line takes the product row with the latest start_date up to its
    order_date, or the earliest one if all start later. Lines without amount,
    quantity or cost are left out of the margin and summed as uncosted_sales.
    Lines are added up per product and day before they meet the products.
    """
    sales, units = F.col("sales_amount"), F.col("quantity").cast("long")
    complete = sales.isNotNull() & units.isNotNull()
    daily = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy("product_key", "order_date")
        .agg(
            F.coalesce(F.sum(sales), F.lit(0)).alias("sales"),
            F.coalesce(F.sum(F.when(complete, sales)), F.lit(0)).alias("complete_sales"),
            F.coalesce(F.sum(F.when(complete, F.when(sales < 0, -units).otherwise(units))), F.lit(0)).alias("units"),
        )
    )
    versions = products.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(_versions().alias("versions"))
    begun = F.filter("versions", lambda v: v["start_date"].isNull() | (v["start_date"] <= F.col("order_date")))
    earliest = F.filter("versions", lambda v: v["age"] == F.element_at("versions", -1)["age"])
    own = F.coalesce(F.get(begun, F.lit(0)), F.get(earliest, F.lit(0)))
    costed = F.col("own.cost").isNotNull()
    totals = (
        daily.join(versions, "product_key", "left")
        .withColumn("own", own)
        .groupBy(F.year("order_date").alias("order_year"), F.col("own.category").alias("category"))
        .agg(
            F.sum(F.when(costed, F.col("complete_sales")).otherwise(0)).alias("total_sales"),
            F.sum(F.when(costed, F.col("units") * F.col("own.cost")).otherwise(0)).alias("total_cost"),
            F.sum(F.col("sales") - F.when(costed, F.col("complete_sales")).otherwise(0)).alias("uncosted_sales"),
        )
        .withColumn("gross_margin", F.col("total_sales") - F.col("total_cost"))
    )
    share = round_half_away(safe_ratio(F.col("gross_margin") * 100, "total_sales"), 2)
    return totals.select(
        "order_year", "category", "total_sales", "total_cost", "gross_margin", share.alias("margin_percentage"), "uncosted_sales"
    )


def customer_signup_conversion(fact: DataFrame, customers: DataFrame, within_days: int = 90) -> DataFrame:
    """How many customers who signed up in each month went on to buy, and how many did so within 90 days.

    An account created after its first sale counts as signed up on the day of
    that sale. Customers with neither date form a row without month.
    """
    created = customers.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(F.min("create_date").alias("created"))
    sold = fact.where(F.col("order_date").isNotNull()).groupBy("customer_key").agg(F.min("order_date").alias("first_sale"))
    signup = F.least("created", "first_sale")
    soon = F.datediff("first_sale", signup) <= within_days
    months = (
        created.join(sold, "customer_key", "left")
        .groupBy(first_of_month(signup).alias("signup_month"))
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("first_sale") < F.col("created")).alias("sale_before_account"),
            F.count_if(soon).alias("buyers_90_days"),
            F.count("first_sale").alias("buyers"),
        )
    )
    share = round_half_away(safe_ratio(F.col("buyers_90_days") * 100, "customers"), 2)
    return months.withColumn("conversion_90_days", share)


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Which products are bought in the same order, how often, and how much more often than by chance (lift).

    Every pair of products that share an order is returned. Pairs are formed
    within one order only, so their number follows the size of orders, however
    popular a product is.
    """
    items = fact.where("order_number is not null and product_key is not null").select("order_number", "product_key").distinct()
    baskets = items.groupBy("order_number").agg(F.sort_array(F.collect_list("product_key")).alias("p"))
    partners = F.transform("p", lambda a, i: F.struct(a.alias("a"), F.slice("p", i + 2, F.size("p")).alias("others")))
    pairs = (
        baskets.select(F.explode(partners).alias("x"))
        .select(F.col("x.a").alias("product_a"), F.explode("x.others").alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
    )
    # One row: the number of orders.
    n_orders = baskets.agg(F.count("*").alias("n"))
    orders = items.groupBy("product_key").agg(F.count("*").alias("orders"))
    of = lambda side: orders.select(F.col("product_key").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    lift = F.col("orders_together").cast("double") * n_orders.scalar() / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        pairs.join(of("a"), "product_a")
        .join(of("b"), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )
