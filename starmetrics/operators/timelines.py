"""Analyses along the calendar: last known prices, open orders, sliding sums and what drove a change.

Lines are summed per key and day before anything is ordered by date, so what
one task sorts is bounded by the number of days, whatever the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmetrics.functions.columns import round_half_away


def reseller_price_check(reseller_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Every reseller line with the price that we ourselves last charged for the product, up to that day.

    Of several own prices on one day the highest counts. Lines without product
    or date, and those before our first sale, have no own price.

    Last prices are looked up once per product and day on which resellers sold
    it; the lines themselves only meet their day's result, in a plain join that
    adaptive execution can split for a product on very many lines.
    """
    keys = ["product_key", "order_date"]
    own = fact.where("product_key is not null and order_date is not null and price is not null").groupBy(*keys).agg(F.max("price").alias("own_price"))
    asked = reseller_sales.where("product_key is not null and order_date is not null").select(*keys).distinct()
    days = own.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    # An own price of the same day counts, whichever of the two rows comes first.
    until_today = Window.partitionBy("product_key").orderBy("order_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.max(F.when(F.col("own_price").isNotNull(), F.struct("order_date", "own_price"))).over(until_today)
    known = days.withColumn("latest", latest).where("asked").select(*keys, F.col("latest.order_date").alias("own_price_date"), F.col("latest.own_price").alias("own_price"))
    return reseller_sales.join(known, keys, "left").select("order_number", *keys, "price", "own_price_date", "own_price", (F.col("price") - F.col("own_price")).alias("price_gap"))


def open_orders_by_day(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders that were placed but not yet shipped on each day, and their sales, per customer country.

    An order is open from its first order date to its last shipping date, both
    included; without either, or shipped before it was placed, it is left out.
    It counts once in every country of its customers (NULL is one), or under
    NULL if none is known.

    Each order adds to its first day and takes away after its last. Running
    sums over these changes, one row per country and day, give the open orders.
    """
    orders = fact.where("order_number is not null").groupBy("order_number").agg(
        F.min("order_date").alias("placed"), F.max("shipping_date").alias("shipped"), F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("sales")
    )
    countries = customers.where("customer_key is not null").select("customer_key", "country").distinct()
    buyers = fact.where("order_number is not null and customer_key is not null").select("order_number", "customer_key").distinct()
    placed_in = buyers.join(countries, "customer_key").select("order_number", "country").distinct()
    change = lambda day, sign: F.struct(day.alias("day"), F.lit(sign).alias("orders"), (F.col("sales") * sign).alias("sales"))
    changes = (
        orders.where("shipped >= placed")
        .join(placed_in, "order_number", "left")
        .select("country", F.explode(F.array(change(F.col("placed"), 1), change(F.date_add("shipped", 1), -1))).alias("change"))
        .groupBy("country", "change.day")
        .agg(F.sum("change.orders").alias("orders"), F.sum("change.sales").alias("sales"))
    )
    in_order = Window.partitionBy("country").orderBy("day")
    so_far = changes.select(
        "country", "day", F.lead("day").over(in_order).alias("next"), F.sum("orders").over(in_order).alias("open_orders"), F.sum("sales").over(in_order).alias("open_sales")
    )
    days = F.explode(F.sequence("day", F.date_sub("next", 1)))
    return so_far.where("open_orders > 0").select(days.alias("day"), "country", "open_orders", "open_sales")


def product_sales_last_28_days(fact: DataFrame) -> DataFrame:
    """For every product and selling day: sales and units of the 28 days up to it, and sales of the 28 days before those.

    Calendar days count, whether or not the product sold on them. Products need
    not be in the dimension.
    """
    daily = fact.where("product_key is not null and order_date is not null").groupBy("product_key", "order_date").agg(
        F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("quantity")
    )
    by_day = Window.partitionBy("product_key").orderBy(F.unix_date("order_date"))
    total = lambda column, first, last: F.coalesce(F.sum(column).over(by_day.rangeBetween(first, last)), F.lit(0)).cast("long")
    return daily.select(
        "product_key",
        "order_date",
        total("sales", -27, 0).alias("sales_28_days"),
        total("quantity", -27, 0).alias("quantity_28_days"),
        total("sales", -55, -28).alias("previous_28_days"),
    )


def sales_change_drivers(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's change in sales from year to year, split into volume, price and range.

    For a product sold in both years, ``volume`` is the change in units at last
    year's mean price and ``price`` the rest. The sales of a product without
    units in one of the years are a change of ``range``.
    """
    lines = fact.where("order_date is not null and sales_amount is not null and quantity is not null")
    yearly = lines.groupBy("product_key", F.year("order_date").alias("year")).agg(F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("units"))
    categories = products.where("product_key is not null").groupBy("product_key", "category").agg(F.count("*").alias("times"))
    yearly = yearly.join(categories, "product_key", "left").withColumn("times", F.coalesce("times", F.lit(1)))
    sales, units = F.col("sales") * F.col("times"), F.col("units") * F.col("times")
    none = F.lit(0).cast("long")
    row = lambda later, s0, q0, s1, q1: F.struct((F.col("year") + later).alias("order_year"), s0.alias("s0"), q0.alias("q0"), s1.alias("s1"), q1.alias("q1"))
    pairs = (
        yearly.select("category", "product_key", F.explode(F.array(row(0, none, none, sales, units), row(1, sales, units, none, none))).alias("part"))
        .groupBy("category", "product_key", "part.order_year")
        .agg(*[F.sum(f"part.{c}").alias(c) for c in ("s0", "q0", "s1", "q1")])
    )
    both = (F.col("q0") > 0) & (F.col("q1") > 0)
    mean_price = F.col("s0") / F.col("q0")
    effect = lambda value, otherwise: F.coalesce(F.sum(F.when(both, value).otherwise(otherwise)), F.lit(0))
    found = pairs.groupBy("category", "order_year").agg(
        F.sum("s0").alias("previous_sales"),
        F.sum("s1").alias("current_sales"),
        effect((F.col("q1") - F.col("q0")) * mean_price, F.lit(0.0)).alias("volume"),
        effect(F.col("s1") - F.col("q1") * mean_price, F.lit(0.0)).alias("price"),
        effect(none, F.col("s1") - F.col("s0")).alias("range_effect"),
    )
    # Every category has every year from the second on, also those without sales.
    span = lines.agg(F.min(F.year("order_date")).alias("first"), F.max(F.year("order_date")).alias("last"))
    first, last = span.select("first").scalar(), span.select("last").scalar()
    years = F.when(last > first, F.sequence(first + 1, last))
    grid = yearly.select("category").distinct().select("category", F.explode(years).alias("order_year"))
    filled = grid.alias("g").join(found.alias("f"), F.col("g.category").eqNullSafe(F.col("f.category")) & (F.col("g.order_year") == F.col("f.order_year")), "left")
    or_zero = lambda c: F.coalesce(F.col(c), none).alias(c)
    return filled.select(
        "g.order_year",
        "g.category",
        or_zero("previous_sales"),
        or_zero("current_sales"),
        round_half_away(F.coalesce("volume", F.lit(0.0)), 2).alias("volume_effect"),
        round_half_away(F.coalesce("price", F.lit(0.0)), 2).alias("price_effect"),
        or_zero("range_effect"),
    )
