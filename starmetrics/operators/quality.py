"""Data-quality checks of the order lines and dimensions, and report reconciliation.

Orphan checks count lines per fact key first and compare only those keys with
the *distinct* dimension keys, so a key loaded twice never multiplies a line
here and no line-level data crosses a join for the counts. Whole-row duplicate
detection groups by all columns (NULLs compare equal in grouping), but only the
lines whose hash occurs more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmetrics.functions.partitions import dealt_out
from starmetrics.operators import reports, trends
from starmetrics.sources.tables import FACT_SALES_SCHEMA

FACT_COLUMNS = [f.name for f in FACT_SALES_SCHEMA.fields]
# Canonical product categories of the catalogue.
CANONICAL_CATEGORIES = ["Cycles", "Parts", "Apparel", "Gear"]


def _orphan_keys(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Non-NULL fact keys missing from the dimension, with their line counts.

    Computed from per-key line counts, so only one row per key meets the
    dimension's distinct keys.
    """
    lines = fact.where(F.col(key).isNotNull())
    if key == "customer_key":  # a part of the lines has nearly as many customers as lines
        lines = dealt_out(lines, key, "order_number")
    per_key = lines.groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
    known = dimension.where(F.col(key).isNotNull()).select(key).distinct()
    return per_key.join(known, key, "left_anti")


def _repeated(fact: DataFrame) -> DataFrame:
    """Distinct whole lines that occur at least twice, with ``copies``.

    Lines are first counted by a 64-bit hash, which takes far less memory than
    whole lines do. Only lines whose hash recurs are then compared in full, so
    hashes that meet by chance do no harm.
    """
    hashed = fact.select(*FACT_COLUMNS, F.xxhash64(*FACT_COLUMNS).alias("_hash"))
    recurring = dealt_out(hashed.select("_hash"), "_hash").groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("_hash")
    candidates = hashed.join(recurring.hint("shuffle_hash"), "_hash", "left_semi")
    return candidates.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def duplicate_fact_lines(fact: DataFrame) -> DataFrame:
    """Distinct whole lines (all nine columns, NULLs equal) that occur at least twice, with ``copies``."""
    return _repeated(fact)


def _repeated_lines(fact: DataFrame) -> Column:
    """Scalar: number of lines minus the number of distinct lines."""
    return _repeated(fact).agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long")).scalar()


def sales_quality_profile(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row of line counts that describe how clean the order lines are before analysis."""
    amt, qty, price = F.col("sales_amount"), F.col("quantity"), F.col("price")
    zero = F.lit(0).cast("long")
    orphan_customers = _orphan_keys(fact, customers, "customer_key").agg(F.sum("lines")).scalar()
    orphan_products = _orphan_keys(fact, products, "product_key").agg(F.sum("lines")).scalar()
    counts = fact.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("order_date").isNull()).alias("undated_lines"),
        F.count_if(qty == 0).alias("zero_quantity_lines"),
        F.count_if(amt.isNull()).alias("null_amount_lines"),
        F.count_if(amt < 0).alias("negative_amount_lines"),
        F.count_if(F.col("customer_key").isNull()).alias("null_customer_key_lines"),
        F.count_if(F.col("product_key").isNull()).alias("null_product_key_lines"),
        F.count_if(F.col("shipping_date") < F.col("order_date")).alias("ship_before_order_lines"),
        F.count_if(amt.cast("long") != price.cast("long") * qty.cast("long")).alias("amount_mismatch_lines"),
    )
    return counts.select(
        "total_lines",
        "undated_lines",
        "zero_quantity_lines",
        "null_amount_lines",
        "negative_amount_lines",
        "null_customer_key_lines",
        F.coalesce(orphan_customers.cast("long"), zero).alias("orphan_customer_lines"),
        "null_product_key_lines",
        F.coalesce(orphan_products.cast("long"), zero).alias("orphan_product_lines"),
        "ship_before_order_lines",
        "amount_mismatch_lines",
        _repeated_lines(fact).alias("repeated_lines"),
    )


def orphan_fact_lines(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose non-NULL customer or product key is missing from its dimension, with ``missing``.

    The orphan key sets come from per-key counts; lines are then matched
    against them, which adaptive execution turns into a broadcast when the
    measured sets are small.
    """
    oc = _orphan_keys(fact, customers, "customer_key").select(
        F.col("customer_key").alias("_oc"), F.lit(True).alias("_c_missing")
    )
    op = _orphan_keys(fact, products, "product_key").select(
        F.col("product_key").alias("_op"), F.lit(True).alias("_p_missing")
    )
    flagged = fact.join(oc, fact["customer_key"] == oc["_oc"], "left")
    flagged = flagged.join(op, flagged["product_key"] == op["_op"], "left")
    c_missing = F.coalesce(F.col("_c_missing"), F.lit(False))
    p_missing = F.coalesce(F.col("_p_missing"), F.lit(False))
    missing = F.when(c_missing & p_missing, "both").when(c_missing, "customer").otherwise("product")
    return flagged.where(c_missing | p_missing).select(*FACT_COLUMNS, missing.alias("missing"))


def _duplicate_keys(dim: DataFrame, table_name: str, key: str) -> DataFrame:
    versions = dim.where(F.col(key).isNotNull()).groupBy(*dim.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy(key)
        .agg(F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") >= 2)
        .select(F.lit(table_name).alias("table_name"), F.col(key).alias("key_value"), "copies", "versions")
    )


def duplicate_dimension_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Dimension keys held by two or more rows; ``versions`` counts distinct full rows among them."""
    return _duplicate_keys(customers, "dim_customers", "customer_key").unionByName(
        _duplicate_keys(products, "dim_products", "product_key")
    )


def dimension_quality_profile(customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row of row counts describing how clean both dimensions are."""
    fn, ln = F.col("first_name"), F.col("last_name")

    def edge_space(c: Column) -> Column:
        return c.startswith(" ") | c.endswith(" ")

    cust = customers.agg(
        F.struct(
            F.count(F.lit(1)).alias("customers_rows"),
            F.count_if(F.col("customer_key").isNull()).alias("customers_null_key"),
            F.count_if(fn.isNull() | ln.isNull()).alias("customers_null_name"),
            F.count_if(F.col("birthdate").isNull()).alias("customers_null_birthdate"),
            F.count_if(F.col("birthdate") > F.col("create_date")).alias("customers_born_after_created"),
            F.count_if(F.coalesce(edge_space(fn), F.lit(False)) | F.coalesce(edge_space(ln), F.lit(False))).alias(
                "customers_name_edge_space"
            ),
        )
    ).scalar()
    cat = F.col("category")
    prod = products.agg(
        F.struct(
            F.count(F.lit(1)).alias("products_rows"),
            F.count_if(F.col("product_key").isNull()).alias("products_null_key"),
            F.count_if(cat.isNull()).alias("products_null_category"),
            F.count_if(F.col("cost").isNull()).alias("products_null_cost"),
            F.count_if(cat.isNotNull() & ~cat.isin(CANONICAL_CATEGORIES)).alias("products_category_not_canonical"),
            F.count_if(F.char_length("product_name") > 50).alias("products_name_over_50"),
        )
    ).scalar()
    cust_fields = [
        "customers_rows",
        "customers_null_key",
        "customers_null_name",
        "customers_null_birthdate",
        "customers_born_after_created",
        "customers_name_edge_space",
    ]
    prod_fields = [
        "products_rows",
        "products_null_key",
        "products_null_category",
        "products_null_cost",
        "products_category_not_canonical",
        "products_name_over_50",
    ]
    carrier = customers.sparkSession.range(1)
    return carrier.select(*[cust[f].alias(f) for f in cust_fields], *[prod[f].alias(f) for f in prod_fields])


def reconcile_report_totals(
    fact: DataFrame, customers: DataFrame, products: DataFrame, as_of=None
) -> DataFrame:
    """One row checking that the running total and both reports add up to the dated sales.

    ``balanced`` is true when the last monthly running total and the sums of
    both reports all equal the sales of dated lines. Repeated dimension keys
    multiply lines in the reports and make it false. NULL sums count as 0.
    """
    amt = F.col("sales_amount")
    dated = F.col("order_date").isNotNull()
    running = trends.running_sales_monthly(fact)
    running_last = running.agg(F.max_by("running_total_sales", "order_date")).scalar()
    cr_sales = reports.customer_report(fact, customers, as_of).agg(F.sum("total_sales")).scalar()
    pr_sales = reports.product_report(fact, products, as_of).agg(F.sum("total_sales")).scalar()
    zero = F.lit(0).cast("long")
    out = fact.agg(
        F.coalesce(F.sum(amt).cast("long"), zero).alias("all_sales"),
        F.coalesce(F.sum(F.when(dated, amt)).cast("long"), zero).alias("dated_sales"),
        F.coalesce(F.sum(F.when(~dated, amt)).cast("long"), zero).alias("undated_sales"),
    ).select(
        "all_sales",
        "dated_sales",
        "undated_sales",
        F.coalesce(running_last.cast("long"), zero).alias("running_total_last"),
        F.coalesce(cr_sales.cast("long"), zero).alias("customer_report_sales"),
        F.coalesce(pr_sales.cast("long"), zero).alias("product_report_sales"),
    )
    balanced = (
        (F.col("running_total_last") == F.col("dated_sales"))
        & (F.col("customer_report_sales") == F.col("dated_sales"))
        & (F.col("product_report_sales") == F.col("dated_sales"))
    )
    return out.withColumn("balanced", balanced)


def changed_lines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct whole lines that occur a different number of times in two loads, with ``old_copies`` and ``new_copies``.

    NULLs count as equal and the order of rows doesn't matter. Both loads are
    first reduced to a row count and a checksum per order month (undated lines
    are one month). Only lines of months that differ are shuffled and compared.
    """
    columns = [f.name for f in FACT_SALES_SCHEMA.fields]
    both = old.select(*columns, F.lit(1).alias("old_copies"), F.lit(0).alias("new_copies")).unionByName(
        new.select(*columns, F.lit(0).alias("old_copies"), F.lit(1).alias("new_copies"))
    )
    both = both.withColumn("month", F.trunc("order_date", "month"))
    sign = F.col("new_copies") - F.col("old_copies")
    # The hash skips NULLs, so it also needs to know where they are.
    checksum = F.xxhash64(*columns, *[F.isnull(c) for c in columns]).cast("decimal(38,0)")
    months = both.groupBy("month").agg(F.sum(sign).alias("rows"), F.sum(checksum * sign).alias("checksum")).where("rows != 0 or checksum != 0")
    months = months.select(F.col("month").alias("changed_month"))
    compared = both.join(months, F.col("month").eqNullSafe(F.col("changed_month")), "left_semi")
    counts = compared.groupBy(*columns).agg(*[F.sum(c).cast("long").alias(c) for c in ("old_copies", "new_copies")])
    return counts.where("old_copies != new_copies")
