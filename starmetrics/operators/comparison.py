"""Performance comparisons, part-to-whole shares and ranked lists.

Dimension attributes come from a left join on the dimension's key, with the
semantics of joining every line (a repeated dimension key multiplies its
lines; a NULL or unknown key yields NULL attributes, a group of its own), but
the lines are first summed per key and period (``sums_by_dimension``), so only
those per-key rows meet the dimension. Windows run over aggregated rows; grand
totals are uncorrelated scalar subqueries over aggregated rows, so no operator
moves all lines to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmetrics.functions.columns import (
    div_trunc,
    first_of_month,
    percent_label,
    round_half_away,
    safe_ratio,
)
from starmetrics.functions.partitions import dealt_out
from starmetrics.operators.trends import dated_lines


def lines_with_products(fact: DataFrame, products: DataFrame, product_cols: list[str], dated: bool) -> DataFrame:
    """Fact lines (optionally only dated ones) left-joined to the chosen product attributes."""
    lines = dated_lines(fact) if dated else fact
    lines = lines.withColumnRenamed("product_key", "line_product_key")
    dim = products.select("product_key", *[c for c in product_cols if c != "product_key"])
    return lines.join(dim, lines["line_product_key"] == dim["product_key"], "left")


def sums_by_dimension(
    lines: DataFrame,
    key: str,
    dimension: DataFrame,
    dim_cols: list[str],
    line_keys: list[Column],
    sums: dict[str, Column],
) -> DataFrame:
    """Sums of line measures per (``line_keys``, ``dim_cols``), lines left-joined to the dimension on ``key``.

    Equal to joining every line to every dimension row with the same key
    (a repeated key multiplies the line, a NULL or unknown key gives NULL
    attributes) and summing, but the lines are first summed per (key,
    ``line_keys``) so only those per-key rows meet the dimension.
    """
    per = lines.groupBy(F.col(key), *line_keys).agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    group = [c for c in per.columns if c != key and c not in sums] + dim_cols
    joined = per.join(dimension.select(key, *dim_cols), key, "left")
    return joined.groupBy(*group).agg(*[F.sum(n).cast("long").alias(n) for n in sums])


def _sign_label(diff: Column, positive: str, negative: str, zero: str) -> Column:
    return F.when(diff > 0, positive).when(diff < 0, negative).otherwise(zero)


def yearly_performance(
    yearly: DataFrame, entity: str, trend_basis: str = "average", mean_over_all_rows: bool = False
) -> DataFrame:
    """Compare each (order_year, entity) total with the entity's mean year and its previous year.

    ``yearly`` has order_year, ``entity`` and current_sales. ``avg_sales`` is the
    truncated mean of the entity's yearly totals; ``py_sales`` is the total of the
    entity's previous row by year (gaps are not filled). ``py_change`` labels the
    sign of ``diff_avg`` when ``trend_basis="average"`` and the sign of
    ``diff_py`` when ``trend_basis="previous"``; a NULL difference is
    ``No Change``. The mean divides by the number of non-NULL yearly totals, or
    by the number of rows when ``mean_over_all_rows`` is set.
    """
    if trend_basis not in ("average", "previous"):
        raise ValueError("trend_basis must be 'average' or 'previous'")
    whole = Window.partitionBy(entity)
    ordered = Window.partitionBy(entity).orderBy("order_year")
    cur = F.col("current_sales")
    count = F.count(F.lit(1)) if mean_over_all_rows else F.count(cur)
    out = (
        yearly.withColumn("avg_sales", div_trunc(F.sum(cur).over(whole), count.over(whole)))
        .withColumn("diff_avg", cur - F.col("avg_sales"))
        .withColumn("py_sales", F.lag(cur).over(ordered))
        .withColumn("diff_py", cur - F.col("py_sales"))
    )
    basis = F.col("diff_avg") if trend_basis == "average" else F.col("diff_py")
    return out.select(
        "order_year",
        entity,
        "current_sales",
        "avg_sales",
        "diff_avg",
        _sign_label(F.col("diff_avg"), "Above Avg", "Below Avg", "Avg").alias("avg_change"),
        "py_sales",
        "diff_py",
        _sign_label(basis, "Increase", "Decrease", "No Change").alias("py_change"),
    )


def product_yearly_performance(fact: DataFrame, products: DataFrame, trend_basis: str = "average") -> DataFrame:
    """Each product name's yearly sales against its mean year and its previous year with sales.

    Products sharing a name merge. By default ``py_change`` repeats the test
    against the mean (the established report behaviour); pass
    ``trend_basis="previous"`` for a true year-over-year label.
    """
    yearly = sums_by_dimension(
        dated_lines(fact),
        "product_key",
        products,
        ["product_name"],
        [F.year("order_date").alias("order_year")],
        {"current_sales": F.col("sales_amount")},
    )
    return yearly_performance(yearly, "product_name", trend_basis).orderBy("product_name", "order_year")


def category_yearly_performance(fact: DataFrame, products: DataFrame, trend_basis: str = "previous") -> DataFrame:
    """Each category's yearly sales against its mean year and its previous year with sales."""
    yearly = sums_by_dimension(
        dated_lines(fact),
        "product_key",
        products,
        ["category"],
        [F.year("order_date").alias("order_year")],
        {"current_sales": F.col("sales_amount")},
    )
    return yearly_performance(yearly, "category", trend_basis, mean_over_all_rows=True)


def category_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Total sales per category over all lines, dated or not; NULL category is its own row."""
    return sums_by_dimension(fact, "product_key", products, ["category"], [], {"total_sales": F.col("sales_amount")})


def _with_overall(per_category: DataFrame) -> DataFrame:
    overall = per_category.agg(F.sum("total_sales").cast("long")).scalar()
    return per_category.withColumn("overall_sales", overall)


def category_share(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of all sales, in percent with two decimals, largest first."""
    shares = _with_overall(category_sales(fact, products)).withColumn(
        "percentage_of_total", round_half_away(safe_ratio("total_sales", "overall_sales") * 100.0, 2)
    )
    return shares.orderBy(F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_first())


def category_share_label(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Category shares with ``percentage_of_total`` rendered as text such as ``12.35%``."""
    shares = _with_overall(category_sales(fact, products))
    pct = round_half_away(safe_ratio("total_sales", "overall_sales") * 100.0, 2)
    return shares.withColumn("percentage_of_total", percent_label(pct))


def category_share_by_year(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of its calendar year's sales."""
    per = sums_by_dimension(
        dated_lines(fact),
        "product_key",
        products,
        ["category"],
        [F.year("order_date").alias("order_year")],
        {"total_sales": F.col("sales_amount")},
    )
    year_sales = F.sum("total_sales").over(Window.partitionBy("order_year")).cast("long")
    return per.withColumn("year_sales", year_sales).withColumn(
        "percentage_of_total", round_half_away(safe_ratio("total_sales", "year_sales") * 100.0, 2)
    )


def running_sales_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly sales per category with a running total per category that never restarts."""
    per = sums_by_dimension(
        dated_lines(fact),
        "product_key",
        products,
        ["category"],
        [first_of_month("order_date").alias("order_date")],
        {"total_sales": F.col("sales_amount")},
    ).select("category", "order_date", "total_sales")
    w = Window.partitionBy("category").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("running_total_sales", F.sum("total_sales").over(w).cast("long"))


def monthly_sales_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly sales, distinct fact customers and units per customer country (NULL its own group).

    Lines are summed per (fact customer key, month) first; those rows are
    left-joined to the customers' countries, so a key loaded twice with two
    countries counts in both and an unknown key lands in the NULL country.
    A key loaded twice with one country is one customer with twice the sales.
    """
    month = first_of_month("order_date")
    per = (
        dealt_out(dated_lines(fact), "customer_key", month)
        .groupBy("customer_key", month.alias("order_date"))
        .agg(F.sum("sales_amount").alias("s"), F.sum("quantity").alias("q"))
    )
    countries = customers.groupBy("customer_key", "country").agg(F.count(F.lit(1)).alias("copies")).hint("shuffle_hash")
    copies = F.coalesce("copies", F.lit(1))
    return per.join(countries, "customer_key", "left").groupBy("order_date", "country").agg(
        F.sum(F.col("s") * copies).cast("long").alias("total_sales"),
        F.count("customer_key").alias("total_customer"),
        F.sum(F.col("q") * copies).cast("long").alias("total_quantity"),
    )


def product_cohort_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per (launch year of the product, calendar year of the order) over dated lines.

    The launch year is the year of the product's ``start_date``; lines of
    products without a start date or missing from the dimension form the NULL
    cohort. ``share_of_year`` is the cohort's share of the year's sales in
    percent (two decimals), showing how catalogue generations age.
    """
    per = sums_by_dimension(
        dated_lines(fact),
        "product_key",
        products.select("product_key", F.year("start_date").alias("launch_year")),
        ["launch_year"],
        [F.year("order_date").alias("order_year")],
        {"total_sales": F.col("sales_amount")},
    )
    year_sales = F.sum("total_sales").over(Window.partitionBy("order_year"))
    return per.select(
        "launch_year",
        "order_year",
        "total_sales",
        round_half_away(safe_ratio(F.col("total_sales"), year_sales) * 100.0, 2).alias("share_of_year"),
    )


def top_k_with_ties(
    df: DataFrame,
    by: list[str],
    value: str,
    k: int,
    rank_col: str,
    spread_cols: list[str],
    buckets: int | None = None,
) -> DataFrame:
    """Rows whose rank by ``value`` descending within ``by`` is at most ``k``, ties kept.

    ``rank = 1 + number of rows in the group with a strictly greater value``;
    rows with a NULL value are not ranked. Exact, and never sorts a large
    group in one task:

    * without ``by``: the k-th largest value is found with Spark's top-k
      (a bounded heap per partition, then a merge of k rows per partition);
      rows at or above it are exactly the rows of rank <= k, and only they are
      ranked;
    * with ``by``: rows are ranked inside (group, hash bucket of
      ``spread_cols``) and only local ranks up to k survive (a row of global
      rank <= k has local rank <= k); the survivors are ranked per group.
      ``buckets`` defaults to the session's shuffle partition count.
    """
    rows = df.where(F.col(value).isNotNull())
    if not by:
        kth = rows.orderBy(F.col(value).desc()).limit(k).agg(F.min(value)).scalar()
        top = rows.where(F.col(value) >= kth)
        return top.withColumn(rank_col, F.rank().over(Window.orderBy(F.col(value).desc())))
    if buckets is None:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*spread_cols), F.lit(buckets))
    local = Window.partitionBy(*by, "_bucket").orderBy(F.col(value).desc())
    candidates = (
        rows.withColumn("_bucket", bucket)
        .withColumn("_local_rank", F.rank().over(local))
        .where(F.col("_local_rank") <= k)
        .drop("_bucket", "_local_rank")
    )
    overall = Window.partitionBy(*by).orderBy(F.col(value).desc())
    return candidates.withColumn(rank_col, F.rank().over(overall)).where(F.col(rank_col) <= k)


def top_products_per_year(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling fact product keys of each calendar year, ties kept."""
    per = (
        dated_lines(fact)
        .where(F.col("product_key").isNotNull())
        .groupBy(F.year("order_date").alias("order_year"), "product_key")
        .agg(F.sum("sales_amount").cast("long").alias("total_sales"))
        .where(F.col("total_sales").isNotNull())
    )
    return top_k_with_ties(per, ["order_year"], "total_sales", k, "sales_rank", ["product_key"])
