"""Entity reports: one profile row per customer or per product.

Each report takes the dated order lines, left-joins them to the dimension on
the dimension's key and groups by the dimension's attributes. Lines whose key
is NULL or missing from the dimension therefore merge into one row with NULL
attributes, and a dimension key loaded twice multiplies its lines.

Plan shape: the fact side is filtered (``order_date IS NOT NULL`` reaches the
Parquet scan) and pruned to the columns used. Each distinct count reads it on
its own and deals the lines out by key and value, so one hot key (a product on
a tenth of all lines) never lands whole in one task. The groups then learn
whether the dimension has their key; all others are one group (see
``measures_per_entity``). Line measures that are stored for later (``line_measures``)
meet the dimension only when they are read (``entity_measures``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmetrics.functions.columns import (
    concat_null_empty,
    div_trunc,
    months_between_boundaries,
    round_half_away,
    safe_ratio,
    years_between_boundaries,
)
from starmetrics.functions.partitions import dealt_out, tasks_for
from starmetrics.functions.rules import DEFAULT_RULES, Rules

CUSTOMER_REPORT_COLUMNS = [
    "customer_key",
    "customer_number",
    "customer_name",
    "age",
    "age_group",
    "customer_segment",
    "last_order_date",
    "recency",
    "total_orders",
    "total_sales",
    "total_quantity",
    "total_products",
    "life_span",
    "avg_order_value",
    "avg_monthly_spend",
]

PRODUCT_REPORT_COLUMNS = [
    "product_key",
    "product_name",
    "category",
    "subcategory",
    "cost",
    "last_sale_date",
    "recency_in_months",
    "product_segment",
    "lifespan",
    "total_orders",
    "total_sales",
    "total_quantity",
    "total_customers",
    "avg_selling_price",
    "avg_order_revenue",
    "avg_monthly_revenue",
]


def as_of_column(as_of: dt.date | str | None) -> Column:
    """The report date as a literal; ``None`` means today's date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


@dataclass(frozen=True)
class Measure:
    """One report measure, aggregated per fact key first and then per report group.

    ``kind`` is ``sum`` or ``count`` (additive: a dimension key loaded m times
    multiplies it by m, as the line-level join would), ``min`` / ``max``, or
    ``distinct`` (a count of distinct values, which only the lines can give).
    """

    name: str
    kind: str
    expr: Column
    result_type: str | None = "long"

    def cast(self, c: Column) -> Column:
        if self.kind in ("min", "max") or self.result_type is None:
            return c
        return c.cast(self.result_type)


def _line_agg(m: Measure, expr: Column | None = None) -> Column:
    fn = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}[m.kind]
    return m.cast(fn(m.expr if expr is None else expr)).alias(m.name)


def _regroup_agg(m: Measure, col: Column | None = None) -> Column:
    col = F.col(m.name) if col is None else col
    if m.kind in ("sum", "count"):
        return m.cast(F.sum(col)).alias(m.name)
    if m.kind == "min":
        return F.min(col).alias(m.name)
    # max, and distinct counts: every row of a group comes from the same fact key.
    return F.max(col).alias(m.name)


def _value_columns(measures: list[Measure]) -> list[str]:
    return [f"_value{i}" for i in range(sum(m.kind == "distinct" for m in measures))]


def line_measures(lines: DataFrame, key: str, measures: list[Measure]) -> DataFrame:
    """Lines summed up per fact key, and per fact key and value of each ``distinct`` measure.

    One read of the lines gives both, as grouping sets; a hot key is split by
    its values. The rows need no dimension and can be stored: see
    ``merge_line_measures``.
    """
    values = _value_columns(measures)
    distinct = [m for m in measures if m.kind == "distinct"]
    return (
        lines.withColumns({v: m.expr for v, m in zip(values, distinct)})
        .groupingSets([[F.col(key)], *([F.col(key), F.col(v)] for v in values)], key, *values)
        .agg(F.grouping_id().alias("_set"), *[_line_agg(m) for m in measures if m.kind != "distinct"])
    )


def merge_line_measures(stored: DataFrame, key: str, measures: list[Measure]) -> DataFrame:
    """The line measures of several sets of lines as those of all their lines."""
    return stored.groupBy(key, *_value_columns(measures), "_set").agg(*[_regroup_agg(m) for m in measures if m.kind != "distinct"])


def _known_keys(dimension: DataFrame, key: str) -> DataFrame:
    return dimension.where(F.col(key).isNotNull()).select(F.col(key).alias("_entity")).distinct()


def measures_per_entity(lines: DataFrame, key: str, dimension: DataFrame, measures: list[Measure], many_keys: bool = False) -> DataFrame:
    """Measures per key of the dimension (``_entity``), and in one NULL row those of all lines without such a key.

    Each distinct count has rows of its own, one per fact key and value; those of the first also carry the
    other measures. They are few enough to meet the dimension, and a hot key is split by its values.
    With ``many_keys``, they meet it in hash tables, which take far less memory than sorting them.
    """
    distinct = [m for m in measures if m.kind == "distinct"]
    others = [m for m in measures if m.kind != "distinct"]
    if not distinct and not many_keys:
        return entity_measures(line_measures(lines, key, measures), key, dimension, measures)
    values = _value_columns(measures)
    sums = [_line_agg(m) for m in others]
    tasks = tasks_for(lines)
    if distinct:
        fine = dealt_out(lines, key, distinct[0].expr, tasks=tasks).groupBy(F.col(key).alias("_key"), distinct[0].expr.alias(values[0])).agg(*sums)
    else:
        fine = dealt_out(lines, key, *[m.expr for m in others], tasks=tasks).groupBy(F.col(key).alias("_key")).agg(*sums)
    fine = fine.withColumn("_set", F.lit(0))
    for i, (v, m) in enumerate(zip(values[1:], distinct[1:]), 1):
        pairs = dealt_out(lines.select(F.col(key).alias("_key"), m.expr.alias(v)), "_key", v, tasks=tasks).distinct()
        fine = fine.unionByName(pairs.withColumn("_set", F.lit(i)), allowMissingColumns=True)
    known = _known_keys(dimension, key)
    if many_keys:
        known = known.hint("shuffle_hash")
    orphan = F.col("_entity").isNull()
    merged = (
        fine.join(known, F.col("_key") == F.col("_entity"), "left")
        .groupBy("_entity", "_set", *[F.when(orphan, F.col(v)).alias(f"_orphan{v}") for v in values])
        .agg(*[F.count(v).alias(v) for v in values], *[_regroup_agg(m) for m in others])
    )
    return merged.groupBy("_entity").agg(
        *[F.sum(F.when(F.col("_set") == i, _n_distinct(v)).otherwise(0)).alias(m.name) for i, (v, m) in enumerate(zip(values, distinct))],
        *[_regroup_agg(m) for m in others],
    )


def _n_distinct(value: str) -> Column:
    """Distinct values of a group: those of a known key are counted, and one that several unknown keys share counts once."""
    return F.when(F.col("_entity").isNull(), F.least(F.col(value), F.lit(1))).otherwise(F.col(value))


def entity_measures(
    fine: DataFrame,
    key: str,
    dimension: DataFrame,
    measures: list[Measure],
) -> DataFrame:
    """What ``measures_per_entity`` gives, from the ``line_measures`` of the lines.

    The keys that the dimension has are marked. Values of a known key are
    distinct by now and are only counted; those of all other keys still meet
    once more, because two unknown keys may share a value.
    """
    distinct = [m for m in measures if m.kind == "distinct"]
    others = [m for m in measures if m.kind != "distinct"]
    values = _value_columns(measures)
    # grouping_id() has a bit for each column that a set leaves out, the last column's being 1.
    no_value = 2 ** len(values) - 1
    only = {v: no_value - 2 ** (len(values) - 1 - i) for i, v in enumerate(values)}
    orphan = F.col("_entity").isNull()
    merged = (
        fine.join(_known_keys(dimension, key), F.col(key) == F.col("_entity"), "left")
        .groupBy("_entity", "_set", *[F.when(orphan, F.col(v)).alias(f"_orphan{v}") for v in values])
        .agg(*[F.count(v).alias(v) for v in values], *[_regroup_agg(m) for m in others])
    )
    return merged.groupBy("_entity").agg(
        *[F.sum(F.when(F.col("_set") == only[v], _n_distinct(v)).otherwise(0)).alias(m.name) for v, m in zip(values, distinct)],
        *[_regroup_agg(m, F.when(F.col("_set") == no_value, F.col(m.name))) for m in others],
    )


def per_dimension_group(
    per_entity: DataFrame, key: str, dimension: DataFrame, attributes: list[Column], orphan_attributes: list[Column], measures: list[Measure]
) -> DataFrame:
    """Measures per entity as those per dimension group: the dimension's key and ``attributes``.

    Equivalent to joining every line to every dimension row with an equal key
    and grouping by the dimension's key and attributes, with all unmatched
    lines (NULL or missing key) merged into one group whose attributes are
    ``orphan_attributes``.
    """
    orphan = F.col("_entity").isNull()
    dim = dimension.where(F.col(key).isNotNull()).select(F.col(key), *attributes)
    names = [c for c in dim.columns if c != key]
    return (
        per_entity.join(dim, F.col("_entity") == dim[key], "left")
        .select(F.col("_entity").alias(key), *[F.when(orphan, o).otherwise(F.col(c)).alias(c) for c, o in zip(names, orphan_attributes)], *[m.name for m in measures])
        .groupBy(key, *names)
        .agg(*[_regroup_agg(m) for m in measures])
    )


def customer_measures(sales_measure: str = "sales_amount") -> list[Measure]:
    """What a customer's lines are summed up to."""
    return [
        Measure("total_orders", "distinct", F.col("order_number")),
        Measure("total_sales", "sum", F.col(sales_measure)),
        Measure("total_quantity", "sum", F.col("quantity")),
        Measure("total_products", "distinct", F.col("product_key")),
        Measure("first_order_date", "min", F.col("order_date")),
        Measure("last_order_date", "max", F.col("order_date")),
    ]


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date").isNotNull())


def customer_line_measures(fact: DataFrame) -> DataFrame:
    """The line measures that a customer report is made of."""
    return line_measures(_dated(fact), "customer_key", customer_measures())


def _per_customer(per_key: DataFrame, customers: DataFrame, as_of: Column, measures: list[Measure]) -> DataFrame:
    """Per (key, number, name, age): orders, sales, products, first and last order."""
    attributes = [
        F.col("customer_number"),
        concat_null_empty("first_name", F.lit(" "), "last_name").alias("customer_name"),
        years_between_boundaries("birthdate", as_of).alias("age"),
    ]
    # Unmatched lines have no name parts at all, which concatenate to the separator alone.
    orphan_attributes = [
        F.lit(None).cast("string").alias("customer_number"),
        F.lit(" ").alias("customer_name"),
        F.lit(None).cast("int").alias("age"),
    ]
    return _filled(per_dimension_group(per_key, "customer_key", customers, attributes, orphan_attributes, measures), customer_measures())


def customer_activity(fact: DataFrame, customers: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per-customer activity summary of dated lines.

    Here ``total_sales`` deliberately counts **units** (the sum of quantity),
    not money; ``customer_report`` is the money view.
    """
    measures = customer_measures("quantity")
    m = _per_customer(measures_per_entity(_dated(fact), "customer_key", customers, measures, many_keys=True), customers, as_of_column(as_of), measures)
    return m.select(
        "customer_key",
        "customer_number",
        F.col("customer_name").alias("fullname"),
        "age",
        "total_orders",
        "total_sales",
        "total_products",
        "last_order_date",
        months_between_boundaries("first_order_date", "last_order_date").alias("life_span"),
    )


def customer_activity_segments(
    fact: DataFrame,
    customers: DataFrame,
    as_of: dt.date | str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """``customer_activity`` plus ``age_group`` and a ``customer_segment`` that tests units, not money."""
    a = customer_activity(fact, customers, as_of)
    return a.select(
        "customer_key",
        "customer_number",
        "fullname",
        "age",
        rules.age.band("age").alias("age_group"),
        rules.customer.segment("life_span", "total_sales").alias("customer_segment"),
        "total_orders",
        "total_sales",
        "total_products",
        "last_order_date",
        "life_span",
    )


# Distinct counts cost the most; these report columns need them.
COUNTED_IN = {
    "total_orders": {"total_orders", "avg_order_value", "avg_order_revenue"},
    "total_products": {"total_products"},
    "total_customers": {"total_customers"},
}


def _needed(measures: list[Measure], columns: list[str] | None) -> list[Measure]:
    """The measures that the given report columns need; all by default."""
    return [m for m in measures if columns is None or m.kind != "distinct" or COUNTED_IN[m.name] & set(columns)]


def _filled(per_entity: DataFrame, measures: list[Measure]) -> DataFrame:
    """Measures that were left out, as NULL."""
    return per_entity.withColumns({m.name: F.lit(None).cast("long") for m in measures if m.name not in per_entity.columns})


def finish_customer_report(measures: DataFrame, as_of: Column, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Derive the fifteen report columns from per-customer measures.

    ``measures`` has the group keys plus total_orders, total_sales,
    total_quantity, total_products, first_order_date and last_order_date.
    Shared by the batch, merge and streaming builds of the report.
    """
    life_span = months_between_boundaries("first_order_date", "last_order_date")
    sales, orders = F.col("total_sales"), F.col("total_orders")
    return (
        measures.withColumn("life_span", life_span)
        .select(
            "customer_key",
            "customer_number",
            "customer_name",
            "age",
            rules.age.band("age").alias("age_group"),
            rules.customer.segment("life_span", "total_sales").alias("customer_segment"),
            "last_order_date",
            months_between_boundaries("last_order_date", as_of).alias("recency"),
            "total_orders",
            "total_sales",
            "total_quantity",
            "total_products",
            "life_span",
            F.when(sales == 0, F.lit(0).cast("long"))
            .when(orders == 0, F.lit(None).cast("long"))
            .otherwise(div_trunc(sales, orders))
            .alias("avg_order_value"),
            F.when(F.col("life_span") == 0, sales)
            .otherwise(div_trunc(sales, F.col("life_span")))
            .alias("avg_monthly_spend"),
        )
    )


def customer_report(
    fact: DataFrame,
    customers: DataFrame,
    as_of: dt.date | str | None = None,
    rules: Rules = DEFAULT_RULES,
    columns: list[str] | None = None,
) -> DataFrame:
    """Fifteen-column customer profile as of ``as_of`` (today if ``None``).

    One row per (dimension customer_key, customer_number, customer_name, age).
    Age, recency and life span count calendar boundaries; the averages use
    truncating integer division. With ``columns``, only these are computed.
    """
    measures, as_of_col = _needed(customer_measures(), columns), as_of_column(as_of)
    per_key = measures_per_entity(_dated(fact), "customer_key", customers, measures, many_keys=True)
    return finish_customer_report(_per_customer(per_key, customers, as_of_col, measures), as_of_col, rules).select(columns or "*")


def customer_report_from_measures(fine: DataFrame, customers: DataFrame, as_of: dt.date | str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The customer report of lines that were summed up before (``customer_line_measures``)."""
    measures, as_of_col = customer_measures(), as_of_column(as_of)
    per_key = entity_measures(fine, "customer_key", customers, measures)
    return finish_customer_report(_per_customer(per_key, customers, as_of_col, measures), as_of_col, rules)


PRODUCT_KEYS = ["product_key", "product_name", "category", "subcategory", "cost"]


def product_measures() -> list[Measure]:
    """What a product's lines are summed up to."""
    unit_price = safe_ratio("sales_amount", "quantity")
    return [
        Measure("total_orders", "distinct", F.col("order_number")),
        Measure("total_sales", "sum", F.col("sales_amount")),
        Measure("total_quantity", "sum", F.col("quantity")),
        Measure("total_customers", "distinct", F.col("customer_key")),
        Measure("unit_price_sum", "sum", unit_price, result_type=None),
        Measure("unit_price_count", "count", unit_price),
        Measure("first_sale_date", "min", F.col("order_date")),
        Measure("last_sale_date", "max", F.col("order_date")),
    ]


def product_line_measures(fact: DataFrame) -> DataFrame:
    """The line measures that a product report is made of."""
    return line_measures(_dated(fact), "product_key", product_measures())


def finish_product_report(measures: DataFrame, as_of: Column, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Derive the sixteen report columns from per-product measures.

    ``measures`` has the group keys plus total_orders, total_sales,
    total_quantity, total_customers, unit_price_sum, unit_price_count,
    first_sale_date and last_sale_date.
    """
    sales, orders = F.col("total_sales"), F.col("total_orders")
    mean_price = F.col("unit_price_sum") / F.nullif(F.col("unit_price_count").cast("double"), F.lit(0.0))
    return measures.withColumn(
        "lifespan", months_between_boundaries("first_sale_date", "last_sale_date")
    ).select(
        *PRODUCT_KEYS,
        "last_sale_date",
        months_between_boundaries("last_sale_date", as_of).alias("recency_in_months"),
        rules.product.segment("total_sales").alias("product_segment"),
        "lifespan",
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_customers",
        round_half_away(mean_price, 1).alias("avg_selling_price"),
        F.when(orders == 0, F.lit(0).cast("long")).otherwise(div_trunc(sales, orders)).alias("avg_order_revenue"),
        F.when(F.col("lifespan") == 0, sales)
        .otherwise(div_trunc(sales, F.col("lifespan")))
        .alias("avg_monthly_revenue"),
    )


def product_report(
    fact: DataFrame,
    products: DataFrame,
    as_of: dt.date | str | None = None,
    rules: Rules = DEFAULT_RULES,
    columns: list[str] | None = None,
) -> DataFrame:
    """Sixteen-column product profile as of ``as_of`` (today if ``None``).

    One row per (dimension product_key, product_name, category, subcategory,
    cost). ``avg_selling_price`` is the plain mean of each line's
    amount / quantity over lines with a non-zero quantity, to one decimal.
    With ``columns``, only these are computed.
    """
    measures = _needed(product_measures(), columns)
    per_key = measures_per_entity(_dated(fact), "product_key", products, measures)
    return finish_product_report(_per_product(per_key, products, measures), as_of_column(as_of), rules).select(columns or "*")


def product_report_from_measures(fine: DataFrame, products: DataFrame, as_of: dt.date | str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The product report of lines that were summed up before (``product_line_measures``)."""
    measures = product_measures()
    per_key = entity_measures(fine, "product_key", products, measures)
    return finish_product_report(_per_product(per_key, products, measures), as_of_column(as_of), rules)


def _per_product(per_key: DataFrame, products: DataFrame, measures: list[Measure]) -> DataFrame:
    """Per product key and attributes: orders, sales, customers, prices, first and last sale."""
    attributes = [F.col(c) for c in PRODUCT_KEYS[1:]]
    orphan_attributes = [F.lit(None).cast(products.schema[c].dataType).alias(c) for c in PRODUCT_KEYS[1:]]
    return _filled(per_dimension_group(per_key, "product_key", products, attributes, orphan_attributes, measures), product_measures())
