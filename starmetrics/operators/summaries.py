"""Small stored summaries of each day that answer questions about any span of days.

A day's customers are kept as a sketch of fixed size. Sketches can be merged,
and merging one twice changes nothing, so two overlapping stretches of days
cover a span of any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketches have 2^14 registers: a standard error below one percent, in 16 kB at most.
SKETCH_SIZE = 14


def write_daily_customers(fact: DataFrame, path: str) -> DataFrame:
    """Write one row per order date with a sketch of its customers to ``path`` and read the table back."""
    daily = fact.where("order_date is not null").groupBy("order_date").agg(F.hll_sketch_agg("customer_key", SKETCH_SIZE).alias("customers"))
    daily.write.mode("overwrite").parquet(path)
    return fact.sparkSession.read.parquet(path)


def _merged(a: str, b: str):
    return F.when(F.col(a).isNull(), F.col(b)).when(F.col(b).isNull(), F.col(a)).otherwise(F.hll_union(a, b))


def active_customers(daily: DataFrame, spans: list[int]) -> DataFrame:
    """Estimated distinct customers of the ``span_days`` days that end with each ``last_day`` of the table.

    Stretches of 1, 2, 4, ... days are merged from two of half the length, each
    for every calendar day. A span is covered by the two longest that fit in,
    one at its start and one at its end.
    """
    span = daily.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    ending = days.join(daily.select(F.col("order_date").alias("day"), "customers"), "day", "left").checkpoint()
    last_days, length, parts = daily.select(F.col("order_date").alias("day")), 1, []
    while True:
        for n in (n for n in spans if length <= n < 2 * length):
            start = ending.select(F.date_add("day", n - length).alias("day"), F.col("customers").alias("earlier"))
            both = last_days.join(ending, "day").join(start, "day", "left").withColumn("all", _merged("customers", "earlier"))
            n_customers = F.coalesce(F.hll_sketch_estimate("all"), F.lit(0)).cast("double")
            parts.append(both.select(F.col("day").alias("last_day"), F.lit(n).alias("span_days"), n_customers.alias("approx_customers")))
        if 2 * length > max(spans):
            break
        before = ending.select(F.date_add("day", length).alias("day"), F.col("customers").alias("earlier"))
        ending = ending.join(before, "day", "left").select("day", _merged("customers", "earlier").alias("customers")).checkpoint()
        length *= 2
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found
