"""Daily customer sketches against exact counts, and changed lines against a multiset difference."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmetrics.operators import quality, summaries
from starmetrics.plans import quality_jobs
from starmetrics.sources.tables import FACT_SALES_SCHEMA, read_star
from tests.oracle import duckdb_result

EXACT_SQL = """
WITH daily AS (SELECT DISTINCT order_date, customer_key FROM fact_sales WHERE order_date IS NOT NULL)
SELECT l.order_date AS last_day, s.span_days, count(DISTINCT d.customer_key) AS customers
FROM (SELECT DISTINCT order_date FROM daily) l CROSS JOIN (VALUES (7), (28), (91), (364)) s(span_days)
JOIN daily d ON d.order_date BETWEEN l.order_date - CAST(s.span_days - 1 AS INTEGER) AND l.order_date
GROUP BY ALL
"""


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_every_span_is_within_three_percent(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    exact = {(day, span): n for day, span, n in duckdb_result(EXACT_SQL, data_dir)[1]}
    found = {(r.last_day, r.span_days): r.approx_customers for r in quality_jobs.active_customers_any_span_job(spark, data_dir).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.03 * n for k, n in exact.items())


def test_spans_of_all_lengths(spark, scratch):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    rows = [(day(n), n % 7) for n in (0, 1, 2, 9, 10, 30)] + [(day(40), None)]
    fact = spark.createDataFrame(rows + rows, "order_date date, customer_key long")
    daily = summaries.write_daily_customers(fact, f"{scratch}/daily")
    for r in summaries.active_customers(daily, list(range(1, 45))).collect():
        want = {c for d, c in rows if r.last_day - dt.timedelta(r.span_days) < d <= r.last_day and c is not None}
        assert r.approx_customers == pytest.approx(len(want), abs=0.01), r
    assert summaries.active_customers(daily.limit(0), [7]).count() == 0


def test_changed_lines_are_the_multiset_difference(spark, odd_dir):
    new = read_star(spark, odd_dir).fact
    old = new.where("coalesce(quantity, 0) != 3").union(new.where("year(order_date) = 2020")).withColumn("price", F.when(F.col("price") != 20, F.col("price")))
    found = quality.changed_lines(old, new.repartition(7)).cache()
    for more, fewer, gain in ((new, old, F.col("new_copies") - F.col("old_copies")), (old, new, F.col("old_copies") - F.col("new_copies"))):
        rows = found.withColumn("gain", gain).where("gain > 0").withColumn("i", F.explode(F.sequence(F.lit(1).cast("long"), "gain"))).select(new.columns)
        want = more.exceptAll(fewer)
        assert want.count() == rows.count() > 0 and rows.exceptAll(want).count() == 0
    assert quality.changed_lines(new, new.repartition(5)).count() == 0
    assert quality.changed_lines(spark.createDataFrame([], FACT_SALES_SCHEMA), new).agg(F.sum("new_copies")).first()[0] == new.count()
