"""Buying spells: gaps, bridges, and equal results however the lines arrive."""

from __future__ import annotations

import datetime as dt

import pytest

from starmetrics.sources.tables import FACT_SALES_SCHEMA, read_star
from starmetrics.streaming import spells

DAY = dt.date(2024, 1, 1)


def line(customer, day, order, sales):
    return (order, 1, customer, None if day is None else DAY + dt.timedelta(day), None, None, sales, 1, 1)


def test_a_late_line_joins_two_spells(spark, scratch):
    first = [line(1, 0, "a", 5), line(1, 0, "a", 5), line(1, 180, "b", 7), line(2, 0, "c", None), line(2, 91, None, 3), line(None, 1, "d", 9), line(1, None, "e", 9)]
    run = lambda rows: spark.createDataFrame(rows, FACT_SALES_SCHEMA).write.mode("append").parquet(f"{scratch}/source")
    found = lambda: sorted((r.customer_key, (r.first_order_date - DAY).days, (r.last_order_date - DAY).days, r.total_orders, r.total_sales) for r in spells.run_streaming_buying_spells(spark, f"{scratch}/source", f"{scratch}/state").collect())
    run(first)
    assert found() == [(1, 0, 0, 1, 10), (1, 180, 180, 1, 7), (2, 0, 0, 1, 0), (2, 91, 91, 0, 3)]
    run([line(1, 90, "a", 1)])
    assert found() == [(1, 0, 180, 2, 18), (2, 0, 0, 1, 0), (2, 91, 91, 0, 3)]
    assert found() == [(1, 0, 180, 2, 18), (2, 0, 0, 1, 0), (2, 91, 91, 0, 3)]


def test_a_stopped_run_loses_and_repeats_nothing(spark, odd_dir, scratch):
    fact = read_star(spark, odd_dir).fact
    want = spells.buying_spells(spells.purchases(fact))
    fact.repartition(6).write.parquet(f"{scratch}/source")
    whole, calls = spells.purchases, []

    def failing(batch):
        calls.append(1)
        return whole(batch) if len(calls) != 3 else 1 / 0

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(spells, "purchases", failing)
        with pytest.raises(Exception, match="division"):
            spells.run_streaming_buying_spells(spark, f"{scratch}/source", f"{scratch}/state", max_files_per_trigger=1)
    found = spells.run_streaming_buying_spells(spark, f"{scratch}/source", f"{scratch}/state", max_files_per_trigger=2)
    assert found.count() == want.count() > 0 and found.exceptAll(want).count() == 0
