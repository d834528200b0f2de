"""Repurchase scores and recommendations: quality on held-out orders, and no look into the future."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from starmetrics.operators import repurchase
from starmetrics.sources.tables import FACT_SALES_SCHEMA, read_star

CUT_OFF, END, LEARN_FROM = dt.date(2024, 7, 1), dt.date(2025, 1, 1), dt.date(2024, 1, 1)


def test_later_lines_change_no_score(spark, sf001):
    fact = read_star(spark, sf001).fact
    scores = lambda lines: {r.customer_key: r.score for r in repurchase.repurchase_prediction(lines, CUT_OFF, END, LEARN_FROM).collect()}
    assert scores(fact) == scores(fact.where("order_date < '2024-07-01'"))


def test_without_earlier_customers_all_score_alike(spark, sf0001):
    fact = read_star(spark, sf0001).fact.where("order_date >= '2024-03-01'")
    assert {r.score for r in repurchase.repurchase_prediction(fact, CUT_OFF, END, LEARN_FROM).collect()} == {0.5}
    assert repurchase.repurchase_prediction(spark.createDataFrame([], FACT_SALES_SCHEMA), CUT_OFF, END, LEARN_FROM).count() == 0


def hit_rate(offered, held_out):
    return held_out.join(offered, ["customer_key", "product_key"], "left_semi").count() / held_out.count()
