"""Column helpers: calendar boundaries, truncating division, rounding and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmetrics.functions import (
    concat_null_empty,
    div_trunc,
    months_between_boundaries,
    percent_label,
    round_half_away,
    round_half_even,
    years_between_boundaries,
)
from starmetrics.functions.rules import DEFAULT_RULES


def _one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_calendar_boundaries(spark):
    assert _one(spark, months_between_boundaries(F.lit(dt.date(2024, 1, 31)), F.lit(dt.date(2024, 2, 1)))) == 1
    assert _one(spark, months_between_boundaries(F.lit(dt.date(2022, 1, 31)), F.lit(dt.date(2023, 1, 1)))) == 12
    assert _one(spark, years_between_boundaries(F.lit(dt.date(2000, 12, 31)), F.lit(dt.date(2020, 1, 1)))) == 20


def test_truncating_division(spark):
    assert _one(spark, div_trunc(F.lit(-7), F.lit(2))) == -3
    assert _one(spark, div_trunc(F.lit(7), F.lit(2))) == 3
    assert _one(spark, div_trunc(F.lit(7), F.lit(0))) is None


def test_rounding_and_labels(spark):
    assert _one(spark, round_half_away(F.lit(-2.5), 0)) == -3.0
    assert _one(spark, round_half_away(F.lit(1.005), 2)) == 1.0
    assert _one(spark, round_half_even(F.lit(0.25), 1)) == 0.2
    labels = [_one(spark, percent_label(F.lit(x))) for x in (50.0, 96.4, 0.0, -0.0, -5.25, 12.35)]
    assert labels == ["50%", "96.4%", "0%", "0%", "-5.25%", "12.35%"]
    assert _one(spark, percent_label(F.lit(None).cast("double"))) is None


def test_null_parts_concatenate_as_empty(spark):
    assert _one(spark, concat_null_empty(F.lit("Bo"), F.lit(" "), F.lit(None).cast("string"))) == "Bo "


def test_band_rules_first_match_and_nulls(spark):
    cost = [_one(spark, DEFAULT_RULES.cost.band(F.lit(c).cast("int"))) for c in (99, 100, 500, 501, 1000, 1001, None)]
    assert cost == ["Below 100", "100-500", "100-500", "500-1000", "500-1000", "Above 1000", "Above 1000"]
    ages = [_one(spark, DEFAULT_RULES.age.band(F.lit(a).cast("int"))) for a in (19, 20, 29, 30, 49, 50, None)]
    assert ages == ["Under 20", "Under 20-29", "Under 20-29", "Under 30-39", "Under 40-49", "50 and Above", "50 and Above"]
    seg = DEFAULT_RULES.customer.segment
    assert [_one(spark, seg(F.lit(s), F.lit(v))) for s, v in ((12, 5001), (12, 5000), (11, 99999))] == [
        "VIP",
        "REGULAR",
        "NEW",
    ]
    prod = [_one(spark, DEFAULT_RULES.product.segment(F.lit(v))) for v in (50001, 50000, 10000, 9999)]
    assert prod == ["High-Performer", "Mid-Range", "Mid-Range", "Low-Performer"]
