"""Hand-built rows that pin down the report semantics at their edges.

The rows are made up for the test: month-end dates, a NULL name part, a NULL
birthdate, a quantity above 127, a zero quantity, an undated line, orphan keys
with negative amounts, and an exact spend of 5000.
"""

from __future__ import annotations

import datetime as dt

import pytest

from starmetrics.functions.rules import Rules
from starmetrics.operators import comparison, explore, reports, segments, trends
from starmetrics.sources.tables import DIM_CUSTOMERS_SCHEMA, DIM_PRODUCTS_SCHEMA, FACT_SALES_SCHEMA

AS_OF = dt.date(2024, 3, 15)
D = dt.date


def _customers(spark):
    rows = [
        (1, None, None, "Ada", "Lane", None, None, None, D(2004, 12, 31), None),
        (2, None, None, "Bo", None, None, None, None, D(1975, 6, 1), None),
        (3, None, None, "Cy", "Moss", None, None, None, None, None),
        (4, None, None, "Di", "Park", None, None, None, D(2005, 1, 1), None),
        (5, None, None, "Ed", "Roe", None, None, None, D(1990, 5, 5), None),
    ]
    return spark.createDataFrame(rows, DIM_CUSTOMERS_SCHEMA)


def _products(spark):
    rows = [
        (10, None, None, "Alpha", None, "Gear", "Large", None, 1000, None, None),
        (20, None, None, "Beta", None, "Gear", "Small", None, 500, None, None),
        (30, None, None, "Gamma", None, None, None, None, 100, None, None),
        (40, None, None, "Delta", None, "Wear", "Hats", None, None, None, None),
        (50, None, None, "Omega", None, "Wear", "Hats", None, 99, None, None),
    ]
    return spark.createDataFrame(rows, DIM_PRODUCTS_SCHEMA)


def _fact(spark):
    rows = [
        ("O1", 10, 1, D(2022, 1, 31), None, None, 50000, 2, 25000),
        ("O2", 10, 1, D(2023, 1, 1), None, None, 1, 1, 1),
        ("O3", 20, 2, D(2022, 3, 10), None, None, 2000, 200, 10),
        ("O4", 20, 2, D(2023, 3, 10), None, None, 2995, 1, 2995),
        ("O4", 30, 2, D(2023, 3, 10), None, None, 5, 0, 5),
        ("O5", 20, 3, D(2024, 2, 1), None, None, 2900, 1, 2900),
        ("O6", 20, 3, None, None, None, 700, 1, 700),
        ("O7", 50, 4, D(2023, 7, 4), None, None, 10000, 4, 2500),
        ("O8", 99, 98, D(2022, 5, 1), None, None, -10, 1, -10),
        ("O9", 99, 97, D(2022, 7, 1), None, None, 3, 1, 3),
    ]
    return spark.createDataFrame(rows, FACT_SALES_SCHEMA)


@pytest.fixture(scope="module")
def star(spark):
    return _fact(spark), _customers(spark), _products(spark)


def _by_key(rows, key):
    return {r[key]: r.asDict() for r in rows}


def test_customer_report_edges(star):
    fact, customers, _ = star
    got = _by_key(reports.customer_report(fact, customers, AS_OF).collect(), "customer_key")
    expected = {
        1: ("Ada Lane", 20, "Under 20-29", "VIP", D(2023, 1, 1), 14, 2, 50001, 3, 1, 12, 25000, 4166),
        2: ("Bo ", 49, "Under 40-49", "REGULAR", D(2023, 3, 10), 12, 2, 5000, 201, 2, 12, 2500, 416),
        3: ("Cy Moss", None, "50 and Above", "NEW", D(2024, 2, 1), 1, 1, 2900, 1, 1, 0, 2900, 2900),
        4: ("Di Park", 19, "Under 20", "NEW", D(2023, 7, 4), 8, 1, 10000, 4, 1, 0, 10000, 10000),
        None: (" ", None, "50 and Above", "NEW", D(2022, 7, 1), 20, 2, -7, 2, 1, 2, -3, -3),
    }
    cols = [
        "customer_name", "age", "age_group", "customer_segment", "last_order_date", "recency", "total_orders",
        "total_sales", "total_quantity", "total_products", "life_span", "avg_order_value", "avg_monthly_spend",
    ]
    assert set(got) == set(expected)
    for key, values in expected.items():
        assert tuple(got[key][c] for c in cols) == values, key


def test_product_report_edges(star):
    fact, _, products = star
    got = _by_key(reports.product_report(fact, products, AS_OF).collect(), "product_key")
    expected = {
        10: (D(2023, 1, 1), 14, "High-Performer", 12, 2, 50001, 3, 1, 12500.5, 25000, 4166),
        20: (D(2024, 2, 1), 1, "Low-Performer", 23, 3, 7895, 202, 2, 1968.3, 2631, 343),
        30: (D(2023, 3, 10), 12, "Low-Performer", 0, 1, 5, 0, 1, None, 5, 5),
        50: (D(2023, 7, 4), 8, "Mid-Range", 0, 1, 10000, 4, 1, 2500.0, 10000, 10000),
        None: (D(2022, 7, 1), 20, "Low-Performer", 2, 2, -7, 2, 2, -3.5, -3, -3),
    }
    cols = [
        "last_sale_date", "recency_in_months", "product_segment", "lifespan", "total_orders", "total_sales",
        "total_quantity", "total_customers", "avg_selling_price", "avg_order_revenue", "avg_monthly_revenue",
    ]
    assert set(got) == set(expected)
    for key, values in expected.items():
        assert tuple(got[key][c] for c in cols) == values, key


def test_trends_and_shares(star):
    fact, customers, products = star
    assert [tuple(r) for r in trends.sales_by_year(fact).collect()] == [
        (2022, 51993, 4, 204),
        (2023, 13001, 3, 6),
        (2024, 2900, 1, 1),
    ]
    cum = trends.cumulative_sales_and_price(fact).collect()
    assert [r["running_total_sales"] for r in cum] == [51993, 64994, 67894]
    assert [r["moving_avg_price"] for r in cum] == [6250, 3812, 3508]
    share = {r["category"]: (r["total_sales"], r["overall_sales"], r["percentage_of_total"])
             for r in comparison.category_share(fact, products).collect()}
    assert share["Gear"] == (58596, 68594, 85.42)
    assert share["Wear"] == (10000, 68594, 14.58)
    assert share[None][0] == -2 and share[None][2] == 0.0
    counts = {r[0]: r[1] for r in segments.customer_segment_counts(fact, customers).collect()}
    assert counts == {"NEW": 2, "REGULAR": 1, "VIP": 1}


@pytest.mark.parametrize("basis,label", [("average", "Increase"), ("previous", "Decrease")])
def test_yearly_performance_trend_basis(star, basis, label):
    fact, _, products = star
    rows = comparison.product_yearly_performance(fact, products, trend_basis=basis).collect()
    beta = next(r for r in rows if r["product_name"] == "Beta" and r["order_year"] == 2024)
    assert (beta["avg_sales"], beta["diff_avg"], beta["diff_py"], beta["py_change"]) == (2631, 269, -95, label)


def test_dashboard_aggregates(star):
    fact, customers, products = star
    cr = reports.customer_report(fact, customers, AS_OF)
    pr = reports.product_report(fact, products, AS_OF)
    dist = {r[0]: r[1] for r in explore.customer_segment_distribution(cr).collect()}
    assert dist == {"NEW": 3, "REGULAR": 1, "VIP": 1}
    assert [tuple(r) for r in explore.report_sales_by_category(pr).collect()] == [("Gear", 57896), ("Wear", 10000)]
    share = [(r["subcategory"], r["pct"]) for r in explore.subcategory_share(pr).collect()]
    assert share == [("Large", 73.6), ("Hats", 14.7), ("Small", 11.6)]
    assert explore.filter_customers(cr).count() == cr.count()
    kpis = explore.customer_kpis(cr, ["VIP"], []).first()
    assert (kpis["total_customers"], kpis["vip_customers"], kpis["all_customers"]) == (1, 1, 5)
    none = explore.product_kpis(pr, ["No such category"]).first()
    assert (none["total_products"], none["total_revenue"], none["all_products"]) == (0, 0, 5)


def test_custom_rules_change_segments(star):
    fact, customers, _ = star
    strict = Rules(customer=Rules().customer.__class__(min_months=12, vip_spend=100000))
    seg = {r["customer_key"]: r["customer_segment"]
           for r in reports.customer_report(fact, customers, AS_OF, strict).collect()}
    assert seg[1] == "REGULAR"


def test_order_value_without_order_numbers_is_null(spark, star):
    _, customers, _ = star
    fact = spark.createDataFrame(
        [(None, 10, 1, D(2023, 1, 1), None, None, 500, 1, 500)], FACT_SALES_SCHEMA
    )
    row = reports.customer_report(fact, customers, AS_OF).first()
    assert row["total_orders"] == 0 and row["avg_order_value"] is None


def test_empty_fact_gives_empty_reports(spark, star):
    _, customers, products = star
    empty = spark.createDataFrame([], FACT_SALES_SCHEMA)
    assert reports.customer_report(empty, customers, AS_OF).count() == 0
    assert reports.product_report(empty, products, AS_OF).count() == 0
    shares = comparison.category_share(empty, products).collect()
    assert shares == []


def test_duplicate_dimension_key_multiplies_lines(spark, star):
    fact, customers, _ = star
    doubled = customers.unionByName(customers.where("customer_key = 4"))
    row = next(r for r in reports.customer_report(fact, doubled, AS_OF).collect() if r["customer_key"] == 4)
    assert row["total_sales"] == 20000 and row["total_orders"] == 1


def test_repartitioning_changes_nothing(star):
    fact, customers, _ = star
    a = sorted(map(tuple, reports.customer_report(fact, customers, AS_OF).collect()), key=str)
    b = sorted(map(tuple, reports.customer_report(fact.repartition(7), customers, AS_OF).collect()), key=str)
    assert a == b
