"""Randomised tables: jobs agree with their SQL statements on generated edge-heavy data.

The rows are generated for the test: keys from a small range (so keys repeat in
the dimensions, and lines point to missing keys), NULLs in every column,
duplicate lines, zero quantities and negative amounts.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmetrics.plans import analysis_jobs as A
from starmetrics.plans import dashboard_jobs as D
from starmetrics.plans import quality_jobs as Q
from tests.oracle import assert_matches_sql

KEYS = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
DATES = st.one_of(st.none(), st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2024, 12, 31)))
NAMES = st.one_of(st.none(), st.sampled_from(["Ana", " Bo", "Cy ", "ANA", "Éa"]))

fact_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["SO1", "SO2", "SO3", "SO4"])),
        KEYS,
        KEYS,
        DATES,
        st.one_of(st.none(), st.integers(min_value=-50, max_value=9000)),
        st.one_of(st.none(), st.integers(min_value=0, max_value=300)),
        st.one_of(st.none(), st.integers(min_value=0, max_value=3000)),
    ),
    min_size=0,
    max_size=25,
)
customer_rows = st.lists(st.tuples(KEYS, NAMES, NAMES, st.one_of(st.none(), st.dates(dt.date(1940, 1, 1), dt.date(2010, 1, 1)))), max_size=8)
product_rows = st.lists(
    st.tuples(KEYS, NAMES, st.one_of(st.none(), st.sampled_from(["Gear", "Parts", "gear"])), st.one_of(st.none(), st.integers(0, 1500))),
    max_size=8,
)

FACT = pa.schema(
    [
        ("order_number", pa.string()),
        ("product_key", pa.int64()),
        ("customer_key", pa.int64()),
        ("order_date", pa.date32()),
        ("shipping_date", pa.date32()),
        ("due_date", pa.date32()),
        ("sales_amount", pa.int32()),
        ("quantity", pa.int16()),
        ("price", pa.int32()),
    ]
)
CUSTOMERS = pa.schema(
    [
        ("customer_key", pa.int64()),
        ("customer_id", pa.int64()),
        ("customer_number", pa.string()),
        ("first_name", pa.string()),
        ("last_name", pa.string()),
        ("country", pa.string()),
        ("marital_status", pa.string()),
        ("gender", pa.string()),
        ("birthdate", pa.date32()),
        ("create_date", pa.date32()),
    ]
)
PRODUCTS = pa.schema(
    [
        ("product_key", pa.int64()),
        ("product_id", pa.int64()),
        ("product_number", pa.string()),
        ("product_name", pa.string()),
        ("category_id", pa.string()),
        ("category", pa.string()),
        ("subcategory", pa.string()),
        ("maintenance", pa.string()),
        ("cost", pa.int32()),
        ("product_line", pa.string()),
        ("start_date", pa.date32()),
    ]
)


def _write(folder, fact, customers, products):
    f = [(o, p, c, d, None, None, a, q, pr) for o, p, c, d, a, q, pr in fact]
    f = f + f[:3]
    cu = [(k, k, None if k is None else f"CU{k}", fn, ln, "n/a", None, None, b, None) for k, fn, ln, b in customers]
    pr = [(k, k, None, n, None, cat, None if cat is None else f"{cat}-sub", None, cost, None, None) for k, n, cat, cost in products]
    for name, rows, schema in (("fact_sales", f, FACT), ("dim_customers", cu, CUSTOMERS), ("dim_products", pr, PRODUCTS)):
        cols = list(zip(*rows)) if rows else [[] for _ in schema]
        table = pa.table({fld.name: pa.array(list(col), type=fld.type) for fld, col in zip(schema, cols)}, schema=schema)
        pq.write_table(table, f"{folder}/{name}.parquet")


JOBS = [
    (A.customer_report_job, A.CUSTOMER_REPORT_SQL),
    (A.product_report_job, A.PRODUCT_REPORT_SQL),
    (A.category_share_job, A.CATEGORY_SHARE_SQL),
    (A.customer_segment_counts_job, A.CUSTOMER_SEGMENT_COUNTS_SQL),
    (A.cumulative_sales_and_price_job, A.CUMULATIVE_SALES_AND_PRICE_SQL),
    (A.product_yearly_performance_job, A.PRODUCT_YEARLY_PERFORMANCE_SQL),
    (A.segment_history_monthly_job, A.SEGMENT_HISTORY_MONTHLY_SQL),
    (D.subcategory_share_job, D.SUBCATEGORY_SHARE_SQL),
    (Q.sales_quality_profile_job, Q.SALES_QUALITY_PROFILE_SQL),
]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(fact=fact_rows, customers=customer_rows, products=product_rows)
def test_jobs_match_sql_on_random_tables(spark, fact, customers, products):
    folder = tempfile.mkdtemp(prefix="starmetrics-random-")
    _write(folder, fact, customers, products)
    for job, sql in JOBS:
        assert_matches_sql(job(spark, folder), sql, folder)
