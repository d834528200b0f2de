"""The analyses across both dimensions equal independent SQL, on regular tables and on the odd copy."""

from __future__ import annotations

import pytest

from starmetrics.plans import insight_jobs as I
from tests.oracle import assert_matches_sql

CASES = [
    (I.sales_cube_job, I.SALES_CUBE_SQL),
    (I.gross_margin_by_category_job, I.GROSS_MARGIN_BY_CATEGORY_SQL),
    (I.customer_signup_conversion_job, I.CUSTOMER_SIGNUP_CONVERSION_SQL),
    (I.products_bought_together_job, I.PRODUCTS_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, which):
    data_dir = f"{data_root}/{which}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir, tol=1e-9)
