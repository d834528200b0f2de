"""Write repaired copies of both dimensions, so that joined sales neither multiply nor lose their customer or product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.operators.repair import missing_keys, one_row_per_key
from starmetrics.session import new_work_folder
from starmetrics.sources.tables import DIM_CUSTOMERS, DIM_PRODUCTS, read_star


def repair_dimension(fact: DataFrame, dimension: DataFrame, key: str, folder: str, latest_by: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the repaired dimension and its quarantine under ``folder`` and read both back.

    ``folder``/table holds one row for every key of the dimension or of
    ``fact``; ``folder``/quarantine the dropped rows, equal ones as one row with
    their number of ``copies``. A run that was stopped can be repeated.
    """
    spark = dimension.sparkSession
    kept, dropped = one_row_per_key(dimension, key, latest_by)
    kept.unionByName(missing_keys(dimension, key, fact)).write.mode("overwrite").parquet(f"{folder}/table")
    dropped.write.mode("overwrite").parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/table"), spark.read.parquet(f"{folder}/quarantine")


def repair_summary(fact: DataFrame, table_name: str, key: str, before: DataFrame, after: DataFrame, dropped: DataFrame) -> DataFrame:
    """One row: rows before, dropped, added and after, and the sales that join the repaired dimension."""
    spark = fact.sparkSession
    n = lambda df: df.agg(F.count("*")).scalar()
    rows_before, rows_after, rows_dropped = n(before), n(after), dropped.agg(F.coalesce(F.sum("copies"), F.lit(0))).scalar()
    sales = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("sales_amount").alias("sales"))
    return spark.range(1).select(
        F.lit(table_name).alias("table_name"),
        rows_before.alias("rows_before"),
        rows_dropped.alias("rows_dropped"),
        (rows_after - rows_before + rows_dropped).alias("rows_added"),
        rows_after.alias("rows_after"),
        sales.join(after.select(key), key).agg(F.sum("sales")).scalar().alias("joined_sales"),
    )


def repair_dimensions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both dimensions with exactly one row per key, dropped rows in a quarantine; one summary row each."""
    s, folder = read_star(spark, data_dir), new_work_folder(spark, "repaired")
    parts = []
    for name, key, dimension, latest_by in ((DIM_CUSTOMERS, "customer_key", s.customers, None), (DIM_PRODUCTS, "product_key", s.products, "start_date")):
        repaired, dropped = repair_dimension(s.fact, dimension, key, f"{folder}/{name}", latest_by)
        parts.append(repair_summary(s.fact, name, key, dimension, repaired, dropped))
    return parts[0].union(parts[1])


def _repair_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, n AS rows_before, n - keys AS rows_dropped, missing AS rows_added, keys + missing AS rows_after,
       (SELECT CAST(sum(sales_amount) AS BIGINT) FROM fact_sales WHERE {key} IS NOT NULL) AS joined_sales
FROM (SELECT count(*) AS n, count(DISTINCT {key}) AS keys FROM {table}),
     (SELECT count(DISTINCT {key}) AS missing FROM fact_sales WHERE {key} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL))
"""


REPAIR_DIMENSIONS_SQL = _repair_sql(DIM_CUSTOMERS, "customer_key") + "UNION ALL" + _repair_sql(DIM_PRODUCTS, "product_key")
