"""Declared schemas of the gold star schema and readers for its Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FACT_SALES = "fact_sales"
DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
CSV_LANDING = "csv_landing"
DASHBOARD_FILTERS = "dashboard_filters"
RESELLER_SALES = "reseller_sales"

FACT_SALES_SCHEMA = T.StructType(
    [
        T.StructField("order_number", T.StringType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("shipping_date", T.DateType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("sales_amount", T.IntegerType()),
        T.StructField("quantity", T.ShortType()),
        T.StructField("price", T.IntegerType()),
    ]
)

DIM_CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_key", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_number", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birthdate", T.DateType()),
        T.StructField("create_date", T.DateType()),
    ]
)

DIM_PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_key", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_number", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("maintenance", T.StringType()),
        T.StructField("cost", T.IntegerType()),
        T.StructField("product_line", T.StringType()),
        T.StructField("start_date", T.DateType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    DIM_CUSTOMERS: DIM_CUSTOMERS_SCHEMA,
    DIM_PRODUCTS: DIM_PRODUCTS_SCHEMA,
    FACT_SALES: FACT_SALES_SCHEMA,
}


@dataclass(frozen=True)
class Star:
    """The three tables of the star schema as lazy DataFrames."""

    fact: DataFrame
    customers: DataFrame
    products: DataFrame


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; star tables are cast to their declared types."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """The fact table and both dimensions stored under ``data_dir``."""
    return Star(
        fact=read_table(spark, data_dir, FACT_SALES),
        customers=read_table(spark, data_dir, DIM_CUSTOMERS),
        products=read_table(spark, data_dir, DIM_PRODUCTS),
    )
