"""The gold warehouse: namespace, typed tables, full refreshes, quarantine and report views.

Tables live in the session catalog as Parquet data-source tables. A full
refresh is ``INSERT OVERWRITE`` of the whole table, so a rerun after a stop
replaces the content instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmetrics.sources.tables import TABLE_SCHEMAS

QUARANTINE_TABLE = "csv_quarantine"
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_warehouse(spark: SparkSession, database: str = "gold", location: str | None = None, reset: bool = False) -> None:
    """Create the namespace and the three typed gold tables plus the quarantine table, if absent.

    ``reset`` drops the namespace and everything in it first.
    """
    if reset:
        spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
    for table, schema in {**TABLE_SCHEMAS, QUARANTINE_TABLE: QUARANTINE_SCHEMA}.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({_ddl(schema)}) USING parquet")


def refresh_table(df: DataFrame, table: str) -> None:
    """Replace the whole content of ``table`` with ``df`` (columns bind by position, as in the table)."""
    target = df.sparkSession.table(table)
    df.select(*target.columns).write.insertInto(table, overwrite=True)


def register_report_views(customer_report: DataFrame, product_report: DataFrame) -> None:
    """Publish both reports as the named temporary views ``customer_reports`` and ``product_reports``."""
    customer_report.createOrReplaceTempView("customer_reports")
    product_report.createOrReplaceTempView("product_reports")


def publish_report_tables(customer_report: DataFrame, product_report: DataFrame, database: str = "gold") -> None:
    """Materialise both reports as catalog tables ``<database>.customer_reports`` and ``<database>.product_reports``.

    Temporary views cannot carry a qualified name and vanish with the session;
    these tables persist in the catalog for other sessions and tools. Each
    write replaces the table's content.
    """
    spark = customer_report.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    customer_report.write.mode("overwrite").format("parquet").saveAsTable(f"`{database}`.`customer_reports`")
    product_report.write.mode("overwrite").format("parquet").saveAsTable(f"`{database}`.`product_reports`")
