"""Loading the gold tables from landing CSV: parse, validate, quarantine, full and incremental loads."""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from starmetrics.session import new_work_folder
from starmetrics.sources import csv_landing, warehouse
from starmetrics.sources.tables import (
    CSV_LANDING,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    FACT_SALES_SCHEMA,
    TABLE_SCHEMAS,
    read_table,
)

LOAD_ORDER = [DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES]


def load_gold_tables(spark: SparkSession, landing: DataFrame, database: str = "gold", location: str | None = None) -> DataFrame:
    """Full load of the three gold tables from landing CSV lines.

    Creates the namespace and tables if absent, replaces each table's content
    with its good lines and the quarantine table's content with every rejected
    line. Returns one row per table with the loaded and rejected line counts,
    read back from the tables.
    """
    warehouse.create_warehouse(spark, database, location)
    # Each table's lines are parsed once and feed both its refresh and the
    # quarantine; the parsed rows are kept (memory, then disk) only for the load.
    parsed = {t: csv_landing.parse_landing(landing, t).persist(StorageLevel.MEMORY_AND_DISK) for t in LOAD_ORDER}
    try:
        rejects = None
        for table in LOAD_ORDER:
            good = parsed[table].where(F.col("reason").isNull()).select([f.name for f in TABLE_SCHEMAS[table].fields])
            warehouse.refresh_table(good, f"{database}.{table}")
            bad = (
                parsed[table]
                .where(F.col("reason").isNotNull())
                .select(*csv_landing.REJECT_COLUMNS)
                .withColumn("table_name", F.lit(table))
            )
            rejects = bad if rejects is None else rejects.unionByName(bad)
        warehouse.refresh_table(rejects, f"{database}.{warehouse.QUARANTINE_TABLE}")
    finally:
        for df in parsed.values():
            df.unpersist()
    quarantine = spark.table(f"{database}.{warehouse.QUARANTINE_TABLE}")
    out = None
    for table in LOAD_ORDER:
        loaded = spark.table(f"{database}.{table}").agg(F.count(F.lit(1))).scalar()
        rejected = quarantine.where(F.col("table_name") == table).agg(F.count(F.lit(1))).scalar()
        row = spark.range(1).select(
            F.lit(table).alias("table_name"), loaded.alias("rows_loaded"), rejected.alias("rows_rejected")
        )
        out = row if out is None else out.unionByName(row)
    return out


def _file_id(file_name: str) -> str:
    return hashlib.sha256(file_name.encode("utf-8")).hexdigest()[:32]


def incremental_fact_load(
    spark: SparkSession,
    landing: DataFrame,
    table_path: str,
) -> DataFrame:
    """Append landing sales files to a fact table one file at a time, each exactly once.

    Files are taken in ``file_name`` order. Each file's good lines are written
    to their own folder ``load_file=<id>`` under ``table_path`` (overwritten if
    a previous attempt died mid-write), its rejected lines to the quarantine
    beside it, and only then is the file recorded in the ledger. A restart
    skips ledger files, so no file is lost or doubled. Returns the
    fact table.
    """
    data_path = f"{table_path}/data"
    quarantine_path = f"{table_path}/quarantine"
    ledger_path = f"{table_path}/ledger"
    suffix = csv_landing.FILE_SUFFIXES[FACT_SALES]
    sales_files = landing.where(F.col("file_name").endswith(suffix))
    names = sorted(r[0] for r in sales_files.select("file_name").distinct().collect())
    try:
        done = {r[0] for r in spark.read.parquet(ledger_path).select("file_name").collect()}
    except AnalysisException:
        done = set()
    for name in names:
        if name in done:
            continue
        fid = _file_id(name)
        parsed = csv_landing.parse_landing(sales_files.where(F.col("file_name") == name), FACT_SALES)
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good = parsed.where(F.col("reason").isNull()).select(*[f.name for f in FACT_SALES_SCHEMA.fields])
            good.write.mode("overwrite").parquet(f"{data_path}/load_file={fid}")
            bad = parsed.where(F.col("reason").isNotNull()).select(*csv_landing.REJECT_COLUMNS)
            bad.write.mode("overwrite").parquet(f"{quarantine_path}/load_file={fid}")
        finally:
            parsed.unpersist()
        spark.createDataFrame([(name, fid)], "file_name string, load_file string").write.mode("append").parquet(
            ledger_path
        )
    return read_incremental_fact(spark, table_path)


def read_incremental_fact(spark: SparkSession, table_path: str) -> DataFrame:
    """The fact rows of every file recorded in the ledger of an incremental load."""
    cols = [f.name for f in FACT_SALES_SCHEMA.fields]
    try:
        ledger = spark.read.parquet(f"{table_path}/ledger").select("load_file").distinct()
        with_file = T.StructType([*FACT_SALES_SCHEMA.fields, T.StructField("load_file", T.StringType())])
        data = spark.read.schema(with_file).parquet(f"{table_path}/data")
    except AnalysisException:
        return spark.createDataFrame([], FACT_SALES_SCHEMA)
    return data.join(ledger, "load_file", "left_semi").select(*cols)


# --- jobs -----------------------------------------------------------------------------------


def read_fact_sales_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good landing lines of the sales files as typed order lines; rejected lines go to a quarantine folder."""
    landing = read_table(spark, data_dir, CSV_LANDING)
    return csv_landing.read_landing_table(landing, FACT_SALES, new_work_folder(spark, "quarantine"))


def read_dim_customers_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good landing lines of the customer file as typed dimension rows; rejects go to a quarantine folder."""
    landing = read_table(spark, data_dir, CSV_LANDING)
    return csv_landing.read_landing_table(landing, DIM_CUSTOMERS, new_work_folder(spark, "quarantine"))


def read_dim_products_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good landing lines of the product file as typed dimension rows; rejects go to a quarantine folder."""
    landing = read_table(spark, data_dir, CSV_LANDING)
    return csv_landing.read_landing_table(landing, DIM_PRODUCTS, new_work_folder(spark, "quarantine"))


def csv_reject_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected landing line with its file, line number and reason."""
    return csv_landing.landing_rejects(read_table(spark, data_dir, CSV_LANDING))


def load_gold_tables_from_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the gold tables and the quarantine from landing lines; loaded and rejected counts."""
    landing = read_table(spark, data_dir, CSV_LANDING)
    return load_gold_tables(spark, landing, "gold", new_work_folder(spark, "gold"))


def fact_sales_incremental_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing sales files appended one at a time, each exactly once; returns the fact table."""
    landing = read_table(spark, data_dir, CSV_LANDING)
    return incremental_fact_load(spark, landing, new_work_folder(spark, "fact-incremental"))


# --- SQL statements of what the landing readers return --------------------------------------


def _landing_sql(table: str, rejects: bool) -> str:
    schema = TABLE_SCHEMAS[table]
    suffix = csv_landing.FILE_SUFFIXES[table]
    n = len(schema.fields)
    values, bad = [], []
    for i, f in enumerate(schema.fields):
        raw = f"f[{i + 1}]"
        t = f"trim({raw})"
        kind = f.dataType.simpleString()
        if kind == "string":
            values.append(f"CASE WHEN {raw} = '' THEN NULL ELSE {raw} END AS {f.name}")
            continue
        if kind == "date":
            values.append(f"CASE WHEN {t} = '' THEN NULL ELSE TRY_CAST({t} AS DATE) END AS {f.name}")
            ok = f"({t} = '' OR (regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({t} AS DATE) IS NOT NULL))"
            bad.append(f"WHEN NOT {ok} THEN 'bad_date'")
        else:
            sql_type = {"bigint": "BIGINT", "int": "INTEGER", "smallint": "SMALLINT"}[kind]
            values.append(f"CASE WHEN {t} = '' THEN NULL ELSE TRY_CAST({t} AS {sql_type}) END AS {f.name}")
            ok = f"({t} = '' OR (regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS {sql_type}) IS NOT NULL))"
            bad.append(f"WHEN NOT {ok} THEN 'bad_number'")
    reason = f"CASE WHEN len(f) <> {n} THEN 'field_count' {' '.join(bad)} ELSE NULL END"
    base = f"""
WITH l AS (
  SELECT file_name, line_number, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS clean
  FROM csv_landing WHERE suffix(file_name, '{suffix}') AND line_number <> 1),
s AS (SELECT *, string_split(clean, ',') AS f FROM l WHERE clean <> ''),
r AS (SELECT *, {reason} AS reason FROM s)"""
    if rejects:
        return f"{base}\nSELECT file_name, line_number, line, reason FROM r WHERE reason IS NOT NULL"
    return f"{base}\nSELECT {', '.join(values)} FROM r WHERE reason IS NULL"


READ_FACT_SALES_CSV_SQL = _landing_sql(FACT_SALES, rejects=False)
READ_DIM_CUSTOMERS_CSV_SQL = _landing_sql(DIM_CUSTOMERS, rejects=False)
READ_DIM_PRODUCTS_CSV_SQL = _landing_sql(DIM_PRODUCTS, rejects=False)
CSV_REJECT_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_landing_sql(t, rejects=True)})" for t in (DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES)
)
LOAD_GOLD_TABLES_FROM_CSV_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM ({_landing_sql(t, rejects=False)})) AS rows_loaded, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM ({_landing_sql(t, rejects=True)})) AS rows_rejected"
    for t in LOAD_ORDER
)
FACT_SALES_INCREMENTAL_LOAD_SQL = READ_FACT_SALES_CSV_SQL
