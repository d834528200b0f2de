"""Parse and validate raw CSV lines of the gold tables.

Landing files arrive as one row per physical line (``file_name``,
``line_number``, ``line``). Parsing is a per-row projection built from
built-in functions (split, trim, regex checks and ``try_cast``), so it runs
inside whole-stage code generation and scales with the number of lines.

Rules:

* one trailing carriage return is removed from each line;
* line 1 of each file is the header and is never loaded; a line that is then
  empty is skipped (neither loaded nor rejected);
* fields are split on every comma (no quoting) and a line needs exactly the
  table's number of fields, else it is rejected as ``field_count``;
* an empty field is NULL; text is kept byte for byte;
* number and date fields ignore spaces at both ends; a number is an optional
  sign and digits within its type's range (else ``bad_number``); a date is a
  real ``yyyy-MM-dd`` date (else ``bad_date``); the leftmost bad field names
  the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmetrics.sources.tables import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, TABLE_SCHEMAS

# Landing file name suffix of each gold table.
FILE_SUFFIXES = {
    DIM_CUSTOMERS: "gold.dim_customers.csv",
    DIM_PRODUCTS: "gold.dim_products.csv",
    FACT_SALES: "gold.fact_sales.csv",
}

REJECT_COLUMNS = ["file_name", "line_number", "line", "reason"]

# Whole-value patterns; \A and \z anchor at the absolute ends, so a stray
# carriage return or newline inside a field is never accepted.
_INTEGER_RE = r"\A[+-]?[0-9]+\z"
_DATE_RE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _strip_one_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _field(raw: Column, data_type: T.DataType) -> tuple[Column, Column, str | None]:
    """(typed value, is-valid flag, reason when invalid) of one raw field."""
    if isinstance(data_type, T.StringType):
        return F.when(raw == "", F.lit(None).cast("string")).otherwise(raw), F.lit(True), None
    text = F.trim(raw)
    empty = text == ""
    if isinstance(data_type, T.DateType):
        parsed = text.try_cast("date")
        ok = empty | (text.rlike(_DATE_RE) & parsed.isNotNull())
        return F.when(empty, F.lit(None).cast("date")).otherwise(parsed), ok, "bad_date"
    parsed = text.try_cast(data_type)
    ok = empty | (text.rlike(_INTEGER_RE) & parsed.isNotNull())
    return F.when(empty, F.lit(None).cast(data_type)).otherwise(parsed), ok, "bad_number"


def parse_landing(landing: DataFrame, table: str) -> DataFrame:
    """Every data line of ``table``'s landing files with typed fields and a ``reason`` (NULL if good).

    Columns: file_name, line_number, line, the table's columns, reason.
    """
    schema = TABLE_SCHEMAS[table]
    suffix = FILE_SUFFIXES[table]
    lines = (
        landing.where(F.col("file_name").endswith(suffix) & (F.col("line_number") != 1))
        .withColumn("_clean", _strip_one_cr(F.col("line")))
        .where(F.col("_clean") != "")
        # Split each line once. Exploding the one-element array makes the split a
        # generator output, so the filters on field checks below cannot be pushed
        # under it and re-split the line for every field they test.
        .select("file_name", "line_number", "line", F.explode(F.array(F.split(F.col("_clean"), ",", -1))).alias("_fields"))
    )
    n = len(schema.fields)
    values, reasons = [], []
    for i, f in enumerate(schema.fields):
        value, ok, reason = _field(F.get(F.col("_fields"), i), f.dataType)
        values.append(F.when(F.size("_fields") == n, value).alias(f.name))
        if reason is not None:
            reasons.append(F.when(~ok, F.lit(reason)))
    count_ok = F.size("_fields") == n
    reason = F.when(~count_ok, F.lit("field_count")).otherwise(F.coalesce(*reasons) if reasons else F.lit(None))
    return lines.select("file_name", "line_number", "line", *values, reason.cast("string").alias("reason"))


def read_landing_table(landing: DataFrame, table: str, quarantine_path: str | None = None) -> DataFrame:
    """The good lines of ``table``'s landing files as typed rows of the table's declared schema.

    With ``quarantine_path``, the rejected lines (file, line number, line and
    reason) are first written there as Parquet, replacing what was there.
    """
    schema = TABLE_SCHEMAS[table]
    parsed = parse_landing(landing, table)
    if quarantine_path is not None:
        parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS).write.mode("overwrite").parquet(
            quarantine_path
        )
    return parsed.where(F.col("reason").isNull()).select([f.name for f in schema.fields])


def landing_rejects(landing: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Every rejected landing line of the given tables (all three by default) with its reason."""
    out = None
    for table in tables or list(FILE_SUFFIXES):
        bad = parse_landing(landing, table).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
        out = bad if out is None else out.unionByName(bad)
    return out
