"""Report snapshots: write reports as Parquet or CSV folders and read them back for the dashboard.

A snapshot is the folder ``<dir>/gold.<view>.parquet`` or ``<dir>/gold.<view>.csv``
written by executors in parallel; no rows pass through the driver. CSV
snapshots have one header row, keep edge spaces in text, write NULL as an
empty field and an empty string as ``""``.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMAS: dict[str, T.StructType] = {
    "customer_reports": T.StructType(
        [
            T.StructField("customer_key", T.LongType()),
            T.StructField("customer_number", T.StringType()),
            T.StructField("customer_name", T.StringType()),
            T.StructField("age", T.IntegerType()),
            T.StructField("age_group", T.StringType()),
            T.StructField("customer_segment", T.StringType()),
            T.StructField("last_order_date", T.DateType()),
            T.StructField("recency", T.IntegerType()),
            T.StructField("total_orders", T.LongType()),
            T.StructField("total_sales", T.LongType()),
            T.StructField("total_quantity", T.LongType()),
            T.StructField("total_products", T.LongType()),
            T.StructField("life_span", T.IntegerType()),
            T.StructField("avg_order_value", T.LongType()),
            T.StructField("avg_monthly_spend", T.LongType()),
        ]
    ),
    "product_reports": T.StructType(
        [
            T.StructField("product_key", T.LongType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("subcategory", T.StringType()),
            T.StructField("cost", T.IntegerType()),
            T.StructField("last_sale_date", T.DateType()),
            T.StructField("recency_in_months", T.IntegerType()),
            T.StructField("product_segment", T.StringType()),
            T.StructField("lifespan", T.IntegerType()),
            T.StructField("total_orders", T.LongType()),
            T.StructField("total_sales", T.LongType()),
            T.StructField("total_quantity", T.LongType()),
            T.StructField("total_customers", T.LongType()),
            T.StructField("avg_selling_price", T.DoubleType()),
            T.StructField("avg_order_revenue", T.LongType()),
            T.StructField("avg_monthly_revenue", T.LongType()),
        ]
    ),
}

FORMATS = ("parquet", "csv")
_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
}
# NULL is an empty field and the empty text a quoted one. The reader names the latter by a text that no
# report holds, so that the two stay apart; quoted fields may hold line breaks.
_EMPTY_TEXT = "\0empty\0"
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "emptyValue": _EMPTY_TEXT, "multiLine": "true", "mode": "FAILFAST"}
# Spark's names for errors that a missing, corrupt or malformed file causes.
_UNREADABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "CANNOT_READ_FILE_FOOTER", "FAILED_READ_FILE", "MALFORMED_RECORD", "UNRESOLVED_COLUMN", "ChecksumException", "is not a Parquet file")


def snapshot_path(directory: str, view: str, fmt: str) -> str:
    return f"{directory.rstrip('/')}/gold.{view}.{'parquet' if fmt == 'parquet' else 'csv'}"


def export_parquet(df: DataFrame, directory: str, view: str) -> str:
    """Overwrite ``gold.<view>.parquet`` under ``directory``; returns its path."""
    path = snapshot_path(directory, view, "parquet")
    df.write.mode("overwrite").parquet(path)
    return path


def export_csv(df: DataFrame, directory: str, view: str) -> str:
    """Overwrite ``gold.<view>.csv`` under ``directory`` with a header row; returns its path."""
    path = snapshot_path(directory, view, "csv")
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return path


def export(df: DataFrame, directory: str, view: str, fmt: str) -> str:
    """Write one snapshot; any format other than ``parquet`` is CSV."""
    return export_parquet(df, directory, view) if fmt == "parquet" else export_csv(df, directory, view)


def _check_view(view: str) -> T.StructType:
    if view not in REPORT_SCHEMAS:
        raise ValueError(f"unknown report view {view!r}; expected one of {sorted(REPORT_SCHEMAS)}")
    return REPORT_SCHEMAS[view]


def read_snapshot(spark: SparkSession, directory: str, view: str, fmt: str) -> DataFrame:
    """Read one snapshot with the report's declared column types (no validation)."""
    schema = _check_view(view)
    path = snapshot_path(directory, view, fmt)
    if fmt == "parquet":
        df = spark.read.parquet(path)
        return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
    df = spark.read.schema(schema).options(**_CSV_READ_OPTIONS).csv(path)
    texts = {f.name: F.when(df[f.name] == _EMPTY_TEXT, "").otherwise(df[f.name]) for f in schema.fields if f.dataType == T.StringType()}
    return df.withColumns(texts)


def _validate(df: DataFrame) -> None:
    """Read every column of every row once, so a corrupt or malformed file fails here."""
    df.agg(*[F.count(F.col(c)) for c in df.columns]).collect()


def _is_unreadable_file(error: BaseException | None) -> bool:
    """Whether an error or one that caused it says that a file is missing, corrupt or malformed."""
    while error is not None:
        if any(name in f"{error} {getattr(error, '_stackTrace', '')}" for name in _UNREADABLE):
            return True
        error = error.__cause__
    return False


@dataclass(frozen=True)
class LoadedReport:
    """A report read for the dashboard; ``source`` is the format that served it, or None if neither did."""

    data: DataFrame
    source: str | None

    @property
    def ok(self) -> bool:
        return self.source is not None


def load_report(spark: SparkSession, directory: str, view: str, fmt: str = "parquet") -> LoadedReport:
    """Read a report snapshot, preferring ``fmt`` and falling back to the other format.

    Each candidate is validated by scanning all its columns. If neither can be
    read the result is an empty DataFrame with ``source=None``. An unknown view
    name raises ``ValueError``; errors that are not the file's own are raised too.
    """
    schema = _check_view(view)
    preferred = "parquet" if fmt == "parquet" else "csv"
    for candidate in (preferred, "csv" if preferred == "parquet" else "parquet"):
        try:
            df = read_snapshot(spark, directory, view, candidate)
            _validate(df)
        except (PySparkException, Py4JJavaError) as error:
            if not _is_unreadable_file(error):
                raise
            continue
        return LoadedReport(df, candidate)
    return LoadedReport(spark.createDataFrame([], schema), None)
