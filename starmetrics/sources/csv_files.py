"""Read gold tables from CSV files on storage with their declared schemas.

Fields bind by position to the table's declared columns, the header row is
skipped and an empty field is NULL; no types are inferred. By default any
malformed row fails the read (``FAILFAST``). With a ``quarantine_path`` the
read is permissive instead: good rows are returned and malformed ones are
written, as raw text with their file name, to the quarantine folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmetrics.sources.tables import TABLE_SCHEMAS

_CORRUPT = "_corrupt_record"


def read_table_csv(spark: SparkSession, table: str, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Rows of ``table`` from the CSV file or folder at ``path``."""
    schema = TABLE_SCHEMAS[table]
    reader = spark.read.option("header", "true").option("dateFormat", "yyyy-MM-dd").option("nullValue", "")
    if quarantine_path is None:
        return reader.schema(schema).option("mode", "FAILFAST").csv(path)
    permissive = T.StructType([*schema.fields, T.StructField(_CORRUPT, T.StringType())])
    rows = (
        reader.schema(permissive)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .csv(path)
        .withColumn("file_name", F.input_file_name())
    )
    # Spark cannot filter on the corrupt-record column of a raw CSV scan without
    # materialising the parsed rows first, so the checkpointed copy is read twice.
    parsed = rows.checkpoint(eager=True)
    parsed.where(F.col(_CORRUPT).isNotNull()).select("file_name", F.col(_CORRUPT).alias("line")).write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    return parsed.where(F.col(_CORRUPT).isNull()).select([f.name for f in schema.fields])
