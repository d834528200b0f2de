"""Repair a dimension: one row per key, no used key missing, and what was dropped kept apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_row_per_key(dimension: DataFrame, key: str, latest_by: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The surviving row of each non-NULL key, and all other rows.

    Of several rows with one key, a row with the latest ``latest_by`` stays
    (NULL is earliest). Rows alike in it are told apart by their other columns,
    so the choice is the same in every run. The other rows have ``copies``, as
    equal ones are put together.

    Rows are merged by partial aggregation: no key's rows are ever sorted or
    gathered in one task.
    """
    columns = dimension.columns
    order: list[Column] = [F.col(latest_by)] if latest_by else []
    whole = F.struct(*order, *[F.col(c).alias(f"_{c}") for c in columns])
    kept = dimension.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(whole).alias("row")).select(*[F.col(f"row._{c}").alias(c) for c in columns])
    versions = dimension.groupBy(*columns).agg(F.count("*").alias("copies"))
    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"k.{c}")) for c in columns if c != key]
    on = F.col(f"v.{key}") == F.col(f"k.{key}")
    for condition in same:
        on = on & condition
    left_over = F.col("copies") - F.when(F.col("k.row").isNull(), 0).otherwise(1)
    marked = versions.alias("v").join(kept.withColumn("row", F.lit(True)).alias("k"), on, "left")
    return kept, marked.select(*[f"v.{c}" for c in columns], left_over.alias("copies")).where("copies > 0")


def missing_keys(dimension: DataFrame, key: str, fact: DataFrame) -> DataFrame:
    """A row with only its key filled for each key that ``fact`` uses and ``dimension`` lacks."""
    used = fact.where(F.col(key).isNotNull()).select(key).distinct()
    lacking = used.join(dimension.select(key), key, "left_anti")
    return lacking.select(*[F.col(key) if f.name == key else F.lit(None).cast(f.dataType).alias(f.name) for f in dimension.schema.fields])
