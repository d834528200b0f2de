"""Read a whole report view from an external relational database over JDBC.

Reads are split into ``num_partitions`` parallel range queries on a numeric
column, so no single task or the driver fetches the whole view. The JDBC
driver jar of the database must be on the cluster's class path; credentials
come from the caller (for example from the cluster's secret store), never from
this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_database_view(
    spark: SparkSession,
    url: str,
    view: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10000,
    **options: str,
) -> DataFrame:
    """All rows of ``view`` at ``url``; partitioned by ``partition_column`` when given.

    ``lower_bound`` and ``upper_bound`` only set the stride of the range
    queries; rows outside them are still read (by the first and last
    partition).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", view).option("fetchsize", fetch_size)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
