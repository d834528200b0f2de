"""When each customer is active, lapses and comes back, followed from streamed order lines.

A spell is a series of order dates at most ``gap_days`` apart. Lines may arrive
in any order: what is kept of each micro-batch are its sales per customer, day
and order, from which spells are put together. So a late line can start a
spell, lengthen one or join two, and no customer's history is held by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmetrics.streaming.jobs import fact_line_stream

PURCHASES = ["customer_key", "order_date", "order_number"]
PURCHASE_SCHEMA = "customer_key long, order_date date, order_number string, sales long"


def purchases(lines: DataFrame) -> DataFrame:
    """Sales per customer, day and order; lines without customer or date are left out."""
    return lines.where("customer_key is not null and order_date is not null").groupBy(*PURCHASES).agg(F.sum("sales_amount").alias("sales"))


def buying_spells(bought: DataFrame, gap_days: int = 90) -> DataFrame:
    """One row per customer and spell, from ``purchases``: its first and last date, distinct orders and sales.

    Exactly ``gap_days`` between two dates continue a spell, more start a new one.
    """
    by_date = Window.partitionBy("customer_key").orderBy("order_date")
    days = bought.select("customer_key", "order_date").distinct().withColumn("gap", F.datediff("order_date", F.lag("order_date").over(by_date)))
    started = F.when(F.col("gap").isNull() | (F.col("gap") > gap_days), F.col("order_date"))
    days = days.select("customer_key", "order_date", F.max(started).over(by_date).alias("first_order_date"))
    spells = bought.join(days, ["customer_key", "order_date"]).groupBy("customer_key", "first_order_date")
    return spells.agg(
        F.max("order_date").alias("last_order_date"),
        F.countDistinct("order_number").alias("total_orders"),
        F.coalesce(F.sum("sales"), F.lit(0)).alias("total_sales"),
    )


def run_streaming_buying_spells(spark: SparkSession, source_dir: str, work_dir: str, gap_days: int = 90, max_files_per_trigger: int = 1000) -> DataFrame:
    """Take in all order lines that arrived in ``source_dir`` since the last run and return the spells as they are now.

    Every micro-batch writes a folder named by its number. After a stop, Spark
    repeats the last micro-batch under the same number and so replaces what it
    had written: no line is lost or counted twice.
    """
    kept = f"{work_dir}/purchases"

    def keep(batch: DataFrame, batch_id: int) -> None:
        purchases(batch).write.mode("overwrite").parquet(f"{kept}/batch={batch_id}")

    query = (
        fact_line_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", f"{work_dir}/checkpoints/spells")
        .foreachBatch(keep)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return buying_spells(spark.read.schema(f"{PURCHASE_SCHEMA}, batch long").parquet(kept).drop("batch"), gap_days)
