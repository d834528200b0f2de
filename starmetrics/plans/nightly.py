"""A nightly run from raw CSV files to both reports, kept right as files, late customers and new report dates arrive.

What is stored between nights are the loaded rows and, for each report, the
lines summed up per key (``reports.line_measures``). These sums know nothing of
the dimensions or the report date. A report merges those of all nights with
the dimensions as they are now, so a customer that arrives after its sales
leaves the orphan group, and no line is read twice.

Each night writes folders of its own, and its name goes into the ledger last:
a night that was stopped is done again from the start, and one that is in the
ledger changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from starmetrics.functions.rules import DEFAULT_RULES, Rules
from starmetrics.operators import reports
from starmetrics.sources import csv_landing, snapshots
from starmetrics.sources.tables import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, TABLE_SCHEMAS

CUSTOMERS, PRODUCTS = "customer_reports", "product_reports"


class NightlyReports:
    """Loaded tables, stored measures and reports under ``folder``, which all executors must share."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        self.spark, self.folder, self.rules = spark, folder.rstrip("/"), rules

    def nights(self) -> list[str]:
        """The names of all finished nights, in order."""
        try:
            rows = self.spark.read.parquet(f"{self.folder}/ledger").orderBy("number").collect()
        except AnalysisException:
            return []
        return [r.night for r in rows]

    def _read(self, kind: str, schema: T.StructType, nights: list[str]) -> DataFrame:
        if not nights:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.folder}/{kind}/night={night}" for night in nights])

    def _landed(self, table: str, nights: list[str]) -> DataFrame:
        rejects = [T.StructField(c, T.LongType() if c == "line_number" else T.StringType()) for c in csv_landing.REJECT_COLUMNS]
        return self._read(f"landed/{table}", T.StructType([*TABLE_SCHEMAS[table].fields, *rejects, T.StructField("rejected", T.BooleanType())]), nights)

    def table(self, table: str, nights: list[str] | None = None) -> DataFrame:
        """The good rows of a table from the given nights, all finished ones by default."""
        rows = self._landed(table, self.nights() if nights is None else nights)
        return rows.where("not rejected").select([f.name for f in TABLE_SCHEMAS[table].fields])

    def quarantine(self, table: str) -> DataFrame:
        """The rejected lines of a table's files, with file, line number and reason."""
        return self._landed(table, self.nights()).where("rejected").select(*csv_landing.REJECT_COLUMNS)

    def report(self, view: str) -> DataFrame:
        """``customer_reports`` or ``product_reports`` as of the last finished night."""
        return self._read(view, snapshots.REPORT_SCHEMAS[view], self.nights()[-1:])

    def _update(self, view: str, night: str, nights: list[str], as_of: dt.date) -> None:
        lines = self.table(FACT_SALES, [night])
        if view == CUSTOMERS:
            new, key, measures = reports.customer_line_measures(lines), "customer_key", reports.customer_measures()
            build, dimension = reports.customer_report_from_measures, DIM_CUSTOMERS
        else:
            new, key, measures = reports.product_line_measures(lines), "product_key", reports.product_measures()
            build, dimension = reports.product_report_from_measures, DIM_PRODUCTS
        new.write.mode("overwrite").parquet(f"{self.folder}/measures/{view}/night={night}")
        merged = reports.merge_line_measures(self._read(f"measures/{view}", new.schema, nights), key, measures)
        build(merged, self.table(dimension, nights), as_of, self.rules).write.mode("overwrite").parquet(f"{self.folder}/{view}/night={night}")

    def run(self, night: str, landing: DataFrame, as_of: dt.date) -> None:
        """Load the lines of the files that arrived, and bring both reports up to date as of ``as_of``."""
        done = self.nights()
        if night in done:
            return
        for table in TABLE_SCHEMAS:
            parsed = csv_landing.parse_landing(landing, table).withColumn("rejected", F.col("reason").isNotNull())
            parsed.write.mode("overwrite").partitionBy("rejected").parquet(f"{self.folder}/landed/{table}/night={night}")
        for view in (PRODUCTS, CUSTOMERS):
            self._update(view, night, [*done, night], as_of)
        self.spark.createDataFrame([(len(done), night)], "number int, night string").write.mode("append").parquet(f"{self.folder}/ledger")

    def export(self, directory: str) -> None:
        """Write the current reports as Parquet and CSV snapshots for the dashboard."""
        for view in (PRODUCTS, CUSTOMERS):
            for fmt in snapshots.FORMATS:
                snapshots.export(self.report(view), directory, view, fmt)


def report_totals(customer_report: DataFrame, product_report: DataFrame) -> DataFrame:
    """Both reports summed up per segment and age group or category."""

    def totals(report: DataFrame, name: str, segment: str, group: str, recency: str) -> DataFrame:
        sums = {"total_orders": "total_orders", "total_sales": "total_sales", "total_recency": recency}
        return report.groupBy(F.lit(name).alias("report"), F.col(segment).alias("segment"), F.col(group).alias("group_name")).agg(
            F.count("*").alias("entities"), *[F.sum(c).cast("long").alias(n) for n, c in sums.items()]
        )

    customers = totals(customer_report, CUSTOMERS, "customer_segment", "age_group", "recency")
    return customers.union(totals(product_report, PRODUCTS, "product_segment", "category", "recency_in_months"))
