"""Which customers will buy again: a classifier that learns from one period and is applied to the next.

The customers of an earlier date are described by their orders until then, and
labelled by whether they bought in the period after it. What is learned is
applied to the customers at the cut-off date, described in the same way. So
nothing on or after the cut-off date can change a score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECENT_DAYS = (91, 182, 365, 730)
COUNTS = ["recency", "tenure", "order_days", "lines", "sales", *(f"days_in_{n}" for n in RECENT_DAYS)]
SHARES = ["order_rate", "expected_orders"]


def purchase_history(fact: DataFrame, until: dt.date) -> DataFrame:
    """Per customer key with an order before ``until``: how long ago, how often and for how much it has bought by then."""
    lines = fact.where(F.col("customer_key").isNotNull() & (F.col("order_date") < F.lit(until)))
    days = lines.groupBy("customer_key", "order_date").agg(F.sum("sales_amount").alias("sales"), F.count("*").alias("lines"))
    ago = F.datediff(F.lit(until), "order_date")
    history = days.groupBy("customer_key").agg(
        F.min(ago).alias("recency"),
        F.max(ago).alias("tenure"),
        F.count("*").alias("order_days"),
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"),
        *[F.count_if(ago <= n).alias(f"days_in_{n}") for n in RECENT_DAYS],
    )
    rate = F.col("order_days") / F.col("tenure")
    history = history.withColumns({"order_rate": rate, "expected_orders": F.log1p(F.col("recency") * rate)})
    return history.withColumns({c: F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in COUNTS})


def _bought(fact: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """Customer keys with an order from ``first`` to the day before ``end``."""
    return fact.where((F.col("order_date") >= F.lit(first)) & (F.col("order_date") < F.lit(end))).select("customer_key").distinct().withColumn("bought", F.lit(True))


def repurchase_prediction(fact: DataFrame, cut_off: dt.date, end: dt.date, learn_from: dt.date) -> DataFrame:
    """The learned chance that each customer buys between ``cut_off`` and the day before ``end``, and whether it did.

    One row per customer key with an order before ``cut_off``, in the dimension
    or not. The model learns from the customers at ``learn_from`` and their
    orders from then to ``cut_off``; if there were none yet, all scores are 0.5.
    """
    outcome = F.coalesce("bought", F.lit(False))
    known = purchase_history(fact, learn_from).join(_bought(fact, learn_from, cut_off), "customer_key", "left")
    known = known.select(*COUNTS, *SHARES, outcome.cast("double").alias("label")).checkpoint()
    asked = purchase_history(fact, cut_off).join(_bought(fact, cut_off, end), "customer_key", "left").withColumn("bought_again", outcome)
    if known.isEmpty():
        return asked.select("customer_key", F.lit(0.5).alias("score"), "bought_again")
    steps = [VectorAssembler(inputCols=[*COUNTS, *SHARES], outputCol="features"), LogisticRegression(regParam=1e-3)]
    scored = Pipeline(stages=steps).fit(known).transform(asked)
    # The order in which partial sums meet can change the last digits.
    return scored.select("customer_key", F.round(vector_to_array("probability")[1], 6).alias("score"), "bought_again")
