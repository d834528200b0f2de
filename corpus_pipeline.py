"""Prepare a document table for training: drop toxic texts, keep one of each group of near copies, hide personal data, pack.

``run(spark, data_dir)`` applies all stages to the documents of a data folder
and returns the packed pieces. Each stage's result is written before the next
one starts, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.jobs import tokenizer_file
from starmetrics.llm.near_duplicates import near_duplicate_components
from starmetrics.llm.packing import pack_documents
from starmetrics.llm.personal_data import redact_personal_data
from starmetrics.llm.toxicity import fit_toxicity_model, without_toxic
from starmetrics.session import new_work_folder
from starmetrics.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that a classifier learned from the folder's labels does not find toxic."""
    return without_toxic(docs, fit_toxicity_model(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by 80 % of their five-word shingles: that with the smallest doc_id.

    A document is a doc_id with its text, so a repeated or missing doc_id costs no other text. Of equal documents one
    stays; texts without words are nobody's copies.
    """
    key = F.xxhash64("doc_id", F.isnull("doc_id"), "text")
    keyed = docs.select(F.struct("*").alias("row"), key.alias("document_key"), "doc_id", "text")
    groups = near_duplicate_components(keyed.select(F.col("document_key").alias("doc_id"), "text"), shingle_words=5, percent=80)
    groups = groups.select(F.col("doc_id").alias("document_key"), "component_id")
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "document_key")
    ids = keyed.select("document_key", "doc_id").distinct()
    kept = groups.join(ids, "document_key").groupBy("component_id").agg(F.min(order).alias("first")).select("first.document_key")
    return keyed.join(kept, "document_key", "left_semi").dropDuplicates(["document_key"]).select("row.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with the kind of each piece of personal data in its place, and n_chars kept right."""
    docs = redact_personal_data(docs)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids as pieces of sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the documents in ``data_dir``."""
    folder, docs = new_work_folder(spark, "corpus"), read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
