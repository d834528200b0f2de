"""Ready-to-run jobs over the tables in a data folder, with production settings.

Each job reads whole tables, runs one operator and reduces its texts and packed
ids to digests, so that results stay small and easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm import (
    byte_pairs,
    fewest_sequences,
    fingerprints,
    license_scan,
    near_duplicates,
    nearest_vectors,
    packing,
    periodic_runs,
    personal_data,
    shards,
    toxicity,
    url_filter,
)
from starmetrics.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# Rules by host and start of the path; the longest that fits decides.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def held_out() -> Column:
    """Every fifth document, by a checksum of its id, is kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(docs, read_table(spark, data_dir, "labels"), ~held_out())
    scored = toxicity.score_documents(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document: where exact phrases stand, and all labels found."""
    found = license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(exact, lambda s: s["first_word"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"),
    )


def sharding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in random order in 40 shards whose row counts differ by one at most."""
    dealt = shards.shuffle_into_shards(read_table(spark, data_dir, "documents"), 40)
    return dealt.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(k.name) for k in personal_data.KINDS),
        F.sha2(personal_data.span_list(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"),
    )


def url_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for the url of every page."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return near_duplicates.near_duplicate_components(read_table(spark, data_dir, "documents"), 4, 85)


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as pieces of sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return nearest_vectors.top_matches(read_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0", k=10)


def encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    encoded = byte_pairs.encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def fingerprint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    found = fingerprints.fingerprint_documents(read_table(spark, data_dir, "documents"))
    digest = F.sha2("edited_text", 256).alias("edited_sha256")
    return found.select("doc_id", "n_chars", digest, "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def fewest_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed together into as few sequences of 2048 tokens as possible."""
    pieces = fewest_sequences.pack_into_fewest(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the one that repeats its period most often, and digests of all runs and of the collapsed text."""
    found = periodic_runs.collapse_periodic_runs(docs)
    # Unequal quotients of such whole numbers are unequal as doubles too.
    order = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("most", F.array_min(order)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"most.{c}").alias(c) for c in ("start", "length", "period")),
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
