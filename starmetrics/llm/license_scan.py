"""Find license notices in text by diagonal voting against known notices.

Every pair of neighbouring words is hashed and joined to the places of equal
pairs in the notices. Matches of one notice that keep their order lie on one
diagonal (place in the text minus place in the notice), so the diagonal with
many votes is where the notice stands. An inserted or missing word shifts the
rest to a neighbouring diagonal, which is merged with it. Each merged span is
then verified by the words of the notice that its pairs cover: enough of them,
and among them those that tell the notice from others.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmetrics.llm.spelling import lower_ascii

# Characters between words: all ASCII characters but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Short phrases that must match word for word, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Usual notices of public licenses, matched even if some words differ; the words in capitals must be there.
NOTICES = {
    "released under the MIT license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the APACHE license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the MOZILLA public license v 2 0": "mpl-2.0",
    "licensed under the gnu GENERAL public license version 3": "gpl-3.0",
    "under the terms of the gnu LESSER general public license": "lgpl",
    "licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "licensed under cc by NC 4 0": "cc-by-nc-4.0",
}

# Share of a notice's words that must be found, and how far neighbouring diagonals may lie apart.
LEAST_COVERAGE = 0.75
DRIFT = 3


def words(text: Column) -> Column:
    """The words of a text; an empty array for a text without any."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def _pair_hashes(words: str) -> Column:
    """A hash for each word and the one after it."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1)))


def notice_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """The word pairs of all notices with their places: a table as small as the notices given."""
    known = [{"notice": n, "label": label, "exact": n in phrases} for n, label in (notices | phrases).items()]
    table = F.from_json(F.lit(json.dumps(known)), "array<struct<notice:string,label:string,exact:boolean>>")
    rows = spark.range(1).select(F.inline(table)).withColumn("w", F.split(F.lower("notice"), " "))
    marked = F.transform(F.split("notice", " "), lambda w, i: F.when(w.rlike("[A-Z]"), i))
    needed = F.filter(marked, lambda i: i.isNotNull()).alias("needed")
    return rows.select("notice", "label", "exact", F.size("w").alias("length"), needed, F.posexplode(_pair_hashes("w")).alias("at", "pair"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Find where ``phrases`` and ``notices`` (text to label, two words or more, split by one space) stand in each text.

    Returns doc_id, n_words, and ``spans``: an array of first_word, label, exact
    and coverage, in the order of the text; words count from 0. A phrase, in
    lower case, gives an exact span wherever its words stand consecutively. Of a
    notice, ``LEAST_COVERAGE`` of the words must stand next to one of their
    neighbours in the notice, and all words that it has in capitals.

    A NULL or empty text has no words and no spans. Repeated rows, and rows
    without doc_id, each get the spans of their own text. An empty table gives
    an empty result; columns other than doc_id and text are ignored.
    """
    key = [F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash")]
    texts = docs.select(*key, words(lower_ascii(F.col("text"))).alias("w"))
    pairs = texts.select("doc_id", "text_hash", F.posexplode(_pair_hashes("w")).alias("place", "pair"))
    found = pairs.join(F.broadcast(notice_pairs(docs.sparkSession, phrases, notices)), "pair")
    own = ["doc_id", "text_hash", "notice", "label", "exact", "length", "needed"]
    diagonals = (
        found.select(*own, (F.col("place") - F.col("at")).alias("diagonal"), "at")
        .groupBy(*own, "diagonal")
        .agg(F.collect_set("at").alias("votes"))
        # A single pair of a longer notice is no evidence.
        .where("size(votes) > 1 or length = 2")
    )
    order = Window.partitionBy("doc_id", "text_hash", "notice").orderBy("diagonal")
    apart = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT, F.lit(True))
    begin = F.col("diagonal") + F.when(F.col("exact"), 0).otherwise(F.array_min("votes"))
    covered = F.array_distinct(F.flatten(F.transform(F.flatten(F.collect_list("votes")), lambda at: F.array(at, at + 1))))
    spans = (
        diagonals.withColumn("group", F.sum(apart.cast("int")).over(order))
        .groupBy(*own, "group")
        .agg(covered.alias("covered"), F.min(begin).cast("long").alias("first_word"))
        .withColumn("coverage", F.size("covered") / F.col("length"))
        .where(F.col("coverage") >= F.when(F.col("exact"), 1.0).otherwise(LEAST_COVERAGE))
        .where(F.size(F.array_except("needed", "covered")) == 0)
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_list(F.struct("first_word", "label", "exact", "coverage"))).alias("spans"))
    )
    rows = docs.select(*key, F.size(words(F.col("text"))).cast("long").alias("n_words")).alias("r")
    same = F.col("r.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("r.text_hash") == F.col("s.text_hash"))
    none = F.array().cast("array<struct<first_word:bigint,label:string,exact:boolean,coverage:double>>")
    return rows.join(spans.alias("s"), same, "left").select("r.doc_id", "n_words", F.coalesce("spans", none).alias("spans"))
