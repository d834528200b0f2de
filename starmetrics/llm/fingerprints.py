"""I-Match document fingerprints and what an edit does to them.

I-Match (Chowdhury and others, 2002) keeps the terms of a document that are
neither too common nor too rare and hashes their sorted set, so that two
documents match when they use the same telling terms. Hashing several random
subsets of the lexicon makes the match gradual: a change breaks only the hashes
whose subset holds a changed term.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.llm.words import LETTER_OR_DIGIT, Words, distinct, in_parts, mix

# Share of documents that a term must at least and may at most occur in.
LOWEST_SHARE = 0.001
HIGHEST_SHARE = 0.2
# Random subsets of the lexicon. The densest hold one term in 8, each next step half as many, so that
# short and long texts alike have subsets with one or two of their terms.
SUBSETS = 128
DENSEST = 3
STEPS = 8


def lexicon(docs: DataFrame, lowest_share: float = LOWEST_SHARE, highest_share: float = HIGHEST_SHARE) -> np.ndarray:
    """Hashes of the terms whose share of documents lies within the band, counted over all of ``docs``.

    The lower end bounds the size: at most the mean number of terms of a
    document divided by ``lowest_share``, however many documents there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            words = Words(batch.column("text"), LETTER_OR_DIGIT)
            h = words.hashes()
            terms = [distinct(h[a:b]) for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist())]
            term, n = np.unique(np.concatenate(terms), return_counts=True) if terms else (np.empty(0, np.uint64),) * 2
            yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(n.astype(np.int64))], ["term", "n"])

    n_docs = docs.count()
    counts = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    # Two documents at least: a term of one says nothing about others.
    band = counts.where(F.col("n").between(max(2, lowest_share * n_docs), highest_share * n_docs))
    return np.sort(np.array([r.term for r in band.select("term").collect()], np.int64).view(np.uint64))


def _subset_masks(terms: np.ndarray) -> np.ndarray:
    """Which of the subsets (columns) hold each term (rows)."""
    subset = np.arange(SUBSETS, dtype=np.uint64)
    share = np.uint64(1) << (subset % np.uint64(STEPS) + np.uint64(DENSEST))
    return mix(terms[:, None] + mix(subset + np.uint64(1))[None, :]) % share == 0


class Fingerprints:
    """Makes fingerprints with one lexicon: 16 bits for each of its subsets, as hexadecimal text.

    A subset without any term of the text counts as 0000. A text without a term
    in any subset is hashed as a whole instead, marked by a leading ``t``.
    """

    def __init__(self, terms: np.ndarray):
        self.terms, self.masks = terms, _subset_masks(terms)

    def of(self, column: pa.Array) -> list[str]:
        words = Words(column, LETTER_OR_DIGIT)
        h = words.hashes()
        if len(self.terms):
            at = np.minimum(np.searchsorted(self.terms, h), len(self.terms) - 1)
            known = self.terms[at] == h
        else:
            at, known = np.zeros(len(h), np.int64), np.zeros(len(h), bool)
        found, out = np.concatenate(([0], np.cumsum(known))), []
        at = at[known]
        for a, b, text in zip(found[words.first[:-1]].tolist(), found[words.first[1:]].tolist(), column):
            own = distinct(at[a:b])
            masks = self.masks[own]
            held = masks.any(axis=0)
            if held.any():
                total = (mix(self.terms[own])[:, None] * masks).sum(axis=0, dtype=np.uint64)
                bits = np.where(held, mix(total) % np.uint64(0xFFFF) + np.uint64(1), np.uint64(0))
                out.append(bits.astype(">u2").tobytes().hex())
            else:
                out.append("t" + hashlib.sha256((text.as_py() or "").encode()).hexdigest())
        return out


def likeness(a: str, b: str) -> float:
    """The share of subsets with equal hashes among those that hold a term of either text; 1 for equal fingerprints."""
    if a == b:
        return 1.0
    if a.startswith("t") or b.startswith("t"):
        return 0.0
    x, y = (np.frombuffer(bytes.fromhex(s), ">u2") for s in (a, b))
    return float(((x == y) & (x > 0)).sum() / ((x > 0) | (y > 0)).sum())


def _followed(docs: DataFrame, ranges: int) -> DataFrame:
    """Deal ``docs`` out in ranges of doc_id, sorted, each followed by the first row of the next range.

    That extra row has ``borrowed`` set and stands last; the last range borrows
    the first row of all. Only the first id of each range passes through the
    driver, and comes back as a broadcast table of at most ``ranges`` rows.
    """
    docs = docs.withColumn("place", F.coalesce("doc_id", F.lit(-(2**63))))
    cuts = docs.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    cuts = F.array(*(F.lit(c) for c in sorted({int(c) for c in cuts}))).cast("array<long>")
    docs = docs.withColumn("range", F.size(F.filter(cuts, lambda c: c <= F.col("place"))))
    firsts = [tuple(r) for r in docs.groupBy("range").agg(F.min("place")).orderBy("range").collect()]
    lent = [(place, firsts[i - 1][0]) for i, (_, place) in enumerate(firsts)]
    lent = docs.sparkSession.createDataFrame(lent, "place long, borrower int")
    copies = F.array(
        F.struct(F.col("range"), F.lit(False).alias("borrowed")),
        F.struct(F.col("borrower").alias("range"), F.lit(True).alias("borrowed")),
    )
    return (
        docs.join(F.broadcast(lent), "place", "left")
        .withColumn("copy", F.explode(F.when(F.col("borrower").isNull(), F.slice(copies, 1, 1)).otherwise(copies)))
        .select("copy.range", "copy.borrowed", "place", "doc_id", "text")
        .repartition(ranges, "range")
        .sortWithinPartitions("range", "borrowed", "place", "text")
    )


def fingerprint_documents(
    docs: DataFrame, lowest_share: float = LOWEST_SHARE, highest_share: float = HIGHEST_SHARE
) -> DataFrame:
    """Fingerprint every text, and the text after half of it was replaced.

    The edited text has its last half (rounded down, in characters) replaced by
    as much of the start of the next document in the order of doc_id; the last
    document is followed by the first. Returns doc_id, n_chars, edited_text,
    fingerprint, edited_fingerprint, and from 0 to 1 the likeness of the
    fingerprint to the edited text's (near_edited) and to the next document's
    (near_next).

    A NULL text counts as empty. Rows without doc_id come before all others, and
    rows with one doc_id follow each other in the order of their texts. Equal
    texts have equal fingerprints. An empty table gives an empty result; columns
    other than doc_id and text are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    terms = lexicon(docs, lowest_share, highest_share)
    schema = (
        "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, held = Fingerprints(terms), []
        for batch in in_parts(batches):
            rows = held + list(zip(*(batch.column(c).to_pylist() for c in ("range", "borrowed", "doc_id", "text"))))
            held = rows[-1:]
            pairs = [i for i in range(len(rows) - 1) if not rows[i][1] and rows[i][0] == rows[i + 1][0]]
            texts = [row[3] for row in rows]
            edited = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in pairs]
            own, changed = prints.of(pa.array(texts, pa.large_string())), prints.of(pa.array(edited, pa.large_string()))
            columns = [
                [rows[i][2] for i in pairs],
                [len(texts[i]) for i in pairs],
                edited,
                [own[i] for i in pairs],
                changed,
                [likeness(own[i], e) for i, e in zip(pairs, changed)],
                [likeness(own[i], own[i + 1]) for i in pairs],
            ]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _followed(docs, ranges).mapInArrow(run, schema)
