"""Group spelling variants: words that one inserted, deleted or replaced letter turns into a more frequent word.

Every word is a path in a tree of word beginnings and one in a tree of word
endings. Where a letter is left out, the node before it and the node after it
name what remains. A dictionary of such pairs of nodes brings together all
words that differ in that one place, without comparing words with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmetrics.llm.words import mix

# Letters of a word: ASCII and Latin-1. With A-Z as a-z there are 90 of them, which bounds the entries of a pair of nodes.
WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
# Entries of the pair dictionary: a word itself, one without a letter, and one without a letter that equals the next
# (leaving out either of the two gives the same word, which must not count twice).
WHOLE, SHORTER, SHORTER_AGAIN = 0, 1, 2
PAIR_SCHEMA = "before long, after long, id long, n long, kind int"


def lower_ascii(text: Column) -> Column:
    """A-Z as a-z, other letters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_words(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """word and n, its occurrences in all texts, for words with so many letters and occurrences."""
    words = docs.select(F.explode(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(WORD_PATTERN), 0)).alias("word"))
    return words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _nodes(letters: np.ndarray, start: np.ndarray, length: np.ndarray, salt: int) -> np.ndarray:
    """The numbers of the tree nodes that each word passes, its root included, one word after the other.

    A node's number follows from its parent's and its letter, so all tasks
    number alike without sharing a tree. ``start`` and ``length`` say where each
    word stands in ``letters``; words are walked side by side, letter by letter.
    """
    order = np.argsort(-length, kind="stable")
    start, length, first = start[order], length[order], (start + np.arange(len(start)))[order]
    nodes = np.full(len(letters) + len(start), salt, dtype=np.uint64)
    alive = np.searchsorted(-length, -np.arange(length[0]), side="left")  # words with a letter at each depth
    for depth, n in enumerate(alive):
        at = first[:n] + depth
        nodes[at + 1] = mix(nodes[at] * np.uint64(0x9E3779B97F4A7C15) + letters[start[:n] + depth])
    return nodes


def node_pairs(ids: np.ndarray, counts: np.ndarray, words: list[str]) -> list[np.ndarray]:
    """The dictionary entries of some words: node before, node after, id, n and kind of entry."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    length = np.fromiter(map(len, words), np.int64, len(words))
    start = np.cumsum(length) - length
    before = _nodes(letters, start, length, 1)
    # Word endings: all words read backwards, in backward order, so that the nodes only need turning around.
    after = _nodes(letters[::-1], (len(letters) - start - length)[::-1], length[::-1], 2)[::-1]
    word = np.repeat(np.arange(len(words)), length)
    at = np.arange(len(letters)) + word  # the node before each letter
    same = np.zeros(len(letters), dtype=bool)
    same[:-1] = (letters[1:] == letters[:-1]) & (word[1:] == word[:-1])
    own = np.concatenate((np.repeat(np.arange(len(words)), length + 1), word))
    kind = np.concatenate((np.full(len(before), WHOLE), np.where(same, SHORTER_AGAIN, SHORTER)))
    pairs = np.concatenate((before, before[at])), np.concatenate((after, after[at + 1]))
    return [*(p.view(np.int64) for p in pairs), ids[own], counts[own], kind.astype(np.int32)]


def _near_words(words: DataFrame) -> DataFrame:
    """For each id that has any: n_near, its near words, and ``best``, the most frequent (smallest id) of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
                ids, counts = (part.column(c).to_numpy(zero_copy_only=False) for c in ("id", "n"))
                columns = node_pairs(ids, counts, part.column("word").to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in PAIR_SCHEMA.split(", ")])

    entries = F.collect_list(F.struct((-F.col("n")).alias("rank"), "id", "kind")).alias("entries")
    pairs = words.mapInArrow(run, PAIR_SCHEMA).groupBy("before", "after").agg(entries).where(F.size("entries") > 1)
    # Two words without a letter were replaced there; a whole word and one without a letter differ by that letter.
    related = lambda a, b: (a["id"] != b["id"]) & F.when(a["kind"] == WHOLE, b["kind"] == SHORTER).when(b["kind"] == WHOLE, a["kind"] == SHORTER).otherwise(True)
    near = F.transform("entries", lambda a: F.struct(a["id"].alias("id"), F.filter("entries", lambda b: related(a, b)).alias("near")))
    found = pairs.select(F.explode(near).alias("found")).select("found.id", F.size("found.near").alias("n"), F.array_min("found.near").alias("best"))
    return found.where("n > 0").groupBy("id").agg(F.sum("n").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` (of each id) to its end, twice as far in each step.

    A form is at least twice as frequent as its word, so there is no circle and
    the number of steps is tiny.
    """
    roots = forms.select("id", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("id").alias("root"), F.col("root").alias("onward"))
        joined = roots.join(onward, "root", "left").checkpoint()
        if joined.where("onward is not null").isEmpty():
            return roots
        roots = joined.select("id", F.coalesce("onward", "root").alias("root"))


def group_spellings(docs: DataFrame, least_letters: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """The words of all texts with the more frequent words that they are probably variants of.

    Two words are near if one inserted, deleted or replaced letter makes them
    equal. A word's ``form`` is its most frequent near word (the first in code
    point order, if several are), provided that this is ``times`` as frequent.
    ``root`` is where forms lead to, or the word itself. Returns word, form,
    root, n, n_near (near words) and form_n for every word of at least
    ``least_letters`` letters and ``least_count`` occurrences.

    NULL and empty texts have no words; repeated rows count again; an empty
    table gives no rows. Columns other than text are ignored. The pairs of
    nodes are 128-bit numbers, so unequal ones don't meet in practice.
    """
    counts = count_words(docs, least_letters, least_count).checkpoint()
    words = counts.orderBy("word").withColumn("id", F.monotonically_increasing_id()).checkpoint()  # ids in the order of words
    near = words.join(_near_words(words), "id", "left").select("id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "best")
    near = near.withColumn("form", F.when(-F.col("best.rank") >= times * F.col("n"), F.col("best.id"))).checkpoint()
    named = lambda name: words.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(name), F.col("n").alias(f"{name}_n"))
    found = near.drop("best").withColumnRenamed("form", "form_id").join(_roots(near.where("form is not null")).withColumnRenamed("root", "root_id"), "id", "left")
    found = found.join(named("form"), "form_id", "left").join(named("root"), "root_id", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
