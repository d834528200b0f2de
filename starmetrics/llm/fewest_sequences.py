"""Pack all documents together into as few fixed-length sequences as best-fit decreasing finds.

Lengths are small whole numbers, so the corpus is described by how many pieces
there are of each length. One best-fit-decreasing run over these counts packs
everything at once: equally full sequences are kept as ranges, and a segment
tree finds the tightest range that still takes a piece. The result is a short
plan; each piece reads its place from it by its number among those of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmetrics.llm.word_memory import RememberingBytePairs
from starmetrics.llm.words import in_parts
from starmetrics.session import new_work_folder

CUT_SCHEMA = "doc_id long, piece int, start long, length int, ids binary, part int, nth long"


class OpenSequences:
    """Ranges of equally full sequences, found by the room that they have left.

    Each node of the segment tree holds the largest room below it, so one walk
    from the root finds the smallest room that is large enough.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.largest = [0] * (2 * self.leaves)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]

    def _set(self, room: int, value: int) -> None:
        node = room + self.leaves
        self.largest[node] = value
        while node > 1:
            node //= 2
            self.largest[node] = max(self.largest[2 * node], self.largest[2 * node + 1])

    def add(self, room: int, first: int, n: int) -> None:
        """``n`` sequences numbered from ``first`` have ``room`` left."""
        if room and n:
            self.ranges[room].append((first, n))
            self._set(room, room)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Remove the tightest range for ``length``: its room, first number and size; None if nothing fits."""
        if self.largest[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node if self.largest[2 * node] >= length else 2 * node + 1
        room = node - self.leaves
        first, n = self.ranges[room].pop()
        if not self.ranges[room]:
            self._set(room, 0)
        return room, first, n


def packing_plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over ``counts`` pieces of each length, as rules for ranges of equal pieces.

    A rule (length, first, sequence, each, offset) says: from number ``first``
    on, the pieces of this length go into the sequences from ``sequence`` on,
    ``each`` of them side by side in one, beginning at ``offset``.

    Equal pieces fill one sequence before the next, as best fit does one by one.
    A range of sequences loses more than half of its room whenever it is used,
    and each length splits at most one range, so there are some 30 rules per
    length at most, however many pieces there are.
    """
    open_, n_sequences, plan = OpenSequences(size), 0, []
    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            found = open_.take(length)
            if found is None:
                n = -(-left // (size // length))
                found, n_sequences = (size, n_sequences, n), n_sequences + n
            room, sequence, n = found
            each = room // length
            plan.append((length, first, sequence, each, size - room))
            filled = min(n, left // each)
            open_.add(room - each * length, sequence, filled)
            first, left = first + filled * each, left - filled * each
            if filled < n:
                open_.add(room - left * length, sequence + filled, 1)
                open_.add(room, sequence + filled + 1, n - filled - 1)
                left = 0
    return plan


def cut_documents(docs: DataFrame, tokenizer_file: str, size: int, end_id: int) -> DataFrame:
    """The token ids of every document and ``end_id``, cut after every ``size`` of them.

    Besides, ``part`` is the task that made a piece and ``nth`` the piece's
    number among those of its length there.
    """
    vocabulary = RememberingBytePairs(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), [0] * (size + 1)
        for batch in in_parts(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), vocabulary.encode(batch.column("text"))):
                ids = np.append(ids, end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), size)):
                    own = ids[start : start + size]
                    rows.append((doc_id, piece, start, len(own), own.tobytes(), part, seen[len(own)]))
                    seen[len(own)] += 1
            if rows:
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64())
                names = [field.split()[0] for field in CUT_SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, CUT_SCHEMA)


def pack_into_fewest(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack the tokens of every document, each followed by ``end_id``, into few sequences of at most ``size``.

    Only documents longer than ``size`` are cut, into full pieces and a rest.
    Returns one row per piece: doc_id, piece (from 0), start (tokens of the
    document before it), length, ids (packed as little-endian unsigned 32-bit
    numbers), sequence_id and offset in the sequence. Full pieces have
    sequences of their own, with negative numbers.

    Texts are encoded once, into a table in the shared work folder. All that
    reaches the driver is the number of pieces of each length.

    A NULL or empty text is its ``end_id`` alone. Repeated rows and rows without
    doc_id are packed like any other; an empty table gives no pieces. Columns
    other than doc_id and text are ignored.
    """
    spark, folder = docs.sparkSession, new_work_folder(docs.sparkSession, "packing")
    cut_documents(docs, tokenizer_file, size, end_id).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    row = ["doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids"]
    full = pieces.where(F.col("length") == size).select(
        *row, (-1 - F.shiftleft(F.col("part").cast("long"), 32) - F.col("nth")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    rest = pieces.where(F.col("length") < size)
    counts = rest.groupBy("length", "part").agg(F.count("*").alias("n"))
    plan = packing_plan({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, size)
    rules = spark.createDataFrame(plan, "length int, first long, sequence long, each long, offset long")
    rules = rules.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first", "sequence", "each", "offset"))).alias("rules"))
    # The pieces of a length are numbered through, part by part.
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    placed = rest.join(counts.select("length", "part", before.alias("before")).hint("shuffle_hash"), ["length", "part"]).join(F.broadcast(rules), "length")
    number = F.col("before") + F.col("nth")
    placed = placed.withColumn("number", number).withColumn("rule", F.element_at(F.filter("rules", lambda r: r["first"] <= F.col("number")), -1))
    among = F.col("number") - F.col("rule.first")
    return full.union(
        placed.select(
            *row,
            (F.col("rule.sequence") + F.expr("(number - rule.first) div rule.each")).alias("sequence_id"),
            (F.col("rule.offset") + among % F.col("rule.each") * F.col("length")).alias("offset"),
        )
    )
