"""Pack tokenized documents into sequences of a fixed length with little padding."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.llm.byte_pairs import BATCH_BYTES, BytePairs
from starmetrics.llm.words import in_parts

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
# Last pieces that are read back and returned at once.
REST_ROWS = 2000


class OpenWindows:
    """Partly filled windows, found by the room that they have left.

    A segment tree over the room counts the windows below each node, so the
    tightest window that still takes a piece is found in one walk down.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, window: int) -> None:
        if room:
            self.windows[room].append(window)
            self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the room and number of the tightest window for ``length``, if there is one."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: go on to the right of its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.windows[room].pop()


def best_fit_decreasing(lengths: list[int], size: int) -> list[tuple[int, int]]:
    """The window and the offset in it for each length: longest first, each into the tightest open window."""
    places, windows, n_windows = [(0, 0)] * len(lengths), OpenWindows(size), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = windows.take(lengths[i])
        if found is None:
            found, n_windows = (size, n_windows), n_windows + 1
        room, window = found
        places[i] = window, size - room
        windows.add(room - lengths[i], window)
    return places


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut and pack the tokens of every document, each followed by ``end_id``, into sequences of ``size``.

    Overlong documents first fill whole sequences; what remains of each goes
    by best-fit decreasing. Each partition of ``docs`` packs its own documents,
    so nothing is gathered in one place; the numbers of its sequences start at
    its own number times 2^32. The ids of last pieces wait for their places in
    a temporary file of the task, and only their lengths in memory.
    Returns one row per piece: doc_id, start (tokens of the document before it),
    length, ids (packed as little-endian unsigned 32-bit numbers), doc_tokens
    (``end_id`` included), sequence_id and offset in the sequence.

    A NULL or empty text is its ``end_id`` alone. Repeated rows and rows without
    doc_id are packed like any other; an empty table gives no pieces. Columns
    other than doc_id and text are ignored.
    """
    vocabulary = BytePairs(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, n_windows, rest = TaskContext.get().partitionId() << 32, 0, []
        with tempfile.TemporaryFile() as rest_ids:
            for batch in in_parts(batches, BATCH_BYTES):
                whole = []
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), vocabulary.encode(batch.column("text"))):
                    ids = np.append(ids, end_id).astype("<u4")
                    for start in range(0, len(ids), size):
                        piece = ids[start : start + size]
                        if len(piece) == size:
                            whole.append((doc_id, start, size, piece.tobytes(), len(ids), base + n_windows, 0))
                            n_windows += 1
                        else:
                            rest.append((doc_id, start, len(piece), len(ids)))
                            rest_ids.write(piece.tobytes())
                yield _pieces(whole)
            places = best_fit_decreasing([row[2] for row in rest], size)
            rest_ids.seek(0)
            for i in range(0, len(rest), REST_ROWS):
                yield _pieces(
                    [
                        (doc_id, start, length, rest_ids.read(4 * length), doc_tokens, base + n_windows + window, offset)
                        for (doc_id, start, length, doc_tokens), (window, offset) in zip(rest[i : i + REST_ROWS], places[i : i + REST_ROWS])
                    ]
                )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, PIECE_SCHEMA)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names)
