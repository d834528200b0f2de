"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

Splitting and hashing work on a whole Arrow batch, so a Python task spends its
time in numpy loops instead of on one Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_SPACE = ~SPACE

LETTER = np.zeros(256, dtype=bool)
LETTER[ord("a") : ord("z") + 1] = True
LETTER[128:] = True

LETTER_OR_DIGIT = LETTER.copy()
LETTER_OR_DIGIT[ord("0") : ord("9") + 1] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Keeps the first k bytes of a little-endian 8-byte load.
FIRST_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)

_M1 = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    h = (h ^ (h >> _HALF)) * _M1
    h = (h ^ (h >> _HALF)) * _M1
    return h ^ (h >> _HALF)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each row's offset into them; a NULL row is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or len(offsets) == 0:
        return np.empty(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def in_parts(batches: Iterator[pa.RecordBatch], n_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in parts with about ``n_bytes`` of text, so that arrays over its words stay small."""
    for batch in batches:
        ends, first = utf8(batch.column("text"))[1][1:], 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            after = max(first + 1, int(np.searchsorted(ends, before + n_bytes, side="right")))
            yield batch.slice(first, after - first)
            first = after


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch ``data[start:end]``."""
    length = end - start
    out = mix(length.astype(np.uint64) + np.uint64(1))
    if not len(out):
        return out
    load = eight_bytes(data)
    out = mix(out ^ load(start, length))
    live = np.flatnonzero(length > 8)
    at = start[live] + 8
    while len(live):
        left = end[live] - at
        out[live] = mix(out[live] ^ load(at, left))
        live, at = live[left > 8], at[left > 8] + 8
    return out


def eight_bytes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of positions and lengths: the first bytes (8 at most) from each position as one number."""
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    windows = np.lib.stride_tricks.as_strided(padded, (len(padded) - 7, 8), (1, 1))
    return lambda at, n_bytes: windows[at].view(np.uint64).ravel() & FIRST_BYTES[np.minimum(n_bytes, 8)]


class Words:
    """The maximal runs of ``word_bytes`` in every row, A-Z taken as a-z.

    ``first[i]:first[i + 1]`` are row i's words; ``start`` and ``end`` are byte
    positions in ``data``.
    """

    def __init__(self, column: pa.Array, word_bytes: np.ndarray):
        raw, self.offsets = utf8(column)
        self.data = LOWER[raw]
        inside = word_bytes[self.data]
        previous, following = np.zeros_like(inside), np.zeros_like(inside)
        previous[1:], following[:-1] = inside[:-1], inside[1:]
        filled = self.offsets[1:] > self.offsets[:-1]
        previous[self.offsets[:-1][filled]] = False
        following[self.offsets[1:][filled] - 1] = False
        self.start = np.flatnonzero(inside & ~previous)
        self.end = np.flatnonzero(inside & ~following) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    def row(self) -> np.ndarray:
        """The row each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.start, self.end)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values without repeats."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Each row's set of ``size``-word shingles as sorted 64-bit hashes.

    Words are runs of anything but ASCII white space. A row with fewer words has
    its whole word sequence as its only shingle; one without words has none.
    """
    words = Words(column, NOT_SPACE)
    h = words.hashes()
    n = max(0, len(h) - size + 1)
    shingles = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        shingles = mix(shingles + h[i : i + n] + np.uint64(i + 1))
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            out.append(distinct(shingles[a : b - size + 1]))
        else:
            whole = np.zeros(min(1, b - a), dtype=np.uint64)
            for i in range(a, b):
                whole = mix(whole + h[i] + np.uint64(i - a + 1))
            out.append(whole)
    return out
