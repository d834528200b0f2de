"""Byte-pair encoding that remembers words: a worker process encodes each of them once, not once per batch.

Most words of a batch occurred in an earlier one. Their ids stay in a table of
fixed size, where a word's hash names its only slot, so looking up a whole
batch takes a few array operations. Batches can then be small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex

from starmetrics.llm.byte_pairs import BytePairs
from starmetrics.llm.words import LOWER, hash_spans, utf8

SLOT_BITS = 22
# Remembered ids from which on a process starts anew.
MOST_IDS = 16_000_000


class Memory:
    """The ids of words by their hash; a word that takes another's slot displaces it."""

    def __init__(self):
        self.word = np.zeros(1 << SLOT_BITS, np.uint64)
        self.begin, self.length = np.zeros(1 << SLOT_BITS, np.int32), np.zeros(1 << SLOT_BITS, np.int32)
        self.ids = np.empty(0, np.uint32)


# Of this process, by vocabulary file.
_MEMORIES: dict[str, Memory] = {}


class RememberingBytePairs(BytePairs):
    """``BytePairs`` with equal results, for many batches in one process."""

    def __init__(self, path: str):
        super().__init__(path)
        self.path = path

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text of an Arrow column; a NULL has none."""
        data, offsets = utf8(column)
        if not len(data) or any(content in memoryview(data).tobytes() for content in self.special):
            yield from super().encode(column)
            return
        memory = _MEMORIES.get(self.path)
        if memory is None or len(memory.ids) > MOST_IDS:
            memory = _MEMORIES[self.path] = Memory()
        data = LOWER[data] if self.lowers else data
        start, end = self._chunks(data, offsets)
        first = np.searchsorted(start, offsets).tolist()
        words = hash_spans(data, start, end)
        slot = (words >> np.uint64(64 - SLOT_BITS)).astype(np.int32)
        begin, length = memory.begin[slot], memory.length[slot]
        at = np.flatnonzero(memory.word[slot] != words)
        if len(at):
            new, example, which = np.unique(words[at], return_index=True, return_inverse=True)
            example = at[example]
            text = memoryview(data)
            ids, n = self._encode_words([text[a:b].tobytes() for a, b in zip(start[example].tolist(), end[example].tolist())])
            places = (len(memory.ids) + np.cumsum(n) - n).astype(np.int32)
            begin[at], length[at] = places[which], n[which]
            memory.ids = np.concatenate((memory.ids, ids))
            slot = slot[example]
            memory.word[slot], memory.begin[slot], memory.length[slot] = new, places, n
        for a, b in zip(first[:-1], first[1:]):
            yield _joined(memory.ids, begin[a:b], length[a:b])

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and their number for each."""
        pattern = regex.compile(self.pattern)
        parts = [self._pieces(word, pattern) for word in words]
        number = {piece: i for i, piece in enumerate(dict.fromkeys(p for found in parts for p in found))}
        ids, bounds = self.merge(list(number))
        length, which = np.diff(bounds), np.array([number[p] for found in parts for p in found], np.int64)
        ends = np.concatenate(([0], np.cumsum(length[which])))[np.cumsum([0, *map(len, parts)])]
        return _joined(ids, bounds[which], length[which]), np.diff(ends).astype(np.int32)


def _joined(values: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Slices of ``values``, one after the other."""
    ends = np.cumsum(length)
    return values[np.repeat(begin - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]
