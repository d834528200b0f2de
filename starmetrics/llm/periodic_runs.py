"""Find stretches of text that repeat themselves word by word, and collapse them to their first period.

All repeating passages of a batch of texts are compressed into one grammar by
Re-Pair: neighbours that occur together most often become a new symbol, again
and again. A run lies across the boundary between the two halves of some
symbol, so looking at each symbol once finds the runs of all its occurrences.
These are then carried to every place where the symbol stands, and what turns
out to be part of a longer run of the same period is merged into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.llm.words import NOT_SPACE, Words, hash_spans, in_parts, mix, utf8

# A run has at least so many words and holds its period so many times.
LEAST_WORDS = 24
LEAST_PERIODS = 3
# Whatever its period, at least so many words of a run stand there once more a period later.
RECURRING_WORDS = LEAST_WORDS - LEAST_WORDS // LEAST_PERIODS
# Periods that are tried at once.
BLOCK = 1_000_000

RUNS_SCHEMA = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def recurring_words(words: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Which words belong to a passage of ``RECURRING_WORDS`` words that occurs again in its row.

    No run holds any other word. ``words`` are hashes; ``row`` is the row of each word.
    """
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    last = RECURRING_WORDS - 1
    if len(words) <= last:
        return covered[:-1] > 0
    gram, n = words, 1
    while n < RECURRING_WORDS:
        gram, n = mix(gram[:-n] * np.uint64(3) + gram[n:]), 2 * n
    gram = mix(gram + row[:-last].astype(np.uint64))
    gram[row[:-last] != row[last:]] = 0
    ordered = np.sort(gram)
    again = ordered[1:][(ordered[1:] == ordered[:-1]) & (ordered[1:] > 0)]
    likely = np.zeros(1 << 20, dtype=bool)
    likely[(again >> np.uint64(44)).astype(np.int64)] = True
    at = np.flatnonzero(likely[(gram >> np.uint64(44)).astype(np.int64)])
    at = at[np.isin(gram[at], again)]
    covered[at] += 1
    covered[at + RECURRING_WORDS] -= 1
    return np.cumsum(covered)[:-1] > 0


def _peaks(weight: np.ndarray) -> np.ndarray:
    """The positions whose weight is above zero and above that of both neighbours; of equal neighbours, every other."""
    i = np.arange(len(weight))
    begins = np.concatenate(([True], weight[1:] != weight[:-1]))
    even = (i - np.maximum.accumulate(np.where(begins, i, 0))) % 2 == 0
    left, right = np.concatenate(([0], weight[:-1])), np.concatenate((weight[1:], [0]))
    return np.flatnonzero((weight > 0) & even & (weight >= left) & (weight >= right))


def grammar(text: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair over ``text``: every place of every symbol, as arrays of symbol, start, words of its first half, words.

    Each step turns the pairs that are more frequent than those next to them
    into symbols, all at once. When no pair repeats, what is left is joined two
    by two until each passage is one symbol. Symbols too short for a run are
    left out. ``passage`` numbers the passages that ``text`` is made of.
    """
    symbol, start, size, n_symbols, found = text.astype(np.int64), np.arange(len(text)), np.ones(len(text), np.int64), int(text.max()) + 1, []
    repeats = True
    while True:
        inner = passage[1:] == passage[:-1]
        if not inner.any():
            return tuple(np.concatenate(column) for column in zip(*found))
        if repeats:
            pairs, which, count = np.unique(np.where(inner, symbol[:-1] * n_symbols + symbol[1:], -1), return_inverse=True, return_counts=True)
            count[pairs < 0] = 0
            repeats = count.max() > 1
        if repeats:
            rank = np.empty(len(pairs), np.int64)
            rank[np.lexsort((mix(pairs.astype(np.uint64)), count))] = np.arange(1, len(pairs) + 1)
            at = _peaks(np.where(count > 1, rank, 0)[which])
            names, name = np.unique(which[at], return_inverse=True)
        else:
            at = _peaks(inner.astype(np.int64))
            names, name = at, np.arange(len(at))
        half, size[at] = size[at], size[at] + size[at + 1]
        symbol[at] = n_symbols + name
        n_symbols += len(names)
        long = size[at] >= LEAST_WORDS
        found.append((symbol[at][long], start[at][long], half[long], size[at][long]))
        kept = np.ones(len(symbol), dtype=bool)
        kept[at + 1] = False
        symbol, start, size, passage = symbol[kept], start[kept], size[kept], passage[kept]


class Matches:
    """How far two places of a text agree, from the numbers of its passages of 1, 2, 4, ... words."""

    def __init__(self, text: np.ndarray, longest: int):
        self.passages = [text]
        while 2 << len(self.passages) - 1 <= longest:
            last, n = self.passages[-1].astype(np.int64), 1 << len(self.passages) - 1
            self.passages.append(np.unique(last[:-n] * (last.max() + 1) + last[n:], return_inverse=True)[1].astype(np.int32))

    def alike(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether half of ``RECURRING_WORDS`` words that begin or end at ``i`` may equal those at ``j``."""
        level = (RECURRING_WORDS // 2).bit_length() - 1
        passages, back = self.passages[level], (1 << level) - 1
        same = lambda a, b: passages[np.clip(a, 0, len(passages) - 1)] == passages[np.clip(b, 0, len(passages) - 1)]
        return same(i, j) | same(i - back, j - back)

    def after(self, i: np.ndarray, j: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number of equal words from ``i`` and from ``j`` on, the latter before ``end``."""
        n = np.zeros(len(i), np.int64)
        for level in reversed(range(len(self.passages))):
            able = np.flatnonzero(j + n + (1 << level) <= end)
            same = self.passages[level][(i + n)[able]] == self.passages[level][(j + n)[able]]
            n[able[same]] += 1 << level
        return n

    def before(self, i: np.ndarray, j: np.ndarray, start: np.ndarray) -> np.ndarray:
        """The number of equal words that end before ``i`` and before ``j``, the former not before ``start``."""
        n = np.zeros(len(i), np.int64)
        for level in reversed(range(len(self.passages))):
            step = 1 << level
            able = np.flatnonzero(i - n - step >= start)
            same = self.passages[level][(i - n - step)[able]] == self.passages[level][(j - n - step)[able]]
            n[able[same]] += step
        return n


def _crossing_runs(matches: Matches, start: np.ndarray, half: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs across the boundary of each symbol, seen within it: its index, first word, end and period.

    In a run of period q across a boundary b, the words b - q and b are equal
    or b - 1 and b - 1 + q are, and so are many next to them.
    """
    n_periods = size // LEAST_PERIODS
    found = []
    cuts = np.searchsorted(np.cumsum(n_periods), np.arange(BLOCK, n_periods.sum() + BLOCK, BLOCK), side="right")
    for a, b in zip(np.concatenate(([0], cuts)), np.concatenate((cuts, [len(size)]))):
        n = n_periods[a:b]
        node = np.repeat(np.arange(a, b), n)
        q = np.arange(1, len(node) + 1) - np.repeat(np.cumsum(n) - n, n)
        boundary = (start + half)[node]
        for i in (boundary - q, boundary - 1):
            able = np.flatnonzero((i >= start[node]) & (i + q < (start + size)[node]))
            able = able[matches.alike(i[able], (i + q)[able])]
            at, period, own = i[able], q[able], node[able]
            first = at - matches.before(at, at + period, start[own])
            end = at + period + matches.after(at, at + period, (start + size)[own])
            long = end - first >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            found.append((own[long], first[long], end[long], period[long]))
    own, first, end, period = (np.concatenate(column) for column in zip(*found))
    order = np.lexsort((period, end, first, own))
    own, first, end, period = own[order], first[order], end[order], period[order]
    new = np.ones(len(own), dtype=bool)  # of the periods of one stretch, the smallest counts
    new[1:] = (own[1:] != own[:-1]) | (first[1:] != first[:-1]) | (end[1:] != end[:-1])
    return own[new], first[new], end[new], period[new]


def runs_of(text: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of the passages in ``text`` (word numbers from 0): start, length and period."""
    symbol, start, half, size = grammar(text, passage)
    order = np.argsort(symbol, kind="stable")
    symbol, start, half, size = symbol[order], start[order], half[order], size[order]
    _, example, places = np.unique(symbol, return_index=True, return_counts=True)
    if not len(example):
        return (np.empty(0, np.int64),) * 3
    own, first, end, period = _crossing_runs(Matches(text, int(size.max())), start[example], half[example], size[example])
    # From the first place of each symbol to all its places.
    n = places[own]
    place = np.repeat(example[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
    shift = start[place] - np.repeat(start[example[own]], n)
    first, end, period = np.repeat(first, n) + shift, np.repeat(end, n) + shift, np.repeat(period, n)
    # Within a period, a run that ends no later than one before it is part of that.
    order = np.lexsort((-end, first, period))
    first, end, period = first[order], end[order], period[order]
    reach = end + period * (len(text) + 1)
    whole = np.concatenate(([True], reach[1:] > np.maximum.accumulate(reach)[:-1])) if len(reach) else np.empty(0, bool)
    return first[whole], (end - first)[whole], period[whole]


def _collapse(data: np.ndarray, words: Words, dropped: np.ndarray) -> pa.Array:
    """Each row's words but those ``dropped``, joined by one space."""
    row, length = words.row(), words.end - words.start
    kept, n = np.flatnonzero(~dropped), length[dropped]
    inner = kept[:-1][row[kept[1:]] == row[kept[:-1]]]  # a kept word follows in the row
    taken, data = NOT_SPACE[data], data.copy()
    taken[np.repeat(words.start[dropped] - np.cumsum(n) + n, n) + np.arange(n.sum())] = False
    taken[words.end[inner]] = True
    data[words.end[inner]] = ord(" ")
    length[dropped] = 0
    length[inner] += 1
    ends = np.concatenate(([0], np.cumsum(length)))[words.first]
    return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[taken]))


def _runs_and_rest(column: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Each text's runs, and its words without the repetitions."""
    words, data = Words(column, NOT_SPACE), utf8(column)[0]
    hashes, row = hash_spans(data, words.start, words.end), words.row()
    at = np.flatnonzero(recurring_words(hashes, row))
    found = [np.empty(0, np.int64)] * 3
    if len(at):
        passage = np.cumsum(np.concatenate(([True], (np.diff(at) > 1) | (np.diff(row[at]) > 0))))
        found = runs_of(np.unique(hashes[at], return_inverse=True)[1], passage)
    first, length, period = at[found[0]], found[1], found[2]
    dropped = np.zeros(len(row) + 1, np.int64)
    np.add.at(dropped, first + period, 1)
    np.add.at(dropped, first + length, -1)
    order = np.lexsort((period, first))
    first, length, period = first[order], length[order], period[order]
    own = row[first]
    runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (first - words.first[own], length, period)], ["start", "length", "period"])
    ends = np.searchsorted(own, np.arange(len(column) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), runs), _collapse(data, words, np.cumsum(dropped)[:-1] > 0)


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """Find every run of repeated words in every text, and drop all but its first period.

    Words are separated by ASCII white space and compared as they are. A run is
    a stretch of at least 24 words in which words a period apart are equal, that
    holds its smallest period three times or more and that no neighbouring word
    continues. Returns for every row of ``docs`` doc_id, ``runs`` (start, length
    and period in words, by start, then by period) and ``collapsed``: the words
    that no run repeats, joined by single spaces.

    A NULL or empty text has no runs and an empty rest. Repeated rows and rows
    without doc_id are handled like any other; an empty table gives no rows.
    Columns other than doc_id and text are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *_runs_and_rest(batch.column("text"))], ["doc_id", "runs", "collapsed"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, RUNS_SCHEMA)
