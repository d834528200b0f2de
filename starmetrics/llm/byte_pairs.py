"""Byte-pair encoding and decoding of whole texts with a public tokenizer's vocabulary.

A batch of texts is cut into chunks that encode independently, and each
different piece of text is merged once. All pieces of the batch are merged
together through a pair occurrence index: for every mergeable pair, the
positions where it stands. Pairs are merged in the order of their rank, and a
merge adds the pairs that it creates to their own lists. A new pair always ranks
behind the merge that made it, so one ascending pass gives the usual result.
"""

from __future__ import annotations

import heapq
import json
import re
import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.llm.words import LOWER, SPACE, hash_spans, in_parts, utf8

# How byte-level vocabularies split text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SHIFT = np.int64(32)
# Text that is encoded together: more of it repeats more words but takes more memory.
BATCH_BYTES = 16_000_000
# 1 for ASCII letters, 2 for ASCII punctuation but the apostrophe, which can begin a word ending.
_KIND = np.array([1 if chr(b).isalpha() and b < 128 else 2 if chr(b) in string.punctuation.replace("'", "") else 0 for b in range(256)], np.uint8)


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class BytePairs:
    """A byte-level BPE vocabulary, small enough to travel with a task."""

    def __init__(self, path: str):
        """Read a ``tokenizers`` JSON file whose model is byte-level BPE."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, vocab = spec["model"], spec["model"]["vocab"]
        steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        if model["type"] != "BPE" or steps[-1]["type"] != "ByteLevel" or steps[-1]["add_prefix_space"]:
            raise ValueError(f"{path} holds no byte-level BPE without a prefix space")
        normalizer = spec["normalizer"] or {}
        names = {n["type"] for n in normalizer.get("normalizers", [normalizer] if normalizer else [])}
        if not names <= {"NFC", "Replace", "Lowercase"}:
            raise ValueError(f"{path} normalizes text in an unknown way: {sorted(names)}")
        split = next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), None)
        self.pattern, self.drops_space = split or WORD_PATTERN, split is not None
        self.composes, self.lowers = "NFC" in names, "Lowercase" in names
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        characters, end = _byte_characters(), model["end_of_word_suffix"] or ""
        self.byte_id = np.array([vocab[c] for c in characters], np.int64)
        self.last_id = np.array([vocab[c + end] for c in characters], np.int64)
        byte_of = {c: b for b, c in enumerate(characters)}
        text = {i: bytes(byte_of[c] for c in token.removesuffix(end)) + b" " * bool(end and token.endswith(end)) for token, i in vocab.items() if token.encode() not in self.special}
        text |= {i: content for content, i in self.special.items()}
        self.token_bytes = [text.get(i, b"") for i in range(max(text) + 1)]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left = np.array([vocab[a] for a, _ in pairs], np.int64)
        self.right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        keys = (self.left << _SHIFT) + self.right
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]

    def _ranked(self, at: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions whose pair can be merged, in the order of their ranks, and these ranks."""
        key = (left << _SHIFT) + right
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = self.keys[found] == key
        at, rank = at[known], self.rank[found[known]]
        order = np.argsort(rank, kind="stable")
        return at[order], rank[order]

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all pieces in one array, and the offset of each piece."""
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        end = np.cumsum(length)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        token = self.byte_id[data]
        token[end - 1] = self.last_id[data[end - 1]]
        following = np.arange(1, len(token) + 1)
        following[end - 1] = -1
        before = np.arange(-1, len(token) - 1)
        before[end - length] = -1

        occurrences: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(at: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
            at, rank = self._ranked(at, left, right)
            if not len(at):
                return
            cut = [0, *(np.flatnonzero(rank[1:] != rank[:-1]) + 1).tolist(), len(at)]
            for r, a, b in zip(rank[cut[:-1]].tolist(), cut, cut[1:]):
                if r in occurrences:
                    occurrences[r].append(at[a:b])
                else:
                    occurrences[r] = [at[a:b]]
                    heapq.heappush(active, r)

        at = np.flatnonzero(following >= 0)
        add(at, token[at], token[at + 1])
        while active:
            r = heapq.heappop(active)
            lists = occurrences.pop(r)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            left, right, merged = self.left[r], self.right[r], self.merged[r]
            at = at[token[at] == left]
            second = following[at]
            whole = (second >= 0) & (token[second] == right)
            at, second = at[whole], second[whole]
            if left == right and len(at) > 1:  # of a run like "aaa", the first two merge
                at = np.unique(at)
                follows = np.concatenate(([False], following[at[:-1]] == at[1:]))
                run = np.maximum.accumulate(np.where(follows, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
                second = following[at]
            if not len(at):
                continue
            after = following[second]
            token[at], token[second], following[at] = merged, -1, after
            inner = after >= 0
            before[after[inner]] = at[inner]
            previous = before[at]
            previous = previous[previous >= 0]
            places = np.concatenate((previous, at[inner]))
            add(places, token[places], token[following[places]])
        kept = token >= 0
        return token[kept].astype(np.uint32), np.concatenate(([0], np.cumsum(kept)[end - 1])) if len(end) else np.zeros(1, np.int64)

    def _pieces(self, chunk: bytes, words: regex.Pattern) -> list[bytes]:
        """The words of a chunk, normalized, as the vocabulary splits them."""
        if chunk[chunk[:1] == b" " :].isalpha():  # ASCII letters only
            return [chunk]
        text = chunk.decode("utf-8")
        if self.composes and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        if self.lowers:
            text = text.lower() if text.isascii() else "".join(map(str.lower, text))
        return [p.encode() for p in words.findall(text)]

    def _chunks(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the parts of each row start and end that encode independently of each other.

        A part is a word with the white space character before it; longer runs
        of white space leave all but their last character to the part before.
        Punctuation next to an ASCII letter is a part of its own.
        """
        space, kind = SPACE[data], _KIND[data]
        starts = np.zeros(len(data) + 1, dtype=bool)
        starts[:-1][:-1] = space[:-1] & ~space[1:]
        starts[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = False  # the next row's first letter is not this row's
        starts[1:-1] |= kind[1:] * kind[:-1] == 2
        starts[offsets] = True
        starts[-1] = True
        bounds = np.flatnonzero(starts)
        start, end = bounds[:-1], bounds[1:]
        return (start + space[start], end) if self.drops_space else (start, end)

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text of an Arrow column; a NULL has none."""
        data, offsets = utf8(column)
        if any(content in memoryview(data).tobytes() for content in self.special):
            yield from self._encode_around_special(column)
            return
        if not len(data):
            yield from (np.empty(0, np.uint32) for _ in range(len(column)))
            return
        data = LOWER[data] if self.lowers else data
        start, end = self._chunks(data, offsets)
        first = np.searchsorted(start, offsets)
        _, example, chunk = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
        words, piece, pieces, n_pieces = regex.compile(self.pattern), {}, [], []
        view = memoryview(data)
        for a, b in zip(start[example].tolist(), end[example].tolist()):
            found = self._pieces(view[a:b].tobytes(), words)
            pieces += [piece.setdefault(p, len(piece)) for p in found]
            n_pieces.append(len(found))
        ids, offset = self.merge(list(piece))
        ids, ends = _gather(ids, offset[:-1], np.diff(offset), np.array(pieces, np.int64))
        bounds = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(n_pieces)))]
        start, length = bounds[:-1], np.diff(bounds)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            yield _gather(ids, start, length, chunk[a:b])[0]

    def _encode_around_special(self, column: pa.Array) -> Iterator[np.ndarray]:
        """As ``encode``, for texts that hold special tokens: what stands between them is encoded on its own."""
        special = re.compile("(" + "|".join(re.escape(c.decode()) for c in self.special) + ")")
        parts = [special.split(text or "") for text in column.to_pylist()]
        encoded = self.encode(pa.array([p for row in parts for p in row[::2]], pa.large_string()))
        for row in parts:
            yield np.concatenate([np.array([self.special[p.encode()]], np.uint32) if i % 2 else next(encoded) for i, p in enumerate(row)])

    def decode(self, ids: np.ndarray) -> str:
        """The text of the given ids, special tokens included."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _gather(values: np.ndarray, start: np.ndarray, length: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen slices of ``values`` one after the other, and where each ends."""
    first, length = start[which], length[which]
    ends = np.cumsum(length)
    return values[np.repeat(first - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)], ends


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every text and decode it again.

    Returns doc_id, n_tokens, the ids as ``ids`` (packed little-endian unsigned
    32-bit integers) and the ``decoded`` text for every row of ``docs`` (columns
    doc_id and text; others are ignored). A NULL text counts as empty and has no
    tokens. Repeated rows and rows without doc_id are encoded like any other.
    """
    vocabulary = BytePairs(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, BATCH_BYTES):
            ids = list(vocabulary.encode(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                    pa.array([vocabulary.decode(x) for x in ids], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids", "decoded"],
            )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string")
