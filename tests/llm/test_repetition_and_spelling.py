"""Packing into the fewest sequences, runs of repeated words and spelling variants, against plain versions of each."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmetrics.llm import fewest_sequences, jobs, periodic_runs, spelling, word_memory

# The columns that the operators make on their way, as columns of the input.
DOC = "doc_id long, text string, piece string, length string, runs int, word string, id int, n int"
# Made up for the tests: odd texts, with NULL, empty and very long ones.
ODD = [None, "", " ", "a", "a b c", "É é\t x\n\ny  z ", "x" * 50_000, "again " * 5_000, "🙂 " * 30, "x y\n" * 20]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "p", "l", 1, "w", 2, 3) for i, t in enumerate(texts)], DOC)


@pytest.fixture(scope="module")
def odd(spark):
    rows = table(spark, ODD)
    return rows.union(rows.where("doc_id = 4")).union(rows.where("doc_id = 4").withColumn("doc_id", F.lit(None).cast("long")))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOC)


def room_left(lengths, size):
    """The room left in each sequence by best-fit decreasing, piece by piece."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting)[1]] -= length
        else:
            rooms.append(size - length)
    return sorted(rooms)


def test_plan_is_best_fit_decreasing():
    draw = random.Random(1)
    for _ in range(150):
        size = draw.choice([8, 20, 64, 100])
        lengths = [draw.randint(1, draw.choice([size - 1, size // 3 + 1])) for _ in range(draw.randrange(1, 200))]
        counts, filled = Counter(lengths), Counter()
        plan = fewest_sequences.packing_plan(dict(counts), size)
        places = []
        for length, n in counts.items():
            for number in range(n):
                _, first, sequence, each, offset = max(r for r in plan if r[0] == length and r[1] <= number)
                places.append((sequence + (number - first) // each, offset + (number - first) % each * length, length))
        for sequence, offset, length in sorted(places):
            assert filled[sequence] == offset
            filled[sequence] += length
        assert sorted(size - n for n in filled.values()) == room_left(lengths, size)


def test_plan_stays_short():
    plan = fewest_sequences.packing_plan({length: 10**12 // length for length in range(1, 2048)}, 2048)
    assert len(plan) < 30 * 2048


def test_fewest_sequences_hold_every_token(spark, odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = fewest_sequences.pack_into_fewest(odd.repartition(3), path, size=64).toPandas()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 64 and (sequence.offset == sequence.length.cumsum() - sequence.length).all()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(ODD):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = pieces[pieces.doc_id == doc_id].sort_values("piece").drop_duplicates("piece")
        assert own.start.tolist() == list(range(0, len(ids), 64)) and b"".join(own.ids) == ids.tobytes()
    rest = [n for n in pieces.length if n < 64]
    assert pieces.sequence_id.nunique() == len(room_left(rest, 64)) + len(pieces) - len(rest)
    assert len(pieces[pieces.doc_id == 4]) == 2 and len(pieces[pieces.doc_id.isna()]) == 1
    assert fewest_sequences.pack_into_fewest(empty, path).count() == 0


def runs_by_hand(words):
    """Every run, by trying all periods at all places."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed_by_hand(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive_words(draw):
    """Stretches of few different words, some of them many times over and nested."""
    n, words = draw.choice([1, 2, 3, 5, 50]), []
    for _ in range(draw.randrange(1, 7)):
        stretch = [str(draw.randrange(n)) for _ in range(draw.randrange(1, draw.choice([3, 9, 30])))]
        if draw.random() < 0.3:
            stretch = stretch[:3] * draw.randrange(1, 6) + stretch
        words += stretch * draw.randrange(1, 12) + [str(draw.randrange(n)) for _ in range(draw.randrange(6))]
    return words


def test_all_runs_are_found(spark, odd, empty):
    draw = random.Random(2)
    texts = [draw.choice([" ", "\n", " \t"]).join(repetitive_words(draw)) for _ in range(600)] + [t for t in ODD if len(t or "") < 1000]
    docs = table(spark, texts)
    digests = {r.doc_id: r for r in jobs.periodic_run_digests(docs).collect()}
    for r in periodic_runs.collapse_periodic_runs(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        runs, digest = runs_by_hand(words), digests[r.doc_id]
        assert list(map(tuple, r.runs)) == runs and r.collapsed == collapsed_by_hand(words, runs)
        assert digest.n_runs == len(runs)
        assert digest.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert digest.collapsed_sha256 == hashlib.sha256(r.collapsed.encode()).hexdigest()
        start, length, period = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2])) if runs else (None,) * 3
        assert (digest.start, digest.length, digest.period) == (start, length, period)
        assert digest.exponent_milli == (1000 * length // period if runs else None)
    found = periodic_runs.collapse_periodic_runs(odd).collect()
    assert len(found) == odd.count() and {r.collapsed for r in found if r.doc_id == 7} == {"again"}
    assert periodic_runs.collapse_periodic_runs(empty).count() == 0


def test_spelling_variants(spark, odd, empty):
    draw = random.Random(3)
    base = ["banana", "bananna", "annanas", "éclair", "aaaaa", "straße", "l" * 3000, "Grüße"]
    letters, words = "abnzéÿßÉ", []
    for word in base * 20:
        for _ in range(draw.randrange(3)):
            i = draw.randrange(len(word))
            word = draw.choice([word[:i] + word[i + 1 :], word[:i] + draw.choice(letters) + word[i:], word[:i] + draw.choice(letters) + word[i + 1 :]])
        words += [word] * draw.choice([1, 2, 3, 4, 9, 40])
    draw.shuffle(words)
    texts = [" ".join(words[i::20]) + ", 5!" for i in range(20)]
    counts = Counter("".join(c.lower() if c.isascii() else c for c in w) for w in words)
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = defaultdict(set)
    for a in counts:
        for i in range(len(a)):
            for b in counts:
                if a != b and (a[:i] + a[i + 1 :] == b or len(a) == len(b) and a[:i] + a[i + 1 :] == b[:i] + b[i + 1 :]):
                    near[a].add(b)
                    near[b].add(a)
    form = {a: min(near[a], key=lambda b: (-counts[b], b)) for a in counts if near[a]}
    form = {a: b for a, b in form.items() if counts[b] >= 2 * counts[a]}
    assert len(form) > 10 and any(b in form for b in form.values())

    def root(word):
        return root(form[word]) if word in form else word

    found = {r.word: tuple(r)[1:] for r in spelling.group_spellings(table(spark, texts)).collect()}
    assert found == {a: (form.get(a), root(a), n, len(near[a]), counts.get(form.get(a))) for a, n in counts.items()}
    assert [r.word for r in spelling.group_spellings(odd).collect()] == ["again"]
    assert spelling.group_spellings(empty).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_same_ids(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    own, tokenizer = word_memory.RememberingBytePairs(path), Tokenizer.from_file(path)
    texts = [t or "" for t in ODD if len(t or "") < 100] + ["aaaaaaa aaaa", "ΑΣ ΣΑΣ. İ", "  x  y　z\x1c", "a\r\n\r\nb  ", "(x) 'tis, we'll!", "one two one"]
    for column in (texts[:5], texts, texts[::-1], ["a <|endoftext|>", "one"]):
        assert [x.tolist() for x in own.encode(pa.array(column))] == [tokenizer.encode(t, add_special_tokens=False).ids for t in column]
