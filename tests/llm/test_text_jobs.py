"""What the ready-to-run text jobs return, column by column, against plain versions over a small folder of tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmetrics.llm import jobs, license_scan, shards
from tests.llm.test_text_operators import ODD, base_spans_by_hand, components_by_hand, near_copies

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LICENSE_PIECES = ["CC BY", "cc-by", "by", "general", "Public", "license", "General Public\nLicense", "all", "All rights reserved.", "é", "12", "the", ",", "K"]


def texts():
    """Made up for the tests: near copies, odd texts, license phrases, personal data and one text of many sequences."""
    draw = random.Random(4)
    licensed = [" ".join(draw.choices(LICENSE_PIECES, k=draw.randrange(1, 30))) for _ in range(60)]
    private = ["a@b.cc 1.2.3.4 +49 30 1234567 4111 1111 1111 1111", "x 999.1.1.1 4111111111111112"]
    return near_copies(30) + ODD + licensed + private + ["long text " * 4000]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("text-jobs"))
    spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    draw = np.random.default_rng(2)
    vectors = [(i, draw.normal(0, 0.2, 6).tolist() if i % 7 else None) for i in range(1, 450)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>").write.parquet(f"{path}/embeddings.parquet")
    return path


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r.asDict() for r in rows}
    assert len(found) == len(rows) == len(texts())
    return found


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_license_phrases(spark, folder):
    found = by_id(jobs.license_job(spark, folder))
    for i, text in enumerate(texts()):
        w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for p, label in license_scan.PHRASES.items() for at in range(len(w)) if w[at : at + len(p.split())] == p.split()]
        row, starts = found[i], [at for at, _ in places]
        assert (row["n_words"], row["n_base"]) == (len(w), len(places))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        labels = {label for _, label in places}
        assert row["base_labels"] == ",".join(sorted(labels)) and labels <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_notices_with_changed_words(spark):
    cases = {
        "Licensed under the Apache Licence Version 2.0": ["apache-2.0"],
        "released under an MIT license": ["mit"],
        "licensed under CC BY-NC-4.0": ["cc-by", "cc-by-nc-4.0"],
        "under the terms of the GNU General Public License": ["gpl"],
        "under the terms of the GNU Lesser General Public License": ["gpl", "lgpl"],
        "released under the new license": [],
        "the license was released under pressure": [],
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r.doc_id: sorted(s.label for s in r.spans) for r in license_scan.scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())


def test_shards(spark, folder):
    found, slots = by_id(jobs.sharding_job(spark, folder)), defaultdict(list)
    for i, text in enumerate(texts()):
        data, row = (text or "").encode(), found[i]
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(data) + 16, zlib.crc32(data), "rows", None)
        slots[row["shard"]].append(row["slot"])
    assert set(slots) <= set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(len(slots[i]) for i in range(40)) <= 1


@pytest.mark.parametrize("total,good,drawn", [(50, 20, 10), (400, 390, 30), (1000, 3, 500), (7, 7, 3), (12, 0, 5)])
def test_draws_follow_the_hypergeometric_law(spark, total, good, drawn):
    """Evenly spaced random numbers must give every count as often as its probability says."""
    n = 20_000
    long = lambda x: F.lit(x).cast("long")
    draw = shards.hypergeometric(long(total), long(good), long(drawn), (F.col("id") + 0.5) / n)
    counts = dict(spark.range(n).select(draw.alias("k")).groupBy("k").count().collect())
    for k in range(drawn + 1):
        exact = math.comb(good, k) * math.comb(total - good, drawn - k) / math.comb(total, drawn)
        assert abs(counts.pop(k, 0) - n * exact) <= 1.01
    assert not counts


def test_personal_data(spark, folder):
    found = by_id(jobs.personal_data_job(spark, folder))
    for i, text in enumerate(texts()):
        spans, row = base_spans_by_hand(text or ""), found[i]
        assert row["base_sha256"] == sha256(spans.encode())
        assert all(row[f"n_{kind}"] == spans.count(f"{kind}:") for kind in ("email", "ip", "card", "phone"))


def test_near_duplicates(spark, folder):
    found = by_id(jobs.near_duplicate_job(spark, folder))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == components_by_hand(texts(), 4, 85)


@pytest.mark.parametrize("job,end", [(jobs.packing_job, 1), (jobs.fewest_sequences_job, 0)])
def test_packed_pieces(spark, folder, job, end):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in job(spark, folder).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for i, text in enumerate(texts()):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end], 0
        for number, row in enumerate(sorted(pieces[i], key=lambda r: r.start)):
            assert row.start == at and row.ids_crc32 == zlib.crc32(packed(ids[at : at + row.length]))
            assert row.doc_tokens == len(ids) if end else row.piece == number and row.length == min(2048, len(ids) - at)
            at += row.length
        assert at == len(ids)
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_encoded_documents(spark, folder):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    found = by_id(jobs.encoding_job(spark, folder))
    for i, text in enumerate(texts()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        assert found[i] == {"doc_id": i, "n_tokens": len(ids), "ids_sha256": sha256(packed(ids)), "decoded_sha256": sha256(decoded)}


def test_fingerprints(spark, folder):
    found, of_text = by_id(jobs.fingerprint_job(spark, folder)), defaultdict(set)
    whole = [t or "" for t in texts()]
    for i, text in enumerate(whole):
        row, half = found[i], len(text) // 2
        following = whole[(i + 1) % len(whole)]
        edited = text[: len(text) - half] + following[:half]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), sha256(edited.encode()))
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
        of_text[text].add(row["fingerprint"])
        of_text[edited].add(row["edited_fingerprint"])
    assert all(len(prints) == 1 for prints in of_text.values())


def test_vector_search(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding is not null").collect()
    q = {r.vec_id: np.floor(1024 * np.array(r.embedding)).astype(int) for r in rows}
    want = []
    for i in (i for i in q if i % 100 == 0):
        best = sorted((-int(q[i] @ v), j) for j, v in q.items() if j != i)[:10]
        want += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    assert len(want) == 40 and sorted(map(tuple, jobs.vector_search_job(spark, folder).collect())) == sorted(want)
