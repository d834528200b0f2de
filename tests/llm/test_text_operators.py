"""Each text operator against a plain version of itself on small rows, odd ones included."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmetrics.llm import (
    byte_pairs,
    components,
    fingerprints,
    license_scan,
    near_duplicates,
    nearest_vectors,
    packing,
    personal_data,
    shards,
    toxicity,
    url_filter,
)

DOC = "doc_id long, text string, score string, hub int"
# Made up for the tests: odd texts, with a repeated row, a NULL id, and NULL, empty and very long texts.
ODD = [None, "", " ", "a", "a b c", "É é\t x\n\ny  z ", "<|endoftext|> a<|endoftext|>", "x" * 50_000, "don't 12.5 ½ 🙂🙂", "cc by"]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], DOC)


@pytest.fixture(scope="module")
def odd(spark):
    rows = table(spark, ODD)
    return rows.union(rows.where("doc_id = 4")).union(spark.createDataFrame([(None, "no id here", None, None)], DOC))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOC)


def near_copies(n=60):
    """Texts of one base text with more and more words replaced."""
    draw = random.Random(5)
    words = [f"w{draw.randrange(400)}" for _ in range(120)]
    out = []
    for i in range(n):
        copy = list(words if i % 3 else words[:70])
        for _ in range(i % 7):
            copy[draw.randrange(len(copy))] = f"n{draw.randrange(10**6)}"
        out.append(" ".join(copy))
    return out


def components_by_hand(texts, size, percent):
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 300])
def test_near_duplicates_lose_no_link(spark, block):
    texts = near_copies() + ODD
    found = near_duplicates.near_duplicate_components(table(spark, texts), 4, 85, block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components_by_hand(texts, 4, 85)


def test_near_duplicates_of_odd_rows(odd, empty):
    found = near_duplicates.near_duplicate_components(odd)
    assert found.count() == odd.count()
    assert found.where("doc_id is null and component_id is null").count() == 1
    assert near_duplicates.near_duplicate_components(empty).count() == 0


def test_similar_sets_share_a_signature():
    draw = np.random.default_rng(1)
    for n in (8, 40, 300, 2000):
        bounds = near_duplicates._int_bounds(3 * n)
        for _ in range(20):
            a = np.unique(draw.integers(0, 2**63, n, dtype=np.uint64))
            drop = int(0.19 * n)
            b = np.sort(draw.permutation(a)[drop:])
            assert np.intersect1d(*(near_duplicates.signatures(s, 80, bounds) for s in (a, b))).size


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {80: 80, 90: 80}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_equals_the_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    own, tokenizer = byte_pairs.BytePairs(path), Tokenizer.from_file(path)
    texts = [t or "" for t in ODD if len(t or "") < 100] + ["aaaaaaa aaaa", "ΑΣ ΣΑΣ. İ", "  x  y　z\x1c", "a\r\n\r\nb  ", "(x) 'tis, we'll!"]
    ids = list(own.encode(pa.array(texts)))
    assert [x.tolist() for x in ids] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    if name.startswith("byte"):
        assert [own.decode(x) for x in ids] == texts


def test_packing_keeps_every_token_once(odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(odd, path, size=64).toPandas()
    assert (pieces.groupby("sequence_id").length.sum() <= 64).all()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
    by_doc = pieces[pieces.doc_id == 7].sort_values("start")
    assert by_doc.length.sum() == by_doc.doc_tokens.iloc[0] and (by_doc.start == by_doc.length.cumsum() - by_doc.length).all()
    assert pieces[pieces.doc_id == 0].ids.tolist() == [b"\1\0\0\0"]
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(ODD):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        own = pieces[pieces.doc_id == doc_id].sort_values("start").drop_duplicates("start")
        assert b"".join(own.ids) == ids, doc_id
    assert packing.pack_documents(empty, path).count() == 0


def test_best_fit_takes_the_tightest_window():
    assert packing.best_fit_decreasing([6, 7, 3, 4, 10], 10) == [(2, 0), (1, 0), (1, 7), (2, 6), (0, 0)]


def test_fingerprints_follow_the_order_of_ids(odd, empty, spark):
    texts = near_copies(12)
    rows = fingerprints.fingerprint_documents(table(spark, texts)).collect()
    for r in rows:
        text, after = texts[r.doc_id], texts[(r.doc_id + 1) % len(texts)]
        assert r.edited_text == text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert len(rows) == len(texts)
    found = fingerprints.fingerprint_documents(odd).collect()
    assert len(found) == odd.count() and len({r.fingerprint for r in found if r.doc_id == 4}) == 1
    assert fingerprints.fingerprint_documents(empty).count() == 0


@pytest.mark.parametrize("block_rows", [20_000, 30])
def test_vector_search_is_exact(spark, block_rows):
    draw = np.random.default_rng(3)
    x = [draw.normal(0, 0.3, 8).tolist() for _ in range(150)]
    x[10:60] = [x[10]] * 50
    x[5], x[6], x[7] = None, [float("nan")] * 8, [None] * 8
    vectors = spark.createDataFrame(list(enumerate(x)), "vec_id long, embedding array<double>")
    found = nearest_vectors.top_matches(vectors, "vec_id % 20 = 0", 5, most_pivots=6, block_rows=block_rows).collect()
    q = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in enumerate(x) if i not in (5, 6, 7)}
    want = []
    for i in range(0, 150, 20):
        best = sorted((-int(q[i] @ v), j) for j, v in q.items() if j != i)[:5]
        want += [(i, k + 1, j, -s) for k, (s, j) in enumerate(best)]
    assert sorted(map(tuple, found)) == want
    assert nearest_vectors.top_matches(vectors.limit(0), "true").count() == 0


def test_shards_are_exact_and_repeatable(odd, empty, spark):
    docs = table(spark, [str(i) for i in range(101)])
    dealt = shards.shuffle_into_shards(docs, 4, block_rows=10).toPandas()
    counts = dealt.groupby("shard").slot.agg(["size", "nunique", "max"])
    assert sorted(counts["size"]) == [25, 25, 25, 26] and (counts["nunique"] == counts["size"]).all() and (counts["max"] + 1 == counts["size"]).all()
    again = shards.shuffle_into_shards(docs.repartition(3), 4, block_rows=10).toPandas()
    assert sorted(map(tuple, again.values)) == sorted(map(tuple, dealt.values))
    assert shards.shuffle_into_shards(odd).count() == odd.count() and shards.shuffle_into_shards(empty).count() == 0


def test_shards_hold_whole_rows(spark, odd):
    docs = odd.withColumn("source", F.lit("web")).union(odd.withColumn("source", F.lit(None)))
    dealt = shards.shuffle_into_shards(docs, 4)
    assert dealt.columns == [*docs.columns, "shard", "slot"]
    whole = dealt.select(docs.columns)
    assert whole.exceptAll(docs).count() == 0 and docs.exceptAll(whole).count() == 0
    tagged = docs.withColumn("tags", F.create_map("source", "score")).where("source is not null")
    assert shards.shuffle_into_shards(tagged, 4).where("tags['web'] is not distinct from score").count() == tagged.count()


def test_communication_matrix_has_the_given_sums(spark):
    sent = [r.sent for r in shards.communication_matrix(spark, [7, 0, 900, 30], [400, 500, 37], 1).orderBy("source").collect()]
    assert [sum(r) for r in sent] == [7, 0, 900, 30] and np.sum(sent, axis=0).tolist() == [400, 500, 37]


def test_personal_data(spark, odd, empty):
    # Made up for the test: no address, card or account below is real.
    texts = ["a@b.c_d@e.f", "1.2.3.4 256.1.1.1", "71.129.171.132 4815819516090933", "🙂 +49 (30) 1234-5678", "GB82 WEST 1234 5698 7654 32", "ssn 123-45-6789", "123-45-6789"]
    found = personal_data.find_personal_data(table(spark, texts)).orderBy("doc_id").select(personal_data.span_list(F.col("spans"))).collect()
    assert [r[0] for r in found] == ["email:0:5,email:5:11", "ip:0:7", "ip:0:14,card_number:15:31", "phone:2:20", "iban:0:27", "social_security:4:15", ""]
    hidden = personal_data.redact_personal_data(table(spark, texts)).orderBy("doc_id").collect()
    assert hidden[1].text == "<IP> 256.1.1.1" and hidden[2].text == "<IP> <CARD_NUMBER>" and hidden[6].text == texts[6]
    assert personal_data.redact_personal_data(odd).exceptAll(odd).count() == 0
    assert personal_data.find_personal_data(empty).count() == 0


def test_account_numbers_end_before_the_next_word(spark):
    # Published sample numbers, in sentences made up for the test.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"
    texts = [f"{german} Betrag", f"{german} BIC: X", f"an {german} 2024", f"{british} {german} EUR", f"FR12 NR {german} UND MEHR TEXT", f"{german}7"]
    hidden = personal_data.redact_personal_data(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in hidden] == ["<IBAN> Betrag", "<IBAN> BIC: X", "an <IBAN> 2024", "<IBAN> <IBAN> EUR", "FR12 NR <IBAN> UND MEHR TEXT", texts[5]]


def test_license_phrases_and_notices(spark, odd, empty):
    texts = ["CC BY cc-by, General Public  License", "x All rights reserved", "released under, the MIT license.", "released under the license", "Licensed under the fine Apache License, Version 2.0"]
    rows = license_scan.scan_licenses(table(spark, texts)).orderBy("doc_id").collect()
    assert [[(s.first_word, s.label) for s in r.spans] for r in rows] == [[(0, "cc-by"), (2, "cc-by"), (4, "gpl")], [(1, "reserved")], [(0, "mit")], [], [(0, "apache-2.0")]]
    found = license_scan.scan_licenses(odd).collect()
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    assert len(found) == odd.count() and all(r.n_words == len(split.findall(ODD[r.doc_id] or "")) for r in found if r.doc_id is not None)
    assert license_scan.scan_licenses(empty).count() == 0


def test_urls_follow_rules_then_templates(spark):
    rules = {"org/": "allow", "a.org/x/": "block", "com/de/": "block"}
    urls = ["http://WWW.A.org/x/1?q", "http://a.org", "https://b.org/x/", "b.com/de/", None, "ftp://h.com/de/5#t", "http://xorg/"]
    urls += [f"http://s{i % 9}.com/de/{i}" for i in range(40)] + ["http://new.net/de/7", "http://new.net/en/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got[0] == ("www.a.org", "/x/1", "a.org/x/", "block") and got[1][:3] == ("a.org", "", None)
    assert got[2][2:] == ("org/", "allow") and got[3] == got[4] == ("", "", None, "allow") and got[5][2:] == ("com/de/", "block")
    assert got[6][2] is None and got[47][3] == "block" and got[48][3] == "allow" and len(got) == len(urls)
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_toxicity_learns_stems(spark, odd, empty):
    # Made up for the test: "grumf" stands for an insult with changing endings.
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("aeioulmnrst") for _ in range(6))
    texts = [" ".join(word() for _ in range(40)) + (f" grumf{word()} {word()} grumf{word()}" if i % 4 == 0 else "") for i in range(240)]
    docs = table(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity_model(docs, labels, F.col("doc_id") < 160)
    scores = toxicity.score_documents(docs.where("doc_id >= 160"), model).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scores) >= 78
    assert toxicity.without_toxic(docs, model).where("doc_id % 4 = 0").count() <= 2
    assert toxicity.score_documents(odd, model).where("score between 0 and 1").count() == odd.count()
    assert toxicity.score_documents(odd, toxicity.fit_toxicity_model(empty, labels)).count() == odd.count()


def test_pipeline_stages_keep_clean_documents(spark, scratch):
    import corpus_pipeline

    # Made up for the test, the address included.
    texts = near_copies(9) + ["write to a.b@mail.example.com today", None, ""]
    docs = table(spark, texts).withColumn("n_chars", F.length("text"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.select("doc_id", F.lit(0).alias("toxic")).write.parquet(f"{scratch}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "score", "hub", "n_chars"], name
    groups = {g for _, g in components_by_hand(texts, 5, 80).values()}
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == groups and kept[9].text == "write to <EMAIL> today" and kept[9].n_chars == len(kept[9].text)
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == groups


def test_pipeline_keeps_texts_with_repeated_or_missing_ids(spark, scratch):
    import corpus_pipeline

    # Made up for the test.
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcd")
    rows = [(7, one), (7, two), (7, two), (8, one + " more"), (None, three), (None, three), (None, four), (None, two), (9, ""), (10, "")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(7, one), (7, two), (None, three), (None, four), (9, ""), (10, "")]))


def test_label_model_learns_from_votes_alone():
    """Made-up votes on texts in two languages: three voters know each, and a seventh repeats the second."""
    draw = np.random.default_rng(6)
    truth, language = draw.random(20_000) < 0.3, draw.integers(0, 2, 20_000)
    toxic, clean = np.array([0.7, 0.6, 0.8, 0.7, 0.5, 0.75]), np.array([0.01, 0.03, 0.02, 0.01, 0.02, 0.02])
    able = language[:, None] == np.arange(6) // 3
    votes = able & (draw.random((len(truth), 6)) < np.where(truth[:, None], toxic, clean))
    votes = np.column_stack((votes, votes[:, 1]))
    toxic, clean = (np.append(rates, rates[1]) / 2 for rates in (toxic, clean))
    belief = toxicity.label_probabilities(votes, toxic * 0.7, clean * 1.4, 0.3, truth[~votes.any(axis=1)].mean())
    assert ((belief > 0.5) == truth).mean() > 0.95
    # The model's own count of how often each voter fires on toxic texts is closer than what it was told.
    assert np.abs(votes.T @ belief / belief.sum() - toxic).max() < 0.3 * toxic.max() * 0.5
    # The repeated voter and its double weigh less than two voters that agree by themselves.
    same, different = ((votes == np.isin(np.arange(7), voters)).all(axis=1) for voters in ([1, 6], [0, 2]))
    assert belief[same].mean() < belief[different].mean()


# The base patterns in Python, with the checks that follow them.
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def base_spans_by_hand(text):
    spans = []
    for rank, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in m[0] if d.isdigit()]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
            fits = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False, "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}
            if fits[kind]:
                spans.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s[2] for s in sorted(spans))


def test_base_spans_equal_the_plain_patterns(spark):
    """Random texts made up for the test, and long ones full of matches."""
    draw = random.Random(8)
    pieces = ["@", ".", "-", " ", "+", "a", "b.c", "12", "7", "0", "255", "4111 1111 1111 1111", "1.2.3.4", "x@y.z", "(", ")", "+49 30 1234567", "é", "🙂"]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(1, 40))) for _ in range(3000)]
    texts += ["x@y.zz 1.2.3.4, " * 1500, "12 7 " * 100_000]
    rows = personal_data.find_personal_data(table(spark, texts)).select("doc_id", personal_data.span_list(F.col("base_spans")).alias("found")).collect()
    assert len(rows) == len(texts) and all(r.found == base_spans_by_hand(texts[r.doc_id]) for r in rows)


def test_columns_of_the_input_come_through(spark, scratch):
    import corpus_pipeline

    # Made up for the test.
    rows = spark.createDataFrame([(1, "mail a@b.example now", "h", "s", "b", "k", "r", 3)], "doc_id long, text string, has_digit string, spans string, base_spans string, document_key string, row string, n_chars int")
    for _, stage in corpus_pipeline.STAGES[1:3]:
        rows = stage(spark, rows, scratch)
    assert [tuple(r) for r in rows.collect()] == [(1, "mail <EMAIL> now", "h", "s", "b", "k", "r", 16)]


def test_deep_rules_teach_their_own_branch_only(spark):
    """Made-up hosts; only the urls below /shop/item/ads are blocked, on one host, by a rule."""
    urls = [f"http://a.com/shop/item/{kind}/{i}/x" for kind in ("ads", "toys", "books") for i in range(40)]
    urls += ["http://a.com/shop/item", "http://a.com/shop/item/new/1/x", "http://b.com/shop/item/toys/1/x", "http://c.com/other"]
    rules = {"a.com/shop/item/ads/1": "block", "a.com/shop/item/toys/1": "allow", "a.com/shop/item/books/": "allow"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert {r.verdict for i, r in found.items() if "/ads/" in urls[i]} == {"block"}
    assert {r.verdict for i, r in found.items() if "/ads/" not in urls[i]} == {"allow"}
    assert found[2].rule is None and found[2].block_share > 0.5 > found[42].block_share
