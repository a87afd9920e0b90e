"""Toxicity, domain score, licence notices, vectors, archives and quotes on made-up input."""

import base64
import gzip
import hashlib
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

import corpus_pipeline
from shopcost.llm import domain_score, licenses, quotes, toxicity, vector_links, web_archive

WORDS = [f"word{k}" for k in range(300)]


def sentence(rng, extra=(), n=80):
    words = [rng.choice(WORDS) for _ in range(n)] + list(extra)
    rng.shuffle(words)
    return " ".join(words)


def test_toxicity_on_held_out_texts(spark):
    """The marked words stand in for insults; the texts are made up for the test."""
    rng = random.Random(5)
    rows = [(k, sentence(rng, ["blargh", "zounds"] if k % 4 == 0 else []), int(k % 4 == 0)) for k in range(1200)]
    docs = spark.createDataFrame(rows + [(5000, None, 0), (5001, "", 0), (5002, "?!", 0)], "doc_id long, text string, truth int")
    labels = docs.where("doc_id < 800").select("doc_id", F.col("truth").alias("toxic")).union(
        spark.createDataFrame([(801, None), (802, 7)], "doc_id long, toxic int"))
    scored = toxicity.score(docs, toxicity.fit(docs, labels)).collect()
    held_out = [r for r in scored if 800 <= r.doc_id < 1200]
    assert np.mean([(r.toxicity >= 0.3) == bool(r.truth) for r in held_out]) > 0.98
    assert all(0 <= r.toxicity < 0.3 for r in scored if r.doc_id >= 5000)
    only = toxicity.score(docs, toxicity.fit(docs, labels.where("toxic = 0")))
    assert only.select("toxicity").distinct().count() == 1


def test_many_rare_toxic_words(spark):
    """Each made-up insult stands in about 13 of 4000 labelled texts, which are made up too."""
    rng = random.Random(9)
    rows = [(k, sentence(rng, [f"insult{rng.randrange(150)}"] if k % 2 else [], 20)) for k in range(4400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit(docs, docs.where("doc_id < 4000").selectExpr("doc_id", "doc_id % 2 as toxic"))
    found = toxicity.score(docs.where("doc_id >= 4000"), model).collect()
    assert np.mean([(r.toxicity >= 0.5) == bool(r.doc_id % 2) for r in found]) > 0.95


def test_few_or_one_sided_labels_keep_clean_documents(spark, scratch):
    """The marked words stand in for insults; the texts are made up for the test."""
    rng = random.Random(8)
    docs = spark.createDataFrame([(k, sentence(rng, ["blargh", "zounds"] * 4 if k % 4 == 0 else []))
                                  for k in range(400)], "doc_id long, text string")
    toxic, clean = ([(k, int(k % 4 == 0)) for k in range(400) if (k % 4 == 0) == c] for c in (True, False))
    for n, labels in enumerate([[], clean[:50], toxic[:50], clean[:1] + toxic[:1]]):
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/{n}/labels.parquet")
        assert corpus_pipeline.drop_toxic(spark, docs, f"{scratch}/{n}").count() == 400
    for start in range(0, 60, 10):  # ten toxic labels, whichever they are
        labels = spark.createDataFrame(clean[:90] + toxic[start:start + 10], "doc_id long, toxic int")
        model = toxicity.fit(docs, labels)
        assert toxicity.informed(model)
    kept = toxicity.score(docs, model).where("toxicity < 0.3")
    assert kept.where("doc_id % 4 > 0").count() > 290 and kept.where("doc_id % 4 = 0").count() < 10


def test_texts_like_the_target_have_the_smaller_difference(spark):
    rng = random.Random(6)
    rows = [(k, sentence(rng, ["spline", "lathe"] * 20 if k % 3 == 0 else [])) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in domain_score.score(
        docs, docs.where("doc_id % 3 = 0 and doc_id < 300").select("doc_id")).collect()}
    near, far = (np.array([found[k].difference for k in range(300, 600) if (k % 3 == 0) == same])
                 for same in (True, False))
    assert (near[:, None] < far).mean() > 0.95


def losses_by_hand(texts, chosen):
    """Loss per word of each text under a pair model of the chosen texts, from plain dictionaries."""
    rows = [["", *re.findall(r"\w+", (t or "").lower()), ""] for t in texts]
    model = [r for r, c in zip(rows, chosen, strict=True) if c and len(r) > 2]
    words = Counter(w for r in model for w in r[1:])
    pairs = Counter(p for r in model for p in pairwise(r))
    size = sum(words.values()) + len({w for r in rows if len(r) > 2 for w in r})
    prior = domain_score.PRIOR
    return [-np.mean([np.log((pairs[v, w] + prior * (words[w] + 1) / size) / (words[v] + prior))
                      for v, w in pairwise(r)]) if len(r) > 2 else 0.0 for r in rows]


def test_domain_losses_match_plain_counts_in_one_and_many_blocks(spark, monkeypatch):
    rng = random.Random(16)
    texts = [sentence(rng, [f"rare{k}"], rng.randrange(1, 60)) for k in range(200)] + [None, "", " ?!", "Alone", "alone"]
    ids = [None if k % 50 == 7 else k // 2 if k < 20 else k for k in range(len(texts))]  # some repeat or lack
    docs = spark.createDataFrame(list(zip(ids, texts, texts, strict=True)), "doc_id long, text string, block string")
    for block, listed in ((1 << 23, range(0, 90, 3)), (500, range(0, 90, 3)), (500, [])):
        monkeypatch.setattr(domain_score, "BLOCK", block)
        targets = spark.createDataFrame([(k,) for k in [*listed, *listed, None, 9999]], "doc_id long")
        found = domain_score.score(docs, targets).collect()
        chosen = [k is not None and k in listed for k in ids]
        expected = sorted((-1 if k is None else k, round(t, 9), round(e, 9)) for k, t, e in zip(
            ids, losses_by_hand(texts, chosen), losses_by_hand(texts, [True] * len(texts)), strict=True))
        got = sorted((-1 if r.doc_id is None else r.doc_id, round(r.target_loss, 9), round(r.background_loss, 9))
                     for r in found)
        assert np.allclose(got, expected, atol=1e-8)


def test_notices_with_and_without_errors(spark):
    texts = {
        1: "Released under the MIT License. Or: under-the-mit-license!", 2: "released under the mit licence",
        3: "thunder the mit license", 4: "Apache License, Version 2", 5: "apche licence version 2", 6: "CC BY-NC", 7: "cc by nd",
        8: None, 9: "", 10: "é under the mit license", 11: "x " * 50_000 + "cc by nc",
    }
    found = {r.doc_id: r for r in licenses.find_notices(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    places = {k: [(m.label, m.first_word, m.edits) for m in r.found] for k, r in found.items()}
    assert places == {1: [("mit", 1, 0), ("mit", 6, 0)], 2: [("mit", 1, 1)], 3: [], 4: [("apache-2", 0, 0)],
                      5: [("apache-2", 0, 2)], 6: [("cc-by-nc", 0, 0)], 7: [], 8: [], 9: [], 10: [("mit", 1, 0)],
                      11: [("cc-by-nc", 50_000, 0)]}
    assert found[1].n_words == 10 and found[8].n_words == 0


def test_vectors_match_brute_force_in_blocks_and_cells(spark, monkeypatch):
    rng = np.random.default_rng(7)
    x = np.repeat(rng.standard_normal((150, 32)), 4, axis=0)
    x += rng.standard_normal(x.shape) * np.tile([0, 0, 0.1, 0.25], 150)[:, None]
    rows = [(k, [float(v) for v in row], k // 4 % 3) for k, row in enumerate(x)]
    none = [(9000, None, 1), (9001, [], 1), (9002, [0.0] * 32, 1), (9003, [None] + [1.0] * 31, 1),
            (9004, [float("nan")] * 32, 1), (9005, rows[0][1], None), (9006, [1.0], 1)]
    vectors = spark.createDataFrame(rows + none, "vec_id long, embedding array<double>, label int")
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.arange(600) // 4 % 3
    linked = (units @ units.T >= 0.93) & (label[:, None] == label)
    want = linked.sum(axis=1) - 1
    for cell, block in ((16_384, 2048), (16_384, 32), (50, 32)):
        monkeypatch.setattr(vector_links, "CELL", cell)
        monkeypatch.setattr(vector_links, "BLOCK", block)
        found = vector_links.linked_vectors(vectors).toPandas().set_index("vec_id").sort_index()
        assert len(found) == 607 and (found.loc[9000:, "n_links"] == 0).all() and found.loc[9000:, "kept"].all()
        got = found["n_links"].to_numpy()[:600]
        assert (got <= want).all() and got.sum() >= 0.98 * want.sum()
        assert (found["component_id"].to_numpy()[:600] <= np.arange(600)).all()


def test_vector_links_do_not_depend_on_how_many_vectors_there_are(spark, monkeypatch):
    rng = np.random.default_rng(3)
    x = np.repeat(rng.standard_normal((300, 32)), 2, axis=0) + 0.25 * rng.standard_normal((600, 32))
    vectors = spark.createDataFrame([(k, [float(v) for v in row], 0) for k, row in enumerate(x)],
                                    "vec_id long, embedding array<double>, label int")
    found = []
    for cell in (16_384, 40):
        monkeypatch.setattr(vector_links, "CELL", cell)
        found.append(sorted(vector_links.linked_vectors(vectors).collect()))
    assert found[0] == found[1] and sum(r.n_links for r in found[0]) > 300


def test_archives_round_trip_and_salvage(spark, scratch):
    long = "<p>" + "text " * 400
    pages = [(1, "http://a/ b", long), (2, None, long), (3, "http://c", None), (4, "http://d", "short"), (5, "", "short"), (6, "http://é", long)]
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{scratch}/w")
    found = {r.record_id: r for r in web_archive.read_archives(spark, f"{scratch}/w").collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in found.items()} == {
        "urn:page:1": ("revisit", "urn:page:6", 2003), "urn:page:2": ("revisit", "urn:page:6", 2003),
        "urn:page:3": ("response", None, 0), "urn:page:4": ("response", None, 5), "urn:page:5": ("response", None, 5),
        "urn:page:6": ("response", None, 2003)}
    assert bytes(found["urn:page:6"].payload).decode() == long

    members = [web_archive.record("response", k, None, "u", "d", 3, b"abc" * 50) for k in range(4)]
    damaged = bytearray(b"".join(members))  # deliberately corrupted for the test
    damaged[len(members[0]) + 40] ^= 0xFF
    parts = list(web_archive.salvage(bytes(damaged) + b"junk" + members[0][:60]))
    assert [p.problem is None for p in parts] == [True, False, True, True, False]
    assert sum(p.length for p in parts) == len(damaged) + 64 and parts[1].offset == len(members[0])
    plain = b"WARC/1.0\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    parts = list(web_archive.salvage(plain + plain[:-6] + plain))
    assert [(p.payload, p.length) for p in parts] == [(b"hi", len(plain)), (None, len(plain) - 6), (b"hi", len(plain))]


def test_replies_find_what_they_quote(spark, monkeypatch):
    """The messages are made up for the test."""
    monkeypatch.setattr(quotes, "BLOCK", 4)
    messages = {
        1: "Shall we meet?", 2: "> Shall we  meet?\nThanks!", 3: "Is the file done?", 4: "> Is the file done?\nThanks!",
        5: "> > shall we meet?\n> Thanks!\nSee you.", 6: "> > Is the file done?\n> Thanks!\nSure.",
        7: "> Never said\nWhat?", 8: None, 9: "", 20: "> Is the file done?\n\nNot yet.\n\n> Thanks!\nSorry.",
    }
    found = {r.message_id: r for r in quotes.conversations(
        spark.createDataFrame([*messages.items(), (None, "x"), (1, "Shall we meet?")], "message_id long, text string")).collect()}
    assert {k: r.parent_id for k, r in found.items()} == {
        1: None, 2: 1, 3: None, 4: 3, 5: 2, 6: 4, 7: None, 8: None, 9: None, 20: 4}
    assert found[5].conversation_id == 1 and found[5].depth == 2 and found[5].body == "See you."
    assert found[20].body == "Not yet.\nSorry." and isinstance(found[8].body, str)
    assert pd.Series([r.depth for r in found.values()]).max() == 2


def test_a_long_text_full_of_notices(spark):
    text = "this is under the MIT license, " * 330_000
    found = licenses.find_notices(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    places = found.selectExpr("n_words", "size(found) as n", "found[329999].first_word as last").first()
    assert tuple(places) == (6 * 330_000, 330_000, 6 * 329_999 + 2)


def test_records_of_other_tools_are_read():
    """Digests in base32, and members with several records, one of them deliberately corrupted."""
    def one(text, digest):
        return (f"WARC/1.0\r\nWARC-Block-Digest: {digest}\r\nContent-Length: {len(text)}\r\n\r\n{text}\r\n\r\n").encode()

    sha = {t: hashlib.sha1(t.encode()).digest() for t in ("one", "two", "three")}
    good = [one("one", "sha1:" + base64.b32encode(sha["one"]).decode()), one("two", "SHA1:" + sha["two"].hex().upper()),
            one("three", "md5:unchecked")]
    bad = one("lost", "sha1:" + sha["one"].hex())
    data = gzip.compress(b"".join(good)) + gzip.compress(good[0] + bad + good[2]) + gzip.compress(bad)
    found = list(web_archive.salvage(data))
    assert [x.payload for x in found] == [b"one", b"two", b"three", b"one", None, b"three", None]
    assert [x.problem for x in found if x.problem] == ["wrong digest"] * 2
    assert (found[4].inner_offset, found[4].inner_length) == (len(good[0]), len(bad))
    assert found[6].offset + found[6].length == len(data) and found[6].inner_offset is None


def test_a_reply_may_quote_one_paragraph(spark):
    """The messages are made up for the test."""
    letter = "Dear all,\n\nThe lathe is back.\nIt runs.\n \nWho has the key?"
    messages = {1: letter, 2: "Dear all,\n\nNothing new.", 3: "> The lathe is back. It runs.\n\nGood!", 4: "> Who has the key?\nI do.",
                5: "> > Who has the key?\n>\n> I do.\n\nThanks.\n\n\nBye.", 6: "> Bye.\n\nBye!"}
    found = {r.message_id: r for r in quotes.conversations(
        spark.createDataFrame(list(messages.items()), "message_id long, text string")).collect()}
    assert {k: r.parent_id for k, r in found.items()} == {1: None, 2: None, 3: 1, 4: 1, 5: 4, 6: 5}
    assert found[1].body == letter and found[5].body == "Thanks.\n\n\nBye."
