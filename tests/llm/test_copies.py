"""Exact copies, near copies and components against brute force on made-up texts."""

import random
import re

from pyspark.sql import functions as F

from shopcost.llm.components import components
from shopcost.llm.exact_copies import exact_copies, without_copies
from shopcost.llm.near_copies import near_copies, probably_in

SCHEMA = "doc_id long, text string, file string"


def stored(spark, rows, scratch):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/docs")
    return spark.read.parquet(f"{scratch}/docs")


def test_exact_copies_match_grouping_even_with_clashing_digests(spark, scratch):
    rng = random.Random(1)
    texts = ["", None, " ", "a  b", "a\tb", "a b", "A b"] + [f"t {k}" for k in range(60)]
    rows = [(k, rng.choice(texts), "x") for k in range(400)] + [(None, "a b", None), (3, "t 1", "x"), (3, "t 1", "x")]
    docs = stored(spark, rows, scratch)
    groups = {}
    for doc, text, _ in rows:
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", text or ""), []).append(doc)
    want = sorted((str(d), min(x for x in g if x is not None), len(g)) for g in groups.values() for d in g)
    for bits in (256, 8):  # eight bits make different texts share a digest
        found = exact_copies(docs, digest_bits=bits).collect()
        assert sorted((str(r.doc_id), r.keep_id, r.group_size) for r in found) == want
        assert sum(r.kept for r in found) == len(groups)
    left = without_copies(docs)
    assert left.count() == len(groups) and left.columns == docs.columns


def test_state_judges_later_files_against_earlier_ones(spark, scratch):
    from shopcost.llm.exact_copies import fingerprints, update_state

    for k, part in enumerate([[(5, "same", ""), (6, "one", "")], [(2, "same", ""), (7, "two", "")]]):
        docs = stored(spark, part, f"{scratch}/{k}")
        fingerprints(docs).drop("text").write.mode("append").parquet(f"{scratch}/prints")
        state = update_state(spark, f"{scratch}/prints", f"{scratch}/state")
        sizes = {r["id"]: r["size"] for r in state.select("first.doc_id", "size").toDF("id", "size").collect()}
    assert sizes == {2: 2, 6: 1, 7: 1}


def similar(a, b):
    def shingles(t):
        w = t.split()
        return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))}
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b)


def test_near_copies_join_similar_texts_only(spark, scratch):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(5000)]
    texts = []
    for _ in range(40):
        base = [rng.choice(words) for _ in range(200)]
        texts.append(" ".join(base))
        for edits in (1, 3, 40):
            copy = base[:]
            for at in rng.sample(range(200), edits):
                copy[at] = rng.choice(words)
            texts.append(" ".join(copy))
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    rows += [(1000, None, ""), (1001, "", ""), (1002, "?!", ""), (None, texts[0], ""), (1003, texts[0].upper() + "!", "")]
    found = {r.doc_id: r for r in near_copies(stored(spark, rows, scratch)).collect()}
    assert len(found) == len(rows) and found[None].kept and found[None].class_id is None
    for k in range(0, 160, 4):
        for other in range(k + 1, k + 4):
            likeness = similar(texts[k], texts[other])
            if likeness > 0.85 or likeness < 0.7:
                assert (found[other].class_id == found[k].class_id) == (likeness > 0.85)
    assert found[1001].class_id == found[1002].class_id == 1000 and found[1003].class_id == 0
    assert len({found[k].class_id for k in range(0, 160, 4)}) == 40


def test_large_buckets_are_compared_in_blocks(spark, scratch, monkeypatch):
    import shopcost.llm.near_copies as module

    monkeypatch.setattr(module, "BLOCK", 8)
    base = [f"w{k}" for k in range(300)]
    rows = [(k, " ".join(base[:7 * k] + [f"x{k}"] + base[7 * k + 1:]), "") for k in range(40)]
    assert {r.class_id for r in near_copies(stored(spark, rows, scratch)).collect()} == {0}


def test_only_texts_to_compare_are_dealt_out(spark):
    docs = spark.range(-3000, 3000).selectExpr("id * 1234567890123 as doc_id", "'text' as text")
    wanted = docs.where("doc_id % 7 = 0").select("doc_id")
    found = probably_in(docs.union(docs.limit(1)).union(spark.sql("select null, 'x'")), wanted)
    ids = [r.doc_id for r in found.collect()]
    assert {r.doc_id for r in wanted.collect()} <= set(ids) and len(ids) < wanted.count() + 20
    assert found.columns == docs.columns
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = components(spark.createDataFrame(links, "x long, y long"), "x", "y")
    want = {k: 0 for k in range(31)} | {k: 100 for k in range(100, 160)} | {200: 200, 201: 200}
    assert {r.id: r.component for r in found.collect()} == want and found.count() == len(want)


def test_empty_tables_give_no_rows(spark, scratch):
    docs = stored(spark, [], scratch)
    assert exact_copies(docs).isEmpty() and near_copies(docs).isEmpty()
    assert without_copies(docs).where(F.lit(True)).isEmpty()
