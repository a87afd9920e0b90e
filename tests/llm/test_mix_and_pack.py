"""Packing as an exact round trip, and source targets against a step-by-step split."""

import os
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopcost.llm import mixing, packing


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("text", [" " * 1_000_000 + "a", "b" + " \n" * 200_000, "a" + "\n" * 20_000 + " b " + " " * 30_000])
def test_long_white_space_gets_the_same_ids(tokenizer_file, text):
    ids = packing.Encoder(packing.read_vocabulary(tokenizer_file))(text)
    expected = Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, "<u4").tolist() == expected


def test_memory_stays_the_same_over_many_different_words(tokenizer_file):
    encode = packing.Encoder(packing.read_vocabulary(tokenizer_file))
    tracemalloc.start()
    try:
        for k in range(0, 50_000, 500):
            encode(" ".join(f"word{n}" for n in range(k, k + 500)))
        assert tracemalloc.get_traced_memory()[0] < 1_000_000
    finally:
        tracemalloc.stop()


def test_pieces_hold_every_id_once(spark, tokenizer_file):
    rng = random.Random(3)
    odd = [None, "", " ", "  two  spaces \n\n and\tmore ", "don't <|endoftext|> stop", "é 漢字 🙂", "x " * 5000]
    texts = odd + [" ".join(rng.choice(["alpha", "Beta,", "12", "naïve\nline"]) for _ in range(rng.randrange(900)))
                   for _ in range(150)]
    rows = [(k, t, "clash") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    pieces = packing.pack(docs, packing.read_vocabulary(tokenizer_file), block=40).collect()
    reader = Tokenizer.from_file(tokenizer_file)
    reader.encode_special_tokens = True
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for k, text in enumerate(texts):
        parts = sorted(by_doc[k], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
        assert ids == reader.encode(text or "", add_special_tokens=False).ids + [0]
        assert [p.start for p in parts] == [sum(q.length for q in parts[:n]) for n in range(len(parts))]
        assert all(p.doc_tokens == len(ids) for p in parts)
    padding = 0
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        used = sum(p.length for p in parts)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:n]) for n in range(len(parts))]
        padding += 0 if used & (used - 1) == 0 else 1024 - used
        assert used <= 1024
    assert padding < 0.03 * sum(p.length for p in pieces)


def test_tightest_window_is_found():
    tree = packing.OpenWindows(1024)
    for room in (1024, 700, 300, 300, 5):
        tree.put(room, room)
    assert [tree.take(n) for n in (6, 300, 301, 1, 1000, 1)] == [
        (300, 300), (300, 300), (700, 700), (5, 5), (1024, 1024), None]


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Split by weight; full sources keep their cap and the others share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    full, left = set(), share * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        part = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if part[s] > most * sizes[s]}
        if not over:
            return part | {s: most * sizes[s] for s in full}
        full |= over
        left -= sum(most * sizes[s] for s in over)


def test_sources_come_near_their_targets(spark):
    rng = random.Random(4)
    rows = [(k, " ".join("w" * rng.randrange(1, 60)), rng.choice(["a"] * 12 + ["b", "c", "é", "B", None]), 1)
            for k in range(4000)]
    rows += [(4000, None, "a", 1), (4001, " \t", "only blanks", 1), (None, "x", "b", 1), (5, "x y", "b", 1), (5, "x y", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    found = mixing.mix(docs).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    want = targets(sizes)
    assert len(found) == len(rows)
    for source in sizes:
        assert target[source] == pytest.approx(want[source])
        assert abs(taken[source] - want[source]) <= (30 if source == "only blanks" or sizes[source] < 5000 else 2)
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix(docs.repartition(7)).collect()))
    mixed = mixing.mixed_rows(docs)
    assert mixed.columns == docs.columns and mixed.count() == pytest.approx(sum(r.copies for r in found), abs=2)
    assert mixing.mix(docs.limit(0)).isEmpty()


def test_filling_gaps_adds_no_partitions(spark):
    """Otherwise each fill has more tasks than the one before, all of which the driver keeps track of."""
    rows = [(k, "w " * (1 + k % 50), "ab"[k % 2]) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    assert mixing.mix(docs).rdd.getNumPartitions() == 3


def test_inclusion_follows_size_and_short_documents_fill_gaps(spark):
    """Half of the words are wanted; the long document of 3000 words can leave a large gap."""
    rows = [(k, "w " * (4 + 16 * (k % 2)), "a") for k in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs, share=0.5).toPandas()
    taken = found["copies"].groupby(found["size"]).mean()
    middle = (4 * 4 + 20 * 20) / (4 + 20)
    slope = min(0.5 / middle, 0.5 / (20 - middle)) / 2
    for size in (4, 20):
        assert taken[size] == pytest.approx(0.5 + slope * (middle - size), abs=0.03)
    longer = docs.union(spark.createDataFrame([(9000 + k, "w " * 3000, "a") for k in range(5)], docs.schema))
    for seed in range(3):
        mixed = mixing.mix(longer, share=0.5, seed=seed).toPandas()
        assert abs((mixed["size"] * mixed["copies"]).sum() - mixed["target"].iloc[0]) <= 4
