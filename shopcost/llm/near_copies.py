"""Near-duplicate texts by consistent weighted sampling of TF-IDF shingles.

A text is the weighted set of its runs of five words. A shingle weighs its count in the text
times the mean inverse document frequency of its words, so edits in rare words count for more
than edits in common ones. Improved consistent weighted sampling draws ``BANDS * ROWS`` samples
per text; two texts agree on one with a probability equal to their weighted Jaccard similarity.
Texts that agree on all samples of a band share a bucket, and the exact similarity of the texts
in a bucket decides which of them are linked. Classes are the connected components.

Equal word sequences are merged first. Large buckets are dealt out as pairs of blocks, so no
task holds more than two blocks, and a task returns links that connect its texts, never all
pairs. Texts that share no bucket stay where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcost.llm.components import components
from shopcost.llm.words import Tally, joined, lookup, mixed, word_hashes
from shopcost.session import shared_dir, stored

SHINGLE = 5
BANDS, ROWS = 12, 4

#: Words in fewer than this share of the documents weigh the same, which bounds the table of
#: frequencies by (words per document) / COMMON entries, whatever the number of documents.
COMMON = 0.01

#: Texts of a bucket that one task compares with each other, or with another such block.
BLOCK = 1024

#: Texts agreeing on fewer samples are not compared exactly. At a similarity of 0.8 the share
#: has a standard deviation of 0.06, so this loses no more than one link in 100,000.
PROMISING = 0.5

#: Places in the bitmap of texts to compare (16 MB), each shared by ids with equal hashes, and
#: places in each of its rows, which ``bitmap_construct_agg`` fixes.
PLACES, SEGMENT = 1 << 27, 1 << 15

_SEEDS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes and document counts of the common words, sorted by hash, and the row count."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tally = Tally(["n"])
        for batch in batches:
            yield from tally.add(np.zeros(1, np.uint64), len(batch))
            for text in batch["text"]:
                yield from tally.add(np.unique(word_hashes(text)), 1)
        yield from tally.rest()

    counts = docs.select("text").mapInPandas(counted, "key long, n long").groupBy("key").agg(
        F.sum("n").alias("n")).checkpoint()
    total = counts.where("key = 0").first()
    total = total["n"] if total else 0
    common = counts.where((F.col("key") != 0) & (F.col("n") >= COMMON * total)).toPandas()
    keys = common["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], common["n"].to_numpy(np.float64)[order], total


class Shingles:
    """The weighted shingles of a text under the given document frequencies."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, total: int):
        self.keys, self.weights = keys, (1 + np.log(max(total, 1) / counts)).astype(np.float32)
        self.rare = 1 - np.log(COMMON)

    def __call__(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes and weights; a text of fewer than five words is one shingle."""
        size = min(SHINGLE, max(len(words), 1))
        found = joined(words, size)
        if not len(found):
            return found, np.empty(0, np.float32)
        sums = np.cumsum(np.concatenate([[0], lookup(self.keys, self.weights, words, self.rare)]))
        weights = (sums[size:] - sums[:-size]) / size
        order = np.argsort(found)
        found = found[order]
        first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
        return found[first], np.add.reduceat(weights[order], first).astype(np.float32)


def _gamma_quantiles() -> np.ndarray:
    """The Gamma(2, 1) distribution in 65,536 equally likely steps."""
    x = np.geomspace(1e-4, 30, 200_000)
    return np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), -np.expm1(-x) - x * np.exp(-x), x)


_GAMMA = _gamma_quantiles().astype(np.float32)
_LOG_GAMMA = np.log(_GAMMA)


def samples(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One 64-bit sample per seed by improved consistent weighted sampling.

    Per shingle and seed, 16 bits of a hash each choose r and c from Gamma(2, 1) and b from the
    unit interval. The weight is rounded down to the grid t = floor(ln w / r + b), and the shingle
    with the least c / (y e^r) is drawn, where ln y = r (t - b). The sample is the shingle together
    with its t.
    """
    best = np.full(len(_SEEDS), np.inf, np.float32)
    drawn = np.zeros(len(_SEEDS), np.uint64)
    columns = np.arange(len(_SEEDS))
    logs = np.log(weights)[:, None]
    for at in range(0, len(shingles), 512):
        part = shingles[at:at + 512]
        x = (part[:, None] ^ _SEEDS) * np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(32)
        bits = x.view(np.uint16).reshape(*x.shape, 4)
        r = _GAMMA.take(bits[..., 0], mode="clip")
        b = bits[..., 2] * np.float32(2.0 ** -16)
        t = np.floor(logs[at:at + 512] / r + b)
        rank = _LOG_GAMMA.take(bits[..., 1], mode="clip")
        b -= t
        b -= 1
        b *= r
        rank += b
        least = rank.argmin(axis=0)
        value = rank[least, columns]
        better = value < best
        best = np.where(better, value, best)
        drawn = np.where(better, part[least] ^ mixed(t[least, columns].astype(np.int64).view(np.uint64)),
                         drawn)
    return mixed(drawn ^ _SEEDS)


def connecting(sketches: np.ndarray, sets: list[tuple[np.ndarray, np.ndarray]], split: int,
               threshold: float) -> Iterator[tuple[int, int]]:
    """Links that connect all texts which links of at least ``threshold`` connect.

    Numbers below ``split`` are one block and the others a second one, compared only with the
    first; with a single block, ``split`` is 0. Every text is compared with those not yet
    reached, as links among texts already connected change nothing.
    """
    n = len(sets)
    ids = np.concatenate([s for s, _ in sets])
    weights = np.concatenate([w for _, w in sets])
    names, ids = np.unique(ids, return_inverse=True)
    ends = np.cumsum([len(s) for s, _ in sets])
    starts = ends - [len(s) for s, _ in sets]
    totals = np.add.reduceat(weights, starts)
    own = np.zeros(len(names), np.float32)
    left = np.ones(n, bool)
    for root in range(n):
        if not left[root]:
            continue
        left[root], reached = False, [root]
        while reached:
            x = reached.pop()
            others = np.flatnonzero(left)
            if split:
                others = others[(others < split) != (x < split)]
            others = others[(sketches[others] == sketches[x]).mean(axis=1) >= PROMISING]
            if not len(others):
                continue
            mine = slice(starts[x], ends[x])
            own[ids[mine]] = weights[mine]
            for y in others:
                its = slice(starts[y], ends[y])
                shared = np.minimum(own[ids[its]], weights[its]).sum()
                if shared >= threshold * (totals[x] + totals[y] - shared):
                    left[y] = False
                    reached.append(int(y))
                    yield x, int(y)
            own[ids[mine]] = 0


def probably_in(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``wanted``, and a few others, without a shuffle of ``docs``.

    A later join drops the others, so that only texts which it needs are dealt out.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(PLACES))
    segment, at = F.shiftright(place, 15), place % SEGMENT
    bitmap = wanted.groupBy(segment.alias("segment")).agg(F.bitmap_construct_agg(at).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10)
    return docs.join(F.broadcast(bitmap), (segment == bitmap["segment"])
                     & (F.getbit(byte.cast("int"), (at % 8).cast("int")) == 1)).select(docs["*"])


def near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of near-duplicates of each row of ``docs`` (columns doc_id and text).

    Returns ``doc_id``, ``class_id`` (the smallest doc_id of its class), ``class_size`` and
    ``kept`` (true where both ids are equal).

    Texts with equal words are one class whatever their punctuation and case. A null text
    equals an empty one, and all texts without words are one class. Rows that repeat a doc_id
    are returned once each and share the class. Rows with a null doc_id get a null class and
    are kept. Other columns are ignored. An empty table gives no rows.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs = docs.select("doc_id", "text")
    frequencies = spark.sparkContext.broadcast(document_frequencies(docs))

    def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles(*frequencies.value)
        for batch in batches:
            keys, drawn = [], []
            for text in batch["text"]:
                words = word_hashes(text)
                keys.append(int(joined(words, len(words)).view(np.int64)[0]) if len(words) else 0)
                drawn.append(samples(*shingles(words)))
            drawn = np.array(drawn).reshape(len(batch), BANDS, ROWS)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "words": keys,
                "bands": list(mixed((drawn * mixed(np.arange(1, ROWS + 1, dtype=np.uint64)))
                                    .sum(axis=2) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)),
                "sketch": [x.astype("<u2").tobytes() for x in drawn]})

    sampled_docs = docs.where("doc_id is not null").mapInPandas(
        sampled, "doc_id long, words long, bands array<long>, sketch binary").checkpoint()
    one = sampled_docs.groupBy("words").agg(F.min("doc_id").alias("one"))
    equal = sampled_docs.select("doc_id", "words").join(one, "words").select("doc_id", "one").checkpoint()
    texts = sampled_docs.join(equal.where("doc_id = one").select("doc_id").distinct(), "doc_id", "left_semi")
    banded = texts.where("words != 0").select("doc_id", F.explode("bands").alias("bucket"))

    # Buckets with the same members are compared once
    buckets = banded.groupBy("bucket").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("members")).where("n > 1")
    buckets = stored(buckets.groupBy("n", "members").agg(F.min("bucket").alias("bucket")))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.col("other")
    members = (banded.join(buckets.select("bucket", blocks.alias("blocks")), "bucket")
               .withColumn("mine", mine)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("doc_id", "mine", F.xxhash64("bucket", F.least("mine", other),
                                                    F.greatest("mine", other)).alias("task"),
                       (F.greatest("mine", other)).alias("second"),
                       (F.col("mine") != other).alias("two")))
    members = stored(members.groupBy("doc_id").agg(F.collect_list(F.struct(
        "task", (F.col("two") & (F.col("mine") == F.col("second"))).alias("later"), "two")).alias("tasks")))
    placed = (probably_in(docs, members).join(members, "doc_id").join(sampled_docs.select("doc_id", "sketch"), "doc_id")
              .select("doc_id", "text", "sketch", F.explode("tasks").alias("at"))
              .select("doc_id", "text", "sketch", "at.*"))

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles(*frequencies.value)

        def links(rows: list[tuple]) -> list[tuple[int, int]]:
            if len(rows) < 2:
                return []
            sketches = np.frombuffer(b"".join(r[1] for r in rows), "<u2").reshape(len(rows), -1)
            second = [r[3] for r in rows]
            split = second.index(True) if rows[0][4] and True in second else 0
            if rows[0][4] and not 0 < split < len(rows):
                return []
            return [(rows[a][0], rows[b][0])
                    for a, b in connecting(sketches, [r[2] for r in rows], split, threshold)]

        task, rows = None, []
        for batch in batches:
            found = []
            for doc, text, sketch, at, later, two in batch.itertuples(index=False):
                if at != task:
                    found += links(rows)
                    task, rows = at, []
                if not rows or rows[-1][0] != doc:
                    rows.append((doc, sketch, shingles(word_hashes(text)), later, two))
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
        yield pd.DataFrame(links(rows), columns=["a", "b"], dtype="int64")

    links = (placed.repartition("task").sortWithinPartitions("task", "later", "doc_id")
             .select("doc_id", "text", "sketch", "task", "later", "two")
             .mapInPandas(linked, "a long, b long"))
    classes = components(links, "a", "b")
    judged = stored(equal.join(classes, equal["one"] == classes["id"], "left").select(
        "doc_id", F.coalesce("component", "one").alias("class_id")))
    sizes = judged.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return judged.join(sizes, "class_id").select(
        "doc_id", "class_id", "class_size", (F.col("doc_id") == F.col("class_id")).alias("kept")
    ).unionByName(docs.where("doc_id is null").select(
        "doc_id", F.lit(None).cast("long").alias("class_id"), F.lit(1).cast("long").alias("class_size"),
        F.lit(True).alias("kept")))
