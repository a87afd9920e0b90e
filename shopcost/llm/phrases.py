"""Phrases whose words keep company more often than chance, counted with word indexes.

Each task builds an FM-index over the words of a bounded block of texts: the words sorted by
what follows them, and the word before each (the Burrows-Wheeler transform). Extending the
intervals of all phrases of a length by one word to the left gives the next length with exact
counts, without a look at the text. Spark sums the counts of all blocks.

Lengths are counted one after the other, as a phrase is only as frequent as the phrases in it. A
bitmap of a fixed size tells the tasks which shorter phrases were frequent; what it lets through
by mistake is counted and dropped later.

Pieces of text end at punctuation and line ends, words at spaces and tabs. A-Z are compared in lower case.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcost.llm.words import PIECE, POWERS, mixed
from shopcost.session import shared_dir

#: Bytes of text in one index.
BLOCK = 2_000_000

#: Phrases that are passed on together.
ROWS_AT_ONCE = 50_000

#: Places in the bitmap of frequent phrases (32 MB), each shared by phrases with equal hashes.
PLACES = 1 << 28

#: Parts in which the phrases of a language are ranked first; only the best of each are ranked together.
PARTS = 64

_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + b"\t" + _ENDS,
                         bytes(range(97, 123)) + b" " + b"\n" * len(_ENDS))


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of hashes."""
    out = parts[0]
    for part in parts[1:]:
        out = mixed(out * np.uint64(0xC2B2AE3D27D4EB4F) + part)
    return out


def _hashes(words: pa.Array) -> np.ndarray:
    """One hash for each string, from all bytes at once."""
    words = pa.concat_arrays([words.cast(pa.large_binary())])
    _, ends, data = words.buffers()
    ends = np.frombuffer(ends, np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    place = np.arange(len(data)) - np.repeat(ends[:-1], np.diff(ends))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * POWERS[place % PIECE], out=sums[1:])
    return mixed(np.diff(sums[ends]))


def _order(values: np.ndarray) -> np.ndarray:
    """Where whole numbers from 0 on stand in order, equal ones as they come."""
    bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + bits > 63:
        return np.argsort(values, kind="stable")
    return np.sort(values << bits | np.arange(len(values))) & ((1 << bits) - 1)


class Index:
    """The words of a block of text as numbers from 1 on, with 0 between pieces."""

    def __init__(self, raw: bytes):
        data = np.frombuffer(raw.translate(_PLAIN), np.uint8)
        inside = (data != 32) & (data != 10)
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        ends = np.zeros(len(first) + 1, np.int64)
        np.cumsum(last - first, out=ends[1:])
        words = pa.LargeStringArray.from_buffers(
            len(first), pa.py_buffer(ends), pa.py_buffer(data[inside])).dictionary_encode()
        self.vocabulary = words.dictionary
        piece = np.cumsum(data == 10)[first]
        breaks = np.cumsum(np.diff(piece, prepend=piece[:1]) > 0)
        self.ids = np.zeros(len(first) + int(breaks[-1] if len(breaks) else 0) + 1, np.int64)
        self.ids[np.arange(len(first)) + breaks] = words.indices.to_numpy() + 1

    def drop(self, kept: np.ndarray) -> None:
        """End pieces at words whose number isn't in the mask ``kept``."""
        self.ids[~kept[self.ids]] = 0

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Each phrase of ``length`` words once: its word numbers, a row each, and its count."""
        ids, n = self.ids, len(self.ids)
        ahead = np.concatenate([ids, np.zeros(length, np.int64)])
        bits = max(1, int(ids.max()).bit_length())
        if bits * length < 64:
            key = ids.copy()
            for k in range(1, length):
                key = (key << bits) | ahead[k:k + n]
            order = _order(key)
        else:
            order = np.lexsort([ahead[k:k + n] for k in range(length - 1, -1, -1)])
        before = ids[order - 1]
        # Row k of the index, less its first word, is row rest[k]
        rest = _order(before)
        first = before[rest]
        interval = ids[order]
        start = np.diff(interval, prepend=-1) != 0
        for _ in range(length - 1):
            inner = interval[rest]
            start = (np.diff(first, prepend=-1) != 0) | (np.diff(inner, prepend=-1) != 0)
            interval = np.where((first > 0) & (inner > 0), np.cumsum(start), 0)
        at = np.flatnonzero(start)
        count = np.diff(at, append=n)
        real = interval[at] > 0
        place = order[at[real]]
        return np.stack([ahead[place + k] for k in range(length)], axis=1), count[real]


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[str, bytes]]:
    """Texts of one language, joined as pieces of their own, about ``size`` bytes at a time.

    A longer text is cut where one of its pieces ends.
    """
    texts, sizes = defaultdict(list), defaultdict(int)
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            raw, start = (text.as_py() or "").encode(), 0
            while len(raw) - start > size:
                end = max(raw.rfind(c, start + 1, start + size) for c in (b"\n", b".", b","))
                if end <= start:
                    break
                yield lang, raw[start:end]
                start = end
            texts[lang].append(raw[start:])
            sizes[lang] += len(raw) - start + 1
            if sum(sizes.values()) >= size:
                full = max(sizes, key=sizes.get)
                sizes.pop(full)
                yield full, b"\n".join(texts.pop(full))
    for lang, rest in texts.items():
        yield lang, b"\n".join(rest)


def _counted(docs: DataFrame, length: int, frequent: np.ndarray | None, block: int) -> DataFrame:
    """(lang, phrase, n) of all phrases of ``length`` words that can be frequent.

    Single words come with the row of an empty phrase, which counts all words of the language.
    """
    bitmap = None if frequent is None else docs.sparkSession.sparkContext.broadcast(frequent)

    def known(hashes: np.ndarray) -> np.ndarray:
        place = hashes % np.uint64(8 * len(bitmap.value))
        return (bitmap.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, raw in _blocks(batches, block):
            index = Index(raw)
            if not len(index.vocabulary):
                continue
            if length > 1:
                seed = _hashes(pa.array([lang]))
                words = np.concatenate([seed, _hashes(index.vocabulary)])
                if length == 2:
                    kept = known(_joined([np.broadcast_to(seed, len(words)), words]))
                    kept[0] = False
                    index.drop(kept)
            rows, n = index.phrases(length)
            if length > 2:
                parts = [words[rows[:, k]] for k in range(length)]
                lead = np.broadcast_to(seed, len(rows))
                kept = known(_joined([lead, *parts[:-1]])) & known(_joined([lead, *parts[1:]]))
                rows, n = rows[kept], n[kept]
            for at in range(0, len(rows), ROWS_AT_ONCE):
                part = rows[at:at + ROWS_AT_ONCE] - 1
                names = [index.vocabulary.take(pa.array(part[:, k])) for k in range(length)]
                phrase = pc.binary_join_element_wise(*names, pa.scalar(" ", pa.large_string()))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(part)), phrase.cast(pa.string()), pa.array(n[at:at + ROWS_AT_ONCE])],
                    names=["lang", "phrase", "n"])
            if length == 1:
                yield pa.RecordBatch.from_pylist([{"lang": lang, "phrase": "", "n": int(n.sum())}])
            pa.default_memory_pool().release_unused()  # workers go on to other tasks

    return docs.mapInArrow(counts, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(
        F.sum("n").alias("n"))


def _bitmap(phrases: DataFrame, places: int) -> np.ndarray:
    """Which hashes the frequent ``phrases`` (lang, phrase) have, as bits; of a fixed size.

    All phrases have the same number of words.
    """
    @F.pandas_udf("long")
    def place(lang: pd.Series, phrase: pd.Series) -> pd.Series:
        words = pc.split_pattern(pa.array(phrase, pa.large_string()), " ")
        hashes = _hashes(words.flatten()).reshape(len(phrase), -1)
        out = _joined([_hashes(pa.array(lang, pa.large_string())), *hashes.T])
        return pd.Series((out % np.uint64(places)).view(np.int64))

    segment = 1 << 15  # bits in what bitmap_construct_agg returns
    rows = phrases.select(place("lang", "phrase").alias("at")).groupBy(
        F.shiftright("at", 15).alias("segment")).agg(F.bitmap_construct_agg(F.col("at") % segment).alias("bits"))
    bits = np.zeros(places // 8, np.uint8)
    for row in rows.toLocalIterator():
        at = row["segment"] * segment // 8
        bits[at:at + segment // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def frequent_phrases(docs: DataFrame, least: int = 10, longest: int = 3, block: int = BLOCK,
                     places: int = PLACES) -> DataFrame:
    """(lang, phrase, words, n): all phrases of up to ``longest`` words that occur ``least`` times.

    ``n`` counts all occurrences within pieces of ``docs`` (columns lang and text), also those that
    overlap. The empty phrase (words = 0) has the number of all words of the language.

    A null lang is ``und``. Null, empty and wordless texts add nothing, repeated rows count each time,
    and other columns are ignored. An empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(docs["lang"], F.lit("und")).alias("lang"), docs["text"])
    folder, found = f"{shared_dir(spark)}/phrases-{uuid.uuid4().hex}", None
    for length in range(1, longest + 1):
        counted = _counted(texts, length, found, block).where(
            (F.col("n") >= least) | (F.col("phrase") == ""))
        counted.write.parquet(f"{folder}/words={length}")
        if length < longest:
            rows = spark.read.schema("lang string, phrase string, n long").parquet(f"{folder}/words={length}")
            found = _bitmap(rows.where("phrase <> ''"), places)
    rows = spark.read.schema("lang string, phrase string, n long, words int").parquet(folder)
    return rows.withColumn("words", F.when(F.col("phrase") == "", 0).otherwise(F.col("words")))


def _part(words: str | Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, covered: int = 50,
                 top: int = 2000, **options: int) -> DataFrame:
    """The ``top`` phrases of each language by how strongly their words attract each other.

    A phrase with ``a`` occurrences, cut into a first part with ``l`` and a rest with ``r``, scores
    ``floor(1000000 * a * a / (l * r))``; the cut with the lowest score counts, of equals the first.
    A phrase goes if ``covered`` percent of its occurrences, or more, are inside one longer phrase.
    ``left_extensions`` and ``right_extensions`` count the frequent phrases with one more word.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language), score and the
    extensions. Ties in score go by a, then by phrase. See ``frequent_phrases`` for odd input and
    for ``options``.
    """
    counted = frequent_phrases(docs, least, longest, **options)
    parts = counted.where("words between 1 and " + str(longest - 1)).select("lang", "phrase", "n")
    phrases = counted.where("words > 1").withColumn("list", F.split("phrase", " "))
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "list", "words",
                          F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _part("list", 1, F.col("cut")).alias("head"),
                       _part("list", F.col("cut") + 1, F.col("words") - F.col("cut")).alias("tail"))
    for name, count in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count)),
                         ["lang", name])
    a, left, right = (F.col(c).cast("decimal(16,0)") for c in "alr")  # products have up to 38 digits
    score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "best.*")

    # Each shorter phrase in a phrase, and whether it lacks only the first or the last word
    inner = phrases.where("words > 2").select(
        "lang", "n", "list", "words", F.explode(F.expr("sequence(2, words - 1)")).alias("length")).select(
        "lang", "n", "list", "words", "length", F.explode(F.expr("sequence(1, words - length + 1)")).alias("start"))
    near = F.col("length") == F.col("words") - 1
    longer = inner.select("lang", _part("list", F.col("start"), F.col("length")).alias("phrase"), "n",
                          (near & (F.col("start") == 2)).alias("before"), (near & (F.col("start") == 1)).alias("after"))
    longer = longer.groupBy("lang", "phrase").agg(
        F.max("n").alias("most"), F.count_if("before").alias("left_extensions"),
        F.count_if("after").alias("right_extensions"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("most") < covered * F.col("a"), F.lit(True)))
    ranked = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    total = counted.where("words = 0").select("lang", F.col("n").alias("n"))
    return ranked.join(total, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("left_extensions", "right_extensions")])
