"""Cross-entropy difference: how much nearer a text is to a target corpus than to all texts.

Two word-pair models with the same vocabulary, order and smoothing are counted over the whole
corpus, one over its target part and one over everything. A text is scored by its loss per word
under the target model less that under the background model: the lower, the more it resembles
the target.

Every word and pair counts, however rare, so the models grow with the corpus and are never held in
one place. Texts are dealt into blocks of bounded size. A block sorts its own words and pairs and
sends their counts, in slices by key, to the tasks that sum them over all blocks. It gets back the
sums in the order of its keys, which are all it needs to score its texts. Keys and counts travel as
packed arrays, which take half the space of rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcost.llm.words import joined, word_hashes

#: Weight of the single-word probabilities, in occurrences of the first word.
PRIOR = 20.0

#: Bytes of text that one task counts or scores at once, but for a single longer text.
BLOCK = 1 << 23

#: Bits of the hash that names a word or a pair.
BITS = 56

_COUNTS = "block long, slice long, n long, first long, steps binary, target binary, every binary"
_SUMS = "block long, slice long, n long, target binary, every binary"
_SIZES = "target long, every long, words long"
_SCORES = "id long, known boolean, n_words long, target_loss double, background_loss double"


def packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on in as few bytes as the largest needs, all first bytes first."""
    values = np.ascontiguousarray(values, "<i8")
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes, n: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    planes = np.frombuffer(data, np.uint8).reshape(-1, n).T
    out[:, :planes.shape[1]] = planes
    return out.view("<i8")[:, 0]


def _words_and_pairs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each word (even) and of its pair with the word before (odd).

    Both edges of a text are word 0.
    """
    words = word_hashes(text)
    if not len(words):
        return words.view(np.int64), words.view(np.int64)
    row = np.concatenate([np.zeros(1, np.uint64), words, np.zeros(1, np.uint64)])
    one, spare = np.uint64(1), np.uint64(64 - BITS)
    return (row[1:] >> spare & ~one).view(np.int64), (joined(row, 2) >> spare | one).view(np.int64)


def _keys(texts: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words of a block, those of their pairs, and the number of words of each text."""
    found = [_words_and_pairs(text) for text in texts["text"]]
    words, pairs = (np.concatenate([x[k] for x in found] + [np.empty(0, np.int64)]) for k in (0, 1))
    return words, pairs, np.array([len(x) for x, _ in found], np.int64)


def _summed(cells: pd.DataFrame) -> pd.DataFrame:
    """The counts of a slice summed over all blocks, for each block in the order of its keys."""
    keys = np.concatenate([np.cumsum(unpacked(x, n)) + first
                           for x, n, first in zip(cells["steps"], cells["n"], cells["first"], strict=True)])
    names, place = np.unique(keys, return_inverse=True)
    ends = np.cumsum(cells["n"].to_numpy())[:-1]
    out = cells[["block", "slice", "n"]].copy()
    for column in ("target", "every"):
        own = np.concatenate([unpacked(x, n) for x, n in zip(cells[column], cells["n"], strict=True)])
        sums = np.bincount(place, own, len(names)).astype(np.int64)
        out[column] = [packed(x) for x in np.split(sums[place], ends)]
    return out


def _sizes(cells: pd.DataFrame) -> pd.DataFrame:
    """Words of a slice in the target and in all texts, and how many of them differ."""
    names, sums = [], np.zeros(2, np.int64)
    for n, first, steps, *counts in cells[["n", "first", "steps", "target", "every"]].itertuples(index=False):
        keys = np.cumsum(unpacked(steps, n)) + first
        word = keys % 2 == 0
        names.append(keys[word])
        sums += [unpacked(x, n)[word].sum() for x in counts]
    return pd.DataFrame({"target": sums[:1], "every": sums[1:], "words": len(np.unique(np.concatenate(names)))})


def _scored(texts: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
    """Losses of the texts of a block, whose first three ``sums`` are the sizes of both corpora and the vocabulary."""
    words, pairs, sizes = _keys(texts)
    out = pd.DataFrame({"id": texts["id"], "known": texts["known"], "n_words": np.maximum(sizes - 1, 0),
                        "target_loss": 0.0, "background_loss": 0.0})
    if not len(words):
        return out
    place = np.unique(np.concatenate([words, pairs]), return_inverse=True)[1]
    sums = sums.sort_values("slice")
    *totals, vocabulary = sums["n"].iloc[:3]
    sums = sums.iloc[3:]
    some = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[some]
    for column, total, loss in zip(("target", "every"), totals, ("target_loss", "background_loss"), strict=True):
        counts = np.concatenate([unpacked(x, n) for x, n in zip(sums[column], sums["n"], strict=True)])[place]
        second, both = counts[:len(words)], counts[len(words):]
        first = np.roll(second, 1)  # a text begins with the edge that the one before ends with
        likelihood = (both + PRIOR * (second + 1) / (total + vocabulary)) / (first + PRIOR)
        out.loc[some, loss] = -np.add.reduceat(np.log(likelihood), starts) / sizes[some]
    return out


def score(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Columns doc_id, n_words, target_loss, background_loss and difference of each row of ``docs``.

    ``docs`` (doc_id, text) is the background corpus, and ``targets`` lists the doc_ids of its target
    part; these may repeat or be null. Losses are in nats per word, with the end of the text as
    one more word. A null, empty or wordless text has no words and zeros. Rows that repeat or lack
    a doc_id are counted and scored like any other. Without any text of the target, its model gives
    all words the same probability. Other columns are ignored. An empty table gives no rows.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK + 1

    def block(key) -> F.Column:
        return F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block")

    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(block(F.coalesce(doc_id, F.xxhash64("text"))), F.coalesce(doc_id, F.lit(0)).alias("id"),
                        doc_id.isNotNull().alias("known"), "text").groupBy("block")
    listed = targets.where("doc_id is not null").select(block(doc_id), doc_id.alias("id")).distinct()

    def counted(texts: pd.DataFrame, targets: pd.DataFrame) -> pd.DataFrame:
        """Counts of the words and pairs of a block, in the texts of the target and in all."""
        words, pairs, sizes = _keys(texts)
        chosen = np.repeat((texts["known"] & texts["id"].isin(targets["id"])).to_numpy(bool), sizes)
        keys, place, every = np.unique(np.concatenate([words, pairs]), return_inverse=True, return_counts=True)
        target = np.bincount(place, np.concatenate([chosen, chosen]), len(keys)).astype(np.int64)
        slices = (keys * (blocks / 2 ** BITS)).astype(np.int64)
        starts = np.flatnonzero(np.diff(slices, prepend=-1))
        steps = np.diff(keys, prepend=0)
        steps[starts] = 0
        parts = [np.split(x, starts[1:]) if len(keys) else [] for x in (steps, target, every)]
        return pd.DataFrame({
            "block": texts["block"].iloc[0] if len(keys) else 0, "slice": slices[starts],
            "n": np.diff(starts, append=len(keys)), "first": keys[starts],
        } | {c: [packed(x) for x in part] for c, part in zip(("steps", "target", "every"), parts, strict=True)})

    cells = texts.cogroup(listed.groupBy("block")).applyInPandas(counted, _COUNTS).groupBy("slice")
    sizes = cells.applyInPandas(_sizes, _SIZES).agg(*(F.sum(c).alias(c) for c in ("target", "every", "words")))
    every_block = F.sequence(*(F.lit(k).cast("long") for k in (0, blocks - 1)))
    sizes = sizes.select(F.explode(every_block).alias("block"), "*").selectExpr(
        "block", "stack(3, -3L, target, -2L, every, -1L, words) as (slice, n)")
    known = cells.applyInPandas(_summed, _SUMS).unionByName(sizes, allowMissingColumns=True)
    return texts.cogroup(known.groupBy("block")).applyInPandas(_scored, _SCORES).select(
        F.when(F.col("known"), F.col("id")).alias("doc_id"), "n_words", "target_loss", "background_loss",
        (F.col("target_loss") - F.col("background_loss")).alias("difference"))
