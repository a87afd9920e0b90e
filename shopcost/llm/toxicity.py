"""Toxicity scores from class-conditional Kneser-Ney language models.

One word-pair model is trained on texts labelled toxic and one on ordinary texts. Both back off
to how many different words each word follows in their class, and from there to the counts of
both classes together, so an expression too rare to judge weighs the same in both. A text is
scored by the difference of its two log-likelihoods per word, over the whole text and at its most
suspect word, which a logistic curve turns into a probability.

Training uses at most ``MOST`` labelled texts of each class (a fifth of them for the curve) and
keeps every word and pair of them, so the models grow with these texts only. Spark works out the
ratios; the driver gets just a hash and a ratio for each word and pair, and passes them on once.
Every text is scored as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcost.llm.words import joined, lookup, word_hashes
from shopcost.session import shared_dir

#: Labelled texts of each class used for training, chosen by a hash of doc_id.
MOST = 6_000

DISCOUNT = 0.75

#: Texts of each class that speak for the lower order, so that chance finds in a few texts weigh little.
EVIDENCE = 5.0


class Ratios(NamedTuple):
    """Log-likelihood ratios (toxic to ordinary), as tables sorted by hash.

    A pair in ``pairs`` has its ratio in ``pair_ratio``; any other pair has the ratio of its
    second word plus the ratio of the weights with which its first word backs off.
    """
    pairs: np.ndarray
    pair_ratio: np.ndarray
    words: np.ndarray
    word_ratio: np.ndarray
    backoff: np.ndarray


class Model(NamedTuple):
    """The ratios, as all executors get them, and the curve that makes them a probability."""
    ratios: Broadcast | None
    curve: np.ndarray


def _pairs(sample: DataFrame) -> DataFrame:
    """Word pairs with the number of ordinary (n0) and toxic (n1) texts that hold them.

    A pair counts once per text, so a text that repeats itself has no more say than others.
    """
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words = word_hashes(text)
                pairs = np.unique(np.stack([words[:-1], words[1:]], axis=1), axis=0)
                yield pd.DataFrame({"key": joined(pairs.ravel(), 2)[::2].view(np.int64),
                                    "v": pairs[:, 0].view(np.int64), "w": pairs[:, 1].view(np.int64),
                                    "n0": 1 - toxic, "n1": toxic})

    return sample.select("text", "toxic").mapInPandas(
        listed, "key long, v long, w long, n0 long, n1 long").groupBy("key", "v", "w").agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


def _ratio(count: list[Column], size: list[Column], lower: Column) -> Column:
    """Log-likelihood ratios from smoothed counts in ordinary and toxic texts.

    Each ratio starts from that of the ``lower`` order and moves as far as the counts differ from
    what it predicts, with ``EVIDENCE`` texts that agree with it added to each class.
    """
    odds = F.exp(lower) * size[1]
    toxic = (count[0] + count[1]) * odds / (odds + size[0])
    ordinary = count[0] + count[1] - toxic
    return (lower + F.log((count[1] + EVIDENCE) / (toxic + EVIDENCE))
            - F.log((count[0] + EVIDENCE) / (ordinary + EVIDENCE)))


def _sorted(rows: DataFrame) -> list[np.ndarray]:
    """The first column as unsigned hashes in order, and the others beside it."""
    table = rows.toArrow()
    keys = table.column(0).to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return [keys[order], *[c.to_numpy()[order] for c in table.columns[1:]]]


def _ratios(sample: DataFrame) -> Ratios | None:
    pairs = _pairs(sample).checkpoint()
    follows = pairs.groupBy("w").agg(*[F.count_if(F.col(f"n{c}") > 0).alias(f"t{c}") for c in (0, 1)])
    leads = pairs.groupBy("v").agg(
        *[F.sum(f"n{c}").alias(f"m{c}") for c in (0, 1)],
        *[F.count_if(F.col(f"n{c}") > 0).alias(f"k{c}") for c in (0, 1)])
    words = follows.join(leads, follows["w"] == leads["v"], "full").select(
        F.coalesce("w", "v").alias("word"), *[F.coalesce(c, F.lit(0)).alias(c) for c in
                                              ("t0", "t1", "m0", "m1", "k0", "k1")]).checkpoint()
    sums = words.agg(*[F.sum(f"t{c}").alias(f"types{c}") for c in (0, 1)],
                     *[F.count_if(F.col(f"t{c}") > 0).alias(f"words{c}") for c in (0, 1)],
                     F.count("*").alias("all")).first()
    if not (sums["types0"] and sums["types1"]):  # one of the classes has no text of two words
        return None

    col, types = F.col, [sums["types0"], sums["types1"]]
    shared = (col("t0") + col("t1") + 1) / (types[0] + types[1] + sums["all"])
    word = [F.greatest(col(f"t{c}") - DISCOUNT, F.lit(0.0)) / types[c]
            + DISCOUNT * sums[f"words{c}"] / types[c] * shared for c in (0, 1)]
    # The weight of the lower order after each word; a word seen in few texts has that of both
    left = (col("k0") + col("k1") + 1) / (col("m0") + col("m1") + 1)
    back = [(col(f"k{c}") + EVIDENCE * left) / (col(f"m{c}") + EVIDENCE) for c in (0, 1)]
    words = words.select(
        "*", word[0].alias("p0"), word[1].alias("p1"), F.log(back[1] / back[0]).alias("backoff"),
        _ratio([word[c] * types[c] for c in (0, 1)], [F.lit(t) for t in types], F.lit(0.0)).alias("ratio"))

    counted = pairs.join(words.select(col("word").alias("v"), "m0", "m1", "k0", "k1", "backoff"), "v").join(
        words.select(col("word").alias("w"), "p0", "p1", "ratio"), "w")
    count = [F.greatest(col(f"n{c}") - DISCOUNT, F.lit(0.0)) + DISCOUNT * col(f"k{c}") * col(f"p{c}")
             for c in (0, 1)]
    pair = _ratio(count, [col("m0"), col("m1")], col("ratio") + col("backoff"))
    return Ratios(*_sorted(counted.select("key", pair.cast("float"))),
                  *_sorted(words.select("word", col("ratio").cast("float"), col("backoff").cast("float"))))


def measures(model: Ratios, text: str | None) -> tuple[float, float]:
    """Log-likelihood ratio per word of the whole text, and the largest of any of its words."""
    words = word_hashes(text)
    if not len(words):
        return 0.0, 0.0
    ratio = lookup(model.words, model.word_ratio, words, 0.0)
    if len(words) > 1:
        known = lookup(model.pairs, model.pair_ratio, joined(words, 2), np.nan)
        backed = ratio[1:] + lookup(model.words, model.backoff, words[:-1], 0.0)
        ratio[1:] = np.where(np.isnan(known), backed, known)
    return float(ratio.mean()), float(ratio.max())


def _curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a small ridge for separable samples."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        ridge = 0.05 * np.eye(len(w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
    return w


def _uninformed(ordinary: int, toxic: int) -> Model:
    """Gives every text the share of toxic labels, with one more ordinary label than there are."""
    return Model(None, np.array([np.log(max(toxic, 1e-12) / (ordinary + 1)), 0.0, 0.0]))


def informed(model: Model) -> bool:
    """Whether the model had texts of both classes, so that it can tell texts apart."""
    return bool(model.curve[1:].any())


def _calibration(sample: DataFrame) -> DataFrame:
    """The doc_ids of a fifth of each class, and at least one, for the logistic curve."""
    ids = sample.select("doc_id", "toxic").distinct().withColumn(
        "order", F.xxhash64(F.lit("fold"), "doc_id")).toPandas().sort_values(["order", "doc_id"])
    held = ids.loc[ids.groupby("toxic").cumcount() % 5 == 0, "doc_id"].unique()
    return sample.sparkSession.createDataFrame([(int(k),) for k in held], "doc_id long")


def fit(docs: DataFrame, labels: DataFrame, most: int = MOST) -> Model:
    """Train on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic: 0 or 1).

    Labels that are null or neither 0 nor 1 are ignored. Without texts of both classes for the
    models and for the curve, every score is the share of toxic labels, and 0 without labels.
    """
    shared_dir(docs.sparkSession)
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    share = labels.groupBy("toxic").count().toPandas().set_index("toxic")["count"].reindex([0, 1], fill_value=0)
    order = F.xxhash64(F.lit("sample"), "doc_id")
    chosen = [labels.where(F.col("toxic") == c).orderBy(order, "doc_id").limit(most) for c in (0, 1)]
    sample = docs.select("doc_id", "text").join(
        F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").checkpoint()
    held = F.broadcast(_calibration(sample))
    ratios = _ratios(sample.join(held, "doc_id", "left_anti"))
    if ratios is None:
        return _uninformed(share[0], share[1])
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    del ratios

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = np.array([measures(shared.value, t) for t in batch["text"]]).reshape(-1, 2)
            yield pd.DataFrame({"toxic": batch["toxic"], "whole": both[:, 0], "most": both[:, 1]})

    known = sample.join(held, "doc_id", "left_semi").mapInPandas(
        measured, "toxic long, whole double, most double").toPandas()
    curve = _curve(known[["whole", "most"]].to_numpy(), known["toxic"].to_numpy())
    # The sample has other proportions of the classes than the labels
    drawn = known["toxic"].mean()
    curve[0] += np.log(share[1] / share[0]) - np.log(drawn / (1 - drawn))
    return Model(shared, curve)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (with a column text) plus ``toxicity``, the probability that a text is toxic.

    A null, empty or wordless text gets the score of a text without evidence. A column
    ``toxicity`` of ``docs`` is replaced; all other columns and rows stay as they are.
    """
    shared, curve = model

    @F.pandas_udf("double")
    def toxicity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            both = np.zeros((len(part), 2))
            if shared is not None:
                both[:] = [measures(shared.value, t) for t in part]
            yield pd.Series(1 / (1 + np.exp(-np.clip(curve[0] + both @ curve[1:], -30, 30))))

    return docs.withColumn("toxicity", toxicity(docs["text"]))
