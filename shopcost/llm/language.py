"""Language of a text by character models: one interpolated Kneser-Ney model per language.

A model gives the probability of each character of a word after the three before it. It backs off
to shorter contexts by how many different characters a character follows, not by how often it
occurs. N-grams and contexts are kept as sorted arrays of hashes. The language whose model has the
lowest loss per character wins.

Texts that no model took part in calibrate two things: how much a difference in loss means, which
gives the probability of the answer, and how large the loss of a text in its own language gets. A
text beyond that is rejected: it is probably in none of the learnt languages.

About ``MOST`` texts of each language are used, chosen by a hash of the text, so the models don't
grow with the corpus and are broadcast. Every text is scored as a whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcost.llm.words import lookup, mixed
from shopcost.session import shared_dir

#: Texts of each language that are learnt from, on average over choices of the hash.
MOST = 3_000

#: Characters in the longest n-gram.
ORDER = 4

#: A text is rejected if its loss is this many standard deviations above that of its language.
FAR = 5.0

#: Words whose losses a worker remembers.
REMEMBERED = 600_000

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_START, _END = "\x02", "\x03"


class Table(NamedTuple):
    """Log-probabilities of n-grams and log-weights of what follows a context, by sorted hash."""
    grams: np.ndarray
    gram: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


class Model(NamedTuple):
    """Tables of each language for n-grams of one character up to ``ORDER``, and the calibration.

    ``usual`` and ``spread`` are the mean loss of a language and its variance for one character.
    """
    languages: list[str]
    tables: list[list[Table]]
    characters: int
    scale: float
    usual: np.ndarray
    spread: np.ndarray


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _hashed(codes: np.ndarray) -> np.ndarray:
    """A hash of each row of characters."""
    out = np.full(len(codes), codes.shape[1], np.uint64)
    for k in range(codes.shape[1]):
        out = mixed(out * np.uint64(0xC2B2AE3D27D4EB4F) + codes[:, k].astype(np.uint64))
    return out


def _learnt(grams: np.ndarray, count: np.ndarray, characters: int) -> list[Table]:
    """The tables of one language from its n-grams of ``ORDER`` characters, a row each."""
    levels = [(grams, count)]
    for _ in range(ORDER - 1):  # a shorter one counts the different characters before it
        shorter = levels[0][0][:, 1:]
        _, first, kinds = np.unique(_hashed(shorter), return_index=True, return_counts=True)
        levels.insert(0, (shorter[first], kinds))
    tables: list[Table] = []
    for rows, n in levels:
        once, twice = np.count_nonzero(n == 1), np.count_nonzero(n == 2)
        discount = min(max(once / (once + 2 * twice + 1), 0.1), 0.9)
        contexts, of = np.unique(_hashed(rows[:, :-1]), return_inverse=True)
        total = np.bincount(of, n)
        weight = np.bincount(of, np.minimum(n, discount)) / total
        if tables:
            lower = np.exp(lookup(tables[-1].grams, tables[-1].gram, _hashed(rows[:, 1:]), np.nan))
        else:
            lower = 1 / characters
        share = np.maximum(n - discount, 0) / total[of] + weight[of] * lower
        keys = _hashed(rows)
        order = np.argsort(keys)
        tables.append(Table(keys[order], np.log(share)[order], contexts, np.log(weight)))
    return tables


def _log_likelihood(tables: list[Table], grams: np.ndarray, characters: int) -> np.ndarray:
    """The log-probability of the last character of each row of ``grams`` after the others."""
    out = np.zeros(len(grams))
    open_ = np.arange(len(grams))
    for k in range(ORDER, 0, -1):
        rows, table = grams[open_, ORDER - k:], tables[k - 1]
        found = lookup(table.grams, table.gram, _hashed(rows), np.nan)
        missing = np.isnan(found)
        out[open_[~missing]] += found[~missing]
        open_ = open_[missing]
        out[open_] += lookup(table.contexts, table.backoff, _hashed(rows[missing, :-1]), 0.0)
    out[open_] -= np.log(characters)
    return out


def _grams(found: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the words, which get marks for start and end, and where each word's begin."""
    sizes = np.array([len(w) + 1 for w in found])
    marked = "".join([_START * (ORDER - 1) + w + _END for w in found])
    codes = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), np.uint32)
    begin = np.cumsum(sizes) - sizes
    at = np.arange(int(sizes.sum())) + np.repeat(np.arange(len(found)), sizes) * (ORDER - 1)
    return np.lib.stride_tricks.sliding_window_view(codes, ORDER)[at], begin


class Reader:
    """Sums of log-likelihoods of texts in each language; remembers the sums of words."""

    def __init__(self, model: Model):
        self.model, self.rows = model, {}
        self.sums = np.empty((0, len(model.languages) + 1))

    def learn(self, found: list[str]) -> None:
        """Remember the words; the last column has their characters, with the end of the word."""
        for at in range(0, len(found), 50_000):
            part = found[at:at + 50_000]
            grams, begin = _grams(part)
            sums = [np.add.reduceat(_log_likelihood(t, grams, self.model.characters), begin)
                    for t in self.model.tables]
            size = len(self.rows)
            self.rows.update(zip(part, range(size, size + len(part)), strict=True))
            if len(self.rows) > len(self.sums):
                self.sums = np.resize(self.sums, (2 * len(self.rows), self.sums.shape[1]))
            self.sums[size:len(self.rows)] = np.column_stack([*sums, [len(w) + 1 for w in part]])

    def losses(self, texts: list[str | None]) -> np.ndarray:
        """Loss per character in each language, and the number of characters; 0 without a letter."""
        listed = [words(t) for t in texts]
        if len(self.rows) > REMEMBERED:
            self.rows.clear()
        self.learn([w for w in dict.fromkeys(chain.from_iterable(listed)) if w not in self.rows])
        out = np.zeros((len(texts), self.sums.shape[1]))
        for k, found in enumerate(listed):
            if found:
                out[k] = self.sums[np.fromiter(map(self.rows.__getitem__, found), np.int64, len(found))].sum(axis=0)
        out[:, :-1] /= -np.maximum(out[:, -1:], 1)
        return out


def _chances(losses: np.ndarray, scale: float) -> np.ndarray:
    """The probability of each language, given the losses of each text."""
    odds = np.exp(-scale * (losses - losses.min(axis=1, keepdims=True)))
    return odds / odds.sum(axis=1, keepdims=True)


def _calibrated(model: Model, losses: np.ndarray, truth: np.ndarray) -> Model:
    """``model`` with the scale under which ``truth`` is likeliest, and the usual losses."""
    if not len(truth):
        return model
    own = losses[np.arange(len(truth)), truth]
    scales, fits = np.geomspace(0.1, 1_000, 60), []
    for scale in scales:
        chances = np.log(np.maximum(_chances(losses[:, :-1], scale), 1e-300))
        # One more text, with average losses, counts as wrong, so that no scale makes answers certain
        wrong = np.partition(chances, -2, axis=1)[:, -2].mean() if len(model.languages) > 1 else 0.0
        fits.append(chances[np.arange(len(truth)), truth].sum() + wrong)
    usual, spread = model.usual.copy(), model.spread.copy()
    for k in range(len(model.languages)):
        if (truth == k).sum() >= 5:
            usual[k] = own[truth == k].mean()
            spread[k] = ((own[truth == k] - usual[k]) ** 2 * losses[truth == k, -1]).mean()
    return model._replace(scale=float(scales[int(np.argmax(fits))]), usual=usual, spread=spread)


def fit(docs: DataFrame, most: int = MOST) -> Model:
    """Learn the languages of ``docs`` (columns text and lang).

    Texts without a lang or without a letter are ignored; a language that has no others isn't
    learnt. A fifth of the chosen texts calibrates; languages with fewer than five of these never
    reject a text. An empty table gives a model without languages.
    """
    shared_dir(docs.sparkSession)
    known = docs.where(docs["lang"].isNotNull() & docs["text"].rlike(r"\p{L}")).select("lang", "text")
    shares = known.groupBy("lang").agg((most / F.count("*")).alias("share"))
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    # One row per language; all their models are held at once, so there can't be many
    sample = known.join(F.broadcast(shares), "lang").where(chance < F.col("share")).select(
        "lang", "text", (F.pmod(F.xxhash64(F.lit("fold"), "text"), F.lit(5)) == 0).alias("held")).checkpoint()

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                counts = Counter(chain.from_iterable(map(words, texts)))
                rows, begin = _grams(list(counts))
                n = np.repeat(np.fromiter(counts.values(), np.int64), np.diff(begin, append=len(rows)))
                found, of = np.unique(rows, axis=0, return_inverse=True)
                names = np.ascontiguousarray(found).view(f"U{ORDER}").ravel()
                yield pd.DataFrame({"lang": lang, "gram": names, "n": np.bincount(of.ravel(), n).astype(np.int64)})

    # A language of a few texts may have none but held ones
    learnt = sample.where("not held").union(sample.join(
        sample.where("not held").select("lang").distinct(), "lang", "left_anti"))
    counted = learnt.select("lang", "text").mapInPandas(grams, "lang string, gram string, n long").groupBy(
        "lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    codes = np.array(counted["gram"].to_list(), f"U{ORDER}").view(np.uint32).reshape(-1, ORDER)
    characters = len(np.unique(codes)) + 1
    tables = []
    for lang in languages:
        own = (counted["lang"] == lang).to_numpy()
        tables.append(_learnt(codes[own], counted["n"].to_numpy()[own], characters))
    flat = np.zeros(len(languages))
    model = Model(languages, tables, characters, 10.0, flat, flat + np.inf)

    def losses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader(model)
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "losses": list(reader.losses(batch["text"].tolist()))})

    if len(languages):
        held = sample.where("held").select("lang", "text").mapInPandas(losses, "lang string, losses array<double>").toPandas()
        if len(held):
            model = _calibrated(model, np.stack(held["losses"]), np.searchsorted(languages, held["lang"]))
    return model


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (with a column text) plus the likeliest language of each text.

    ``language`` is a learnt one, ``und`` for a text that is null or has no letter, or if none was
    learnt. ``confidence`` (0 to 1) is the probability that it is right among the learnt ones, 0
    for ``und``. ``rejected`` says that the text fits none of them. Of equal languages the first by
    name counts. Columns of ``docs`` with these names are replaced; all others and all rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, confidence double, rejected boolean")
    def identified(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        names = np.array([*model.languages, "und"], object)
        reader = Reader(model)
        for texts in parts:
            language, confidence = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            rejected = np.zeros(len(texts), bool)
            if len(names) > 1:
                for at in range(0, len(texts), 500):
                    losses = reader.losses(texts.iloc[at:at + 500].tolist())
                    some = np.flatnonzero(losses[:, -1])
                    own, n = losses[some, :-1], losses[some, -1]
                    best = own.argmin(axis=1)
                    language[at + some] = best
                    confidence[at + some] = _chances(own, model.scale).max(axis=1)
                    rejected[at + some] = own.min(axis=1) > model.usual[best] + FAR * np.sqrt(model.spread[best] / n)
            yield pd.DataFrame({"language": names[language], "confidence": confidence, "rejected": rejected})

    found = docs.withColumn("_found", identified(docs["text"]))
    return found.withColumns({c: F.col(f"_found.{c}") for c in ("language", "confidence", "rejected")}).drop("_found")
