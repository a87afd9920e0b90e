"""Which tokens of two tokenizers stand for the same bytes of a text.

One tokenizer is byte-level BPE (a tokenizers file), the other BPE over characters that falls back
to bytes (a sentencepiece model). The decoded bytes of the tokens, which together are the text, tell
where each one ends. Places where tokens of both end cut a text into groups, and tokens of one group
are linked.

No token of either tokenizer goes on after a single space between two words, so texts are encoded
in chunks that begin at such spaces, and each worker remembers the chunks that it has seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopcost.llm.packing import read_vocabulary
from shopcost.session import shared_dir

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs array<long>, times array<long>")

#: Pairs of ids whose counts are sent to all executors (24 bytes each); more are joined instead.
MOST_SENT = 4_000_000

#: Chunks that a worker remembers.
REMEMBERED = 400_000

#: Characters of text that are encoded at once.
STRETCH = 2_000_000

_WORD_START = re.compile(r"(?<=\S) (?=\S)")
_SHIFT = 32


class Chunk(NamedTuple):
    """``groups`` as text, one entry of ``pairs`` per link (8 bytes) unless ``times`` says how many."""
    groups: str
    pairs: bytes
    n_a: int
    times: np.ndarray | None


def _links(a: np.ndarray, b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of ids (first << 32 | second) of each group, and where each group's pairs begin."""
    size_a, size_b = np.diff(first_a), np.diff(first_b)
    start = np.concatenate([np.zeros(1, np.int64), np.cumsum(size_a * size_b)])
    partners = np.repeat(size_b, size_a)
    begin = np.cumsum(partners) - partners
    within = np.arange(int(start[-1])) - np.repeat(begin, partners)
    return (np.repeat(a, partners) << _SHIFT) | b[np.repeat(np.repeat(first_b[:-1], size_a), partners) + within], start


class Aligner:
    """Encodes chunks with both tokenizers and links their tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        self.bytewise = Tokenizer.from_file(byte_file)
        self.bytewise.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.bytes_a = {k: token for token, k in read_vocabulary(byte_file).items()}
        size = self.pieces.get_piece_size()
        names = [self.pieces.id_to_piece(k) for k in range(size)]
        self.bytes_b = [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(k) else n.replace("▁", " ").encode()
                        for k, n in enumerate(names)]
        self.length_a = np.zeros(max(self.bytes_a) + 1, np.int64)
        self.length_a[list(self.bytes_a)] = [len(t) for t in self.bytes_a.values()]
        self.length_b = np.array([len(t) for t in self.bytes_b])
        self.names = list(map(str, range(max(len(self.length_a), size))))
        if any("▁" in n.lstrip("▁") for n in names):
            raise ValueError(f"{piece_file} has pieces that span words")
        self.seen: dict[str, Chunk | None] = {}

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and ends (bytes of a space and ``text``) of both; None if tokens don't give back the text."""
        raw = (" " + text).encode()
        ids_a = self.bytewise.encode(" " + text, add_special_tokens=False).ids
        ids_b = self.pieces.encode(text)
        if (b"".join(map(self.bytes_a.__getitem__, ids_a)) != raw
                or b"".join(map(self.bytes_b.__getitem__, ids_b)) != raw):
            return None
        a, b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
        return a, np.cumsum(self.length_a[a]), b, np.cumsum(self.length_b[b])

    def learn(self, chunks: list[str]) -> None:
        """Remember ``chunks``, which are encoded as one text."""
        found = self.tokens(" ".join(chunks))
        if found is None:
            for chunk in chunks if len(chunks) > 1 else ():
                self.learn([chunk])
            if len(chunks) == 1:
                self.seen[chunks[0]] = None
            return
        a, ends_a, b, ends_b = found
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        first_a = np.concatenate([[0], np.searchsorted(ends_a, cuts) + 1])
        first_b = np.concatenate([[0], np.searchsorted(ends_b, cuts) + 1])
        ends = np.cumsum([len(c.encode()) + 1 for c in chunks])
        last = np.searchsorted(cuts, ends) + 1  # groups up to the end of each chunk
        many = int((np.diff(first_a) * np.diff(first_b)).max()) > 10_000
        if many and len(chunks) > 1:
            for chunk in chunks:
                self.learn([chunk])
            return
        times = None
        if many:  # tokens that hardly ever end together: count equal pairs instead of listing them
            pairs, times = self.counted(a, b, first_a, first_b)
            start = np.array([0, len(pairs)])
            bounds = [0, 1]
        else:
            pairs, start = _links(a, b, first_a, first_b)
            bounds = [0, *last.tolist()]
        names_a, names_b = [list(map(self.names.__getitem__, ids.tolist())) for ids in (a, b)]
        at_a, at_b = first_a.tolist(), first_b.tolist()
        groups = [f"{names_a[i] if j - i == 1 else ','.join(names_a[i:j])}|"
                  f"{names_b[k] if m - k == 1 else ','.join(names_b[k:m])}"
                  for i, j, k, m in zip(at_a, at_a[1:], at_b, at_b[1:], strict=False)]
        begin = 0
        for n, (chunk, end) in enumerate(zip(chunks, last.tolist(), strict=True)):
            self.seen[chunk] = Chunk(";".join(groups[begin:end]),
                                     pairs[start[bounds[n]]:start[bounds[n + 1]]].tobytes(),
                                     at_a[end] - at_a[begin], times)
            begin = end

    @staticmethod
    def counted(a: np.ndarray, b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
        """Different pairs of ids with the number of their links, in memory of the different ones."""
        pairs, times = [], []
        for i, j, k, m in zip(first_a, first_a[1:], first_b, first_b[1:], strict=False):
            (ids_a, n_a), (ids_b, n_b) = (np.unique(x, return_counts=True) for x in (a[i:j], b[k:m]))
            pairs.append(((ids_a << _SHIFT)[:, None] | ids_b).ravel())
            times.append(np.outer(n_a, n_b).ravel())
        return np.concatenate(pairs), np.concatenate(times)

    def chunks(self, texts: list[str]) -> list[list[str]]:
        """The chunks of each text, all of which are remembered afterwards."""
        out = [_WORD_START.split(t) for t in texts]
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        new = [c for c in dict.fromkeys(chain.from_iterable(out)) if c not in self.seen]
        joined = [c for c in new if c and not (c[0].isspace() or c[-1].isspace())]
        for chunk in new:
            if not chunk or chunk[0].isspace() or chunk[-1].isspace():
                self.learn([chunk])
        for at in range(0, len(joined), 20_000):
            self.learn(joined[at:at + 20_000])
        return out

    def aligned(self, chunks: list[str]) -> tuple | None:
        """n_a, n_b, n_groups, n_links, groups, pairs and times of a text; None without tokens."""
        found = [self.seen[c] for c in chunks]
        if None in found:
            return None
        groups = ";".join([c.groups for c in found])
        n_a, n_groups = sum([c.n_a for c in found]), groups.count(";") + 1
        pairs = np.sort(np.frombuffer(b"".join([c.pairs for c in found if c.times is None]), np.int64))
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        pairs, times = pairs[first], np.diff(first, append=len(pairs))
        if rare := [c for c in found if c.times is not None]:
            pairs = np.concatenate([pairs, *[np.frombuffer(c.pairs, np.int64) for c in rare]])
            order = np.argsort(pairs)
            pairs, times = pairs[order], np.concatenate([times, *[c.times for c in rare]])[order]
            first = np.flatnonzero(np.diff(pairs, prepend=-1))
            pairs, times = pairs[first], np.add.reduceat(times, first)
        n_b = 2 * n_groups + groups.count(",") - n_a
        return n_a, n_b, n_groups, int(times.sum()), groups, pairs, times


@lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_file, piece_file)


def aligned_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Linked tokens of each text of ``docs`` (columns doc_id and text), a row per row.

    A is the tokenizer of ``byte_file``, which encodes a space and the text, B that of ``piece_file``,
    which adds the space itself. ``groups`` lists the ids of each group in order, as in
    ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds each linked pair of ids once (a << 32 | b) and ``times`` how
    many links it has; ``n_links`` counts all links.

    A text that is null or empty, or that either tokenizer doesn't give back byte for byte, has no
    tokens: zeros, empty ``groups`` and empty arrays. Repeated rows and null doc_ids are rows like
    any other. Other columns are ignored. An empty table gives no rows. Both files must be on all executors.
    """
    names = [c.split()[0] for c in ALIGNED.split(", ")]

    def frame(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True))
        plain = [pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(columns[5], pa.string())]
        lists = [pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum([len(x) for x in c])]).astype(np.int32),
            pa.array(np.concatenate(c).astype(np.int64))) for c in columns[6:]]
        return pa.RecordBatch.from_arrays(plain + lists, names=names)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, none = _aligner(byte_file, piece_file), np.empty(0, np.int64)

        def rows(ids: list, texts: list[str]) -> Iterator[tuple]:
            for doc, text, chunks in zip(ids, texts, both.chunks(texts), strict=True):
                yield doc, *(text and both.aligned(chunks) or (0, 0, 0, 0, "", none, none))

        for batch in batches:
            ids, texts, size = [], [], 0
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids.append(doc)
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= STRETCH:
                    yield frame(list(rows(ids, texts)))
                    ids, texts, size = [], [], 0
            if ids:
                yield frame(list(rows(ids, texts)))

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(aligned, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): rows that hold each linked pair of ids, and whether no pair of its A id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    most = counts.groupBy(F.shiftright("pair", _SHIFT).alias("a")).agg(F.max("n").alias("most"))
    return counts.join(most, F.shiftright("pair", _SHIFT) == most["a"]).select(
        "pair", "n", (F.col("n") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame, most_sent: int = MOST_SENT) -> DataFrame:
    """``aligned`` with n_best and count_sum in place of pairs and times.

    ``count_sum`` adds up, over the links of a row, how many rows hold the linked pair of ids;
    ``n_best`` counts the links whose pair is the most frequent one of its A id, ties included.
    ``aligned`` is read twice, so it should be a stored table.
    """
    shared_dir(aligned.sparkSession)
    counts = pair_counts(aligned).checkpoint()
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    if counts.count() > most_sent:
        numbered = aligned.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
        links = numbered.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
            "_row", "link.*").join(counts.hint("merge"), F.col("pairs") == counts["pair"])
        sums = links.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                         F.sum(F.col("n") * F.col("times")).alias("count_sum"))
        return numbered.join(sums, "_row", "left").select(
            *kept, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")])

    table = counts.toArrow()
    order = np.argsort(pair := table["pair"].to_numpy())
    sent = aligned.sparkSession.sparkContext.broadcast(
        (pair[order], table["n"].to_numpy()[order], table["best"].to_numpy()[order]))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = sent.value
        for batch in batches:
            lists = batch["pairs"]
            times = batch["times"].flatten().to_numpy()
            at = np.searchsorted(pairs, lists.flatten().to_numpy())
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
            sums = [np.concatenate([[0], np.cumsum(times * x[at])])[ends] for x in (best, n)]
            yield pa.RecordBatch.from_arrays([batch[c] for c in kept] + [pa.array(np.diff(s)) for s in sums],
                                             names=[*kept, "n_best", "count_sum"])

    schema = aligned.select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema
    return aligned.mapInArrow(summed, schema)
