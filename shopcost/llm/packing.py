"""Packing of documents into fixed training windows by best-fit decreasing.

Texts become token ids (byte-level BPE) followed by one end token. A document of more than a
window is first cut into full windows. The rests are placed longest first, each into the open
window with the least room that still holds it; a segment tree indexed by remaining room finds
that window in logarithmic time.

Packing works on blocks of documents within a task, so nothing is shuffled, memory is bounded
by the block, and a lost executor only repeats its own tasks with the same result.
"""

from __future__ import annotations

import json
import re
import sys
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")

#: Pieces that a task returns at once, of up to 4 KB each with the usual window.
AT_ONCE = 2_000

#: How byte-level BPE splits a text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: White space too long for the pattern, which tries each way to end it. All but its last character is one chunk.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE tokenizer file whose ids follow merge order.

    The file writes each byte as a printable character: printable Latin-1 bytes as
    themselves, the others in order as the characters from code point 256 on.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"] for t in spec.get("added_tokens", [])}
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    byte = {chr(b): b for b in plain}
    byte |= {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
    return {bytes(byte[c] for c in token): k for token, k in spec["model"]["vocab"].items()
            if token not in special}


class Encoder:
    """Text to little-endian 32-bit token ids. It remembers no texts, so its size stays the same."""

    def __init__(self, vocabulary: dict[bytes, int]):
        self.bpe = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=vocabulary,
                                     special_tokens={})

    def __call__(self, text: str) -> bytes:
        ids, start = array("I"), 0
        for space in _LONG_SPACE.finditer(text):
            end = space.end() - (space.end() < len(text))
            ids.extend(self.bpe.encode_ordinary(text[start:space.start()]))
            ids.extend(self.bpe._encode_single_piece(text[space.start():end]))
            start = end
        ids.extend(self.bpe.encode_ordinary(text[start:] if start else text))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()


@lru_cache(maxsize=1)
def _encoder(items: tuple) -> Encoder:
    return Encoder(dict(items))


class OpenWindows:
    """Open windows by remaining room: a segment tree counts those of each range of rooms."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: dict[int, list[int]] = {}

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, room: int, window: int) -> None:
        self.at.setdefault(room, []).append(window)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """The room and number of the tightest window with at least ``need`` room."""
        node = self.leaves + need
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.at[room].pop()


def best_fit_decreasing(lengths: list[int], window: int) -> list[list[int]]:
    """The items (by number) of each window; ties keep the order of the input."""
    tree, windows = OpenWindows(window), []
    for item in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        found = tree.take(lengths[item])
        if found is None:
            found = window, len(windows)
            windows.append([])
        room, at = found
        windows[at].append(item)
        if room > lengths[item]:
            tree.put(room - lengths[item], at)
    return windows


def _sequences(lengths: list[int], items: list[int], window: int, spare: int
               ) -> Iterator[list[tuple[int, int, int]]]:
    """(item, start in it, length) of each sequence that one packed window becomes."""
    left = sum(lengths[k] for k in items)
    full = window if window - left <= spare else 0
    out, room = [], full or 1 << (left.bit_length() - 1)
    for item in items:
        start = 0
        while start < lengths[item]:
            n = min(room, lengths[item] - start)
            out.append((item, start, n))
            start, room, left = start + n, room - n, left - n
            if not room and left:
                yield out
                out, room = [], 1 << (left.bit_length() - 1)
    yield out


def pack(docs: DataFrame, vocabulary: dict[bytes, int], window: int = 1024, end_id: int = 0,
         block: int = 16_384, spare: int = 32) -> DataFrame:
    """Pack the texts of ``docs`` (columns doc_id and text) into sequences of ``window`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (position among the document's ids),
    ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Every id of every document lies in exactly one piece.

    A window left with more than ``spare`` free places, as the last ones of a block are, is
    cut into shorter sequences whose lengths are powers of two and need no padding.

    A null or empty text is one end token. Repeated rows and repeated or null doc_ids are
    packed once for each row. Other columns are ignored. An empty table gives no rows.
    """
    session = docs.sparkSession
    shared = session.sparkContext.broadcast(tuple(vocabulary.items()))
    end = end_id.to_bytes(4, "little")
    names = [c.split()[0] for c in PIECES.split(", ")]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encode: Callable[[str], bytes] = _encoder(shared.value)
        last = TaskContext.get().partitionId() << 36
        rests: list[tuple] = []

        def placed() -> Iterator[tuple]:
            nonlocal last
            lengths = [len(ids) // 4 for _, _, ids, _ in rests]
            for items in best_fit_decreasing(lengths, window):
                for sequence in _sequences(lengths, items, window, spare):
                    last, offset = last + 1, 0
                    for item, start, n in sequence:
                        doc, before, ids, total = rests[item]
                        yield (doc, before + start, n, ids[4 * start:4 * (start + n)], total, last,
                               offset)
                        offset += n
            rests.clear()

        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                doc, ids = doc.as_py(), encode(text.as_py() or "") + end
                total = len(ids) // 4
                full = total - total % window
                for start in range(0, full, window):
                    last += 1
                    yield doc, start, window, ids[4 * start:4 * (start + window)], total, last, 0
                if full < total:
                    rests.append((doc, full, ids[4 * full:], total))
                if len(rests) >= block:
                    yield from placed()
        yield from placed()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = pieces(batches)
        while rows := list(islice(found, AT_ONCE)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if name == "ids" else pa.int64())
                 for name, c in zip(names, zip(*rows, strict=True), strict=True)], names=names)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(
        packed, PIECES)
