"""Search for short license notices that may hold a few typing errors.

A notice with at most k errors contains at least one of its k + 1 pieces unchanged. Finding these
pieces is a plain substring search; only around them does a regular expression with a bound on
errors look for the notice itself and report where it stands and how many edits it needs.

Texts are compared as words: runs of letters and digits, A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

#: Notices and their labels. The first three count as exact places when they hold no error.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "permission is hereby granted free of charge": "mit",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license version 2": "mpl-2",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution noncommercial": "cc-by-nc",
}

#: One error is allowed for each so many characters of a notice.
PER_ERROR = 12

FOUND = ("doc_id long, n_words long, found array<struct<notice: string, label: string, "
         "first_word: long, start: long, end: long, edits: int>>")

_SEPARATORS = bytes.maketrans(
    bytes(b for b in range(128) if not chr(b).isalnum()) + bytes(range(65, 91)),
    b" " * sum(not chr(b).isalnum() for b in range(128)) + bytes(range(97, 123)))


class Match(NamedTuple):
    notice: str
    label: str
    first_word: int
    start: int
    end: int
    edits: int


class Notice:
    """A notice, its pieces with their offsets, and its pattern with bounded errors."""

    def __init__(self, text: str, label: str):
        self.text, self.label, self.errors = text, label, len(text) // PER_ERROR
        self.raw = text.encode()
        cuts = [len(self.raw) * k // (self.errors + 1) for k in range(self.errors + 2)]
        self.pieces = [(a, self.raw[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        pattern = regex.compile(rb"(?b)(?<![^ ])(?:%s){e<=%d}(?![^ ])" % (self.raw, self.errors))

        @lru_cache(maxsize=10_000)
        def inside(window: bytes) -> tuple[int, int, int] | None:
            found = pattern.search(window)
            return found and (*found.span(), sum(found.fuzzy_counts))

        self.inside = inside

    def matches(self, words: bytes) -> Iterator[tuple[int, int, int]]:
        """Start, end and edits of each place in ``words``, single spaces at both ends."""
        seen = set()
        for offset, piece in self.pieces:
            at = words.find(piece)
            while at >= 0:
                start = at - offset
                end = start + len(self.raw)
                span = None
                if start > 0 and words[start - 1:end + 1] == b" %s " % self.raw:
                    span = start, end, 0
                elif self.errors:
                    left = max(0, start - self.errors - 1)
                    if found := self.inside(words[left:end + self.errors + 1]):
                        span = left + found[0], left + found[1], found[2]
                if span and span not in seen:
                    seen.add(span)
                    yield span
                at = words.find(piece, at + 1)


def in_words(text: str | None) -> tuple[bytes, int]:
    """The words of a text between single spaces, and their number."""
    words = (text or "").encode("utf-8", "replace").translate(_SEPARATORS).split()
    return b" %s " % b" ".join(words), len(words)


def find_notices(docs: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """The license notices in each text of ``docs`` (columns doc_id and text).

    Returns one row per row of ``docs`` with ``n_words`` and ``found``, an array of the places
    of all notices: notice, label, number of its first word, span in the text's words joined by
    single spaces, and edits. Each place is listed once per notice.

    A null text counts as empty and has no words. Rows that repeat or lack a doc_id are searched
    like any other. Other columns are ignored. An empty table gives no rows.
    """
    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        patterns = [Notice(text, label) for text, label in notices.items()]
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words, n = in_words(text)
                found = [(p, *span) for p in patterns for span in p.matches(words)]
                spaces = np.flatnonzero(np.frombuffer(words if found else b"", np.uint8) == 32)
                first = np.searchsorted(spaces, [start for _, start, _, _ in found]) - 1
                rows.append((n, [Match(p.text, p.label, int(word), start - 1, end - 1, edits)._asdict()
                                 for word, (p, start, end, edits) in zip(first, found, strict=True)]))
            out = pd.DataFrame(rows, columns=["n_words", "found"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield out

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInPandas(searched, FOUND)
