"""Words of a text as 64-bit hashes, computed with numpy for a whole text at once.

A word is a run of letters and digits of any script, compared in lower case. Hashing whole
texts without a Python call per word keeps the corpus-wide statistics cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

#: Texts are hashed in pieces of this many bytes; only a word longer than that is cut.
PIECE = 1 << 20

_IS_WORD = np.array([chr(b).isalnum() and b < 128 or b >= 128 for b in range(256)])
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.concatenate([np.ones(1, np.uint64),
                               np.cumprod(np.full(PIECE, base, np.uint64), dtype=np.uint64)])


POWERS, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that any part of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """The hash of each word in order; empty for a null, empty or wordless text."""
    raw = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    found, start = [], 0
    while start < len(raw):
        end = min(len(raw), start + PIECE)
        if end < len(raw) and (gaps := np.flatnonzero(~_IS_WORD[raw[start:end]])).size:
            end = start + int(gaps[-1]) + 1
        part = raw[start:end]
        edges = np.flatnonzero(np.diff(_IS_WORD[part], prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * POWERS[:len(part)], out=sums[1:])
        found.append(mixed((sums[last] - sums[first]) * _INVERSE[first]))
        start = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def joined(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive words; empty for shorter texts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[k:k + n]
    return mixed(out)


class Tally:
    """Sums of several counts per key within a task, in memory bounded by ``limit`` keys.

    ``add`` returns a full table when the limit is reached and starts anew; the tables of
    all tasks are summed by Spark afterwards.
    """

    def __init__(self, columns: list[str], limit: int = 1_500_000):
        self.columns, self.limit, self.parts, self.size = columns, limit, [], 0

    def _merged(self) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([k for k, _ in self.parts])
        counts = np.concatenate([c for _, c in self.parts])
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        return keys[first], np.add.reduceat(counts[order], first)

    def add(self, keys: np.ndarray, *counts: np.ndarray | int) -> Iterator[pd.DataFrame]:
        if not len(keys):
            return
        self.parts.append((keys, np.stack([np.broadcast_to(np.asarray(c, np.int64), len(keys))
                                           for c in counts], axis=1)))
        self.size += len(keys)
        if self.size >= 2 * self.limit:
            self.parts = [self._merged()]
            self.size = len(self.parts[0][0])
            if self.size >= self.limit:
                yield from self.rest()

    def rest(self) -> Iterator[pd.DataFrame]:
        if self.parts:
            keys, counts = self._merged()
            self.parts, self.size = [], 0
            for at in range(0, len(keys), 100_000):
                part = slice(at, at + 100_000)
                yield pd.DataFrame({"key": keys[part].view(np.int64)}
                                   | {c: counts[part, k] for k, c in enumerate(self.columns)})


def lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    """The value of each wanted key in a table sorted by key, or ``missing``."""
    if not len(keys):
        return np.full(len(wanted), missing, values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], values.dtype.type(missing))
