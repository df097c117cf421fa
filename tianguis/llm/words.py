"""Words of a text, as Spark columns and as hashes in numpy.

A word is a run of characters other than the ASCII blanks (space and tab to
carriage return).  ``bytes.split`` cuts at exactly these, so Python code works
on UTF-8 bytes.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_HALF = np.uint64(32)


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for a null."""
    blank = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", " " * 5)
    return F.array_remove(F.split(blank, " "), "")


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class WordHashes(dict):
    """64-bit hash of each word, computed once per task and kept for up to ``limit`` words."""

    limit = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), np.uint64, len(tokens))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that their order is as good as random."""
    h = (h ^ (h >> _HALF)) * _MIX
    return h ^ (h >> _HALF)


def shingle_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """One hash for every run of ``n`` consecutive words."""
    count = max(len(h) - n + 1, 0)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * _STEP + h[k:k + count]
    return mix(out)
