"""Words of many texts as arrays.

Several operators need the words of every document. Making a Python
object for each word costs more than the work done with it, so the texts
of an Arrow batch are treated as one array of bytes: words are start and
end positions, and a word is known by a 64-bit hash of its bytes. Texts are
handled in groups of a few megabytes, which bounds the memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

GROUP_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value evenly; different values stay different."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Alphabet:
    """Which bytes form words, and the value of each byte in a word's hash."""

    inside: np.ndarray
    value: np.ndarray


def alphabet(separators: bytes, fold_case: bool) -> Alphabet:
    """Words are runs of bytes other than ``separators``; ``fold_case`` makes A-Z equal to a-z."""
    inside = np.ones(256, bool)
    inside[np.frombuffer(separators, np.uint8)] = False
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[ord("A") : ord("Z") + 1] += np.uint64(32)
    return Alphabet(inside, mix(codes + np.uint64(1)))


WHITE_SPACE = b"\t\n\v\f\r "
#: Everything in ASCII but digits and letters.
NOT_ALPHANUMERIC = bytes(c for c in range(128) if not chr(c).isalnum())


@dataclass(frozen=True)
class Texts:
    """Some texts as one array of bytes: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_groups(column: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[Texts]:
    """The texts of ``column`` (null counts as empty) in groups; a longer text is a group of its own."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + group_bytes, "right")) - 1)
        yield Texts(i, data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
        i = j


@dataclass(frozen=True)
class Words:
    """Byte positions and hashes of words; those of text ``i`` are ``at[i]`` to ``at[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    at: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.at) - 1), np.diff(self.at))


class SpanHash:
    """Hashes of any spans of ``data``; equal bytes have equal hashes wherever they stand."""

    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray, value: np.ndarray):
        cls, n = SpanHash, len(data)
        if len(cls._powers) <= n:
            cls._powers = np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE)], dtype=np.uint64)
            cls._inverse = np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE_INVERSE)], dtype=np.uint64)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(value[data] * cls._powers[:n], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * SpanHash._inverse[start] + (end - start).astype(np.uint64))


def find_words(texts: Texts, kind: Alphabet) -> Words:
    """All words of ``texts``. A word never reaches over the end of its text."""
    n = len(texts.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = kind.inside[texts.data]
    cut = np.zeros(n + 1, bool)
    cut[texts.bounds] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    hashes = SpanHash(texts.data, kind.value).of(start, end)
    return Words(start, end, hashes, np.searchsorted(start, texts.bounds))


def word_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for the ``n`` words from each position on; none for the last ``n - 1``."""
    size = max(0, len(hashes) - n + 1)
    out = np.full(size, np.uint64(n))
    for k in range(n):
        out = mix(out * _BASE + hashes[k : k + size])
    return out
