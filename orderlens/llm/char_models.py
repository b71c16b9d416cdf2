"""Kneser-Ney models of the characters of words, one for each label.

Spark counts every four characters that follow each other in the words of
the corpus; from the counts, each label (a language) gets an interpolated
model. An n-gram is hashed to 64 bits, 16 for each character, so shorter
n-grams and contexts are found by shifts and masks. Each order's n-grams
stand in one sorted hash array with a log-probability for every label, so
that one binary search serves all labels.

A word is scored alone, with marks for its start and end, and only once
for all places where it stands in a group of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import WHITE_SPACE, Texts, alphabet, find_words, text_groups

ORDER = 4

_MARK = 10  # a line feed never occurs in a word
_WORDS = alphabet(WHITE_SPACE, fold_case=False)
_CHARACTER = np.uint64(16)


def _mask(n: int) -> np.uint64:
    return np.uint64((1 << 16 * n) - 1)


def word_grams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of the distinct words of ``texts``.

    Returns all grams, the first gram of each distinct word (and the end),
    the distinct word at each place, and the places' bounds for each text.
    """
    words = find_words(texts, _WORDS)
    _, first, word = np.unique(words.hash, return_index=True, return_inverse=True)
    start, size = words.start[first], words.end[first] - words.start[first]
    # Each word between marks: enough before it for a full first gram, one behind it.
    room = size + ORDER
    begin = np.cumsum(room) - room
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    marked = np.full(room.sum(), _MARK, np.uint8)
    marked[np.repeat(begin + ORDER - 1, size) + within] = texts.data[np.repeat(start, size) + within]
    codes = np.frombuffer(marked.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    low = codes.astype(np.uint64) & _mask(1)
    grams = low[ORDER - 1 :].copy()
    for k in range(1, ORDER):
        grams |= low[ORDER - 1 - k : len(low) - k] << np.uint64(16 * k)
    inside = codes[ORDER - 1 :] != _MARK
    ends = ~inside & np.r_[False, inside[:-1]]
    kept = np.flatnonzero(inside | ends)
    return grams[kept], np.r_[0, np.flatnonzero(ends[kept]) + 1], word, words.at


def count_grams(texts: DataFrame) -> DataFrame:
    """(label, gram, count) over all words of ``texts`` (text, label); each task sums before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str | None, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for label in batch.column("label").unique().to_pylist():
                mine = pa.compute.equal(batch.column("label"), label) if label is not None else batch.column("label").is_null()
                for group in text_groups(batch.column("text").filter(mine)):
                    grams, at, word, _ = word_grams(group)
                    times = np.repeat(np.bincount(word, minlength=len(at) - 1), np.diff(at))
                    before = held.get(label, (grams[:0], times[:0]))
                    held[label] = _sum(np.r_[before[0], grams], np.r_[before[1], times])
        for label, (grams, times) in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(times.astype(np.int64))],
                ["label", "gram", "count"],
            )

    labelled = texts.select("text", F.col("label").cast("string").alias("label"))
    return labelled.mapInArrow(count, "label string, gram long, count long").groupBy("label", "gram").agg(F.sum("count").alias("count"))


def _sum(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values[:0]


@dataclass(frozen=True)
class CharModels:
    """For each order: sorted n-grams with log-probabilities, sorted contexts with log back-off weights."""

    labels: list[str]
    grams: list[np.ndarray]
    log_p: list[np.ndarray]
    contexts: list[np.ndarray]
    log_back_off: list[np.ndarray]
    unknown: np.ndarray

    def score(self, grams: np.ndarray) -> np.ndarray:
        """The log-probability of each gram's last character after the others, for each label."""
        out = np.zeros((len(grams), len(self.labels)), np.float32)
        open_ = np.arange(len(grams))
        for n in range(ORDER, 0, -1):
            mine = grams[open_] & _mask(n)
            at, found = _find(self.grams[n - 1], mine)
            out[open_[found]] += self.log_p[n - 1][at[found]]
            open_, mine = open_[~found], mine[~found]
            at, found = _find(self.contexts[n - 1], mine >> _CHARACTER)
            out[open_[found]] += self.log_back_off[n - 1][at[found]]
        out[open_] += self.unknown
        return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def fit(counts: DataFrame, modified: bool) -> CharModels | None:
    """Models from ``counts``; none if there are no counts.

    ``modified`` takes the discounts by count (one, two, more), else there is
    one discount for each order. Every n-gram of the corpus is in the models,
    so they grow with it: by the number of different n-grams, which about
    doubles when the corpus grows fivefold.
    """
    table = counts.where("label is not null").toArrow()
    if not len(table):
        return None
    labels = sorted(table["label"].unique().to_pylist())
    column = pa.compute.index_in(table["label"], pa.array(labels)).to_numpy()
    grams, row = np.unique(table["gram"].to_numpy().view(np.uint64), return_inverse=True)
    count = np.zeros((len(grams), len(labels)))
    count[row, column] = table["count"].to_numpy()

    levels = [(grams, count)]
    for n in range(ORDER - 1, 0, -1):
        # Below the top, a gram counts once for each different character before it.
        shorter, row = np.unique(levels[0][0] & _mask(n), return_inverse=True)
        kinds = np.zeros((len(shorter), len(labels)))
        np.add.at(kinds, row, levels[0][1] > 0)
        levels.insert(0, (shorter, kinds))

    below = np.full((1, len(labels)), 1 / (len(levels[0][0]) + 1))
    unknown, log_p, contexts, back_off = np.log(below[0]), [], [], []
    for n, (grams, count) in enumerate(levels, 1):
        context, of = np.unique(grams >> _CHARACTER, return_inverse=True)
        cut = _discounts(count, modified)[np.minimum(count, 3).astype(int), np.arange(len(labels))]
        total, spare = np.zeros((2, len(context), len(labels)))
        np.add.at(total, of, count)
        np.add.at(spare, of, cut)
        weight = np.where(total > 0, spare / np.maximum(total, 1), 1.0)
        if n > 1:
            below = below[np.searchsorted(levels[n - 2][0], grams & _mask(n - 1))]
        below = (count - cut) / np.maximum(total[of], 1) + weight[of] * below
        log_p.append(np.log(below).astype(np.float32))
        contexts.append(context)
        back_off.append(np.log(weight).astype(np.float32))
    return CharModels(labels, [g for g, _ in levels], log_p, contexts, back_off, unknown.astype(np.float32))


def _discounts(count: np.ndarray, modified: bool) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, for each label."""
    n1, n2, n3, n4 = (np.maximum((count == k).sum(axis=0), 1) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    if not modified:
        return np.stack([0 * y, y, y, y])
    return np.stack([0 * y, *(np.clip(k - (k + 1) * y * b / a, 0.05, k - 0.05) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))])


def score_texts(texts: pa.Array, models: CharModels) -> tuple[np.ndarray, np.ndarray]:
    """For each text: the number of characters and word ends, and their summed log-probability for each label.

    A last column takes every word by the label that fits it best.
    """
    size, total = [np.zeros(0)], [np.zeros((0, len(models.labels) + 1))]
    for group in text_groups(texts):
        grams, at, word, bounds = word_grams(group)
        sums = np.r_[np.zeros((1, len(models.labels))), np.cumsum(models.score(grams), axis=0, dtype=np.float64)]
        by_label = np.diff(sums[at], axis=0)
        of_word = np.c_[np.diff(at), by_label, by_label.max(axis=1)]
        sums = np.r_[np.zeros((1, of_word.shape[1])), np.cumsum(of_word[word], axis=0)]
        of_text = np.diff(sums[bounds], axis=0)
        size.append(of_text[:, 0])
        total.append(of_text[:, 1:])
    return np.concatenate(size), np.concatenate(total)
