"""Benchmark passages in training documents, found with suffix arrays.

Each task builds suffix arrays over shards of the training text, looks up
every benchmark suffix by binary search, and so learns where the benchmark's
passages stand in the documents and how far each match reaches. Words are
runs of digits, letters and non-ASCII characters, with A-Z equal to a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tables import stored, whole_row
from orderlens.llm.words import NOT_ALPHANUMERIC, alphabet, find_words, text_groups

#: Words of a benchmark item that must stand together in a document; a shorter item must stand there whole.
WINDOW = 13
#: Benchmark words looked up in one pass over the documents.
BLOCK_WORDS = 2_000_000

_WORDS = alphabet(NOT_ALPHANUMERIC, fold_case=True)
_MATCH = "struct<item_id:bigint,item_word:bigint,word:bigint,n_words:bigint>"


@dataclass(frozen=True)
class Passages:
    """Benchmark items as word numbers (from 1), one after another.

    ``suffix`` is where a test suffix starts, ``need`` how many of its words
    must match, ``item`` its item's place in ``item_ids``.
    """

    vocabulary: np.ndarray
    words: np.ndarray
    item_ids: list
    item_start: np.ndarray
    suffix: np.ndarray
    need: np.ndarray
    item: np.ndarray

    @staticmethod
    def of(item_ids: list, texts: list[str | None]) -> Passages:
        hashes, at = [], [0]
        for group in text_groups(pa.array(texts, pa.string())):
            words = find_words(group, _WORDS)
            hashes.append(words.hash)
            at += (at[-1] + words.at[1:]).tolist()
        vocabulary, numbers = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_inverse=True)
        start, size = np.array(at[:-1], np.int64), np.diff(at)
        need = np.minimum(size, WINDOW)
        suffixes = np.where(size > 0, size - need + 1, 0)
        item = np.repeat(np.arange(len(size)), suffixes)
        within = np.arange(len(item)) - np.repeat(np.cumsum(suffixes) - suffixes, suffixes)
        return Passages(vocabulary, numbers.astype(np.uint32) + 1, item_ids, start, start[item] + within, need[item], item)


def _keys(words: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` words from each start as byte strings that sort as the words do."""
    padded = np.r_[words, np.zeros(size, np.uint32)].astype(">u4")
    return np.ascontiguousarray(padded[start[:, None] + np.arange(size)]).view(f"S{4 * size}").ravel()


def find_passages(words: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (test suffix, place in ``words``) where the needed words match.

    ``words`` holds numbers of the passages' vocabulary, 0 for other words.
    A suffix that meets another word before the shortest passage is over
    can't match, and is left out of the suffix array.
    """
    none = np.zeros(0, np.int64)
    if not len(passages.suffix):
        return none, none
    breaks = np.r_[np.flatnonzero(words == 0), len(words)]
    run = breaks[np.searchsorted(breaks, np.arange(len(words)))] - np.arange(len(words))
    places = np.flatnonzero(run >= passages.need.min())
    keys = _keys(words, places, WINDOW)
    order = np.argsort(keys, kind="stable")
    places, keys = places[order], keys[order]

    found_suffix, found_place = [none], [none]
    for need in np.unique(passages.need):
        mine = np.flatnonzero(passages.need == need)
        tests = _keys(passages.words, passages.suffix[mine], int(need))
        # Cut to the same number of words, the suffixes are still in order.
        cut = keys if need == WINDOW else keys.astype(f"S{4 * need}")
        low, high = np.searchsorted(cut, tests, "left"), np.searchsorted(cut, tests, "right")
        times = high - low
        found_suffix.append(np.repeat(mine, times))
        found_place.append(places[np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())])
    return np.concatenate(found_suffix), np.concatenate(found_place)


def _longest(passages: Passages, suffix: np.ndarray, place: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Matches that follow each other in item and document, joined: (item, word in it, place, words)."""
    item = passages.item[suffix]
    begin = passages.suffix[suffix] - passages.item_start[item]
    order = np.lexsort((place, place - begin, item))
    item, begin, place, need = item[order], begin[order], place[order], passages.need[suffix][order]
    new = np.ones(len(item), bool)
    new[1:] = (item[1:] != item[:-1]) | (place[1:] - begin[1:] != place[:-1] - begin[:-1]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(item)][: len(first)] - 1
    return zip(item[first].tolist(), begin[first].tolist(), place[first].tolist(), (place[last] + need[last] - place[first]).tolist())


def _match_column(texts: pa.Array, passages: Passages) -> tuple[list[int], list[list[tuple]]]:
    """Number of words and longest matches of each text."""
    n_words, matches = [], []
    for group in text_groups(texts):
        found = find_words(group, _WORDS)
        number = np.searchsorted(passages.vocabulary, found.hash)
        known = passages.vocabulary[np.minimum(number, len(passages.vocabulary) - 1)] == found.hash if len(passages.vocabulary) else np.zeros(len(number), bool)
        # One 0 between texts keeps matches within a text.
        text = found.text_of_word()
        words = np.zeros(len(number) + len(group), np.uint32)
        words[np.arange(len(number)) + text] = np.where(known, number + 1, 0)
        shift = found.at[:-1] + np.arange(len(group))
        suffix, place = find_passages(words, passages)
        of_text: list[list[tuple]] = [[] for _ in range(len(group))]
        for item, begin, where, n in _longest(passages, suffix, place):
            i = int(np.searchsorted(shift, where, "right")) - 1
            of_text[i].append((passages.item_ids[item], begin, where - int(shift[i]), n))
        n_words += np.diff(found.at).tolist()
        matches += of_text
    return n_words, matches


def _blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """The benchmark in blocks of about ``BLOCK_WORDS`` words; the driver holds one at a time."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text or "") // 4
        if size >= BLOCK_WORDS:
            yield Passages.of(ids, texts)
            ids, texts, size = [], [], 0
    yield Passages.of(ids, texts)


def find_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` as a struct ``row`` with ``n_words`` and all verbatim ``matches`` of benchmark items.

    A match has the item, its first word there and in the document, and the
    number of words. Null texts have no words. A benchmark of more than one
    block takes a pass over the documents for each.
    """
    found = documents.select(
        whole_row(documents), F.lit(0).cast("long").alias("n_words"), F.array().cast(f"array<{_MATCH}>").alias("matches")
    )
    earlier = False
    for passages in _blocks(benchmark):
        if earlier:
            found = stored(found, "matches")
        found = found.mapInArrow(_matcher(passages), found.schema)
        earlier = True
    return found


def _matcher(passages: Passages):
    names = ("item_id", "item_word", "word", "n_words")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row")
            n_words, matches = _match_column(rows.field(rows.type.get_field_index("text")), passages)
            before = batch.column("matches")
            both = [old + [dict(zip(names, m)) for m in new] for old, new in zip(before.to_pylist(), matches)]
            yield pa.RecordBatch.from_arrays([rows, pa.array(n_words, pa.int64()), pa.array(both, before.type)], ["row", "n_words", "matches"])

    return match


def contamination(found: DataFrame) -> DataFrame:
    """Adds ``n_hit``, the words of a document that stand in any match, and ``contaminated``.

    A document is contaminated if one in twenty of its words or more are hit.
    """
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["word"].alias("a"), (m["word"] + m["n_words"]).alias("b"))))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")),
        lambda s, m: F.struct(
            (s["n"] + F.greatest(F.lit(0), m["b"] - F.greatest(s["to"], m["a"]))).alias("n"), F.greatest(s["to"], m["b"]).alias("to")
        ),
        lambda s: s["n"],
    )
    found = found.withColumn("n_hit", covered)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold benchmark passages."""
    return contamination(find_matches(documents, benchmark)).where(~F.col("contaminated")).select("row.*")
