"""Packing of token sequences into as few training sequences as possible.

Minimum bin slack: each bin takes the longest item left and then the fullest
combination of the others that fits, found by a subset-sum search on a
bitset. Only lengths matter to that search, and there are at most
``capacity`` of them; so the plan is made from the number of items of each
length, and a combination is used as often as the items allow. The plan's
size therefore does not depend on the number of items. Tasks number the items
of each length as they write them; with the counts of the tasks before, that
gives an item's place in the plan. So token ids are shuffled once, when the
pieces of a sequence meet.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import row_schema, stored, whole_row
from orderlens.llm.tokens import ID_TYPE, text_encoder

#: Rows of counts, 24 bytes each, that are sent to every worker at most.
BROADCAST_ROWS = 1_000_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """The ids of every document, each followed by ``end_id``, cut into pieces of at most ``capacity`` ids.

    ``ids`` holds little-endian ids of 16 bits if that is enough for the
    vocabulary, else of 32 bits. A null text counts as empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        kind = np.dtype("<u2") if max(encoder.vocabulary_size, end_id + 1) <= 1 << 16 else ID_TYPE
        end, step = np.array([end_id], kind).tobytes(), capacity * kind.itemsize
        for batch in batches:
            for i in range(0, len(batch), 256):
                some = batch.slice(i, 256)
                rows = [
                    (doc_id, k, k * capacity, part)
                    for doc_id, ids in zip(some.column("doc_id").to_pylist(), encoder.encode(some.column("text").to_pylist()))
                    for whole in (np.frombuffer(ids, ID_TYPE).astype(kind).tobytes() + end,)
                    for k, part in enumerate(whole[a : a + step] for a in range(0, len(whole), step))
                ]
                doc_id, piece, start, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_id, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array([len(x) // kind.itemsize for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return documents.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def fullest(counts: dict[int, int], room: int) -> Counter:
    """The items, at most ``counts`` of each length, whose sum is closest to ``room`` from below."""
    reach, steps = 1, []
    within = (2 << room) - 1
    for length in sorted((x for x in counts if 0 < x <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            take = min(take, left)
            steps.append((length, take, reach))
            reach = (reach | reach << length * take) & within
            left, take = left - take, take * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, Counter()
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Combinations of lengths and how many bins each one fills; every item is used once."""
    counts = {length: n for length, n in counts.items() if n}
    plan = []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = fullest(counts, capacity - longest)
        counts[longest] += 1
        chosen[longest] += 1
        times = min(counts[length] // n for length, n in chosen.items())
        for length, n in chosen.items():
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        plan.append((chosen, times))
    return plan


def _places(plan: list[tuple[Counter, int]]) -> pd.DataFrame:
    """For each length and combination: the first item number, first bin, items in a bin, and first offset."""
    rows, used, first_bin = [], Counter(), 0
    for chosen, times in plan:
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], first_bin, n, offset))
            used[length] += n * times
            offset += n * length
        first_bin += times
    return pd.DataFrame(rows, columns=["length", "first", "bin", "per_bin", "offset"], dtype="int64").sort_values(["length", "first"])


def _number(capacity: int):
    """Number the rows of each length within their task."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, used = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch.column("length").fill_null(0).to_numpy(zero_copy_only=False)
            if len(length) and not 0 < length.min() <= length.max() <= capacity:
                raise ValueError(f"lengths must be from 1 to {capacity}")
            order = np.argsort(length, kind="stable")
            number = np.empty(len(length), np.int64)
            number[order] = np.arange(len(length)) - np.searchsorted(length[order], length[order])
            number += used[length]
            used += np.bincount(length, minlength=len(used))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("length"), pa.array(np.full(len(length), task)), pa.array(number)], ["row", "length", "task", "number"])

    return number


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """Give every row of ``items`` a ``sequence_id`` and an ``offset`` in that sequence.

    ``length`` is a row's size, from 1 to ``capacity``; other columns are
    kept. Rows alike in all columns get places of their own. ``items`` is
    computed once.
    """
    schema = row_schema(items, "length long, task long, number long")
    rows = items.select(whole_row(items), F.col("length").cast("long").alias("length"))
    numbered = stored(rows.mapInArrow(_number(capacity), schema), "numbered-items")
    sizes = stored(numbered.groupBy("length", "task").agg(F.count("*").alias("n")), "length-counts")
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `capacity` rows

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    if sizes.count() <= BROADCAST_ROWS:  # beyond that, the rows are shuffled to their counts
        before = F.broadcast(before)
    place = _look_up(_places(plan_bins(counts, capacity)))("length", F.col("before") + F.col("number"))
    return numbered.join(before, ["length", "task"]).select("row", place.alias("place")).select("row.*", "place.sequence_id", "place.offset")


def _look_up(places: pd.DataFrame):
    length, first, first_bin, per_bin, offset = (places[c].to_numpy() for c in places)

    @F.pandas_udf("sequence_id long, offset long")
    def look_up(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        a, n = lengths.to_numpy(), numbers.to_numpy()
        group = np.searchsorted(length, a, "left")
        size = np.searchsorted(length, a, "right") - group
        at = group.copy()
        while size.max(initial=0) > 1:  # binary search within each length's combinations
            half = size // 2
            up = (half > 0) & (first[np.minimum(at + half, len(first) - 1)] <= n)
            at, size = np.where(up, at + half, at), np.where(up, size - half, np.maximum(half, size > 0))
        k = n - first[at]
        return pd.DataFrame({"sequence_id": first_bin[at] + k // per_bin[at], "offset": offset[at] + k % per_bin[at] * a})

    return look_up


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token pieces joined to whole training sequences.

    One row for each sequence: its ``length``, its ``ids``, and ``pieces``
    (offset, doc_id, piece, start, length), which tells where they come from.
    ``ids`` has 32-bit ids, whatever the pieces have.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "start", "length", "ids")))
    whole = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts"))
    # Joined as text, since binary values can only be appended one by one; two bytes of zeros widen each 16-bit id.
    digits = F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), "")
    digits = F.when(F.length(digits) == 4 * F.col("length"), F.regexp_replace(digits, "(.{4})", "$10000")).otherwise(digits)
    return whole.select("sequence_id", "length", F.unhex(digits).alias("ids"), F.transform("parts", lambda p: p.dropFields("ids")).alias("pieces"))


def piece_ids(ids: Column, offset: Column, length: Column) -> Column:
    """The part of a sequence's ``ids`` that holds ``length`` ids from ``offset`` on."""
    size = ID_TYPE.itemsize
    return F.substring(ids, (offset * size + 1).cast("int"), (length * size).cast("int"))
