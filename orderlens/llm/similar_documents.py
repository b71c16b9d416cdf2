"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

A document's set holds its distinct five-word shingles. Two sets can only be
similar enough if they share a shingle among the first few of each, whatever
order all shingles are put in. That holds for every order, so a pair must pass
under several: the first order finds candidates, the others thin them out
before the sets are compared. All orders put rare shingles first.

Documents with equal sets are joined beforehand. A group of many near copies
is not compared pair by pair: each document is compared with the first one of
every shingle it shares, and after that only documents which are not yet in
the same group are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from orderlens.llm.components import components
from orderlens.llm.tables import id_type, keyed, stored
from orderlens.llm.words import WHITE_SPACE, alphabet, find_words, mix, text_groups, word_runs

SHINGLE_WORDS = 5
#: Two sets are similar if they share at least this many in a hundred of all their shingles.
PERCENT = 80
#: Token orders that a pair must pass.
ORDERS = 2
#: Shingles are counted in so many cells for each order.
CELL_BITS = 16

_WORDS = alphabet(WHITE_SPACE, fold_case=True)
_SKETCH_WORDS = 4
_SET_SCHEMA = (
    "n_shingles long, set_key long, set_key2 long, prefix array<long>, "
    "s0 long, s1 long, s2 long, s3 long"
)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text; a text of fewer words is one shingle, one without words none."""
    for group in text_groups(texts):
        words = find_words(group, _WORDS)
        shingles = word_runs(words.hash, SHINGLE_WORDS)
        for a, b in zip(words.at[:-1].tolist(), words.at[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(shingles[a : b - SHINGLE_WORDS + 1])
            elif b > a:
                yield word_runs(words.hash[a:b], b - a)
            else:
                yield shingles[:0]


def _cell(shingles: np.ndarray, order: int) -> np.ndarray:
    return (shingles >> np.uint64(CELL_BITS * order) & np.uint64((1 << CELL_BITS) - 1)).astype(np.int64)


def _prefix_size(n: int) -> int:
    """How many of ``n`` shingles may be missed by a similar set, and one more."""
    return n - -(-PERCENT * n // 100) + 1


def _prefix(shingles: np.ndarray, order: int, rank: np.ndarray) -> np.ndarray:
    """The first shingles of a set in one order: by the rank of their cell, then by their own bits."""
    keys = rank[order][_cell(shingles, order)].astype(np.uint64) << np.uint64(64 - CELL_BITS) | mix(shingles + np.uint64(order)) >> np.uint64(CELL_BITS)
    size = min(_prefix_size(len(shingles)), len(shingles))
    return shingles[np.argsort(keys)[:size]]


def cell_ranks(documents: DataFrame) -> np.ndarray:
    """For each order, the cells' ranks from rare to frequent, counted over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((ORDERS, 1 << CELL_BITS), np.int64)
        for batch in batches:
            held, size = [], 0
            for shingles in shingle_sets(batch.column("text")):
                held.append(shingles)
                size += len(shingles)
                if size > 1_000_000:
                    _count(counts, held)
                    held, size = [], 0
            _count(counts, held)
        flat = counts.ravel()
        cells = np.flatnonzero(flat)
        yield pa.RecordBatch.from_pydict({"cell": cells, "n": flat[cells]})

    def _count(counts: np.ndarray, held: list[np.ndarray]) -> None:
        for order in range(ORDERS if held else 0):
            counts[order] += np.bincount(_cell(np.concatenate(held), order), minlength=1 << CELL_BITS)

    # One row for each of ORDERS * 2 ** CELL_BITS cells at most.
    cells = documents.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(ORDERS << CELL_BITS, np.int64)
    counts[cells["cell"]] = cells["n"]
    return counts.reshape(ORDERS, -1).argsort(axis=1).argsort(axis=1).astype(np.uint32)


def _describe(rank: np.ndarray):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, prefixes, sketches = [], [], [], []
            for shingles in shingle_sets(batch.column("text")):
                sizes.append(len(shingles))
                keys.append((shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)))
                prefixes.append(_prefix(shingles, 0, rank).view(np.int64))
                sketches.append(difference_sketch(shingles))
            keys = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
            sketches = np.array(sketches, np.uint64).reshape(-1, _SKETCH_WORDS).view(np.int64)
            ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    *(pa.array(np.ascontiguousarray(k)) for k in keys.T),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *prefixes]))),
                    *(pa.array(np.ascontiguousarray(k)) for k in sketches.T),
                ],
                ["doc_id", "n_shingles", "set_key", "set_key2", "prefix", "s0", "s1", "s2", "s3"],
            )

    return describe


def difference_sketch(shingles: np.ndarray) -> np.ndarray:
    """256 bits, each the parity of the shingles that fall on it.

    The sketches of two sets differ in no more bits than the sets do in
    shingles, which shows many pairs to be too different.
    """
    odd = np.bincount((mix(shingles ^ np.uint64(77)) & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _similar(pairs: DataFrame, documents: DataFrame, rank: np.ndarray) -> DataFrame:
    """Those of ``pairs`` (a, b) whose documents are similar."""

    def same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))):
                passed = all(np.isin(_prefix(x, k, rank), _prefix(y, k, rank)).any() for k in range(1, ORDERS))
                common = len(x) + len(y) - len(np.union1d(x, y)) if passed else 0
                linked.append(common > 0 and 100 * common >= PERCENT * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    texts = documents.select("doc_id", "text")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(same, f"a {id_type(documents)}, b {id_type(documents)}")


def _sizes_fit(n: Column, m: Column) -> Column:
    return (100 * n >= PERCENT * m) & (100 * m >= PERCENT * n)


def similarity_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over similar
    documents. A document without words is in a group of its own. Rows with
    the same doc_id are taken for one document if their texts have equal sets,
    and link the groups of their texts if not. Rows without doc_id are kept
    and linked with nothing.
    """
    rank = cell_ranks(documents)
    sets = stored(documents.select("doc_id", "text").mapInArrow(_describe(rank), f"doc_id {id_type(documents)}, {_SET_SCHEMA}"), "shingle-sets")
    keys = ["n_shingles", "set_key", "set_key2"]
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    # Equal sets: the smallest doc_id stands for all.
    first = filled.groupBy(*keys).agg(F.min("doc_id").alias("first"))
    copies = filled.select("doc_id", *keys).join(first, keys).select(F.col("first").alias("a"), F.col("doc_id").alias("b")).where("a <> b")
    distinct = filled.join(first, keys).where("doc_id = first").dropDuplicates(["doc_id", *keys])

    entry = F.posexplode("prefix").alias("place", "shingle")
    entries = distinct.select("doc_id", "n_shingles", entry)
    shared = Window.partitionBy("shingle")
    entries = (
        entries.withColumn("head", F.min(F.struct("doc_id", "n_shingles")).over(shared))
        .withColumn("tail", F.max("doc_id").over(shared))
        .where("head.doc_id <> tail")
        .drop("tail")
    )
    entries = stored(entries, "shared-shingles")

    stars = entries.where(_sizes_fit(F.col("n_shingles"), F.col("head.n_shingles")))
    stars = stars.select(F.col("head.doc_id").alias("a"), F.col("doc_id").alias("b")).where("a <> b").distinct()
    links = stored(_similar(stored(stars, "pairs"), documents, rank), "links")
    groups = stored(components(links), "groups")

    rest = stored(_other_pairs(entries, distinct, groups), "pairs")
    more = _similar(rest, documents, rank)
    groups = components(links.union(more).union(copies))
    return (
        sets.select("doc_id", "n_shingles")
        .join(groups, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def _other_pairs(entries: DataFrame, distinct: DataFrame, groups: DataFrame) -> DataFrame:
    """Candidate pairs between different groups.

    Besides sizes, the places of the shared shingle and the sketches must
    allow enough shared shingles.
    """
    sketch = [f"s{k}" for k in range(_SKETCH_WORDS)]
    known = distinct.select("doc_id", *sketch).join(groups, F.col("doc_id") == F.col("node"), "left")
    known = known.select("doc_id", *sketch, F.coalesce("component", "doc_id").alias("group"))
    # A shingle whose documents are all in one group by now has nothing left to compare.
    side = entries.select("shingle", "doc_id", "n_shingles", "place").join(known, "doc_id")
    shared = Window.partitionBy("shingle")
    side = side.withColumn("low", F.min("group").over(shared)).withColumn("high", F.max("group").over(shared)).where("low <> high").drop("low", "high")
    side = stored(side, "open-shingles")
    x, y = side.alias("x"), side.alias("y")
    n, m = F.col("x.n_shingles"), F.col("y.n_shingles")
    # similar: common >= PERCENT / (100 + PERCENT) * (n + m)
    most_common = F.least(n - F.col("x.place"), m - F.col("y.place"))
    differ = sum(F.bit_count(F.col(f"x.{s}").bitwiseXOR(F.col(f"y.{s}"))) for s in sketch)
    may_match = (
        (F.col("x.doc_id") < F.col("y.doc_id"))
        & (F.col("x.group") != F.col("y.group"))
        & _sizes_fit(n, m)
        & ((100 + PERCENT) * most_common >= PERCENT * (n + m))
        & ((100 + PERCENT) * differ <= (100 - PERCENT) * (n + m))
    )
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & may_match)
    return pairs.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each group of similar documents: the smallest doc_id.

    Different texts with the same doc_id are different documents. Of rows
    with the same doc_id and text, one is kept.
    """
    documents = keyed(documents)
    rows = similarity_groups(documents).where("doc_id is not null").groupBy("doc_id", "component_id").count()
    # Most documents are neither, and are passed on without a shuffle by key.
    marked = stored(rows.select("doc_id", (F.col("doc_id") != F.col("component_id")).alias("gone"), "count").where("gone or count > 1"), "copies")
    once = documents.join(marked.select("doc_id"), "doc_id", "left_anti")
    repeated = documents.join(marked.where("not gone").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.select("row.*").union(repeated.select("row.*"))
