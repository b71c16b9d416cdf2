"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join. A line's tokens are its five-word shingles; a
line of fewer words is one token, so it is only compared as a whole.
Tokens are ordered from rare to frequent; two lines that are similar enough
share a token among the first few of each (prefix filter), have similar sizes
(length filter), and share it at places that leave room for enough common
tokens (positional filter). What is left is verified by the Jaccard
similarity of the token sets. Lines stand in the order of doc_id and line
number, and the later of two similar lines goes.

Tasks turn texts into tokens in arrays; all joins and groups are Spark's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import id_type, keyed, quoted, stored
from orderlens.llm.words import WHITE_SPACE, Texts, alphabet, find_words, mix, text_groups, word_runs

SHINGLE_WORDS = 5
#: Two lines are similar if they share at least this many in a hundred of all their shingles.
PERCENT = 80
#: Shingles are counted in 2 ** CELL_BITS cells.
CELL_BITS = 16

_WORDS = alphabet(WHITE_SPACE, fold_case=True)
_LINE_SCHEMA = "line_no long, n long, set_key long, prefix array<long>"


def _line_tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of the lines of ``texts``, with the text and the line number of each."""
    words = find_words(texts, _WORDS)
    text = words.text_of_word()
    breaks = np.r_[0, np.cumsum(texts.data == 10)]
    line = breaks[words.start] - breaks[texts.bounds[text]]
    shingles = word_runs(words.hash, SHINGLE_WORDS)
    n, last = len(shingles), slice(SHINGLE_WORDS - 1, None)
    tokens, whole = np.zeros(len(text), np.uint64), np.zeros(len(text), bool)
    tokens[:n] = shingles
    whole[:n] = (text[:n] == text[last]) & (line[:n] == line[last])
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (line[1:] != line[:-1])][: len(text)])
    size = np.diff(np.r_[first, len(text)])
    for k in range(1, SHINGLE_WORDS):
        short = first[size == k]
        tokens[short] = word_runs(words.hash[short[:, None] + np.arange(k)].ravel(), k)[::k]
        whole[short] = True
    return tokens[whole], text[whole], line[whole]


def _cell(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _frequency(documents: DataFrame) -> np.ndarray:
    """How frequent the tokens of each cell are over all lines, on a logarithmic scale."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for group in text_groups(batch.column("text")):
                counts += np.bincount(_cell(_line_tokens(group)[0]), minlength=len(counts))
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cell": cells, "n": counts[cells]})

    # One row for each of 2 ** CELL_BITS cells at most.
    cells = documents.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << CELL_BITS)
    counts[cells["cell"]] = cells["n"]
    return (np.log2(counts + 1) * 512).astype(np.uint64)


def _needed(size: np.ndarray) -> np.ndarray:
    """The fewest tokens that a similar set shares with one of ``size`` tokens."""
    return -(-PERCENT * size // 100)


def _describe(frequency: np.ndarray):
    """Each line's number of tokens, a key of its whole set, and its rarest tokens."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column("text")):
                tokens, text, line = _line_tokens(group)
                keys = frequency[_cell(tokens)] << np.uint64(48) | tokens & np.uint64((1 << 48) - 1)
                order = np.lexsort((keys, line, text))
                keys, text, line = keys[order], text[order], line[order]
                new_line = np.r_[True, (text[1:] != text[:-1]) | (line[1:] != line[:-1])][: len(keys)]
                distinct = new_line | np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
                keys, text, line, new_line = keys[distinct], text[distinct], line[distinct], new_line[distinct]
                start = np.flatnonzero(new_line)
                n = np.diff(np.r_[start, len(keys)])
                sets = np.add.reduceat(mix(keys), start) if len(start) else keys
                kept = n - _needed(n) + 1
                prefix = keys[np.arange(len(keys)) - np.repeat(start, n) < np.repeat(kept, n)]
                ends = pa.array(np.r_[0, np.cumsum(kept)].astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(group.first + text[start])),
                        pa.array(line[start]),
                        pa.array(n),
                        pa.array(sets.view(np.int64)),
                        pa.ListArray.from_arrays(ends, pa.array(prefix.view(np.int64))),
                    ],
                    ["doc_id", "line_no", "n", "set_key", "prefix"],
                )

    return describe


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, line_no) of every line that is similar to an earlier one; lines are numbered from 0.

    Letters A-Z count as a-z. A line of fewer than five words repeats another
    if all its words are the same; lines without words are left alone. Null
    texts have no lines, rows without doc_id are passed over, and rows with
    the same doc_id lose the same lines.
    """
    documents = documents.where("doc_id is not null").select("doc_id", "text")
    schema = f"doc_id {id_type(documents)}, {_LINE_SCHEMA}"
    lines = stored(documents.mapInArrow(_describe(_frequency(documents)), schema), "line-prefixes")

    # Lines with equal sets: the first stands for all, the others go.
    first = lines.groupBy("n", "set_key").agg(F.min(F.struct("doc_id", "line_no", "prefix")).alias("first"))
    first = stored(first.select("first.doc_id", "first.line_no", "n", "set_key", "first.prefix"), "first-lines")
    line = ["doc_id", "line_no", "n", "set_key"]
    copies = lines.select(*line).join(first.select(*line), line, "left_anti").select("doc_id", "line_no")

    at = F.struct("doc_id", "line_no")
    shared = Window.partitionBy("token")
    entries = first.select("doc_id", "line_no", "n", F.posexplode("prefix").alias("place", "token"))
    entries = entries.withColumn("head", F.min(F.struct("doc_id", "line_no", "n", "place")).over(shared)).withColumn("many", F.count("*").over(shared))
    entries = stored(entries.where("many > 1").drop("many"), "shared-tokens")

    # Most near copies are similar to the first line that has one of their rare tokens.
    pair = (F.struct("head.doc_id", "head.line_no").alias("a"), at.alias("b"))
    heads = entries.where((at != F.struct("head.doc_id", "head.line_no")) & _may_match("n", "place", "head.n", "head.place"))
    found = stored(_similar(heads.select(*pair).distinct(), documents), "near-copies")

    # The others are compared with every earlier line that they may be similar to.
    open_ = entries.where(at != F.struct("head.doc_id", "head.line_no")).join(found, ["doc_id", "line_no"], "left_anti").alias("y")
    x = entries.alias("x")
    earlier = F.struct("x.doc_id", "x.line_no") < F.struct("y.doc_id", "y.line_no")
    fits = (F.col("x.token") == F.col("y.token")) & earlier & _may_match("x.n", "x.place", "y.n", "y.place")
    rest = x.join(open_, fits).select(F.struct("x.doc_id", "x.line_no").alias("a"), F.struct("y.doc_id", "y.line_no").alias("b")).distinct()
    return copies.union(found).union(_similar(rest, documents)).distinct()


def _may_match(n: str, place: str, m: str, other_place: str) -> Column:
    """Length and positional filter: whether sets of ``n`` and ``m`` tokens whose first common token stands at these places can be similar."""
    n, place, m, other_place = map(F.col, (n, place, m, other_place))
    return (
        (100 * n >= PERCENT * m)
        & (100 * m >= PERCENT * n)
        & ((100 + PERCENT) * F.least(n - place, m - other_place) >= PERCENT * (n + m))
    )


def _line_sets(lines: pa.Array) -> Iterator[np.ndarray]:
    """The distinct tokens of each of ``lines``."""
    for group in text_groups(lines):
        tokens, text, _ = _line_tokens(group)
        at = np.searchsorted(text, np.arange(len(group) + 1)).tolist()
        for a, b in zip(at[:-1], at[1:]):
            yield np.unique(tokens[a:b])


def _similar(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """(doc_id, line_no) of the later line of each of ``pairs`` (a, b) that is similar."""

    def same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(_line_sets(batch.column("earlier")), _line_sets(batch.column("line"))):
                common = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(common > 0 and 100 * common >= PERCENT * (len(x) + len(y) - common))
            yield batch.select(["doc_id", "line_no"]).filter(pa.array(similar, pa.bool_()))

    pairs = stored(pairs, "line-pairs")
    # Only the lines of the pairs are taken out of their documents.
    wanted = pairs.select("a.*").union(pairs.select("b.*")).distinct().groupBy("doc_id").agg(F.collect_list("line_no").alias("wanted"))

    def numbered(lines: Column) -> Column:
        return F.transform("wanted", lambda k: F.struct(k.alias("line_no"), F.get(lines, k.cast("int")).alias("line")))

    # Passed on as an element, the text is split once and not for each line.
    taken = F.explode(F.transform(F.array(F.split("text", "\n")), numbered)[0]).alias("taken")
    text = stored(documents.join(wanted, "doc_id").select("doc_id", taken).select("doc_id", "taken.*"), "line-texts")

    a = pairs.select("a.*", "b").join(text, ["doc_id", "line_no"]).select("b.*", F.col("line").alias("earlier"))
    both = a.join(text, ["doc_id", "line_no"]).select("doc_id", "line_no", "earlier", "line")
    return both.mapInArrow(same, f"doc_id {id_type(documents)}, line_no long").distinct()


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without the lines that repeat an earlier one; a document that loses all its words goes.

    Different texts with the same doc_id each lose their own lines.
    """
    row = keyed(documents)
    gone = repeated_lines(row).groupBy(F.col("doc_id").alias("of")).agg(F.collect_list("line_no").alias("gone"))
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    joined = row.join(gone, F.col("doc_id") == F.col("of"), "left").select("row", text.alias("left"), F.col("gone").isNotNull().alias("cut"))
    return joined.where(~F.col("cut") | F.col("left").rlike(r"[^ \t\r\n\x0B\f]")).select(
        *(F.col("left").alias("text") if c == "text" else F.col(f"row.{quoted(c)}") for c in documents.columns)
    )
