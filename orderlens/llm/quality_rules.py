"""Rules that reject poor documents: simple counts and n-gram perplexity.

A document fails the simple rules if it is short or repeats itself. The
others are scored by the modified Kneser-Ney model of their language, which
was counted over all its documents, and are rejected if their perplexity lies
below or above the usual band of that language. So a text in another language
than its label is rejected too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.bands import WIDTH, Bands, deviation, fit_bands
from orderlens.llm.char_models import CharModels, count_grams, fit, score_texts
from orderlens.llm.tables import row_schema, whole_row
from orderlens.llm.words import WHITE_SPACE, SpanHash, alphabet, find_words, mix, text_groups, word_runs

MIN_WORDS = 50
#: Most words in a hundred that may stand in repeated three-word windows.
MAX_REPEATED = 50
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_WORDS = alphabet(WHITE_SPACE, fold_case=False)
_UNKNOWN = "und"


@dataclass(frozen=True)
class QualityModel:
    models: CharModels | None
    bands: Bands


def text_counts(texts: pa.Array) -> np.ndarray:
    """For each text, in the order of ``COUNTS``: its words, their characters, symbols, lines equal to an earlier
    line, and words in three-word windows that occur more than once."""
    parts = [np.zeros((0, len(COUNTS)), np.int64)]
    is_symbol = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
    for group in text_groups(texts):
        n = len(group)
        words, data = find_words(group, _WORDS), group.data
        text = words.text_of_word()
        salt = mix(np.arange(1, n + 1, dtype=np.uint64))

        def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.diff(np.r_[0, np.cumsum(flags)][bounds])

        letters = per_text(_WORDS.inside[data] & (data & 0xC0 != 0x80), group.bounds)
        symbols = per_text(is_symbol[data], group.bounds)

        start = np.unique(np.r_[group.bounds[:-1], np.flatnonzero(data == 10) + 1])
        start = start[start < len(data)]
        end = np.r_[start[1:], len(data)][: len(start)]
        end = end - (data[end - 1] == 10)
        filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
        start, end = start[filled], end[filled]
        line_text = np.searchsorted(group.bounds, start, "right") - 1
        lines = SpanHash(data, _WORDS.value).of(start, end)
        _, first = np.unique(lines ^ salt[line_text], return_index=True)
        doubled = np.bincount(line_text, minlength=n) - np.bincount(line_text[first], minlength=n)

        runs = word_runs(words.hash, 3)
        whole = np.flatnonzero(text[: len(runs)] == text[2:]) if len(runs) else np.zeros(0, np.int64)
        _, kind, times = np.unique(runs[whole] ^ salt[text[whole]], return_inverse=True, return_counts=True)
        again = whole[times[kind] > 1]
        repeated = np.zeros(len(text), bool)
        for k in range(3):
            repeated[again + k] = True
        parts.append(np.c_[np.diff(words.at), letters, symbols, doubled, per_text(repeated, words.at)])
    return np.concatenate(parts)


def fit_quality(documents: DataFrame) -> QualityModel:
    """Count the language models over all ``documents`` (text, lang) and find the usual perplexity of each language."""
    texts = documents.select("text", F.coalesce("lang", F.lit(_UNKNOWN)).alias("label"))
    models = fit(count_grams(texts), modified=True)
    if models is None:
        return QualityModel(None, {})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, entropy = _entropy(batch.column("text"), batch.column("label"), models)
            columns = [batch.column("label"), batch.column("text_key"), pa.array(size), pa.array(entropy)]
            yield pa.RecordBatch.from_arrays(columns, ["label", "text_key", "size", "entropy"])

    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    return QualityModel(models, fit_bands(keyed.mapInArrow(score, "label string, text_key long, size double, entropy double")))


def _entropy(texts: pa.Array, labels: pa.Array, models: CharModels) -> tuple[np.ndarray, np.ndarray]:
    """Size and cross-entropy of each text under its label's model; a label without a model takes the best of all for each word."""
    size, total = score_texts(texts, models)
    column = pa.compute.index_in(labels, pa.array(models.labels, pa.string())).fill_null(len(models.labels)).to_numpy(zero_copy_only=False)
    return size, -total[np.arange(len(total)), column] / np.maximum(size, 1)


def judge(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` as a struct ``row``, with the counts, ``base_failed``, ``perplexity`` and ``kept``.

    A null text has no words and fails. Perplexity is that of a character; a
    text without words has none.
    """

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = text_counts(batch.column("text"))
            n_words, repeated = counts[:, 0], counts[:, 4]
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED * n_words)
            size, entropy = _entropy(batch.column("text"), batch.column("label"), model.models) if model.models else np.zeros((2, len(batch)))
            off = deviation(batch.column("label").to_pylist(), size, entropy, model.bands)
            columns = [
                batch.column("row"), *(pa.array(c) for c in counts.T.copy()), pa.array(failed),
                pa.array(np.exp(entropy), mask=size == 0), pa.array(~failed & (np.abs(off) <= WIDTH)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["row", *COUNTS, "base_failed", "perplexity", "kept"])

    marked = documents.select(whole_row(documents), "text", F.coalesce("lang", F.lit(_UNKNOWN)).alias("label"))
    counts = ", ".join(f"{c} long" for c in COUNTS)
    schema = row_schema(documents, f"{counts}, base_failed boolean, perplexity double, kept boolean")
    return marked.mapInArrow(decide, schema)
