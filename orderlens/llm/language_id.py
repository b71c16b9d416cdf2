"""Language of a text by character models.

Each language has an interpolated Kneser-Ney model; a text gets the language
with the lowest cross-entropy per character. A text that is less like its
language than the texts it was learned from is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.bands import WIDTH, Bands, deviation, fit_bands
from orderlens.llm.char_models import CharModels, count_grams, fit, score_texts
from orderlens.llm.tables import row_schema, whole_row

UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    models: CharModels | None
    bands: Bands


def fit_languages(texts: DataFrame) -> LanguageModel:
    """Learn from ``texts`` (text, label); rows without a label teach nothing."""
    texts = texts.where("label is not null").select("text", F.col("label").cast("string").alias("label"))
    models = fit(count_grams(texts), modified=False)
    if models is None:
        return LanguageModel(None, {})
    schema = "text_key long, label string, score double, rejected boolean, size double, entropy double"
    scored = texts.select("text", F.xxhash64("text").alias("text_key")).mapInArrow(_scorer(LanguageModel(models, {}), ("text_key",)), schema)
    return LanguageModel(models, fit_bands(scored))


def _scorer(model: LanguageModel, keep: tuple[str, ...] = ()):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, total = score_texts(batch.column("text"), model.models)
            total = total[:, :-1]
            best = total.argmax(axis=1)
            most = total.max(axis=1)
            share = 1 / np.exp(np.maximum(total - most[:, None], -700)).sum(axis=1)
            label = np.array(model.models.labels, object)[best]
            entropy = -most / np.maximum(size, 1)
            rejected = deviation(label, size, entropy, model.bands) > WIDTH
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(label, pa.string()), pa.array(share), pa.array(rejected), pa.array(size), pa.array(entropy)],
                [*keep, "label", "score", "rejected", "size", "entropy"],
            )

    return score


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` as a struct ``row``, with ``language``, ``score`` and ``rejected``.

    ``score`` is the language's probability among those learned. A text that
    is null or has no letter has the language ``und`` with score 0.
    """
    row = whole_row(documents)
    if model.models is None:
        return documents.select(row, F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    schema = row_schema(documents, "text string, label string, score double, rejected boolean, size double, entropy double")
    scored = documents.select(row, "text").mapInArrow(_scorer(model, ("row", "text")), schema)
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return scored.select(
        "row",
        F.when(known, F.col("label")).otherwise(UNKNOWN).alias("language"),
        F.when(known, F.col("score")).otherwise(0.0).alias("score"),
        (~known | F.col("rejected")).alias("rejected"),
    )
