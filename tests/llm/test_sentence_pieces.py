"""Sentence-piece ids and texts against the library's own, on made-up strings."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from orderlens.llm.sentence_pieces import PieceModel, piece_ids, piece_text


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


def texts():
    rng = random.Random(5)
    strings = [" " * n + end for n in range(40) for end in ("", "a", "\n", "\n b")]
    strings += ["".join(rng.choices(" \n\tabtheion▁.é日😀-=<0x>\x00　", k=rng.randint(0, 40))) for _ in range(3000)]
    return [*strings, "</s> <s> <unk> <0x41>", "x" * 5_000, "日本" * 2_000, "word " * 3_000]


def test_ids_and_texts_equal_those_of_the_library(path, library):
    model = PieceModel(path)
    for text in texts():
        ids = np.frombuffer(model.encode(text), np.int32).tolist()
        assert ids == library.encode(text)
        assert model.decode(ids) == library.decode(ids)


def test_any_ids_decode_as_in_the_library(path, library):
    model, rng = PieceModel(path), random.Random(6)
    for vocabulary in (32_000, 270):  # the first 259 are control pieces and single bytes
        for _ in range(2000):
            ids = rng.choices(range(vocabulary), k=rng.randint(0, 8))
            assert model.decode(ids) == library.decode(ids)


def test_a_piece_sequence_is_what_joining_pairs_ends_with(path):
    model = PieceModel(path)
    for text in ["▁another", "▁unbelievable", "aaaaaaaaa", "▁▁▁▁▁▁▁", "ththththe"]:
        assert [model._text[i] for i in model._search(text)] == model.joined(text)


def test_the_cache_stays_bounded(path, monkeypatch):
    monkeypatch.setattr("orderlens.llm.sentence_pieces.CACHED_PARTS", 10)
    model = PieceModel(path)
    words = " ".join(f"w{i}" for i in range(100))
    assert model.encode(words) == model.encode(words)
    assert len(model._parts) <= 10


def test_columns_take_null_empty_and_repeated_texts(spark, path, library):
    rows = [(1, None), (1, None), (2, ""), (3, "two words"), (3, "two words"), (None, " x\ny")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("meta.url", F.lit("mine"))
    ids = df.select("*", piece_ids(F.col("text"), path).alias("ids"))
    got = ids.select("doc_id", "ids", piece_text(F.col("ids"), path).alias("back")).collect()
    assert [tuple(r) for r in got] == [(i, library.encode(t or ""), t or "") for i, t in rows]
    assert ids.limit(0).select(piece_text(F.col("ids"), path)).collect() == []
