"""The corpus pipeline and single jobs on small made-up tables with unusual columns."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import page_text, quality_rules, queries

LETTERS = "abdeklmnorst"
CONTRACT = ["doc_id", "text", "lang", "source", "n_chars", "content-type", "meta.url", "row"]


def writer(seed, words=600):
    """Makes texts of one made-up language."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices(LETTERS, k=rng.randint(2, 8))) for _ in range(words)]
    return lambda n: " ".join(rng.choices(vocabulary, k=n)), rng


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    make, _ = writer(1)
    texts = [make(120) for _ in range(40)]
    texts += [texts[3], texts[4] + " more", texts[5] + "\n" + texts[6].split(" ", 20)[-1], make(3_000), "too short", "", None]
    benchmark = [(1, make(20)), (2, None)]
    texts.append(make(60) + " " + benchmark[0][1])
    rows = [(i, t, "aa", "web", len(t or ""), "text/plain", "http://a", "mine") for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("tables"))
    schema = "doc_id long, text string, lang string, source string, n_chars long, `content-type` string, `meta.url` string, row string"
    for name, data in (("full", rows), ("empty", [])):
        spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}/documents.parquet")
        spark.createDataFrame(benchmark[: len(data)], "item_id long, text string").write.parquet(f"{path}/{name}/benchmark.parquet")
        spark.createDataFrame([(i, i % 2, 0) for i in range(min(len(data), 30))], "doc_id long, quality int, toxic int").write.parquet(f"{path}/{name}/labels.parquet")
    return path


def test_every_stage_keeps_the_columns(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/full/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, f"{folder}/full"), "test-stage")
        assert docs.columns == CONTRACT, name
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    rules, lines, similar, clean = kept
    assert rules >= set(range(44)) - {40, 41, 42} and not rules & {44, 45, 46}
    assert 40 not in similar and 47 in similar and 47 not in clean and 43 in clean


@pytest.mark.parametrize("name", ["full", "empty"])
def test_the_pipeline_returns_whole_sequences(spark, folder, name):
    rows = corpus_pipeline.run(spark, f"{folder}/{name}").collect()
    assert bool(rows) == (name == "full")
    assert all(len(r.ids) == 4 * r.length == 4 * sum(p.length for p in r.pieces) for r in rows)


@pytest.mark.parametrize("job", [
    queries.document_quality, queries.packed_sequences, queries.document_language, queries.benchmark_contamination, queries.repeated_lines,
    queries.near_duplicate_groups, queries.document_rules, queries.sentence_piece_texts, queries.token_id_files,
])
def test_jobs_take_an_empty_table(spark, folder, job):
    assert job(spark, f"{folder}/empty").collect() == []


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([("<p>a", "x", 1), (None, "y", 2)], "html string, `meta.url` string, text int")
    got = page_text.extract_text(pages).select("text", F.col("row.`meta.url`"), "row.text").collect()
    assert [tuple(r) for r in got] == [("a", "x", 1), (None, "y", 2)]


def test_long_documents_are_kept_like_short_ones(spark):
    """Topics, here a few favourite words for each text, spread long texts as much as short ones."""
    make, rng = writer(2)

    def on_a_topic(n):
        topic = make(6).split(" ")
        return " ".join(rng.choice(topic) if rng.random() < 0.2 else word for word in make(n).split(" "))

    rows = [(i, on_a_topic(rng.randint(150, 400)), "aa") for i in range(400)]
    rows += [(1_000 + i, on_a_topic(20_000), "aa") for i in range(30)]
    other, _ = writer(3)
    rows += [(2_000 + i, other(20_000 if i % 2 else 200).translate(str.maketrans("abdekl", "vwxyzu")), "aa") for i in range(10)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = quality_rules.judge(documents, quality_rules.fit_quality(documents))
    rejected = {r.doc_id for r in judged.where("not kept").select("row.doc_id").collect()}
    assert sum(i < 1_000 for i in rejected) <= 12 and sum(1_000 <= i < 2_000 for i in rejected) <= 2
    assert sum(i >= 2_000 for i in rejected) >= 9
