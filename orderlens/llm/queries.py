"""Ready-to-run text jobs over a folder of Parquet tables.

Each function takes the session and the folder, reads whole tables and
returns its full result. Tokenizer files are found in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    chat,
    conversation_repair,
    decontamination,
    language_id,
    line_dedup,
    packing,
    page_text,
    quality_classifier,
    quality_rules,
    sentence_pieces,
    similar_documents,
    token_files,
)
from orderlens.llm.digests import joined_sha256
from orderlens.llm.tables import stored
from orderlens.session import new_work_dir

SEQUENCE_TOKENS = 4096


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of at most 4096 ids, with a digest as read from there."""
    sequences = pack_documents(_table(spark, folder, "documents"))
    pieces = sequences.select("sequence_id", "ids", F.explode("pieces").alias("p"))
    digest = F.crc32(packing.piece_ids(F.col("ids"), F.col("p.offset"), F.col("p.length")))
    return pieces.select("p.doc_id", "p.piece", "p.start", "p.length", digest.alias("ids_crc32"), "sequence_id", "p.offset")


def pack_documents(documents: DataFrame) -> DataFrame:
    """Training sequences of at most 4096 ids that hold the tokens of all ``documents``."""
    pieces = packing.token_pieces(documents, _tokenizer("word_bpe_49k.json"), 1, SEQUENCE_TOKENS)
    return packing.sequences(packing.pack(pieces, SEQUENCE_TOKENS))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as compressed token-id files; digest of each document as read back from them."""
    files = token_files.write_token_files(
        _table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), 2, new_work_dir(spark, "token-files")
    )
    return token_files.read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and which items it holds."""
    found = decontamination.find_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return decontamination.contamination(found).select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicate documents that each document belongs to."""
    return similar_documents.similarity_groups(_table(spark, folder, "documents"))


def _fold(doc_id: str, folds: int) -> Column:
    """A fixed part, from 0, of the documents."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(False))
    model = language_id.fit_languages(documents.where(~held_out).select("text", F.col("lang").alias("label")))
    found = language_id.identify(documents.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("row.doc_id", "row.held_out", F.col("language").alias("lang_pred"), "score", "rejected")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, perplexity and verdict of the quality rules for every document."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    judged = quality_rules.judge(documents, quality_rules.fit_quality(documents))
    return judged.select("row.doc_id", *quality_rules.COUNTS, "base_failed", "kept", "perplexity")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the corpus that repeats an earlier one, exactly or nearly."""
    return line_dedup.repeated_lines(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every web page."""
    return page_text.extract_text(_table(spark, folder, "pages")).select("row.page_id", "row.url", "text")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Digest of each conversation, read back from its training examples."""
    examples = chat.format_examples(conversations)
    reply = chat.trained_text(F.col("text"), F.col("loss_start"), F.col("loss_end"))
    # Each example repeats the turns before it, so only the replies and the last text are gathered.
    whole = examples.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("example", reply.alias("reply")))).alias("replies"),
        F.max_by("text", "example").alias("last"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    trained = F.array_join(F.transform("replies", lambda r: r["reply"]), "")
    turns = chat.read_turns(F.col("last"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select("conv_id", turns.alias("turns"), trained.alias("trained"), "formatted_chars").select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    labels = _table(spark, folder, "labels").where(_fold("doc_id", 4) != 2)
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scored = quality_classifier.score_quality(documents, quality_classifier.fit_classifier(documents, labels))
    held_out = F.coalesce(_fold("row.doc_id", 4) == 2, F.lit(False))
    return scored.select("row.doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def sentence_piece_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document's sentence-piece ids, and of the text that they decode to."""
    model = _tokenizer("piece_bpe_32k.model")
    encoded = _table(spark, folder, "documents").select("doc_id", sentence_pieces.piece_ids(F.col("text"), model).alias("ids"))
    decoded = encoded.select("doc_id", "ids", sentence_pieces.piece_text(F.col("ids"), model).alias("text"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def conversation_repairs(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired turns of every conversation named in ``ids`` (conv_id).

    A conversation without turns has no faults, and nothing to repair.
    """
    marked = stored(conversation_repair.mark_turns(conversations), "marked-turns")
    plans = stored(conversation_repair.plan_repairs(marked), "repair-plans")
    turns = conversation_repair.repaired_turns(marked, plans)
    lines = turns.select("conv_id", "number", F.concat_ws(":", "role", "text").alias("line"))
    digests = joined_sha256(lines, "conv_id", "number", "line", "\n")
    of = lambda df, name: df.withColumnRenamed("conv_id", name)
    found = ids.select("conv_id").distinct().join(of(plans, "p"), F.col("conv_id").eqNullSafe(F.col("p")), "left")
    found = found.join(of(digests, "d"), F.col("conv_id").eqNullSafe(F.col("d")), "left")
    counts = ("gaps", *conversation_repair.FAULTS, "illegal", "cost")
    return found.select(
        "conv_id",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
