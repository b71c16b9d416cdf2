"""Spelling variants of words: words one edit apart, and the common form that a rare one stands for.

Every word gets a mark after its end and is turned into all its rotations. If
two words differ in one letter, the rotations that end with this letter start
alike; if one has a letter more, its rotation up to that letter is a whole
rotation of the other. Grouped by what is left without the edited letter, near
words meet, and no other words do. A group holds one word for each letter of
the alphabet and one without, so its size doesn't grow with the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tables import stored

#: Basic Latin and Latin-1 letters; the range also holds the signs for times and divided by.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
#: A word stands for a near one if it occurs at least this many times as often.
FORM_RATIO = 10

_END = "$"


def letter_runs(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(doc_id, word): every whole run of at least ``min_length`` letters, with A-Z as a-z. A null text has none."""
    found = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    runs = documents.select("doc_id", F.explode(found).alias("run"))
    # Other capitals stay, which matters only to words beyond ASCII.
    is_ascii = F.length("run") == F.octet_length("run")
    lower = F.when(is_ascii, F.lower("run")).otherwise(F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return runs.select("doc_id", lower.alias("word"))


def count_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of all ``words`` that are long and frequent enough."""
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _word(rest: Column, letter: Column) -> Column:
    """The word whose rotation is ``rest`` followed by ``letter``; a null letter stands for none."""
    return F.concat(F.substring_index(rest, _END, -1), F.coalesce(letter, F.lit("")), F.substring_index(rest, _END, 1))


def near_words(counts: DataFrame) -> DataFrame:
    """For every word of ``counts`` (word, n) that has near words: their number and the first of the most frequent ones.

    Returns word, n_near, near and near_n. Words are near if they differ by
    exactly one inserted, deleted or replaced character.
    """
    cut = F.explode(F.sequence(F.lit(0), F.length("word"))).alias("cut")
    rotation = F.concat(F.expr("substring(word, cut + 1)"), F.lit(_END), F.expr("substring(word, 1, cut)"))
    rotations = counts.select("word", "n", cut).select("n", "cut", rotation.alias("rotation"))
    whole = F.struct(F.col("rotation").alias("rest"), F.lit(None).cast("string").alias("letter"))
    skipped = F.struct(F.expr("left(rotation, length(rotation) - 1)").alias("rest"), F.expr("right(rotation, 1)").alias("letter"))
    ends = F.explode(F.when(F.col("cut") > 0, F.array(whole, skipped)).otherwise(F.array(whole))).alias("e")
    groups = rotations.select("n", ends).groupBy("e.rest").agg(F.collect_list(F.struct("e.letter", "n")).alias("words")).where(F.size("words") > 1)

    # A letter next to the same letter could be left out at either place: the last place counts.
    first = F.left("rest", F.lit(1))

    def is_near(a: Column, b: Column) -> Column:
        replaced = a["letter"] != b["letter"]
        return F.coalesce(replaced, F.coalesce(a["letter"], b["letter"]) != first, F.lit(False))

    members = groups.select("rest", "words", F.explode("words").alias("own"))
    near = F.filter("words", lambda other: is_near(F.col("own"), other))
    best = F.array_min(F.transform("near", lambda x: F.struct((-x["n"]).alias("less"), _word(F.col("rest"), x["letter"]).alias("word"))))
    found = members.select("rest", "own", near.alias("near")).where(F.size("near") > 0)
    found = found.select(_word(F.col("rest"), F.col("own.letter")).alias("word"), F.size("near").alias("n_near"), best.alias("best"))
    total = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    return total.select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.less")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) from each word ends.

    Each pass doubles the steps taken. A form is more frequent than its word
    by a fixed factor, so chains are short and have an end.
    """
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not roots.where("moved").isEmpty():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(onward, "root", "left")
        roots = stored(step.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return roots.select("word", "root")


def group_spellings(counts: DataFrame, form_ratio: int = FORM_RATIO) -> DataFrame:
    """Every word of ``counts`` (word, n; each word once) with the common spelling that it stands for.

    ``form`` is the most frequent near word, the first in code-point order
    among equals, if it occurs at least ``form_ratio`` times as often; else
    null. ``root`` is where following forms ends. An empty table stays empty.
    """
    counts = stored(counts, "word-counts")
    is_form = F.col("near_n") >= form_ratio * F.col("n")
    near = stored(
        counts.join(near_words(counts), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")
        ),
        "near-words",
    )
    roots = _roots(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
