"""Chat conversations as training examples.

Every assistant turn becomes an example of its own: all turns before it as
context, and only that reply trainable. A conversation that ends without a
reply gives one more example, with nothing trainable, so that no turn is
lost. Each turn is written as::

    <|im_start|>role<|im_sep|>text<|im_end|>

Strings in roles and texts that a model would take for control marks, those
of this template and of other common ones, get a ``~`` after their first
character, and every ``~`` is doubled; ``unescape`` reverses both.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Control marks of common chat templates. Each starts like a mark that a tokenizer may know.
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<start_of_turn>", "<end_of_turn>")
ASSISTANT = "assistant"

_CONTROL = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL)


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("~"), F.lit("~~")), f"({_CONTROL})", "$1~")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, "~(~?)", "$1")


def format_examples(conversations: DataFrame) -> DataFrame:
    """Examples of ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, example (from 0), text, and the characters from
    ``loss_start`` up to ``loss_end`` that are trained on. Null roles and
    texts count as empty. Rows with the same turn follow each other by role
    and text, and a null turn comes first; rows without conv_id form one
    conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = F.array_sort(F.collect_list(F.struct(F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63))).alias("turn"), role.alias("role"), text.alias("text"))))
    whole = conversations.groupBy("conv_id").agg(turns.alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit(SEPARATOR), escape(t["text"]), F.lit(END)))
    whole = whole.select("conv_id", "turns", written.alias("written"))
    size = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), size), lambda i: (F.element_at("turns", i)["role"] == ASSISTANT) | (i == size))
    examples = whole.select("conv_id", "turns", "written", F.posexplode(ends).alias("example", "n"))
    joined = F.array_join(F.slice("written", 1, F.col("n")), "")
    last = F.element_at("turns", F.col("n"))
    loss_end = F.length("text") - len(END)
    reply = F.when(F.col("last.role") == ASSISTANT, F.length(escape(F.col("last.text")))).otherwise(0)
    return examples.select("conv_id", "example", joined.alias("text"), last.alias("last")).select(
        "conv_id", "example", "text", (loss_end - reply).alias("loss_start"), loss_end.alias("loss_end")
    )


def trained_text(text: Column, loss_start: Column, loss_end: Column) -> Column:
    """The reply that an example trains on, as it was before formatting."""
    return unescape(F.substring(text, loss_start + 1, loss_end - loss_start))


def read_turns(text: Column) -> Column:
    """The turns (role, text) that an example was written from."""
    parts = F.filter(F.split(text, re.escape(START)), lambda p: p != "")

    def turn(part: Column) -> Column:
        sides = F.split(F.substring(part, F.lit(1), F.length(part) - len(END)), re.escape(SEPARATOR))
        return F.struct(unescape(sides[0]).alias("role"), unescape(sides[1]).alias("text"))

    return F.transform(parts, turn)
