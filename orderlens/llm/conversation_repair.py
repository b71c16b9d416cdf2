"""Repair of damaged conversations by the cheapest edits of their turns.

Good conversations alternate between user and assistant, may open with one
system turn, end with an assistant's, and hold no blank or repeated turn. Each
turn can be kept, given the other role or deleted, and empty turns can be
inserted. The cheapest way through these choices is a shortest path over the
turns and the roles that may follow.

A path's weight is one integer: its high digits are the cost, and below them
stands a digit for each edit in order, with zeros after the last. The least
integer is therefore the cheapest repair and, among equals, the one whose
letters come first; adding an edit in front is a shift and an addition.
"""

from __future__ import annotations

import math
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a truncated turn adds unless it is deleted.
TRUNCATED_COST = 5

FAULTS = ("blank", "duplicate", "truncated")
_WHITE_SPACE = " \t\n\v\f\r"
_DIGIT = {letter: k for k, letter in enumerate(sorted(COST), 1)}
_BITS = 3
#: Which role may follow each last one, and whether a conversation may end there.
_NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
_MAY_END = {"", "a"}
#: At most so many inserted turns in a row are of use: an assistant's after a user's.
_INSERTS = 2
_PLAN = "cost long, audit string, kept array<struct<place:int,role:string>>"
_ROLE = {"u": "user", "a": "assistant"}


def mark_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, turn, role, text) with each turn's first fault, in the order of turns.

    ``place`` counts from 1; a null turn comes first, and rows with the same
    turn follow each other by role and text. Null roles and texts count as
    empty, and rows without conv_id form one conversation. ``fault`` is blank,
    duplicate (role and text stood earlier), truncated (no final mark), or
    null. ``new_turn`` and ``illegal`` compare a row with the one before it.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    turns = conversations.select("conv_id", "turn", role, text)
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    in_order = Window.partitionBy("conv_id").orderBy(*order)
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    trimmed = F.rtrim("text", F.lit(_WHITE_SPACE))
    fault = (
        F.when(trimmed == "", "blank")
        .when(F.row_number().over(copies) > 1, "duplicate")
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    before, own = F.left(F.lag("role").over(in_order), F.lit(1)), F.left("role", F.lit(1))
    return turns.select(
        "conv_id",
        F.row_number().over(in_order).alias("place"),
        "turn",
        "role",
        "text",
        fault.alias("fault"),
        F.coalesce(F.col("turn") != F.lag("turn").over(in_order), F.col("turn").isNotNull()).alias("new_turn"),
        (before.isNotNull() & ~F.concat(before, own).isin("su", "ua", "au")).alias("illegal"),
    )


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the best repair of ``turns``.

    Each turn is a letter: the first of its role (``o`` for any but system,
    user and assistant), a capital if it is truncated; ``x`` must go.
    """
    # Deleting every turn and inserting two costs less than more insertions than these.
    inserts = _INSERTS + len(turns) * COST[DELETE] // COST[INSERT]
    width = _BITS * (len(turns) + inserts)
    front = {letter: (COST[letter] << width) + (digit << width - _BITS) for letter, digit in _DIGIT.items()}
    low = (1 << width) - 1

    def after(letter: str, rest: int) -> int:
        later = rest & low
        return front[letter] + rest - later + (later >> _BITS)

    def with_inserts(best: dict[str, int]) -> dict[str, int]:
        for _ in range(_INSERTS):
            ways = {last: [best[last]] if last in best else [] for last in _NEXT}
            for last, following in _NEXT.items():
                # Most insertions are too dear whatever their letters are.
                most = (best[last] >> width) - COST[INSERT] if last in best else math.inf
                ways[last] += [after(INSERT, best[to]) for role, to in following.items() if role in _ROLE and to in best and best[to] >> width <= most]
            best = {last: min(found) for last, found in ways.items() if found}
        return best

    best = with_inserts(dict.fromkeys(_MAY_END, 0))
    for turn in reversed(turns):
        role, extra = turn.lower(), TRUNCATED_COST << width if turn.isupper() else 0
        ways = {}
        for last, following in _NEXT.items():
            found = [after(DELETE, best[last])]
            if turn != "x":
                found += [extra + after(KEEP if r == role else REROLE, best[to]) for r, to in following.items() if r == role or r in _ROLE]
            ways[last] = min(found)
        best = with_inserts(ways)
    weight, letters = best[""], {digit: letter for letter, digit in _DIGIT.items()}
    digits = f"{weight & low:0{width // _BITS}o}".rstrip("0")
    return weight >> width, "".join(letters[int(d)] for d in digits)


def kept_turns(turns: str, audit: str) -> list[tuple[int, str | None]]:
    """What the edits leave: the place of each turn (0 if inserted) and its new role (null if it keeps its own)."""
    kept, place, last = [], 0, ""
    for edit in audit:
        place += edit != INSERT
        if edit == DELETE:
            continue
        last = turns[place - 1].lower() if edit == KEEP else "a" if last == "u" else "u"
        kept.append((0 if edit == INSERT else place, None if edit == KEEP else _ROLE[last]))
    return kept


def _plan(turns: pa.Array) -> pa.Array:
    plans = []
    for conversation in turns.to_pylist():
        cost, audit = cheapest_edits(conversation)
        kept = [{"place": place, "role": role} for place, role in kept_turns(conversation, audit)]
        plans.append({"cost": cost, "audit": audit, "kept": kept})
    return pa.array(plans, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("kept", pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())])))]))


def plan_repairs(marked: DataFrame) -> DataFrame:
    """For each conversation of ``marked`` turns: its faults, and the cheapest repair.

    ``gaps`` counts the missing turn numbers between the first and the last,
    ``audit`` has a letter for each edit, and ``kept`` says what is left. Only
    a letter for each turn goes to one task, never the conversation's text.
    """
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    turns = F.array_sort(F.collect_list(F.struct("place", code.alias("code"))))
    missing = F.max("turn").cast("long") - F.min("turn").cast("long") + 1 - F.count_if("new_turn")
    whole = marked.groupBy("conv_id").agg(
        F.coalesce(missing, F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS),
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(turns, lambda t: t["code"]), "").alias("turns"),
    )
    return whole.withColumn("plan", F.arrow_udf(_plan, _PLAN)("turns")).select("*", "plan.*").drop("turns", "plan")


def repaired_turns(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, number, role, text): the turns that each plan leaves, numbered from 0; inserted ones have an empty text."""
    left = plans.select("conv_id", F.posexplode("kept").alias("number", "turn"))
    own = marked.select(F.col("conv_id").alias("of"), "place", F.col("role").alias("own_role"), "text")
    found = left.join(own, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("turn.place") == F.col("place")), "left")
    return found.select("conv_id", "number", F.coalesce("turn.role", "own_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
