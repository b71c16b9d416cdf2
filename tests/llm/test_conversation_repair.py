"""Repairs of made-up conversations against a search through all edits."""

import hashlib
import itertools
import re

import pytest

from orderlens.llm import conversation_repair as repair
from orderlens.llm.digests import joined_sha256
from orderlens.llm.queries import conversation_repairs

SCHEMA = "conv_id long, turn int, role string, text string, `meta.url` string"


def all_repairs(turns):
    """(cost, letters, roles) of every way to edit ``turns`` with at most two inserted turns in a row."""
    inserts = [((), 0)] + [(roles, 5 * len(roles)) for n in (1, 2) for roles in itertools.product("ua", repeat=n)]
    found = [(cost, "I" * len(roles), "".join(roles)) for roles, cost in inserts]
    for turn in reversed(turns):
        extra = 5 if turn.isupper() else 0
        edits = [(2, "D", "")]
        if turn != "x":
            edits += [(extra, "K", turn.lower()), (extra + 1, "R", "u"), (extra + 1, "R", "a")]
        found = [
            (c1 + c2 + c3, "I" * len(r1) + letter + rest, "".join(r1) + r2 + r3)
            for r1, c1 in inserts
            for c2, letter, r2 in edits
            for c3, rest, r3 in found
        ]
    return (f for f in found if re.fullmatch("(s?(ua)+)?", f[2]))


@pytest.mark.parametrize("n, kinds", [(0, "u"), (1, "suaoUAx"), (2, "suaoUAx"), (3, "suA")])
def test_cheapest_edits_are_the_least_of_all(n, kinds):
    for turns in map("".join, itertools.product(kinds, repeat=n)):
        cost, letters, roles = min(all_repairs(turns))
        assert repair.cheapest_edits(turns) == (cost, letters)
        kept = [role[0] if role else turns[place - 1].lower() for place, role in repair.kept_turns(turns, letters)]
        assert "".join(kept) == roles


def test_dear_deletions_make_inserts_worthwhile(monkeypatch):
    monkeypatch.setitem(repair.COST, repair.DELETE, 20)
    assert repair.cheapest_edits.__wrapped__("uau") == (5, "KKKI")
    assert repair.cheapest_edits.__wrapped__("s") == (6, "IR")


def test_a_long_conversation():
    cost, audit = repair.cheapest_edits("uauua" * 1_000)
    assert len(audit) == 5_000 and cost == 1_000 * 2


def conversation(spark, rows):
    return spark.createDataFrame([(*r, "mine") for r in rows], SCHEMA)


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hello?"), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "So \n"), (1, 5, None, None),
        (2, None, "user", "First."), (2, 3, "bot", "Second."),
        (None, 7, "user", "Alone."),
    ]
    ids = conversation(spark, [*rows, (9, 0, "user", "lost")])
    got = {r.conv_id: tuple(r)[1:] for r in conversation_repairs(conversation(spark, rows), ids).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {
        1: (2, 1, 1, 1, 2, 6, "KKDDD", sha("user:Hello?\nassistant:Yes.")),
        2: (0, 0, 0, 0, 1, 1, "KR", sha("user:First.\nassistant:Second.")),
        None: (0, 0, 0, 0, 0, 2, "D", sha("")),
        9: (0, 0, 0, 0, 0, 0, "", sha("")),
    }


def test_empty_tables(spark):
    none = conversation(spark, [])
    assert conversation_repairs(none, none).collect() == []


def test_digest_joins_the_texts_of_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = spark.range(200).selectExpr("id % 3 as part", "199 - id as n", "if(id % 10 = 0, null, cast(id as string)) as text")
        got = {r.part: r.sha256 for r in joined_sha256(rows, "part", "n", "text", ",").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for part in range(3):
        text = ",".join("" if i % 10 == 0 else str(i) for i in reversed(range(200)) if i % 3 == part)
        assert got[part] == hashlib.sha256(text.encode()).hexdigest()
