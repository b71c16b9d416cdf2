"""Spelling groups against a search through all pairs of made-up words."""

import random
from collections import Counter

import pytest

from orderlens.llm import spelling


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(short == long[:k] + long[k + 1 :] for k in range(len(long)))


def plain_groups(counts):
    form, rows = {}, {}
    for word, n in counts.items():
        near = [x for x in counts if one_edit_apart(word, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None
        rows[word] = (form[word], n, len(near), counts.get(form[word]))
    for word, (to, *rest) in rows.items():
        root = word
        while form[root]:
            root = form[root]
        yield word, to, root, *rest


def test_groups_equal_a_search_through_all_pairs(spark):
    rng = random.Random(8)
    words = {"".join(rng.choices("aabé", k=rng.randint(1, 5))): 10 ** rng.randint(0, 4) * rng.randint(1, 3) for _ in range(300)}
    df = spark.createDataFrame(list(words.items()), "word string, n long")
    assert sorted(map(tuple, spelling.group_spellings(df).collect())) == sorted(plain_groups(words))


def test_forms_are_followed_to_the_last(spark):
    chain = [("aaaaaaa"[:k] + "bbbbbbb"[k:], 10**k) for k in range(8)]
    rows = spelling.group_spellings(spark.createDataFrame(chain, "word string, n long")).collect()
    assert {r.root for r in rows} == {"aaaaaaa"} and sum(r.form is None for r in rows) == 1


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Running running, RUNNING!", "short Éclairs éclairs", None, "", "running2runnings", "x" * 20_000, "running\nrunning"]
    documents = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = spelling.count_words(spelling.letter_runs(documents))
    assert {r.word: r.n for r in found.collect()} == {"running": 6}
    once = spelling.count_words(spelling.letter_runs(documents), min_count=1)
    assert Counter(r.word for r in once.collect()) == Counter(["running", "Éclairs", "éclairs", "runnings", "x" * 20_000])


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_tables_without_words(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert spelling.group_spellings(spelling.count_words(spelling.letter_runs(documents))).collect() == []
