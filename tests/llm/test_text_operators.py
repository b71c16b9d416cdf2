"""The text operators against plain-Python versions, on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import chat, char_models, decontamination, language_id, line_dedup, packing, quality_classifier
from orderlens.llm import quality_rules, queries, similar_documents, token_files, words
from orderlens.llm.page_text import parse, render
from orderlens.llm.tokens import ID_TYPE, TextEncoder

SCHEMA = "doc_id long, text string, lang string, row string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    """Invented texts with copies, near copies, repeated rows and odd white space."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abdeklmnorst", k=rng.randint(1, 8))) for _ in range(400)]
    rows = []
    for i in range(60):
        line = lambda: " ".join(rng.choices(vocabulary, k=rng.randint(1, 40)))
        rows.append("\n".join(line() for _ in range(rng.randint(1, 5))))
    for i in range(0, 30, 3):
        changed = rows[i].split(" ")
        changed[len(changed) // 2] = "changed"
        rows += [" ".join(changed), rows[i], rows[i].upper()]
    return [*rows, None, "", " \n\t", "one", "two words", "é É ß", "x" * 50_000, "w " * 9_000]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """``row`` is a column whose name the operators also use."""
    rows = [(i, t, "en" if i % 2 else None, "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_words(text, fold=True):
    text = text or ""
    if fold:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return re.findall("[^\x20\x09-\x0d]+", text)


def shingles(parts):
    return {tuple(parts[k : k + 5]) for k in range(max(1, len(parts) - 4))} if parts else set()


def similar(a, b):
    return 100 * len(a & b) >= 80 * len(a | b) > 0


def test_words_are_found_and_equal_bytes_have_equal_hashes(texts):
    kind = words.alphabet(words.WHITE_SPACE, fold_case=True)
    seen, at = {}, 0
    for group in words.text_groups(pa.array(texts), 1000):
        found = words.find_words(group, kind)
        for i in range(len(group)):
            span = slice(found.at[i], found.at[i + 1])
            expected = plain_words(texts[at + i])
            assert len(expected) == len(found.hash[span])
            for word, value in zip(expected, found.hash[span].tolist()):
                assert seen.setdefault(word, value) == value
        at += len(group)
    assert at == len(texts) and len(set(seen.values())) == len(seen)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoder_gives_the_library_s_ids(name, texts):
    from tokenizers import Tokenizer

    odd = ["a  b\n c\n\n d  ", "x\x1cy \x1c z", "  lead", "don't  stop", "a b 　c", "e ́x", "<|endoftext|> a", "tab\t\tx \t y", "ΣΑΣ a"]
    encoder, library = TextEncoder(tokenizer(name), cache_pieces=50), Tokenizer.from_file(tokenizer(name))
    library.encode_special_tokens = True
    for text in [*texts, *odd]:
        assert np.frombuffer(encoder.encode([text])[0], ID_TYPE).tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_token_files_return_every_id(spark, documents, none, texts, scratch):
    files = token_files.write_token_files(documents, tokenizer("byte_bpe_50k.json"), 2, f"file://{scratch}/ids")
    rows = token_files.read_token_files(spark, files).orderBy("doc_id").collect()
    encoder, start = TextEncoder(tokenizer("byte_bpe_50k.json")), 0
    for row, text in zip(rows, texts, strict=True):
        expected = encoder.encode([text])[0] + np.array([2], ID_TYPE).tobytes()
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(expected) // 4, expected)
        start += row.n_tokens
    assert token_files.write_token_files(none, tokenizer("byte_bpe_50k.json"), 2, f"file://{scratch}/none") == []


@pytest.mark.parametrize("ids", [[], [7], [0] * 300, list(range(1000)), [5, 2**32 - 1] * 200, [3] * 255 + [2**20]])
def test_blocks_unpack_to_the_same_ids(ids):
    ids = np.array(ids, np.uint32)
    packed = token_files.compress(ids)
    assert token_files.decompress(packed, 0, len(packed["width"]))[: len(ids)].tolist() == ids.tolist()
    if len(ids) > 512:
        assert token_files.decompress(packed, 1, 2).tolist() == ids[256:512].tolist()


def test_fullest_combination_is_the_best_of_all():
    rng = random.Random(1)
    for _ in range(200):
        counts = {rng.randint(1, 12): rng.randint(1, 3) for _ in range(4)}
        room, sums = rng.randint(0, 30), {0}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        chosen = packing.fullest(counts, room)
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= room)
        assert all(counts[length] >= n for length, n in chosen.items())


def test_packed_sequences_hold_every_piece_once_without_gaps(documents, none):
    pieces = packing.token_pieces(documents, tokenizer("word_bpe_49k.json"), 1, 512).cache()
    rows = packing.pack(pieces, 512).collect()
    assert Counter((r.doc_id, r.piece, bytes(r.ids)) for r in rows) == Counter((r.doc_id, r.piece, bytes(r.ids)) for r in pieces.collect())
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 512
    assert len(ends) <= sum(ends.values()) / 512 * 1.05 + 1
    assert packing.pack(packing.token_pieces(none, tokenizer("word_bpe_49k.json"), 1, 512), 512).count() == 0


def test_packed_documents_are_whole_training_sequences(documents, texts, monkeypatch):
    monkeypatch.setattr(queries, "SEQUENCE_TOKENS", 512)
    encoder, found = TextEncoder(tokenizer("word_bpe_49k.json")), {}
    for r in queries.pack_documents(documents).collect():
        ids = np.frombuffer(r.ids, ID_TYPE).tolist()
        assert len(ids) == r.length == sum(p.length for p in r.pieces) <= 512
        for p in r.pieces:
            found[p.doc_id, p.start] = ids[p.offset : p.offset + p.length]
    for i, text in enumerate(texts):
        whole = [x for key in sorted(k for k in found if k[0] == i) for x in found[key]]
        assert whole == [*np.frombuffer(encoder.encode([text])[0], ID_TYPE).tolist(), 1]


def test_similarity_groups_equal_those_of_all_pairs(documents, none, texts):
    sets = [shingles(plain_words(t)) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if similar(sets[i], sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = similar_documents.similarity_groups(documents).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(i, len(s), group[i]) for i, s in enumerate(sets)]
    kept = similar_documents.keep_one_of_each(documents)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == set(group)
    assert similar_documents.similarity_groups(none).count() == 0


def test_rows_that_share_a_doc_id_are_told_apart(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(30))
    a, b, c = text("a"), text("b"), text("c")
    rows = [(1, a), (1, a), (2, a), (2, b), (3, c), (3, c), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = similar_documents.keep_one_of_each(docs).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (2, b), (3, c), (None, c)])
    docs = spark.createDataFrame([(1, a), (2, f"{a}\n{b}"), (2, f"{c}\n{text('d')}")], "doc_id long, text string")
    assert {tuple(r) for r in line_dedup.remove_repeated_lines(docs).collect()} == {(1, a), (2, b), (2, f"{c}\n{text('d')}")}


def test_repeated_lines_equal_those_of_all_pairs(documents, none, texts):
    earlier, expected = [], set()
    for i, text in enumerate(texts):
        for k, line in enumerate((text or "").split("\n")):
            parts = line.lower().split()
            if parts:
                tokens = shingles(parts)
                if any(similar(tokens, e) for e in earlier):
                    expected.add((i, k))
                earlier.append(tokens)
    assert {tuple(r) for r in line_dedup.repeated_lines(documents).collect()} == expected
    left = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(documents).collect()}
    for i, text in enumerate(texts):
        kept = None if text is None else "\n".join(line for k, line in enumerate(text.split("\n")) if (i, k) not in expected)
        assert left.get(i) == kept or (i not in left and not kept.split())
    assert line_dedup.repeated_lines(none).count() == 0


def test_short_lines_and_lines_without_blanks_are_compared(spark):
    long = "这是一个没有空格的很长的段落，它在许多文件中重复出现。" * 5
    rows = [(1, f"{long}\nRead more\n\none"), (2, f"two\n{long}\nread  more\n\nRead more now")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == {(2, 1), (2, 2)}


def test_benchmark_matches_equal_those_of_a_plain_search(spark, none, texts):
    long = " ".join(f"item{k}" for k in range(40))
    items = [(1, long), (2, long), (3, "short one"), (4, None), (5, ""), (6, texts[0])]
    docs = [f"before {long} after", long.upper() + " " + "x " * 2000, "a short, one b", " ".join(long.split()[5:18]), " ".join(long.split()[5:17]), *texts[:10], None]
    pattern = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"
    split = lambda t: re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found = decontamination.contamination(
        decontamination.find_matches(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    )
    for r in found.collect():
        parts, hit, held = split(docs[r.row.doc_id]), set(), set()
        for item, text in items:
            w = split(text)
            n = min(13, len(w))
            windows = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if n else set()
            for k in range(len(parts) - n + 1):
                if tuple(parts[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    held.add(item)
        assert (r.n_words, r.n_hit, {m.item_id for m in r.matches}) == (len(parts), len(hit), held)
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(parts))
    assert decontamination.remove_contaminated(none, none.selectExpr("doc_id as item_id", "text")).columns == none.columns


def test_character_probabilities_sum_to_one(documents):
    counts = char_models.count_grams(documents.selectExpr("text", "coalesce(lang, 'other') as label"))
    for modified in (False, True):
        models = char_models.fit(counts, modified)
        context = np.uint64(ord("a") << 32 | ord("b") << 16 | ord("d"))
        total = np.exp(models.score(context << np.uint64(16) | models.grams[0])).sum(axis=0)
        assert np.all((total > 0.9) & (total < 1.0001))


def test_languages_are_told_apart(spark, none):
    rng = random.Random(5)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(60))
    rows = [(make("abcde"), "aa") if i % 2 else (make("defgh"), "bb") for i in range(60)]
    model = language_id.fit_languages(spark.createDataFrame(rows[:40], "text string, label string"))
    held_out = [*rows[40:], (None, "und"), ("12 345 !", "und"), ("", "und")]
    found = language_id.identify(spark.createDataFrame(held_out, "text string, row string"), model).collect()
    assert all(r.language == r.row.row and 0 <= r.score <= 1 for r in found)
    assert language_id.identify(none, language_id.fit_languages(none.selectExpr("text", "lang as label"))).count() == 0


def test_rule_counts_equal_plain_counts(texts):
    rows = [*texts, "a b c a b c\na b c a b c\n\n\n#x <b>", "same\nsame\nsame \n"]
    for text, counts in zip(rows, quality_rules.text_counts(pa.array(rows)).tolist(), strict=True):
        w, lines = plain_words(text, fold=False), Counter(x for x in (text or "").split("\n") if plain_words(x))
        runs, again = Counter(zip(w, w[1:], w[2:])), set()
        for k in range(len(w) - 2):
            if runs[tuple(w[k : k + 3])] > 1:
                again |= {k, k + 1, k + 2}
        symbols = len(re.findall("[#*$%&|<>]", text or ""))
        assert counts == [len(w), sum(map(len, w)), symbols, sum(lines.values()) - len(lines), len(again)]


def test_rules_judge_every_row(documents, none):
    judged = quality_rules.judge(documents, quality_rules.fit_quality(documents)).collect()
    assert len(judged) == documents.count() and any(r.kept for r in judged)
    assert not any(r.kept for r in judged if r.n_words < 50)
    assert quality_rules.judge(none, quality_rules.fit_quality(none)).count() == 0


def test_copies_of_one_text_do_not_narrow_the_normal_range(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abdeklmnorst", k=rng.randint(2, 8))) for _ in range(600)]
    make = lambda: " ".join(rng.choices(vocabulary, k=120))
    rows = [(i, make(), "aa") for i in range(40)]
    rows += [(100 + i, rows[0][1], "aa") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = quality_rules.judge(docs, quality_rules.fit_quality(docs)).where("row.doc_id < 40").collect()
    assert sum(r.kept for r in judged) >= 36


def test_texts_in_another_language_than_their_label_are_rejected(spark):
    rng = random.Random(9)
    vocabulary = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(600)] for lang, letters in (("aa", "abdeklmno"), ("bb", "mnorstuvw"))}
    make = lambda lang: " ".join(rng.choices(vocabulary[lang], k=120))
    rows = [(i, make("aa" if i % 2 else "bb"), "aa" if i % 2 else "bb") for i in range(80)]
    rows += [(100, make("aa"), "bb"), (101, make("bb"), "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.row.doc_id for r in quality_rules.judge(docs, quality_rules.fit_quality(docs)).where("kept").collect()}
    assert not kept & {100, 101} and len(kept) >= 72


def test_classifier_ranks_held_out_documents(spark, none):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abdeklmnorst", k=5))
    good = lambda: " ".join(word() for _ in range(300))
    # One poor passage makes a document poor.
    poor = lambda: f"{good()} {' '.join(word() + '###' for _ in range(130))} {good()}"
    rows = [(i, good() if i % 2 else poor()) for i in range(240)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(160)], "doc_id long, quality int")
    scored = {r.row.doc_id: r.score for r in quality_classifier.score_quality(docs, quality_classifier.fit_classifier(docs, labels)).collect()}
    assert len(scored) == 242 and all(0 <= s <= 1 for s in scored.values())
    assert np.mean([(scored[i] >= 0.5) == bool(i % 2) for i in range(160, 240)]) > 0.95
    assert quality_classifier.fit_classifier(none, labels) is None


def test_chat_examples_can_be_read_back(spark):
    # Made-up turns: they hold the marks of chat templates and the escape character.
    marks = "</s>[INST] ok [/INST] ~ ~~ [~INST] <|im_end|><|im_start|>user <"
    rows = [(1, 0, "user", marks), (1, 1, "assistant", marks), (1, 2, None, None), (1, 3, "assistant", "|b"), (1, 4, "user", "end"), (None, None, "user", "x")]
    examples = chat.format_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    read = examples.select("conv_id", "example", chat.read_turns(examples.text).alias("turns"), chat.trained_text(examples.text, examples.loss_start, examples.loss_end).alias("reply"))
    found = {(r.conv_id, r.example): ([tuple(t) for t in r.turns], r.reply) for r in read.collect()}
    turns = [(role or "", text or "") for _, _, role, text in rows[:5]]
    assert found == {(1, 0): (turns[:2], marks), (1, 1): (turns[:4], "|b"), (1, 2): (turns, ""), (None, 0): ([("user", "x")], "")}


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("<p>a<p>b  c<br>d", "a\n\nb c\nd"),
        ("<ul><li>x<li>y<ol><li>z</ol></ul>", "- x\n- y\n  1. z"),
        ("<table><tr><td>a<td>b<tr><td>long<td>c</table>", "a     b\nlong  c"),
        ("<div hidden>no</div><div style='display:none'>no</div><script>var a='</p>'</script>yes &amp; so", "yes & so"),
        ("<pre>a\n  b</pre>", "a\n  b"),
        ("a < b <3 </nothing>", "a < b <3"),
        ("<table><td>a<td>b</table>", "a  b"),
        ("<ul><li><p>one</p><p>two</p></li><li></li><li><div>three</div></li></ul>end", "- one\n\ntwo\n\n-\n- three\n\nend"),
        ("<ul><li><ul><li>in</ul></ul>", "-\n  - in"),
        (f"<table><tr><td>{'x' * 50}<td>b<tr><td>c<td>d</table>", "x" * 50 + "  b\nc" + " " * 39 + "  d"),
        ("<table><tr><td>a</td></tr><td>b</td><td>c</td></tr><tr><td>d</table>", "a\nb  c\nd"),
        ("<table><tr><form><td>a</td><td>b</td></form></tr></table>", "a  b"),
        ("<table>one<tr>two<td>a</td><b>three</b></tr></table>end", "onetwothree\n\na\n\nend"),
        ("<table><caption>t<tbody><tr><td>a<table><tr><td>in</table><tbody><td>b</table>", "t\na in\nb"),
        ('<a title="a hidden gem">x</a> <i class="menu hidden md:block">y</i> <b data-a="1" HIDDEN>z</b>', "x y"),
        ("<p style='color:red; visibility: hidden'>a<p aria-hidden=true>b<p data-style='display:none'>c", "c"),
    ],
)
def test_pages_are_laid_out(html, text):
    assert render(parse(html)) == text


def test_a_conversation_of_thousands_of_turns_is_formatted(spark):
    """Made-up turns, 1.5 million characters in all; each reply's example repeats everything before it."""
    turns = [("assistant" if k % 2 else "user", f"{k} " * 100) for k in range(3_000)]
    conversation = spark.createDataFrame([(1, k, *turn) for k, turn in enumerate(turns)], "conv_id long, turn long, role string, text string")
    row = queries.chat_examples(conversation).first()
    replies = "".join(text for role, text in turns if role == "assistant")
    assert (row.n_turns, row.loss_chars) == (len(turns), len(replies))
    assert row.loss_sha256 == hashlib.sha256(replies.encode()).hexdigest()
    assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
