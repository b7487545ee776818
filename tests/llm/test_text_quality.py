"""Quality measures against direct counts, and limits that follow the corpus."""

import random
import re

from pyspark.sql import functions as F

from pubmart.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {i + k for group in places.values() if len(group) > 1 for i in group for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_match(spark, folder):
    draw = random.Random(4)
    texts = [None, "", " \n\x0b", "a " * 30, "one line\n\none line\n one line\n\xa0\n\xa0", "😀é # <b> $ %& | *" * 5]
    for _ in range(60):
        size = draw.randrange(1, 80)
        texts.append("".join(draw.choice("abc") + draw.choice(["", " ", "\n", "\t "]) for _ in range(size)))
        part = " ".join(draw.choice("abcdefgh") for _ in range(draw.randrange(6, 30)))
        texts.append(f"{part} x y {part}\n{part} {texts[-1]}")
    rows = list(enumerate(texts)) + [(None, "a b"), (7, "same row"), (7, "same row")]
    got = quality.document_quality(spark, folder(rows)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    want = []
    for number, text in rows:
        c = counts(text)
        want.append((number, *c, c[0] < 20 or 100 * c[4] > 30 * c[0]))
    assert sorted(((r.doc_id, *(r[n] for n in names)) for r in got), key=str) == sorted(want, key=str)
    assert not any(r.kept for r in got if r.base_failed)


def test_limits_follow_each_group(spark, folder):
    draw = random.Random(6)
    prose = lambda n=60: " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randrange(3, 8))) for _ in range(n))
    marked = lambda: re.sub(" ", " | ", prose())
    rows = [(i, prose(), "en", "web") for i in range(300)]
    rows += [(1000 + i, marked(), "en", "tables") for i in range(300)]
    rows += [(2000, marked(), "en", "web"), (2001, marked(), None, None), (2002, prose(), None, None)]
    kept = {r.doc_id: r.kept for r in quality.document_quality(spark, folder(rows)).collect()}
    assert all(kept[i] for i in kept if i < 2000)
    assert not kept[2000] and kept[2002]


def test_small_groups_have_a_say_in_their_limits(spark, folder):
    draw = random.Random(9)
    prose = lambda: ["".join(draw.choice("abcdefghij") for _ in range(draw.randrange(3, 8))) for _ in range(40)]
    rows = [(i, " ".join(prose()), "en", "web") for i in range(800)]
    rows += [(1000 + i, " | ".join(prose()), "en", "tables") for i in range(199)]
    rows += [(2000, " | ".join(prose()), "en", "web")]
    kept = {r.doc_id: r.kept for r in quality.document_quality(spark, folder(rows)).collect()}
    assert all(kept[i] for i in kept if 1000 <= i < 2000)
    assert not kept[2000]


def test_any_column_names_and_long_texts(spark, documents):
    names = ["_lang", "_words", "_lines", "word_length_max", "row", "kept", "col1"]
    draw = random.Random(3)
    long = " ".join("".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(60000))
    table = documents([(1, "a b"), (2, long)]).withColumns({name: F.lit(name) for name in names})
    got = {r.doc_id: r.asDict() for r in quality.quality_rules(spark, table).collect()}
    assert got[2]["n_words"] == 60000 and got[2]["kept"] and got[1]["kept"] is False
    assert all(row[name] == name for row in got.values() for name in names if name != "kept")


def test_empty_table(spark, folder):
    assert quality.document_quality(spark, folder([])).count() == 0
