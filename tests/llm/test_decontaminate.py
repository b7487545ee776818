"""Benchmark passages in documents against a search of every window at every place."""

import hashlib
import random
import re

from pubmart.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def searched(text, items):
    """Number of words, covered words and items found, by looking everywhere."""
    words, hit, names = words_of(text), set(), set()
    for item, content in items:
        own = words_of(content)
        size = min(10, len(own))
        wanted = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1 if wanted else 0):
            if tuple(words[i : i + size]) in wanted and item is not None:
                hit.update(range(i, i + size))
                names.add(str(item))
    return len(words), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit)


def odd_rows():
    draw = random.Random(11)
    letters = ["the", "a", "of", "Ünder", "naïve", "x1", "漢字", "it's", "A B", "no w", *(f"w{i}" for i in range(400))]
    prose = lambda n: draw.choice([" ", "\n", " - ", ", "]).join(draw.choice(letters) for _ in range(n))
    items = [(i, prose(draw.choice([3, 5, 7, 9, 10, 11, 30, 60]))) for i in range(40)]
    items += [(50, items[6][1]), (51, None), (52, " .,"), (None, prose(20)), (7, items[7][1]), (54, "the"), (55, "x x x x x x x x x x x x")]
    rows = [(0, None), (1, ""), (2, " ?! "), (None, items[3][1]), (3, "x " * 40), (3, "x " * 40), (4, "The"), (5, "x " * 9)]
    for i in range(120):
        parts = [prose(draw.randrange(0, 60))]
        for _ in range(draw.randrange(0, 3)):
            own = words_of(draw.choice(items)[1])
            start = draw.randrange(0, len(own) or 1)
            parts += [" ".join(own[start : start + draw.randrange(5, 40)]).upper(), prose(draw.randrange(0, 30))]
        rows.append((100 + i, " ".join(parts)))
    return rows + [(900, prose(30000) + " " + items[6][1])], items




def test_job_matches_search(spark, documents, tmp_path):
    rows, items = odd_rows()
    documents(rows).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = [tuple(r) for r in decontaminate.document_contamination(spark, str(tmp_path)).collect()]
    want = [(doc, *searched(text, items)) for doc, text in rows]
    assert sum(r[-1] for r in want) > 30 and sum(not r[-1] for r in want) > 5
    assert sorted(got, key=str) == sorted(want, key=str)


def test_stretches_and_items(spark):
    item = " ".join(f"w{i}" for i in range(14))
    documents = spark.createDataFrame([("a", f"so {item}, and {item}"), ("b", "w0 w1")], "id string, text string")
    items = spark.createDataFrame([("q2", item, 1), ("q10", f"x {item}", 2)], "item string, text string, id int")
    got = {r.id: r for r in decontaminate.benchmark_passages(spark, documents, items).collect()}
    assert [tuple(h) for h in got["a"].hits] == [(1, 15), (16, 30)] and got["a"].items == ["q10", "q2"]
    assert got["b"].hits == [] and got["b"].items == [] and got["b"].n_words == 2


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some words here")], "id bigint, text string")
    items = spark.createDataFrame([], "item bigint, text string")
    assert [tuple(r) for r in decontaminate.benchmark_passages(spark, documents, items).collect()] == [(1, 3, [], [])]
    assert decontaminate.benchmark_passages(spark, documents.where("false"), items).count() == 0
