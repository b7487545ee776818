"""Runs of words against a search of every period at every place."""

import random
from unittest import mock

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pubmart.llm import periodic_runs
from pubmart.llm.suffix_tree import Extensions


def searched(words):
    """Runs of at least four periods and six words, found period by period; the smallest period counts."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


sequences = st.lists(st.integers(0, 2), max_size=60)
periodic = st.builds(lambda a, b, n, c: a + b * n + c, sequences, st.lists(st.integers(0, 3), max_size=9), st.integers(3, 8), sequences)


@settings(max_examples=600, deadline=None)
@given(st.lists(sequences | periodic, max_size=4), st.sampled_from([1, 40, 1 << 14]))
def test_runs(texts, tree):
    with mock.patch.object(periodic_runs, "TREE", tree):
        got = [tuple(r) for r in periodic_runs.runs(texts).tolist()]
    assert got == [(i, *run) for i, words in enumerate(texts) for run in searched(words)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=2, max_size=40))
def test_extensions(words):
    one, two = (x.ravel() for x in np.meshgrid(range(len(words)), range(len(words))))
    one, two = one[one != two], two[one != two]
    share = lambda a, b: next((k for k, (x, y) in enumerate(zip(words[a:], words[b:])) if x != y), len(words) - max(a, b))
    assert Extensions(np.array(words)).agree(one, two).tolist() == [share(a, b) for a, b in zip(one, two)]


def test_documents(spark, documents):
    draw = random.Random(13)
    long = " ".join(draw.choice("abc") for _ in range(1500))
    rows = [(1, None), (2, ""), (3, "no runs here"), (None, "ho ho\tho ho\nho ho!"), (4, "ho " * 6), (4, "ho " * 6)]
    rows += [(5, "so é\xa0x b é\xa0x b é\xa0x b é\xa0x b é\xa0x and on"), (6, "spam " * 30000), (7, long)]
    table = documents(rows).withColumnsRenamed({"doc_id": "id", "lang": "runs", "source": "collapsed"})
    got = {r.id: r for r in periodic_runs.periodic_runs(table).collect()}
    assert [list(got[i].runs) for i in (1, 2, 3, None)] == [[]] * 4 and got[3].collapsed == "no runs here"
    assert [tuple(r) for r in got[4].runs] == [(0, 6, 1)] and got[4].collapsed == "ho"
    assert [tuple(r) for r in got[5].runs] == [(1, 9, 2)] and got[5].collapsed == "so é\xa0x b and on"
    assert [tuple(r) for r in got[6].runs] == [(0, 30000, 1)]
    assert [tuple(r) for r in got[7].runs] == searched(long.split()) != []


def test_report(spark):
    rows = [(1, "a a a a a a b c b c b c b c b c b c"), (2, None)]
    got = periodic_runs.run_report(spark.createDataFrame(rows, "id bigint, text string")).collect()
    assert [tuple(r)[:6] for r in got] == [(1, 2, 0, 6, 1, 6000), (2, 0, None, None, None, None)]
    assert periodic_runs.run_report(spark.createDataFrame([], "id bigint, text string")).count() == 0
