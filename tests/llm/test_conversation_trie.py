"""Shared beginnings of conversations against a count over all prefixes. The chat turns are made up."""

import random
from collections import defaultdict

import pytest

from pubmart.llm import conversation_trie as trie
from pubmart.llm.radix_tree import Node, insert

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def counted(conversations):
    """Every prefix with its figures, from a table of all prefixes."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = defaultdict(int), defaultdict(int)
    for prefix, ids in members.items():
        words = len(prefix[-1][1].split()) if prefix else 0
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (len(ids) - 1) * words
    ends = lambda p: ",".join(str(c) for c in members[p] if conversations[c] == p)
    parent = lambda p: min(members[p[:-1]]) if p else None
    rows = [(min(m), len(p), parent(p), len(m), len(children[p]), leaves[p], saved[p], ends(p)) for p, m in members.items()]
    return sorted(rows, key=str)


def chats():
    draw = random.Random(12)
    turns = [(draw.choice(["user", "assistant"]), " ".join(["word"] * draw.randrange(4))) for _ in range(9)]
    out = {i: tuple(draw.choice(turns[: draw.choice([1, 2, 9])]) for _ in range(draw.randrange(7))) for i in range(300)}
    out[900] = tuple(turns[i % 9] for i in range(300))
    out[901] = out[900][:200] + (("user", "else"),)
    return out | {i: out[900][:5] for i in range(1000, 1100)}


@pytest.mark.parametrize("partitions", [1, 2, 7, 60])
def test_nodes_match_count(spark, partitions):
    conversations = chats()
    rows = [(c, i, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = [tuple(r) for r in trie.prefix_nodes(spark, table, ids).collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(got, key=str) == counted(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "user", "b"), (1, 0, None, None), (1, 0, "", ""), (2, 5, "user", "b"), (2, 5, "user", "b")]
    got = trie.prefix_nodes(spark, spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS words", "'x' AS code"))
    same = {1: (("user", "b"), ("", ""), ("", "")), 2: (("user", "b"), ("user", "b"))}
    assert sorted((tuple(r) for r in got.collect()), key=str) == counted(same)
    report = trie.node_report(got)
    assert report.columns[2] == "parent_conv_id" and report.where("depth = 3").first().n_leaves == 1
    assert trie.prefix_nodes(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_layouts_grow():
    draw = random.Random(5)
    keys = sorted({bytes(draw.choices(range(256), k=draw.randrange(1, 4))) for _ in range(3000)})
    root = Node(b"", 0, 0)
    for number, key in enumerate(keys):
        insert(root, key, number, number)
    assert root.used == 256 == len(root.children())
    for number, key in enumerate(keys):
        node, at = root, 0
        while at < len(key):
            node = node.child(key[at])
            at += len(node.label)
        assert at == len(key) and node.ends == [number] and node.first == node.least == number
