"""SimHash groups against a comparison of all pairs."""

import random

import xxhash

from pubmart.llm import simhash
from pubmart.session import Workspace


def brute_print(text, k=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    runs = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    """The smallest position reachable from each position."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2 and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_job_matches_all_pairs(spark, folder):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "One", "one two", "É é A", "x" * 5000]
    for _ in range(12):
        base = [draw.choice(words) for _ in range(400)]
        texts.append(" ".join(base))
        for _ in range(draw.randrange(5)):
            near = list(base)
            near[draw.randrange(len(near))] = "changed"
            texts.append(" ".join(near).title())
    ids = list(range(100, 100 + len(texts)))
    got = {r.doc_id: r for r in simhash.document_groups(spark, folder(list(zip(ids, texts)))).collect()}
    prints = [brute_print(t) for t in texts]
    assert [got[i].fingerprint for i in ids] == [f"{p:016x}" for p in prints]
    roots = brute_groups(prints)
    assert [got[i].component_id for i in ids] == [ids[r] for r in roots]
    assert len(set(roots)) < len(roots) - 5


def test_crowded_groups_keep_every_connection(spark):
    draw = random.Random(5)
    prints = set()
    for _ in range(4):
        value = draw.getrandbits(64)
        for _ in range(60):
            prints.add(value)
            value ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            if draw.random() < 0.2:
                value ^= 1 << draw.randrange(64)
    prints = sorted(prints)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    work = Workspace(spark)
    links = simhash.close_prints(work, spark.createDataFrame(signed, "print bigint"))
    roots = {r.node: r.root for r in simhash.components(work, links).collect()}
    groups = {}
    for (value,), want in zip(signed, brute_groups(prints)):
        groups.setdefault(want, set()).add(roots.get(value, value))
    assert all(len(found) == 1 for found in groups.values())
    assert len(set().union(*groups.values())) == len(groups) > 4


def test_repeated_and_missing_ids(spark, folder):
    rows = [(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "q r s t"), (5, None)]
    got = sorted(((r.doc_id or 0, r.component_id) for r in simhash.document_groups(spark, folder(rows)).collect()), key=str)
    assert got == sorted([(0, 7), (7, 7), (7, 7), (0, None), (5, 5)], key=str)


def test_empty_table(spark, folder):
    assert simhash.document_groups(spark, folder([])).count() == 0
