"""Source targets against direct filling, and how near the mix comes to them."""

import random

import pytest

from pubmart.llm import mixing


def targets(sizes):
    """Share the total by weight; hold full sources at three times their size and share the rest again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode())
    names += [None] if None in sizes else []
    weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[n] for n in full)
        open_weight = sum(weight[n] for n in names if n not in full)
        share = {n: 3 * sizes[n] if n in full else rest * weight[n] / open_weight for n in names}
        over = {n for n in names if n not in full and share[n] > 3 * sizes[n]}
        if not over:
            return share
        full |= over


def test_job_comes_near_targets(spark, folder):
    draw = random.Random(2)
    sources = ["a", "b", "É", None, "z", "tiny", "Z", ""]
    rows = []
    for i in range(2000):
        source = draw.choice(["a"] * 8 + sources)
        count = draw.choice([0, 1, 5, 40, 200]) if source != "tiny" else 1
        rows.append((i, "w " * count, "en", source))
    rows += [(None, "x y", "en", "a"), (None, None, None, None), (5, "q " * 9, "en", "z"), (5, "q " * 9, "en", "z")]
    rows += [(9000, "long " * 30000, "en", "b")]
    folder = folder(rows)
    got = mixing.document_mix(spark, folder).collect()
    assert len(got) == len(rows)
    sizes, wanted = {}, {}
    for _, text, _, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    wanted = targets(sizes)
    by_id = {r.doc_id: r for r in got}
    assert all(r.size == len(rows[i][1].split()) for i, r in by_id.items() if i is not None and i < 2000 and i != 5)
    assert all(0 <= r.taken <= 3 * r.size for r in got)
    for name, size in sizes.items():
        own = [by_id[i] for i, (_, _, _, s) in enumerate(rows[:2000]) if s == name and i != 5]
        assert {(r.source_size, round(r.target, 6)) for r in own} == {(size, round(wanted[name], 6))}
    taken = {}
    for r in got:
        key = r.source_size, r.target
        taken[key] = taken.get(key, 0) + r.taken
    assert {key: n for key, n in taken.items() if abs(n - key[1]) > 0.05 * key[1] + 1} == {}
    again = mixing.document_mix(spark, folder).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_nothing_to_take(spark, folder, rows):
    got = mixing.document_mix(spark, folder(rows)).collect()
    assert [(r.size, r.taken) for r in got] == [(0, 0)] * len(rows)
