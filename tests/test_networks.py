"""Citation ranks and networks against direct calculations in plain Python and numpy."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from pubmart import jobs
from tables import pylist


def citations_of(works, rows):
    known = {w["work_id"] for w in works}
    pairs = {(r["citing_work_id"], r["cited_work_id"]) for r in rows}
    return known, {(a, b) for a, b in pairs if a != b and a in known and b in known}


def solved(known, edges):
    """PageRank as the solution of its linear equations."""
    ids = {w: i for i, w in enumerate(sorted(known))}
    size, out = len(ids), Counter(a for a, _ in edges)
    matrix = np.zeros((size, size))
    for a, b in edges:
        matrix[ids[b], ids[a]] = 1 / out[a]
    for w, i in ids.items():
        if not out[w]:
            matrix[:, i] = 1 / size
    scores = np.linalg.solve(np.eye(size) - 0.85 * matrix, np.full(size, 0.15 / size))
    return {w: scores[i] for w, i in ids.items()}


def check_rank(rows, want):
    got = {r.work_id: r.score for r in rows}
    assert got.keys() == want.keys() and len(rows) == len(want) and abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[w] - want[w]) < 1e-3 * want[w] for w in want)


def test_rank_of_stored_works(spark, data_root):
    folder = f"{data_root}/odd"
    want = solved(*citations_of(pylist(f"{folder}/wh_works.parquet"), pylist(f"{folder}/wh_citations.parquet")))
    check_rank(jobs.citation_rank(spark, folder).collect(), want)


def test_collaboration_of_stored_authors(spark, data_root):
    folder = f"{data_root}/odd"
    author = {a["author_key"]: a["author_id"] for a in pylist(f"{folder}/wh_authors.parquet")}
    years, members = defaultdict(list), defaultdict(set)
    for w in pylist(f"{folder}/wh_works.parquet"):
        years[w["work_id"]] += [y for y in [w["publication_year"]] if y is not None]
    for r in pylist(f"{folder}/wh_work_authors.parquet"):
        if r["author_key"] in author and r["work_id"] in years:
            members[r["work_id"]].add(author[r["author_key"]])
    shared = defaultdict(list)
    for work, ids in members.items():
        for pair in combinations(sorted(ids), 2):
            shared[pair].append(work)
    dated = {p: [y for w in works for y in years[w]] for p, works in shared.items()}
    want = [(*p, len(w), min(dated[p], default=None), max(dated[p], default=None)) for p, w in shared.items()]
    assert sorted(tuple(r) for r in jobs.collaboration_network(spark, folder).collect()) == sorted(want)


def test_related_works(spark, data_root):
    folder = f"{data_root}/odd"
    _, edges = citations_of(pylist(f"{folder}/wh_works.parquet"), pylist(f"{folder}/wh_citations.parquet"))
    cites, citers, shared = defaultdict(set), defaultdict(set), Counter()
    for a, b in edges:
        cites[a].add(b)
        citers[b].add(a)
    for ids in cites.values():
        shared.update(combinations(sorted(ids), 2))
    near = defaultdict(list)
    for (a, b), n in shared.items():
        similarity = n / len(citers[a] | citers[b])
        near[a].append((-similarity, b, n))
        near[b].append((-similarity, a, n))
    want = [(w, i + 1, b, n, -s) for w, found in near.items() for i, (s, b, n) in enumerate(sorted(found)[:10])]
    assert sorted(tuple(r) for r in jobs.related_works(spark, folder).collect()) == sorted(want) != []
