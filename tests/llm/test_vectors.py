"""Links of embeddings against a comparison of all pairs."""

import numpy as np
import pandas as pd

from pubmart.llm import vectors
from pubmart.session import Workspace

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute(rows):
    """Links and smallest reachable id of each row."""
    good = [i for i, (_, v, label) in enumerate(rows) if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links, root = [0] * len(rows), [r[0] for r in rows]
    near = {}
    for label in {rows[i][2] for i in good}:
        own = [i for i in good if rows[i][2] == label]
        unit = np.array([rows[i][1] for i in own], np.float32).astype(float)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        hit = unit @ unit.T >= 0.93
        for i, row in zip(own, hit):
            near[i] = [j for j, h in zip(own, row) if h and i != j]
            links[i] = len(near[i])
    changed = True
    while changed:
        changed = False
        for i, found in near.items():
            for j in found:
                if root[j] is not None and (root[i] is None or root[j] < root[i]):
                    root[i], changed = root[j], True
    return links, root


def test_job_matches_all_pairs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vectors, "CLUSTER", 150)
    monkeypatch.setattr(vectors, "PART", 120)
    draw = np.random.default_rng(4)
    rows = []
    for _ in range(500):
        base = draw.normal(size=24)
        for _ in range(draw.choice([1, 1, 1, 2, 5])):
            rows.append((len(rows), (base + draw.normal(scale=0.1, size=24)).tolist(), int(draw.integers(2))))
    crowd = draw.normal(size=24)
    rows += [(2000 + i, (crowd + draw.normal(scale=0.03, size=24)).tolist(), 1) for i in range(200)]
    rows += [(3000 + i, rows[7][1], rows[7][2]) for i in range(5)] + [(7, rows[7][1], rows[7][2])]
    rows += [(4000, None, 1), (4001, [0.0] * 24, 1), (4002, [float("nan")] * 24, 1), (4003, [None] * 24, 0)]
    rows += [(4004, rows[7][1], None), (4005, [], 1), (None, rows[9][1], rows[9][2]), (4006, rows[9][1], 5)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = vectors.embedding_groups(spark, str(tmp_path)).collect()
    links, roots = brute(rows)
    want = sorted(((r[0], n, c) for r, n, c in zip(rows, links, roots)), key=str)
    found = sorted(((r.vec_id, r.n_links, r.component_id) for r in got), key=str)
    assert len(found) == len(want)
    assert all(r.kept == (r.vec_id is not None and r.vec_id == r.component_id) for r in got)
    assert sum(n for _, n, _ in found) >= 0.98 * sum(links)
    assert sum(a == b for a, b in zip(found, want)) >= 0.98 * len(want)
    assert got[0].recall >= 0.95


def test_labels_outside_the_sample_are_searched(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SAMPLE", 40)
    draw = np.random.default_rng(8)
    rows = []
    for label in range(200):
        base = draw.normal(size=16)
        rows += [(len(rows) + i, (base + draw.normal(scale=0.02, size=16)).tolist(), label) for i in range(3)]
    got = vectors.near_vectors(spark, spark.createDataFrame(rows, "id bigint, vector array<float>, label int")).collect()
    assert sorted((r.id, r.links, r.component) for r in got) == [(i, 2, i - i % 3) for i in range(600)]


def test_crowds_do_not_hide_lost_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CLUSTER", 20)
    monkeypatch.setattr(vectors, "SAMPLE", 500)
    draw = np.random.default_rng(3)
    bases = np.repeat(draw.normal(size=(805, 32)), [2] * 800 + [100] * 5, axis=0)
    noise = np.where(np.arange(len(bases)) < 1600, 0.2, 0.02)[:, None]
    rows = bases + noise * draw.normal(size=bases.shape)
    nodes = [(i, 0, row.tolist(), 1) for i, row in enumerate(rows)]
    nodes = spark.createDataFrame(nodes, "node bigint, label int, vector array<double>, weight bigint")
    sums, _, recall = vectors.link_vectors(Workspace(spark), nodes, 0.93, overlap=1)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    pairs = int((unit[:1600] @ unit.T >= 0.93).sum()) - 1600
    found = sums.where("node < 1600").groupBy().sum("links").first()[0]
    assert pairs > 1000 and found >= 0.95 * pairs and recall >= 0.95


def test_a_search_that_misses_links_ends_in_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PART", 150)
    monkeypatch.setattr(vectors, "_build", lambda frame: pd.DataFrame({"node": [], "next": []}, dtype=object))
    draw = np.random.default_rng(5)
    bases = np.repeat(draw.normal(size=(200, 16)), 2, axis=0)
    rows = [(i, row.tolist(), 0) for i, row in enumerate(bases + draw.normal(scale=0.02, size=bases.shape))]
    rows.append((400, rows[0][1], 0))
    got = vectors.near_vectors(spark, spark.createDataFrame(rows, "id bigint, vector array<float>, label int")).collect()
    want = [(i, 2 if i in (0, 1, 400) else 1, 0 if i == 400 else i - i % 2) for i in range(401)]
    assert sorted((r.id, r.links, r.component) for r in got) == want
    assert got[0].recall == 1


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert vectors.embedding_groups(spark, str(tmp_path)).count() == 0
