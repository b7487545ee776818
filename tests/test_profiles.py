"""Profiles of authors, works and institutions against plain Python."""

import datetime as dt
from collections import defaultdict
from statistics import mean

import pytest

from pubmart import jobs, schemas
from pubmart.plans import profiles
from pubmart.sources.warehouse import SNAPSHOT_FILES, Warehouse
from tables import pylist

D = [dt.date(2018 + i, 1, 1) for i in range(5)]


@pytest.fixture(scope="module")
def stored(data_root):
    return {name: pylist(f"{data_root}/odd/{file}.parquet") for name, file in SNAPSHOT_FILES.items()}


def facts(works):
    """Per work the largest count and all its years."""
    out = defaultdict(lambda: [0, []])
    for w in works:
        known = out[w["work_id"]]
        known[0] = max(known[0], w["cited_by_count"] or 0)
        known[1] += [] if w["publication_year"] is None else [w["publication_year"]]
    return out


def test_author_profiles(spark, data_root, stored):
    works, versions, own = facts(stored["fact_works"]), {}, defaultdict(set)
    institutions = defaultdict(set)
    for a in stored["dim_authors"]:
        versions[a["author_key"]] = a["author_id"]
        institutions[a["author_id"]] |= {a["institution_id"]} - {None}
    for r in stored["bridge_work_authors"]:
        if r["author_key"] in versions and r["work_id"] in works:
            own[versions[r["author_key"]]].add(r["work_id"])
    want = []
    for author, places in institutions.items():
        counts = sorted((works[w][0] for w in own[author]), reverse=True)
        years = [y for w in own[author] for y in works[w][1]]
        h = sum(c > i for i, c in enumerate(counts))
        want.append((author, len(counts), sum(counts), h, min(years, default=None), max(years, default=None), len(places)))
    got = [tuple(r) for r in jobs.author_profiles(spark, f"{data_root}/odd").collect()]
    assert sorted(got) == sorted(want)


def test_h_index_with_ties_and_zeros(spark):
    authors = spark.createDataFrame([(1, "a", "n", None, D[0], None, True), (2, "b", "n", "I", D[0], None, True)], schemas.DIM_AUTHORS)
    counts = [5, 5, 5, 3, 3, 3, 0, None]
    works = spark.createDataFrame([(f"W{i}", "t", None, c, None) for i, c in enumerate(counts)], schemas.FACT_WORKS)
    links = spark.createDataFrame([(f"W{i}", 1) for i in range(8)] + [("W0", 1), ("W9", 2)], schemas.BRIDGE_WORK_AUTHORS)
    got = {tuple(r) for r in profiles.author_profiles(authors, links, works).collect()}
    assert got == {("a", 8, 24, 3, None, None, 0), ("b", 0, 0, 0, None, None, 1)}


def test_history_by_date(spark):
    rows = [
        (1, "gap", "n", "I1", D[0], D[1], False), (2, "gap", "n", "I2", D[3], None, True),
        (3, "overlap", "n", "I1", D[0], None, True), (4, "overlap", "n", None, D[1], D[4], False),
        (5, "back", "n", "I1", D[2], None, True), (6, "back", "n", "I3", D[1], D[2], False), (7, "back", "n", "I4", D[3], None, True),
        (8, "ends", "n", "I5", D[0], D[2], False), (9, "ties", "n", "I6", D[2], None, True), (10, "ties", "n", "I7", D[2], None, True),
    ]
    authors = spark.createDataFrame(rows, schemas.DIM_AUTHORS).repartition(3)
    got = {r[0]: tuple(r)[1:] for r in profiles.author_history_by_date(authors, D[2]).collect()}
    assert got == {
        "gap": (0, None, False), "overlap": (2, None, False), "back": (1, "I1", True), "ends": (0, None, False), "ties": (2, "I7", False),
    }


def test_work_documents(spark, data_root, stored):
    got = {r.work_id: r for r in jobs.work_documents(spark, f"{data_root}/odd").collect()}
    assert got.keys() == {w["work_id"] for w in stored["fact_works"]}
    people = {a["author_key"]: a for a in stored["dim_authors"]}
    places = {i["institution_id"]: i for i in stored["dim_institutions"]}
    topics = {c["concept_id"]: c for c in stored["dim_concepts"]}
    authors, concepts, cites, citers = (defaultdict(set) for _ in range(4))
    for r in stored["bridge_work_authors"]:
        authors[r["work_id"]] |= {r["author_key"]} & people.keys()
    for r in stored["bridge_work_concepts"]:
        concepts[r["work_id"]] |= {r["concept_id"]} & topics.keys()
    for r in stored["bridge_work_citations"]:
        if r["citing_work_id"] in got and r["cited_work_id"] in got:
            cites[r["citing_work_id"]].add(r["cited_work_id"])
            citers[r["cited_work_id"]].add(r["citing_work_id"])
    for work, row in got.items():
        assert [a.author_key for a in row.authors] == sorted(authors[work])
        for a in row.authors:
            place = places.get(a.institution_id, {})
            assert (a.institution_id, a.institution_name, a.country_code) == (
                people[a.author_key]["institution_id"], place.get("display_name"), place.get("country_code")
            )
        assert [tuple(c) for c in row.concepts] == [tuple(topics[c].values()) for c in sorted(concepts[work])]
        assert row.cited_works == sorted(cites[work]) and row.inbound_citations == len(citers[work])
        counts = [w["cited_by_count"] for w in stored["fact_works"] if w["work_id"] == work]
        assert row.cited_by_count == max((c for c in counts if c is not None), default=None)


def test_work_with_very_many_citations(spark):
    tables = {name: spark.createDataFrame([], schema) for name, schema in schemas.WAREHOUSE.items()}
    tables["fact_works"] = spark.createDataFrame([(f"W{i}", "t", 1, 1, None) for i in range(3000)], schemas.FACT_WORKS)
    links = [("W1", f"W{i}") for i in range(3000)] + [(f"W{i}", "W2") for i in range(1, 3000)]
    tables["bridge_work_citations"] = spark.createDataFrame(links, schemas.BRIDGE_WORK_CITATIONS)
    got = {r.work_id: r for r in profiles.work_documents(Warehouse.from_tables(tables)).collect()}
    assert len(got) == 3000 and len(got["W1"].cited_works) == 3000 and got["W2"].inbound_citations == 2999
    assert got["W0"].cited_works == [] == got["W0"].authors and got["W0"].inbound_citations == 1


def test_institution_impact(spark, data_root, stored):
    works = facts(stored["fact_works"])
    fields = {c["concept_id"] for c in stored["dim_concepts"] if c["level"] == 0}
    topics = {(r["work_id"], r["concept_id"]) for r in stored["bridge_work_concepts"] if r["concept_id"] in fields and r["work_id"] in works}
    groups, ratios, own = defaultdict(list), defaultdict(list), defaultdict(set)
    dated = [(w, c, min(works[w][1])) for w, c in topics if works[w][1]]
    for work, field, year in dated:
        groups[field, year].append(works[work][0])
    for work, field, year in dated:
        norm = mean(groups[field, year])
        ratios[work].append(works[work][0] / norm if norm else 1.0)
    place = {a["author_key"]: a["institution_id"] for a in stored["dim_authors"]}
    for r in stored["bridge_work_authors"]:
        if r["work_id"] in works:
            own[place.get(r["author_key"])].add(r["work_id"])
    got = {r.institution_id: (r.works, r.impact) for r in jobs.institution_impact(spark, f"{data_root}/odd").collect()}
    assert got.keys() == {i["institution_id"] for i in stored["dim_institutions"]}
    for institution, (count, impact) in got.items():
        scores = [mean(ratios[w]) for w in own[institution] if w in ratios]
        assert count == len(own[institution]) and impact == (pytest.approx(mean(scores)) if scores else None)
