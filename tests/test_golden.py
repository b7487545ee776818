"""The ten-record golden feed, loaded into an empty warehouse."""

import datetime as dt

import pytest

from tables import multiset
from feeds import frames, golden
from pubmart.operators import normalize
from pubmart.plans.load import plan_load, slice_feed

D = dt.date


@pytest.fixture(scope="module")
def loaded(spark):
    records, pages = frames(spark, *golden())
    wh, staging = plan_load(spark, records, pages)
    return wh, staging, records, pages


def rows(df, cols=None):
    return multiset(df.collect(), cols or df.columns)


def test_fact(loaded):
    wh = loaded[0]
    assert rows(wh.fact_works) == multiset(
        [
            {"work_id": "W1", "title": "Alpha", "publication_year": 2020, "cited_by_count": 10, "type": "article"},
            {"work_id": "W2", "title": "Beta", "publication_year": 2021, "cited_by_count": 3, "type": "article"},
            {"work_id": "W3", "title": "Gamma", "publication_year": 2019, "cited_by_count": 5, "type": "book"},
            {"work_id": "W4", "title": "Delta", "publication_year": None, "cited_by_count": 0, "type": "article"},
            {"work_id": "W6", "title": "Zeta", "publication_year": 2023, "cited_by_count": 0, "type": None},
        ],
        wh.fact_works.columns,
    )


def test_author_history(loaded):
    df = loaded[0].dim_authors
    got = rows(df, ["author_key", "author_id", "institution_id", "start_date", "end_date", "is_current"])
    assert got == [
        (1, "A1", "I1", D(2020, 3, 1), D(2019, 6, 15), False),
        (2, "A2", None, D(2020, 3, 1), D(2019, 6, 15), False),
        (3, "A1", "I2", D(2019, 6, 15), D(1900, 1, 1), False),
        (4, "A2", "I1", D(2019, 6, 15), None, True),
        (5, "A3", None, D(2022, 1, 5), None, True),
        (6, "A1", "I1", D(1900, 1, 1), None, True),
    ]


def test_dimensions_and_bridges(loaded):
    wh = loaded[0]
    assert rows(wh.dim_institutions, ["institution_id", "display_name"]) == [("I1", "North"), ("I2", "South")]
    assert rows(wh.dim_concepts, ["concept_id"]) == [("C1",), ("C2",), ("C3",)]
    assert rows(wh.bridge_work_authors, ["work_id", "author_key"]) == [
        ("W1", 1), ("W1", 2), ("W2", 1), ("W2", 5), ("W3", 3), ("W3", 4), ("W4", 6)
    ]
    assert rows(wh.bridge_work_concepts, ["work_id", "concept_id"]) == [
        ("W1", "C1"), ("W1", "C2"), ("W2", "C1"), ("W3", "C2")
    ]
    assert rows(wh.bridge_work_citations, ["citing_work_id", "cited_work_id"]) == [
        ("W1", "W1"), ("W1", "W2"), ("W3", "W1"), ("W4", "W3")
    ]


def test_batch_citation_rule(spark):
    records, pages = frames(spark, *golden())
    wh, _ = plan_load(spark, records, pages, citations="batch")
    assert rows(wh.bridge_work_citations, ["citing_work_id", "cited_work_id"]) == [("W1", "W1"), ("W1", "W2")]


def test_rejects(loaded):
    _, staging, records, pages = loaded
    got = rows(staging.rejected, ["batch_id", "pos", "reason"])
    assert got == [(0, 2, "missing_id"), (0, 3, "missing_title"), (2, 1, "null_authorship")]
    direct = normalize.quarantine_records(slice_feed(records, pages).records)
    assert rows(direct, ["batch_id", "pos", "reason"]) == got
