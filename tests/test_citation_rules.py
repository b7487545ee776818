"""Citations under both rules, the completed citation network, author identities and new stores."""

from collections import Counter

import pytest

from pubmart import jobs
from pubmart.operators.identities import merge_author_ids
from pubmart.session import Workspace


def edges(df):
    return {(r.citing_work_id, r.cited_work_id) for r in df.collect()}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_completed_citations(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    staging = jobs.staged_cut_feed(spark, folder)
    refs = {(r.batch_id, r.work_id, r.cited_work_id) for r in staging.references.where("is_last_copy").collect()}
    stored = {r.work_id for r in jobs.read_snapshot(spark, folder).fact_works.collect()}
    pages = {}
    for r in staging.deliveries.collect():
        pages.setdefault(r.work_id, set()).add(r.batch_id)
    kept = edges(jobs.link_citations_loaded(spark, folder))
    missed = jobs.complete_citations(spark, folder)
    want = {(a, b) for _, a, b in refs if b in stored or b in pages} - kept
    assert edges(missed) == want != set() and missed.count() == len(want)

    loaded = Counter(p for p, _, b in refs if b in stored or min(pages.get(b, {p + 1})) <= p)
    same_page = Counter(p for p, _, b in refs if p in pages.get(b, ()))
    kept_pages = [r.batch_id for r in jobs.cut_feed(spark, folder).collect()]
    got = [tuple(r) for r in jobs.citation_rules_diff(spark, folder).collect()]
    assert sorted(got) == sorted((p, loaded[p], same_page[p], loaded[p] - same_page[p]) for p in kept_pages)


def test_author_ids_of_one_person(spark):
    # Made-up names: one in two Unicode forms, one with odd blanks and capitals.
    rows = [
        ("a9", "I1", "Zoé  Ek"), ("a5", "I1", " zoé ek "), ("a5", "I2", "Z. Ek"), ("a7", "I2", "z. EK"),
        ("a1", "I3", "Zoé Ek"), ("b1", None, "Bo"), ("b2", None, "Bo"), ("c1", "I1", " "), ("c2", "I1", ""), ("c3", "I1", None),
    ]
    authors = spark.createDataFrame(rows, "author_id string, institution_id string, display_name string")
    got = {r[0]: tuple(r)[1:] for r in merge_author_ids(Workspace(spark), authors).collect()}
    alone = {a: (a, 1) for a in ("a1", "b1", "b2", "c1", "c2", "c3")}
    assert got == {a: ("a5", 3) for a in ("a5", "a7", "a9")} | alone


def test_new_and_existing_store(spark, data_root):
    folder = f"{data_root}/odd"
    rows = jobs.create_warehouse(spark, folder).collect()
    sizes = {name: df.count() for name, df in jobs.read_snapshot(spark, folder).tables().items()}
    assert len(rows) == 14
    assert {r.table_name: r.row_count for r in rows if r.store == "existing"} == sizes
    assert {r.row_count for r in rows if r.store == "new"} == {0}
