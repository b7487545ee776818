"""Edge cases of extraction, rejection, the cut and the target."""

from tables import multiset
from feeds import authorship, concept, frames, inst, pages_for, record
from pubmart.plans.load import plan_load, slice_feed
from pubmart.sources import feed

P = "https://ids.example/"


def test_first_institution_without_id_and_null_children(spark):
    recs = [
        record(0, 0, "W1", "T", authorships=[authorship("A1", inst(None, "NoId"), inst("I2", "Two", "USA"))]),
        record(0, 1, "W2", "T", concepts=[concept("C1"), None]),
        record(0, 2, "W3", "T", authorships=[authorship("A2", None, inst("I2"))]),
        record(0, 3, "W4", "T", refs=[None, P + "W1", " ", P + "W1", "W4"]),
        record(0, 4, "W5", "T", authorships=[authorship("A3", inst("I3", "Three", "USA"))]),
    ]
    records, pages = frames(spark, recs, pages_for(recs))
    wh, staging = plan_load(spark, records, pages)
    assert multiset(staging.rejected.collect(), ["pos", "reason"]) == [(1, "null_concept"), (2, "null_institution")]
    assert multiset(wh.dim_authors.collect(), ["author_id", "institution_id"]) == [("A1", None), ("A3", "I3")]
    assert multiset(wh.dim_institutions.collect(), ["institution_id", "country_code"]) == [("I3", "US")]
    assert multiset(staging.references.collect(), ["work_id", "cited_work_id", "ref_index"]) == [
        ("W4", "W1", 0),
        ("W4", "W4", 1),
    ]


def test_same_institution_new_name_changes_nothing(spark):
    recs = [
        record(0, 0, "W1", "T", date="2020-01-01", authorships=[authorship("A1", inst("I1"), name="Ann")]),
        record(1, 0, "W2", "T", date="2021-01-01", authorships=[authorship("A1", inst("I1"), name="A. N.")]),
    ]
    records, pages = frames(spark, recs, pages_for(recs))
    wh, _ = plan_load(spark, records, pages)
    assert multiset(wh.dim_authors.collect(), ["author_key", "display_name", "is_current"]) == [(1, "Ann", True)]
    assert multiset(wh.bridge_work_authors.collect(), ["work_id", "author_key"]) == [("W1", 1), ("W2", 1)]


def test_empty_page_ends_the_feed(spark):
    recs = [record(b, p, f"W{b}{p}", "T") for b in (0, 1, 3) for p in range(2)]
    pages = pages_for(recs, last=9, empty=(2,))
    records, page_df = frames(spark, recs, pages)
    got = slice_feed(records, page_df, target=None).records
    assert sorted({r.batch_id for r in got.collect()}) == [0, 1]


def test_missing_cursor_ends_the_feed_and_stale_pages_are_ignored(spark):
    recs = [record(b, 0, f"W{b}", "T") for b in range(4)]
    records, pages = frames(spark, recs, pages_for(recs, last=1))
    kept = feed.cut_pages(pages, feed.feed_bounds(pages, records))
    assert [r.batch_id for r in kept.orderBy("batch_id").collect()] == [0, 1]


def test_target_trims_the_last_page(spark):
    recs = [record(b, p, f"W{b}-{p}", "T") for b in range(3) for p in range(200)]
    records, pages = frames(spark, recs, pages_for(recs))
    sl = slice_feed(records, pages, target=450)
    per_page = {r["batch_id"]: r["count"] for r in sl.records.groupBy("batch_id").count().collect()}
    assert per_page == {0: 200, 1: 200, 2: 50}
    assert sl.trimmed
    kept = {(r.batch_id, r.pos) for r in sl.records.collect()}
    assert (2, 49) in kept and (2, 50) not in kept
    assert not slice_feed(records, pages, target=400).trimmed


def test_duplicate_rows_count_once(spark):
    recs = [record(0, 0, "W1", "T"), record(0, 0, "W1", "T"), record(0, 1, "W2", "T")]
    records, pages = frames(spark, recs, pages_for(recs))
    assert slice_feed(records, pages, target=2).records.count() == 2
    wh, staging = plan_load(spark, records, pages)
    assert staging.accepted.count() == 2
