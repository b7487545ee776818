"""Snapshot versions, commit markers and loads split at page boundaries."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tables import multiset
from feeds import frames, golden
from pubmart.plans import load as loading
from pubmart.sources.warehouse import Warehouse, committed_versions, create_warehouse, read_latest, write_snapshot


def _store():
    return tempfile.mkdtemp(prefix="pubmart-store-")


def test_create_then_commit_versions(spark):
    root = _store()
    first = create_warehouse(spark, root)
    assert first.mark is None and first.warehouse.fact_works.count() == 0
    assert create_warehouse(spark, root).version == first.version
    records, pages = frames(spark, *golden())
    snap = loading.load_warehouse(spark, records, pages, root)
    assert snap.mark == 2 and snap.resumable
    assert committed_versions(spark, root) == [1, 2]
    assert snap.extra["rejected_records"].count() == 3


def test_failed_write_leaves_previous_version(spark):
    root = _store()
    records, pages = frames(spark, *golden())
    good = loading.load_warehouse(spark, records, pages, root)
    broken = good.warehouse.tables()
    broken["bridge_work_citations"] = broken["bridge_work_citations"].withColumn(
        "cited_work_id", F.when(F.col("cited_work_id") == "W1", F.raise_error("disk full")).otherwise(F.col("cited_work_id"))
    )
    with pytest.raises(Exception):
        write_snapshot(spark, root, Warehouse.from_tables(broken), mark=99)
    latest = read_latest(spark, root)
    assert latest.version == good.version and latest.mark == 2
    assert latest.warehouse.bridge_work_citations.count() == 4
    again = write_snapshot(spark, root, latest.warehouse, mark=2)
    assert again.version == good.version + 2


def test_reference_only_version(spark):
    root = _store()
    records, pages = frames(spark, *golden())
    good = loading.load_warehouse(spark, records, pages, root)
    extra = {"note": spark.createDataFrame([(1,)], "x int")}
    light = write_snapshot(spark, root, None, mark=good.mark, extra=extra, previous=good)
    assert light.paths["fact_works"] == good.paths["fact_works"]
    assert light.warehouse.fact_works.count() == 5 and light.extra["note"].count() == 1


@pytest.mark.parametrize("splits", [[0], [1], [0, 1]])
def test_split_loads_equal_one_load(spark, splits):
    records, pages = frames(spark, *golden())
    whole = loading.plan_load(spark, records, pages)[0]
    root = _store()
    sl = loading.slice_feed(records, pages, target=None).records
    bounds = [-1, *splits, 2]
    for lo, hi in zip(bounds, bounds[1:]):
        part = sl.filter((F.col("batch_id") > lo) & (F.col("batch_id") <= hi))
        loading.apply_pages(spark, root, part)
    got = read_latest(spark, root)
    assert got.mark == 2
    for name, df in whole.tables().items():
        assert multiset(got.warehouse.tables()[name].collect(), df.columns) == multiset(df.collect(), df.columns), name


def test_resume_skips_committed_pages_and_detects_gaps(spark):
    records, pages = frames(spark, *golden())
    root = _store()
    sl = loading.slice_feed(records, pages, target=None).records
    loading.apply_pages(spark, root, sl.filter("batch_id <= 0"))
    resumed = loading.resume_load(spark, records, pages, root)
    assert resumed.mark == 2
    whole = loading.plan_load(spark, records, pages)[0]
    assert multiset(resumed.warehouse.dim_authors.collect()) == multiset(whole.dim_authors.collect())
    assert loading.resume_load(spark, records, pages, root, target=3).version == resumed.version
    with pytest.raises(loading.FeedGapError):
        loading.check_consecutive(sl.filter("batch_id != 1"), None)


def test_resume_stops_at_target(spark):
    records, pages = frames(spark, *golden())
    root = _store()
    create_warehouse(spark, root)
    snap = loading.resume_load(spark, records, pages, root, target=3)
    assert snap.mark == 1 and snap.warehouse.fact_works.count() == 3


def test_empty_feed_changes_nothing(spark, data_root):
    from pubmart.sources.warehouse import Snapshot, read_snapshot_files

    folder = f"{data_root}/odd"
    stored = read_snapshot_files(spark, folder)
    records, pages = frames(spark, *golden())
    root = _store()
    base = Snapshot(root, 0, None, True, stored)
    snap = loading.apply_pages(spark, root, records.limit(0), base=base)
    for name, df in stored.tables().items():
        assert multiset(snap.warehouse.tables()[name].collect(), df.columns) == multiset(df.collect(), df.columns)


def test_later_loads_append_to_set_tables(spark):
    records, pages = frames(spark, *golden())
    root = _store()
    sl = loading.slice_feed(records, pages, target=None).records
    first = loading.apply_pages(spark, root, sl.filter("batch_id <= 0"))
    second = loading.apply_pages(spark, root, sl.filter("batch_id = 1"))
    for name in ["bridge_work_authors", "bridge_work_concepts", "bridge_work_citations", "dim_institutions", "dim_concepts"]:
        assert second.paths[name][:-1] == first.paths[name], name
    for name in ["fact_works", "dim_authors"]:
        new = [p for p in second.paths[name] if p not in first.paths[name]]
        assert new and all(p.startswith(second.paths["bridge_work_authors"][-1].split("/")[0]) for p in new), name
        kept = [p for p in first.paths[name] if p in second.paths[name]]
        assert not {p.rsplit("=", 1)[-1] for p in kept} & {p.rsplit("=", 1)[-1] for p in new}, name
    third = loading.apply_pages(spark, root, sl.filter("batch_id = 2"))
    whole = loading.plan_load(spark, records, pages)[0]
    for name, df in whole.tables().items():
        got = third.warehouse.tables()[name]
        assert multiset(got.collect(), df.columns) == multiset(df.collect(), df.columns), name
