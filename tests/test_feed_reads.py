"""How often jobs read the feed, and how much of it they move; every row is made up for the tests."""

from feeds import P, authorship, inst, pages_for, record

from pyspark.sql import functions as F

from pubmart import jobs, schemas
from pubmart.functions import clean_id, clean_ids
from pubmart.operators import history, normalize
from pubmart.plans.load import Staging, classify, load_warehouse, slice_feed
from pubmart.session import Workspace

RECORDS = [
    record(0, 0, P + "W1", "one", authorships=[authorship("A1", inst("I1")), None], refs=[P + "W2", None]),
    record(0, 1, P + "W2", "two", authorships=[authorship("A1", inst("I2"), inst("I3"))], refs=[P + "W1"]),
    record(0, 1, P + "W2", "two", authorships=[authorship("A1", inst("I2"), inst("I3"))], refs=[P + "W1"]),
    record(1, 0, P + "W2", "two", authorships=[{"author": None, "institutions": None}]),
]


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def stored_feed(spark, folder):
    spark.createDataFrame(RECORDS, schemas.RAW_RECORD).write.parquet(f"{folder}/work_records.parquet")
    spark.createDataFrame(pages_for(RECORDS), schemas.FEED_PAGES).write.parquet(f"{folder}/feed_pages.parquet")
    return str(folder)


def test_ids_are_taken_in_one_read(spark, tmp_path):
    records, _ = jobs.read_feed(spark, stored_feed(spark, tmp_path))
    ids = normalize.normalize_ids(records)
    assert plan(ids).count("Relation") == 1
    found = sorted(f"{r.kind} {r.clean_id}" for r in ids.collect())
    assert found == ["author A1", "institution I1", "institution I2", "institution I3", "reference W1", "reference W2", "work W1", "work W2"]


def test_only_needed_fields_are_staged(spark, tmp_path):
    staging = jobs.staged_fields(Workspace(spark), stored_feed(spark, tmp_path), ["referenced_works"])
    assert set(staging.classified.columns) == {"batch_id", "pos", "reject_reason", "work_id", "referenced_works", "is_last_copy"}
    assert [(r.work_id, r.cited_work_id) for r in staging.references.collect()] == [("W2", "W1")]


def test_first_mentions_are_found_once(spark, tmp_path):
    records, _ = jobs.read_feed(spark, stored_feed(spark, tmp_path))
    work, plans = Workspace(spark), {}

    def put(name, df):
        plans[name] = plan(df)
        return work.put(name, df)

    stored = spark.createDataFrame([], schemas.WAREHOUSE["dim_authors"])
    merged = history.merge_author_history(stored, Staging(classify(records.distinct())).mentions, put=put)
    assert merged.new_versions.count() == 1
    assert "authorships" in plans["first_mentions"] and "authorships" not in plans["author_sequence"]


def test_a_load_cleans_records_before_any_move(spark, tmp_path, monkeypatch):
    plans, put = {}, Workspace.put

    def noted(self, name, df):
        plans.setdefault(name, (plan(df), set(df.columns)))
        return put(self, name, df)

    monkeypatch.setattr(Workspace, "put", noted)
    records, pages = jobs.read_feed(spark, stored_feed(spark, tmp_path))
    snap = load_warehouse(spark, records, pages, f"{tmp_path}/store")
    first = next(iter(plans.values()))[0]
    assert "authorships" in first and "Repartition" not in first and "Aggregate" not in first
    assert not {"batch_id", "institution_id"} & plans["author_sequence"][1]
    assert [tuple(r) for r in snap.extra["rejected_records"].collect()] == [(0, 0, P + "W1", "null_authorship")]
    assert {n: df.count() for n, df in snap.warehouse.tables().items()} == {
        "dim_institutions": 1, "dim_concepts": 0, "dim_authors": 1, "fact_works": 1,
        "bridge_work_authors": 1, "bridge_work_concepts": 0, "bridge_work_citations": 0,
    }


def test_target_counts_copies_once(spark):
    records = spark.createDataFrame(RECORDS, schemas.RAW_RECORD)
    pages = spark.createDataFrame(pages_for(RECORDS), schemas.FEED_PAGES)
    cut = slice_feed(records, pages, target=2, copies=True)
    assert sorted((r.batch_id, r.pos) for r in cut.records.collect()) == [(0, 0), (0, 1), (0, 1)]
    assert not cut.trimmed


def test_ids_lose_all_unicode_white_space(spark):
    spaces = [c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"]
    rows = spark.createDataFrame([(f"{s}{P}W{s}1{s}",) for s in spaces] + [("\u3000",), ("\u200bW1",)], "id string")
    want = [f"W{s}1" for s in spaces] + [None, "\u200bW1"]
    assert [r[0] for r in rows.select(clean_id(rows.id)).collect()] == want
    assert [r[0][0] for r in rows.select(clean_ids(F.array("id"))).collect()] == want
