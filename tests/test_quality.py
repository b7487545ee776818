"""Integrity checks on warehouses built to pass or fail each rule."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from pubmart import jobs, schemas
from pubmart.plans import quality
from pubmart.sources.warehouse import Warehouse
from tables import pylist

D = dt.date(2020, 1, 1)


def _wh(spark, **rows):
    tables = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in schemas.WAREHOUSE.items()}
    return Warehouse.from_tables(tables)


def _healthy(spark):
    return _wh(
        spark,
        dim_institutions=[("I1", "North", None, "US", None)],
        dim_concepts=[("C1", "Topic", 0)],
        dim_authors=[(1, "A1", "n", "I1", D, None, True), (2, "A2", "m", None, D, None, True)],
        fact_works=[("W1", "T", 2020, 0, None), ("W2", "U", None, 3, "article")],
        bridge_work_authors=[("W1", 1)],
        bridge_work_concepts=[("W1", "C1")],
        bridge_work_citations=[("W2", "W1")],
    )


def _status(df):
    return {r.check_name: (r.observed, r.status) for r in df.collect()}


def test_healthy_warehouse_passes_with_target_warning(spark):
    got = _status(quality.verify_warehouse(_healthy(spark), target=5))
    assert got["target"] == (2, "warn")
    assert got["single_current"] == (0, "pass") and got["institution_fk"] == (0, "pass")
    assert got["overall"] == (0, "pass")
    assert all(got[f"non_empty_{t}"][1] == "pass" for t in schemas.TABLE_NAMES)
    assert _status(quality.verify_warehouse(_healthy(spark), target=2))["target"] == (2, "pass")


def test_each_failure_is_seen(spark):
    wh = _healthy(spark)
    broken = wh.tables()
    broken["bridge_work_citations"] = broken["bridge_work_citations"].limit(0)
    broken["dim_authors"] = spark.createDataFrame(
        [(1, "A1", "n", "I1", D, None, True), (2, "A1", "n", "I7", D, None, True), (3, "A3", None, None, D, None, True)],
        schemas.DIM_AUTHORS,
    )
    got = _status(quality.verify_warehouse(Warehouse.from_tables(broken), target=1))
    assert got["non_empty_bridge_work_citations"] == (0, "fail")
    assert got["single_current"] == (1, "fail")
    assert got["institution_fk"] == (1, "fail")
    assert got["overall"] == (3, "fail")
    single = quality.check_single_current(broken["dim_authors"]).collect()
    assert [(r.author_id, r.current_count) for r in single] == [("A1", 2)]


def test_constraint_audit(spark):
    wh = _wh(
        spark,
        dim_institutions=[("I1", None, None, "USA", None), ("I1", None, "x" * 256, None, None)],
        dim_authors=[(1, None, None, "I9", None, None, None)],
        fact_works=[("W1", None, None, None, None), (None, "T", None, 0, None)],
        bridge_work_authors=[("W1", 1), ("W1", 1), ("W9", 7)],
        bridge_work_citations=[("W1", "W404")],
    )
    got = {(r.table_name, r.rule, r.column_name): r.violations for r in quality.check_constraints(wh).collect()}
    assert got[("dim_institutions", "primary_key", "institution_id")] == 1
    assert got[("fact_works", "primary_key", "work_id")] == 1
    assert got[("bridge_work_authors", "primary_key", "work_id,author_key")] == 1
    assert got[("dim_institutions", "max_length", "country_code")] == 1
    assert got[("dim_institutions", "max_length", "ror")] == 1
    assert got[("dim_authors", "not_null", "author_id")] == 1
    assert got[("dim_authors", "not_null", "start_date")] == 1
    assert got[("fact_works", "not_null", "title")] == 1
    assert got[("fact_works", "not_null", "cited_by_count")] == 1
    assert got[("dim_authors", "foreign_key", "institution_id")] == 1
    assert got[("bridge_work_authors", "foreign_key", "work_id")] == 1
    assert got[("bridge_work_authors", "foreign_key", "author_key")] == 1
    assert got[("bridge_work_citations", "foreign_key", "cited_work_id")] == 1
    assert got[("bridge_work_citations", "foreign_key", "citing_work_id")] == 0
    assert len(got) == 7 + 5 + len(quality.MAX_LENGTHS) + len(quality.FOREIGN_KEYS)


def test_non_empty_counts_repeats(spark):
    wh = _healthy(spark)
    t = wh.tables()
    t["fact_works"] = t["fact_works"].unionByName(t["fact_works"].filter(F.col("work_id") == "W1"))
    got = {r.table_name: r.row_count for r in quality.check_non_empty(Warehouse.from_tables(t)).collect()}
    assert got["fact_works"] == 3


def test_checks_of_stored_tables(spark, data_root):
    folder = f"{data_root}/odd"
    authors, known = pylist(f"{folder}/wh_authors.parquet"), pylist(f"{folder}/wh_institutions.parquet")
    current = Counter(a["author_id"] for a in authors if a["is_current"])
    several = {a: n for a, n in current.items() if n > 1}
    assert {r.author_id: r.current_count for r in jobs.check_single_current(spark, folder).collect()} == several
    missing = sum(a["institution_id"] not in {None, *(i["institution_id"] for i in known)} for a in authors)
    assert jobs.check_institution_fk(spark, folder).first()[0] == missing
    got = _status(jobs.verify_warehouse(spark, folder))
    assert got["single_current"][0] == len(several) and got["institution_fk"][0] == missing
    assert got["overall"][0] == (len(several) > 0) + (missing > 0) + sum(n == 0 for k, (n, _) in got.items() if "non_empty" in k)
