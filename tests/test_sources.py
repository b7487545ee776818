"""Landed page documents, the JDBC round trip and cascade deletes."""

import json
import tempfile
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tables import multiset
from feeds import frames, golden
from pubmart import schemas
from pubmart.operators.cascade import (
    blocked_institution_deletes,
    cascade_delete,
    delete_author_versions,
    delete_concepts,
    delete_dimension_rows,
)
from pubmart.plans.load import plan_load
from pubmart.sources.warehouse import table_counts


def test_cascade_delete(spark):
    records, pages = frames(spark, *golden())
    wh, _ = plan_load(spark, records, pages)
    doomed = spark.createDataFrame([("W1",)], "work_id string")
    after = cascade_delete(wh, doomed)
    counts = {r.table_name: r.row_count for r in table_counts(after).collect()}
    assert counts["fact_works"] == 4
    assert counts["bridge_work_authors"] == 5
    assert counts["bridge_work_concepts"] == 2
    assert multiset(after.bridge_work_citations.collect(), ["citing_work_id", "cited_work_id"]) == [("W4", "W3")]
    assert counts["dim_authors"] == 6 and counts["dim_institutions"] == 2
    blocked = blocked_institution_deletes(wh, spark.createDataFrame([("I1",), ("I404",)], "institution_id string"))
    assert [r.institution_id for r in blocked.collect()] == ["I1"]


def test_dimension_deletes_spare_institutions_in_use(spark):
    wh, _ = plan_load(spark, *frames(spark, *golden()))
    wh.dim_institutions = wh.dim_institutions.unionByName(
        spark.createDataFrame([("I7", None, None, None, None)], schemas.DIM_INSTITUTIONS)
    )
    versions = {r.author_key: r.institution_id for r in wh.dim_authors.collect()}
    doomed = [key for key, institution in versions.items() if institution == "I2"]
    keys = spark.createDataFrame([(k,) for k in doomed + doomed], "author_key long")
    concepts = spark.createDataFrame([("C1",), ("C404",)], "concept_id string")
    institutions = spark.createDataFrame([("I1",), ("I2",), ("I7",), (None,)], "institution_id string")
    after, report = delete_dimension_rows(wh, keys, concepts, institutions)
    links = Counter(r.author_key for r in wh.bridge_work_authors.collect())
    topics = wh.bridge_work_concepts.where("concept_id = 'C1'").count()
    in_use = sum(i == "I1" for i in versions.values())
    want = [("author", str(k), True, links[k]) for k in doomed] + [("concept", "C1", True, topics), ("concept", "C404", True, 0)]
    want += [("institution", "I1", False, in_use), ("institution", "I2", True, 0), ("institution", "I7", True, 0)]
    assert sorted(tuple(r) for r in report.collect()) == sorted(want) and doomed and in_use and topics
    assert [r.institution_id for r in after.dim_institutions.collect()] == ["I1"]
    assert after.fact_works.count() == wh.fact_works.count()
    assert {r.author_key for r in after.bridge_work_authors.collect()} == links.keys() - set(doomed)


def test_deleting_author_versions_and_concepts_takes_their_links(spark):
    wh, _ = plan_load(spark, *frames(spark, *golden()))
    key = wh.bridge_work_authors.agg(F.min("author_key")).first()[0]
    after = delete_author_versions(wh, spark.createDataFrame([(key,), (key,), (None,)], "author_key long"))
    for table in ("dim_authors", "bridge_work_authors"):
        kept = getattr(wh, table).where(F.col("author_key") != key).collect()
        assert sorted(getattr(after, table).collect(), key=str) == sorted(kept, key=str)
    concept = wh.bridge_work_concepts.agg(F.min("concept_id")).first()[0]
    after = delete_concepts(wh, spark.createDataFrame([(concept,)], "concept_id string"))
    for table in ("dim_concepts", "bridge_work_concepts"):
        kept = getattr(wh, table).where(F.col("concept_id") != concept).collect()
        assert sorted(getattr(after, table).collect(), key=str) == sorted(kept, key=str)
