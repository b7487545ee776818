"""Feed, merge, load and check jobs against their reference SQL, run by DuckDB."""

import math

import duckdb
import pytest

from tables import multiset
from pubmart import jobs
from pubmart.operators import bridges, cascade, extract, merge, normalize
from pubmart.plans import load, quality
from pubmart.sources import feed
from pubmart.sources.warehouse import SNAPSHOT_FILES

CASES = {
    "take_target": (jobs.take_target, feed.TAKE_TARGET_SQL),
    "normalize_ids": (jobs.normalize_ids, normalize.NORMALIZE_IDS_SQL),
    "resolve_dates": (jobs.resolve_dates, normalize.RESOLVE_DATES_SQL),
    "valid_works": (jobs.valid_works, normalize.VALID_WORKS_SQL),
    "quarantine_records": (jobs.quarantine_records, normalize.QUARANTINE_RECORDS_SQL),
    "project_works": (jobs.project_works, normalize.PROJECT_WORKS_SQL),
    "dedupe_entities": (jobs.dedupe_entities, extract.DEDUPE_ENTITIES_SQL),
    "extract_institutions": (jobs.extract_institutions, extract.EXTRACT_INSTITUTIONS_SQL),
    "extract_authors": (jobs.extract_authors, extract.EXTRACT_AUTHORS_SQL),
    "extract_concepts": (jobs.extract_concepts, extract.EXTRACT_CONCEPTS_SQL),
    "extract_references": (jobs.extract_references, extract.EXTRACT_REFERENCES_SQL),
    "last_delivery": (jobs.last_delivery, extract.LAST_DELIVERY_SQL),
    "merge_institutions": (jobs.merge_institutions, merge.MERGE_INSTITUTIONS_SQL),
    "merge_concepts": (jobs.merge_concepts, merge.MERGE_CONCEPTS_SQL),
    "current_authors": (jobs.current_authors, merge.CURRENT_AUTHORS_SQL),
    "merge_works": (jobs.merge_works, merge.MERGE_WORKS_SQL),
    "link_concepts": (jobs.link_concepts, bridges.LINK_CONCEPTS_SQL),
    "link_citations_batch": (jobs.link_citations_batch, bridges.LINK_CITATIONS_BATCH_SQL),
    "link_citations_loaded": (jobs.link_citations_loaded, bridges.LINK_CITATIONS_LOADED_SQL),
    "cascade_delete": (jobs.cascade_delete, cascade.CASCADE_DELETE_SQL),
    "load_dim_institutions": (jobs.load_dim_institutions, load.LOAD_DIM_INSTITUTIONS_SQL),
    "load_dim_concepts": (jobs.load_dim_concepts, load.LOAD_DIM_CONCEPTS_SQL),
    "load_work_concepts": (jobs.load_work_concepts, load.LOAD_WORK_CONCEPTS_SQL),
    "load_citations": (jobs.load_citations, load.LOAD_CITATIONS_SQL),
    "load_warehouse": (jobs.load_warehouse, load.LOAD_WAREHOUSE_SQL),
    "load_report": (jobs.load_report, load.LOAD_REPORT_SQL),
    "check_non_empty": (jobs.check_non_empty, quality.CHECK_NON_EMPTY_SQL),
    "check_target": (jobs.check_target, quality.CHECK_TARGET_SQL),
}


def _duck(folder, sql):
    con = duckdb.connect()
    for table in ["work_records", "feed_pages", *SNAPSHOT_FILES.values()]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()], cols


def _norm(v):
    if isinstance(v, float) and not math.isnan(v):
        return round(v, 9)
    return v


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, sf, name):
    folder = f"{data_root}/{sf}"
    job, sql = CASES[name]
    df = job(spark, folder)
    got = [{k: _norm(v) for k, v in r.asDict().items()} for r in df.collect()]
    want, cols = _duck(folder, sql)
    assert df.columns == cols
    want = [{k: _norm(v) for k, v in r.items()} for r in want]
    assert len(got) == len(want)
    assert multiset(got, cols) == multiset(want, cols)
