"""Ready-made jobs: each takes a session and the folder holding the tables.

The folder holds the feed (``work_records.parquet``, ``feed_pages.parquet``)
and a warehouse snapshot stored as plain files (``wh_works.parquet``,
``wh_authors.parquet``, ...). Every job reads those tables, runs one
operator, query or load of the library, and returns a DataFrame. Jobs that
write (loads, deletes, exports) put their output in a new folder under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubmart import schemas
from pubmart.operators import bridges, extract, history, identities, merge, normalize, repair
from pubmart.operators.cascade import cascade_delete as _cascade_delete
from pubmart.operators.cascade import delete_dimension_rows as _delete_dimension_rows
from pubmart.plans import analytics, changes, networks, profiles, quality
from pubmart.plans import load as loading
from pubmart.session import Workspace, new_run_dir
from pubmart.sources import feed
from pubmart.sources.warehouse import (
    Snapshot,
    Warehouse,
    read_latest,
    read_snapshot_files,
    table_counts,
    write_snapshot,
)
from pubmart.sources.warehouse import create_warehouse as _create_warehouse


# ------------------------------------------------------------------ inputs


def read_feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The raw work records and the page metadata of ``data_dir``."""
    return (
        feed.read_work_records(spark, f"{data_dir}/work_records.parquet"),
        feed.read_feed_pages(spark, f"{data_dir}/feed_pages.parquet"),
    )


def read_snapshot(spark: SparkSession, data_dir: str) -> Warehouse:
    """The stored warehouse snapshot of ``data_dir``."""
    return read_snapshot_files(spark, data_dir)


def cut_feed_records(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = schemas.SOURCE_COLUMNS
) -> DataFrame:
    """Distinct records of the pages kept by the cut (no target), with the given source fields."""
    records, pages = read_feed(spark, data_dir)
    return feed.cut_records(records, pages, feed.feed_bounds(pages, records), columns)


def staged_cut_feed(spark: SparkSession, data_dir: str) -> loading.Staging:
    """Staging rows of the whole cut feed."""
    return loading.Staging(loading.classify(cut_feed_records(spark, data_dir)))


def staged_fields(work: Workspace, data_dir: str, fields: Sequence[str]) -> loading.Staging:
    """Staging rows of the whole cut feed with only the given fields of cleaned records, written once to ``work``.

    The records are cleaned first, so that the other fields need not move
    when repeated records are removed.
    """
    records, pages = read_feed(work.spark, data_dir)
    cleaned = loading.clean_records(records)
    cut = feed.cut_records(cleaned, pages, feed.feed_bounds(pages, records), ["reject_reason", "work_id", *fields])
    return loading.Staging(work.put("classified_records", loading.mark_last_copies(cut)))


# ------------------------------------------------------------------ feed


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered raw records of every landed page with the page's landing time."""
    records, pages = read_feed(spark, data_dir)
    return feed.scan_pages(records, pages)


def select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records pruned to the fields the load reads."""
    records, _ = read_feed(spark, data_dir)
    return feed.select_fields(records)


def cut_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages kept by the cut at the end of the feed."""
    records, pages = read_feed(spark, data_dir)
    return feed.cut_pages(pages, feed.feed_bounds(pages, records))


def take_target(spark: SparkSession, data_dir: str, target: int = feed.DEFAULT_TARGET) -> DataFrame:
    """The first ``target`` records of the cut feed."""
    return feed.take_target(cut_feed_records(spark, data_dir, ["id"]), target).select("batch_id", "pos", "id")


def normalize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw entity id of the cut feed with its clean form."""
    return normalize.normalize_ids(cut_feed_records(spark, data_dir, ["id", "authorships", "concepts", "referenced_works"]))


def resolve_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved publication date of every cut-feed record."""
    return normalize.resolve_dates(cut_feed_records(spark, data_dir, ["publication_date", "publication_year"]))


def valid_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut-feed records with a usable id and title."""
    return normalize.valid_works(cut_feed_records(spark, data_dir, ["id", "title", "display_name"]))


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut-feed records the load skips, with the first reason."""
    return normalize.quarantine_records(cut_feed_records(spark, data_dir, ["id", "title", "display_name", "authorships", "concepts"]))


def project_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact row per accepted cut-feed record."""
    return staged_cut_feed(spark, data_dir).deliveries


def dedupe_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institutions, authors and concepts once per accepted record."""
    return extract.dedupe_entities(staged_cut_feed(spark, data_dir).accepted)


def extract_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary institutions of accepted records."""
    return staged_cut_feed(spark, data_dir).institutions


def extract_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author mentions of accepted records."""
    return staged_cut_feed(spark, data_dir).mentions.drop("work_id", "is_last_copy")


def extract_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concepts of accepted records."""
    return staged_cut_feed(spark, data_dir).concepts.drop("work_id", "is_last_copy")


def extract_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cited ids of accepted records."""
    return staged_cut_feed(spark, data_dir).references.drop("is_last_copy")


def last_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last accepted copy of each work in each page."""
    return extract.last_delivery(staged_cut_feed(spark, data_dir).accepted).select(
        "batch_id", "work_id", "pos", "copies"
    )


# ------------------------------------------------------------------ merges into the snapshot


def merge_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot institutions plus new ones from the cut feed."""
    return merge.merge_institutions(read_snapshot(spark, data_dir).dim_institutions, staged_cut_feed(spark, data_dir).institutions)


def merge_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot concepts plus new ones from the cut feed."""
    return merge.merge_concepts(read_snapshot(spark, data_dir).dim_concepts, staged_cut_feed(spark, data_dir).concepts)


def current_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current snapshot versions of the authors the cut feed mentions."""
    return merge.current_authors(read_snapshot(spark, data_dir).dim_authors, staged_cut_feed(spark, data_dir).mentions)


def merge_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot fact table with the cut feed's deliveries upserted."""
    return merge.merge_works(read_snapshot(spark, data_dir).fact_works, staged_cut_feed(spark, data_dir).deliveries)


def _author_merge(spark: SparkSession, data_dir: str) -> tuple[history.AuthorMerge, loading.Staging, Warehouse]:
    """Author history merge of the cut feed into the snapshot, steps written to a workspace."""
    wh = read_snapshot(spark, data_dir)
    workspace = Workspace(spark)
    staging = staged_fields(workspace, data_dir, ["pub_date", "authorships"])
    merged = history.merge_author_history(wh.dim_authors, staging.mentions, put=workspace.put)
    return merged, staging, wh


def scd2_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot affiliation history after merging the cut feed's mentions."""
    return _author_merge(spark, data_dir)[0].dim_authors


def assign_author_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the versions the merge opens, with their opening mentions."""
    return _author_merge(spark, data_dir)[0].new_versions


def link_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot work-author bridge plus links from the cut feed."""
    merged, staging, wh = _author_merge(spark, data_dir)
    return history.link_authors(
        wh.bridge_work_authors, staging.mentions.filter(F.col("is_last_copy")), merged.key_after_page
    )


def link_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot work-concept bridge plus pairs from the cut feed."""
    staging = staged_cut_feed(spark, data_dir)
    return bridges.link_concepts(
        read_snapshot(spark, data_dir).bridge_work_concepts, staging.concepts.filter(F.col("is_last_copy"))
    )


def link_citations_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot citations plus edges to works of the same page."""
    staging = staged_fields(Workspace(spark), data_dir, ["referenced_works"])
    return bridges.link_citations_batch(
        read_snapshot(spark, data_dir).bridge_work_citations,
        staging.references.filter(F.col("is_last_copy")),
        staging.accepted,
    )


def link_citations_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot citations plus edges to works already loaded."""
    staging = staged_fields(Workspace(spark), data_dir, ["referenced_works"])
    wh = read_snapshot(spark, data_dir)
    return bridges.link_citations_loaded(
        wh.bridge_work_citations,
        staging.references.filter(F.col("is_last_copy")),
        wh.fact_works,
        staging.accepted,
    )


def load_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole cut feed into the snapshot, commit it, report table sizes."""
    records, pages = read_feed(spark, data_dir)
    root = new_run_dir(spark, "incremental")
    base = Snapshot(root, 0, None, True, read_snapshot(spark, data_dir))
    sl = loading.slice_feed(records, pages, target=None, copies=True)
    snap = loading.apply_pages(spark, root, sl.records, base=base)
    return table_counts(snap.warehouse)


def write_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the merged tables as a new version beside the stored one and read back.

    The stored snapshot is committed first as version 1, the merge as
    version 2; the counts are those of the newest committed version.
    """
    records, pages = read_feed(spark, data_dir)
    root = new_run_dir(spark, "versions")
    base = write_snapshot(spark, root, read_snapshot(spark, data_dir), mark=None)
    sl = loading.slice_feed(records, pages, target=None, copies=True)
    loading.apply_pages(spark, root, sl.records, base=base)
    return table_counts(read_latest(spark, root).warehouse)


def load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that the merge of the whole cut feed inserts into the stored warehouse or changes in it."""
    records, pages = read_feed(spark, data_dir)
    root = new_run_dir(spark, "changes")
    base = write_snapshot(spark, root, read_snapshot(spark, data_dir), mark=None)
    merged = loading.apply_pages(spark, root, loading.slice_feed(records, pages, target=None, copies=True).records, base=base)
    return changes.snapshot_changes(base, merged)


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored warehouse into a new store; rows before and after, and rows changed, per table."""
    wh = read_snapshot(spark, data_dir)
    repaired, changed = repair.repair_warehouse(wh, Workspace(spark).put)
    snap = write_snapshot(spark, new_run_dir(spark, "repaired"), repaired, mark=None, distinct=set(schemas.TABLE_NAMES))
    before = table_counts(wh).withColumnRenamed("row_count", "rows_before")
    after = table_counts(snap.warehouse).withColumnRenamed("row_count", "rows_after")
    return before.join(after, "table_name").join(changed, "table_name", "left").fillna({"rows_changed": 0})


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete retraction works with their bridge rows; report sizes before and after."""
    wh = read_snapshot(spark, data_dir)
    doomed = wh.fact_works.filter(F.col("type") == "retraction").select("work_id")
    reduced = _cascade_delete(wh, doomed)
    root = new_run_dir(spark, "cascade")
    snap = write_snapshot(spark, root, reduced, mark=None)
    before = table_counts(wh).withColumnRenamed("row_count", "rows_before")
    after = table_counts(snap.warehouse).withColumnRenamed("row_count", "rows_after")
    return before.join(after, "table_name")


def delete_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete author versions in the US, the most specific concepts, and institutions in the US and Great Britain."""
    wh = read_snapshot(spark, data_dir)
    in_us = wh.dim_institutions.where("country_code = 'US'").select("institution_id")
    versions = wh.dim_authors.join(in_us, "institution_id", "left_semi").select("author_key")
    concepts = wh.dim_concepts.where("level = 5").select("concept_id")
    institutions = wh.dim_institutions.where("country_code IN ('US', 'GB')").select("institution_id")
    reduced, report = _delete_dimension_rows(wh, versions, concepts, institutions)
    write_snapshot(spark, new_run_dir(spark, "reduced"), reduced, mark=None)
    return report


def citation_rules_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations per page of the cut feed under the two citation rules."""
    records, pages = read_feed(spark, data_dir)
    kept = feed.cut_pages(pages, feed.feed_bounds(pages, records))
    staging = staged_fields(Workspace(spark), data_dir, ["referenced_works"])
    refs = staging.references.filter(F.col("is_last_copy"))
    return bridges.citation_rules_diff(kept, refs, read_snapshot(spark, data_dir).fact_works, staging.accepted)


def complete_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations that the merge of the cut feed drops because the cited work comes later; the completed bridge is stored."""
    wh = read_snapshot(spark, data_dir)
    work = Workspace(spark)
    staging = staged_fields(work, data_dir, ["referenced_works"])
    refs = staging.references.filter(F.col("is_last_copy"))
    feed_and_store = (wh.fact_works, staging.accepted)
    merged = work.put("merged", bridges.link_citations_loaded(wh.bridge_work_citations, refs, *feed_and_store))
    missed = work.put("missed", bridges.missed_edges(refs, *feed_and_store, merged))
    work.put("completed", merged.unionByName(missed))
    return missed


def merge_author_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One person for all stored ids of an author."""
    return identities.merge_author_ids(Workspace(spark), read_snapshot(spark, data_dir).dim_authors)


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the empty tables in a new store and in one that holds the stored warehouse; rows of both."""
    root = new_run_dir(spark, "stores")
    write_snapshot(spark, f"{root}/existing", read_snapshot(spark, data_dir), mark=None)
    counts = [
        table_counts(_create_warehouse(spark, f"{root}/{store}").warehouse).select(F.lit(store).alias("store"), "*")
        for store in ("new", "existing")
    ]
    return counts[0].unionByName(counts[1])


# ------------------------------------------------------------------ loads from empty


def _plan_fresh(spark: SparkSession, data_dir: str, with_authors: bool = True) -> Warehouse:
    records, pages = read_feed(spark, data_dir)
    wh, _ = loading.plan_load(spark, records, pages, store_history=with_authors)
    return wh


def _load_fresh(spark: SparkSession, data_dir: str, target: int = feed.DEFAULT_TARGET):
    records, pages = read_feed(spark, data_dir)
    return loading.load_warehouse(spark, records, pages, new_run_dir(spark, "load"), target=target)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a new warehouse and return its committed fact table."""
    return _load_fresh(spark, data_dir).warehouse.fact_works


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the full load quarantined, with the first reason, as committed."""
    return _load_fresh(spark, data_dir).extra["rejected_records"]


def load_dim_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Affiliation history a full load writes."""
    return _plan_fresh(spark, data_dir).dim_authors


def load_work_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work-author bridge a full load writes."""
    return _plan_fresh(spark, data_dir).bridge_work_authors


def load_work_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work-concept bridge a full load writes."""
    return _plan_fresh(spark, data_dir, with_authors=False).bridge_work_concepts


def load_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citation bridge a full load writes."""
    return _plan_fresh(spark, data_dir, with_authors=False).bridge_work_citations


def load_dim_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institution dimension a full load writes."""
    return _plan_fresh(spark, data_dir, with_authors=False).dim_institutions


def load_dim_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concept dimension a full load writes."""
    return _plan_fresh(spark, data_dir, with_authors=False).dim_concepts


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page progress of the full load."""
    records, pages = read_feed(spark, data_dir)
    return loading.load_report(records, pages)


def demo_load(spark: SparkSession, data_dir: str, target: int = 1000) -> DataFrame:
    """Load the first 1,000 records into a new warehouse; its table sizes.

    The per-page progress of the load and five authors with more than one
    version are committed beside the warehouse as ``load_report`` and
    ``authors_with_history``.
    """
    records, pages = read_feed(spark, data_dir)
    root = new_run_dir(spark, "demo")
    snap = loading.load_warehouse(spark, records, pages, root, target=target)
    extra = {
        **snap.extra,
        "load_report": loading.load_report(records, pages, target=target),
        "authors_with_history": analytics.authors_with_history(snap.warehouse.dim_authors, 5),
    }
    snap = write_snapshot(
        spark, root, None, mark=snap.mark, resumable=snap.resumable, extra=extra, previous=snap, distinct=snap.distinct
    )
    return analytics.table_counts(snap.warehouse)


def jdbc_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a freshly loaded warehouse to a private database and read it back.

    The database is an embedded in-memory one owned by this job: no other
    process or port is involved. On a cluster, pass a real database URL to
    :mod:`pubmart.sources.jdbc` instead.
    """
    import uuid

    from pubmart.sources import jdbc

    wh = _load_fresh(spark, data_dir).warehouse
    name = f"pubmart_{uuid.uuid4().hex}"
    url = f"jdbc:derby:memory:{name};create=true"
    jdbc.create_tables(spark, url)
    jdbc.export_warehouse(wh, url)
    back = jdbc.import_warehouse(spark, url)
    rows = []
    for table, written in wh.tables().items():
        read = back.tables()[table]
        rows.append((table, read.count(), jdbc.same_rows(written, read)))
    jdbc.drop_memory_database(spark, name)
    return spark.createDataFrame(rows, "table_name string, row_count long, same boolean")


def loaded_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals over a freshly loaded warehouse."""
    return analytics.publication_trends(_load_fresh(spark, data_dir).warehouse.fact_works)


def loaded_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four data-quality counts of a freshly loaded warehouse, in one row."""
    wh = _load_fresh(spark, data_dir).warehouse
    parts = [
        analytics.works_missing_title(wh.fact_works),
        analytics.unaffiliated_authors(wh.dim_authors),
        analytics.works_without_authors(wh.fact_works, wh.bridge_work_authors),
        analytics.works_without_concepts(wh.fact_works, wh.bridge_work_concepts),
    ]
    names = [p.columns[0] for p in parts]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).cast("long").alias(c) for c in names])


def verify_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a new warehouse and verify what was written."""
    return quality.verify_warehouse(_load_fresh(spark, data_dir).warehouse)


# ------------------------------------------------------------------ analytics on the snapshot


def table_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the snapshot tables, largest first."""
    return analytics.table_counts(read_snapshot(spark, data_dir))


def publication_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals of the snapshot for the last twenty years."""
    return analytics.publication_trends(read_snapshot(spark, data_dir).fact_works)


def top_cited_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most cited snapshot works."""
    return analytics.top_cited_works(read_snapshot(spark, data_dir).fact_works)


def uncited_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of uncited snapshot works."""
    return analytics.uncited_works(read_snapshot(spark, data_dir).fact_works)


def top_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty most assigned concept groups."""
    wh = read_snapshot(spark, data_dir)
    return analytics.top_concepts(wh.bridge_work_concepts, wh.dim_concepts)


def concept_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assigned concepts and assignments per level."""
    wh = read_snapshot(spark, data_dir)
    return analytics.concept_levels(wh.bridge_work_concepts, wh.dim_concepts)


def top_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten institution groups with the most current authors."""
    wh = read_snapshot(spark, data_dir)
    return analytics.top_institutions(wh.dim_authors, wh.dim_institutions)


def institution_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty countries with the most institutions."""
    return analytics.institution_countries(read_snapshot(spark, data_dir).dim_institutions)


def author_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten authors with the most versions."""
    return analytics.author_changes(read_snapshot(spark, data_dir).dim_authors)


def most_coauthored_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten works with the most author links."""
    wh = read_snapshot(spark, data_dir)
    return analytics.most_coauthored_works(wh.fact_works, wh.bridge_work_authors)


def avg_authors_per_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean author links per linked work."""
    return analytics.avg_authors_per_work(read_snapshot(spark, data_dir).bridge_work_authors)


def top_inbound_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten works cited most inside the citation bridge."""
    wh = read_snapshot(spark, data_dir)
    return analytics.top_inbound_citations(wh.fact_works, wh.bridge_work_citations)


def works_missing_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of works with a null or empty title."""
    return analytics.works_missing_title(read_snapshot(spark, data_dir).fact_works)


def unaffiliated_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of current versions with no institution."""
    return analytics.unaffiliated_authors(read_snapshot(spark, data_dir).dim_authors)


def works_without_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of works with no author link."""
    wh = read_snapshot(spark, data_dir)
    return analytics.works_without_authors(wh.fact_works, wh.bridge_work_authors)


def works_without_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of works with no concept link."""
    wh = read_snapshot(spark, data_dir)
    return analytics.works_without_concepts(wh.fact_works, wh.bridge_work_concepts)


def authors_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten smallest author ids with several versions."""
    return analytics.authors_with_history(read_snapshot(spark, data_dir).dim_authors)


def works_at_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works of each author while at each institution, by version link."""
    wh = read_snapshot(spark, data_dir)
    return analytics.works_at_institution(wh.dim_authors, wh.bridge_work_authors, wh.fact_works)


def works_per_author_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct linked works of every author version."""
    wh = read_snapshot(spark, data_dir)
    return analytics.works_per_author_version(wh.dim_authors, wh.bridge_work_authors)


def work_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested document per stored work."""
    return profiles.work_documents(read_snapshot(spark, data_dir))


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works, citations and h-index of every stored author."""
    wh = read_snapshot(spark, data_dir)
    return profiles.author_profiles(wh.dim_authors, wh.bridge_work_authors, wh.fact_works)


def author_history_by_date(spark: SparkSession, data_dir: str, date: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Every stored author's affiliation on a date."""
    return profiles.author_history_by_date(read_snapshot(spark, data_dir).dim_authors, date)


def institution_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works and relative citation impact of every stored institution."""
    return profiles.institution_impact(read_snapshot(spark, data_dir))


def citation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every stored work."""
    wh = read_snapshot(spark, data_dir)
    return networks.citation_rank(wh.fact_works, wh.bridge_work_citations, Workspace(spark).put)


def collaboration_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of stored authors who share works."""
    wh = read_snapshot(spark, data_dir)
    return networks.collaboration_network(wh.dim_authors, wh.bridge_work_authors, wh.fact_works, Workspace(spark).put)


def related_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten works most often cited together with each stored work."""
    wh = read_snapshot(spark, data_dir)
    return networks.related_works(wh.fact_works, wh.bridge_work_citations, Workspace(spark).put)


# ------------------------------------------------------------------ checks on the snapshot


def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot table has rows."""
    return quality.check_non_empty(read_snapshot(spark, data_dir))


def check_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot works against the target."""
    return quality.check_target(read_snapshot(spark, data_dir).fact_works)


def check_single_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors with more than one current version."""
    return quality.check_single_current(read_snapshot(spark, data_dir).dim_authors)


def check_institution_fk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author versions naming an unknown institution."""
    wh = read_snapshot(spark, data_dir)
    return quality.check_institution_fk(wh.dim_authors, wh.dim_institutions)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of declared keys, required columns, lengths and references."""
    return quality.check_constraints(read_snapshot(spark, data_dir))


def verify_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """All integrity checks of the snapshot with an overall result."""
    return quality.verify_warehouse(read_snapshot(spark, data_dir))
