"""Deleting works, author versions and concepts with every bridge row that refers to them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubmart.sources.warehouse import Warehouse


def _without(rows: DataFrame, column: str, doomed: DataFrame) -> DataFrame:
    """Rows whose ``column`` is not in ``doomed``, which has one column.

    The rebalancing gives the join a shuffle of its own, so that adaptive
    execution can split a very frequent key.
    """
    keys = doomed.toDF(column).distinct().hint("rebalance")
    return rows.join(keys, column, "left_anti").select(*rows.columns)


def cascade_delete(wh: Warehouse, work_ids: DataFrame) -> Warehouse:
    """The warehouse without the works in ``work_ids`` (column ``work_id``).

    Their fact rows, their author and concept links and every citation at
    either end go; dimensions do not change.
    """
    doomed = work_ids.select("work_id")
    cites = _without(wh.bridge_work_citations, "citing_work_id", doomed)
    return replace(
        wh,
        fact_works=_without(wh.fact_works, "work_id", doomed),
        bridge_work_authors=_without(wh.bridge_work_authors, "work_id", doomed),
        bridge_work_concepts=_without(wh.bridge_work_concepts, "work_id", doomed),
        bridge_work_citations=_without(cites, "cited_work_id", doomed),
    )


def delete_author_versions(wh: Warehouse, author_keys: DataFrame) -> Warehouse:
    """The warehouse without the author versions in ``author_keys`` (column ``author_key``) and their links."""
    doomed = author_keys.select("author_key")
    return replace(
        wh,
        dim_authors=_without(wh.dim_authors, "author_key", doomed),
        bridge_work_authors=_without(wh.bridge_work_authors, "author_key", doomed),
    )


def delete_concepts(wh: Warehouse, concept_ids: DataFrame) -> Warehouse:
    """The warehouse without the concepts in ``concept_ids`` (column ``concept_id``) and their links."""
    doomed = concept_ids.select("concept_id")
    return replace(
        wh,
        dim_concepts=_without(wh.dim_concepts, "concept_id", doomed),
        bridge_work_concepts=_without(wh.bridge_work_concepts, "concept_id", doomed),
    )


def delete_dimension_rows(
    wh: Warehouse, author_keys: DataFrame, concept_ids: DataFrame, institution_ids: DataFrame
) -> tuple[Warehouse, DataFrame]:
    """Delete author versions, concepts and institutions, but no institution that is still in use.

    Author versions and concepts go first, with all their links. An
    institution stays if an author version that remains has its id. The report
    has a row for each requested entity: ``kind``, ``entity_id``, ``deleted``
    and ``links``, the bridge rows that went with it or, for an institution,
    the author versions that hold it.
    """
    kinds = (
        ("author", author_keys.select("author_key"), wh.bridge_work_authors),
        ("concept", concept_ids.select("concept_id"), wh.bridge_work_concepts),
    )
    report = [_requested(kind, keys, linked, F.lit(True)) for kind, keys, linked in kinds]
    reduced = delete_concepts(delete_author_versions(wh, author_keys), concept_ids)
    wanted = institution_ids.select("institution_id")
    report.append(_requested("institution", wanted, reduced.dim_authors, F.col("links") == 0))
    free = _without(wanted, "institution_id", reduced.dim_authors.select("institution_id").dropna())
    reduced = replace(reduced, dim_institutions=_without(wh.dim_institutions, "institution_id", free))
    return reduced, report[0].unionByName(report[1]).unionByName(report[2])


def _requested(kind: str, keys: DataFrame, linked: DataFrame, deleted: Column) -> DataFrame:
    """Report rows for the distinct keys, with the number of rows in ``linked`` that hold each."""
    (key,) = keys.columns
    counts = linked.groupBy(key).agg(F.count("*").alias("links"))
    rows = keys.dropna().distinct().join(counts, key, "left").fillna(0, ["links"])
    return rows.select(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("entity_id"), deleted.alias("deleted"), "links")


def blocked_institution_deletes(wh: Warehouse, institution_ids: DataFrame) -> DataFrame:
    """Institutions among ``institution_ids`` that an author version still references."""
    used = wh.dim_authors.select("institution_id").filter(F.col("institution_id").isNotNull())
    return institution_ids.select("institution_id").distinct().join(used, "institution_id", "left_semi")


# Portable SQL over the stored warehouse: table sizes before and after deleting
# the works whose type is 'retraction'.
CASCADE_DELETE_SQL = """
WITH d AS (SELECT DISTINCT work_id FROM wh_works WHERE type = 'retraction')
SELECT 'fact_works' AS table_name, (SELECT COUNT(*) FROM wh_works) AS rows_before,
       (SELECT COUNT(*) FROM wh_works WHERE work_id NOT IN (SELECT work_id FROM d)) AS rows_after
UNION ALL SELECT 'dim_authors', (SELECT COUNT(*) FROM wh_authors), (SELECT COUNT(*) FROM wh_authors)
UNION ALL SELECT 'dim_institutions', (SELECT COUNT(*) FROM wh_institutions), (SELECT COUNT(*) FROM wh_institutions)
UNION ALL SELECT 'dim_concepts', (SELECT COUNT(*) FROM wh_concepts), (SELECT COUNT(*) FROM wh_concepts)
UNION ALL SELECT 'bridge_work_authors', (SELECT COUNT(*) FROM wh_work_authors),
  (SELECT COUNT(*) FROM wh_work_authors WHERE work_id NOT IN (SELECT work_id FROM d))
UNION ALL SELECT 'bridge_work_concepts', (SELECT COUNT(*) FROM wh_work_concepts),
  (SELECT COUNT(*) FROM wh_work_concepts WHERE work_id NOT IN (SELECT work_id FROM d))
UNION ALL SELECT 'bridge_work_citations', (SELECT COUNT(*) FROM wh_citations),
  (SELECT COUNT(*) FROM wh_citations
   WHERE citing_work_id NOT IN (SELECT work_id FROM d) AND cited_work_id NOT IN (SELECT work_id FROM d))
"""
