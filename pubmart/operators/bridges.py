"""Concept and citation bridges: set unions of existing and new pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubmart.operators.extract import STAGING_CTE


def union_pairs(
    existing: DataFrame, new: DataFrame, keys: list[str], existing_distinct: bool = False
) -> tuple[DataFrame, DataFrame | None]:
    """A bridge after adding ``new`` pairs, as a set, and the rows it gains.

    When ``existing`` is known to hold no repeated pair, the gained rows are
    the new pairs it lacks, and the bridge is ``existing`` plus those rows:
    the existing rows are only probed, never re-shuffled or rewritten. Else
    the whole union is de-duplicated and no separate gain is returned.
    """
    existing = existing.select(*keys)
    new = new.select(*keys)
    if existing_distinct:
        gained = new.distinct().join(existing, keys, "left_anti")
        return existing.unionByName(gained), gained
    return existing.unionByName(new).distinct(), None


def concept_pairs(last_copy_concepts: DataFrame) -> DataFrame:
    """Work-concept pairs of each page's last copy of a work."""
    return last_copy_concepts.select("work_id", "concept_id")


def link_concepts(existing: DataFrame, last_copy_concepts: DataFrame) -> DataFrame:
    """Work-concept bridge with the concepts of each page's last copy of a work."""
    return union_pairs(existing, concept_pairs(last_copy_concepts), ["work_id", "concept_id"])[0]


def _edges(refs: DataFrame) -> DataFrame:
    return refs.select(F.col("work_id").alias("citing_work_id"), "cited_work_id")


def same_page_edges(last_copy_refs: DataFrame, accepted: DataFrame) -> DataFrame:
    """Citations whose cited work is an accepted record of the same page."""
    same_page = accepted.select(F.col("work_id").alias("cited_work_id"), "batch_id").distinct()
    return _edges(last_copy_refs.join(same_page, ["cited_work_id", "batch_id"], "left_semi"))


def link_citations_batch(existing: DataFrame, last_copy_refs: DataFrame, accepted: DataFrame) -> DataFrame:
    """Citations whose cited work is an accepted record of the same page.

    Works of the warehouse or of other pages do not count.
    """
    return union_pairs(existing, same_page_edges(last_copy_refs, accepted), CITATION_KEYS)[0]


def first_loaded_page(existing_works: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per work id, the first page after which it is loaded (-1 if already stored)."""
    stored = existing_works.select("work_id", F.lit(-1).cast("long").alias("batch_id"))
    fed = accepted.select("work_id", "batch_id")
    return stored.unionByName(fed).groupBy("work_id").agg(F.min("batch_id").alias("loaded_from"))


def loaded_edges(
    last_copy_refs: DataFrame, existing_works: DataFrame, accepted: DataFrame, *, united: bool = False
) -> DataFrame:
    """Citations whose cited work is loaded once the citing page is applied.

    Adaptive execution splits the citations of a very frequent work only
    where the join stands between shuffles of its own, hence the rebalancing
    before and after it. Edges that are ``united`` with other rows before they
    are grouped get a shuffle there anyway and need none here.
    """
    loaded = first_loaded_page(existing_works, accepted).withColumnRenamed("work_id", "cited_work_id")
    kept = last_copy_refs.join(loaded.hint("rebalance"), "cited_work_id")
    edges = _edges(kept.filter(F.col("loaded_from") <= F.col("batch_id")))
    return edges if united else edges.hint("rebalance")


def link_citations_loaded(
    existing: DataFrame, last_copy_refs: DataFrame, existing_works: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Citations whose cited work is loaded once the citing page is applied.

    A cited work counts if it is stored in the warehouse or is an accepted
    record of the same or an earlier page; citations of works first
    delivered later are dropped for good.
    """
    edges = loaded_edges(last_copy_refs, existing_works, accepted, united=True)
    return union_pairs(existing, edges, CITATION_KEYS)[0]


def missed_edges(last_copy_refs: DataFrame, existing_works: DataFrame, accepted: DataFrame, bridge: DataFrame) -> DataFrame:
    """Citations whose cited work arrived at any time, but which ``bridge`` lacks.

    These are the ones that :func:`loaded_edges` drops because the cited work
    came in a later page. A bridge with them no longer depends on the order of
    the pages.
    """
    known = first_loaded_page(existing_works, accepted).select(F.col("work_id").alias("cited_work_id"))
    edges = _edges(last_copy_refs.join(known.hint("rebalance"), "cited_work_id", "left_semi"))
    return edges.distinct().join(bridge, CITATION_KEYS, "left_anti").select(*CITATION_KEYS)


def citation_rules_diff(pages: DataFrame, last_copy_refs: DataFrame, existing_works: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per page the citations that the loaded rule keeps, the same-page rule keeps, and only the first keeps."""
    refs = last_copy_refs.select("batch_id", "work_id", "cited_work_id").distinct()
    loaded = first_loaded_page(existing_works, accepted).withColumnRenamed("work_id", "cited_work_id")
    loaded = refs.join(loaded.hint("rebalance"), "cited_work_id").where("loaded_from <= batch_id")
    here = accepted.select(F.col("work_id").alias("cited_work_id"), "batch_id").distinct()
    same_page = refs.join(here, ["cited_work_id", "batch_id"], "left_semi")
    count = lambda edges, name: edges.groupBy("batch_id").agg(F.count("*").alias(name))
    out = pages.select("batch_id").join(count(loaded, "loaded_edges"), "batch_id", "left")
    out = out.join(count(same_page, "same_page_edges"), "batch_id", "left").fillna(0)
    return out.withColumn("dropped_edges", F.col("loaded_edges") - F.col("same_page_edges"))


CITATION_KEYS = ["citing_work_id", "cited_work_id"]


# ---------------------------------------------------------------- reference SQL
# Portable SQL over the feed and the stored bridges.

LINK_CONCEPTS_SQL = (
    STAGING_CTE
    + """
SELECT DISTINCT work_id, concept_id FROM (
  SELECT work_id, concept_id FROM wh_work_concepts
  UNION ALL
  SELECT c.work_id, c.concept_id FROM concept_rows c
  JOIN last_copy l ON l.batch_id = c.batch_id AND l.work_id = c.work_id AND l.pos = c.pos
)
"""
)

LINK_CITATIONS_BATCH_SQL = (
    STAGING_CTE
    + """
SELECT DISTINCT citing_work_id, cited_work_id FROM (
  SELECT citing_work_id, cited_work_id FROM wh_citations
  UNION ALL
  SELECT r.work_id, r.cited_work_id FROM ref_rows r
  JOIN last_copy l ON l.batch_id = r.batch_id AND l.work_id = r.work_id AND l.pos = r.pos
  WHERE EXISTS (SELECT 1 FROM accepted a WHERE a.work_id = r.cited_work_id AND a.batch_id = r.batch_id)
)
"""
)

LINK_CITATIONS_LOADED_SQL = (
    STAGING_CTE
    + """
SELECT DISTINCT citing_work_id, cited_work_id FROM (
  SELECT citing_work_id, cited_work_id FROM wh_citations
  UNION ALL
  SELECT r.work_id, r.cited_work_id FROM ref_rows r
  JOIN last_copy l ON l.batch_id = r.batch_id AND l.work_id = r.work_id AND l.pos = r.pos
  WHERE r.cited_work_id IN (SELECT work_id FROM wh_works)
     OR EXISTS (SELECT 1 FROM accepted a WHERE a.work_id = r.cited_work_id AND a.batch_id <= r.batch_id)
)
"""
)
