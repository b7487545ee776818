"""Merges of staged feed rows into existing warehouse tables.

Parquet tables cannot be updated in place, so each merge is a set of joins
and aggregates whose result is the new table; the caller writes it as a new
snapshot. The first or last delivery of a value is an aggregate ordered by
arrival ``(batch_id, pos, index)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pubmart.operators.extract import STAGING_CTE


def first_seen(staged: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The first staged row of each ``key`` in ``order``, nulls included.

    ``row_number() = 1`` plans a partial top-1 before the shuffle, so a very
    frequent key sends one row per input partition, not all its mentions.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return (
        staged.withColumn("__rn", F.row_number().over(w))
        .filter("__rn = 1")
        .select(*columns)
    )


def new_entities(existing: DataFrame, staged: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The first staged row of every ``key`` that ``existing`` lacks."""
    first = first_seen(staged, key, order, existing.columns)
    return first.join(existing.select(key), key, "left_anti")


def merge_first_seen(existing: DataFrame, staged: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Insert staged entities whose ``key`` is absent; existing rows never change.

    The first staged row of a new key wins for good, even where it carries
    nulls and later mentions carry values.
    """
    return existing.unionByName(new_entities(existing, staged, key, order))


INSTITUTION_ORDER = ["batch_id", "pos", "authorship_index"]
CONCEPT_ORDER = ["batch_id", "pos", "concept_index"]


def merge_institutions(existing: DataFrame, staged: DataFrame) -> DataFrame:
    """Institution dimension after inserting new institutions in arrival order."""
    return merge_first_seen(existing, staged, "institution_id", INSTITUTION_ORDER)


def merge_concepts(existing: DataFrame, staged: DataFrame) -> DataFrame:
    """Concept dimension after inserting new concepts in arrival order."""
    return merge_first_seen(existing, staged, "concept_id", CONCEPT_ORDER)


def reduce_existing_works(works: DataFrame) -> DataFrame:
    """One row per stored work id: the largest count (nulls lowest), then the smallest title."""
    w = Window.partitionBy("work_id").orderBy(
        F.col("cited_by_count").desc_nulls_last(), F.col("title").asc_nulls_last()
    )
    return works.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def fold_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per work id: first title and year, last count, last non-null type.

    ``deliveries`` are fact rows with ``batch_id`` and ``pos``. The fold is an
    aggregate, so a work delivered in many pages is combined partially on
    every partition before the shuffle.
    """
    arrival = F.struct("batch_id", "pos")
    return deliveries.groupBy("work_id").agg(
        F.min_by(F.struct("title", "publication_year"), arrival).alias("first"),
        F.max_by("cited_by_count", arrival).alias("last_count"),
        F.max_by("type", F.when(F.col("type").isNotNull(), arrival)).alias("last_type"),
    )


def merge_works(existing: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert deliveries into the fact table.

    Title and year come from the existing row if there is one, else from the
    first delivery; the count from the last delivery (it may fall), else the
    existing value; the type is the last non-null among the existing value
    and the deliveries. Works that are not delivered stay unchanged.
    """
    old = reduce_existing_works(existing).select(
        "work_id",
        F.lit(True).alias("__old"),
        F.col("title").alias("old_title"),
        F.col("publication_year").alias("old_year"),
        F.col("cited_by_count").alias("old_count"),
        F.col("type").alias("old_type"),
    )
    new = fold_deliveries(deliveries).withColumn("__new", F.lit(True))
    merged = old.join(new, "work_id", "full_outer")
    has_old = F.col("__old").isNotNull()
    return merged.select(
        "work_id",
        F.when(has_old, F.col("old_title")).otherwise(F.col("first.title")).alias("title"),
        F.when(has_old, F.col("old_year"))
        .otherwise(F.col("first.publication_year"))
        .alias("publication_year"),
        F.when(F.col("__new").isNotNull(), F.col("last_count"))
        .otherwise(F.col("old_count"))
        .alias("cited_by_count"),
        F.coalesce(F.col("last_type"), F.col("old_type")).alias("type"),
    )


def current_authors(existing_authors: DataFrame, mentions: DataFrame) -> DataFrame:
    """Current stored versions of every author the mentions name.

    The mentioned ids are de-duplicated first, so a very frequent author is
    combined on every partition before the shuffle instead of arriving once
    per mention at the join.
    """
    ids = mentions.select("author_id").distinct()
    return existing_authors.filter(F.col("is_current")).join(ids, "author_id", "left_semi").select(
        *existing_authors.columns
    )


# ---------------------------------------------------------------- reference SQL
# Portable SQL over the feed (work_records, feed_pages) and the stored
# warehouse (wh_institutions, wh_concepts, wh_authors, wh_works).

MERGE_INSTITUTIONS_SQL = (
    STAGING_CTE
    + """,
first_inst AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT institution_id, display_name, ror, country_code, type,
           row_number() OVER (PARTITION BY institution_id ORDER BY batch_id, pos, authorship_index) AS rn
    FROM inst_rows
  ) WHERE rn = 1
)
SELECT * FROM wh_institutions
UNION ALL
SELECT * FROM first_inst WHERE institution_id NOT IN (SELECT institution_id FROM wh_institutions)
"""
)

MERGE_CONCEPTS_SQL = (
    STAGING_CTE
    + """,
first_concept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT concept_id, display_name, level,
           row_number() OVER (PARTITION BY concept_id ORDER BY batch_id, pos, concept_index) AS rn
    FROM concept_rows
  ) WHERE rn = 1
)
SELECT * FROM wh_concepts
UNION ALL
SELECT * FROM first_concept WHERE concept_id NOT IN (SELECT concept_id FROM wh_concepts)
"""
)

CURRENT_AUTHORS_SQL = (
    STAGING_CTE
    + "SELECT * FROM wh_authors WHERE is_current AND author_id IN (SELECT author_id FROM author_rows)"
)

MERGE_WORKS_SQL = (
    STAGING_CTE
    + """,
deliveries AS (
  SELECT batch_id, pos, work_id, left(chosen_title, 5000) AS title, publication_year,
         COALESCE(cited_by_count, 0) AS cited_by_count, type
  FROM accepted
),
folded AS (
  SELECT DISTINCT work_id,
    first_value(title) OVER w AS first_title,
    first_value(publication_year) OVER w AS first_year,
    last_value(cited_by_count) OVER w AS last_count,
    last_value(type IGNORE NULLS) OVER w AS last_type
  FROM deliveries
  WINDOW w AS (PARTITION BY work_id ORDER BY batch_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
old AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY work_id ORDER BY cited_by_count DESC NULLS LAST, title ASC NULLS LAST) AS rn
    FROM wh_works
  ) WHERE rn = 1
)
SELECT COALESCE(o.work_id, f.work_id) AS work_id,
  CASE WHEN o.work_id IS NOT NULL THEN o.title ELSE f.first_title END AS title,
  CASE WHEN o.work_id IS NOT NULL THEN o.publication_year ELSE f.first_year END AS publication_year,
  CASE WHEN f.work_id IS NOT NULL THEN f.last_count ELSE o.cited_by_count END AS cited_by_count,
  COALESCE(f.last_type, o.type) AS type
FROM old o FULL OUTER JOIN folded f ON o.work_id = f.work_id
"""
)
