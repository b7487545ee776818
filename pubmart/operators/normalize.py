"""Per-record cleaning of the cut feed, written as column expressions.

Nothing here leaves the JVM: ids, dates and titles are normalised with
built-in functions and bad records are routed to a reject output with the
first reason that applies, without failing their page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubmart.functions import DEFAULT_ID_PREFIX, chosen_title, clean_id, left, resolve_date
from pubmart.functions.dates import RESOLVE_DATE_SQL
from pubmart.functions.ids import CLEAN_ID_SQL
from pubmart.sources.feed import CUT_FEED_CTE

TITLE_MAX_LENGTH = 5000

#: Optional column of raw records: some field had the wrong type when the record was decoded.
MISTYPED = "mistyped"

# Reasons a record is skipped, in the order they are tested.
REJECT_REASONS = [
    "mistyped_field",
    "missing_id",
    "missing_title",
    "null_authorship",
    "null_institution",
    "null_concept",
]


def normalize_ids(records: DataFrame, prefix: str = DEFAULT_ID_PREFIX) -> DataFrame:
    """Every distinct raw entity id of the records with its clean form.

    Kinds: ``work`` (record id), ``author``, ``institution`` (every listed
    institution), ``concept`` and ``reference`` (each cited id). Null raw ids
    are omitted. All kinds are taken from a record at once, so the records are
    read a single time.
    """
    listed = F.filter("authorships.institutions", lambda i: i.isNotNull())
    kinds = {
        "work": F.array("id"),
        "author": F.col("authorships.author.id"),
        "institution": F.flatten(listed)["id"],
        "concept": F.col("concepts.id"),
        "reference": F.col("referenced_works"),
    }

    def named(kind, ids):
        items = F.transform(ids, lambda i: F.struct(F.lit(kind).alias("kind"), i.alias("raw_id")))
        return F.coalesce(items, F.array().cast("array<struct<kind:string,raw_id:string>>"))

    raw = records.select(F.inline(F.concat(*[named(kind, ids) for kind, ids in kinds.items()])))
    return (
        raw.filter(F.col("raw_id").isNotNull())
        .distinct()
        .withColumn("clean_id", clean_id(F.col("raw_id"), prefix))
    )


def resolve_dates(records: DataFrame) -> DataFrame:
    """Each record with its resolved publication date."""
    return records.select(
        "batch_id",
        "pos",
        "publication_date",
        "publication_year",
        resolve_date(F.col("publication_date"), F.col("publication_year")).alias("resolved_date"),
    )


def reject_reason(prefix: str = DEFAULT_ID_PREFIX) -> Column:
    """The first reason that makes the load skip a record, or null to accept it.

    A null authorship or an authorship whose institution list starts with a
    null element is reported by whichever comes first in byline order.
    """
    per_authorship = F.transform(
        "authorships",
        lambda a: F.when(a.isNull(), F.lit("null_authorship")).when(
            F.get(a["institutions"], 0).isNull() & (F.size(a["institutions"]) > 0),
            F.lit("null_institution"),
        ),
    )
    byline = F.get(F.filter(per_authorship, lambda r: r.isNotNull()), 0)
    return (
        F.when(clean_id(F.col("id"), prefix).isNull(), F.lit("missing_id"))
        .when(chosen_title(F.col("title"), F.col("display_name")).isNull(), F.lit("missing_title"))
        .when(byline.isNotNull(), byline)
        .when(F.exists("concepts", lambda c: c.isNull()), F.lit("null_concept"))
    )


def with_reason(records: DataFrame, prefix: str = DEFAULT_ID_PREFIX) -> DataFrame:
    """The records with a ``reject_reason`` column (null for accepted records)."""
    reason = reject_reason(prefix)
    if MISTYPED in records.columns:
        reason = F.when(F.col(MISTYPED), F.lit("mistyped_field")).otherwise(reason)
    return records.withColumn("reject_reason", reason)


def quarantine_records(records: DataFrame, prefix: str = DEFAULT_ID_PREFIX) -> DataFrame:
    """The records the load skips: ``batch_id, pos, id, reason``."""
    return (
        with_reason(records, prefix)
        .filter(F.col("reject_reason").isNotNull())
        .select("batch_id", "pos", "id", F.col("reject_reason").alias("reason"))
    )


def valid_works(records: DataFrame, prefix: str = DEFAULT_ID_PREFIX) -> DataFrame:
    """Records with a usable work id and title, with the title chosen (untruncated)."""
    return (
        records.select(
            "batch_id",
            "pos",
            clean_id(F.col("id"), prefix).alias("work_id"),
            chosen_title(F.col("title"), F.col("display_name")).alias("title"),
        )
        .filter(F.col("work_id").isNotNull() & F.col("title").isNotNull())
    )


def accepted_records(records: DataFrame, prefix: str = DEFAULT_ID_PREFIX) -> DataFrame:
    """Accepted records with their clean work id, chosen title and resolved date.

    The columns added are ``work_id``, ``chosen_title`` and ``pub_date``; the
    source columns stay for the extraction steps.
    """
    return (
        with_reason(records, prefix)
        .filter(F.col("reject_reason").isNull())
        .drop("reject_reason")
        .withColumn("work_id", clean_id(F.col("id"), prefix))
        .withColumn("chosen_title", chosen_title(F.col("title"), F.col("display_name")))
        .withColumn("pub_date", resolve_date(F.col("publication_date"), F.col("publication_year")))
    )


def project_works(accepted: DataFrame, *extra: str) -> DataFrame:
    """One fact row per accepted record (every copy of a work), with ``extra`` columns after it."""
    return accepted.select(
        "batch_id",
        "pos",
        "work_id",
        left(F.col("chosen_title"), TITLE_MAX_LENGTH).alias("title"),
        "publication_year",
        F.coalesce(F.col("cited_by_count"), F.lit(0)).alias("cited_by_count"),
        "type",
        *extra,
    )


# ---------------------------------------------------------------- reference SQL
# Portable SQL over work_records and feed_pages, built on the cut feed.


CHOSEN_TITLE_SQL = "COALESCE(NULLIF(title, ''), NULLIF(display_name, ''))"

REJECT_REASON_SQL = f"""CASE
  WHEN {CLEAN_ID_SQL.format(x="id")} IS NULL THEN 'missing_id'
  WHEN {CHOSEN_TITLE_SQL} IS NULL THEN 'missing_title'
  WHEN list_filter(list_transform(authorships, lambda a: CASE WHEN a IS NULL THEN 'null_authorship'
         WHEN len(a.institutions) > 0 AND a.institutions[1] IS NULL THEN 'null_institution' END),
         lambda r: r IS NOT NULL)[1] IS NOT NULL
    THEN list_filter(list_transform(authorships, lambda a: CASE WHEN a IS NULL THEN 'null_authorship'
         WHEN len(a.institutions) > 0 AND a.institutions[1] IS NULL THEN 'null_institution' END),
         lambda r: r IS NOT NULL)[1]
  WHEN len(list_filter(concepts, lambda c: c IS NULL)) > 0 THEN 'null_concept'
END"""


def _accepted_cte(source: str) -> str:
    """Common tables ``classified`` (``source`` rows with reasons) and ``accepted``."""
    return (
        CUT_FEED_CTE
        + f""",
classified AS (SELECT *, {REJECT_REASON_SQL} AS reject_reason FROM {source}),
accepted AS (
  SELECT *, {CLEAN_ID_SQL.format(x="id")} AS work_id, {CHOSEN_TITLE_SQL} AS chosen_title,
         {RESOLVE_DATE_SQL.format(t="publication_date", y="publication_year")} AS pub_date
  FROM classified WHERE reject_reason IS NULL
)
"""
    )


# Over the whole cut feed, and over its first 500,000 records.
ACCEPTED_CTE = _accepted_cte("cut")
ACCEPTED_TARGET_CTE = _accepted_cte("cut_target")

NORMALIZE_IDS_SQL = (
    CUT_FEED_CTE
    + f""",
authorship AS (SELECT unnest(authorships) AS a FROM cut),
raw AS (
  SELECT 'work' AS kind, id AS raw_id FROM cut
  UNION ALL SELECT 'author', a.author.id FROM authorship
  UNION ALL SELECT 'institution', i.id FROM (SELECT unnest(a.institutions) AS i FROM authorship)
  UNION ALL SELECT 'concept', c.id FROM (SELECT unnest(concepts) AS c FROM cut)
  UNION ALL SELECT 'reference', r FROM (SELECT unnest(referenced_works) AS r FROM cut)
)
SELECT DISTINCT kind, raw_id, {CLEAN_ID_SQL.format(x="raw_id")} AS clean_id FROM raw WHERE raw_id IS NOT NULL
"""
)

RESOLVE_DATES_SQL = (
    CUT_FEED_CTE
    + f"""
SELECT batch_id, pos, publication_date, publication_year,
  {RESOLVE_DATE_SQL.format(t="publication_date", y="publication_year")} AS resolved_date
FROM cut
"""
)

VALID_WORKS_SQL = (
    CUT_FEED_CTE
    + f"""
SELECT batch_id, pos, {CLEAN_ID_SQL.format(x="id")} AS work_id, {CHOSEN_TITLE_SQL} AS title
FROM cut WHERE {CLEAN_ID_SQL.format(x="id")} IS NOT NULL AND {CHOSEN_TITLE_SQL} IS NOT NULL
"""
)

QUARANTINE_RECORDS_SQL = (
    ACCEPTED_CTE
    + "SELECT batch_id, pos, id, reject_reason AS reason FROM classified WHERE reject_reason IS NOT NULL"
)

PROJECT_WORKS_SQL = (
    ACCEPTED_CTE
    + """
SELECT batch_id, pos, work_id, left(chosen_title, 5000) AS title, publication_year,
  COALESCE(cited_by_count, 0) AS cited_by_count, type
FROM accepted
"""
)
