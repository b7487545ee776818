"""Flattening of accepted records into staging rows for the merges.

Each list of a record becomes an array of structs carrying the array index.
"First occurrence in the record" is resolved inside the array: the items are
sorted by id and index and an item is kept when its neighbour has another
id. That costs O(k log k) per record and needs no shuffle, so flattening is
a map-only step however the records are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pubmart.functions import DEFAULT_ID_PREFIX, clean_ids, two_letter_country
from pubmart.functions.ids import CLEAN_ID_SQL
from pubmart.operators.normalize import ACCEPTED_CTE, ACCEPTED_TARGET_CTE


def _first_occurrences(df: DataFrame, keep: list[str], lists: dict[str, tuple[Column, str]]) -> DataFrame:
    """Lists by name, each cut to the first occurrence of every non-null key.

    ``lists`` maps a name to an array of structs and the key that leads them;
    the index follows the key.
    """

    def in_order(items, key):
        return F.sort_array(F.filter(items, lambda x: x[key].isNotNull()))

    def firsts(name, key):
        return F.filter(name, lambda x, i: (i == 0) | (F.get(F.col(name), i - 1)[key] != x[key]))

    staged = df.select(*keep, *[in_order(items, key).alias(name) for name, (items, key) in lists.items()])
    return staged.select(*keep, *[firsts(name, key).alias(name) for name, (_, key) in lists.items()])


def _explode_first_occurrences(
    df: DataFrame, keep: list[str], items: Column, key: str, fields: list[str]
) -> DataFrame:
    """Explode ``items`` (array of structs led by ``key`` then the index),
    keeping the first occurrence of each non-null ``key``.

    An outer explode is used and its empty rows dropped after it: for a plain
    one, the lists would first be made another time to skip records without items.
    """
    firsts = _first_occurrences(df, keep, {"__items": (items, key)})
    exploded = firsts.select(*keep, F.explode_outer("__items").alias("__item")).where(F.col("__item").isNotNull())
    return exploded.select(*keep, *[F.col("__item")[f].alias(f) for f in fields])


def _clean(raw: Column, prefix: str) -> Column:
    """``clean_id`` for use inside arrays."""
    return F.get(clean_ids(F.array(raw), prefix), F.lit(0))


def _institution_items(prefix: str) -> Column:
    def item(a, i):
        first = F.get(a["institutions"], 0)
        return F.struct(
            _clean(first["id"], prefix).alias("institution_id"),
            i.alias("authorship_index"),
            first["display_name"].alias("display_name"),
            first["ror"].alias("ror"),
            two_letter_country(first["country_code"]).alias("country_code"),
            first["type"].alias("type"),
        )

    return F.transform("authorships", item)


def _author_items(prefix: str) -> Column:
    def item(a, i):
        return F.struct(
            _clean(a["author"]["id"], prefix).alias("author_id"),
            i.alias("authorship_index"),
            a["author"]["display_name"].alias("display_name"),
            _clean(F.get(a["institutions"], 0)["id"], prefix).alias("institution_id"),
        )

    return F.transform("authorships", item)


def _concept_items(prefix: str) -> Column:
    def item(c, i):
        return F.struct(
            _clean(c["id"], prefix).alias("concept_id"),
            i.alias("concept_index"),
            c["display_name"].alias("display_name"),
            c["level"].alias("level"),
        )

    return F.transform("concepts", item)


def _cited_ids(prefix: str) -> Column:
    return F.array_distinct(F.filter(clean_ids(F.col("referenced_works"), prefix), lambda r: r.isNotNull()))


def record_lists(records: DataFrame, keep: list[str], prefix: str = DEFAULT_ID_PREFIX) -> DataFrame:
    """Records with clean lists: ``institutions``, ``authors``, ``concepts`` and ``cited_ids``.

    They hold what the ``extract_`` functions return for a record. Store them
    where several steps flatten the same records, so that ids are cleaned once.
    """
    lists = {
        "institutions": (_institution_items(prefix), "institution_id"),
        "authors": (_author_items(prefix), "author_id"),
        "concepts": (_concept_items(prefix), "concept_id"),
    }
    with_ids = records.withColumn("cited_ids", _cited_ids(prefix))
    return _first_occurrences(with_ids, [*keep, "cited_ids"], lists)


def last_delivery(accepted: DataFrame) -> DataFrame:
    """Per page and work: position of the last accepted copy and number of copies."""
    return accepted.groupBy("batch_id", "work_id").agg(
        F.max("pos").alias("pos"), F.count(F.lit(1)).alias("copies")
    )


def extract_institutions(
    accepted: DataFrame, prefix: str = DEFAULT_ID_PREFIX, extra: list[str] | None = None
) -> DataFrame:
    """Primary (first listed) institution of each authorship, once per record.

    Later institutions of an authorship are ignored even when they have ids.
    The country code is cut to two characters.
    """
    keep = ["batch_id", "pos", *(extra or [])]
    fields = ["authorship_index", "institution_id", "display_name", "ror", "country_code", "type"]
    return _explode_first_occurrences(accepted, keep, _institution_items(prefix), "institution_id", fields)


def extract_authors(
    accepted: DataFrame, prefix: str = DEFAULT_ID_PREFIX, extra: list[str] | None = None
) -> DataFrame:
    """One mention per record and author, from the author's first authorship.

    ``institution_id`` is the clean id of that authorship's first listed
    institution (null when absent); ``pub_date`` is the record's resolved date.
    """
    keep = ["batch_id", "pos", *(extra or [])]
    fields = ["authorship_index", "author_id", "display_name", "institution_id"]
    return _explode_first_occurrences(
        accepted, [*keep, "pub_date"], _author_items(prefix), "author_id", fields
    ).select(*keep, *fields, "pub_date")


def extract_concepts(
    accepted: DataFrame, prefix: str = DEFAULT_ID_PREFIX, extra: list[str] | None = None
) -> DataFrame:
    """Each concept of a record once, at its first index, with name and level."""
    keep = ["batch_id", "pos", *(extra or [])]
    fields = ["concept_index", "concept_id", "display_name", "level"]
    return _explode_first_occurrences(accepted, keep, _concept_items(prefix), "concept_id", fields)


def extract_references(
    accepted: DataFrame, prefix: str = DEFAULT_ID_PREFIX, extra: list[str] | None = None
) -> DataFrame:
    """Distinct cited work ids of each record in first-occurrence order.

    The ids are cleaned, compacted and de-duplicated inside the array, which
    keeps first occurrences in order; ``ref_index`` is the rank among them.
    """
    keep = ["batch_id", "pos", *(extra or [])]
    exploded = accepted.select(*keep, "work_id", F.posexplode_outer(_cited_ids(prefix)).alias("ref_index", "cited_work_id"))
    return exploded.where(F.col("ref_index").isNotNull()).select(*keep, "work_id", "cited_work_id", "ref_index")


def dedupe_entities(accepted: DataFrame, prefix: str = DEFAULT_ID_PREFIX) -> DataFrame:
    """Each institution, author and concept once per record, at its first index."""
    institutions = extract_institutions(accepted, prefix).select(
        "batch_id",
        "pos",
        F.lit("institution").alias("kind"),
        F.col("institution_id").alias("entity_id"),
        F.col("authorship_index").alias("first_index"),
    )
    authors = extract_authors(accepted, prefix).select(
        "batch_id",
        "pos",
        F.lit("author").alias("kind"),
        F.col("author_id").alias("entity_id"),
        F.col("authorship_index").alias("first_index"),
    )
    concepts = extract_concepts(accepted, prefix).select(
        "batch_id",
        "pos",
        F.lit("concept").alias("kind"),
        F.col("concept_id").alias("entity_id"),
        F.col("concept_index").alias("first_index"),
    )
    return institutions.unionByName(authors).unionByName(concepts)


# ---------------------------------------------------------------- reference SQL
# Portable SQL over work_records and feed_pages: staging of accepted records.


def _staging_cte(accepted_cte: str) -> str:
    """Common tables of staged rows: ``inst_rows``, ``author_rows``, ``concept_rows``,
    ``ref_rows``, and ``last_copy`` (the last accepted copy of a work in a page).
    """
    return (
        accepted_cte
        + f""",
authorship AS (
  SELECT batch_id, pos, work_id, pub_date, unnest(authorships) AS a,
         CAST(generate_subscripts(authorships, 1) - 1 AS INTEGER) AS authorship_index
  FROM accepted
),
inst_all AS (
  SELECT batch_id, pos, authorship_index, {CLEAN_ID_SQL.format(x="a.institutions[1].id")} AS institution_id,
         a.institutions[1].display_name AS display_name, a.institutions[1].ror AS ror,
         NULLIF(substr(a.institutions[1].country_code, 1, 2), '') AS country_code, a.institutions[1].type AS type
  FROM authorship
),
inst_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, pos, institution_id ORDER BY authorship_index) AS rn
    FROM inst_all WHERE institution_id IS NOT NULL
  ) WHERE rn = 1
),
author_all AS (
  SELECT batch_id, pos, work_id, authorship_index, {CLEAN_ID_SQL.format(x="a.author.id")} AS author_id,
         a.author.display_name AS display_name, {CLEAN_ID_SQL.format(x="a.institutions[1].id")} AS institution_id,
         pub_date
  FROM authorship
),
author_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, pos, author_id ORDER BY authorship_index) AS rn
    FROM author_all WHERE author_id IS NOT NULL
  ) WHERE rn = 1
),
concept_all AS (
  SELECT batch_id, pos, work_id, CAST(concept_index AS INTEGER) AS concept_index,
         {CLEAN_ID_SQL.format(x="c.id")} AS concept_id, c.display_name AS display_name, c.level AS level
  FROM (SELECT batch_id, pos, work_id, unnest(concepts) AS c, generate_subscripts(concepts, 1) - 1 AS concept_index
        FROM accepted)
),
concept_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, pos, concept_id ORDER BY concept_index) AS rn
    FROM concept_all WHERE concept_id IS NOT NULL
  ) WHERE rn = 1
),
ref_all AS (
  SELECT batch_id, pos, work_id, {CLEAN_ID_SQL.format(x="r")} AS cited_work_id, i
  FROM (SELECT batch_id, pos, work_id, unnest(referenced_works) AS r, generate_subscripts(referenced_works, 1) AS i
        FROM accepted)
),
ref_rows AS (
  SELECT batch_id, pos, work_id, cited_work_id,
         CAST(row_number() OVER (PARTITION BY batch_id, pos ORDER BY i) - 1 AS INTEGER) AS ref_index
  FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, pos, cited_work_id ORDER BY i) AS rn
    FROM ref_all WHERE cited_work_id IS NOT NULL
  ) WHERE rn = 1
),
last_copy AS (
  SELECT batch_id, work_id, MAX(pos) AS pos FROM accepted GROUP BY batch_id, work_id
)
"""
    )


# Over the whole cut feed, and over its first 500,000 records.
STAGING_CTE = _staging_cte(ACCEPTED_CTE)
STAGING_TARGET_CTE = _staging_cte(ACCEPTED_TARGET_CTE)

EXTRACT_INSTITUTIONS_SQL = STAGING_CTE + "SELECT * FROM inst_rows"

EXTRACT_AUTHORS_SQL = (
    STAGING_CTE
    + "SELECT batch_id, pos, authorship_index, author_id, display_name, institution_id, pub_date FROM author_rows"
)

EXTRACT_CONCEPTS_SQL = (
    STAGING_CTE + "SELECT batch_id, pos, concept_index, concept_id, display_name, level FROM concept_rows"
)

EXTRACT_REFERENCES_SQL = STAGING_CTE + "SELECT batch_id, pos, work_id, cited_work_id, ref_index FROM ref_rows"

LAST_DELIVERY_SQL = (
    ACCEPTED_CTE
    + "SELECT batch_id, work_id, MAX(pos) AS pos, COUNT(*) AS copies FROM accepted GROUP BY batch_id, work_id"
)

DEDUPE_ENTITIES_SQL = (
    STAGING_CTE
    + """
SELECT batch_id, pos, 'institution' AS kind, institution_id AS entity_id, authorship_index AS first_index FROM inst_rows
UNION ALL SELECT batch_id, pos, 'author', author_id, authorship_index FROM author_rows
UNION ALL SELECT batch_id, pos, 'concept', concept_id, concept_index FROM concept_rows
"""
)
