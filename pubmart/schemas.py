"""Explicit schemas of the feed, the landed pages and the warehouse tables.

Nothing is inferred: every reader passes one of these schemas, so a field
that is absent in the data reads as null and a field we do not use is never
read at all.
"""

from __future__ import annotations

from pyspark.sql import types as T

INSTITUTION = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("ror", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

AUTHORSHIP = T.StructType(
    [
        T.StructField(
            "author",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("display_name", T.StringType()),
                ]
            ),
        ),
        T.StructField("institutions", T.ArrayType(INSTITUTION)),
    ]
)

CONCEPT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("level", T.IntegerType()),
    ]
)

# The source fields of one work record, as delivered inside a page.
WORK_FIELDS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("publication_year", T.IntegerType()),
        T.StructField("publication_date", T.StringType()),
        T.StructField("cited_by_count", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("authorships", T.ArrayType(AUTHORSHIP)),
        T.StructField("concepts", T.ArrayType(CONCEPT)),
        T.StructField("referenced_works", T.ArrayType(T.StringType())),
    ]
)

SOURCE_COLUMNS = [f.name for f in WORK_FIELDS.fields]

# A raw record: its page number and index in the page, then the source fields.
RAW_RECORD = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("pos", T.IntegerType())]
    + WORK_FIELDS.fields
)

FEED_PAGES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("next_cursor", T.StringType()),
        T.StructField("result_count", T.IntegerType()),
    ]
)

# One landed page document: {"meta": {"next_cursor": ...}, "results": [...]}.
# Results stay JSON text here, so that each record is decoded by itself.
PAGE_DOCUMENT = T.StructType(
    [
        T.StructField("meta", T.StructType([T.StructField("next_cursor", T.StringType())])),
        T.StructField("results", T.ArrayType(T.StringType())),
    ]
)

DIM_INSTITUTIONS = T.StructType(
    [
        T.StructField("institution_id", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("ror", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

DIM_AUTHORS = T.StructType(
    [
        T.StructField("author_key", T.LongType()),
        T.StructField("author_id", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("institution_id", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)

DIM_CONCEPTS = T.StructType(
    [
        T.StructField("concept_id", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("level", T.IntegerType()),
    ]
)

FACT_WORKS = T.StructType(
    [
        T.StructField("work_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("publication_year", T.IntegerType()),
        T.StructField("cited_by_count", T.IntegerType()),
        T.StructField("type", T.StringType()),
    ]
)

BRIDGE_WORK_AUTHORS = T.StructType(
    [T.StructField("work_id", T.StringType()), T.StructField("author_key", T.LongType())]
)

BRIDGE_WORK_CONCEPTS = T.StructType(
    [T.StructField("work_id", T.StringType()), T.StructField("concept_id", T.StringType())]
)

BRIDGE_WORK_CITATIONS = T.StructType(
    [
        T.StructField("citing_work_id", T.StringType()),
        T.StructField("cited_work_id", T.StringType()),
    ]
)

# The seven warehouse tables, parents before children.
WAREHOUSE = {
    "dim_institutions": DIM_INSTITUTIONS,
    "dim_concepts": DIM_CONCEPTS,
    "dim_authors": DIM_AUTHORS,
    "fact_works": FACT_WORKS,
    "bridge_work_authors": BRIDGE_WORK_AUTHORS,
    "bridge_work_concepts": BRIDGE_WORK_CONCEPTS,
    "bridge_work_citations": BRIDGE_WORK_CITATIONS,
}

TABLE_NAMES = list(WAREHOUSE)

PRIMARY_KEYS = {
    "dim_institutions": ["institution_id"],
    "dim_concepts": ["concept_id"],
    "dim_authors": ["author_key"],
    "fact_works": ["work_id"],
    "bridge_work_authors": ["work_id", "author_key"],
    "bridge_work_concepts": ["work_id", "concept_id"],
    "bridge_work_citations": ["citing_work_id", "cited_work_id"],
}
