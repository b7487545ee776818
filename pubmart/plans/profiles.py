"""Everything the warehouse knows about one author, work or institution, in one row each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pubmart.sources.warehouse import Warehouse


def work_facts(works: DataFrame) -> DataFrame:
    """Per work the largest citation count (0 if none) and the first and last year among its stored rows."""
    return works.groupBy("work_id").agg(
        F.coalesce(F.max("cited_by_count"), F.lit(0)).alias("cited"),
        F.min("publication_year").alias("first_year"),
        F.max("publication_year").alias("last_year"),
    )


def author_profiles(authors: DataFrame, work_authors: DataFrame, works: DataFrame) -> DataFrame:
    """Works, citations, h-index, active years and institutions of every author, over all versions.

    An author's works are counted per citation count first, so even a very
    prolific author is a short list when the counts are put in order.
    """
    versions = authors.select("author_key", "author_id")
    written = work_authors.join(versions, "author_key").select("author_id", "work_id").distinct()
    grouped = written.join(work_facts(works), "work_id").groupBy("author_id", "cited").agg(
        F.count("*").alias("n"), F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year")
    )
    at_least = F.sum("n").over(Window.partitionBy("author_id").orderBy(F.col("cited").desc()))
    totals = grouped.withColumn("h", F.least(F.col("cited").cast("long"), at_least)).groupBy("author_id").agg(
        F.sum("n").alias("works"),
        F.sum(F.col("cited").cast("long") * F.col("n")).alias("citations"),
        F.max("h").alias("h_index"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )
    everyone = authors.groupBy("author_id").agg(F.count_distinct("institution_id").alias("institutions"))
    out = everyone.join(totals, "author_id", "left").fillna(0, ["works", "citations", "h_index"])
    return out.select("author_id", "works", "citations", "h_index", "first_year", "last_year", "institutions")


def author_history_by_date(authors: DataFrame, date: dt.date) -> DataFrame:
    """Every author's affiliation on a date, by start and end dates.

    ``versions_in_force`` above 1 shows overlapping dates, and
    ``dates_disagree`` that some version starts before one that arrived
    earlier, which a running maximum over the versions in order of arrival finds.
    """
    day = F.lit(date)
    earlier = Window.partitionBy("author_id").orderBy("author_key").rowsBetween(Window.unboundedPreceding, -1)
    versions = authors.select(
        "author_id",
        ((F.col("start_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") > day))).alias("valid"),
        (F.col("start_date") < F.max("start_date").over(earlier)).alias("back"),
        F.struct("start_date", "author_key", "institution_id").alias("version"),
    )
    return versions.groupBy("author_id").agg(
        F.count_if("valid").alias("versions_in_force"),
        F.max(F.when(F.col("valid"), F.col("version")))["institution_id"].alias("institution_id"),
        F.coalesce(F.max("back"), F.lit(False)).alias("dates_disagree"),
    )


def _list(rows: DataFrame, key: str, name: str, *columns: str) -> DataFrame:
    """Per ``key`` the sorted list of its rows' columns, one value or a struct each."""
    item = F.col(columns[0]) if len(columns) == 1 else F.struct(*columns)
    return rows.groupBy(F.col(key).alias("work_id")).agg(F.sort_array(F.collect_list(item)).alias(name))


def work_documents(wh: Warehouse) -> DataFrame:
    """One nested document per work: its authors, concepts and citations.

    Every list is built on its own before it meets the work, so no join
    multiplies another's rows. Links whose other end is missing are left out.
    """
    order = [F.col("cited_by_count").desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in ("title", "publication_year", "type")]
    place = F.row_number().over(Window.partitionBy("work_id").orderBy(*order))
    works = wh.fact_works.withColumn("place", place).where("place = 1").drop("place")
    places = wh.dim_institutions.select(
        "institution_id", F.col("display_name").alias("institution_name"), "country_code"
    )
    people = wh.dim_authors.join(places, "institution_id", "left")
    authors = _list(
        wh.bridge_work_authors.distinct().join(people, "author_key"),
        "work_id", "authors", "author_key", "author_id", "display_name", "institution_id", "institution_name", "country_code",
    )
    topics = wh.bridge_work_concepts.distinct().join(wh.dim_concepts, "concept_id")
    concepts = _list(topics, "work_id", "concepts", "concept_id", "display_name", "level")
    known, cites = wh.fact_works.select("work_id").distinct(), wh.bridge_work_citations.distinct()
    for end in ("citing_work_id", "cited_work_id"):
        cites = cites.join(known.toDF(end).hint("rebalance"), end, "left_semi")
    cited = _list(cites, "citing_work_id", "cited_works", "cited_work_id")
    inbound = cites.groupBy(F.col("cited_work_id").alias("work_id")).agg(F.count("*").alias("inbound_citations"))
    out = works
    for part in (authors, concepts, cited, inbound):
        out = out.join(part, "work_id", "left")
    full = [F.coalesce(c, F.array().cast(out.schema[c].dataType)).alias(c) for c in ("authors", "concepts", "cited_works")]
    return out.select(
        "work_id", "title", "publication_year", "type", "cited_by_count", *full,
        F.coalesce("inbound_citations", F.lit(0)).alias("inbound_citations"),
    )


def institution_impact(wh: Warehouse) -> DataFrame:
    """Works and mean citation impact of every institution, against works of the same field and year.

    A field is a concept of level 0. A work's impact is the mean, over its
    fields, of its citations relative to the mean of the field in that year.
    """
    facts = work_facts(wh.fact_works)
    fields = wh.dim_concepts.where("level = 0").select("concept_id")
    topics = wh.bridge_work_concepts.distinct().join(fields, "concept_id").join(facts, "work_id").where("first_year IS NOT NULL")
    norms = topics.groupBy("concept_id", "first_year").agg(F.avg("cited").alias("norm"))
    ratio = F.when(F.col("norm") == 0, 1.0).otherwise(F.col("cited") / F.col("norm"))
    scores = topics.join(norms, ["concept_id", "first_year"]).groupBy("work_id").agg(F.avg(ratio).alias("score"))
    places = wh.dim_authors.where("institution_id IS NOT NULL").select("author_key", "institution_id")
    written = wh.bridge_work_authors.join(places, "author_key").select("institution_id", "work_id").distinct()
    written = written.join(facts.select("work_id"), "work_id", "left_semi").join(scores, "work_id", "left")
    totals = written.groupBy("institution_id").agg(F.count("*").alias("works"), F.avg("score").alias("impact"))
    out = wh.dim_institutions.select("institution_id").join(totals, "institution_id", "left")
    return out.select("institution_id", F.coalesce("works", F.lit(0)).alias("works"), "impact")
