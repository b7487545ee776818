"""Repairs that make a stored warehouse keep its declared rules.

Plain files enforce nothing, so keys may repeat, required values may be
missing and references may point nowhere. The repairs run in the order in
which tables depend on each other; each is a projection, a window over the few
rows concerned, or a semi-join. Repairing twice changes nothing more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pubmart.functions import two_letter_country
from pubmart.session import keep_lazy
from pubmart.sources.warehouse import Warehouse

#: Marks rows with a value that the repair changed.
CHANGED = "__changed"


def _first(rows: DataFrame, key: str, *order: Column) -> DataFrame:
    """The first row of every key in this order."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("__place", place).where("__place = 1").drop("__place")


def _set(rows: DataFrame, **values: Column) -> DataFrame:
    """The rows with new values, marked where one differs from before."""
    differs = F.lit(False)
    for name, value in values.items():
        differs |= ~F.col(name).eqNullSafe(value)
    return rows.withColumns({CHANGED: differs, **values})


def repair_institutions(institutions: DataFrame) -> DataFrame:
    """Country codes of two letters; an empty one is missing."""
    return _set(institutions, country_code=two_letter_country(F.col("country_code")))


def repair_works(works: DataFrame) -> DataFrame:
    """One row per work with a title and a citation count.

    Rows without a title go first. Of several rows of a work the one with the
    largest count stays; a missing count is lowest and becomes zero.
    """
    titled = works.where("title IS NOT NULL AND title <> ''")
    order = [F.col("cited_by_count").desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in ("title", "publication_year", "type")]
    return _set(_first(titled, "work_id", *order), cited_by_count=F.coalesce("cited_by_count", F.lit(0)))


def repair_authors(authors: DataFrame, institutions: DataFrame) -> DataFrame:
    """Known institutions only, and one current version per author.

    The current version with the largest key stays current. Every other one
    ends where the author's next version starts. Only authors with several
    current versions are put in order.
    """
    known = institutions.select(F.col("institution_id").alias("__known")).distinct()
    linked = authors.join(known, F.col("institution_id") == F.col("__known"), "left")
    current = authors.where("is_current").groupBy("author_id").agg(F.count("*").alias("n"), F.max("author_key").alias("__last"))
    several = current.where("n > 1").select("author_id", "__last")
    following = F.lead("start_date").over(Window.partitionBy("author_id").orderBy("author_key"))
    ends = authors.join(several, "author_id").withColumn("__end", following).where("is_current AND author_key < __last")
    joined = linked.join(ends.select("author_key", "__end", F.lit(True).alias("__closed")), "author_key", "left")
    closed = F.col("__closed").isNotNull()
    repaired = _set(
        joined,
        institution_id=F.col("__known"),
        end_date=F.when(closed, F.col("__end")).otherwise(F.col("end_date")),
        is_current=F.col("is_current") & ~closed,
    )
    return repaired.select(*authors.columns, CHANGED)


def repair_bridge(bridge: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Every pair once, and only where both ends exist.

    ``parents`` has the table of known keys, one column, for each column of
    the bridge. The rebalancing lets adaptive execution split a very frequent key.
    """
    kept = bridge.distinct()
    for column, keys in parents.items():
        kept = kept.join(keys.toDF(column).hint("rebalance"), column, "left_semi")
    return kept.select(*bridge.columns)


def repair_warehouse(wh: Warehouse, put: Callable[[str, DataFrame], DataFrame] = keep_lazy) -> tuple[Warehouse, DataFrame]:
    """The repaired warehouse, and per table the number of remaining rows with a changed value.

    ``put`` stores the dimensions and the fact table on the way, since the
    bridges and the counts read them again.
    """
    institutions = put("institutions", repair_institutions(wh.dim_institutions))
    works = put("works", repair_works(wh.fact_works))
    authors = put("authors", repair_authors(wh.dim_authors, institutions))
    work_ids, concept_ids = works.select("work_id"), wh.dim_concepts.select("concept_id").distinct()
    repaired = Warehouse(
        dim_institutions=institutions.drop(CHANGED),
        dim_concepts=wh.dim_concepts,
        dim_authors=authors.drop(CHANGED),
        fact_works=works.drop(CHANGED),
        bridge_work_authors=repair_bridge(
            wh.bridge_work_authors, {"work_id": work_ids, "author_key": authors.select("author_key")}
        ),
        bridge_work_concepts=repair_bridge(wh.bridge_work_concepts, {"work_id": work_ids, "concept_id": concept_ids}),
        bridge_work_citations=repair_bridge(
            wh.bridge_work_citations, {"citing_work_id": work_ids, "cited_work_id": work_ids}
        ),
    )
    marked = {"dim_institutions": institutions, "dim_authors": authors, "fact_works": works}
    counts = [df.agg(F.count_if(CHANGED).alias("rows_changed")).select(F.lit(n).alias("table_name"), "*") for n, df in marked.items()]
    return repaired, counts[0].unionByName(counts[1]).unionByName(counts[2])
