"""The feed of work records: scanning, cutting at its end and at a target.

A feed is a sequence of pages; each raw record carries its page number
(``batch_id``) and index in the page (``pos``). Arrival order is
``(batch_id, pos)``, so every "first wins" or "last wins" rule of the load is
an aggregate or window over those columns and any number of pages is
processed by one Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubmart import schemas
from pubmart.operators.ordered import exclusive_running_sum

DEFAULT_TARGET = 500_000


def read_work_records(spark: SparkSession, path: str) -> DataFrame:
    """Raw work records stored as Parquet, read with the explicit record schema."""
    return spark.read.schema(schemas.RAW_RECORD).parquet(path)


def read_feed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Page metadata (one row per landed page file), read with an explicit schema."""
    return spark.read.schema(schemas.FEED_PAGES).parquet(path)


def distinct_records(records: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``(batch_id, pos)``, with the given columns or else all.

    Rows that share a page and position are identical copies, so distinct rows
    will do, which needs no sort. Name the columns to keep all others out of
    the scan. The rows are hash-partitioned by page first: the de-duplication
    then runs inside each partition, and every later per-page step reuses this
    partitioning instead of shuffling again. A page holds a bounded number of
    records, so no partition is skewed by it.
    """
    if columns is not None:
        records = records.select("batch_id", "pos", *columns)
    return records.repartition("batch_id").distinct()


def select_fields(records: DataFrame, columns: Sequence[str] = schemas.SOURCE_COLUMNS) -> DataFrame:
    """Page number, position and the source fields that a job reads; the load reads ten."""
    return distinct_records(records, columns)


def scan_pages(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Ordered raw records with the landing time of their page.

    Every page counts, stale ones after the end of the feed included. Values
    pass through exactly as stored.
    """
    landed = pages.select("batch_id", "landed_at")
    return select_fields(records).join(landed, "batch_id", "left")


@dataclass(frozen=True)
class FeedBounds:
    """Where the feed ends.

    ``last_page`` is the first page without a next cursor and ``first_empty``
    the first page with no records; either may be absent.
    """

    last_page: int | None
    first_empty: int | None

    def keeps(self, batch_id):
        """Predicate on a ``batch_id`` column: the page belongs to the cut feed."""
        cond = F.lit(True)
        if self.last_page is not None:
            cond = cond & (batch_id <= F.lit(self.last_page))
        if self.first_empty is not None:
            cond = cond & (batch_id < F.lit(self.first_empty))
        return cond


def page_sizes(records: DataFrame) -> DataFrame:
    """Distinct records per page, from the two key columns only.

    Copies share their page and position, so counting distinct positions
    gives the page size after de-duplication without reading the nested
    fields.
    """
    return records.select("batch_id", "pos").distinct().groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))


def feed_bounds(pages: DataFrame, records: DataFrame) -> FeedBounds:
    """Compute the end of the feed with one small aggregate job.

    Only two numbers reach the driver. Filtering on them as literals lets the
    cut reach the Parquet scan as pushed-down filters.
    """
    with_records = records.select("batch_id").distinct().withColumn("has_rows", F.lit(True))
    row = (
        pages.select("batch_id", "next_cursor", "result_count")
        .join(with_records, "batch_id", "left")
        .agg(
            F.min(F.when(F.col("next_cursor").isNull(), F.col("batch_id"))).alias("e"),
            F.min(
                F.when(
                    (F.col("result_count") == 0) | F.col("has_rows").isNull(),
                    F.col("batch_id"),
                )
            ).alias("z"),
        )
        .first()
    )
    return FeedBounds(row["e"], row["z"])


def cut_pages(pages: DataFrame, bounds: FeedBounds) -> DataFrame:
    """The pages kept by the cut: ``batch_id, file_name, landed_at``."""
    return pages.filter(bounds.keeps(F.col("batch_id"))).select(
        "batch_id", "file_name", "landed_at"
    )


def cut_records(
    records: DataFrame,
    pages: DataFrame,
    bounds: FeedBounds,
    columns: Sequence[str] = schemas.SOURCE_COLUMNS,
    *,
    copies: bool = False,
) -> DataFrame:
    """Distinct records of the kept pages.

    A record whose page is not listed among the landed pages is not part of
    the feed. With ``copies`` repeated records stay in, which saves moving all
    records where the next steps give the same result with them.
    """
    kept = pages.filter(bounds.keeps(F.col("batch_id"))).select("batch_id")
    in_range = records.filter(bounds.keeps(F.col("batch_id")))
    selected = in_range.select("batch_id", "pos", *columns) if copies else select_fields(in_range, columns)
    return selected.join(kept, "batch_id", "left_semi")


def target_edge(sizes: DataFrame, target: int) -> tuple[int, int, int] | None:
    """Where the first ``target`` records end: ``(page, records kept in it, page size)``.

    ``sizes`` holds ``batch_id, n`` per page (:func:`page_sizes`). They are
    summed in page order in buckets; only the page where the running total
    reaches ``target`` and the count kept from it reach the driver. None
    when the feed is shorter.
    """
    running = exclusive_running_sum(sizes, "batch_id", "n", "before")
    row = (
        running.filter(F.col("before") + F.col("n") >= F.lit(target))
        .agg(F.min_by(F.struct("batch_id", "before", "n"), F.col("batch_id")).alias("edge"))
        .first()["edge"]
    )
    if row is None:
        return None
    return row["batch_id"], target - row["before"], row["n"]


def trim_to(records: DataFrame, edge: tuple[int, int, int] | None) -> DataFrame:
    """Keep the records up to ``edge`` (see :func:`target_edge`); copies of a record count once."""
    if edge is None:
        return records
    page, keep, _ = edge
    rank = F.dense_rank().over(Window.partitionBy("batch_id").orderBy("pos"))
    before = records.filter(F.col("batch_id") < F.lit(page))
    last = (
        records.filter(F.col("batch_id") == F.lit(page))
        .withColumn("__rank", rank)
        .filter(F.col("__rank") <= F.lit(keep))
        .drop("__rank")
    )
    return before.unionByName(last)


def take_target(records: DataFrame, target: int = DEFAULT_TARGET) -> DataFrame:
    """The first ``target`` records of the feed in arrival order.

    The page holding record ``target`` is cut after it; pages after it are
    dropped by a plain filter, and only that one page is ranked. Records
    count before validation, so rejected ones use up the target too.
    """
    return trim_to(records, target_edge(page_sizes(records), target))


# Portable SQL over the tables work_records and feed_pages: the distinct
# records of the pages kept by the cut, as the common table ``cut``, and the
# first 500,000 of them as ``cut_target``.
CUT_FEED_CTE = """
WITH has_rows AS (SELECT DISTINCT batch_id FROM work_records),
bounds AS (
  SELECT MIN(CASE WHEN p.next_cursor IS NULL THEN p.batch_id END) AS e,
         MIN(CASE WHEN p.result_count = 0 OR h.batch_id IS NULL THEN p.batch_id END) AS z
  FROM feed_pages p LEFT JOIN has_rows h ON h.batch_id = p.batch_id
),
kept AS (
  SELECT batch_id, file_name, landed_at FROM feed_pages
  WHERE (batch_id <= (SELECT e FROM bounds) OR (SELECT e FROM bounds) IS NULL)
    AND (batch_id < (SELECT z FROM bounds) OR (SELECT z FROM bounds) IS NULL)
),
cut AS (
  SELECT DISTINCT ON (batch_id, pos) * FROM work_records
  WHERE batch_id IN (SELECT batch_id FROM kept)
),
cut_target AS (
  SELECT * EXCLUDE (feed_rank) FROM (
    SELECT *, row_number() OVER (ORDER BY batch_id, pos) AS feed_rank FROM cut
  ) WHERE feed_rank <= 500000
)
"""

TAKE_TARGET_SQL = CUT_FEED_CTE + "SELECT batch_id, pos, id FROM cut_target"

SELECT_FIELDS_SQL = """
SELECT DISTINCT ON (batch_id, pos) batch_id, pos, id, title, display_name, publication_year,
  publication_date, cited_by_count, type, authorships, concepts, referenced_works
FROM work_records
"""
