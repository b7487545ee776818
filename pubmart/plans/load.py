"""The load: landed pages to a seven-table warehouse, in one Spark job.

Pages apply in ascending ``batch_id`` order with these rules:

* ``dim_institutions``, ``dim_concepts``: the first mention of a new id wins
  for good; existing rows never change.
* ``dim_authors``: type-2 history of each author's primary institution.
* ``fact_works``: first title and year, last count, last non-null type.
* bridges: set unions; only the last copy of a work in a page supplies rows.
  Citations keep edges to works already loaded (``"loaded"``, the default)
  or, as the original code behaves, only to works of the same page
  (``"batch"``).

Because every rule is stated over ``(batch_id, pos)``, applying many pages
at once gives the same tables as applying them one by one or in any split at
page boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubmart.functions import DEFAULT_ID_PREFIX, chosen_title, clean_id, resolve_date, round_half_up_ratio
from pubmart.operators import bridges, extract, history, merge, normalize
from pubmart.operators.ordered import DEFAULT_BUCKET_SIZE, exclusive_running_sum
from pubmart.session import Workspace, keep_lazy
from pubmart.sources import feed
from pubmart.sources.warehouse import (
    Snapshot,
    Warehouse,
    bucket_of,
    create_warehouse,
    read_latest,
    write_snapshot,
)

CITATION_RULES = ("loaded", "batch")


def clean_records(records: DataFrame, prefix: str = DEFAULT_ID_PREFIX) -> DataFrame:
    """Records with ``reject_reason`` and, for accepted ones, ``work_id``, ``chosen_title`` and ``pub_date``.

    Every record is judged by itself, so this may come before or after the
    removal of repeated records.
    """
    ok = F.col("reject_reason").isNull()
    return (
        normalize.with_reason(records, prefix)
        .withColumn("work_id", F.when(ok, clean_id(F.col("id"), prefix)))
        .withColumn("chosen_title", F.when(ok, chosen_title(F.col("title"), F.col("display_name"))))
        .withColumn("pub_date", F.when(ok, resolve_date(F.col("publication_date"), F.col("publication_year"))))
    )


def mark_last_copies(cleaned: DataFrame) -> DataFrame:
    """Cleaned records with ``is_last_copy``: no later accepted record of the page has the same work (null if rejected)."""
    ok = F.col("reject_reason").isNull()
    last_pos = F.max(F.when(ok, F.col("pos"))).over(Window.partitionBy("batch_id", "work_id"))
    return cleaned.withColumn("is_last_copy", F.when(ok, F.col("pos") == last_pos))


def classify(records: DataFrame, prefix: str = DEFAULT_ID_PREFIX) -> DataFrame:
    """Records with ``reject_reason`` and, for accepted ones, clean fields.

    Adds ``work_id``, ``chosen_title``, ``pub_date`` and ``is_last_copy``;
    these are null on rejected rows.
    """
    return mark_last_copies(clean_records(records, prefix))


@dataclass
class Staging:
    """Staging rows of the accepted records of a set of pages."""

    classified: DataFrame
    prefix: str = DEFAULT_ID_PREFIX

    @cached_property
    def accepted(self) -> DataFrame:
        return self.classified.filter(F.col("reject_reason").isNull())

    @cached_property
    def rejected(self) -> DataFrame:
        return self.classified.filter(F.col("reject_reason").isNotNull()).select(
            "batch_id", "pos", "id", F.col("reject_reason").alias("reason")
        )

    @cached_property
    def deliveries(self) -> DataFrame:
        return normalize.project_works(self.accepted)

    @cached_property
    def institutions(self) -> DataFrame:
        return extract.extract_institutions(self.accepted, self.prefix)

    @cached_property
    def mentions(self) -> DataFrame:
        return extract.extract_authors(self.accepted, self.prefix, extra=["work_id", "is_last_copy"])

    @cached_property
    def concepts(self) -> DataFrame:
        return extract.extract_concepts(self.accepted, self.prefix, extra=["work_id", "is_last_copy"])

    @cached_property
    def references(self) -> DataFrame:
        return extract.extract_references(self.accepted, self.prefix, extra=["is_last_copy"])

    @cached_property
    def last_mentions(self) -> DataFrame:
        """Mentions of the last copy of each work in each page."""
        return self.mentions.filter(F.col("is_last_copy"))

    @cached_property
    def last_concepts(self) -> DataFrame:
        """Concepts of the last copy of each work in each page."""
        return self.concepts.filter(F.col("is_last_copy"))

    @cached_property
    def last_references(self) -> DataFrame:
        """References of the last copy of each work in each page."""
        return self.references.filter(F.col("is_last_copy"))


def prepare(records: DataFrame, prefix: str = DEFAULT_ID_PREFIX) -> DataFrame:
    """Records with ``reject_reason`` and, for accepted ones, the fact row and clean lists.

    Each record is prepared by itself, so nothing is moved between tasks. Store
    the result and read it through :class:`PreparedStaging`.
    """
    ok = F.col("reject_reason").isNull()
    lists = ["authorships", "concepts", "referenced_works"]
    cleaned = clean_records(records, prefix).withColumn("raw_id", F.when(~ok, F.col("id")))
    cleaned = cleaned.withColumns({name: F.when(ok, F.col(name)) for name in lists})
    facts = normalize.project_works(cleaned, "reject_reason", "raw_id", "pub_date", *lists)
    return extract.record_lists(facts, [c for c in facts.columns if c not in lists], prefix)


class PreparedStaging(Staging):
    """Staging rows read from stored :func:`prepare` rows, which may hold copies of records.

    Every merge gives the same tables with copies as without them. The last
    copy of a work in a page is found on ids alone, per kind of list.
    """

    @cached_property
    def rejected(self) -> DataFrame:
        rejected = self.classified.filter(F.col("reject_reason").isNotNull())
        return rejected.select("batch_id", "pos", F.col("raw_id").alias("id"), F.col("reject_reason").alias("reason")).distinct()

    @cached_property
    def deliveries(self) -> DataFrame:
        return self.accepted.select(
            "batch_id", "pos", "work_id", "title", "publication_year", "cited_by_count", "type"
        )

    @cached_property
    def institutions(self) -> DataFrame:
        return self.accepted.select("batch_id", "pos", F.inline("institutions"))

    @cached_property
    def mentions(self) -> DataFrame:
        return self.accepted.select("batch_id", "pos", "pub_date", F.inline("authors"))

    @cached_property
    def concepts(self) -> DataFrame:
        return self.accepted.select("batch_id", "pos", F.inline("concepts"))

    @cached_property
    def references(self) -> DataFrame:
        cited = F.posexplode("cited_ids").alias("ref_index", "cited_work_id")
        return self.accepted.select("batch_id", "pos", "work_id", cited).select(
            "batch_id", "pos", "work_id", "cited_work_id", "ref_index"
        )

    @cached_property
    def last_mentions(self) -> DataFrame:
        return self._last_ids("authors.author_id", "author_id")

    @cached_property
    def last_concepts(self) -> DataFrame:
        return self._last_ids("concepts.concept_id", "concept_id")

    @cached_property
    def last_references(self) -> DataFrame:
        return self._last_ids("cited_ids", "cited_work_id")

    def _last_ids(self, ids: str, name: str) -> DataFrame:
        latest = Window.partitionBy("batch_id", "work_id").orderBy(F.col("pos").desc())
        listed = self.accepted.select("batch_id", "work_id", "pos", F.col(ids).alias("ids"))
        last = listed.withColumn("__rn", F.row_number().over(latest)).filter("__rn = 1")
        return last.select("batch_id", "work_id", F.explode("ids").alias(name))


BRIDGES = ("bridge_work_authors", "bridge_work_concepts", "bridge_work_citations")


@dataclass
class MergeResult:
    """The merged warehouse, the author merge, and the rows some tables gain.

    ``gains`` maps a table to the rows it gains over the existing table when
    the merge only adds rows to it; those tables can be committed by writing
    the gained rows alone.
    """

    warehouse: Warehouse
    authors: history.AuthorMerge
    gains: dict[str, DataFrame]


def merge_staging(
    existing: Warehouse,
    staging: Staging,
    *,
    citations: str = "loaded",
    bucket_size: int = DEFAULT_BUCKET_SIZE,
    put: history.Materialize = keep_lazy,
    distinct: frozenset[str] | set[str] = frozenset(),
    updated: dict[str, DataFrame] | None = None,
    largest_key: int | None = None,
) -> MergeResult:
    """The seven merged tables after applying the staged pages.

    ``put`` stores the intermediate tables of the author history; with the
    default the whole result stays one lazy plan. ``distinct`` names the
    existing bridges known to hold no repeated pair, which then only gain
    rows instead of being de-duplicated as a whole. ``updated`` may give, for
    ``fact_works`` and ``dim_authors``, only the stored rows the merge can
    change (the buckets its keys fall in); the merged tables then hold just
    those rows, and ``largest_key`` is the largest author key of all.
    """
    updated = updated or {}
    if citations not in CITATION_RULES:
        raise ValueError(f"citations must be one of {CITATION_RULES}")
    authors = history.merge_author_history(
        updated.get("dim_authors", existing.dim_authors),
        staging.mentions,
        bucket_size=bucket_size,
        put=put,
        largest_key=largest_key,
    )
    refs = staging.last_references
    if citations == "loaded":
        united = "bridge_work_citations" not in distinct
        edges = bridges.loaded_edges(refs, existing.fact_works, staging.deliveries, united=united)
    else:
        edges = bridges.same_page_edges(refs, staging.deliveries)
    new_pairs = {
        "bridge_work_authors": (
            history.author_links(staging.last_mentions, authors.key_after_page),
            ["work_id", "author_key"],
        ),
        "bridge_work_concepts": (bridges.concept_pairs(staging.last_concepts), ["work_id", "concept_id"]),
        "bridge_work_citations": (edges, bridges.CITATION_KEYS),
    }
    gains: dict[str, DataFrame] = {}
    merged_bridges = {}
    for name, (pairs, keys) in new_pairs.items():
        full, gained = bridges.union_pairs(getattr(existing, name), pairs, keys, name in distinct)
        merged_bridges[name] = full
        if gained is not None:
            gains[name] = gained
    new_institutions = merge.new_entities(
        existing.dim_institutions, staging.institutions, "institution_id", merge.INSTITUTION_ORDER
    )
    new_concepts = merge.new_entities(existing.dim_concepts, staging.concepts, "concept_id", merge.CONCEPT_ORDER)
    gains["dim_institutions"] = new_institutions
    gains["dim_concepts"] = new_concepts
    wh = Warehouse(
        dim_institutions=existing.dim_institutions.unionByName(new_institutions),
        dim_concepts=existing.dim_concepts.unionByName(new_concepts),
        dim_authors=authors.dim_authors,
        fact_works=merge.merge_works(updated.get("fact_works", existing.fact_works), staging.deliveries),
        **merged_bridges,
    )
    return MergeResult(wh, authors, gains)


def build_warehouse(
    existing: Warehouse,
    staging: Staging,
    *,
    citations: str = "loaded",
    bucket_size: int = DEFAULT_BUCKET_SIZE,
    put: history.Materialize = keep_lazy,
) -> tuple[Warehouse, history.AuthorMerge]:
    """The seven merged tables after applying the staged pages (see :func:`merge_staging`)."""
    result = merge_staging(
        existing, staging, citations=citations, bucket_size=bucket_size, put=put
    )
    return result.warehouse, result.authors


@dataclass
class FeedSlice:
    """The records of the pages to apply, with what the cut decided.

    ``trimmed`` is true when the target cut a page in two.
    """

    records: DataFrame
    bounds: feed.FeedBounds
    trimmed: bool


def slice_feed(
    records: DataFrame,
    pages: DataFrame,
    *,
    target: int | None = feed.DEFAULT_TARGET,
    after_mark: int | None = None,
    copies: bool = False,
) -> FeedSlice:
    """Distinct cut-feed records, optionally only pages after ``after_mark``
    and only the first ``target`` records in feed order.

    With ``copies`` repeated records stay in. :func:`apply_pages` gives the
    same result with them, and the records need not move to find them.
    """
    bounds = feed.feed_bounds(pages, records)
    in_feed = records
    if after_mark is not None:
        in_feed = records.filter(F.col("batch_id") > F.lit(after_mark))
    cut = feed.cut_records(in_feed, pages, bounds, copies=copies)
    trimmed = False
    if target is not None:
        kept_pages = pages.filter(bounds.keeps(F.col("batch_id"))).select("batch_id")
        sizes = feed.page_sizes(in_feed.filter(bounds.keeps(F.col("batch_id")))).join(kept_pages, "batch_id", "left_semi")
        edge = feed.target_edge(sizes, target)
        cut = feed.trim_to(cut, edge)
        trimmed = edge is not None and edge[1] < edge[2]
    return FeedSlice(cut, bounds, trimmed)


def plan_load(
    spark: SparkSession,
    records: DataFrame,
    pages: DataFrame,
    *,
    existing: Warehouse | None = None,
    target: int | None = feed.DEFAULT_TARGET,
    citations: str = "loaded",
    prefix: str = DEFAULT_ID_PREFIX,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
    workspace: Workspace | None = None,
    store_history: bool = True,
) -> tuple[Warehouse, Staging]:
    """The warehouse a load of the cut feed produces, without committing it.

    With no ``existing`` warehouse every table starts empty. The classified
    records and the steps of the author history are written once to
    ``workspace`` (a new folder under the checkpoint folder by default); the
    seven tables are returned as DataFrames over them. Without
    ``store_history`` the author history stays a lazy plan, which costs
    nothing where only tables that do not depend on it are read.
    """
    existing = existing or Warehouse.empty(spark)
    workspace = workspace or Workspace(spark)
    sl = slice_feed(records, pages, target=target)
    staging = PreparedStaging(workspace.put("prepared_records", prepare(sl.records, prefix)), prefix)
    wh, _ = build_warehouse(
        existing,
        staging,
        citations=citations,
        bucket_size=bucket_size,
        put=workspace.put if store_history else keep_lazy,
    )
    return wh, staging


def page_range(records: DataFrame) -> tuple[int, int] | None:
    """Smallest and largest page of ``records`` (None when empty), one small job."""
    row = records.agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi")).first()
    return None if row["lo"] is None else (row["lo"], row["hi"])


def apply_pages(
    spark: SparkSession,
    root: str,
    records: DataFrame,
    *,
    resumable: bool = True,
    citations: str = "loaded",
    prefix: str = DEFAULT_ID_PREFIX,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
    base: Snapshot | None = None,
    extra: dict[str, DataFrame] | None = None,
) -> Snapshot:
    """Merge the pages of ``records`` into the newest snapshot and commit a new one.

    The records are cleaned and written once to a work folder, so the seven
    merges read them back with column pruning instead of recomputing the
    cut; ``records`` may hold copies of a record. Rejected records are committed with the version as the
    ``rejected_records`` table. The new mark is the last page applied, so a
    page whose records were all rejected still advances it. Pages up to the
    stored mark are committed already and are skipped, so a replay changes
    nothing; rejected records of earlier commits are kept. A store whose
    last page was cut at a target takes no more pages.
    """
    base = base or create_warehouse(spark, root)
    check_continuable(base)
    if base.mark is not None:
        records = records.filter(F.col("batch_id") > base.mark)
    workspace = Workspace(spark)
    prepared = workspace.put("prepared_records", prepare(records, prefix))
    staging = PreparedStaging(prepared, prefix)
    pages = page_range(prepared)
    rejected = staging.rejected
    if "rejected_records" in base.extra:
        rejected = base.extra["rejected_records"].unionByName(rejected)
    tables = {**(extra or {}), "rejected_records": rejected}
    if pages is None:
        # No page to apply: the tables stay exactly as they are.
        if base.paths:
            snap = write_snapshot(
                spark,
                root,
                None,
                mark=base.mark,
                resumable=resumable,
                extra=tables,
                previous=base,
                distinct=base.distinct,
            )
        else:
            snap = write_snapshot(spark, root, base.warehouse, mark=base.mark, resumable=resumable, extra=tables)
    else:
        updated, touched, largest_key = _touched_buckets(base, staging)
        result = merge_staging(
            base.warehouse,
            staging,
            citations=citations,
            bucket_size=bucket_size,
            put=workspace.put,
            distinct=base.distinct,
            updated=updated,
            largest_key=largest_key,
        )
        snap = write_snapshot(
            spark,
            root,
            result.warehouse,
            mark=pages[1],
            resumable=resumable,
            extra=tables,
            previous=base if base.paths else None,
            appends=result.gains if base.paths else None,
            distinct={*BRIDGES, "fact_works"},
            touched=touched,
        )
    workspace.drop()
    return snap


def _touched_buckets(base: Snapshot, staging: Staging):
    """Stored rows the merge can change, for a bucketed base: the buckets of
    the delivered works and of the mentioned authors (at most one number per
    bucket reaches the driver), and the largest author key of all. A fact
    table that may still hold a work twice is merged as a whole once.
    """
    if not base.paths or not base.buckets:
        return {}, {}, None
    n = base.buckets
    keyed = {"fact_works": (staging.deliveries, "work_id"), "dim_authors": (staging.mentions, "author_id")}
    touched = {}
    for name, (rows, key) in keyed.items():
        if base.paths[name] and (name != "fact_works" or name in base.distinct):
            touched[name] = {r[0] for r in rows.select(bucket_of(F.col(key), n)).distinct().collect()}
        else:
            touched[name] = set(range(n))
    updated = {name: base.bucket_rows(name, buckets) for name, buckets in touched.items()}
    largest_key = 0
    if base.paths["dim_authors"]:
        largest_key = base.warehouse.dim_authors.agg(F.coalesce(F.max("author_key"), F.lit(0))).first()[0]
    return updated, touched, int(largest_key)


def load_warehouse(
    spark: SparkSession,
    records: DataFrame,
    pages: DataFrame,
    root: str,
    *,
    target: int = feed.DEFAULT_TARGET,
    citations: str = "loaded",
    prefix: str = DEFAULT_ID_PREFIX,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> Snapshot:
    """Build a new warehouse under ``root`` from the first ``target`` records.

    Creates the seven empty tables if ``root`` holds no snapshot, cuts the
    feed at its end and at the target, quarantines rejected records with
    their reasons and commits one snapshot whose mark is the last page. The
    snapshot is marked not resumable when the target cut a page in two; later
    loads into the same store then fail instead of skipping records.
    """
    sl = slice_feed(records, pages, target=target, copies=True)
    return apply_pages(
        spark,
        root,
        sl.records,
        resumable=not sl.trimmed,
        citations=citations,
        prefix=prefix,
        bucket_size=bucket_size,
    )


def check_continuable(base: Snapshot) -> None:
    """Fail if the newest load stopped within a page.

    The rest of that page could not be added as if the page had been applied
    at once, and skipping it would lose its records for good.
    """
    if not base.resumable:
        raise ValueError(
            f"the last load stopped within page {base.mark} at its target, so no load can continue it; "
            "load into a new store with the larger target"
        )


class FeedGapError(RuntimeError):
    """Pages to apply do not follow the mark without a gap."""


def check_consecutive(records: DataFrame, mark: int | None) -> tuple[int | None, int | None]:
    """First and last page of ``records``; fail unless they run on from ``mark``."""
    row = records.agg(
        F.min("batch_id").alias("lo"),
        F.max("batch_id").alias("hi"),
        F.count_distinct("batch_id").alias("n"),
    ).first()
    lo, hi, n = row["lo"], row["hi"], row["n"]
    if lo is None:
        return None, None
    expected_first = 0 if mark is None else mark + 1
    if lo != expected_first or hi - lo + 1 != n:
        raise FeedGapError(f"pages {lo}..{hi} ({n} distinct) do not follow mark {mark}")
    return lo, hi


def pages_until_target(
    records: DataFrame,
    existing_works: DataFrame,
    target: int,
    prefix: str = DEFAULT_ID_PREFIX,
) -> int | None:
    """The first page after which the fact table holds at least ``target`` works.

    Works are counted by distinct clean id: those stored plus those first
    accepted in each page, summed in page order. None if never reached.
    """
    accepted = classify(records, prefix).filter(F.col("reject_reason").isNull())
    firsts = (
        accepted.select("work_id", "batch_id")
        .join(existing_works.select("work_id").distinct(), "work_id", "left_anti")
        .groupBy("work_id")
        .agg(F.min("batch_id").alias("batch_id"))
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    all_pages = records.select("batch_id").distinct().join(firsts, "batch_id", "left").fillna(0, ["n"])
    stored = existing_works.select("work_id").distinct().count()
    running = exclusive_running_sum(all_pages, "batch_id", "n", "before")
    hit = running.filter(F.lit(stored) + F.col("before") + F.col("n") >= F.lit(target)).agg(F.min("batch_id")).first()[0]
    return hit


def resume_load(
    spark: SparkSession,
    records: DataFrame,
    pages: DataFrame,
    root: str,
    *,
    target: int = feed.DEFAULT_TARGET,
    citations: str = "loaded",
    prefix: str = DEFAULT_ID_PREFIX,
) -> Snapshot:
    """Continue a stopped load from the mark of the newest snapshot.

    Applies only pages after the mark, in order, stopping after the first
    page at which the fact table holds ``target`` works or at the end of the
    cut feed. Does nothing if the snapshot already holds ``target`` works.
    Committed pages are never applied twice; a gap in page numbers fails.
    """
    base = read_latest(spark, root)
    if base is None:
        base = create_warehouse(spark, root)
    check_continuable(base)
    if base.warehouse.fact_works.count() >= target:
        return base
    sl = slice_feed(records, pages, target=None, after_mark=base.mark, copies=True)
    check_consecutive(sl.records, base.mark)
    stop = pages_until_target(sl.records, base.warehouse.fact_works, target, prefix)
    todo = sl.records if stop is None else sl.records.filter(F.col("batch_id") <= F.lit(stop))
    return apply_pages(spark, root, todo, citations=citations, prefix=prefix, base=base)


def load_report(
    records: DataFrame,
    pages: DataFrame,
    *,
    target: int = feed.DEFAULT_TARGET,
    prefix: str = DEFAULT_ID_PREFIX,
) -> DataFrame:
    """Per page of the load: records kept, loaded, skipped, new works, running total.

    ``pct_of_target`` is ``100 * running_total / target`` rounded half up to
    one decimal.
    """
    sl = slice_feed(records, pages, target=target)
    classified = classify(sl.records, prefix)
    ok = F.col("reject_reason").isNull()
    per_page = classified.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(ok).alias("loaded"),
        F.count_if(~ok).alias("skipped"),
    )
    new_works = (
        classified.filter(ok)
        .groupBy("work_id")
        .agg(F.min("batch_id").alias("batch_id"))
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("new_works"))
    )
    report = per_page.join(new_works, "batch_id", "left").fillna(0, ["new_works"])
    report = exclusive_running_sum(report, "batch_id", "loaded", "before")
    running = F.col("before") + F.col("loaded")
    return report.select(
        "batch_id",
        "records",
        "loaded",
        "skipped",
        F.col("new_works").cast("long").alias("new_works"),
        running.alias("running_total"),
        round_half_up_ratio(running * 100, F.lit(target), 1).alias("pct_of_target"),
    )


# ---------------------------------------------------------------- reference SQL
# Portable SQL over work_records and feed_pages for a load into an empty
# warehouse with the default target (the first 500,000 cut-feed records).

_TARGETED_STAGING_CTE = extract.STAGING_TARGET_CTE

LOAD_DIM_INSTITUTIONS_SQL = (
    _TARGETED_STAGING_CTE
    + """
SELECT institution_id, display_name, ror, country_code, type FROM (
  SELECT *, row_number() OVER (PARTITION BY institution_id ORDER BY batch_id, pos, authorship_index) AS rn
  FROM inst_rows
) WHERE rn = 1
"""
)

LOAD_DIM_CONCEPTS_SQL = (
    _TARGETED_STAGING_CTE
    + """
SELECT concept_id, display_name, level FROM (
  SELECT *, row_number() OVER (PARTITION BY concept_id ORDER BY batch_id, pos, concept_index) AS rn
  FROM concept_rows
) WHERE rn = 1
"""
)

LOAD_WORK_CONCEPTS_SQL = (
    _TARGETED_STAGING_CTE
    + """
SELECT DISTINCT c.work_id, c.concept_id FROM concept_rows c
JOIN last_copy l ON l.batch_id = c.batch_id AND l.work_id = c.work_id AND l.pos = c.pos
"""
)

LOAD_CITATIONS_SQL = (
    _TARGETED_STAGING_CTE
    + """
SELECT DISTINCT r.work_id AS citing_work_id, r.cited_work_id FROM ref_rows r
JOIN last_copy l ON l.batch_id = r.batch_id AND l.work_id = r.work_id AND l.pos = r.pos
WHERE EXISTS (SELECT 1 FROM accepted a WHERE a.work_id = r.cited_work_id AND a.batch_id <= r.batch_id)
"""
)

LOAD_WAREHOUSE_SQL = (
    _TARGETED_STAGING_CTE
    + """
SELECT DISTINCT work_id,
  first_value(left(chosen_title, 5000)) OVER w AS title,
  first_value(publication_year) OVER w AS publication_year,
  last_value(COALESCE(cited_by_count, 0)) OVER w AS cited_by_count,
  last_value(type IGNORE NULLS) OVER w AS type
FROM accepted
WINDOW w AS (PARTITION BY work_id ORDER BY batch_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""
)

LOAD_REPORT_SQL = (
    _TARGETED_STAGING_CTE
    + """,
per_page AS (
  SELECT batch_id, COUNT(*) AS records, COUNT(*) FILTER (WHERE reject_reason IS NULL) AS loaded,
         COUNT(*) FILTER (WHERE reject_reason IS NOT NULL) AS skipped
  FROM classified GROUP BY batch_id
),
firsts AS (SELECT work_id, MIN(batch_id) AS batch_id FROM accepted GROUP BY work_id),
news AS (SELECT batch_id, COUNT(*) AS new_works FROM firsts GROUP BY batch_id),
running AS (
  SELECT p.*, COALESCE(n.new_works, 0) AS new_works,
         SUM(p.loaded) OVER (ORDER BY p.batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
  FROM per_page p LEFT JOIN news n ON n.batch_id = p.batch_id
)
SELECT batch_id, records, loaded, skipped, CAST(new_works AS BIGINT) AS new_works,
       CAST(running_total AS BIGINT) AS running_total,
       CAST((2000 * running_total + 500000) // (2 * 500000) AS DOUBLE) / 10 AS pct_of_target
FROM running
"""
)
