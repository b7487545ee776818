"""Type-2 history of author affiliations, merged without a loop over pages.

Only an author's first mention in each page counts. Walking an author's
counted mentions in page order, a mention opens a new version when there is
no earlier state or its institution differs, null-safely, from the previous
one; the previous version then ends at the mention's date. New versions are
numbered after the largest existing key in arrival order. Every step is a
join, an aggregate or a bucketed ordered scan (see :mod:`ordered`), so a
very frequent author is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pubmart.operators.merge import current_authors
from pubmart.session import keep_lazy
from pubmart.operators.ordered import (
    DEFAULT_BUCKET_SIZE,
    exclusive_running_sum,
    last_non_null_before,
)

# Order value of an author's stored state: before every page of the feed.
_STATE_ORDER = -1

# Stores a named intermediate table and returns it (lazily or as written).
Materialize = Callable[[str, DataFrame], DataFrame]


@dataclass
class AuthorMerge:
    """Result of merging author mentions into the history.

    ``dim_authors`` is the whole new table; ``new_versions`` lists the
    versions opened with their key and opening mention; ``key_after_page``
    maps ``(author_id, batch_id)`` to the author's current key once that page
    is applied, for linking works to authors.
    """

    dim_authors: DataFrame
    new_versions: DataFrame
    key_after_page: DataFrame


def first_mentions(mentions: DataFrame) -> DataFrame:
    """An author's first mention in each page, by position and authorship index."""
    w = Window.partitionBy("author_id", "batch_id").orderBy("pos", "authorship_index")
    return (
        mentions.withColumn("__rn", F.row_number().over(w))
        .filter("__rn = 1")
        .select(
            "author_id",
            "batch_id",
            "pos",
            "authorship_index",
            "display_name",
            "institution_id",
            "pub_date",
        )
    )


def author_states(existing_authors: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per mentioned author, the stored current version with the largest key."""
    current = current_authors(existing_authors, mentions)
    return current.groupBy("author_id").agg(
        F.max_by(F.struct("author_key", "institution_id"), F.col("author_key")).alias("s")
    ).select("author_id", F.col("s.author_key").alias("state_key"), F.col("s.institution_id").alias("state_institution"))


def merge_author_history(
    existing_authors: DataFrame,
    mentions: DataFrame,
    *,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
    put: Materialize = keep_lazy,
    largest_key=None,
) -> AuthorMerge:
    """Apply author mentions of any number of pages to the affiliation history.

    ``mentions`` are staged author rows (``extract_authors``). Pages apply in
    ascending ``batch_id`` order, exactly as if they were merged one by one.
    ``put`` stores intermediate tables (see :class:`pubmart.session.Workspace`);
    each of them is read several times by the later steps.
    ``largest_key`` is the largest key of the whole stored history when
    ``existing_authors`` holds only part of it (default: its own largest key).
    """
    # Finding the stored states and the sequence both read the first mentions.
    first = put("first_mentions", first_mentions(mentions))
    states = author_states(existing_authors, first)

    # The page and the institution of a row are its ``seq_order`` and ``inst``, so they move once.
    seq = first.select(
        "author_id",
        F.col("batch_id").alias("seq_order"),
        "pos",
        "authorship_index",
        "display_name",
        "pub_date",
        F.struct("institution_id").alias("inst"),
        F.lit(None).cast("long").alias("state_key"),
    ).unionByName(
        states.select(
            "author_id",
            F.lit(_STATE_ORDER).cast("long").alias("seq_order"),
            F.struct(F.col("state_institution").alias("institution_id")).alias("inst"),
            "state_key",
        ),
        allowMissingColumns=True,
    )
    # The ordered scan reads its input twice; store it once.
    seq = put("author_sequence", seq)
    seq = last_non_null_before(seq, ["author_id"], "seq_order", "inst", "prev_inst", bucket_size=bucket_size)
    is_mention = F.col("seq_order") != _STATE_ORDER
    opens_flag = is_mention & (
        F.col("prev_inst").isNull()
        | ~F.col("prev_inst.institution_id").eqNullSafe(F.col("inst.institution_id"))
    )
    # Only the mentions that open a version need their details later.
    details = F.struct("pos", "authorship_index", "display_name", "inst.institution_id", "pub_date")
    flagged = seq.select("author_id", "seq_order", "state_key", F.when(opens_flag, details).alias("opening"))
    seq = put("author_sequence_flagged", flagged)

    opens = seq.filter(F.col("opening").isNotNull()).select("author_id", F.col("seq_order").alias("batch_id"), "opening.*")
    keyed = put(
        "author_versions_opened",
        number_new_versions(existing_authors, opens, bucket_size=bucket_size, largest_key=largest_key),
    )

    # Forward-fill the current key over every counted mention.
    filled = (
        seq.join(
            keyed.select("author_id", F.col("batch_id").alias("seq_order"), "author_key"),
            ["author_id", "seq_order"],
            "left",
        )
        .withColumn("key_value", F.coalesce(F.col("author_key"), F.col("state_key")))
        .select("author_id", "seq_order", "key_value")
    )
    filled = last_non_null_before(
        filled,
        ["author_id"],
        "seq_order",
        "key_value",
        "key_after",
        inclusive=True,
        bucket_size=bucket_size,
    )
    key_after_page = filled.filter(F.col("seq_order") != _STATE_ORDER).select(
        "author_id", F.col("seq_order").alias("batch_id"), F.col("key_after").alias("author_key")
    )

    # A version ends where the author's next version opens.
    versions = keyed.withColumn("rev_order", -F.col("batch_id")).withColumn(
        "start", F.struct(F.col("pub_date").alias("d"))
    )
    versions = last_non_null_before(
        versions, ["author_id"], "rev_order", "start", "next_start", bucket_size=bucket_size
    )
    new_rows = versions.select(
        "author_key",
        "author_id",
        "display_name",
        "institution_id",
        F.col("pub_date").alias("start_date"),
        F.col("next_start.d").alias("end_date"),
        F.col("next_start").isNull().alias("is_current"),
    )

    # The stored state closes at the author's first new version.
    state_keys = seq.filter(F.col("seq_order") == _STATE_ORDER).select("author_id", "state_key")
    closes = (
        keyed.groupBy("author_id")
        .agg(F.min_by("pub_date", "batch_id").alias("close_date"))
        .join(state_keys, "author_id")
        .select(F.col("state_key").alias("author_key"), "close_date")
    )
    kept = existing_authors.join(closes, "author_key", "left").select(
        "author_key",
        "author_id",
        "display_name",
        "institution_id",
        "start_date",
        F.coalesce(F.col("close_date"), F.col("end_date")).alias("end_date"),
        F.when(F.col("close_date").isNotNull(), F.lit(False))
        .otherwise(F.col("is_current"))
        .alias("is_current"),
    )
    dim_authors = kept.unionByName(new_rows)
    new_versions = keyed.select("author_key", "author_id", "batch_id", "pos", "authorship_index")
    return AuthorMerge(dim_authors, new_versions, key_after_page)


def number_new_versions(
    existing_authors: DataFrame,
    opens: DataFrame,
    *,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
    largest_key=None,
) -> DataFrame:
    """Give opening mentions consecutive keys after the largest stored key.

    The order is ``(batch_id, pos, authorship_index)``. Per page counts are
    summed in buckets; inside a page the rank is a window over that page.
    """
    if largest_key is None:
        largest_key = existing_authors.select(F.coalesce(F.max("author_key"), F.lit(0)).cast("long")).scalar()
    base = F.lit(largest_key) if isinstance(largest_key, int) else largest_key
    per_page = opens.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    offsets = exclusive_running_sum(per_page, "batch_id", "n", "offset", bucket_size=bucket_size)
    offsets = offsets.select("batch_id", "offset")
    rank = F.row_number().over(Window.partitionBy("batch_id").orderBy("pos", "authorship_index"))
    return (
        opens.withColumn("__rank", rank)
        .join(offsets, "batch_id")
        .withColumn("author_key", base + F.col("offset") + F.col("__rank"))
        .drop("__rank", "offset")
    )


def author_links(last_copy_mentions: DataFrame, key_after_page: DataFrame) -> DataFrame:
    """Work-author pairs: each page's last copy of a work to its authors' current versions."""
    return last_copy_mentions.join(key_after_page, ["author_id", "batch_id"]).select("work_id", "author_key")


def link_authors(existing_links: DataFrame, last_copy_mentions: DataFrame, key_after_page: DataFrame) -> DataFrame:
    """Work-author bridge after linking each page's last copies to current versions.

    A work links to the version of each of its authors that is current once
    its own page is applied, by arrival rather than by date. Links only
    accumulate; the result is a set.
    """
    links = author_links(last_copy_mentions, key_after_page)
    return existing_links.select("work_id", "author_key").unionByName(links).distinct()
