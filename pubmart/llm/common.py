"""Small column and table helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubmart.session import Workspace

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: One ASCII white-space character.
BLANK = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def text_of(column: str = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tag_rows(documents: DataFrame) -> DataFrame:
    """Each row as (``row_id``, ``row``): a number of its own and the whole row.

    Ids of documents may be null or repeated, so jobs that must tell rows
    apart write this table once and use ``row_id``. The original columns stay
    inside ``row``, where their names cannot clash with anything.
    """
    return documents.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row"))


def mark_rows(work: Workspace, tagged: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``marked``: whether ``ids``, one column ``row_id``, lists the row.

    The ids become bitmaps, one bit for each of 32,768 consecutive numbers,
    so Spark can broadcast them where it would have to shuffle whole rows to
    meet a list of ids. They are written first, so that their size is known.
    Beyond the broadcast limit the join is by bitmap, none of which stands for
    more than these rows.
    """
    bucket = F.bitmap_bucket_number("row_id").alias("_bucket")
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("row_id")).alias("_bits")
    bitmaps = ids.select("row_id", bucket).repartition("_bucket").groupBy("_bucket").agg(bits)
    bitmaps = work.put("bitmaps", bitmaps)
    place = F.bitmap_bit_position("row_id")
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    marked = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    joined = tagged.withColumn("_bucket", F.bitmap_bucket_number("row_id")).join(bitmaps, "_bucket", "left")
    return joined.withColumn("marked", marked).drop("_bucket", "_bits")
