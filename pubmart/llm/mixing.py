"""Mix sources to target weights with a low-discrepancy schedule.

Every source's documents are shuffled and laid end to end, and that line of
words is cut into blocks of equal length. A schedule then hands out slots:
slot number ``i`` draws the point ``i * golden ratio`` (its fraction), which
falls into one source's share of the unit interval. Such points fill an
interval far more evenly than random ones, so at any moment the mix is close
to its weights. A source's slots take its blocks in turn, starting over when
all are taken, and never more often than ``MAX_REPEATS`` times.

Defined results: null texts have no words and nothing is taken from them; a
null source is a source of its own, listed last; repeated rows are taken each
on their own; the same rows give the same mix in every run; an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubmart.llm.common import WORD, read_table, text_of
from pubmart.session import Workspace

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Blocks per source on average, and the least for a small source.
BLOCKS = 4096
LEAST_BLOCKS = 64
GOLDEN = (5**0.5 - 1) / 2
#: Schedule positions that share one key in the join of slots and sources.
CELL = 64


def plan_sources(sized: DataFrame) -> DataFrame:
    """One row per source: its size, target, block length and place in the schedule.

    Targets follow the weights, but stop at ``MAX_REPEATS`` times the source's
    size; what is cut off goes to the other sources by weight. In order of
    size by weight, the common level is the largest of the levels that result
    from capping the first few sources.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    numbered = sources.withColumn("number", F.row_number().over(by_name)).withColumns(
        {
            "weight": F.get(weights, (F.col("number") - 1) % len(WEIGHTS)),
            "cap": (MAX_REPEATS * F.col("source_size")).cast("double"),
            "total": F.sum("source_size").over(everything),
            "sources": F.count("*").over(everything),
        }
    )
    fullest_last = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    capped = F.coalesce(F.sum("cap").over(fullest_last.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fullest_last.rowsBetween(0, Window.unboundedFollowing))
    levels = numbered.withColumn("level", (F.col("total") - capped) / open_weight)
    target = F.least(F.max("level").over(everything) * F.col("weight"), F.col("cap"))
    share = F.floor(F.col("total") / (F.col("sources") * BLOCKS))
    block = F.greatest(F.lit(1), F.least(share, F.floor(F.col("source_size") / LEAST_BLOCKS)))
    planned = levels.withColumns({"target": target, "block": block.cast("long")})
    planned = planned.withColumn("slots", F.col("target") / F.col("block"))
    return planned.select(
        "source",
        "number",
        "source_size",
        "target",
        "block",
        F.ceil(F.col("source_size") / F.col("block")).alias("blocks"),
        (F.sum("slots").over(Window.orderBy("number")) - F.col("slots")).alias("begin"),
        F.sum("slots").over(Window.orderBy("number")).alias("end"),
    )


def schedule(spark: SparkSession, planned: DataFrame) -> DataFrame:
    """The mix in order: which block of which source every slot takes.

    Points meet the sources through cells of the schedule, an equality join.
    """
    slots = planned.agg(F.coalesce(F.round(F.max("end")), F.lit(0)).cast("long")).first()[0]
    point = F.col("slot") * F.lit(GOLDEN) % 1 * slots
    points = spark.range(slots).select(F.col("id").alias("slot")).withColumn("point", point)
    points = points.withColumn("cell", F.floor(F.col("point") / CELL))
    cells = F.sequence(F.floor(F.col("begin") / CELL), F.floor(F.col("end") / CELL))
    parts = planned.where("end > begin").select("number", "blocks", "begin", "end", F.explode(cells).alias("cell"))
    drawn = points.join(parts, "cell").where("begin <= point and point < end")
    turn = F.row_number().over(Window.partitionBy("number").orderBy("slot")) - 1
    ranked = drawn.withColumn("turn", turn).where(F.col("turn") < MAX_REPEATS * F.col("blocks"))
    return ranked.select("slot", "number", (F.col("turn") % F.col("blocks")).alias("place"))


def _lines(sized: DataFrame) -> DataFrame:
    """Where each document begins on its source's shuffled line of words.

    Hash ranges are summed first, so no task has to walk a whole source.
    """
    ranged = sized.withColumn("range", F.shiftrightunsigned("spread", 52))
    sums = ranged.groupBy("number", "range").agg(F.sum("size").alias("in_range"))
    before = F.sum("in_range").over(Window.partitionBy("number").orderBy("range")) - F.col("in_range")
    starts = sums.select("number", "range", before.alias("before"))
    within = Window.partitionBy("number", "range").orderBy("spread", "row_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.join(starts, ["number", "range"])
        .withColumn("until", F.col("before") + F.sum("size").over(within))
        .withColumn("from", F.col("until") - F.col("size"))
    )


def mix_sources(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    ``documents`` has ``id``, ``text`` and ``source``. The result has one row
    per input row: ``id``, ``source``, ``spread`` (its place in the shuffle),
    ``size`` in words, ``source_size``, ``target`` (its source's) and ``taken``.
    """
    work = Workspace(spark)
    words = F.size(F.regexp_extract_all(text_of(), F.lit(WORD), F.lit(0))).cast("long")
    spread = spread_of(F.col("id"), F.col("text"))
    rows = documents.select("id", "source", words.alias("size"), spread.alias("spread"))
    rows = work.put("sizes", rows.withColumn("row_id", F.monotonically_increasing_id()))
    planned = work.put("sources", plan_sources(rows))
    takes = schedule(spark, planned).groupBy("number", "place").agg(F.count("*").alias("times"))
    takes = work.put("takes", takes)

    own = planned.select(F.col("source").alias("_source"), "number", "source_size", "target", "block")
    sized = work.put("sized", rows.join(own, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    first, last = F.floor(F.col("from") / F.col("block")), F.floor((F.col("until") - 1) / F.col("block"))
    places = F.when(F.col("size") > 0, F.sequence(first, last))
    pieces = _lines(sized).withColumn("place", F.explode_outer(places))
    begin, end = F.col("place") * F.col("block"), (F.col("place") + 1) * F.col("block")
    length = F.least("until", end) - F.greatest("from", begin)
    taken = F.sum(length * F.coalesce("times", F.lit(0)))
    kept = ["id", "source", "spread", "size", "source_size", "target"]
    joined = pieces.join(takes, ["number", "place"], "left")
    return joined.groupBy("row_id", *kept).agg(F.coalesce(taken, F.lit(0)).cast("long").alias("taken")).drop("row_id")


def whole_copies(mixed: DataFrame) -> DataFrame:
    """How often the mix takes whole documents: one row per ``source``.

    A source's first documents in shuffled order, up to place ``last``, appear
    ``more`` times and all others ``less`` times. So few rows say it all that
    the texts themselves need not be shuffled to meet them.
    """
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    placed = F.struct(copies.alias("copies"), place_of(F.col("spread")).alias("last"))
    ends = mixed.where("size > 0").groupBy("source").agg(F.max(placed).alias("most"), F.min(copies).alias("less"))
    return ends.select("source", F.col("most.copies").alias("more"), "less", F.col("most.last").alias("last"))


def spread_of(number: Column, text: Column) -> Column:
    """A document's hash, which shuffles it within its source."""
    return F.xxhash64(number, text)


def place_of(spread: Column) -> Column:
    """Hashes in the order of the shuffle, which reads them as unsigned numbers."""
    return spread.bitwiseXOR(F.lit(-(1 << 63)))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all stored documents."""
    documents = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text", "source")
    mixed = mix_sources(spark, documents).withColumnRenamed("id", "doc_id")
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
