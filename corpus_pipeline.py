"""The corpus pipeline: from raw documents to token ids, in five stages.

1. ``quality``: documents that fail the quality rules go.
2. ``near_duplicates``: one document of each near-duplicate group stays.
3. ``secrets``: secrets are replaced by a mark; no document goes.
4. ``mix``: documents are repeated or left out so that sources meet their weights.
5. ``tokens``: texts become token ids, with the text they decode to.

A stage takes (spark, documents, folder) and returns the documents the next
one works on; :func:`run` writes each result as Parquet and reads it back.
Rows with null fields and repeated rows pass through every stage; an empty
table stays empty. Further columns of the documents are kept, whatever their
names, up to the last stage, whose ``ids``, ``n_tokens`` and ``decoded``
replace columns of these names.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubmart.llm import bpe, mixing, quality, secrets, simhash
from pubmart.llm.common import WORD, mark_rows, tag_rows
from pubmart.session import Workspace, new_run_dir, noted_run_dirs, remove_run_dirs

#: Folders of intermediate tables that the stage before has left, per data folder.
_left: dict[str, list[str]] = {}


def _stage(function: Callable[[SparkSession, DataFrame, str], DataFrame]):
    """A stage that first removes the intermediate tables that the stage before left.

    Every stage's result is meant to be written before the next one starts.
    Where ``docs`` is such a result that was not written, its tables stay.
    """

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        left, files = _left.pop(folder, []), docs.inputFiles()
        needed = [made for made in left if any(made.rsplit("/", 1)[-1] in file for file in files)]
        remove_run_dirs(spark, [made for made in left if made not in needed])
        with noted_run_dirs() as made:
            kept = function(spark, docs, folder)
        _left[folder] = needed + made
        return kept

    return run_stage


@_stage
def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    rows = docs.select("text", "lang", "source", F.struct("*").alias("row"))
    return quality.quality_rules(spark, rows).where("kept").select("row.*")


@_stage
def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every near-duplicate group."""
    work = Workspace(spark)
    tagged = work.put("tagged", tag_rows(docs))
    groups = simhash.near_duplicates(spark, tagged.select(F.col("row_id").alias("id"), "row.text"))
    first = groups.where("id = component").select(F.col("id").alias("row_id"))
    return mark_rows(work, tagged, first).where("marked").select("row.*")


@_stage
def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    work = Workspace(spark)
    tagged = work.put("tagged", tag_rows(docs))
    versions = tagged.select(F.col("row_id").alias("path"), "row.text")
    scanned = secrets.scan_secrets(spark, versions, f"{new_run_dir(spark, 'secrets')}/ledger")
    found = work.put("found", scanned.where(F.size("spans") > 0).select(F.col("path").alias("row_id"), "spans"))
    marked = mark_rows(work, tagged, found.select("row_id"))
    hidden = F.col("row").withField("text", secrets.redact(F.col("row.text"), F.col("spans")))
    clean = marked.where("marked").join(found, "row_id").select(hidden.alias("row"))
    return marked.where("not marked").select("row").union(clean).select("row.*")


@_stage
def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources meet their weights."""
    mixed = mixing.mix_sources(spark, docs.select(F.col("doc_id").alias("id"), "text", "source"))
    times = Workspace(spark).put("times", mixing.whole_copies(mixed)).withColumnRenamed("source", "_source")
    rows = docs.select("source", "text", mixing.spread_of(F.col("doc_id"), F.col("text")).alias("spread"), F.struct("*").alias("row"))
    joined = rows.join(times, F.col("source").eqNullSafe(F.col("_source")))
    copies = F.when(mixing.place_of(F.col("spread")) <= F.col("last"), F.col("more")).otherwise(F.col("less"))
    return joined.where(F.col("text").rlike(WORD)).select("row", F.explode(F.array_repeat(F.lit(1), copies))).select("row.*")


@_stage
def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts, and decode them again for inspection."""
    encoded = bpe.round_trip(docs, bpe.word_tokenizer())
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_of_each),
    ("secrets", hide_secrets),
    ("mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    work = Workspace(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = work.put(name, stage(spark, docs, folder))
    return docs
