"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

A fingerprint is cut into two halves, so one half of any close pair differs by
at most one bit. Every half is indexed under its 32 variants with one bit
wiped out: close halves share a variant, and an equality join finds them. A
variant shared by just two fingerprints gives one pair, which is verified by
its bit distance.

A variant shared by more fingerprints would need all pairs of its group.
Instead, these fingerprints meet at their neighbours: two fingerprints differ
in at most two bits exactly when some 64-bit value differs from each in at
most one. No value has more than 65 such neighbours, so groups stay small
however many near copies a corpus holds, and no link is lost.

Defined results: a null or blank text has fingerprint zero and links like any
other; equal fingerprints belong together; a component takes the smallest
non-null id of its rows (null when all are null); repeated rows are all
returned; an empty table gives an empty result. Texts of any length are read
whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubmart.llm.common import read_table
from pubmart.operators.components import components
from pubmart.session import Workspace

SEED = 42
SHINGLE = 3
MAX_DISTANCE = 2
#: The most fingerprints that one task makes variants of.
TASK = 250_000

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = 256 * np.arange(8)


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a UTF-8 text over its lower-cased word shingles.

    A bit is set when more than half of the shingles' hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), dtype="<u8")
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(), minlength=2048)
    ones = (seen.reshape(8, 256) @ _BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(``id``, ``text``) to (``id``, ``print``), the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            values = [fingerprint(x.as_py() or b"", shingle) for x in texts]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values, pa.int64())], ["id", "print"])

    id_type = documents.schema["id"].dataType.simpleString()
    return documents.select("id", "text").mapInArrow(run, f"id {id_type}, print bigint")


def _variants(value: Column) -> Column:
    """Keys of both halves with each bit wiped out in turn, as (half, bit, rest) in one number."""
    keys = []
    for half in range(2):
        part = F.shiftrightunsigned(value, 32) if half else value.bitwiseAND(F.lit(0xFFFFFFFF))
        for bit in range(32):
            rest = part.bitwiseAND(F.lit(0xFFFFFFFF ^ (1 << bit)))
            keys.append(rest + F.lit(((half * 32 + bit) << 32)))
    return F.array(*keys)


def _neighbours(value: Column) -> Column:
    """The value itself and all values that differ from it in one bit."""
    flips = [1 << bit if bit < 63 else -(1 << 63) for bit in range(64)]
    return F.array(value, *[value.bitwiseXOR(F.lit(flip).cast("long")) for flip in flips])


def _dealt(prints: DataFrame) -> DataFrame:
    """Stored fingerprints dealt out to enough tasks.

    Each will make about 64 rows, which their stored size does not show. The
    number of tasks is given, as Spark would merge small ones again.
    """
    count, cores = prints.count(), prints.sparkSession.sparkContext.defaultParallelism
    return prints.repartition(max(count // TASK, min(2 * cores, count // 1000)) + 1, "print")


def close_prints(work: Workspace, prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within two bits.

    ``prints`` has one column ``print`` without repeats. Pairs are not
    complete in crowded groups, but their connections are.
    """
    keys = _dealt(prints).select("print", F.explode(_variants(F.col("print"))).alias("key"))
    counted = keys.groupBy("key").agg(F.count("*").alias("n"), F.min("print").alias("a"), F.max("print").alias("b"))
    shared = work.put("shared", counted.where("n > 1"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE
    pairs = shared.where("n = 2").where(near).select("a", "b")

    crowded = work.put("crowded", keys.join(shared.where("n > 2").select("key"), "key").select("print").distinct())
    met = _dealt(crowded).select("print", F.explode(_neighbours(F.col("print"))).alias("value"))
    met = met.groupBy("value").agg(F.collect_list("print").alias("group")).where(F.size("group") > 1)
    stars = met.select(F.array_min("group").alias("a"), F.explode("group").alias("b")).where("a < b")
    return pairs.union(stars)


def near_duplicates(spark: SparkSession, documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Every document's fingerprint and the smallest id of its near-duplicate group.

    ``documents`` has ``id`` and ``text``; the result has ``id``, ``print``
    and ``component``, one row per input row.
    """
    work = Workspace(spark)
    printed = work.put("prints", fingerprints(documents, shingle))
    classes = work.put("classes", printed.groupBy("print").agg(F.min("id").alias("first")))
    roots = work.put("roots", components(work, close_prints(work, classes.select("print"))))
    grouped = classes.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    smallest = work.put("smallest", grouped.groupBy("root").agg(F.min("first").alias("component")))
    members = work.put("members", grouped.join(smallest, "root").select("print", "component"))
    return printed.join(members, "print").select("id", "print", "component")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every stored document."""
    documents = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return near_duplicates(spark, documents).select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
