"""Passages of benchmark items in documents, found by a prefix-filtered set join.

An item is cut into windows of ten consecutive words. A window can only occur
where all its shingles of five words occur, so one of them is enough to find
it: shingles are ordered by how often the whole corpus has them, and the
rarest one, the window's prefix, is joined with the documents. Windows with a
shingle that no document has are dropped before. A match fixes where the
window would have to start; it must fit into the document there, and its words
are then compared one by one.

Documents are read twice, once to count shingles and once to find prefixes.
Both passes look shingles up in a bitmap of fixed size first, so only a few
reach a shuffle. Chance hits in the bitmap cost time, never correctness.

Words are runs of letters and digits; every character beyond ASCII counts as a
letter, and capitals A-Z equal small letters. An item of fewer words than a
window is a window as a whole.

Defined results: null and blank texts have no words, contain nothing and are
contained nowhere; repeated documents are reported one by one, repeated items
once; items without an id are left out; an empty table of documents gives an
empty result, and without items every document is clean. Texts of any length
are searched whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubmart.llm.common import read_table
from pubmart.llm.word_hashes import Texts, read_texts, slices
from pubmart.session import Workspace

WINDOW = 10
SHINGLE = 5
#: The bitmap that shingles are looked up in has 2^25 bits, 4 MB, whatever the number of items.
BITS = 25
_PART = 1 << 15

_WINDOW_ROWS = "item string, words string, length int, size int, hashes array<bigint>"
_PLACE = pa.struct([("hash", pa.int64()), ("at", pa.int32()), ("first", pa.int32()), ("around", pa.string())])


def item_windows(items: DataFrame) -> DataFrame:
    """All windows of the items (``item``, ``text``) with the hashes of their shingles of ``size`` words."""

    def windows(texts: Texts, names: list[str]) -> Iterator[tuple]:
        hashes = {size: dict(zip(*(x.tolist() for x in texts.shingles(size)))) for size in range(1, SHINGLE + 1)}
        for name, start, end in zip(names, texts.first.tolist(), texts.first[1:].tolist()):
            length = min(WINDOW, end - start)
            size = min(SHINGLE, length)
            for at in range(start, end - length + 1 if length else start):
                known = [hashes[size][i] for i in range(at, at + length - size + 1)]
                yield name, texts.words(at, at + length), length, size, known

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.list_(pa.int64())]
        for batch in batches:
            for part in slices(batch):
                rows = list(windows(read_texts(part.column("text")), part.column("item").to_pylist()))
                columns = zip(*rows) if rows else [[]] * len(kinds)
                arrays = [pa.array(values, kind) for values, kind in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays(arrays, ["item", "words", "length", "size", "hashes"])

    named = items.where("item IS NOT NULL").select(F.col("item").cast("string"), "text")
    return named.mapInArrow(run, _WINDOW_ROWS)


def bitmap(hashes: DataFrame) -> np.ndarray:
    """A bit for the leading digits of every value of the column ``hash``."""
    place = F.shiftrightunsigned("hash", 64 - BITS)
    parts = hashes.groupBy(F.floor(place / _PART).alias("part")).agg(F.bitmap_construct_agg(place % _PART).alias("bits"))
    bits = np.zeros((1 << BITS) // _PART * (_PART // 8), np.uint8)
    for part, content in parts.collect():
        bits[part * (_PART // 8) :][: _PART // 8] = np.frombuffer(content, np.uint8)
    return bits


def _listed(texts: Texts, size: int, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the shingles that the bitmap has."""
    at, hashes = texts.shingles(size)
    place = hashes.view(np.uint64) >> np.uint64(64 - BITS)
    found = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return at[found], hashes[found]


def shingle_counts(documents: DataFrame, sizes: list[int], bits: np.ndarray) -> DataFrame:
    """How often the documents have each shingle of these sizes that the bitmap has, as (``hash``, ``n``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = read_texts(part.column("text"))
                found = [_listed(texts, size, bits)[1] for size in sizes]
                hashes, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(n, pa.int64())], ["hash", "n"])

    counted = documents.select("text").mapInArrow(run, "hash bigint, n bigint")
    return counted.groupBy("hash").agg(F.sum("n").alias("n"))


def prefixes(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """The rarest shingle of every distinct window whose shingles all occur, and where in the window it starts."""
    each = windows.dropDuplicates(["words"]).select("words", "length", "size", F.posexplode("hashes").alias("offset", "hash"))
    rarest = F.min(F.struct("n", "hash", "offset")).alias("rarest")
    chosen = each.join(counts, "hash").groupBy("words", "length", "size").agg(F.count("*").alias("known"), rarest)
    return chosen.where("known = length - size + 1").select("words", "length", "size", "rarest.hash", "rarest.offset")


def find_places(documents: DataFrame, sizes: list[int], bits: np.ndarray) -> DataFrame:
    """Per document (``row``, ``id``) its number of words, and where it has shingles of the bitmap.

    A place carries the words ``around`` it, from word ``first`` of the
    document on: as many as any window with this shingle may cover.
    """

    def places(texts: Texts) -> tuple[pa.Array, np.ndarray]:
        found = [(size, *_listed(texts, size, bits)) for size in sizes]
        size = np.repeat([s for s, _, _ in found], [len(at) for _, at, _ in found]).astype(np.int64)
        at = np.concatenate([at for _, at, _ in found])
        order = np.argsort(at, kind="stable")
        at, size, hashes = at[order], size[order], np.concatenate([h for _, _, h in found])[order]
        row = np.searchsorted(texts.first, at, "right") - 1
        start, end = texts.first[row], texts.first[row + 1]
        first = np.maximum(start, at - np.where(size == SHINGLE, WINDOW - size, 0))
        last = np.minimum(end, at + np.where(size == SHINGLE, WINDOW, size))
        around = [texts.words(a, b) for a, b in zip(first.tolist(), last.tolist())]
        columns = [hashes, (at - start).astype(np.int32), (first - start).astype(np.int32), pa.array(around, pa.string())]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_PLACE)), row

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = read_texts(part.column("text"))
                found, row = places(texts) if sizes else (pa.array([], _PLACE), np.empty(0, np.int64))
                edges = pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)), pa.int32())
                counts = pa.array(np.diff(texts.first), pa.int64())
                columns = [part.column("row"), part.column("id"), counts, pa.ListArray.from_arrays(edges, found)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "id", "n_words", "places"])

    kind = documents.schema["id"].dataType.simpleString()
    place = "array<struct<hash:bigint,at:int,first:int,around:string>>"
    numbered = documents.select(F.monotonically_increasing_id().alias("row"), "id", "text")
    return numbered.mapInArrow(run, f"row bigint, id {kind}, n_words bigint, places {place}")


def occurrences(places: DataFrame, chosen: DataFrame) -> DataFrame:
    """The windows that occur: document ``row``, first word, end and the window's ``words``."""
    near = places.select("row", F.inline("places")).join(chosen, "hash")
    start = F.col("at") - F.col("offset")
    within = F.slice(F.split("around", " "), F.greatest(start - F.col("first"), F.lit(0)) + 1, F.col("length"))
    fits = (start >= F.col("first")) & (F.array_join(within, " ") == F.col("words"))
    return near.where(fits).select("row", start.alias("start"), (start + F.col("length")).alias("end"), "words")


def stretches(found: DataFrame) -> DataFrame:
    """Per document the stretches of words that windows cover, joined where these overlap or touch."""
    in_order = Window.partitionBy("row").orderBy("start", "end")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = found.select("row", "start", "end").distinct().withColumn("new", (F.col("start") > reach).cast("int"))
    joined = apart.withColumn("part", F.sum(F.coalesce("new", F.lit(1))).over(in_order))
    spans = joined.groupBy("row", "part").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("hits"))


def benchmark_passages(spark: SparkSession, documents: DataFrame, items: DataFrame) -> DataFrame:
    """What every document shares with benchmark items.

    ``documents`` has ``id`` and ``text``, ``items`` has ``item`` and
    ``text``. The result has one row per document: ``id``, ``n_words``,
    ``hits``, the stretches of words (start, end) that stand in some item, and
    ``items``, the ids of these items as sorted strings.
    """
    work = Workspace(spark)
    windows = work.put("windows", item_windows(items))
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())
    listed = bitmap(windows.select(F.explode("hashes").alias("hash")))
    counts = shingle_counts(documents, sizes, listed) if sizes else spark.createDataFrame([], "hash bigint, n bigint")
    chosen = work.put("prefixes", prefixes(windows, counts))
    sizes = sorted(r[0] for r in chosen.select("size").distinct().collect())
    scanned = work.put("places", find_places(documents, sizes, bitmap(chosen)))
    found = work.put("found", occurrences(scanned, chosen.drop("size")))
    named = found.select("row", "words").distinct().join(windows.select("words", "item").distinct(), "words")
    named = named.select("row", "item").distinct().groupBy("row").agg(F.sort_array(F.collect_list("item")).alias("items"))
    out = scanned.select("row", "id", "n_words").join(stretches(found), "row", "left").join(named, "row", "left")
    none = F.array().cast("array<struct<start:int,end:int>>")
    return out.select("id", "n_words", F.coalesce("hits", none).alias("hits"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words and benchmark items that every stored document shares with the stored benchmark."""
    documents = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    items = read_table(spark, folder, "benchmark").select(F.col("item_id").alias("item"), "text")
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, h: total + h["end"] - h["start"])
    return benchmark_passages(spark, documents, items).select(
        F.col("id").alias("doc_id"),
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
