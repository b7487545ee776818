"""Stretches of text that repeat the same words over and over, and texts without the repeats.

A run is a stretch of consecutive words in which words a period apart are
equal, as long as it can be, and at least four periods and six words long.
Every run contains a Lyndon word of its period's length that is the longest
one from its first word on, in the order of the words or in the reverse order.
These words are the candidates: one for every position and order. How far a
candidate's period reaches to either side is a longest common extension, which
the suffix trees of the words and of their reversal answer in constant time.

Three neighbouring words of a run occur at least three times in it. So
triples that occur less often cut a text into sections that can be searched
apart, again and again, and most texts need no tree at all.

Defined results: a null text counts as an empty one, without runs; repeated
rows are reported alike; an empty table gives an empty result. Texts of any
length are searched whole, within one task each; its memory grows with the
longest section.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubmart.llm.suffix_tree import Extensions
from pubmart.llm.word_hashes import slices

PERIODS = 4
LEAST = 6
#: Words that texts are gathered up to for one pair of trees; a longer section has a pair of its own.
TREE = 1 << 14
_MIX = np.int64(0x5851F42D4C957F2D)

_RUN = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("period", pa.int32())])


def sections(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """The parts (start, end) of a sequence in which every triple of words occurs often enough for a run.

    Triples are compared by a hash; where two share one, a part may be larger than needed.
    """
    triples = (words[:-2] * _MIX + words[1:-1]) * _MIX + words[2:]
    todo = [(0, len(triples))]
    while todo:
        start, end = todo.pop()
        if end - start + 2 < LEAST:
            continue
        _, kinds, counts = np.unique(triples[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[kinds] < PERIODS - 1) + start
        if not len(rare):
            yield start, end + 2
            continue
        edges = np.concatenate([[start - 1], rare, [end]])
        wide = np.flatnonzero(np.diff(edges) + 1 >= LEAST)
        todo += zip((edges[wide] + 1).tolist(), edges[wide + 1].tolist())


def lyndon_ends(rank: list[int]) -> list[int]:
    """Where the longest Lyndon word from each position ends: at the next smaller suffix."""
    size = len(rank)
    ends, open_ones = [size] * size, []
    for i, value in enumerate(rank):
        while open_ones and rank[open_ones[-1]] > value:
            ends[open_ones.pop()] = i
        open_ones.append(i)
    return ends


def extended(symbols: np.ndarray) -> np.ndarray:
    """The runs of a sequence of numbers as rows (start, length, period), from all Lyndon candidates."""
    size = len(symbols)
    onwards = Extensions(symbols)
    rank = onwards.rank[:size]
    start = np.tile(np.arange(size), 2)
    end = np.array(lyndon_ends(rank.tolist()) + lyndon_ends((-rank).tolist()))
    right = end + onwards.agree(start, end)
    del onwards
    left = start - Extensions(symbols[::-1]).agree(size - start, size - end)
    period, length = end - start, right - left
    whole = length >= np.maximum(LEAST, PERIODS * period)
    rows = np.unique(np.stack([left, length, period], axis=1)[whole], axis=0)
    # A candidate cut off by the end may be several periods long; the shortest one counts.
    return rows[np.unique(rows[:, :2], axis=0, return_index=True)[1]]


def runs(texts: list[list]) -> np.ndarray:
    """All runs of lists of words as rows (text, start, length, period), in this order but for the length.

    Sections of several texts share a tree, up to a bound; between them stand
    numbers that occur once, which no run contains.
    """
    found, places, symbols, numbers = [np.empty((0, 4), np.int64)], [], [], {}

    def search() -> None:
        rows, starts = extended(np.array(symbols)), np.array([place[0] for place in places])
        section = np.searchsorted(starts, rows[:, 0], "right") - 1
        text, first = np.array([place[1:] for place in places])[section].T
        found.append(np.column_stack([text, rows[:, 0] - starts[section] + first, rows[:, 1:]]))

    for text, words in enumerate(texts):
        for first, last in sections(np.fromiter(map(hash, words), np.int64, len(words))):
            places.append((len(symbols), text, first))
            symbols += [numbers.setdefault(word, len(numbers)) for word in words[first:last]]
            symbols.append(numbers.setdefault((text, first), len(numbers)))
            if len(symbols) >= TREE:
                search()
                places, symbols, numbers = [], [], {}
    if symbols:
        search()
    rows = np.concatenate(found)
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def collapsed(words: list[bytes], found: np.ndarray) -> bytes:
    """The words with one blank between them, every run cut down to its first period."""
    if len(found):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, found[:, 0] + found[:, 2], 1)
        np.add.at(change, found[:, 0] + found[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Runs of every document (``id``, ``text``), and its text without their repeats.

    The result has ``id``, ``runs``, an array of (start, length, period)
    counted in words, and ``collapsed``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            texts = [(text.as_py() or b"").split() for text in part.column("text").cast(pa.binary())]
            rows = runs(texts)
            edges = np.searchsorted(rows[:, 0], np.arange(len(texts) + 1))
            short = [collapsed(words, rows[a:b, 1:]) for words, a, b in zip(texts, edges, edges[1:])]
            places = [pa.array(column, pa.int32()) for column in rows[:, 1:].T]
            listed = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays(places, fields=list(_RUN)))
            columns = [part.column("id"), listed, pa.array(short, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "runs", "collapsed"])

    kind = documents.schema["id"].dataType.simpleString()
    runs_type = "array<struct<start:int,length:int,period:int>>"
    return documents.select("id", "text").mapInArrow(run, f"id {kind}, runs {runs_type}, collapsed string")


def strongest(found: Column) -> Column:
    """The run with most periods; among equals the first one, and then the one with the shortest period."""

    def better(best: Column, run: Column) -> Column:
        ahead = run["length"].cast("long") * best["period"] > best["length"].cast("long") * run["period"]
        return F.when(best.isNull() | ahead, run).otherwise(best)

    return F.aggregate(found, F.get(found, 0), better)


def run_report(documents: DataFrame) -> DataFrame:
    """Number of runs, the strongest run, and digests of all runs and of the collapsed text."""
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = periodic_runs(documents).withColumn("best", strongest(F.col("runs")))
    return best.select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"best.{name}").cast("long").alias(name) for name in ("start", "length", "period")],
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
