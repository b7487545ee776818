"""Token counts by rank-synchronous merging of ragged arrays.

All pre-tokens that a batch of texts needs are held in one flat numpy array
of symbols, side by side. In every round each pre-token finds its own
lowest-ranked pair, and all of them merge it at once, wherever it occurs.
What remains when no pre-token has a pair left are its tokens; only their
number is kept.

Defined results: a null text counts as an empty one with no tokens; repeated
rows are counted alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from pubmart.llm.bpe import word_tokenizer
from pubmart.llm.common import read_table, text_of
from pubmart.llm.vocabulary import CHUNK, REMEMBERED, Vocabulary, read_source, vocabulary

_NO_RANK = np.iinfo(np.int64).max


class Merger:
    """Merge ranks as sorted arrays, for whole arrays of pairs at a time."""

    def __init__(self, words: Vocabulary):
        keys = np.array([a << 32 | b for a, b in words.merges], np.int64)
        ranks, made = np.array(list(words.merges.values()), np.int64).T
        used, results = set(), set()
        for pair, (_, result) in words.merges.items():
            if result in used or result in results:
                raise ValueError("equal pairs can merge at once only if tokens are made once, and before their use")
            used.update(pair)
            results.add(result)
        order = np.argsort(keys)
        self._keys, self._ranks, self._made = keys[order], ranks[order], made[np.argsort(ranks)]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, pairs), len(self._keys) - 1)
        return np.where(self._keys[at] == pairs, self._ranks[at], _NO_RANK)

    def count(self, pieces: list[list[int]]) -> np.ndarray:
        """How many symbols of each piece survive its merges."""
        lengths = np.array([len(piece) for piece in pieces], np.int64)
        totals, live = lengths.copy(), np.flatnonzero(lengths > 1)
        symbols = np.array([symbol for i in live for symbol in pieces[i]], np.int64)
        lengths = lengths[live]
        while len(live):
            starts = np.cumsum(lengths) - lengths
            ranks = np.full(len(symbols), _NO_RANK)
            ranks[:-1] = self._rank(symbols[:-1], symbols[1:])
            ranks[starts + lengths - 1] = _NO_RANK
            least = np.minimum.reduceat(ranks, starts)
            hits = np.flatnonzero((ranks == np.repeat(least, lengths)) & (ranks != _NO_RANK))
            # Where the pair overlaps itself, as in "aaa", every second place of the run merges.
            runs = np.concatenate(([True], np.diff(hits) > 1))[: len(hits)]
            place = np.arange(len(hits))
            hits = hits[(place - np.maximum.accumulate(np.where(runs, place, 0))) % 2 == 0]
            symbols[hits] = self._made[ranks[hits]]
            stay = np.ones(len(symbols), bool)
            stay[hits + 1] = False
            lengths = np.add.reduceat(stay, starts, dtype=np.int64)
            totals[live] = lengths
            more = (least != _NO_RANK) & (lengths > 1)
            symbols = symbols[stay & np.repeat(more, np.diff(np.append(starts, len(stay))))]
            live, lengths = live[more], lengths[more]
        return totals


class Counter:
    """Counts tokens of texts; remembers the counts of recent chunks, up to a bound."""

    def __init__(self, words: Vocabulary):
        self._words, self._merger = words, Merger(words)
        self._chunks: dict[str, int] = {}
        self._older: dict[str, int] = {}

    def _learn(self, chunks: set[str]) -> None:
        self._chunks.update((chunk, self._older[chunk]) for chunk in chunks & self._older.keys())
        chunks -= self._chunks.keys()
        pieces = {chunk: self._words.pieces(chunk) for chunk in chunks}
        different = list({piece for parts in pieces.values() for piece in parts})
        symbols = [[0] if p in self._words.special else self._words.symbols(p) for p in different]
        counts = dict(zip(different, self._merger.count(symbols).tolist()))
        self._chunks.update((chunk, sum([counts[piece] for piece in parts])) for chunk, parts in pieces.items())

    def count(self, texts: list[str]) -> list[int]:
        if len(self._chunks) >= REMEMBERED:
            self._chunks, self._older = {}, self._chunks
        split = [CHUNK.findall(text) for text in texts]
        self._learn(set().union(*split) - self._chunks.keys())
        known = self._chunks.__getitem__
        return [sum(map(known, chunks)) for chunks in split]


@lru_cache(maxsize=4)
def counter(source: str) -> Counter:
    """The counter of a tokenizer file's content, shared by all tasks of a Python worker."""
    return Counter(vocabulary(source))


def count_tokens(frame: DataFrame, path: str, column: str = "text", into: str = "n_tokens", rows: int = 512) -> DataFrame:
    """Add the number of tokens of a text column; ``path`` names a tokenizer file.

    The column ``into`` replaces one of that name. ``rows`` texts are counted
    at a time, which bounds a task's memory.
    """
    source = read_source(path)
    names = [name for name in frame.columns if name != into]
    schema = StructType([frame.schema[name] for name in names]).add(into, LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = []
            for start in range(0, batch.num_rows, rows):
                texts = batch.column(column).slice(start, rows).to_pylist()
                counts += counter(source).count([text or "" for text in texts])
            columns = [*(batch.column(name) for name in names), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*names, into])

    return frame.mapInArrow(run, schema)


def document_lengths(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every stored document, and whether it exceeds a context of ``limit`` tokens."""
    counted = count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), word_tokenizer())
    size = F.octet_length(text_of()).cast("long").alias("n_bytes")
    return counted.select("doc_id", size, "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
