"""Pack token ids of documents into rows of equal length, for training.

Documents longer than a row are cut into full rows and a rest; nothing is
dropped. Pieces are placed by best fit, longest first: each goes to the row
with the least room that still holds it. A segment tree over the amounts of
free room finds that row in logarithmic time. Every task packs its own
documents, in groups of bounded size, so packing needs no shuffle and wastes
at most a few rows per group.

Defined results: documents without text or tokens appear in no row; repeated
rows and null ids are packed like others; an empty table gives an empty
result.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from pubmart.llm.common import read_table
from pubmart.llm.vocabulary import read_source

#: How the byte-level rank files split texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROW = 2048
#: The first id that the rank file leaves free.
PAD = 50256
#: Tokens that a task packs together, which bounds its memory.
GROUP = 4_000_000


@lru_cache(maxsize=4)
def encoding(source: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, built once per process."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, source.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ids(documents: DataFrame, path: str) -> DataFrame:
    """(``doc_id``, ``text``) to (``doc_id``, ``ids``), little-endian unsigned 32-bit integers.

    ``path`` names a rank file. Special tokens in a text are ordinary text.
    """
    source = read_source(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = encoding(source)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            ids = [ranks.encode_to_numpy(text or "", disallowed_special=()).astype("<u4").tobytes() for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids binary")


class Rooms:
    """Open rows by free room, with a search for the tightest fit."""

    def __init__(self, capacity: int):
        self._width = 1 << capacity.bit_length()
        self._open = [0] * (2 * self._width)
        self._rows: list[list[int]] = [[] for _ in range(self._width)]

    def _change(self, room: int, by: int) -> None:
        node = self._width + room
        while node:
            self._open[node] += by
            node >>= 1

    def add(self, row: int, room: int) -> None:
        self._rows[room].append(row)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (row, room) with the least room of at least ``size``."""
        node = self._width + size
        while not self._open[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._width:
            node = 2 * node if self._open[2 * node] else 2 * node + 1
        room = node - self._width
        self._change(room, -1)
        return self._rows[room].pop(), room


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Positions of the pieces in each row, by best fit in order of decreasing size."""
    rooms, rows = Rooms(capacity), []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        found = rooms.take(size)
        if found is None:
            rows.append([])
            found = len(rows) - 1, capacity
        rows[found[0]].append(piece)
        if found[1] > size:
            rooms.add(found[0], found[1] - size)
    return rows


SCHEMA = """doc_ids array<bigint>, starts array<int>, cu_seqlens array<int>, n_tokens int,
    input_ids binary, position_ids binary"""


def _pack(documents: list[tuple[int | None, bytes]], capacity: int, pad: int) -> pa.RecordBatch:
    pieces = [(i, at) for i, (_, ids) in enumerate(documents) for at in range(0, len(ids) // 4, capacity)]
    sizes = np.array([min(capacity, len(documents[i][1]) // 4 - at) for i, at in pieces], np.int64)
    filler, positions = np.full(capacity, pad, "<u4").tobytes(), np.arange(capacity, dtype="<u4").tobytes()
    out = [[] for _ in range(6)]
    for row in best_fit(sizes, capacity):
        ends = np.cumsum(sizes[row])
        parts = [documents[pieces[p][0]][1][4 * pieces[p][1] : 4 * (pieces[p][1] + int(sizes[p]))] for p in row]
        free = 4 * (capacity - int(ends[-1]))
        values = (
            [documents[pieces[p][0]][0] for p in row],
            [pieces[p][1] for p in row],
            [0, *ends.tolist()],
            int(ends[-1]),
            b"".join([*parts, filler[:free]]),
            b"".join([*(positions[: len(part)] for part in parts), positions[:free]]),
        )
        for column, value in zip(out, values):
            column.append(value)
    kinds = (pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32(), pa.binary(), pa.binary())
    names = ("doc_ids", "starts", "cu_seqlens", "n_tokens", "input_ids", "position_ids")
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)], names)


def pack(encoded: DataFrame, pad: int, capacity: int = ROW, group: int = GROUP) -> DataFrame:
    """Rows of exactly ``capacity`` token ids made of whole documents or parts of long ones.

    ``encoded`` has ``doc_id`` and ``ids`` as :func:`token_ids` returns them.
    A row lists its pieces: the document of each, where in the document it
    starts, and the cumulative lengths. ``input_ids`` and ``position_ids``
    hold little-endian unsigned 32-bit integers; positions restart at zero
    with every piece and with the padding, which fills the row with ``pad``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for number, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                waiting.append((number, ids.as_py() or b""))
                size += len(waiting[-1][1]) // 4
                if size >= group:
                    yield _pack(waiting, capacity, pad)
                    waiting, size = [], 0
        if waiting:
            yield _pack(waiting, capacity, pad)

    return encoded.select("doc_id", "ids").mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents as packed rows of 2,048 token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = read_table(spark, folder, "documents")
    return pack(token_ids(documents, path), pad=PAD)
