"""BPE encoding and decoding with a segment tree over adjacent pair ranks.

Leaf ``i`` of the tree holds the merge rank of symbol ``i`` and its right
neighbour, together with ``i`` itself. The root is therefore the lowest rank
and, among equals, the leftmost pair. A merge changes three leaves, each
updated in logarithmic time, so very long words cost little more per letter
than short ones.

Defined results: a null text counts as an empty one and has no tokens; null
ids decode to an empty text; other columns are carried along.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from pubmart.llm.common import read_table
from pubmart.llm.vocabulary import Recent, Vocabulary, chunks, read_source, vocabulary

#: Rows turned into one output batch, which bounds a task's memory.
ROWS = 256


def merge(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge symbols by rank, leftmost first, until no pair has a rank.

    A leaf holds ``rank * len(symbols) + position``, so the least is the
    leftmost pair of the lowest rank. There is one leaf for each pair.
    """
    count, found = len(symbols), merges.get
    pairs, none = count - 1, (len(merges) + 1) * count
    if pairs < 1:
        return symbols
    tree = [none] * (2 * pairs)
    for i in range(pairs):
        if pair := found((symbols[i], symbols[i + 1])):
            tree[pairs + i] = pair[0] * count + i
    for node in range(pairs - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b

    after, before = list(range(1, count + 1)), list(range(-1, pairs))
    while tree[1] < none:
        left = tree[1] % count
        right = after[left]
        symbols[left] = made = merges[symbols[left], symbols[right]][1]
        symbols[right] = -1
        after[left] = following = after[right]
        changed = [(left, none)]
        if following < count:
            before[following] = left
            pair = found((made, symbols[following]))
            changed = [(right, none), (left, pair[0] * count + left if pair else none)]
        if (previous := before[left]) >= 0:
            pair = found((symbols[previous], made))
            changed.append((previous, pair[0] * count + previous if pair else none))
        for leaf, value in changed:
            node = pairs + leaf
            tree[node] = value
            while node := node >> 1:
                a, b = tree[2 * node], tree[2 * node + 1]
                least = a if a < b else b
                if tree[node] == least:
                    break
                tree[node] = least
    return [symbol for symbol in symbols if symbol >= 0]


class Encoder:
    """Encodes texts; remembers the ids of recent chunks and pre-tokens, up to a bound."""

    def __init__(self, words: Vocabulary):
        self._words = words
        self._pieces = Recent(self._piece)
        self._chunks = Recent(lambda chunk: b"".join([self._pieces[piece] for piece in words.pieces(chunk)]))

    def _piece(self, piece: str) -> bytes:
        special = self._words.special.get(piece)
        ids = merge(self._words.symbols(piece), self._words.merges) if special is None else [special]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._chunks.__getitem__, chunks(text)))


@lru_cache(maxsize=4)
def encoder(source: str) -> Encoder:
    """The encoder of a tokenizer file's content, shared by all tasks of a Python worker."""
    return Encoder(vocabulary(source))


@dataclass(frozen=True)
class Step:
    """A column ``into`` that ``convert`` makes from the values of ``column``."""

    column: str
    into: str
    kind: DataType
    convert: Callable


def _encoding(path: str, column: str, into: str) -> Step:
    source = read_source(path)
    return Step(column, into, BinaryType(), lambda text: encoder(source).encode(text or ""))


def _decoding(path: str, column: str, into: str) -> Step:
    source = read_source(path)

    def text(ids: bytes | None) -> str:
        tokens = vocabulary(source).tokens
        return " ".join([tokens[i] for i in np.frombuffer(ids or b"", "<u4").tolist()])

    return Step(column, into, StringType(), text)


def _converted(frame: DataFrame, *steps: Step) -> DataFrame:
    """``frame`` after the steps, one after the other, in Arrow batches of bounded size."""
    schema = frame.schema
    for step in steps:
        schema = StructType([field for field in schema if field.name != step.into]).add(step.into, step.kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                columns = dict(zip(part.schema.names, part.columns))
                for step in steps:
                    arrow = pa.binary() if isinstance(step.kind, BinaryType) else pa.string()
                    made = pa.array([step.convert(value.as_py()) for value in columns[step.column]], arrow)
                    columns.pop(step.into, None)
                    columns[step.into] = made
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return frame.mapInArrow(run, schema)


def encode(frame: DataFrame, path: str, column: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of a text column, packed as little-endian unsigned 32-bit integers.

    ``path`` names a tokenizer file. The column ``into`` replaces one of that
    name. ``numpy.frombuffer(ids, "<u4")`` unpacks a value.
    """
    return _converted(frame, _encoding(path, column, into))


def decode(frame: DataFrame, path: str, column: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text of packed token ids: the tokens as the vocabulary spells them, with blanks between.

    That is how the tokenizer's library decodes with a file that names no decoder.
    """
    return _converted(frame, _decoding(path, column, into))


def round_trip(frame: DataFrame, path: str) -> DataFrame:
    """Add ``ids`` of ``text`` as :func:`encode` does, and their ``decoded`` text as :func:`decode` does.

    One Python worker does both, so a task holds the vocabulary once.
    """
    return _converted(frame, _encoding(path, "text", "ids"), _decoding(path, "ids", "decoded"))


def word_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every stored document, encoded and decoded again."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return round_trip(documents, word_tokenizer()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
