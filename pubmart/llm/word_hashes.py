"""Words of many texts at once, found and hashed with numpy over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed in one step, which bounds the memory that long texts take.
STEP = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_NEXT = np.uint64(0xD6E8FEB86659FD93)


def _fold() -> np.ndarray:
    """Every byte as it counts in a word: ASCII capitals in lower case, other ASCII than letters and digits as blanks."""
    table = np.arange(256, dtype=np.uint8)
    letter = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
    table[65:91] += 32
    return np.where(letter, table, 32).astype(np.uint8)


_FOLD = _fold()


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the hash base and of its inverse modulo 2^64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        both.append(np.cumprod(factors, dtype=np.uint64))
    return both[0], both[1]


def _hash_words(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the letters from each start to its end."""
    out, done = np.empty(len(starts), np.uint64), 0
    while done < len(starts):
        origin = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, origin + STEP, "right")))
        span = int(ends[upto - 1] - origin)
        power, inverse = _powers(1 << max(span, STEP).bit_length())
        total = np.zeros(span + 1, np.uint64)
        np.cumsum(letters[origin : origin + span] * power[:span], dtype=np.uint64, out=total[1:])
        first, last = starts[done:upto] - origin, ends[done:upto] - origin
        out[done:upto] = (total[last] - total[first]) * inverse[first]
        done = upto
    out ^= out >> np.uint64(32)
    out *= _NEXT
    return out ^ (out >> np.uint64(29))


@dataclass(frozen=True)
class Texts:
    """The words of consecutive texts.

    ``starts`` and ``ends`` place every word in ``letters``, the folded bytes;
    the words of text ``i`` are those from ``first[i]`` to ``first[i + 1]``.
    """

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of all runs of ``size`` words within one text."""
        count = len(self.hashes) - size + 1
        if count <= 0:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        made = np.full(count, size, np.uint64)
        for i in range(size):
            made *= _NEXT
            made += self.hashes[i : i + count]
            made ^= made >> np.uint64(31)
        last = np.repeat(self.first[1:], np.diff(self.first))[:count]
        at = np.flatnonzero(np.arange(count) + size <= last)
        return at, made[at].view(np.int64)

    def words(self, start: int, end: int) -> str:
        """The words from one position up to another, with one blank between them."""
        if start >= end:
            return ""
        return b" ".join(self.letters[self.starts[start] : self.ends[end - 1]].tobytes().split()).decode()


def read_texts(column: pa.Array) -> Texts:
    """The words of an Arrow column of strings; a null has none."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    letters = _FOLD[raw]
    inside = np.zeros(len(letters) + 2, bool)
    inside[1:-1] = letters != 32
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    seams = edges[(edges > 0) & (edges < len(letters))]
    begins[seams] = inside[seams + 1]
    stops[seams - 1] = inside[seams]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Texts(letters, starts, ends, np.searchsorted(starts, edges), _hash_words(letters, starts, ends))


def slices(batch: pa.RecordBatch, column: str = "text", size: int = 4 * STEP) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts have about ``size`` bytes together, or one text that has more."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths.astype(np.int64)) // size
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)
