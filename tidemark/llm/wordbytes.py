"""Vectorised word scanning over the UTF-8 bytes of Arrow string columns.

Arrow keeps a string column as one byte buffer with row offsets, so numpy can
find and hash the words of many texts in a few passes, without a Python object
for each word.  Texts are handled in chunks of bounded size; a single text
longer than a chunk is handled alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(n: int, have: list = [np.ones(1, np.uint64)]) -> np.ndarray:  # grows, shared by all calls
    while len(have[0]) < n:
        p = have[0]
        step = p[-1] * np.uint64(_BASE)
        have[0] = np.concatenate([p, p * step])
    return have[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def byte_table(chars: bytes, rest: bool = False) -> np.ndarray:
    """A 256-entry boolean table that is true for these bytes (``rest``: for all others)."""
    t = np.zeros(256, bool)
    t[list(chars)] = True
    return ~t if rest else t


WHITE = b"\x20\x09\x0a\x0b\x0c\x0d"
NOT_WHITE = byte_table(WHITE, rest=True)
LETTER = byte_table(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets into them) over a string column; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """Words of a chunk: the row each is in, where it starts and ends, and hashing state."""
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sums: np.ndarray

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """64-bit hash of each word, or of its first ``prefix`` bytes."""
        end = self.end if prefix is None else np.minimum(self.end, self.start + prefix)
        with np.errstate(over="ignore"):
            return mix(self.sums[end] - self.sums[self.start])


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_WHITE) -> Words:
    """Find the longest runs of bytes for which ``inside`` is true; no run crosses a row's end."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(1, np.uint64))
    mask = inside[data]
    first = np.zeros(n + 1, bool)
    first[offsets[:-1]] = True
    begins = mask.copy()
    begins[1:] &= ~mask[:-1] | first[1:n]
    ends = mask.copy()
    ends[:-1] &= ~mask[1:] | first[1:n]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    length = end - start
    place = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    values = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        values[mask] = (data[mask].astype(np.uint64) + np.uint64(1)) * _powers(int(length.max(initial=1)))[place]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end, sums)
