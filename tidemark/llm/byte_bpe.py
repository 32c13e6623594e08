"""Byte-level BPE encoding and decoding with a bitmap queue of merge ranks.

A pre-token's bytes form a doubly linked list.  Every adjacent pair that the
vocabulary can merge is filed in the bucket of its rank.  Two levels of bitmaps
mark the buckets in use, so find-first-set gives the lowest rank without a
search or a heap.  A merge only files the two pairs it creates.  Entries that an
earlier merge has made stale are recognised and skipped when their bucket is
opened.  Each pair is filed once, so the work grows in proportion to the
pre-token's length even for texts without any break.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

class ByteBpe(dict):
    """Encoder and decoder for one rank table.

    The instance itself is the memo of pre-tokens already encoded (text -> ids
    as little-endian unsigned 32-bit integers).  It holds at most twice ``memo``
    entries, and pre-tokens over ``longest_kept`` characters are never kept.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, memo: int = 600_000,
                 longest_kept: int = 40):
        super().__init__()
        self.ranks, self.memo, self.longest_kept = ranks, memo, longest_kept
        tokens = dict(sorted((i, t) for t, i in ranks.items()))
        self.lengths = {i: len(t) for i, t in tokens.items()}
        self.letters = np.frombuffer(b"".join(tokens.values()), np.uint8)
        self.spans = np.concatenate([[0], np.cumsum([self.lengths.get(i, 0) for i in range(max(tokens) + 1)])])
        self.older: dict[str, bytes] = {}
        self.pieces = regex.compile(pattern).findall

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = np.array(self.merge(piece.encode()), "<u4").tobytes()
        if len(piece) <= self.longest_kept:
            if len(self) >= self.memo:  # frequent pre-tokens come back from the older half
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def merge(self, data: bytes) -> list[int]:
        """Token ids of one pre-token."""
        rank_of, n = self.ranks.get, len(data)
        if (whole := rank_of(data)) is not None:
            return [whole]
        end = list(range(1, n + 1))      # where the part that begins here ends; 0: merged away
        before = list(range(-1, n - 1))  # where the part before it begins
        buckets: dict[int, list[int]] = {}
        upper, lower = 0, {}
        filed = [(rank_of(data[i:i + 2]), i) for i in range(n - 1)]
        while True:
            for rank, left in filed:
                if rank is None:
                    continue
                if rank in buckets:
                    buckets[rank].append(left)
                else:
                    buckets[rank] = [left]
                    group = rank >> 8
                    lower[group] = lower.get(group, 0) | 1 << (rank & 255)
                    upper |= 1 << group
            if not upper:
                break
            group = (upper & -upper).bit_length() - 1
            bits = lower[group]
            rank = group << 8 | (bits & -bits).bit_length() - 1
            lower[group] = bits = bits & bits - 1
            if not bits:
                upper &= upper - 1
            places = buckets.pop(rank)
            if len(places) > 1:
                places.sort()
            length, filed = self.lengths[rank], []
            for k, left in enumerate(places):
                middle = end[left]
                if not middle or middle == n or end[middle] != left + length:
                    continue  # stale: one of the two parts has changed since
                stop = end[left] = end[middle]
                end[middle] = 0
                next_rank = last_rank = None
                if stop < n:
                    before[stop] = left
                    filed.append((next_rank := rank_of(data[left:end[stop]]), left))
                if left:
                    filed.append((last_rank := rank_of(data[before[left]:stop]), before[left]))
                if (next_rank is not None and next_rank < rank) or (last_rank is not None and last_rank < rank):
                    filed += [(rank, later) for later in places[k + 1:]]  # a lower rank came up and goes first
                    break
        ids, at = [], 0
        while at < n:
            ids.append(rank_of(data[at:end[at]]))
            at = end[at]
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.pieces(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that these ids stand for."""
        tokens = np.frombuffer(ids, "<u4")
        lengths = self.spans[tokens + 1] - self.spans[tokens]
        ends = np.cumsum(lengths)
        if not len(ends):
            return b""
        return self.letters[np.arange(ends[-1]) + np.repeat(self.spans[tokens] - ends + lengths, lengths)].tobytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: on each line a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_codecs: dict[str, ByteBpe] = {}  # one for each rank file and Python worker


def codec(path: str) -> ByteBpe:
    """The codec of a rank file; a worker builds it once and keeps it for later tasks."""
    if path not in _codecs:
        _codecs[path] = ByteBpe(read_ranks(path))
    return _codecs[path]


def encode_texts(docs: DataFrame, ranks_path: str, text: str | Column = "text", id_column: str = "doc_id",
                 with_ids: bool = True) -> DataFrame:
    """Encode every text, decode its ids again and return both with their digests.

    Columns: the id column, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and, with
    ``with_ids``, ``ids`` (binary, little-endian unsigned 32-bit) and ``decoded`` (binary).
    One row comes out for each row that goes in, repeated rows and null ids included.  A
    null text counts as empty and has no tokens.  Other columns are not read.
    ``ranks_path`` must be readable on every executor.
    """
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text) if isinstance(text, str) else text,
                                                                  F.lit("")).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    schema += ", ids binary, decoded binary" if with_ids else ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks_path)
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, len(batch), 512)):
                rows = []
                for value in part.column(1):
                    ids = bpe.encode(value.as_py())
                    decoded = bpe.decode(ids)
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest(),
                                 ids, decoded)[:5 if with_ids else 3])
                columns = [pa.array(x) for x in zip(*rows)]
                names = ["n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["id", *names[:len(columns)]])

    return source.mapInArrow(run, schema).withColumnRenamed("id", id_column)
