"""Pack tokenized texts into sequences of fixed capacity, best fit first.

Planning works on the histogram of piece lengths, not on the pieces.  There are
at most ``capacity`` different lengths, so best-fit decreasing places whole
counts of equal pieces at once, on the driver, from a table whose size does not
depend on the corpus.  The plan says which ranks of each length go into which
sequences.  Every piece then finds its place from its rank among the pieces of
its length.  Ranks come from counts of small hashed shares of each length, so a
length that most pieces have is ranked by many tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from tidemark.session import work_dir

PIECES = "id {id}, row bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
RANKED_AT_ONCE = 5_000  # about so many pieces of one length are put in order by one task

_encoders: dict = {}  # one for each rank file and Python worker


def encoder(ranks_path: str) -> tiktoken.Encoding:
    """The encoder of a rank file, built once by each Python worker; names of special tokens are ordinary text."""
    if ranks_path not in _encoders:
        _encoders[ranks_path] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path),
                                                  special_tokens={})
    return _encoders[ranks_path]


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all but the first are full."""
    first = n % capacity or capacity
    return [(0, first), *((at, capacity) for at in range(first, n, capacity))]


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int, end_id: int, text: str = "text",
                 id_column: str = "doc_id") -> DataFrame:
    """Tokenize each text, append ``end_id`` and cut what is longer than ``capacity``.

    ``row`` numbers the input rows, so that rows that share an id stay apart.
    """
    source = docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"),
                         F.coalesce(text, F.lit("")).alias("text"))
    schema = PIECES.format(id=source.schema["id"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_path).encode_ordinary
        for batch in batches:
            for part in (batch.slice(i, 64) for i in range(0, len(batch), 64)):
                at, rows = [], []
                for k, value in enumerate(part.column(2)):
                    ids = np.array([*encode(value.as_py()), end_id], "<u4")
                    for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                        at.append(k)
                        rows.append((piece, start, length, zlib.crc32(ids[start:start + length].tobytes())))
                own = part.select([0, 1]).take(pa.array(at))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([*own.columns, *columns],
                                                 ["id", "row", "piece", "start", "length", "ids_crc32"])

    return source.mapInArrow(run, schema)


def plan_slots(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Best-fit decreasing over counts of equal lengths.

    Returns runs of slots: the pieces of ``length`` with ranks from ``rank`` on, ``count``
    of them, go to the sequences from ``sequence`` on, one to each, at ``offset``.  Pieces
    are taken longest first.  Those of one length fill the open sequences with the least
    room that still takes them, then open new ones.
    """
    open_runs: dict[int, list[tuple[int, int]]] = {}  # room left -> (first sequence, how many)
    slots, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        room = length
        while left and room <= capacity:
            if not open_runs.get(room):
                room += 1
                continue
            first, n = open_runs[room].pop()
            used = min(n, left)
            if used < n:
                open_runs[room].append((first + used, n - used))
            slots.append((length, rank, used, first, capacity - room))
            open_runs.setdefault(room - length, []).append((first, used))
            rank, left = rank + used, left - used
            room = length
        if left:
            each = capacity // length
            full, rest = divmod(left, each)
            for k in range(each):
                n = full + (k < rest)
                if n:
                    slots.append((length, rank, n, sequences, k * length))
                    rank += n
            if full:
                open_runs.setdefault(capacity - each * length, []).append((sequences, full))
            if rest:
                open_runs.setdefault(capacity - rest * length, []).append((sequences + full, 1))
            sequences += full + bool(rest)
    return pd.DataFrame(slots, columns=["length", "rank", "count", "sequence", "offset"]).sort_values(["length", "rank"])


def place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces (it is read several times).

    Only the histogram (at most ``capacity`` rows) and the plan made from it pass the driver.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_slots(counts, capacity)
    keys = (plan["length"].to_numpy(np.int64) << 48) + plan["rank"].to_numpy(np.int64)
    sequence, first, offset = (plan[c].to_numpy(np.int64) for c in ("sequence", "rank", "offset"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy(np.int64) << 48) + rank.to_numpy(np.int64), "right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + rank.to_numpy() - first[at], "offset": offset[at]})

    shares = spark.createDataFrame([(k, 1 + n // RANKED_AT_ONCE) for k, n in counts.items()],
                                   "length bigint, shares bigint")
    shared = (pieces.join(F.broadcast(shares), "length")
              .withColumn("share", F.expr("pmod(xxhash64(row, piece), shares)")).drop("shares"))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = (shared.groupBy("length", "share").count()
              .select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    own = Window.partitionBy("length", "share").orderBy("row", "piece")
    ranked = (shared.withColumn("own", F.row_number().over(own) - 1).join(starts, ["length", "share"])
              .withColumn("slot", slot("length", F.col("before") + F.col("own"))))
    return ranked.select("id", "row", "piece", "start", "length", "ids_crc32", "slot.sequence_id", "slot.offset")


def pack(docs: DataFrame, ranks_path: str, capacity: int = 1024, end_id: int = 2, text: str = "text",
         id_column: str = "doc_id") -> DataFrame:
    """Pack all texts into sequences of at most ``capacity`` tokens.

    One row for each piece: the id column, ``row`` (number of the input row), ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  A null or empty
    text is a piece of one token, its end id.  Repeated rows and rows without an id are
    packed like any other; other columns are not read.  An empty table gives no rows.
    ``ranks_path`` must be readable on every executor.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "pieces")
    token_pieces(docs, ranks_path, capacity, end_id, text, id_column).write.parquet(path)
    return place(spark.read.parquet(path), capacity).withColumnRenamed("id", id_column)
