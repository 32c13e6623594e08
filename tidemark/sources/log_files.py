"""Reading one big CSV file with many tasks at once, quoted line breaks included.

Whether a line break ends a record depends on the quotes before it, which a task that
reads only a part of the file doesn't know.  So the quotes and record ends of each part are counted first, once for a
part that begins outside quotes and once for one inside.  There is one small row for each part, and these
tell where every part stands.  Each line then gets the number of its record, and only records of several
lines are put together by a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a file: ``part`` (where its part of the file starts), ``quotes``, ``blank`` and ``value``."""
    lines = spark.read.option("lineSep", "\n").text(path)
    if len(lines.inputFiles()) > 1:
        raise ValueError(f"{path} holds more than one file")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return lines.select(F.col("_metadata.file_block_start").alias("part"), quotes.cast("long").alias("quotes"),
                        F.col("value").isin("", "\r").alias("blank"), "value")


def follow(batch: pa.RecordBatch, seen: dict[int, int]) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
    """For each part in a batch: its rows, their running number of quotes in the part, and which are blank."""
    part, quotes, blank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "quotes", "blank"))
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
    for lo, hi in zip(edges, edges[1:]):
        if hi > lo:
            running = seen.get(int(part[lo]), 0) + np.cumsum(quotes[lo:hi])
            seen[int(part[lo])] = int(running[-1])
            yield int(part[lo]), slice(lo, hi), running, blank[lo:hi]


def count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Quotes of each part, and its record ends if it begins outside (``even``) or inside quotes (``odd``)."""
    seen: dict[int, int] = {}
    ends: dict[int, list[int]] = {}
    for batch in batches:
        for part, _, running, blank in follow(batch, seen):
            total = ends.setdefault(part, [0, 0])
            for inside in (0, 1):
                total[inside] += int(np.count_nonzero(((running + inside) % 2 == 0) & ~blank))
    yield pa.RecordBatch.from_pydict({"part": pa.array(list(ends), pa.int64()), "quotes": pa.array([seen[p] for p in ends], pa.int64()),
                                      "even": pa.array([e[0] for e in ends.values()], pa.int64()),
                                      "odd": pa.array([e[1] for e in ends.values()], pa.int64())})


def number_lines(starts: dict[int, tuple[int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Gives each line its record (from 0), its place in the part, and whether it is a whole record.

    ``starts`` tells for each part if it begins inside quotes (1 or 0), and how many records end before it.
    """
    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        done: dict[int, tuple[int, int]] = {}
        for batch in batches:
            quotes = batch.column("quotes").to_numpy(zero_copy_only=False)
            record, line = np.empty(len(quotes), np.int64), np.empty(len(quotes), np.int64)
            whole, kept = np.empty(len(quotes), bool), np.empty(len(quotes), bool)
            for part, rows, running, blank in follow(batch, seen):
                inside, before = starts[part]
                ended, lines = done.get(part, (before, 0))
                outside = (running + inside) % 2 == 0
                ends = outside & ~blank
                record[rows] = ended + np.cumsum(ends) - ends
                line[rows] = lines + np.arange(len(running))
                whole[rows] = ends & (quotes[rows] % 2 == 0)
                kept[rows] = ~(blank & outside)
                done[part] = ended + int(ends.sum()), lines + len(running)
            out = pa.RecordBatch.from_arrays([pa.array(record), batch.column("part"), pa.array(line), pa.array(whole), batch.column("value")],
                                             ["record", "part", "line", "whole", "value"])
            yield out.filter(pa.array(kept))
    return numbered


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a CSV file as text (``value``), numbered from 0 in ``record``; blank lines are none."""
    lines = read_lines(spark, path)
    starts, inside, before = {}, 0, 0
    counts = lines.drop("value").mapInArrow(count_parts, "part bigint, quotes bigint, even bigint, odd bigint")
    for part, quotes, even, odd in sorted(map(tuple, counts.collect())):
        starts[part] = inside, before
        inside, before = (inside + quotes) % 2, before + (odd if inside else even)
    rows = lines.mapInArrow(number_lines(starts), "record bigint, part bigint, line bigint, whole boolean, value string")
    pieces = F.array_sort(F.collect_list(F.struct("part", "line", "value")))["value"]
    broken = rows.where("NOT whole").groupBy("record").agg(F.array_join(pieces, "\n").alias("value"))
    records = rows.where("whole").select("record", "value").unionByName(broken)
    return records.select("record", F.regexp_replace("value", r"\r\z", "").alias("value"))
