"""Stretches of a text that repeat a short sequence of words over and over.

A run is a stretch with smallest period q that holds at least four periods.  Runs are found
by matching inside the text itself.  Blocks of 4, 8, 16, ... words look for their own next
occurrence in the window behind them.  A suffix array keeps all occurrences of a block side by side,
and a wavelet tree over it answers "the smallest position behind this one" for many blocks
at once.  In a run, the occurrences of a block that spans a period form an arithmetic
progression, whose difference is the period.  Blocks in line that agree on it make up a run.

Only words whose four-word sequence stands elsewhere in the same text enter the suffix array,
so ordinary prose costs little more than reading it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_PERIODS = 6, 4
CHUNK_WORDS = 1 << 18  # words of several texts that are searched together; a longer text is searched alone
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


@dataclass
class Occurrences:
    """A wavelet tree over positions in suffix order."""
    bits: int
    zeros: list[np.ndarray]  # per level: how many of the first i values have a zero there

    @classmethod
    def of(cls, positions: np.ndarray) -> Occurrences:
        bits, zeros, values = max(1, int(positions.max(initial=0)).bit_length()), [], positions
        for level in reversed(range(bits)):
            one = (values >> level & 1).astype(bool)
            zeros.append(np.concatenate([[0], np.cumsum(~one)]))
            values = np.concatenate([values[~one], values[one]])
        return cls(bits, zeros)

    def next_after(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """For each range ``low`` to ``high`` of the order: its smallest position above ``bound``, or -1."""
        rank, lo, hi = np.zeros(len(low), np.int64), low.copy(), high.copy()
        for level, zeros in zip(reversed(range(self.bits)), self.zeros):  # how many are at or below the bound
            left, right, one = zeros[lo], zeros[hi], (bound + 1 >> level & 1).astype(bool)
            rank += np.where(one, right - left, 0)
            lo, hi = np.where(one, lo - left + zeros[-1], left), np.where(one, hi - right + zeros[-1], right)
        rank = np.where(bound + 1 >> self.bits > 0, high - low, rank)
        found = rank < high - low
        rank, lo, hi, value = np.where(found, rank, 0), low.copy(), high.copy(), np.zeros(len(low), np.int64)
        for level, zeros in zip(reversed(range(self.bits)), self.zeros):  # the one of that rank
            left, right = zeros[lo], zeros[hi]
            one = rank >= right - left
            rank -= np.where(one, right - left, 0)
            value |= one.astype(np.int64) << level
            lo, hi = np.where(one, lo - left + zeros[-1], left), np.where(one, hi - right + zeros[-1], right)
        return np.where(found, value, -1)


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the keys, and for each place in it the first place of its group and the group's size."""
    order = np.argsort(keys, kind="stable")
    new = np.flatnonzero(np.diff(keys[order], prepend=keys[order[:1]] - 1)) if len(keys) else order
    size = np.diff(np.append(new, len(keys)))
    return order, np.repeat(new, size), np.repeat(size, size)


def repeated_blocks(words: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """Suffix order of the words whose four-word block repeats, and where blocks of each length stand in it.

    The second part lists, per block length, the starts of repeated blocks and the ranges
    of the order that hold the same block.  Each step doubles the length and puts only those
    in order that still share their block with others.
    """
    n = len(words)
    group = words.astype(np.int64)
    at = np.arange(n)
    for span in (1, 2):  # blocks of two, then four words; single ones drop out
        at = at[at + span < n]
        order, first, size = grouped(group[at] * (n + 1) + group[at + span])
        keep = size > 1
        at, new = at[order][keep], first[keep]
        group = np.full(n, -1)
        group[at] = new
        if span == 1:
            at = np.sort(at)
            at = at[(at + 2 < n) & (group[np.minimum(at + 2, n - 1)] >= 0)]
    suffixes = at.copy()
    _, first, size = grouped(group[suffixes])
    place = np.arange(n) + len(suffixes)  # a block that stands only once: any number of its own
    place[suffixes] = first
    open_, span, blocks = np.arange(len(suffixes)), 4, []
    while len(open_):
        at = suffixes[open_]
        blocks.append((span, at, first, first + size))
        behind = np.where(at + span < n, place[np.minimum(at + span, n - 1)], -1)
        order = np.lexsort((behind, first))
        at, first, behind = at[order], first[order], behind[order]
        suffixes[open_] = at
        new = np.flatnonzero((np.diff(first, prepend=-1) != 0) | (np.diff(behind, prepend=-2) != 0))
        size = np.diff(np.append(new, len(at)))
        size, begin = np.repeat(size, size), np.repeat(open_[new], size)
        place[at] = begin
        open_, first, size = open_[size > 1], begin[size > 1], size[size > 1]
        span *= 2
    return suffixes, blocks


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows of (start, length, period) for every run in a sequence of word numbers, by start, then period."""
    suffixes, blocks = repeated_blocks(words)
    occurrences, found = Occurrences.of(suffixes), [np.zeros((0, 3), np.int64)]
    for span, at, low, high in blocks:
        step = span // 2
        asks = at % step == 0
        at, low, high = at[asks], low[asks], high[asks]
        period = occurrences.next_after(low, high, at) - at
        # A block finds periods up to its own length; half of them and less were found by shorter blocks.
        good = (period > (0 if span == 4 else step)) & (period <= span)
        at, period = at[good], period[good]
        order = np.lexsort((at, period))
        at, period = at[order], period[order]
        begins = (np.diff(at, prepend=-span) != step) | (np.diff(period, prepend=0) != 0)
        first = np.flatnonzero(begins)
        if not len(first):
            continue
        last = np.append(first[1:], len(at)) - 1
        start, end, period = at[first], at[last] + span + period[last], period[first]
        # Blocks stand ``step`` apart, so less than that is still missing at either end.
        reach = np.arange(step)
        for some in np.array_split(np.arange(len(start)), max(1, len(start) * step >> 20)):
            p, right, left = period[some, None], end[some, None] + reach, start[some, None] - 1 - reach
            same = (right < len(words)) & (words[np.minimum(right, len(words) - 1)] == words[np.minimum(right, len(words) - 1) - p])
            end[some] += np.logical_and.accumulate(same, 1).sum(1)
            same = (left >= 0) & (words[np.maximum(left, 0)] == words[np.maximum(left, 0) + p])
            start[some] -= np.logical_and.accumulate(same, 1).sum(1)
        length = end - start
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([start, length, period], 1)[long])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one space, of each run only the first period."""
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)])


def search_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """Runs of each text.  Equal words of different texts get different numbers, so nothing matches across texts."""
    numbers, total = [], 0
    for words in texts:
        known: dict[bytes, int] = {}
        numbers.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)) + total)
        total += len(known)
    runs = find_runs(np.concatenate([*numbers, np.zeros(0, np.int64)]))
    borders = np.cumsum([0, *map(len, texts)])
    cuts = np.searchsorted(runs[:, 0], borders)
    return [runs[a:b] - [border, 0, 0] for a, b, border in zip(cuts, cuts[1:], borders)]


def together(column: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of each text, some texts at a time."""
    texts, size = [], 0
    for value in column:
        words = value.as_buffer().to_pybytes().split()  # splits at the same six characters as [^\x20\x09-\x0D]+
        if texts and size + len(words) > CHUNK_WORDS:
            yield texts
            texts, size = [], 0
        texts.append(words)
        size += len(words)
    if texts:
        yield texts


def periodic_runs(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The runs of every text and what is left of it when each run keeps only its first period.

    Columns: the id column, ``runs`` (start and length in words, numbered from 0, and period; by start, then
    period) and ``collapsed`` (the words left, joined by one space).  Words are separated by
    space, tab and line breaks.  A run has at least six words and four periods, no
    shorter period, and can't be made longer on either side.  Null and empty texts
    have no runs and collapse to an empty text.  Repeated rows and null ids give a row each.  Other
    columns are not read.  A text of any length is searched whole, in memory in proportion to its words.
    """
    source = docs.select(F.col(id_column).alias("id"), F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("text"))
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in together(batch.column(1)):
                found = search_texts(texts)
                every = np.concatenate(found)
                values = pa.StructArray.from_arrays([pa.array(every[:, k]) for k in range(3)], fields=list(kind.value_type))
                runs = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)]).astype(np.int32), values, type=kind)
                left = pa.array([collapsed(*x).decode() for x in zip(texts, found)], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), runs, left], ["id", "runs", "collapsed"])
                done += len(texts)

    found = source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, runs {RUNS}, collapsed string")
    return found.withColumnRenamed("id", id_column)


def summary(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per row of ``periodic_runs``: the number of runs, the one with most periods, and digests.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of length / period, rounded down) tell the run
    with most periods (ties: smallest start, then period); they are null without runs.  ``runs_sha256`` covers all
    runs as lines ``start,length,period``, and ``collapsed_sha256`` the collapsed text.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("a"), (-r["period"]).alias("b"), r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","),
                                                   r["period"].cast("string"), F.lit("\n")))
    return found.select("*", best.alias("best")).select(
        id_column, F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
