"""Lasting price levels: when a card's price moved and stayed there, apart from daily noise.

A card's closes are cut into levels so that the sum, over the levels, of ``penalty`` plus the
squared distances of the log prices from the level's mean is the least of all possible cuts.
Cards with the same number of closes are solved together, in time that grows with the square
of that number (at most one close for each day).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIE = 1e-9  # costs closer than this count as equal


def cut_levels(x: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Number of the level, from 0, that each column of ``x`` belongs to; one series for each row.

    Of cuts that cost the same, the one with the fewest levels holds, then the one whose
    first differing level starts earliest.
    """
    rows, n = x.shape
    x = x - x.mean(1, keepdims=True)
    sums = np.pad(np.cumsum(x, 1), ((0, 0), (1, 0)))
    squares = np.pad(np.cumsum(x * x, 1), ((0, 0), (1, 0)))
    cost, levels = np.zeros((rows, n + 1)), np.zeros((rows, n + 1), int)  # of the best cut from a position on
    next_start, each = np.zeros((rows, n), int), np.arange(rows)
    for i in range(n - 1, -1, -1):
        length = np.arange(1, n - i + 1)
        spread = squares[:, i + 1:] - squares[:, i, None] - (sums[:, i + 1:] - sums[:, i, None]) ** 2 / length
        total = penalty + spread + cost[:, i + 1:]
        tied = total < total.min(1, keepdims=True) + TIE
        best = np.where(tied, levels[:, i + 1:], n + 1).argmin(1)
        cost[:, i], levels[:, i] = total[each, best], levels[each, i + 1 + best] + 1
        next_start[:, i] = i + 1 + best
    number, upcoming = np.zeros((rows, n), int), next_start[:, 0].copy()
    for i in range(1, n):
        starts = upcoming == i
        number[:, i] = number[:, i - 1] + starts
        upcoming[starts] = next_start[starts, i]
    return number


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _level_numbers(series: pd.Series) -> pd.Series:
    lengths, found = series.map(len).to_numpy(), [None] * len(series)
    for n in np.unique(lengths):
        same = np.flatnonzero(lengths == n)
        for part in np.array_split(same, -(-len(same) * int(n) // 1_000_000)):  # bounds the memory of one block
            for k, numbers in zip(part, cut_levels(np.stack([series.iloc[k] for k in part]))):
                found[k] = numbers
    return pd.Series(found, index=series.index)


def price_level_shifts(closes: DataFrame) -> DataFrame:
    """One row per card and price level: its first and last date, its closes and their mean.

    Negative closes count as 0 when levels are sought.  Closes that are null or not finite
    take no part.  Days without a close are skipped.
    """
    usable = closes.where(F.abs("usd") < float("inf"))
    series = usable.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("date", "usd"))).alias("closes"))
    logs = F.transform("closes", lambda c: F.log(F.greatest(c["usd"], F.lit(0.0)) + 0.01))
    numbered = series.select("id", "closes", _level_numbers(logs).alias("levels"))
    each = numbered.select("id", F.inline(F.arrays_zip("closes", "levels")))
    return each.groupBy("id", F.col("levels").alias("level")).agg(
        F.min("closes.date").alias("valid_from"), F.max("closes.date").alias("valid_to"),
        F.count(F.lit(1)).cast("int").alias("closes"), F.avg("closes.usd").alias("level_usd")).drop("level")
