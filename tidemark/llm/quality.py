"""Quality classifier: an additive model of text statistics with pairwise interactions.

Every feature is cut into bins.  Boosting goes round the features, again and again,
and each time fits a shallow tree to what one feature can still explain.  The trees
of a feature add up to one lookup table over its bins.  Afterwards the pairs that
explain most of the rest get tables of their own.  A text's score is the sum of its
table entries, and the tables can be read and plotted.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.wordbytes import LOWER_ASCII, NOT_WHITE, byte_table, chunks, words

THRESHOLD = 0.3
BINS, PAIR_BINS = 32, 8
# Shares of a text's bytes that are counted: name -> bytes.
KINDS = {
    "capitals": bytes(range(65, 91)), "digits": b"0123456789", "white": b" \t\r\v\f", "breaks": b"\n",
    "sentence_marks": b".,;:?", "exclamations": b"!", "bars": b"|", "brackets": b"<>[]{}()",
    "symbols": b"#$%&*+/=@\\^_`~", "beyond_ascii": bytes(range(128, 256)),
}
FEATURES = [*KINDS, "log_bytes", "log_words", "word_bytes", "long_words", "distinct_words", "repeated_runs",
            "marked_words", "capital_words", "commonest_word"]


def features(column: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text; a text without words has zeros but for its bytes."""
    tables = [byte_table(k) for k in KINDS.values()]
    letters = byte_table(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))
    return np.concatenate([_chunk_features(data, offsets, tables, letters) for _, data, offsets in chunks(column)]
                          or [np.zeros((0, len(FEATURES)))])


def _chunk_features(data: np.ndarray, offsets: np.ndarray, tables: list[np.ndarray], letters: np.ndarray) -> np.ndarray:
    n, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)

    def share(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / size

    found = words(LOWER_ASCII[data], offsets, NOT_WHITE)
    count = np.bincount(found.row, minlength=n)
    each = np.maximum(count, 1)
    per_word = lambda flags: np.bincount(found.row, flags, minlength=n) / each
    length, whole = found.end - found.start, found.hashes()
    runs = whole[:-2] * np.uint64(3) ^ whole[1:-1] * np.uint64(5) ^ whole[2:] * np.uint64(7)
    inside = found.row[:-2] == found.row[2:]
    last = data[found.end - 1] if len(length) else data[:0]
    distinct, commonest = _distinct(found.row, whole, n)
    distinct_runs, _ = _distinct(found.row[:-2][inside], runs[inside], n)
    columns = [share(t[data]) for t in tables]
    columns += [np.log1p(np.diff(offsets)), np.log1p(count), per_word(length), per_word(length > 20), distinct / each,
                1 - distinct_runs / np.maximum(count - 2, 1) * (count > 2) - (count <= 2),
                per_word(~letters[last]), per_word((data[found.start] - np.uint8(65)) < 26), commonest / each]
    return np.stack(columns, 1)


def _distinct(row: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row the number of distinct values and how often the commonest occurs."""
    if not len(row):
        return np.zeros(n), np.zeros(n)
    key = np.sort((value >> np.uint64(24)) | (row.astype(np.uint64) << np.uint64(40)))
    start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    of, times = (key[start] >> np.uint64(40)).astype(np.int64), np.diff(np.append(start, len(key)))
    most = np.zeros(n)
    np.maximum.at(most, of, times)
    return np.bincount(of, minlength=n).astype(float), most


@dataclass
class AdditiveModel:
    constant: float
    edges: list[np.ndarray]                                # of each feature's bins
    tables: np.ndarray                                     # features x BINS
    pairs: list[tuple[int, int, np.ndarray]]               # two features and a PAIR_BINS x PAIR_BINS table

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], "right") for k, e in enumerate(self.edges)], 1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        bins = self.bins(x)
        total = self.constant + self.tables[np.arange(len(self.edges)), bins].sum(1)
        for a, b, table in self.pairs:
            total += table[bins[:, a] * PAIR_BINS // BINS, bins[:, b] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2, least: float = 3.0) -> np.ndarray:
    """Newton steps of a tree over ordered bins: the best cut of each part, ``depth`` times."""
    if depth:
        g, w = np.cumsum(gradient), np.cumsum(weight)
        left, right = w[:-1] + 1, w[-1] - w[:-1] + 1
        gain = np.where(np.minimum(left, right) > least, g[:-1] ** 2 / left + (g[-1] - g[:-1]) ** 2 / right, -1)
        if len(gain) and gain.max() > g[-1] ** 2 / (w[-1] + 1) + 1e-6:
            cut = int(gain.argmax()) + 1
            return np.concatenate([shallow_tree(gradient[:cut], weight[:cut], depth - 1, least),
                                   shallow_tree(gradient[cut:], weight[cut:], depth - 1, least)])
    return np.full(len(gradient), gradient.sum() / (weight.sum() + 1))


def train(x: np.ndarray, label: np.ndarray, rounds: int = 150, rate: float = 0.1, pairs: int = 6) -> AdditiveModel:
    """Fit the tables by cyclic boosting on the log loss.

    Without rows of both classes every text gets the share of good ones as its score.
    """
    label = label.astype(float)
    share = (label.sum() + 1) / (len(label) + 2)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, np.zeros((x.shape[1], BINS)), [])
    if len(set(label.tolist())) < 2:
        return model
    bins = model.bins(x)
    total = np.full(len(label), model.constant)
    for _ in range(rounds):
        for k in range(x.shape[1]):
            p = 1 / (1 + np.exp(-total))
            step = rate * shallow_tree(np.bincount(bins[:, k], label - p, BINS),
                                       np.bincount(bins[:, k], 4 * p * (1 - p), BINS))
            model.tables[k] += step
            total += step[bins[:, k]]
    coarse = bins * PAIR_BINS // BINS

    def grid(a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        p, cell = 1 / (1 + np.exp(-total)), coarse[:, a] * PAIR_BINS + coarse[:, b]
        return cell, np.bincount(cell, label - p, PAIR_BINS ** 2), np.bincount(cell, 4 * p * (1 - p), PAIR_BINS ** 2)

    def gain(pair: tuple[int, int]) -> float:
        _, g, w = grid(*pair)
        return float((g * g / (w + 5)).sum())

    best = sorted(combinations(range(x.shape[1]), 2), key=gain, reverse=True)[:pairs]
    model.pairs = [(a, b, np.zeros((PAIR_BINS, PAIR_BINS))) for a, b in best]
    for _ in range(rounds // 3):
        for a, b, table in model.pairs:
            cell, g, w = grid(a, b)
            g, w = g.reshape(table.shape), w.reshape(table.shape)
            rows = shallow_tree(g.sum(1), w.sum(1), 1)  # first along one feature, then within each part along the other
            step = np.zeros_like(table)
            for value in np.unique(rows):
                part = rows == value
                step[part] = shallow_tree(g[part].sum(0), w[part].sum(0), 1)
            table += rate * step
            total += rate * step.ravel()[cell]
    return model


def score_quality(docs: DataFrame, model: AdditiveModel, text: str = "text", score: str = "quality_score") -> DataFrame:
    """Add a ``score`` column (double, 0 to 1) to every row; below THRESHOLD the text counts as junk.

    Null and empty texts are scored by the statistics of a text without words.  A column of
    that name is replaced; all others are kept as they are.
    """
    @F.pandas_udf("double")
    def scored(column: pd.Series) -> pd.Series:
        return pd.Series(model.scores(features(pa.array(column, pa.large_string(), from_pandas=True))), dtype="float64")

    return docs.withColumn(score, scored(F.coalesce(text, F.lit(""))))


def train_on_texts(sample: pa.Table) -> AdditiveModel:
    """Fit a model on a table with columns ``text`` and ``label``."""
    found = [features(c) for c in sample["text"].chunks]
    return train(np.concatenate(found or [np.zeros((0, len(FEATURES)))]), sample["label"].to_numpy())
