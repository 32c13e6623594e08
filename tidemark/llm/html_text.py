"""Extract the main text of web pages with boosted trees and a consistent reading of the page's tree.

For each block, trees vote on three readings: all of it is main text, none of it is, or
it holds both.  The best joint reading of a page then obeys its structure.  Nothing
inside a rejected block is kept, and main text may leave out some of its blocks but
can't turn back into a mixture.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.page_tree import FEATURES, HIDDEN, Block, describe, parse, text_of
from tidemark.llm.sample_pages import sample_pages

MAIN, MIXED, SIDE = 0, 1, 2
DEPTH, BINS = 4, 32
AFTER = {MAIN: (MAIN, SIDE), MIXED: (MAIN, MIXED, SIDE), SIDE: (SIDE,)}  # readings allowed inside each


@dataclass
class Trees:
    """Boosted trees of equal depth, stored by level: cut number k of a tree leads to 2k+1 or 2k+2."""
    features: np.ndarray   # trees x inner nodes
    cuts: np.ndarray
    values: np.ndarray     # trees x leaves
    readings: np.ndarray   # of each tree

    def votes(self, x: np.ndarray) -> np.ndarray:
        """Log-probability of the three readings for each row of features."""
        total, row = np.zeros((len(x), 3)), np.arange(len(x))
        for feature, cut, value, reading in zip(self.features, self.cuts, self.values, self.readings):
            at = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (x[row, feature[at]] > cut[at])
            total[:, reading] += value[at - len(cut)]
        total -= total.max(1, keepdims=True)
        return total - np.log(np.exp(total).sum(1, keepdims=True))


def fit_trees(x: np.ndarray, reading: np.ndarray, rounds: int = 30, rate: float = 0.25) -> Trees:
    """Gradient boosting on the softmax loss, with cuts between quantiles."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    bins = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)], 1)  # bin > k exactly if value > edge k
    flat = bins + np.arange(x.shape[1]) * BINS
    inner, total = 2 ** DEPTH - 1, np.zeros((len(x), 3))
    trees: list[tuple] = []
    for _ in range(rounds):
        p = np.exp(total - total.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        for k in range(3):
            g, h = (reading == k) - p[:, k], p[:, k] * (1 - p[:, k]) + 1e-6
            feature, cut, at = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(x), np.int64)
            for node in range(inner):
                own = np.flatnonzero(at == node)
                if len(own):
                    size = x.shape[1] * BINS
                    gs, hs = (np.bincount(flat[own].ravel(), np.repeat(w[own], x.shape[1]), size).reshape(-1, BINS).cumsum(1) for w in (g, h))
                    gain = gs ** 2 / (hs + 1) + (gs[:, -1:] - gs) ** 2 / (hs[:, -1:] - hs + 1)
                    f, b = np.unravel_index(int(gain.argmax()), gain.shape)
                    if b < len(edges[f]) and gain[f, b] > gs[f, -1] ** 2 / (hs[f, -1] + 1) + 1e-3:
                        feature[node], cut[node] = f, edges[f][b]
                    at[own] = 2 * node + 1 + (x[own, feature[node]] > cut[node])
            leaf = at - inner
            value = rate * np.bincount(leaf, g, inner + 1) / (np.bincount(leaf, h, inner + 1) + 1)
            total[:, k] += value[leaf]
            trees.append((feature, cut, value, k))
    return Trees(*(np.array(c) for c in zip(*trees)))


def readings(html: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and true readings of the blocks of a page that marks its parts with ``data-part``."""
    marks = re.sub(r'\bdata-part="(\w+)"', r'role="part\1"', html)
    blocks, marked = parse(html), parse(marks)
    main, chars, state = [0] * len(blocks), [0] * len(blocks), [False] * len(blocks)
    for i, b in enumerate(marked):
        state[i] = "partmain" in b.names or ("partside" not in b.names and i > 0 and state[b.parent])
    for i in range(len(blocks) - 1, -1, -1):
        if blocks[i].tag not in HIDDEN:
            chars[i] += blocks[i].chars
            main[i] += blocks[i].chars * state[i]
            if i:
                chars[blocks[i].parent] += chars[i]
                main[blocks[i].parent] += main[i]
    share = np.array(main) / np.maximum(chars, 1)
    # a block of main text may leave out small parts; the page around it is a mixture
    reading = np.where(np.array(state), np.where(share > 0.3, MAIN, SIDE), np.where(share > 0, MIXED, SIDE))
    filled = np.array(chars) > 0
    return describe(blocks)[filled], reading[filled]


def train(pages: list[str] | None = None) -> Trees:
    """Fit the trees on marked pages; by default on invented ones of many layouts."""
    found = [readings(p) for p in pages or sample_pages(900)]
    return fit_trees(np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]))


def decode(blocks: list[Block], votes: np.ndarray) -> list[bool]:
    """Which blocks to keep under the most likely reading that obeys AFTER.

    The page around its blocks is never main text; a page without any block is plain text and is kept.
    """
    n = len(blocks)
    if n == 1:
        return [True]
    best = [[0.0, 0.0, 0.0] for _ in range(n)]
    votes = votes.tolist()
    for i in range(n - 1, -1, -1):
        own, hidden = best[i], blocks[i].tag in HIDDEN
        for k in range(3):
            own[k] += -1e9 * (k != SIDE) if hidden else votes[i][k]
        if i:
            up, (a, b, c) = best[blocks[i].parent], own
            up[MAIN] += max(a, c)
            up[MIXED] += max(a, b, c)
            up[SIDE] += c
    chosen = [MIXED] * n
    for i in range(1, n):
        chosen[i] = max(AFTER[chosen[blocks[i].parent]], key=best[i].__getitem__)
    return [c == MAIN for c in chosen]


def main_texts(pages: list[str | None], trees: Trees) -> list[str]:
    """Main text of each page; empty for null and for pages without any."""
    parsed = [parse(p or "") for p in pages]
    found = [describe(b) for b in parsed]
    votes = trees.votes(np.concatenate(found or [np.zeros((0, FEATURES))]))
    ends = np.cumsum([len(b) for b in parsed])
    return [text_of(b, decode(b, votes[e - len(b):e])) for b, e in zip(parsed, ends)]


def extract_main_text(pages: DataFrame, trees: Trees, html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of every page as column ``text``; null and empty pages get an empty text.

    All other columns are kept, and one of that name is replaced.  Repeated rows are treated alike.
    """
    @F.pandas_udf("string")
    def extracted(column: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in column:
            found = [t for k in range(0, len(values), 100) for t in main_texts(list(values.iloc[k:k + 100]), trees)]
            yield pd.Series(found, dtype="object")

    return pages.withColumn(text, extracted(F.col(html)))
