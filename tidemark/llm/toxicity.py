"""Toxicity classifier: a small convolutional network over hashed words, trained in numpy.

A word's embedding is the sum of rows picked by hashes of the whole word and of its
first bytes, so that an inflected form shares most of its stem's embedding.  Filters
one, two and three words wide run over the text, each keeps its highest response
anywhere in the text, and a logistic layer weighs these.  Buckets that few training
texts touch stay zero, so rare words say nothing.

Only the winning position of each filter gets a gradient, which keeps training
cheap.  The cut between the classes is set for each language on texts left out of
training and built into the score.  The language is guessed from the text's own
function words.

Embeddings start from how surely a word or its first bytes speak for a toxic text, so
that a few hundred labelled texts are enough to find the telling words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.wordbytes import LETTER, LOWER_ASCII, chunks, words

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 18, 8, 8, (1, 2, 3)
PREFIXES = (None, 4, 5, 6)  # bytes of a word that are hashed; None: all
BATCH = 64
THRESHOLD = 0.7
# Frequent function words by which a text's language is guessed.
FUNCTION_WORDS = {
    "en": "the and of to in is that for it with as was on are this be by from",
    "fr": "le la les des et est une du que qui dans pour pas sur avec au ce il",
    "de": "der die und das ist nicht ein eine mit von zu den auf für im dem sich auch",
    "es": "el los las una del se por con para no su al lo como más o pero sus",
}
LANGUAGES = [*FUNCTION_WORDS, "other"]


def lower_latin(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and the accented capitals of Latin-1 in UTF-8 bytes."""
    out = LOWER_ASCII[data]
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    out[capital] += 32
    return out


def _language_table() -> np.ndarray:
    table = np.full(1 << 16, len(LANGUAGES) - 1, np.int8)
    for k, text in enumerate(FUNCTION_WORDS.values()):
        data = np.frombuffer(text.encode(), np.uint8)
        table[words(data, np.array([0, len(data)]), LETTER).hashes() >> np.uint64(48)] = k
    return table


def scan(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield for each chunk: bucket numbers (words x hashes), word offsets of the texts, languages."""
    table = _language_table()
    for _, data, offsets in chunks(column):
        found = words(lower_latin(data), offsets, LETTER)
        n = len(offsets) - 1
        whole = found.hashes()
        buckets = np.stack([((whole if p is None else found.hashes(p)) + np.uint64(k)) % np.uint64(BUCKETS)
                            for k, p in enumerate(PREFIXES)], 1).astype(np.int32)
        votes = np.zeros((n, len(LANGUAGES)), np.int64)
        np.add.at(votes, (found.row, table[whole >> np.uint64(48)]), 1)
        votes[:, -1] = 0
        language = np.where(votes.any(1), votes.argmax(1), len(LANGUAGES) - 1)
        yield buckets, np.searchsorted(found.row, np.arange(n + 1)), language


@dataclass
class Network:
    embeddings: np.ndarray
    filters: list[np.ndarray]                     # for each width: (width * SIZE, FILTERS)
    biases: np.ndarray                            # one for each filter
    weights: np.ndarray                           # of the logistic layer, its constant last
    cuts: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES)))  # one for each language
    training: bool = False                        # then winning positions are looked up, too

    def pooled(self, buckets: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest response of every filter in every text, at least 0, and the word where it begins (-1: none)."""
        n, width_sum = len(offsets) - 1, len(WIDTHS) * FILTERS
        best, where = np.zeros((n, width_sum), np.float32), np.full((n, width_sum), -1)
        if not len(buckets):
            return best, where
        vectors = self.embeddings[buckets].sum(1)
        row = np.repeat(np.arange(n), np.diff(offsets))
        for k, (width, own) in enumerate(zip(WIDTHS, self.filters)):
            columns = slice(k * FILTERS, (k + 1) * FILTERS)
            response = np.zeros((len(vectors), FILTERS), np.float32) + self.biases[columns]
            for j in range(width):  # words past the end of a text count as zero vectors
                part = vectors[j:] @ own[j * SIZE:(j + 1) * SIZE]
                part[row[j:] != row[:len(row) - j]] = 0
                response[:len(part)] += part
            filled = np.flatnonzero(np.diff(offsets))
            top = np.maximum.reduceat(response, offsets[filled], axis=0)
            best[filled, columns] = np.maximum(top, 0)
            if self.training:
                for f in range(FILTERS):
                    hits = np.flatnonzero((response[:, f] == best[row, k * FILTERS + f]) & (response[:, f] > 0))
                    where[row[hits[::-1]], k * FILTERS + f] = hits[::-1]
        return best, where

    def logits(self, buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self.pooled(buckets, offsets)[0] @ self.weights[:-1] + self.weights[-1]

    def scores(self, buckets: np.ndarray, offsets: np.ndarray, language: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the cut of the text's language lies at THRESHOLD."""
        shifted = self.logits(buckets, offsets) - self.cuts[language] + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(shifted, -30, 30)))


def train(sample: pa.Table, epochs: int = 5, least_steps: int = 300, least_texts: int = 4,
          seed: int = 7, rate: float = 0.02) -> Network:
    """Fit a network on a table with columns ``text`` and ``label``; a fifth of it sets the cuts.

    Small samples are gone through more often, until ``least_steps`` steps are made.
    Without texts of both classes every text gets the same low score.
    """
    rng = np.random.default_rng(seed)
    parts = [x for chunk in sample["text"].chunks for x in scan(chunk)]
    net = Network(np.zeros((BUCKETS, SIZE), np.float32),
                  [rng.normal(0, 0.5, (w * SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
                  np.zeros(len(WIDTHS) * FILTERS, np.float32), np.zeros(len(WIDTHS) * FILTERS + 1, np.float32))
    label = sample["label"].to_numpy()
    if len(set(label.tolist())) < 2:
        net.weights[-1] = -5
        return net
    language = np.concatenate([p[2] for p in parts])
    texts = [p[0][a:b] for p in parts for a, b in zip(p[1][:-1], p[1][1:])]
    checked = rng.random(len(texts)) < 0.2
    seen = np.zeros((2, BUCKETS), np.int32)  # learned texts of each class that hold a bucket
    for k in np.flatnonzero(~checked):
        seen[int(label[k] == 1), np.unique(texts[k])] += 1
    used = seen.sum(0) >= least_texts
    net.embeddings[used] = rng.normal(0, 0.1, (used.sum(), SIZE))
    net.embeddings[used, 0] = first_guess(seen[:, used], np.bincount(label[~checked] == 1, minlength=2))
    net.filters[0][0, ::2] = 1  # the filters that start with a positive weight respond to it
    net.weights[:-1] = 0.5 * np.where(np.arange(len(net.weights) - 1) % 2, 1, -1)
    net.training = True
    batches = Adam(net, used, rate)
    learn = np.flatnonzero(~checked)
    while len(learn) and (batches.steps < least_steps or batches.steps * BATCH < epochs * len(learn)):
        rng.shuffle(learn)
        for at in range(0, len(learn), BATCH):
            batches.step([texts[k] for k in learn[at:at + BATCH]], label[learn[at:at + BATCH]])
    net.training = False
    held = np.flatnonzero(checked)
    logits = np.concatenate([net.logits(texts[k], np.array([0, len(texts[k])])) for k in held]) if len(held) else np.zeros(0)
    overall = best_cut(logits, label[held], 0.0)
    for k in range(len(LANGUAGES)):
        own = language[held] == k
        net.cuts[k] = best_cut(logits[own], label[held][own], overall)
    return net


def first_guess(seen: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How surely a bucket speaks for a toxic text: the log odds less twice their standard error, or 0.

    ``seen`` counts the clean and the toxic texts that hold each bucket, ``texts`` all of them.
    """
    rates = np.log((seen + 0.5) / (texts[:, None] + 1))
    return np.maximum(rates[1] - rates[0] - 2 * np.sqrt((1 / (seen + 0.5)).sum(0)), 0)


def best_cut(logits: np.ndarray, label: np.ndarray, usual: float, least: int = 20) -> float:
    """The cut with the fewest errors, in the middle of the gap around it; ``usual`` if either class is rare."""
    if min((label == 1).sum(), (label == 0).sum()) < least:
        return usual
    order = np.argsort(logits)
    ordered, toxic = logits[order], label[order] == 1
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(~toxic[::-1])[::-1], [0]])
    best = np.flatnonzero(errors == errors.min())
    edges = np.concatenate([[ordered[0] - 1], ordered, [ordered[-1] + 1]])
    k = best[len(best) // 2]
    return float((edges[k] + edges[k + 1]) / 2)


class Adam:
    """Gradient steps; moments of the embeddings are kept for the buckets that a batch touches."""

    def __init__(self, net: Network, used: np.ndarray, rate: float):
        self.net, self.used, self.rate, self.steps = net, used, rate, 0
        self.dense = [*net.filters, net.biases, net.weights]
        self.moments = [(np.zeros_like(x), np.zeros_like(x)) for x in self.dense]
        self.squares = np.zeros(BUCKETS, np.float32)

    def step(self, texts: list[np.ndarray], label: np.ndarray) -> None:
        net, self.steps = self.net, self.steps + 1
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        buckets = np.concatenate(texts)
        best, where = net.pooled(buckets, offsets)
        p = 1 / (1 + np.exp(-np.clip(best @ net.weights[:-1] + net.weights[-1], -30, 30)))
        error = ((p - label) / len(label)).astype(np.float32)
        gradients = [np.zeros_like(x) for x in self.dense]
        gradients[-1][:-1], gradients[-1][-1] = error @ best, error.sum()
        text, column = np.nonzero(where >= 0)
        first, push = where[text, column], error[text] * net.weights[column]
        np.add.at(gradients[-2], column, push)
        moved, change = [], []
        for k, width in enumerate(WIDTHS):
            own = column // FILTERS == k
            for j in range(width):
                at = first[own] + j
                inside = at < offsets[text[own] + 1]
                at, c, g = at[inside], column[own][inside] % FILTERS, push[own][inside]
                vectors = net.embeddings[buckets[at]].sum(1)
                block = gradients[k][j * SIZE:(j + 1) * SIZE]
                np.add.at(block.T, c, g[:, None] * vectors)
                moved.append(buckets[at])
                change.append(g[:, None] * net.filters[k][j * SIZE:(j + 1) * SIZE].T[c])
        for x, g, (m, v) in zip(self.dense, gradients, self.moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            x -= self.rate * (m / (1 - 0.9 ** self.steps)) / (np.sqrt(v / (1 - 0.999 ** self.steps)) + 1e-8)
        rows = np.concatenate(moved)
        if len(rows):
            touched, back = np.unique(rows, return_inverse=True)
            total = np.zeros((len(touched), SIZE), np.float32)
            np.add.at(total, back.reshape(rows.shape), np.concatenate(change)[:, None, :])
            total[~self.used[touched]] = 0
            self.squares[touched] += (total * total).mean(1)
            net.embeddings[touched] -= 5 * self.rate * total / (np.sqrt(self.squares[touched]) + 1e-6)[:, None]


def score_toxicity(docs: DataFrame, net: Network, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add a ``score`` column (double, 0 to 1) to every row; at THRESHOLD or above the text counts as toxic.

    Null and empty texts get the score of a text without words.  A column of that name is
    replaced; all others are kept as they are.
    """
    @F.pandas_udf("double")
    def scored(column: pd.Series) -> pd.Series:
        values = pa.array(column, pa.large_string(), from_pandas=True)
        parts = [net.scores(*x) for x in scan(values)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0), dtype="float64")

    return docs.withColumn(score, scored(F.coalesce(text, F.lit(""))))
