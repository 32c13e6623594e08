"""Groups spelling variants of the words of a corpus: words one edit apart, under the most frequent form.

Each word tries every edit that leads to another word, but only in numbers: hashes of
the edited words are computed from those of the word's parts and looked up in Bloom
filters of the vocabulary, one for each word length.  The filters are broadcast; their size is
bounded, so a larger vocabulary only makes them let more wrong guesses through.  What
passes is joined to the vocabulary itself, which settles every guess exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FILTER_BYTES = 32 << 20  # of all filters together, at most
BITS = 24  # of filter for each word, while that fits
PRIME = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(PRIME, -1, 1 << 64)
PROBES = 1 << 21  # edits that are looked up at once


def powers(base: int, n: int) -> np.ndarray:
    """base to the power of 0 to n, modulo 2**64."""
    out = [1]
    for _ in range(n):
        out.append(out[-1] * base % (1 << 64))
    return np.array(out, np.uint64)


def letters(words: pd.Series, length: int) -> np.ndarray:
    """Code points of words of one length, a row for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(-1, length).astype(np.uint64)


def place(sums: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of the filter and the four bits in it that stand for a word with this sum of letters."""
    h = (sums ^ (sums >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    mask = np.zeros(h.shape, np.uint64)
    for k in range(4):
        mask |= np.uint64(1) << (h >> np.uint64(6 * k) & np.uint64(63))
    return (h >> np.uint64(24)) % np.uint64(blocks), mask


def word_sums(codes: np.ndarray) -> np.ndarray:
    return (codes * powers(PRIME, codes.shape[1])[:-1]).sum(1, dtype=np.uint64)


def guesses(codes: np.ndarray, alphabet: np.ndarray, filters: dict[int, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Edits of words of one length that the filters let pass: row, letter number and new letter (0: none).

    Letters are dropped, or replaced by greater ones.  The other edits are these seen from the other word.
    """
    length, up = codes.shape[1], powers(PRIME, codes.shape[1])
    terms = codes * up[:-1]
    total = terms.sum(1, dtype=np.uint64)[:, None]
    row, at, letter = [], [], []
    if length - 1 in filters:
        before = np.cumsum(terms, 1, dtype=np.uint64) - terms
        shorter = before + (total - before - terms) * np.uint64(INVERSE)
        block, mask = place(shorter, len(filters[length - 1]))
        r, a = np.nonzero(filters[length - 1][block] & mask == mask)
        row, at, letter = [r], [a], [np.zeros(len(r), np.uint64)]
    if length in filters:
        for new in alphabet:
            block, mask = place(total + (new - codes) * up[:-1], len(filters[length]))
            r, a = np.nonzero((filters[length][block] & mask == mask) & (new > codes))
            row.append(r), at.append(a), letter.append(np.full(len(r), new))
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return join(row), join(at), join(letter)


def count_words(docs: DataFrame, pattern: str, text: str = "text") -> DataFrame:
    """``word`` and ``n`` for every match of ``pattern`` in the texts, A to Z in lower case."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return (docs.select(F.explode(F.regexp_extract_all(lower, F.lit(pattern), F.lit(0))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def vocabulary_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A Bloom filter for each word length, built by the tasks that hold the words.  Only blocks with a bit set travel."""
    sizes = {r["length"]: r["count"] for r in words.groupBy("length").count().collect()}
    share = min(1.0, FILTER_BYTES * 8 / max(1, BITS * sum(sizes.values())))
    blocks = {length: int(n * BITS * share / 64) + 1 for length, n in sizes.items()}

    def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, part in frame.groupby("length"):
                block, mask = place(word_sums(letters(part["word"], length)), blocks[length])
                yield pd.DataFrame({"length": length, "block": block.astype(np.int64), "mask": mask.view(np.int64)})

    set_bits = words.mapInPandas(file, "length int, block bigint, mask bigint").groupBy("length", "block").agg(
        F.bit_or("mask").alias("mask"))
    filters = {length: np.zeros(n, np.uint64) for length, n in blocks.items()}
    for batch in set_bits.toArrow().to_batches():
        length, block, mask = (batch.column(k).to_numpy() for k in range(3))
        for one in np.unique(length):
            filters[one][block[length == one]] = mask[length == one].view(np.uint64)
    return filters


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of words (``word``, ``near``) that one inserted, deleted or replaced code point turns into each other.

    ``words`` has the distinct words, their ``length`` in code points and counts ``n``; the
    pairs have ``n`` of ``word`` and ``near_n`` of ``near``.  Each pair comes in both directions.
    """
    spark = words.sparkSession
    filters = spark.sparkContext.broadcast(vocabulary_filters(words))
    alphabet = sorted(r["letter"] for r in words.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect())
    codes = np.array([ord(x) for x in alphabet if x], np.uint64)

    def probe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, part in frame.groupby("length"):
                size = max(1, PROBES // int(length))
                for some in (part.iloc[i:i + size] for i in range(0, len(part), size)):
                    row, at, letter = guesses(letters(some["word"], length), codes, filters.value)
                    if not len(row):
                        continue
                    own, n = some["word"].to_numpy()[row], some["n"].to_numpy()[row]
                    guess = [w[:a] + (chr(c) if c else "") + w[a + 1:] for w, a, c in zip(own, at, letter)]
                    yield pd.DataFrame({"word": own, "n": n, "near": guess})

    # Dropping either of two equal letters side by side gives the same word.
    passed = words.mapInPandas(probe, "word string, n bigint, near string").distinct()
    found = passed.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    found = found.select("word", "n", "near", "near_n")
    return found.unionByName(found.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))


def follow(forms: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that begins at each word with a form.

    Each round doubles how far every word has followed its chain.  A form is at least twice as frequent
    as its word, so chains are short.
    """
    spark, step = forms.sparkSession, 0
    forms.select("word", F.col("form").alias("root")).write.parquet(f"{folder}/roots-0")
    while True:
        roots = spark.read.parquet(f"{folder}/roots-{step}")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        step += 1
        roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).write.parquet(
            f"{folder}/roots-{step}")


def spelling_variants(docs: DataFrame, pattern: str, text: str = "text", least_length: int = 5, least_count: int = 3,
                      ratio: int = 2) -> DataFrame:
    """Every frequent word of the texts with its more usual form.

    Words are the matches of ``pattern``, A to Z in lower case, of at least
    ``least_length`` code points and with ``least_count`` occurrences in all texts together.  ``form`` is the
    most frequent word one edit away (ties: the first in code-point order) if it is at least ``ratio`` times as frequent,
    and ``root`` the end of the chain of forms, or the word itself.  ``n``, ``n_near`` and
    ``form_n`` count the word's occurrences, the words one edit away, and the form's occurrences.
    Null and empty texts have no words, and no words give no rows.  Texts of any length are read
    whole, each row for itself, so repeated rows count again.  Other columns are not read.
    """
    folder = work_dir(docs.sparkSession, "spelling")
    counted = count_words(docs, pattern, text).withColumn("length", F.length("word"))
    counted.where((F.col("length") >= least_length) & (F.col("n") >= least_count)).write.parquet(f"{folder}/words")
    words = docs.sparkSession.read.parquet(f"{folder}/words")
    best = near_words(words).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    usual: Column = -F.col("best.order") >= ratio * F.col("n")
    best.select("word", "n_near", F.when(usual, F.col("best.near")).alias("form"),
                F.when(usual, -F.col("best.order")).alias("form_n")).write.parquet(f"{folder}/forms")
    forms = docs.sparkSession.read.parquet(f"{folder}/forms")
    roots = follow(forms.where("form IS NOT NULL"), folder)
    return words.join(forms, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        "form_n")
