"""Token counts of whole texts, without keeping any tokens.

Texts come in Arrow batches.  They are cut before white space that follows other
characters, where a byte-level tokenizer starts a new pre-token in any case, so the
counts of the parts add up to that of the text.  Parts that a worker has counted before
are looked up.  New ones are encoded in batches of about equal bytes, and only their
lengths are kept.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WHITE = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # what Unicode calls white space
PART = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
BORDER = re.compile(f"(?<=[^{WHITE}])(?=[{WHITE}])")
STRETCH = 1 << 20  # characters of a long text that are cut into parts at once, up to the next border
BATCH_BYTES = 1 << 18  # of new parts that are encoded together
KNOWN_PARTS, KNOWN_LENGTH = 1 << 19, 64  # how many counts a worker remembers, and of how long parts


class TokenCounter:
    """Counts tokens as the tokenizer of one file does."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.divisible = cuts_at_white_space(json.loads(self.tokenizer.to_str()))
        self.known: dict[str, int] = {}

    def parts(self, text: str) -> Iterator[list[str]]:
        """The text in parts whose counts add up to its own, a bounded stretch at a time."""
        if not self.divisible:
            yield [text]
            return
        at = 0
        while at < len(text):
            border = BORDER.search(text, at + STRETCH) if len(text) - at > STRETCH else None
            end = border.start() if border else len(text)
            yield PART.findall(text, at, end)
            at = end

    def learn(self, parts: list[str]) -> dict[str, int]:
        """Counts of new parts, encoded in batches of about equal bytes."""
        counts, batch, size = {}, [], 0
        for k, part in enumerate(parts, 1):
            batch.append(part)
            size += len(part)
            if size >= BATCH_BYTES or k == len(parts):
                counts.update(zip(batch, map(len, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False))))
                batch, size = [], 0
        return counts

    def counts(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        totals = [0] * len(texts)
        waiting: list[tuple[int, list[str]]] = []
        size = 0
        for row, text in enumerate(texts):
            for parts in self.parts(text):
                waiting.append((row, parts))
                size += len(parts)
                if size >= STRETCH:
                    self.settle(waiting, totals)
                    waiting, size = [], 0
        self.settle(waiting, totals)
        return totals

    def settle(self, waiting: list[tuple[int, list[str]]], totals: list[int]) -> None:
        """Add the counts of these parts to the totals of their rows."""
        new = set().union(*(parts for _, parts in waiting)).difference(self.known)
        learnt = self.learn(list(new))
        self.known.update(learnt)
        for row, parts in waiting:
            totals[row] += sum(map(self.known.__getitem__, parts))
        for part in learnt:
            if len(part) > KNOWN_LENGTH:
                del self.known[part]
        if len(self.known) > KNOWN_PARTS:
            self.known.clear()


def cuts_at_white_space(settings: dict) -> bool:
    """True if every pre-token of this tokenizer ends before white space that follows other characters.

    That holds for the split pattern of byte-level tokenizers, unless the text is changed
    first, a prefix is added, or an added token may hold or swallow white space.
    """
    splitter = settings["pre_tokenizer"] or {}
    plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]))
                for t in settings["added_tokens"])
    return (plain and settings["normalizer"] is None and settings["post_processor"] is None
            and splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"])


_counters: dict[str, TokenCounter] = {}  # one for each tokenizer file and Python worker


def counter(path: str) -> TokenCounter:
    if path not in _counters:
        _counters[path] = TokenCounter(path)
    return _counters[path]


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The id column, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row.

    Tokens are counted as the ``tokenizers`` library does with the file ``tokenizer_path``,
    which every executor must be able to read.  No begin, end or other tokens are added.  The names of
    special tokens inside a text count as those tokens.  A null text counts as empty, and empty texts
    have no tokens.  Repeated rows and null ids give a row each.  Other columns are not read.
    Texts of any length are counted whole, and an empty table gives an empty result.
    """
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(tokenizer_path).counts
        for batch in batches:
            totals = pa.array(count(batch.column(1).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pc.binary_length(batch.column(1)).cast(pa.int64()), totals],
                                             ["id", "n_bytes", "n_tokens"])

    found = source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")
    return found.withColumnRenamed("id", id_column)
