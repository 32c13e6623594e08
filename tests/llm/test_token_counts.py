"""Token counts against whole texts encoded by the library itself."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from tidemark.llm.token_counts import TokenCounter, count_tokens, cuts_at_white_space

WHITE = [" ", "\n", "\t", "\r", "\x0b", "\x1c", "\x1f", *map(chr, (0x85, 0xA0, 0x180E, 0x200B, 0x2003, 0x2028, 0x3000))]
PARTS = [*WHITE, "  ", "a", "word", "12", "'s", "'ll", "!", "é", "你", "<|endoftext|>", "<|", "|>"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def whole(path: str, texts: list[str]) -> list[int]:
    return [len(x.ids) for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_counts_equal_whole_texts_however_they_are_cut(path, monkeypatch):
    monkeypatch.setattr("tidemark.llm.token_counts.STRETCH", 7)
    monkeypatch.setattr("tidemark.llm.token_counts.KNOWN_PARTS", 50)
    draw = random.Random(5)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 40))) for _ in range(5000)]
    counter = TokenCounter(path)
    assert counter.divisible
    assert counter.counts(texts) == whole(path, texts)


def test_tokenizers_that_change_texts_get_them_whole():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Some  Words", "", "a" * 300 + " b"]
    counter = TokenCounter(path)
    assert not counter.divisible
    assert counter.counts(texts) == whole(path, texts)


def test_prefix_spaces_forbid_cutting():
    settings = {"added_tokens": [], "normalizer": None, "post_processor": None,
                "pre_tokenizer": {"type": "ByteLevel", "use_regex": True, "add_prefix_space": True}}
    assert not cuts_at_white_space(settings)


def test_odd_rows_and_long_texts(spark, path):
    texts = ["words and more " * 100_000, "x" * 50_000, "né", "", None]
    docs = spark.createDataFrame([(k, t, 7, 8) for k, t in enumerate(texts)] + [(None, "né", 7, 8)] * 2,
                                 "doc_id bigint, text string, n_tokens int, id int")
    totals = whole(path, [t or "" for t in texts])
    want = [(k, len((t or "").encode()), n) for k, (t, n) in enumerate(zip(texts, totals))] + [(None, 3, totals[2])] * 2
    assert sorted(map(tuple, count_tokens(docs, path).collect()), key=repr) == sorted(want, key=repr)
    assert count_tokens(docs.limit(0), path).collect() == []
