"""Spelling variants against a comparison of every pair of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tidemark.llm import spelling

PATTERN = "[A-Za-zÀ-ÿ]+"


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        top = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = top if top and counts[top] >= 2 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return out


@pytest.mark.parametrize("filter_bytes", [spelling.FILTER_BYTES, 16])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(spelling, "FILTER_BYTES", filter_bytes)  # 16: the filters let nearly every guess pass
    draw = random.Random(4)
    words = {"".join(draw.choices("abé", k=draw.randint(4, 8))): draw.choice([1, 2, 3, 3, 4, 7, 9, 20]) for _ in range(400)}
    # made-up words of any frequency, in mixed case, each text holding many of them
    stream = [w.upper() if w.isascii() and draw.random() < .2 else w for w, n in words.items() for _ in range(n)]
    draw.shuffle(stream)
    texts = [" ".join(stream[i:i + 300]) for i in range(0, len(stream), 300)] + [None, "", "¡-7 8!", " "]
    docs = spark.createDataFrame([(t, k, "x") for k, t in enumerate(texts)], "text string, n int, word string")
    counts = {w: n for w, n in Counter(w.lower() for w in stream).items() if len(w) >= 5 and n >= 3}
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(docs, PATTERN).collect()}
    assert got == expected(counts)
    assert any(v[0] and v[0] != v[1] for v in got.values())  # some chains have several steps


def test_no_words_give_no_rows(spark):
    docs = spark.createDataFrame([(None,), ("",), ("a bc",)], "text string")
    assert spelling.spelling_variants(docs, PATTERN).collect() == []
    assert spelling.spelling_variants(docs.limit(0), PATTERN).collect() == []


def test_a_very_long_text_is_read_whole(spark):
    docs = spark.createDataFrame([("harbour " * 200_000 + "harbor " * 3,)], "text string")
    got = {r["word"]: (r["form"], r["n"]) for r in spelling.spelling_variants(docs, PATTERN).collect()}
    assert got == {"harbour": (None, 200_000), "harbor": ("harbour", 3)}
