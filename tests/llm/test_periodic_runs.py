"""Periodic runs against a check of every period at every word."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm.periodic_runs import periodic_runs, search_texts, summary


def every_run(words: list) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            start = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            length = at - start + q
            smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, q))
            if at > start and length >= max(6, 4 * q) and not smaller:
                found.append((start, length, q))
            at += at == start
    return sorted(found, key=lambda r: (r[0], r[2]))


blocks = st.tuples(st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=18), st.integers(1, 9), st.integers(1, 90))
texts = st.lists(blocks, max_size=5).map(lambda parts: [w for block, times, most in parts for w in (block * times)[:most]])


@settings(max_examples=300, deadline=None)
@given(st.lists(texts, min_size=1, max_size=3))
def test_runs_equal_a_check_of_every_period(some):
    assert [[tuple(map(int, run)) for run in runs] for runs in search_texts(some)] == [every_run(words) for words in some]


def test_odd_rows_and_long_texts(spark):
    long = "one two three " * 100_000
    rows = [(1, None), (2, ""), (3, " \n"), (4, "ha ha ha\tha ha ha"), (4, "ha ha ha\tha ha ha"), (None, "ha " * 5), (5, long),
            (6, "x " + "a b " * 4 + "y y y y y y y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS runs", "2 AS id", "3 AS collapsed")
    got = sorted(map(tuple, periodic_runs(docs).collect()), key=repr)
    assert got == sorted([
        (1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 6, 1)], "ha"), (4, [(0, 6, 1)], "ha"), (None, [], "ha ha ha ha ha"),
        (5, [(0, 300_000, 3)], "one two three"), (6, [(1, 8, 2), (9, 7, 1)], "x a b y")], key=repr)
    assert periodic_runs(docs.limit(0)).collect() == []


def test_summary_tells_the_run_with_most_periods(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c " * 7 + "d " * 7), (2, "plain")], "doc_id bigint, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    first, second = summary(periodic_runs(docs)).orderBy("doc_id").collect()
    assert tuple(first) == (1, 3, 8, 7, 1, 7000, digest("0,8,2\n8,7,1\n15,7,1\n"), digest("a b c d"))
    assert tuple(second) == (2, 0, None, None, None, None, digest(""), digest("plain"))
