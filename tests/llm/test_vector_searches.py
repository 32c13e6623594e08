"""Vector searches against brute force on small made-up vectors, with copies and unusable rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import ann, topk

SCHEMA = "vec_id bigint, embedding array<float>, node int, rank int"


@pytest.fixture(scope="module")
def vectors(spark):
    drawn = np.random.default_rng(4).normal(size=(600, 12)).astype("float32")
    drawn[300:420] = drawn[0]  # many copies of one vector
    rows = [(k, v.tolist(), 0, 0) for k, v in enumerate(drawn)]
    odd = [(1000, None, 0, 0), (1020, [float("nan")] * 12, 0, 0), (1040, [None] * 12, 0, 0), (0, drawn[0].tolist(), 0, 0)]
    return drawn.astype(float), spark.createDataFrame(rows + odd, SCHEMA)


def brute(x, every, best):
    out = {}
    for q in range(0, len(x), every):
        products = x @ x[q]
        order = [k for k in np.lexsort((np.arange(len(x)), -np.round(products, 9))) if k != q]
        out[q] = order[:best]
    return out


def test_exact_products(vectors):
    x, table = vectors
    got = {}
    for r in topk.top_inner_products(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert got == brute(np.floor(x * 256), 50, 5)


def test_tree_search_reaches_its_recall(vectors):
    x, table = vectors
    got = {(r["query_id"], r["vec_id"]) for r in ann.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()}
    want = {(q, k) for q, found in brute(x, 20, 20).items() for k in found}
    assert len(got) == len(want) and len(got & want) >= 0.9 * len(want)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert topk.top_inner_products(empty, F.lit(True)).count() == 0
    assert ann.nearest_neighbours(empty, F.lit(True)).count() == 0
