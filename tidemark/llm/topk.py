"""Exact search for the largest inner products, pruned by segment statistics.

Vectors are cut into segments.  From the means and deviations of two vectors'
segments follows an upper bound of their inner product (equally, a lower bound of
their distance).  Few long segments are compared first.  Whoever could still be among
the best is compared on shorter segments, and only the survivors get exact products.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.vector_blocks import distinct_vectors, query_nodes, ranked_answers, search_blocks
from tidemark.session import work_dir

SEGMENTS = (4, 16)  # coarse to fine


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, weighted so that inner products of two such rows bound the vectors' own."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    return np.concatenate([f(p, axis=1)[:, None] * np.sqrt(p.shape[1]) for f in (np.mean, np.std) for p in parts], axis=1)


def best_products(asked: np.ndarray, held: np.ndarray, nodes: np.ndarray, best: int) -> tuple[np.ndarray, ...]:
    """Positions of queries and rows, and products, of each query's ``best`` rows; ties go to smaller nodes."""
    levels = [(statistics(asked, s), statistics(held, s)) for s in SEGMENTS]
    out: tuple[list, list, list] = [], [], []
    for start in range(0, len(asked), 256):
        bounds = levels[0][0][start:start + 256] @ levels[0][1].T
        for i, bound in enumerate(bounds, start):
            slack = 0.5 + 1e-9 * np.abs(bound).max()
            first = np.argpartition(-bound, min(best, len(held) - 1))[:best] if len(held) > best else np.arange(len(held))
            least = (held[first] @ asked[i]).min() - slack if len(held) > best else -np.inf
            left = np.flatnonzero(bound >= least)
            for own, others in levels[1:]:
                left = left[others[left] @ own[i] >= least]
            products = held[left] @ asked[i]
            order = np.lexsort((nodes[left], -products))[:best]
            out[0].append(np.full(len(order), i))
            out[1].append(left[order])
            out[2].append(products[order])
    return tuple(np.concatenate(x) for x in out)


def top_inner_products(vectors: DataFrame, wanted: Column, best: int = 5, scale: int = 256, id_column: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``best`` largest integer inner products of every wanted row with all other rows.

    Components are turned into ``floor(scale * x)``.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score`` (bigint), ties to smaller ids; fewer rows if there are fewer
    candidates.  Rows without an id, with a null vector, or with null or non-finite components
    take no part.  Repeated rows count once.  Products are exact up to 2**53.
    """
    spark = vectors.sparkSession
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.when(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), values)
    path = work_dir(spark, "topk")
    distinct_vectors(vectors, id_column, finite, best + 1).write.parquet(path)
    nodes = spark.read.parquet(path)
    queries = query_nodes(vectors, nodes, id_column, finite, wanted)
    rows = nodes.select(F.lit(0).alias("cell"), "node", "vector")
    asked = rows.join(queries.select("node").distinct(), "node", "left_semi")
    found = search_blocks(rows, asked, best + 1, best_products)
    return ranked_answers(found, nodes, queries, best).withColumn("score", F.col("score").cast("bigint"))
