"""Approximate nearest neighbours by a tree of k-means clusters.

The tree is fitted on a bounded sample, then every row is filed in a leaf.  A query
walks the tree best bin first: a priority queue holds the branches seen so far, and
the closest one is opened next, wherever it lies.  How many leaves a query visits is
calibrated on the data itself.  A few queries are answered by brute force over all
rows, and visits are widened until the leaves hold the wanted share of those answers.

The tree has a fixed number of levels, so a query visits a bounded number of leaves however
large the table is.  What grows is the leaves, and with them the comparisons: queries times rows,
less what the tree leaves out.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.vector_blocks import distinct_vectors, matrix, query_nodes, ranked_answers, search_blocks
from tidemark.session import work_dir

BRANCHES, LEVELS, LEAF_ROWS, SAMPLE, TRIALS = 6, 2, 256, 40_000, 200


@dataclass
class Node:
    centres: np.ndarray
    children: list = field(default_factory=list)  # a Node or the number of a leaf


@dataclass
class Tree:
    root: Node | int
    leaves: int

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector: the nearest centre on every level."""
        out = np.zeros(len(vectors), np.int64)
        stack = [(self.root, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if not isinstance(node, Node):
                out[rows] = node
                continue
            nearest = closest(vectors[rows], node.centres)
            stack += [(child, rows[nearest == k]) for k, child in enumerate(node.children) if (nearest == k).any()]
        return out

    def visits(self, query: np.ndarray, leaves: int) -> list[int]:
        """The first ``leaves`` leaves of a best-bin-first walk, by inner product with the centres."""
        queue, found, turn = [(0.0, 0, self.root)], [], 0
        while queue and len(found) < leaves:
            _, _, node = heapq.heappop(queue)
            if not isinstance(node, Node):
                found.append(node)
                continue
            for child, near in zip(node.children, node.centres @ query):
                turn += 1
                heapq.heappush(queue, (-float(near), turn, child))
        return found


def closest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T * 2 - (centres * centres).sum(1)).argmax(1)


def fit_tree(sample: np.ndarray, leaf_rows: float, seed: int = 5) -> Tree:
    """Split by k-means, at most LEVELS times over, until a part holds at most ``leaf_rows`` of the sample."""
    rng, count = np.random.default_rng(seed), 0

    def build(rows: np.ndarray, level: int = 0) -> Node | int:
        nonlocal count
        if level < LEVELS and len(rows) > max(leaf_rows, 1):
            own = sample[rows]
            centres = own[rng.choice(len(rows), min(BRANCHES, len(rows)), replace=False)]
            for _ in range(10):
                nearest = closest(own, centres)
                centres = np.stack([own[nearest == k].mean(0) for k in np.unique(nearest)])
            nearest = closest(own, centres)
            parts = [rows[nearest == k] for k in range(len(centres))]
            if sum(len(p) > 0 for p in parts) > 1:
                filled = [k for k, p in enumerate(parts) if len(p)]
                return Node(centres[filled], [build(parts[k], level + 1) for k in filled])
        count += 1
        return count - 1

    root = build(np.arange(len(sample)))
    return Tree(root, count)


def all_products(asked: np.ndarray, held: np.ndarray, nodes: np.ndarray, best: int) -> tuple[np.ndarray, ...]:
    """Positions and products of each query's ``best`` rows by comparing every pair of a block."""
    products = asked @ held.T
    order = np.stack([np.lexsort((nodes, -p))[:best] for p in products])
    q = np.repeat(np.arange(len(asked)), order.shape[1])
    return q, order.ravel(), products[q, order.ravel()]


def nearest_neighbours(vectors: DataFrame, wanted: Column, best: int = 20, recall: float = 0.95, id_column: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``best`` rows nearest to every wanted row by inner product, as far as the tree finds them.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (double), ties to smaller
    ids; fewer rows only if there are fewer candidates.  ``recall`` is the share of true neighbours that
    the calibration aims at.  Rows without an id, and vectors that are null, all zero or hold
    null or non-finite components, take no part.  Repeated rows count once.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "ann")
    values = F.transform(vector, lambda x: x.cast("double"))
    values = F.when(F.exists(vector, lambda x: x != 0), values)
    distinct_vectors(vectors, id_column, values, best + 1).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    total = nodes.count()
    taken = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, SAMPLE / max(total, 1))))
    sample = matrix(taken.orderBy("node").select("vector").toPandas()["vector"])
    tree = fit_tree(sample, LEAF_ROWS * len(sample) / max(total, 1))

    def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(cell=tree.file(matrix(frame["vector"])))

    nodes.select("node", "vector").mapInPandas(file, "node bigint, vector array<double>, cell bigint").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    queries = query_nodes(vectors, nodes, id_column, values, wanted)
    asked = nodes.select("node", "vector").join(queries.select("node").distinct(), "node", "left_semi")
    leaves = calibrate(tree, rows, asked, best, recall)

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(cell=[tree.visits(q, leaves) for q in matrix(frame["vector"])]).explode("cell").astype({"cell": "int64"})

    visits = asked.mapInPandas(walk, "node bigint, vector array<double>, cell bigint")
    return ranked_answers(search_blocks(rows, visits, best + 1, all_products), nodes, queries, best)


def calibrate(tree: Tree, rows: DataFrame, asked: DataFrame, best: int, recall: float) -> int:
    """Fewest leaves that hold ``recall`` of the true neighbours of TRIALS queries, and enough rows for each."""
    trial = asked.orderBy(F.xxhash64("node")).limit(TRIALS).toPandas()
    if not len(trial):
        return 1
    queries, own = matrix(trial["vector"]), trial["node"].to_numpy()

    def nearest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                q, r, score = all_products(queries, matrix(frame["vector"]), frame["node"].to_numpy(), best + 1)
                yield pd.DataFrame({"query": own[q], "node": frame["node"].to_numpy()[r], "score": score, "cell": frame["cell"].to_numpy()[r]})

    found = rows.mapInPandas(nearest, "query bigint, node bigint, score double, cell bigint").where("node != query")
    ranked = found.groupBy("query").agg(F.slice(F.sort_array(F.collect_list(F.struct("score", (-F.col("node")).alias("n"), "cell")), False), 1, best).alias("top"))
    cells = {r["query"]: [x["cell"] for x in r["top"]] for r in ranked.select("query", "top").collect()}
    turn = [{leaf: k for k, leaf in enumerate(tree.visits(q, tree.leaves))} for q in queries]
    needed = np.sort([turn[i][c] + 1 for i, q in enumerate(own) for c in cells.get(q, [])])
    sizes = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}
    smallest = np.cumsum(sorted(sizes.get(k, 0) for k in range(tree.leaves)))
    filled = int(np.searchsorted(smallest, best + 1)) + 1  # so many leaves hold enough rows, whichever they are
    by_recall = int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) if len(needed) else 1
    return min(tree.leaves, max(by_recall, filled))
