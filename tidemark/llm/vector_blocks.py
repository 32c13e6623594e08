"""Shared steps of the vector searches: valid distinct vectors, and search in bounded blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROWS, QUERIES = 2048, 2048  # of one block


def distinct_vectors(vectors: DataFrame, id_column: str, values: Column, copies: int) -> DataFrame:
    """Every distinct vector once: ``node`` (smallest id), ``ids`` (its ``copies`` smallest ids) and ``vector``.

    Equal vectors score alike and ties go to smaller ids, so no answer needs further copies.
    Vectors that are null, or hold a null or a non-finite component, are left out, and so are
    those of another length than most.  Each task passes on only the smallest ids of a vector.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.select(F.col(id_column).cast("bigint").alias("id"), values.alias("vector"))
              .where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(finite))
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    usable = usable.where(F.size("vector") == (lengths["length"] if lengths else 0))
    order = Window.partitionBy("vector").orderBy("id")
    return (usable.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= copies)
            .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
            .select(F.col("ids")[0].alias("node"), "ids", "vector"))


def matrix(column: pd.Series) -> np.ndarray:
    """A matrix from a column of arrays."""
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 0))


def search_blocks(rows: DataFrame, queries: DataFrame, best: int,
                  score: Callable[[np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]
                  ) -> DataFrame:
    """The ``best`` rows for each query within each cell: ``query``, ``node`` and ``score``.

    ``rows`` and ``queries`` have the columns ``cell``, ``node`` and ``vector``; a query may be
    in several cells.  Each cell is cut into blocks of about ROWS rows and QUERIES queries, so
    a large cell is spread over many tasks and no task holds more than one block.
    ``score(query vectors, row vectors, row nodes, best)`` returns the positions of the queries
    and of the rows, and the scores.
    """
    sizes = (rows.groupBy("cell").count().withColumnRenamed("count", "rows")
             .join(queries.groupBy("cell").count().withColumnRenamed("count", "queries"), "cell"))
    parts = sizes.select("cell", F.ceil(F.col("rows") / ROWS).alias("row_parts"),
                         F.ceil(F.col("queries") / QUERIES).alias("query_parts"))
    of = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    row_blocks = rows.join(parts, "cell").select("cell", "node", "vector", of("row_parts").alias("r"),
                                                   every("query_parts").alias("q"))
    query_blocks = queries.join(parts, "cell").select(
        F.col("cell").alias("in_cell"), F.col("node").alias("asked"), F.col("vector").alias("target"),
        every("row_parts").alias("in_r"), of("query_parts").alias("in_q"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query": [], "node": [], "score": []})
        nodes = held["node"].to_numpy()
        q, r, found = score(matrix(asked["target"]), matrix(held["vector"]), nodes, best)
        return pd.DataFrame({"query": asked["asked"].to_numpy()[q], "node": nodes[r], "score": found})

    found = query_blocks.groupBy("in_cell", "in_r", "in_q").cogroup(row_blocks.groupBy("cell", "r", "q")).applyInPandas(
        search, "query bigint, node bigint, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= best).drop("place")


def ranked_answers(found: DataFrame, nodes: DataFrame, queries: DataFrame, best: int) -> DataFrame:
    """From distinct vectors back to ids: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has ``query_id`` and the ``node`` of its vector.  A query's own row is left out.
    """
    listed = found.join(nodes.select("node", "ids"), "node").select(
        "query", "score", F.explode("ids").alias("vec_id"))
    per_node = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    listed = listed.withColumn("place", F.row_number().over(per_node)).where(F.col("place") <= best + 1)
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (queries.join(listed.drop("place"), F.col("node") == F.col("query")).where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= best)
            .select("query_id", "rank", "vec_id", "score"))


def query_nodes(vectors: DataFrame, nodes: DataFrame, id_column: str, values: Column, wanted: Column) -> DataFrame:
    """``query_id`` and ``node`` of every wanted row that has a valid vector."""
    asked = vectors.where(wanted).select(F.col(id_column).cast("bigint").alias("query_id"), values.alias("vector"))
    return asked.distinct().join(nodes.select("node", "vector"), "vector").select("query_id", "node")
