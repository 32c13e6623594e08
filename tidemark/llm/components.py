"""Connected components of an edge table, by repeated star contractions on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_dir


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node that has an edge: columns ``node`` and ``component``.

    ``edges`` has the columns ``a`` and ``b``.  Each round hangs larger neighbours below the
    smallest one (large star), then does the same for each node's smaller neighbours (small
    star), until nothing changes; the number of rounds grows with the logarithm of the
    number of nodes.  Each round is written to the shared checkpoint folder, so a lost
    executor costs one round at most.  Minima are combined before the shuffle and the
    joins are left to skew handling, so a node may have any number of neighbours.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "components")

    def stored(found: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        found.write.parquet(f"{folder}/{name}")
        table = spark.read.parquet(f"{folder}/{name}")
        return table, tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def star(links: DataFrame, both_ways: bool) -> DataFrame:
        """Links from ``a`` down to ``b``: the neighbours of each node are linked to the smallest of them."""
        views = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        if both_ways:
            views = views.union(links.select("b", "a"))
        least = views.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        moved = views.where("other > node" if both_ways else "other < node").join(least, "node")
        kept = moved.select(F.col("other").alias("a"), F.col("low").alias("b"))
        return kept if both_ways else kept.union(least.select("node", "low"))

    ordered = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, state = stored(ordered, "start")
    turn = 0
    while state[0]:
        large = star(links, True).where("a != b").distinct()
        small = star(large, False).where("a != b").distinct()
        links, now = stored(small, f"round-{turn}")
        if now == state:
            break
        state, turn = now, turn + 1
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
