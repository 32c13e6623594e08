"""Reports over observations: per set, per name, per rarity, per day.

Groups such as a popular set, the most common name or a whole day hold a
large share of rows.  Every aggregate here is algebraic or has a mergeable
partial form (sums, min/max by struct, quantile sketches), so Spark combines
map-side and ships one partial row per group and task.  Distinct counts are
planned by Spark as a first aggregation keyed by (group, id), which spreads
the hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def set_price_summary(rows: DataFrame) -> DataFrame:
    return rows.groupBy("snapshot_id", "set").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("cards"),
        F.sum("usd").alias("total_usd"), F.min("usd").alias("min_usd"),
        F.max("usd").alias("max_usd"), F.avg("usd").alias("avg_usd"))


def latest_rows(rows: DataFrame) -> DataFrame:
    """Rows of the largest snapshot_id present (a one-row aggregate, broadcast back)."""
    latest = rows.agg(F.max("snapshot_id").alias("snapshot_id"))
    return rows.join(F.broadcast(latest), "snapshot_id", "left_semi")


def name_price_stats(rows: DataFrame) -> DataFrame:
    """Spread of prices across the printings of each name in the latest snapshot."""
    return latest_rows(rows).groupBy("name").agg(
        F.count_distinct("id").alias("printings"), F.min("usd").alias("min_usd"),
        F.max("usd").alias("max_usd"), F.avg("usd").alias("avg_usd"))


def cheapest_printing(rows: DataFrame) -> DataFrame:
    """Per snapshot and name: the cheapest printing (ties to the smallest id) and the printings count."""
    named = rows.where(F.col("name").isNotNull() & F.col("id").isNotNull())
    return (named.groupBy("snapshot_id", "name").agg(
        F.min(F.struct("usd", "id")).alias("_c"), F.count_distinct("id").alias("printings"))
        .select("snapshot_id", "name", F.col("_c.id").alias("id"), F.col("_c.usd").alias("usd"),
                "printings"))


def rarity_price_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of usd per snapshot and rarity (rank error about rows/accuracy)."""
    q = F.percentile_approx("usd", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("snapshot_id", "rarity").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("snapshot_id", "rarity", "rows", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def top_names_by_rows(rows: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent names over all observations (counts combine map-side; top-k per task, then merged)."""
    counts = (rows.where(F.col("name").isNotNull()).groupBy("name")
              .agg(F.count(F.lit(1)).cast("double").alias("est_rows")))
    return counts.orderBy(F.col("est_rows").desc(), F.col("name")).limit(k)


def set_value_index(closes: DataFrame, latest: DataFrame) -> DataFrame:
    """Daily value of each set (sum of its cards' closes), indexed to 100 on the set's first day."""
    sets = latest.where(F.col("set").isNotNull()).select("id", "set")
    daily = (closes.join(sets, "id").groupBy("set", "date")
             .agg(F.sum("usd").alias("value"), F.count(F.lit(1)).alias("cards")))
    first = F.first("value").over(Window.partitionBy("set").orderBy("date"))
    return daily.select("set", "date", "value", "cards",
                        F.when(first != 0, 100 * F.col("value") / first).alias("index"))
