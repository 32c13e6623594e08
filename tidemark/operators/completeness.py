"""Comparing the shards that landed for each run with those its manifest announced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_completeness(announced: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per run that was announced or landed; repeated announcements and landings count once.

    A run is complete when at least one shard is announced and every announced one has
    landed.  A shard that nobody announced never makes up for a missing one.
    """
    wanted = announced.select("snapshot_id", "shard", F.lit(True).alias("wanted"), F.lit(None).cast("timestamp").alias("at"))
    arrived = landed.select("snapshot_id", "shard", F.lit(False), "landed_at")
    shards = wanted.union(arrived).groupBy("snapshot_id", "shard").agg(
        F.max("wanted").alias("wanted"), F.min("at").alias("first_landed"))
    is_missing = F.col("wanted") & F.col("first_landed").isNull()
    runs = shards.groupBy("snapshot_id").agg(
        F.count_if("wanted").alias("announced"), F.count("first_landed").alias("landed"),
        F.count_if(is_missing).alias("missing"),
        F.array_sort(F.collect_list(F.when(is_missing, F.col("shard")))).alias("missing_shards"),
        F.count_if(~F.col("wanted")).alias("unexpected"),
        F.max(F.when(F.col("wanted"), F.col("first_landed"))).alias("last"))
    complete = (F.col("announced") > 0) & (F.col("missing") == 0)
    return (runs.withColumn("complete", complete)
            .withColumn("completed_at", F.when(F.col("complete"), F.col("last"))).drop("last"))


def runs_to_hold_back(report: DataFrame) -> DataFrame:
    """Runs that ingestion should not take yet, because shards are missing or nothing was announced."""
    return report.where(~F.col("complete")).select("snapshot_id")
