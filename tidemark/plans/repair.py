"""Mend a stored history: take in files that landed late, and rejoin cards that changed their id.

Of late files, only their snapshots are decoded again, and only partitions whose rows
differ are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.stamps import landed_late
from tidemark.operators.catalogue import snapshot_members
from tidemark.operators.reissues import reissued_cards, rejoin_histories
from tidemark.operators.snapshot import price_snapshot
from tidemark.plans.history_store import clear_partitions, read_history, write_partitions
from tidemark.schemas import SNAPSHOT_ROW
from tidemark.session import work_dir


def partition_digests(rows: DataFrame) -> DataFrame:
    """Per snapshot, its number of rows and a digest of them that doesn't depend on their order."""
    names = [c for c in rows.columns if c != "snapshot_id"]
    nulls = [F.col(c).isNull() for c in names]  # hashes skip nulls, so their places are hashed too
    sums = [F.sum(F.xxhash64(F.lit(k), *names, *nulls).cast("decimal(38,0)")) for k in (1, 2)]
    return rows.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("rows"), F.array(*sums).alias("digest"))


def repair_late_snapshots(spark: SparkSession, objects: DataFrame, landed: DataFrame, history: str) -> DataFrame:
    """Take late files into ``history``; one row per landed snapshot says what that changed.

    Columns: ``snapshot_id``, ``late_files``, ``rows_before``, ``rows_after`` and ``changed``.  A
    snapshot that a late file makes corrupt loses its rows.  After a crash, or with nothing new,
    a further run only rewrites what still differs.
    """
    root = work_dir(spark, "repair")
    late = landed_late(F.col("landed_at"), F.col("snapshot_id"))
    files = landed.groupBy("snapshot_id").agg(F.count_if(late).alias("late_files"))
    ids = [r["snapshot_id"] for r in files.where("late_files > 0").collect()]  # one for each run at most
    write_partitions(price_snapshot(objects, landed.where(F.col("snapshot_id").isin(ids))), f"{root}/rows")
    fresh, stored = read_history(spark, f"{root}/rows"), read_history(spark, history)

    counts = stored.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("rows_before"))
    old = partition_digests(stored.where(F.col("snapshot_id").isin(ids))).select("snapshot_id", F.col("digest").alias("old"))
    new = partition_digests(fresh).select("snapshot_id", "rows", F.col("digest").alias("new"))
    before = F.coalesce("rows_before", F.lit(0))
    after = F.when(F.col("late_files") > 0, F.coalesce("rows", F.lit(0))).otherwise(before)
    report = files.join(counts, "snapshot_id", "left").join(old, "snapshot_id", "left").join(new, "snapshot_id", "left")
    report.select("snapshot_id", "late_files", before.alias("rows_before"), after.alias("rows_after"),
                  ((F.col("late_files") > 0) & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed")
                  ).write.parquet(f"{root}/report")
    report = spark.read.parquet(f"{root}/report")

    changed = {r["snapshot_id"]: r["rows_after"] for r in report.where("changed").collect()}
    write_partitions(fresh.where(F.col("snapshot_id").isin([s for s, n in changed.items() if n])), history)
    clear_partitions(spark, history, [s for s, n in changed.items() if not n], SNAPSHOT_ROW)
    return report


def rejoin_reissued_cards(spark: SparkSession, objects: DataFrame, landed: DataFrame, history: str) -> DataFrame:
    """Write the price history with every card under its newest id; return the old and new ids."""
    links = work_dir(spark, "reissued-cards")
    reissued_cards(snapshot_members(objects, landed, extra_fields=True)).write.parquet(links)
    found = spark.read.parquet(links)
    write_partitions(rejoin_histories(price_snapshot(objects, landed), found), history)
    return found
