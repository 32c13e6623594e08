"""Cards of a landing stream, decoded once as they arrive.

Each micro-batch only writes its decoded cards, to ``snapshot_id=<id>/batch=<n>/`` in a folder of the stream's
checkpoint, so that both are kept or lost together.  A batch repeated after a failure replaces its own part.  When all that
had landed is taken in, the job's results are settled once for the snapshots that were touched.  Which files
count, and whether a snapshot is corrupt, is decided from all that has arrived of them.

A mark in the checkpoint tells up to which batch results are settled.  A job that ended in between is thus made good
by the next one, even if nothing landed since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.snapshot import OBSERVATION_COLUMNS, classify, stamp
from tidemark.sources.landings import dedupe_landings
from tidemark.streaming.landing import read_folders, read_landing_stream

CARD = ("file_id bigint, shard int, landed_at timestamp, pos int, broken boolean, accepted boolean, reason string, body string, "
        "`timestamp` string, name string, id string, collector_number string, `set` string, rarity string, usd double, "
        "snapshot_id string, batch string")


def batch_name(epoch: int) -> str:
    """Names sort like numbers.  As Spark compiles numbers into its code but not texts, all batches share compiled code."""
    return f"b{epoch:012d}"


def decoded(records: DataFrame) -> DataFrame:
    """Landed records as cards, in the columns that are kept of them."""
    cards = stamp(classify(records.select("snapshot_id", "file_id", "shard", "landed_at", "pos", "body")))
    return cards.select(
        "file_id", "shard", "landed_at", "pos", (F.col("body").isNotNull() & ~F.col("is_object")).alias("broken"),
        (F.col("priced") & F.col("reason").isNull()).alias("accepted"), "reason",
        F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"), *OBSERVATION_COLUMNS, "snapshot_id")


def last_number(spark: SparkSession, path: str) -> int:
    """The largest number that names a file in the folder ``path``; -1 if there is none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return max((int(name) for name in names if name.isdecimal()), default=-1)


def take_in(spark: SparkSession, landing: str, checkpoint: str, settle: Callable[[list[Row], int, int], None],
            files_per_batch: int | None = None) -> None:
    """Decode and keep the cards of all newly landed files, then settle the results of the snapshots they touch.

    ``settle`` gets the ``standing`` of each such snapshot, and the first and last batch that are new to it.  It is
    called again with the same batches, and maybe later ones, if it did not come to its end.
    """
    settled = last_number(spark, f"{checkpoint}/settled")
    touched: set[str] = set()
    if settled < last_number(spark, f"{checkpoint}/commits"):
        unsettled = arrived(spark, checkpoint).where(F.col("batch") > batch_name(settled))
        touched.update(r[0] for r in unsettled.select("snapshot_id").distinct().collect())

    def keep(batch: DataFrame, epoch: int) -> None:
        seen = Observation()
        (batch.observe(seen, F.collect_set("snapshot_id").alias("ids")).withColumn("batch", F.lit(batch_name(epoch)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_id", "batch")
         .parquet(f"{checkpoint}/cards"))
        touched.update(seen.get["ids"])

    (decoded(read_landing_stream(spark, landing, files_per_batch)).writeStream.foreachBatch(keep)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    last = last_number(spark, f"{checkpoint}/commits")
    if touched:
        settle(standing(arrived(spark, checkpoint, sorted(touched)), settled + 1), settled + 1, last)
    if last > settled:
        mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/settled/{last}")
        mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark, True).close()


def arrived(spark: SparkSession, checkpoint: str, snapshot_ids: list[str] | None = None) -> DataFrame:
    """All cards taken in so far, of ``snapshot_ids`` only when given; a file without cards has one row without body."""
    return read_folders(spark, f"{checkpoint}/cards", CARD, snapshot_ids)


def standing(cards: DataFrame, epoch: int) -> list[Row]:
    """One row per snapshot.

    ``files`` and ``rows`` count its counted files and their accepted cards, ``corrupt`` tells if one of their bodies is
    not a JSON object, ``repeats`` lists files that don't count, and ``undone`` tells if cards that
    counted before batch ``epoch`` may no longer do so.
    """
    files = cards.groupBy("snapshot_id", "file_id").agg(
        F.min("shard").alias("shard"), F.min("landed_at").alias("landed_at"), F.max("broken").alias("broken"),
        F.count_if("accepted").alias("accepted"), (F.min("batch") < batch_name(epoch)).alias("earlier"))
    kept = F.col("kept")
    # one small row for each file, so all snapshots are settled in one task
    return (dedupe_landings(files.coalesce(1)).groupBy("snapshot_id").agg(
        F.count_if(kept).alias("files"), F.sum(F.when(kept, F.col("accepted")).otherwise(0)).alias("rows"),
        F.max(kept & F.col("broken")).alias("corrupt"), F.collect_list(F.when(~kept, F.col("file_id"))).alias("repeats"),
        F.max("earlier").alias("earlier"), F.max(~kept & F.col("earlier")).alias("replaced"))
        .select("snapshot_id", "files", F.when(F.col("corrupt"), 0).otherwise(F.col("rows")).alias("rows"), "corrupt", "repeats",
                (F.col("replaced") | (F.col("corrupt") & F.col("earlier"))).alias("undone"))
        .collect())


def counted(standings: list[Row]) -> Column:
    """Whether a card belongs to a counted file of a snapshot that isn't corrupt."""
    corrupt = [s["snapshot_id"] for s in standings if s["corrupt"]]
    repeats = [f for s in standings for f in s["repeats"]]
    return ~F.col("snapshot_id").isin(corrupt) & ~F.col("file_id").isin(repeats)
