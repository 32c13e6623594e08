"""Cards that came back under a new id, found by what the catalogue says about them.

An id that starts after another one ended continues it if both carry the same name, set,
collector number and language at that point.  Ends and starts are first counted per card
description and snapshot, so a description shared by very many ids still gives only one
row for each snapshot, and ids are never compared in pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DESCRIPTION = ("name", "set", "collector_number", "lang")


def reissued_cards(members: DataFrame) -> DataFrame:
    """One row per old id and the id that continues it, with the new id's first snapshot.

    ``members`` has one row per snapshot and id.  Names are compared in lower case; a null
    in the description matches nothing.  Linked are ids that are each other's nearest in
    time; where two are equally near, neither is linked.
    """
    described = F.struct(F.lower("name").alias("name"), *DESCRIPTION[1:])
    life = members.groupBy("id").agg(
        F.min(F.struct("snapshot_id", described.alias("card"))).alias("start"),
        F.max(F.struct("snapshot_id", described.alias("card"))).alias("end"))
    turns = life.select("id", F.inline(F.array(
        F.struct(F.lit(True).alias("starts"), "start.snapshot_id", "start.card.*"),
        F.struct(F.lit(False).alias("starts"), "end.snapshot_id", "end.card.*"))))
    known = turns.dropna(subset=list(DESCRIPTION))
    starts, ends = F.col("starts"), ~F.col("starts")
    moments = known.groupBy(*DESCRIPTION, "snapshot_id").agg(
        F.count_if(starts).alias("n_started"), F.min(F.when(starts, F.col("id"))).alias("started"),
        F.count_if(ends).alias("n_ended"), F.min(F.when(ends, F.col("id"))).alias("ended"))
    earlier = Window.partitionBy(*DESCRIPTION).orderBy("snapshot_id").rowsBetween(Window.unboundedPreceding, -1)

    def last(condition, value):
        return F.last(F.when(condition, value), ignorenulls=True).over(earlier)

    ended, started = F.col("n_ended") > 0, F.col("n_started") > 0
    nearest = moments.select(
        "snapshot_id", "n_started", "started",
        last(ended, F.struct("snapshot_id", "n_ended", "ended")).alias("before"),
        last(started, F.col("snapshot_id")).alias("previous_start"))
    # a start between the old id's end and this one would be nearer to the old id
    unrivalled = F.col("previous_start").isNull() | (F.col("previous_start") <= F.col("before.snapshot_id"))
    return nearest.where((F.col("n_started") == 1) & (F.col("before.n_ended") == 1) & unrivalled).select(
        F.col("before.ended").alias("old_id"), F.col("started").alias("new_id"), "snapshot_id")


def newest_ids(links: DataFrame) -> DataFrame:
    """The last id of the chain that each old id begins (``old_id``, ``newest_id``).

    Every round doubles the steps taken, and is checkpointed.
    """
    reached = links.select("old_id", F.col("new_id").alias("newest_id")).checkpoint()
    while True:
        onward = reached.select(F.col("old_id").alias("newest_id"), F.col("newest_id").alias("_further"))
        joined = reached.join(onward, "newest_id", "left").checkpoint()
        if joined.where(F.col("_further").isNotNull()).isEmpty():
            return reached
        reached = joined.select("old_id", F.coalesce("_further", "newest_id").alias("newest_id"))


def rejoin_histories(rows: DataFrame, links: DataFrame) -> DataFrame:
    """The price rows with each old id replaced by the newest id of its card."""
    renamed = rows.join(newest_ids(links).withColumnRenamed("old_id", "id"), "id", "left")
    return renamed.withColumn("id", F.coalesce("newest_id", "id")).select(*rows.columns)
