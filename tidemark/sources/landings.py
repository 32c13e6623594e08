"""Which landed files count.

A snapshot is split over shard files.  A shard can land more than once (a
later copy with the same content); only the earliest landing of each
(snapshot_id, shard) counts, ties going to the smallest file_id.

``landed_files`` has one row per file, not per card, so ranking its rows
with a window touches only file metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedupe_landings(landed: DataFrame) -> DataFrame:
    """Every landing with ``kept`` (the counted one of its shard) and ``copies``."""
    shard = Window.partitionBy("snapshot_id", "shard")
    ranked = shard.orderBy(F.col("landed_at").asc(), F.col("file_id").asc())
    return (landed
            .withColumn("kept", F.row_number().over(ranked) == 1)
            .withColumn("copies", F.count(F.lit(1)).over(shard)))


def counted_files(landed: DataFrame) -> DataFrame:
    """The landed files that count, one per (snapshot_id, shard)."""
    return dedupe_landings(landed).where("kept").drop("kept", "copies")


def landed_by(landed: DataFrame, cutoff) -> DataFrame:
    """The landings known at a moment: files with ``landed_at <= cutoff``."""
    return landed.where(F.col("landed_at") <= F.lit(cutoff).cast("timestamp"))
