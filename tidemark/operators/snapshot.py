"""From landed files to stamped USD observations.

The plan of ``price_snapshot`` is:

    card_objects ⋈ counted landed_files  (file metadata, one row per file)
      → decode + classify               (one map-only stage, no shuffle)
      ⋉ good snapshots                  (one row per snapshot: broadcast)
      → stamp + project

The only aggregation is the per-snapshot corruption flag, whose result has
one row per snapshot, so it is broadcast back rather than joined by shuffle;
a snapshot can hold a third of all rows and must never become one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.stamps import landed_late, log_text, snapshot_time
from tidemark.operators.cards import decode_cards, reject_reason
from tidemark.schemas import CARD_FIELDS
from tidemark.functions.json_members import body_is_object
from tidemark.sources.landings import counted_files, dedupe_landings

OBSERVATION_COLUMNS = ("timestamp", "name", "id", "collector_number", "set", "rarity", "usd")


def counted_objects(objects: DataFrame, landed: DataFrame) -> DataFrame:
    """Card objects of counted files, each with its snapshot_id.

    Files are few beside their cards, so they are sent to the cards, which are not shuffled.
    """
    files = counted_files(landed).select("file_id", "snapshot_id")
    return objects.join(F.broadcast(files), "file_id")


def snapshot_health(counted: DataFrame) -> DataFrame:
    """One row per snapshot with objects: ``corrupt`` when some body is not one JSON object.

    Uses a parse that builds no values, and combines map-side: the shuffle
    carries one partial row per snapshot and task.
    """
    return (counted.select("snapshot_id", body_is_object(F.col("body")).alias("_ok"))
            .groupBy("snapshot_id").agg(F.max((~F.col("_ok")).cast("int")).cast("boolean").alias("corrupt")))


def good_snapshot_objects(counted: DataFrame) -> DataFrame:
    """Objects of snapshots in which every body is one JSON object (a small list, broadcast)."""
    good = snapshot_health(counted).where(~F.col("corrupt")).select("snapshot_id")
    return counted.join(F.broadcast(good), "snapshot_id", "left_semi")


def classify(counted: DataFrame, extra_fields: bool = False) -> DataFrame:
    """Counted objects decoded, with a ``reason`` (null when accepted); no corruption check."""
    df = decode_cards(counted, extra_fields=extra_fields)
    return df.withColumn("reason", reject_reason(df))


def classified_objects(objects: DataFrame, landed: DataFrame, extra_fields: bool = False) -> DataFrame:
    """Objects of non-corrupt snapshots, decoded, with a ``reason`` (null when accepted)."""
    return classify(good_snapshot_objects(counted_objects(objects, landed)), extra_fields=extra_fields)


def observations(classified: DataFrame) -> DataFrame:
    """The stamped observation rows of classified objects that are priced and valid."""
    ok = classified.where(F.col("priced") & F.col("reason").isNull())
    return stamp(ok).select("snapshot_id", *OBSERVATION_COLUMNS)


def rejects(classified: DataFrame) -> DataFrame:
    """Classified objects that fail validation, with the first reason."""
    return (classified.where(F.col("reason").isNotNull())
            .select("snapshot_id", "file_id", "pos", "reason", "body"))


def stamp(df: DataFrame) -> DataFrame:
    """Add ``observed_at`` and its day-first text ``timestamp`` from snapshot_id."""
    return (df.withColumn("observed_at", snapshot_time(F.col("snapshot_id")))
              .withColumn("timestamp", log_text(F.col("observed_at"))))


def accepted_objects(objects: DataFrame, landed: DataFrame) -> DataFrame:
    """Priced, valid objects of non-corrupt snapshots, with file_id and pos."""
    df = classified_objects(objects, landed)
    return df.where(F.col("priced") & F.col("reason").isNull())


def price_snapshot(objects: DataFrame, landed: DataFrame) -> DataFrame:
    """Flat USD observations of every landed snapshot, stamped with its run time."""
    return observations(classified_objects(objects, landed))


def quarantine_rejects(objects: DataFrame, landed: DataFrame) -> DataFrame:
    """Objects of non-corrupt snapshots that fail validation, with the first reason."""
    return rejects(classified_objects(objects, landed))


def project_observation(objects: DataFrame, landed: DataFrame) -> DataFrame:
    """Accepted objects flattened to the observation fields, keyed by file_id and pos."""
    return accepted_objects(objects, landed).select("file_id", "pos", *CARD_FIELDS, "usd")


def reject_summary(objects: DataFrame, landed: DataFrame) -> DataFrame:
    return (quarantine_rejects(objects, landed)
            .groupBy("snapshot_id", "reason").agg(F.count(F.lit(1)).alias("rejects")))


def count_appended(snapshot_rows: DataFrame) -> DataFrame:
    """Rows each snapshot adds to the history; snapshots with none do not appear."""
    return snapshot_rows.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("rows"))


def skip_empty_batch(snapshot_rows: DataFrame, landed: DataFrame) -> DataFrame:
    """Per landed snapshot: accepted rows and whether anything is written."""
    counts = count_appended(snapshot_rows)
    snaps = landed.select("snapshot_id").distinct()
    return (snaps.join(counts, "snapshot_id", "left")
            .select("snapshot_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("accepted"))
            .withColumn("written", F.col("accepted") > 0))


def stamp_batch(landed: DataFrame) -> DataFrame:
    """The one observation time of each landed snapshot and its log text."""
    return stamp(landed.select("snapshot_id").distinct()).select("snapshot_id", "observed_at", "timestamp")


def member_objects(objects: DataFrame, landed: DataFrame, include_corrupt: bool,
                   extra_fields: bool = False) -> DataFrame:
    """Decoded objects of counted files that are JSON objects with a string id."""
    counted = counted_objects(objects, landed)
    if not include_corrupt:
        counted = good_snapshot_objects(counted)
    decoded = decode_cards(counted, extra_fields=extra_fields)
    return decoded.where(F.col("is_object") & F.col("id").isNotNull())


def duplicate_cards_in_snapshot(objects: DataFrame, landed: DataFrame) -> DataFrame:
    """Card ids found in two or more objects of one snapshot, and whether the copies are identical."""
    members = member_objects(objects, landed, include_corrupt=True)
    # a digest stands in for the text, so the shuffle carries a few bytes per object instead of whole bodies
    digest = F.sha2("body", 256)
    agg = members.groupBy("snapshot_id", "id").agg(
        F.count(F.lit(1)).alias("copies"),
        (F.min(digest) == F.max(digest)).alias("identical"))
    return agg.where(F.col("copies") >= 2)


def approx_distinct_cards(objects: DataFrame, landed: DataFrame, precision: int = 16) -> DataFrame:
    """Estimated distinct card ids per snapshot (HyperLogLog sketches of 2**precision buckets)."""
    members = member_objects(objects, landed, include_corrupt=True)
    return members.groupBy("snapshot_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", precision)).cast("double").alias("distinct_ids"))


def check_snapshot_files(objects: DataFrame, landed: DataFrame) -> DataFrame:
    """Per landed snapshot: shards, repeated, empty, late and corrupt files, and objects."""
    all_files = dedupe_landings(landed)
    per_snap = all_files.groupBy("snapshot_id").agg(
        F.count_distinct("shard").alias("files"),
        F.sum(F.when(~F.col("kept"), 1).otherwise(0)).cast("bigint").alias("repeated_files"))
    counted = all_files.where("kept").select("file_id", "snapshot_id", "landed_at")
    per_file = (objects.join(counted.select("file_id"), "file_id")
                .select("file_id", (~body_is_object(F.col("body"))).cast("int").alias("bad"))
                .groupBy("file_id").agg(F.count(F.lit(1)).alias("objects"), F.max("bad").alias("bad")))
    late = landed_late(F.col("landed_at"), F.col("snapshot_id"))
    files = counted.join(per_file, "file_id", "left")
    per_counted = files.groupBy("snapshot_id").agg(
        F.sum(F.when(F.col("objects").isNull(), 1).otherwise(0)).cast("bigint").alias("empty_files"),
        F.sum(F.coalesce("bad", F.lit(0))).cast("bigint").alias("corrupt_files"),
        F.sum(F.coalesce("objects", F.lit(0))).cast("bigint").alias("objects"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_files"))
    return (per_snap.join(per_counted, "snapshot_id")
            .select("snapshot_id", "files", "repeated_files", "empty_files", "corrupt_files", "objects",
                    "late_files", (F.col("corrupt_files") > 0).alias("corrupt")))
