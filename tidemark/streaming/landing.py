"""The landing folder read as a stream.

Each landed bulk file arrives as a Parquet file of *landed records*: the
file's metadata (a row of ``landed_files``) joined with each of its card
objects, or with null pos and body when the file holds no objects.  New
files are picked up by a file stream, and the checkpoint records which files
were consumed.  ``tidemark.streaming.arrivals`` decodes the records once and
keeps them by snapshot and micro-batch, so a micro-batch repeated after a
restart writes the same partitions again.

The landing folder is partitioned by snapshot_id (``snapshot_id=<id>/``, as
``append_landing`` writes it), so single snapshots can be read from it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDED_RECORD = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("download_uri", T.StringType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("layout", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("byte_size", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

ROW_GROUP_BYTES = 4 * 1024 * 1024  # of a landed file

FILE_COLUMNS = ("file_id", "snapshot_id", "download_uri", "shard", "layout", "landed_at", "byte_size")


def landed_records(objects: DataFrame, landed: DataFrame, *more: str) -> DataFrame:
    """Landed records of the given files: metadata with each object, or one row with null body.

    ``more`` names further columns of ``landed`` to keep.  Files are few beside their
    cards, so they are sent to the cards, which are not shuffled.
    """
    names = [*LANDED_RECORD.names, *more]
    filled = objects.select("file_id", "pos", "body").join(F.broadcast(landed), "file_id")
    empty = landed.join(F.broadcast(objects.select("file_id").distinct()), "file_id", "left_anti").select(
        "*", F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("body"))
    return filled.select(*names).unionByName(empty.select(*names))


def append_landing(records: DataFrame, landing: str, *above: str) -> None:
    """Land records in the landing folder, one sub-folder per snapshot_id, below those of the columns ``above``.

    Row groups are small, since a row group is read by one task: the cards of a large
    file are then decoded by many.  Bodies are long texts, for which no dictionary is tried.
    """
    (records.write.mode("append").option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.enable.dictionary#body", "false")
     .partitionBy(*above, "snapshot_id").parquet(landing))


def split_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(card_objects, landed_files) frames from landed records."""
    files = records.select(*FILE_COLUMNS).dropDuplicates(["file_id"])
    objects = records.where(F.col("body").isNotNull()).select("file_id", "pos", "body")
    return objects, files


# snapshot ids made only of these characters name their folder unescaped
_PLAIN_ID = re.compile(r"[A-Za-z0-9_.\-]+")


def read_folders(spark: SparkSession, path: str, schema: T.StructType | str, snapshot_ids: list[str] | None = None) -> DataFrame:
    """A table partitioned by snapshot_id, read from the folders of ``snapshot_ids`` only when given.

    Naming the folders spares listing every snapshot folder of the table,
    which grows with each day landed.
    """
    reader = spark.read.schema(schema)
    if snapshot_ids is None:
        return reader.parquet(path)
    if snapshot_ids and all(_PLAIN_ID.fullmatch(s) for s in snapshot_ids):
        df = reader.option("basePath", path).parquet(
            *[f"{path.rstrip('/')}/snapshot_id={s}" for s in snapshot_ids])
    else:
        df = reader.parquet(path)
    return df.where(F.col("snapshot_id").isin(snapshot_ids))


def read_landing(spark: SparkSession, landing: str, snapshot_ids: list[str] | None = None) -> DataFrame:
    """Landed records, of ``snapshot_ids`` only when given."""
    return read_folders(spark, landing, LANDED_RECORD, snapshot_ids)


def read_landing_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The stream of landed records, in micro-batches of up to ``files_per_batch`` files when given."""
    reader = spark.readStream.schema(LANDED_RECORD)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)
