"""The partitioned price history: one Parquet partition per snapshot_id.

Writes use dynamic partition overwrite, so a job replaces exactly the
partitions of the snapshots it carries and leaves every other partition as
it was.  Running a job again therefore gives the same history, never a
doubled one, and a snapshot with no rows writes no partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import SNAPSHOT_ROW


def write_partitions(rows: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the partitions of the snapshots in ``rows``; other partitions stay.

    No shuffle is added: each task writes its own rows, so a large snapshot
    is written by many tasks; ``compact_history`` merges small files later.
    """
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_id").format(fmt).save(path))


def clear_partitions(spark: SparkSession, path: str, snapshot_ids: list[str], schema: T.StructType) -> None:
    """Leave no rows in the partitions of these snapshots; those that don't exist stay absent."""
    empty = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != "snapshot_id"]))
    for snapshot_id in snapshot_ids:
        partition = f"{path}/snapshot_id={snapshot_id}"
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(partition)
        if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            empty.write.mode("overwrite").parquet(partition)


def append_partitions(rows: DataFrame, path: str, fmt: str = "parquet") -> None:
    rows.write.mode("append").partitionBy("snapshot_id").format(fmt).save(path)


def _with_partition_last(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != "snapshot_id"]
                        + [T.StructField("snapshot_id", T.StringType())])


def _partition_value(folder: str) -> str | None:
    """The snapshot_id a ``snapshot_id=<value>`` folder holds (folder names escape with %XX)."""
    from urllib.parse import unquote
    value = folder.split("=", 1)[1]
    return None if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value)


def partition_ids(spark: SparkSession, path: str) -> list[str]:
    """The snapshots that have a partition in the table at ``path``; none if it doesn't exist yet."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()] if fs.exists(root) else []
    return sorted(_partition_value(name) for name in names if name.startswith("snapshot_id="))


def read_history(spark: SparkSession, path: str, schema: T.StructType = SNAPSHOT_ROW) -> DataFrame:
    """Read a partitioned history; snapshot_id comes from the folder names, as text."""
    df = spark.read.schema(_with_partition_last(schema)).format("parquet").load(path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def replay_snapshot(rows: DataFrame, snapshot_id: str, path: str) -> int:
    """Rewrite the partition of one snapshot with its rows, exactly once.

    ``rows`` are the snapshot's observations (already filtered).  If there
    are none (a corrupt or empty snapshot), nothing is written and an
    existing partition stays as it was.  Returns the rows written.
    """
    from pyspark.sql import Observation
    one = rows.where(F.col("snapshot_id") == F.lit(snapshot_id))
    obs = Observation("replay")
    one = one.observe(obs, F.count(F.lit(1)).alias("rows"))
    write_partitions(one, path)
    return int(obs.get.get("rows", 0))


def compact_history(spark: SparkSession, path: str, compacted: str, schema: T.StructType,
                    target_bytes: int = 128 * 1024 * 1024) -> list[str]:
    """Write a history anew into the folder ``compacted``, in fewer, larger files.

    One job spreads every partition's rows over one bucket per ``target_bytes`` of its
    files, so a large partition is written by many tasks.  The old history isn't touched:
    readers keep it until they are pointed to the new folder, which is complete once it
    holds ``_SUCCESS``.  After a crash, compact again into another folder.  Snapshots written to the old
    history meanwhile are not in the new one, so hold back ingestion.  Returns the
    partition folders written.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [s.getPath() for s in fs.listStatus(root)
               if s.isDirectory() and s.getPath().getName().startswith("snapshot_id=")]
    files = {f.getName(): max(1, -(-fs.getContentSummary(f).getLength() // target_bytes)) for f in folders}
    sizes = spark.createDataFrame([(_partition_value(name), n) for name, n in files.items()],
                                  "part string, files bigint")
    rows = read_history(spark, path, schema)
    spread = (rows.join(F.broadcast(sizes), F.col("snapshot_id").eqNullSafe(F.col("part")), "left")
              .withColumn("bucket", F.pmod(F.xxhash64(*schema.names), F.coalesce("files", F.lit(1)))))
    (spread.repartition(max(1, sum(files.values())), "snapshot_id", "bucket").select(*schema.names)
     .write.mode("errorifexists").partitionBy("snapshot_id").parquet(compacted))
    return sorted(files)
