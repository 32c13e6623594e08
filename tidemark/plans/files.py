"""Ingestion from files as they were downloaded: card files, manifests and the old CSV log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import legacy as L
from tidemark.operators.manifests import DEFAULT_DATASET, first_entry, manifest_entries
from tidemark.plans.history_store import write_partitions
from tidemark.plans.ingestion import backfill_history
from tidemark.sources.card_files import read_card_objects
from tidemark.sources.log_files import read_records
from tidemark.sources.responses import parse_bodies


def ingest_card_folder(spark: SparkSession, cards: str, landed: DataFrame, root: str) -> str:
    """Ingest a folder of card files and return the path of the history, partitioned by snapshot_id.

    Below ``root`` it also leaves the rejected cards (``quarantine``) and the snapshots that a
    cut-off file spoils (``corrupt``).  ``landed`` tells each file's snapshot, shard and time.
    """
    backfill_history(spark, read_card_objects(spark, cards), landed, f"{root}/history", f"{root}/quarantine",
                     f"{root}/corrupt", f"{root}/staging")
    return f"{root}/history"


def resolve_manifest_files(spark: SparkSession, path: str, dataset: str = DEFAULT_DATASET) -> DataFrame:
    """The download URI of ``dataset`` in each manifest file ``request_id=<n>/...``, or what is wrong with it.

    ``error`` is ``unreadable`` (not one JSON object with a data array), ``not_found`` or ``no_uri``.
    """
    files = spark.read.format("binaryFile").load(path)
    request_id = F.regexp_extract("path", r"request_id=(\d+)", 1).cast("bigint").alias("request_id")
    # a scan passes over files without a byte, so they are taken from its list of files
    listed = spark.createDataFrame([(p,) for p in files.inputFiles()], "path string").select(request_id)
    filled = files.select(request_id, F.decode("content", "UTF-8").alias("body"))
    bodies = parse_bodies(listed.join(filled, "request_id", "left").withColumn("body", F.coalesce("body", F.lit(""))))
    found, uri, error = first_entry(dataset)
    return bodies.select("request_id", "has_data", manifest_entries().alias("entries")).select(
        "request_id", F.when(F.col("has_data") & found, uri).alias("download_uri"),
        F.when(~F.col("has_data"), F.lit("unreadable")).otherwise(error).alias("error"))


def read_log_file(spark: SparkSession, path: str) -> DataFrame:
    """Records of a CSV log file as text, with ``line_no`` from 1 after the first header line.

    Cut lines come with nulls for what they lack.  Many tasks read the file at once.
    """
    schema = ", ".join(f"`{c}` string" for c in L.LOG_COLUMNS)
    options = {"multiLine": "true", "lineSep": "\n", "escape": '"', "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
    records = read_records(spark, path).where("record > 0")
    # a generator's output is finished, so later filters don't parse the record again for each field
    return records.select(F.inline(F.array(F.from_csv("value", schema, options))), F.col("record").alias("line_no"))


def import_log(log: DataFrame, history: str, quarantine: str, position: str = "line_id") -> None:
    """Write the log's typed history, partitioned by snapshot_id, and its rejected lines with position and reason.

    Running it again replaces both, so nothing is doubled.
    """
    numbered = log.withColumnRenamed(position, "line_id")
    write_partitions(L.import_legacy_log(numbered).withColumnRenamed("line_id", position), history)
    L.legacy_log_rejects(numbered).withColumnRenamed("line_id", position).write.mode("overwrite").parquet(quarantine)
