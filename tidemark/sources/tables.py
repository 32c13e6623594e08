"""Reading the landed tables.

A landing folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``card_objects``    (file_id, pos, body): each card object of a landed bulk file;
* ``landed_files``    one row per landed bulk file, with its snapshot and shard;
* ``price_log``       the legacy CSV log, read as text;
* ``api_responses``   landed HTTP responses of the manifest and search endpoints;
* ``search_requests`` the searches users asked.

Only the needed columns are selected, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def card_objects(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "card_objects", "file_id", "pos", "body")


def landed_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "landed_files", "file_id", "snapshot_id", "download_uri",
                      "shard", "layout", "landed_at", "byte_size")


def price_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "price_log", "line_id", "timestamp", "name", "id",
                      "collector_number", "set", "rarity", "usd")


def api_responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "api_responses", "request_id", "url", "requested_at",
                      "status", "content_type", "body")


def search_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "search_requests", "request_id", "asked_at", "q")
