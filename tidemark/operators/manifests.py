"""Resolving the download URI of a dataset from bulk-data manifests.

A manifest's ``data`` is an ordered list of entries ``{type, download_uri,
updated_at, ...}``.  The wanted entry is the *first* whose type equals the
dataset exactly (case-sensitive, no trimming); entries without a type never
match.  If that first match has no URI the manifest is an error (``no_uri``)
and a later complete match is never used.  Each manifest is resolved with
array functions on its own row, so resolution needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json_members as J
from tidemark.sources.landings import counted_files
from tidemark.sources.responses import BULK_DATA, decode_bodies, distinct_responses, ingest_ok

DEFAULT_DATASET = "default_cards"


def _entry(e):
    return F.struct(J.literal_text(F.variant_get(e, "$.type", "variant")).alias("type"),
                    J.literal_text(F.variant_get(e, "$.download_uri", "variant")).alias("download_uri"),
                    J.literal_text(F.variant_get(e, "$.updated_at", "variant")).alias("updated_at"))


def manifest_entries() -> Column:
    """The parsed ``data`` array as entries of type, download_uri and updated_at."""
    return F.transform("data", _entry)


def first_entry(dataset: str) -> tuple[Column, Column, Column]:
    """Of the ``entries``: whether one has this type, the first such one's download_uri, and the error."""
    matches = F.filter("entries", lambda e: e["type"] == F.lit(dataset))
    found = F.size(matches) > 0
    uri = F.when(found, F.get(matches, 0)["download_uri"])
    return found, uri, F.when(~found, F.lit("not_found")).when(uri.isNull(), F.lit("no_uri"))


def manifests(responses: DataFrame) -> DataFrame:
    """Accepted bulk-data responses with ``entries``: data as an array of (type, download_uri, updated_at)."""
    df = decode_bodies(distinct_responses(responses))
    df = df.where((F.col("endpoint") == BULK_DATA) & ingest_ok(F.col("status")) & F.col("has_data"))
    return df.select("request_id", "requested_at", manifest_entries().alias("entries"))


def scan_manifest(responses: DataFrame) -> DataFrame:
    """One row per manifest entry, in array order (pos is 0-based)."""
    m = manifests(responses)
    return m.select("request_id", "requested_at", F.posexplode("entries").alias("pos", "e")).select(
        "request_id", "requested_at", F.col("pos").cast("int").alias("pos"),
        "e.type", "e.download_uri", "e.updated_at")


def filter_manifest_type(entries: DataFrame, dataset: str = DEFAULT_DATASET) -> DataFrame:
    """Entries whose type equals ``dataset`` exactly."""
    return entries.where(F.col("type") == F.lit(dataset)).select("request_id", "pos", "type", "download_uri")


def resolve_download_uri(responses: DataFrame, dataset: str = DEFAULT_DATASET) -> DataFrame:
    """Per accepted manifest: found, the first match's download_uri, and an error."""
    m = manifests(responses)
    found, uri, error = first_entry(dataset)
    return m.select("request_id", "requested_at", found.alias("found"), uri.alias("download_uri"),
                    error.alias("error"), F.size("entries").cast("int").alias("entries"))


def require_dataset(resolved: DataFrame) -> DataFrame:
    """Manifests without the wanted dataset; any of them fails the run."""
    return resolved.where(~F.col("found")).select("request_id", "requested_at", "entries")


def select_payload(resolved: DataFrame, landed: DataFrame) -> DataFrame:
    """The counted landed files each resolved URI points to; a URI without one is ``missing``."""
    ok = resolved.where(F.col("error").isNull()).select("request_id", "download_uri")
    files = counted_files(landed).select("download_uri", "file_id", "snapshot_id")
    return (ok.join(files, "download_uri", "left")
            .select("request_id", "download_uri", "file_id", "snapshot_id",
                    F.col("file_id").isNull().alias("missing")))


def manifest_resolution_report(responses: DataFrame, landed: DataFrame,
                               dataset: str = DEFAULT_DATASET) -> DataFrame:
    """Per UTC day of polling: how bulk-data responses resolved."""
    polls = (decode_bodies(distinct_responses(responses))
             .where(F.col("endpoint") == BULK_DATA)
             .select("request_id", "requested_at", "status", "has_data"))
    res = resolve_download_uri(responses, dataset).select("request_id", "error", "download_uri")
    uris = landed.select("download_uri").distinct().withColumn("_landed", F.lit(True))
    df = polls.join(res, "request_id", "left").join(uris, "download_uri", "left")
    http_err = F.col("status").between(400, 599)
    bad_body = ~http_err & ~F.col("has_data")
    resolved = ~http_err & F.col("has_data") & F.col("error").isNull()
    cnt = lambda c: F.sum(F.when(c, 1).otherwise(0)).cast("bigint")
    return df.groupBy(F.to_date("requested_at").alias("date")).agg(
        F.count(F.lit(1)).alias("responses"),
        cnt(http_err).alias("http_error"),
        cnt(bad_body).alias("bad_body"),
        cnt(F.col("error") == "not_found").alias("not_found"),
        cnt(F.col("error") == "no_uri").alias("no_uri"),
        cnt(resolved).alias("resolved"),
        cnt(resolved & F.col("_landed").isNull()).alias("missing_payload"))


def manifest_uri_changes(resolved: DataFrame, landed: DataFrame) -> DataFrame:
    """Each published URI: first and last poll pointing to it, polls, and whether it landed."""
    uris = landed.select("download_uri").distinct().withColumn("landed", F.lit(True))
    per_uri = (resolved.where(F.col("download_uri").isNotNull())
               .groupBy("download_uri").agg(F.min("requested_at").alias("first_seen"),
                                            F.max("requested_at").alias("last_seen"),
                                            F.count(F.lit(1)).alias("polls")))
    return (per_uri.join(uris, "download_uri", "left")
            .select("download_uri", "first_seen", "last_seen", "polls",
                    F.coalesce("landed", F.lit(False)).alias("landed")))
