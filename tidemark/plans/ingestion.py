"""The ingestion jobs: the daily run and the one-shot backfill.

Both validate priced cards and write the history partitioned by
snapshot_id with dynamic partition overwrite, so each snapshot is written
whole and exactly once however often a job runs.

* ``run_ingestion`` resolves the ``default_cards`` URI from one manifest
  response, takes the landed payload of that URI and writes its snapshot.
  With ``on_error='fail'`` a rejected card aborts the write job itself
  (``assert_true`` in the filter), so nothing is committed.
* ``backfill_history`` decodes every landed object once into a staged table
  in the shared checkpoint folder, then derives the history, the quarantine,
  the corrupt-snapshot list and the per-snapshot counts from it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import manifests as M
from tidemark.operators.cards import decode_cards, reject_reason
from tidemark.operators.snapshot import OBSERVATION_COLUMNS, counted_objects, stamp
from tidemark.schemas import SNAPSHOT_ROW
from tidemark.plans.history_store import clear_partitions, write_partitions
from tidemark.sources.responses import decode_bodies, distinct_responses, ingest_ok


class IngestionError(RuntimeError):
    """The run cannot produce a snapshot: bad response, dataset or payload missing, or a bad card."""


@dataclass
class IngestionResult:
    snapshot_id: str | None
    rows: int
    rejected: int = 0
    corrupt: bool = False
    notes: list[str] = field(default_factory=list)


def resolve_payload(responses: DataFrame, landed: DataFrame, request_id: int,
                    dataset: str = M.DEFAULT_DATASET) -> tuple[str, str]:
    """(download_uri, snapshot_id) of one manifest response; raises when it cannot resolve."""
    resp = (decode_bodies(distinct_responses(responses.where(F.col("request_id") == request_id)))
            .select("status", "body_json", "has_data").first())
    if resp is None:
        raise IngestionError(f"no response {request_id}")
    if not (resp["status"] < 400 or resp["status"] > 599) or not resp["body_json"]:
        raise IngestionError(f"response {request_id} rejected (status {resp['status']})")
    res = M.resolve_download_uri(responses.where(F.col("request_id") == request_id), dataset).first()
    if res is None or res["error"] == "not_found":
        raise IngestionError(f"{dataset} not found in response {request_id}")
    if res["error"] == "no_uri":
        raise IngestionError(f"first {dataset} entry of response {request_id} has no download_uri")
    uri = res["download_uri"]
    snap = (landed.where(F.col("download_uri") == uri).agg(F.min("snapshot_id").alias("s")).first())
    if snap is None or snap["s"] is None:
        raise IngestionError(f"payload {uri} has not landed")
    return uri, snap["s"]


def snapshot_rows(objects: DataFrame, landed: DataFrame, snapshot_id: str, on_error: str = "fail"):
    """(accepted rows, rejects, corrupt-flag frame) of one snapshot, lazily.

    With ``on_error='fail'``, evaluating the accepted rows fails on the first reject.
    """
    one = landed.where(F.col("snapshot_id") == F.lit(snapshot_id))
    decoded = decode_cards(counted_objects(objects, one))
    decoded = decoded.withColumn("reason", reject_reason(decoded))
    bad = decoded.where(~F.col("is_object"))
    if on_error == "fail":
        # one expression, so that no other condition can drop a rejected card before it fails the run
        accepted = decoded.where(
            F.when(F.col("is_object") & F.col("reason").isNotNull(),
                   F.raise_error(F.concat(F.lit("rejected card: "), F.col("reason"))).cast("boolean"))
            .otherwise(F.col("is_object") & F.col("priced")))
    elif on_error == "quarantine":
        accepted = decoded.where(F.col("is_object") & F.col("priced") & F.col("reason").isNull())
    else:
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    rejects = decoded.where(F.col("is_object") & F.col("reason").isNotNull())
    rows = stamp(accepted).select("snapshot_id", *OBSERVATION_COLUMNS)
    return rows, rejects.select("snapshot_id", "file_id", "pos", "reason", "body"), bad


def run_ingestion(spark: SparkSession, responses: DataFrame, landed: DataFrame, objects: DataFrame,
                  request_id: int, history_path: str, quarantine_path: str | None = None,
                  on_error: str = "fail") -> IngestionResult:
    """The daily job for one manifest response; returns what it wrote."""
    from pyspark.sql import Observation
    _, sid = resolve_payload(responses, landed, request_id)
    rows, rejects, bad = snapshot_rows(objects, landed, sid, on_error)
    if not bad.isEmpty():
        return IngestionResult(sid, 0, corrupt=True, notes=["corrupt snapshot: nothing written"])
    n_rejected = 0
    if on_error == "quarantine" and quarantine_path:
        obs_q = Observation("quarantine")
        write_partitions(rejects.observe(obs_q, F.count(F.lit(1)).alias("n")), quarantine_path)
        n_rejected = int(obs_q.get.get("n", 0))
    obs = Observation("appended")
    try:
        if rows.isEmpty():
            return IngestionResult(sid, 0, n_rejected, notes=["no accepted rows: nothing written"])
        write_partitions(rows.observe(obs, F.count(F.lit(1)).alias("n")), history_path)
    except Exception as e:
        if "rejected card" in str(e):
            raise IngestionError(f"snapshot {sid} has a rejected card; nothing written") from e
        raise
    return IngestionResult(sid, int(obs.get.get("n", 0)), n_rejected)


def stage_decoded(objects: DataFrame, landed: DataFrame, path: str) -> None:
    """Decode and classify every counted object once, into a staged Parquet table.

    Bodies are kept only for rejected objects (the quarantine needs them).
    """
    decoded = decode_cards(counted_objects(objects, landed))
    decoded = decoded.withColumn("reason", reject_reason(decoded))
    keep = ("snapshot_id", "file_id", "pos", "is_object", "priced", "reason",
            "name", "id", "collector_number", "set", "rarity", "usd")
    (decoded.select(*keep, F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"))
     .write.mode("errorifexists").parquet(path))


def backfill_history(spark: SparkSession, objects: DataFrame, landed: DataFrame, history_path: str,
                     quarantine_path: str, corrupt_path: str, staging_path: str) -> DataFrame:
    """Ingest every landed snapshot in one run; returns rows written per snapshot.

    Writes the history and the quarantine partitioned by snapshot_id and the
    list of corrupt snapshots set aside.  A snapshot that has turned corrupt since an
    earlier run loses its rows in both.  Rerunning replaces the same
    partitions, so the history is never doubled.
    """
    stage_decoded(objects, landed, staging_path)
    staged = spark.read.parquet(staging_path)
    health = staged.groupBy("snapshot_id").agg(
        F.max((~F.col("is_object")).cast("int")).cast("boolean").alias("corrupt"))
    health.where("corrupt").select("snapshot_id").write.mode("overwrite").parquet(corrupt_path)
    good = staged.join(F.broadcast(health.where(~F.col("corrupt")).select("snapshot_id")),
                       "snapshot_id", "left_semi")
    rejects = good.where(F.col("reason").isNotNull()).select("snapshot_id", "file_id", "pos", "reason", "body")
    write_partitions(rejects, quarantine_path)
    late_corrupt = [r["snapshot_id"] for r in health.where("corrupt").select("snapshot_id").collect()]
    clear_partitions(spark, quarantine_path, late_corrupt, rejects.schema)
    clear_partitions(spark, history_path, late_corrupt, SNAPSHOT_ROW)
    rows = stamp(good.where(F.col("priced") & F.col("reason").isNull())).select("snapshot_id", *OBSERVATION_COLUMNS)
    write_partitions(rows, history_path)
    from tidemark.plans.history_store import read_history
    return read_history(spark, history_path).groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("rows"))
