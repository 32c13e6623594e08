"""A stream that lets a run into the price history only once all its announced shards have landed.

Announcements and landed files are two streams of events.  Each run keeps a small state: its announced
shards and when each shard first landed.  A timer at its deadline, a day after the run began,
reports a run that is still incomplete.  The cards of a run are not decoded before it is complete.  Events that
follow a release correct the run's rows, or take them out again.

Events are expected in about the order of their time, as they come in; those more than ``DELAY`` behind the newest of an
earlier batch are left out by Spark.  Runs are independent of each other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.operators import snapshot as N
from tidemark.plans.history_store import append_partitions, clear_partitions, read_history, write_partitions
from tidemark.schemas import SNAPSHOT_ROW
from tidemark.streaming.landing import read_landing, split_records

ANNOUNCED = "announcement_id bigint, snapshot_id string, shard int, announced_at timestamp"
LANDED = "file_id bigint, snapshot_id string, shard int, landed_at timestamp"
STATE = "announced array<int>, landed array<int>, times array<bigint>, reported boolean"
FOUND = "snapshot_id string, completed bigint, report boolean"  # completed: in microseconds since 1970, -1 if it isn't
ALLOWED, DELAY = dt.timedelta(hours=24), "6 hours"


def deadline_ms(snapshot_id: str) -> int | None:
    """When a run is overdue, in milliseconds since 1970; null for an id that doesn't tell its time."""
    try:
        start = dt.datetime.strptime(snapshot_id, "%Y%m%dT%H%M%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return int((start + ALLOWED).timestamp() * 1000)


def follow_run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in the events of one run, or its deadline, and tell how it stands."""
    announced, shards, times, reported = state.get if state.exists else ([], [], [], False)
    announced, landed = set(announced), dict(zip(shards, times))
    for frame in frames:
        wanted = frame["wanted"].to_numpy(bool)
        announced.update(map(int, frame["shard"][wanted]))
        for shard, at in zip(frame["shard"][~wanted], frame["micros"][~wanted]):
            landed[int(shard)] = min(int(at), landed.get(int(shard), int(at)))
    released = bool(announced) and announced <= landed.keys()
    completed = max(landed[s] for s in announced) if released else -1
    deadline, now = deadline_ms(key[0]), state.getCurrentWatermarkMs()
    overdue = deadline is not None and (completed > deadline * 1000 if released else now >= deadline)
    state.update((sorted(announced), list(landed), list(landed.values()), reported or overdue))
    if deadline is not None and not released and not overdue:
        state.setTimeoutTimestamp(deadline)
    yield pd.DataFrame({"snapshot_id": [key[0]], "completed": [completed], "report": [overdue and not reported]})


def hold_incomplete_runs(spark: SparkSession, announcements: str, files: str, landing: str, out: str, checkpoint: str) -> None:
    """Consume all new announcements and landed files, then stop; resumes from ``checkpoint``.

    ``announcements`` and ``files`` are folders that these rows arrive in, and ``landing`` holds the files' cards by
    run; cards must be there before their file's row.  Below ``out``: the released runs (``history``), how
    each run stands (``status``), both partitioned by snapshot_id, and each overdue run once (``overdue``).  A batch that
    is repeated after a failure writes the same again.
    """
    def events(schema: str, folder: str, at: str, wanted: bool) -> DataFrame:
        return spark.readStream.schema(schema).parquet(folder).select(
            "snapshot_id", "shard", F.lit(wanted).alias("wanted"), F.col(at).alias("at"), F.unix_micros(at).alias("micros"))

    stream = events(ANNOUNCED, announcements, "announced_at", True).union(events(LANDED, files, "landed_at", False))
    runs = stream.withWatermark("at", DELAY).groupBy("snapshot_id").applyInPandasWithState(
        follow_run, FOUND, STATE, "update", GroupStateTimeout.EventTimeTimeout)

    def settle(batch: DataFrame, epoch: int) -> None:
        status = batch.collect()  # one row for each run that had events
        if not status:
            return
        released = sorted(r["snapshot_id"] for r in status if r["completed"] >= 0)
        present: set[str] = set()
        if released:
            objects, landed = split_records(read_landing(spark, landing, released))
            rows = N.price_snapshot(objects, landed)
            rows.write.mode("overwrite").parquet(f"{out}/batches/{epoch}")
            rows = spark.read.parquet(f"{out}/batches/{epoch}")
            write_partitions(rows, f"{out}/history")
            present = {r[0] for r in rows.select("snapshot_id").distinct().collect()}
        clear_partitions(spark, f"{out}/history", sorted({r["snapshot_id"] for r in status} - present), SNAPSHOT_ROW)
        known = spark.createDataFrame(status, FOUND)
        done = F.col("completed") >= 0
        write_partitions(known.select("snapshot_id", done.alias("released"), F.when(done, F.timestamp_micros("completed")).alias("released_at")),
                         f"{out}/status")
        known.where("report").select("snapshot_id").write.mode("overwrite").parquet(f"{out}/overdue/batch={epoch}")

    append_partitions(spark.createDataFrame([], SNAPSHOT_ROW), f"{out}/history")  # readers find it before the first release
    (runs.writeStream.outputMode("update").foreachBatch(settle).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def run_states(spark: SparkSession, out: str) -> DataFrame:
    """Every run seen so far: whether and when it was released, whether it missed its deadline, and its rows in the history."""
    status = spark.read.schema("released boolean, released_at timestamp, snapshot_id string").parquet(f"{out}/status")
    rows = read_history(spark, f"{out}/history").groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("rows"))
    deadline = F.try_to_timestamp("snapshot_id", F.lit("yyyyMMdd'T'HHmmss")) + F.expr(f"INTERVAL {int(ALLOWED.total_seconds())} SECONDS")
    return status.join(rows, "snapshot_id", "left").select(
        "snapshot_id", "released", "released_at", F.coalesce(F.col("released_at") > deadline, F.lit(True)).alias("overdue"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
