"""Runs are held back until all announced shards have landed; later events correct them.  All rows are made up."""

from __future__ import annotations

import datetime as dt

from tests.fixtures import card, landed, objects
from tidemark.plans.history_store import read_history
from tidemark.streaming.held_runs import ANNOUNCED, hold_incomplete_runs, run_states
from tidemark.streaming.landing import append_landing, landed_records

ONE, TWO, THREE = "20250701T080000", "20250702T080000", "20250703T080000"
AT = lambda day, hour: dt.datetime(2025, 7, day, hour)
# What arrives before each start of the stream: (run, announced shard, time) and (file, run, landed shard, time).
ARRIVALS = [
    ([(ONE, 0, AT(1, 8)), (ONE, 1, AT(1, 8))], [(1, ONE, 0, AT(1, 9)), (2, ONE, 7, AT(1, 9))]),
    ([(TWO, 0, AT(2, 8)), (TWO, 0, AT(2, 9))], [(3, TWO, 0, AT(2, 9))]),
    ([(THREE, 0, AT(3, 8))], [(4, ONE, 1, AT(3, 9)), (5, ONE, 1, AT(3, 10))]),  # the first run is complete, but too late
    ([(TWO, 1, AT(4, 8))], [(6, "20250704T080000", 0, AT(4, 9))]),  # the second run turns out incomplete after its release
]


def test_runs_enter_the_history_once_complete(spark, scratch):
    folder = {name: f"{scratch}/{name}" for name in ("announcements", "files", "landing", "out", "checkpoint")}
    seen = []
    for k, (announced, arrived) in enumerate(ARRIVALS):
        files = landed(spark, [(f, run, "u", shard, "array", at, 1) for f, run, shard, at in arrived])
        cards = objects(spark, [(f, 0, card(id=f"c{f}")) for f, *_ in arrived])
        append_landing(landed_records(cards, files), folder["landing"])
        spark.createDataFrame([(10 * k + i, *row) for i, row in enumerate(announced)], ANNOUNCED).write.mode("append").parquet(folder["announcements"])
        files.select("file_id", "snapshot_id", "shard", "landed_at").write.mode("append").parquet(folder["files"])
        hold_incomplete_runs(spark, *folder.values())
        seen.append(sorted((r.snapshot_id[7], r.id) for r in read_history(spark, f"{folder['out']}/history").collect()))
    first = [("1", "c1"), ("1", "c2"), ("1", "c4")]
    assert seen == [[], [("2", "c3")], [*first, ("2", "c3")], first]
    states = {r.snapshot_id[7]: tuple(r)[1:] for r in run_states(spark, folder["out"]).collect()}
    assert states == {"1": (True, AT(3, 9), True, 3), "2": (False, None, True, 0), "3": (False, None, True, 0), "4": (False, None, True, 0)}
    reported = [r.snapshot_id for r in spark.read.parquet(f"{folder['out']}/overdue").collect()]
    assert sorted(reported) == sorted(set(reported)) and ONE in reported
