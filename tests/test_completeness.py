"""Run completeness on made-up announcements and landings."""

from __future__ import annotations

from tests.fixtures import landed, ts
from tidemark.operators.completeness import run_completeness, runs_to_hold_back


def test_missing_unexpected_and_repeated_shards(spark):
    announced = spark.createDataFrame(
        [("a", 0), ("a", 1), ("a", 1), ("b", 0), ("b", 2), ("b", 1), ("c", 0)], "snapshot_id string, shard int")
    files = landed(spark, [(1, "a", "u", 0, "array", ts(1), 1), (2, "a", "u", 1, "array", ts(3), 1), (3, "a", "u", 1, "array", ts(9), 1),
                           (4, "b", "u", 0, "array", ts(2), 1), (5, "b", "u", 7, "array", ts(2), 1), (6, "d", "u", 0, "array", ts(2), 1)])
    report = run_completeness(announced, files)
    got = {r["snapshot_id"]: tuple(r)[1:] for r in report.collect()}
    assert got == {"a": (2, 2, 0, [], 0, True, ts(3)), "b": (3, 2, 2, [1, 2], 1, False, None),
                   "c": (1, 0, 1, [0], 0, False, None), "d": (0, 1, 0, [], 1, False, None)}
    assert {r[0] for r in runs_to_hold_back(report).collect()} == {"b", "c", "d"}
