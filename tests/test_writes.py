"""Jobs that write: the CSV log, the partitioned history, replays, compaction, the daily run, card files."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators import snapshot as N
from tidemark.plans import csv_log, history_store as HS
from tidemark.plans import ingestion as I
from tidemark.schemas import HISTORY_ROW
from tests.compare import normalized
from tests.conftest import data_dir
from tests.fixtures import card, landed, objects, ts, with_usd

SNAP = "20250417T080000"

# made-up observations with a comma, doubled quotes, a star and a null name
E4_ROWS = [
    ("17/04/2025, 08:00:00", "Ember Fox", "c1", "007", "aaa", "rare", 1.5),
    ("17/04/2025, 08:00:00", "Orla, Tide Warden", "c2", "12a", "aaa", "mythic", 20.0),
    ("17/04/2025, 08:00:00", 'The "Lucky" Coin', "c3", "3★", "bbb", "common", 0.0),
    ("17/04/2025, 08:00:00", None, "c4", "4", "bbb", "common", 0.25),
]
E4_TEXT = [
    "timestamp,name,id,collector_number,set,rarity,usd",
    '"17/04/2025, 08:00:00",Ember Fox,c1,007,aaa,rare,1.5',
    '"17/04/2025, 08:00:00","Orla, Tide Warden",c2,12a,aaa,mythic,20.0',
    '"17/04/2025, 08:00:00","The ""Lucky"" Coin",c3,3★,bbb,common,0.0',
    '"17/04/2025, 08:00:00",,c4,4,bbb,common,0.25',
]


def _e4(spark):
    return spark.createDataFrame(E4_ROWS, "timestamp string, name string, id string, collector_number string, "
                                          "set string, rarity string, usd double")


def test_csv_log_text_and_appends(spark, scratch):
    path = os.path.join(scratch, "log")
    assert csv_log.create_log_csv(_e4(spark).coalesce(1), path) == 4
    lines = []
    for f in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        lines += open(f, encoding="utf-8").read().splitlines()
    assert sorted(lines) == sorted(E4_TEXT)
    assert csv_log.append_log_csv(_e4(spark), path) == 4
    back = csv_log.read_log_csv(spark, path).collect()
    assert normalized(tuple(r) for r in back) == normalized(E4_ROWS + E4_ROWS)
    with pytest.raises(Exception):
        csv_log.create_log_csv(_e4(spark), path)


def test_append_log_csv_reads_back_all_snapshots(spark):
    base = data_dir("sf0.001")
    got = jobs.append_log_csv(spark, base)
    want = jobs.price_snapshot(spark, base).drop("snapshot_id")
    assert normalized(tuple(r) for r in got.collect()) == normalized(tuple(r) for r in want.collect())


def test_backfill_equals_price_snapshot_and_is_idempotent(spark, scratch):
    base = data_dir("sf0.01")
    objs, files = jobs._in(spark, base)
    for attempt in range(2):
        I.backfill_history(spark, objs, files, f"{scratch}/h", f"{scratch}/q", f"{scratch}/c", f"{scratch}/s{attempt}")
    got = HS.read_history(spark, f"{scratch}/h")
    want = N.price_snapshot(objs, files)
    assert normalized(tuple(r) for r in got.collect()) == normalized(tuple(r) for r in want.collect())
    corrupt = {r.snapshot_id for r in spark.read.parquet(f"{scratch}/c").collect()}
    assert corrupt == {r.snapshot_id for r in N.check_snapshot_files(objs, files).where("corrupt").collect()}
    parts = {os.path.basename(p) for p in glob.glob(f"{scratch}/h/snapshot_id=*")}
    assert parts == {f"snapshot_id={r.snapshot_id}" for r in N.count_appended(want).collect()}
    assert HS.read_history(spark, f"{scratch}/h").count() == want.count()


def test_replay_rewrites_one_partition_exactly_once(spark, scratch):
    files = landed(spark, [(1, SNAP, "u", 0, "array", ts(17), 1), (2, "20250418T080000", "u2", 0, "array", ts(18), 1)])
    objs = objects(spark, [(1, 0, card()), (1, 1, card(id="c2")), (2, 0, card(id="c3"))])
    rows = N.price_snapshot(objs, files)
    path = f"{scratch}/h"
    one = rows.where(F.col("snapshot_id") == SNAP)
    HS.append_partitions(one, path)
    HS.append_partitions(one, path)
    HS.append_partitions(rows.where(F.col("snapshot_id") != SNAP), path)
    for _ in range(3):
        assert HS.replay_snapshot(rows, SNAP, path) == 2
    back = HS.read_history(spark, path)
    assert back.where(F.col("snapshot_id") == SNAP).count() == 2
    assert back.where(F.col("snapshot_id") != SNAP).count() == 1
    # a snapshot without rows writes nothing and leaves the partition alone
    assert HS.replay_snapshot(rows.where("false"), SNAP, path) == 0
    assert HS.read_history(spark, path).where(F.col("snapshot_id") == SNAP).count() == 2


def test_compaction_keeps_rows_and_reduces_files(spark, scratch):
    base = data_dir("sf0.001")
    merged = jobs.merge_legacy_history(spark, base)
    path = f"{scratch}/hist"
    merged.repartition(8).write.partitionBy("snapshot_id").parquet(path)
    before = len(glob.glob(f"{path}/snapshot_id=*/*.parquet"))
    done = HS.compact_history(spark, path, f"{scratch}/new", HISTORY_ROW)
    after = len(glob.glob(f"{scratch}/new/snapshot_id=*/*.parquet"))
    assert len(done) == len(glob.glob(f"{path}/snapshot_id=*"))
    assert after == len(done) < before == len(glob.glob(f"{path}/snapshot_id=*/*.parquet"))
    want = normalized(tuple(r) for r in merged.collect())
    for folder in (path, f"{scratch}/new"):  # the old history stays readable
        assert normalized(tuple(r) for r in HS.read_history(spark, folder, HISTORY_ROW).collect()) == want


def _run_fixture(spark):
    # made-up manifest responses and one landed payload
    uri = "https://example.invalid/default-cards-1.json"
    manifest = ('{"object":"list","data":[{"type":"oracle_cards","download_uri":"x"},'
                '{"type":"default_cards","download_uri":"' + uri + '"}]}')
    resp = spark.createDataFrame([
        (1, "https://example.invalid/bulk-data", ts(17, 3), 200, "application/json", manifest),
        (2, "https://example.invalid/bulk-data", ts(17, 4), 500, "text/html", "<html>"),
        (3, "https://example.invalid/bulk-data", ts(17, 5), 200, "application/json",
         '{"object":"list","data":[{"type":"Default_Cards","download_uri":"y"}]}'),
    ], "request_id bigint, url string, requested_at timestamp, status int, content_type string, body string")
    files = landed(spark, [(1, SNAP, uri, 0, "array", ts(17), 1)])
    return resp, files


def test_daily_run_fails_on_a_bad_card_and_writes_nothing(spark, scratch):
    resp, files = _run_fixture(spark)
    objs = objects(spark, [(1, 0, card()), (1, 1, with_usd("abc", id="c9"))])
    with pytest.raises(I.IngestionError):
        I.run_ingestion(spark, resp, files, objs, 1, f"{scratch}/h", on_error="fail")
    assert not glob.glob(f"{scratch}/h/snapshot_id=*/*.parquet")
    res = I.run_ingestion(spark, resp, files, objs, 1, f"{scratch}/h", f"{scratch}/q", on_error="quarantine")
    assert (res.snapshot_id, res.rows, res.rejected) == (SNAP, 1, 1)
    assert HS.read_history(spark, f"{scratch}/h").count() == 1


def test_daily_run_rejects_bad_responses_and_missing_dataset(spark, scratch):
    resp, files = _run_fixture(spark)
    objs = objects(spark, [(1, 0, card())])
    for rid in (2, 3, 99):
        with pytest.raises(I.IngestionError):
            I.run_ingestion(spark, resp, files, objs, rid, f"{scratch}/h")
    empty = objects(spark, [(1, 0, card(prices=...))])
    res = I.run_ingestion(spark, resp, files, empty, 1, f"{scratch}/h2")
    assert res.rows == 0 and not os.path.exists(f"{scratch}/h2")
