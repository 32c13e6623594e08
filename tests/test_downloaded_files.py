"""Ingestion from files, and views that the reference SQL doesn't state; all rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.compare import normalized
from tests.fixtures import card, landed, objects, ts, with_usd
from tidemark.operators import analytics, catalogue, history, legacy
from tidemark.operators.all_prices import judged_prices
from tidemark.operators.cards import extract_price
from tidemark.operators.snapshot import price_snapshot
from tidemark.plans import files

SNAPS = [f"202507{d}T080000" for d in (17, 18, 19)]


def rows(df):
    return normalized(tuple(r) for r in df.collect())


def test_manifest_files(spark, scratch):
    bodies = {1: '{"data":[{"x":1},{"type":"default_cards","download_uri":"a"},{"type":"default_cards"}]}',
              2: '{"data":[{"type":"Default_Cards","download_uri":"a"}]}', 4: '{"data":[{"type":"defau', 5: "", 6: '{"data":\n[]}',
              3: '{"data":[{"type":"default_cards","download_uri":null},{"type":"default_cards","download_uri":"b"}]}'}
    for request_id, body in bodies.items():
        os.makedirs(f"{scratch}/request_id={request_id}")
        with open(f"{scratch}/request_id={request_id}/manifest.json", "w") as out:
            out.write(body)
    got = {r["request_id"]: (r["download_uri"], r["error"]) for r in files.resolve_manifest_files(spark, scratch).collect()}
    assert got == {1: ("a", None), 2: (None, "not_found"), 3: (None, "no_uri"), 4: (None, "unreadable"),
                   5: (None, "unreadable"), 6: (None, "not_found")}


def test_log_file_with_crash_damage(spark, scratch):
    lines = ['timestamp,name,id,collector_number,set,rarity,usd', '"17/04/2025, 08:00:00"," Orla, ""Tide""\nWarden ",c1,007,aaa,rare,1.5',
             '"17/04/2025, 08:00:00",Ember,c', 'timestamp,name,id,collector_number,set,rarity,usd',
             '"18/04/2025, 08:00:00",,c2,4,bbb,common,20.0', '"18/04/2025, 08:00:00",Fox,c3,4,bbb,common,inf']
    with open(f"{scratch}/log.csv", "w") as out:
        out.write("\n".join(lines) + "\n")
    for _ in range(2):  # the second import changes nothing
        files.import_log(files.read_log_file(spark, f"{scratch}/log.csv"), f"{scratch}/history", f"{scratch}/bad", "line_no")
    kept = spark.read.parquet(f"{scratch}/history").orderBy("line_no").select("line_no", "name", "id", "usd").collect()
    assert [tuple(r) for r in kept] == [(1, ' Orla, "Tide"\nWarden ', "c1", 1.5), (4, None, "c2", 20.0)]
    bad = spark.read.parquet(f"{scratch}/bad").orderBy("line_no").select("line_no", "reason").collect()
    assert [tuple(r) for r in bad] == [(2, "cut_line"), (3, "header"), (5, "bad_usd")]


def test_every_kind_of_price_is_judged_by_itself(spark):
    files_table = landed(spark, [(1, SNAPS[0], "u", 0, "array", ts(17), 1)])
    cards = objects(spark, [
        (1, 0, card(prices={"usd": None, "eur": "1.20", "tix": "abc", "usd_foil": 3})), (1, 1, card(name=...)),
        (1, 2, card(prices="x")), (1, 3, card(prices=...)), (1, 4, card(name=..., prices={"usd": None})), (1, 5, card(id=None))])
    got = {tuple(r) for r in judged_prices(cards, files_table).select("pos", "id", "kind", "price", "reason").collect()}
    assert got == {(0, "c1", "eur", 1.2, None), (0, "c1", "tix", None, "bad_tix"), (0, "c1", "usd_foil", 3.0, None),
                   (1, "c1", None, None, "missing_name"), (2, "c1", None, None, "bad_prices"),
                   (5, None, "usd", 1.5, None), (5, None, "eur", 1.2, None)}


def closes(spark, series):
    return spark.createDataFrame([(i, dt.date(2025, 7, d), float(p)) for i, days in series.items() for d, p in days.items()],
                                 "id string, date date, usd double")


def test_market_index_follows_cards_priced_on_both_days(spark):
    table = closes(spark, {"a": {1: 1, 2: 2, 4: 2}, "b": {1: 4, 2: 2, 4: 8}, "c": {2: 50}, "d": {1: 1, 4: 9}, "e": {2: 0, 4: 5}})
    got = [tuple(r)[1:] for r in analytics.market_index(table).orderBy("date").collect()]
    assert got[0] == (0, None, 100.0)
    assert got[1] == pytest.approx((2, 0.0, 100.0)) and got[2] == pytest.approx((2, 1.0, 200.0))


def test_glitches_stand_out_from_the_closes_around_them(spark):
    table = closes(spark, {"a": {1: 1, 2: 1, 3: 50, 4: 1, 5: 1}, "b": {d: 1 if d < 5 else 9 for d in range(1, 10)},
                           "c": {1: 1, 2: 10}, "d": {1: 0, 2: 0}})
    got = {(r["id"], r["date"].day, r["typical_usd"]) for r in analytics.judged_closes(table).where("glitch").collect()}
    assert got == {("a", 3, 1.0), ("c", 2, 1.0)}


def test_a_snapshot_without_cards_counts_in_the_order(spark):
    files_table = landed(spark, [(k, s, "u", 0, "array", ts(17 + k), 1) for k, s in enumerate(SNAPS)])
    tables = objects(spark, [(0, 0, card()), (2, 0, card())]), files_table
    got = catalogue.new_and_dropped_cards(catalogue.snapshot_members(*tables), catalogue.good_snapshots(*tables))
    assert {tuple(r) for r in got.collect()} == {(SNAPS[1], SNAPS[0], "c1", "dropped"), (SNAPS[2], SNAPS[1], "c1", "new")}


@pytest.mark.parametrize("number", ["2.50", "10.0", "1e3", "7"])
def test_price_numbers_keep_their_text(spark, number):
    body = card(oracle_text='"prices": {"usd": 9}').replace('"1.50"', number)
    assert extract_price(objects(spark, [(1, 0, body)])).first()["usd_text"] == number


def test_runs_that_were_cut_short_leave_the_history(spark):
    log = spark.createDataFrame(
        [(1, "17/04/2025, 08:00:00", "Fox", "c1", "1", "a", "rare", "1.5"), (2, "17/04/2025, 08:00:00", "Ember", "c", None, None, None, None),
         (3, "17/04/2025, 08:05:00", "Fox", "c1", "1", "a", "rare", "1.5")],
        "line_id bigint, " + ", ".join(f"`{c}` string" for c in legacy.LOG_COLUMNS))
    whole = legacy.without_partial_runs(legacy.import_legacy_log(log), legacy.drop_partial_runs(log))
    assert [r["line_id"] for r in whole.collect()] == [3]


def test_merging_a_run_again_changes_nothing(spark):
    current = spark.createDataFrame([("c1", 1.0, ts(17), ts(17), 1), ("c2", 1.0, ts(17), ts(17), 1)],
                                    "id string, usd double, observed_at timestamp, first_seen timestamp, changes bigint")
    run = spark.createDataFrame([("c1", 2.0, ts(18)), ("c3", 5.0, ts(18))], "id string, usd double, observed_at timestamp")
    once = history.merge_run(current, run)
    assert rows(history.merge_run(once, run)) == rows(once)
    assert {(r["id"], r["usd"], r["changes"]) for r in once.collect()} == {("c1", 2.0, 2), ("c2", 1.0, 1), ("c3", 5.0, 1)}
