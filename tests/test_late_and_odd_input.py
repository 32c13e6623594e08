"""Late files, odd JSON bodies, rejects of every kind and repeated stream batches; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import card, landed, objects, ts, with_usd
from tidemark.functions.json_members import body_is_object
from tidemark.operators.analytics import smoothed_price
from tidemark.operators.cards import extract_price, scan_cards
from tidemark.operators.snapshot import price_snapshot
from tidemark.plans import history_store, ingestion
from tidemark.sources.responses import decode_responses

SNAP = "20250717T080000"


@pytest.mark.parametrize("body, whole", [
    ('{"a": 1}', True), ('\n\t {"a": {"b": [1]}} \r\n', True), ("{}", True), ('{"a": 1} xyz', False),
    ('{"a": 1}{"a": 2}', False), ('{"a": 1}, {"a": 2}', False), ('{"a": 1', False), ("[]", False), ("null", False),
    ("7", False), ("", False), (None, False), ('{"a": 1}]', False), ('{"a": 1}] xyz', False), ('{"a": 1}, {"a": 2}]', False)])
def test_a_body_must_be_one_object(spark, body, whole):
    rows = spark.createDataFrame([(body,)], "body string")
    assert rows.select(body_is_object(F.col("body"))).first()[0] is whole


def test_white_space_around_a_card_keeps_its_snapshot(spark):
    files = landed(spark, [(1, SNAP, "u", 0, "array", ts(17), 1)])
    assert price_snapshot(objects(spark, [(1, 0, "\n" + card())]), files).count() == 1


def test_a_card_that_kept_the_bracket_of_its_file_spoils_its_snapshot(spark):
    files = landed(spark, [(1, SNAP, "u", 0, "array", ts(17), 1)])
    rows = objects(spark, [(1, 0, card()), (1, 1, card() + "]")])
    assert price_snapshot(rows, files).count() == 0
    assert [r.is_object for r in scan_cards(rows, files).orderBy("pos").collect()] == [True, False]


def test_responses_with_text_behind_their_object_are_bad(spark):
    url = "https://cards.example/bulk-data"
    rows = spark.createDataFrame([(k, url, 200, body) for k, body in enumerate(['{"data": []}', '{"data": []}]', "", None])],
                                 "request_id bigint, url string, status int, body string")
    assert {r.request_id: r.error for r in decode_responses(rows).collect()} == {0: None, 1: "bad_body", 2: "bad_body", 3: "bad_body"}


def test_the_price_text_is_that_of_the_card_itself(spark):
    faces = '{"card_faces": [{"prices": {"usd": 1}}], '
    bodies = [faces + '"prices": {"usd": 2.50}}', '{"prices": {"usd": 3.10}, "was": {"prices": {"usd": 3}}}', faces + '"prices": {"usd": true}}']
    got = extract_price(objects(spark, [(1, k, body) for k, body in enumerate(bodies)])).orderBy("pos")
    assert [r.usd_text for r in got.collect()] == ["2.50", "3.10", "true"]


@pytest.mark.parametrize("alpha", [0.002, 0.3, 0.8])
def test_smoothing_equals_the_recursion_on_long_series(spark, alpha):
    prices = [1.0 + (k * 7 % 13) / 5 for k in range(1300)]
    start = dt.date(2020, 1, 1)
    rows = spark.createDataFrame([("c", start + dt.timedelta(k), p) for k, p in enumerate(prices)],
                                 "id string, date date, usd double")
    level, want = prices[0], []
    for p in prices:
        level = alpha * p + (1 - alpha) * level
        want.append(level)
    got = [r["smoothed"] for r in smoothed_price(rows, alpha).orderBy("date").collect()]
    assert got == pytest.approx(want)


@pytest.mark.parametrize("bad", [card(prices="x"), with_usd("abc"), with_usd(True), card(name=...), card(id=...)])
def test_any_rejected_card_fails_the_run(spark, bad):
    files = landed(spark, [(1, SNAP, "u", 0, "array", ts(17), 1)])
    rows, _, _ = ingestion.snapshot_rows(objects(spark, [(1, 0, card()), (1, 1, bad)]), files, SNAP, "fail")
    with pytest.raises(Exception, match="rejected card"):
        rows.collect()


def test_a_snapshot_that_turns_corrupt_leaves_the_history(spark, scratch):
    files = landed(spark, [(1, SNAP, "u", 0, "array", ts(17), 1), (2, SNAP, "u", 1, "array", ts(18), 1)])
    good = objects(spark, [(1, 0, card())])
    paths = [f"{scratch}/{p}" for p in ("history", "quarantine", "corrupt")]
    ingestion.backfill_history(spark, good, files, *paths, f"{scratch}/first")
    assert history_store.read_history(spark, paths[0]).count() == 1
    ingestion.backfill_history(spark, good.union(objects(spark, [(2, 0, card()[:20])])), files, *paths, f"{scratch}/second")
    assert history_store.read_history(spark, paths[0]).count() == 0
