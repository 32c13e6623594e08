"""Validation of single card objects: which are kept, skipped or rejected, and why."""

from __future__ import annotations

import pytest

from tidemark.operators import cards as C
from tidemark.operators import snapshot as N
from tests.fixtures import card, landed, objects, ts, with_usd

SNAP = "20250717T080000"

# (body, expected usd or None when skipped, expected reject reason or None)
CASES = [
    (card(), 1.5, None),
    (card(prices=...), None, None),
    (card(prices={}), None, None),
    (card(prices={"usd": None, "eur": "1.0"}), None, None),
    (card(prices=None), None, None),
    (card(prices="x"), None, "bad_prices"),
    (with_usd("0.00"), 0.0, None),
    (with_usd("-1"), -1.0, None),
    (with_usd(2.5), 2.5, None),
    (with_usd(" 2.5 "), 2.5, None),
    (with_usd("1e3"), 1000.0, None),
    (with_usd(""), None, "bad_usd"),
    (with_usd("abc"), None, "bad_usd"),
    (with_usd("1,000"), None, "bad_usd"),
    (with_usd("1.5d"), None, "bad_usd"),
    (with_usd("nan"), None, "bad_usd"),
    (with_usd("inf"), None, "bad_usd"),
    (with_usd("1e999"), None, "bad_usd"),
    (with_usd("1_000"), None, "bad_usd"),
    (with_usd(True), None, "bad_usd"),
    (card(name=...), None, "missing_name"),
    (card(name=..., prices=...), None, None),
    (card(rarity=..., prices={"usd": "n/a"}), None, "missing_rarity"),
    (card(name=None), 1.5, None),
    (card(set=None, collector_number="12a"), 1.5, None),
]


@pytest.fixture()
def one_snapshot(spark):
    files = landed(spark, [(1, SNAP, "u1", 0, "array", ts(17), 10)])
    objs = objects(spark, [(1, i, body) for i, (body, _, _) in enumerate(CASES)])
    return objs, files


def test_accepted_rows_and_values(one_snapshot):
    objs, files = one_snapshot
    got = {r.pos: r.usd for r in N.project_observation(objs, files).collect()}
    want = {i: usd for i, (_, usd, reason) in enumerate(CASES) if usd is not None and reason is None}
    assert got == want


def test_reject_reasons(one_snapshot):
    objs, files = one_snapshot
    got = {r.pos: r.reason for r in N.quarantine_rejects(objs, files).collect()}
    want = {i: reason for i, (_, _, reason) in enumerate(CASES) if reason}
    assert got == want


def test_kept_skipped_rejected_partition_the_input(one_snapshot):
    objs, files = one_snapshot
    kept = N.price_snapshot(objs, files).count()
    rejected = N.quarantine_rejects(objs, files).count()
    priced = C.filter_priced(objs).count()
    skipped = len(CASES) - priced
    bad_prices = sum(1 for _, _, r in CASES if r == "bad_prices")
    assert kept + rejected + skipped - bad_prices == len(CASES)


def test_text_fields_are_copied_unchanged(spark):
    files = landed(spark, [(1, SNAP, "u1", 0, "array", ts(17), 10)])
    body = card(name="Orla, Tide \"Warden\" ", collector_number="3★", id="c2")
    row = N.price_snapshot(objects(spark, [(1, 0, body)]), files).first()
    assert row.name == "Orla, Tide \"Warden\" "
    assert row.collector_number == "3★"
    assert row.timestamp == "17/07/2025, 08:00:00"


def test_a_cut_off_body_sets_the_whole_snapshot_aside(spark):
    files = landed(spark, [(1, SNAP, "u1", 0, "array", ts(17), 10),
                           (2, SNAP, "u1", 1, "array", ts(17), 10),
                           (3, "20250718T080000", "u2", 0, "array", ts(18), 10)])
    objs = objects(spark, [(1, 0, card()), (2, 0, card(id="c2")), (2, 1, card()[:25]),
                           (3, 0, card(id="c3"))])
    rows = N.price_snapshot(objs, files).collect()
    assert [(r.snapshot_id, r.id) for r in rows] == [("20250718T080000", "c3")]
    assert N.quarantine_rejects(objs, files).count() == 0
    health = {r.snapshot_id: r.corrupt for r in N.check_snapshot_files(objs, files).collect()}
    assert health == {SNAP: True, "20250718T080000": False}


def test_a_repeated_landing_counts_once_and_repeated_objects_repeat(spark):
    files = landed(spark, [(1, SNAP, "u1", 0, "array", ts(17, 9), 10),
                           (2, SNAP, "u1", 0, "array", ts(18, 9), 10)])
    objs = objects(spark, [(1, 0, card()), (1, 1, card()), (2, 0, card()), (2, 1, card())])
    rows = N.price_snapshot(objs, files).collect()
    assert len(rows) == 2
    dup = N.duplicate_cards_in_snapshot(objs, files).collect()
    assert [(r.id, r.copies, r.identical) for r in dup] == [("c1", 2, True)]


def test_scan_cards_keeps_absent_apart_from_null(spark):
    files = landed(spark, [(1, SNAP, "u1", 0, "array", ts(17), 10)])
    objs = objects(spark, [(1, 0, card(name=None)), (1, 1, card(name=..., set=...)), (1, 2, "[1, 2]")])
    rows = {r.pos: r for r in C.scan_cards(objs, files).collect()}
    assert rows[0].absent_fields == [] and rows[0].name is None and rows[0].is_object
    assert rows[1].absent_fields == ["name", "set"]
    assert not rows[2].is_object and rows[2].absent_fields is None and rows[2].prices_kind is None
