"""Structure changes between snapshots of made-up cards."""

from __future__ import annotations

from tests.fixtures import landed, objects, ts
from tidemark.operators.schema_drift import schema_drift

DAYS = ["20250701T080000", "20250702T080000", "20250703T080000", "20250704T080000"]
BODIES = [
    ['{"id":"a","n":1,"p":{"usd":"1"},"f":["x"]}', '{"id":"b","n":-2.5e3,"p":{"usd":null},"f":[]}', '{"id":"a","n":1,"p":{"usd":"1"},"f":["x"]}'],
    ['{"f":["y"],"p":{"usd":"2: \\"3"},"n":12,"id":"c"}', '{"id":"b","n":3,"p":{},"f":[{"k,1":[true]}]}'],
    ['{"id":"b"'],  # cut off, so this snapshot doesn't count
    ['{"id":"a","N":1,"p":null,"f":["x"]}'],
]


def test_members_that_appear_vanish_or_change(spark, scratch):
    files = landed(spark, [(k, day, "u", 0, "array", ts(k + 1), 1) for k, day in enumerate(DAYS)])
    rows = objects(spark, [(k, pos, body) for k, bodies in enumerate(BODIES) for pos, body in enumerate(bodies)])
    got = {(r.snapshot_id[6:8], r.path): (r.change, r.old_types, r.new_types) for r in schema_drift(rows, files, f"{scratch}/levels").collect()}
    assert got == {
        ("02", "/p/usd"): ("retyped", ["null", "string"], ["absent", "string"]),
        ("02", "/f/[]"): ("retyped", ["string"], ["object", "string"]),
        ("02", "/f/[]/k,1"): ("appeared", [], ["array"]),
        ("02", "/f/[]/k,1/[]"): ("appeared", [], ["boolean"]),
        ("04", "/n"): ("vanished", ["number"], []),
        ("04", "/N"): ("appeared", [], ["number"]),
        ("04", "/p"): ("retyped", ["object"], ["null"]),
        ("04", "/p/usd"): ("vanished", ["absent", "string"], []),
        ("04", "/f/[]"): ("retyped", ["object", "string"], ["string"]),
        ("04", "/f/[]/k,1"): ("vanished", ["array"], []),
        ("04", "/f/[]/k,1/[]"): ("vanished", ["boolean"], []),
    }
