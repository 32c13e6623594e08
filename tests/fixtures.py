"""Small hand-built landed tables with odd rows.

All card names, ids, prices and URLs here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

LANDED_DDL = ("file_id bigint, snapshot_id string, download_uri string, shard int, layout string, "
              "landed_at timestamp, byte_size bigint")
OBJECTS_DDL = "file_id bigint, pos int, body string"

BASE_CARD = {"id": "c1", "name": "Ember Fox", "collector_number": "007", "set": "aaa",
             "rarity": "rare", "prices": {"usd": "1.50", "eur": "1.20"}, "lang": "en"}


def card(**changes) -> str:
    """The base card with members replaced; a value of ... removes the member."""
    c = json.loads(json.dumps(BASE_CARD))
    for k, v in changes.items():
        if v is ...:
            c.pop(k, None)
        else:
            c[k] = v
    return json.dumps(c, ensure_ascii=False)


def with_usd(usd, **changes) -> str:
    return card(prices={"usd": usd, "eur": "1.20"}, **changes)


def landed(spark: SparkSession, rows):
    return spark.createDataFrame(rows, LANDED_DDL)


def objects(spark: SparkSession, rows):
    return spark.createDataFrame(rows, OBJECTS_DDL)


def ts(day: int, hour: int = 8, minute: int = 30) -> dt.datetime:
    return dt.datetime(2025, 7, day, hour, minute)
