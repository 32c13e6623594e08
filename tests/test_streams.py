"""Landing streams decode each arriving file once and build on what they kept of earlier ones.  All rows are made up."""

from __future__ import annotations

import glob
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.fixtures import card, landed, objects, ts
from tidemark.plans.history_store import read_history
from tidemark.streaming.arrivals import take_in
from tidemark.streaming.landing import append_landing, landed_records, read_landing

ONE, TWO = "20250701T080000", "20250702T080000"


def price(card_id: str, usd: str) -> str:
    return card(id=card_id, prices={"usd": usd})


# Files that arrive before each start: (file, snapshot, shard, landed on day, bodies).  Shard 0 of the first snapshot lands
# twice; the second snapshot turns out corrupt in the end.
ARRIVALS = [
    [(1, ONE, 0, 1, [price("a", "1.00"), price("b", "5.00")])],
    [(2, TWO, 0, 2, [price("a", "2.00")]), (3, ONE, 0, 2, [price("a", "1.00"), price("b", "5.00")])],
    [(4, ONE, 1, 3, [price("c", "3.00"), card(prices=[])]), (5, ONE, 2, 3, [])],
    [(6, TWO, 1, 4, ['{"id": '])],
]


def after_each_arrival(spark, scratch, run, look):
    """What ``look`` finds after each start.  Files that were consumed leave the landing folder before the next arrive."""
    seen = []
    for k, files in enumerate(ARRIVALS):
        rows = landed(spark, [(f, run_id, "u", shard, "array", ts(day), 1) for f, run_id, shard, day, _ in files])
        cards = objects(spark, [(f, i, body) for f, *_, bodies in files for i, body in enumerate(bodies)])
        append_landing(landed_records(cards, rows), f"{scratch}/landing")
        run(f"{scratch}/landing", f"{scratch}/checkpoint")
        seen.append(sorted(tuple(r) for r in look().collect()))
        shutil.rmtree(f"{scratch}/landing")
    return seen


def test_results_are_settled_once_for_all_batches_and_again_after_a_failure(spark, scratch):
    files = landed(spark, [(f, run_id, "u", f, "array", ts(2), 1) for f, run_id in ((1, ONE), (2, ONE), (3, TWO))])
    cards = objects(spark, [(f, 0, price("a", "1.00")) for f in (1, 2, 3)])
    append_landing(landed_records(cards, files).repartition(3, "file_id"), f"{scratch}/landing")
    calls = []

    def settle(found, first, last):
        calls.append((sorted((s["snapshot_id"], s["rows"]) for s in found), first, last))
        if len(calls) == 1:
            raise OSError("made up: the results could not be written")

    with pytest.raises(OSError):
        take_in(spark, f"{scratch}/landing", f"{scratch}/checkpoint", settle, files_per_batch=1)
    for _ in range(2):  # the second start finds nothing left to do
        take_in(spark, f"{scratch}/landing", f"{scratch}/checkpoint", settle, files_per_batch=1)
    batches = len(spark.read.parquet(f"{scratch}/landing").inputFiles())
    assert batches > 1
    assert calls == [([(ONE, 2), (TWO, 1)], 0, batches - 1)] * 2


def test_a_large_landed_file_is_read_by_many_tasks(spark, scratch):
    noise = F.expr("array_join(transform(sequence(1, 16), i -> sha2(concat(id, ' ', i), 256)), '')")
    cards = spark.range(0, 12_000, 1, 1).select(F.lit(1).alias("file_id"), F.col("id").alias("pos"),
                                                F.concat(F.lit('{"id": "'), noise, F.lit('"}')).alias("body"))
    append_landing(landed_records(cards, landed(spark, [(1, ONE, "u", 0, "array", ts(1), 1)])), f"{scratch}/landing")
    read = read_landing(spark, f"{scratch}/landing").groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(read) > 1 and sum(r["count"] for r in read) == 12_000


def test_landed_bodies_are_written_without_dictionary(spark, scratch):
    rows = landed(spark, [(1, ONE, "u", 0, "array", ts(1), 1)])
    append_landing(landed_records(objects(spark, [(1, k, price("a", "1.00")) for k in range(50)]), rows), f"{scratch}/landing")
    for file in glob.glob(f"{scratch}/landing/*/*.parquet"):
        group = pq.ParquetFile(file).metadata.row_group(0)
        columns = [group.column(i) for i in range(group.num_columns)]
        assert not any(c.has_dictionary_page for c in columns if c.path_in_schema == "body")
