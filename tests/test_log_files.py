"""A CSV log file gives the same records wherever it is divided.  All lines are made up."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from tidemark.plans.files import read_log_file
from tidemark.sources.log_files import read_lines

HEADER = ["timestamp", "name", "id", "collector_number", "set", "rarity", "usd"]
NAMES = ["Fox", 'The "Fox", twice', "two\nlines", "\n\n\"\n", " spaced ", "é★\r\n🎴", '"', "x" * 90]


@pytest.mark.parametrize("part_bytes", [50, 700, 1 << 27])
def test_records_do_not_depend_on_the_parts(spark, scratch, part_bytes):
    rows = [HEADER, *([f"{k:02d}", NAMES[k % 8], f"c{k}", "7", "aaa", "", "1.50"] for k in range(60)), HEADER, ["99", "cut", "c99"]]
    text = io.StringIO()
    csv.writer(text, lineterminator="\n").writerows(rows)
    with open(f"{scratch}/log.csv", "w", newline="") as out:
        out.write(text.getvalue())
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    old = [spark.conf.get(n) for n in names]
    try:
        for n in names:
            spark.conf.set(n, str(part_bytes))
        log = read_log_file(spark, f"{scratch}/log.csv")
        got = {r.line_no: list(r)[:7] for r in log.collect()}
        parts = read_lines(spark, f"{scratch}/log.csv").select(F.count_distinct("part")).first()[0]
    finally:
        for n, value in zip(names, old):
            spark.conf.set(n, value)
    assert got == {k: [v or None for v in row] + [None] * (7 - len(row)) for k, row in enumerate(rows) if k}
    assert (parts > 1) == (part_bytes < 1000)
