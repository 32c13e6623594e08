"""Late files taken into a stored history, and forecasts of past closes. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math

from tidemark import jobs
from tidemark.operators import analytics as A
from tidemark.operators import snapshot as N
from tidemark.plans import history_store as HS
from tidemark.plans.repair import repair_late_snapshots
from tests.compare import normalized
from tests.conftest import data_dir
from tests.fixtures import landed, objects, ts, with_usd


def test_late_files_change_only_their_snapshots(spark, scratch):
    days = {day: f"202507{day:02d}T080000" for day in (1, 2, 3, 4)}
    file = lambda n, day, shard, at: (n, days[day], f"u{day}", shard, "array", at, 10)
    in_time = [file(day, day, 0, ts(day)) for day in days]
    late = [file(12, 2, 1, ts(5)),   # a new shard
            file(13, 3, 1, ts(6)),   # cut off, so its snapshot is corrupt
            file(14, 4, 0, ts(7))]   # a copy of a shard that landed in time
    cards = objects(spark, [(day, 0, with_usd("1.5", id=f"c{day}")) for day in days]
                    + [(12, 0, with_usd("2", id="late")), (13, 0, '{"id": "cut'), (14, 0, with_usd("1.5", id="c4"))])
    history = f"{scratch}/history"
    HS.write_partitions(N.price_snapshot(cards, landed(spark, in_time)), history)
    everything = landed(spark, in_time + late)

    def run():
        return sorted(tuple(r)[1:] for r in repair_late_snapshots(spark, cards, everything, history)
                      .orderBy("snapshot_id").collect())

    assert run() == sorted([(0, 1, 1, False), (1, 1, 2, True), (1, 1, 0, True), (1, 1, 1, False)])
    now = lambda: normalized(tuple(r) for r in HS.read_history(spark, history).collect())
    assert now() == normalized(tuple(r) for r in N.price_snapshot(cards, everything).collect())
    assert run() == sorted([(0, 1, 1, False), (1, 2, 2, False), (1, 0, 0, False), (1, 1, 1, False)])


def forecasts(closes):
    return {(r.id, r.date): r.predicted_usd for r in A.backtest_forecast(A.candidate_forecasts(closes)).collect()}


def test_forecasts_know_nothing_of_later_closes(spark):
    start = dt.date(2025, 5, 1)
    price = lambda card, day: 50.0 if (card + day) % 9 == 0 else 2.0 + card + day % 2 * 0.1  # with single wrong prices
    rows = [(f"c{card}", start + dt.timedelta(days=day), price(card, day)) for card in range(8) for day in range(40)]
    rows += [("odd", start, math.inf), ("odd", start + dt.timedelta(days=3), 1.0), ("once", start, 3.0)]
    closes = spark.createDataFrame(rows, "id string, date date, usd double")
    whole, cut = forecasts(closes), start + dt.timedelta(days=25)
    assert len(whole) == 8 * 39 + 1 and all(math.isfinite(p) and p >= 0 for p in whole.values())
    assert forecasts(closes.where(closes.date < cut)) == {k: p for k, p in whole.items() if k[1] < cut}
    late = [(k, p) for k, p in whole.items() if k[0] != "odd" and k[1] >= cut]
    assert sum(p == 50.0 for _, p in late) == 0  # by then a median has won over the last close


def test_backtest_is_no_worse_than_the_last_close(spark):
    rows = jobs.backtest_forecast(spark, data_dir("sf0.01")).where("abs(usd) < double('inf') AND abs(last_usd) < double('inf')").collect()
    error = lambda x, r: abs(math.log(max(x, 0) + 0.01) - math.log(max(r.usd, 0) + 0.01))
    assert rows and sum(error(r.predicted_usd, r) for r in rows) <= sum(error(r.last_usd, r) for r in rows) + 1e-6
