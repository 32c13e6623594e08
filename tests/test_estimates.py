"""Approximate and statistical queries checked against exact or brute-force answers."""

from __future__ import annotations

import collections
import datetime as dt
import math

from tidemark import jobs
from tidemark.operators import analytics as A
from tests.conftest import data_dir


def test_approx_distinct_cards_within_two_percent(spark):
    base = data_dir("sf0.01")
    got = {r.snapshot_id: r.distinct_ids for r in jobs.approx_distinct_cards(spark, base).collect()}
    from tidemark.operators import snapshot as N
    from pyspark.sql import functions as F
    exact = {r.snapshot_id: r.n for r in N.member_objects(*jobs._in(spark, base), include_corrupt=True)
             .groupBy("snapshot_id").agg(F.count_distinct("id").alias("n")).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.02 * v


def test_rarity_quantiles_rank_error(spark):
    base = data_dir("sf0.01")
    rows = jobs.price_snapshot(spark, base).select("snapshot_id", "rarity", "usd").collect()
    groups = collections.defaultdict(list)
    for r in rows:
        groups[(r.snapshot_id, r.rarity)].append(r.usd)
    got = jobs.rarity_price_quantiles(spark, base).collect()
    assert len(got) == len(groups)
    for g in got:
        vals = sorted(groups[(g.snapshot_id, g.rarity)])
        n = len(vals)
        assert g.rows == n
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            exact_rank = next(i + 1 for i, x in enumerate(vals) if i + 1 >= q * n)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            dist = 0 if lo <= exact_rank <= hi else min(abs(exact_rank - lo), abs(exact_rank - hi))
            assert dist <= max(1, 0.01 * n), (g, q)


def test_top_names_by_rows_heavy_hitters(spark):
    base = data_dir("sf0.01")
    rows = jobs.price_snapshot(spark, base).select("name").collect()
    counts = collections.Counter(r.name for r in rows if r.name is not None)
    n_all = len(rows)
    got = {r.name: r.est_rows for r in jobs.top_names_by_rows(spark, base).collect()}
    assert len(got) <= 20
    kth = sorted(counts.values(), reverse=True)[19]
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.001 * n_all
        assert counts[name] >= kth - 0.002 * n_all
    for name, c in counts.items():
        if c > kth + 0.002 * n_all:
            assert name in got


def test_smoothed_price_equals_recursion(spark):
    base = data_dir("sf0.01")
    closes = jobs._closes(spark, base)
    got = {(r.id, r.date): r.smoothed for r in A.smoothed_price(closes).collect()}
    series = collections.defaultdict(list)
    for r in closes.collect():
        series[r.id].append((r.date, r.usd))
    for cid, xs in series.items():
        s = None
        for d, u in sorted(xs):
            s = u if s is None else 0.3 * u + 0.7 * s
            assert math.isclose(got[(cid, d)], s, rel_tol=1e-9, abs_tol=1e-9)


def test_smoothed_price_long_series(spark):
    # a made-up card with 1,300 daily closes
    start = dt.date(2020, 1, 1)
    data = [("x", start + dt.timedelta(days=i), float(1 + (i * 7919) % 97)) for i in range(1300)]
    closes = spark.createDataFrame(data, "id string, date date, usd double")
    got = sorted((r.date, r.smoothed) for r in A.smoothed_price(closes).collect())
    s = None
    for (d, u), (gd, gs) in zip([(d, u) for _, d, u in data], got):
        s = u if s is None else 0.3 * u + 0.7 * s
        assert gd == d and math.isclose(gs, s, rel_tol=1e-9)


def test_forecast_meets_quality_bound(spark):
    base = data_dir("sf0.01")
    closes = jobs._closes(spark, base).collect()
    cutoff, target = dt.date(2025, 7, 29), dt.date(2025, 7, 30)
    last = {}
    actual = {}
    for r in sorted(closes, key=lambda r: r.date):
        if r.date <= cutoff:
            last[r.id] = r.usd
        if r.date == target:
            actual[r.id] = r.usd
    targets = {i for i in actual if i in last}
    pred = {r.id: r.predicted_usd for r in jobs.forecast_next_price(spark, base).collect()}
    assert set(pred) == targets
    assert all(p >= 0 for p in pred.values())
    err = lambda p, a: abs(math.log(p + 0.01) - math.log(a + 0.01))
    ok = [i for i in targets if actual[i] + 0.01 > 0 and last[i] + 0.01 > 0]
    model = sum(err(pred[i], actual[i]) for i in ok) / len(ok)
    naive = sum(err(max(last[i], 0.0), actual[i]) for i in ok) / len(ok)
    assert model <= 1.05 * naive
