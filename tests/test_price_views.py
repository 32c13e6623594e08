"""price_drawdown and stale_prices against brute-force walks over each card's daily closes."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tidemark import jobs
from tidemark.operators import analytics as A
from tests.conftest import data_dir


def brute_drawdown(rows):
    """rows: (id, date, usd). Returns {id: (peak_date, peak_usd, trough_date, trough_usd, drawdown)}."""
    by_id: dict = {}
    for i, d, u in rows:
        if u is not None:
            by_id.setdefault(i, []).append((d, u))
    out = {}
    for i, series in by_id.items():
        series.sort()
        best = None
        peak_usd, peak_date = None, None
        for d, u in series:
            if peak_usd is None or u > peak_usd:
                peak_usd, peak_date = u, d
            if peak_usd > 0 and u < peak_usd:
                dd = (u - peak_usd) / peak_usd
                if best is None or dd < best[4]:
                    best = (peak_date, peak_usd, d, u, dd)
        if best is not None:
            out[i] = best
    return out


def as_dict(df):
    return {r["id"]: (r["peak_date"], r["peak_usd"], r["trough_date"], r["trough_usd"], r["drawdown"])
            for r in df.collect()}


def same(a, b):
    assert a.keys() == b.keys()
    for k in a:
        x, y = a[k], b[k]
        assert x[:4] == y[:4], (k, x, y)
        assert math.isclose(x[4], y[4], rel_tol=1e-12), (k, x, y)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drawdown_equals_brute_force(spark, scale):
    base = data_dir(scale)
    closes = jobs.daily_close_price(spark, base).select("id", "date", "usd")
    want = brute_drawdown([tuple(r) for r in closes.collect()])
    got = as_dict(jobs.price_drawdown(spark, base))
    assert want, "the tables should hold falling prices"
    same(got, want)


def test_drawdown_ties_and_odd_series(spark):
    d = lambda n: dt.date(2025, 7, n)
    rows = [
        # equal highs: the peak is the earliest day that reached it; equal falls: the earliest trough
        ("a", d(1), 4.0), ("a", d(2), 4.0), ("a", d(3), 2.0), ("a", d(4), 4.0), ("a", d(5), 2.0),
        # only rises: no row
        ("b", d(1), 1.0), ("b", d(2), 2.0),
        # a zero peak gives no ratio, then a positive peak does
        ("c", d(1), 0.0), ("c", d(2), 0.0), ("c", d(3), 5.0), ("c", d(4), 1.0),
        # a null close is skipped
        ("e", d(1), 3.0), ("e", d(2), None), ("e", d(3), 1.5),
        # one close only
        ("f", d(1), 7.0),
    ]
    closes = spark.createDataFrame(rows, "id string, date date, usd double")
    got = as_dict(A.price_drawdown(closes))
    same(got, brute_drawdown(rows))
    assert got["a"][:4] == (d(1), 4.0, d(3), 2.0)
    assert set(got) == {"a", "c", "e"}


def brute_stale(rows, min_closes):
    by_id: dict = {}
    for i, d, u in rows:
        by_id.setdefault(i, []).append((d, u))
    out = {}
    for i, series in by_id.items():
        series.sort()
        last_usd = series[-1][1]
        run = []
        for d, u in reversed(series):
            if u != last_usd:
                break
            run.append(d)
        if len(run) >= min_closes:
            out[i] = (last_usd, min(run), max(run), len(run))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stale_prices_equal_brute_force(spark, scale):
    base = data_dir(scale)
    closes = jobs.daily_close_price(spark, base).select("id", "date", "usd")
    want = brute_stale([tuple(r) for r in closes.collect()], 7)
    got = {r["id"]: (r["usd"], r["since"], r["last_close"], r["closes"])
           for r in jobs.stale_prices(spark, base).collect()}
    assert got == want


def test_stale_prices_final_run_only(spark):
    d = lambda n: dt.date(2025, 7, n)
    rows = ([("a", d(n), 2.0) for n in range(1, 4)] + [("a", d(n), 3.0) for n in range(4, 7)]
            + [("b", d(n), 1.0) for n in (1, 2, 5, 9)]   # missing days do not break a run
            + [("c", d(n), 1.0) for n in range(1, 5)] + [("c", d(5), 1.5)])
    closes = spark.createDataFrame(rows, "id string, date date, usd double")
    got = {r["id"]: tuple(r)[1:] for r in A.stale_prices(closes, min_closes=3).collect()}
    assert got == {"a": (3.0, d(4), d(6), 3), "b": (1.0, d(1), d(9), 4)}
