"""Price levels, stored summaries, reissued cards and the learned forecast, against plain loops.  All cards and prices are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations
from statistics import mean

import numpy as np
import pytest

from tidemark.operators.price_levels import cut_levels, price_level_shifts
from tidemark.operators.reissues import newest_ids, reissued_cards, rejoin_histories
from tidemark.plans.price_summaries import store_summaries, summarize_range

CLOSES = "id string, date date, usd double"


def day(k: int) -> dt.date:
    return dt.date(2025, 6, 1) + dt.timedelta(k)


def cheapest_cut(x):
    """Starts of the levels of the best cut, by trying all of them."""
    def cost(starts):
        parts = [x[a:b] for a, b in zip(starts, [*starts[1:], len(x)])]
        return sum(1 + sum((v - mean(p)) ** 2 for v in p) for p in parts)
    cuts = [(0, *inner) for k in range(len(x)) for inner in combinations(range(1, len(x)), k)]
    least = min(map(cost, cuts))
    return min((c for c in cuts if cost(c) < least + 1e-9), key=lambda c: (len(c), c))


def test_levels_equal_trying_every_cut():
    draw = random.Random(3)
    for n in range(1, 10):
        series = [[draw.choice([0.0, 0.2, 1.0, 1.5, 3.0]) for _ in range(n)] for _ in range(25)]
        for x, numbers in zip(series, cut_levels(np.array(series))):
            assert tuple(np.flatnonzero(np.diff(numbers, prepend=-1))) == cheapest_cut(x), x


def test_level_rows(spark):
    prices = {"steady": [2.0] * 5, "reprinted": [20.0, 21.0, 20.0, 1.0, 1.1, 1.0], "once": [0.0], "odd": [math.inf, -1.0, None, 0.0]}
    rows = [(i, day(2 * k), usd) for i, all_ in prices.items() for k, usd in enumerate(all_)]
    got = sorted(map(tuple, price_level_shifts(spark.createDataFrame(rows, CLOSES)).collect()))
    assert got == [("odd", day(2), day(6), 2, -0.5), ("once", day(0), day(0), 1, 0.0),
                   ("reprinted", day(0), day(4), 3, pytest.approx(61 / 3)), ("reprinted", day(6), day(10), 3, pytest.approx(3.1 / 3)),
                   ("steady", day(0), day(8), 5, 2.0)]
    assert price_level_shifts(spark.createDataFrame([], CLOSES)).count() == 0


def test_summaries_of_any_range_are_close_to_exact(spark, scratch):
    draw = random.Random(5)
    rows = [(draw.choice(["big", "big", "big", None]), f"c{draw.randint(0, 3000)}", round(draw.lognormvariate(0, 2), 2), day(draw.randint(0, 9)))
            for _ in range(20_000)] + [("small", "x", 1.0, day(3)), ("small", "y", 5.0, day(4)), ("small", "y", 7.0, day(4))]
    schema = "`set` string, id string, usd double, date date"
    store_summaries(spark.createDataFrame(rows, schema), scratch + "/days")
    store_summaries(spark.createDataFrame([r for r in rows if r[3] == day(4)], schema), scratch + "/days")  # again: changes nothing
    for first, last in [(0, 9), (3, 4), (4, 4), (20, 30)]:
        chosen = [r for r in rows if day(first) <= r[3] <= day(last)]
        got = {r["set"]: r for r in summarize_range(spark, scratch + "/days", day(first), day(last)).collect()}
        assert set(got) == {r[0] for r in chosen}
        for name, r in got.items():
            prices = sorted(p for s, _, p, _ in chosen if s == name)
            cards = len({i for s, i, _, _ in chosen if s == name})
            assert r.observations == len(prices) and abs(r.cards - cards) <= max(1, .05 * cards)
            for q, usd in ((.5, r.p50), (.9, r.p90)):
                ranks = [k for k, p in enumerate(prices, 1) if p == usd]
                exact = prices[math.ceil(q * len(prices)) - 1]
                low, high = prices.index(exact) + 1, len(prices) - prices[::-1].index(exact)
                assert max(ranks[0] - high, low - ranks[-1], 0) <= max(1, .02 * len(prices))


def nearest_links(members):
    """Old and new ids by comparing all pairs."""
    lives = {}
    for snapshot, i, *card in sorted(members, key=lambda m: m[0]):
        card = None if None in card else (card[0].lower(), *card[1:])
        lives.setdefault(i, [(snapshot, card), None])[1] = (snapshot, card)
    pairs = [(a, b) for a, (_, end) in lives.items() for b, (start, _) in lives.items() if start[0] > end[0] and end[1] and start[1] == end[1]]
    found = []
    for a, b in pairs:
        starts = [lives[y][0][0] for x, y in pairs if x == a]
        ends = [lives[x][1][0] for x, y in pairs if y == b]
        start, end = lives[b][0][0], lives[a][1][0]
        if start == min(starts) and starts.count(start) == 1 and end == max(ends) and ends.count(end) == 1:
            found.append((a, b, start))
    return sorted(found)


def test_reissued_cards_equal_comparing_all_pairs(spark):
    draw, members = random.Random(11), []
    for k in range(150):
        start, card = draw.randint(1, 9), (draw.choice(["Fox", "fox", "Owl", "ÉMU", "ému", None]), draw.choice("ab"), draw.choice("123"), "en")
        members += [(str(s), f"i{k}", *card) for s in range(start, min(9, start + draw.randint(0, 3)) + 1)]
    table = spark.createDataFrame(members, "snapshot_id string, id string, name string, `set` string, collector_number string, lang string")
    want = nearest_links(members)
    assert len(want) > 5
    assert sorted(map(tuple, reissued_cards(table).collect())) == want


def test_histories_follow_chains_of_ids(spark):
    links = spark.createDataFrame([(f"c{k}", f"c{k + 1}", "s") for k in range(6)] + [("x", "y", "s")], "old_id string, new_id string, snapshot_id string")
    assert dict(map(tuple, newest_ids(links).collect())) == {f"c{k}": "c6" for k in range(6)} | {"x": "y"}
    rows = spark.createDataFrame([("c0", 1.0), ("c6", 2.0), ("x", 3.0), ("z", 4.0), (None, 5.0)], "id string, usd double")
    assert sorted(rejoin_histories(rows, links).collect(), key=lambda r: r.usd) == [("c6", 1.0), ("c6", 2.0), ("y", 3.0), ("z", 4.0), (None, 5.0)]
