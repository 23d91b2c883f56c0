"""Price gaps and lead-lag against plain walks along small made-up trade series."""

import datetime as dt
import random
from collections import defaultdict
from math import log

import pytest

from candlebridge.operators.price_gaps import price_gap_episodes, venue_lead_lag

SCHEMA = "venue string, symbol string, key string, trade_id string, ts timestamp_ntz, price double"
START = dt.datetime(2021, 6, 29, 22)


def made_up_trades(seed: int, n: int, hours: int = 4):
    """Trades of three pairs around midnight, some at equal times, with missing prices."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        venue, name = rng.choice("ab"), rng.choice(["AB", "AB", "AB", "CD"])
        symbol = name if venue == "a" else rng.choice([f"{name[0]}-{name[1]}", f"{name}-"])
        at = START + dt.timedelta(seconds=rng.randrange(hours * 3600) // 20 * 20)
        rows.append((venue, symbol, name, str(i), at, rng.choice([1.0, 1.0, 1.001, 1.003, 1.01, None, 0.0])))
    return rows


def series(rows):
    """Per venue and symbol, the price that each moment's last trade sets."""
    found = defaultdict(dict)
    for venue, symbol, key, trade_id, ts, price in sorted(rows, key=lambda r: (r[4], int(r[3]))):
        if price:
            found[venue, symbol, key][ts] = price
    return found


def pairs_of(found):
    return [(a, b) for a in found for b in found if a[0] == "a" and b[0] == "b" and a[2] == b[2]]


def test_episodes_equal_a_walk_second_by_second(spark):
    rows = made_up_trades(1, 700)
    found, age, expected = series(rows), dt.timedelta(seconds=300), []
    for a, b in pairs_of(found):
        now = open_ = None
        latest = {}
        for second in range(0, 5 * 3600, 20):
            at = START + dt.timedelta(seconds=second)
            for side in (a, b):
                if at in found[side]:
                    latest[side] = (found[side][at], at + age)
            prices = [latest[s][0] for s in (a, b) if s in latest and latest[s][1] > at]
            gap = 2 * abs(prices[0] - prices[1]) / sum(prices) if len(prices) == 2 else 0
            dearer = ("a" if prices[0] > prices[1] else "b") if gap > 0.002 else None
            if dearer != now:
                if now:
                    expected.append((a[1], b[1], open_[0], at, now, open_[1]))
                now, open_ = dearer, [at, gap]
            elif now:
                open_[1] = max(open_[1], gap)
    got = [tuple(r) for r in price_gap_episodes(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(expected) > 20 and any(e[2].date() < e[3].date() for e in expected)
    assert sorted(e[:5] for e in expected) == sorted(g[:5] for g in got)
    assert sorted(e[5] for e in expected) == pytest.approx(sorted(g[5] for g in got))


def test_lead_lag_equals_plain_correlations(spark):
    rows = made_up_trades(2, 3000)
    returns = defaultdict(dict)
    for side, prices in series(rows).items():
        minutes = {}
        for ts, price in prices.items():
            minutes[ts.replace(second=0)] = price
        for m, price in minutes.items():
            before = minutes.get(m - dt.timedelta(minutes=1))
            if before:
                returns[side][m] = log(price / before)
    expected = {}
    for a, b in pairs_of(returns):
        for lag in range(-10, 11):
            x = [(r, returns[b].get(m + dt.timedelta(minutes=lag))) for m, r in returns[a].items()]
            x = [v for v in x if v[1] is not None]
            if len(x) >= 30:
                mean = [sum(v[i] for v in x) / len(x) for i in (0, 1)]
                cov = sum((p - mean[0]) * (q - mean[1]) for p, q in x)
                var = [sum((v[i] - mean[i]) ** 2 for v in x) for i in (0, 1)]
                expected[a[1], b[1], lag] = (len(x), cov / (var[0] * var[1]) ** 0.5)
    got = {(r.symbol_a, r.symbol_b, r.lag): (r.n, r["corr"]) for r in venue_lead_lag(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert expected and got.keys() == expected.keys()
    for k, (n, corr) in expected.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(corr)


def test_venue_b_that_follows_a_minute_later_has_its_peak_at_lag_one(spark):
    rng, price, rows = random.Random(3), 100.0, []
    for m in range(120):
        at = START + dt.timedelta(minutes=m)
        rows.append(("b", "A-B", "AB", str(m), at, price))
        price *= 1 + rng.uniform(-0.01, 0.01)
        rows.append(("a", "AB", "AB", str(m), at, price))
    found = venue_lead_lag(spark.createDataFrame(rows, SCHEMA)).collect()
    assert max(found, key=lambda r: r["corr"]).lag == 1


def test_a_venue_whose_price_never_moves_has_no_correlation(spark):
    rows = []
    for m in range(60):
        at = START + dt.timedelta(minutes=m)
        rows += [("a", "AB", "AB", str(m), at, 100.0 + m % 7), ("b", "A-B", "AB", str(m), at, 100.0)]
    found = venue_lead_lag(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.lag, r.n) for r in found) == [(lag, 59 - abs(lag)) for lag in range(-10, 11)]
    assert {r["corr"] for r in found} == {None}
