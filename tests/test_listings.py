"""Listing parsing, pair matching, listing history and pair draws.

All listing bodies here are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from candlebridge.operators import symbols
from candlebridge.sources import listing_ingest, listing_response_report, scan_instruments, scan_markets

REQ_SCHEMA = (
    "request_id long, venue string, endpoint string, symbol string, requested_at timestamp_ntz, "
    "range_start timestamp_ntz, range_end timestamp_ntz, row_limit int, http_status int, row_count int, body string"
)


def _market(names, active=True):
    return json.dumps({n: {"id": n.replace("/", ""), "symbol": n, "base": n.split("/")[0],
                           "quote": n.split("/")[1], "active": active} for n in names})


def _instruments(names, state="live"):
    return json.dumps([{"instrument_id": n, "base_currency": n.split("-")[0], "quote_currency": n.split("-")[1],
                        "tick_size": "0.001", "state": state} for n in names])


def _requests(spark, rows):
    full = [(i, v, e, None, t, None, None, None, s, None, b) for i, v, e, t, s, b in rows]
    return spark.createDataFrame(full, REQ_SCHEMA)


D1, D2, D3 = dt.datetime(2021, 1, 1, 6), dt.datetime(2021, 2, 1, 6), dt.datetime(2021, 3, 1, 6)


def test_common_pairs_match_on_the_key(spark):
    req = _requests(spark, [
        (1, "a", "markets", D1, 200, _market(["ZEC/BTC", "ETH/BTC"])),
        (2, "b", "instruments", D1, 200, _instruments(["ZEC-BTC", "OKB-BTC"])),
    ])
    rows = symbols.common_symbols(listing_ingest(req)).collect()
    assert [(r.symbol_a, r.key, r.symbol_b) for r in rows] == [("ZEC/BTC", "ZECBTC", "ZEC-BTC")]


def test_colliding_keys_give_every_match(spark):
    req = _requests(spark, [
        (1, "a", "markets", D1, 200, _market(["AB/C", "A/BC"])),
        (2, "b", "instruments", D1, 200, _instruments(["AB-C"])),
    ])
    listings = listing_ingest(req)
    assert symbols.common_symbols(listings).count() == 2
    col = symbols.symbol_collisions(listings).collect()
    assert sorted(r.native_symbol for r in col) == ["A/BC", "AB/C"] and col[0].names == 2


def test_split_listing_and_bad_bodies(spark):
    req = _requests(spark, [
        (1, "a", "markets", D1, 200, _market(["X/Y"])),
        (2, "a", "markets", D1 + dt.timedelta(seconds=5), 200, _market(["Z/Y"], active=False)),
        (3, "a", "markets", D1 + dt.timedelta(seconds=9), 500, '{"code":-1,"msg":"busy"}'),
        (4, "b", "instruments", D1, 200, '{"error_code":"30008"}'),
        (5, "b", "instruments", D1, 200, "<html>bad gateway</html>"),
        (6, "b", "instruments", D1, 200, _instruments(["X-Y"])),
    ])
    rows = {(r.venue, r.native_symbol): r.active for r in listing_ingest(req).collect()}
    assert rows == {("a", "X/Y"): True, ("a", "Z/Y"): False, ("b", "X-Y"): True}
    assert scan_markets(req).count() == 2 and scan_instruments(req).count() == 1
    report = {r.venue: (r.failed, r.unparsable) for r in listing_response_report(req).collect()}
    assert report == {"a": (1, 0), "b": (0, 2)}


def _three_dates(spark):
    return _requests(spark, [
        (1, "a", "markets", D1, 200, _market(["X/Y", "Z/Y"])),
        (2, "a", "markets", D2, 200, _market(["X/Y"]) [:-1] + ", " + _market(["W/Y"], active=False)[1:]),
        (3, "a", "markets", D3, 200, _market(["X/Y", "W/Y"])),
    ])


def test_listing_changes(spark):
    got = {(r.listing_date.month, r.native_symbol, r.change) for r in symbols.listing_changes(listing_ingest(_three_dates(spark))).collect()}
    assert got == {(2, "Z/Y", "removed"), (2, "W/Y", "added"), (3, "W/Y", "reactivated")}


def test_history_merge_equals_rebuild(spark):
    listings = listing_ingest(_three_dates(spark))
    full = symbols.listing_history(listings)
    first_two = symbols.listing_history(listings.where(F.col("listing_date") < dt.date(2021, 3, 1)))
    merged = symbols.merge_listing_history(first_two, listings.where(F.col("listing_date") == dt.date(2021, 3, 1)))
    cols = ["venue", "native_symbol", "key", "active", "valid_from", "valid_to"]
    assert sorted(map(tuple, full.select(cols).collect())) == sorted(map(tuple, merged.select(cols).collect()))
    rows = {(r.native_symbol, r.active): (r.valid_from.month, r.valid_to and r.valid_to.month) for r in full.collect()}
    assert rows == {("X/Y", True): (1, None), ("Z/Y", True): (1, 2), ("W/Y", False): (2, 3), ("W/Y", True): (3, None)}


def test_draws_are_reproducible_and_fail_when_short(spark):
    pairs = spark.createDataFrame([(f"K{i}", f"K{i}/Y", f"K{i}-Y") for i in range(20)], "key string, symbol_a string, symbol_b string")
    one = [r.key for r in symbols.draw_pairs(pairs, 3, seed=7).collect()]
    again = [r.key for r in symbols.draw_pairs(pairs.repartition(5).orderBy(F.desc("key")), 3, seed=7).collect()]
    assert sorted(one) == sorted(again) and len(set(one)) == 3
    assert symbols.draw_pairs(pairs, 20, seed=1).count() == 20
    with pytest.raises(ValueError):
        symbols.draw_pairs(pairs, 21, seed=1)
