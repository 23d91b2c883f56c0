"""Stored tables, time ranges, and reports that compare them with the jobs they build on."""

import datetime as dt
import os

from pyspark.sql import functions as F

from candlebridge.operators import anomalies
from candlebridge.plans import candles, listings, quality, trades
from candlebridge.sources import Landed


def _same(a, b):
    cols = a.columns
    return a.exceptAll(b.select(*cols)).isEmpty() and b.select(*cols).exceptAll(a).isEmpty()


def test_every_landed_row_is_either_clean_or_rejected(spark, scratch, monkeypatch):
    # Made-up landings with one fault each.
    at = dt.datetime(2021, 6, 1, 12)
    requests = [(1, "a", "candles", "A/B", 200, at), (2, "a", "candles", "A/B", 500, at), (3, "a", "candles", "C/D", 200, at), (4, "b", "candles", "A/B", 200, at)]
    ms = int((at - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    good, inf = (2.0, 3.0, 1.0, 2.0, 5.0), float("inf")
    rows = [
        (1, "A/B", ms, *good), (1, "A/B", ms, *good), (2, "A/B", ms, *good), (3, "A/B", ms, *good), (4, "A/B", ms, *good), (9, "A/B", ms, *good),
        (1, "A/B", ms + 1, *good), (1, "A/B", ms - 1, None, 3.0, 1.0, 2.0, 5.0), (1, "A/B", ms - 2, 2.0, inf, 1.0, 2.0, 5.0),
        (1, "A/B", ms - 3, 0.0, 3.0, 0.0, 2.0, -1.0), (1, "A/B", ms - 4, 2.0, 1.5, 1.0, 1.0, 5.0), (1, "A/B", ms - 5, None, 1.0, 2.0, None, 0.0),
    ]
    requests = spark.createDataFrame(requests, "request_id long, venue string, endpoint string, symbol string, http_status int, requested_at timestamp_ntz")
    bars = spark.createDataFrame(rows, "request_id long, symbol string, open_time_ms long, open double, high double, low double, close double, volume double")
    landed = Landed(requests, bars, None, None, None)
    monkeypatch.setattr(quality.Landed, "read", lambda *_: landed)
    monkeypatch.setattr(quality, "_landed_tables", lambda _: {"intraday_bars": bars})
    found = {(r.request_id, int(r.item) - ms, r.reason) for r in quality.landing_quarantine(spark, "", f"{scratch}/out").collect()}
    assert found == {
        (2, 0, "no_request"), (3, 0, "wrong_symbol"), (4, 0, "no_request"), (9, 0, "no_request"), (1, 1, "future"), (1, -1, "bad_value"),
        (1, -2, "bad_value"), (1, -3, "not_positive"), (1, -4, "bad_range"), (1, -5, "bad_value"), (1, -5, "bad_range"),
    }
    clean, rejected = (spark.read.parquet(f"{scratch}/out/{part}/intraday_bars") for part in ("clean", "rejected"))
    assert clean.count() == 1 and _same(clean.unionByName(rejected.drop("reasons")), bars.distinct())


def test_adjoining_ranges_share_no_candle_and_miss_none(spark, data_root):
    folder = f"{data_root}/sf0.001"
    every = candles.filter_time_range(spark, folder, None, None)
    edge = every.where("venue = 'a'").agg(F.percentile_approx("ts", 0.5)).first()[0]
    before, after = candles.filter_time_range(spark, folder, None, edge), candles.filter_time_range(spark, folder, edge, None)
    assert before.agg(F.max("ts")).first()[0] < edge == after.agg(F.min("ts")).first()[0]
    assert _same(every, before.unionByName(after))
    assert candles.filter_time_range(spark, folder, edge, edge).isEmpty()
    assert candles.filter_time_range(spark, folder, edge, edge + dt.timedelta(microseconds=1)).count() > 0


def test_reconciliation_has_a_row_per_traded_bar(spark, data_root):
    found = trades.trade_candle_reconciliation(spark, f"{data_root}/sf0.001")
    total = trades.trade_bars_hourly(spark, f"{data_root}/sf0.001").where("venue = 'a'").agg(F.sum("trades")).first()[0]
    assert found.dropDuplicates(["key", "open_time"]).agg(F.sum("trades")).first()[0] == total


def test_ambiguous_keys_have_all_their_pairs(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pairs = listings.common_symbols(spark, folder).toPandas()
    want = pairs[pairs.duplicated("key", keep=False)]
    got = candles.pair_key_ambiguity_report(spark, folder).toPandas()
    assert sorted(zip(got.symbol_a, got.symbol_b)) == sorted(zip(want.symbol_a, want.symbol_b))


def test_an_abnormal_last_close_waits_for_the_next_open(spark):
    # Made-up prices: both venues agree but for the last close.
    rows = [("AB", "A/B", "A-B", dt.date(2020, 1, 1) + dt.timedelta(d), *[1.0] * 8, 900.0 if d == 99 else 1.0, 1.0) for d in range(101)]
    names = "key string, symbol_a string, symbol_b string, day date, " + ", ".join(f"{f}_{v} double" for v in "ab" for f in ("open", "high", "low", "close", "volume"))
    days = lambda n: anomalies.smooth_anomalies(spark.createDataFrame(rows[:n], names), settled_only=True)
    assert days(100).agg(F.max("day")).first()[0] == rows[98][3]
    assert days(101).where(F.col("day") == rows[99][3]).first().close_b == 1.0
