"""Jobs that look at what is missing, what later fetches changed, and what is published."""

import datetime as dt
from bisect import bisect_right

import pandas as pd
import pytest
from frames import assert_same_rows
from pyspark.sql import functions as F

from candlebridge.functions import differs
from candlebridge.operators import quality, trades
from candlebridge.plans import candles, listings, store, trades as trade_jobs


def test_refetch_plan_against_a_walk_over_all_slots(spark, data_root):
    folder = f"{data_root}/sf0.01"
    latest = pd.read_parquet(f"{folder}/api_requests.parquet").requested_at.max()
    listed = listings.listing_ingest(spark, folder).toPandas()
    newest = listed[listed.listing_date == listed.groupby("venue").listing_date.transform("max")]
    active = set(newest[newest.active.eq(True)][["venue", "native_symbol"]].itertuples(index=False, name=None))
    want = []
    tables = [
        ("a", candles.intraday_bar_ingest(spark, folder), "symbol", "open_time", 4, 500),
        ("b", candles.daily_candle_ingest(spark, folder), "instrument_id", "candle_ts", 24, 200),
    ]
    for venue, table, name, time, hours, page in tables:
        step = pd.Timedelta(hours=hours)
        for symbol, rows in table.select(name, time, "is_final").toPandas().groupby(name):
            done, slot, begun = set(rows[time][rows.is_final]), rows[time].min(), None
            while slot + step <= latest and (slot <= rows[time].max() or (venue, symbol) in active):
                if slot not in done:
                    if begun is None or slot >= begun + page * step:
                        want.append([venue, symbol, slot, None, 0])
                        begun = slot
                    want[-1][3:] = [slot + step, want[-1][4] + 1]
                slot += step
    got = candles.refetch_plan(spark, folder)
    assert len(want) > 10
    assert_same_rows(got.toPandas(), pd.DataFrame(want, columns=got.columns), ["venue", "symbol", "range_start"])


def test_pages_begin_at_due_slots(spark):
    pages = lambda slots: [tuple(p) for p in spark.range(1).select(quality._pages(F.lit(slots).cast("array<bigint>"), 10).alias("p")).first().p]
    assert pages([0, 9, 10, 25]) == [(0, 9, 2), (10, 10, 1), (25, 25, 1)]
    assert pages([]) == []


def test_restatements_compare_two_runs(spark, data_root):
    folder = f"{data_root}/sf0.01"
    latest = spark.read.parquet(f"{folder}/api_requests.parquet").agg(F.max("requested_at")).first()[0]
    assert candles.repair_restatements(spark, folder, latest).isEmpty()
    early = latest - dt.timedelta(days=20)
    got = candles.repair_restatements(spark, folder, early).toPandas()
    keys = ["symbol_a", "symbol_b", "day"]
    now = candles.repaired_daily_candles(spark, folder).toPandas().melt(["key", *keys], var_name="field", value_name="value")
    assert len(got) and got.merge(now, on=["key", *keys, "field"]).eval("after == value or (after != after and value != value)").all()


def test_numbers_differ_beyond_a_billionth(spark):
    rows = [(1.0, 1.0 + 1e-10, False), (1.0, 1.00001, True), (None, 1.0, True), (None, None, False), (0.0, 0.0, False), (-1.0, 1.0, True)]
    got = spark.createDataFrame(rows, "a double, b double, want boolean").select(differs("a", "b").alias("got"), "want").collect()
    assert all(r.got == r.want for r in got)


def test_reference_price_is_the_latest_one(spark, data_root):
    table = trade_jobs.trade_ingest(spark, f"{data_root}/sf0.01")
    rows = table.toPandas()
    a = rows[(rows.venue == "a") & rows.price.notna()].assign(number=lambda x: x.trade_id.astype("int64")).sort_values(["ts", "number"])
    quotes = {s: (list(g.ts), list(g.price)) for s, g in a.groupby("symbol")}
    want = {}
    for t in rows[rows.venue == "b"].itertuples():
        times, prices = quotes.get(t.key, ([], []))
        at = bisect_right(times, t.ts)
        if at:
            want[t.symbol, t.trade_id] = (times[at - 1], prices[at - 1])
    got = {(r.symbol, r.trade_id): (r.ref_ts, r.ref_price) for r in trades.with_reference_price(table).collect()}
    assert len(want) > 100 and got == want


def test_reference_ties_and_earlier_hours(spark):
    # Made-up trades: two at one instant, a missing price, and none before the first question.
    at = lambda h, m=0: dt.datetime(2021, 1, 1, h, m)
    rows = [
        ("a", "XY", "XY", "9", at(1), 1.0), ("a", "XY", "XY", "10", at(1), 2.0), ("a", "XY", "XY", "11", at(5), None),
        ("b", "X-Y", "XY", "1", at(0), 5.0), ("b", "X-Y", "XY", "2", at(1), 5.0), ("b", "X-Y", "XY", "3", at(5, 30), None),
        ("b", "x-y", "xy", "4", at(6), 5.0),
    ]
    table = spark.createDataFrame(rows, "venue string, symbol string, key string, trade_id string, ts timestamp_ntz, price double")
    priced = trades.with_reference_price(table)
    assert {r.trade_id: r.ref_price for r in priced.collect()} == {"2": 2.0, "3": 2.0}
    checked = {r.trade_id: r for r in trades.abnormal_trade_prices(priced).collect()}
    assert checked["3"].dev is None and checked["2"].z is None and not checked["2"].abnormal


def test_export_replaces_the_one_before(spark, data_root, scratch):
    folder, small = f"{data_root}/sf0.01", f"{data_root}/sf0.001"
    want = candles.repaired_daily_candles(spark, folder)
    for _ in range(2):
        got = store.repaired_candle_export(spark, folder, scratch)
        assert got.dtypes == want.dtypes
        assert_same_rows(got.toPandas(), want.toPandas(), ["symbol_a", "symbol_b", "day"])
    again = store.repaired_candle_export(spark, small, scratch)
    assert again.count() == candles.repaired_daily_candles(spark, small).count()


@pytest.mark.parametrize("keys", [["007", "7", "Ab", "AB", "a/b=c%", "é", "é"], []])
def test_exported_keys_keep_their_text(spark, data_root, scratch, monkeypatch, keys):
    schema = candles.repaired_daily_candles(spark, f"{data_root}/sf0.001").schema
    rows = spark.createDataFrame([(k, k, k, dt.date(2020, 1, 1), *[None] * 10) for k in keys], schema)
    monkeypatch.setattr(store.anomalies, "repaired_daily_candles", lambda merged: rows)
    got = store.repaired_candle_export(spark, f"{data_root}/sf0.001", scratch)
    assert sorted((r.key, r.symbol_a) for r in got.collect()) == sorted((k, k) for k in keys)


def test_median_of_heavily_tied_values(spark):
    rows = [("x", 2.0)] * 5000 + [("x", 1.0)] * 2500 + [("x", 3.0)] * 2501 + [("y", 1.0)] * 50 + [("y", 4.0)] * 50
    got = {r.g: r.median for r in trades.exact_median(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()}
    assert got == {"x": 2.0, "y": 2.5}


def test_an_ingested_table_is_stored(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    table = candles.intraday_bar_ingest(spark, folder, f"{scratch}/bars")
    assert spark.read.parquet(f"{scratch}/bars").count() == table.count() == candles.CandleInputs(spark, folder).bars().count()
