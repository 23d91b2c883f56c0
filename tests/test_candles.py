"""Daily roll-up, gap filling, alignment and gating on made-up landed rows."""

import datetime as dt

from pyspark.sql import functions as F

from candlebridge.operators import align, ingest, resample, symbols

H = 3_600_000
T0 = 1604851200000  # 2020-11-08 16:00 UTC, the start of session day 2020-11-08


def _requests(spark, ids, at=dt.datetime(2020, 12, 1)):
    return spark.createDataFrame([(i, at) for i in ids], "request_id long, requested_at timestamp_ntz")


def _bars(spark, rows):
    return spark.createDataFrame(
        rows, "request_id long, symbol string, open_time_ms long, open double, high double, low double, close double, volume double"
    )


def test_resample_skips_missing_values(spark):
    bars = _bars(
        spark,
        [
            (1, "A/B", T0, None, 12.0, 9.0, 11.0, 1.0),
            (1, "A/B", T0 + 4 * H, 11.0, 15.0, 10.0, 14.0, 2.0),
            (1, "A/B", T0 + 8 * H, 14.0, 14.0, 8.0, None, 3.0),
        ],
    )
    table = ingest.intraday_bar_ingest(bars, _requests(spark, [1]))
    r = resample.resample_ohlcv(table).collect()[0]
    assert (r.open, r.high, r.low, r.close, r.volume, r.bars) == (11.0, 15.0, 8.0, 14.0, 6.0, 3)
    assert r.session_day == dt.date(2020, 11, 8) and r.key == "AB"


def test_fill_calendar_adds_empty_days(spark):
    day = 24 * H
    bars = _bars(spark, [(1, "A/B", T0, 1.0, 1.0, 1.0, 1.0, 1.0), (1, "A/B", T0 + 2 * day, 2.0, 2.0, 2.0, 2.0, 2.0)])
    daily = resample.resample_ohlcv(ingest.intraday_bar_ingest(bars, _requests(spark, [1])))
    rows = resample.fill_calendar(daily).orderBy("session_day").collect()
    assert [r.session_day for r in rows] == [dt.date(2020, 11, 8), dt.date(2020, 11, 9), dt.date(2020, 11, 10)]
    mid = rows[1]
    assert (mid.open, mid.close, mid.volume, mid.bars) == (None, None, 0.0, 0)


def test_latest_fetch_wins_and_versions_are_counted(spark):
    bars = _bars(
        spark,
        [
            (1, "A/B", T0, 1.0, 2.0, 0.5, 1.5, 10.0),
            (2, "A/B", T0, 1.0, 3.0, 0.5, 2.5, 20.0),
            (2, "A/B", T0, 1.0, 3.0, 0.5, 2.5, 20.0),  # the same request landed twice
            (3, "A/B", T0, 1.0, 3.0, 0.5, 2.5, 20.0),
        ],
    )
    req = spark.createDataFrame(
        [
            (1, dt.datetime(2020, 11, 8, 18)),
            (2, dt.datetime(2020, 11, 9, 1)),
            (3, dt.datetime(2020, 11, 8, 17)),
        ],
        "request_id long, requested_at timestamp_ntz",
    )
    r = ingest.intraday_bar_ingest(bars, req).collect()[0]
    assert (r.close, r.volume, r.versions, r.is_final) == (2.5, 20.0, 2, True)


def test_daily_candles_parse_text_and_count_bad_values(spark):
    candles = spark.createDataFrame(
        [
            (1, "A-B", "2020-11-08T16:00:00.000Z", "1.5", "", "NaN", None, "7"),
            (2, "A-B", "2020-11-08T16:00:00.000Z", "1.6", "2", "1", "1.5", "8"),
        ],
        "request_id long, instrument_id string, candle_time string, open string, high string, low string, close string, volume string",
    )
    req = spark.createDataFrame(
        [(1, dt.datetime(2020, 11, 10)), (2, dt.datetime(2020, 11, 9))], "request_id long, requested_at timestamp_ntz"
    )
    r = ingest.daily_candle_ingest(candles, req).collect()[0]
    assert (r.open, r.high, r.low, r.close, r.volume, r.bad_values, r.is_final) == (1.5, None, None, None, 7.0, 2, True)
    assert r.session_day == dt.date(2020, 11, 8) and r.key == "AB"


def _daily(spark, symbol_col, rows):
    return spark.createDataFrame(
        rows, f"{symbol_col} string, session_day date, open double, high double, low double, close double, volume double"
    )


def test_gate_counts_rows_before_trim(spark):
    pairs = spark.createDataFrame([("AB", "A/B", "A-B"), ("CD", "C/D", "C-D")], "key string, symbol_a string, symbol_b string")
    start = dt.date(2020, 1, 1)
    a = [("A/B", start + dt.timedelta(d), 1.0, 1.0, 1.0, 1.0, 1.0) for d in range(367)] + [
        ("C/D", start + dt.timedelta(d), 1.0, 1.0, 1.0, 1.0, 1.0) for d in range(366)
    ]
    b = [(s.replace("/", "-"), d, o, h, l, c, v) for s, d, o, h, l, c, v in a]
    merged = align.merged_candles(pairs, _daily(spark, "symbol", a), _daily(spark, "instrument_id", b))
    gate = {r.symbol_a: (r.aligned_days, r.eligible) for r in symbols.history_gate(pairs, merged).collect()}
    assert gate == {"A/B": (367, True), "C/D": (366, False)}


def test_wide_panel_keeps_days_all_pairs_share(spark):
    cols = align.ALIGNED_COLS
    rows = []
    for sym, days in [("P1", range(1, 6)), ("P2", range(3, 8)), ("P3", range(4, 10))]:
        for d in days:
            vals = [None] * 10 if (sym, d) == ("P2", 4) else [1.0] * 10
            rows.append((sym, sym, sym, dt.date(2020, 1, d), *vals))
    schema = ", ".join(f"{c} {'date' if c == 'day' else 'string' if c in align.PAIR_COLS else 'double'}" for c in cols)
    repaired = spark.createDataFrame(rows, schema)
    chosen = repaired.select("symbol_a", "symbol_b").distinct()
    days = sorted({r.day.day for r in align.wide_panel(repaired, chosen).collect()})
    assert days == [4, 5]


def test_outer_merge_trims_the_last_two_days(spark):
    pairs = spark.createDataFrame([("AB", "A/B", "A-B")], "key string, symbol_a string, symbol_b string")
    a = [("A/B", dt.date(2020, 1, d), 1.0, 1.0, 1.0, 1.0, 5.0) for d in range(1, 6)]
    b = [("A-B", dt.date(2020, 1, d), 2.0, 2.0, 2.0, 2.0, 7.0) for d in range(3, 8)]
    out = align.merged_candles_outer(pairs, _daily(spark, "symbol", a), _daily(spark, "instrument_id", b))
    rows = out.orderBy("day").collect()
    assert [r.day.day for r in rows] == [1, 2, 3, 4, 5]
    assert (rows[0].open_b, rows[0].volume_b) == (None, 0.0)
    assert (rows[4].open_a, rows[4].open_b) == (1.0, 2.0)
