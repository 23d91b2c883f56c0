"""Column functions on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlebridge.functions import (
    epoch_ms_to_ts,
    floor_to_hours,
    iso_to_ts,
    parse_decimal,
    relative_deviation,
    round_half_even,
    session_day,
    symbol_key,
)


def test_parse_decimal_keeps_only_plain_numbers(spark):
    texts = ["1.5", "-0.25", "12", "", "NaN", None, " 1", "1e5", "abc", "3."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got == [1.5, -0.25, 12.0, None, None, None, None, None, None, 3.0]


def test_round_half_even_matches_numpy(spark):
    import numpy as np

    vals = [0.000000125, 2.5e-8, 3.5e-8, 1.123456785, -1e-9, 1234567.123456785, 0.1 + 0.2]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(round_half_even("x")).collect()]
    assert got == [float(np.round(v, 8)) + 0.0 for v in vals]
    assert str(got[4]) == "0.0"


def test_times_do_not_depend_on_the_session_zone(spark):
    df = spark.createDataFrame(
        [(1604851200000, "2020-11-08T16:00:00.000Z", "2020-11-08T18:00:00+02:00")],
        "ms long, iso string, off string",
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(
                epoch_ms_to_ts("ms").alias("a"), iso_to_ts("iso").alias("b"), iso_to_ts("off").alias("c")
            ).collect()[0]
            assert r.a == dt.datetime(2020, 11, 8, 16, 0)
            assert r.b == dt.datetime(2020, 11, 8, 16, 0)
            assert r.c == dt.datetime(2020, 11, 8, 16, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_session_day_starts_at_16_utc(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 11, 8, 12, 0),), (dt.datetime(2020, 11, 8, 16, 0),)], "ts timestamp_ntz"
    )
    got = [r[0] for r in df.select(session_day("ts")).collect()]
    assert got == [dt.date(2020, 11, 7), dt.date(2020, 11, 8)]


def test_relative_deviation(spark):
    df = spark.createDataFrame([(100.0, 300.0), (5.0, 5.0), (0.0, 5.0), (0.0, 0.0), (None, 1.0)], "a double, b double")
    got = [r[0] for r in df.select(relative_deviation("a", "b")).collect()]
    assert got == [1.0, 0.0, 2.0, None, None]


def test_symbol_key_keeps_case_and_unicode(spark):
    df = spark.createDataFrame([("ÄRGO-USDT",), ("zec-btc",), (" A-B",)], "s string")
    got = [r[0] for r in df.select(symbol_key("s", "-")).collect()]
    assert got == ["ÄRGOUSDT", "zecbtc", " AB"]


def test_floor_to_hours(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 6, 29, 7, 59, 59),)], "ts timestamp_ntz")
    assert df.select(floor_to_hours("ts", 4)).collect()[0][0] == dt.datetime(2021, 6, 29, 4, 0)


def test_hourly_trade_jobs_ignore_the_session_zone(spark, data_root):
    from candlebridge.plans import trades

    folder = f"{data_root}/sf0.001"
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ["UTC", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = trades.trade_side_imbalance(spark, folder).select("venue", "symbol", "hour", "buy_volume").collect()
            results.append(sorted(tuple(r) for r in rows))
        assert results[0] == results[1]
        assert all(r[2].minute == 0 for r in results[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
